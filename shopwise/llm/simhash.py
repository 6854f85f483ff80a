"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint takes each bit from the majority of its word
shingles' hashes, so texts that share most shingles differ in few bits.
Fingerprints within ``max_bits`` of each other are linked and linked
documents form groups.

Links are found through an inverted index on byte positions. Two fingerprints
that differ in at most ``d`` bits agree in at least ``8 - d`` of their eight
bytes, hence in at least half of those within the first or the second four
positions. The index lists every fingerprint under each combination of that
many bytes of a half; within a list, the bytes that a pair shares are counted,
pairs with fewer than ``8 - d`` are dropped and the rest compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwise.llm.batches import group_starts, unused_names, whole_groups
from shopwise.llm.components import connected_components
from shopwise.session import ensure_checkpoint_dir

#: Fingerprints that one posting list may bring to a task; longer lists are compared in blocks.
LIST_BLOCK = 8_192


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of ``text`` as an unsigned 64-bit number.

    Only A-Z are lower-cased and only ASCII white space separates words. A
    text with fewer words than a shingle counts as one shingle; a null text or
    one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterable[bytes] = [b" ".join(words)]
        count = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        count = len(words) - shingle_words + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in shingles), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with ``bits`` (the fingerprint as a signed long) in place of ``text``."""
    schema = docs.drop("text").schema.add("bits", "long")
    *others, _ = names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in others), pa.array(bits.view(np.int64))], names)

    return docs.mapInArrow(run, schema)


def _near(differ: np.ndarray, max_bits: int) -> np.ndarray:
    """Which exclusive-ors are of near fingerprints: first by the bytes shared, then by the bits that differ."""
    folded = differ | (differ >> np.uint64(4))
    folded |= folded >> np.uint64(2)
    folded |= folded >> np.uint64(1)
    changed = np.bitwise_count(folded & np.uint64(0x0101010101010101))
    near = changed <= max_bits  # at least 8 - max_bits bytes are shared
    near[near] = np.bitwise_count(differ[near]) <= max_bits
    return near


def _star_links(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all that is near within ``bits``: fewer links than fingerprints.

    Grows one component at a time: fingerprints near its latest members join
    it and leave the rest, so memory stays at one block of comparisons.
    """
    near, to = [bits[:0]], [bits[:0]]
    rest = bits
    while rest.size > 1:
        latest, rest = rest[:1], rest[1:]
        centre = latest[0]
        while latest.size and rest.size:
            block, latest = latest[:64], latest[64:]
            linked = _near(rest[:, None] ^ block[None, :], max_bits).any(axis=1)
            found, rest = rest[linked], rest[~linked]
            near.append(found)
            to.append(np.full(found.size, centre))
            latest = np.concatenate([latest, found])
    return np.concatenate(near), np.concatenate(to)


def linked_fingerprints(prints: DataFrame, max_bits: int = 3, list_block: int = LIST_BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect the fingerprints (distinct ``bits``) at most ``max_bits`` apart.

    Not every near pair is returned, but the fingerprints of every near pair
    are connected by the links returned.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must lie between 0 and 7, so that some byte is shared")
    width = (8 - max_bits + 1) // 2
    keys = []
    for half in (range(4), range(4, 8)):
        for chosen in combinations(half, width):
            mask = sum(0xFF << (8 * i) for i in chosen)
            keys.append(F.struct(F.lit(len(keys)).cast("long").alias("slot"),
                                 F.col("bits").bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("part")))
    lists = prints.select("bits", F.inline(F.array(*keys)))
    # A list longer than a block is dealt to blocks, and each pair of its blocks is compared on its own.
    long = (lists.groupBy("slot", "part").count().filter(F.col("count") > list_block)
            .select("slot", "part", F.ceil(F.col("count") / list_block).alias("blocks")))
    own = F.pmod(F.xxhash64("bits"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    lists = (lists.join(long, ["slot", "part"], "left")
             .select("bits", "slot", "part",
                     F.explode(F.coalesce(pairs, F.array(F.lit(0).cast("long")))).alias("pair")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, 3):
            bits = np.ascontiguousarray(rows[:, 3]).view(np.uint64)
            starts = group_starts(rows, 3)
            sizes = np.diff(np.r_[starts, len(rows)])
            near, to = [], []
            # Short lists are compared together, each fingerprint with those up to three places on.
            short = np.repeat(np.where(sizes <= 4, starts, -1), sizes)
            for step in (1, 2, 3):
                left, right = bits[:-step], bits[step:]
                both = np.flatnonzero((short[:-step] == short[step:]) & (short[step:] >= 0))
                both = both[_near(left[both] ^ right[both], max_bits)]
                near.append(left[both])
                to.append(right[both])
            for start, size in zip(starts[sizes > 4], sizes[sizes > 4]):
                some, centre = _star_links(bits[start:start + size], max_bits)
                near.append(some)
                to.append(centre)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x).view(np.int64)) for x in (near, to)], ["a", "b"])

    return (lists.repartition("slot", "part", "pair").sortWithinPartitions("slot", "part", "pair")
            .select("slot", "part", "pair", "bits").mapInArrow(run, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The near-duplicate group of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``:
    the smallest doc_id that can be reached over fingerprints at most
    ``max_bits`` apart, the row's own included. Null texts and texts without
    words share fingerprint 0 and are linked like any other. Repeated rows
    each return a row. Rows without a doc_id take part; their component_id is
    null only if no member of the group has a doc_id.
    """
    rows = with_fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), shingle_words)
    rows, prints = _rooted(rows, F.min("doc_id"), max_bits)
    groups = prints.groupBy("root").agg(F.min("first").alias("component_id"))
    return (rows.join(prints.join(groups, "root").select("bits", "component_id"), "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def _rooted(rows: DataFrame, first: Column, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """``rows``, stored, and each fingerprint in them with its group's root and the aggregate ``first`` of its rows."""
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    prints = rows.groupBy("bits").agg(first.alias("first"))
    roots = connected_components(linked_fingerprints(prints.select("bits"), max_bits))
    return rows, (prints.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
                  .select("bits", "first", F.coalesce("root", "bits").alias("root")))


def keep_one(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest doc_id.

    If several texts of a group share the smallest doc_id, the one with the
    smallest text hash stays. Unlike texts with the same doc_id are different
    documents. A group whose rows all lack a doc_id keeps one of them.
    """
    id_, copy = unused_names(docs, "id", "copy")
    keys = [F.col("doc_id").cast("long").alias(id_), F.xxhash64("text").alias(copy)]
    first = F.min(F.struct(F.col(id_).isNull().alias("nameless"), id_, copy))
    _, prints = _rooted(with_fingerprints(docs.select(*keys, "text"), shingle_words), first, max_bits)
    kept = prints.groupBy("root").agg(F.min("first").alias("kept")).select(f"kept.{id_}", f"kept.{copy}")
    rows = docs.select("*", *keys)
    same = rows[id_].eqNullSafe(kept[id_]) & (rows[copy] == kept[copy])
    return rows.join(kept, same, "left_semi").dropDuplicates([id_, copy]).drop(id_, copy)
