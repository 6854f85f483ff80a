"""Document fingerprints from locally consistent parsing.

A text is cut into phrases by its own content: deterministic coin tossing
compares neighbouring symbols and leaves labels so small that their local
maxima come every few symbols. Phrases get names by hashing, the names are cut
into phrases again, and so on. Where a cut falls depends on a few symbols
around it only, so equal passages get equal names inside, wherever they stand.
A fingerprint keeps, for each of a fixed number of slots, the smallest of the
phrase names that fall to it; two fingerprints are as alike as the phrases
that their texts share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 128
#: Phrase levels that count; the lower ones are too short to tell texts apart.
LEVELS = (2, 3, 4)
_EMPTY = "0" * (2 * SLOTS)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well spread 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _cuts(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where phrases start. ``first`` marks each text's first symbol; neighbours must differ within a text.

    No phrase starts at a text's last symbol, whatever text follows in the array.
    """
    labels = names
    for _ in range(3):  # 64 bits, then 7, 4 and 3 bits of label
        differ = labels[1:] ^ labels[:-1]
        lowest = differ & (~differ + np.uint64(1))
        place = np.bitwise_count(lowest - np.uint64(1)).astype(np.uint64)
        bit = (labels[1:] & lowest) != 0
        labels = np.r_[labels[:1] & np.uint64(1), 2 * place + bit]
        labels[first] = 0
    peak = np.zeros(len(names), bool)
    peak[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:]) & ~first[2:]
    peak[1:] &= ~(peak[:-1] & peak[1:])
    return peak | first


def _runs(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names with each run of one symbol replaced by a name for symbol and length."""
    start = np.flatnonzero(np.r_[True, names[1:] != names[:-1]] | first)
    size = np.diff(np.r_[start, len(names)]).astype(np.uint64)
    named = names[start]
    return np.where(size > 1, _mixed(named + size * np.uint64(0x9E3779B97F4A7C15)), named), first[start]


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of every text; a text too short for phrases uses all it has."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    filled = np.flatnonzero(sizes)
    out = [_EMPTY] * len(texts)
    if not filled.size:
        return out
    points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
    first = np.zeros(len(points), bool)
    first[(np.cumsum(sizes) - sizes)[filled]] = True
    names = _mixed(points.astype(np.uint64) + np.uint64(0x632BE59BD9B4E019))
    found = []
    for level in range(1, LEVELS[-1] + 1):
        names, first = _runs(names, first)
        start = np.flatnonzero(_cuts(names, first)) if len(names) > 1 else np.zeros(1, np.int64)
        # A phrase's name mixes its symbols with their order in it.
        order = np.arange(len(names)) - np.repeat(start, np.diff(np.r_[start, len(names)]))
        names = _mixed(np.add.reduceat(names * (2 * _mixed(order.astype(np.uint64) + np.uint64(7)) + np.uint64(1)), start))
        first = first[start]
        if level in LEVELS:
            found.append((np.cumsum(first) - 1, _mixed(names + np.uint64(level))))
    owner, hashes = (np.concatenate(x) for x in zip(*found))
    least = np.full(filled.size * SLOTS, np.iinfo(np.uint64).max)
    np.minimum.at(least, owner * SLOTS + (hashes % np.uint64(SLOTS)).astype(np.int64), hashes)
    least = least.reshape(-1, SLOTS)
    # Two hex digits a slot: 1 to 255 for its smallest name, 0 if it has none.
    digits = np.where(least == np.iinfo(np.uint64).max, 0, 1 + (least >> np.uint64(20)) % np.uint64(255))
    for i, row in zip(filled, digits.astype(np.uint8)):
        out[i] = row.tobytes().hex()
    return out


def likeness(one: str, other: str) -> float:
    """How much of their phrases two fingerprints share, from 0 to 1; equal fingerprints have 1."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x), np.uint8) for x in (one, other))
    used = ((a > 0) | (b > 0)).sum()
    agree = ((a == b) & (a > 0)).sum() / max(used, 1)
    jaccard = max(0.0, (agree - 1 / 255) / (1 - 1 / 255))  # less what agrees by chance
    return float(2 * jaccard / (1 + jaccard))


def with_next(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deals ``docs`` (``doc_id``, ``text``) so that each document's successor by doc_id is in its partition.

    Returns ``part``, ``doc_id``, ``text`` and ``guest``, sorted by part,
    guest and doc_id within partitions. A part holds a range of ids and, as
    its guest, the first document of the next part (of the first, for the last).
    """
    parts = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("order"), "doc_id", "text")
    cuts = rows.agg(F.percentile_approx("order", [i / parts for i in range(1, parts)] or [0.5], 10_000)).head()[0]
    cuts = sorted(set(cuts or []))
    part = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<bigint>"), lambda cut: cut < F.col("order")))
    rows = rows.withColumn("part", part)
    # One number per part: the id with which it begins.
    begins = {r["part"]: r["begin"] for r in rows.groupBy("part").agg(F.min("order").alias("begin")).collect()}
    order = sorted(begins)
    before = {begins[p]: order[i - 1] for i, p in enumerate(order)}
    hosts = F.create_map(*[F.lit(x) for pair in before.items() for x in pair]) if before else F.create_map()
    both = F.array(F.struct(F.col("part"), F.lit(False).alias("guest")),
                   F.struct(F.get(F.array(F.element_at(hosts, F.col("order")) if before else F.lit(0)), F.lit(0))
                            .cast("int").alias("part"), F.lit(True).alias("guest")))
    dealt = rows.select("order", F.col("doc_id").cast("long"), "text", F.inline(both)).filter("part is not null")
    return (dealt.repartitionById(parts, "part").sortWithinPartitions("part", "guest", "order", F.xxhash64("text"))
            .select("part", "doc_id", "text", "guest"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness.

    The edited copy has its last quarter replaced by the beginning of the next
    document by doc_id (after the last comes the first). Null texts count as
    empty. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None  # a document that waits for the next one: part, id, text, fingerprint
        for batch in batches:
            for at in range(0, len(batch), 128):
                piece = batch.slice(at, 128)
                texts = [t.as_py() or "" for t in piece["text"]]
                rows = zip(piece["part"].to_pylist(), piece["doc_id"].to_pylist(), texts, fingerprints(texts),
                           piece["guest"].to_pylist())
                done = []
                for part, doc_id, text, print_, guest in rows:
                    if held is not None and held[0] == part:
                        cut = len(held[2]) // 4
                        edited = held[2][:len(held[2]) - cut] + text[:cut]
                        done.append((held[1], len(held[2]), edited, held[3], print_))
                    held = None if guest else (part, doc_id, text, print_)
                edited = fingerprints([d[2] for d in done])
                yield pa.RecordBatch.from_pylist([
                    {"doc_id": doc_id, "n_chars": size, "edited_sha256": hashlib.sha256(text.encode()).hexdigest(),
                     "fingerprint": own, "edited_fingerprint": other, "near_edited": likeness(own, other),
                     "near_next": likeness(own, after)}
                    for (doc_id, size, text, own, after), other in zip(done, edited)], schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return with_next(docs).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")
