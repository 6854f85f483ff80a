"""Packing tokenised documents into training sequences of one length.

Documents are dealt to groups at random and each group is packed on its own:
full-length pieces of a document take a sequence each, and the remainders are
placed first-fit decreasing, where a tournament tree over the sequences' free
room finds the first that fits in logarithmic time. What room then remains is
filled by cutting up the emptiest sequences, so a group leaves about one
sequence partly filled, however its documents' lengths are distributed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words that a task remembers before it starts afresh, and remainders packed together; both bound memory.
REMEMBERED_WORDS = 150_000
GROUP_REMAINDERS = 16_384


class FreeRoom:
    """A tournament tree over bins: each node holds the most free room below it."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.most = [room] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Puts ``size`` into the first bin with room for it and returns that bin."""
        most, node = self.most, 1
        if most[1] < size:
            raise ValueError("no bin has that much room")
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        found = node - self.leaves
        most[node] -= size
        while node > 1:
            node //= 2
            best = max(most[2 * node], most[2 * node + 1])
            if most[node] == best:
                break
            most[node] = best
        return found


def pack_group(sizes: list[int], length: int, least_cut: int) -> list[list[tuple[int, int, int]]]:
    """Packs items of at most ``length`` into sequences of (item, start, size) pieces.

    First-fit decreasing; then the emptiest sequences are taken apart to fill
    those with ``least_cut`` or more places left, cutting items where needed.
    """
    room = FreeRoom(len(sizes), length)
    bins: list[list[tuple[int, int, int]]] = []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = room.place(sizes[item])
        if at == len(bins):
            bins.append([])
        bins[at].append((item, 0, sizes[item]))
    left = {id(b): length - sum(size for _, _, size in b) for b in bins}
    bins.sort(key=lambda b: left[id(b)])
    first, last = 0, len(bins) - 1
    while first < last:
        gap = left[id(bins[first])]
        if gap < least_cut:
            first += 1
            continue
        item, start, size = bins[last].pop()
        taken = min(gap, size)
        bins[first].append((item, start, taken))
        left[id(bins[first])] -= taken
        if taken < size:
            bins[last].append((item, start + taken, size - taken))
        if not bins[last]:
            last -= 1
    return [b for b in bins if b]


class _Words:
    """A worker's tokenizer and the words it has encoded, kept between batches and tasks."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        # Texts that hold these are separated at white space only: whole tokens, and a letter that
        # lower-cases to a letter and a mark.
        self.whole = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()] + ["İ"]
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids end.

        The tokenizer ignores case, drops white space and separates letters
        from the marks that follow them, so each distinct part is encoded once
        and its ids are reused.
        """
        parts = pc.replace_substring_regex(pc.ascii_lower(texts), r"([\pL\pN])([^\s\pL\pN\pM])", r"\1 \2")
        for token in self.whole:
            parts = pc.if_else(pc.match_substring(texts, token), texts, parts)
        parts = pc.split_pattern(pc.replace_substring(parts, "\n", " "), " ")
        coded = pc.dictionary_encode(parts.flatten())
        ids = self._ids_of(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        code = coded.indices.to_numpy()
        sizes = sizes[code]
        ends = np.cumsum(sizes)
        at = np.repeat(starts[code] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        offsets = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        return np.frombuffer(b"".join(ids), "<u4")[at], np.r_[0, ends][offsets[1:]]

    def _ids_of(self, parts: list[str]) -> list[bytes]:
        found = list(map(self.recent.get, parts))
        missed = [i for i, ids in enumerate(found) if ids is None]
        for i in missed:
            found[i] = self.older.get(parts[i])
        new = [i for i in missed if found[i] is None]
        for at in range(0, len(new), 10_000):
            some = new[at:at + 10_000]
            encoded = self.tokenizer.encode_batch_fast([parts[i] for i in some], add_special_tokens=False)
            ids = [e.ids for e in encoded]
            packed = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
            end = 0
            for i, size in zip(some, map(len, ids)):
                start, end = end, end + 4 * size
                found[i] = packed[start:end]
        self.recent.update((parts[i], found[i]) for i in missed)
        if len(self.recent) > REMEMBERED_WORDS:  # parts not met again are forgotten next time
            self.older, self.recent = self.recent, {}
        return found


@lru_cache(maxsize=1)
def _words(tokenizer: str) -> _Words:
    return _Words(tokenizer)


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's content; by default ``word_bpe_49k.json`` in the folder $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1,
                   least_cut: int = 16) -> DataFrame:
    """Packs every row of ``docs`` (``doc_id``, ``text``) into sequences of at most ``length`` ids.

    ``tokenizer`` is the content of a tokenizer file whose words do not cross
    white space. A document is its ids, then ``end_id``; null and empty texts
    are just that. Returns one row per piece: ``doc_id``, ``start`` (ids of
    its document before it), ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in the
    sequence). Repeated rows are packed as documents of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    narrow = max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16
    kind = "<u2" if narrow else "<u4"  # two bytes halve what is shuffled

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                ids, ends = words.encode(pc.fill_null(part["text"], ""))
                ids = np.insert(ids, ends, end_id).astype(kind)
                ends = (ends + np.arange(1, len(ends) + 1)) * ids.itemsize
                buffers = [None, pa.py_buffer(np.r_[0, ends].astype(np.int64)), pa.py_buffer(ids)]
                packed = pa.Array.from_buffers(pa.large_binary(), len(part), buffers).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], packed], ["doc_id", "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        held: list[tuple[int | None, int, np.ndarray, int]] = []

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, held
            rows = []
            for pieces in pack_group([len(x[2]) for x in held], length, least_cut):
                offset = 0
                for item, start, size in pieces:
                    doc_id, before, ids, total = held[item]
                    rows.append((doc_id, before + start, ids[start:start + size].astype("<u4").tobytes(),
                                 total, sequence, offset))
                    offset += size
                sequence += 1
            held = []
            for at in range(0, len(rows), 4096):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, type_) for column, type_ in zip(
                        zip(*rows[at:at + 4096]),
                        [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()])],
                    ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for doc_id, packed in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                ids = np.frombuffer(packed.as_py(), kind)
                for start in range(0, len(ids), length):
                    held.append((doc_id, start, ids[start:start + length], len(ids)))
                    if len(held) >= GROUP_REMAINDERS:
                        yield from close()
        yield from close()

    encoded = (docs.select(F.col("doc_id").cast("long"), "text")
               .mapInArrow(encode, "doc_id long, ids binary")
               .withColumn("deal", F.xxhash64("doc_id", F.crc32("ids"))))
    return (encoded.repartition("deal").sortWithinPartitions("deal", "ids").select("doc_id", "ids")
            .mapInArrow(pack, "doc_id long, start long, ids binary, doc_tokens long, "
                              "sequence_id long, offset long"))
