"""SentencePiece BPE encoding and decoding with vectorised merges.

A text is normalised (spaces become ``▁``, one in front) and cut before every
run of ``▁`` and around line breaks; no piece of the vocabulary crosses such a
cut, so each chunk's ids do not depend on its neighbours. The distinct chunks
of a batch that were not seen before are encoded together: their characters
lie in one flat array of symbols, and in every round each chunk merges its
best-ranked pair at all places where merging one after the other from the
left would; then the array is compacted, until no chunk has a pair left.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Chunks that a task remembers before it starts afresh; bounds its memory.
REMEMBERED_CHUNKS = 150_000
_NO_RANK = np.iinfo(np.int32).max
_UNKNOWN = " ⁇ ".encode()
_EACH_BYTE = "shopwise-each-byte"


class PieceCodec:
    """Encodes to and decodes from the ids of a SentencePiece BPE model with byte fallback.

    ``model`` is the model file's content. Supports models without text
    normalisation, user-defined or unused pieces; others raise ValueError.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        special = [library.is_control(i) or library.is_unknown(i) for i in range(size)]
        byte = [library.is_byte(i) for i in range(size)]
        texts = library.id_to_piece(list(range(size)))
        if any(map(library.is_unused, range(size))) or sum(byte) != 256:
            raise ValueError("the model needs byte fallback and no unused pieces")
        if library.encode("ﬁ  ² ", out_type=str)[-1] != "▁" or library.normalize("ﬁ  ² ") != "▁ﬁ▁▁²▁":
            raise ValueError("the model normalises text, which this codec does not")
        plain = [i for i in range(size) if not special[i] and not byte[i]]
        if any(re.search("[^▁]▁|.\n|\n.", texts[i], re.S) for i in plain):
            raise ValueError("a piece crosses the start of a word or a line")
        self.byte_ids = np.zeros(256, np.int64)
        self.bytes_of: list[bytes] = []
        for i, text in enumerate(texts):
            if byte[i]:
                self.byte_ids[int(text[3:5], 16)] = i
            self.bytes_of.append(bytes([int(text[3:5], 16)]) if byte[i] else b"" if library.is_control(i)
                                 else _UNKNOWN if special[i] else text.replace("▁", " ").encode())
        self.spaced = {i for i in plain if texts[i][0] == "▁"}  # their space is dropped at a text's start
        # Symbols are the plain pieces' ids, then characters that only occur within pieces.
        symbol = {texts[i]: i for i in plain}
        for character in sorted({c for i in plain for c in texts[i]} - symbol.keys()):
            symbol[character] = size + len(symbol)
        self.size, self.stride = size, max(symbol.values()) + 2
        self.unknown = self.stride - 1
        scores = np.array([library.get_score(i) for i in range(size)])
        rank = np.unique(-scores, return_inverse=True)[1]
        pairs = sorted((symbol[texts[i][:k]] * self.stride + symbol[texts[i][k:]], i) for i in plain
                       for k in range(1, len(texts[i])) if texts[i][:k] in symbol and texts[i][k:] in symbol)
        keys, merged = np.array(pairs, np.int64).reshape(-1, 2).T
        self.keys = np.append(keys, np.iinfo(np.int64).max)
        self.merged = np.append(merged, 0)
        self.ranks = np.append(rank[merged], _NO_RANK).astype(np.int32)
        self.characters = np.full(0x110000, self.unknown, np.int32)
        for text, i in symbol.items():
            if len(text) == 1:
                self.characters[ord(text)] = i

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; pairs that make no piece have the last rank."""
        wanted = left.astype(np.int64) * self.stride + right
        at = np.searchsorted(self.keys, wanted)
        known = self.keys[at] == wanted
        return np.where(known, self.ranks[at], _NO_RANK), self.merged[at]

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The ids of every (not empty) chunk as packed 32-bit integers."""
        points = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        symbols = self.characters[points].astype(np.int64)
        owner = np.repeat(np.arange(len(chunks)), lengths)
        place = np.arange(len(points))  # of each symbol's first character; keeps finished chunks in order
        finished: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.full(symbols.size, _NO_RANK, np.int32)  # of the pair that each symbol starts
        merged = np.zeros(symbols.size, np.int64)
        changed = np.arange(symbols.size)
        while symbols.size:
            changed = changed[changed < symbols.size - 1]
            rank[changed], merged[changed] = self._pairs(symbols[changed], symbols[changed + 1])
            rank[changed[owner[changed] != owner[changed + 1]]] = _NO_RANK
            rank[-1] = _NO_RANK
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, owner.size]))
            going = best != _NO_RANK
            if not going.all():
                finished.append((place[~going], symbols[~going]))
                symbols, owner, place, rank, merged, best = (
                    x[going] for x in (symbols, owner, place, rank, merged, best))
                if not symbols.size:
                    break
            # Of best pairs that overlap, every second one counts from the left.
            hit = np.flatnonzero(rank == best)
            run = np.flatnonzero(np.r_[True, np.diff(hit) != 1])
            hit = hit[(np.arange(hit.size) - np.repeat(run, np.diff(np.r_[run, hit.size]))) % 2 == 0]
            hit = hit[self._in_turn(symbols, owner, merged, rank, hit)]
            symbols[hit] = merged[hit]
            keep = np.ones(symbols.size, bool)
            keep[hit + 1] = False
            symbols, owner, place, rank, merged = (x[keep] for x in (symbols, owner, place, rank, merged))
            hit -= np.arange(hit.size)  # where the merged symbols are now
            changed = np.r_[np.maximum(hit - 1, 0), hit]
        places, ids = (np.concatenate(x) for x in zip(*finished)) if finished else (points[:0], points[:0])
        order = np.argsort(places, kind="stable")
        return self._with_bytes(points, places[order], ids[order], lengths)

    def _in_turn(self, symbols, owner, merged, rank, hit) -> np.ndarray:
        """Which merges to make now: all up to the first that creates a pair at least as good.

        Such a new pair would be merged before the places further right.
        """
        if (owner[hit[1:]] != owner[hit[:-1]]).all():
            return np.ones(hit.size, bool)
        made = merged[hit]
        beside = np.r_[False, (hit[1:] - hit[:-1] == 2)]
        before = np.where(beside, np.r_[0, made[:-1]], symbols[hit - 1])
        after = np.minimum(hit + 2, symbols.size - 1)
        left, _ = self._pairs(before, made)
        right, _ = self._pairs(made, symbols[after])
        left[(hit == 0) | (owner[hit - 1] != owner[hit])] = _NO_RANK
        right[(hit + 2 >= symbols.size) | (owner[after] != owner[hit])] = _NO_RANK
        stops = np.cumsum(np.minimum(left, right) <= rank[hit])
        first = np.flatnonzero(np.r_[True, owner[hit[1:]] != owner[hit[:-1]]])
        earlier = np.r_[0, stops[:-1]]  # stops before each merge, over all chunks
        return earlier == np.repeat(earlier[first], np.diff(np.r_[first, hit.size]))

    def _with_bytes(self, points, places, ids, lengths) -> list[bytes]:
        """Splits the ids by chunk and spells characters without a piece in UTF-8 bytes."""
        ends = np.searchsorted(places, np.cumsum(lengths))
        foreign = np.flatnonzero(ids >= self.size)
        if foreign.size:
            spelled = [self.byte_ids[list(chr(p).encode())] for p in points[places[foreign]]]
            more = np.fromiter(map(len, spelled), np.int64, foreign.size) - 1
            repeats = np.ones(ids.size, np.int64)
            repeats[foreign] += more
            at = np.repeat(ids >= self.size, repeats)
            ids = np.repeat(ids, repeats)
            ids[at] = np.concatenate(spelled)
            ends = np.r_[0, np.cumsum(repeats)][ends]
        packed, ends = ids.astype(np.int32).tobytes(), (4 * ends).tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends)]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become U+FFFD one by one."""
        ids = list(ids)
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors=_EACH_BYTE)
        first = next((i for i in ids if self.bytes_of[i]), None)
        return text[1:] if first in self.spaced else text


codecs.register_error(_EACH_BYTE, lambda e: ("\ufffd" * (e.end - e.start), e.end))


def split_chunks(text: str) -> list[str]:
    """The normalised text in chunks that encode on their own."""
    if not text:
        return []
    return re.findall("\n|▁+[^▁\n]*|[^▁\n]+", "▁" + text.replace(" ", "▁"))


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default ``piece_bpe_32k.model`` in the folder $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class _Memory:
    """A worker's codec and the chunks it has encoded, kept between batches and tasks."""

    def __init__(self, model: bytes):
        self.codec = PieceCodec(model)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The ids of each text, given in chunks."""
        if len(self.recent) > REMEMBERED_CHUNKS:  # chunks not met again are forgotten next time
            self.older, self.recent = self.recent, {}
        known, older = self.recent, self.older
        unmet = [chunk for chunk in set().union(*texts) if chunk not in known]
        known.update((chunk, older[chunk]) for chunk in unmet if chunk in older)
        new = [chunk for chunk in unmet if chunk not in older]
        for at in range(0, len(new), 20_000):
            some = new[at:at + 20_000]
            known.update(zip(some, self.codec.encode_chunks(some)))
        return [np.frombuffer(b"".join(map(known.__getitem__, chunks)), np.int32) for chunks in texts]


@lru_cache(maxsize=1)
def _memory(model: bytes) -> _Memory:
    return _Memory(model)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids`` (array of int) and ``decoded`` (the text they decode to) of every row.

    Begin and end ids are not added. A null or empty text has no ids and
    decodes to an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _memory(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = memory.encode([split_chunks(t.as_py() or "") for t in part["text"]])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                     pa.array([memory.codec.decode(i.tolist()) for i in ids], pa.string())],
                    ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")
