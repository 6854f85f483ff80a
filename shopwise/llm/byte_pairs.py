"""Byte-level BPE encoding and decoding by tree reduction.

Encodings form a monoid: the tokens of two neighbouring strings determine those
of the joined one. A string is halved until its parts are short, these are
merged directly, and the encodings are joined up the tree. A join encodes a
window around the seam anew and widens it until the tokens at its outer ends
stay as they were. Then all else stays too: merges go by rank, so a row of
tokens is the right one if every two neighbours in it are what their own bytes
encode to, and that has not changed outside the window. Decoding joins the
bytes of the ids up the same kind of tree.
"""

from __future__ import annotations

import base64
import heapq
import os
import pickle
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are split before encoding: English contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Strings up to this many bytes are merged directly.
LEAF_BYTES = 16
#: Strings and windows up to this many bytes are merged by searching all their pairs.
SHORT_BYTES = 64
#: Strings that a worker remembers twice over, and the longest of them in characters; bound its memory.
REMEMBERED_STRINGS = 200_000
REMEMBERED_LENGTH = 64


class BytePairCodec:
    """Encodes to and decodes from the ids of a byte-level BPE vocabulary.

    ``ranks`` maps the bytes of every token to its id; lower ids merge first.
    The vocabulary must hold every single byte, and each token must encode to itself;
    otherwise a ValueError is raised.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.no_rank = max(ranks.values(), default=0) + 1
        self.split = regex.compile(pattern).findall
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        if any(self._merge(token) != [token] for token in ranks):
            raise ValueError("some tokens of the vocabulary do not encode to themselves")

    def _merge(self, string: bytes) -> list[bytes]:
        """The tokens of ``string``: the pair of lowest rank merges first, of equal ones the leftmost."""
        return self._merge_short(string) if len(string) <= SHORT_BYTES else self._merge_long(string)

    def _merge_short(self, string: bytes) -> list[bytes]:
        """Merges by searching all pairs each time, which is fastest for words."""
        rank_of, none = self.ranks.get, self.no_rank
        tokens = [string[i:i + 1] for i in range(len(string))]
        ranks = [rank_of(string[i:i + 2], none) for i in range(len(string) - 1)]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            tokens[i] += tokens.pop(i + 1)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of(tokens[i] + tokens[i + 1], none)
            if i:
                ranks[i - 1] = rank_of(tokens[i - 1] + tokens[i], none)
        return tokens

    def _merge_long(self, string: bytes) -> list[bytes]:
        """Merges with a queue of pairs, in nearly linear time."""
        rank_of = self.ranks.get
        size = len(string)
        tokens: list[bytes | None] = [string[i:i + 1] for i in range(size)]
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        pairs = [(rank, i) for i in range(size - 1) if (rank := rank_of(string[i:i + 2])) is not None]
        heapq.heapify(pairs)
        while pairs:
            rank, i = heapq.heappop(pairs)
            j = after[i]
            if tokens[i] is None or j == size or rank_of(merged := tokens[i] + tokens[j]) != rank:
                continue  # one of the two has merged with another token since
            tokens[i], tokens[j] = merged, None
            after[i] = after[j]
            if after[i] < size:
                before[after[i]] = i
                if (rank := rank_of(merged + tokens[after[i]])) is not None:
                    heapq.heappush(pairs, (rank, i))
            if before[i] >= 0 and (rank := rank_of(tokens[before[i]] + merged)) is not None:
                heapq.heappush(pairs, (rank, before[i]))
        return [token for token in tokens if token is not None]

    def _join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The tokens of the joined string from those of its two parts."""
        back, ahead = min(2, len(left)), min(2, len(right))
        while True:
            window = self._merge(b"".join(left[-back:] + right[:ahead]))
            back_holds = back == len(left) or window[0] == left[-back]
            ahead_holds = ahead == len(right) or window[-1] == right[ahead - 1]
            if back_holds and ahead_holds:
                return left[:-back] + window + right[ahead:]
            if not back_holds:
                back = min(2 * back, len(left))
            if not ahead_holds:
                ahead = min(2 * ahead, len(right))

    def tokens(self, string: bytes) -> list[bytes]:
        """The tokens of a string that the split pattern leaves whole."""
        if len(string) <= LEAF_BYTES:
            return self._merge(string)
        middle = len(string) // 2
        return self._join(self.tokens(string[:middle]), self.tokens(string[middle:]))

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``; special tokens in it are ordinary text."""
        return [self.ranks[token] for string in self.split(text) for token in self.tokens(string.encode())]

    def decode(self, ids) -> bytes:
        """The bytes of ``ids``, joined by neighbours; an unknown id raises KeyError."""
        parts = [self.bytes_of[i] for i in ids]
        while len(parts) > 1:
            parts = [b"".join(parts[i:i + 64]) for i in range(0, len(parts), 64)]
        return parts[0] if parts else b""


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """A rank file's tokens; by default ``byte_bpe_50k.tiktoken`` in the folder $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


class _Memory:
    """A worker's codec and the ids of strings it has met, kept between batches and tasks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.codec = BytePairCodec(ranks, pattern)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        parts = self.codec.split(text)
        if len(self.known) > REMEMBERED_STRINGS:  # strings not met again are forgotten next time
            self.older, self.known = self.known, {}
        known, older, long = self.known, self.older, {}
        for string in set(parts).difference(known):
            ids = older.get(string)
            if ids is None:
                ranks = [self.codec.ranks[token] for token in self.codec.tokens(string.encode())]
                ids = struct.pack(f"{len(ranks)}i", *ranks)
            (known if len(string) <= REMEMBERED_LENGTH else long)[string] = ids
        if long:
            return np.frombuffer(b"".join([long.get(p) or known[p] for p in parts]), np.int32)
        return np.frombuffer(b"".join(map(known.__getitem__, parts)), np.int32)


@lru_cache(maxsize=1)
def _memory(packed: bytes, pattern: str) -> _Memory:
    return _Memory(pickle.loads(packed), pattern)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id``, ``ids`` (array of int) and ``decoded`` (the bytes they decode to) of every row.

    Special tokens are not used. A null or empty text has no ids and decodes to
    no bytes. Repeated rows each return a row; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _memory(shared.value, pattern)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [memory.encode(t.as_py() or "") for t in part["text"]]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                     pa.array([memory.codec.decode(i.tolist()) for i in ids], pa.binary())],
                    ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, decoded binary")
