"""Text quality by a factorisation machine.

A text's features are its hashed words, statistics of its structure and its
length. The machine weighs each feature and, through a short vector per
feature, every pair of features; the sum of all pairs takes linear time as
half of (square of the sum minus sum of the squares).
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_BUCKETS = 1 << 14
#: Structure statistics are cut into as many steps as this, one feature for each.
STEPS = 16
STATISTICS = 14
FEATURES = WORD_BUCKETS + STATISTICS * (STEPS + 1)
_MARKS = re.compile(r"[^\w\s]")


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text; a null text counts as empty."""
    text = text or ""
    words = text.split()
    counts = Counter(words)
    n, size = max(len(words), 1), max(len(text), 1)
    lines = text.split("\n")
    marks = len(_MARKS.findall(text))
    statistics = [
        len(counts) / n,
        max(counts.values(), default=0) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        len(set(zip(words, words[1:], words[2:]))) / max(n - 2, 1),
        sum(map(str.isupper, words)) / n,
        sum(map(str.istitle, words)) / n,
        min(marks / n, 1.0),
        (text.count(".") + text.count(",")) / max(marks, 1),
        sum(map(text.count, "|#*&%$!")) / n,
        sum(w.isalpha() for w in counts) / max(len(counts), 1),
        min(size / n / 20, 1.0),
        len(set(lines)) / len(lines),
        min(n / len(lines) / 200, 1.0),
        min(np.log1p(n) / 10, 1.0),
    ]
    ids = {WORD_BUCKETS + k * (STEPS + 1) + int(min(max(v, 0.0), 1.0) * STEPS): 1.0 / STATISTICS ** 0.5
           for k, v in enumerate(statistics)}
    hashed = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in counts), np.uint32, len(counts))
    buckets, repeats = np.unique(hashed % WORD_BUCKETS, return_counts=True)
    weights = np.sqrt(repeats)
    weights *= 0.5 / max(np.linalg.norm(weights), 1e-9)
    return (np.concatenate([np.fromiter(ids, np.int64, len(ids)), buckets.astype(np.int64)]),
            np.concatenate([np.fromiter(ids.values(), float, len(ids)), weights]))


@dataclass
class FactorisationMachine:
    """Bias, a weight and a vector per feature."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def chance(self, ids: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The chance of label 1 for rows whose features begin at ``starts`` (none of them empty)."""
        scaled = self.vectors[ids] * values[:, None]
        total = np.add.reduceat(scaled, starts)
        pairs = (total ** 2 - np.add.reduceat(scaled ** 2, starts)).sum(axis=1) / 2
        raw = self.bias + np.add.reduceat(self.weights[ids] * values, starts) + pairs
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 8, epochs: int = 12,
        batch: int = 128, rate: float = 0.02, decay: float = 1e-4) -> FactorisationMachine:
    """Trains on log loss with Adam; both labels weigh alike in total."""
    rng = np.random.default_rng(7)
    shape = (FEATURES, rank + 1)
    both = np.concatenate([np.zeros((FEATURES, 1)), rng.normal(0, 0.05, (FEATURES, rank))], axis=1)
    model = FactorisationMachine(0.0, both[:, 0], both[:, 1:])
    if not len(rows) or labels.min() == labels.max():
        model.bias = 0.0 if not len(rows) else float(6 * labels[0] - 3)
        model.vectors[:] = 0
        return model
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    first, second, step = np.zeros(shape), np.zeros(shape), 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            some = order[at:at + batch]
            ids = np.concatenate([rows[i][0] for i in some])
            values = np.concatenate([rows[i][1] for i in some])
            sizes = np.array([len(rows[i][0]) for i in some])
            starts = np.cumsum(sizes) - sizes
            error = (model.chance(ids, values, starts) - labels[some]) * balance[some] / len(some)
            scaled = model.vectors[ids] * values[:, None]
            total = np.repeat(np.add.reduceat(scaled, starts), sizes, axis=0)
            slope = np.concatenate([np.ones((len(ids), 1)), total - scaled], axis=1)
            slope *= (values * np.repeat(error, sizes))[:, None]
            touched, where = np.unique(ids, return_inverse=True)
            gradient = np.stack([np.bincount(where, s, len(touched)) for s in slope.T], axis=1)
            gradient += decay * both[touched]
            step += 1
            first[touched] = 0.9 * first[touched] + 0.1 * gradient
            second[touched] = 0.99 * second[touched] + 0.01 * gradient ** 2
            both[touched] -= rate * first[touched] / (np.sqrt(second[touched] / (1 - 0.99 ** step)) + 1e-8)
            model.bias -= rate * float(error.sum())
    return model


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 6_000) -> FactorisationMachine:
    """Fits the machine on at most ``most_rows`` labelled rows, half of each label where there are enough.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other rows are left out).
    Rows are drawn by a hash of doc_id.
    """
    known = labels.select("doc_id", "quality").filter("doc_id is not null and quality in (0, 1)").distinct()
    known = known.withColumn("draw", F.xxhash64("doc_id"))
    halves = [known.filter(F.col("quality") == label).orderBy("draw", "doc_id").limit(most_rows // 2)
              for label in (0, 1)]
    drawn = halves[0].union(halves[1]).collect()
    if not drawn:
        return fit([], np.zeros(0))
    drawn = docs.sparkSession.createDataFrame([(r[0], r[1]) for r in drawn], "doc_id long, quality int")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["quality"], pa.array([i.astype(np.int32) for i, _ in found], pa.list_(pa.int32())),
                 pa.array([v.astype(np.float32) for _, v in found], pa.list_(pa.float32()))],
                ["doc_id", "quality", "ids", "given"])

    # The drawn rows are bounded by ``most_rows``, so every task can hold them.
    rows = (docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(drawn), "doc_id")
            .select("doc_id", "quality", "text")
            .mapInArrow(run, "doc_id long, quality int, ids array<int>, given array<float>").toArrow())
    rows = rows.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    ids, given = rows["ids"].combine_chunks(), rows["given"].combine_chunks()
    return fit([(i.values.to_numpy().astype(np.int64), v.values.to_numpy().astype(float)) for i, v in zip(ids, given)],
               rows["quality"].to_numpy().astype(float))


def score(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every row of ``docs`` (``doc_id``, ``text``)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = [features(t.as_py()) for t in part["text"]]
                sizes = np.array([len(i) for i, _ in found])
                scores = shared.value.chance(np.concatenate([i for i, _ in found]),
                                             np.concatenate([v for _, v in found]), np.cumsum(sizes) - sizes)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
