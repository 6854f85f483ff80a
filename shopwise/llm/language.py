"""Language identification by a string kernel.

The blended-spectrum presence kernel counts the character n-grams (of one to
three characters) that two texts have in common, over the geometric mean of
how many each has. Nyström landmarks, a bounded sample of training texts, turn
it into features; one-versus-rest ridge regression on them scores each
language. Predicting is a product of two small matrices for a batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: n-grams are told apart by as many hash values as this.
BUCKETS = 4096


def presence(texts: list[str]) -> np.ndarray:
    """One row per text: 1 / sqrt(n-grams present) where an n-gram occurs, else 0.

    Letters count in lower case; everything else separates words. Whole texts
    are read, in pieces that bound memory.
    """
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in enumerate(texts):
        for start in range(0, len(text), 1 << 20):
            piece = text[max(start - 2, 0):start + (1 << 20)].lower()
            points = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)
            letter = _LETTER[np.minimum(points, _LETTER.size - 1)]
            one = np.where(letter, points, 32).astype(np.uint32)
            one = one[np.r_[True, (one[1:] != 32) | (one[:-1] != 32)]] * np.uint32(0x9E3779B1)
            two = (one[:-1] ^ np.uint32(0x5BD1E995)) * np.uint32(31) + one[1:]
            three = (two[:-1] ^ np.uint32(0x27D4EB2F)) * np.uint32(33) + one[2:]
            for grams in (one, two, three):
                out[row, (grams * np.uint32(0x85EBCA6B)) >> np.uint32(20)] = 1
    return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))


_LETTER = np.array([chr(i).isalpha() for i in range(0x3400)] + [True])


@dataclass
class LanguageModel:
    """What prediction needs: language names, landmark presence rows and a weight per landmark and language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Each text's language and a score from 0 to 1, the share of evidence for it."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        margins = presence(texts) @ self.landmarks.T @ self.weights
        chance = np.exp(4 * (margins - margins.max(axis=1, keepdims=True)))
        chance /= chance.sum(axis=1, keepdims=True)
        best = margins.argmax(axis=1)
        return [self.languages[i] for i in best], chance[np.arange(len(texts)), best].astype(float)


def fit(x: np.ndarray, spoken: list[str], landmarks: int = 192, ridge: float = 0.1) -> LanguageModel:
    """Kernel ridge regression of each language against the rest.

    ``x`` has the presence rows of the training texts and ``spoken`` their languages.
    """
    languages = sorted(set(spoken))
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros((0, 0), np.float32))
    marks = x[np.linspace(0, len(x) - 1, min(landmarks, len(x))).astype(int)]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])  # to Nyström features
    features = (x @ marks.T).astype(float) @ whiten
    target = np.where(np.array(spoken)[:, None] == np.array(languages), 1.0, -1.0)
    # Rows of rare languages weigh more, so that each language counts alike.
    weight = (1 / (target > 0).mean(axis=0))[target.argmax(axis=1)][:, None]
    solved = np.linalg.solve(
        features.T @ (weight * features) + ridge * len(x) / landmarks * np.eye(features.shape[1]),
        features.T @ (weight * target))
    return LanguageModel(languages, marks, (whiten @ solved).astype(np.float32))


def train(docs: DataFrame, per_language: int = 600) -> LanguageModel:
    """Fits a model on at most ``per_language`` different whole texts of each ``lang`` in ``docs``.

    Texts with a letter and a language are drawn by a hash of their content, so copies of a text count once.
    Only their n-gram bits (512 bytes a text) come to the driver.
    """
    known = (docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
             .select("lang", "text", F.xxhash64("text").alias("key")))
    counts = {r["lang"]: r["n"] for r in
              known.groupBy("lang").agg(F.approx_count_distinct("key").alias("n")).collect()}
    if not counts:
        return fit(np.zeros((0, BUCKETS), np.float32), [])
    # The smallest hashes are drawn; half as many again pass here, as the counts are estimates.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, 1.5 * per_language / n)])
    drawn = known.filter(F.col("key") / 2.0**64 + 0.5 < share[F.col("lang")]).dropDuplicates(["lang", "key"])
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(presence([t.as_py()])[0] > 0).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["key"], pa.array(bits, pa.binary())],
                                             ["lang", "key", "bits"])

    rows = sorted((bytes(r["bits"]), r["lang"]) for r in
                  drawn.mapInArrow(run, "lang string, key long, bits binary")
                  .withColumn("nth", nth).filter(F.col("nth") <= per_language).collect())
    x = np.unpackbits(np.frombuffer(b"".join(b for b, _ in rows), np.uint8).reshape(len(rows), -1), axis=1)
    x = x.astype(np.float32)
    return fit(x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1)), [lang for _, lang in rows])


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the predicted language in ``lang``, and ``und`` where a text is null or has no letter.

    A model that had nothing to learn from leaves the other rows as they are.
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return docs.withColumn("lang", F.when(lettered, F.col("lang")).otherwise(UNDETERMINED))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def predicted(texts: pd.Series) -> pd.Series:
        texts = texts.fillna("").tolist()
        names = [shared.value.predict(texts[at:at + 256])[0] for at in range(0, len(texts), 256)]
        return pd.Series([name for some in names for name in some], dtype=object)

    return docs.withColumn("lang", F.when(lettered, predicted("text")).otherwise(UNDETERMINED))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs`` (``doc_id``, ``text``).

    Null texts and texts without a letter are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [t.as_py() or "" for t in part["text"]]
                names, scores = shared.value.predict(texts)
                known = [any(map(str.isalpha, t)) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([n if k else UNDETERMINED for n, k in zip(names, known)]),
                     pa.array(np.where(known, scores, 0.0))], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")
