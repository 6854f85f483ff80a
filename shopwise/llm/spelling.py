"""Spelling variants: words one letter apart, grouped under the most frequent form.

Words are counted over whole texts first, so everything after works on
distinct words. Near words are found with asymmetric chunks: a word contributes
its two halves, and every word contributes the substrings that such a half can
equal after one edit, with their places. One edit leaves one of the halves
whole and moves it by one place at most, so every near pair shares a chunk;
each pair met that way is then verified.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwise.session import ensure_checkpoint_dir

#: Distinct words that a task counts before it passes them on; bounds its memory.
COUNTED_WORDS = 300_000
_WORD = re.compile("[a-zÀ-ÿ]+")


def count_words(docs: DataFrame, noise: int = 0) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts of ``docs`` (``doc_id``, ``text``).

    Words are runs of the letters A-Z, in either case, and of the characters
    U+00C0 to U+00FF; only A-Z are lower-cased. Null texts have no words,
    repeated rows count each time. With ``noise``, about one of as many words
    loses a letter: a word of a document whose checksum with the doc_id is
    divisible by ``noise``, at a place that depends on the checksum. This plants
    misspellings, to see how well they are found. A null doc_id counts as
    an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = _WORD.findall((text.as_py() or "").encode().lower().decode())  # bytes lower-case A-Z only
                if noise:
                    start = zlib.crc32(f"{'' if doc_id.as_py() is None else doc_id.as_py()}:".encode())
                    cut = {}
                    for word in set(found):
                        digest = zlib.crc32(word.encode(), start)
                        if not digest % noise:
                            at = digest % len(word)
                            cut[word] = word[:at] + word[at + 1:]
                    found = (cut.get(word, word) for word in found)
                total.update(found)
                if len(total) > COUNTED_WORDS:
                    yield counted()
                    total.clear()
        yield counted()

    counts = docs.select(F.col("doc_id").cast("string"), "text").mapInArrow(run, "word string, n long")
    return counts.filter("word <> ''").groupBy("word").agg(F.sum("n").alias("n"))


def _parts(word: str, size: Column, shift: int) -> list[Column]:
    """The halves of a word of ``size`` characters as they lie in ``word``, moved by ``shift`` places."""
    half = F.ceil(size / 2).cast("int")
    return [F.struct(size.alias("size"), F.lit(number).alias("half"), F.substring(word, start, length).alias("chunk"))
            for number, start, length in ((0, F.lit(1 + shift), half), (1, half + 1 + shift, size - half))]


def near_words(words: DataFrame) -> DataFrame:
    """``word`` and ``near``: every two of the distinct ``words`` (``word``) that are one edit apart, both ways round.

    An edit inserts, deletes or replaces one character.
    """
    words = words.select("word", F.length("word").alias("length"))
    length = F.col("length")
    # The shorter word gives its halves; the other one gives what equals them if their lengths differ by 0 or 1.
    halves = words.select(F.col("word").alias("shorter"), F.inline(F.array(*_parts("word", length, 0))))
    grams = words.select(F.col("word").alias("longer"), "length", F.inline(F.array(
        *_parts("word", length, 0), *_parts("word", length - 1, 0), *_parts("word", length - 1, 1))))
    other = (F.col("size") < length) | (F.col("shorter") < F.col("longer"))
    pairs = (halves.join(grams, ["size", "half", "chunk"])
             .filter(other & (F.levenshtein("shorter", "longer", 1) == 1))
             .select(F.col("shorter").alias("word"), F.col("longer").alias("near")).distinct())
    return pairs.select(F.inline(F.array(F.struct("word", "near"),
                                         F.struct(F.col("near").alias("word"), F.col("word").alias("near")))))


def variant_groups(words: DataFrame, dominance: float = 2) -> DataFrame:
    """The preferred form of every word of ``words`` (distinct ``word``, with its count ``n``).

    A word's ``form`` is its most frequent near word (of equally frequent ones
    the smallest in code-point order), if that is at least ``dominance`` times
    as frequent; else null. ``root`` is where following the forms ends, the
    word itself if it has none. Returns ``word``, ``form``, ``root``, ``n``,
    ``n_near`` (near words, 0 if none) and ``form_n`` (the form's count or null).
    """
    if dominance <= 1:
        raise ValueError("dominance must exceed 1, so that forms lead to ever more frequent words")
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    formed = (near_words(words).join(counts, "near").groupBy("word")
              .agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
              .join(words, "word")
              .select("word", "n", "n_near", F.when(-F.col("best.order") >= dominance * F.col("n"), F.col("best"))
                      .alias("best"))
              .select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.order")).alias("form_n"))
              .checkpoint())
    # Each round doubles the steps taken. Counts grow with every step, so chains are short.
    roots = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = roots.join(onward, "root", "left").select("word", "root", "onward").checkpoint()
        if moved.filter("onward is not null").isEmpty():
            break
        roots = moved.select("word", F.coalesce("onward", "root").alias("root"))
    return (words.join(formed, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"))
