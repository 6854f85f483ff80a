"""Repeated runs of lines across a corpus, found with a suffix array over line ids.

The corpus is a sequence of line ids, cut between documents. Prefix doubling
ranks all suffixes by their first line, then by 2, 4, 8 ... lines: the rank for
twice the length is the order of the pair (rank here, rank one length on).
Suffixes that agree on their first ``m`` lines lie side by side in the suffix
array and form an interval of common prefix ``m`` or longer. An interval whose
prefix has enough words is a repeated run; its first place in the corpus stays
and the other copies are deleted. The ranks stop at the depth that the word
minimum can need, since longer repeats are unions of such runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwise.llm.batches import unused_names, whole_groups
from shopwise.session import ensure_checkpoint_dir

#: A line takes the blank lines after it along, and a text's first line those before it, so every unit has words.
#: Only ASCII white space is blank, spelled out because Java's and Python's ``\s`` differ on other spaces.
_UNITS = r"\n(?=[^\n]*[^ \t\n\x0B\f\r])"
_BLANK_START = r"^[ \t\n\x0B\f\r]*\n"


# A document is known by its id and text; rows equal in both are one document.
_DOC_ID, _TEXT_HASH = "coalesce(cast(doc_id as long), -9223372036854775808)", "xxhash64(text)"


def _ranked(rows: DataFrame, first: str, second: str, name: str) -> DataFrame:
    """Adds ``name``: the order of the pair (first, second) among all pairs that occur twice or more, else null."""
    pairs = (rows.filter(F.col(first).isNotNull() & F.col(second).isNotNull())
             .groupBy(first, second).count().filter("count > 1").select(first, second))
    pairs = pairs.orderBy(first, second).withColumn(name, F.monotonically_increasing_id())
    return rows.join(pairs, [first, second], "left")


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Later copies of line runs: ``doc``, ``copy``, ``start`` and ``end`` (line units, end included).

    Their union per document covers exactly the lines that lie in a run of at
    least ``min_words`` words which also occurs earlier, in the order of
    doc_id, text hash and line. A run that overlaps its own first copy loses
    only what lies beyond it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    unit = F.trim(F.regexp_replace("unit", r"\s+", " "))
    rows = (docs.select("text", F.expr(_DOC_ID).alias("doc"), F.expr(_TEXT_HASH).alias("copy")).filter(F.length(F.trim("text")) > 0)
            .select("doc", "copy", F.posexplode(F.split(F.regexp_replace("text", _BLANK_START, ""), _UNITS)).alias("n", "unit"))
            .select("doc", "copy", F.col("n").cast("long"), unit.alias("unit"))
            .select("doc", "copy", "n", F.xxhash64("unit").alias("a"), F.xxhash64(F.reverse("unit")).alias("b"),
                    (F.length("unit") - F.length(F.replace("unit", F.lit(" "), F.lit(""))) + 1)
                    .cast("long").alias("words"))
            .distinct())
    # Lines that occur once cannot lie in a repeated run and leave here.
    rows = _ranked(rows, "a", "b", "r0").filter("r0 is not null").drop("a", "b").checkpoint()
    along = Window.partitionBy("doc", "copy").orderBy("n")
    levels = max(min_words, 1).bit_length()
    for level in range(1, levels):
        step, last = 1 << (level - 1), f"r{level - 1}"
        joined = F.lead("n", step).over(along) == F.col("n") + step
        rows = rows.withColumn("onward", F.when(joined, F.lead(last, step).over(along)))
        rows = _ranked(rows, last, "onward", f"r{level}").drop("onward").checkpoint()

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The shortest runs with enough words from each line onward and from each line back."""
        for block in whole_groups(batches, 2):
            n, words, ranks = block[:, 2], block[:, 3], block[:, 4:]
            breaks = np.ones(len(block), bool)
            breaks[1:] = (block[1:, :2] != block[:-1, :2]).any(axis=1) | (n[1:] != n[:-1] + 1)
            begin = np.maximum.accumulate(np.where(breaks, np.arange(len(block)), 0))
            finish = np.r_[np.flatnonzero(breaks)[1:], len(block)][np.cumsum(breaks) - 1]
            total = np.r_[0, np.cumsum(words)]
            here = np.arange(len(block))
            ends = np.searchsorted(total, total[here] + min_words)  # excluded
            starts = np.searchsorted(total, total[here + 1] - min_words, "right") - 1
            start = np.r_[here[ends <= finish], starts[starts >= begin]]
            end = np.r_[ends[ends <= finish], here[starts >= begin] + 1]
            start, end = np.unique(np.stack([start, end]), axis=1)
            size = end - start
            level = np.frexp(size)[1] - 1
            left, right = ranks[start, level], ranks[end - (1 << level), level]
            good = (left >= 0) & (right >= 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[good]) for x in (block[start, 0], block[start, 1], n[start], size, left, right)],
                ["doc", "copy", "start", "size", "left", "right"])

    ranks = [F.coalesce(f"r{level}", F.lit(-1)).alias(f"r{level}") for level in range(levels)]
    runs = (rows.select("doc", "copy", "n", "words", *ranks).repartition("doc", "copy")
            .sortWithinPartitions("doc", "copy", "n")
            .mapInArrow(windows, "doc long, copy long, start long, size long, left long, right long").checkpoint())
    first = (runs.groupBy("size", "left", "right")
             .agg(F.min(F.struct("doc", "copy", "start")).alias("first"), F.count(F.lit(1)).alias("copies"))
             .filter("copies > 1").drop("copies").checkpoint())  # stored, so that the join can split a frequent run
    own = (F.col("first.doc") == F.col("doc")) & (F.col("first.copy") == F.col("copy"))
    beyond = F.greatest("start", F.when(own, F.col("first.start") + F.col("size")).otherwise(F.col("start")))
    return (runs.join(first, ["size", "left", "right"])
            .filter(~(own & (F.col("first.start") == F.col("start"))))
            .select("doc", "copy", beyond.alias("start"), (F.col("start") + F.col("size") - 1).alias("end"))
            .filter("start <= end"))


def without_repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, any more columns) without later copies of repeated line runs.

    Adds ``lines_removed``. Texts without a repeated run stay as they are,
    null and blank ones too. A document that consists of later copies only
    keeps its row with an empty text.
    """
    doc, copy, runs, result = unused_names(docs, "doc", "copy", "runs", "cut")
    deleted = (repeated_runs(docs, min_words).groupBy(F.col("doc").alias(doc), F.col("copy").alias(copy))
               .agg(F.collect_set(F.struct("start", "end")).alias(runs)))

    @F.pandas_udf("struct<text:string,removed:int>")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        out = []
        for text, start, end in zip(texts, starts, ends):
            if start is None:
                out.append((text, 0))
                continue
            units = split_units(text)
            change = np.zeros(len(units) + 1, int)
            np.add.at(change, start, 1)
            np.add.at(change, np.asarray(end) + 1, -1)
            kept = np.cumsum(change[:-1]) == 0
            out.append(("\n".join(u for u, k in zip(units, kept) if k), int((~kept).sum())))
        return pd.DataFrame(out, columns=["text", "removed"])

    same = (F.expr(_DOC_ID) == F.col(doc)) & (F.expr(_TEXT_HASH) == F.col(copy))
    joined = docs.join(deleted, same, "left")
    joined = joined.withColumn(result, cut("text", f"{runs}.start", f"{runs}.end"))
    columns = [F.col(f"{result}.text").alias("text") if name == "text" else F.col(f"`{name}`") for name in docs.columns
               if name != "lines_removed"]
    return joined.select(*columns, F.col(f"{result}.removed").alias("lines_removed"))


def split_units(text: str) -> list[str]:
    """A text's lines, each with the blank lines after it and the first with those before it."""
    start = re.match(_BLANK_START, text)
    first, *others = re.split(_UNITS, text[start.end():] if start else text)
    return [start[0] + first if start else first, *others]
