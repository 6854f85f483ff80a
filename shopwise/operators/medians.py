"""Exact medians and other order statistics of groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STEP = 16  # bits settled in each pass


def values_at_ranks(rows: DataFrame, key: str, value: str, ranks: Column) -> DataFrame:
    """The values at some ranks of every ``key``, NULL included.

    ``value`` holds whole numbers from 0 on, not NULL. ``ranks`` is an array of
    ranks from 1 on, computed from ``n``, the rows of the group. Returns
    ``key``, ``place`` (in the array) and ``value``. Each pass counts values by their
    next 16 bits and keeps the range that holds the rank, so a task sees at
    most 65,536 counts of a group, however many rows it has. ``rows`` are read
    once per pass: store them first if they are costly.
    """
    count = F.count(F.lit(1))
    wanted = (rows.groupBy(key).agg(count.alias("n"))
              .select(F.col(key).alias("_key"), F.posexplode(ranks).alias("place", "rank"),
                      F.lit(0).cast("bigint").alias("range")))
    running = Window.partitionBy("_key", "place").orderBy("next")
    for shift in range(64 - _STEP, -1, -_STEP):
        settled = F.shiftright(value, shift + _STEP) if shift + _STEP < 64 else F.lit(0)
        counts = (rows.join(wanted, F.col(key).eqNullSafe(F.col("_key")) & (settled == F.col("range")))
                  .groupBy("_key", "place", "rank", F.shiftright(value, shift).alias("next")).agg(count.alias("n"))
                  .withColumn("below", F.sum("n").over(running) - F.col("n")))
        wanted = (counts.where((F.col("below") < F.col("rank")) & (F.col("below") + F.col("n") >= F.col("rank")))
                  .select("_key", "place", (F.col("rank") - F.col("below")).alias("rank"), F.col("next").alias("range")))
    return wanted.select(F.col("_key").alias(key), "place", F.col("range").alias("value"))


def exact_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` and ``median``, the middle value or the mean of the middle two; see :func:`values_at_ranks`."""
    middle = F.array(F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1)
    return values_at_ranks(rows, key, value, middle).groupBy(key).agg(F.avg("value").alias("median"))
