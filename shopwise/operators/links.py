"""Checks of the links between tables: values that are missing, or unknown in the table they lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_values(table: DataFrame, links: dict[str, DataFrame]) -> DataFrame:
    """How often each value of the linking columns occurs, and whether it is known.

    ``links`` maps columns of ``table`` to the tables whose column of the same
    name they lead to. All columns are counted in one pass; a value that fills
    much of the table shrinks to one row per task before any shuffle. Returns
    ``column_name``, ``value`` (as text), ``n`` and ``known``.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in links])
    counts = table.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    known = None
    for column, target in links.items():
        values = target.select(F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value"))
        known = values if known is None else known.union(values)
    known = known.distinct().withColumn("known", F.lit(True))
    return (counts.join(known, ["column_name", "value"], "left")
            .withColumn("known", F.coalesce("known", F.lit(False))))


def link_report(values: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per linking column, from its :func:`link_values`: rows, and those without or with an unknown value."""
    unmatched = ~F.col("known") & F.col("value").isNotNull()
    totals = values.groupBy("column_name").agg(
        F.sum("n").alias("total_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_rows"),
        F.sum(F.when(unmatched, F.col("n"))).alias("unmatched_rows"), F.count_if(unmatched).alias("unmatched_values"))
    every = values.sparkSession.createDataFrame([(table_name, c) for c in columns], "table_name string, column_name string")
    return every.join(totals, "column_name", "left").select(
        "table_name", "column_name", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in
                                       ("total_rows", "null_rows", "unmatched_rows", "unmatched_values")])


def broken_rows(table: DataFrame, values: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``table`` with a missing or unknown value in one of ``columns``, unchanged, repeats kept.

    Each column is joined with its unknown values only: usually few, so that
    Spark broadcasts them and leaves the table where it is.
    """
    broken, rows = F.lit(False), table
    for number, column in enumerate(columns):
        mark, value = f"_unknown_{number}", f"_value_{number}"
        unknown = (values.where((F.col("column_name") == column) & F.col("value").isNotNull() & ~F.col("known"))
                   .select(F.col("value").alias(value), F.lit(True).alias(mark)))
        rows = rows.join(unknown, F.col(column).cast("string") == F.col(value), "left")
        broken = broken | F.col(column).isNull() | F.col(mark).isNotNull()
    return rows.where(broken).select(*table.columns)
