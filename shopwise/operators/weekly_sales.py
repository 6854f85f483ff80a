"""Weekly sales: cleaning the raw table and comparing periods and segments.

``raw`` is the weekly_sales table (week_date as ``d/M/yy`` text, region,
platform, segment, customer_type, transactions, sales); ``ws`` is the output
of :func:`clean_weekly_sales`. Several raw rows may share a week and
dimension values; they are separate outlets and all count.

Scale notes. Cleaning is one projection with no shuffle. Every period
comparison is a single pass of conditional sums: Spark aggregates each task
to one row before a one-row shuffle, with no join and no sort. Comparisons
for several periods or pivots evaluate all windows in that same pass and
unpivot the one-row result afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwise.functions import (
    age_band, demographic, half_even_ratio, monday_week_number, parse_dmy_date, rounded_ratio,
    weekday_name,
)
from shopwise.sources.tables import preview

# The packaging change the comparisons are centred on, and the same calendar
# day of the two earlier years.
PIVOT = dt.date(2020, 6, 15)
PRIOR_PIVOTS = (dt.date(2018, 6, 15), dt.date(2019, 6, 15))
ALL_PIVOTS = PRIOR_PIVOTS + (PIVOT,)
PERIOD_WEEKS = (4, 12)
PLATFORMS = ("Retail", "Shopify")
DEMOGRAPHIC_CELLS = ("Couples", "Families")
DIMENSIONS = ("region", "platform", "age_band", "demographic", "customer_type")

CLEAN_COLUMNS = ["week_date", "week_number", "month_number", "calendar_year", "region", "platform",
                 "segment", "age_band", "demographic", "customer_type", "transactions", "sales",
                 "avg_transaction"]


def normalize_week_date(raw: DataFrame) -> DataFrame:
    """Replace the ``d/M/yy`` week_date text with a DATE (bad text becomes NULL)."""
    return raw.withColumn("week_date", parse_dmy_date(F.col("week_date")))


def add_week_number(df: DataFrame) -> DataFrame:
    """Add week_number: the Monday-based week of the calendar year, 0 to 53."""
    return df.withColumn("week_number", monday_week_number(F.col("week_date")))


def add_month_number(df: DataFrame) -> DataFrame:
    """Add month_number, 1 to 12."""
    return df.withColumn("month_number", F.month("week_date").cast("int"))


def add_calendar_year(df: DataFrame) -> DataFrame:
    """Add calendar_year."""
    return df.withColumn("calendar_year", F.year("week_date").cast("int"))


def add_age_band(df: DataFrame) -> DataFrame:
    """Add age_band from the segment code."""
    return df.withColumn("age_band", age_band(F.col("segment")))


def add_demographic(df: DataFrame) -> DataFrame:
    """Add demographic from the segment code."""
    return df.withColumn("demographic", demographic(F.col("segment")))


def add_avg_transaction(df: DataFrame) -> DataFrame:
    """Add avg_transaction: sales per transaction to 2 places, NULL without transactions."""
    return df.withColumn("avg_transaction", rounded_ratio("sales", "transactions", 2))


def clean_weekly_sales(raw: DataFrame) -> DataFrame:
    """Parse the week date, add calendar numbers, labels and the average transaction.

    One output row per input row. Bad week_date text becomes NULL (with NULL
    calendar numbers) and the row stays. Columns beyond the known ones pass
    through at the end. The steps chain into a single projection.
    """
    known = {"week_date", "region", "platform", "segment", "customer_type", "transactions", "sales"}
    extra = [c for c in raw.columns if c not in known]
    typed = raw.withColumns({"transactions": F.col("transactions").cast("int"),
                             "sales": F.col("sales").cast("bigint")})
    steps = (normalize_week_date, add_week_number, add_month_number, add_calendar_year,
             add_age_band, add_demographic, add_avg_transaction)
    out = typed
    for step in steps:
        out = out.transform(step)
    return out.select(*CLEAN_COLUMNS, *extra)


def dated(ws: DataFrame) -> DataFrame:
    """Cleaned rows whose week date parsed."""
    return ws.where(F.col("week_date").isNotNull())


def weekly_sales_preview(ws: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` cleaned rows in a total order, NULLs first."""
    order = ["week_date", "region", "platform", "segment", "customer_type", "transactions", "sales"]
    return preview(ws, [F.asc_nulls_first(c) for c in order], n).select(*CLEAN_COLUMNS)


def week_days(ws: DataFrame) -> DataFrame:
    """Distinct weekday names of the parsed week dates."""
    return dated(ws).select(weekday_name(F.col("week_date")).alias("week_day")).distinct()


def missing_weeks(ws: DataFrame, last: int = 52) -> DataFrame:
    """Week numbers 1..``last`` that no row has, in any year."""
    spark = ws.sparkSession
    weeks = ws.where(F.col("week_number").isNotNull()).select(F.col("week_number").alias("n")).distinct()
    numbers = spark.range(1, last + 1).select(F.col("id").cast("int").alias("n"))
    return numbers.join(weeks, "n", "left_anti")


def transactions_by_year(ws: DataFrame) -> DataFrame:
    """Sum of transactions per calendar year."""
    return dated(ws).groupBy("calendar_year").agg(F.sum("transactions").cast("bigint").alias("total"))


def sales_by_region_month(ws: DataFrame) -> DataFrame:
    """Sum of sales per region and month number, years pooled."""
    return dated(ws).groupBy("region", "month_number").agg(F.sum("sales").alias("total"))


def transactions_by_platform(ws: DataFrame) -> DataFrame:
    """Sum of transactions per platform, every row included."""
    return ws.groupBy("platform").agg(F.sum("transactions").cast("bigint").alias("total"))


def platform_share(ws: DataFrame, platforms=PLATFORMS, names=("Re", "Sh")) -> DataFrame:
    """Percent of each month's sales per platform, to 2 places."""
    sums = [F.sum(F.when(F.col("platform") == p, F.col("sales")).otherwise(0)).alias(f"_s{i}")
            for i, p in enumerate(platforms)]
    monthly = dated(ws).groupBy("calendar_year", "month_number").agg(
        *sums, F.sum("sales").alias("_all"))
    return monthly.select("calendar_year", "month_number",
                          *[rounded_ratio(f"_s{i}", "_all", 2, times=100).alias(name)
                            for i, name in enumerate(names)])


def demographic_share(ws: DataFrame) -> DataFrame:
    """Each demographic's fraction of its year's sales, to 4 places."""
    from pyspark.sql import Window

    groups = dated(ws).groupBy("calendar_year", "demographic").agg(F.sum("sales").alias("_s"))
    year_total = F.sum("_s").over(Window.partitionBy("calendar_year"))
    return groups.select("calendar_year", "demographic",
                         rounded_ratio(F.col("_s"), year_total, 4).alias("p"))


def segment_contribution(ws: DataFrame, platform: str = "Retail") -> DataFrame:
    """Sales per age band and demographic on one platform, with percent of its total."""
    groups = (ws.where(F.col("platform") == platform)
              .groupBy("age_band", "demographic").agg(F.sum("sales").alias("sum")))
    total = groups.agg(F.sum("sum")).scalar()
    return (groups.select("age_band", "demographic", "sum",
                          rounded_ratio(F.col("sum"), total, 4, times=100).alias("p"))
            .orderBy(F.desc("sum"), "age_band", "demographic"))


def transaction_size(ws: DataFrame) -> DataFrame:
    """Average transaction per year and platform: mean of row averages and ratio of sums."""
    hundredths = rounded_ratio("sales", "transactions", 0, times=100).cast("bigint")
    groups = dated(ws).groupBy("calendar_year", "platform").agg(
        F.sum(hundredths).alias("_h"), F.count(hundredths).alias("_n"),
        F.sum("sales").alias("_sales"), F.sum("transactions").alias("_txns"))
    return groups.select(
        "calendar_year", "platform",
        half_even_ratio(F.col("_h"), F.col("_n") * 100, 0).alias("avg_transaction_row"),
        rounded_ratio("_sales", "_txns", 0).alias("avg_transaction_group"))


def _window_sum(start: dt.date, end: dt.date, inclusive_end: bool, extra: Column | None = None):
    d = F.col("week_date")
    cond = (d >= F.lit(start)) & ((d <= F.lit(end)) if inclusive_end else (d < F.lit(end)))
    if extra is not None:
        cond = cond & extra
    return F.when(cond, F.col("sales")).otherwise(F.lit(0).cast("bigint"))


def _change_columns(before: str, after: str) -> list[Column]:
    # A period without rows sums to 0, also when the whole table is empty.
    b = F.coalesce(F.col(before), F.lit(0)).cast("bigint")
    a = F.coalesce(F.col(after), F.lit(0)).cast("bigint")
    return [b.alias("sales_before"), a.alias("sales_after"), (a - b).alias("sales_variance"),
            rounded_ratio(a - b, b, 2, times=100).alias("percentage")]


def before_after(ws: DataFrame, pivot: dt.date = PIVOT, days: int = 28) -> DataFrame:
    """Sales in ``[pivot - days, pivot]`` and ``[pivot, pivot + days]``; the pivot is in both."""
    lo, hi = pivot - dt.timedelta(days=days), pivot + dt.timedelta(days=days)
    totals = ws.agg(F.sum(_window_sum(lo, pivot, True)).alias("_b"),
                    F.sum(_window_sum(pivot, hi, True)).alias("_a"))
    return totals.select(*_change_columns("_b", "_a"))


def prior_years(ws: DataFrame, pivots=PRIOR_PIVOTS, days: int = 28) -> DataFrame:
    """:func:`before_after` per calendar year of the rows, summed over ``pivots``.

    Only the pivots' years are returned.
    """
    before = after = None
    year = F.col("calendar_year")
    for p in pivots:
        lo, hi = p - dt.timedelta(days=days), p + dt.timedelta(days=days)
        b, a = _window_sum(lo, p, True), _window_sum(p, hi, True)
        before = b if before is None else before + b
        after = a if after is None else after + a
    years = sorted({p.year for p in pivots})
    totals = (ws.where(year.isin(years)).groupBy("calendar_year")
              .agg(F.sum(before).alias("_b"), F.sum(after).alias("_a")))
    return totals.select("calendar_year", *_change_columns("_b", "_a"))


def _disjoint_sums(pivot: dt.date, weeks: int, extra: Column | None = None):
    span = dt.timedelta(days=7 * weeks)
    return (F.sum(_window_sum(pivot - span, pivot, False, extra)),
            F.sum(_window_sum(pivot, pivot + span, False, extra)))


def before_after_disjoint(ws: DataFrame, pivot: dt.date = PIVOT, weeks=PERIOD_WEEKS) -> DataFrame:
    """Half-open periods ``[pivot - 7N, pivot)`` and ``[pivot, pivot + 7N)``, one row per N."""
    aggs, rows = [], []
    for i, n in enumerate(weeks):
        b, a = _disjoint_sums(pivot, n)
        aggs += [b.alias(f"_b{i}"), a.alias(f"_a{i}")]
        rows.append(F.struct(F.lit(n).cast("int").alias("weeks"),
                             F.col(f"_b{i}").alias("_b"), F.col(f"_a{i}").alias("_a")))
    periods = ws.agg(*aggs).select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
    return periods.select("weeks", *_change_columns("_b", "_a"))


def before_after_by_year(ws: DataFrame, pivots=ALL_PIVOTS, weeks=PERIOD_WEEKS) -> DataFrame:
    """The half-open comparison around each pivot for each N, over rows of any year."""
    aggs, rows = [], []
    for i, p in enumerate(pivots):
        for j, n in enumerate(weeks):
            b, a = _disjoint_sums(p, n)
            aggs += [b.alias(f"_b{i}_{j}"), a.alias(f"_a{i}_{j}")]
            rows.append(F.struct(F.lit(p.year).cast("int").alias("calendar_year"),
                                 F.lit(n).cast("int").alias("weeks"),
                                 F.col(f"_b{i}_{j}").alias("_b"), F.col(f"_a{i}_{j}").alias("_a")))
    periods = ws.agg(*aggs).select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
    return periods.select("calendar_year", "weeks", *_change_columns("_b", "_a"))


def before_after_by_dimension(ws: DataFrame, pivot: dt.date = PIVOT, weeks: int = 12,
                              dimensions=DIMENSIONS) -> DataFrame:
    """Half-open before/after change for every value of every business dimension.

    Rows in either period are first summed per combination of all the
    dimensions (a partial aggregation); only those few rows are then
    unpivoted into (dimension, value) and summed again.
    """
    span = dt.timedelta(days=7 * weeks)
    d = F.col("week_date")
    in_range = (d >= F.lit(pivot - span)) & (d < F.lit(pivot + span))
    by_all = (ws.where(in_range).groupBy(*dimensions).agg(
        F.sum(F.when(d < F.lit(pivot), F.col("sales")).otherwise(0)).alias("_b"),
        F.sum(F.when(d >= F.lit(pivot), F.col("sales")).otherwise(0)).alias("_a")))
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(name).cast("string").alias("value"))
                      for name in dimensions])
    long = by_all.select(F.explode(pairs).alias("_d"), "_b", "_a").select("_d.*", "_b", "_a")
    totals = long.groupBy("dimension", "value").agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a"))
    return totals.select("dimension", "value", *_change_columns("_b", "_a"))


def demographic_share_of_total(ws: DataFrame) -> DataFrame:
    """Each (year, demographic)'s fraction of all dated sales, to 4 places."""
    groups = dated(ws).groupBy("calendar_year", "demographic").agg(F.sum("sales").alias("_s"))
    total = groups.agg(F.sum("_s")).scalar()
    return groups.select("calendar_year", "demographic", rounded_ratio(F.col("_s"), total, 4).alias("s"))


def platform_totals_by_year(ws: DataFrame, platforms=PLATFORMS,
                            cells=DEMOGRAPHIC_CELLS) -> DataFrame:
    """Per year, each platform's sales rebuilt from its demographic cells.

    A cell without rows is NULL, and so is any total that needs it.
    """
    aggs = []
    for p in platforms:
        for c in cells:
            cond = (F.col("platform") == p) & (F.col("demographic") == c)
            aggs.append(F.sum(F.when(cond, F.col("sales"))).alias(f"_{p}_{c}"))
    cells_df = dated(ws).groupBy("calendar_year").agg(*aggs)
    totals = []
    for p in platforms:
        total = None
        for c in cells:
            total = F.col(f"_{p}_{c}") if total is None else total + F.col(f"_{p}_{c}")
        totals.append(total.cast("bigint").alias(p.lower()))
    return cells_df.select("calendar_year", *totals)


def share_of_total(df: DataFrame, keys: list, value: str, name: str = "s",
                   places: int = 4) -> DataFrame:
    """Each group's fraction of the grand total of ``value``."""
    groups = df.groupBy(*keys).agg(F.sum(value).alias("_v"))
    total = groups.agg(F.sum("_v")).scalar()
    return groups.select(*keys, rounded_ratio(F.col("_v"), total, places).alias(name))


def combine_measures(df: DataFrame, key: str, groups: dict) -> DataFrame:
    """Row-wise sums of column groups on a table with one row per key; NULL propagates."""
    outs = []
    for name, columns in groups.items():
        total = None
        for c in columns:
            total = F.col(c) if total is None else total + F.col(c)
        outs.append(total.alias(name))
    return df.select(key, *outs)

