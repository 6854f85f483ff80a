"""Counterfactual weekly sales: what the weeks after a change would have sold without it.

For every region and platform, the forecast for a week on or after the pivot
is the sales of the same week number one year earlier, scaled by the
region-platform's year-over-year growth over the weeks before the pivot
(same week numbers in both years). This seasonal-naive-with-drift model keeps
each series' seasonality and level, and it only looks at weeks before the
pivot, so the change under study cannot leak into its own baseline.

Scale notes. Everything is grouped aggregation over (region, platform,
year, week) followed by joins between these small aggregates; no raw row is
joined or sorted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwise.functions import rounded_ratio

SERIES = ["region", "platform"]


def weekly_series(ws: DataFrame) -> DataFrame:
    """Sales per series, calendar year and week number, over dated rows."""
    return (ws.where(F.col("week_date").isNotNull())
            .groupBy(*SERIES, "calendar_year", "week_number")
            .agg(F.min("week_date").alias("week_date"), F.sum("sales").alias("sales")))


def weekly_sales_forecast(ws: DataFrame, pivot: dt.date = dt.date(2020, 6, 15)) -> DataFrame:
    """Forecast and actual sales per series for the pivot year's weeks from the pivot on.

    Columns: region, platform, week_date, week_number, actual_sales,
    forecast_sales, growth (the year-over-year factor used), difference and
    pct_difference (actual against forecast, in percent, 2 places). Every
    series has a row for every week, with NULL actuals where it sold nothing.
    Without sales a year earlier the forecast is the series' mean week before
    the pivot; a series without any earlier sales has forecast 0.
    """
    series = weekly_series(ws)
    year = pivot.year
    this_year = series.where(F.col("calendar_year") == year)
    last_year = series.where(F.col("calendar_year") == year - 1).select(
        *SERIES, "week_number", F.date_add("week_date", 364).alias("_date"), F.col("sales").alias("last_sales"))
    before = this_year.where(F.col("week_date") < F.lit(pivot)).join(last_year, [*SERIES, "week_number"], "left")
    growth = before.groupBy(*SERIES).agg(
        F.try_divide(F.sum(F.when(F.col("last_sales").isNotNull(), F.col("sales"))), F.sum("last_sales"))
        .alias("growth"),
        F.avg("sales").alias("level"))
    # The horizon: every week from the pivot on that either year has, for every series.
    weeks = (this_year.select("week_number", "week_date").unionByName(
        last_year.select("week_number", F.col("_date").alias("week_date")))
        .where(F.col("week_date") >= F.lit(pivot)).groupBy("week_number").agg(F.min("week_date").alias("week_date")))
    listed = weeks.agg(F.collect_list(F.struct("week_number", "week_date"))).scalar()
    horizon = series.select(*SERIES).distinct().select(*SERIES, F.inline(listed))
    after = (horizon.join(growth, SERIES, "left")
             .join(last_year.drop("_date"), [*SERIES, "week_number"], "left")
             .join(this_year.select(*SERIES, "week_number", "sales"), [*SERIES, "week_number"], "left"))
    forecast = F.round(F.coalesce(F.col("last_sales") * F.col("growth"), "level", "last_sales", F.lit(0))).cast("bigint")
    return after.select(
        *SERIES, "week_date", "week_number",
        F.col("sales").alias("actual_sales"),
        forecast.alias("forecast_sales"),
        F.round("growth", 4).alias("growth"),
        (F.col("sales") - forecast).alias("difference"),
        rounded_ratio(F.col("sales") - forecast, forecast, 2, times=100).alias("pct_difference"))


def weekly_sales_yoy(ws: DataFrame) -> DataFrame:
    """Each series' weekly sales against the same week number one year earlier.

    One row per (region, platform, calendar_year, week_number) with dated
    rows: sales, last_year_sales (NULL when that week has no rows a year
    earlier) and change_pct, the change in percent to 2 places (NULL without
    last year's sales or when they are 0).
    """
    series = weekly_series(ws)
    last = series.select(*SERIES, (F.col("calendar_year") + 1).alias("calendar_year"), "week_number",
                         F.col("sales").alias("last_year_sales"))
    both = series.join(last, [*SERIES, "calendar_year", "week_number"], "left")
    return both.select(
        *SERIES, F.col("calendar_year").cast("int").alias("calendar_year"), "week_number",
        F.col("sales").cast("bigint").alias("sales"),
        F.col("last_year_sales").cast("bigint").alias("last_year_sales"),
        rounded_ratio(F.col("sales") - F.col("last_year_sales"), F.col("last_year_sales"), 2, times=100)
        .alias("change_pct"))
