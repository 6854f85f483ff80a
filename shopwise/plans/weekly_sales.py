"""Weekly sales jobs over the tables of a folder, each with a DuckDB statement of its result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopwise.operators import forecast
from shopwise.operators import weekly_sales as ops
from shopwise.plans.sqltext import half_even_sql, round_sql
from shopwise.session import warehouse_root
from shopwise.sources import read_tables, replace_table

# Database holding the stored weekly sales tables.
DATABASE = "sales"

# Cleaned weekly sales. The week number is worked out from day counts (the
# weekday of 1 January decides whether the first partial week is week 1 or
# week 0), independently of the ISO-week expression the Spark job uses.
_CLEAN_CTE = r"""c AS (
  SELECT *,
    CASE WHEN regexp_full_match(week_date, '\d{1,2}/\d{1,2}/\d{2}') THEN
      TRY_CAST(printf('%04d-%02d-%02d',
        TRY_CAST(split_part(week_date, '/', 3) AS INTEGER)
          + CASE WHEN TRY_CAST(split_part(week_date, '/', 3) AS INTEGER) < 70 THEN 2000 ELSE 1900 END,
        TRY_CAST(split_part(week_date, '/', 2) AS INTEGER),
        TRY_CAST(split_part(week_date, '/', 1) AS INTEGER)) AS DATE) END AS d
  FROM weekly_sales),
ws AS (
  SELECT d AS week_date,
    CAST((dayofyear(d) - 1 + isodow(make_date(year(d), 1, 1)) - 1) // 7
         + CASE WHEN isodow(make_date(year(d), 1, 1)) <= 4 THEN 1 ELSE 0 END AS INTEGER) AS week_number,
    CAST(month(d) AS INTEGER) AS month_number,
    CAST(year(d) AS INTEGER) AS calendar_year,
    region, platform, segment,
    CASE substr(segment, 2) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged'
      WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'Unknown' END AS age_band,
    CASE substr(segment, 1, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families'
      ELSE 'Unknown' END AS demographic,
    customer_type, transactions, sales,
    AVG_TRANSACTION AS avg_transaction
  FROM c)""".replace("AVG_TRANSACTION", round_sql("sales", "transactions", 2))

_WS = f"WITH {_CLEAN_CTE}"


def _d(day: dt.date) -> str:
    return f"DATE '{day.isoformat()}'"


def _change_sql(b: str, a: str) -> str:
    return (f"CAST({b} AS BIGINT) AS sales_before, CAST({a} AS BIGINT) AS sales_after, "
            f"CAST({a} - {b} AS BIGINT) AS sales_variance, "
            f"{round_sql(f'{a} - {b}', b, 2, 100)} AS percentage")


def _sum_between(lo: str, hi: str, hi_inclusive: bool = True) -> str:
    upper = f"week_date <= {hi}" if hi_inclusive else f"week_date < {hi}"
    return f"COALESCE(SUM(CASE WHEN week_date >= {lo} AND {upper} THEN sales ELSE 0 END), 0)"


CLEAN_WEEKLY_SALES_SQL = f"{_WS} SELECT * FROM ws"

WEEKLY_SALES_PREVIEW_SQL = f"""{_WS}
SELECT * FROM ws
ORDER BY week_date NULLS FIRST, region NULLS FIRST, platform NULLS FIRST, segment NULLS FIRST,
         customer_type NULLS FIRST, transactions NULLS FIRST, sales NULLS FIRST
LIMIT 5"""

WEEK_DAYS_SQL = f"{_WS} SELECT DISTINCT dayname(week_date) AS week_day FROM ws WHERE week_date IS NOT NULL"

MISSING_WEEKS_SQL = f"""{_WS}
SELECT CAST(n AS INTEGER) AS n FROM range(1, 53) t(n)
WHERE n NOT IN (SELECT week_number FROM ws WHERE week_number IS NOT NULL)"""

TRANSACTIONS_BY_YEAR_SQL = f"""{_WS}
SELECT calendar_year, CAST(SUM(transactions) AS BIGINT) AS total FROM ws
WHERE week_date IS NOT NULL GROUP BY calendar_year"""

SALES_BY_REGION_MONTH_SQL = f"""{_WS}
SELECT region, month_number, CAST(SUM(sales) AS BIGINT) AS total FROM ws
WHERE week_date IS NOT NULL GROUP BY region, month_number"""

TRANSACTIONS_BY_PLATFORM_SQL = """
SELECT platform, CAST(SUM(transactions) AS BIGINT) AS total FROM weekly_sales GROUP BY platform"""

_RETAIL = "SUM(CASE WHEN platform = 'Retail' THEN sales ELSE 0 END)"
_SHOPIFY = "SUM(CASE WHEN platform = 'Shopify' THEN sales ELSE 0 END)"
PLATFORM_SHARE_SQL = f"""{_WS}
SELECT calendar_year, month_number,
       {round_sql(_RETAIL, 'SUM(sales)', 2, 100)} AS "Re",
       {round_sql(_SHOPIFY, 'SUM(sales)', 2, 100)} AS "Sh"
FROM ws WHERE week_date IS NOT NULL GROUP BY calendar_year, month_number"""

_DEMO_GROUPS = """g AS (SELECT calendar_year, demographic, SUM(sales) AS s FROM ws
  WHERE week_date IS NOT NULL GROUP BY calendar_year, demographic)"""

DEMOGRAPHIC_SHARE_SQL = f"""{_WS}, {_DEMO_GROUPS}
SELECT calendar_year, demographic,
       {round_sql('s', 'SUM(s) OVER (PARTITION BY calendar_year)', 4)} AS p FROM g"""

DEMOGRAPHIC_SHARE_OF_TOTAL_SQL = f"""{_WS}, {_DEMO_GROUPS}
SELECT calendar_year, demographic, {round_sql('s', '(SELECT SUM(s) FROM g)', 4)} AS s FROM g"""

SEGMENT_CONTRIBUTION_SQL = f"""{_WS},
g AS (SELECT age_band, demographic, SUM(sales) AS total FROM ws
      WHERE platform = 'Retail' GROUP BY age_band, demographic)
SELECT age_band, demographic, CAST(total AS BIGINT) AS "sum",
       {round_sql('total', '(SELECT SUM(total) FROM g)', 4, 100)} AS p
FROM g ORDER BY total DESC"""

TRANSACTION_SIZE_SQL = f"""{_WS},
r AS (SELECT *, CAST({round_sql('sales', 'transactions', 0, 100)} AS BIGINT) AS h
      FROM ws WHERE week_date IS NOT NULL)
SELECT calendar_year, platform,
       {half_even_sql('SUM(h)', 'COUNT(h) * 100')} AS avg_transaction_row,
       {round_sql('SUM(sales)', 'SUM(transactions)', 0)} AS avg_transaction_group
FROM r GROUP BY calendar_year, platform"""


def _before_after_sql(days: int) -> str:
    p = _d(ops.PIVOT)
    b = _sum_between(f"{p} - {days}", p)
    a = _sum_between(p, f"{p} + {days}")
    return f"""{_WS}, t AS (SELECT {b} AS b, {a} AS a FROM ws)
SELECT {_change_sql('b', 'a')} FROM t"""


BEFORE_AFTER_4W_SQL = _before_after_sql(28)
BEFORE_AFTER_12W_SQL = _before_after_sql(84)


def _prior_years_sql(days: int) -> str:
    b = " + ".join(_sum_between(f"{_d(p)} - {days}", _d(p)) for p in ops.PRIOR_PIVOTS)
    a = " + ".join(_sum_between(_d(p), f"{_d(p)} + {days}") for p in ops.PRIOR_PIVOTS)
    years = ", ".join(str(p.year) for p in ops.PRIOR_PIVOTS)
    return f"""{_WS}, t AS (
  SELECT calendar_year, {b} AS b, {a} AS a FROM ws
  WHERE calendar_year IN ({years}) GROUP BY calendar_year)
SELECT calendar_year, {_change_sql('b', 'a')} FROM t"""


PRIOR_YEARS_4W_SQL = _prior_years_sql(28)
PRIOR_YEARS_12W_SQL = _prior_years_sql(84)


def _disjoint_select(pivot: dt.date, weeks: int, lead: str) -> str:
    p = _d(pivot)
    b = _sum_between(f"{p} - {7 * weeks}", p, hi_inclusive=False)
    a = _sum_between(p, f"{p} + {7 * weeks}", hi_inclusive=False)
    return f"SELECT {lead}, {b} AS b, {a} AS a FROM ws"


BEFORE_AFTER_DISJOINT_SQL = f"""{_WS}, t AS (
{' UNION ALL '.join(_disjoint_select(ops.PIVOT, n, f'CAST({n} AS INTEGER) AS weeks') for n in ops.PERIOD_WEEKS)})
SELECT weeks, {_change_sql('b', 'a')} FROM t"""

BEFORE_AFTER_BY_YEAR_SQL = f"""{_WS}, t AS (
{' UNION ALL '.join(_disjoint_select(p, n, f'CAST({p.year} AS INTEGER) AS calendar_year, CAST({n} AS INTEGER) AS weeks') for p in ops.ALL_PIVOTS for n in ops.PERIOD_WEEKS)})
SELECT calendar_year, weeks, {_change_sql('b', 'a')} FROM t"""


def _by_dimension_sql() -> str:
    p = _d(ops.PIVOT)
    window = f"week_date >= {p} - 84 AND week_date < {p} + 84"
    parts = [f"""SELECT '{dim}' AS dimension, CAST({dim} AS VARCHAR) AS value,
    SUM(CASE WHEN week_date < {p} THEN sales ELSE 0 END) AS b,
    SUM(CASE WHEN week_date >= {p} THEN sales ELSE 0 END) AS a
  FROM ws WHERE {window} GROUP BY {dim}""" for dim in ops.DIMENSIONS]
    return f"""{_WS}, t AS ({' UNION ALL '.join(parts)})
SELECT dimension, value, {_change_sql('b', 'a')} FROM t"""


BEFORE_AFTER_BY_DIMENSION_SQL = _by_dimension_sql()


def _cell(platform: str, demo: str) -> str:
    return f"SUM(CASE WHEN platform = '{platform}' AND demographic = '{demo}' THEN sales END)"


PLATFORM_TOTALS_BY_YEAR_SQL = f"""{_WS}
SELECT calendar_year,
       CAST({_cell('Retail', 'Couples')} + {_cell('Retail', 'Families')} AS BIGINT) AS retail,
       CAST({_cell('Shopify', 'Couples')} + {_cell('Shopify', 'Families')} AS BIGINT) AS shopify
FROM ws WHERE week_date IS NOT NULL GROUP BY calendar_year"""


WEEKLY_SALES_YOY_SQL = f"""{_WS},
s AS (SELECT region, platform, calendar_year, week_number, SUM(sales) AS sales FROM ws
      WHERE week_date IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT s.region, s.platform, s.calendar_year, s.week_number, CAST(s.sales AS BIGINT) AS sales,
       CAST(p.sales AS BIGINT) AS last_year_sales,
       {round_sql('s.sales - p.sales', 'p.sales', 2, 100)} AS change_pct
FROM s LEFT JOIN s p ON p.region = s.region AND p.platform = s.platform
  AND p.calendar_year = s.calendar_year - 1 AND p.week_number = s.week_number"""


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned weekly sales of ``folder`` (lazy; a projection of the raw table)."""
    (raw,) = read_tables(spark, folder, "weekly_sales")
    return ops.clean_weekly_sales(raw)


def clean_weekly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw weekly sales and store them as table ``clean_weekly_sales``."""
    location = f"{warehouse_root(spark)}/{DATABASE}.db/clean_weekly_sales"
    return replace_table(cleaned(spark, folder), "clean_weekly_sales", DATABASE, location)


def weekly_sales_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First five cleaned rows in a fixed total order."""
    return ops.weekly_sales_preview(cleaned(spark, folder), 5)


def week_days(spark: SparkSession, folder: str) -> DataFrame:
    """Weekdays the week dates fall on."""
    return ops.week_days(cleaned(spark, folder))


def missing_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Week numbers 1 to 52 without sales rows."""
    return ops.missing_weeks(cleaned(spark, folder), 52)


def transactions_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per calendar year."""
    return ops.transactions_by_year(cleaned(spark, folder))


def sales_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per region and month number."""
    return ops.sales_by_region_month(cleaned(spark, folder))


def transactions_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per platform."""
    return ops.transactions_by_platform(cleaned(spark, folder))


def platform_share(spark: SparkSession, folder: str) -> DataFrame:
    """Retail and Shopify percent of each month's sales."""
    return ops.platform_share(cleaned(spark, folder))


def demographic_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each demographic's fraction of its year's sales."""
    return ops.demographic_share(cleaned(spark, folder))


def segment_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Age band and demographic contributions to Retail sales."""
    return ops.segment_contribution(cleaned(spark, folder), "Retail")


def transaction_size(spark: SparkSession, folder: str) -> DataFrame:
    """Average transaction per year and platform, two ways."""
    return ops.transaction_size(cleaned(spark, folder))


def before_after_4w(spark: SparkSession, folder: str) -> DataFrame:
    """Four weeks around 2020-06-15, pivot week in both periods."""
    return ops.before_after(cleaned(spark, folder), ops.PIVOT, 28)


def before_after_12w(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve weeks around 2020-06-15, pivot week in both periods."""
    return ops.before_after(cleaned(spark, folder), ops.PIVOT, 84)


def prior_years_4w(spark: SparkSession, folder: str) -> DataFrame:
    """The four-week comparison around 15 June of 2018 and 2019."""
    return ops.prior_years(cleaned(spark, folder), ops.PRIOR_PIVOTS, 28)


def prior_years_12w(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve-week comparison around 15 June of 2018 and 2019."""
    return ops.prior_years(cleaned(spark, folder), ops.PRIOR_PIVOTS, 84)


def before_after_disjoint(spark: SparkSession, folder: str) -> DataFrame:
    """Half-open 4 and 12 week comparison around 2020-06-15."""
    return ops.before_after_disjoint(cleaned(spark, folder), ops.PIVOT, ops.PERIOD_WEEKS)


def before_after_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Half-open comparisons around 15 June of 2018, 2019 and 2020."""
    return ops.before_after_by_year(cleaned(spark, folder), ops.ALL_PIVOTS, ops.PERIOD_WEEKS)


def before_after_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-week change around 2020-06-15 per value of each business dimension."""
    return ops.before_after_by_dimension(cleaned(spark, folder), ops.PIVOT, 12)


def demographic_share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each year and demographic's fraction of all sales."""
    return ops.demographic_share_of_total(cleaned(spark, folder))


def platform_totals_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Retail and Shopify totals per year rebuilt from demographic cells."""
    return ops.platform_totals_by_year(cleaned(spark, folder))


def weekly_sales_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sales per region and platform against the same week a year earlier."""
    return forecast.weekly_sales_yoy(cleaned(spark, folder))
