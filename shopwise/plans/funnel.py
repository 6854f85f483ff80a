"""Funnel jobs over the tables of a folder, each with a DuckDB statement of its result.

The leader and rate reports read the product funnel: categorised pages with
all four counts above zero, the table that :func:`build_product_funnel`
stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwise.operators import funnel as ops
from shopwise.plans.clickstream import enriched
from shopwise.plans.sqltext import ENRICHED_EVENTS_CTE as _E
from shopwise.plans.sqltext import PURCHASING_VISITS_CTE as _B
from shopwise.plans.sqltext import round_sql
from shopwise.session import warehouse_root
from shopwise.sources import read_tables, replace_table

# Database holding the stored clickstream reports.
DATABASE = "clickstream"

_NON_PRODUCT = "('Home Page', 'All Products', 'Checkout')"

_ADD = "event_name = 'Add to Cart'"
_MEASURES = f"""
    COUNT(*) FILTER (WHERE event_name = 'Page View') AS viewed,
    COUNT(*) FILTER (WHERE {_ADD}) AS cart_adds,
    COUNT(*) FILTER (WHERE {_ADD} AND visit_id IS NOT NULL
                     AND visit_id NOT IN (SELECT visit_id FROM b)) AS abandoned,
    COUNT(*) FILTER (WHERE {_ADD} AND visit_id IN (SELECT visit_id FROM b)) AS purchased"""
_ALL_POSITIVE = "viewed > 0 AND cart_adds > 0 AND abandoned > 0 AND purchased > 0"

# Funnel counts per categorised page, and the kept product funnel.
_COUNTS_CTE = f"""c AS (
  SELECT page_name, product_category, {_MEASURES}
  FROM e WHERE product_category IS NOT NULL GROUP BY page_name, product_category)"""
_FUNNEL = f"WITH {_E}, {_B}, {_COUNTS_CTE}, f AS (SELECT * FROM c WHERE {_ALL_POSITIVE})"
_COMPLETE = f"""WITH {_E}, {_B}, {_COUNTS_CTE},
f AS (
  SELECT p.page_name, p.product_category,
         CAST(coalesce(c.viewed, 0) AS BIGINT) AS viewed,
         CAST(coalesce(c.cart_adds, 0) AS BIGINT) AS cart_adds,
         CAST(coalesce(c.abandoned, 0) AS BIGINT) AS abandoned,
         CAST(coalesce(c.purchased, 0) AS BIGINT) AS purchased
  FROM page_hierarchy p
  LEFT JOIN c ON p.page_name = c.page_name AND p.product_category = c.product_category
  WHERE p.product_category IS NOT NULL)"""

PRODUCT_VIEWS_SQL = f"""
WITH {_E}
SELECT page_name, product_category, COUNT(*) AS viewed FROM e
WHERE event_name = 'Page View' AND product_category IS NOT NULL
GROUP BY page_name, product_category"""

PRODUCT_CART_ADDS_SQL = f"""
WITH {_E}
SELECT page_name, product_category, COUNT(*) AS cart_adds FROM e
WHERE event_name = 'Add to Cart' AND product_category IS NOT NULL
GROUP BY page_name, product_category"""

PRODUCT_ABANDONED_SQL = f"""
WITH {_E}, {_B}
SELECT page_name, COUNT(*) AS abandoned FROM e
WHERE {_ADD} AND visit_id IS NOT NULL AND visit_id NOT IN (SELECT visit_id FROM b)
  AND page_name NOT IN {_NON_PRODUCT}
GROUP BY page_name"""

PRODUCT_PURCHASED_SQL = f"""
WITH {_E}, {_B}
SELECT page_name, COUNT(*) AS purchased FROM e
WHERE {_ADD} AND visit_id IN (SELECT visit_id FROM b) AND page_name NOT IN {_NON_PRODUCT}
GROUP BY page_name"""

BUILD_PRODUCT_FUNNEL_SQL = f"{_FUNNEL} SELECT * FROM f"

PRODUCT_FUNNEL_COMPLETE_SQL = f"{_COMPLETE} SELECT * FROM f"

BUILD_CATEGORY_FUNNEL_SQL = f"""
WITH {_E}, {_B},
g AS (SELECT product_category, {_MEASURES}
      FROM e WHERE product_category IS NOT NULL GROUP BY product_category)
SELECT * FROM g WHERE {_ALL_POSITIVE}"""

MONTHLY_PRODUCT_FUNNEL_SQL = f"""
WITH {_E}, {_B}
SELECT CAST(date_trunc('month', event_time) AS DATE) AS month_start,
       page_name, product_category, {_MEASURES}
FROM e WHERE product_category IS NOT NULL
GROUP BY 1, 2, 3
HAVING viewed > 0 OR cart_adds > 0"""

MOST_VIEWED_SQL = f"{_FUNNEL} SELECT page_name FROM f ORDER BY viewed DESC, page_name LIMIT 1"
MOST_ADDED_SQL = f"{_FUNNEL} SELECT page_name FROM f ORDER BY cart_adds DESC, page_name LIMIT 1"
MOST_PURCHASED_SQL = f"{_FUNNEL} SELECT page_name FROM f ORDER BY purchased DESC, page_name LIMIT 1"
MOST_ABANDONED_SQL = f"{_FUNNEL} SELECT page_name FROM f ORDER BY abandoned DESC, page_name LIMIT 1"

BEST_VIEW_TO_PURCHASE_SQL = f"""{_FUNNEL}
SELECT page_name, {round_sql('purchased', 'viewed', 2, 100)} AS p FROM f
ORDER BY p DESC, page_name LIMIT 1"""


def _mean_rate_sql(num: str, den: str, name: str) -> str:
    hundredths = f"CAST({round_sql(num, den, 0, 10000)} AS BIGINT)"
    return f"""{_FUNNEL}, r AS (SELECT {hundredths} AS h FROM f)
SELECT {round_sql('SUM(h)', 'COUNT(h) * 100', 2)} AS {name} FROM r"""


AVG_VIEW_TO_CART_SQL = _mean_rate_sql("cart_adds", "viewed", "avg_view_to_cart_add")
AVG_CART_TO_PURCHASE_SQL = _mean_rate_sql("purchased", "cart_adds", "avg_cart_add_to_purchase")

HIGHEST_ABANDON_RATE_SQL = f"""{_COMPLETE}
SELECT page_name, {round_sql('abandoned', 'cart_adds', 2, 100)} AS p FROM f
WHERE cart_adds > 0 ORDER BY p DESC, page_name LIMIT 1"""


def product_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """The product funnel (all four counts above zero), computed lazily."""
    return ops.product_funnel(enriched(spark, folder))


def product_funnel_complete(spark: SparkSession, folder: str) -> DataFrame:
    """The funnel for every categorised page, zeros kept."""
    (page_hierarchy,) = read_tables(spark, folder, "page_hierarchy")
    return ops.product_funnel_complete(enriched(spark, folder), page_hierarchy)


def build_product_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the product funnel and store it as table ``product_info``."""
    location = f"{warehouse_root(spark)}/{DATABASE}.db/product_info"
    return replace_table(product_funnel(spark, folder), "product_info", DATABASE, location)


def build_category_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the category funnel from events and store it as table ``product_category``."""
    location = f"{warehouse_root(spark)}/{DATABASE}.db/product_category"
    funnel = ops.category_funnel(enriched(spark, folder))
    return replace_table(funnel, "product_category", DATABASE, location)


def product_views(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per categorised page."""
    return ops.product_views(enriched(spark, folder))


def product_cart_adds(spark: SparkSession, folder: str) -> DataFrame:
    """Cart adds per categorised page."""
    return ops.product_cart_adds(enriched(spark, folder))


def product_abandoned(spark: SparkSession, folder: str) -> DataFrame:
    """Abandoned cart adds per page."""
    return ops.product_abandoned(enriched(spark, folder))


def product_purchased(spark: SparkSession, folder: str) -> DataFrame:
    """Purchased cart adds per page."""
    return ops.product_purchased(enriched(spark, folder))


def monthly_product_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """The product funnel split by calendar month of the event."""
    return ops.monthly_product_funnel(enriched(spark, folder))


def most_viewed(spark: SparkSession, folder: str) -> DataFrame:
    """Product with the most views in the funnel."""
    return ops.most_viewed(product_funnel(spark, folder))


def most_added(spark: SparkSession, folder: str) -> DataFrame:
    """Product with the most cart adds in the funnel."""
    return ops.most_added(product_funnel(spark, folder))


def most_purchased(spark: SparkSession, folder: str) -> DataFrame:
    """Product with the most purchased adds in the funnel."""
    return ops.most_purchased(product_funnel(spark, folder))


def most_abandoned(spark: SparkSession, folder: str) -> DataFrame:
    """Product with the most abandoned adds in the funnel."""
    return ops.most_abandoned(product_funnel(spark, folder))


def best_view_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Product with the best view-to-purchase percentage."""
    return ops.best_view_to_purchase(product_funnel(spark, folder))


def avg_view_to_cart(spark: SparkSession, folder: str) -> DataFrame:
    """Mean view-to-cart-add percentage over funnel products."""
    return ops.avg_view_to_cart(product_funnel(spark, folder))


def avg_cart_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cart-add-to-purchase percentage over funnel products."""
    return ops.avg_cart_to_purchase(product_funnel(spark, folder))


def highest_abandon_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Product with the highest abandon rate, zeros kept."""
    return ops.highest_abandon_rate(product_funnel_complete(spark, folder))
