"""Clickstream jobs over the tables of a folder, each with a DuckDB statement of its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwise.operators import clickstream as ops
from shopwise.plans.sqltext import ENRICHED_EVENTS_CTE as _E
from shopwise.plans.sqltext import PURCHASING_VISITS_CTE as _B
from shopwise.plans.sqltext import round_sql
from shopwise.sources import read_tables


def enriched(spark: SparkSession, folder: str, products_only: bool = False) -> DataFrame:
    """Events of ``folder`` with event names and page details."""
    web_events, event_identifier, page_hierarchy = read_tables(
        spark, folder, "web_events", "event_identifier", "page_hierarchy")
    return ops.enrich_events(web_events, event_identifier, page_hierarchy, products_only)


ENRICH_WEB_EVENTS_SQL = f"WITH {_E} SELECT * FROM e"

USER_COUNT_SQL = "SELECT COUNT(DISTINCT user_id) AS users FROM users"

COOKIES_PER_USER_SQL = f"""
SELECT {round_sql('COUNT(cookie_id)', 'COUNT(DISTINCT user_id)', 4)} AS c FROM users"""

MONTHLY_VISITS_SQL = """
SELECT CAST(month(event_time) AS INTEGER) AS month, COUNT(DISTINCT visit_id) AS count
FROM web_events GROUP BY 1"""

EVENTS_BY_TYPE_SQL = "SELECT event_type, COUNT(*) AS count FROM web_events GROUP BY event_type"

PURCHASE_VISIT_RATE_SQL = f"""
WITH v AS (
  SELECT w.visit_id, bool_or(coalesce(i.event_name = 'Purchase', false)) AS b
  FROM web_events w LEFT JOIN event_identifier i ON w.event_type = i.event_type
  WHERE w.visit_id IS NOT NULL GROUP BY w.visit_id)
SELECT {round_sql('COUNT(*) FILTER (WHERE b)', 'COUNT(*)', 4)} AS p FROM v"""

_CHECKOUTS = "COUNT(*) FILTER (WHERE page_name = 'Checkout')"
_BUYS = "COUNT(*) FILTER (WHERE event_name = 'Purchase')"
CHECKOUT_DROPOFF_SQL = f"""
WITH {_E}
SELECT {round_sql(f'{_CHECKOUTS} - {_BUYS}', _CHECKOUTS, 2, 100)} AS p FROM e"""

_DROPS = "COUNT(*) FILTER (WHERE c AND NOT b)"
CHECKOUT_DROPOFF_BY_VISIT_SQL = f"""
WITH {_E},
v AS (
  SELECT visit_id,
         bool_or(event_name = 'Page View' AND page_name = 'Checkout') AS c,
         bool_or(event_name = 'Purchase') AS b
  FROM e WHERE visit_id IS NOT NULL GROUP BY visit_id)
SELECT {round_sql(_DROPS, 'COUNT(*) FILTER (WHERE c)', 2, 100)} AS pct_of_checkout_visits,
       {round_sql(_DROPS, 'COUNT(*)', 2, 100)} AS pct_of_all_visits
FROM v"""

TOP_PAGES_SQL = f"""
WITH {_E}
SELECT page_name, COUNT(*) AS p FROM e WHERE event_name = 'Page View'
GROUP BY page_name ORDER BY p DESC, page_name LIMIT 3"""

CATEGORY_ENGAGEMENT_SQL = f"""
WITH {_E}
SELECT product_category,
       COUNT(*) FILTER (WHERE event_name = 'Page View') AS p_view,
       COUNT(*) FILTER (WHERE event_name = 'Add to Cart') AS c_view
FROM e WHERE product_category IS NOT NULL GROUP BY product_category"""

TOP_PURCHASED_PRODUCTS_SQL = f"""
WITH {_E}, {_B}
SELECT page_name, COUNT(*) AS c FROM e
WHERE event_name = 'Add to Cart' AND visit_id IN (SELECT visit_id FROM b)
  AND page_name NOT IN ('Home Page', 'All Products', 'Checkout')
GROUP BY page_name ORDER BY c DESC, page_name LIMIT 3"""

PURCHASING_VISITS_SQL = f"""
WITH {_E},
r AS (
  SELECT e.*,
    ROW_NUMBER() OVER (PARTITION BY visit_id
                       ORDER BY sequence_number, event_time, page_id, event_type, cookie_id) AS rn,
    bool_or(event_name = 'Purchase') OVER (PARTITION BY visit_id) AS bought
  FROM e WHERE visit_id IS NOT NULL)
SELECT visit_id, cookie_id, page_id, event_type, sequence_number, event_time,
       event_name, page_name, product_category, product_id
FROM r WHERE rn = 1 AND bought"""

CART_OR_PURCHASE_EVENTS_SQL = f"""
WITH {_E} SELECT * FROM e WHERE event_name IN ('Add to Cart', 'Purchase')"""

PURCHASED_CART_ADDS_SQL = f"""
WITH {_E}, {_B}
SELECT * FROM e WHERE event_name = 'Add to Cart' AND visit_id IN (SELECT visit_id FROM b)"""

PURCHASE_EVENTS_SQL = f"""
WITH {_E}
SELECT visit_id, cookie_id, page_name, event_name, sequence_number
FROM e WHERE event_name = 'Purchase'"""

PAGE_EVENT_COUNTS_SQL = f"""
WITH {_E}
SELECT page_name, COUNT(event_name) AS viewed FROM e
WHERE page_name NOT IN ('Home Page', 'All Products') GROUP BY page_name"""

VISIT_SUMMARY_SQL = """
SELECT w.visit_id, MIN(w.cookie_id) AS cookie_id,
       MIN(w.event_time) AS first_time, MAX(w.event_time) AS last_time,
       COUNT(*) AS events,
       COUNT(*) FILTER (WHERE i.event_name = 'Page View') AS views,
       COUNT(*) FILTER (WHERE i.event_name = 'Add to Cart') AS cart_adds,
       coalesce(bool_or(i.event_name = 'Purchase'), false) AS purchased
FROM web_events w LEFT JOIN event_identifier i ON w.event_type = i.event_type
WHERE w.visit_id IS NOT NULL GROUP BY w.visit_id"""


_ADDED = "event_name = 'Add to Cart' AND page_name NOT IN ('Home Page', 'All Products', 'Checkout')"
VISIT_TIME_TO_PURCHASE_SQL = f"""
WITH {_E},
v AS (
  SELECT visit_id,
         epoch_us(MIN(event_time) FILTER (WHERE event_name = 'Purchase')) - epoch_us(MIN(event_time)) AS us
  FROM e WHERE visit_id IS NOT NULL GROUP BY visit_id HAVING COUNT(*) FILTER (WHERE event_name = 'Purchase') > 0),
a AS (
  SELECT visit_id, product_category,
         row_number() OVER (PARTITION BY visit_id ORDER BY sequence_number, event_time, page_id) AS place
  FROM e WHERE {_ADDED})
SELECT a.product_category, COUNT(*) AS visits, SUM(us) / COUNT(*) / 60000000 AS avg_minutes,
       median(us) / 60000000 AS median_minutes
FROM v LEFT JOIN a ON a.visit_id = v.visit_id AND a.place = 1
GROUP BY 1"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {_E}, {_B},
p AS (SELECT DISTINCT e.visit_id, e.page_id, e.page_name FROM e JOIN b ON b.visit_id = e.visit_id WHERE {_ADDED}),
s AS (SELECT page_id, COUNT(*) AS n FROM p GROUP BY 1)
SELECT x.page_id AS page_id_a, x.page_name AS page_name_a, y.page_id AS page_id_b, y.page_name AS page_name_b,
       COUNT(*) AS visits,
       COUNT(*) * CAST((SELECT COUNT(DISTINCT visit_id) FROM p) AS DOUBLE) / (MIN(sx.n) * CAST(MIN(sy.n) AS DOUBLE)) AS lift
FROM p x JOIN p y ON x.visit_id = y.visit_id AND x.page_id < y.page_id
JOIN s sx ON sx.page_id = x.page_id JOIN s sy ON sy.page_id = y.page_id
GROUP BY 1, 2, 3, 4"""

USER_ACTIVITY_SQL = """
WITH o AS (SELECT DISTINCT user_id, cookie_id FROM users),
w AS (SELECT w.*, i.event_name = 'Purchase' AS buy FROM web_events w LEFT JOIN event_identifier i USING (event_type))
SELECT o.user_id, COUNT(DISTINCT o.cookie_id) AS cookies, COUNT(DISTINCT w.visit_id) AS visits,
       COUNT(DISTINCT w.visit_id) FILTER (WHERE w.buy) AS purchasing_visits,
       MIN(w.event_time) AS first_event, MAX(w.event_time) AS last_event,
       MIN(w.event_time) FILTER (WHERE w.buy) AS first_purchase
FROM o LEFT JOIN w ON w.cookie_id = o.cookie_id
GROUP BY 1"""

PROMO_EFFECT_SQL = """
WITH v AS (
  SELECT w.visit_id, COALESCE(bool_or(i.event_name = 'Purchase'), false) AS buy,
         CASE WHEN bool_or(i.event_name = 'Promo Click') THEN 'clicked'
              WHEN bool_or(i.event_name = 'Promo Impression') THEN 'seen' ELSE 'none' END AS g
  FROM web_events w LEFT JOIN event_identifier i USING (event_type) WHERE w.visit_id IS NOT NULL GROUP BY 1),
r AS (
  SELECT g, COUNT(v.visit_id) AS n, COUNT(*) FILTER (WHERE buy) AS b,
         COUNT(*) FILTER (WHERE buy) / NULLIF(COUNT(v.visit_id), 0) AS p
  FROM (VALUES ('clicked'), ('seen'), ('none')) AS t(g) LEFT JOIN v USING (g) GROUP BY 1),
d AS (
  SELECT r.*, r.p - z.p AS d, 1.96 * sqrt(r.p * (1 - r.p) / r.n + z.p * (1 - z.p) / z.n) AS m
  FROM r LEFT JOIN r z ON z.g = 'none' AND r.g <> 'none')
SELECT g AS promo_group, n AS visits, b AS purchasing_visits, p AS purchase_rate, d AS difference,
       d - m AS difference_low, d + m AS difference_high FROM d"""

# The earliest event of each step after the earliest of the step before.
ORDERED_VISIT_FUNNEL_SQL = f"""
WITH {_E},
s1 AS (SELECT visit_id, MIN(sequence_number) AS n FROM e
       WHERE event_name = 'Page View' AND product_id IS NOT NULL AND visit_id IS NOT NULL GROUP BY 1),
s2 AS (SELECT visit_id, MIN(sequence_number) AS n FROM e JOIN s1 USING (visit_id)
       WHERE event_name = 'Add to Cart' AND product_id IS NOT NULL AND sequence_number > s1.n GROUP BY 1),
s3 AS (SELECT visit_id, MIN(sequence_number) AS n FROM e JOIN s2 USING (visit_id)
       WHERE event_name = 'Page View' AND page_name = 'Checkout' AND sequence_number > s2.n GROUP BY 1),
s4 AS (SELECT DISTINCT visit_id FROM e JOIN s3 USING (visit_id)
       WHERE event_name = 'Purchase' AND sequence_number > s3.n),
c AS (SELECT 1 AS step, 'Product view' AS step_name, COUNT(*) AS visits FROM s1
      UNION ALL SELECT 2, 'Cart add', COUNT(*) FROM s2
      UNION ALL SELECT 3, 'Checkout', COUNT(*) FROM s3
      UNION ALL SELECT 4, 'Purchase', COUNT(*) FROM s4),
p AS (SELECT *, LAG(visits) OVER (ORDER BY step) AS previous FROM c)
SELECT step, step_name, visits, {round_sql('visits', 'previous', 2, 100)} AS pct_of_previous FROM p"""

ACTIVE_VISITORS_SQL = """
WITH a AS (SELECT DISTINCT cookie_id, CAST(event_time AS DATE) AS d FROM web_events),
c AS (SELECT CAST(unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS active_day FROM a),
f AS (SELECT d, COUNT(*) AS n FROM (SELECT MIN(d) AS d FROM a GROUP BY cookie_id) GROUP BY 1)
SELECT active_day, COUNT(DISTINCT cookie_id) FILTER (WHERE a.d = active_day) AS visitors_1d,
       COUNT(DISTINCT cookie_id) FILTER (WHERE a.d > active_day - 7) AS visitors_7d,
       COUNT(DISTINCT cookie_id) AS visitors_30d, CAST(COALESCE(MIN(f.n), 0) AS BIGINT) AS new_visitors
FROM c LEFT JOIN a ON a.d BETWEEN active_day - 29 AND active_day LEFT JOIN f ON f.d = active_day
GROUP BY 1"""

def enrich_web_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with a known type and page, with names and page details."""
    return enriched(spark, folder)


def user_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users."""
    (users,) = read_tables(spark, folder, "users")
    return ops.user_count(users)


def cookies_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Average cookies per user."""
    (users,) = read_tables(spark, folder, "users")
    return ops.cookies_per_user(users)


def monthly_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct visits per month number."""
    (web_events,) = read_tables(spark, folder, "web_events")
    return ops.monthly_visits(web_events)


def approx_monthly_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct visits per month number, for very large event tables."""
    (web_events,) = read_tables(spark, folder, "web_events")
    return ops.approx_monthly_visits(web_events)


def events_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Events per event type code."""
    (web_events,) = read_tables(spark, folder, "web_events")
    return ops.events_by_type(web_events)


def purchase_visit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Fraction of visits with a purchase."""
    web_events, event_identifier = read_tables(spark, folder, "web_events", "event_identifier")
    return ops.purchase_visit_rate(web_events, event_identifier)


def checkout_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    """Checkout drop-off from event counts."""
    return ops.checkout_dropoff(enriched(spark, folder))


def checkout_dropoff_by_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Share of visits that reach checkout and do not buy."""
    return ops.checkout_dropoff_by_visit(enriched(spark, folder))


def top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The three most viewed pages."""
    return ops.top_pages(enriched(spark, folder), 3)


def category_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Views and cart adds per product category."""
    return ops.category_engagement(enriched(spark, folder))


def top_purchased_products(spark: SparkSession, folder: str) -> DataFrame:
    """The three products most often added in purchasing visits."""
    return ops.top_purchased_products(enriched(spark, folder), 3)


def purchasing_visits(spark: SparkSession, folder: str) -> DataFrame:
    """The first event of each purchasing visit."""
    event_identifier, page_hierarchy = read_tables(spark, folder, "event_identifier", "page_hierarchy")
    return ops.purchasing_visits(enriched(spark, folder), event_identifier, page_hierarchy)


def cart_or_purchase_events(spark: SparkSession, folder: str) -> DataFrame:
    """All cart-add and purchase events."""
    return ops.cart_or_purchase_events(enriched(spark, folder))


def purchased_cart_adds(spark: SparkSession, folder: str) -> DataFrame:
    """Cart adds of purchasing visits."""
    return ops.purchased_cart_adds(enriched(spark, folder))


def purchase_events(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase log."""
    return ops.purchase_events(enriched(spark, folder))


def page_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events of every type per page, navigation pages left out."""
    return ops.page_event_counts(enriched(spark, folder))


def visit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per visit with its span, counts and purchase flag."""
    web_events, event_identifier = read_tables(spark, folder, "web_events", "event_identifier")
    return ops.visit_summary(web_events, event_identifier)


def approx_product_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct cookies viewing each product page."""
    return ops.approx_product_reach(enriched(spark, folder))


def visit_time_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """How long buying takes, by the category of the first product added."""
    (page_hierarchy,) = read_tables(spark, folder, "page_hierarchy")
    return ops.visit_time_to_purchase(enriched(spark, folder), page_hierarchy)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products bought in the same visit and how much more often than by chance."""
    (page_hierarchy,) = read_tables(spark, folder, "page_hierarchy")
    return ops.products_bought_together(enriched(spark, folder), page_hierarchy)


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, purchases and activity span of every user over all their cookies."""
    users, web_events, event_identifier = read_tables(spark, folder, "users", "web_events", "event_identifier")
    return ops.user_activity(users, web_events, event_identifier)


def promo_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase rates of visits with and without promotions."""
    web_events, event_identifier = read_tables(spark, folder, "web_events", "event_identifier")
    return ops.promo_effect(web_events, event_identifier)


def ordered_visit_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Visits that go from a product view to cart, checkout and purchase in this order."""
    return ops.ordered_visit_funnel(enriched(spark, folder))


def active_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """New and distinct visitors per day and over the 7 and 30 days up to it."""
    (web_events,) = read_tables(spark, folder, "web_events")
    return ops.active_visitors(web_events)
