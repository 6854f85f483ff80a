"""Modelling jobs over the tables of a folder: page rank, purchase model, suggestions, forecast, segments.

These have no single fixed answer to state in SQL; the tests check them
against brute-force computations and held-out accuracy instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwise.operators import forecast, graph, model, recommend, segments
from shopwise.plans.clickstream import enriched
from shopwise.plans.weekly_sales import cleaned
from shopwise.plans.sqltext import ENRICHED_EVENTS_CTE
from shopwise.sources import read_tables

# The ten most frequent three-page paths, with one window over each whole
# visit: a plain statement of what the block-split Spark job computes.
VISIT_PAGE_PATHS_SQL = f"""
WITH {ENRICHED_EVENTS_CTE},
d AS (SELECT DISTINCT visit_id, cookie_id, page_id, event_type, sequence_number, event_time
      FROM e WHERE visit_id IS NOT NULL),
o AS (
  SELECT page_id AS p1, LEAD(page_id, 1) OVER w AS p2, LEAD(page_id, 2) OVER w AS p3
  FROM d WINDOW w AS (PARTITION BY visit_id
                      ORDER BY sequence_number, event_time, page_id, event_type, cookie_id)),
c AS (SELECT p1, p2, p3, COUNT(*) AS paths FROM o WHERE p3 IS NOT NULL GROUP BY 1, 2, 3)
SELECT n1.page_name AS page_name_1, n2.page_name AS page_name_2, n3.page_name AS page_name_3, c.paths
FROM c
JOIN page_hierarchy n1 ON c.p1 = n1.page_id
JOIN page_hierarchy n2 ON c.p2 = n2.page_id
JOIN page_hierarchy n3 ON c.p3 = n3.page_id
ORDER BY c.paths DESC, 1, 2, 3
LIMIT 10"""


def page_transition_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of pages over visitors' page-to-page moves."""
    (page_hierarchy,) = read_tables(spark, folder, "page_hierarchy")
    return graph.page_transition_rank(enriched(spark, folder), page_hierarchy)


def visit_page_paths(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent three-page paths within visits."""
    (page_hierarchy,) = read_tables(spark, folder, "page_hierarchy")
    return graph.visit_page_paths(enriched(spark, folder), page_hierarchy, 3, 10)


def visit_purchase_model(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase probability of every visit from its browsing before checkout."""
    (page_hierarchy,) = read_tables(spark, folder, "page_hierarchy")
    return model.visit_purchase_model(enriched(spark, folder), page_hierarchy)


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Three products that each buying visitor has not bought yet."""
    (page_hierarchy,) = read_tables(spark, folder, "page_hierarchy")
    return recommend.recommend_products(enriched(spark, folder), page_hierarchy)


def weekly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Counterfactual weekly sales per region and platform after 2020-06-15."""
    return forecast.weekly_sales_forecast(cleaned(spark, folder))


def customer_balance_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour segments of ledger customers."""
    txns, nodes = read_tables(spark, folder, "customer_transactions", "customer_nodes")
    return segments.customer_balance_segments(txns, nodes)
