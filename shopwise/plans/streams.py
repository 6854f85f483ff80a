"""Streaming jobs over the tables of a folder.

Each run streams the folder's table file through the incremental job, with
its checkpoint and result table in a fresh folder under the session's shared
checkpoint root, and returns the result table once everything available has
been consumed. Pointing the same jobs at a folder where files keep arriving
(and reusing the folders) gives the continuous, restartable form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwise.plans.clickstream import MONTHLY_VISITS_SQL
from shopwise.plans.funnel import PRODUCT_FUNNEL_COMPLETE_SQL
from shopwise.plans.sqltext import ENRICHED_EVENTS_CTE, PURCHASING_VISITS_CTE
from shopwise.session import new_run_folder
from shopwise.sources import read_tables
from shopwise.streaming import jobs
from shopwise.streaming.changelog import stored_parts

# Once every row is consumed, each stream equals a batch statement.
STREAM_INGEST_WEB_EVENTS_SQL = "SELECT * FROM web_events"
STREAM_PRODUCT_FUNNEL_SQL = PRODUCT_FUNNEL_COMPLETE_SQL
STREAM_MONTHLY_VISITS_SQL = MONTHLY_VISITS_SQL
STREAM_RUNNING_BALANCES_SQL = """
SELECT customer_id,
       CAST(SUM(CASE WHEN txn_type = 'deposit' THEN 1 ELSE -1 END * COALESCE(txn_amount, 0)) AS BIGINT)
         AS balance,
       COUNT(*) AS txn_count, MAX(txn_date) AS last_txn_date
FROM customer_transactions GROUP BY customer_id"""
STREAM_HOURLY_PAGE_VIEWS_SQL = f"""
WITH {ENRICHED_EVENTS_CTE}
SELECT date_trunc('hour', event_time) AS window_start, page_name, COUNT(*) AS views
FROM e WHERE event_name = 'Page View' GROUP BY 1, 2"""

STREAM_ABANDONED_CARTS_SQL = f"""
WITH {ENRICHED_EVENTS_CTE}, {PURCHASING_VISITS_CTE}
SELECT visit_id, page_id, page_name, MIN(cookie_id) AS cookie_id, COUNT(*) AS cart_adds, MAX(event_time) AS last_added
FROM e
WHERE event_name = 'Add to Cart' AND page_name NOT IN ('Home Page', 'All Products', 'Checkout')
  AND visit_id IS NOT NULL AND visit_id NOT IN (SELECT visit_id FROM b)
GROUP BY 1, 2, 3"""


def stream_ingest_web_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest clickstream events into a stored table, exactly once."""
    base = new_run_folder(spark, "ingest_web_events")
    return jobs.ingest_web_events(jobs.stream_table(spark, folder, "web_events"), f"{base}/table",
                                  f"{base}/checkpoint")


def stream_product_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the complete product funnel as events arrive."""
    base = new_run_folder(spark, "product_funnel")
    event_identifier, page_hierarchy = read_tables(spark, folder, "event_identifier", "page_hierarchy")
    return jobs.product_funnel(jobs.stream_table(spark, folder, "web_events"), event_identifier, page_hierarchy,
                               f"{base}/table", f"{base}/checkpoint")


def stream_monthly_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain distinct visits per month as events arrive."""
    base = new_run_folder(spark, "monthly_visits")
    return jobs.monthly_visits(jobs.stream_table(spark, folder, "web_events"), f"{base}/table",
                               f"{base}/checkpoint")


def stream_running_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each account's balance as ledger rows arrive."""
    base = new_run_folder(spark, "running_balances")
    return jobs.running_balances(jobs.stream_table(spark, folder, "customer_transactions"), f"{base}/table",
                                 f"{base}/checkpoint")


def stream_hourly_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain page views per page and event-time hour as events arrive."""
    base = new_run_folder(spark, "hourly_page_views")
    event_identifier, page_hierarchy = read_tables(spark, folder, "event_identifier", "page_hierarchy")
    return jobs.hourly_page_views(jobs.stream_table(spark, folder, "web_events"), event_identifier,
                                  page_hierarchy, f"{base}/table", f"{base}/checkpoint")


def stream_abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the list of products left in carts without a purchase as events arrive."""
    base = new_run_folder(spark, "abandoned_carts")
    event_identifier, page_hierarchy = read_tables(spark, folder, "event_identifier", "page_hierarchy")
    return jobs.abandoned_carts(jobs.stream_table(spark, folder, "web_events"), event_identifier, page_hierarchy,
                                f"{base}/table", f"{base}/checkpoint")


def compact_stream_results(spark: SparkSession, folder: str, base: str | None = None,
                           files_per_batch: dict[str, int] | None = None) -> DataFrame:
    """Bring all five streamed results up to date, then merge the stored batches of each into one version.

    The results live below ``base``, by default a fresh folder; given the same
    folder again, the streams resume where they stopped. Every part file of a
    table is a batch of its own, unless ``files_per_batch`` names a larger
    number for the table. Returns one row per result: ``result_name``,
    ``total_rows`` read after the compaction, and the stored parts that a reader
    needed before and after it (``batches_before``, ``batches_after``).
    """
    base = base or new_run_folder(spark, "stream_results")
    event_identifier, page_hierarchy = read_tables(spark, folder, "event_identifier", "page_hierarchy")
    lookups = (event_identifier, page_hierarchy)
    results = {
        "stream_product_funnel": ("web_events", jobs.product_funnel, lookups, jobs.VISIT_COUNTS),
        "stream_monthly_visits": ("web_events", jobs.monthly_visits, (), jobs.VISITS),
        "stream_running_balances": ("customer_transactions", jobs.running_balances, (), jobs.BALANCES),
        "stream_hourly_page_views": ("web_events", jobs.hourly_page_views, lookups, jobs.HOURLY_VIEWS),
        "stream_abandoned_carts": ("web_events", jobs.abandoned_carts, lookups, jobs.CARTS),
    }
    report = []
    for name, (table, job, tables, stored) in results.items():
        path, checkpoint = f"{base}/{name}/table", f"{base}/{name}/checkpoint"

        def update() -> DataFrame:
            files = (files_per_batch or {}).get(table, 1)
            return job(jobs.stream_table(spark, folder, table, max_files_per_trigger=files), *tables, path, checkpoint)

        update()
        before = _parts(spark, path)
        stored.compact(spark, path)
        report.append((name, update().count(), before, _parts(spark, path)))
    return spark.createDataFrame(
        report, "result_name string, total_rows bigint, batches_before bigint, batches_after bigint")


def _parts(spark: SparkSession, path: str) -> int:
    version, batches = stored_parts(spark, path)
    return len(batches) + (version is not None)
