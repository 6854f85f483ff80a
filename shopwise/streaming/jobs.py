"""Incremental versions of the clickstream and ledger jobs.

Sources are folders of Parquet files read with Structured Streaming under the
declared schemas; new files are picked up as they arrive. Each job keeps its
progress in a checkpoint folder and its result in a table folder, both
passed in, so a stopped job restarts where it left off. ``run`` drives a job
through everything currently available (``trigger(availableNow=True)``);
the same query runs continuously with any other trigger.

By default no watermark is set: late rows must still count, so aggregation
state is kept for every key (visit, customer, hour). The RocksDB state store
holds such state on local disk with checkpointed changes, so its size is not
bounded by executor memory. Where dropping very late rows is acceptable,
``hourly_page_views`` takes an ``allowed_lateness`` that bounds its state.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwise.functions import signed_amount
from shopwise.operators.clickstream import ADD_TO_CART, NON_PRODUCT_PAGES, PAGE_VIEW, PURCHASE, enrich_events
from shopwise.operators.funnel import PRODUCT_KEYS, complete_funnel, visit_counts
from shopwise.sources import declared_schema
from shopwise.sources.tables import table_path
from shopwise.streaming.changelog import changelog_writer, compact, latest_by_key, read_changelog

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StoredResult:
    """How a stream stores its result: the columns of its changes and which of them still count."""

    schema: str
    current: Callable[[DataFrame], DataFrame]

    def read(self, spark: SparkSession, table_path: str) -> DataFrame:
        """The stored rows as of the last committed batch."""
        return self.current(read_changelog(spark, table_path, self.schema))

    def compact(self, spark: SparkSession, table_path: str) -> None:
        """Merge the stored batches into one version of the rows that :meth:`read` returns."""
        compact(spark, table_path, self.schema, self.current)


def stream_source(spark: SparkSession, path: str, table: str, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Files under ``path`` as a stream of rows of ``table``'s declared schema."""
    reader = spark.readStream.schema(declared_schema(table))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_table(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw table ``table`` of ``folder`` as a stream, be it one file or a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, table))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)  # fails if it is missing
    if status.isDirectory():
        return stream_source(spark, table_path(folder, table), table, max_files_per_trigger=max_files_per_trigger)
    return stream_source(spark, folder, table, glob=f"{table}.parquet")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless a provider is already configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def run(writer, checkpoint: str) -> None:
    """Run a stream writer over everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# Ingest ----------------------------------------------------------------------

def ingest_web_events(events: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Append streamed events to a Parquet table exactly once.

    The file sink records every committed batch in the table's metadata log,
    and readers of the table only see committed files, so a restart neither
    loses nor repeats rows. Late and repeated rows are kept as they are.
    """
    run(events.writeStream.format("parquet").option("path", table_path).outputMode("append"),
        checkpoint)
    return events.sparkSession.read.schema(declared_schema("web_events")).parquet(table_path)


# Running balances -------------------------------------------------------------

BALANCES = StoredResult(
    "customer_id BIGINT, balance BIGINT, txn_count BIGINT, last_txn_date DATE",
    lambda changes: latest_by_key(changes, ["customer_id"], ["balance", "txn_count", "last_txn_date"]))


def running_balances(txns: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Keep each account's balance, transaction count and last date up to date."""
    use_rocksdb_state(txns.sparkSession)
    per_customer = txns.groupBy("customer_id").agg(
        F.sum(signed_amount("txn_type", "txn_amount")).cast("bigint").alias("balance"),
        F.count(F.lit(1)).alias("txn_count"),
        F.max("txn_date").alias("last_txn_date"))
    run(per_customer.writeStream.outputMode("update").foreachBatch(changelog_writer(table_path)),
        checkpoint)
    return current_balances(txns.sparkSession, table_path)


def current_balances(spark: SparkSession, table_path: str) -> DataFrame:
    """The balance table as of the last committed batch."""
    return BALANCES.read(spark, table_path)


# Monthly visits ---------------------------------------------------------------

VISITS = StoredResult("visit_id STRING, month INT", lambda changes: changes.select("visit_id", "month").distinct())


def monthly_visits(events: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Keep distinct visits per month number up to date.

    The stream keeps the (visit, month) pairs and each task merges its own
    first, so a visit with very many events adds one row a task. The distinct
    pairs are counted on reading: a visit seen again later, or a late row,
    does not count twice. A month with events but no visit id has count 0.
    """
    use_rocksdb_state(events.sparkSession)
    pairs = (events.groupBy("visit_id", F.month("event_time").alias("month"))
             .agg(F.count(F.lit(1)).alias("events")).select("visit_id", "month"))
    run(pairs.writeStream.outputMode("update").foreachBatch(changelog_writer(table_path)),
        checkpoint)
    return current_monthly_visits(events.sparkSession, table_path)


def current_monthly_visits(spark: SparkSession, table_path: str) -> DataFrame:
    return VISITS.read(spark, table_path).groupBy("month").agg(F.count("visit_id").alias("count"))


# Hourly page views ------------------------------------------------------------

HOURLY_VIEWS = StoredResult("window_start TIMESTAMP_NTZ, page_name STRING, views BIGINT",
                            lambda changes: latest_by_key(changes, ["window_start", "page_name"], ["views"]))


def hourly_page_views(events: DataFrame, event_identifier: DataFrame, page_hierarchy: DataFrame,
                      table_path: str, checkpoint: str, allowed_lateness: str | None = None) -> DataFrame:
    """Keep page views per page and event-time hour up to date, late rows included.

    By default every late row counts, so the state keeps every (hour, page).
    With ``allowed_lateness`` (for example ``"2 days"``) an event-time
    watermark lets Spark drop the state of hours older than that, and rows
    arriving later than the lateness are no longer counted. Watermarks need a
    zoned timestamp, so the wall-clock event time is then read in the session
    time zone (keep it UTC, as :func:`shopwise.session.build_session` does).
    """
    use_rocksdb_state(events.sparkSession)
    ev = enrich_events(events, event_identifier, page_hierarchy)
    if allowed_lateness:
        ev = (ev.withColumn("_when", F.col("event_time").cast("timestamp"))
              .withWatermark("_when", allowed_lateness))
    else:
        ev = ev.withColumn("_when", F.col("event_time"))
    views = (ev.where(F.col("event_name") == PAGE_VIEW)
             .groupBy(F.window("_when", "1 hour").alias("w"), "page_name")
             .agg(F.count(F.lit(1)).alias("views"))
             .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "page_name", "views"))
    run(views.writeStream.outputMode("update").foreachBatch(changelog_writer(table_path)),
        checkpoint)
    return current_hourly_page_views(events.sparkSession, table_path)


def current_hourly_page_views(spark: SparkSession, table_path: str) -> DataFrame:
    return HOURLY_VIEWS.read(spark, table_path)


# Product funnel ---------------------------------------------------------------

# Counts only grow, so the latest are the largest.
VISIT_COUNTS = StoredResult(
    "visit_id STRING, page_name STRING, product_category STRING, views BIGINT, adds BIGINT, buys BIGINT",
    lambda changes: changes.groupBy("visit_id", *PRODUCT_KEYS).agg(*[F.max(c).alias(c) for c in ("views", "adds", "buys")]))


def product_funnel(events: DataFrame, event_identifier: DataFrame, page_hierarchy: DataFrame,
                   table_path: str, checkpoint: str) -> DataFrame:
    """Keep the complete product funnel up to date as events arrive.

    The stream counts views, cart adds and purchases per visit and page; each
    task sums its rows first, so a visit with very many events adds one row
    per page and task. Whether an add was bought is decided on reading, from
    the visit's latest counts, so a purchase may arrive before or after it.
    """
    spark = events.sparkSession
    use_rocksdb_state(spark)
    counts = visit_counts(enrich_events(events, event_identifier, page_hierarchy), PRODUCT_KEYS)
    run(counts.writeStream.outputMode("update").foreachBatch(changelog_writer(table_path)), checkpoint)
    return current_product_funnel(spark, table_path, page_hierarchy)


def current_product_funnel(spark: SparkSession, table_path: str, page_hierarchy: DataFrame) -> DataFrame:
    """The funnel as of the last committed batch, one row per categorised page."""
    return complete_funnel(VISIT_COUNTS.read(spark, table_path), page_hierarchy)


# Abandoned carts ---------------------------------------------------------------

def _open_carts(changes: DataFrame) -> DataFrame:
    """The carts of visits without a purchase, and a mark for each visit with one.

    The marks (rows without a page) take carts off the list that are added
    after the purchase, however late.
    """
    latest = latest_by_key(changes, ["visit_id", "page_id"], ["cookie_id", "cart_adds", "last_added"])
    purchased = F.max(F.col("page_id").isNull()).over(Window.partitionBy("visit_id"))
    return (latest.withColumn("_purchased", purchased).where(F.col("page_id").isNull() | ~F.col("_purchased"))
            .drop("_purchased"))


CARTS = StoredResult(
    "visit_id STRING, page_id BIGINT, cookie_id STRING, cart_adds BIGINT, last_added TIMESTAMP_NTZ", _open_carts)


def abandoned_carts(events: DataFrame, event_identifier: DataFrame, page_hierarchy: DataFrame,
                    table_path: str, checkpoint: str) -> DataFrame:
    """Keep the list of products left in carts without a purchase up to date as events arrive.

    The stream keeps one row per visit and product added, and one per visit
    that purchased; a purchase withdraws its visit's carts from the list,
    whether it arrives before or after them. Each task merges its own rows
    first, so a visit with very many events adds one row a product and task.
    """
    spark = events.sparkSession
    use_rocksdb_state(spark)
    bought = F.col("event_name") == PURCHASE
    added = (F.col("event_name") == ADD_TO_CART) & ~F.col("page_name").isin(*NON_PRODUCT_PAGES)
    rows = (enrich_events(events, event_identifier, page_hierarchy)
            .where(F.col("visit_id").isNotNull() & (bought | added))
            .withColumn("page_id", F.when(added, F.col("page_id"))))
    carts = rows.groupBy("visit_id", "page_id").agg(
        F.min("cookie_id").alias("cookie_id"), F.count("page_id").alias("cart_adds"),
        F.max("event_time").alias("last_added"))
    run(carts.writeStream.outputMode("update").foreachBatch(changelog_writer(table_path)), checkpoint)
    return current_abandoned_carts(spark, table_path, page_hierarchy)


def current_abandoned_carts(spark: SparkSession, table_path: str, page_hierarchy: DataFrame) -> DataFrame:
    """The list as of the last committed batch, one row per visit and product."""
    carts = CARTS.read(spark, table_path).where(F.col("page_id").isNotNull())
    return (carts.join(page_hierarchy.select("page_id", "page_name"), "page_id")
            .select("visit_id", "page_id", "page_name", "cookie_id", "cart_adds", "last_added"))
