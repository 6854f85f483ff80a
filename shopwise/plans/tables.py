"""Loading jobs: store the raw tables of a folder under their declared schemas.

Each job checks every table against its declared schema (failing on a column
that does not fit), stores it unchanged as a Parquet table in the session's
warehouse and reports the stored row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwise.operators import links
from shopwise.session import ensure_checkpoint_dir, warehouse_root
from shopwise.sources import load_typed_tables, read_table, replace_table
from shopwise.sources.schemas import CLICKSTREAM_TABLES, DINER_TABLES, LEDGER_TABLES

DINER_DATABASE = "loyalty"
LEDGER_DATABASE = "ledger"
CLICKSTREAM_DATABASE = "clickstream"
QUARANTINE_DATABASE = "quarantine"

# Each table's linking columns and the tables that hold their values under the same name.
TABLE_LINKS = {
    "purchases": {"product_id": "menu"},
    "customer_nodes": {"region_id": "regions"},
    "customer_transactions": {"customer_id": "customer_nodes"},
    "web_events": {"page_id": "page_hierarchy", "event_type": "event_identifier", "cookie_id": "users"},
}


def _counts_sql(names) -> str:
    return " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, COUNT(*) AS row_count FROM {n}" for n in names)


LOAD_DINER_TABLES_SQL = _counts_sql(DINER_TABLES)
LOAD_LEDGER_TABLES_SQL = _counts_sql(LEDGER_TABLES)
LOAD_CLICKSTREAM_TABLES_SQL = _counts_sql(CLICKSTREAM_TABLES)

AUDIT_TABLE_LINKS_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE {column} IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE {column} IS NOT NULL AND NOT known) AS unmatched_rows,
       COUNT(DISTINCT {column}) FILTER (WHERE NOT known) AS unmatched_values
FROM (SELECT t.{column}, EXISTS (SELECT 1 FROM {target} o WHERE o.{column} = t.{column}) AS known FROM {table} t)"""
    for table, targets in TABLE_LINKS.items() for column, target in targets.items())


def audit_table_links(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows whose link to another table is missing or unknown, and store them as quarantine tables.

    Other jobs drop or skip such rows silently. Each linking table gets one
    table of the same name in database ``quarantine``, empty if nothing is wrong.
    """
    ensure_checkpoint_dir(spark)
    report = None
    for name, targets in TABLE_LINKS.items():
        table = read_table(spark, folder, name)
        known = {column: read_table(spark, folder, target) for column, target in targets.items()}
        values = links.link_values(table, known).checkpoint()  # read by the report and by every column's join
        replace_table(links.broken_rows(table, values, list(targets)), name, QUARANTINE_DATABASE,
                      f"{warehouse_root(spark)}/{QUARANTINE_DATABASE}.db/{name}")
        rows = links.link_report(values, name, list(targets))
        report = rows if report is None else report.unionByName(rows)
    return report


def load_diner_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store menu, purchases and members as typed tables."""
    return load_typed_tables(spark, folder, DINER_TABLES, DINER_DATABASE, warehouse_root(spark))


def load_ledger_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store regions, customer_nodes and customer_transactions as typed tables."""
    return load_typed_tables(spark, folder, LEDGER_TABLES, LEDGER_DATABASE, warehouse_root(spark))


def load_clickstream_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store users, web_events, event_identifier and page_hierarchy as typed tables."""
    return load_typed_tables(spark, folder, CLICKSTREAM_TABLES, CLICKSTREAM_DATABASE,
                             warehouse_root(spark))
