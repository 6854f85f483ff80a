"""Declared schemas of the raw tables. Every column is nullable."""

from __future__ import annotations

from pyspark.sql.types import StructType

DECLARED = {
    # purchases and loyalty
    "menu": "product_id BIGINT, product_name STRING, price INT",
    "purchases": "customer_id STRING, order_date DATE, product_id BIGINT",
    "members": "customer_id STRING, join_date DATE",
    # allocations and ledger
    "regions": "region_id BIGINT, region_name STRING",
    "customer_nodes": "customer_id BIGINT, region_id BIGINT, node_id INT, start_date DATE, end_date DATE",
    "customer_transactions": "customer_id BIGINT, txn_date DATE, txn_type STRING, txn_amount INT",
    # weekly sales
    "weekly_sales": ("week_date STRING, region STRING, platform STRING, segment STRING, "
                     "customer_type STRING, transactions INT, sales BIGINT"),
    # clickstream
    "users": "user_id BIGINT, cookie_id STRING, start_date TIMESTAMP_NTZ",
    "web_events": ("visit_id STRING, cookie_id STRING, page_id BIGINT, event_type BIGINT, "
                   "sequence_number INT, event_time TIMESTAMP_NTZ"),
    "event_identifier": "event_type BIGINT, event_name STRING",
    "page_hierarchy": "page_id BIGINT, page_name STRING, product_category STRING, product_id BIGINT",
}

# Tables stored together by the loading jobs, by subject.
DINER_TABLES = ("menu", "purchases", "members")
LEDGER_TABLES = ("regions", "customer_nodes", "customer_transactions")
CLICKSTREAM_TABLES = ("users", "web_events", "event_identifier", "page_hierarchy")


def declared_schema(name: str) -> StructType:
    """The declared schema of table ``name`` as a StructType."""
    return StructType.fromDDL(DECLARED[name])
