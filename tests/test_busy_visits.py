"""A visit with very many events, such as a crawler's, is dealt out over several tasks."""

import re

import pytest
from pyspark.sql import functions as F

from shopwise.operators import clickstream as cs
from shopwise.operators import model

ADDS = 250_000


@pytest.fixture
def busy(spark):
    """One visit with 250,000 cart adds and a purchase, one with an add and no purchase, and adds without a visit."""
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    last = F.col("id") == ADDS
    yield spark.range(ADDS + 3).select(
        F.when(F.col("id") <= ADDS, "busy").when(F.col("id") == ADDS + 1, "other").alias("visit_id"),
        F.lit("c").alias("cookie_id"), F.when(last, 13).otherwise(3).cast("bigint").alias("page_id"),
        F.when(last, 3).otherwise(2).cast("bigint").alias("event_type"),
        (F.col("id") + 1).cast("int").alias("sequence_number"),
        F.lit("2020-01-01 00:00:00").cast("timestamp_ntz").alias("event_time"),
        F.when(last, cs.PURCHASE).otherwise(cs.ADD_TO_CART).alias("event_name"),
        F.when(last, "Confirmation").otherwise("Lamp").alias("page_name"),
        F.lit(None).cast("string").alias("product_category"), F.lit(None).cast("bigint").alias("product_id"))
    for k, v in before.items():
        spark.conf.set(k, v)


def test_cart_adds_of_a_busy_visit_spread(busy):
    tasks = (cs.purchased_cart_adds(busy).groupBy(F.spark_partition_id(), "visit_id")
             .agg(F.count("*").alias("n"), F.count_distinct("sequence_number").alias("places")).collect())
    assert {r.visit_id for r in tasks} == {"busy"}
    assert sum(r.n for r in tasks) == sum(r.places for r in tasks) == ADDS
    assert max(r.n for r in tasks) < ADDS


def test_features_of_a_busy_visit_spread(busy):
    features = model.visit_features(busy, [3])
    rows = {r.visit_id: (r.purchased, r.f_events, r.f_add_3) for r in features.collect()}
    assert rows == {"busy": (True, ADDS, ADDS), "other": (False, 1, 1)}
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Join \[visit_id#\w+, _part#\w+\]", plan)  # events meet by visit and part of it
