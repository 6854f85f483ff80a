"""Streaming jobs: results equal the batch jobs, and restarts neither lose nor double rows."""

import os
import tempfile
import uuid

import numpy as np
import pyarrow.parquet as pq
import pytest

from shopwise.operators import clickstream as cs
from shopwise.operators import funnel as fn
from shopwise.operators import ledger as lg
from shopwise.sources import read_table
from shopwise.streaming import jobs
from shopwise.streaming.changelog import changelog_writer


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def same_rows(a, b):
    ra = sorted((tuple(r) for r in a.collect()), key=_key)
    rb = sorted((tuple(r) for r in b.collect()), key=_key)
    return ra == rb


def _shuffled(path, order):
    table = pq.read_table(path)
    return table.take(np.random.default_rng(order).permutation(table.num_rows))


def _write_parts(table, folder, parts, names=None):
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        name = names[i] if names else f"part-{i:03d}"
        pq.write_table(table.slice(i * size, size), f"{folder}/{name}.parquet")


def _split(path, folder, parts, order):
    """Copy a table file as ``parts`` files in shuffled order, so late rows arrive after later ones."""
    _write_parts(_shuffled(path, order), folder, parts)


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def scratch():
    return tempfile.mkdtemp(prefix="shopwise-stream-")


def _events_source(spark, scratch, odd, parts=4, name="events"):
    folder = f"{scratch}/{name}-{uuid.uuid4().hex}"
    _split(f"{odd}/web_events.parquet", folder, parts, order=3)
    return folder


def test_ingest_restart_keeps_every_row_once(spark, scratch, odd):
    web = read_table(spark, odd, "web_events")
    src = f"{scratch}/ingest-src"
    os.makedirs(src)
    source = pq.read_table(f"{odd}/web_events.parquet")
    half = source.num_rows // 2
    pq.write_table(source.slice(0, half), f"{src}/a.parquet")
    table, ckpt = f"{scratch}/ingest-table", f"{scratch}/ingest-ckpt"
    first = jobs.ingest_web_events(jobs.stream_source(spark, src, "web_events", max_files_per_trigger=1),
                                   table, ckpt)
    assert first.count() == half
    # A restart with nothing new adds nothing.
    again = jobs.ingest_web_events(jobs.stream_source(spark, src, "web_events"), table, ckpt)
    assert again.count() == half
    pq.write_table(source.slice(half), f"{src}/b.parquet")
    final = jobs.ingest_web_events(jobs.stream_source(spark, src, "web_events"), table, ckpt)
    assert same_rows(final, web)


def test_product_funnel_stream_equals_batch(spark, scratch, odd):
    src = _events_source(spark, scratch, odd)
    ei, ph = read_table(spark, odd, "event_identifier"), read_table(spark, odd, "page_hierarchy")
    base = f"{scratch}/funnel-{uuid.uuid4().hex}"
    got = jobs.product_funnel(jobs.stream_source(spark, src, "web_events", max_files_per_trigger=1),
                              ei, ph, f"{base}/table", f"{base}/ckpt")
    want = fn.product_funnel_complete(cs.enrich_events(read_table(spark, odd, "web_events"), ei, ph), ph)
    assert same_rows(got, want)


def test_product_funnel_stream_restart(spark, scratch, odd):
    web = read_table(spark, odd, "web_events")
    ei, ph = read_table(spark, odd, "event_identifier"), read_table(spark, odd, "page_hierarchy")
    table = _shuffled(f"{odd}/web_events.parquet", 11)
    src = f"{scratch}/funnel-restart-src"
    os.makedirs(src)
    third = -(-table.num_rows // 3)
    pq.write_table(table.slice(0, third), f"{src}/a.parquet")
    base = f"{scratch}/funnel-restart"
    jobs.product_funnel(jobs.stream_source(spark, src, "web_events"), ei, ph, f"{base}/table", f"{base}/ckpt")
    pq.write_table(table.slice(third, third), f"{src}/b.parquet")
    pq.write_table(table.slice(2 * third), f"{src}/c.parquet")
    got = jobs.product_funnel(jobs.stream_source(spark, src, "web_events", max_files_per_trigger=1),
                              ei, ph, f"{base}/table", f"{base}/ckpt")
    want = fn.product_funnel_complete(cs.enrich_events(web, ei, ph), ph)
    assert same_rows(got, want)


def _carts(spark, folder):
    from shopwise.plans.streams import STREAM_ABANDONED_CARTS_SQL
    from sqlcheck import duck

    return sorted(duck(STREAM_ABANDONED_CARTS_SQL, folder)[1], key=_key)


def test_abandoned_carts_follow_late_purchases(spark, tmp_path):
    import datetime as dt

    ei = spark.createDataFrame([(2, "Add to Cart"), (3, "Purchase")], "event_type long, event_name string")
    ph = spark.createDataFrame([(5, "Kelp", "Plants", 5), (6, "Crab", "Shellfish", 6), (24, "Confirmation", None, None),
                                (23, "Checkout", None, None)],
                               "page_id long, page_name string, product_category string, product_id long")
    schema = "visit_id string, cookie_id string, page_id long, event_type long, sequence_number int, event_time timestamp_ntz"
    at = lambda hour: dt.datetime(2023, 1, 2, hour)
    batches = [
        [("a", "k2", 5, 2, 1, at(1)), ("b", "k3", 6, 2, 1, at(2)), (None, "k9", 5, 2, 1, at(1)), ("a", "k2", 23, 2, 3, at(1))],
        [("a", "k1", 5, 2, 2, at(3)), ("c", "k4", 24, 3, 9, at(4)), ("d", "k5", 404, 2, 1, at(4))],
        [("b", "k3", 24, 3, 2, at(5)), ("c", "k4", 5, 2, 1, at(1)), ("d", "k5", 6, 2, 2, at(6))],
    ]
    wanted = [
        [("a", 5, "Kelp", "k2", 1, at(1)), ("b", 6, "Crab", "k3", 1, at(2))],
        [("a", 5, "Kelp", "k1", 2, at(3)), ("b", 6, "Crab", "k3", 1, at(2))],
        [("a", 5, "Kelp", "k1", 2, at(3)), ("d", 6, "Crab", "k5", 1, at(6))],
    ]
    for number, (rows, want) in enumerate(zip(batches, wanted)):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/source")
        got = jobs.abandoned_carts(jobs.stream_source(spark, f"{tmp_path}/source", "web_events"), ei, ph,
                                   f"{tmp_path}/table", f"{tmp_path}/checkpoint")
        assert sorted(map(tuple, got.collect())) == want
        if number == 1:  # what a version has dropped stays off the list
            jobs.CARTS.compact(spark, f"{tmp_path}/table")
            assert sorted(map(tuple, jobs.current_abandoned_carts(spark, f"{tmp_path}/table", ph).collect())) == want


def test_abandoned_carts_stream_equals_its_statement(spark, scratch, odd):
    src = _events_source(spark, scratch, odd, name="carts")
    ei, ph = read_table(spark, odd, "event_identifier"), read_table(spark, odd, "page_hierarchy")
    got = jobs.abandoned_carts(jobs.stream_source(spark, src, "web_events", max_files_per_trigger=1), ei, ph,
                               f"{src}-table", f"{src}-ckpt")
    assert sorted(map(tuple, got.collect()), key=_key) == _carts(spark, odd)
    per_page = got.groupBy("page_name").sum("cart_adds")
    batch = cs.enrich_events(read_table(spark, odd, "web_events"), ei, ph)
    assert same_rows(per_page, fn.product_abandoned(batch))


def test_compaction_keeps_the_result_at_every_point(spark, scratch, odd, monkeypatch):
    from shopwise.streaming import changelog

    table = _shuffled(f"{odd}/customer_transactions.parquet", 7)
    half = table.num_rows // 2
    base = f"{scratch}/compacted-{uuid.uuid4().hex}"
    _write_parts(table.slice(0, half), f"{base}/source", 3)

    def stream():
        return jobs.running_balances(
            jobs.stream_source(spark, f"{base}/source", "customer_transactions", max_files_per_trigger=1),
            f"{base}/table", f"{base}/ckpt")

    def balances():
        return sorted(map(tuple, jobs.current_balances(spark, f"{base}/table").collect()))

    reading = stream()
    before = balances()
    assert changelog.stored_parts(spark, f"{base}/table") == (None, [0, 1, 2])

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(changelog, "publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.BALANCES.compact(spark, f"{base}/table")
    assert changelog.stored_parts(spark, f"{base}/table") == (None, [0, 1, 2]) and balances() == before
    for _ in range(2):  # compacting again changes nothing
        jobs.BALANCES.compact(spark, f"{base}/table")
        assert changelog.stored_parts(spark, f"{base}/table") == (2, [])
        assert balances() == before == sorted(map(tuple, reading.collect()))  # also for a reader from before
    stored = spark.read.parquet(f"{base}/table/_compacted/through_2")
    assert stored.count() == len(before)
    _write_parts(table.slice(half), f"{base}/source", 2, ["late-0", "late-1"])
    late = stream()
    assert changelog.stored_parts(spark, f"{base}/table") == (2, [3, 4])
    txns = read_table(spark, odd, "customer_transactions")
    last = lg.closing_balances(txns).groupBy("customer_id").agg({"month_end": "max"}).count()
    assert late.count() == last and late.agg({"txn_count": "sum"}).first()[0] == table.num_rows
    jobs.BALANCES.compact(spark, f"{base}/table")
    assert same_rows(jobs.current_balances(spark, f"{base}/table"), late)


def test_monthly_visits_stream(spark, scratch, odd):
    src = _events_source(spark, scratch, odd, name="visits")
    base = f"{scratch}/visits-{uuid.uuid4().hex}"
    got = jobs.monthly_visits(jobs.stream_source(spark, src, "web_events", max_files_per_trigger=1),
                              f"{base}/table", f"{base}/ckpt")
    assert same_rows(got, cs.monthly_visits(read_table(spark, odd, "web_events")))


def test_running_balances_stream(spark, scratch, odd):
    txns = read_table(spark, odd, "customer_transactions")
    src = f"{scratch}/txns-{uuid.uuid4().hex}"
    _split(f"{odd}/customer_transactions.parquet", src, 3, order=5)
    base = f"{scratch}/balances-{uuid.uuid4().hex}"
    got = jobs.running_balances(
        jobs.stream_source(spark, src, "customer_transactions", max_files_per_trigger=1),
        f"{base}/table", f"{base}/ckpt")
    from pyspark.sql import functions as F
    from shopwise.functions import signed_amount
    want = txns.groupBy("customer_id").agg(
        F.sum(signed_amount("txn_type", "txn_amount")).cast("bigint").alias("balance"),
        F.count(F.lit(1)).alias("txn_count"), F.max("txn_date").alias("last_txn_date"))
    assert same_rows(got, want)
    last = lg.closing_balances(txns).groupBy("customer_id").agg(F.max_by("closing_balance", "month_end"))
    assert same_rows(got.select("customer_id", "balance"), last)


def test_hourly_page_views_stream(spark, scratch, odd):
    from pyspark.sql import functions as F
    src = _events_source(spark, scratch, odd, name="hourly")
    ei, ph = read_table(spark, odd, "event_identifier"), read_table(spark, odd, "page_hierarchy")
    base = f"{scratch}/hourly-{uuid.uuid4().hex}"
    got = jobs.hourly_page_views(jobs.stream_source(spark, src, "web_events", max_files_per_trigger=1),
                                 ei, ph, f"{base}/table", f"{base}/ckpt")
    ev = cs.enrich_events(read_table(spark, odd, "web_events"), ei, ph)
    want = (ev.where(F.col("event_name") == "Page View")
            .groupBy(F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("window_start"), "page_name")
            .agg(F.count(F.lit(1)).alias("views")))
    assert same_rows(got, want)


def test_hourly_page_views_with_lateness_bound(spark, scratch, odd):
    from pyspark.sql import functions as F
    src = _events_source(spark, scratch, odd, parts=1, name="hourly-late")
    ei, ph = read_table(spark, odd, "event_identifier"), read_table(spark, odd, "page_hierarchy")
    base = f"{scratch}/hourly-late-{uuid.uuid4().hex}"
    got = jobs.hourly_page_views(jobs.stream_source(spark, src, "web_events"), ei, ph,
                                 f"{base}/table", f"{base}/ckpt", allowed_lateness="3650 days")
    ev = cs.enrich_events(read_table(spark, odd, "web_events"), ei, ph)
    want = (ev.where(F.col("event_name") == "Page View")
            .groupBy(F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("window_start"), "page_name")
            .agg(F.count(F.lit(1)).alias("views")))
    assert same_rows(got, want)


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    from shopwise.plans import clickstream, streams
    from shopwise.plans import funnel as funnel_plans

    source = f"{data_root}/sf0.001"
    for name in ("event_identifier", "page_hierarchy", "web_events", "customer_transactions"):
        _write_parts(pq.read_table(f"{source}/{name}.parquet"), f"{tmp_path}/{name}.parquet", 3)
    folder = str(tmp_path)
    assert same_rows(streams.stream_ingest_web_events(spark, folder), read_table(spark, source, "web_events"))
    assert same_rows(streams.stream_monthly_visits(spark, folder), clickstream.monthly_visits(spark, source))
    assert same_rows(streams.stream_product_funnel(spark, folder), funnel_plans.product_funnel_complete(spark, source))
    for job in (streams.stream_running_balances, streams.stream_hourly_page_views):
        assert same_rows(job(spark, folder), job(spark, source))

def test_funnel_stream_stopped_between_publishing_and_commit(spark, scratch, odd, monkeypatch):
    src = _events_source(spark, scratch, odd, parts=3, name="stopped")
    ei, ph = read_table(spark, odd, "event_identifier"), read_table(spark, odd, "page_hierarchy")
    base = f"{scratch}/stopped-{uuid.uuid4().hex}"

    def stopping_writer(path):
        publish = changelog_writer(path)

        def write(batch, batch_id):
            publish(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped after publishing")
        return write

    def stream():
        return jobs.product_funnel(jobs.stream_source(spark, src, "web_events", max_files_per_trigger=1),
                                   ei, ph, f"{base}/table", f"{base}/ckpt")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "changelog_writer", stopping_writer)
        with pytest.raises(Exception, match="stopped after publishing"):
            stream()
    want = fn.product_funnel_complete(cs.enrich_events(read_table(spark, odd, "web_events"), ei, ph), ph)
    assert same_rows(stream(), want)
