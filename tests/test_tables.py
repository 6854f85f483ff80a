"""Loading and appending stored tables: schemas are enforced, rows are kept exactly."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopwise.plans import tables as table_jobs
from shopwise.sources import SchemaMismatch, append_rows, load_typed_tables, preview, read_table, replace_table


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_loaders_keep_every_row(spark, data_root):
    folder = f"{data_root}/odd"
    for job, names in ((table_jobs.load_diner_tables, ("menu", "purchases", "members")),
                       (table_jobs.load_ledger_tables, ("regions", "customer_nodes", "customer_transactions")),
                       (table_jobs.load_clickstream_tables,
                        ("users", "web_events", "event_identifier", "page_hierarchy"))):
        counts = dict(job(spark, folder).collect())
        assert set(counts) == set(names)
        for name in names:
            assert counts[name] == pq.ParquetFile(f"{folder}/{name}.parquet").metadata.num_rows
            stored = spark.table(f"{_database(job)}.{name}")
            assert multiset(stored) == multiset(read_table(spark, folder, name))


def _database(job):
    return {table_jobs.load_diner_tables: table_jobs.DINER_DATABASE,
            table_jobs.load_ledger_tables: table_jobs.LEDGER_DATABASE,
            table_jobs.load_clickstream_tables: table_jobs.CLICKSTREAM_DATABASE}[job]


def test_open_end_and_timestamps_unchanged(spark, data_root):
    folder = f"{data_root}/odd"
    table_jobs.load_ledger_tables(spark, folder).collect()
    open_rows = spark.table("ledger.customer_nodes").where("end_date = DATE'9999-12-31'").count()
    assert open_rows > 0
    table_jobs.load_clickstream_tables(spark, folder).collect()
    want = pq.read_table(f"{folder}/web_events.parquet").column("event_time").to_pylist()
    got = [r[0] for r in spark.table("clickstream.web_events").select("event_time").collect()]
    assert sorted(x for x in got if x) == sorted(x for x in want if x)


def test_bad_column_type_fails(spark):
    folder = tempfile.mkdtemp(prefix="shopwise-bad-")
    # Made-up broken input: a text price in the menu.
    pq.write_table(pa.table({"product_id": [1, 2], "product_name": ["a", "b"], "price": ["10", "x"]}),
                   f"{folder}/menu.parquet")
    with pytest.raises(SchemaMismatch):
        load_typed_tables(spark, folder, ["menu"], "bad_loads", f"{folder}/warehouse")
    pq.write_table(pa.table({"product_id": [1], "product_name": ["a"]}), f"{folder}/menu.parquet")
    with pytest.raises(SchemaMismatch):
        load_typed_tables(spark, folder, ["menu"], "bad_loads", f"{folder}/warehouse")
    assert not spark.catalog.tableExists("bad_loads.menu")


def test_append_by_name_keeps_duplicates_and_fails_cleanly(spark):
    folder = tempfile.mkdtemp(prefix="shopwise-append-")
    schema = "customer_id STRING, order_date DATE, product_id BIGINT"
    d = dt.date(2021, 1, 1)
    seed = spark.createDataFrame([("A", d, 1), ("A", d, 1), ("B", d, None)], schema)
    replace_table(seed, "purchases_target", "appends", f"{folder}/target")
    batch = spark.createDataFrame([(1, "A", d), (2, "C", None)],
                                  "product_id BIGINT, customer_id STRING, order_date DATE")
    after = append_rows(batch, "purchases_target", "appends")
    assert multiset(after) == sorted([("A", d, 1), ("A", d, 1), ("A", d, 1), ("B", d, None), ("C", None, 2)],
                                     key=_key)
    again = append_rows(batch, "purchases_target", "appends")
    assert again.count() == 7
    bad = spark.createDataFrame([("x", "A", d)], "product_id STRING, customer_id STRING, order_date DATE")
    with pytest.raises(SchemaMismatch):
        append_rows(bad, "purchases_target", "appends")
    assert spark.table("appends.purchases_target").count() == 7


@pytest.mark.parametrize("stopped", ["while writing", "before publishing"])
def test_an_append_that_stops_half_way_leaves_the_table(spark, tmp_path, monkeypatch, stopped):
    from shopwise.sources import tables

    name = f"stopped_{stopped.split()[0]}"
    replace_table(spark.range(4), name, "appends", f"{tmp_path}/{name}")
    batch = spark.range(100, 200)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        if stopped == "while writing":
            from pyspark.sql import functions as F
            batch = batch.select(F.when(F.col("id") < 199, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
        else:
            patched.setattr(tables, "publish", stop)
        with pytest.raises(Exception, match="stopped"):
            append_rows(batch, name, "appends")
    spark.catalog.refreshTable(f"appends.{name}")
    assert spark.table(f"appends.{name}").count() == 4
    assert append_rows(spark.range(2), name, "appends").count() == 6
    assert append_rows(spark.range(3), name, "appends").count() == 9
    replace_table(spark.range(1), name, "appends", f"{tmp_path}/{name}")
    assert spark.table(f"appends.{name}").count() == 1


def test_backfill_columns_places_and_retypes(spark):
    from pyspark.sql import functions as F
    from shopwise.sources import backfill_columns

    df = spark.createDataFrame([("1/2/20", 3, 9)], "week_date STRING, transactions INT, sales BIGINT")
    out = backfill_columns(df, {"transactions": F.col("transactions").cast("bigint"),
                                "week_number": F.lit(5), "avg": F.col("sales") / F.col("transactions")},
                           after="week_date")
    assert out.columns == ["week_date", "week_number", "avg", "transactions", "sales"]
    assert dict(out.dtypes)["transactions"] == "bigint"
    assert out.first()["avg"] == 3.0


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_audit_finds_and_stores_broken_links(spark, data_root, part):
    from sqlcheck import assert_matches_sql, duck

    folder = f"{data_root}/{part}"
    report = table_jobs.audit_table_links(spark, folder)
    assert_matches_sql(report, table_jobs.AUDIT_TABLE_LINKS_SQL, folder)
    for name, targets in table_jobs.TABLE_LINKS.items():
        broken = " OR ".join(f"{c} IS NULL OR {c} NOT IN (SELECT {c} FROM {t} WHERE {c} IS NOT NULL)"
                             for c, t in targets.items())
        stored = spark.table(f"quarantine.{name}")
        assert stored.schema == read_table(spark, folder, name).schema
        assert multiset(stored) == sorted(duck(f"SELECT * FROM {name} WHERE {broken}", folder)[1], key=_key)


def test_replacing_a_table_keeps_its_catalog_entry(spark, tmp_path):
    folder = f"{tmp_path}/replaced"
    replace_table(spark.range(3), "numbers", "replacing", folder)
    entry = spark.sql("DESCRIBE TABLE EXTENDED replacing.numbers").where("col_name = 'Created Time'").first()
    replace_table(spark.range(5), "numbers", "replacing", folder)
    assert spark.table("replacing.numbers").count() == 5
    assert spark.sql("DESCRIBE TABLE EXTENDED replacing.numbers").where("col_name = 'Created Time'").first() == entry
    replace_table(spark.range(2).selectExpr("id", "id % 2 AS part"), "numbers", "replacing", folder, ["part"])
    assert spark.table("replacing.numbers").columns == ["id", "part"]
    replace_table(spark.range(4), "numbers", "replacing", folder)
    assert spark.table("replacing.numbers").count() == 4


def test_preview_takes_the_first_rows_in_order(spark):
    rows = spark.createDataFrame([(3, "c"), (None, "n"), (1, "b"), (1, "a")], "n int, name string")
    assert [tuple(r) for r in preview(rows, ["n", "name"], 3).collect()] == [(None, "n"), (1, "a"), (1, "b")]
    assert preview(rows, ["n"], None).count() == 4
