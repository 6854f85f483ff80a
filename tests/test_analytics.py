"""Jobs without a single fixed answer: error bounds, brute-force versions and held-out accuracy."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopwise.operators import forecast, graph, ledger, model
from shopwise.plans import analytics, clickstream, ledger as ledger_plans, weekly_sales
from shopwise.sources import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_approx_monthly_visits_within_bound(spark, folder):
    exact = dict(clickstream.monthly_visits(spark, folder).collect())
    approx = dict(clickstream.approx_monthly_visits(spark, folder).collect())
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_approx_product_reach_within_bound(spark, folder):
    ev = clickstream.enriched(spark, folder)
    exact = dict(ev.where((F.col("event_name") == "Page View") & F.col("product_category").isNotNull())
                 .groupBy("page_name").agg(F.count_distinct("cookie_id")).collect())
    approx = dict(clickstream.approx_product_reach(spark, folder).collect())
    assert set(approx) == set(exact)
    for page, n in exact.items():
        assert abs(approx[page] - n) <= 0.05 * n


def test_approx_percentiles_rank_bound(spark, folder):
    nodes, regions = read_table(spark, folder, "customer_nodes"), read_table(spark, folder, "regions")
    closed = (ledger.allocations(nodes).where(F.col("end_date") != F.lit(ledger.OPEN_END))
              .join(regions, "region_id")
              .select("region_name", F.datediff("end_date", "start_date").alias("d")).collect())
    by_region = defaultdict(list)
    for name, d in closed:
        by_region[name].append(d)
    got = {r[0]: r[1:] for r in ledger_plans.approx_reallocation_percentiles(spark, folder).collect()}
    assert set(got) == set(by_region)
    for name, values in by_region.items():
        values = np.array(values)
        n = len(values)
        for q, v in zip((0.5, 0.8, 0.95), got[name]):
            assert v in set(values.tolist())
            assert (values < v).sum() <= q * n + 0.01 * n
            assert (values <= v).sum() >= q * n - 0.01 * n


def _brute_rank(edges, pages, damping=0.85):
    idx = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    w = np.zeros((n, n))
    for s, d, c in edges:
        w[idx[s], idx[d]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        for i in range(n):
            flow += r[i] * w[i] / out[i] if out[i] > 0 else r[i] / n
        r = (1 - damping) / n + damping * flow
    return {p: r[idx[p]] for p in pages}


def test_page_transitions_split_blocks_match(spark):
    # A made-up long visit whose sequence numbers span several blocks, with a repeated row,
    # a same-page pair and a late row whose time is out of sequence order.
    rows = []
    pages = [1, 2, 3, 3, 4, 2, 1, 5]
    for i, p in enumerate(pages * 5):
        rows.append(("big", "c1", p, 1, 10 * i + 1, dt.datetime(2023, 1, 1) + dt.timedelta(seconds=i)))
    rows.append(rows[7])
    rows.append(("small", "c2", 2, 1, 1, dt.datetime(2023, 1, 2)))
    rows.append(("small", "c2", 4, 2, 2, dt.datetime(2023, 1, 1)))
    rows.append((None, "c3", 1, 1, 1, dt.datetime(2023, 1, 2)))
    ev = spark.createDataFrame(rows, "visit_id STRING, cookie_id STRING, page_id BIGINT, event_type BIGINT, "
                                     "sequence_number INT, event_time TIMESTAMP_NTZ")
    whole = sorted(tuple(r) for r in graph.page_transitions(ev).collect())
    split = sorted(tuple(r) for r in graph.page_transitions(ev, block=7).collect())
    assert whole == split
    expected = defaultdict(int)
    seq = pages * 5
    for a, b in zip(seq, seq[1:]):
        expected[(a, b)] += 1
    expected[(2, 4)] += 1
    assert whole == sorted((a, b, c) for (a, b), c in expected.items())


def test_pagerank_matches_power_iteration(spark):
    # Made-up graph with a page that has no outgoing moves (5) and one never visited (6).
    edges = [(1, 2, 3), (2, 3, 1), (3, 1, 2), (3, 3, 1), (2, 5, 2), (4, 1, 1)]
    pages = [1, 2, 3, 4, 5, 6]
    e = spark.createDataFrame(edges, "src_page_id BIGINT, dst_page_id BIGINT, weight BIGINT")
    p = spark.createDataFrame([(x,) for x in pages], "page_id BIGINT")
    got = dict(graph.pagerank(p, e).collect())
    want = _brute_rank(edges, pages)
    assert abs(sum(got.values()) - 1) < 1e-9
    for page in pages:
        assert abs(got[page] - want[page]) < 1e-8


def test_visit_purchase_model_generalises(spark, folder):
    scored = analytics.visit_purchase_model(spark, folder)
    visits = clickstream.visit_summary(spark, folder)
    assert scored.count() == visits.count()
    quality = model.holdout_quality(scored).first()
    assert quality["auc"] > 0.65
    assert quality["accuracy"] > max(quality["base_rate"], 1 - quality["base_rate"])


def test_forecast_against_brute_force(spark, folder):
    ws = weekly_sales.cleaned(spark, folder).where(F.col("week_date").isNotNull()).toPandas()
    got = {(r["region"], r["platform"], r["week_number"]): r["forecast_sales"]
           for r in analytics.weekly_sales_forecast(spark, folder).collect()}
    pivot = dt.date(2020, 6, 15)
    sums = ws.groupby(["region", "platform", "calendar_year", "week_number"]).agg(
        sales=("sales", "sum"), week_date=("week_date", "min")).reset_index()
    # Every series must have every Monday from the pivot that the shop was open in either year.
    dates = sums.week_date.map(lambda d: d if d.year == 2020 else d + dt.timedelta(days=364))
    weeks = set(sums.week_number[(dates >= pivot) & (sums.calendar_year >= 2019)])
    names = set(zip(sums.region, sums.platform))
    assert set(got) == {(*name, w) for name in names for w in weeks}
    for (region, platform), g in sums.groupby(["region", "platform"]):
        this = g[g.calendar_year == 2020].set_index("week_number")
        last = g[g.calendar_year == 2019].set_index("week_number")["sales"]
        before = this[this.week_date < pivot]
        shared = [w for w in before.index if w in last.index]
        for w in weeks:
            if w in last.index and shared:
                want = last[w] * before.loc[shared, "sales"].sum() / last.loc[shared].sum()
            else:
                want = before["sales"].mean()
            assert abs(got[region, platform, w] - want) <= 0.5 + 1e-6


def test_forecast_without_sales_a_year_earlier(spark):
    # Made-up series: one sold nothing last year, one has no rows last year.
    rows = [("NORTH", 2019, 24, "2019-06-10", 0), ("NORTH", 2019, 25, "2019-06-17", 0),
            ("NORTH", 2020, 24, "2020-06-08", 40), ("SOUTH", 2020, 24, "2020-06-08", 70)]
    ws = spark.createDataFrame([(r, "Retail", y, w, dt.date.fromisoformat(d), s) for r, y, w, d, s in rows],
                               "region STRING, platform STRING, calendar_year INT, week_number INT, "
                               "week_date DATE, sales BIGINT")
    got = {r["region"]: (r["week_date"], r["actual_sales"], r["forecast_sales"])
           for r in forecast.weekly_sales_forecast(ws).collect()}
    assert got == {"NORTH": (dt.date(2020, 6, 15), None, 40), "SOUTH": (dt.date(2020, 6, 15), None, 70)}


def test_balance_segments_cover_every_customer(spark, folder):
    out = analytics.customer_balance_segments(spark, folder)
    customers = read_table(spark, folder, "customer_transactions").select("customer_id").distinct().count()
    assert out.count() == customers
    assert out.select("customer_id").distinct().count() == customers
    levels = (out.groupBy("segment").agg(F.avg("avg_balance").alias("b")).orderBy("segment").collect())
    assert [r["segment"] for r in levels] == list(range(len(levels)))
    assert [r["b"] for r in levels] == sorted(r["b"] for r in levels)


def test_balance_percentiles_rank_bound(spark, folder):
    txns = read_table(spark, folder, "customer_transactions")
    nodes, regions = read_table(spark, folder, "customer_nodes"), read_table(spark, folder, "regions")
    got = ledger.balance_percentiles_by_region(txns, nodes, regions).collect()
    assert got
    cb = {(r[0], r[1]): r[3] for r in ledger.closing_balances(txns).collect()}
    months_of = defaultdict(list)
    for cust, month_end in cb:
        months_of[cust].append(month_end)
    region_of = dict(regions.collect())
    placed = defaultdict(set)
    for c, reg, start, end in nodes.select("customer_id", "region_id", "start_date", "end_date").collect():
        for month_end in months_of.get(c, []):
            if start <= month_end <= end:
                placed[(c, month_end)].add(reg)
    groups = defaultdict(list)
    for (cust, month_end), regs in placed.items():
        groups[(region_of[min(regs)], month_end)].append(cb[(cust, month_end)])
    assert len(got) == len(groups)
    for name, month_end, customers, p50, p95 in got:
        values = np.array(groups[(name, month_end)])
        assert customers == len(values)
        for q, v in ((0.5, p50), (0.95, p95)):
            n = len(values)
            assert (values < v).sum() <= q * n + 0.01 * n + 1
            assert (values <= v).sum() >= q * n - 0.01 * n - 1


def test_page_paths_match_brute_force(spark):
    # A made-up long visit over several small blocks, a repeated row, a one-row block,
    # a short visit and a row without a visit.
    rows = []
    seq_pages = [1, 2, 3, 3, 4, 2, 1, 5, 2, 2, 4]
    seqs = [1, 2, 3, 5, 6, 9, 10, 11, 14, 20, 21]
    for i, (p, q) in enumerate(zip(seq_pages, seqs)):
        rows.append(("big", "c1", p, 1, q, dt.datetime(2023, 1, 1) + dt.timedelta(seconds=i)))
    rows.append(rows[4])
    rows += [("s", "c2", 3, 1, 1, dt.datetime(2023, 1, 2)), ("s", "c2", 4, 2, 2, dt.datetime(2023, 1, 2)),
             ("s", "c2", 5, 1, 3, dt.datetime(2023, 1, 2)), (None, "c3", 1, 1, 1, dt.datetime(2023, 1, 2))]
    ev = spark.createDataFrame(rows, "visit_id STRING, cookie_id STRING, page_id BIGINT, event_type BIGINT, "
                                     "sequence_number INT, event_time TIMESTAMP_NTZ")
    expected = defaultdict(int)
    for path in (seq_pages, [3, 4, 5]):
        for a, b, c in zip(path, path[1:], path[2:]):
            expected[(a, b, c)] += 1
    want = sorted((a, b, c, n) for (a, b, c), n in expected.items())
    for block in (graph.BLOCK, 4, 3, 2):
        got = sorted(tuple(r) for r in graph.page_paths(ev, 3, block=block).collect())
        assert got == want, block


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_visit_page_paths_match_sql(spark, data_root, name):
    from sqlcheck import assert_matches_sql

    path = f"{data_root}/{name}"
    assert_matches_sql(analytics.visit_page_paths(spark, path), analytics.VISIT_PAGE_PATHS_SQL, path,
                       ordered=True)
