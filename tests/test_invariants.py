"""Invariants that must hold on the real tables, whatever their size or partitioning."""

import pytest
from pyspark.sql import functions as F

from shopwise.functions import signed_amount
from shopwise.operators import clickstream as cs
from shopwise.operators import funnel as fn
from shopwise.operators import ledger as lg
from shopwise.operators import weekly_sales as wk
from shopwise.sources import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _events(spark, folder):
    return [read_table(spark, folder, t) for t in ("web_events", "event_identifier", "page_hierarchy")]


def test_cart_adds_split_into_abandoned_purchased_and_visitless(spark, folder):
    web, ei, ph = _events(spark, folder)
    ev = cs.enrich_events(web, ei, ph)
    funnel = {r["page_name"]: r for r in fn.product_funnel_complete(ev, ph).collect()}
    visitless = dict(ev.where((F.col("event_name") == "Add to Cart") & F.col("visit_id").isNull()
                              & F.col("product_category").isNotNull())
                     .groupBy("page_name").count().collect())
    for page, r in funnel.items():
        assert r["cart_adds"] == r["abandoned"] + r["purchased"] + visitless.get(page, 0)


def test_repartitioning_changes_nothing(spark, folder):
    web, ei, ph = _events(spark, folder)
    a = sorted(tuple(r) for r in fn.product_funnel_complete(cs.enrich_events(web, ei, ph), ph).collect())
    shuffled = web.repartition(17, "cookie_id")
    b = sorted(tuple(r) for r in fn.product_funnel_complete(cs.enrich_events(shuffled, ei, ph), ph).collect())
    assert a == b
    nodes = read_table(spark, folder, "customer_nodes")
    s1 = sorted(tuple(r) for r in lg.customer_stays(nodes).collect())
    s2 = sorted(tuple(r) for r in lg.customer_stays(nodes.repartition(13)).collect())
    assert s1 == s2


def test_demographic_shares_sum_to_one(spark, folder):
    ws = wk.clean_weekly_sales(read_table(spark, folder, "weekly_sales"))
    total = wk.demographic_share_of_total(ws).agg(F.sum("s")).first()[0]
    groups = wk.demographic_share_of_total(ws).count()
    assert abs(total - 1.0) <= 0.00005 * groups
    for year, p in wk.demographic_share(ws).groupBy("calendar_year").agg(F.sum("p")).collect():
        assert abs(p - 1.0) <= 0.00005 * 3


def test_last_closing_balance_is_the_signed_total(spark, folder):
    txns = read_table(spark, folder, "customer_transactions")
    last = dict(lg.closing_balances(txns).groupBy("customer_id")
                .agg(F.max_by("closing_balance", "month_end")).collect())
    total = dict(txns.groupBy("customer_id").agg(F.sum(signed_amount("txn_type", "txn_amount"))).collect())
    assert last == total
