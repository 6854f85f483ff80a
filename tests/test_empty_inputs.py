"""Empty inputs: per-key reports are empty, one-row reports give zeros or NULLs, nothing fails."""

from shopwise.operators import clickstream as cs
from shopwise.operators import funnel as fn
from shopwise.operators import graph
from shopwise.operators import ledger as lg
from shopwise.operators import weekly_sales as wk
from shopwise.sources import declared_schema


def empty(spark, table):
    return spark.createDataFrame([], declared_schema(table))


def test_ledger_on_empty_tables(spark):
    nodes, regions, txns = empty(spark, "customer_nodes"), empty(spark, "regions"), empty(spark, "customer_transactions")
    assert [tuple(r) for r in lg.unique_nodes(nodes).collect()] == [(0, 0)]
    assert [tuple(r) for r in lg.avg_reallocation_days(nodes).collect()] == [(None,)]
    assert lg.customer_stays(nodes).count() == 0
    assert lg.closing_balances(txns).count() == 0
    assert [tuple(r) for r in lg.balance_transitions(txns).collect()] == [(0, None, None, None, None, None)]
    assert lg.ledger_month_end_report(txns).count() == 0
    assert lg.node_occupancy(nodes, regions).count() == 0


def test_weekly_sales_on_empty_table(spark):
    ws = wk.clean_weekly_sales(empty(spark, "weekly_sales"))
    assert ws.count() == 0
    assert [tuple(r) for r in wk.before_after(ws).collect()] == [(0, 0, 0, None)]
    assert [tuple(r) for r in wk.before_after_disjoint(ws).collect()] == [(4, 0, 0, 0, None), (12, 0, 0, 0, None)]
    assert wk.missing_weeks(ws).count() == 52
    assert wk.demographic_share_of_total(ws).count() == 0


def test_clickstream_on_empty_events(spark, data_root):
    from shopwise.sources import read_table

    odd = f"{data_root}/odd"
    ei, ph = read_table(spark, odd, "event_identifier"), read_table(spark, odd, "page_hierarchy")
    ev = cs.enrich_events(empty(spark, "web_events"), ei, ph)
    assert [tuple(r) for r in cs.checkout_dropoff(ev).collect()] == [(None,)]
    complete = fn.product_funnel_complete(ev, ph).collect()
    assert complete and all(r["viewed"] == r["cart_adds"] == 0 for r in complete)
    assert fn.product_funnel(ev).count() == 0
    assert fn.most_viewed(fn.product_funnel(ev)).count() == 0
    assert [tuple(r) for r in fn.avg_view_to_cart(fn.product_funnel(ev)).collect()] == [(None,)]
    ranks = graph.page_transition_rank(ev, ph).collect()
    assert len(ranks) == ph.count() and abs(sum(r["rank"] for r in ranks) - 1) < 1e-9
