"""Hand-worked cases of regions by day, statements, baskets, cohorts, scores, visitors and buying times."""

import datetime as dt
import random
import statistics

import pytest

from shopwise.operators import clickstream as cs
from shopwise.operators import ledger as lg
from shopwise.operators import links
from shopwise.operators.medians import exact_medians

OPEN = dt.date(9999, 12, 31)


def day(month, number):
    return dt.date(2020, month, number)


def at(minute, second=0):
    return dt.datetime(2023, 1, 2, 10 + minute // 60, minute % 60, second)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(x is None, str(x)) for x in r])


@pytest.fixture(scope="module")
def regions(spark):
    return spark.createDataFrame([(1, "North"), (2, "South")], "region_id long, region_name string")


def test_the_last_allocation_covering_the_day_decides(spark, regions):
    # Customer 7 has one long allocation, a short one within it, and two that start on one day.
    nodes = spark.createDataFrame(
        [(7, 1, 1, day(1, 1), OPEN), (7, 2, 1, day(2, 10), day(2, 20)), (7, 2, 1, day(2, 10), day(2, 20)),
         (7, 3, 1, day(4, 1), day(4, 30)), (7, 2, 5, day(4, 1), day(4, 30))],
        "customer_id long, region_id long, node_id int, start_date date, end_date date")
    txns = spark.createDataFrame(
        [(7, day(2, 9), "deposit", 100), (7, day(2, 10), "purchase", 10), (7, day(2, 20), "withdrawal", 5),
         (7, day(2, 20), "withdrawal", 5), (7, day(2, 21), "deposit", None), (7, day(4, 5), "refund", 8),
         (8, day(2, 1), "deposit", 3)], "customer_id long, txn_date date, txn_type string, txn_amount int")
    assert rows(lg.region_cash_flow(txns, nodes, regions)) == [
        (day(2, 1), 1, "North", 2, 100, 0, 0), (day(2, 1), 2, "South", 3, 0, 10, 10),
        (day(2, 1), None, None, 1, 3, 0, 0), (day(4, 1), 3, None, 1, 0, 0, 0)]


def test_moves_between_regions(spark, regions):
    nodes = spark.createDataFrame(
        [(1, 1, 1, day(1, 1), day(1, 9)), (1, 2, 1, day(1, 10), day(1, 19)), (1, 1, 1, day(1, 20), day(1, 24)),
         (1, 2, 1, day(1, 25), day(3, 1)), (1, 2, 4, day(3, 2), OPEN),
         (2, 2, 1, day(1, 5), day(2, 9)), (2, 9, 1, day(3, 10), OPEN), (2, 9, 1, day(3, 10), OPEN)],
        "customer_id long, region_id long, node_id int, start_date date, end_date date")
    assert rows(lg.region_moves(nodes, regions)) == [
        (day(1, 1), 1, "North", 2, "South", 1), (day(1, 1), 2, "South", 1, "North", 1), (day(3, 1), 2, "South", 9, None, 1)]


def test_statement_of_a_customer_without_transactions_for_a_month(spark):
    txns = spark.createDataFrame(
        [(1, day(1, 11), "deposit", 31), (1, day(1, 31), "withdrawal", 41), (1, day(1, 31), "bonus", 99), (1, day(3, 1), "deposit", 10),
         (2, day(3, 31), "deposit", None)], "customer_id long, txn_date date, txn_type string, txn_amount int")
    assert rows(lg.monthly_balance_statements(txns)) == [
        (1, day(1, 1), 0, -10, 610 / 31, -10, 1), (1, day(2, 1), -10, -10, -10.0, -10, 29), (1, day(3, 1), -10, 0, 0.0, 0, 0),
        (2, day(3, 1), 0, 0, 0.0, 0, 0)]


def test_visitors_count_once_in_each_period(spark):
    seen = [("a", 1), ("a", 1), ("a", 3), ("b", 3), ("b", 12), (None, 14)]
    events = spark.createDataFrame([(c, dt.datetime(2023, 1, d, 9)) for c, d in seen], "cookie_id string, event_time timestamp_ntz")
    got = {r["active_day"].day: tuple(r)[1:] for r in cs.active_visitors(events).collect()}
    assert [got[d] for d in (1, 2, 3, 8, 9, 10, 12, 14)] == [
        (1, 1, 1, 1), (0, 1, 1, 0), (2, 2, 2, 1), (0, 2, 2, 0), (0, 2, 2, 0), (0, 0, 2, 0), (1, 1, 2, 0), (0, 1, 2, 0)]
    assert len(got) == 14


@pytest.fixture(scope="module")
def shop(spark):
    """Made-up visits: v1 to v3 buy, v4 does not; v1 adds kelp twice and is seen with two cookies."""
    types = spark.createDataFrame([(1, "Page View"), (2, "Add to Cart"), (3, "Purchase")],
                                  "event_type long, event_name string")
    pages = spark.createDataFrame([(3, "Kelp", "Plants", 3), (4, "Crab", "Shellfish", 4), (22, "Card", None, 22),
                                   (23, "Checkout", None, None), (24, "Confirmation", None, None)],
                                  "page_id long, page_name string, product_category string, product_id long")
    events = spark.createDataFrame(
        [("v1", "k1", 3, 1, 1, at(0)), ("v1", "k1", 4, 2, 3, at(2)), ("v1", "k2", 3, 2, 2, at(3)), ("v1", "k2", 3, 2, 2, at(3)),
         ("v1", "k1", 24, 3, 4, at(6)), ("v2", "k1", 3, 2, 1, at(0)), ("v2", "k1", 22, 2, 2, at(1)), ("v2", "k1", 24, 3, 3, at(9)),
         ("v3", "k3", 23, 2, 1, at(0)), ("v3", "k3", 24, 3, 2, at(0, 30)), ("v4", "k3", 3, 2, 1, at(5)), ("v4", "k3", 4, 2, 2, at(5)),
         (None, "k3", 3, 9, 1, at(59))],
        "visit_id string, cookie_id string, page_id long, event_type long, sequence_number int, event_time timestamp_ntz")
    return events, types, pages


def test_products_bought_together(shop):
    events, types, pages = shop
    together = cs.products_bought_together(cs.enrich_events(events, types, pages), pages)
    assert rows(together) == [(3, "Kelp", 22, "Card", 1, 1.0), (3, "Kelp", 4, "Crab", 1, 1.0)]


def test_time_to_purchase(shop):
    events, types, pages = shop
    lasted = cs.visit_time_to_purchase(cs.enrich_events(events, types, pages), pages)
    assert rows(lasted) == [("Plants", 2, 7.5, 7.5), (None, 1, 0.5, 0.5)]


def test_activity_over_all_cookies_of_a_user(spark, shop):
    events, types, _ = shop
    users = spark.createDataFrame([(1, "k1"), (1, "k2"), (1, "k2"), (2, "k3"), (2, "k1"), (3, None), (4, "k9")],
                                  "user_id long, cookie_id string")
    assert rows(cs.user_activity(users, events, types)) == [
        (1, 2, 2, 2, at(0), at(9), at(6)), (2, 2, 4, 3, at(0), at(59), at(0, 30)),
        (3, 0, 0, 0, None, None, None), (4, 1, 0, 0, None, None, None)]


def test_exact_medians_of_large_values(spark):
    rng = random.Random(6)
    values = {key: [rng.choice([0, 1, rng.getrandbits(20), rng.getrandbits(52)]) for _ in range(size)]
              for key, size in (("a", 1), ("b", 2), ("c", 501), (None, 500))}
    table = spark.createDataFrame([(k, v) for k, some in values.items() for v in some], "key string, value long")
    got = {key: median for key, median in exact_medians(table, "key", "value").collect()}
    assert got == {key: statistics.median(some) for key, some in values.items()}


def test_links_of_an_empty_and_of_a_broken_table(spark, regions):
    nodes = spark.createDataFrame([(1, "a"), (9, "b"), (9, "b"), (None, "c"), (2, None)], "region_id long, _known string")
    for table, want, broken in ((nodes, (5, 1, 2, 1), 3), (nodes.limit(0), (0, 0, 0, 0), 0)):
        values = links.link_values(table, {"region_id": regions})
        assert rows(links.link_report(values, "nodes", ["region_id"])) == [("nodes", "region_id", *want)]
        assert links.broken_rows(table, values, ["region_id"]).count() == broken
