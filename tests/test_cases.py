"""Hand-worked cases: small tables built here, expected values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopwise.operators import clickstream as cs
from shopwise.operators import funnel as fn
from shopwise.operators import ledger as lg
from shopwise.operators import model
from shopwise.operators import weekly_sales as wk


def D(s):
    return dt.date.fromisoformat(s)


def rows(df, *cols):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


# Purchases and loyalty -------------------------------------------------------

@pytest.fixture(scope="module")
def diner(spark):
    """Made-up purchases of two members, K and L, and a guest, M."""
    menu = spark.createDataFrame([(11, "sushi", 9), (12, "dal", 7), (13, "tacos", 5)],
                                 "product_id BIGINT, product_name STRING, price INT")
    purchases = spark.createDataFrame(
        [("K", D("2021-01-05"), 12), ("K", D("2021-01-05"), 13), ("K", D("2021-01-12"), 11),
         ("K", D("2021-01-14"), 13), ("K", D("2021-01-23"), 12),
         ("L", D("2021-01-04"), 13), ("L", D("2021-01-08"), 12), ("L", D("2021-01-15"), 13),
         ("L", D("2021-01-18"), 11),
         ("M", D("2021-01-07"), 11), ("M", D("2021-01-07"), 12), ("M", D("2021-01-31"), 12)],
        "customer_id STRING, order_date DATE, product_id BIGINT")
    members = spark.createDataFrame([("K", D("2021-01-12")), ("L", D("2021-01-13"))],
                                    "customer_id STRING, join_date DATE")
    return purchases, menu, members


# Allocations and ledger ------------------------------------------------------

OPEN = "9999-12-31"


@pytest.fixture(scope="module")
def bank(spark):
    """Made-up allocations and transactions of three customers in two regions."""
    nodes = [(21, 7, 1, "2020-02-01", "2020-02-04"), (21, 7, 1, "2020-02-05", "2020-02-10"),
             (21, 7, 4, "2020-02-11", OPEN),
             (22, 7, 2, "2020-02-03", "2020-02-13"), (22, 7, 3, "2020-02-14", OPEN),
             (23, 8, 5, "2020-03-01", "2020-03-08"), (23, 8, 2, "2020-03-09", "2020-03-10"),
             (23, 8, 2, "2020-03-11", OPEN),
             (22, 7, 2, "2020-02-03", "2020-02-13")]  # a repeated row
    nodes_df = spark.createDataFrame([(c, r, n, D(a), D(b)) for c, r, n, a, b in nodes],
                                     "customer_id BIGINT, region_id BIGINT, node_id INT, start_date DATE, "
                                     "end_date DATE")
    regions = spark.createDataFrame([(7, "North"), (8, "South"), (9, "West")], "region_id BIGINT, region_name STRING")
    txns = [(21, "2020-02-01", "deposit", 200), (21, "2020-02-20", "purchase", 50),
            (21, "2020-04-02", "withdrawal", 30),
            (22, "2020-02-03", "deposit", 80), (22, "2020-03-15", "purchase", 100),
            (23, "2020-03-01", "deposit", 500), (23, "2020-04-10", "deposit", 40)]
    txns_df = spark.createDataFrame([(c, D(d), t, a) for c, d, t, a in txns],
                                    "customer_id BIGINT, txn_date DATE, txn_type STRING, txn_amount INT")
    return nodes_df, regions, txns_df


def test_node_counts(bank):
    nodes, regions, _ = bank
    assert rows(lg.unique_nodes(nodes)) == [(5, 6)]
    assert rows(lg.nodes_per_region(nodes, regions)) == [("North", 4), ("South", 2)]
    assert rows(lg.customers_per_region(nodes, regions)) == [("North", 2), ("South", 1)]


def test_allocation_lengths(bank):
    nodes, regions, _ = bank
    # Lengths of 3, 5, 10, 7 and 1 days; merged, 9, 10 and 7.
    assert rows(lg.avg_reallocation_days(nodes)) == [(5.2,)]
    assert rows(lg.avg_merged_stay_days(nodes)) == [(8.67,)]
    assert rows(lg.reallocation_percentiles(nodes, regions)) == [("North", 5.0, 8.0, 9.5), ("South", 4.0, 5.8, 6.7)]


def test_customer_stays(bank):
    nodes, _, _ = bank
    assert rows(lg.customer_stays(nodes).where("customer_id <> 22")) == [
        (21, 7, 1, D("2020-02-01"), D("2020-02-10"), 2), (21, 7, 4, D("2020-02-11"), D(OPEN), 1),
        (23, 8, 2, D("2020-03-09"), D(OPEN), 2), (23, 8, 5, D("2020-03-01"), D("2020-03-08"), 1)]


def test_transactions(spark, bank):
    _, _, txns = bank
    assert rows(lg.transaction_summary(txns)) == [("deposit", 4, 820), ("purchase", 2, 150), ("withdrawal", 1, 30)]
    assert rows(lg.avg_deposits(txns)) == [(1.33, 273.33)]
    assert rows(lg.monthly_active_customers(txns)) == []
    extra = spark.createDataFrame([(21, D("2020-02-25"), "deposit", 5)], txns.schema)
    assert rows(lg.monthly_active_customers(txns.unionByName(extra))) == [(D("2020-02-01"), 1)]


def test_closing_balances(bank):
    _, _, txns = bank
    got = {}
    for c, m, _, b in rows(lg.closing_balances(txns)):
        got.setdefault(c, []).append((m.month, b))
    assert got == {21: [(2, 150), (3, 150), (4, 120)], 22: [(2, 80), (3, -20), (4, -20)], 23: [(3, 500), (4, 540)]}
    nets = rows(lg.closing_balances(txns).where("customer_id = 22"), "month_end", "net_change")
    assert nets == [(D("2020-02-29"), 80), (D("2020-03-31"), -100), (D("2020-04-30"), 0)]


def test_balance_transitions(bank):
    _, _, txns = bank
    # 150 stays 150, 80 turns to -20, 500 grows to 540.
    assert rows(lg.balance_transitions(txns)) == [(3, 0.0, 100.0, 33.33, 33.33, 33.33)]


def test_month_end_report(spark, bank):
    _, _, txns = bank
    extra = spark.createDataFrame([(21, D("2020-02-25"), "deposit", 5)], txns.schema)
    assert rows(lg.ledger_month_end_report(txns.unionByName(extra))) == [
        (D("2020-02-29"), 2, 235, 0, 1), (D("2020-03-31"), 3, 635, 1, 0), (D("2020-04-30"), 3, 645, 1, 0)]


# Weekly sales ------------------------------------------------------------------

def test_clean_weekly_sales(spark):
    raw = spark.createDataFrame(
        [("15/6/20", "ASIA", "Retail", "C1", "New", 200, 201),
         ("31/12/18", "ASIA", "Retail", "F2", "New", 3, 10),
         ("1/1/21", "ASIA", "Retail", "F4", "New", 0, 5),
         ("2/1/95", "ASIA", "Retail", "C12", "New", 2, 8),
         ("31/2/20", "ASIA", "Retail", None, "New", 1, 1),
         ("2019-06-17", "ASIA", "Retail", "null", "Guest", 1, 1),
         ("15/6/20\n", "ASIA", "Retail", "null", "Guest", 1, 1),
         ("", "ASIA", "Retail", "c1", "Guest", None, 1)],
        "week_date STRING, region STRING, platform STRING, segment STRING, customer_type STRING, "
        "transactions INT, sales BIGINT")
    cleaned = wk.clean_weekly_sales(raw).select("week_date", "week_number", "age_band", "demographic",
                                                "avg_transaction")
    got = [tuple(r) for r in cleaned.collect()]
    assert sorted(got, key=str) == sorted([
        (D("2020-06-15"), 25, "Young Adults", "Couples", 1.01),
        (D("2018-12-31"), 53, "Middle Aged", "Families", 3.33),
        (D("2021-01-01"), 0, "Retirees", "Families", None),
        (D("1995-01-02"), 1, "Unknown", "Couples", 4.0),
        (None, None, "Unknown", "Unknown", 1.0),
        (None, None, "Unknown", "Unknown", 1.0),
        (None, None, "Unknown", "Unknown", 1.0),
        (None, None, "Young Adults", "Unknown", None)], key=str)


def test_week_numbers_against_day_counts(spark):
    days = spark.range(0, 365 * 41).select(F.date_add(F.lit(D("1990-01-01")), F.col("id").cast("int")).alias("d"))
    from shopwise.functions import monday_week_number
    jan1 = F.make_date(F.year("d"), F.lit(1), F.lit(1))
    dow = ((F.dayofweek(jan1) + 5) % 7) + 1
    by_count = (F.floor((F.dayofyear("d") - 1 + dow - 1) / 7) + F.when(dow <= 4, 1).otherwise(0)).cast("int")
    bad = days.where(monday_week_number(F.col("d")) != by_count).count()
    assert bad == 0


@pytest.fixture(scope="module")
def nine_mondays(spark):
    start = D("2020-05-18")
    data = [(start + dt.timedelta(days=7 * i), i + 1) for i in range(9)]
    return spark.createDataFrame(data, "week_date DATE, sales BIGINT")


def test_before_after_periods(nine_mondays):
    assert rows(wk.before_after(nine_mondays, D("2020-06-15"), 28)) == [(15, 35, 20, 133.33)]
    got = rows(wk.before_after_disjoint(nine_mondays, D("2020-06-15"), (4,)))
    assert got == [(4, 10, 26, 16, 160.0)]


def test_share_and_combine(spark):
    # Made-up sales that add up to 20.
    sales = spark.createDataFrame([(2030, "Solo", 6), (2030, "Solo", 2), (2030, "Pair", 4), (2031, "Solo", 5),
                                   (2031, "Group", 3)], "calendar_year INT, demographic STRING, sales INT")
    assert rows(wk.share_of_total(sales, ["calendar_year", "demographic"], "sales")) == [
        (2030, "Pair", 0.2), (2030, "Solo", 0.4), (2031, "Group", 0.15), (2031, "Solo", 0.25)]
    wide = spark.createDataFrame([(2031, 4, 1, 7, 0), (2032, 0, 3, 2, 2)],
                                 "calendar_year INT, web INT, app INT, shop INT, stall INT")
    got = rows(wk.combine_measures(wide, "calendar_year", {"online": ["web", "app"], "local": ["shop", "stall"]}))
    assert got == [(2031, 5, 7), (2032, 3, 4)]


# Clickstream -------------------------------------------------------------------

HOME, LAMP, MUG, RUG, CHECKOUT, CONFIRMATION = 1, 3, 4, 5, 6, 7
VIEW, ADD, BUY = 1, 2, 3
CLICKS = "visit_id STRING, cookie_id STRING, page_id BIGINT, event_type BIGINT, sequence_number INT, " \
         "event_time TIMESTAMP_NTZ"


@pytest.fixture(scope="module")
def shop(spark):
    """Made-up visits to a shop with three products."""
    pages = [(HOME, "Home Page", None, None), (2, "All Products", None, None), (LAMP, "Lamp", "Decor", 1),
             (MUG, "Mug", "Decor", 2), (RUG, "Rug", "Decor", 3), (CHECKOUT, "Checkout", None, None),
             (CONFIRMATION, "Confirmation", None, None)]
    visits = {
        "a1": [(HOME, VIEW), (MUG, VIEW), (MUG, ADD), (CHECKOUT, VIEW), (CONFIRMATION, BUY)],
        "a2": [(HOME, VIEW), (LAMP, VIEW), (LAMP, ADD), (MUG, VIEW), (MUG, ADD), (CHECKOUT, VIEW)],
        "a3": [(RUG, VIEW), (MUG, VIEW), (HOME, VIEW)],
        "a4": [(LAMP, VIEW), (LAMP, ADD), (RUG, VIEW), (CHECKOUT, VIEW), (CONFIRMATION, BUY)],
        "a5": [(HOME, VIEW)]}
    events = [(visit, f"c-{visit}", page, kind, i, dt.datetime(2023, 3, 6, 18, i))
              for visit, steps in visits.items() for i, (page, kind) in enumerate(steps, 1)]
    web = spark.createDataFrame(events, CLICKS)
    ph = spark.createDataFrame(pages, "page_id BIGINT, page_name STRING, product_category STRING, product_id BIGINT")
    ei = spark.createDataFrame([(VIEW, "Page View"), (ADD, "Add to Cart"), (BUY, "Purchase")],
                               "event_type BIGINT, event_name STRING")
    return web, ei, ph


def test_click_measures(shop):
    web, ei, ph = shop
    ev = cs.enrich_events(web, ei, ph)
    assert rows(cs.events_by_type(web)) == [(VIEW, 14), (ADD, 4), (BUY, 2)]
    assert rows(cs.purchase_visit_rate(web, ei)) == [(0.4,)]
    assert rows(cs.checkout_dropoff(ev)) == [(33.33,)]
    assert rows(cs.checkout_dropoff_by_visit(ev)) == [(33.33, 20.0)]
    assert [tuple(r) for r in cs.top_pages(ev, 3).collect()] == [("Home Page", 4), ("Checkout", 3), ("Mug", 3)]
    assert [tuple(r) for r in cs.top_purchased_products(ev, 3).collect()] == [("Lamp", 1), ("Mug", 1)]
    assert cs.top_purchased_products(ev, None, attribution="event").count() == 0
    first = rows(cs.purchasing_visits(ev, ei, ph), "visit_id", "sequence_number", "page_name")
    assert first == [("a1", 1, "Home Page"), ("a4", 1, "Lamp")]


def test_funnels(shop):
    web, ei, ph = shop
    ev = cs.enrich_events(web, ei, ph)
    complete = fn.product_funnel_complete(ev, ph)
    assert rows(complete, "page_name", *fn.FUNNEL_MEASURES) == [("Lamp", 2, 2, 1, 1), ("Mug", 3, 2, 1, 1),
                                                                ("Rug", 2, 0, 0, 0)]
    funnel = fn.product_funnel(ev)
    assert rows(funnel, "page_name") == [("Lamp",), ("Mug",)]
    assert rows(fn.most_viewed(funnel)) == [("Mug",)]
    for tied in (fn.most_added, fn.most_abandoned, fn.most_purchased):
        assert rows(tied(funnel)) == [("Lamp",)]
    assert rows(fn.best_view_to_purchase(funnel)) == [("Lamp", 50.0)]
    assert rows(fn.avg_view_to_cart(funnel)) == [(83.34,)]  # the mean of 100 and 66.67
    assert rows(fn.avg_cart_to_purchase(funnel)) == [(50.0,)]
    assert rows(fn.highest_abandon_rate(complete)) == [("Lamp", 50.0)]
    assert rows(fn.category_funnel(ev)) == [("Decor", 7, 4, 2, 2)]


def test_model_features_end_at_the_checkout(spark, shop):
    web, ei, ph = shop
    later = spark.createDataFrame([("a4", "c-a4", MUG, VIEW, 6, dt.datetime(2023, 3, 6, 19))], CLICKS)
    before, after = (rows(model.visit_features(cs.enrich_events(x, ei, ph), [LAMP, MUG]))
                     for x in (web, web.unionByName(later)))
    assert before == after


def test_funnel_invariant_with_odd_rows(spark, shop):
    web, ei, ph = shop
    # Made-up odd rows: an add without a visit id, an add in a visit without purchase, unknown codes.
    odd = spark.createDataFrame(
        [(None, "c-x", LAMP, ADD, 1, dt.datetime(2023, 3, 7)), ("a3", "c-a3", MUG, ADD, 4, dt.datetime(2023, 3, 7)),
         ("a3", "c-a3", 404, VIEW, 5, dt.datetime(2023, 3, 7)), ("a3", "c-a3", MUG, 0, 6, dt.datetime(2023, 3, 7))],
        CLICKS)
    ev = cs.enrich_events(web.unionByName(odd), ei, ph)
    counts = rows(fn.product_funnel_complete(ev, ph), "page_name", *fn.FUNNEL_MEASURES)
    assert counts == [("Lamp", 2, 3, 1, 1), ("Mug", 3, 3, 2, 1), ("Rug", 2, 0, 0, 0)]


def test_stays_across_month_blocks(spark):
    # Made-up history: one stay crossing three months, then a move and a move back.
    rows = [(9, 1, 1, D("2020-01-25"), D("2020-01-31")), (9, 1, 1, D("2020-02-01"), D("2020-02-10")),
            (9, 1, 1, D("2020-02-11"), D("2020-03-05")), (9, 1, 2, D("2020-03-06"), D("2020-03-06")),
            (9, 2, 2, D("2020-03-07"), D("2020-04-01")), (9, 1, 1, D("2020-04-02"), D("9999-12-31")),
            (9, 1, 1, D("2020-04-02"), D("9999-12-31"))]
    nodes = spark.createDataFrame(rows, "customer_id BIGINT, region_id BIGINT, node_id INT, "
                                        "start_date DATE, end_date DATE")
    assert rows_sorted(lg.customer_stays(nodes)) == [
        (9, 1, 1, D("2020-01-25"), D("2020-03-05"), 3),
        (9, 1, 1, D("2020-04-02"), D("9999-12-31"), 1),
        (9, 1, 2, D("2020-03-06"), D("2020-03-06"), 1),
        (9, 2, 2, D("2020-03-07"), D("2020-04-01"), 1)]


def rows_sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_monthly_funnel_purchase_in_a_later_month(spark, shop):
    _, ei, ph = shop
    # Made-up visit that adds a mug on 31 January and buys on 1 February, and one that only views.
    web = spark.createDataFrame([("m1", "c1", MUG, VIEW, 1, dt.datetime(2023, 1, 31, 23, 50)),
                                 ("m1", "c1", MUG, ADD, 2, dt.datetime(2023, 1, 31, 23, 55)),
                                 ("m1", "c1", CONFIRMATION, BUY, 3, dt.datetime(2023, 2, 1, 0, 5)),
                                 ("m2", "c2", MUG, VIEW, 1, dt.datetime(2023, 2, 3, 9, 0))], CLICKS)
    assert rows(fn.monthly_product_funnel(cs.enrich_events(web, ei, ph))) == [
        (D("2023-01-01"), "Mug", "Decor", 1, 1, 0, 1), (D("2023-02-01"), "Mug", "Decor", 1, 0, 0, 0)]
