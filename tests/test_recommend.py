"""Steps of visits in order, and suggestions learned from purchases."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from shopwise.operators import clickstream as cs
from shopwise.operators import recommend
from shopwise.plans import analytics, clickstream

EVENTS = "visit_id string, event_name string, page_name string, product_id long, sequence_number int"
STEPS = {"view": ("Page View", "Kelp", 3), "add": ("Add to Cart", "Kelp", 3), "checkout": ("Page View", "Checkout", None),
         "buy": ("Purchase", "Confirmation", None), "home": ("Page View", "Home Page", None)}


def funnel(spark, visits, **kwargs):
    rows = [(visit, *STEPS[step], place) for visit, steps in visits for step, place in steps]
    return [tuple(r) for r in cs.ordered_visit_funnel(spark.createDataFrame(rows, EVENTS), **kwargs).collect()]


def test_steps_count_only_in_order(spark):
    visits = [("whole", [("view", 1), ("home", 2), ("add", 3), ("checkout", 5), ("buy", 9), ("buy", 9)]),
              ("add first", [("add", 1), ("view", 2), ("checkout", 3), ("buy", 4)]),
              ("one place", [("view", 1), ("add", 2), ("checkout", 2), ("buy", 3)]),
              ("no view", [("add", 1), ("checkout", 2), ("buy", 3)]),
              (None, [("view", 1), ("add", 2)])]
    assert funnel(spark, visits) == [(1, "Product view", 3, None), (2, "Cart add", 2, 66.67), (3, "Checkout", 1, 50.0),
                                     (4, "Purchase", 1, 100.0)]
    assert funnel(spark, []) == [(1, "Product view", 0, None), (2, "Cart add", 0, None), (3, "Checkout", 0, None),
                                 (4, "Purchase", 0, None)]


def test_blocks_do_not_change_the_steps(spark):
    rng = random.Random(4)
    visits = [(f"v{n}", [(rng.choice(list(STEPS)), rng.randrange(-5, 20)) for _ in range(rng.randrange(12))])
              for n in range(200)]
    assert funnel(spark, visits, block=3) == funnel(spark, visits)


def bought_table(spark, baskets):
    start = dt.datetime(2023, 1, 1)
    return spark.createDataFrame(
        [(cookie, page, start + dt.timedelta(hours=hour)) for cookie, pages in baskets for page, hour in pages],
        "cookie_id string, page_id long, bought_at timestamp_ntz")


def test_related_products_come_first_and_every_visitor_gets_enough(spark):
    # Made-up shoppers: 1 and 2 go together, 3 and 4 too; 5 is the most bought; one shopper has everything but 6.
    baskets = [(f"a{n}", [(1, 0), (2, 0)]) for n in range(60)] + [(f"b{n}", [(3, 0), (4, 0)]) for n in range(60)]
    baskets += [(f"c{n}", [(5, 0)]) for n in range(70)] + [("one", [(1, 0)]), ("six", [(6, 0)])]
    baskets += [("most", [(page, 0) for page in range(1, 6)])]
    bought = bought_table(spark, baskets).drop("bought_at")
    got = defaultdict(list)
    for row in sorted(recommend.suggest(bought).collect()):
        got[row["cookie_id"]].append((row["suggestion_rank"], row["page_id"]))
    assert set(got) == {cookie for cookie, _ in baskets}
    assert got["one"][0] == (1, 2)
    assert got["most"] == [(1, 6)]
    assert all([rank for rank, _ in pages] == [1, 2, 3] for cookie, pages in got.items() if cookie != "most")
    plain = {row["page_id"] for row in recommend.suggest(bought, 1, use_related=False).where("cookie_id = 'one'").collect()}
    assert plain == {5}


def test_later_purchases_measure_the_suggestions(spark):
    # Made-up shoppers who buy the partner of their first product a day later; 9 is bought more than any.
    baskets = [(f"p{n}", [(1, 0), (2, 1)]) for n in range(80)] + [(f"q{n}", [(3, 0), (4, 1)]) for n in range(80)]
    baskets += [(f"r{n}", [(9, 0)]) for n in range(150)]
    baskets += [(f"s{n}", [(1, 0), (2, 90)]) for n in range(20)] + [(f"t{n}", [(3, 0), (4, 90)]) for n in range(20)]
    quality = {row["method"]: row for row in
               recommend.suggestion_quality(bought_table(spark, baskets), count=1, learn_share=0.9).collect()}
    assert (quality["related"]["suggestions"], quality["related"]["bought"]) == (40, 40)
    assert quality["most bought"]["hit_rate"] == 0.0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_suggestions_are_new_to_each_visitor(spark, data_root, name):
    folder = f"{data_root}/{name}"
    bought = defaultdict(set)
    for row in recommend.bought_pages(clickstream.enriched(spark, folder)).collect():
        bought[row["cookie_id"]].add(row["page_id"])
    got = defaultdict(list)
    for row in analytics.recommend_products(spark, folder).collect():
        got[row["cookie_id"]].append((row["suggestion_rank"], row["page_id"]))
    every = set().union(*bought.values())
    assert set(got) == {cookie for cookie, pages in bought.items() if every - pages}
    for cookie, pages in got.items():
        assert sorted(rank for rank, _ in pages) == list(range(1, min(3, len(every - bought[cookie])) + 1))
        suggested = {page for _, page in pages}
        assert len(suggested) == len(pages) and suggested <= every - bought[cookie]
