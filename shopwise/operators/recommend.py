"""Suggesting products to visitors who have bought before.

A page is suggested for how many visitors bought it and for how much more often
than by chance it is bought by visitors who share the pages already bought.
Both are learned from all purchases. Purchases after a point in time,
kept out of the learning, tell how often suggestions come true, beside
suggesting the most bought products alone.

Scale notes. Purchases shrink to one row per visitor and page first. A visitor
meets only the closest pages of each page they bought and as many of the most
bought ones as must hold enough new ones, so the work grows with the purchases
and not with visitors times pages.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwise.operators.clickstream import ADD_TO_CART, NON_PRODUCT_PAGES, purchasing_visit_ids
from shopwise.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)


def bought_pages(ev: DataFrame, exclude=NON_PRODUCT_PAGES) -> DataFrame:
    """``cookie_id``, ``page_id`` and ``bought_at``: when a visitor first added a page in a visit that purchases."""
    added = (ev.where((F.col("event_name") == ADD_TO_CART) & ~F.col("page_name").isin(list(exclude))
                      & F.col("cookie_id").isNotNull())
             .groupBy("visit_id", "cookie_id", "page_id").agg(F.min("event_time").alias("bought_at")))
    return (added.join(purchasing_visit_ids(ev), "visit_id", "left_semi")
            .groupBy("cookie_id", "page_id").agg(F.min("bought_at").alias("bought_at")))


def related_pages(bought: DataFrame, closest: int = 20, smoothing: float = 10.0) -> DataFrame:
    """The ``closest`` pages to each page: ``page_id``, ``other_id`` and ``closeness``.

    Closeness is the logarithm of how many times more often buyers of the page chose the other
    than all buyers do. It compares choices and not visitors: else all pages would be close,
    because some visitors buy more of everything. ``smoothing`` imagined choices by
    chance keep rare pairs from standing out. Only pairs above chance count.
    """
    baskets = bought.groupBy("cookie_id").agg(F.collect_set("page_id").alias("pages"))
    pairs = (baskets.select("pages", F.explode("pages").alias("page_id"))
             .select("page_id", F.explode("pages").alias("other_id"))
             .groupBy("page_id", "other_id").agg(F.count(F.lit(1)).alias("both")))
    # A page's pair with itself counts its buyers.
    choices = pairs.groupBy("page_id").agg(F.sum("both").alias("_all"),
                                           F.max(F.when(F.expr("page_id = other_id"), F.col("both"))).alias("buyers"))
    buys = choices.agg(F.sum("buyers")).scalar()
    expected = ((F.col("_all") - F.col("page_buyers")).cast("double") * F.col("other_buyers")
                / (buys - F.col("page_buyers")))
    best = Window.partitionBy("page_id").orderBy(F.desc("closeness"), "other_id")
    return (pairs.where("page_id <> other_id")
            .join(choices.withColumnRenamed("buyers", "page_buyers"), "page_id")
            .join(choices.select(F.col("page_id").alias("other_id"), F.col("buyers").alias("other_buyers")), "other_id")
            .withColumn("closeness", F.log((F.col("both") + smoothing) / (expected + smoothing)))
            .where("closeness > 0").withColumn("_place", F.row_number().over(best))
            .where(F.col("_place") <= closest).select("page_id", "other_id", "closeness"))


def suggest(bought: DataFrame, count: int = 3, use_related: bool = True) -> DataFrame:
    """``count`` pages for every visitor in ``bought`` (``cookie_id``, ``page_id``, each pair once).

    Returns ``cookie_id``, ``suggestion_rank`` (from 1) and ``page_id``: pages that others
    bought and the visitor did not, fewer only if there are no more. Without
    ``use_related`` they are the most bought ones.
    """
    # One row per page: one window holds them all.
    by_buyers = Window.partitionBy(F.lit(0)).orderBy(F.desc("buyers"), "page_id")
    pages = (bought.groupBy("page_id").agg(F.count(F.lit(1)).alias("buyers"))
             .withColumn("place", F.row_number().over(by_buyers)))
    # Among the first (pages bought + count) pages, at least count are new to the visitor.
    offers = (bought.groupBy("cookie_id").agg(F.count(F.lit(1)).alias("own"))
              .select("cookie_id", F.explode(F.sequence(F.lit(1), F.col("own").cast("int") + count)).alias("place"))
              .join(pages, "place").select("cookie_id", "page_id", F.lit(0.0).alias("closeness")))
    if use_related:
        related = (bought.join(related_pages(bought), "page_id")
                   .select("cookie_id", F.col("other_id").alias("page_id"), "closeness"))
        offers = offers.unionByName(related)
    own = bought.select("cookie_id", "page_id", F.lit(None).cast("double").alias("closeness"))
    new = (offers.unionByName(own).groupBy("cookie_id", "page_id")
           .agg(F.sum("closeness").alias("closeness"), F.max(F.col("closeness").isNull()).alias("_own"))
           .where("not _own").join(pages.select("page_id", "buyers"), "page_id"))
    best = Window.partitionBy("cookie_id").orderBy(F.desc(F.log("buyers") + F.col("closeness")), "page_id")
    return (new.withColumn("suggestion_rank", F.row_number().over(best))
            .where(F.col("suggestion_rank") <= count).select("cookie_id", "suggestion_rank", "page_id"))


def suggestion_quality(bought: DataFrame, count: int = 3, learn_share: float = 0.8) -> DataFrame:
    """How often suggestions are bought later: one row for related pages and one for the most bought ones.

    The first ``learn_share`` of the purchases (``bought`` with ``bought_at``) are learned from. Visitors
    who are among them and buy a further page afterwards are asked. Returns ``method``,
    ``suggestions``, ``bought`` and ``hit_rate`` (NULL without suggestions).
    """
    timed = bought.withColumn("_second", F.unix_seconds(F.col("bought_at").cast("timestamp")))
    until = timed.agg(F.percentile_approx("_second", learn_share, 10_000)).scalar()
    timed = timed.withColumn("_early", F.col("_second") <= until)
    early = timed.where("_early").select("cookie_id", "page_id")
    later = timed.where("not _early").select("cookie_id", "page_id", F.lit(True).alias("_hit"))
    results = []
    for method, use_related in (("related", True), ("most bought", False)):
        asked = suggest(early, count, use_related).join(later.select("cookie_id").distinct(), "cookie_id", "left_semi")
        results.append(asked.join(later, ["cookie_id", "page_id"], "left").agg(
            F.lit(method).alias("method"), F.count(F.lit(1)).alias("suggestions"), F.count("_hit").alias("bought")))
    return results[0].unionByName(results[1]).withColumn("hit_rate", F.try_divide("bought", "suggestions"))


def recommend_products(ev: DataFrame, page_hierarchy: DataFrame, count: int = 3) -> DataFrame:
    """``count`` products for every visitor who has bought, best first.

    Related pages take part only if they did at least as well on later purchases
    as the most bought products alone; both rates are logged.
    """
    ensure_checkpoint_dir(ev.sparkSession)
    bought = bought_pages(ev).checkpoint()  # read by the measurement and by the final suggestions
    rates = {row["method"]: row["hit_rate"] or 0.0 for row in suggestion_quality(bought, count).collect()}
    log.info("share of suggestions bought later: %s", rates)
    chosen = suggest(bought.drop("bought_at"), count, rates["related"] >= rates["most bought"])
    return (chosen.join(page_hierarchy.select("page_id", "page_name"), "page_id")
            .select("cookie_id", "suggestion_rank", "page_id", "page_name"))
