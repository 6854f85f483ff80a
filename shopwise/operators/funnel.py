"""Product and category funnels: views, cart adds, purchased and abandoned adds.

A cart add is *purchased* when its visit has a Purchase event anywhere, and
*abandoned* when its visit (non-NULL) has none; an add without a visit id is
neither. Event order inside a visit is ignored and repeated rows count.

Plan. All four measures come from one scan of the events:

1. count views, adds and purchases per (visit, key) -- map-side partial
   aggregation shrinks even a huge visit to one row per key per task;
2. spread the visit's purchase flag over its few (visit, key) rows with a
   window partitioned by visit -- the window sees aggregated rows only, at
   most one per key, never the raw events of a visit;
3. sum per key.

The same plan serves pages, categories and months by changing the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwise.functions import month_start, rounded_ratio
from shopwise.operators.clickstream import ADD_TO_CART, NON_PRODUCT_PAGES, PAGE_VIEW, PURCHASE

FUNNEL_MEASURES = ["viewed", "cart_adds", "abandoned", "purchased"]
PRODUCT_KEYS = ["page_name", "product_category"]


def visit_counts(ev: DataFrame, keys: list) -> DataFrame:
    """Views, adds and purchases per (visit, keys); page views come without their visit."""
    name = F.col("event_name")
    relevant = ev.where(name.isin(PAGE_VIEW, ADD_TO_CART, PURCHASE))
    # Views count whatever their visit does: without its id they shrink to a row per key before any shuffle.
    relevant = relevant.withColumn("visit_id", F.when(name != PAGE_VIEW, F.col("visit_id")))
    return relevant.groupBy("visit_id", *keys).agg(
        F.count_if(name == PAGE_VIEW).alias("views"),
        F.count_if(name == ADD_TO_CART).alias("adds"),
        F.count_if(name == PURCHASE).alias("buys"))


def _flagged(counts: DataFrame) -> DataFrame:
    flag = F.max(F.col("buys") > 0).over(Window.partitionBy("visit_id"))
    return counts.withColumn("visit_purchased", F.col("visit_id").isNotNull() & flag)


def visit_page_counts(ev: DataFrame, keys: list) -> DataFrame:
    """Views, adds and purchases per (visit, keys) with the visit's purchase flag."""
    return _flagged(visit_counts(ev, keys))


def funnel_counts(counts: DataFrame, keys: list) -> DataFrame:
    """The four funnel measures per key from :func:`visit_counts`, where the category is non-NULL.

    Keys with events but none counted (for example only promotions) are not
    listed; callers filter or complete the rows as their report needs.
    """
    per_visit = _flagged(counts)
    if "product_category" in keys:
        # Purchase events sit on pages without a category: they set the visit
        # flag above, then drop out of the counts here.
        per_visit = per_visit.where(F.col("product_category").isNotNull())
    has_visit = F.col("visit_id").isNotNull()
    return (per_visit.groupBy(*keys).agg(
        F.sum("views").alias("viewed"),
        F.sum("adds").alias("cart_adds"),
        F.sum(F.when(has_visit & ~F.col("visit_purchased"), F.col("adds")).otherwise(0)).alias("abandoned"),
        F.sum(F.when(F.col("visit_purchased"), F.col("adds")).otherwise(0)).alias("purchased")))


def _all_positive(df: DataFrame) -> DataFrame:
    cond = None
    for m in FUNNEL_MEASURES:
        c = F.col(m) > 0
        cond = c if cond is None else cond & c
    return df.where(cond)


def product_funnel(ev: DataFrame) -> DataFrame:
    """Funnel per categorised product page, keeping products with all four counts above 0."""
    return _all_positive(funnel_counts(visit_counts(ev, PRODUCT_KEYS), PRODUCT_KEYS)).select(*PRODUCT_KEYS, *FUNNEL_MEASURES)


def product_funnel_complete(ev: DataFrame, page_hierarchy: DataFrame) -> DataFrame:
    """Funnel for every categorised page of ``page_hierarchy``, zeros kept."""
    return complete_funnel(visit_counts(ev, PRODUCT_KEYS), page_hierarchy)


def complete_funnel(counts: DataFrame, page_hierarchy: DataFrame) -> DataFrame:
    """As :func:`product_funnel_complete`, from the :func:`visit_counts` of every page."""
    pages = (page_hierarchy.where(F.col("product_category").isNotNull())
             .select(*PRODUCT_KEYS))
    joined = pages.join(funnel_counts(counts, PRODUCT_KEYS), PRODUCT_KEYS, "left")
    return joined.select(*PRODUCT_KEYS,
                         *[F.coalesce(F.col(m), F.lit(0).cast("bigint")).alias(m) for m in FUNNEL_MEASURES])


def category_funnel(ev: DataFrame) -> DataFrame:
    """Funnel per product category, computed from the events themselves."""
    counts = funnel_counts(visit_counts(ev, ["product_category"]), ["product_category"])
    return _all_positive(counts).select("product_category", *FUNNEL_MEASURES)


def monthly_product_funnel(ev: DataFrame) -> DataFrame:
    """Funnel per calendar month of the event and categorised page; no zero filter.

    A visit's purchase flag looks across all months.
    """
    dated = ev.withColumn("month_start", month_start(F.col("event_time")))
    keys = ["month_start", *PRODUCT_KEYS]
    counts = funnel_counts(visit_counts(dated, keys), keys)
    return (counts.where((F.col("viewed") > 0) | (F.col("cart_adds") > 0))
            .select("month_start", *PRODUCT_KEYS, *FUNNEL_MEASURES))


def product_views(ev: DataFrame) -> DataFrame:
    """Page views per categorised product page."""
    return (ev.where((F.col("event_name") == PAGE_VIEW) & F.col("product_category").isNotNull())
            .groupBy(*PRODUCT_KEYS).agg(F.count(F.lit(1)).alias("viewed")))


def product_cart_adds(ev: DataFrame) -> DataFrame:
    """Cart adds per categorised product page."""
    return (ev.where((F.col("event_name") == ADD_TO_CART) & F.col("product_category").isNotNull())
            .groupBy(*PRODUCT_KEYS).agg(F.count(F.lit(1)).alias("cart_adds")))


def _adds_by_status(ev: DataFrame, purchased: bool, exclude=NON_PRODUCT_PAGES) -> DataFrame:
    per_visit = visit_page_counts(ev, ["page_name"]).where(~F.col("page_name").isin(list(exclude)))
    status = F.col("visit_purchased") if purchased else (
        F.col("visit_id").isNotNull() & ~F.col("visit_purchased"))
    name = "purchased" if purchased else "abandoned"
    counts = per_visit.groupBy("page_name").agg(
        F.sum(F.when(status, F.col("adds")).otherwise(0)).alias(name))
    return counts.where(F.col(name) > 0)


def product_abandoned(ev: DataFrame, exclude=NON_PRODUCT_PAGES) -> DataFrame:
    """Cart adds per page in visits that never purchase."""
    return _adds_by_status(ev, purchased=False, exclude=exclude)


def product_purchased(ev: DataFrame, exclude=NON_PRODUCT_PAGES) -> DataFrame:
    """Cart adds per page in visits that purchase."""
    return _adds_by_status(ev, purchased=True, exclude=exclude)


def _leader(funnel: DataFrame, measure) -> DataFrame:
    return funnel.orderBy(F.desc(measure), F.asc("page_name")).limit(1).select("page_name")


def most_viewed(funnel: DataFrame) -> DataFrame:
    """The page with the most views; ties to the smallest name."""
    return _leader(funnel, "viewed")


def most_added(funnel: DataFrame) -> DataFrame:
    """The page with the most cart adds."""
    return _leader(funnel, "cart_adds")


def most_purchased(funnel: DataFrame) -> DataFrame:
    """The page with the most purchased cart adds."""
    return _leader(funnel, "purchased")


def most_abandoned(funnel: DataFrame) -> DataFrame:
    """The page with the most abandoned cart adds (by count, not rate)."""
    return _leader(funnel, "abandoned")


def best_view_to_purchase(funnel: DataFrame) -> DataFrame:
    """The page with the highest ``100 * purchased / viewed`` (4-place ratio)."""
    rated = funnel.select("page_name", rounded_ratio("purchased", "viewed", 2, times=100).alias("p"))
    return rated.orderBy(F.desc_nulls_last("p"), F.asc("page_name")).limit(1)


def _mean_rate(funnel: DataFrame, num: str, den: str, name: str) -> DataFrame:
    # Each rate is 100 * (num / den to 4 places), i.e. a whole number of
    # hundredths of a percent; the mean is taken exactly on those.
    hundredths = rounded_ratio(num, den, 0, times=10000).cast("bigint")
    totals = funnel.agg(F.sum(hundredths).alias("_sum"), F.count(hundredths).alias("_n"))
    return totals.select(rounded_ratio("_sum", F.col("_n") * 100, 2).alias(name))


def avg_view_to_cart(funnel: DataFrame) -> DataFrame:
    """Unweighted mean of the view-to-cart-add percentage over the funnel's products."""
    return _mean_rate(funnel, "cart_adds", "viewed", "avg_view_to_cart_add")


def avg_cart_to_purchase(funnel: DataFrame) -> DataFrame:
    """Unweighted mean of the cart-add-to-purchase percentage over the funnel's products."""
    return _mean_rate(funnel, "purchased", "cart_adds", "avg_cart_add_to_purchase")


def highest_abandon_rate(funnel_complete: DataFrame) -> DataFrame:
    """The product with the highest ``100 * abandoned / cart_adds``, to 2 places."""
    rated = (funnel_complete.where(F.col("cart_adds") > 0)
             .select("page_name", rounded_ratio("abandoned", "cart_adds", 2, times=100).alias("p")))
    return rated.orderBy(F.desc("p"), F.asc("page_name")).limit(1)
