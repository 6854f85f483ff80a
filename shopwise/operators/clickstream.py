"""Clickstream measures over ``web_events`` and its two lookups.

``web_events`` holds one row per event (visit_id, cookie_id, page_id,
event_type, sequence_number, event_time); ``event_identifier`` names the
event codes and ``page_hierarchy`` describes the pages. Most jobs start from
:func:`enrich_events`, the inner star join with both lookups.

Scale notes. The lookups are tiny fixed tables: Spark broadcasts them after
checking their measured size against ``spark.sql.autoBroadcastJoinThreshold``
(and falls back to a shuffle join above it), so the event table is never
shuffled for the star join. One visit (a monitoring crawler) may hold a
large share of all events. Per-visit measures therefore use grouped
aggregation, whose map-side partial aggregation collapses a hot visit to one
row per task before the shuffle; nothing keeps a whole visit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwise.functions import rounded_ratio
from shopwise.operators.medians import exact_medians
from shopwise.session import ensure_checkpoint_dir

# Event and page names the measures refer to.
PAGE_VIEW = "Page View"
ADD_TO_CART = "Add to Cart"
PURCHASE = "Purchase"
PROMO_IMPRESSION = "Promo Impression"
PROMO_CLICK = "Promo Click"
CHECKOUT = "Checkout"
# Pages that are not products: left out of the product measures.
NON_PRODUCT_PAGES = ("Home Page", "All Products", "Checkout")
# Pages left out of the per-page event counts.
NAVIGATION_PAGES = ("Home Page", "All Products")

# Events of one visit from which on a join deals them out over several tasks.
BUSY_VISIT = 100_000

EVENT_COLUMNS = ["visit_id", "cookie_id", "page_id", "event_type", "sequence_number", "event_time"]
ENRICHED_COLUMNS = EVENT_COLUMNS + ["event_name", "page_name", "product_category", "product_id"]


def _is(name: str):
    return F.coalesce(F.col("event_name") == name, F.lit(False))


def enrich_events(web_events: DataFrame, event_identifier: DataFrame, page_hierarchy: DataFrame,
                  products_only: bool = False) -> DataFrame:
    """Events with their event name and page details; unknown codes are dropped."""
    out = (web_events
           .join(event_identifier.select("event_type", "event_name"), "event_type")
           .join(page_hierarchy.select("page_id", "page_name", "product_category", "product_id"),
                 "page_id")
           .select(*ENRICHED_COLUMNS))
    if products_only:
        out = out.where(F.col("product_id").isNotNull())
    return out


def named_events(web_events: DataFrame, event_identifier: DataFrame) -> DataFrame:
    """Every event with its event name (NULL for unknown codes); pages are not consulted."""
    return web_events.join(event_identifier.select("event_type", "event_name"), "event_type", "left")


def user_count(users: DataFrame) -> DataFrame:
    """Distinct users."""
    return users.agg(F.count_distinct("user_id").alias("users"))


def cookies_per_user(users: DataFrame) -> DataFrame:
    """Non-NULL cookie rows over distinct users, to 4 places."""
    totals = users.agg(F.count("cookie_id").alias("_cookies"),
                       F.count_distinct("user_id").alias("_users"))
    return totals.select(rounded_ratio("_cookies", "_users", 4).alias("c"))


def monthly_visits(web_events: DataFrame) -> DataFrame:
    """Distinct visits per month number of the event time, years pooled."""
    return (web_events.groupBy(F.month("event_time").alias("month"))
            .agg(F.count_distinct("visit_id").alias("count")))


def approx_monthly_visits(web_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct visits per month (relative error about ``rsd``)."""
    return (web_events.groupBy(F.month("event_time").alias("month"))
            .agg(F.approx_count_distinct("visit_id", rsd).cast("double").alias("visits")))


def events_by_type(web_events: DataFrame) -> DataFrame:
    """Rows per event type code, unknown codes included."""
    return web_events.groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))


def visit_flags(events: DataFrame) -> DataFrame:
    """One row per non-NULL visit with whether it purchased."""
    return (events.where(F.col("visit_id").isNotNull())
            .groupBy("visit_id").agg(F.max(_is(PURCHASE)).alias("purchased")))


def purchase_visit_rate(web_events: DataFrame, event_identifier: DataFrame) -> DataFrame:
    """Fraction of visits with a purchase event, to 4 places."""
    flags = visit_flags(named_events(web_events, event_identifier))
    totals = flags.agg(F.count_if("purchased").alias("_buy"), F.count(F.lit(1)).alias("_all"))
    return totals.select(rounded_ratio("_buy", "_all", 4).alias("p"))


def checkout_dropoff(ev: DataFrame) -> DataFrame:
    """``100 * (1 - purchase events / checkout-page events)``, to 2 places."""
    totals = ev.agg(F.count_if(_is(PURCHASE)).alias("_buy"),
                    F.count_if(F.col("page_name") == CHECKOUT).alias("_checkout"))
    return totals.select(
        rounded_ratio(F.col("_checkout") - F.col("_buy"), "_checkout", 2, times=100).alias("p"))


def checkout_dropoff_by_visit(ev: DataFrame) -> DataFrame:
    """Visits that view the checkout page and never purchase, as percentages."""
    per_visit = (ev.where(F.col("visit_id").isNotNull()).groupBy("visit_id").agg(
        F.max(_is(PAGE_VIEW) & (F.col("page_name") == CHECKOUT)).alias("_checkout"),
        F.max(_is(PURCHASE)).alias("_buy")))
    totals = per_visit.agg(
        F.count_if(F.col("_checkout") & ~F.col("_buy")).alias("_drop"),
        F.count_if("_checkout").alias("_checkouts"),
        F.count(F.lit(1)).alias("_all"))
    return totals.select(
        rounded_ratio("_drop", "_checkouts", 2, times=100).alias("pct_of_checkout_visits"),
        rounded_ratio("_drop", "_all", 2, times=100).alias("pct_of_all_visits"))


def top_pages(ev: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` pages with the most page views, ties by name."""
    counts = ev.where(_is(PAGE_VIEW)).groupBy("page_name").agg(F.count(F.lit(1)).alias("p"))
    return counts.orderBy(F.desc("p"), F.asc("page_name")).limit(k)


def category_engagement(ev: DataFrame) -> DataFrame:
    """Page views and cart adds per non-NULL product category."""
    return (ev.where(F.col("product_category").isNotNull())
            .groupBy("product_category")
            .agg(F.count_if(_is(PAGE_VIEW)).alias("p_view"),
                 F.count_if(_is(ADD_TO_CART)).alias("c_view")))


def purchasing_visit_ids(ev: DataFrame) -> DataFrame:
    """Distinct non-NULL visits that contain a purchase event."""
    return (ev.where(_is(PURCHASE) & F.col("visit_id").isNotNull())
            .select("visit_id").distinct())


def join_visits(ev: DataFrame, visits: DataFrame, how: str, most: int = BUSY_VISIT) -> DataFrame:
    """Join events with ``visits``, one row per visit, without a whole busy visit in one task.

    A visit with more than ``most`` events is dealt out over several parts, each
    of which meets its own copy of the visit's row. Few visits can be that
    busy, so the list of them is broadcast. Tasks keep their part of ``visits``
    in memory and pass the events by it, instead of sorting these.
    """
    busy = F.broadcast(ev.where(F.col("visit_id").isNotNull()).groupBy("visit_id")
                       .agg(F.ceil(F.count(F.lit(1)) / most).alias("_parts")).where(F.col("_parts") > 1))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = (ev.join(busy, "visit_id", "left")
             .withColumn("_part", F.monotonically_increasing_id() % parts).drop("_parts"))
    copies = (visits.join(busy, "visit_id", "left")
              .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))).drop("_parts"))
    return dealt.join(copies.hint("shuffle_hash"), ["visit_id", "_part"], how).drop("_part")


def top_purchased_products(ev: DataFrame, k: int | None = 3, exclude=NON_PRODUCT_PAGES,
                           attribution: str = "visit") -> DataFrame:
    """The ``k`` most bought products, ties by name (all of them when ``k`` is None).

    With ``attribution="visit"`` a product is bought when it was added to the
    cart in a visit that purchases (c counts those adds). With
    ``attribution="event"`` only Purchase events on the product's own page
    count; since purchases are recorded on the confirmation page, this form is
    usually empty and is kept for comparison with reports that counted that way.
    """
    if attribution == "event":
        counts = (ev.where(_is(PURCHASE) & ~F.col("page_name").isin(list(exclude))
                           & F.col("product_id").isNotNull())
                  .groupBy("page_name").agg(F.count(F.lit(1)).alias("c")))
    elif attribution == "visit":
        from shopwise.operators.funnel import visit_page_counts

        counts = (visit_page_counts(ev, ["page_name"])
                  .where(~F.col("page_name").isin(list(exclude)))
                  .groupBy("page_name")
                  .agg(F.sum(F.when(F.col("visit_purchased"), F.col("adds")).otherwise(0)).alias("c")))
    else:
        raise ValueError("attribution is 'visit' or 'event'")
    ranked = counts.where(F.col("c") > 0).orderBy(F.desc("c"), F.asc("page_name"))
    return ranked if k is None else ranked.limit(k)


def _first_events(ev: DataFrame, places: DataFrame) -> DataFrame:
    """The event at each visit's place in ``places`` (visit_id, sequence_number), as ``_first``.

    Of several there, the earliest counts, then the lowest page id and event code. Only events
    at those places meet: a visit with very many events is spread over its sequence numbers.
    """
    order = F.struct(*[F.col(c) for c in ("event_time", "page_id", "event_type", "cookie_id")])
    return (ev.join(places, ["visit_id", "sequence_number"])
            .groupBy("visit_id", "sequence_number").agg(F.min(order).alias("_first")))


def purchasing_visits(ev: DataFrame, event_identifier: DataFrame,
                      page_hierarchy: DataFrame) -> DataFrame:
    """The first event of every visit that contains a purchase.

    First is the lowest sequence number, then the earliest time, page id and
    event code. A grouped aggregation finds the purchasing visits and their
    lowest sequence numbers (one row per visit and task before the shuffle);
    only the events there are then compared. The names and page details are
    attached afterwards from the lookups, one row per visit.
    """
    places = (ev.where(F.col("visit_id").isNotNull()).groupBy("visit_id")
              .agg(F.max(_is(PURCHASE)).alias("_buy"), F.min("sequence_number").alias("sequence_number"))
              .where("_buy").drop("_buy"))
    first = _first_events(ev, places).select("visit_id", "sequence_number", "_first.*")
    return enrich_events(first, event_identifier, page_hierarchy)


def visit_time_to_purchase(ev: DataFrame, page_hierarchy: DataFrame, exclude=NON_PRODUCT_PAGES) -> DataFrame:
    """Minutes from a purchasing visit's first event to its first purchase, by category of the first product added.

    Visits that add no product, or one without a category, form the row with a
    NULL category. The median is exact, and the mean of the middle two of an even number.
    """
    added = _is(ADD_TO_CART) & ~F.col("page_name").isin(list(exclude))
    bought = (ev.where(F.col("visit_id").isNotNull()).groupBy("visit_id")
              .agg(F.min("event_time").alias("_start"),
                   F.min(F.when(_is(PURCHASE), F.col("event_time"))).alias("_end"),
                   F.min(F.when(added, F.col("sequence_number"))).alias("sequence_number"))
              .where(F.col("_end").isNotNull()))
    first = (_first_events(ev.where(added), bought.select("visit_id", "sequence_number"))
             .select("visit_id", F.col("_first.page_id").alias("page_id"))
             .join(page_hierarchy.select("page_id", "product_category"), "page_id"))
    lasted = F.col("_end") - F.col("_start")
    micros = sum((F.date_part(F.lit(field), lasted).cast("decimal(18,6)") * size).cast("bigint") for field, size in
                 (("DAY", 86_400_000_000), ("HOUR", 3_600_000_000), ("MINUTE", 60_000_000), ("SECOND", 1_000_000)))
    ensure_checkpoint_dir(ev.sparkSession)
    visits = (bought.join(first, "visit_id", "left").select("product_category", micros.alias("micros"))
              .checkpoint())  # one short row per visit, read several times
    totals = visits.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("visits"), (F.sum("micros") / F.count(F.lit(1)) / 60_000_000).alias("avg_minutes"))
    medians = exact_medians(visits, "product_category", "micros").withColumnRenamed("product_category", "_category")
    return (totals.join(medians, F.col("product_category").eqNullSafe(F.col("_category")))
            .select("product_category", "visits", "avg_minutes", (F.col("median") / 60_000_000).alias("median_minutes")))


def products_bought_together(ev: DataFrame, page_hierarchy: DataFrame, exclude=NON_PRODUCT_PAGES) -> DataFrame:
    """Pairs of products bought in the same visit, with their lift.

    A visit with a purchase buys each page that it added to the cart, once.
    Lift is how many times more often the two are bought together than if
    visits chose them independently. Baskets form in one grouped aggregation that
    keeps each page once per task, so a visit with very many events stays
    as small as its list of products.
    """
    added = _is(ADD_TO_CART) & ~F.col("page_name").isin(list(exclude))
    baskets = (ev.where(F.col("visit_id").isNotNull() & (added | _is(PURCHASE))).groupBy("visit_id")
               .agg(F.max(_is(PURCHASE)).alias("_buy"), F.collect_set(F.when(added, F.col("page_id"))).alias("pages"))
               .where(F.col("_buy") & (F.size("pages") > 0)))
    pairs = (baskets.select("pages", F.explode("pages").alias("a"))
             .select("a", F.explode(F.filter("pages", lambda page: page >= F.col("a"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("visits")))
    # Each page also pairs with itself, which counts the visits that buy it.
    single = pairs.where("a = b").join(page_hierarchy.select(F.col("page_id").alias("a"), "page_name"), "a")

    def named(side: str) -> DataFrame:
        return single.select(F.col("a").alias(f"page_id_{side}"), F.col("page_name").alias(f"page_name_{side}"),
                             F.col("visits").alias(f"visits_{side}"))

    total = baskets.agg(F.count(F.lit(1))).scalar()
    lift = (F.col("visits").cast("double") * total) / (F.col("visits_a").cast("double") * F.col("visits_b"))
    return (pairs.where("a < b").withColumnsRenamed({"a": "page_id_a", "b": "page_id_b"})
            .join(named("a"), "page_id_a").join(named("b"), "page_id_b")
            .select("page_id_a", "page_name_a", "page_id_b", "page_name_b", "visits", lift.alias("lift")))


def user_activity(users: DataFrame, web_events: DataFrame, event_identifier: DataFrame) -> DataFrame:
    """One row per user over all their cookies: visits, purchasing visits, activity span and first purchase.

    A cookie of several users counts for each of them. Events shrink to one row
    per cookie and visit before they meet the users, and a visit seen under
    several of a user's cookies counts once.
    """
    owners = users.select("user_id", "cookie_id").distinct()
    bought = F.when(_is(PURCHASE), F.col("event_time"))
    seen = named_events(web_events, event_identifier).groupBy("cookie_id", "visit_id").agg(
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"),
        F.min(bought).alias("first_purchase"))
    span = [F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"),
            F.min("first_purchase").alias("first_purchase")]
    per_visit = owners.join(seen, "cookie_id").groupBy("user_id", "visit_id").agg(*span)
    activity = per_visit.groupBy("user_id").agg(
        F.count("visit_id").alias("visits"),
        F.count(F.when(F.col("first_purchase").isNotNull(), F.col("visit_id"))).alias("purchasing_visits"), *span)
    cookies = owners.groupBy("user_id").agg(F.count("cookie_id").alias("cookies"))
    none = F.lit(0).cast("bigint")
    return cookies.join(activity, "user_id", "left").select(
        "user_id", "cookies", *[F.coalesce(c, none).alias(c) for c in ("visits", "purchasing_visits")],
        "first_event", "last_event", "first_purchase")


def promo_effect(web_events: DataFrame, event_identifier: DataFrame) -> DataFrame:
    """Purchase rates of visits that clicked, only saw or had no promotion, with the difference to the last.

    The difference comes with its 95 % interval; nothing is rounded.
    """
    visits = (named_events(web_events, event_identifier).where(F.col("visit_id").isNotNull()).groupBy("visit_id")
              .agg(F.max(_is(PROMO_CLICK)).alias("_clicked"), F.max(_is(PROMO_IMPRESSION)).alias("_seen"),
                   F.max(_is(PURCHASE)).alias("_buy")))
    group = F.when(F.col("_clicked"), "clicked").when(F.col("_seen"), "seen").otherwise("none")
    counts = visits.groupBy(group.alias("promo_group")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if("_buy").alias("purchasing_visits"))
    every = web_events.sparkSession.createDataFrame([(g,) for g in ("clicked", "seen", "none")], "promo_group string")
    none = F.lit(0).cast("bigint")
    rates = (every.join(counts, "promo_group", "left")
             .select("promo_group", *[F.coalesce(c, none).alias(c) for c in ("visits", "purchasing_visits")])
             .withColumn("purchase_rate", F.try_divide(F.col("purchasing_visits"), "visits")))
    rate = F.col("purchase_rate")
    rates = rates.withColumn("_variance", F.try_divide(rate * (1 - rate), "visits"))
    # Three rows: one window holds them all.
    whole = Window.partitionBy(F.lit(0))
    plain, plain_variance = (F.max(F.when(F.col("promo_group") == "none", F.col(c))).over(whole)
                             for c in ("purchase_rate", "_variance"))
    difference = F.when(F.col("promo_group") != "none", rate - plain)
    margin = 1.96 * F.sqrt(F.col("_variance") + plain_variance)
    return rates.select("promo_group", "visits", "purchasing_visits", "purchase_rate", difference.alias("difference"),
                        (difference - margin).alias("difference_low"), (difference + margin).alias("difference_high"))


def ordered_visit_funnel(ev: DataFrame, block: int = 1000) -> DataFrame:
    """Visits that view a product, add one to the cart, check out and buy, in this order.

    A visit reaches a step if events of all steps up to it have strictly rising
    sequence numbers; other events may lie between. Each visit is cut into
    blocks of ``block`` sequence numbers. A block states where it leads from every
    step, so that its visit only has to follow its blocks in order, and no task
    sorts the events of a very long visit.
    """
    on_product = F.col("product_id").isNotNull()
    steps = (("Product view", _is(PAGE_VIEW) & on_product), ("Cart add", _is(ADD_TO_CART) & on_product),
             ("Checkout", _is(PAGE_VIEW) & (F.col("page_name") == CHECKOUT)), ("Purchase", _is(PURCHASE)))
    last = len(steps)
    # Later steps come first at one sequence number, so that no event there follows another.
    taken = F.array_compact(F.array(*[F.when(holds, F.struct("sequence_number", F.lit(-n).alias("step")))
                                      for n, (_, holds) in enumerate(steps, 1)]))
    places = (ev.where(F.col("visit_id").isNotNull() & F.col("sequence_number").isNotNull())
              .select("visit_id", F.floor(F.col("sequence_number") / block).alias("block"), F.inline(taken))
              .groupBy("visit_id", "block")
              .agg(F.array_sort(F.collect_set(F.struct("sequence_number", "step"))).alias("places")))

    def follow(start: int):
        return F.aggregate("places", F.lit(start), lambda reached, place:
                           F.when(place["step"] == -1 - reached, reached + 1).otherwise(reached))

    leads = F.array(*map(follow, range(last)), F.lit(last))
    visits = (places.select("visit_id", F.struct("block", leads.alias("leads")).alias("part"))
              .groupBy("visit_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
              .select(F.aggregate("parts", F.lit(0), lambda reached, part: F.get(part["leads"], reached)).alias("reached")))
    counts = visits.agg(*[F.count_if(F.col("reached") >= n).alias(f"reached_{n}") for n in range(1, last + 1)])
    rows = [F.struct(F.lit(n).alias("step"), F.lit(name).alias("step_name"), F.col(f"reached_{n}").alias("visits"),
                     (rounded_ratio(f"reached_{n}", f"reached_{n - 1}", 2, times=100) if n > 1
                      else F.lit(None).cast("double")).alias("pct_of_previous"))
            for n, (name, _) in enumerate(steps, 1)]
    return counts.select(F.inline(F.array(*rows)))


def active_visitors(web_events: DataFrame) -> DataFrame:
    """New visitors per day, and distinct visitors on it and over the 7 and 30 days up to it, idle days included.

    A visitor's active day makes them count until the period behind it ends
    or their next active day takes over. So each day adds visitors and removes some,
    and a running sum over the days gives the distinct numbers without comparing periods.
    """
    periods = (1, 7, 30)
    days = (web_events.where(F.col("cookie_id").isNotNull())
            .select("cookie_id", F.to_date("event_time").alias("day")).distinct())
    visitor = Window.partitionBy("cookie_id").orderBy("day")
    days = days.select("day", F.lead("day").over(visitor).alias("_next"), F.lag("day").over(visitor).isNull().alias("_new"))
    changes = [F.struct(F.col("day").alias("active_day"), *[F.lit(1).alias(f"visitors_{p}d") for p in periods],
                        F.col("_new").cast("int").alias("new_visitors"))]
    for period in periods:
        until = F.least(F.date_add("day", period), F.col("_next"))
        changes.append(F.struct(until.alias("active_day"), *[F.lit(-int(p == period)).alias(f"visitors_{p}d") for p in periods],
                                F.lit(0).alias("new_visitors")))
    measures = [f"visitors_{p}d" for p in periods] + ["new_visitors"]
    daily = days.select(F.inline(F.array(*changes))).groupBy("active_day").agg(*[F.sum(m).alias(m) for m in measures])
    span = web_events.agg(F.to_date(F.min("event_time")).alias("first"), F.to_date(F.max("event_time")).alias("last"))
    calendar = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("active_day"))
    running = Window.partitionBy(F.lit(0)).orderBy("active_day")  # one row per calendar day
    none = F.lit(0).cast("bigint")
    return calendar.join(daily, "active_day", "left").select(
        "active_day", *[F.coalesce(F.sum(m).over(running), none).alias(m) for m in measures[:-1]],
        F.coalesce("new_visitors", none).alias("new_visitors"))


def cart_or_purchase_events(ev: DataFrame) -> DataFrame:
    """All cart-add and purchase events."""
    return ev.where(F.col("event_name").isin(ADD_TO_CART, PURCHASE))


def purchased_cart_adds(ev: DataFrame) -> DataFrame:
    """Cart-add events of visits that purchase.

    A semi join of the cart adds with the purchasing visits, in which a busy
    visit's cart adds are dealt out over several tasks.
    """
    return join_visits(ev.where(_is(ADD_TO_CART)), purchasing_visit_ids(ev), "left_semi").select(*ENRICHED_COLUMNS)


def purchase_events(ev: DataFrame) -> DataFrame:
    """The purchase log: visit, cookie, page, event name and position."""
    return (ev.where(_is(PURCHASE))
            .select("visit_id", "cookie_id", "page_name", "event_name", "sequence_number"))


def page_event_counts(ev: DataFrame, exclude=NAVIGATION_PAGES) -> DataFrame:
    """Events of every type per page, except the excluded pages."""
    return (ev.where(~F.col("page_name").isin(list(exclude)))
            .groupBy("page_name").agg(F.count("event_name").alias("viewed")))


def visit_summary(web_events: DataFrame, event_identifier: DataFrame) -> DataFrame:
    """One row per visit: cookie, time span, event counts and whether it purchased."""
    ev = named_events(web_events, event_identifier).where(F.col("visit_id").isNotNull())
    return ev.groupBy("visit_id").agg(
        F.min("cookie_id").alias("cookie_id"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is(PAGE_VIEW)).alias("views"),
        F.count_if(_is(ADD_TO_CART)).alias("cart_adds"),
        F.max(_is(PURCHASE)).alias("purchased"))


def approx_product_reach(ev: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct cookies viewing each categorised page."""
    return (ev.where(_is(PAGE_VIEW) & F.col("product_category").isNotNull())
            .groupBy("page_name")
            .agg(F.approx_count_distinct("cookie_id", rsd).cast("double").alias("reach")))
