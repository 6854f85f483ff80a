"""Node allocations and the customer ledger.

``nodes`` is customer_nodes (customer_id, region_id, node_id, start_date,
end_date; an end of 9999-12-31 marks the open allocation); ``txns`` is
customer_transactions (customer_id, txn_date, txn_type, txn_amount, where
deposits add and purchases and withdrawals subtract).

Scale notes. Allocation measures work on distinct rows; duplicates vanish in
a partially aggregated ``distinct``. Stays need the allocations of one
customer in order; they are ordered within (customer, month) blocks and the
blocks are stitched together, so no window holds a whole customer.
Balances aggregate transactions to (customer, month) first -- map-side, so
a busy account shrinks to one row per month -- and only then
order months per customer; months without transactions are produced by
``explode(sequence(...))`` from each active month up to the next one, without
joining a calendar spine. Percentiles use Spark's exact ``percentile``, which
keeps one counter per distinct duration (a few hundred day counts), or the
mergeable ``percentile_approx`` sketch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwise.functions import rounded_ratio, signed_amount

# End date that marks an allocation that is still open.
OPEN_END = dt.date(9999, 12, 31)
PERCENTILES = (0.5, 0.8, 0.95)
SPEND_TYPES = ("purchase", "withdrawal")


def allocations(nodes: DataFrame) -> DataFrame:
    """Distinct allocation rows; repeated rows are one allocation."""
    return nodes.distinct()


def _closed_durations(nodes: DataFrame, merge_stays: bool = False) -> DataFrame:
    spans = customer_stays(nodes) if merge_stays else allocations(nodes)
    return (spans.where(F.col("end_date") != F.lit(OPEN_END))
            .withColumn("days", F.datediff("end_date", "start_date")))


def unique_nodes(nodes: DataFrame) -> DataFrame:
    """Distinct node ids, and distinct (region, node) pairs."""
    pairs = nodes.select("region_id", "node_id").distinct()
    both = F.col("region_id").isNotNull() & F.col("node_id").isNotNull()
    return pairs.agg(F.count_distinct("node_id").alias("node_ids"),
                     F.count_if(both).alias("region_nodes"))


def nodes_per_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct nodes per region name."""
    return (nodes.join(regions, "region_id").groupBy("region_name")
            .agg(F.count_distinct("node_id").alias("nodes")))


def customers_per_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct customers with an allocation in each region."""
    return (nodes.join(regions, "region_id").groupBy("region_name")
            .agg(F.count_distinct("customer_id").alias("customers")))


def avg_reallocation_days(nodes: DataFrame, merge_stays: bool = False) -> DataFrame:
    """Mean closed-allocation length in days (end minus start), to 2 places.

    With ``merge_stays``, consecutive allocations on the same node count as
    one stay (see :func:`customer_stays`).
    """
    totals = _closed_durations(nodes, merge_stays).agg(F.sum("days").alias("_d"),
                                                       F.count(F.lit(1)).alias("_n"))
    return totals.select(rounded_ratio("_d", "_n", 2).alias("avg_days"))


def customer_stays(nodes: DataFrame) -> DataFrame:
    """Consecutive allocations of a customer on the same region and node, merged.

    One row per stay: first start, last end (the open end if still open) and
    the number of allocations merged.

    A customer's allocations are ordered within blocks of one month of start
    dates, so no window holds more than a block of one customer. Each row
    gets a break flag (it starts a new stay); the first row of a block is
    compared with the last row of the customer's previous block, found with a
    window over the (few) block summaries. A stay's id is the number of
    breaks before it: the breaks of earlier blocks plus those inside the
    block so far. Stays may span blocks; the final grouping merges them.
    """
    order = ["start_date", "end_date", "region_id", "node_id"]
    here = F.struct(*[F.col(c) for c in order])
    rows = nodes.select("customer_id", *order).withColumn("_blk", F.trunc("start_date", "month"))
    in_block = Window.partitionBy("customer_id", "_blk").orderBy(*order)
    # Identical rows sort next to each other: the repeats are flagged here and
    # left out of the count, which spares a separate distinct shuffle.
    repeat = F.lag(here).over(in_block).eqNullSafe(here)
    same_as_previous = (F.lag("region_id").over(in_block).eqNullSafe(F.col("region_id"))
                        & F.lag("node_id").over(in_block).eqNullSafe(F.col("node_id")))
    first_in_block = F.row_number().over(in_block) == 1
    rows = (rows.withColumn("_repeat", F.coalesce(repeat, F.lit(False)))
            .withColumn("_brk", F.when(first_in_block | same_as_previous, 0).otherwise(1))
            .withColumn("_local", F.sum("_brk").over(in_block.rowsBetween(Window.unboundedPreceding, 0))))
    blocks = rows.groupBy("customer_id", "_blk").agg(
        F.min(here).alias("_first"), F.max(here).alias("_last"), F.sum("_brk").alias("_inner"))
    by_block = Window.partitionBy("customer_id").orderBy("_blk")
    previous = F.lag("_last").over(by_block)
    continues = (previous["region_id"].eqNullSafe(F.col("_first.region_id"))
                 & previous["node_id"].eqNullSafe(F.col("_first.node_id")))
    blocks = blocks.withColumn("_open", F.when(previous.isNotNull() & continues, 0).otherwise(1))
    blocks = blocks.withColumn(
        "_before", F.coalesce(F.sum(F.col("_open") + F.col("_inner")).over(
            by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    runs = (rows.where(~F.col("_repeat"))
            .join(blocks.select("customer_id", "_blk", "_open", "_before"), ["customer_id", "_blk"])
            .withColumn("_run", F.col("_before") + F.col("_open") + F.col("_local")))
    return (runs.groupBy("customer_id", "_run").agg(
        F.min("region_id").alias("region_id"),
        F.min("node_id").alias("node_id"),
        F.min("start_date").alias("start_date"),
        F.max_by("end_date", F.struct("start_date", "end_date")).alias("end_date"),
        F.count(F.lit(1)).alias("allocations"))
        .drop("_run"))


def avg_merged_stay_days(nodes: DataFrame) -> DataFrame:
    """Mean length of closed stays (same-node runs merged), to 2 places."""
    return avg_reallocation_days(nodes, merge_stays=True)


def reallocation_percentiles(nodes: DataFrame, regions: DataFrame, percentiles=PERCENTILES,
                             merge_stays: bool = False) -> DataFrame:
    """Exact interpolated percentiles of closed-allocation lengths per region, to 2 places."""
    durations = _closed_durations(nodes, merge_stays).join(regions, "region_id")
    ps = durations.groupBy("region_name").agg(
        F.percentile(F.col("days"), list(percentiles)).alias("_p"))
    names = [f"p{int(round(q * 100))}" for q in percentiles]
    return ps.select("region_name", *[F.round(F.col("_p")[i], 2).alias(n) for i, n in enumerate(names)])


def approx_reallocation_percentiles(nodes: DataFrame, regions: DataFrame, percentiles=PERCENTILES,
                                    accuracy: int = 10000, merge_stays: bool = False) -> DataFrame:
    """Sketch-based percentiles (rank error about 1/accuracy) of allocation lengths per region."""
    durations = _closed_durations(nodes, merge_stays).join(regions, "region_id")
    ps = durations.groupBy("region_name").agg(
        F.percentile_approx("days", list(percentiles), accuracy).alias("_p"))
    names = [f"p{int(round(q * 100))}" for q in percentiles]
    return ps.select("region_name", *[F.col("_p")[i].cast("int").alias(n) for i, n in enumerate(names)])


def allocation_month_ends(nodes: DataFrame, last_month) -> DataFrame:
    """(customer_id, region_id, node_id, month_end) for every month end an allocation covers.

    Month ends run up to the month starting at ``last_month`` (a date or
    column); open allocations stop there. Each allocation becomes at most the
    number of months in that span (``explode(sequence(...))``), never a range
    join against a calendar.
    """
    rows = allocations(nodes)
    stop = F.least(F.trunc("end_date", "month"), F.lit(last_month) if not isinstance(last_month, Column)
                   else last_month)
    months = rows.where(F.trunc("start_date", "month") <= stop).select(
        "customer_id", "region_id", "node_id", "end_date",
        F.explode(F.sequence(F.trunc("start_date", "month"), stop,
                             F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    return (months.where(F.last_day("_m") <= F.col("end_date"))
            .select("customer_id", "region_id", "node_id", F.last_day("_m").alias("month_end")))


def node_occupancy(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Customers allocated to each region and node at every month end.

    Month ends run through the months in which allocations start; an open
    allocation counts until the last of them. Customers are counted per
    (month end, region, node) with partial aggregation.
    """
    last_month = allocations(nodes).agg(F.trunc(F.max("start_date"), "month")).scalar()
    covered = allocation_month_ends(nodes, last_month)
    return (covered.join(regions, "region_id")
            .groupBy("month_end", "region_name", "node_id")
            .agg(F.count_distinct("customer_id").alias("customers")))


def balance_percentiles_by_region(txns: DataFrame, nodes: DataFrame, regions: DataFrame,
                                  percentiles=(0.5, 0.95), accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of month-end balances per region and month.

    A customer's region at a month end is that of the allocation covering
    it (the lowest region id if several do); balances of months no
    allocation covers are left out. Percentiles come from Spark's mergeable
    quantile sketch (rank error about 1/accuracy): balances take arbitrary
    values, so an exact percentile would hold every distinct balance of a
    region in one aggregation buffer.
    """
    cb = closing_balances(txns)
    last_month = txns.agg(F.trunc(F.max("txn_date"), "month")).scalar()
    region_at = (allocation_month_ends(nodes, last_month)
                 .groupBy("customer_id", "month_end").agg(F.min("region_id").alias("region_id")))
    placed = cb.join(region_at, ["customer_id", "month_end"]).join(regions, "region_id")
    names = [f"p{int(round(q * 100))}" for q in percentiles]
    out = placed.groupBy("region_name", "month_end").agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("closing_balance", list(percentiles), accuracy).alias("_p"))
    return out.select("region_name", "month_end", "customers",
                      *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def transaction_summary(txns: DataFrame) -> DataFrame:
    """Rows and total amount per transaction type."""
    return txns.groupBy("txn_type").agg(F.count(F.lit(1)).alias("txn_count"),
                                        F.sum("txn_amount").cast("bigint").alias("total_amount"))


def avg_deposits(txns: DataFrame) -> DataFrame:
    """Mean deposit count and mean deposit total per depositing customer, to 2 places."""
    per_customer = (txns.where(F.col("txn_type") == "deposit").groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("_n"),
                         F.sum(F.coalesce(F.col("txn_amount"), F.lit(0))).alias("_s")))
    totals = per_customer.agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"),
                              F.count(F.lit(1)).alias("_c"))
    return totals.select(rounded_ratio("_n", "_c", 2).alias("avg_count"),
                         rounded_ratio("_s", "_c", 2).alias("avg_total"))


def monthly_activity(txns: DataFrame) -> DataFrame:
    """Per customer and month start: net change, deposit rows and spend (purchase or withdrawal) rows."""
    return (txns.groupBy("customer_id", F.trunc("txn_date", "month").alias("month_start"))
            .agg(F.sum(signed_amount("txn_type", "txn_amount")).alias("net"),
                 F.count_if(F.col("txn_type") == "deposit").alias("deposits"),
                 F.count_if(F.col("txn_type").isin(*SPEND_TYPES)).alias("spends")))


def _active(activity: DataFrame) -> Column:
    return (activity["deposits"] >= 2) & (activity["spends"] >= 1)


def monthly_active_customers(txns: DataFrame) -> DataFrame:
    """Customers per month with two or more deposits and a purchase or withdrawal."""
    activity = monthly_activity(txns)
    return (activity.where(_active(activity)).groupBy("month_start")
            .agg(F.count(F.lit(1)).alias("customers")))


def closing_balances(txns: DataFrame) -> DataFrame:
    """Each customer's balance at every month end, from their first month to the table's last.

    Months without transactions carry the balance with a net change of 0.
    """
    return _month_ends(txns).drop("active")


def _last_month(txns: DataFrame) -> Column:
    return txns.agg(F.trunc(F.max("txn_date"), "month")).scalar()


def _month_ends(txns: DataFrame) -> DataFrame:
    """The closing balances, and whether the customer was ``active`` in the month."""
    monthly = monthly_activity(txns)
    monthly = monthly.select("customer_id", F.col("month_start").alias("_m"), F.col("net").alias("_net"),
                             _active(monthly).alias("_active"))
    last_month = _last_month(txns)
    order = Window.partitionBy("customer_id").orderBy("_m")
    running = (monthly
               .withColumn("_bal", F.sum("_net").over(order.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_next", F.lead("_m").over(order)))
    stop = F.coalesce(F.add_months("_next", -1), last_month)
    spread = running.select("customer_id", "_m", "_net", "_bal", "_active",
                            F.explode(F.sequence("_m", stop, F.expr("INTERVAL 1 MONTH"))).alias("_at"))
    return spread.select(
        "customer_id",
        F.last_day("_at").alias("month_end"),
        F.when(F.col("_at") == F.col("_m"), F.col("_net")).otherwise(F.lit(0)).cast("bigint")
        .alias("net_change"),
        F.col("_bal").cast("bigint").alias("closing_balance"),
        (F.col("_active") & (F.col("_at") == F.col("_m"))).alias("active"))


def balance_transitions(txns: DataFrame, threshold_pct: int = 5) -> DataFrame:
    """How balances move from each customer's first month to their second.

    Over customers with at least two months: percentages with a negative or
    positive first balance, and of those positive, with the second balance
    above ``1 + threshold`` times, below ``1 - threshold`` times, or below 0.
    """
    first = F.min("month_start").over(Window.partitionBy("customer_id"))
    monthly = monthly_activity(txns).withColumn("_first", first).where(F.col("_first") < _last_month(txns))

    def balance_after(months: int) -> Column:
        later = F.col("month_start") > F.add_months("_first", months)
        return F.sum(F.when(~F.coalesce(later, F.lit(False)), F.col("net"))).cast("bigint")

    firsts = monthly.groupBy("customer_id").agg(balance_after(0).alias("b1"), balance_after(1).alias("b2"))
    b1, b2 = F.col("b1"), F.col("b2")
    up = 100 + threshold_pct
    down = 100 - threshold_pct
    totals = firsts.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(b1 < 0).alias("_neg"),
        F.count_if(b1 > 0).alias("_pos"),
        F.count_if((b1 > 0) & (b2 * 100 > b1 * up)).alias("_inc"),
        F.count_if((b1 > 0) & (b2 * 100 < b1 * down)).alias("_red"),
        F.count_if((b1 > 0) & (b2 < 0)).alias("_flip"))
    return totals.select(
        "customers",
        *[rounded_ratio(c, "customers", 2, times=100).alias(n) for c, n in
          (("_neg", "pct_negative"), ("_pos", "pct_positive"), ("_inc", "pct_increase"),
           ("_red", "pct_reduce"), ("_flip", "pct_to_negative"))])


def ledger_month_end_report(txns: DataFrame) -> DataFrame:
    """Per month end: customers carried, total and negative balances, active customers."""
    return _month_ends(txns).groupBy("month_end").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("closing_balance").cast("bigint").alias("total_balance"),
        F.count_if(F.col("closing_balance") < 0).alias("negative_customers"),
        F.count_if("active").alias("active_customers"))


def region_cash_flow(txns: DataFrame, nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Transactions and amounts per month in the region each customer was allocated to on the day.

    Of several allocations that cover the day, the last by start, end and
    region decides; the region is NULL where none does. Transactions shrink to
    one row per customer and day first. Allocations are listed under every month
    that they touch, so a day meets only its own month's allocations.
    """
    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("txn_type") == kind, F.col("txn_amount"))), F.lit(0)).cast("bigint")

    measures = ["transactions", "deposits", "purchases", "withdrawals"]
    month = F.trunc("txn_date", "month")
    daily = (txns.groupBy("customer_id", month.alias("month_start"), "txn_date")
             .agg(F.count(F.lit(1)).alias("transactions"), total("deposit").alias("deposits"),
                  total("purchase").alias("purchases"), total("withdrawal").alias("withdrawals")))
    first, last = (txns.agg(end("txn_date")).scalar() for end in (F.min, F.max))
    begin, end = F.greatest("start_date", first), F.least("end_date", last)
    months = F.sequence(F.trunc(begin, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))
    spans = (nodes.select("customer_id", "start_date", "end_date", "region_id").distinct()
             .where(begin <= end).withColumn("month_start", F.explode(months)))
    covers = F.col("txn_date").between(F.col("start_date"), F.col("end_date"))
    days = daily.alias("d").join(
        spans.alias("s"), (F.col("d.customer_id") == F.col("s.customer_id"))
        & (F.col("d.month_start") == F.col("s.month_start")) & covers, "left")
    decided = (days.groupBy("d.customer_id", "d.month_start", "txn_date", *measures)
               .agg(F.max(F.struct("start_date", "end_date", "region_id")).alias("_last")))
    return (decided.groupBy("month_start", F.col("_last.region_id").alias("region_id"))
            .agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
            .join(regions.select("region_id", "region_name"), "region_id", "left")
            .select("month_start", "region_id", "region_name", *measures))


def region_moves(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct customers whose consecutive allocations change region, per month and pair of regions.

    Allocations follow each other by start, end, region and node. As in
    :func:`customer_stays`, each is compared within its month of start dates, and
    the first of a month with the last of the customer's previous month.
    """
    order = ["start_date", "end_date", "region_id", "node_id"]
    rows = (nodes.select("customer_id", *order).distinct()
            .withColumn("month_start", F.trunc("start_date", "month")))
    in_month = Window.partitionBy("customer_id", "month_start").orderBy(*order)
    inside = rows.select("customer_id", "month_start", F.lag("region_id").over(in_month).alias("from_region_id"),
                         F.col("region_id").alias("to_region_id"))
    here = F.struct(*order)
    months = rows.groupBy("customer_id", "month_start").agg(F.min(here).alias("_first"), F.max(here).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy("customer_id").orderBy("month_start"))
    between = months.select("customer_id", "month_start", before["region_id"].alias("from_region_id"),
                            F.col("_first.region_id").alias("to_region_id"))

    def named(side: str) -> DataFrame:
        return regions.select(F.col("region_id").alias(f"{side}_region_id"), F.col("region_name").alias(f"{side}_region"))

    return (inside.union(between).where("from_region_id <> to_region_id")
            .groupBy("month_start", "from_region_id", "to_region_id")
            .agg(F.count_distinct("customer_id").alias("customers"))
            .join(named("from"), "from_region_id", "left").join(named("to"), "to_region_id", "left")
            .select("month_start", "from_region_id", "from_region", "to_region_id", "to_region", "customers"))


def monthly_balance_statements(txns: DataFrame) -> DataFrame:
    """Opening, closing, average daily and lowest balance and days overdrawn, per customer and month.

    Months run from the customer's first to the table's last, and every
    calendar day counts. Transactions shrink to one row per customer and day; between
    those days the balance stands still, so a month is summed over such spans.
    """
    kind = F.col("txn_type")
    amount = F.when(kind.isin("deposit", *SPEND_TYPES), signed_amount("txn_type", "txn_amount")).otherwise(0)
    daily = txns.groupBy("customer_id", "txn_date").agg(F.sum(amount).alias("_net"))
    order = Window.partitionBy("customer_id").orderBy("txn_date")
    month_end = F.last_day(_last_month(txns))
    spans = daily.select(
        "customer_id", F.col("txn_date").alias("_from"), "_net",
        F.sum("_net").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_balance"),
        F.coalesce(F.date_sub(F.lead("txn_date").over(order), 1), month_end).alias("_to"),
        (F.row_number().over(order) == 1).alias("_first"))
    months = F.explode(F.sequence(F.trunc("_from", "month"), F.trunc("_to", "month"), F.expr("INTERVAL 1 MONTH")))
    spans = spans.withColumn("month_start", months)
    begin = F.greatest("_from", "month_start")
    days = F.datediff(F.least("_to", F.last_day("month_start")), begin) + 1
    # The days before a customer's first transaction have balance 0.
    idle = F.max(F.col("_first") & (F.col("_from") > F.col("month_start")) & (begin == F.col("_from")))
    before = F.when(F.col("_from") < F.col("month_start"), F.col("_balance")).otherwise(F.col("_balance") - F.col("_net"))
    lowest = F.min("_balance")
    return spans.groupBy("customer_id", "month_start").agg(
        F.min_by(before, begin).cast("bigint").alias("opening_balance"),
        F.max_by("_balance", begin).cast("bigint").alias("closing_balance"),
        (F.sum(F.col("_balance") * days) / F.day(F.last_day("month_start"))).cast("double").alias("average_balance"),
        F.when(idle, F.least(lowest, F.lit(0))).otherwise(lowest).cast("bigint").alias("lowest_balance"),
        F.coalesce(F.sum(F.when(F.col("_balance") < 0, days)), F.lit(0)).cast("bigint").alias("overdrawn_days"))
