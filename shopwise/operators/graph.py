"""Page-to-page transitions and their PageRank.

Within a visit, events ordered by sequence number (then time) form a path;
each consecutive pair adds weight 1 to the edge (page, next page). The rank
of the resulting weighted graph shows where traffic settles.

Scale notes. A visit can be huge (a crawler), so consecutive pairs are not
found with one window per visit. Events are split into blocks of
``2**16`` sequence numbers per visit: a window per (visit, block) pairs the
rows inside a block, and a second window over the blocks' first and last
rows -- at most ``2**31 / 2**16`` per visit, since sequence numbers are
32-bit -- pairs the ends of neighbouring blocks. Every window group is
bounded whatever a visit's size. Identical repeated rows sort next to each
other and are skipped in the same pass, so no separate ``distinct`` shuffle
is needed.

The rank itself iterates over the page graph (pages times pages edges at
most) with DataFrame joins and grouped sums; the lineage is cut with
``checkpoint()`` in the session's checkpoint folder every few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwise.session import ensure_checkpoint_dir

BLOCK = 1 << 16
DAMPING = 0.85
_ORDER = ["sequence_number", "event_time", "page_id", "event_type", "cookie_id"]


def page_transitions(ev: DataFrame, block: int = BLOCK) -> DataFrame:
    """Weighted edges (src_page_id, dst_page_id, weight) of consecutive distinct events."""
    rows = (ev.where(F.col("visit_id").isNotNull())
            .select("visit_id", *_ORDER)
            .withColumn("_block", F.floor(F.col("sequence_number") / block)))
    here = F.struct(*[F.col(c) for c in _ORDER])
    in_block = Window.partitionBy("visit_id", "_block").orderBy(*_ORDER)
    nxt = F.lead(here).over(in_block)
    inner = (rows.withColumn("_next", nxt)
             .where(F.col("_next").isNotNull() & (F.col("_next") != here))
             .select(F.col("page_id").alias("src_page_id"), F.col("_next.page_id").alias("dst_page_id")))
    ends = rows.groupBy("visit_id", "_block").agg(
        F.min(here).alias("_first"), F.max(here).alias("_last"))
    across = Window.partitionBy("visit_id").orderBy("_block")
    boundary = (ends.withColumn("_next_first", F.lead("_first").over(across))
                .where(F.col("_next_first").isNotNull())
                .select(F.col("_last.page_id").alias("src_page_id"),
                        F.col("_next_first.page_id").alias("dst_page_id")))
    return (inner.unionByName(boundary)
            .groupBy("src_page_id", "dst_page_id").agg(F.count(F.lit(1)).alias("weight")))


def page_paths(ev: DataFrame, length: int = 3, block: int = BLOCK) -> DataFrame:
    """Counts of consecutive page paths of ``length`` events within visits.

    Events are ordered as for :func:`page_transitions`; identical repeated
    rows count once (removed by a ``dropDuplicates`` on all columns, whose
    shuffle spreads even a huge visit evenly). Paths inside a block of
    sequence numbers come from one window per (visit, block). Paths that cross
    into later blocks start among the last ``length - 1`` rows of a block; they
    are read from a small table holding the first and last ``length - 1`` rows
    of every block, ordered per visit. Returns page_1 .. page_n (page ids)
    and paths (the count).
    """
    span = length - 1
    rows = (ev.where(F.col("visit_id").isNotNull())
            .select("visit_id", *_ORDER).dropDuplicates()
            .withColumn("_block", F.floor(F.col("sequence_number") / block)))
    in_block = Window.partitionBy("visit_id", "_block").orderBy(*_ORDER)
    ranked = (rows.withColumn("_up", F.row_number().over(in_block))
              .withColumn("_down", F.row_number().over(
                  Window.partitionBy("visit_id", "_block").orderBy(*[F.desc(c) for c in _ORDER]))))
    names = [f"page_{i + 1}" for i in range(length)]
    inside = ranked.select(F.col("page_id").alias(names[0]),
                           *[F.lead("page_id", i).over(in_block).alias(names[i]) for i in range(1, length)])
    inside = inside.where(F.col(names[-1]).isNotNull())
    edges = ranked.where((F.col("_up") <= span) | (F.col("_down") <= span))
    across = Window.partitionBy("visit_id").orderBy("_block", *_ORDER)
    crossing = (edges.select(F.col("_down"), F.col("page_id").alias(names[0]),
                             *[F.lead("page_id", i).over(across).alias(names[i]) for i in range(1, length)])
                .where((F.col("_down") <= span) & F.col(names[-1]).isNotNull())
                .drop("_down"))
    return (inside.unionByName(crossing).groupBy(*names).agg(F.count(F.lit(1)).alias("paths")))


def visit_page_paths(ev: DataFrame, page_hierarchy: DataFrame, length: int = 3,
                     k: int | None = 10) -> DataFrame:
    """The ``k`` most frequent ``length``-page paths within visits, by page name.

    Ties go to the page names in order; ``k=None`` returns every path.
    """
    counts = page_paths(ev, length)
    names = page_hierarchy.select("page_id", "page_name")
    out = counts
    for i in range(1, length + 1):
        out = out.join(names.withColumnRenamed("page_id", f"page_{i}")
                       .withColumnRenamed("page_name", f"page_name_{i}"), f"page_{i}")
    named = out.select(*[F.col(f"page_name_{i}") for i in range(1, length + 1)], "paths")
    ranked = named.orderBy(F.desc("paths"), *[F.asc(f"page_name_{i}") for i in range(1, length + 1)])
    return ranked if k is None else ranked.limit(k)


def pagerank(pages: DataFrame, edges: DataFrame, damping: float = DAMPING, tol: float = 1e-10,
             max_iter: int = 500, check_every: int = 10) -> DataFrame:
    """PageRank of ``pages`` (column page_id) over weighted ``edges``.

    Pages without outgoing edges spread their rank evenly over all pages.
    Returns page_id, rank; ranks sum to 1.

    The ranks r satisfy r = s 1 + d r P for the transition matrix P and a
    scalar s (teleport plus the rank of pages without edges, spread evenly),
    so r is proportional to the solution x of x = 1 + d x P. Each round of
    that iteration is one join of x with the moves and one grouped sum, with
    no global total; the ranks are x over its sum at the end. x starts at
    1 / (1 - d), the mean of the solution when no rank leaks out, which
    removes the slowest-shrinking part of the error. Rounds stop
    when the largest relative change of x falls below ``tol``; the lineage is
    cut with a checkpoint at every check. Raises RuntimeError if ``max_iter``
    rounds are not enough.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = pages.select("page_id").distinct().checkpoint()
    if nodes.count() == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    known = nodes.select(F.col("page_id").alias("dst_page_id"))
    out = edges.groupBy("src_page_id").agg(F.sum("weight").alias("_out"))
    moves = (edges.join(known, "dst_page_id", "left_semi")
             .join(out, "src_page_id")
             .select("src_page_id", "dst_page_id", (damping * F.col("weight") / F.col("_out")).alias("_p"))
             .checkpoint())
    base = nodes.select(F.col("page_id").alias("dst_page_id"), F.lit(1.0).alias("_x"))
    x = nodes.select("page_id", F.lit(1.0 / (1.0 - damping)).alias("x")).checkpoint()
    for i in range(1, max_iter + 1):
        sent = (x.join(moves, x["page_id"] == moves["src_page_id"])
                .select("dst_page_id", (F.col("x") * F.col("_p")).alias("_x")))
        new = (sent.unionByName(base).groupBy("dst_page_id").agg(F.sum("_x").alias("x"))
               .withColumnRenamed("dst_page_id", "page_id"))
        if i % check_every == 0 or i == max_iter:
            new = new.checkpoint()
            change = (new.join(x.withColumnRenamed("x", "_old"), "page_id")
                      .agg(F.max(F.abs(F.col("x") - F.col("_old")) / F.col("x"))).first()[0])
            x = new
            if change is not None and change < tol:
                break
        else:
            x = new
    else:
        raise RuntimeError(f"the ranks did not settle within {max_iter} rounds")
    total = x.agg(F.sum("x")).scalar()
    return x.select("page_id", (F.col("x") / total).alias("rank"))


def page_transition_rank(ev: DataFrame, page_hierarchy: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank of every page of ``page_hierarchy`` over visitors' page-to-page moves."""
    edges = page_transitions(ev)
    ranks = pagerank(page_hierarchy.select("page_id"), edges, damping)
    return (page_hierarchy.select("page_id", "page_name").join(ranks, "page_id")
            .select("page_name", "rank"))
