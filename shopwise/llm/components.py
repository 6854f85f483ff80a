"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwise.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has two columns of one type, ``a`` and ``b``; direction, loops
    and repeats do not matter. Returns ``node`` and ``root``, where ``root``
    is some node of the component, the same for all its nodes.

    Each round maps every node to the first node among itself and its
    neighbours, in an order drawn anew, and keeps only links between different
    images. So stars and dense groups collapse at once, and of a chain a fixed
    share of the nodes, whatever their numbers: rounds grow with the logarithm
    of the graph. Only minima and joins touch the neighbours of a node, so a
    node with millions of links never gathers in one task. Each round is
    checkpointed, which keeps plans short and survives lost executors.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.filter("a <> b")
    links = links.union(links.select("b", "a")).distinct().checkpoint()
    images, rounds = None, count()
    while not links.isEmpty():
        drawn = F.lit(next(rounds))
        step = (links.groupBy("a").agg(F.min_by("b", F.xxhash64("b", drawn)).alias("b"))
                .select(F.col("a").alias("node"),
                        F.when(F.xxhash64("b", drawn) < F.xxhash64("a", drawn), F.col("b")).otherwise(F.col("a"))
                        .alias("root")))
        step = step.checkpoint()
        left = step.select(F.col("node").alias("a"), F.col("root").alias("new_a"))
        right = step.select(F.col("node").alias("b"), F.col("root").alias("new_b"))
        links = (links.join(left, "a").join(right, "b")
                 .filter("new_a <> new_b")
                 .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
                 .distinct().checkpoint())
        if images is None:
            images = step
        else:
            onward = step.select(F.col("node").alias("root"), F.col("root").alias("onward"))
            images = (images.join(onward, "root", "left")
                      .select("node", F.coalesce("onward", "root").alias("root")).checkpoint())
    if images is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return images
