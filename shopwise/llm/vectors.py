"""Approximate nearest neighbours along shifted Hilbert curves.

Each curve orders the vectors by the Hilbert index of their projection onto a
few random directions, moved by a random shift, so near vectors tend to be
near on at least one curve. A curve is cut into windows of equal size; a query
is compared with its own and the neighbouring windows of every curve, and the
best finds of all curves are merged by their exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwise.session import ensure_checkpoint_dir

DIRECTIONS, BITS = 7, 9
#: Vectors and queries that meet in one task at most, about; both bound its memory.
WINDOW_VECTORS, WINDOW_QUERIES = 8_192, 8_192


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of ``cells`` (coordinates of ``bits`` bits) on the Hilbert curve through all cells."""
    axes = [column.astype(np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            turned = (axis >> bit) & 1 == 1
            swap = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(turned, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip = np.where((axes[-1] >> bit) & 1 == 1, flip ^ ((1 << bit) - 1), flip)
    index = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | (((axis ^ flip) >> bit) & 1)
    return index


def curve_places(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Each vector's place on the curve with this number."""
    rng = np.random.default_rng(1000 + curve)
    directions = np.linalg.qr(rng.normal(size=(vectors.shape[1], min(DIRECTIONS, vectors.shape[1]))))[0]
    shift = rng.uniform(-0.5, 0.5, directions.shape[1])
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    # On unit vectors a projection has a spread of about 1 / sqrt(dimension).
    spread = (vectors / norms) @ directions * np.sqrt(vectors.shape[1])
    cells = np.clip((spread + shift + 4) / 8, 0, 1 - 1e-9) * (1 << BITS)
    return hilbert_index(cells.astype(np.int64), BITS)


def _usable(vectors: DataFrame) -> DataFrame:
    """Distinct (vec_id, embedding) rows with an id and a finite vector that is not zero.

    Vectors of different lengths raise an error.
    """
    x = F.col("embedding")
    rows = (vectors.select(F.col("vec_id").cast("long"), "embedding").filter(F.col("vec_id").isNotNull())
            .filter(F.coalesce(F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))), F.lit(False)))
            .filter(F.exists(x, lambda v: v != 0)))
    least, most = rows.agg(F.min(F.size(x)), F.max(F.size(x))).head()
    if least != most:
        raise ValueError(f"vectors of different lengths, from {least} to {most}")
    return rows.distinct()


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, curves: int = 8, share: float = 0.125) -> DataFrame:
    """The ``k`` rows of ``vectors`` found nearest to every row of ``queries``, itself excluded.

    Both have ``vec_id`` and ``embedding``; nearness is the inner product,
    ties go to the smaller vec_id. Null, zero and non-finite vectors and rows
    without vec_id take no part. ``share`` is how much of each curve a query
    sees to either side: vectors without any neighbourhood structure need
    much, clustered ones little. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    # Of equal vectors only the k + 1 smallest ids can be among anyone's nearest.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    kept = (_usable(vectors).withColumn("n", F.row_number().over(same)).filter(F.col("n") <= k + 1)
            .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
            .select(F.col("ids")[0].alias("id"), "ids", "embedding").checkpoint())
    asked = _usable(queries).withColumn("id", F.min("vec_id").over(Window.partitionBy("embedding")))
    asked = asked.checkpoint()
    distinct = asked.filter("vec_id = id").select("id", "embedding")
    windows = max(16, -(-kept.count() // WINDOW_VECTORS))
    reach = max(1, round(share * windows))
    rows = (kept.select("id", "embedding", F.lit(False).alias("asks"))
            .union(distinct.select("id", "embedding", F.lit(True))))

    def placed(packed: bool) -> DataFrame:
        """Every row's place on every curve, with its vector if ``packed``."""

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                x = np.stack([v.values.to_numpy(zero_copy_only=False) for v in batch["embedding"]]).astype(float)
                vector = pa.array([row.tobytes() if packed else None for row in x], pa.binary())
                for curve in range(curves):
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"], batch["asks"], vector, pa.array(np.full(len(x), curve, np.int32)),
                         pa.array(curve_places(x, curve))], ["id", "asks", "vector", "curve", "place"])

        return rows.mapInArrow(place, "id long, asks boolean, vector binary, curve int, place long")

    def listed(table: list[list[int]]) -> Column:
        """The row of ``table`` for the curve."""
        return F.get(F.array(*[F.array(*map(F.lit, row)) for row in table]).cast("array<array<long>>"), F.col("curve"))

    found = placed(False).filter(~F.col("asks")).groupBy("curve").agg(
        F.percentile_approx("place", [i / windows for i in range(1, windows)], 20 * windows).alias("cuts"),
        F.max("place").alias("last")).collect()
    if not found:
        return asked.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                            F.lit(0.0).alias("score")).limit(0)
    # Many vectors at one place repeat a cut. Each cut counts once, so that no window is empty.
    cuts = [sorted({*r["cuts"]} - {r["last"]}) for r in sorted(found, key=lambda r: r["curve"])]
    window = F.size(F.filter(listed(cuts), lambda cut: cut < F.col("place")))
    sizes = np.zeros((2, curves, windows), int)
    for r in placed(False).groupBy("asks", "curve", window.alias("window")).count().collect():
        sizes[int(r["asks"]), r["curve"], r["window"]] = r["count"]
    # A window's vectors are dealt to blocks and the queries that see it to parts; every part meets every block.
    total = np.pad(sizes[1].cumsum(axis=1), ((0, 0), (reach + 1, reach)), "edge")
    total[:, :reach + 1] = 0
    seen = total[:, 2 * reach + 1:] - total[:, :windows]
    blocks, parts = (F.get(listed(np.maximum(1, -(-n // most)).tolist()), F.col("window"))
                     for n, most in ((sizes[0], WINDOW_VECTORS), (seen, WINDOW_QUERIES)))
    spread = F.sequence(F.greatest(F.col("window") - reach, F.lit(0)),
                        F.least(F.col("window") + reach, F.size(listed(cuts))))

    def own(lots: Column) -> Column:
        return F.pmod(F.xxhash64("id"), lots)

    def each(lots: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), lots - 1))

    lots = placed(True).withColumn("window", window)
    lots = (lots.filter("asks").withColumn("window", F.explode(spread))
            .withColumn("part", own(parts)).withColumn("block", each(blocks))
            .unionByName(lots.filter("not asks").withColumn("part", each(parts)).withColumn("block", own(blocks)))
            .select("id", "asks", "vector", "curve", "window", "part", "block"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy(bool)
        ids = group["id"].to_numpy()
        x = np.frombuffer(b"".join(group["vector"]), float).reshape(len(group), -1)
        found = []
        for at in range(0, asks.sum() if not asks.all() else 0, 256):
            q, v = x[asks][at:at + 256], x[~asks]
            scores = q @ v.T
            best = min(k + 1, len(v))
            top = np.argpartition(-scores, best - 1, axis=1)[:, :best]
            # Summed anew in one fixed order, so that a pair has the same score on every curve.
            exact = (q[:, None, :] * v[top]).sum(axis=2)
            found.append(pd.DataFrame({"query": np.repeat(ids[asks][at:at + 256], best),
                                       "id": ids[~asks][top].ravel(), "score": exact.ravel()}))
        return pd.concat(found) if found else pd.DataFrame({"query": ids[:0], "id": ids[:0], "score": x[:0, 0]})

    pairs = (lots.groupBy("curve", "window", "part", "block").applyInPandas(compare, "query long, id long, score double")
             .groupBy("query", "id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    lists = (pairs.join(kept.select("id", "ids"), "id").select("query", "score", F.explode("ids").alias("vec_id"))
             .withColumn("n", F.row_number().over(order)).filter(F.col("n") <= k + 1)
             .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found")))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("vec_id")), 1, k)
    return (asked.join(lists, asked["id"] == lists["query"])
            .select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score"))
