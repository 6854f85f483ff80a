"""Behaviour segments of ledger customers.

Each customer is described by their monthly ledger: average deposits and
spending (purchases and withdrawals) per month, average and last closing
balance, and the share of months they ended below zero. Customers are then
grouped with k-means (Spark ML, distributed) on standardised features. The
segments are numbered by their mean closing balance, lowest first, so the
numbering is stable from run to run.

Scale notes. Monthly measures come from the month-end balances (aggregated
per customer and month before any ordering); the features are one grouped
aggregation per customer; k-means runs as distributed passes over the
feature rows.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwise.operators.ledger import SPEND_TYPES, allocations, closing_balances
from shopwise.session import ensure_checkpoint_dir

FEATURES = ["avg_monthly_deposit", "avg_monthly_spend", "avg_balance", "last_balance",
            "negative_share"]


def customer_features(txns: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per ledger customer with the segmentation features and home region."""
    balances = closing_balances(txns).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("closing_balance").alias("avg_balance"),
        F.max_by("closing_balance", "month_end").alias("last_balance"),
        F.avg((F.col("closing_balance") < 0).cast("double")).alias("negative_share"))
    amount = F.coalesce(F.col("txn_amount"), F.lit(0)).cast("bigint")
    flows = txns.groupBy("customer_id").agg(
        F.sum(F.when(F.col("txn_type") == "deposit", amount).otherwise(0)).alias("_dep"),
        F.sum(F.when(F.col("txn_type").isin(*SPEND_TYPES), amount).otherwise(0)).alias("_spend"))
    region = (allocations(nodes).groupBy("customer_id")
              .agg(F.max_by("region_id", F.struct("start_date", "end_date")).alias("region_id")))
    return (balances.join(flows, "customer_id")
            .join(region, "customer_id", "left")
            .select("customer_id", "region_id", "months",
                    (F.col("_dep") / F.col("months")).alias("avg_monthly_deposit"),
                    (F.col("_spend") / F.col("months")).alias("avg_monthly_spend"),
                    "avg_balance", F.col("last_balance").cast("double").alias("last_balance"),
                    "negative_share"))


def customer_balance_segments(txns: DataFrame, nodes: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Customers with their features and a segment number (0 = lowest mean balance)."""
    # k-means passes over the features many times: materialise them once.
    ensure_checkpoint_dir(txns.sparkSession)
    features = customer_features(txns, nodes).checkpoint()
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="_raw").transform(features)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True) \
        .fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="_cluster").fit(scaled)
    clustered = model.transform(scaled).drop("_raw", "_x")
    order = (clustered.groupBy("_cluster").agg(F.avg("avg_balance").alias("_level"))
             .withColumn("segment", (F.row_number().over(Window.orderBy("_level", "_cluster")) - 1)
                         .cast("int")))
    return (clustered.join(order.select("_cluster", "segment"), "_cluster")
            .select("customer_id", "region_id", "months", *[F.round(c, 4).alias(c) for c in FEATURES],
                    "segment"))
