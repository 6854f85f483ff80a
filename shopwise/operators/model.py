"""Predicting whether a visit ends in a purchase from its browsing before checkout.

Features come from the events a visitor produces before reaching the
checkout: page views and cart adds per page (product pages, the gift card,
home and listing pages), promotion impressions and clicks, and the total
number of such events. Checkout and confirmation pages and purchase events
themselves are left out, so the label cannot leak into the features.

A logistic regression (Spark ML, trained with distributed L-BFGS) learns
from a deterministic 80 % of visits, chosen by a hash of the visit id, and
scores every visit. The held-out 20 % measure how well it generalises.

Scale notes. Events meet their visit's first checkout in a join that deals a
crawler's huge visit out over several tasks. Features are one grouped
aggregation per visit, to which each task adds one row a visit; the per-page
columns come from the page lookup table, whose size is fixed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwise.operators.clickstream import ADD_TO_CART, PAGE_VIEW, PURCHASE, join_visits
from shopwise.session import ensure_checkpoint_dir

# Pages at or after the checkout: their events are not browsing.
CHECKOUT_PAGES = ("Checkout", "Confirmation")
PROMO_EVENTS = ("Promo Impression", "Promo Click")
HOLDOUT_BUCKETS = 5


def visit_features(ev: DataFrame, page_ids: list[int]) -> DataFrame:
    """One row per visit: label ``purchased``, split and browsing feature columns."""
    name = F.col("event_name")
    # Only what comes before a visit's first checkout event can help to foresee a purchase.
    ends = F.col("page_name").isin(*CHECKOUT_PAGES) | (name == PURCHASE)
    ev = ev.where(F.col("visit_id").isNotNull())
    first = ev.where(ends).groupBy("visit_id").agg(F.min("sequence_number").alias("_end"))
    ev = join_visits(ev, first, "left")
    browsing = F.col("_end").isNull() | (F.col("sequence_number") < F.col("_end"))
    aggs = [F.max(F.coalesce(name == PURCHASE, F.lit(False))).alias("purchased"),
            F.count_if(browsing).alias("f_events")]
    for promo in PROMO_EVENTS:
        aggs.append(F.count_if(browsing & (name == promo)).alias(f"f_{promo.lower().replace(' ', '_')}"))
    for pid in page_ids:
        on_page = browsing & (F.col("page_id") == pid)
        aggs.append(F.count_if(on_page & (name == PAGE_VIEW)).alias(f"f_view_{pid}"))
        aggs.append(F.count_if(on_page & (name == ADD_TO_CART)).alias(f"f_add_{pid}"))
    per_visit = ev.groupBy("visit_id").agg(*aggs)
    bucket = F.pmod(F.xxhash64("visit_id"), F.lit(HOLDOUT_BUCKETS))
    return per_visit.withColumn("split", F.when(bucket == 0, "test").otherwise("train"))


def visit_purchase_model(ev: DataFrame, page_hierarchy: DataFrame, reg_param: float = 0.01,
                         max_iter: int = 100) -> DataFrame:
    """Train on the training split and score every visit.

    Returns visit_id, purchased, split, probability (of a purchase) and
    predicted (probability at least 0.5).
    """
    page_ids = sorted(r[0] for r in page_hierarchy.select("page_id").distinct().collect())
    # Fitting reads the features several times: materialise them once in the
    # shared checkpoint folder instead of recomputing the event aggregation.
    ensure_checkpoint_dir(ev.sparkSession)
    features = visit_features(ev, page_ids).checkpoint()
    columns = [c for c in features.columns if c.startswith("f_")]
    labelled = features.withColumn("label", F.col("purchased").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=columns, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=max_iter),
    ])
    model = pipeline.fit(labelled.where(F.col("split") == "train"))
    scored = model.transform(labelled)
    prob = vector_to_array("probability")[1]
    return scored.select("visit_id", "purchased", "split", prob.alias("probability"),
                         (prob >= 0.5).alias("predicted"))


def holdout_quality(scored: DataFrame) -> DataFrame:
    """Accuracy and area under the ROC curve on the held-out visits, and the base rate."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    test = scored.where(F.col("split") == "test").withColumn("label", F.col("purchased").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(test)
    stats = test.agg(F.avg((F.col("predicted") == F.col("purchased")).cast("double")).alias("accuracy"),
                     F.avg(F.col("label")).alias("base_rate")).first()
    spark = scored.sparkSession
    return spark.createDataFrame([(float(stats["accuracy"]), float(auc), float(stats["base_rate"]))],
                                 "accuracy double, auc double, base_rate double")
