"""A Parquet changelog table fed by ``foreachBatch``, and its compaction.

Each micro-batch writes its rows into the partition ``batch_id=<id>``. The
write goes through dynamic partition overwrite, which stages the files and
publishes the partition folder whole when the job commits. When a query
restarts after a failure, Spark replays the unfinished batch with the same
id and the same input; if that batch's partition was already published, the
replay only rebuilds the stream's state, so the table never holds a batch
twice or half of one. Readers fold the changelog into the current table, such
as the latest row per key.

Compaction stores the folded rows of all batches so far as one version, in
``_compacted/through_<id>``. It is written elsewhere first and appears with a
single rename, so a compaction that stops half way changes nothing. Readers
start from the newest version and add the batches after it; those who began
before it was there still find every batch, because nothing is deleted.
Folders of merged batches may be retired with the storage's retention rules
once no reader uses them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwise.sources.files import folder_names, publish

_BATCH, _VERSION = "batch_id=", "through_"


def _numbered(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    return sorted(int(name[len(prefix):]) for name in folder_names(spark, folder) if name.startswith(prefix))


def stored_parts(spark: SparkSession, path: str) -> tuple[int | None, list[int]]:
    """What a reader needs: the newest version's last batch id (None without one) and the batches after it."""
    # Batches are listed first: one that a newer version covers then does no harm.
    batches = _numbered(spark, path, _BATCH)
    newest = max(_numbered(spark, f"{path}/_compacted", _VERSION), default=None)
    return newest, [b for b in batches if newest is None or b > newest]


def changelog_writer(path: str):
    """A ``foreachBatch`` function adding each batch as its own partition of ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        newest, later = stored_parts(batch.sparkSession, path)
        if batch_id in later or (newest is not None and batch_id <= newest):
            batch.write.format("noop").mode("overwrite").save()  # the stream's state still has to be stored
            return
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
    return write


def read_changelog(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest version's rows and all later changes, with their batch id; empty if nothing was written yet."""
    return _read(spark, path, schema, *stored_parts(spark, path))


def _read(spark: SparkSession, path: str, schema: str, version: int | None, batches: list[int]) -> DataFrame:
    reader = spark.read.schema(f"{schema}, batch_id BIGINT")
    parts = []
    if version is not None:
        parts.append(reader.parquet(f"{path}/_compacted/{_VERSION}{version}"))
    if batches:
        parts.append(reader.option("basePath", path).parquet(*(f"{path}/{_BATCH}{b}" for b in batches)))
    if not parts:
        return spark.createDataFrame([], f"{schema}, batch_id BIGINT")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def compact(spark: SparkSession, path: str, schema: str, current: Callable[[DataFrame], DataFrame]) -> None:
    """Store the ``current`` rows of all batches so far as one version.

    ``current`` turns changes into the rows that still count; folding its result
    with later changes must give what folding all changes gives. Without new
    batches since the last version, nothing happens. The stream may go on meanwhile.
    """
    version, batches = stored_parts(spark, path)
    if not batches:
        return
    staged = f"{path}/_compacting/{uuid.uuid4().hex}"
    rows = current(_read(spark, path, schema, version, batches))
    rows.withColumn("batch_id", F.lit(batches[-1]).cast("bigint")).write.parquet(staged)
    publish(spark, staged, f"{path}/_compacted/{_VERSION}{batches[-1]}")


def latest_by_key(changes: DataFrame, keys: list, values: list) -> DataFrame:
    """The newest value of each key: the row from the highest batch id."""
    newest = F.max_by(F.struct(*[F.col(v) for v in values]), "batch_id").alias("_v")
    return changes.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
