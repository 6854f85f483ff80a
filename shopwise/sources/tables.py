"""Reading raw tables under declared schemas, and storing results.

Reads are plain Parquet scans under the declared schema, so Spark skips
schema inference, prunes columns and pushes filters into the scan; a file
column whose type cannot be read as declared fails the scan. The strict
check used by the loading jobs also compares the file footers with the
declared schema before any task starts, so a missing column or one that
does not fit fails the job up front.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwise.sources.files import publish
from shopwise.sources.schemas import declared_schema

# Lossless widenings allowed when a file's column is narrower than declared.
_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


class SchemaMismatch(ValueError):
    """A column is missing or cannot be read as its declared type."""


def _widens(found: T.DataType, wanted: T.DataType) -> bool:
    if found == wanted:
        return True
    f_rank = _INTEGRAL_RANK.get(type(found))
    w_rank = _INTEGRAL_RANK.get(type(wanted))
    if f_rank and w_rank:
        return f_rank <= w_rank
    if isinstance(found, T.FloatType) and isinstance(wanted, T.DoubleType):
        return True
    return False


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns by name, widening types where lossless.

    Raises :class:`SchemaMismatch` for a missing column or one whose type
    would need a lossy or meaning-changing cast (text to number, zoned to
    zone-less timestamps, and so on). Rows are never dropped or altered.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for field in schema.fields:
        if field.name not in found:
            raise SchemaMismatch(f"{table}: column {field.name} is missing")
        have = found[field.name]
        if not _widens(have, field.dataType):
            raise SchemaMismatch(
                f"{table}: column {field.name} is {have.simpleString()}, "
                f"declared {field.dataType.simpleString()}")
        c = F.col(field.name)
        out.append((c if have == field.dataType else c.cast(field.dataType)).alias(field.name))
    return df.select(*out)


def table_path(folder: str, name: str) -> str:
    """Location of raw table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, strict: bool = False) -> DataFrame:
    """Read raw table ``name`` from ``folder`` under its declared schema.

    With ``strict``, the file's own schema is checked against the declared
    one first (see :func:`conform`).
    """
    path = table_path(folder, name)
    if strict:
        return conform(spark.read.parquet(path), declared_schema(name), name)
    return spark.read.schema(declared_schema(name)).parquet(path)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Several raw tables at once, in the order named."""
    return [read_table(spark, folder, n) for n in names]


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def replace_table(df: DataFrame, name: str, database: str, location: str,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Create or replace stored table ``database.name`` with the rows of ``df``.

    Each replacement is written to a new version folder below ``location``
    and the catalog's (external) table is then pointed at it, so a failed
    write leaves the previous version in place and no earlier files are
    deleted; retiring old versions is left to the storage's retention rules.
    The catalog entry is dropped and created anew only for a partitioned table
    or one whose columns change.
    Returns the stored table, read back, so later steps start from the
    written files rather than recomputing the plan.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    version = f"{location.rstrip('/')}/v{uuid.uuid4().hex}"
    writer = df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(version)
    qualified = f"`{database}`.`{name}`"
    stored = spark.read.parquet(version)
    if not partition_by and _plain_table_like(stored, f"{database}.{name}"):
        location = version.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        spark.catalog.refreshTable(f"{database}.{name}")
        return stored
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.catalog.createTable(f"{database}.{name}", path=version, source="parquet")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {qualified}")
    return stored


def _plain_table_like(df: DataFrame, name: str) -> bool:
    """Whether table ``name`` exists, without partitions and with the columns of ``df``."""
    catalog = df.sparkSession.catalog
    return (catalog.tableExists(name) and df.sparkSession.table(name).schema == df.schema
            and not any(column.isPartition for column in catalog.listColumns(name)))


def table_location(spark: SparkSession, database: str, name: str) -> str:
    """The folder holding the current version of stored table ``database.name``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{name}`").collect()
    for row in rows:
        if row["col_name"] == "Location":
            return row["data_type"]
    raise ValueError(f"{database}.{name} has no location")


def append_rows(batch: DataFrame, name: str, database: str) -> DataFrame:
    """Append ``batch`` to stored table ``database.name``, matching columns by name.

    The batch is conformed to the stored schema first, so a batch that does
    not fit fails before anything is written. Every row is kept, including
    rows identical to stored ones. The rows are written to a folder that
    readers do not see and that a single rename then makes part of the table:
    a run that stops at any point leaves the table as it was. The table must
    not be partitioned.
    """
    spark = batch.sparkSession
    qualified = f"`{database}`.`{name}`"
    if any(column.isPartition for column in spark.catalog.listColumns(f"{database}.{name}")):
        raise ValueError(f"{database}.{name} is partitioned")
    location = table_location(spark, database, name)
    batch_id = uuid.uuid4().hex
    staged = f"{location}/_appending_{batch_id}"
    conform(batch, spark.table(qualified).schema, name).write.parquet(staged)
    # Batches are folders of their own, which readers of the table must look into.
    spark.sql(f"ALTER TABLE {qualified} SET SERDEPROPERTIES ('recursiveFileLookup' = 'true')")
    publish(spark, staged, f"{location}/batch_{batch_id}")
    spark.catalog.refreshTable(f"{database}.{name}")
    return spark.table(qualified)


def load_typed_tables(spark: SparkSession, folder: str, names, database: str,
                      warehouse: str) -> DataFrame:
    """Store raw tables under their declared schemas and report row counts.

    Each table is checked against its declared schema, written unchanged
    (NULLs, repeated rows and text kept byte for byte) and counted from the
    stored files. Returns one row per table: table_name, row_count.
    """
    counts = []
    for name in names:
        raw = read_table(spark, folder, name, strict=True)
        stored = replace_table(raw, name, database, f"{warehouse}/{database}.db/{name}")
        counts.append(stored.select(F.lit(name).alias("table_name"),
                                    F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def backfill_columns(df: DataFrame, exprs: dict, after: str | None = None) -> DataFrame:
    """Add, rewrite or retype columns in one projection.

    ``exprs`` maps column names to Column expressions. Existing columns are
    replaced where they stand; new ones are inserted after column ``after``
    (at the end when it is None), in the order given. Tables stored as files
    are not changed in place: store the result as a new table.
    """
    new = [name for name in exprs if name not in df.columns]
    out = []
    for name in df.columns:
        out.append(exprs[name].alias(name) if name in exprs else F.col(name))
        if name == after:
            out.extend(exprs[n].alias(n) for n in new)
    if after is None or after not in df.columns:
        out.extend(exprs[n].alias(n) for n in new)
    return df.select(*out)


def preview(df: DataFrame, order_by: list, n: int | None = 5) -> DataFrame:
    """First ``n`` rows in a total order (all rows when ``n`` is None).

    Spark plans this as a top-k per partition and a merge of the partial
    top-k lists, so no full sort of the table is needed.
    """
    ordered = df.orderBy(*order_by)
    return ordered if n is None else ordered.limit(n)
