"""Arrow batches of bounded size, read group by group, and column names for intermediate steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Bytes of one Arrow batch between Spark and its Python workers.
BATCH_BYTES = 1 << 20


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[np.ndarray]:
    """The rows as integer blocks that never cut a group.

    The first ``keys`` columns name the group; rows of a group must follow
    each other. Holds one batch and one group at a time.
    """
    open_group = None
    for batch in batches:
        if not len(batch):
            continue
        rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        if open_group is not None:
            rows = np.concatenate([open_group, rows])
        others = np.flatnonzero((rows[:, :keys] != rows[-1:, :keys]).any(axis=1))
        cut = others[-1] + 1 if others.size else 0
        if cut:
            yield rows[:cut]
        open_group = rows[cut:]
    if open_group is not None:
        yield open_group


def group_starts(rows: np.ndarray, keys: int) -> np.ndarray:
    """Where each group of a block begins."""
    return np.flatnonzero(np.r_[True, (rows[1:, :keys] != rows[:-1, :keys]).any(axis=1)])


def bound_batches(spark: SparkSession) -> None:
    """Bounds the size of the session's Arrow batches, so that a worker's memory does not depend on the texts' length."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores in front as it takes to differ from all columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        found.append(name)
        taken.add(name.lower())
    return found
