"""Exactly-once change tables for streaming aggregations, folded into snapshots.

A streaming aggregation in update mode emits, per micro-batch, the keys whose
value changed. ``changelog_writer`` writes each micro-batch into its own
``batch_id=<n>`` folder, replacing it if the batch is re-run after a failure,
so the change table is exactly-once. Now and then the changes are folded into a
snapshot beside it. ``latest`` reads the snapshot and the changes after it, so
its cost follows the number of keys, not the age of the stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landml.plans.buckets import last_version, merge_buckets, read_buckets
from landml.plans.workspace import read_if_exists

# Micro-batches between two folds.
FOLD_EVERY = 16


def changelog_writer(path: str, key: list[str], fold_every: int = FOLD_EVERY):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))
        if (batch_id + 1) % fold_every == 0:
            fold_changes(batch.sparkSession, path, key)

    return write


def _newest(old: DataFrame | None, new: DataFrame, key: list[str]) -> DataFrame:
    both = new if old is None else old.unionByName(new)
    values = [c for c in both.columns if c not in (*key, "batch_id")]
    # Keys may be null, as in counts of lines without a date.
    agg = both.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"), F.max("batch_id").alias("batch_id"))
    return agg.select(*key, *(F.col("_v")[c].alias(c) for c in values), "batch_id")


def _changes_after(spark: SparkSession, path: str, folded: int | None) -> DataFrame | None:
    changes = read_if_exists(spark, path)
    if changes is None:
        return None
    changes = changes.withColumn("batch_id", F.col("batch_id").cast("bigint"))
    return changes if folded is None else changes.where(F.col("batch_id") > folded)


def fold_changes(spark: SparkSession, path: str, key: list[str]) -> None:
    """Fold all complete micro-batches into the snapshot.

    The newest batch may still be written again after a failure, so it waits
    for the next fold. A fold that is stopped leaves the snapshot as it was.
    """
    folder = f"{path}_snapshot"
    version, folded = last_version(spark, folder)
    changes = _changes_after(spark, path, folded)
    newest = changes.agg(F.max("batch_id")).first()[0] if changes is not None else None
    if newest is None or newest - 1 <= (-1 if folded is None else folded):
        return
    done = changes.where(F.col("batch_id") < newest)
    merge_buckets(done, folder, key, lambda old, new: _newest(old, new, key), version + 1, version, note=newest - 1)


def latest(spark: SparkSession, path: str, key: list[str], schema: StructType) -> DataFrame:
    """Newest value per key: the last snapshot with the changes after it (empty, of ``schema``, when nothing was written)."""
    version, folded = last_version(spark, f"{path}_snapshot")
    changes = _changes_after(spark, path, folded)
    if changes is None:
        return spark.createDataFrame([], schema)
    snapshot = read_buckets(spark, f"{path}_snapshot", version) if version else None
    return _newest(snapshot, changes, key).drop("batch_id")
