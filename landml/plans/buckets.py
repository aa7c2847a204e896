"""Keyed tables in buckets, where a batch rewrites only the buckets that its keys fall into.

``<folder>/v=<n>/bucket=<b>`` holds the rows of bucket ``b`` as of version
``n``. A version's manifest, written last, names the live version of every
bucket, so readers see a version as a whole or not at all, and a version whose
writing was stopped can be written again. Files of replaced buckets stay for
readers of older versions; removing them is left to the owner of the folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landml.plans.workspace import read_if_exists

LEAST_BUCKETS = 4
ROWS_PER_BUCKET = 1_000_000
MANIFEST = "bucket int, version int, buckets int, note bigint, v int"


def bucket_of(key: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def _manifest(spark: SparkSession, folder: str, version: int | None) -> list:
    """Manifest rows of the given or the last version: one per bucket, and one without a bucket for the version itself."""
    rows = read_if_exists(spark, os.path.join(folder, "manifest"), MANIFEST)
    if rows is None:
        return []
    if version is None:
        version = rows.agg(F.max("v")).first()[0]
    return rows.where(F.col("v") == F.lit(version)).collect()


def last_version(spark: SparkSession, folder: str) -> tuple[int, int | None]:
    """The last complete version, 0 for none, and the note written with it."""
    rows = _manifest(spark, folder, None)
    return (rows[0]["v"], rows[0]["note"]) if rows else (0, None)


def read_buckets(spark: SparkSession, folder: str, version: int | None = None, only: set[int] | None = None) -> DataFrame | None:
    """All rows, or those of some buckets, as of a version (the last one by default); None before the first."""
    rows = _manifest(spark, folder, version)
    if not rows:
        return None
    empty = spark.read.parquet(os.path.join(folder, "columns"))
    live = {r["bucket"]: r["version"] for r in rows if r["bucket"] is not None}
    paths = [os.path.join(folder, f"v={v}", f"bucket={b}") for b, v in live.items() if only is None or b in only]
    return spark.read.schema(empty.schema).parquet(*paths) if paths else empty


def merge_buckets(
    batch: DataFrame, folder: str, key: list[str], merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    version: int, previous: int, buckets: int | None = None, note: int | None = None,
) -> DataFrame:
    """Write ``version`` of the table: ``previous`` with ``batch`` merged in; returns the whole table.

    ``merge(old, new)`` gets the rows of the touched buckets and the batch. The
    first version fixes the number of buckets: ``buckets``, or one for every
    million rows of its batch.
    """
    spark = batch.sparkSession
    rows = _manifest(spark, folder, previous) if previous else []
    buckets = rows[0]["buckets"] if rows else buckets or max(LEAST_BUCKETS, batch.count() // ROWS_PER_BUCKET)
    # At most one row for each bucket.
    touched = {r[0] for r in batch.select(bucket_of(key, buckets)).distinct().collect()}
    old = read_buckets(spark, folder, previous, touched) if rows else None
    merged = merge(old, batch)
    if not rows:
        merged.limit(0).write.mode("overwrite").parquet(os.path.join(folder, "columns"))
    if touched:
        placed = merged.withColumn("bucket", bucket_of(key, buckets)).repartition("bucket")
        placed.write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(folder, f"v={version}"))
    live = {r["bucket"]: r["version"] for r in rows if r["bucket"] is not None} | dict.fromkeys(touched, version)
    found = [(b, v, buckets, note) for b, v in [(None, None), *live.items()]]
    manifest = spark.createDataFrame(found, "bucket int, version int, buckets int, note bigint")
    manifest.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "manifest", f"v={version}"))
    return read_buckets(spark, folder, version)
