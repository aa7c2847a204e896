"""Incremental ingest and upserts in arrival batches, resumable after a stop.

Landing rows are consumed in windows of ``arrived_at``. A window is open as
long as lines may still land in it, so each commit records how many rows of
each window it has seen. A window that has more rows by the next run is taken
up again, and only its lines that no earlier commit has landed count as new.
For each such window and export the job:

1. lands the new lines in ``ingest_<source>/batch=<window>/commit=<n>`` and bad
   ones in ``quarantine/batch=<window>/commit=<n>``;
2. merges the new lines into the current table of the previous commit, whose
   buckets without new lines stay as they are;
3. records the commit in ``progress/commit=<n>`` only after both steps.

Every write can be repeated, so stopping at any point, inside a batch included,
and restarting gives the same tables as one uninterrupted run.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landml.plans.buckets import read_buckets
from landml.plans.landing_jobs import land_source, upsert_batch, without_landed
from landml.plans.workspace import new_run_dir, read_if_exists
from landml.sources.landing import SOURCES, read_lines

_MICROS_PER_DAY = 86_400_000_000


class StopRequested(Exception):
    """Raised by the ``stop_at`` hook to interrupt a run (for restart drills)."""


def arrival_batch(window_days: int) -> F.Column:
    return F.floor(F.unix_micros("arrived_at") / F.lit(window_days * _MICROS_PER_DAY)).cast("bigint")


def committed(spark: SparkSession, store: str) -> tuple[int, dict[tuple[int, str], int]]:
    """The last commit's number (0 for none), and the rows seen per window and export."""
    progress = read_if_exists(spark, os.path.join(store, "progress"))
    if progress is None:
        return 0, {}
    # One small row per commit, window and export: bounded by the time span and the number of runs.
    rows = progress.select("commit", "batch", "source", "n_rows").collect()
    seen = {(r["batch"], r["source"]): r["n_rows"] for r in sorted(rows, key=lambda r: r["commit"])}
    return max(r["commit"] for r in rows), seen


def landed_rows(spark: SparkSession, data_dir: str, window_days: int) -> dict[tuple[int, str], int]:
    """Rows per arrival window and export in the landing tables."""
    parts = [read_lines(spark, data_dir, s).select(arrival_batch(window_days).alias("batch"), F.lit(s).alias("source")) for s in SOURCES]
    counts = reduce(DataFrame.unionByName, parts).groupBy("batch", "source").agg(F.count(F.lit(1)).alias("n_rows"))
    return {(r["batch"], r["source"]): r["n_rows"] for r in counts.collect()}


def window_lines(spark: SparkSession, data_dir: str, source: str, batch: int, window_days: int) -> DataFrame:
    """Lines that arrived in a window; plain bounds let the scan skip other row groups."""
    start, end = (F.timestamp_micros(F.lit(k * window_days * _MICROS_PER_DAY)) for k in (batch, batch + 1))
    return read_lines(spark, data_dir, source).where((F.col("arrived_at") >= start) & (F.col("arrived_at") < end))


def run_incremental(
    spark: SparkSession, data_dir: str, store: str, window_days: int = 30, stop_at: tuple | None = None
) -> dict[str, DataFrame]:
    """Consume all lines that no commit in ``store`` covers; returns the current tables.

    ``stop_at=(batch, source, step)`` raises ``StopRequested`` at that point,
    where step is 'ingested' or 'upserted'; used to drill restarts.
    """
    last, seen = committed(spark, store)
    now = landed_rows(spark, data_dir, window_days)
    for batch in sorted({b for (b, s), n in now.items() if n != seen.get((b, s))}):
        commit = last + 1
        for s in SOURCES:
            lines = window_lines(spark, data_dir, s, batch, window_days)
            new = without_landed(lines, store, s, (F.col("batch") == batch) & (F.col("commit") < commit))
            rows = land_source(spark, new, s, store, partition=f"batch={batch}/commit={commit}")
            if stop_at == (batch, s, "ingested"):
                raise StopRequested(f"stopped in batch {batch} after ingesting {s}")
            upsert_batch(spark, store, s, rows, commit, last)
            if stop_at == (batch, s, "upserted"):
                raise StopRequested(f"stopped in batch {batch} after the {s} upsert")
        rows = [(batch, s, now.get((batch, s), 0)) for s in SOURCES]
        progress = spark.createDataFrame(rows, "batch bigint, source string, n_rows bigint")
        progress.write.mode("overwrite").parquet(os.path.join(store, "progress", f"commit={commit}"))
        last = commit
    return {s: read_buckets(spark, os.path.join(store, f"current_{s}"), last) for s in SOURCES}


def current_rows(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [t.select(F.lit(s).alias("source"), "user_id", "file_name", "line_no") for s, t in tables.items()]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def resume_ingest_after_stop(spark: SparkSession, data_dir: str, stop_at: tuple | None = None) -> DataFrame:
    """Run the incremental ingest; if a stop is drilled, restart it until it completes.

    Returns the final current rows per export and user.
    """
    store = new_run_dir(spark, "incremental")
    try:
        tables = run_incremental(spark, data_dir, store, stop_at=stop_at)
    except StopRequested:
        tables = run_incremental(spark, data_dir, store)
    return current_rows(tables)
