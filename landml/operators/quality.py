"""Per-user line statistics of the exports: coverage, duplicates, heavy keys, conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lines_per_user(ingested: DataFrame, source: str) -> DataFrame:
    """Distinct usable lines per user of one export, with the span of file dates.

    Combined map-side, so a hot key sends one partial row per task.
    """
    return ingested.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("file_date").alias("first_file_date"),
        F.max("file_date").alias("last_file_date"),
    ).withColumn("source", F.lit(source))


def top_keys(per_user: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest keys per source by line count (ties by key), with their share.

    The only window is the rank filter, which Spark turns into a per-partition
    top-k before the shuffle, so no task receives all of a source's keys. The
    totals come from a grouped count with one row per source.
    """
    totals = per_user.groupBy("source").agg(F.sum("n_lines").alias("_total"))
    order = Window.partitionBy("source").orderBy(F.col("n_lines").desc(), F.col("user_id"))
    ranked = per_user.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    # One row per source: a proven-small broadcast.
    return ranked.join(F.broadcast(totals), "source").select(
        "source", F.col("rank").cast("int"), "user_id", "n_lines", (F.col("n_lines") / F.col("_total")).alias("share")
    )


def label_disagreements(labels: DataFrame, current: DataFrame) -> DataFrame:
    """Users with both a 0 and a 1 among their valid label lines, with the current label."""
    per_user = labels.groupBy("user_id").agg(
        F.count_if(F.col("label") == 0).alias("n_zero"),
        F.count_if(F.col("label") == 1).alias("n_one"),
        F.max("file_date").alias("last_file_date"),
    ).where((F.col("n_zero") > 0) & (F.col("n_one") > 0))
    return per_user.join(current.select("user_id", F.col("label").alias("current_label")), "user_id").select(
        "user_id", "n_zero", "n_one", "current_label", "last_file_date"
    )
