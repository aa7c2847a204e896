"""Ingest, quarantine and line-quality reports over classified lines.

All functions take the output of ``parsing.classify_lines`` (one row per
distinct line) and are projections, filters or a single aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landml.functions.text import delay_days, is_late, utc_hour
from landml.operators.parsing import TYPED_COLUMNS

LINE_ID = ["file_name", "line_no"]


def ingest_rows(classified: DataFrame, source: str) -> DataFrame:
    """Typed usable lines of one export: key, file date, arrival time and fields."""
    cols = ["file_name", "line_no", "file_date", "arrived_at"] + TYPED_COLUMNS[source]
    return classified.where("is_valid").select(*cols)


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Non-blank lines that cannot be used, with the first reason that applies."""
    return classified.where(F.col("reason").isNotNull()).select(
        "source", "file_name", "line_no", "arrived_at", "value", "reason"
    )


def union_sources(frames: list[DataFrame], columns: list[str]) -> DataFrame:
    return reduce(DataFrame.unionByName, [f.select(*columns) for f in frames])


def file_validation(classified: DataFrame) -> DataFrame:
    """Per source and file: stored rows, distinct lines, repeats, blank/valid/invalid/late.

    Needs ``n_copies`` on the classified lines.
    """
    late = is_late("arrived_at", "file_date")
    agg = classified.groupBy("source", "file_name").agg(
        F.sum("n_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("is_blank").alias("n_blank"),
        F.count_if("is_valid").alias("n_valid"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("n_late"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return agg.select(
        "source",
        "file_name",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        "n_lines",
        (F.col("n_rows") - F.col("n_lines")).cast("bigint").alias("n_repeats"),
        "n_blank",
        "n_valid",
        (F.col("n_lines") - F.col("n_blank") - F.col("n_valid")).alias("n_invalid"),
        "n_late",
        "first_arrival",
        "last_arrival",
    )


def late_lines(classified: DataFrame) -> DataFrame:
    """Lines that arrived on a later UTC day than their file's date, with the delay."""
    late = F.coalesce(is_late("arrived_at", "file_date"), F.lit(False))
    return classified.where(late).select(
        "source",
        "file_name",
        "line_no",
        "file_date",
        "arrived_at",
        delay_days("arrived_at", "file_date").alias("delay_days"),
        F.col("is_valid").alias("valid"),
    )


def hourly_line_quality(classified: DataFrame) -> DataFrame:
    """Valid, invalid and blank line counts per source and UTC arrival hour."""
    agg = classified.groupBy("source", utc_hour("arrived_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("is_blank").alias("n_blank"),
        F.count_if("is_valid").alias("n_valid"),
    )
    return agg.withColumn("n_invalid", F.col("n_lines") - F.col("n_blank") - F.col("n_valid"))
