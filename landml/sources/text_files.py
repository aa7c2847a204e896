"""Delivered text files: write landing lines back as files and read files line by line.

Writing puts each delivered file's lines, in ``line_no`` order, into one text
file. Reading numbers lines within a file without sorting a whole file in one
task: every input split's rows are numbered by their position in the split,
and a table with one row per split gives each split's offset in its file.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_delivered_files(lines: DataFrame, path: str, partition_columns=("source", "file_name")) -> None:
    """Write one UTF-8 text file per (source, file_name), lines joined by newlines in order."""
    cols = list(partition_columns)
    (
        lines.repartition(*cols)
        .sortWithinPartitions(*cols, "line_no")
        .select(*cols, "value")
        .write.mode("overwrite")
        .partitionBy(*cols)
        .text(path)
    )


def _text_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Lines of text files; a line ends at a line feed, and one carriage return before it belongs to the ending."""
    raw = spark.read.options(**options).text(path, lineSep="\n")
    return raw.withColumn("value", F.regexp_replace("value", r"\r\z", "")).select(
        "*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start"),
        F.col("_metadata.file_modification_time").alias("_modified"),
    )


def _numbered(raw: DataFrame) -> DataFrame:
    """Add the 1-based ``line_no`` of each line in its file."""
    raw = raw.withColumn("_rid", F.monotonically_increasing_id())
    splits = raw.groupBy("_path", "_start").agg(F.min("_rid").alias("_rid0"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    line_no = (F.col("_offset") + F.col("_rid") - F.col("_rid0") + 1).cast("bigint")
    return raw.join(offsets, ["_path", "_start"]).withColumn("line_no", line_no)


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files one record per line with the partition columns and a 1-based ``line_no``."""
    raw = _text_lines(spark, path)
    keep = [c for c in raw.columns if c != "value" and not c.startswith("_")]
    return _numbered(raw).select(*keep, "line_no", "value")


def _decoded(c: Column) -> Column:
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Landing lines ``(file_name, line_no, arrived_at, value)`` of one text file or of all files below a folder.

    A file is named by its path below the folder, a single file by its own
    name. Where Spark wrote the folder with ``partitionBy("file_name")``, files
    keep that name. ``arrived_at`` is the time when the file was last written.
    """
    root = posixpath.normpath(re.sub(r"^[a-zA-Z][\w+.-]*:(//[^/]*)?", "", path))
    below = F.regexp_replace(_decoded(F.col("_path")), f"^.*?\\Q{root}\\E/|^.*/", "")
    written = F.regexp_extract(below, "(^|/)file_name=([^/]*)/", 2)
    name = F.when(written != "", _decoded(written)).otherwise(below)
    lines = _numbered(_text_lines(spark, path, recursiveFileLookup="true"))
    return lines.select(name.alias("file_name"), "line_no", F.col("_modified").alias("arrived_at"), "value")
