"""Landing tables: one row per delivered line, as received.

Each export lands as a table ``(file_name, line_no, arrived_at, value)``.
Redelivered lines are exact copies, so ``(file_name, line_no)`` identifies a
line. Readers select only the columns a job needs so the Parquet scan prunes
the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Export name -> landing table name.
LANDING_TABLES = {"profile": "profile_lines", "keyed": "keyed_lines", "label": "label_lines"}
SOURCES = list(LANDING_TABLES)
LINE_COLUMNS = ["file_name", "line_no", "arrived_at", "value"]
LINE_KEY = ["file_name", "line_no"]


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_lines(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Stored rows of one export's landing table, repeats included."""
    return read_table(spark, data_dir, LANDING_TABLES[source]).select(*LINE_COLUMNS)


def read_column_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "column_specs")


def one_per_line(rows: DataFrame, count_copies: bool = False) -> DataFrame:
    """Keep one row per (file_name, line_no) of rows derived from stored lines.

    Copies of a line are identical, so grouping by all columns gives one row
    per line, by hash and without a sort. Parsing before this step keeps the
    parse in the scan stage, and repeats collapse before the shuffle. JSON
    variants cannot be grouped; with these, any copy stands for the line.
    """
    others = [c for c in rows.columns if c not in LINE_KEY]
    copies = [F.count(F.lit(1)).alias("n_copies")]
    if not any("variant" in t for _, t in rows.dtypes):
        out = rows.groupBy(*LINE_KEY, *others).agg(*copies)
        return out if count_copies else out.drop("n_copies")
    out = rows.groupBy(*LINE_KEY).agg(F.any_value(F.struct(*others)).alias("_r"), *copies)
    return out.select(*LINE_KEY, *[F.col("_r")[c].alias(c) for c in others], *(["n_copies"] if count_copies else []))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no) with ``n_copies``, the number of stored copies."""
    return one_per_line(lines.select(*LINE_COLUMNS), count_copies=True)
