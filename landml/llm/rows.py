"""Row identity: give every input row a number of its own, whatever its key holds."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landml.plans.workspace import new_run_dir, write_table


def number_rows(df: DataFrame, id_col: str, columns: dict[str, str]) -> tuple[DataFrame, bool]:
    """``(row, id, <new names>...)`` with one bigint ``row`` per input row, and whether ``row`` equals ``id``.

    ``columns`` maps input columns to their new names; all others are left
    out, so their names cannot clash. Rows are numbered in the order of the
    id. Unique ids number the rows themselves. With null or repeated ids,
    every row counts as one of its own: nulls come first, equal ids follow
    the order of their other columns, and the numbers are written to a table
    so that a rerun of a task sees the same ones.
    """
    picked = df.select(F.col(id_col).cast("bigint").alias("id"), *(F.col(c).alias(n) for c, n in columns.items()))
    odd = picked.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 OR id IS NULL").limit(1)
    if not odd.take(1):
        return picked.select(F.col("id").alias("row"), "*"), True
    ordered = picked.orderBy(F.col("id").asc_nulls_first(), *columns.values())
    table = ordered.select(F.monotonically_increasing_id().alias("row"), "*")
    return write_table(table, os.path.join(new_run_dir(df.sparkSession, "rows"), "numbered")), False


def text_slices(batches: Iterator[pa.RecordBatch], limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes, or one long row."""
    for batch in batches:
        n = max(1, batch.num_rows * limit // max(batch.nbytes, 1))
        start = 0
        while start < batch.num_rows:
            part = batch.slice(start, n)
            while part.num_rows > 1 and part.get_total_buffer_size() and part.nbytes > 2 * limit:
                part = part.slice(0, part.num_rows // 2)
            yield part
            start += part.num_rows


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it if the table has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
