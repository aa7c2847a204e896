"""Removal of boilerplate lines that many sites share.

How widely a line is spread is the number of distinct sites that carry it.
HyperLogLog sketches of the sites, one per line hash, merge by partial
aggregation, so a line that occurs everywhere costs one small sketch per task.
Lines whose estimate lies near the threshold get an exact distinct count.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landml.llm.rows import free_name, number_rows
from landml.plans.workspace import new_run_dir, write_table

SPACES = " \t\r\x0b\x0c"
# log2 of the sketch's registers, and how many standard errors count as near.
SKETCH_BITS = 12
NEAR = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)


def text_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def spread_lines(occurrences: DataFrame, min_sites: int) -> DataFrame:
    """``line`` of each line hash found on at least ``min_sites`` distinct sites, from ``(line, site)`` rows."""
    spread = occurrences.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites")
    )
    near = F.abs(F.col("sites") - min_sites) <= F.ceil(F.lit(NEAR * min_sites))
    estimated = spread.where(~near & (F.col("sites") >= min_sites)).select("line")
    exact = (
        occurrences.join(spread.where(near).select("line"), "line", "left_semi")
        .distinct()
        .groupBy("line")
        .agg(F.count("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return estimated.unionByName(exact.select("line"))


def boilerplate_lines(rows: DataFrame, min_sites: int, folder: str) -> DataFrame:
    """``(row, drop)``: the positions of boilerplate lines in each text, from ``(row, text, site)`` rows.

    The first occurrence of a line, in the order of the rows, is never listed.
    """
    hashed = F.transform(text_lines(F.col("text")), lambda s: F.xxhash64(F.trim(s, F.lit(SPACES))))
    lines = rows.select("row", "site", F.posexplode(hashed).alias("place", "line")).where(F.col("line") != F.xxhash64(F.lit("")))
    often = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sites).select("line")
    # Tables of known size: Spark sends them to all tasks if they are small, and else splits a line that fills one.
    often = write_table(often, os.path.join(folder, "often"))
    seen = write_table(lines.join(often, "line", "left_semi"), os.path.join(folder, "frequent"))
    spread = spread_lines(seen.select("line", "site"), min_sites)
    first = seen.groupBy("line").agg(F.min(F.struct("row", "place")).alias("first"))
    shared = write_table(spread.join(first, "line"), os.path.join(folder, "shared"))
    extra = seen.join(shared, "line").where(F.struct("row", "place") != F.col("first"))
    return extra.groupBy("row").agg(F.collect_set("place").alias("drop"))


def drop_shared_lines(
    docs: DataFrame, min_sites: int = 10, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source"
) -> tuple[DataFrame, str]:
    """The documents without boilerplate lines, and the name of an added column with the number of removed lines.

    A line is boilerplate if at least ``min_sites`` distinct sites carry it,
    compared without white space around it. Its first occurrence (smallest
    id) stays, so nothing vanishes from the collection; blank lines stay
    everywhere. All rows remain, some with an empty text. A null text stays
    null and a null site counts as no site. Rows with null or repeated ids are
    documents of their own; equal rows lose the same lines but for the first.
    """
    folder = new_run_dir(docs.sparkSession, "lines")
    others = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c not in (id_col, text_col, site_col)}
    rows, _ = number_rows(docs, id_col, {text_col: "text", site_col: "site"} | others)
    drop = boilerplate_lines(rows.select("row", "text", "site"), min_sites, folder)
    kept = F.filter(text_lines(F.col("text")), lambda s, i: ~F.array_contains("drop", i))
    n = free_name(docs, "n_removed")
    joined = rows.join(drop, "row", "left")
    text = F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    names = {id_col: F.col("id"), text_col: text, site_col: F.col("site")}
    columns = [(names[c] if c in names else F.col(others[c])).alias(c) for c in docs.columns]
    return joined.select(*columns, F.coalesce(F.size("drop"), F.lit(0)).alias(n)), n


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share, and how many lines it lost."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    cleaned, n = drop_shared_lines(docs)
    return cleaned.select("doc_id", F.col(n).cast("int").alias("n_removed"), "text")
