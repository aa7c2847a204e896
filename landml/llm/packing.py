"""Packs documents into training sequences of fixed length by best fit under conflicts.

A sequence never holds two pieces of the same source or of the same cluster of
copies, so what is learned together stays mixed. Bins are kept in the order of
their free space, each with a bitmap of its sources and one of its clusters. A
piece goes to the fullest bin that still takes it: the search starts at the
smallest sufficient space and moves on to the next bin until the bitmaps allow
the piece. Spark deals the pieces into groups of bounded size at random, and
each group is packed in a task of its own.
"""

from __future__ import annotations

import bisect

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landml.llm.rows import number_rows

# Sequences that one group fills, about, and pieces that it holds at most on average.
GROUP_SEQUENCES = 1_000
GROUP_PIECES = 20_000


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """The bin of each piece. ``sources`` and ``clusters`` hold a bit each, or 0 for no conflict; pieces come longest first."""
    bins: list[int] = []
    opened = 0
    spaces: list[tuple[int, int, int, int]] = []  # free space, bin, its sources, its clusters
    for length, source, cluster in zip(lengths, sources, clusters, strict=True):
        free, number, inside, copies = capacity, opened, 0, 0
        for k in range(bisect.bisect_left(spaces, (length,)), len(spaces)):
            if not (spaces[k][2] & source or spaces[k][3] & cluster):
                free, number, inside, copies = spaces.pop(k)
                break
        else:
            opened += 1
        bins.append(number)
        bisect.insort(spaces, (free - length, number, inside | source, copies | cluster))
    return bins


def _bits(values: pd.Series) -> list[int]:
    """One bit for each value that occurs more than once, 0 for all others."""
    codes, _ = pd.factorize(values.where(values.duplicated(keep=False)))
    return [1 << c if c >= 0 else 0 for c in codes.tolist()]


def pack(
    docs: DataFrame,
    capacity: int = 8192,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    cluster: Column | None = None,
    with_text: bool = False,
) -> DataFrame:
    """``(sequence_id, place, doc_id, first_char, n_chars)``: which part of which document stands where.

    With ``with_text``, a last column ``text`` holds the part itself.

    Documents longer than ``capacity`` characters are cut into full pieces and
    a rest. ``cluster`` names each document's group of copies; by default,
    equal texts are copies. Every character of every document is in exactly
    one piece; a null or empty text has one piece of length 0. A null source
    or cluster conflicts with nothing. Repeated ids are documents of their own.
    """
    copies = F.xxhash64(text_col) if cluster is None else cluster
    named = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("size"),
        F.col(source_col).cast("string").alias("source"),
        F.when(F.col(text_col).isNotNull(), F.xxhash64(copies).cast("string")).alias("cluster"),
        *([F.col(text_col).alias("text")] if with_text else []),
    )
    rows, _ = number_rows(named, "doc_id", {c: c for c in named.columns[1:]})
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(capacity)))
    # Text keeps large ids exact beside nulls, which turn numbers into floats in pandas.
    pieces = rows.select("row", F.col("id").cast("string").alias("doc_id"), "source", "cluster", "size", starts.alias("first_char")).withColumn(
        "n_chars", F.least(F.col("size") - F.col("first_char"), F.lit(capacity))
    )
    total, n = pieces.agg(F.coalesce(F.sum("n_chars"), F.lit(0)), F.count(F.lit(1))).first()
    groups = max(1, -(-total // (capacity * GROUP_SEQUENCES)), -(-n // GROUP_PIECES))

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["n_chars", "row", "first_char"], ascending=[False, True, True], ignore_index=True)
        bins = best_fit(group["n_chars"].tolist(), _bits(group["source"]), _bits(group["cluster"]), capacity)
        group["sequence_id"] = (int(group["deal"].iloc[0]) << 32) + pd.Series(bins, dtype="int64")
        group["place"] = group.groupby("sequence_id").cumcount()
        return group[["row", "sequence_id", "place", "doc_id", "first_char", "n_chars"]]

    deal = F.pmod(F.xxhash64("row", "first_char"), F.lit(groups)).alias("deal")
    schema = "row bigint, sequence_id bigint, place bigint, doc_id string, first_char bigint, n_chars bigint"
    found = pieces.select("*", deal).groupBy("deal").applyInPandas(packed, schema)
    found = found.withColumn("doc_id", F.col("doc_id").cast("bigint"))
    if with_text:
        part = F.substring("text", F.col("first_char").cast("int") + 1, F.col("n_chars").cast("int"))
        found = found.join(rows.select("row", "text"), "row").withColumn("text", F.coalesce(part, F.lit("")))
    return found.drop("row")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 8,192 characters, without two pieces of one source or two copies in a sequence."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"))
