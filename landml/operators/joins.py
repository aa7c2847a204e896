"""Equi-joins on a shared key, their audit, and a join that splits frequent keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_counts(df: DataFrame, key: str = "user_id", name: str = "n") -> DataFrame:
    """Rows per key value (null keys form one group). Combined map-side before the shuffle."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def join_on_key(left: DataFrame, right: DataFrame, keys: list[str] | str, how: str = "inner") -> DataFrame:
    """Equi-join that outputs the key once and refuses clashing non-key columns.

    Key columns of different types are both cast to string first, so a numeric
    key never meets a text key through an implicit (and, under ANSI, failing) cast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    if clash:
        raise ValueError(f"columns on both sides besides the key: {sorted(clash)}")
    ltypes, rtypes = dict(left.dtypes), dict(right.dtypes)
    for k in keys:
        if ltypes[k] != rtypes[k]:
            left = left.withColumn(k, F.col(k).cast("string"))
            right = right.withColumn(k, F.col(k).cast("string"))
    return left.join(right, keys, how)


def audit_counts(left_counts: DataFrame, right_counts: DataFrame, key: str = "user_id") -> DataFrame:
    """Audit a join from per-key row counts ``(key, n)`` of each side.

    Returns one row: left/right rows, joined rows (sum of count products over
    shared keys), null keys, unmatched keys and duplicated keys per side. The
    join itself is never materialised, so hot keys cost nothing extra.
    """
    lc = left_counts.select(F.col(key).alias("_k"), F.col("n").alias("_l"))
    rc = right_counts.select(F.col(key).alias("_k"), F.col("n").alias("_r"))
    both = lc.join(rc, "_k", "full_outer")
    l, r, k = F.col("_l"), F.col("_r"), F.col("_k")
    nonnull = k.isNotNull()
    return both.agg(
        F.coalesce(F.sum(l), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum(r), F.lit(0)).cast("bigint").alias("right_rows"),
        F.coalesce(F.sum(F.when(nonnull, l * r)), F.lit(0)).cast("bigint").alias("joined_rows"),
        F.coalesce(F.sum(F.when(~nonnull, l)), F.lit(0)).cast("bigint").alias("left_null_keys"),
        F.coalesce(F.sum(F.when(~nonnull, r)), F.lit(0)).cast("bigint").alias("right_null_keys"),
        F.count_if(nonnull & l.isNotNull() & r.isNull()).alias("left_unmatched_keys"),
        F.count_if(nonnull & r.isNotNull() & l.isNull()).alias("right_unmatched_keys"),
        F.count_if(nonnull & (l > 1)).alias("left_duplicated_keys"),
        F.count_if(nonnull & (r > 1)).alias("right_duplicated_keys"),
    )


def joined_key_counts(left_counts: DataFrame, right_counts: DataFrame, key: str = "user_id") -> DataFrame:
    """Per-key row counts of the inner join of two sides, from their per-key counts."""
    lc = left_counts.where(F.col(key).isNotNull()).withColumnRenamed("n", "_l")
    rc = right_counts.where(F.col(key).isNotNull()).withColumnRenamed("n", "_r")
    return lc.join(rc, key).select(key, (F.col("_l") * F.col("_r")).alias("n"))


def spread_join(left: DataFrame, right: DataFrame, key: str = "user_id", rows: int = 1_000) -> DataFrame:
    """Inner equi-join that splits the pairs of a key over many tasks; the output is the plain join's.

    Keys are counted on both sides. The rows of a key form a grid of left
    pieces by right pieces of about ``rows`` rows each, and every cell is
    joined on its own, so no task gets more than ``rows`` squared pairs of a
    key, whichever side it is frequent on. Keys with one piece on each side
    are joined as usual.
    """
    pieces = key_counts(left, key, "_l").join(key_counts(right, key, "_r"), key)
    pieces = pieces.select(key, *(F.ceil(F.col(c) / rows).cast("bigint").alias(c) for c in ("_l", "_r")))
    split = pieces.where((F.col("_l") > 1) | (F.col("_r") > 1))

    def placed(side: DataFrame, own: str, other: str) -> DataFrame:
        hashed = F.pmod(F.xxhash64(*side.columns), F.coalesce(own, F.lit(1).cast("bigint")))
        each = F.sequence(F.lit(0).cast("bigint"), F.coalesce(other, F.lit(1).cast("bigint")) - 1)
        cells = side.join(split, key, "left").withColumns({f"{own}_at": hashed, f"{other}_at": F.explode(each)})
        return cells.drop("_l", "_r")

    return placed(left, "_l", "_r").join(placed(right, "_r", "_l"), [key, "_l_at", "_r_at"]).drop("_l_at", "_r_at")
