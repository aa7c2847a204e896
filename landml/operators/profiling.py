"""One-pass table profiles: shape, class balance, missing values, summaries, domains.

Every profile is a single aggregation over the input (one scan, partial
aggregation on the map side), reshaped into one row per column with
``inline`` on the one-row result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landml.functions.text import is_nan_value


def shape(df: DataFrame, name: str) -> DataFrame:
    """Rows and columns of a table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
    )


def class_balance(df: DataFrame, label: str = "label", count_name: str = "n") -> DataFrame:
    """Rows per label value and each class's share of all rows.

    The share is computed over the grouped rows (one per class), so the
    window holds only as many rows as there are classes.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.withColumn("fraction", F.col(count_name) / total)


def _inline(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    return one_row.select(F.inline(F.array(*structs)))


def missing_counts(df: DataFrame, columns: list[str] | None = None, string_nan: bool = True) -> DataFrame:
    """Null and NaN counts of every column in one pass.

    NaN is counted for floating columns, and for text that reads as NaN when
    ``string_nan``; never for integers. A null is never a NaN.
    """
    columns = columns or df.columns
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        dtype = types[c] if (string_nan or types[c] != "string") else "bigint"
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"n{i}"),
            F.count_if(is_nan_value(F.col(c), dtype)).alias(f"x{i}"),
        ]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("rows").alias("n_rows"),
            F.col(f"n{i}").alias("n_null"),
            F.col(f"x{i}").alias("n_nan"),
            (F.col(f"n{i}") + F.col(f"x{i}")).alias("n_missing"),
        )
        for i, c in enumerate(columns)
    ]
    return _inline(one, rows)


def _summary_aggs(c: str, i: int) -> list[Column]:
    x = F.col(c).cast("double")
    return [
        F.count(x).alias(f"n{i}"),
        F.avg(x).alias(f"mean{i}"),
        F.stddev_samp(x).alias(f"sd{i}"),
        F.min(x).alias(f"min{i}"),
        F.max(x).alias(f"max{i}"),
    ]


def _summary_struct(c: str, i: int, n_name: str = "n") -> Column:
    return F.struct(
        F.lit(c).alias("column_name"),
        F.col(f"n{i}").alias(n_name),
        F.col(f"mean{i}").alias("mean"),
        F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")).alias("stddev"),
        F.col(f"min{i}").alias("min"),
        F.col(f"max{i}").alias("max"),
    )


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min and max of numeric columns as doubles.

    Nulls are skipped; NaN is counted and, as in Spark's ordering, makes mean,
    deviation and max NaN while min ignores it unless every value is NaN.
    """
    aggs = [a for i, c in enumerate(columns) for a in _summary_aggs(c, i)]
    one = df.agg(*aggs)
    return _inline(one, [_summary_struct(c, i) for i, c in enumerate(columns)])


def numeric_summary_by(df: DataFrame, by: str, columns: list[str]) -> DataFrame:
    """``numeric_summary`` within each value of ``by``, in one aggregation."""
    aggs = [a for i, c in enumerate(columns) for a in _summary_aggs(c, i)]
    grouped = df.groupBy(by).agg(*aggs)
    return grouped.select(by, F.inline(F.array(*[_summary_struct(c, i) for i, c in enumerate(columns)])))


def column_profile(df: DataFrame, stats_columns: list[str], count_only: list[str]) -> DataFrame:
    """Per column: rows, nulls, NaNs (floating columns only), non-null count and statistics.

    ``stats_columns`` get mean/stddev/min/max; ``count_only`` get counts only.
    """
    types = dict(df.dtypes)
    columns = [c for c in df.columns if c in set(stats_columns) | set(count_only)]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"null{i}"),
            F.count_if(is_nan_value(F.col(c), "double" if types[c] in ("double", "float") else "bigint")).alias(
                f"nan{i}"
            ),
        ]
        if c in stats_columns:
            aggs += _summary_aggs(c, i)
        else:
            aggs += [F.count(F.col(c)).alias(f"n{i}")]
    one = df.agg(*aggs)
    rows = []
    for i, c in enumerate(columns):
        stats = c in stats_columns
        null_d = F.lit(None).cast("double")
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("rows").alias("n_rows"),
                F.col(f"null{i}").alias("n_null"),
                F.col(f"nan{i}").alias("n_nan"),
                F.col(f"n{i}").alias("n_count"),
                (F.col(f"mean{i}") if stats else null_d).alias("mean"),
                (F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")) if stats else null_d).alias("stddev"),
                (F.col(f"min{i}") if stats else null_d).alias("min"),
                (F.col(f"max{i}") if stats else null_d).alias("max"),
            )
        )
    return _inline(one, rows)


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values of several columns as text, with row counts; null is its own value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return (
        df.select(F.inline(pairs))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def rate_by_group(df: DataFrame, group: str, label: str = "label", positive: int = 1) -> DataFrame:
    """Rows and positive rate within each value of ``group`` (null is its own group)."""
    return (
        df.groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == positive).alias("n_positive"))
        .withColumn("positive_rate", F.col("n_positive") / F.col("n"))
    )
