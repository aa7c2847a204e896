"""Keyed train/test split, folds, category vocabulary and feature vectors.

The split and folds hash the key, so they do not depend on partitioning or row
order. The vocabulary of a categorical column is learned from training rows
only. It stays a table, and encoding joins each row's index from it, so the
number of categories has no limit.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from landml.functions.text import hash_bucket
from landml.plans.workspace import new_run_dir, write_table

NUMERIC_FEATURES = [
    "feature_1",
    "feature_3",
    "feature_4",
    "feature_5",
    "feature_6",
    "feature_7",
    "feature_8",
    "feature_9",
    "feature_10",
]
CATEGORICAL_FEATURE = "feature_2"


def with_split(
    df: DataFrame, key: str = "user_id", seed: int = 7, train_buckets: int = 8000, buckets: int = 10000
) -> DataFrame:
    """Add ``bucket`` (md5 of 'seed:key' mod 10000) and ``part`` ('train' below 8000, else 'test')."""
    b = hash_bucket(key, f"{seed}:", buckets)
    return df.withColumn("bucket", b).withColumn(
        "part", F.when(F.col("bucket") < train_buckets, "train").otherwise("test")
    )


def with_folds(df: DataFrame, key: str = "user_id", seed: int = 7, folds: int = 5) -> DataFrame:
    """Add ``fold`` in [0, folds) from md5 of 'fold<seed>:key'; a different salt than the split."""
    return df.withColumn("fold", hash_bucket(key, f"fold{seed}:", folds))


def random_split_parts(df: DataFrame, weights=(0.8, 0.2), seed: int = 7) -> DataFrame:
    """Per-row seeded random draw into 'train'/'test' without the key (depends on partitioning)."""
    cut = weights[0] / sum(weights)
    return df.withColumn("part", F.when(F.rand(seed) < cut, "train").otherwise("test"))


def complete_rows(df: DataFrame, categorical: str = CATEGORICAL_FEATURE, numeric: list[str] = NUMERIC_FEATURES) -> Column:
    """True when the category and every numeric feature are non-null and not NaN."""
    cond = F.col(categorical).isNotNull()
    for c in numeric:
        x = F.col(c).cast("double")
        cond = cond & x.isNotNull() & ~F.isnan(x)
    return cond


def category_counts(train: DataFrame, column: str = CATEGORICAL_FEATURE) -> DataFrame:
    """Vocabulary table: value, training count and index (count descending, value ascending); written.

    Values are sorted in ranges. Each task numbers its own range, starting
    after all values of the ranges before it.
    """
    counts = train.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_train"))
    numbered = counts.orderBy(F.col("n_train").desc(), F.col(column).asc()).withColumn("_id", F.monotonically_increasing_id())
    store = new_run_dir(train.sparkSession, "vocabulary")
    ranked = write_table(numbered, os.path.join(store, "ranked")).withColumn("_range", F.shiftright("_id", 33))
    # One row per sorted range.
    sizes = ranked.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_range", before.alias("_start"))
    index = (F.col("_start") + F.col("_id").bitwiseAND((1 << 33) - 1)).cast("int").alias("category_index")
    return write_table(ranked.join(starts, "_range").select(column, "n_train", index), os.path.join(store, "indexed"))


@dataclass(frozen=True)
class CategoryEncoding:
    """Fitted one-hot encoding of one categorical column; the last category is all zeros."""

    column: str
    vocabulary: DataFrame
    size: int

    @property
    def width(self) -> int:
        return max(self.size - 1, 0)

    def known(self, rows: DataFrame) -> DataFrame:
        """The rows whose category is in the vocabulary, with its ``category_index``."""
        return rows.join(self.vocabulary.select(self.column, "category_index"), self.column)

    def unknown(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.vocabulary.select(self.column), self.column, "left_anti")

    def one_hot(self, index: str = "category_index") -> Column:
        """The block of a row that ``known`` returned; ``index`` names the column with its index."""
        slots = F.sequence(F.lit(0), F.lit(self.width - 1)) if self.width else F.array().cast("array<int>")
        return F.transform(slots, lambda i: (i == F.col(index)).cast("double"))


def fit_category(train: DataFrame, column: str = CATEGORICAL_FEATURE) -> CategoryEncoding:
    """Learn the vocabulary from training rows."""
    vocabulary = category_counts(train, column)
    return CategoryEncoding(column, vocabulary, vocabulary.count())


def feature_array(encoding: CategoryEncoding, numeric: list[str] = NUMERIC_FEATURES, null_as_nan: bool = False) -> Column:
    """One-hot block followed by the numeric features as doubles, for rows that ``known`` returned."""
    nums = []
    for c in numeric:
        x = F.col(c).cast("double")
        nums.append(F.coalesce(x, F.lit(float("nan"))) if null_as_nan else x)
    return F.concat(encoding.one_hot(), F.array(*nums))


def stored_vector(blocks: list[tuple[int, Column]], numbers: list[Column]) -> Column:
    """Features in the form in which MLlib vectors are stored: one-hot blocks, then ``numbers``.

    A block is given by its width and the row's category index; an index past
    the width sets no slot. Once most slots of a row are zero, only the others
    are stored, so a row costs the same with ten categories as with millions.
    """
    total = sum(width for width, _ in blocks)
    values = F.array(*(x.cast("double") for x in numbers)) if numbers else F.array().cast("array<double>")
    size = total + len(numbers)
    if size <= 2 * (len(blocks) + len(numbers)):
        flags = [(index == i).cast("double") for width, index in blocks for i in range(width)]
        dense = F.concat(F.array(*flags), values) if flags else values
        parts = F.lit(1), F.lit(None).cast("int"), F.lit(None).cast("array<int>"), dense
    else:
        slots, start = [], 0
        for width, index in blocks:
            slots.append(F.when(index < width, index.cast("int") + start))
            start += width
        set_ = F.filter(F.array(*slots), lambda i: i.isNotNull())
        after = F.array(*(F.lit(total + k) for k in range(len(numbers)))).cast("array<int>")
        parts = F.lit(0), F.lit(size), F.concat(set_, after), F.concat(F.transform(set_, lambda i: F.lit(1.0)), values)
    types = "tinyint", "int", "array<int>", "array<double>"
    return F.struct(*(x.cast(t).alias(n) for x, t, n in zip(parts, types, ("type", "size", "indices", "values"), strict=True)))


def write_vectors(df: DataFrame, path: str, column: str = "features") -> DataFrame:
    """Write a table whose ``column`` holds stored vectors, and read it back with that column as MLlib vectors."""
    written = write_table(df, path)
    fields = [StructField(column, VectorUDT()) if f.name == column else f for f in written.schema]
    return df.sparkSession.read.schema(StructType(fields)).parquet(path)


def vectors_by_roles(rows: DataFrame, key: str, label: str, categorical: list[str], numeric: list[str]) -> DataFrame:
    """``(<key>, part, <label>, features)`` for columns named by the caller, cast by their role; written.

    Categories are read as text, numbers as doubles, the label as an integer.
    Rows with a missing or unreadable value, NaN included, are left out, and so
    are test rows with a category that no train row has. ``features``, a
    vector, holds one block per categorical column, with all zeros for its
    rarest value, then the numbers, each in the order given.
    """
    roles = {c: F.col(c).cast("string") for c in categorical} | {c: F.col(c).try_cast("double") for c in numeric}
    typed = rows.select(key, F.col(label).try_cast("int").alias(label), *(x.alias(c) for c, x in roles.items())).dropna()
    folder = new_run_dir(rows.sparkSession, "roles")
    parts = write_table(with_split(typed, key), os.path.join(folder, "typed"))
    train = parts.where(F.col("part") == "train")
    blocks = []
    for k, column in enumerate(categorical):
        encoding = fit_category(train, column)
        parts = encoding.known(parts).withColumnRenamed("category_index", f"_index_{k}")
        blocks.append((encoding.width, F.col(f"_index_{k}")))
    vector = stored_vector(blocks, [F.col(c) for c in numeric])
    return write_vectors(parts.select(key, "part", label, vector.alias("features")), os.path.join(folder, "vectors"))


def input_by_roles(rows: DataFrame, key: str, label: str, categorical: list[str], numeric: list[str]) -> DataFrame:
    """The rows of ``vectors_by_roles`` with ``features`` as a plain array."""
    return vectors_by_roles(rows, key, label, categorical, numeric).withColumn("features", vector_to_array("features"))


def slot_map(encoding: CategoryEncoding, numeric: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """``(slot, source_column, category)`` of every slot of the feature vector."""
    flags = encoding.vocabulary.where(F.col("category_index") < encoding.width).select(
        F.col("category_index").alias("slot"), F.lit(encoding.column).alias("source_column"), F.col(encoding.column).alias("category")
    )
    numbers = [(encoding.width + j, c, None) for j, c in enumerate(numeric)]
    spark = encoding.vocabulary.sparkSession
    return flags.unionByName(spark.createDataFrame(numbers, "slot int, source_column string, category string"))
