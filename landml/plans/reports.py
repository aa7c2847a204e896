"""Reports over the exports and the merged table: shape, balance, missing values, summaries."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landml.functions.profile_json import PROFILE_FIELDS, fails_type, is_present, json_fields_struct, with_field_kinds
from landml.functions.text import is_nan_value, plain_user_id, text_to_double, text_to_int_trunc
from landml.operators.parsing import nonblank, with_keyed_doubles, with_keyed_parse, with_label_int, with_label_parse
from landml.operators.profiling import (
    class_balance as balance,
    column_profile,
    missing_counts,
    numeric_summary as summary,
    numeric_summary_by,
    rate_by_group,
    shape,
    value_counts,
)
from landml.operators.quality import label_disagreements, lines_per_user, top_keys
from landml.plans import pipeline as P
from landml.plans.workspace import new_run_dir, write_table
from landml.sources.landing import LANDING_TABLES, SOURCES, one_per_line, read_column_specs, read_lines

NUMERIC = ["feature_1", "feature_3", "feature_4", "feature_5", "feature_6", "feature_7", "feature_8", "feature_9",
           "feature_10"]


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the three landing tables (repeats included) and of the merged table."""
    return _shapes(spark, data_dir, P.merged(spark, data_dir))


def _shapes(spark: SparkSession, data_dir: str, merged: DataFrame) -> DataFrame:
    frames = [shape(read_lines(spark, data_dir, s), LANDING_TABLES[s]) for s in SOURCES]
    frames.append(shape(merged, "merged"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", "n_rows", F.col("n_columns").cast("int"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per label value in the merged table, with each class's share."""
    return balance(P.merged(spark, data_dir), "label")


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and NaN counts of every merged column (text NaN counted for text columns)."""
    return missing_counts(P.merged(spark, data_dir)).drop("n_rows")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of each numeric feature, as doubles."""
    return summary(P.merged(spark, data_dir), NUMERIC)


def numeric_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """``numeric_summary`` within each label value."""
    out = numeric_summary_by(P.merged(spark, data_dir), "label", NUMERIC)
    return out.select("label", "column_name", "n", "mean", "stddev", "min", "max")


def profile_merged_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every merged column but the key: nulls, NaNs, counts and statistics.

    The profile is written, with the reports ``class_balance`` and
    ``table_shape`` of the same merged table beside it.
    """
    store = new_run_dir(spark, "profile")
    merged = write_table(P.merged(spark, data_dir), os.path.join(store, "merged"))
    write_table(balance(merged, "label"), os.path.join(store, "class_balance"))
    write_table(_shapes(spark, data_dir, merged), os.path.join(store, "table_shape"))
    return write_table(column_profile(merged.drop("user_id"), NUMERIC, ["feature_2", "label"]), os.path.join(store, "columns"))


def distinct_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value domain of feature_2, feature_6 and label with row counts; null is its own value."""
    return value_counts(P.merged(spark, data_dir), ["feature_2", "feature_6", "label"])


def class_balance_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives and positive rate per feature_2 value (null is its own group)."""
    return rate_by_group(P.merged(spark, data_dir), "feature_2")


def spec_rows(spark: SparkSession, data_dir: str) -> dict[str, list]:
    """Column specifications by export; ``column_specs`` is a fixed table of a dozen column roles."""
    by_source: dict[str, list] = {}
    for r in read_column_specs(spark, data_dir).collect():
        by_source.setdefault(r["source_name"], []).append(r)
    return by_source


def type_checks(lines: DataFrame, source: str, specs: list) -> tuple[DataFrame, list[tuple]]:
    """Parsed lines of an export, and per specified column whether a line holds a value and whether that fails its type."""
    checks = []
    if source == "profile":
        names = [r["column_name"] for r in specs]
        df = with_field_kinds(lines.where(F.col("_m").isNotNull()), "_m", names)
        for r in specs:
            n = r["column_name"]
            v, k = F.col("_m")[n], F.col(f"_k_{n}")
            checks.append((r, is_present(k), fails_type(v, k, n, r["target_type"])))
        return df, checks
    for r in specs:
        name = r["column_name"]
        text = F.col(name) if name == "user_id" else F.col(f"{name}_text" if source == "keyed" else "label_text")
        present = text.isNotNull()
        if name == "user_id":
            failed = present & (text == "")
        elif r["target_type"] in ("int", "bigint"):
            failed = present & text_to_int_trunc(text).isNull() & ~is_nan_value(text, "string")
        else:
            failed = present & text_to_double(text).isNull()
        checks.append((r, present, failed))
    return lines, checks


def checked_lines(lines: DataFrame, source: str, specs: list, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct non-blank lines of an export, parsed as far as ``type_checks`` needs, with the columns ``keep``."""
    lines = nonblank(lines).select("file_name", "line_no", "value", *keep)
    if source == "profile":
        parsed = json_fields_struct(F.col("value"), [r["column_name"] for r in specs])
        return one_per_line(lines.select("file_name", "line_no", *keep, parsed.alias("_m")))
    return one_per_line(with_keyed_parse(lines) if source == "keyed" else with_label_parse(lines))


def audit_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per specified column: present values and those that fail the intended type.

    Profile fields are checked on JSON lines, keyed and label fields on all
    parsed lines; each export is scanned once for all of its columns. NaN is a
    number, also where a whole number is meant.
    """
    frames = []
    for source, specs in spec_rows(spark, data_dir).items():
        df, checks = type_checks(checked_lines(read_lines(spark, data_dir, source), source, specs), source, specs)
        aggs = []
        for i, (_, present, failed) in enumerate(checks):
            aggs += [F.count_if(present).alias(f"p{i}"), F.count_if(failed).alias(f"f{i}")]
        structs = [
            F.struct(
                *(F.lit(r[c]).alias(c) for c in ("column_name", "source_name", "target_type")),
                F.col(f"p{i}").alias("n_present"), F.col(f"f{i}").alias("n_failed"),
            )
            for i, (r, _, _) in enumerate(checks)
        ]
        frames.append(df.agg(*aggs).select(F.inline(F.array(*structs))))
    return reduce(DataFrame.unionByName, frames)


def missing_counts_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and NaN counts per parsed field of each export, before merging."""
    frames = []
    prof_cols = [n for n, _ in PROFILE_FIELDS]
    prof = P.classified(spark, data_dir, "profile", columns=["is_blank", "ok", *prof_cols]).where(
        ~F.col("is_blank") & F.col("ok")
    )
    prof_cols = [n for n, _ in PROFILE_FIELDS]
    keyed_lines = nonblank(read_lines(spark, data_dir, "keyed"))
    keyed = one_per_line(with_keyed_doubles(with_keyed_parse(keyed_lines)))
    label_lines = nonblank(read_lines(spark, data_dir, "label"))
    label = one_per_line(with_label_int(with_label_parse(label_lines)).withColumn("label", F.col("label_int")))
    for source, df, cols in (
        ("profile", prof, prof_cols),
        ("keyed", keyed, ["user_id", "feature_9", "feature_10"]),
        ("label", label, ["user_id", "label"]),
    ):
        counts = missing_counts(df.select(*cols), cols, string_nan=False)
        frames.append(
            counts.select(
                F.lit(source).alias("source"), "column_name", F.col("n_rows").alias("n_lines"), "n_null", "n_nan"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _ingested_all(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame]]:
    return [(s, P.ingested(spark, data_dir, s)) for s in SOURCES]


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """User keys with at least two distinct usable lines in an export, with their file-date span."""
    frames = [lines_per_user(df, s) for s, df in _ingested_all(spark, data_dir)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("n_lines") >= 2).select("source", "user_id", "n_lines", "first_file_date", "last_file_date")


def top_users_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten heaviest user keys per export by distinct usable lines, with their share."""
    frames = [lines_per_user(df, s) for s, df in _ingested_all(spark, data_dir)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return top_keys(out, 10)


def source_coverage_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user key seen in any export: usable lines per export and presence in all three."""
    frames = []
    for s, df in _ingested_all(spark, data_dir):
        frames.append(df.select("user_id", F.lit(s).alias("source")))
    both = frames[0].unionByName(frames[1]).unionByName(frames[2])
    out = both.groupBy("user_id").agg(
        F.count_if(F.col("source") == "profile").alias("n_profile"),
        F.count_if(F.col("source") == "keyed").alias("n_keyed"),
        F.count_if(F.col("source") == "label").alias("n_label"),
    )
    return out.withColumn("in_all", (F.col("n_profile") > 0) & (F.col("n_keyed") > 0) & (F.col("n_label") > 0))


def find_respelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that differ only in spelling from another one, with their usable lines per export.

    ``lost`` marks users who have lines in all three exports, but under no
    single spelling, so that the merge by exact key lacks them. Lines are
    counted per spelling first; a user then has one row for each.
    """
    spellings = source_coverage_per_user(spark, data_dir).withColumn("plain_id", plain_user_id("user_id"))
    user = Window.partitionBy("plain_id")
    counts = ["n_profile", "n_keyed", "n_label"]
    everywhere = reduce(Column.__and__, [F.sum(c).over(user) > 0 for c in counts])
    found = spellings.withColumns({"_n": F.count(F.lit(1)).over(user), "lost": everywhere & ~F.bool_or("in_all").over(user)})
    return found.where("_n > 1").select("user_id", "plain_id", *counts, "lost")


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact usable line count and HyperLogLog++ distinct user estimate (rsd 1%) per export."""
    frames = [
        df.agg(
            F.count(F.lit(1)).alias("n_lines"), F.approx_count_distinct("user_id", 0.01).alias("n_users_approx")
        ).select(F.lit(s).alias("source"), "n_lines", "n_users_approx")
        for s, df in _ingested_all(spark, data_dir)
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose valid label lines disagree, with the label that currently wins."""
    labels = P.ingested(spark, data_dir, "label")
    current = P.current_values(spark, data_dir, "label")
    return label_disagreements(labels, current)
