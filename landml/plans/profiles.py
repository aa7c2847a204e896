"""Column profiles that grow with each day's delivery.

The counts and sums of a day are stored once. A profile as of any day adds up
the stored days, so a new delivery is profiled without the lines before it.
"""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landml.functions.profile_json import PROFILE_FIELDS, typed_value
from landml.functions.text import text_to_double, text_to_int_trunc, utc_date
from landml.plans.reports import checked_lines, spec_rows, type_checks
from landml.plans.workspace import new_run_dir, read_if_exists
from landml.sources.landing import read_lines

COUNTS = ["n_new", "n_null", "n_nan", "n_present", "n_failed", "n_numbers"]
PARTIAL = (
    "column_name string, n_new bigint, n_null bigint, n_nan bigint, n_present bigint, n_failed bigint, n_numbers bigint, "
    "total double, min double, max double, source_name string, arrival_date date"
)
EPOCH = date(1970, 1, 1)


def arrived_between(lines: DataFrame, first: date | None, last: date | None) -> DataFrame:
    """Lines that arrived on the UTC days from ``first`` to ``last``; plain bounds let the scan skip what lies outside."""

    def start(day: date) -> Column:
        return F.timestamp_micros(F.lit((day - EPOCH).days * 86_400_000_000))

    if first:
        lines = lines.where(F.col("arrived_at") >= start(first))
    if last:
        lines = lines.where(F.col("arrived_at") < start(last + timedelta(1)))
    return lines


def _converted(source: str, name: str) -> Column:
    """A specified column as a typed value, in lines that ``type_checks`` returned."""
    if source == "profile":
        return typed_value(F.col("_m")[name], F.col(f"_k_{name}"), name, dict(PROFILE_FIELDS)[name])
    if name == "user_id":
        return F.col(name)
    return text_to_double(f"{name}_text") if source == "keyed" else text_to_int_trunc("label_text")


def daily_counts(lines: DataFrame, source: str, specs: list) -> DataFrame:
    """Mergeable counts of each specified column of an export, per UTC day of arrival."""
    lines = lines.withColumn("arrival_date", utc_date("arrived_at"))
    df, checks = type_checks(checked_lines(lines, source, specs, ("arrival_date",)), source, specs)
    values = {r["column_name"]: _converted(source, r["column_name"]).alias(f"v{i}") for i, (r, _, _) in enumerate(checks)}
    flags = [x.alias(f"{c}{i}") for i, (_, present, failed) in enumerate(checks) for c, x in (("p", present), ("f", failed))]
    df = df.select("arrival_date", *values.values(), *flags)
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, (r, _, _) in enumerate(checks):
        v = F.col(f"v{i}")
        nan = F.coalesce(F.isnan(v), F.lit(False)) if types[f"v{i}"] == "double" else F.lit(False)
        number = F.when(~nan, v.cast("double")) if r["role"] == "numeric" else F.lit(None).cast("double")
        aggs.append(F.struct(
            F.count_if(v.isNull()).alias("n_null"), F.count_if(nan).alias("n_nan"), F.count_if(f"p{i}").alias("n_present"),
            F.count_if(f"f{i}").alias("n_failed"), F.count(number).alias("n_numbers"), F.sum(number).alias("total"),
            F.min(number).alias("min"), F.max(number).alias("max"),
        ).alias(f"s{i}"))
    rows = [
        F.struct(F.lit(r["column_name"]).alias("column_name"), F.col("n").alias("n_new"), F.col(f"s{i}").alias("s"))
        for i, (r, _, _) in enumerate(checks)
    ]
    long = df.groupBy("arrival_date").agg(*aggs).select("arrival_date", F.inline(F.array(*rows)))
    return long.select("column_name", "n_new", "s.*", F.lit(source).alias("source_name"), "arrival_date")


def profile_arrivals(spark: SparkSession, data_dir: str, store: str, until: date | None = None) -> DataFrame:
    """Profile the days that ``store`` lacks, up to ``until`` (all by default), and return the profile of every stored day.

    Only lines of the new days are read. A day counts as complete once it is
    stored; a run that stops between two exports goes on with the other one.
    """
    path = os.path.join(store, "daily_counts")
    for source, specs in spec_rows(spark, data_dir).items():
        stored = read_if_exists(spark, path, PARTIAL)
        last = stored.where(F.col("source_name") == source).agg(F.max("arrival_date")).first()[0] if stored is not None else None
        new = arrived_between(read_lines(spark, data_dir, source), last and last + timedelta(1), until)
        counts = daily_counts(new, source, specs)
        # A dozen rows a day at most, in one file for each day.
        counts.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "source_name", "arrival_date"
        ).parquet(path)
    return profile_as_stored(spark.read.schema(PARTIAL).parquet(path))


def profile_as_stored(days: DataFrame) -> DataFrame:
    """Each column's profile at the end of each stored day, over all lines up to then."""
    so_far = Window.partitionBy("source_name", "column_name").orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, 0)
    sums = {c: F.sum(c).over(so_far) for c in COUNTS[1:]}
    return days.select(
        "source_name", "column_name", "arrival_date", "n_new", F.sum("n_new").over(so_far).alias("n_lines"),
        *(sums[c].alias(c) for c in COUNTS[1:5]), (F.sum("total").over(so_far) / F.nullif(sums["n_numbers"], F.lit(0))).alias("mean"),
        F.min("min").over(so_far).alias("min"), F.max("max").over(so_far).alias("max"),
    )


def profile_daily_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every specified column after each day's delivery; written day by day."""
    return profile_arrivals(spark, data_dir, new_run_dir(spark, "daily-profile"))
