"""Bucketed current tables: untouched buckets stay, stopped versions are written again."""

import os

from pyspark.sql import functions as F

from landml.plans import landing_jobs as L
from landml.plans.buckets import bucket_of, last_version, merge_buckets, read_buckets
from landml.plans.workspace import new_run_dir
from landml.sources.landing import LANDING_TABLES, one_per_line, read_lines, table_path


def added(old, new):
    both = new if old is None else old.unionByName(new)
    return both.groupBy("k").agg(F.sum("n").alias("n"))


def files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet") and "bucket=" in d}


def test_a_batch_rewrites_only_its_buckets(spark):
    folder = new_run_dir(spark, "test-buckets")
    batch = lambda rows: spark.createDataFrame(rows, "k string, n bigint")
    assert read_buckets(spark, folder) is None and last_version(spark, folder) == (0, None)
    merge_buckets(batch([(f"k{i}", 1) for i in range(200)]), folder, ["k"], added, 1, 0, buckets=8, note=5)
    before = files(folder)
    now = merge_buckets(batch([("k3", 10), ("new", 1)]), folder, ["k"], added, 2, 1).collect()
    assert {r.k: r.n for r in now} == {f"k{i}": 11 if i == 3 else 1 for i in range(200)} | {"new": 1}
    touched = {r[0] for r in batch([("k3", 0), ("new", 0)]).select(bucket_of(["k"], 8)).collect()}
    written = files(folder) - before
    assert before <= files(folder) and {int(f.split("bucket=")[1].split("/")[0]) for f in written} == touched
    assert read_buckets(spark, folder, 1).count() == 200 and last_version(spark, folder) == (2, None)
    # A version is built on the one before it, however often it is written.
    again = merge_buckets(batch([("k3", 10), ("new", 1)]), folder, ["k"], added, 2, 1)
    assert sorted(again.collect()) == sorted(now)
    assert merge_buckets(batch([]), folder, ["k"], added, 3, 2).count() == 201


def test_upserts_merge_new_lines_into_the_current_table(spark, small_dir):
    landed, store = new_run_dir(spark, "test-landed"), new_run_dir(spark, "test-store")
    lines = one_per_line(read_lines(spark, small_dir, "keyed"))
    part = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(50))
    for rows in (lines.where(part > 0), lines.where(part > 0), lines):
        rows.write.mode("overwrite").parquet(table_path(landed, LANDING_TABLES["keyed"]))
        got = L.upsert_current_keyed_features(spark, landed, store)
        expected = L.upsert_current_keyed_features(spark, landed)
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    assert sorted(map(str, got.collect())) == sorted(map(str, L.upsert_current_keyed_features(spark, small_dir).collect()))


def test_an_empty_export_has_an_empty_current_table(spark, small_dir):
    landed = new_run_dir(spark, "test-empty")
    read_lines(spark, small_dir, "label").limit(0).write.parquet(table_path(landed, LANDING_TABLES["label"]))
    assert L.upsert_current_labels(spark, landed).collect() == []
