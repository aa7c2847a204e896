"""Streaming and incremental jobs end equal to the batch jobs, across restarts."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from landml.plans import landing_jobs as L
from landml.plans import pipeline as P
from landml.plans.buckets import last_version
from landml.plans.incremental import StopRequested, arrival_batch, current_rows, run_incremental
from landml.plans.workspace import new_run_dir
from landml.sources.landing import LANDING_TABLES, read_lines
from landml.streaming import changelog, jobs


def deliver_in_waves(spark, data_dir, sources, work):
    """Cut each landing table into two waves, newest arrivals first, as Parquet files."""
    folders = {s: os.path.join(work, "landing", s) for s in sources}
    waves = []
    for newest_first in (True, False):
        def write(newest_first=newest_first):
            for s in sources:
                lines = read_lines(spark, data_dir, s)
                cut = lines.agg(F.percentile_approx(F.unix_micros("arrived_at"), 0.5)).first()[0]
                part = lines.where(F.unix_micros("arrived_at") > cut) if newest_first else lines.where(
                    F.unix_micros("arrived_at") <= cut)
                part.repartition(2).write.mode("append").parquet(folders[s])
        waves.append(write)
    return folders, waves


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("source", ["profile", "label"])
def test_stream_current_equals_batch(spark, odd_dir, source):
    work = new_run_dir(spark, "test-stream")
    folders, waves = deliver_in_waves(spark, odd_dir, [source], work)
    for wave in waves:
        wave()
        got = jobs.stream_current(spark, folders[source], work, source)
    batch = {"profile": L.upsert_current_profiles, "label": L.upsert_current_labels}[source](spark, odd_dir)
    assert rows(got, ["user_id", "file_name", "line_no"]) == rows(batch, ["user_id", "file_name", "line_no"])
    bad = L.quarantine_invalid_lines(spark, odd_dir).where(F.col("source") == source)
    key = ["source", "file_name", "line_no", "reason"]
    assert rows(jobs.read_quarantine(spark, work, [source]), key) == rows(bad, key)


def test_stream_merge_and_quality_equal_batch(spark, odd_dir):
    sources = ["profile", "keyed", "label"]
    work = new_run_dir(spark, "test-stream-merge")
    folders, waves = deliver_in_waves(spark, odd_dir, sources, work)
    for wave in waves:
        wave()
        merged = jobs.stream_merge_sources(spark, folders, work)
    cols = P.MERGED_COLUMNS
    bad = L.quarantine_invalid_lines(spark, odd_dir)
    key = ["source", "file_name", "line_no", "reason"]
    assert rows(jobs.read_quarantine(spark, work, sources), key) == rows(bad, key)
    counts = jobs.stream_quarantine_counts(spark, folders, os.path.join(work, "counts"))
    expected = bad.groupBy("source", "reason").agg(F.count("*").alias("n_lines"))
    assert rows(counts, ["source", "reason", "n_lines"]) == rows(expected, ["source", "reason", "n_lines"])
    assert merged.count() == P.merged(spark, odd_dir).count()
    joined = merged.alias("s").join(P.merged(spark, odd_dir).alias("b"), "user_id")
    diff = joined.where(" OR ".join(f"NOT (s.{c} <=> b.{c})" for c in cols if c != "user_id"))
    assert diff.count() == 0

    quality = jobs.stream_line_quality(spark, folders, os.path.join(work, "quality"))
    from landml.operators.ingest import hourly_line_quality

    batch = hourly_line_quality(P.classified_all(spark, odd_dir, ["source", "arrived_at", "is_blank", "is_valid",
                                                                   "file_name", "line_no"]))
    key = ["source", "hour", "n_lines", "n_blank", "n_valid", "n_invalid"]
    assert rows(quality, key) == rows(batch, key)


def test_stream_class_balance(spark, odd_dir):
    work = new_run_dir(spark, "test-stream-balance")
    folders, waves = deliver_in_waves(spark, odd_dir, ["label"], work)
    for wave in waves:
        wave()
        got = jobs.stream_class_balance(spark, folders["label"], work)
    current = L.upsert_current_labels(spark, odd_dir)
    exp = {r["label"]: r["n"] for r in current.groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert {r["label"]: r["n_users"] for r in got.collect()} == exp


def test_class_balance_follows_corrections(spark, tmp_path):
    """Label lines made up for this test: a correction moves its user, a late older line and a repeat do not."""
    landing, work = str(tmp_path / "landing"), new_run_dir(spark, "test-corrections")
    waves = [
        ([("labels/2026-01-02/a", 1, "u1\t0"), ("labels/2026-01-02/a", 2, "u2\t1"), ("labels/2026-01-02/a", 2, "u2\t1")], {0: 1, 1: 1}),
        ([("labels/2026-01-03/a", 1, "u1\t1"), ("labels/2026-01-01/a", 1, "u2\t0")], {1: 2}),
        ([("labels/2026-01-02/a", 2, "u2\t1"), ("labels/2026-01-04/a", 1, "u3\t0"), ("labels/2026-01-04/a", 2, "u1\t0")], {0: 2, 1: 1}),
    ]
    for lines, expected in waves:
        arrived = spark.createDataFrame(lines, "file_name string, line_no bigint, value string").withColumn("arrived_at", F.current_timestamp())
        arrived.write.mode("append").parquet(landing)
        got = jobs.stream_class_balance(spark, landing, work)
        assert {r["label"]: r["n_users"] for r in got.collect()} == expected
    # Each batch leaves a version of the users' table, so that it can run again from the one before.
    assert last_version(spark, os.path.join(work, "class_of_user"))[0] == len(waves)


def test_resume_after_stop_equals_single_run(spark, small_dir):
    single = current_rows(run_incremental(spark, small_dir, new_run_dir(spark, "test-inc")))
    batches = sorted(r[0] for r in read_lines(spark, small_dir, "label").select(arrival_batch(30)).distinct().collect())
    store = new_run_dir(spark, "test-inc-stop")
    with pytest.raises(StopRequested):
        run_incremental(spark, small_dir, store, stop_at=(batches[1], "keyed", "ingested"))
    with pytest.raises(StopRequested):
        run_incremental(spark, small_dir, store, stop_at=(batches[2], "profile", "upserted"))
    resumed = current_rows(run_incremental(spark, small_dir, store))
    cols = ["source", "user_id", "file_name", "line_no"]
    assert rows(resumed, cols) == rows(single, cols)
    quarantine = spark.read.parquet(os.path.join(store, "quarantine"))
    assert quarantine.count() == quarantine.select("source", "file_name", "line_no").distinct().count()
    batch_labels = L.upsert_current_labels(spark, small_dir)
    got_labels = resumed.where("source = 'label'")
    assert rows(got_labels, ["user_id", "file_name", "line_no"]) == rows(batch_labels, ["user_id", "file_name", "line_no"])


def test_lines_that_land_in_a_committed_window_are_taken_up(spark, small_dir):
    """Half of every export's lines land after the first run, in the same arrival windows."""
    folder = new_run_dir(spark, "test-grow")
    store = new_run_dir(spark, "test-grow-store")
    for part in (0, 1):
        for source, table in LANDING_TABLES.items():
            lines = read_lines(spark, small_dir, source).where(F.crc32("value") % 2 == part)
            lines.write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))
        grown = run_incremental(spark, folder, store)
    again = run_incremental(spark, folder, store)
    single = run_incremental(spark, small_dir, new_run_dir(spark, "test-grow-single"))
    cols = ["user_id", "file_name", "line_no", "n_versions"]
    for source in LANDING_TABLES:
        assert rows(grown[source], cols) == rows(single[source], cols)
        assert rows(again[source], cols) == rows(single[source], cols)


def test_snapshots_hold_the_current_state_across_a_stopped_fold(spark, odd_dir, monkeypatch):
    sources = ["profile", "keyed", "label"]
    work = new_run_dir(spark, "test-snapshots")
    folders, waves = deliver_in_waves(spark, odd_dir, sources, work)
    waves[0]()
    jobs.stream_snapshots(spark, folders, work, fold_every=1)
    waves[1]()
    with monkeypatch.context() as patch:

        def stopped(*args, **kwargs):
            raise RuntimeError("stopped inside a fold")

        patch.setattr(changelog, "merge_buckets", stopped)
        with pytest.raises(StreamingQueryException):
            jobs.stream_snapshots(spark, folders, work, fold_every=1)
    got = jobs.stream_snapshots(spark, folders, work, fold_every=1)
    values = [c for c in P.MERGED_COLUMNS if c != "user_id"]
    expected = []
    for source, job in zip(sources, (L.upsert_current_profiles, L.upsert_current_keyed_features, L.upsert_current_labels), strict=True):
        for r in job(spark, odd_dir).collect():
            expected.append(str((source, r.user_id, r.file_name, r.line_no, *(r[v] if v in r else None for v in values))))
    assert sorted(str(tuple(r)) for r in got.collect()) == sorted(expected)
    for source in sources:
        path = os.path.join(work, f"current_{source}")
        version, folded = last_version(spark, f"{path}_snapshot")
        later = changelog._changes_after(spark, path, folded)
        assert version == 1 and folded == 0 and {r[0] for r in later.select("batch_id").distinct().collect()} == {1}


def test_streams_over_folders_without_files(spark, tmp_path):
    folders = {s: str(tmp_path / s) for s in ("profile", "keyed", "label")}
    for s in folders:
        (tmp_path / s).mkdir()
    work = new_run_dir(spark, "test-no-files")
    assert jobs.stream_quarantine_counts(spark, folders, work).collect() == []
    assert jobs.stream_class_balance(spark, folders["label"], work).collect() == []
