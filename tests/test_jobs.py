"""Whole jobs against brute force: column order, profiles, splits, scores and the grid search."""

import math
import statistics

import pytest
from pyspark.sql import functions as F
from landml.operators.models import fit, score
from landml.plans import landing_jobs as L
from landml.plans import modelling as M
from landml.plans import reports as R
from tests import brute
from tests.helpers import same


@pytest.fixture(scope="module")
def data(spark, small_dir):
    return M.build_model_data(spark, small_dir, "test-jobs")


def pairs_won(rows):
    positive, negative = ([s for s, y in rows if y == k] for k in (1, 0))
    won = sum((p > n) + (p == n) / 2 for p in positive for n in negative)
    return won / (len(positive) * len(negative))


def test_model_columns_stand_in_their_fixed_order(spark, small_dir):
    got = L.select_model_columns(spark, small_dir)
    assert got.columns == ["user_id", "label", *(f"feature_{i}" for i in range(1, 11))]
    expected = brute.merged(small_dir)
    rows = {r["user_id"]: r for r in got.collect()}
    assert rows.keys() == expected.keys()
    assert all(same(rows[u][c], v) for u, row in expected.items() for c, v in row.items())


def test_profile_of_the_merged_table(spark, odd_dir):
    merged = brute.merged(odd_dir)
    for r in R.profile_merged_dataset(spark, odd_dir).collect():
        values = [row[r.column_name] for row in merged.values()]
        present = [v for v in values if v is not None]
        numbers = [float(v) for v in present if r.column_name in R.NUMERIC]
        assert (r.n_rows, r.n_null, r.n_count) == (len(values), len(values) - len(present), len(present))
        assert r.n_nan == sum(math.isnan(v) for v in numbers)
        if numbers and not r.n_nan:
            assert same(r["mean"], statistics.fmean(numbers)) and same(r["stddev"], statistics.stdev(numbers), 1e-6)
            assert (r["min"], r["max"]) == (min(numbers), max(numbers))


def test_every_distinct_line_is_kept_once(spark, odd_dir):
    got = {(r.source, r.file_name, r.line_no): (r.value, r.n_copies) for r in L.dedupe_source_lines(spark, odd_dir).collect()}
    expected = {}
    for source in ("profile", "keyed", "label"):
        table = brute.load(odd_dir, source)
        copies = brute.copies(table)
        expected |= {(source, *k): (v, copies[k]) for k, (_, v) in brute.distinct(table).items()}
    assert got == expected


def test_splits_cover_the_model_input(spark, small_dir, data):
    rows = data.rows.select("user_id", "part", "label").collect()
    for r in M.split_class_balance(spark, small_dir).collect():
        part = [x for x in rows if x.part == r.part]
        n = sum(x.label == r.label for x in part)
        assert (r.n, r.part_rows) == (n, len(part)) and same(r.fraction_in_part, n / len(part))
    drawn = M.random_split_unkeyed(spark, small_dir).collect()
    assert {r.user_id: r.label for r in drawn} == {r.user_id: r.label for r in rows}
    assert 0.7 < sum(r.part == "train" for r in drawn) / len(drawn) < 0.9


def test_training_summary(spark, small_dir, data):
    got = M.logistic_training_summary(spark, small_dir).first()
    model = fit(M.logistic_estimator(), data.train)
    rows = [(r.score, r.label) for r in score(model, data.train).collect()]
    assert same(got.train_auc, pairs_won(rows), 1e-6)
    assert same(got.train_accuracy, sum((s > 0.5) == (y == 1) for s, y in rows) / len(rows), 1e-6)
    loss = -statistics.fmean(math.log(s if y else 1 - s) for s, y in rows)
    assert same(got.final_objective, loss, 1e-6) and got.total_iterations <= 10


def test_only_users_without_a_label_are_scored(spark, small_dir):
    profile, keyed, label = (brute.current(small_dir, s) for s in ("profile", "keyed", "label"))
    got = {r.user_id: r for r in M.score_unlabelled_users(spark, small_dir).collect()}
    assert got and got.keys() <= (profile.keys() & keyed.keys()) - label.keys()
    assert all(0 <= r.score <= 1 and r.prediction == (r.score > 0.5) for r in got.values())


def test_many_categories_are_stored_sparsely(spark):
    # Made-up rows: 20,000 categories, each with its own label.
    rows = spark.range(60_000).select(
        F.col("id").cast("string").alias("key"), (F.col("id") % 20_000).alias("city"), (F.col("id") % 2).alias("y"), F.lit(1.5).alias("x")
    )
    vectors = M.vectors_by_roles(rows, "key", "y", ["city"], ["x"])
    sizes = {(len(v), len(v.indices)) for v in (r.features for r in vectors.limit(50).collect())}
    width = max(n for n, _ in sizes)
    assert sizes <= {(width, 2), (width, 1)} and width > 19_000
    scored = M.score_by_roles(rows, "key", "y", ["city"], ["x"])
    assert scored.where("prediction = y").count() > 0.99 * scored.count()
