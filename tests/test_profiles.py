"""Daily column profiles against the reports over all lines, and day by day against all at once."""

from datetime import timedelta

from pyspark.sql import functions as F

from landml.operators.parsing import with_label_parse
from landml.plans import reports as R
from landml.plans.profiles import profile_arrivals, profile_daily_deliveries
from landml.plans.workspace import new_run_dir


def test_profiles_of_the_last_day_equal_the_reports(spark, odd_dir):
    rows = profile_daily_deliveries(spark, odd_dir).collect()
    last = {}
    for r in sorted(rows, key=lambda r: r.arrival_date):
        last[r.source_name, r.column_name] = r
        assert r.n_new > 0 and r.n_lines >= r.n_new
    missing = {(r.source, r.column_name): (r.n_lines, r.n_null, r.n_nan) for r in R.missing_counts_per_source(spark, odd_dir).collect()}
    types = {(r.source_name, r.column_name): (r.n_present, r.n_failed) for r in R.audit_column_types(spark, odd_dir).collect()}
    assert len(last) == 12
    for key, r in last.items():
        known = missing.get(key) or missing["profile", "user_id"]
        assert ((r.n_lines, r.n_null, r.n_nan), (r.n_present, r.n_failed)) == (known, types[key])
    summed = sum(r.n_new for r in rows if r.column_name == "label")
    assert summed == last["label", "label"].n_lines and last["label", "label"]["mean"] is None
    assert last["profile", "feature_1"]["min"] <= last["profile", "feature_1"]["mean"] <= last["profile", "feature_1"]["max"]


def test_days_profiled_one_after_another_give_the_same(spark, small_dir):
    at_once = sorted(map(str, profile_daily_deliveries(spark, small_dir).collect()))
    store, days = new_run_dir(spark, "test-profile"), spark.read.parquet(f"{small_dir}/profile_lines.parquet").agg(F.min("arrived_at"), F.max("arrived_at")).first()
    for until in (days[0].date() + timedelta(20), days[0].date() + timedelta(21), None):
        step = profile_arrivals(spark, small_dir, store, until).collect()
    assert sorted(map(str, step)) == at_once


def test_label_text_nan_is_a_number(spark):
    # Made-up label lines.
    lines = with_label_parse(spark.createDataFrame([("u1\tNaN",), ("u2\tyes",), ("u3\t1",), ("\t1",)], "value string"))
    specs = [{"column_name": "label", "target_type": "int"}, {"column_name": "user_id", "target_type": "string"}]
    df, checks = R.type_checks(lines, "label", specs)
    counts = df.agg(*(F.count_if(x) for _, present, failed in checks for x in (present, failed))).first()
    assert tuple(counts) == (4, 1, 4, 1)
