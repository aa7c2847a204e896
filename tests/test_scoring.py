"""Saved models, daily scores and monthly replays against what plain Python knows as of each day."""

import hashlib
import math
import os
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from landml.operators.features import NUMERIC_FEATURES
from landml.operators.history import as_of, history
from landml.plans import scoring as S
from landml.plans.workspace import new_run_dir
from tests import brute

START = date(2026, 3, 1)


def test_history_tells_what_was_current_on_each_day(spark):
    # Made-up arrivals: (user, file date, line, arrival day).
    rows = [("a", 1, 1, 1), ("a", 5, 1, 9), ("a", 3, 1, 10), ("a", 6, 1, 12), ("a", 7, 1, 12), ("a", 7, 1, 12), ("b", 2, 1, 4), (None, 1, 9, 1)]
    table = spark.createDataFrame(
        [(u, date(2026, 1, d), f"f{d}", n, f"2026-01-{a:02}T23:59:59Z", d) for u, d, n, a in rows],
        "user_id string, file_date date, file_name string, line_no bigint, at string, v int",
    ).withColumn("arrived_at", F.to_timestamp("at"))
    past = history(table, ["v"]).cache()
    for day in range(1, 15):
        known = [(u, d) for u, d, _, a in rows if u and a < day]
        expected = {u: max(d for w, d in known if w == u) for u, _ in known}
        assert {r.user_id: r.v for r in as_of(past, date(2026, 1, day)).collect()} == expected


class Known:
    """Current lines of each export when a day begins, from plain Python."""

    def __init__(self, data_dir):
        self.lines = {
            s: [(r["arrived_at"], k, r) for k, r in brute.classify(data_dir, s).items() if r["valid"]] for s in ("profile", "keyed", "label")
        }
        for _, _, r in self.lines["keyed"]:
            r |= {"feature_9": r["feature_9_d"], "feature_10": r["feature_10_d"]}

    def current(self, source, day):
        best = {}
        for at, key, r in self.lines[source]:
            if brute.utc_day(at) < day:
                rank = (r["file_date"] or date.min, *key)
                if r["user_id"] not in best or best[r["user_id"]][0] < rank:
                    best[r["user_id"]] = rank, r
        return best


def bucket(user):
    return int(hashlib.md5(f"7:{user}".encode()).hexdigest()[:8], 16) % 10_000


def complete(*rows):
    values = {k: v for r in rows for k, v in r.items()}
    return values["feature_2"] is not None and all(values[c] is not None and not math.isnan(values[c]) for c in NUMERIC_FEATURES)


@pytest.fixture(scope="module")
def past(spark, small_dir):
    return S.histories(spark, small_dir, new_run_dir(spark, "test-daily"))


def test_daily_scores_come_from_one_saved_model(spark, small_dir, past):
    store = new_run_dir(spark, "test-saved")
    S.fit_and_save(spark, past, START, store)
    _, encoding = S.load_model(spark, store)
    vocabulary = {r.feature_2 for r in encoding.vocabulary.collect()}
    last = S.arrival_days(spark, small_dir, ["profile", "keyed", "label"])[1]
    out = os.path.join(store, "scores")
    got = {(r.score_date, r.user_id): r.score for r in S.score_days(spark, past, store, START, last, out).collect()}
    known, expected, day = Known(small_dir), set(), START
    while day <= last:
        (p0, k0), (p1, k1) = ([known.current(s, d) for s in ("profile", "keyed")] for d in (day, day + timedelta(1)))
        labels = known.current("label", day + timedelta(1))
        for u in (p1.keys() & k1.keys()) - labels.keys():
            changed = p1[u][0] != p0.get(u, [None])[0] or k1[u][0] != k0.get(u, [None])[0]
            if changed and complete(p1[u][1], k1[u][1]) and p1[u][1]["feature_2"] in vocabulary:
                expected.add((day, u))
        day += timedelta(1)
    assert set(got) == expected and len(expected) > 20
    # A run for one day, on what had landed by then, replaces that day with equal rows and leaves the others.
    some = max(expected)[0]
    early = S.histories(spark, small_dir, new_run_dir(spark, "test-day"), before=some + timedelta(1))
    again = {(r.score_date, r.user_id): r.score for r in S.score_days(spark, early, store, some, some, out).collect()}
    assert again == {k: v for k, v in got.items() if k[0] == some}
    assert spark.read.parquet(out).count() == len(got)


def test_backtest_uses_only_what_was_known(spark, small_dir):
    known = Known(small_dir)
    rows = S.backtest_scores_by_month(spark, small_dir).collect()
    first, last = S.arrival_days(spark, small_dir, ["label"])
    assert [r.cutoff for r in sorted(rows)] == S.month_starts(first, last) and len(rows) >= 3
    for r in rows:
        profile, keyed, labels = (known.current(s, r.cutoff) for s in ("profile", "keyed", "label"))
        both = {u for u in profile.keys() & keyed.keys() if complete(profile[u][1], keyed[u][1])}
        train = {u for u in both & labels.keys() if bucket(u) < 8_000}
        vocabulary = {profile[u][1]["feature_2"] for u in train}
        scored = {u for u in both - labels.keys() if profile[u][1]["feature_2"] in vocabulary}
        truth = known.current("label", (r.cutoff + timedelta(32)).replace(day=1))
        tested = [truth[u][1]["label"] for u in scored & truth.keys()]
        assert (r.n_train, r.n_scored, r.n_tested, r.n_positive) == (len(train), len(scored), len(tested), sum(tested))
        assert (r.auc is None) == (len(set(tested)) < 2)


def test_month_starts():
    assert S.month_starts(date(2025, 11, 1), date(2026, 2, 1)) == [date(2025, 12, 1), date(2026, 1, 1), date(2026, 2, 1)]
    assert S.month_starts(date(2026, 1, 31), date(2026, 1, 31)) == []
