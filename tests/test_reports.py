"""Reports over the merged table and the keyed split, against the brute-force model."""

import hashlib
import math
import statistics
from collections import Counter
from datetime import datetime

import pytest

from landml.plans import modelling as M
from landml.plans import reports as R
from tests import brute
from tests.helpers import same

NUMERIC = ["feature_1", "feature_3", "feature_4", "feature_5", "feature_6", "feature_7", "feature_8", "feature_9",
           "feature_10"]


@pytest.fixture(scope="module")
def odd(odd_dir):
    return odd_dir, brute.merged(odd_dir)


def test_class_balance(spark, odd):
    d, merged = odd
    got = {r["label"]: (r["n"], r["fraction"]) for r in R.class_balance(spark, d).collect()}
    labels = [r["label"] for r in merged.values()]
    for lab in (0, 1):
        assert got[lab][0] == labels.count(lab)
        assert same(got[lab][1], labels.count(lab) / len(labels))


def test_missing_value_counts(spark, odd):
    d, merged = odd
    got = {r["column_name"]: r for r in R.missing_value_counts(spark, d).collect()}
    for c in [f"feature_{i}" for i in range(1, 11)]:
        vals = [r[c] for r in merged.values()]
        n_null = sum(v is None for v in vals)
        if c == "feature_2":
            n_nan = sum(v is not None and v.strip().lower() == "nan" for v in vals)
        elif c == "feature_6":
            n_nan = 0
        else:
            n_nan = sum(v is not None and math.isnan(v) for v in vals)
        assert (got[c]["n_null"], got[c]["n_nan"], got[c]["n_missing"]) == (n_null, n_nan, n_null + n_nan), c


def _summary(vals):
    xs = [float(v) for v in vals if v is not None]
    if not xs:
        return 0, None, None, None, None
    has_nan = any(math.isnan(x) for x in xs)
    finite = [x for x in xs if not math.isnan(x)]
    mean = float("nan") if has_nan else statistics.fmean(xs)
    sd = None if len(xs) < 2 else (float("nan") if has_nan else statistics.stdev(xs))
    mn = min(finite) if finite else float("nan")
    mx = float("nan") if has_nan else max(xs)
    return len(xs), mean, sd, mn, mx


def test_numeric_summary_and_by_class(spark, odd):
    d, merged = odd
    got = {r["column_name"]: r for r in R.numeric_summary(spark, d).collect()}
    for c in NUMERIC:
        n, mean, sd, mn, mx = _summary([r[c] for r in merged.values()])
        g = got[c]
        assert g["n"] == n
        for a, b in ((g["mean"], mean), (g["stddev"], sd), (g["min"], mn), (g["max"], mx)):
            assert same(a, b, 1e-6), (c, a, b)
    by = {(r["label"], r["column_name"]): r for r in R.numeric_summary_by_class(spark, d).collect()}
    for lab in (0, 1):
        for c in NUMERIC:
            n, mean, *_ = _summary([r[c] for r in merged.values() if r["label"] == lab])
            assert by[(lab, c)]["n"] == n
            assert same(by[(lab, c)]["mean"], mean, 1e-6)


def test_distinct_values_and_category_balance(spark, odd):
    d, merged = odd
    got = {(r["column_name"], r["value"]): r["n"] for r in R.distinct_column_values(spark, d).collect()}
    exp = {}
    for r in merged.values():
        for c in ("feature_2", "feature_6", "label"):
            v = None if r[c] is None else str(r[c])
            exp[(c, v)] = exp.get((c, v), 0) + 1
    assert got == exp
    rates = {r["feature_2"]: (r["n"], r["n_positive"]) for r in R.class_balance_by_category(spark, d).collect()}
    for v in {r["feature_2"] for r in merged.values()}:
        rows = [r for r in merged.values() if r["feature_2"] == v]
        assert rates[v] == (len(rows), sum(r["label"] == 1 for r in rows))


def _bucket(uid, salt, mod):
    return int(hashlib.md5((salt + uid).encode("utf-8")).hexdigest()[:8], 16) % mod


def test_split_and_vocabulary(spark, odd):
    d, merged = odd
    got = {r["user_id"]: (r["bucket"], r["part"]) for r in M.split_train_test(spark, d).collect()}
    assert set(got) == set(merged)
    for uid, (b, part) in got.items():
        assert b == _bucket(uid, "7:", 10000)
        assert part == ("train" if b < 8000 else "test")

    def complete(r):
        return r["feature_2"] is not None and all(r[c] is not None and not math.isnan(r[c]) for c in NUMERIC)

    train = [r for u, r in merged.items() if complete(r) and got[u][1] == "train"]
    counts = {}
    for r in train:
        counts[r["feature_2"]] = counts.get(r["feature_2"], 0) + 1
    order = sorted(counts, key=lambda v: (-counts[v], v))
    vocab = {r["feature_2"]: (r["n_train"], r["category_index"]) for r in M.index_category(spark, d).collect()}
    assert vocab == {v: (counts[v], i) for i, v in enumerate(order)}
    unseen = {r["user_id"] for r in M.unseen_category_rows(spark, d).collect()}
    exp_unseen = {u for u, r in merged.items() if complete(r) and got[u][1] == "test" and r["feature_2"] not in counts}
    assert unseen == exp_unseen
    folds = {r["user_id"]: r["fold"] for r in M.assign_cv_folds(spark, d).collect()}
    assert all(f == _bucket(u, "fold7:", 5) for u, f in folds.items())
    assert len(folds) == len(train)


def respelled(per):
    """Expected rows of the respelling report, from the usable lines of each export by key."""
    groups = {}
    for u in set().union(*per):
        plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in u.strip(' "'))
        groups.setdefault(f"u{plain}" if plain and set(plain) <= set("0123456789") else plain, []).append(u)
    out = set()
    for plain, users in groups.items():
        lost = all(any(u in s for u in users) for s in per) and not any(all(u in s for s in per) for u in users)
        out |= {(u, plain, *(s.get(u, 0) for s in per), lost) for u in users if len(users) > 1}
    return out


def test_respelled_users(spark, odd_dir, tmp_path):
    # Made-up lines: u1 is lost by its spellings, u2 is not, u3 has one spelling only.
    exports = {
        "profile": ['{"user_id": 1}', '{"user_id": "u2"}', '{"user_id": "U2 "}', '{"user_id": "u3"}'],
        "keyed": [f"user_id={u}feature_9=1feature_10=2" for u in ("u1", "u2", "u3")],
        "label": ["U1\t1", "u2\t0", "u3\t1"],
    }
    for source, lines in exports.items():
        rows = [(f"{source}/2026-01-01/a.txt", i + 1, datetime(2026, 1, 2), v) for i, v in enumerate(lines)]
        table = spark.createDataFrame(rows, "file_name string, line_no bigint, arrived_at timestamp, value string")
        table.write.parquet(str(tmp_path / f"{source}_lines.parquet"))
    got = {tuple(r) for r in R.find_respelled_users(spark, str(tmp_path)).collect()}
    assert got == {
        ("1", "u1", 1, 0, 0, True), ("u1", "u1", 0, 1, 0, True), ("U1", "u1", 0, 0, 1, True),
        ("u2", "u2", 1, 1, 1, False), ("U2 ", "u2", 1, 0, 0, False),
    }
    per = [Counter(r["user_id"] for r in brute.classify(odd_dir, s).values() if r["valid"]) for s in exports]
    rows = [tuple(r) for r in R.find_respelled_users(spark, odd_dir).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == respelled(per)


def test_source_coverage_and_duplicates(spark, odd_dir):
    per = {s: {} for s in ("profile", "keyed", "label")}
    for s in per:
        for rec in brute.classify(odd_dir, s).values():
            if rec["valid"]:
                per[s][rec["user_id"]] = per[s].get(rec["user_id"], 0) + 1
    got = {r["user_id"]: r for r in R.source_coverage_per_user(spark, odd_dir).collect()}
    users = set(per["profile"]) | set(per["keyed"]) | set(per["label"])
    assert set(got) == users
    for u in users:
        g = got[u]
        assert (g["n_profile"], g["n_keyed"], g["n_label"]) == tuple(per[s].get(u, 0) for s in per)
        assert g["in_all"] == all(per[s].get(u, 0) > 0 for s in per)
    dups = {(r["source"], r["user_id"]): r["n_lines"] for r in R.duplicate_key_report(spark, odd_dir).collect()}
    assert dups == {(s, u): n for s in per for u, n in per[s].items() if n >= 2}
    top = R.top_users_by_lines(spark, odd_dir).collect()
    for s in per:
        ranked = sorted(per[s].items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        got_s = sorted((r["rank"], r["user_id"], r["n_lines"]) for r in top if r["source"] == s)
        assert got_s == [(i + 1, u, n) for i, (u, n) in enumerate(ranked)]
    approx = {r["source"]: r for r in R.approx_distinct_users(spark, odd_dir).collect()}
    for s in per:
        assert approx[s]["n_lines"] == sum(per[s].values())
        assert abs(approx[s]["n_users_approx"] - len(per[s])) <= 0.05 * len(per[s])


def test_table_shape(spark, odd):
    d, merged = odd
    got = {r["table_name"]: (r["n_rows"], r["n_columns"]) for r in R.table_shape(spark, d).collect()}
    for s, t in brute.TABLES.items():
        assert got[t] == (len(brute.load(d, s)), 4)
    assert got["merged"] == (len(merged), 12)
