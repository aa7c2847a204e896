"""Parsing, ingest, quarantine, upserts and merge against the brute-force model."""

import os
import re

import pytest

from landml.functions.keyed_text import marker_value
from landml.functions.profile_json import PROFILE_FIELDS as PROFILE_TYPES, ordered_texts
from landml.functions.tab_labels import tab_fields
from landml.functions.text import file_date, text_to_double
from landml.operators.joins import spread_join
from landml.sources.text_files import read_delivered_files
from landml.operators.parsing import TYPED_COLUMNS, classify_lines, with_keyed_key, with_keyed_parse, with_profile_parse
from landml.plans import landing_jobs as L
from landml.plans.workspace import new_run_dir
from landml.sources.landing import read_lines
from tests import brute
from tests.helpers import assert_rows_match

PROFILE_FIELDS = ["ok", "corrupt_record", "user_id"] + [f"feature_{i}" for i in range(1, 9)]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def by_line(df):
    return {(r["file_name"], r["line_no"]): r.asDict() for r in df.collect()}


def test_read_profile_json(spark, data_dir):
    expected = {
        k: {**dict.fromkeys(PROFILE_FIELDS), **brute.parse_profile(v[1])}
        for k, v in brute.distinct(brute.load(data_dir, "profile")).items()
        if not brute.blank(v[1])
    }
    assert_rows_match(by_line(L.read_profile_json(spark, data_dir)), expected, PROFILE_FIELDS, "profile")


def test_parse_keyed_text(spark, data_dir):
    expected = {
        k: brute.parse_keyed(v[1]) for k, v in brute.distinct(brute.load(data_dir, "keyed")).items()
        if not brute.blank(v[1])
    }
    got = by_line(L.parse_keyed_text(spark, data_dir))
    assert_rows_match(got, expected, ["ok", "user_id", "feature_9", "feature_10"], "keyed")


def test_parse_tab_labels(spark, data_dir):
    expected = {
        k: brute.parse_label(v[1]) for k, v in brute.distinct(brute.load(data_dir, "label")).items()
        if not brute.blank(v[1])
    }
    got = by_line(L.parse_tab_labels(spark, data_dir))
    assert_rows_match(got, expected, ["ok", "user_id", "label_text", "label"], "label")


@pytest.mark.parametrize("source", ["profile", "keyed", "label"])
def test_ingest_and_quarantine(spark, data_dir, source):
    cls = brute.classify(data_dir, source)
    store = new_run_dir(spark, "test-ingest")
    lines = read_lines(spark, data_dir, source)
    typed = L.land_source(spark, lines, source, store)
    got = by_line(typed)
    assert set(got) == {k for k, r in cls.items() if r["valid"]}
    for k, row in got.items():
        assert row["user_id"] == cls[k]["user_id"]
        assert row["file_date"] == cls[k]["file_date"]
    quarantine = spark.read.parquet(os.path.join(store, "quarantine"))
    q = {(r["file_name"], r["line_no"]): r["reason"] for r in quarantine.collect()}
    assert q == {k: r["reason"] for k, r in cls.items() if r["reason"] is not None}
    # A rerun over the same lines writes nothing new.
    n_typed, n_quarantine = typed.count(), quarantine.count()
    L.land_source(spark, lines.unionByName(lines), source, store)
    assert spark.read.parquet(os.path.join(store, f"ingest_{source}")).count() == n_typed
    assert spark.read.parquet(os.path.join(store, "quarantine")).count() == n_quarantine


@pytest.mark.parametrize("source", ["profile", "keyed", "label"])
def test_current_tables(spark, data_dir, source):
    exp = brute.current(data_dir, source)
    job = {"profile": L.upsert_current_profiles, "keyed": L.upsert_current_keyed_features,
           "label": L.upsert_current_labels}[source]
    got = {r["user_id"]: r for r in job(spark, data_dir).collect()}
    assert set(got) == set(exp)
    for uid, (key, rec, n) in exp.items():
        g = got[uid]
        assert (g["file_name"], g["line_no"]) == key
        assert g["n_versions"] == n


def test_merge_sources(spark, data_dir):
    exp = brute.merged(data_dir)
    got = {r["user_id"]: r.asDict() for r in L.merge_sources(spark, data_dir).collect()}
    fields = [f"feature_{i}" for i in range(1, 11)] + ["label"]
    assert_rows_match(got, exp, fields, "merged")


def test_file_validation_and_late(spark, data_dir):
    got = {(r["source"], r["file_name"]): r for r in L.file_validation_report(spark, data_dir).collect()}
    late_got = {(r["source"], r["file_name"], r["line_no"]) for r in L.late_arrivals(spark, data_dir).collect()}
    late_exp = set()
    for source in ("profile", "keyed", "label"):
        raw = brute.load(data_dir, source)
        cls = brute.classify(data_dir, source)
        cps = brute.copies(raw)
        files = {k[0] for k in cls}
        for f in files:
            keys = [k for k in cls if k[0] == f]
            g = got[(source, f)]
            assert g["n_rows"] == sum(cps[k] for k in keys)
            assert g["n_lines"] == len(keys)
            assert g["n_blank"] == sum(cls[k]["blank"] for k in keys)
            assert g["n_valid"] == sum(cls[k]["valid"] for k in keys)
            assert g["n_late"] == sum(brute.late(cls[k], k) for k in keys)
            assert g["n_invalid"] == g["n_lines"] - g["n_blank"] - g["n_valid"]
        late_exp |= {(source, k[0], k[1]) for k, r in cls.items() if brute.late(r, k)}
    assert late_got == late_exp


def test_audit_source_joins(spark, data_dir):
    prof = [r for r in brute.classify(data_dir, "profile").values() if not r["blank"] and r["ok"]]
    keyed = [r for r in brute.classify(data_dir, "keyed").values() if not r["blank"]]
    label = [r for r in brute.classify(data_dir, "label").values() if not r["blank"]]

    def counts(rows):
        c = {}
        for r in rows:
            c[r["user_id"]] = c.get(r["user_id"], 0) + 1
        return c

    pc, kc, lc = counts(prof), counts(keyed), counts(label)
    jc = {k: pc[k] * kc[k] for k in pc if k is not None and k in kc}
    got = {r["join_name"]: r for r in L.audit_source_joins(spark, data_dir).collect()}
    for name, left, right in (("profile_keyed", pc, kc), ("profile_keyed_label", jc, lc)):
        g = got[name]
        joined = sum(left[k] * right[k] for k in left if k is not None and k in right)
        assert g["left_rows"] == sum(left.values())
        assert g["right_rows"] == sum(right.values())
        assert g["joined_rows"] == joined
        assert g["same_row_count"] == (joined == len(prof))
        assert g["left_null_keys"] == left.get(None, 0)
        assert g["right_null_keys"] == right.get(None, 0)
        assert g["left_unmatched_keys"] == sum(1 for k in left if k is not None and k not in right)
        assert g["right_unmatched_keys"] == sum(1 for k in right if k is not None and k not in left)
        assert g["left_duplicated_keys"] == sum(1 for k, n in left.items() if k is not None and n > 1)
        assert g["right_duplicated_keys"] == sum(1 for k, n in right.items() if k is not None and n > 1)


def test_raw_joins_multiply(spark, data_dir):
    cls = {s: [r for r in brute.classify(data_dir, s).values() if r["valid"]] for s in ("profile", "keyed", "label")}
    n = {s: {} for s in cls}
    for s, rows in cls.items():
        for r in rows:
            n[s][r["user_id"]] = n[s].get(r["user_id"], 0) + 1
    pk = sum(n["profile"][k] * n["keyed"][k] for k in n["profile"] if k in n["keyed"])
    pkl = sum(n["profile"][k] * n["keyed"][k] * n["label"][k] for k in n["profile"] if k in n["keyed"] and k in n["label"])
    assert L.join_features_on_user(spark, data_dir).count() == pk
    assert L.merge_all_lines(spark, data_dir).count() == pkl


def test_spread_join_equals_plain_join(spark):
    # Made-up rows: one key frequent on the left, one on the right, one on both sides.
    left = spark.createDataFrame([("l", i) for i in range(50)] + [("b", i) for i in range(20)] + [("r", 1), (None, 2)], "k string, x int")
    right = spark.createDataFrame([("r", i) for i in range(40)] + [("b", i) for i in range(30)] + [("l", 1), ("o", 3), (None, 4)], "k string, y int")
    plain = sorted(left.join(right, "k").collect())
    spread = spread_join(left, right, "k", rows=7)
    assert sorted(spread.collect()) == plain
    assert spread_join(left, right, "k").columns == ["k", "x", "y"]


def test_profile_lines_must_be_one_json_object(spark):
    # Made-up lines, most of them broken on purpose.
    good = ['{"user_id":"u1"}', ' {"user_id":"u1","feature_1":NaN} \r', '{"user_id":"u1","comment":"to Infinity: {}"}', "{}"]
    bad = ['{"user_id":"u1"} {"x":1}', '{"user_id":"u1"}}', "{'user_id':'u1'}", '{"feature_1":Infinity}', '{"user_id":"a"},{"user_id":"b"}', '[{"a":1}]', "{bad"]
    lines = spark.createDataFrame([(v,) for v in good + bad], "value string")
    ok = {r.value for r in with_profile_parse(lines).where("ok").collect()}
    assert ok == set(good)


def test_only_one_carriage_return_ends_a_label_line(spark):
    got = spark.createDataFrame([("u1\t1\r\r",), ("u1\t1\r",)], "v string").select(tab_fields("v")[1]).collect()
    assert [r[0] for r in got] == ["1\r", "1"]


def test_delivered_files_end_lines_at_line_feeds_only(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"x\r\r\na\rb\r\n\nlast")
    got = sorted((r.line_no, r.value) for r in read_delivered_files(spark, str(tmp_path)).collect())
    assert got == [(1, "x\r"), (2, "a\rb"), (3, ""), (4, "last")]


def test_landing_and_upserts_twice_change_nothing(spark, small_dir):
    store = new_run_dir(spark, "test-twice")
    first = sorted(map(tuple, L.upsert_current_labels(spark, small_dir, store).collect()))
    n = L.ingest_tab_labels(spark, small_dir, store).count()
    assert sorted(map(tuple, L.upsert_current_labels(spark, small_dir, store).collect())) == first
    assert L.ingest_tab_labels(spark, small_dir, store).count() == n


def test_read_text_lines_round_trip(spark, odd_dir):
    got = {(r["source"], r["file_name"], r["line_no"]): r["value"] for r in L.read_text_lines(spark, odd_dir).collect()}
    exp = {}
    for source in ("profile", "keyed", "label"):
        for k, (_, v) in brute.distinct(brute.load(odd_dir, source)).items():
            exp[(source, k[0], k[1])] = v[:-1] if v.endswith("\r") else v
    assert got == exp


def test_infer_profile_schema(spark, odd_dir):
    kinds = {}
    failing = 0
    for _, (_, v) in brute.distinct(brute.load(odd_dir, "profile")).items():
        if brute.blank(v):
            continue
        obj = brute.parse_json_object(v)
        if obj is None:
            failing += 1
            continue
        for f, val in obj.items():
            k = brute._kind(val)
            if k == "number" and isinstance(val, float) and val.is_integer() is False:
                pass
            kinds.setdefault(f, []).append(k)
    got = {r["field"]: r for r in L.infer_profile_schema(spark, odd_dir).collect()}
    for f, ks in kinds.items():
        assert got[f]["n_present"] == len(ks)
        assert got[f]["n_null"] == ks.count("null")
        non_null = [k for k in ks if k != "null"]
        if "string" in non_null or not non_null:
            expect = "string"
        elif all(k == "integer" for k in non_null):
            expect = "bigint"
        elif all(k in ("integer", "number") for k in non_null):
            expect = "double"
        elif all(k == "boolean" for k in non_null):
            expect = "boolean"
        else:
            expect = "string"
        assert got[f]["inferred_type"] == expect, f
    if failing:
        assert got["_corrupt_record"]["n_present"] == failing


def test_keys_are_read_alone_as_with_all_fields(spark):
    """Lines made up for this test, broken ones among them."""
    profile = ['{"user_id":"u1","feature_1":2}', ' {"user_id": 7}\n', '{"feature_1":1}', '{"user_id":"u1"', '{"user_id":"a"},{"user_id":"b"}',
               '{"user_id":"Infinity"}', '{"user_id":"u2","feature_1":Infinity}', '[{"user_id":"u3"}]', "null", '{"user_id":null}']
    lines = spark.createDataFrame([(v,) for v in profile], "value string")
    whole = with_profile_parse(lines).select("value", "ok", "user_id").collect()
    assert with_profile_parse(lines, [("user_id", "string")]).select("value", "ok", "user_id").collect() == whole
    assert [r["user_id"] for r in whole if r["ok"]] == ["u1", "7", None, "Infinity", None]
    keyed = spark.createDataFrame([("user_id=u1feature_9=3",), ("feature_9=3",), ("feature_9=1user_id= u2 ",)], "value string")
    assert [r["user_id"] for r in with_keyed_key(keyed).collect()] == [r["user_id"] for r in with_keyed_parse(keyed).collect()] == ["u1", None, "u2"]


@pytest.mark.parametrize("source", ["profile", "keyed", "label"])
def test_status_of_a_line_needs_no_features(spark, source):
    """Lines made up for this test, broken ones among them."""
    values = {
        "profile": ['{"user_id":"u1","feature_1":"x"}', '{"user_id":"","feature_1":2}', '{"feature_1":1}', '{"user_id":"u1","feature_1":', " ", None],
        "keyed": ["user_id=u1feature_9=x", "feature_9=3", "user_id= feature_10=1", "\t", None],
        "label": ["u1\t1", "\t1", "u1", "u1\t2", "", None],
    }[source]
    rows = [(f"{source}/2026-01-05/part.txt", i, v) for i, v in enumerate(values)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    status = ["line_no", "source", "file_date", "user_id", "is_blank", "is_valid", "reason"]
    alone = classify_lines(lines, source, features=False)
    assert not {c for c in TYPED_COLUMNS[source] if c.startswith("feature_")} & set(alone.columns)
    found = alone.select(*status).collect()
    assert found == classify_lines(lines, source).select(*status).collect()
    assert [r["line_no"] for r in found if r["is_valid"]] == [0]


def test_parse_of_profile_lines_is_compiled(spark, small_dir, capsys):
    """Java leaves generated methods of more than 8,000 bytes to the interpreter."""
    classify_lines(read_lines(spark, small_dir, "profile"), "profile").explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8_000


def test_plain_profile_lines_are_read_as_others(spark):
    """An escape in a further field makes a line take the longer way through the parse; the fields stay the same."""
    texts = ['"u1"', '""', "null", "7", "true", "[1]"]
    numbers = ["1.5", "-0.0", "3", "NaN", "Infinity", "null", "true", '"2.5"', '"nan"', '"INF"', '"x"', "1e400", "12345678901234567890123", "01"]
    objects = [f'{{"user_id": {t}, "feature_1": {n}, "feature_2": {t}, "feature_6": {n}' for t in texts for n in numbers]
    endings = ["}", "} ", "}\v", "}}", ",}", "} x", ""]
    lines = [(i, e, o + extra + e) for i, o in enumerate(objects) for e in endings for extra in ("", r', "more": "\n"')]
    parsed = with_profile_parse(spark.createDataFrame(lines, "i int, ending string, value string")).drop("value", "corrupt_record")
    assert parsed.distinct().count() == len(lines) / 2
    assert parsed.where("ok").count() > 0


def test_fields_in_order_are_found_in_one_pass(spark):
    """Lines made up for this test; those in another order or broken are left to the longer ways."""
    found = ["{}", '{"user_id":"u1","feature_1":"2.5 ","feature_8":null}', ' { "user_id" : "" , "feature_1" : -0.5 } \r', '{"feature_3":NaN}']
    left = ['{"feature_1":1,"user_id":"u1"}', '{"user_id":"u1",}', '{"user_id":"u1" "feature_1":1}', '{"user_id":7}', '{"feature_1":"-0"}', "\x01}", "}", ""]
    lines = spark.createDataFrame([(v,) for v in found + left], "value string")
    in_order = ordered_texts("value", PROFILE_TYPES)[0] == "}"
    assert {r.value for r in lines.where(in_order).collect()} == set(found)
    pairs = ['"user_id": "u1"', '"feature_1": "2.5 "', '"feature_2": "A"', '"feature_3": NaN', '"feature_6": 3.0']
    both = spark.createDataFrame([("{" + ", ".join(p) + "}",) for p in (pairs, pairs[::-1])], "value string")
    assert with_profile_parse(both).drop("value").distinct().count() == 1


def test_marked_values_end_at_the_next_marker(spark):
    long = "fu" * 50_000
    texts = {f"user_id={long}feature_9=3": long, "xuser_id= feature_ u\nf user_idfeature_10=1": "feature_ u\nf user_id", "user_id=user_id=u1": None, "user_id=f": "f"}
    rows = spark.createDataFrame([(t,) for t in texts], "value string")
    assert {r["value"]: r["k"] for r in rows.select("value", marker_value("value", "user_id=").alias("k")).collect()} == texts


def test_dates_and_numbers_in_text(spark):
    names = {"a/2026-01-05/b": "2026-01-05", "2026-02-30/b": None, "x2026-01-05": None, "2024-02-29": "2024-02-29", "": None}
    numbers = {"5": 5.0, " 5.5\t": 5.5, "-.5\r": -0.5, "1e3": 1000.0, "5d": None, "Infinity": None, "1 2": None, "": None}
    for read, expected in ((lambda c: file_date(c).cast("string"), names), (text_to_double, numbers)):
        rows = spark.createDataFrame([(text,) for text in expected], "t string")
        assert {r["t"]: r["x"] for r in rows.select("t", read("t").alias("x")).collect()} == expected
