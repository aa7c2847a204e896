"""Merging from plain files, and model input for columns that the caller names."""

import pytest

from pyspark.ml.functions import vector_to_array

from landml.operators.features import NUMERIC_FEATURES, input_by_roles
from landml.plans.landing_jobs import merge_exports, merge_sources
from landml.plans.modelling import build_model_data
from landml.sources.landing import distinct_lines, read_lines
from landml.sources.text_files import read_export, write_delivered_files


def test_merge_from_folders_equals_merge_of_landing_tables(spark, odd_dir, tmp_path):
    for source in ("profile", "keyed", "label"):
        write_delivered_files(distinct_lines(read_lines(spark, odd_dir, source)), str(tmp_path / source), ["file_name"])
    merged = merge_exports(spark, *(str(tmp_path / s) for s in ("profile", "keyed", "label")))
    want = merge_sources(spark, odd_dir)
    assert merged.columns == want.columns and want.count() > 0
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, want.collect()))


def test_later_lines_of_undated_files_win(spark, tmp_path):
    # Made-up exports: two label files in nested folders, an empty one, and single files for the rest.
    profile, keyed, labels = tmp_path / "profile+a b.json", tmp_path / "keyed.txt", tmp_path / "labels"
    profile.write_text('{"user_id":"u1","feature_1":1}\n\nno json\n{"user_id":"u1","feature_1":2}\n')
    keyed.write_text("user_id=u1feature_9=3feature_10=4\r\n")
    (labels / "b").mkdir(parents=True)
    (labels / "b" / "1.tsv").write_text("u1\t0\nu1\t1")
    (labels / "a.tsv").write_text("u1\t0\n")
    (labels / "c.tsv").write_text("")
    names = read_export(spark, str(labels)).select("file_name", "line_no", "value").collect()
    assert sorted(map(tuple, names)) == [("a.tsv", 1, "u1\t0"), ("b/1.tsv", 1, "u1\t0"), ("b/1.tsv", 2, "u1\t1")]
    assert {r.file_name for r in read_export(spark, str(profile)).collect()} == {"profile+a b.json"}
    row = merge_exports(spark, str(profile), str(keyed), f"file://{labels}/").collect()
    assert [(r.user_id, r.feature_1, r.feature_10, r.label) for r in row] == [("u1", 2.0, 4.0, 1)]


def test_roles_of_the_default_input(spark, small_dir):
    data = build_model_data(spark, small_dir)
    got = input_by_roles(merge_sources(spark, small_dir), "user_id", "label", ["feature_2"], NUMERIC_FEATURES)
    want = data.rows.select("user_id", "part", "label", vector_to_array("features").alias("features"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_two_categories_and_texts_as_numbers(spark):
    names = [f"u{i}" for i in range(60)]
    rows = [(n, str(i % 2), "ab"[i % 3 == 0], i % 4, f" {i}.5" if i != 7 else "bad") for i, n in enumerate(names)]
    df = spark.createDataFrame([*rows, ("v", None, "a", 1, "1"), ("w", "1", None, 1, "1")], "id string, y string, c string, d int, x string")
    got = {r.id: r for r in input_by_roles(df, "id", "y", ["c", "d"], ["x"]).collect()}
    assert set(got) == set(names) - {"u7"}
    assert {len(r.features) for r in got.values()} == {1 + 3 + 1}
    assert got["u9"].features[-1] == pytest.approx(9.5) and got["u9"].y == 1
    assert len({tuple(r.features[:4]) for r in got.values()}) == 8
