"""Category encoding, score metrics and the jobs built on them."""

import pytest
from pyspark.sql import functions as F

from landml.operators.features import fit_category
from landml.plans import modelling as M


def test_many_categories_encode(spark):
    # Made-up categories, more than a driver-side list should hold: c1 twice, all others once.
    rows = spark.range(20_000).select(F.concat(F.lit("c"), "id").alias("feature_2"))
    encoding = fit_category(rows.unionByName(rows.where("feature_2 = 'c1'")))
    index = {r.feature_2: r.category_index for r in encoding.vocabulary.collect()}
    assert encoding.size == 20_000 and index["c1"] == 0
    others = sorted(set(index) - {"c1"})
    assert [index[c] for c in others] == list(range(1, 20_000))
    some = spark.createDataFrame([("c1",), (others[-1],), ("unseen",)], "feature_2 string")
    blocks = {r.feature_2: r.b for r in encoding.known(some).select("feature_2", encoding.one_hot().alias("b")).collect()}
    assert set(blocks) == {"c1", others[-1]}
    assert blocks["c1"][0] == 1 and sum(blocks["c1"]) == 1 and len(blocks["c1"]) == 19_999
    assert sum(blocks[others[-1]]) == 0


def test_encoded_jobs_agree(spark, small_dir):
    vocabulary = {r.feature_2: r for r in M.index_category(spark, small_dir).collect()}
    counts = [r.n_train for r in sorted(vocabulary.values(), key=lambda r: r.category_index)]
    assert counts == sorted(counts, reverse=True)
    width = len(vocabulary) - 1
    for r in M.one_hot_category(spark, small_dir).collect():
        assert r.category_index == vocabulary[r.feature_2].category_index
        assert r.one_hot == [float(i == r.category_index) for i in range(width)]
    slots = sorted(map(tuple, M.feature_slot_map(spark, small_dir).collect()))
    assert [s[0] for s in slots] == list(range(width + 9))
    assert [s[2] for s in slots[:width]] == [c for c, r in sorted(vocabulary.items(), key=lambda x: x[1].category_index)][:width]
    vectors = M.assemble_feature_vector(spark, small_dir).collect()
    assert all(len(r.features) == width + 9 for r in vectors)
    assert all(r.has_invalid == any(x != x for x in r.features) for r in vectors)


@pytest.mark.parametrize("name", ["forest", "boosted"])
def test_feature_importance_sums_to_one(spark, small_dir, name):
    shares = [r.importance for r in M.model_feature_importance(spark, small_dir).where(F.col("model") == name).collect()]
    assert min(shares) >= 0 and abs(sum(shares) - 1) < 1e-6
