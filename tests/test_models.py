"""Model invariants on the smallest tables: sizes, probabilities, trees, objective."""

import math

import pytest
from pyspark.sql import functions as F

from landml.operators.models import logistic_estimator, fit, score
from landml.plans import modelling as M


@pytest.fixture(scope="module")
def data(spark, small_dir):
    return M.build_model_data(spark, small_dir, "test-model")


def test_model_input_shape(spark, data):
    rows = data.rows.select("user_id", "part", "features").collect()
    width = data.encoding.width + 9
    assert all(len(r["features"]) == width for r in rows)
    assert len({r["user_id"] for r in rows}) == len(rows)
    train = {r["user_id"] for r in rows if r["part"] == "train"}
    test = {r["user_id"] for r in rows if r["part"] == "test"}
    assert not train & test
    assert 0.7 < len(train) / len(rows) < 0.9


def test_logistic_scores_are_the_sigmoid(spark, data):
    model = fit(logistic_estimator(), data.train)
    coef = list(model.coefficients.toArray())
    scored = {r["user_id"]: r["score"] for r in score(model, data.test).collect()}
    for r in data.test.select("user_id", "features").collect():
        z = model.intercept + sum(c * x for c, x in zip(coef, r["features"]))
        assert abs(scored[r["user_id"]] - 1 / (1 + math.exp(-z))) < 1e-6
    hist = list(model.summary.objectiveHistory)
    assert all(b <= a + 1e-12 for a, b in zip(hist, hist[1:]))
    assert model.summary.totalIterations <= 10


def test_compare_models(spark, small_dir):
    rows = {r["model"]: r for r in M.compare_models(spark, small_dir).collect()}
    assert set(rows) == {"logistic", "tree", "forest", "boosted"}
    for name, r in rows.items():
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["n_test"]
        assert r["auc"] >= (0.65 if name == "tree" else 0.70), (name, r["auc"])


def test_tree_nodes(spark, small_dir, data):
    nodes = M.fit_decision_tree(spark, small_dir).collect()
    n_train = data.train.count()
    by_id = {r["node_id"]: r for r in nodes}
    assert by_id[0]["n_train"] == n_train and by_id[0]["depth"] == 0
    assert len(nodes) <= 15 and all(r["depth"] <= 3 for r in nodes)
    # Preorder: an inner node's left child follows it; the children's counts add up.
    for r in nodes:
        if not r["is_leaf"]:
            left = by_id[r["node_id"] + 1]
            right = [x for x in nodes if x["node_id"] > r["node_id"] and x["depth"] == r["depth"] + 1
                     and x["node_id"] != left["node_id"]]
            assert left["depth"] == r["depth"] + 1
            assert any(left["n_train"] + x["n_train"] == r["n_train"] for x in right)


def test_ensembles_and_scores(spark, small_dir):
    forest = M.fit_random_forest(spark, small_dir).collect()
    assert len(forest) == 20 and all(r["depth"] <= 5 and r["num_nodes"] <= 63 for r in forest)
    boosted = M.fit_boosted_trees(spark, small_dir).collect()
    assert len(boosted) == 10 and all(r["weight"] > 0 and r["depth"] <= 5 for r in boosted)
    scored = M.score_test_rows(spark, small_dir)
    per_model = scored.groupBy("model").agg(F.count("*").alias("n"), F.countDistinct("user_id").alias("u"),
                                            F.min("score").alias("lo"), F.max("score").alias("hi")).collect()
    assert len(per_model) == 4
    assert len({r["n"] for r in per_model}) == 1
    for r in per_model:
        assert r["n"] == r["u"] and 0 <= r["lo"] <= r["hi"] <= 1


def test_cross_validation_sizes(spark, small_dir, data):
    rows = M.cross_validate_logistic(spark, small_dir).collect()
    n_train = data.train.count()
    assert sorted(r["fold"] for r in rows) == [0, 1, 2, 3, 4]
    assert all(r["n_fit"] + r["n_eval"] == n_train for r in rows)
    assert sum(r["n_eval"] for r in rows) == n_train
