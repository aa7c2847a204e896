"""Features as of the label's date, against plain Python."""

import os

import pytest

from landml.plans.training_sets import training_set_as_of_label
from tests import brute
from tests.helpers import assert_rows_match


def newest(lines, until=None):
    best = {}
    for key, r in lines.items():
        if r["valid"] and (until is None or (r["user_id"] in until and r["file_date"] and r["file_date"] <= until[r["user_id"]])):
            rank = (r["file_date"], *key)
            if r["user_id"] not in best or best[r["user_id"]][0] < rank:
                best[r["user_id"]] = rank, r
    return {u: r for u, (_, r) in best.items()}


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_features_are_those_of_the_labels_date(spark, name):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], name)
    profile, keyed, label = (brute.classify(data_dir, s) for s in ("profile", "keyed", "label"))
    labels = newest(label)
    dates = {u: r["file_date"] for u, r in labels.items() if r["file_date"]}
    features, pairs = newest(profile, dates), newest(keyed, dates)
    expected = {}
    for u in features.keys() & pairs.keys():
        p, k = features[u], pairs[u]
        expected[u] = {f"feature_{i}": p[f"feature_{i}"] for i in range(1, 9)} | {
            "feature_9": k["feature_9_d"], "feature_10": k["feature_10_d"], "label": labels[u]["label"], "label_date": dates[u],
            "profile_date": p["file_date"], "keyed_date": k["file_date"],
        }
    got = {r["user_id"]: r.asDict() for r in training_set_as_of_label(spark, data_dir).collect()}
    assert_rows_match(got, expected, list(next(iter(expected.values()))), "training set")
    assert any(got[u]["feature_1"] != r["feature_1"] for u, r in newest(profile).items() if u in got)
