"""Modelling jobs: keyed model input, four classifiers, scoring, metrics and tuning.

The model input is written once per run and read back, which cuts the lineage
back to the raw lines before the iterative fits; every fit then reads the
written table.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landml.operators.features import (
    CATEGORICAL_FEATURE,
    NUMERIC_FEATURES,
    CategoryEncoding,
    complete_rows,
    feature_array,
    fit_category,
    input_by_roles,
    random_split_parts,
    slot_map,
    stored_vector,
    vectors_by_roles,
    with_folds,
    with_split,
    write_vectors,
)
from landml.operators.metrics import calibration, confusion_metrics, roc_auc as auc_of, roc_auc_binned
from landml.operators.models import (
    ESTIMATORS,
    MODEL_NAMES,
    boosted_estimator,
    ensemble_trees,
    fit,
    logistic_coefficients,
    logistic_estimator,
    logistic_history,
    score,
    tree_nodes,
)
from landml.operators.tuning import boosted_fold_predictions, fold_metrics, fold_predictions, grid
from landml.plans import pipeline as P
from landml.plans.landing_jobs import merge_sources
from landml.plans.workspace import new_run_dir, write_table

MODEL_INPUT_COLUMNS = ["user_id", "part", "label", CATEGORICAL_FEATURE, "features"]


@dataclass
class ModelData:
    """Written model input (with the raw numeric columns kept for reports) and its encoding."""

    rows: DataFrame
    encoding: CategoryEncoding
    store: str

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("part") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("part") == "test")


def build_model_data(spark: SparkSession, data_dir: str, job: str = "model", merged: DataFrame | None = None) -> ModelData:
    """Merge (unless ``merged`` is given), keep complete rows, split by key hash, fit the encoding on train rows, write."""
    store = new_run_dir(spark, job)
    if merged is None:
        merged = write_table(P.merged(spark, data_dir), os.path.join(store, "merged"))
    parts = with_split(merged.where(complete_rows(merged)))
    encoding = fit_category(parts.where(F.col("part") == "train"))
    rows = encoding.known(parts).select(
        "user_id", "part", F.col("label").cast("int").alias("label"), CATEGORICAL_FEATURE,
        feature_vector(encoding).alias("features"), *NUMERIC_FEATURES,
    )
    return ModelData(write_vectors(rows, os.path.join(store, "model_input")), encoding, store)


def feature_vector(encoding: CategoryEncoding) -> F.Column:
    """The stored feature vector of rows that ``encoding.known`` returned."""
    return stored_vector([(encoding.width, F.col("category_index"))], [F.col(c) for c in NUMERIC_FEATURES])


def prepare_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed train/test model input with a one-hot plus numeric feature vector; written."""
    rows = build_model_data(spark, data_dir).rows.select(*MODEL_INPUT_COLUMNS)
    return rows.withColumn("features", vector_to_array("features"))


def prepare_input_by_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input that treats feature_6 as a category beside feature_2, and the other features as numbers."""
    categorical = [CATEGORICAL_FEATURE, "feature_6"]
    numeric = [c for c in NUMERIC_FEATURES if c not in categorical]
    return input_by_roles(merge_sources(spark, data_dir), "user_id", "label", categorical, numeric)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merged user's stable hash bucket and part (80% train, 20% test)."""
    return with_split(P.merged(spark, data_dir)).select("user_id", "bucket", "part")


def _written_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged table written once for the job and read back (one computation, cut lineage)."""
    return write_table(P.merged(spark, data_dir), os.path.join(new_run_dir(spark, "merged"), "merged"))


def _complete_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, CategoryEncoding]:
    merged = _written_merged(spark, data_dir)
    parts = with_split(merged.where(complete_rows(merged)))
    return parts, fit_category(parts.where(F.col("part") == "train"))


def assign_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation fold (0-4) of every training user of the model input."""
    parts, encoding = _complete_parts(spark, data_dir)
    train = encoding.known(parts.where(F.col("part") == "train"))
    return with_folds(train).select("user_id", "fold")


def index_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """feature_2 vocabulary of the training part: most frequent value gets index 0."""
    _, encoding = _complete_parts(spark, data_dir)
    return encoding.vocabulary.select(CATEGORICAL_FEATURE, "n_train", "category_index")


def one_hot_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model-input user's category index and one-hot block (last category all zeros)."""
    parts, encoding = _complete_parts(spark, data_dir)
    return encoding.known(parts).select(
        "user_id", CATEGORICAL_FEATURE, "category_index", encoding.one_hot().alias("one_hot")
    )


def assemble_feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vector of every merged user with a known category; missing numbers become NaN."""
    merged = _written_merged(spark, data_dir)
    parts = with_split(merged.where(complete_rows(merged)))
    encoding = fit_category(parts.where(F.col("part") == "train"))
    invalid = F.lit(False)
    for c in NUMERIC_FEATURES:
        x = F.col(c).cast("double")
        invalid = invalid | x.isNull() | F.isnan(x)
    return encoding.known(merged).select(
        "user_id", feature_array(encoding, null_as_nan=True).alias("features"), invalid.alias("has_invalid")
    )


def feature_slot_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name of every slot of the feature vector: the flagged category or the numeric column."""
    _, encoding = _complete_parts(spark, data_dir)
    return slot_map(encoding)


def unseen_category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete test users left out because their feature_2 never occurs in training rows."""
    parts, encoding = _complete_parts(spark, data_dir)
    return encoding.unknown(parts.where(F.col("part") == "test")).select(
        "user_id", CATEGORICAL_FEATURE, F.col("label").cast("int").alias("label")
    )


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and class share per part and label of the model input."""
    parts, encoding = _complete_parts(spark, data_dir)
    rows = encoding.known(parts)
    by = rows.groupBy("part", "label").agg(F.count(F.lit(1)).alias("n"))
    totals = rows.groupBy("part").agg(F.count(F.lit(1)).alias("part_rows"))
    # One row per part: two rows at most.
    return by.join(F.broadcast(totals), "part").select(
        "part", F.col("label").cast("int"), "n", "part_rows", (F.col("n") / F.col("part_rows")).alias("fraction_in_part")
    )


def random_split_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input split 80/20 by a seeded per-row random draw (seed 7), ignoring the key."""
    parts, encoding = _complete_parts(spark, data_dir)
    rows = encoding.known(parts).select("user_id", F.col("label").cast("int").alias("label"))
    return random_split_parts(rows, (0.8, 0.2), 7).select("user_id", "part", "label")


# ---- stand-in scores on the test part --------------------------------------------------------


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    parts, encoding = _complete_parts(spark, data_dir)
    return encoding.known(parts.where(F.col("part") == "test"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of feature_1 as a stand-in score against the label on the test part."""
    test = _test_rows(spark, data_dir).select(F.col("feature_1").alias("score"), "label")
    return auc_of(test, "score", "label")


def approx_roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the same stand-in score from a ROC curve of at most 1000 points."""
    test = _test_rows(spark, data_dir).select(F.col("feature_1").alias("score"), "label")
    return roc_auc_binned(test, "score", "label", bins=1000)


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 of the stand-in prediction feature_9 >= 4."""
    test = _test_rows(spark, data_dir).select(
        (F.col("feature_9") >= 4).cast("int").alias("prediction"), "label"
    )
    return confusion_metrics(test).select("tp", "fp", "fn", "tn", "precision", "recall", "f1")


# ---- fitted models ---------------------------------------------------------------------------


def _fit_all(data: ModelData, names: list[str]) -> dict:
    train = data.train

    def run(name):
        return name, fit(ESTIMATORS[name](), train)

    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        return dict(pool.map(run, names))


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients per feature slot (slot -1 is the intercept) of the logistic fit on train rows."""
    data = build_model_data(spark, data_dir, "logistic")
    return logistic_coefficients(spark, fit(logistic_estimator(), data.train))


def logistic_objective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training loss of the logistic fit per iteration, from the starting point."""
    data = build_model_data(spark, data_dir, "logistic")
    return logistic_history(spark, fit(logistic_estimator(), data.train))


def logistic_training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iterations, final objective, exact training AUC and accuracy of the logistic fit."""
    data = build_model_data(spark, data_dir, "logistic")
    model = fit(logistic_estimator(), data.train)
    scored = score(model, data.train, ["user_id", "label"])
    auc = auc_of(scored)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("train_accuracy"))
    hist = list(model.summary.objectiveHistory)
    head = spark.createDataFrame(
        [(int(model.summary.totalIterations), float(hist[-1]))], "total_iterations int, final_objective double"
    )
    # Three one-row results side by side.
    return (
        head.withColumn("_k", F.lit(1))
        .join(auc.select(F.col("auc").alias("train_auc")).withColumn("_k", F.lit(1)), "_k")
        .join(acc.withColumn("_k", F.lit(1)), "_k")
        .select("total_iterations", "final_objective", "train_auc", "train_accuracy")
    )


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of the depth-3 Gini tree in preorder with training counts and class-1 share."""
    data = build_model_data(spark, data_dir, "tree")
    model = fit(ESTIMATORS["tree"](), data.train)
    return tree_nodes(spark, model, data.store)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and node count of each of the 20 trees of the forest."""
    data = build_model_data(spark, data_dir, "forest")
    return ensemble_trees(spark, fit(ESTIMATORS["forest"](), data.train))


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, depth and node count of each of the 10 boosting rounds."""
    data = build_model_data(spark, data_dir, "boosted")
    return ensemble_trees(spark, fit(ESTIMATORS["boosted"](), data.train), with_weights=True)


def _scored_test(data: ModelData, models: dict) -> DataFrame:
    frames = [
        score(m, data.test, ["user_id", "label"]).select(F.lit(name).alias("model"), "*")
        for name, m in models.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def score_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's class-1 probability and prediction for every test user; written."""
    data = build_model_data(spark, data_dir, "score")
    scored = _scored_test(data, _fit_all(data, MODEL_NAMES))
    return write_table(scored, os.path.join(data.store, "predictions"))


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed positive rate per score decile of each model on the test part."""
    return calibration(score_test_rows(spark, data_dir))


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each feature slot in what the splits of the forest and the boosted trees achieve."""
    data = build_model_data(spark, data_dir, "importance")
    # One number per slot and model; the fitted models hold them on the driver.
    models = _fit_all(data, ["forest", "boosted"])
    rows = [(name, k, float(v)) for name, m in models.items() for k, v in enumerate(m.featureImportances.toArray())]
    shares = spark.createDataFrame(rows, "model string, slot int, importance double")
    return shares.join(slot_map(data.encoding), "slot").select("model", "slot", "source_column", "category", "importance")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job: raw lines to test metrics of four classifiers on one keyed 80/20 split."""
    data = build_model_data(spark, data_dir, "compare", merge_sources(spark, data_dir))
    models = _fit_all(data, MODEL_NAMES)
    scored = write_table(_scored_test(data, models), os.path.join(data.store, "predictions"))
    counts = data.rows.groupBy().agg(
        F.count_if(F.col("part") == "train").alias("n_train"), F.count_if(F.col("part") == "test").alias("n_test")
    )
    auc = auc_of(scored, "score", "label", ["model"]).select("model", "auc")
    conf = confusion_metrics(scored, "prediction", "label", ["model"])
    # The part sizes are one row; attach them to every model row.
    out = auc.join(conf, "model").withColumn("_k", F.lit(1)).join(F.broadcast(counts.withColumn("_k", F.lit(1))), "_k")
    return out.select(
        "model", "n_train", "n_test", "auc", "precision", "recall", "f1", "tp", "fp", "fn", "tn"
    )


def cross_validate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated AUC of the logistic model on the training part."""
    data = build_model_data(spark, data_dir, "cv")
    rows = with_folds(data.train)
    preds = fold_predictions(rows, lambda: logistic_estimator(), [{}], folds=5, parallelism=5)
    metrics = fold_metrics(preds, [])
    sizes = rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n_eval"))
    # Five rows, one per fold: the total over them is the training part's size.
    total = F.sum("n_eval").over(Window.partitionBy())
    return sizes.join(metrics.select("fold", "auc"), "fold", "left").select(
        F.col("fold").cast("int"), (total - F.col("n_eval")).alias("n_fit"), "n_eval", "auc"
    )


TUNING_GRID = grid(max_depth=[2, 4, 6], max_bins=[20, 60], max_iter=[10, 20])


def _boosted(max_depth: int, max_bins: int, max_iter: int):
    return boosted_estimator(max_iter=max_iter, max_depth=max_depth, max_bins=max_bins, step_size=0.1, seed=7)


def _tuning_fold_table(data: ModelData, parallelism: int = 8) -> DataFrame:
    rows = with_folds(data.train)
    preds = boosted_fold_predictions(rows, _boosted, TUNING_GRID, folds=5, parallelism=parallelism)
    preds = write_table(preds, os.path.join(data.store, "fold_predictions"))
    return fold_metrics(preds, ["max_depth", "max_bins", "max_iter"])


def tuning_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per boosted-tree candidate and fold of the grid search."""
    data = build_model_data(spark, data_dir, "tuning")
    m = _tuning_fold_table(data)
    return m.select(
        F.col("max_depth").cast("int"), F.col("max_bins").cast("int"), F.col("max_iter").cast("int"),
        F.col("fold").cast("int"), "n_eval", "auc",
    )


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search by 5-fold AUC on train rows; the best candidate is refitted and tested."""
    data = build_model_data(spark, data_dir, "tuning")
    folds = write_table(_tuning_fold_table(data), os.path.join(data.store, "fold_metrics"))
    means = folds.groupBy("max_depth", "max_bins", "max_iter").agg(F.avg("auc").alias("mean_auc"))
    # Twelve candidate rows: the choice of the best is made on the driver.
    ranked = means.orderBy(F.col("mean_auc").desc_nulls_last(), "max_depth", "max_bins", "max_iter").collect()
    best = ranked[0]
    model = fit(_boosted(best["max_depth"], best["max_bins"], best["max_iter"]), data.train)
    test_auc = auc_of(score(model, data.test, ["user_id", "label"])).first()["auc"]
    rows = [
        (int(r["max_depth"]), int(r["max_bins"]), int(r["max_iter"]), r["mean_auc"], i == 0,
         test_auc if i == 0 else None)
        for i, r in enumerate(ranked)
    ]
    return spark.createDataFrame(
        rows, "max_depth int, max_bins int, max_iter int, mean_auc double, is_best boolean, test_auc double"
    )


def score_without_label(
    model, encoding: CategoryEncoding, profile: DataFrame, keyed: DataFrame, labels: DataFrame, store: str
) -> DataFrame:
    """``(user_id, score, prediction)`` of users with both current feature rows, complete, and no current label."""
    candidates = profile.join(keyed, "user_id").join(labels.select("user_id"), "user_id", "left_anti")
    usable = encoding.known(candidates.where(complete_rows(candidates))).select("user_id", feature_vector(encoding).alias("features"))
    return score(model, write_vectors(usable, os.path.join(store, "unlabelled_input")), ["user_id"])


def score_unlabelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic scores of users with current features but no current label; written."""
    data = build_model_data(spark, data_dir, "unlabelled")
    model = fit(logistic_estimator(), data.train)
    current = (P.current_values(spark, data_dir, s) for s in ("profile", "keyed", "label"))
    scored = score_without_label(model, data.encoding, *current, data.store)
    return write_table(scored, os.path.join(data.store, "unlabelled_scores"))


def score_by_roles(rows: DataFrame, key: str, label: str, categorical: list[str], numeric: list[str]) -> DataFrame:
    """``(<key>, <label>, score, prediction)`` of the test part under a logistic fit on the train part.

    Columns are named by role as in ``prepare_input_by_roles``. A category may
    have any number of values; each has a coefficient of its own.
    """
    parts = vectors_by_roles(rows, key, label, categorical, numeric).withColumnRenamed(label, "label")
    model = fit(logistic_estimator(), parts.where(F.col("part") == "train"))
    return score(model, parts.where(F.col("part") == "test"), [key, "label"]).withColumnRenamed("label", label)
