"""MLlib classifiers on the keyed model input, their scoring and descriptions.

The model input carries ``features`` as an MLlib vector or as ``array<double>``. Every trainer takes an explicit
seed, so a fit does not depend on the process's string hashing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

VECTOR = "_features_vec"
MODEL_NAMES = ["logistic", "tree", "forest", "boosted"]


def as_vectors(df: DataFrame, features: str = "features") -> DataFrame:
    plain = isinstance(df.schema[features].dataType, ArrayType)
    return df.withColumn(VECTOR, array_to_vector(F.col(features)) if plain else F.col(features))


def logistic_estimator(max_iter: int = 10) -> LogisticRegression:
    """Binomial logistic regression: intercept, standardised fitting, no regularisation."""
    return LogisticRegression(
        featuresCol=VECTOR, labelCol="label", maxIter=max_iter, regParam=0.0, elasticNetParam=0.0,
        fitIntercept=True, standardization=True, family="binomial", threshold=0.5,
    )


def tree_estimator(max_depth: int = 3, max_bins: int = 32, seed: int = 7) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol=VECTOR, labelCol="label", maxDepth=max_depth, maxBins=max_bins, impurity="gini", seed=seed
    )


def forest_estimator(num_trees: int = 20, max_depth: int = 5, max_bins: int = 32, seed: int = 7) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=VECTOR, labelCol="label", numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins,
        impurity="gini", bootstrap=True, featureSubsetStrategy="sqrt", seed=seed,
    )


def boosted_estimator(
    max_iter: int = 10, max_depth: int = 5, max_bins: int = 32, step_size: float = 0.1, seed: int = 7
) -> GBTClassifier:
    return GBTClassifier(
        featuresCol=VECTOR, labelCol="label", maxIter=max_iter, maxDepth=max_depth, maxBins=max_bins,
        stepSize=step_size, lossType="logistic", seed=seed,
    )


ESTIMATORS = {
    "logistic": logistic_estimator,
    "tree": tree_estimator,
    "forest": forest_estimator,
    "boosted": boosted_estimator,
}


def fit(estimator, train: DataFrame):
    """Fit an estimator on rows with ``features`` and ``label``."""
    return estimator.fit(as_vectors(train))


def score(model, df: DataFrame, keep: list[str] = ("user_id", "label"), threshold: float = 0.5) -> DataFrame:
    """Kept columns, ``score`` (probability of class 1) and ``prediction`` (score > threshold).

    For a single tree the probability is the leaf's class-1 share, never raw counts.
    """
    out = model.transform(as_vectors(df))
    prob1 = vector_to_array(F.col(model.getProbabilityCol()))[1]
    return out.select(
        *keep,
        prob1.alias("score"),
        (prob1 > F.lit(threshold)).cast("int").alias("prediction"),
    )


def boosted_scores(model, df: DataFrame, rounds: list[int], keep: list[str] = ("user_id", "label")) -> DataFrame:
    """Kept columns, ``rounds`` and ``score``: each row once for each number of first boosting rounds.

    Boosting adds trees to those that stand, so the first rounds of a long fit
    are those of a shorter one, and one fit serves every number of rounds.
    """
    df = as_vectors(df)
    for i, tree in enumerate(model.trees[: max(rounds)]):
        df = tree.setFeaturesCol(VECTOR).setPredictionCol(f"_tree_{i}").transform(df)
    weights = list(model.treeWeights)

    def probability(n: int) -> F.Column:
        margin = sum((F.lit(float(w)) * F.col(f"_tree_{i}") for i, w in enumerate(weights[:n])), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    scored = F.array(*(F.struct(F.lit(n).alias("rounds"), probability(n).alias("score")) for n in rounds))
    return df.select(*keep, F.inline(scored))


def logistic_coefficients(spark: SparkSession, model) -> DataFrame:
    """One row per slot with its coefficient on the original scale, slot -1 the intercept."""
    rows = [(-1, float(model.intercept))] + [(i, float(c)) for i, c in enumerate(model.coefficients.toArray())]
    return spark.createDataFrame(rows, "slot int, coefficient double")


def logistic_history(spark: SparkSession, model) -> DataFrame:
    """Mean training loss per recorded iteration, from 0 (the starting point)."""
    hist = list(model.summary.objectiveHistory)
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(hist)], "iteration int, objective double")


def tree_nodes(spark: SparkSession, model, work_dir: str) -> DataFrame:
    """Nodes of a fitted decision tree in preorder, from the model's saved node table.

    Saved tree data numbers nodes in preorder and keeps per-node class counts,
    so the node list is read back with the DataFrame reader.
    """
    path = os.path.join(work_dir, f"tree-{uuid.uuid4().hex}")
    model.write().save(path)
    nodes = spark.read.parquet(os.path.join(path, "data"))
    rows = nodes.select(
        "id", "leftChild", "rightChild", F.col("split.featureIndex").alias("feature"), "impurityStats"
    ).collect()
    # A tree of depth d has at most 2^(d+1)-1 nodes: bounded by the model's own parameter.
    children = {r["id"]: (r["leftChild"], r["rightChild"]) for r in rows}
    depth = {0: 0}
    for node_id in sorted(children):
        left, right = children[node_id]
        if left >= 0:
            depth[left] = depth[node_id] + 1
            depth[right] = depth[node_id] + 1
    out = []
    for r in sorted(rows, key=lambda r: r["id"]):
        stats = list(r["impurityStats"])
        total = sum(stats)
        leaf = r["leftChild"] < 0
        out.append(
            (
                int(r["id"]),
                depth[r["id"]],
                leaf,
                None if leaf else int(r["feature"]),
                int(round(total)),
                (stats[1] / total) if total > 0 and len(stats) > 1 else None,
            )
        )
    return spark.createDataFrame(out, "node_id int, depth int, is_leaf boolean, split_slot int, n_train bigint, prob_1 double")


def ensemble_trees(spark: SparkSession, model, with_weights: bool = False) -> DataFrame:
    """One row per tree of a forest or boosted model: id, (weight), depth and node count."""
    weights = list(model.treeWeights)
    rows = []
    for i, t in enumerate(model.trees):
        row = (i, float(weights[i]), int(t.depth), int(t.numNodes)) if with_weights else (i, int(t.depth), int(t.numNodes))
        rows.append(row)
    schema = "tree_id int, weight double, depth int, num_nodes int" if with_weights else "tree_id int, depth int, num_nodes int"
    return spark.createDataFrame(rows, schema)
