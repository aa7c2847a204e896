"""Scoring in daily use: a saved model, daily runs, and replays of past months.

All jobs tell what was known at a time from the arrival of each line, so a run
repeated later, with more lines landed, gives the same rows.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landml.functions.text import utc_date
from landml.operators.features import CATEGORICAL_FEATURE, CategoryEncoding, complete_rows, write_vectors
from landml.operators.history import as_of, held_on, history
from landml.operators.metrics import roc_auc
from landml.operators.models import fit, logistic_estimator, score
from landml.plans import pipeline as P
from landml.plans.modelling import build_model_data, feature_vector, score_without_label
from landml.plans.workspace import new_run_dir, write_table
from landml.sources.landing import SOURCES, read_lines


def save_model(model, encoding: CategoryEncoding, path: str) -> None:
    """Save a fitted classifier with the vocabulary that its features need. An existing model is never replaced."""
    PipelineModel([model]).write().save(os.path.join(path, "model"))
    encoding.vocabulary.write.parquet(os.path.join(path, "vocabulary"))


def load_model(spark: SparkSession, path: str) -> tuple:
    """The classifier and encoding that ``save_model`` wrote to ``path``."""
    model = PipelineModel.load(os.path.join(path, "model")).stages[0]
    vocabulary = spark.read.parquet(os.path.join(path, "vocabulary"))
    return model, CategoryEncoding(CATEGORICAL_FEATURE, vocabulary, vocabulary.count())


def histories(spark: SparkSession, data_dir: str, store: str, before: date | None = None) -> dict[str, DataFrame]:
    """The history of every export, from the lines that arrived before the given day; written."""
    out = {}
    for source in SOURCES:
        rows = P.ingested(spark, data_dir, source, distinct=False)
        if before:
            rows = rows.where(utc_date("arrived_at") < F.lit(before))
        out[source] = write_table(history(rows, P.FEATURES_BY_SOURCE[source]), os.path.join(store, f"history_{source}"))
    return out


def merged_as_of(past: dict[str, DataFrame], day: date) -> DataFrame:
    """The merged modelling table as it stood when ``day`` began."""
    return P.merge_current(*(as_of(past[s], day).select("user_id", *P.FEATURES_BY_SOURCE[s]) for s in SOURCES))


def fit_and_save(spark: SparkSession, past: dict[str, DataFrame], day: date, path: str) -> None:
    """Fit the logistic model on what was known when ``day`` began, and save it."""
    merged = write_table(merged_as_of(past, day), os.path.join(path, "merged"))
    data = build_model_data(spark, "", "scoring", merged)
    save_model(fit(logistic_estimator(), data.train), data.encoding, path)


def score_days(spark: SparkSession, past: dict[str, DataFrame], model_path: str, first: date, last: date, out: str) -> DataFrame:
    """Score users whose features arrived or changed on the days from ``first`` to ``last``, with a saved model.

    A day's run knows what had arrived by its end: it takes the users with a
    new current line in either feature export, both feature rows complete, a
    category that the model knows, and no label. Each day is written to its own
    partition of the table ``out``; running a day again replaces that partition.
    """
    model, encoding = load_model(spark, model_path)
    day = F.col("score_date")
    features = {s: past[s].select("user_id", "since", "until", *P.FEATURES_BY_SOURCE[s]) for s in ("profile", "keyed")}
    days = [t.select("user_id", F.col("since").alias("score_date")) for t in features.values()]
    rows = days[0].union(days[1]).where(day.between(F.lit(first), F.lit(last))).distinct()
    for table in features.values():
        # A user has at most one row for each day, so no key grows beyond the number of days.
        rows = rows.join(table, "user_id").where(held_on(day)).drop("since", "until")
    labelled = past["label"].groupBy("user_id").agg(F.min("since").alias("labelled"))
    rows = rows.join(labelled, "user_id", "left").where(F.col("labelled").isNull() | (F.col("labelled") > day))
    usable = encoding.known(rows.where(complete_rows(rows))).select("score_date", "user_id", feature_vector(encoding).alias("features"))
    scored = score(model, write_vectors(usable, os.path.join(new_run_dir(spark, "scoring"), "input")), ["score_date", "user_id"])
    scored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("score_date").parquet(out)
    schema = "user_id string, score double, prediction int, score_date date"
    written = spark.read.schema(schema).parquet(out).where(day.between(F.lit(first), F.lit(last)))
    return written.select("score_date", "user_id", "score", "prediction")


def arrival_days(spark: SparkSession, data_dir: str, sources: list[str]) -> tuple[date | None, date | None]:
    """First and last UTC day on which lines of the exports arrived."""
    days = reduce(DataFrame.unionByName, [read_lines(spark, data_dir, s).select(utc_date("arrived_at").alias("d")) for s in sources])
    return tuple(days.agg(F.min("d"), F.max("d")).first())


def score_daily_arrivals(spark: SparkSession, data_dir: str, start: date = date(2026, 3, 1)) -> DataFrame:
    """Daily scores from ``start`` to the last arrival, by one model fitted on what was known when ``start`` began."""
    store = new_run_dir(spark, "daily")
    past = histories(spark, data_dir, store)
    model = os.path.join(store, "saved")
    fit_and_save(spark, past, start, model)
    last = arrival_days(spark, data_dir, SOURCES)[1]
    return score_days(spark, past, model, start, last, os.path.join(store, "scores"))


def month_starts(after: date, until: date) -> list[date]:
    """First days of months later than ``after``, up to ``until``."""
    found, day = [], (after.replace(day=1) + timedelta(32)).replace(day=1)
    while day <= until:
        found.append(day)
        day = (day + timedelta(32)).replace(day=1)
    return found


def backtest_scores_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well users without a label would have been scored at each month start, by the labels of that month.

    At every cutoff a model is fitted on what was known then, and scores the
    users who had no label yet. Those whose label arrived before the next month
    began are tested against it.
    """
    store = new_run_dir(spark, "backtest")
    past = histories(spark, data_dir, store)
    first, last = arrival_days(spark, data_dir, ["label"])
    cutoffs = month_starts(first, last) if first else []

    def replay(cutoff: date) -> tuple[int, DataFrame | None]:
        folder = os.path.join(store, f"cutoff-{cutoff}")
        known = {s: as_of(past[s], cutoff).select("user_id", *P.FEATURES_BY_SOURCE[s]) for s in SOURCES}
        data = build_model_data(spark, data_dir, "backtest", write_table(P.merge_current(*known.values()), os.path.join(folder, "merged")))
        n_train = data.train.count()
        if not n_train:
            return 0, None
        scored = score_without_label(fit(logistic_estimator(), data.train), data.encoding, *known.values(), folder)
        truth = as_of(past["label"], (cutoff + timedelta(32)).replace(day=1)).select("user_id", "label")
        return n_train, scored.join(truth, "user_id", "left").select(F.lit(cutoff).alias("cutoff"), "score", "label")

    # One replay for each month of the data.
    with ThreadPoolExecutor(max_workers=4) as pool:
        replays = list(pool.map(replay, cutoffs))
    sizes = spark.createDataFrame([(c, n) for c, (n, _) in zip(cutoffs, replays, strict=True)], "cutoff date, n_train bigint")
    frames = [scored for _, scored in replays if scored is not None]
    if not frames:
        none = F.lit(0).cast("bigint")
        return sizes.select("*", none.alias("n_scored"), none.alias("n_tested"), none.alias("n_positive"), F.lit(None).cast("double").alias("auc"))
    scored = write_table(reduce(DataFrame.unionByName, frames), os.path.join(store, "scored"))
    counts = scored.groupBy("cutoff").agg(
        F.count(F.lit(1)).alias("n_scored"), F.count("label").alias("n_tested"), F.count_if(F.col("label") == 1).alias("n_positive")
    )
    auc = roc_auc(scored.where(F.col("label").isNotNull()), groups=["cutoff"]).select("cutoff", "auc")
    out = sizes.join(counts, "cutoff", "left").join(auc, "cutoff", "left").fillna(0, ["n_scored", "n_tested", "n_positive"])
    return out.select("cutoff", "n_train", "n_scored", "n_tested", "n_positive", "auc")
