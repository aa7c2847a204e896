"""Training rows without knowledge from later than their label."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landml.plans import pipeline as P
from landml.plans.workspace import new_run_dir, write_table

LINE = ["file_name", "line_no"]


def values_on_date(lines: DataFrame, dates: DataFrame, values: list[str], date_name: str) -> DataFrame:
    """``(user_id, <date_name>, <values>)``: each user's newest line dated on or before the user's ``label_date``.

    ``dates`` holds ``(user_id, label_date)``, one row per user. Lines of a user
    and date are reduced to the last one before they are joined, so a frequent
    user brings one row per date. ``date_name`` is the date of the line found.
    """
    daily = lines.groupBy("user_id", "file_date").agg(F.max_by(F.struct(*LINE, *values), F.struct(*LINE)).alias("_w"))
    known = daily.join(dates, "user_id").where(F.col("file_date") <= F.col("label_date"))
    newest = known.groupBy("user_id").agg(F.max_by(F.struct("file_date", "_w"), "file_date").alias("_r"))
    return newest.select("user_id", F.col("_r.file_date").alias(date_name), *(F.col("_r._w")[c].alias(c) for c in values))


def training_set_as_of_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled user's features as they stood on the date of the label; written.

    A user's current label counts, with the date of its file. Lines dated later
    are as good as unknown, so an update that followed the label, or came from
    it, cannot leak into training. Users without both feature rows by then are
    left out.
    """
    store = new_run_dir(spark, "as-of-label")
    newest = F.max_by(F.struct("label", "file_date"), F.struct("file_date", *LINE)).alias("_w")
    labels = P.ingested(spark, data_dir, "label", distinct=False).groupBy("user_id").agg(newest)
    labels = write_table(labels.select("user_id", "_w.label", F.col("_w.file_date").alias("label_date")), os.path.join(store, "labels"))
    dates = labels.select("user_id", "label_date")
    profile, keyed = (
        values_on_date(P.ingested(spark, data_dir, s, distinct=False), dates, P.FEATURES_BY_SOURCE[s], f"{s}_date") for s in ("profile", "keyed")
    )
    rows = labels.join(profile, "user_id").join(keyed, "user_id")
    features = [c for c in P.MERGED_COLUMNS if c.startswith("feature_")]
    out = rows.select("user_id", "label", "label_date", "profile_date", "keyed_date", *features)
    return write_table(out, os.path.join(store, "training_set"))
