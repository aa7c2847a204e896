"""Streaming ingest, upserts, merge and line quality over landing folders.

Each job reads an export's landing folder (Parquet files of
``file_name, line_no, arrived_at, value``) as a stream, classifies lines with
the same rules as the batch jobs, and runs until the available files are
consumed (``availableNow``). Progress and state live in checkpoints under
``work_dir``; calling a job again with the same ``work_dir`` resumes from its
checkpoint, so new files are processed once and old ones never again.

No watermark is set: lines may arrive weeks late and in any order, and the
newest line is decided by file date, not arrival, so state must not expire
before the input ends. Keep the state store on a scalable provider (RocksDB)
for large key counts.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landml.operators.ingest import quarantine_rows
from landml.operators.parsing import classify_lines
from landml.plans.buckets import merge_buckets
from landml.plans.pipeline import FEATURES_BY_SOURCE, MERGED_COLUMNS
from landml.plans.workspace import read_if_exists
from landml.sources.landing import LINE_COLUMNS
from landml.functions.text import utc_hour
from landml.streaming.changelog import FOLD_EVERY, changelog_writer, latest

LINE_SCHEMA = "file_name string, line_no bigint, arrived_at timestamp, value string"
ORDER = ["file_date", "file_name", "line_no"]


def read_landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lines of one export as a stream over the Parquet files arriving in ``folder``."""
    return spark.readStream.schema(LINE_SCHEMA).parquet(folder).select(*LINE_COLUMNS)


def _keep_changes(table: DataFrame, name: str, work_dir: str, key: list[str], fold_every: int = FOLD_EVERY) -> DataFrame:
    """Write the changes of a streaming aggregation until its input is consumed; returns the maintained table."""
    changes = os.path.join(work_dir, name)
    _run(table.writeStream.outputMode("update").foreachBatch(changelog_writer(changes, key, fold_every)), name, work_dir)
    return latest(table.sparkSession, changes, key, table.schema)


def _run(writer, name: str, work_dir: str) -> None:
    query = (
        writer.option("checkpointLocation", os.path.join(work_dir, "checkpoints", name))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _quarantine(lines: DataFrame, work_dir: str, source: str) -> None:
    """Append each bad line of a landing stream once to the export's quarantine table as it arrives.

    Every stream writes to a folder of its own: a folder's commit log counts
    the batches of one stream, and would skip those of another.
    """
    bad = quarantine_rows(classify_lines(lines, source, features=False)).dropDuplicates(["source", "file_name", "line_no"])
    _run(bad.writeStream.format("parquet").option("path", os.path.join(work_dir, "quarantine", source)).outputMode("append"),
         f"quarantine_{source}", work_dir)


def read_quarantine(spark: SparkSession, work_dir: str, sources: list[str]) -> DataFrame:
    """Bad lines that the streams of these exports have found so far."""
    return reduce(DataFrame.unionByName, [spark.read.parquet(os.path.join(work_dir, "quarantine", s)) for s in sources])


def _current_stream(classified: DataFrame, source: str) -> DataFrame:
    payload = ["file_name", "line_no", *ORDER[:1], *FEATURES_BY_SOURCE[source]]
    payload = list(dict.fromkeys(payload))
    winner = F.max_by(F.struct(*payload), F.struct(*ORDER))
    agg = classified.where("is_valid").groupBy("user_id").agg(winner.alias("_w"))
    return agg.select("user_id", *[F.col("_w")[c].alias(c) for c in payload if c != "file_date"])


def stream_current(spark: SparkSession, landing_dir: str, work_dir: str, source: str, fold_every: int = FOLD_EVERY) -> DataFrame:
    """Keep the current row per user of one export from its landing folder; returns the table.

    Late lines from older files never replace newer ones because the winner is
    chosen by file date, file name and line number, not by arrival.
    """
    lines = read_landing_stream(spark, landing_dir)
    _quarantine(lines, work_dir, source)
    return _keep_changes(_current_stream(classify_lines(lines, source), source), f"current_{source}", work_dir, ["user_id"], fold_every)


def stream_profile_upsert(spark: SparkSession, landing_dir: str, work_dir: str) -> DataFrame:
    """Current profile per user, maintained from the profile landing folder."""
    out = stream_current(spark, landing_dir, work_dir, "profile")
    return out.select("user_id", "file_name", "line_no", *[f"feature_{i}" for i in range(1, 9)])


def stream_label_ingest(spark: SparkSession, landing_dir: str, work_dir: str) -> DataFrame:
    """Current valid label per user, maintained from the label landing folder."""
    return stream_current(spark, landing_dir, work_dir, "label").select("user_id", "label", "file_name", "line_no")


def stream_merge_sources(spark: SparkSession, landing_dirs: dict[str, str], work_dir: str) -> DataFrame:
    """Merged modelling rows kept current as the three exports stream in.

    The three streams are unioned and aggregated once per user: each export's
    newest line is a ``max_by`` restricted to that export's rows. A user's row
    is complete once all three are present; no stream-stream join and no state
    expiry are needed.
    """
    parts = []
    for source, folder in landing_dirs.items():
        cls = classify_lines(read_landing_stream(spark, folder), source).where("is_valid")
        feats = FEATURES_BY_SOURCE[source]
        row = {"user_id": F.col("user_id"), "src": F.lit(source), "ord": F.struct(*ORDER)}
        for s in ("profile", "keyed", "label"):
            cols = FEATURES_BY_SOURCE[s]
            row[s] = F.struct(*[F.col(c) for c in cols]) if s == source else F.lit(None).cast(
                "struct<" + ",".join(f"{c}:{_type(c)}" for c in cols) + ">"
            )
        parts.append(cls.select(*[v.alias(k) for k, v in row.items()]))
        _quarantine(read_landing_stream(spark, folder), work_dir, source)
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    aggs = [F.max_by(F.col(s), F.when(F.col("src") == s, F.col("ord"))).alias(s) for s in ("profile", "keyed", "label")]
    per_user = union.groupBy("user_id").agg(*aggs)
    cur = _keep_changes(per_user, "merged", work_dir, ["user_id"])
    complete = cur.where(F.col("profile").isNotNull() & F.col("keyed").isNotNull() & F.col("label").isNotNull())
    return complete.select(
        "user_id", *[F.col(f"profile.feature_{i}").alias(f"feature_{i}") for i in range(1, 9)],
        F.col("keyed.feature_9").alias("feature_9"), F.col("keyed.feature_10").alias("feature_10"),
        F.col("label.label").alias("label"),
    ).select(*MERGED_COLUMNS)


def _type(c: str) -> str:
    return {"feature_2": "string", "feature_6": "bigint", "label": "int"}.get(c, "double")


def stream_line_quality(spark: SparkSession, landing_dirs: dict[str, str], work_dir: str) -> DataFrame:
    """Valid, invalid and blank distinct lines per export and UTC arrival hour, as a stream."""
    parts = []
    for source, folder in landing_dirs.items():
        cls = classify_lines(read_landing_stream(spark, folder), source, features=False)
        parts.append(cls.select("source", "file_name", "line_no", "arrived_at", "is_blank", "is_valid"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    lines = union.dropDuplicates(["source", "file_name", "line_no"])
    counts = lines.groupBy("source", utc_hour("arrived_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("is_blank").alias("n_blank"), F.count_if("is_valid").alias("n_valid")
    )
    out = _keep_changes(counts, "line_quality", work_dir, ["source", "hour"])
    return out.select("source", "hour", "n_lines", "n_blank", "n_valid",
                      (F.col("n_lines") - F.col("n_blank") - F.col("n_valid")).alias("n_invalid"))


def _with_moves(known: DataFrame | None, lines: DataFrame, batch_id: int) -> DataFrame:
    """Newest label per user, the batch that last moved the user to another class (``moved_in``) and the class left then (``was``)."""
    new = lines.withColumns({"was": F.lit(None).cast("int"), "moved_in": F.lit(None).cast("bigint")})
    both = new if known is None else known.unionByName(new)
    # Known rows, one per user at most, are those that a batch has moved.
    before = F.max(F.when(F.col("moved_in").isNotNull(), F.struct("moved_in", "was", "label")))
    newest = F.max_by(F.struct(*ORDER, "label"), F.struct(*ORDER))
    users = both.groupBy("user_id").agg(newest.alias("_n"), before.alias("_b"))
    moved = F.col("_b").isNull() | (F.col("_b.label") != F.col("_n.label"))
    return users.select(
        "user_id", "_n.*", F.when(moved, F.col("_b.label")).otherwise(F.col("_b.was")).alias("was"),
        F.when(moved, F.lit(batch_id)).otherwise(F.col("_b.moved_in")).cast("bigint").alias("moved_in"),
    )


def stream_class_balance(spark: SparkSession, landing_dir: str, work_dir: str) -> DataFrame:
    """Class balance of the current labels as label lines stream in; a correction moves its user to the other class.

    Each user's newest label is kept in a table of key buckets, of which a
    micro-batch rewrites those of its users. Beside it, a micro-batch writes
    the changes of the class counts: a new label adds to its class, a
    correction also takes from the old one. The balance is a sum over a few
    rows per batch. A batch that runs again after a failure starts from the
    same version of the table and replaces what it wrote.
    """
    lines = read_landing_stream(spark, landing_dir)
    _quarantine(lines, work_dir, "label")
    labels = classify_lines(lines, "label").where("is_valid").select("user_id", *ORDER, "label")
    path = os.path.join(work_dir, "class_moves")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        users = merge_buckets(
            batch, os.path.join(work_dir, "class_of_user"), ["user_id"],
            lambda known, lines: _with_moves(known, lines, batch_id), batch_id + 1, batch_id,
        )
        batch.unpersist()
        joined, left = F.struct("label", F.lit(1).alias("change")), F.struct(F.col("was").alias("label"), F.lit(-1).alias("change"))
        moves = users.where(F.col("moved_in") == batch_id).select(F.inline(F.array(joined, left))).where("label is not null")
        sums = moves.groupBy("label").agg(F.sum("change").alias("change"))
        sums.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    _run(labels.writeStream.foreachBatch(write), "class_moves", work_dir)
    changes = read_if_exists(spark, path, "label int, change bigint")
    if changes is None:
        changes = spark.createDataFrame([], "label int, change bigint")
    counts = changes.groupBy("label").agg(F.sum("change").alias("n_users")).where("n_users > 0")
    # At most one row per class.
    total = F.sum("n_users").over(Window.partitionBy())
    return counts.select("label", "n_users", (F.col("n_users") / total).alias("fraction"))


def stream_snapshots(spark: SparkSession, landing_dirs: dict[str, str], work_dir: str, fold_every: int = FOLD_EVERY) -> DataFrame:
    """Current line of every user and export, from snapshots that the streams fold while they run.

    Columns of the other exports are null.
    """
    frames = []
    for source, folder in landing_dirs.items():
        current = stream_current(spark, folder, work_dir, source, fold_every)
        values = [
            (F.col(c) if c in FEATURES_BY_SOURCE[source] else F.lit(None)).cast(_type(c)).alias(c) for c in MERGED_COLUMNS if c != "user_id"
        ]
        frames.append(current.select(F.lit(source).alias("source"), "user_id", "file_name", "line_no", *values))
    return reduce(DataFrame.unionByName, frames)


def stream_quarantine_counts(spark: SparkSession, landing_dirs: dict[str, str], work_dir: str) -> DataFrame:
    """Distinct bad lines per export and reason, kept up to date while a delivery lands."""
    parts = [quarantine_rows(classify_lines(read_landing_stream(spark, folder), source, features=False)) for source, folder in landing_dirs.items()]
    lines = reduce(DataFrame.unionByName, parts).dropDuplicates(["source", "file_name", "line_no"])
    counts = lines.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n_lines"))
    return _keep_changes(counts, "quarantine_counts", work_dir, ["source", "reason"]).select("source", "reason", "n_lines")
