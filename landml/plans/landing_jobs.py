"""Jobs over the raw exports: parse, ingest with quarantine, upsert, merge, line reports.

Each job takes the session and the folder holding the landing tables and
returns a DataFrame. Jobs that land data write their tables under a fresh
folder in the shared checkpoint location and return the written table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landml.functions.profile_json import PROFILE_FIELDS, json_object_map, kind_of_type, variant_type
from landml.operators.ingest import (
    file_validation,
    ingest_rows,
    late_lines,
    quarantine_rows,
    union_sources,
)
from landml.operators.joins import audit_counts, joined_key_counts, key_counts, spread_join
from landml.operators.parsing import (
    nonblank,
    with_keyed_doubles,
    with_keyed_key,
    with_keyed_parse,
    with_label_int,
    with_label_parse,
    with_profile_parse,
)
from landml.operators.parsing import classify_lines
from landml.operators.upsert import merge_current as merge_state
from landml.plans import pipeline as P
from landml.plans.buckets import last_version, merge_buckets
from landml.plans.workspace import append_new, new_run_dir, read_if_exists, write_table
from landml.sources.landing import (
    LANDING_TABLES,
    LINE_KEY,
    SOURCES,
    distinct_lines,
    one_per_line,
    read_column_specs,
    read_lines,
    table_path,
)
from landml.sources.text_files import read_delivered_files, read_export, write_delivered_files

PROFILE_OUT = ["file_name", "line_no", "ok", "corrupt_record", "user_id"] + [f"feature_{i}" for i in range(1, 9)]


# ---- parsing -------------------------------------------------------------------------------


def read_profile_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank profile line parsed as one JSON object; malformed lines stay visible."""
    lines = nonblank(read_lines(spark, data_dir, "profile"))
    return one_per_line(with_profile_parse(lines).select(*PROFILE_OUT))


def parse_keyed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank key=value line cut into user_id, feature_9 and feature_10 by marker name."""
    lines = nonblank(read_lines(spark, data_dir, "keyed"))
    return one_per_line(with_keyed_parse(lines).select(
        "file_name", "line_no", "ok", "user_id",
        F.col("feature_9_text").alias("feature_9"), F.col("feature_10_text").alias("feature_10"),
    ))


def parse_tab_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank label line split at tabs, flagged when it has no usable 0/1 label."""
    lines = nonblank(read_lines(spark, data_dir, "label"))
    return one_per_line(with_label_parse(lines).select("file_name", "line_no", "ok", "user_id", "label_text", "label"))


def cast_label_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw label text read as a truncated integer; bad text gives null, never an error."""
    return with_label_int(parse_tab_labels(spark, data_dir)).select(
        "file_name", "line_no", "user_id", "label_text", "label_int"
    )


def cast_features_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """feature_9 and feature_10 texts of keyed lines with a user_id, read as doubles."""
    lines = nonblank(read_lines(spark, data_dir, "keyed"))
    parsed = with_keyed_doubles(with_keyed_parse(lines)).where("ok")
    return one_per_line(parsed.select("file_name", "line_no", "user_id", "feature_9", "feature_10"))


def infer_profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type of every top-level field over all JSON profile lines, with presence and null counts.

    A field is bigint when every non-null value is an integer, double when all
    are numbers and some are not integers (or NaN), boolean when all are
    booleans, and string otherwise (any text, mixed kinds, or only nulls).
    """
    lines = nonblank(read_lines(spark, data_dir, "profile"))
    parsed = one_per_line(lines.select("file_name", "line_no", json_object_map(F.col("value")).alias("m")))
    fields = parsed.where(F.col("m").isNotNull()).select(F.explode("m").alias("field", "v"))
    typed = fields.select("field", variant_type(F.col("v")).alias("t"))
    kinds = typed.select("field", kind_of_type(F.col("t")).alias("kind"))
    agg = kinds.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.count_if(F.col("kind") == "null").alias("n_null"),
        F.count_if(F.col("kind") == "string").alias("n_string"),
        F.count_if(F.col("kind") == "integer").alias("n_int"),
        F.count_if(F.col("kind") == "number").alias("n_num"),
        F.count_if(F.col("kind") == "boolean").alias("n_bool"),
    )
    non_null = F.col("n_present") - F.col("n_null")
    inferred = (
        F.when(F.col("n_string") > 0, "string")
        .when(non_null == 0, "string")
        .when(F.col("n_int") == non_null, "bigint")
        .when(F.col("n_int") + F.col("n_num") == non_null, "double")
        .when(F.col("n_bool") == non_null, "boolean")
        .otherwise("string")
    )
    out = agg.select("field", inferred.alias("inferred_type"), "n_present", "n_null")
    corrupt = (
        parsed.where(F.col("m").isNull())
        .agg(F.count(F.lit(1)).alias("n_present"))
        .where(F.col("n_present") > 0)
        .select(F.lit("_corrupt_record").alias("field"), F.lit("string").alias("inferred_type"),
                "n_present", F.lit(0).cast("bigint").alias("n_null"))
    )
    return out.unionByName(corrupt)


# ---- landing: ingest, quarantine, upsert ---------------------------------------------------

INGEST_OUT = {
    "profile": ["file_name", "line_no", "file_date", "arrived_at", "user_id"] + [f"feature_{i}" for i in range(1, 9)],
    "keyed": ["file_name", "line_no", "file_date", "arrived_at", "user_id", "feature_9", "feature_10"],
    "label": ["file_name", "line_no", "file_date", "arrived_at", "user_id", "label"],
}
QUARANTINE_KEY = ["source", "file_name", "line_no"]


def land_source(spark: SparkSession, lines: DataFrame, source: str, store: str, partition: str = "") -> DataFrame:
    """Ingest one export's lines into ``store``: typed table plus quarantine, both idempotent.

    Lines already in the typed table or the quarantine are not written again,
    so rerunning over the same lines writes nothing new. With ``partition``
    (such as ``batch=3``) both tables are written into that sub-folder, and the
    check for lines already written only reads that sub-folder. Returns the
    typed rows written so far (of that partition when given).
    """
    typed = ingest_rows(classify_lines(lines, source), source).select(*INGEST_OUT[source])
    bad = quarantine_rows(classify_lines(lines, source, features=False))
    typed_path = os.path.join(store, f"ingest_{source}", partition) if partition else os.path.join(store, f"ingest_{source}")
    quarantine_path = os.path.join(store, "quarantine", partition) if partition else os.path.join(store, "quarantine")
    append_new(one_per_line(typed), typed_path, LINE_KEY)
    append_new(one_per_line(bad), quarantine_path, QUARANTINE_KEY)
    return spark.read.parquet(typed_path)


def _land(spark: SparkSession, data_dir: str, source: str, store: str | None) -> DataFrame:
    """Land one export; with a ``store`` of an earlier run, only lines that it lacks are written."""
    store = store or new_run_dir(spark, f"ingest-{source}")
    return land_source(spark, read_lines(spark, data_dir, source), source, store)


def ingest_profile_json(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Typed table of usable profile lines (bad lines go to the quarantine)."""
    return _land(spark, data_dir, "profile", store)


def ingest_keyed_features(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Typed table of usable key=value lines (lines without a user_id go to the quarantine)."""
    return _land(spark, data_dir, "keyed", store)


def ingest_tab_labels(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Typed table of valid 0/1 labels (bad label lines go to the quarantine)."""
    return _land(spark, data_dir, "label", store)


def quarantine_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank line of the three exports that cannot be used, with its reason; written once."""
    store = new_run_dir(spark, "quarantine")
    path = os.path.join(store, "quarantine")
    for source in SOURCES:
        cls = classify_lines(read_lines(spark, data_dir, source), source, features=False)
        append_new(one_per_line(quarantine_rows(cls)), path, QUARANTINE_KEY)
    return spark.read.parquet(path).select("source", "file_name", "line_no", "arrived_at", "value", "reason")


CURRENT_OUT = {
    "profile": ["user_id", "file_name", "line_no", "n_versions"] + [f"feature_{i}" for i in range(1, 9)],
    "keyed": ["user_id", "file_name", "line_no", "n_versions", "feature_9", "feature_10"],
    "label": ["user_id", "label", "file_name", "line_no", "n_versions"],
}


def upsert_batch(spark: SparkSession, store: str, source: str, batch_rows: DataFrame, version: int, previous: int) -> DataFrame:
    """Merge newly ingested lines into the current table of ``source``, as a new version of it.

    The newest line of a user wins and line counts add up. Only the buckets of
    the batch's users are rewritten; the previous version stays readable.
    """
    values = P.FEATURES_BY_SOURCE[source]
    return merge_buckets(
        batch_rows.where(F.col("user_id").isNotNull()), os.path.join(store, f"current_{source}"), ["user_id"],
        lambda state, rows: merge_state(state, rows, values), version, previous,
    )


def without_landed(lines: DataFrame, store: str, source: str, earlier: Column) -> DataFrame:
    """The lines that ``store`` does not hold yet, typed or in the quarantine, in the partitions that ``earlier`` selects."""
    for table, mine in ((f"ingest_{source}", F.lit(True)), ("quarantine", F.col("source") == source)):
        landed = read_if_exists(lines.sparkSession, os.path.join(store, table))
        if landed is not None:
            lines = lines.join(landed.where(mine & earlier).select(*LINE_KEY), LINE_KEY, "left_anti")
    return lines


def _upsert(spark: SparkSession, data_dir: str, source: str, store: str | None) -> DataFrame:
    """Merge the lines that ``store`` lacks into its current table; each line counts once, however often the job runs."""
    store = os.path.join(store or new_run_dir(spark, f"upsert-{source}"), "upserts")
    last, _ = last_version(spark, os.path.join(store, f"current_{source}"))
    # Lines of a version that was never completed are landed again with the next one.
    new = without_landed(read_lines(spark, data_dir, source), store, source, F.col("commit") <= last)
    rows = land_source(spark, new, source, store, partition=f"commit={last + 1}")
    return upsert_batch(spark, store, source, rows, last + 1, last).select(*CURRENT_OUT[source])


def upsert_current_profiles(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """One current profile per user: the newest usable line, with its line count."""
    return _upsert(spark, data_dir, "profile", store)


def upsert_current_keyed_features(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """One current feature_9/feature_10 pair per user from the key=value export."""
    return _upsert(spark, data_dir, "keyed", store)


def upsert_current_labels(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """One current valid 0/1 label per user; later corrections replace earlier labels."""
    return _upsert(spark, data_dir, "label", store)


# ---- joins and their audit -----------------------------------------------------------------

AUDIT_COLUMNS = [
    "join_name", "left_rows", "right_rows", "joined_rows", "same_row_count",
    "left_null_keys", "right_null_keys", "left_unmatched_keys", "right_unmatched_keys",
    "left_duplicated_keys", "right_duplicated_keys",
]


def audit_source_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw source joins audited from per-key counts, without building the joins.

    Left of the first join: JSON profile lines; right: all parsed key=value lines.
    The second join takes the first join's output as left and all parsed label lines as right.
    """
    profile, keyed, label = (nonblank(read_lines(spark, data_dir, s)) for s in SOURCES)
    key_field = [(name, dtype) for name, dtype in PROFILE_FIELDS if name == "user_id"]
    parsed = with_profile_parse(profile, key_field).where("ok"), with_keyed_key(keyed), with_label_parse(label)
    pc, kc, lc = _written(spark, "audit", *(key_counts(one_per_line(p.select(*LINE_KEY, "user_id"))) for p in parsed))
    first = audit_counts(pc, kc).withColumn("join_name", F.lit("profile_keyed")).withColumn("_order", F.lit(0))
    second = (
        audit_counts(joined_key_counts(pc, kc), lc)
        .withColumn("join_name", F.lit("profile_keyed_label"))
        .withColumn("_order", F.lit(1))
    )
    both = first.unionByName(second)
    # Two rows: the verdict of both joins compares with the first source's row count.
    n_profile = F.max(F.when(F.col("_order") == 0, F.col("left_rows"))).over(Window.partitionBy())
    return both.withColumn("same_row_count", F.col("joined_rows") == n_profile).select(*AUDIT_COLUMNS)


def merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged modelling table, written with the audit of the raw joins beside it."""
    store = new_run_dir(spark, "merge")
    write_table(audit_source_joins(spark, data_dir), os.path.join(store, "join_audit"))
    return write_table(P.merged(spark, data_dir), os.path.join(store, "merged"))


def merge_exports(spark: SparkSession, profile: str, keyed: str, label: str) -> DataFrame:
    """The merged modelling table from three exports given as text files or folders of them.

    The lines of each export are landed first, then bad lines quarantined, the
    joins audited and the merged table written. Files without a date in their
    name count as equally old: a user's newest line is then the last one of
    the last file by name.
    """
    landed = new_run_dir(spark, "exports")
    for source, path in {"profile": profile, "keyed": keyed, "label": label}.items():
        write_table(read_export(spark, path), table_path(landed, LANDING_TABLES[source]))
    quarantine_invalid_lines(spark, landed)
    return merge_sources(spark, landed)


def select_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged table's key, then the specified modelling columns by ascending ordinal."""
    specs = read_column_specs(spark, data_dir)
    # column_specs is a fixed, small table of column roles; its names drive the projection.
    ordered = [r[0] for r in specs.where(F.col("ordinal").isNotNull()).orderBy("ordinal").select("column_name").collect()]
    return P.merged(spark, data_dir).select("user_id", *ordered)


def _written(spark: SparkSession, job: str, *tables: DataFrame) -> list[DataFrame]:
    """Tables that are read more than once, written first so that each export is parsed once."""
    store = new_run_dir(spark, job)
    return [write_table(t, os.path.join(store, str(k))) for k, t in enumerate(tables)]


def join_features_on_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable profile line paired with every usable key=value line of the same user.

    The pairs of a frequent user, on either side, are spread over many tasks.
    """
    left = P.ingested(spark, data_dir, "profile").select(
        "user_id", F.col("file_name").alias("profile_file_name"),
        F.col("line_no").alias("profile_line_no"), "feature_1",
    )
    right = P.ingested(spark, data_dir, "keyed").select(
        "user_id", F.col("file_name").alias("keyed_file_name"),
        F.col("line_no").alias("keyed_line_no"), "feature_9",
    )
    joined = spread_join(*_written(spark, "features", left, right))
    return joined.select(
        "user_id", "profile_file_name", "profile_line_no", "keyed_file_name", "keyed_line_no", "feature_1", "feature_9"
    )


def merge_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw three-way merge: every triple of usable lines with equal user_id."""
    prof = P.ingested(spark, data_dir, "profile").select(
        "user_id", F.col("file_name").alias("profile_file_name"), F.col("line_no").alias("profile_line_no"),
        *[f"feature_{i}" for i in range(1, 9)],
    )
    keyed = P.ingested(spark, data_dir, "keyed").select(
        "user_id", F.col("file_name").alias("keyed_file_name"), F.col("line_no").alias("keyed_line_no"),
        "feature_9", "feature_10",
    )
    label = P.ingested(spark, data_dir, "label").select(
        "user_id", F.col("file_name").alias("label_file_name"), F.col("line_no").alias("label_line_no"), "label",
    )
    prof, keyed, label = _written(spark, "lines", prof, keyed, label)
    out = spread_join(spread_join(prof, keyed), label)
    return out.select(
        "user_id", "profile_file_name", "profile_line_no", "keyed_file_name", "keyed_line_no",
        "label_file_name", "label_line_no", *[f"feature_{i}" for i in range(1, 11)], "label",
    )


# ---- line-level reports --------------------------------------------------------------------

LINE_STATUS = ["source", "file_name", "line_no", "arrived_at", "file_date", "is_blank", "is_valid", "n_copies"]


def file_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file of every export: rows, repeats, blank, invalid, valid and late lines."""
    return file_validation(P.classified_all(spark, data_dir, LINE_STATUS))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that reached the landing zone on a later UTC day than their file's date."""
    return late_lines(P.classified_all(spark, data_dir, LINE_STATUS))


def dedupe_source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct line of each export with its number of stored copies; written."""
    store = new_run_dir(spark, "dedupe")
    frames = [
        distinct_lines(read_lines(spark, data_dir, s)).withColumn("source", F.lit(s)) for s in SOURCES
    ]
    cols = ["source", "file_name", "line_no", "arrived_at", "value", "n_copies"]
    out = union_sources(frames, cols)
    return write_table(out, os.path.join(store, "distinct_lines"))


def read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each delivered file as text (lines in order) and read it back line by line."""
    store = new_run_dir(spark, "text")
    frames = [
        distinct_lines(read_lines(spark, data_dir, s)).withColumn("source", F.lit(s)) for s in SOURCES
    ]
    lines = union_sources(frames, ["source", "file_name", "line_no", "value"])
    path = os.path.join(store, "files")
    write_delivered_files(lines, path)
    return read_delivered_files(spark, path)
