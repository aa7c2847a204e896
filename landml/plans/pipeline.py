"""Shared building blocks from raw landing tables to the merged modelling table.

The merged table only needs each user's newest usable line, and repeated
deliveries do not change a newest line, so that path parses the stored rows
directly and aggregates per user once (one shuffle, combined map-side). Jobs
that count lines first collapse repeated deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landml.functions.profile_json import PROFILE_FEATURES
from landml.operators.ingest import ingest_rows
from landml.operators.joins import join_on_key
from landml.operators.parsing import classify_lines
from landml.operators.upsert import current_by_key
from landml.sources.landing import SOURCES, one_per_line, read_lines

FEATURES_BY_SOURCE = {"profile": PROFILE_FEATURES, "keyed": ["feature_9", "feature_10"], "label": ["label"]}
MERGED_COLUMNS = ["user_id"] + [f"feature_{i}" for i in range(1, 11)] + ["label"]


def classified(
    spark: SparkSession, data_dir: str, source: str, distinct: bool = True, columns: list[str] | None = None
) -> DataFrame:
    """Classified lines of one export: distinct lines (with ``n_copies``), or stored rows.

    With ``columns``, only those columns (and the line key) cross the
    de-duplication shuffle.
    """
    cls = classify_lines(read_lines(spark, data_dir, source), source)
    if columns is not None:
        cls = cls.select(*dict.fromkeys(["file_name", "line_no", *columns]))
    return one_per_line(cls, count_copies=True) if distinct else cls


def classified_all(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Distinct classified lines of all three exports with the given columns (``n_copies`` allowed)."""
    wanted = [c for c in columns if c != "n_copies"]
    frames = [classified(spark, data_dir, s, columns=wanted).select(*columns) for s in SOURCES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ingested(spark: SparkSession, data_dir: str, source: str, distinct: bool = True) -> DataFrame:
    """Typed usable lines of one export; validity depends only on the line, so filter first."""
    rows = ingest_rows(classify_lines(read_lines(spark, data_dir, source), source), source)
    return one_per_line(rows) if distinct else rows


def current(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Current row per user of one export, with ``n_versions`` (distinct lines)."""
    return current_by_key(ingested(spark, data_dir, source), FEATURES_BY_SOURCE[source])


def current_values(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Current values per user, without line counts: no de-duplication pass needed."""
    cur = current_by_key(ingested(spark, data_dir, source, distinct=False), FEATURES_BY_SOURCE[source])
    return cur.select("user_id", *FEATURES_BY_SOURCE[source])


def merge_current(profile: DataFrame, keyed: DataFrame, label: DataFrame) -> DataFrame:
    """Inner join of the three current tables on the exact user_id (one row per user each)."""
    merged = join_on_key(join_on_key(profile, keyed, "user_id"), label, "user_id")
    return merged.select(*MERGED_COLUMNS)


def merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table: one row per user present in all three current sets."""
    return merge_current(*(current_values(spark, data_dir, s) for s in SOURCES))
