"""Where jobs write their tables, and idempotent writes.

Jobs write under the shared folder named by ``spark.checkpoint.dir`` (the
cluster's checkpoint location), each run in a folder of its own, so a lost
executor never loses a written table and lineage can be cut by reading a
written table back.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; jobs that write need one."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, under the shared root."""
    return os.path.join(shared_root(spark), "landml", f"{job}-{uuid.uuid4().hex[:12]}")


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None if there is no such path; any other error is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table (replacing a previous copy at that path) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_new(df: DataFrame, path: str, key: list[str]) -> None:
    """Append rows whose key is not yet in the table at ``path``.

    Running it again over the same rows appends nothing, so a rerun or a
    retried batch is harmless.
    """
    existing = read_if_exists(df.sparkSession, path)
    new = df if existing is None else df.join(existing.select(*key), key, "left_anti")
    new.write.mode("append").parquet(path)
