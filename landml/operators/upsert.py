"""Current state per key: the newest line replaces older ones.

The newest line is the one with the latest ``file_date``, then the greatest
``file_name``, then the greatest ``line_no``. ``max_by`` over that ordering is
a declarative aggregate, so Spark combines it on the map side before the
shuffle: a key holding a third of all rows still sends one partial row per
task, not all its lines. Because ``max_by`` is idempotent and ``n_versions`` is
carried as a sum, merging a state with the same batch twice changes nothing as
long as each line is counted once upstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION_ORDER = ["file_date", "file_name", "line_no"]


def current_by_key(
    rows: DataFrame, value_columns: list[str], key: str = "user_id", order: list[str] = VERSION_ORDER
) -> DataFrame:
    """One row per non-null key with the newest row's values and ``n_versions``.

    ``rows`` must hold one row per distinct line.
    """
    payload = list(dict.fromkeys(["file_name", "line_no"] + list(order) + value_columns))
    winner = F.max_by(F.struct(*payload), F.struct(*order))
    agg = rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        winner.alias("_w"), F.count(F.lit(1)).alias("n_versions")
    )
    keep = list(dict.fromkeys(["file_name", "line_no"] + value_columns))
    return agg.select(key, *[F.col("_w")[c].alias(c) for c in keep], "n_versions")


def merge_current(
    state: DataFrame | None,
    batch_rows: DataFrame,
    value_columns: list[str],
    key: str = "user_id",
    order: list[str] = VERSION_ORDER,
) -> DataFrame:
    """Merge a batch of new distinct lines into an existing current-state table.

    Both inputs must carry the ordering columns. The state's ``n_versions`` and
    the batch's line counts add up; the newest row wins.
    """
    payload = list(dict.fromkeys(["file_name", "line_no"] + list(order) + value_columns))
    batch = batch_rows.where(F.col(key).isNotNull()).select(key, *payload, F.lit(1).cast("bigint").alias("n_versions"))
    both = batch if state is None else batch.unionByName(state.select(key, *payload, "n_versions"))
    agg = both.groupBy(key).agg(
        F.max_by(F.struct(*payload), F.struct(*order)).alias("_w"), F.sum("n_versions").alias("n_versions")
    )
    return agg.select(key, *[F.col("_w")[c].alias(c) for c in payload], F.col("n_versions").cast("bigint"))
