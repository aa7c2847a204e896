"""Which record was a key's current one, and when.

Records arrive in any order, and the newest one by its own date wins. A table
of the current records alone cannot say what was known last month. A history
keeps every record that was ever current with the days on which it was, so the
state as of any day is a filter.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landml.functions.text import utc_date
from landml.operators.upsert import VERSION_ORDER


def history(rows: DataFrame, values: list[str], key: str = "user_id", order: list[str] = VERSION_ORDER) -> DataFrame:
    """``(<key>, since, until, file_name, line_no, <values>)``: each record that was current at the end of some UTC day.

    It was so from the end of day ``since`` until another took over on day
    ``until``, or to this day if that is null. ``rows`` need ``arrived_at`` and
    may hold copies. The records of a day are reduced to the newest one before
    they are moved, so a key has at most one row per day, however frequent it is.
    """
    payload = list(dict.fromkeys([*order, *values]))
    newest = F.max_by(F.struct(*payload), F.struct(*order))
    daily = rows.where(F.col(key).isNotNull()).groupBy(key, utc_date("arrived_at").alias("since")).agg(newest.alias("_w"))
    rank = F.struct(*(F.col("_w")[c].alias(c) for c in order))
    by_day = Window.partitionBy(key).orderBy("since")
    before = F.max(rank).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    took_over = daily.withColumns({"_rank": rank, "_before": before}).where(F.col("_before").isNull() | (F.col("_rank") > F.col("_before")))
    until = F.lead("since").over(by_day).alias("until")
    kept = dict.fromkeys(["file_name", "line_no", *values])
    return took_over.select(key, "since", until, *(F.col("_w")[c].alias(c) for c in kept))


def held_on(day: Column) -> Column:
    """Whether a history row was current at the end of ``day``."""
    return (F.col("since") <= day) & (F.col("until").isNull() | (F.col("until") > day))


def as_of(past: DataFrame, day: date) -> DataFrame:
    """The current records when ``day`` began: what arrived on it or later is not known yet."""
    return past.where(held_on(F.date_sub(F.lit(day), 1))).drop("since", "until")
