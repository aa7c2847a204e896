"""Parsing of the three exports and classification of every line.

``classify_lines`` gives each distinct line of an export the same shape
(``is_blank``, ``is_valid``, ``reason``, ``file_date``) plus the typed fields
of that export. Ingest, quarantine, validation and quality reports are all
projections or aggregations of it, so the parse rules live in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landml.functions.keyed_text import KEYED_MARKERS, marker_value
from landml.functions.profile_json import PROFILE_FIELDS, ordered_object, ordered_texts, plain_object, plain_value, typed_object
from landml.functions.tab_labels import binary_label, first_field, second_field, tab_fields
from landml.functions.text import file_date, is_blank, text_to_double, text_to_int_trunc

PROFILE_COLUMNS = [name for name, _ in PROFILE_FIELDS]
PROFILE_KEY = [(name, dtype) for name, dtype in PROFILE_FIELDS if name == "user_id"]
KEYED_COLUMNS = ["user_id", "feature_9", "feature_10"]
LABEL_COLUMNS = ["user_id", "label"]
TYPED_COLUMNS = {"profile": PROFILE_COLUMNS, "keyed": KEYED_COLUMNS, "label": LABEL_COLUMNS}


def expand_once(df: DataFrame, derived: dict) -> DataFrame:
    """Add derived columns through a one-row generator so they are computed once per row.

    A filter on a plain projected column is rewritten by the optimizer into the
    column's full expression below the projection, which would repeat an
    expensive parse for every condition and output. Generator outputs cannot be
    pushed through, so the parse runs once and later filters read its result.
    """
    record = F.struct(*[expr.alias(name) for name, expr in derived.items()])
    return df.select(*df.columns, F.inline(F.array(record)))


def nonblank(lines: DataFrame) -> DataFrame:
    return lines.where(~is_blank("value"))


def with_profile_parse(lines: DataFrame, fields: list[tuple[str, str]] = PROFILE_FIELDS) -> DataFrame:
    """Add ``ok``, ``corrupt_record`` and the typed profile fields, or only those given.

    ``ok`` is true when the line is one JSON object; otherwise the typed fields
    are null and ``corrupt_record`` holds the line. Lines with their fields in
    the usual order are cut into texts. Other plain lines are read straight
    into their types, and the rest by the kind of each value.
    """
    value, names = F.col("value"), [n for n, _ in fields]
    df = expand_once(lines, {"_texts": ordered_texts(value, PROFILE_FIELDS)})
    ordered = F.coalesce(F.col("_texts")[0] == "}", F.lit(False))
    # Text fields need no look for plain lines: it saves only the typing of numbers.
    other = F.lit(None) if all(t == "string" for _, t in fields) else plain_object(value, fields)
    df = expand_once(df, {"_plain": F.when(ordered, ordered_object(F.col("_texts"), PROFILE_FIELDS, names)).otherwise(other)})
    plain = F.col("_plain").isNotNull() & F.col("_plain._bad").isNull()
    df = expand_once(df, {"_any": F.when(~plain, typed_object(value, fields))})
    typed = {n: F.when(plain, plain_value(F.col("_plain")[n], t)).otherwise(F.col("_any")[n]) for n, t in fields}
    ok = plain | F.col("_any").isNotNull()
    return df.withColumns({"ok": ok, **typed, "corrupt_record": F.when(~ok, value)}).drop("_texts", "_plain", "_any")


def with_keyed_parse(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``feature_9_text``, ``feature_10_text`` and ``ok``."""
    df = expand_once(
        lines,
        {
            "user_id": marker_value("value", "user_id=", KEYED_MARKERS),
            "feature_9_text": marker_value("value", "feature_9=", KEYED_MARKERS),
            "feature_10_text": marker_value("value", "feature_10=", KEYED_MARKERS),
        },
    )
    return df.withColumn("ok", F.col("user_id").isNotNull())


def with_keyed_key(lines: DataFrame) -> DataFrame:
    """Add ``user_id`` alone, as ``with_keyed_parse`` reads it."""
    return expand_once(lines, {"user_id": marker_value("value", "user_id=", KEYED_MARKERS)})


def with_label_parse(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``label_text``, ``label`` and ``ok``."""
    parts = tab_fields("value")
    df = expand_once(lines.withColumn("_parts", parts), {
        "user_id": first_field(F.col("_parts")), "label_text": second_field(F.col("_parts"))
    })
    df = expand_once(df, {"label": binary_label(F.col("label_text"))})
    return df.withColumn("ok", (F.col("user_id") != "") & F.col("label").isNotNull()).drop("_parts")


def with_keyed_doubles(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "feature_9": text_to_double("feature_9_text"),
            "feature_10": text_to_double("feature_10_text"),
        }
    )


def with_label_int(df: DataFrame) -> DataFrame:
    return df.withColumn("label_int", text_to_int_trunc("label_text"))


def classify_lines(lines: DataFrame, source: str, features: bool = True) -> DataFrame:
    """Classify distinct lines of one export.

    Input: distinct lines ``(file_name, line_no, arrived_at, value, ...)``.
    Output adds ``source``, ``file_date``, ``is_blank``, ``is_valid`` (lands in
    the ingest table), ``reason`` (why a non-blank line is rejected, else null)
    and the export's typed columns. No feature decides about a line, so callers
    that only need its status leave them out with ``features=False``, which
    saves most of the parse.
    """
    blank = is_blank("value")
    df = lines.withColumns({"source": F.lit(source), "file_date": file_date("file_name"), "is_blank": blank})
    if source == "profile":
        df = with_profile_parse(df, PROFILE_FIELDS if features else PROFILE_KEY)
        valid = F.col("ok") & F.col("user_id").isNotNull() & (F.col("user_id") != "")
        reason = F.when(~F.col("ok"), "not_json").when(~valid, "no_user_id")
    elif source == "keyed":
        df = with_keyed_doubles(with_keyed_parse(df)) if features else with_keyed_key(df)
        valid = F.col("user_id").isNotNull()
        reason = F.when(~valid, "no_user_id")
    elif source == "label":
        df = with_label_parse(df)
        valid = F.col("ok")
        reason = (
            F.when(F.col("user_id") == "", "no_user_id")
            .when(F.col("label_text").isNull(), "no_label")
            .when(~valid, "bad_label")
        )
    else:
        raise ValueError(f"unknown source {source!r}")
    return df.withColumns(
        {
            "is_valid": ~F.col("is_blank") & F.coalesce(valid, F.lit(False)),
            "reason": F.when(~F.col("is_blank"), reason),
        }
    )
