"""Splitting tab-separated label lines, with no quote handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landml.functions.text import DECIMAL_PATTERN, col_, empty_to_null, strip_ws, text_to_double


def tab_fields(value: str | Column) -> Column:
    """Fields of a line cut at every tab, after dropping one ending carriage return."""
    return F.split(F.regexp_replace(col_(value), r"\r\z", ""), "\t", -1)


def first_field(parts: Column) -> Column:
    return F.element_at(parts, 1)


def second_field(parts: Column) -> Column:
    """The second field, or null when it is absent or empty."""
    return empty_to_null(F.try_element_at(parts, F.lit(2)))


def binary_label(label_text: Column) -> Column:
    """0 or 1 when the stripped text reads as exactly that number, else null."""
    s = strip_ws(label_text)
    d = text_to_double(label_text, allow_nan=False)
    return F.when(s.rlike(DECIMAL_PATTERN) & d.isin(0.0, 1.0), d.cast("int"))
