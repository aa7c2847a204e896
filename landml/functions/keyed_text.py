"""Cutting ``key=value`` feature lines into fields by marker name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landml.functions.text import col_, empty_to_null, strip_ws

# The markers of the key=value export, matched case-sensitively.
KEYED_MARKERS = ["user_id=", "feature_9=", "feature_10="]


def _quote(s: str) -> str:
    return r"\Q" + s + r"\E"


def marker_value(value: str | Column, marker: str, markers: list[str] = KEYED_MARKERS) -> Column:
    """Text after the first occurrence of ``marker`` up to the next marker or the end.

    Surrounding white space is removed; an absent marker or empty field gives null.
    """
    stop = "|".join(_quote(m) for m in markers)
    # Only a first letter of a marker needs a look at what follows it.
    first = "".join(sorted({rf"\x{{{ord(m[0]):x}}}" for m in markers}))
    pattern = rf"(?s){_quote(marker)}((?:[^{first}]++|(?!{stop}).)*+)"
    return empty_to_null(strip_ws(F.regexp_extract(col_(value), pattern, 1)))
