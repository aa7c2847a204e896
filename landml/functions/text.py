"""Text and number handling for raw landing lines.

All helpers return Spark ``Column`` expressions so that they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as written by people and exporters: optional sign, digits
# with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading or trailing white space, carriage returns and tabs included.
_EDGE_SPACE = r"^\s+|\s+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, CR, LF)."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def is_blank(c: str | Column) -> Column:
    """True when the text is empty or white space only (null counts as blank)."""
    return F.coalesce(col_(c).rlike(r"^\s*$"), F.lit(True))


def empty_to_null(c: str | Column) -> Column:
    x = col_(c)
    return F.when(x == "", F.lit(None).cast("string")).otherwise(x)


def text_to_double(c: str | Column, allow_nan: bool = True) -> Column:
    """Read text as a decimal number after stripping white space.

    Anything that is not a plain decimal number gives null; with ``allow_nan``
    the word NaN (any case) gives NaN. Never fails under ANSI mode.
    """
    x, s = col_(c), strip_ws(c)
    # Most text has no outer white space and needs no stripping.
    out = F.when(x.rlike(DECIMAL_PATTERN), x.try_cast("double")).when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    if allow_nan:
        out = out.when(s.rlike(r"\A[nN][aA][nN]\z"), F.lit(float("nan")))
    return out


def text_to_int_trunc(c: str | Column) -> Column:
    """Read text as a decimal number and truncate toward zero to an int."""
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double").try_cast("int"))


def double_to_bigint_trunc(c: str | Column) -> Column:
    """Truncate a double toward zero; NaN and out-of-range values give null."""
    return col_(c).try_cast("bigint")


def file_date(file_name: str | Column = "file_name") -> Column:
    """Business date of a delivered file: the YYYY-MM-DD segment of its path."""
    # On text of this shape, a cast gives the same dates as a date pattern, many times faster.
    return F.regexp_extract(col_(file_name), r"(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)", 2).try_cast("date")


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Timestamp truncated to the hour in UTC, whatever the session time zone."""
    micros = F.unix_micros(col_(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def is_late(arrived_at: str | Column, fdate: str | Column) -> Column:
    """True when a line arrived at or after 00:00 UTC of the day after its file date."""
    return utc_date(arrived_at) > col_(fdate)


def delay_days(arrived_at: str | Column, fdate: str | Column) -> Column:
    """Whole days from the file date to the UTC arrival date."""
    return F.datediff(utc_date(arrived_at), col_(fdate))


def hash_bucket(key: str | Column, salt: str, modulus: int) -> Column:
    """Stable bucket of a key: first 8 hex digits of md5(salt || key) mod ``modulus``.

    Depends only on the key, so it is the same on every partitioning and engine.
    """
    hex8 = F.substring(F.md5(F.concat(F.lit(salt), col_(key))), 1, 8)
    return (F.conv(hex8, 16, 10).cast("bigint") % F.lit(modulus)).cast("int")


def plain_user_id(user_id: str | Column) -> Column:
    """What all spellings of a user's key have in common: no outer spaces or quotes, lower case, and a ``u`` before bare digits."""
    plain = F.translate(F.btrim(col_(user_id), F.lit(' "')), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(plain.rlike(r"\A[0-9]+\z"), F.concat(F.lit("u"), plain)).otherwise(plain)


def is_nan_value(c: Column, dtype: str) -> Column:
    """NaN test by column type: doubles and floats directly, text when it reads as NaN."""
    if dtype in ("double", "float"):
        return F.coalesce(F.isnan(c), F.lit(False))
    if dtype == "string":
        return F.coalesce(F.lower(strip_ws(c)) == "nan", F.lit(False))
    return F.lit(False)
