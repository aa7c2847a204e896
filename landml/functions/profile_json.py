"""Typed reading of one JSON profile object per line.

A line is parsed once into ``map<string, variant>``. The variant keeps the JSON
kind of every value (string, integer, decimal, NaN double, boolean, null), so
the typing rules below are plain column expressions evaluated in the JVM.
Malformed or truncated lines, and lines that are not one JSON object, give a
null map.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landml.functions.text import col_, double_to_bigint_trunc, text_to_double

# Profile export fields in output order, with their intended types.
PROFILE_FIELDS = [
    ("user_id", "string"),
    ("feature_1", "double"),
    ("feature_2", "string"),
    ("feature_3", "double"),
    ("feature_4", "double"),
    ("feature_5", "double"),
    ("feature_6", "bigint"),
    ("feature_7", "double"),
    ("feature_8", "double"),
]
PROFILE_FEATURES = [name for name, _ in PROFILE_FIELDS if name != "user_id"]

_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}
_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def json_object_map(value: str | Column) -> Column:
    """Parse text holding one JSON object into ``map<string, variant>``, else null."""
    return _one_object(value, "map<string, variant>")


def json_fields_struct(value: str | Column, names: list[str]) -> Column:
    """Parse text holding one JSON object into a struct of ``variant`` fields, else null.

    Only the named fields are kept, each with its JSON kind.
    """
    return _one_object(value, "struct<" + ", ".join(f"`{n}`: variant" for n in names) + ">")


def _one_object(value: str | Column, schema: str) -> Column:
    """The only object in the text, or null.

    The parser reads a lone object up to its end and ignores what follows. As
    an array, the text must be well-formed as a whole and hold one element.
    White space around the object is allowed; infinite numbers are not JSON.
    """
    v = col_(value)
    whole = v.rlike(r"(?s)\A\s*\{.*\}\s*\z")
    objects = F.from_json(F.concat(F.lit("["), v, F.lit("]")), f"array<{schema}>", _JSON_OPTIONS)
    outside_strings = F.regexp_replace(v, r'"(?:[^"\\]|\\.)*+"', "")
    infinite = (v.contains("Infinity") | v.contains("INF")) & outside_strings.rlike("Infinity|INF")
    # Named inside a lambda, the parsed text is used twice but computed once.
    only = F.transform(F.array(F.when(whole & ~infinite, objects)), lambda o: F.when(F.size(o) == 1, o[0]))
    return only[0]


def variant_type(v: Column) -> Column:
    """Spark's type name of a variant value (null when the field is absent).

    Compute it once per value in its own projection and pass it to the typing
    helpers; it is the costly part of typing a field.
    """
    return F.schema_of_variant(v)


def kind_of_type(t: Column) -> Column:
    """Kind of a JSON value from its variant type name: string, integer, number, boolean, null, object, array."""
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t == "STRING", "string")
        .when(t.isin(*_INTEGER_KINDS), "integer")
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), "number")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("other")
    )


def as_double(v: Column, kind: Column) -> Column:
    """A JSON number as double (NaN kept); a JSON string read as a decimal number."""
    return F.when(kind.isin("integer", "number"), F.try_variant_get(v, "$", "double")).when(
        kind == "string", text_to_double(F.try_variant_get(v, "$", "string"))
    )


def as_text(v: Column, kind: Column) -> Column:
    """A JSON string exactly as written; a JSON number as its digits; else null."""
    return F.when(kind.isin("string", "integer", "number"), F.try_variant_get(v, "$", "string"))


def as_string_only(v: Column, kind: Column) -> Column:
    """A JSON string exactly as written; any other kind gives null."""
    return F.when(kind == "string", F.try_variant_get(v, "$", "string"))


def typed_value(v: Column, kind: Column, name: str, dtype: str) -> Column:
    """Typed value of one JSON field (a variant and its kind) by the profile export's rules."""
    if name == "user_id":
        return as_text(v, kind)
    if dtype == "string":
        return as_string_only(v, kind)
    if dtype == "bigint":
        return double_to_bigint_trunc(as_double(v, kind))
    return as_double(v, kind)


def typed_object(value: str | Column, fields: list[tuple[str, str]]) -> Column:
    """Parse text holding one JSON object into a struct of typed fields, else null.

    The fields are typed inside lambdas: written out side by side, they make a
    generated method that is too long for Java to compile.
    """

    def typed(v: Column, name: str, dtype: str) -> Column:
        return F.transform(F.array(variant_type(v)), lambda t: typed_value(v, kind_of_type(t), name, dtype))[0]

    def record(m: Column) -> Column:
        return F.when(m.isNotNull(), F.struct(*(typed(m[n], n, t).alias(n) for n, t in fields)))

    return F.transform(F.array(json_fields_struct(value, [n for n, _ in fields])), record)[0]


def plain_object(value: str | Column, fields: list[tuple[str, str]]) -> Column:
    """Read a plain line straight into its fields, without the costly look at the kind of each value.

    A line is plain if it is a flat object without escapes, its text fields
    hold JSON strings and the others do not. For other lines, the result is
    null or its ``_bad`` is not; these need ``typed_object``.
    """
    v = col_(value)
    texts, numbers = ("|".join(rf"\Q{n}\E" for n, t in fields if (t == "string") == text) or r"\b\B" for text in (True, False))
    string, other = r'"[^"\\]*+"', r'[^"\\,{}\[]*+'
    pairs = [
        rf'"(?:{texts})"\s*+:\s*+(?:{string}|null)',
        rf'"(?:{numbers})"\s*+:{other}',
        rf'"(?!(?:{texts}|{numbers})"){string[1:]}\s*+:\s*+(?:{string}|{other})',
    ]
    plain = v.rlike(rf"\A\s*+\{{(?:\s*+(?:{'|'.join(pairs)})\s*+,?+)*+\}}[ \t\r\n]*+\z")
    schema = ", ".join(f"`{n}` {'string' if t == 'string' else 'double'}" for n, t in fields)
    typed = F.from_json(v, f"{schema}, _bad string", _JSON_OPTIONS | {"columnNameOfCorruptRecord": "_bad"})
    return F.when(plain & ~v.contains("Infinity") & ~v.contains("INF"), typed)


def ordered_texts(value: str | Column, fields: list[tuple[str, str]]) -> Column:
    """Texts of the fields of an object that names them in the given order, found in one pass over the line.

    Fields may be missing or null. The first text is ``}`` if the line is such
    an object, without escapes or further fields; otherwise the texts have no
    meaning, and ``plain_object`` or ``typed_object`` reads the line. Text fields keep their opening
    quote, which tells an empty text from none. Numbers may be in quotes.
    """
    space, number = r"[ \t\r\n]*+", r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
    text = r'(?:("[^"\\\x00-\x1F]*+)"|null)'
    # A negative zero in quotes keeps its sign, which numbers do not.
    either = rf'(?:({number}|NaN)|null|"\x20*+((?!-0){number})?+\x20*+")'
    pairs = [
        rf'(?:"\Q{n}\E"{space}:{space}{text if t == "string" else either}{space}(?:,{space}(?=")|(?=\}})))?+' for n, t in fields
    ]
    pattern = rf"\A{space}\{{{space}{''.join(pairs)}(\}}){space}\z|\A(?s:.*+)\z"
    groups, found = 0, []
    for _, t in fields:
        n = 1 if t == "string" else 2
        found.append("".join(f"${groups + k + 1}" for k in range(n)))
        groups += n
    return F.split(F.regexp_replace(col_(value), pattern, "\x01".join([f"${groups + 1}", *found])), "\x01", -1)


def ordered_object(texts: Column, fields: list[tuple[str, str]], names: list[str]) -> Column:
    """The named fields of ``ordered_texts`` in the form of ``plain_object``."""
    at = {n: (texts[k], t) for k, (n, t) in enumerate(fields, 1)}
    typed = (F.when(x != "", F.substr(x, F.lit(2)) if t == "string" else x.try_cast("double")) for x, t in map(at.get, names))
    return F.struct(*(x.alias(n) for n, x in zip(names, typed, strict=True)), F.lit(None).cast("string").alias("_bad"))


def plain_value(x: Column, dtype: str) -> Column:
    """A field of ``plain_object`` in its intended type; decimals have no negative zero."""
    if dtype == "string":
        return x
    return double_to_bigint_trunc(x) if dtype == "bigint" else x + F.lit(0.0)


def is_present(kind: Column) -> Column:
    """The field is in the object and not JSON null."""
    return kind.isNotNull() & (kind != "null")


def fails_type(v: Column, kind: Column, name: str, dtype: str) -> Column:
    """True when a present field does not convert to its intended type.

    NaN is a number, whatever the type. A key fails only when it is empty text.
    """
    converted = typed_value(v, kind, name, dtype)
    if name == "user_id":
        return is_present(kind) & F.coalesce(converted == "", F.lit(False))
    return is_present(kind) & converted.isNull() & ~F.coalesce(F.isnan(as_double(v, kind)), F.lit(False))


def with_field_kinds(df, struct_col: str, names: list[str]):
    """Add ``_k_<name>``, the JSON kind of each named field of a parsed struct, in two projections."""
    df = df.withColumns({f"_t_{n}": variant_type(F.col(struct_col)[n]) for n in names})
    return df.withColumns({f"_k_{n}": kind_of_type(F.col(f"_t_{n}")) for n in names}).drop(
        *[f"_t_{n}" for n in names]
    )
