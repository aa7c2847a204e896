"""Quality rules for texts whose limits follow from the documents themselves.

A fixed cutoff for word length or symbols fits one language and one kind of
site. Here the usual range of each measure is read from quantile sketches, one
for each language and source. Sketches merge, so those of a language, and of
all documents, cost no further look at the texts; they stand in where a source
or a language has too few documents for limits of its own.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landml.operators.joins import spread_join
from landml.operators.parsing import expand_once
from landml.plans.workspace import new_run_dir, write_table

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Measure -> the least spread that its quartiles count as having.
SPREADS = {"word_length": 0.5, "symbols": 0.05, "repeated_lines": 0.1, "repeated_words": 0.1}
# A value is unusual when it lies this many spreads outside the quartiles.
FENCE = 3
ENOUGH = 100


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _covered(windows: Column) -> Column:
    """Words inside windows whose hash occurs at least twice in ``windows``."""

    def recurring(placed: Column) -> Column:
        def twin(k: Column, x: Column) -> Column:
            return F.coalesce(F.get(placed, k)["h"] == x["h"], F.lit(False))

        return F.array_sort(F.transform(F.filter(placed, lambda x, k: twin(k - 1, x) | twin(k + 1, x)), lambda x: x["i"]))

    def width(at: Column) -> Column:
        steps = F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    covered = bound(bound(placed, recurring), width)
    # Most texts repeat nothing, and need no sorting to show it.
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered)


def _repeat_words(words: Column) -> Column:
    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*(h[i + k] for k in range(WINDOW))))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    found = bound(bound(hashes, windows), _covered)
    return F.when(F.size(words) > WINDOW, found).otherwise(F.lit(0))


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def text_counts(text: Column) -> Column:
    """Words, characters in words, symbols, repeated lines and repeated words of a text, as a struct of bigints."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(line, F.lit(SPACES))) > 0)
    words = F.filter(F.split(text, "[ \t-\r]+"), lambda w: w != "")
    counts = {
        "word_chars": _length_without(text, SPACES),
        "n_symbols": F.length(text) - _length_without(text, SYMBOLS),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
    }
    by_word = bound(words, lambda w: F.struct(F.size(w).alias("n_words"), _repeat_words(w).alias("n_repeat_words")))
    plain = F.struct(*(c.cast("bigint").alias(name) for name, c in counts.items()), by_word.alias("by_word"))
    return bound(plain, lambda c: F.struct(
        *((c["by_word"][n] if n in ("n_words", "n_repeat_words") else c[n]).cast("bigint").alias(n) for n in COUNTS)
    ))


def measured(docs: DataFrame, id_col: str, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """``(doc_id, lang, source, <counts>, base_failed, <measures>)`` of every row; null names count as empty ones."""
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"))),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    counted = expand_once(rows, {"c": text_counts(F.col("text"))}).select("doc_id", "lang", "source", "c.*")
    words = F.greatest("n_words", F.lit(1))
    return counted.withColumns({
        "base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
        "word_length": F.col("word_chars") / words,
        "symbols": F.col("n_symbols") / words,
        "repeated_lines": F.col("n_dup_lines") / words,
        "repeated_words": F.col("n_repeat_words") / words,
    })


def usual_ranges(rows: DataFrame, folder: str, enough: int = ENOUGH) -> DataFrame:
    """``(lang, source, n_usual, <measure>_low, <measure>_high)`` for every language and source in ``rows``.

    Limits of a source with fewer than ``enough`` documents in a language are
    those of the language, or of all documents if these are too few as well.
    """
    sketches = rows.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in SPREADS)
    )
    # A sketch draws at random what it keeps, so it is written once and all limits come from that copy.
    own = write_table(sketches, os.path.join(folder, "sketches"))
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in SPREADS)]

    def limits(table: DataFrame, prefix: str) -> list[Column]:
        found = [F.col("n").alias(f"{prefix}_n")]
        for m, least in SPREADS.items():
            low, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.75))
            reach = FENCE * F.greatest(high - low, F.lit(least))
            found.append(F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(f"{prefix}_{m}"))
        return found

    by_source = own.select("lang", "source", *limits(own, "source"))
    by_lang = own.groupBy("lang").agg(*merged)
    by_lang = by_lang.select("lang", *limits(by_lang, "lang"))
    # One row for all documents.
    overall = own.agg(*merged).where("n > 0")
    overall = overall.select(*limits(overall, "all"))
    joined = by_source.join(by_lang, "lang").join(F.broadcast(overall), F.lit(True))

    def chosen(m: str) -> Column:
        lang = F.when(F.col("lang_n") >= enough, F.col(f"lang_{m}")).otherwise(F.col(f"all_{m}"))
        return F.when(F.col("source_n") >= enough, F.col(f"source_{m}")).otherwise(lang)

    picked = joined.select("lang", "source", F.col("source_n").alias("n_usual"), *(chosen(m).alias(m) for m in SPREADS))
    return picked.select("lang", "source", "n_usual", *(F.col(m)[e].alias(f"{m}_{e}") for m in SPREADS for e in ("low", "high")))


def judged(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    enough: int = ENOUGH,
) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept)``, one row per input row.

    Texts of fewer than 20 words, or with over 30 per cent of their words in
    passages that the text repeats, fail outright. Of the others, those are
    kept whose word length and shares of symbols, repeated lines and repeated
    words lie in the usual range of their language and source.

    Null and empty texts have no words and fail. Null languages and sources
    are one of their own each. Repeated rows are judged alike, an empty table
    gives no rows, and other columns are not read.
    """
    folder = new_run_dir(docs.sparkSession, "text-rules")
    rows = write_table(measured(docs, id_col, text_col, lang_col, source_col), os.path.join(folder, "measured"))
    ranges = write_table(usual_ranges(rows.where(~F.col("base_failed")), folder, enough), os.path.join(folder, "ranges"))
    usual = F.lit(True)
    for m in SPREADS:
        usual &= F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    out = ["doc_id", *COUNTS, "base_failed"]
    group = F.array("lang", "source").alias("group")
    open_ = rows.where(~F.col("base_failed")).select(*out, *SPREADS, group)
    passed = spread_join(open_, ranges.select(group, *(c for c in ranges.columns if c.endswith(("_low", "_high")))), "group", 10_000)
    failed = rows.where("base_failed").select(*out, F.lit(False).alias("kept"))
    return passed.select(*out, usual.alias("kept")).unionByName(failed)


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document, and whether it is kept."""
    return judged(spark.read.parquet(f"{data_dir}/documents.parquet"))
