"""Quality filter by importance resampling against a sample of good documents.

Two generative models over hashed n-grams are estimated: one from documents
labelled as good (the target), one from all documents (the raw text). The
ratio of the two probabilities of a text is its importance weight. Documents
are then drawn without replacement by Gumbel top-k: every document's log
weight gets Gumbel noise, and the k greatest stay.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landml.llm.packed_text import PackedText
from landml.llm.rows import free_name, text_slices
from landml.plans.workspace import new_run_dir, write_table

BUCKETS = 1 << 14
# After the hashed byte trigrams: a word that follows another, one that repeats it, and one that repeats the word before that.
FEATURES = BUCKETS + 3


def _features(text: PackedText) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hashed trigram that starts at each byte, and each word's repetition feature with its text."""
    d = text.data.astype(np.uint32)
    gram = d * np.uint32(0x9E3779B1)
    gram[:-1] += d[1:] * np.uint32(0x85EBCA77)
    gram[:-2] += d[2:] * np.uint32(0xC2B2AE3D)
    gram = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(18)
    _, word, of = text.words()
    again = np.full(len(word), BUCKETS)
    for back in (2, 1):
        same = (word[back:] == word[:-back]) & (of[back:] == of[:-back])
        again[back:][same] = BUCKETS + 3 - back
    inside = np.zeros(len(d) + 1, np.int8)
    np.add.at(inside, text.start, 1)
    np.add.at(inside, text.end, -1)
    return gram, np.cumsum(inside[:-1]) > 0, again, of


def feature_counts(docs: DataFrame) -> DataFrame:
    """``(feature, raw, target)`` over all rows ``(text, target)``: how often each feature occurs in all and in target texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, FEATURES), np.int64)
        for part in text_slices(batches, 1 << 20):
            flags = np.array(part.column(1).to_pylist(), bool)
            texts = part.column(0).to_pylist()
            for k, chosen in enumerate((texts, [t for t, f in zip(texts, flags, strict=True) if f])):
                if chosen:
                    gram, inside, again, _ = _features(PackedText(chosen))
                    total[k] += np.bincount(gram[inside], minlength=FEATURES) + np.bincount(again, minlength=FEATURES)
        seen = np.flatnonzero(total[0])
        yield pa.record_batch([pa.array(seen), *(pa.array(t[seen]) for t in total)], names=["feature", "raw", "target"])

    parts = docs.select("text", "target").mapInArrow(counted, "feature bigint, raw bigint, target bigint")
    return parts.groupBy("feature").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """The log of target over raw probability of each feature, from ``(2, FEATURES)`` counts, smoothed towards the raw text."""
    raw, target = counts.astype(float) + [[0.5], [0]]
    out = np.zeros(FEATURES)
    for part in (slice(BUCKETS), slice(BUCKETS, FEATURES)):
        p = raw[part] / raw[part].sum()
        prior = min(100.0, target[part].sum() + 1)
        out[part] = np.log((target[part] + prior * p) / (target[part].sum() + prior) / p)
    return out


def tolerant(ratios: np.ndarray, counts: np.ndarray, target_docs: int) -> np.ndarray:
    """The log ratios with the benefit of the doubt, to estimate how many documents are good.

    The target sample draws whole documents, so its mix of languages and
    topics is off by chance, the more the fewer they are. Over a long text
    that error adds up, so features that the sample has are raised by it.
    """
    return ratios + 5 / np.sqrt(max(target_docs, 1)) * (counts[1] > 0)


class QualityModel:
    """The fitted ratio model: the log ratio of each feature, the same with the benefit of the doubt, and the share of good rows among labelled ones."""

    def __init__(self, ratios: np.ndarray, doubtful: np.ndarray, share: float):
        self.ratios, self.doubtful, self.share = ratios, doubtful, share

    def scores(self, text: Column) -> Column:
        """``(log_ratio, chance)``: how much likelier a text is under the target model than under the raw one, and the chance that it is good."""
        ratios, doubtful, prior = self.ratios, self.doubtful, float(np.log(self.share))

        def totals(weights: np.ndarray, packed: PackedText, features: tuple) -> np.ndarray:
            gram, inside, again, of = features
            sums = np.r_[0, np.cumsum(weights[gram] * inside)]
            return sums[packed.end] - sums[packed.start] + np.bincount(of, weights[again], len(packed.end))

        def scored(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for series in texts:
                values, out, start = series.tolist(), [np.zeros((2, 0))], 0
                while start < len(values):
                    end, size = start, 0
                    while end < len(values) and (end == start or size < 1 << 20):
                        size += len(values[end] or "")
                        end += 1
                    packed = PackedText(values[start:end])
                    features = _features(packed)
                    out.append(np.stack([totals(w, packed, features) for w in (ratios, doubtful)]))
                    start = end
                ratio, kind = np.concatenate(out, axis=1)
                yield pd.DataFrame({"log_ratio": ratio, "chance": np.exp(np.minimum(0, kind + prior))})

        return F.pandas_udf(scored, "log_ratio double, chance double")(text.cast("string"))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_target: int = 20_000) -> QualityModel:
    """Fit on all documents and at most ``max_target`` good ones, those with the smallest hash of their id.

    ``labels`` holds ``(doc_id, quality)`` with 1 for good. Rows without an id
    or a label teach nothing; an id that is labelled twice counts as its
    greater label. Without any good label every document weighs the same.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    n, good = known.agg(F.count(F.lit(1)), F.coalesce(F.sum((F.col("quality") == 1).cast("long")), F.lit(0))).first()
    target = known.where("quality = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_target)
    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    flagged = picked.join(F.broadcast(target.select("doc_id", F.lit(True).alias("target"))), "doc_id", "left")
    counts = np.zeros((2, FEATURES), np.int64)
    for feature, raw, hits in feature_counts(flagged.select("text", F.coalesce("target", F.lit(False)).alias("target"))).collect():
        counts[:, feature] = raw, hits
    ratios = log_ratios(counts)
    return QualityModel(ratios, tolerant(ratios, counts, min(good, max_target)), good / n if good else 1.0)


def gumbel_key(log_weight: Column, *identity: Column, seed: int = 0) -> Column:
    """The log weight plus Gumbel noise that depends only on the row's identity, so that a rerun draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*identity, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return log_weight - F.log(-F.log(uniform))


def kth_greatest(keys: DataFrame, k: int, bins: int = 4096, few: int = 10_000) -> float:
    """The exact ``k``-th greatest value of the only column, by narrowing a histogram; minus infinity if there are fewer."""
    keys = keys.toDF("key")
    low, high, n = keys.agg(F.min("key"), F.max("key"), F.count("key")).first()
    if k >= n:
        return -np.inf
    if k < 1:
        return np.inf
    while n > few and low < high:
        width = (high - low) / bins
        place = F.least(F.floor((F.col("key") - low) / width), F.lit(bins - 1))
        inside = keys.where(F.col("key").between(low, high)).groupBy(place.alias("bin"))
        found = inside.agg(F.count("key").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        for _, n, low, high in sorted(found.collect(), reverse=True):
            if k <= n:
                break
            k -= n
    rest = keys.where(F.col("key").between(low, high)).orderBy(F.desc("key")).limit(k if low < high else 1)
    return min(r.key for r in rest.collect())


def resample(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: int | None = None,
    seed: int = 0,
    carry: list[str] | None = None,
) -> tuple[DataFrame, Column]:
    """The documents with their ``log_ratio`` and ``key`` under free names, and the condition that a row is drawn.

    ``keep`` is the number to draw, those of the greatest ratios first but for
    the noise; by default the expected number of good documents, the sum of all
    chances. Null and empty texts have a log ratio of 0. Equal rows share their
    noise and stay or go together. The result is written, so that each text is
    scored once; it holds the columns ``carry``, by default all.
    """
    model = fit_quality(docs, labels, id_col, text_col)
    ratio, key, chance, scores = (free_name(docs, n) for n in ("log_ratio", "key", "chance", "scores"))
    scored = docs.withColumn(scores, model.scores(F.col(text_col)))
    scored = scored.withColumns({ratio: F.col(scores)["log_ratio"], chance: F.col(scores)["chance"]})
    scored = scored.withColumn(key, gumbel_key(F.col(ratio), F.col(id_col), F.col(text_col), seed=seed))
    folder = new_run_dir(docs.sparkSession, "quality")
    scored = write_table(scored.select(*(docs.columns if carry is None else carry), ratio, key, chance), os.path.join(folder, "scored"))
    k = round(scored.agg(F.sum(chance)).first()[0] or 0) if keep is None else keep
    return scored.drop(chance), F.col(key) >= kth_greatest(scored.select(key), k)


def keep_good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The drawn documents, with their own columns only."""
    scored, drawn = resample(docs, labels, id_col, text_col)
    return scored.where(drawn).select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document and whether the resampling keeps it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored, drawn = resample(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), carry=["doc_id"])
    return scored.select("doc_id", "log_ratio", "key", drawn.alias("kept"))
