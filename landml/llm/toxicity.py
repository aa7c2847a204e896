"""Toxicity scores from the labelled documents that resemble a text most.

Texts are compared by the cosine of their TF-IDF vectors over word stems.
Stems that toxic examples use more often than chance allows weigh more than
others. Labelled examples lie in an inverted index: for each term, the
examples that hold it, in blocks with the greatest weight of each block. A
query adds up what a block can give at most and looks only into blocks that
can still beat the nearest examples found so far, so the cosines are exact.
The nearest examples vote, closer ones with more weight.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landml.llm.rows import text_slices

WORDS = re.compile(r"[^\W\d_]+").findall
STEM = itemgetter(slice(5))
# A stem counts again as a term of its own when it recurs so often, in total and per word.
LEVELS = ((1, 0.0), (2, 0.002), (3, 0.004), (4, 0.008))
# Terms that more than this share of the examples hold are stop words, unless they tell toxic texts from others.
COMMON = 0.05
# How much more a term weighs that toxic examples use more often than chance allows.
TELLING = 10.0
BLOCK = 512
Term = tuple[str, int]


def text_terms(text: str | None) -> list[Term]:
    """The terms of a text, ``(stem, level)``: each stem, and again for each level of recurrence that it reaches."""
    words = WORDS((text or "").lower())
    counts = Counter(map(STEM, words))
    often = [(s, c) for s, c in counts.items() if c > 1]
    again = [(s, k) for k, (n, rate) in enumerate(LEVELS) if k for s, c in often if c >= max(n, rate * len(words))]
    return [(s, 0) for s in counts] + again


def term_counts(examples: DataFrame) -> DataFrame:
    """``(stem, level, toxic, clean)``: how many examples ``(text, toxic)`` of each class hold a term; the empty stem counts all."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 16 << 20):
            counts = Counter(), Counter()
            for text, toxic in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                counts[toxic].update(text_terms(text))
                counts[toxic]["", 0] += 1
            terms = list(counts[0] | counts[1])
            columns = [*zip(*terms, strict=True), [counts[1][t] for t in terms], [counts[0][t] for t in terms]]
            yield pa.record_batch([*map(pa.array, columns)], names=["stem", "level", "toxic", "clean"])

    parts = examples.mapInArrow(counted, "stem string, level bigint, toxic bigint, clean bigint")
    return parts.groupBy("stem", "level").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def term_weights(counts: DataFrame) -> dict[Term, float]:
    """The weight of every term but stop words: its inverse document frequency, times ``TELLING`` for those that tell toxic texts.

    Telling terms come first, then common ones. Their number is bounded by the examples.
    """
    totals = counts.where("stem = ''").first()
    if totals is None:
        return {}
    a, b, n1, n0 = F.col("toxic"), F.col("clean"), float(totals.toxic), float(totals.clean)
    share = (a + b) / (n1 + n0)

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    strength = 2 * (part(a, share * n1) + part(b, share * n0) + part(n1 - a, n1 - share * n1) + part(n0 - b, n0 - share * n0))
    terms = counts.where("stem <> ''")
    # The likelihood ratio that the best of so many unrelated terms reaches by chance.
    chance = 2 * math.log(max(2, terms.count())) + 5
    terms = terms.withColumn("telling", (a * n0 > b * n1) & (strength > chance)).where(F.col("telling") | (share <= COMMON))
    found = terms.orderBy(F.desc("telling"), F.desc(a + b), "stem", "level").toPandas()
    weight = np.log(1 + (n1 + n0) / (found.toxic + found.clean)) * np.where(found.telling, TELLING, 1.0)
    return dict(zip(zip(found.stem, found.level, strict=True), weight, strict=True))


def spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``start`` and hold ``size`` positions each."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


class ExampleIndex:
    """A block-max inverted index over labelled examples, given by id, label (1 for toxic) and the places of their terms in ``weights``."""

    def __init__(self, weights: dict[Term, float], ids: list[int], toxic: list[int], held: list[np.ndarray], nearest: int = 15):
        self.nearest = nearest
        self.number = {t: k for k, t in enumerate(weights)}
        self.weight = np.array(list(weights.values()), float)
        held = [np.sort(h) for h in held]
        # Examples that share their first terms lie together, so that few blocks hold the nearest ones.
        order = sorted(range(len(ids)), key=lambda k: (held[k].tolist(), ids[k]))
        self.ids, self.toxic = np.array(ids, np.int64)[order], np.array(toxic, float)[order]
        size = np.array([len(held[k]) for k in order], np.int64)
        self.share = (self.toxic.sum() + 0.5) / (len(ids) + 1)
        self.without_terms = (self.toxic[size == 0].sum() + self.share) / ((size == 0).sum() + 1)
        term = np.concatenate([np.zeros(0, np.int64), *(held[k] for k in order)])
        example = np.repeat(np.arange(len(ids)), size)
        length = np.sqrt(np.bincount(example, self.weight[term] ** 2, len(ids)))
        by_term = np.argsort(term, kind="stable")
        term, self.example = term[by_term], example[by_term]
        self.value = self.weight[term] / length[self.example]
        # One entry for each term and block: where its examples begin, and the greatest value among them.
        self.blocks = math.ceil(len(ids) / BLOCK)
        spot = term * self.blocks + self.example // BLOCK
        first = np.flatnonzero(np.diff(spot, prepend=-1))
        self.first, self.block = np.r_[first, len(spot)], spot[first] % max(self.blocks, 1)
        self.most = np.maximum.reduceat(self.value, first) if len(first) else np.zeros(0)
        self.begin = np.searchsorted(term[first], np.arange(len(weights) + 1))
        self.known: dict[bytes, tuple[float, list[int]]] = {}

    def terms(self, text: str | None) -> np.ndarray:
        """The places of a text's terms in the index; unknown terms and stop words are left out."""
        return np.array([self.number[t] for t in text_terms(text) if t in self.number], np.int64)

    def closest(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples and their exact cosines, best first."""
        weight = self.weight[terms] / np.linalg.norm(self.weight[terms])
        size = self.begin[terms + 1] - self.begin[terms]
        entry, weight = spans(self.begin[terms], size), np.repeat(weight, size)
        bound = np.bincount(self.block[entry], weight * self.most[entry], self.blocks)
        order = np.argsort(-bound, kind="stable")
        rank = np.empty(self.blocks, np.int64)
        rank[order] = np.arange(self.blocks)
        rank = rank[self.block[entry]]
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        start, stop = 0, 2
        while start < self.blocks:
            least = cosines[-1] if len(found) == self.nearest else 0.0
            if bound[order[start]] <= least:
                break
            chosen = np.flatnonzero((rank >= start) & (rank < stop))
            part = entry[chosen]
            size = self.first[part + 1] - self.first[part]
            at = spans(self.first[part], size)
            sums = np.bincount(self.example[at], np.repeat(weight[chosen], size) * self.value[at])
            hit = np.flatnonzero(sums > least)
            found, cosines = np.r_[found, hit], np.r_[cosines, sums[hit]]
            if len(found) > self.nearest:
                good = cosines >= np.partition(cosines, -self.nearest)[-self.nearest]
                found, cosines = found[good], cosines[good]
            best = np.lexsort((found, -cosines))[: self.nearest]
            found, cosines = found[best], cosines[best]
            start, stop = stop, 4 * stop
        return found, cosines

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """The chance that a text is toxic, and the ids of the examples that say so."""
        terms = self.terms(text)
        if not len(terms):
            return self.without_terms, []
        key = np.sort(terms).tobytes()
        if key not in self.known:
            if len(self.known) > 10_000:
                self.known.clear()
            found, cosines = self.closest(terms)
            votes = 1 / (1.02 - np.minimum(cosines, 1))
            # The general share of toxic texts has a small vote of its own.
            doubt = 0.1 * votes.max(initial=1.0)
            chance = (votes @ self.toxic[found] + doubt * self.share) / (votes.sum() + doubt)
            self.known[key] = float(chance), self.ids[found[:3]].tolist()
        return self.known[key]


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_examples: int = 10_000) -> ExampleIndex:
    """Index at most ``max_examples`` labelled documents, those with the smallest hash of their id.

    ``labels`` holds ``(doc_id, toxic)``. An id that is labelled twice counts
    as toxic if one label says so; nulls teach nothing.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    examples = picked.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", (F.col("toxic") == 1).cast("int").alias("toxic"))
    weights = term_weights(term_counts(examples.select("text", "toxic")))
    number = {t: k for k, t in enumerate(weights)}

    def with_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            terms = [[number[t] for t in text_terms(x) if t in number] for x in part.column(1).to_pylist()]
            yield pa.record_batch([part.column(0), part.column(2), pa.array(terms, pa.list_(pa.int64()))], names=["doc_id", "toxic", "terms"])

    rows = examples.select(F.col("doc_id").cast("bigint"), "text", "toxic").mapInArrow(with_terms, "doc_id bigint, toxic int, terms array<bigint>")
    found = rows.orderBy("doc_id").toPandas()
    return ExampleIndex(weights, found.doc_id.tolist(), found.toxic.tolist(), [np.asarray(t, np.int64) for t in found.terms])


def score_toxicity(docs: DataFrame, index: ExampleIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score, evidence)``, one row per input row: the chance of being toxic and up to three nearest examples.

    Null and empty texts, and texts without any known term, get the share of
    toxic ones among such examples. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [shared.value.score(t) for t in part.column(1).to_pylist()]
            score, evidence = pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.list_(pa.int64()))
            yield pa.record_batch([part.column(0), score, evidence], names=["doc_id", "score", "evidence"])

    picked = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return picked.mapInArrow(scored, "doc_id bigint, score double, evidence array<bigint>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside a held-out fifth of the ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    index = learn(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    scored = score_toxicity(docs, index)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
