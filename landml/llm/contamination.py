"""Finds test items, also edited ones, inside training documents.

Seeds are short word n-grams of the items. How often each occurs is counted
over all documents, and from every stretch of an item the rarest ones seed the
search: a document that holds one gets a passage around it aligned with the
item (Smith-Waterman over words), so a copy with replaced, added or missing
words still scores high. Items are searched in blocks of bounded size, each of
which passes over the documents once to count and once to align.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landml.llm.packed_text import MARKS, PackedText
from landml.llm.rows import number_rows, text_slices

GRAM = 3
# Of every STRETCH consecutive n-grams of an item, the SEEDS rarest start alignments.
STRETCH, SEEDS = 8, 6
# Words of items that are searched in one pass over the documents.
BLOCK_WORDS = 500_000
PAIRS_AT_ONCE = 2_000
MIX = np.uint64(0xD6E8FEB86659FD93)
# Scripts written without spaces: Thai and Lao, Burmese, Khmer, Tai, Javanese, Japanese kana and Chinese characters.
UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\ua980-\ua9ff\uaa60-\uaadf"
    "\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\uff66-\uff9f\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
)
WIDE = re.compile(r"[^\x00-\x7f]+")


class _Spread(dict):
    """What stands for each character beyond ASCII: a space for marks, the character between spaces in scripts without them."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = " " if unicodedata.category(c)[0] in "PSZ" else f" {c} " if UNSPACED.match(c) else c
        return self[code]


SPREAD = _Spread()


def _plain(text: str | None) -> str:
    """The text in lower case, with spaces wherever a word ends beyond ASCII."""
    return WIDE.sub(lambda run: run[0].translate(SPREAD), (text or "").lower())


def _grams(words: np.ndarray, of: np.ndarray) -> np.ndarray:
    """The hash of the n-gram that starts at each word but the last few; 0 where it would cross into another text."""
    n = max(0, len(words) - GRAM + 1)
    out = np.zeros(n, np.uint64)
    for k in range(GRAM):
        out = out * MIX + words[k : k + n]
    return np.where(of[:n] == of[GRAM - 1 : GRAM - 1 + n], out | np.uint64(1), np.uint64(0))


class Lookup:
    """Positions of hashes in a sorted table; a bitmap rules most of them out first."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.seen = np.zeros(1 << 22, bool)
        self.seen[table >> np.uint64(42)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``hashes`` entries of the table stand, and which entries they are."""
        at = np.flatnonzero(self.seen[hashes >> np.uint64(42)])
        entry = np.searchsorted(self.table, hashes[at])
        entry[entry == len(self.table)] = 0
        hit = self.table[entry] == hashes[at] if len(self.table) else np.zeros(0, bool)
        return at[hit], entry[hit]


class Items:
    """A block of test items as word hashes, with their n-grams."""

    def __init__(self, numbers: np.ndarray, texts: list[str]):
        _, self.words, of = PackedText([_plain(t) for t in texts]).words(MARKS)
        self.numbers = numbers
        self.start = np.searchsorted(of, np.arange(len(texts) + 1))
        grams = _grams(self.words, of)
        place = np.flatnonzero(grams)
        self.place, self.gram, self.item = place, grams[place], of[place]
        self.table = np.unique(self.gram)

    def seeds(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes of the rarest n-grams of each stretch, with their item and their word's place in it."""
        often = np.array([counts.get(int(g), 0) for g in self.gram.view(np.int64)])
        place = self.place - self.start[self.item]
        order = np.lexsort((place, often, place // STRETCH, self.item))
        group = self.item[order] * (1 << 32) + place[order] // STRETCH
        first = np.r_[0, np.flatnonzero(group[1:] != group[:-1]) + 1] if len(group) else np.zeros(0, np.int64)
        rank = np.arange(len(group)) - np.repeat(first, np.diff(np.r_[first, len(group)]))
        chosen = order[rank < SEEDS]
        chosen = chosen[np.argsort(self.gram[chosen], kind="stable")]
        return self.gram[chosen], self.item[chosen], place[chosen]


def align(items: np.ndarray, lengths: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """The best Smith-Waterman score of each padded item and passage: a match 2, any difference or gap -1."""
    steps = np.arange(passages.shape[1] + 1, dtype=np.int32)
    score = np.zeros((len(passages), len(steps)), np.int32)
    best = np.zeros(len(passages), np.int32)
    for k in range(items.shape[1]):
        across = score[:, :-1] + np.where(passages == items[:, k : k + 1], np.int32(2), np.int32(-1))
        score = np.maximum(score - 1, 0)
        np.maximum(score[:, 1:], across, out=score[:, 1:])
        # A word that the item lacks costs 1: carry the best cell to the right.
        score = np.maximum.accumulate(score + steps, axis=1) - steps
        best = np.where(k < lengths, np.maximum(best, score.max(axis=1)), best)
    return best


def _count(docs: DataFrame, items: Items) -> dict[int, int]:
    """In how many documents each n-gram of the items occurs."""
    table = items.table

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, total = Lookup(table), np.zeros(len(table), np.int64)
        for part in text_slices(batches, 1 << 20):
            _, words, of = PackedText([_plain(t) for t in part.column(1).to_pylist()]).words(MARKS)
            at, entry = lookup.find(_grams(words, of))
            total += np.bincount(np.unique(of[at] * len(table) + entry) % max(len(table), 1), minlength=len(table))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(table[seen].view(np.int64)), pa.array(total[seen])], names=["gram", "n"])

    counts = docs.mapInArrow(counted, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    return dict(map(tuple, counts.collect()))


def _search(docs: DataFrame, items: Items, counts: dict[int, int], least: float) -> DataFrame:
    """``(row, item, score)`` of every alignment that reaches ``least`` of an item's full score."""
    gram, item, place = items.seeds(counts)
    words, start, numbers = items.words, items.start, items.numbers

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, first, n = np.unique(gram, return_index=True, return_counts=True)
        lookup, length = Lookup(table), np.diff(start)
        for part in text_slices(batches, 1 << 20):
            _, found, of = PackedText([_plain(t) for t in part.column(1).to_pylist()]).words(MARKS)
            at, entry = lookup.find(_grams(found, of))
            at, k = np.repeat(at, n[entry]), np.repeat(first[entry], n[entry])
            k += np.arange(len(k)) - np.repeat(np.cumsum(n[entry]) - n[entry], n[entry])
            it = item[k]
            # Seeds that put the item at about the same place ask for one alignment.
            slack = 4 + length[it] // 4
            spot = (at - place[k]) // (2 * slack)
            _, one = np.unique(np.stack([of[at], it, spot]), axis=1, return_index=True)
            at, it, begin, slack = at[one], it[one], (at - place[k])[one] - slack[one], slack[one]
            order = np.argsort(length[it], kind="stable")
            rows = part.column(0).to_numpy(zero_copy_only=False)
            for group in np.split(order, range(PAIRS_AT_ONCE, len(order), PAIRS_AT_ONCE)) if len(order) else []:
                i, wide = it[group], int((length[it] + 4 * slack)[group].max())
                asked = np.arange(length[i].max())
                query = words[np.minimum(start[i][:, None] + asked, len(words) - 1)]
                spots = begin[group][:, None] + np.arange(wide)
                inside = (spots >= 0) & (spots < len(found))
                spots = np.clip(spots, 0, len(found) - 1)
                passage = np.where(inside & (of[spots] == of[at[group]][:, None]), found[spots], np.uint64(0))
                share = align(query, length[i], passage) / (2.0 * length[i])
                good = share >= least
                columns = rows[of[at[group[good]]]], numbers[i[good]], share[good]
                yield pa.record_batch([*map(pa.array, columns)], names=["row", "item", "score"])

    return docs.mapInArrow(searched, "row bigint, item bigint, score double")


def find_contamination(docs: DataFrame, items: DataFrame, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """``(row, item, score)``: the best alignment of every item found in every document, for ``(row, text)`` documents.

    ``items`` holds ``(item_id, text)``. ``score`` is the alignment's share of
    the score of an exact copy; findings start at ``least``. Case and marks do
    not count. In scripts without spaces, each character is a word. Null texts, items without an id and items of fewer than three
    words match nothing; equal items are each reported.
    """
    docs = docs.select("row", F.col(text_col).alias("text"))
    known = items.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    found = None
    for numbers, texts in _blocks(known):
        block = Items(numbers, texts)
        part = _search(docs, block, _count(docs, block), least)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "row bigint, item_id bigint, score double")
    return found.groupBy("row", F.col("item").alias("item_id")).agg(F.max("score").alias("score"))


def _blocks(items: DataFrame) -> Iterator[tuple[np.ndarray, list[str]]]:
    """The items in blocks of about BLOCK_WORDS words, one block at a time on the driver."""
    numbers, texts, size = [], [], 0
    for item_id, text in items.toLocalIterator():
        numbers.append(item_id)
        texts.append(text)
        size += len(re.findall(r"\S+", _plain(text)))
        if size >= BLOCK_WORDS:
            yield np.array(numbers), texts
            numbers, texts, size = [], [], 0
    if texts:
        yield np.array(numbers), texts


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that hold none of the items."""
    others = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c not in (id_col, text_col)}
    rows, _ = number_rows(docs, id_col, {text_col: "text"} | others)
    found = find_contamination(rows, items).select("row").distinct()
    names = {id_col: "id", text_col: "text"} | others
    return rows.join(found, "row", "left_anti").select(*(F.col(names[c]).alias(c) for c in docs.columns))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how closely it is copied."""
    rows, _ = number_rows(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", {"text": "text"})
    found = find_contamination(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.join(rows.select("row", F.col("id").alias("doc_id")), "row").select("doc_id", "item_id", "score")
