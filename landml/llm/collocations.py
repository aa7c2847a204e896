"""Phrases whose words stand together more often than their parts stand elsewhere.

All phrases of up to DEPTH words are counted at once, in the suffix tree of the
word sequence, cut off at that depth. The tree is never in one place:

1. Suffixes are dealt to groups by their first word. A word that starts more
   suffixes than a group may hold is extended by a second word, then by a
   third, so every group stays within a memory budget.
2. Each group builds its subtrees from its own suffixes alone. Every leaf holds
   the number of suffixes that end in it, and the count of any phrase is the
   total of the leaves below it.
3. Phrases above the place where a group's subtrees begin have leaves in several
   groups; their partial totals are added up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landml.llm.packed_text import BASE, mixed
from landml.llm.rows import text_slices
from landml.plans.workspace import new_run_dir, write_table

DEPTH = 4
# Bytes of text from which a task builds leaves at a time.
PART = 8 << 20
# Leaves that a group of subtrees holds on average; a prefix with more than a quarter of them is extended.
GROUP_LEAVES = 1 << 20
ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
ENDS_WORD = ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))
LOWER = np.arange(256, dtype=np.uint8) + 32 * np.isin(np.arange(256), np.arange(65, 91)).astype(np.uint8)
PIECE_END = re.compile(rb"[.,;:!?\n-\r]")
LEAF_BYTES = 4 * DEPTH + 4


def _parts(texts: list[str | None]) -> Iterator[list[bytes]]:
    """``texts`` in lists of about PART bytes; a longer text is cut where a piece ends."""
    held, size = [], 0
    for text in texts:
        data, at = (text or "").encode(), 0
        while at < len(data):
            end = PIECE_END.search(data, at + PART)
            cut = end.end() if end else len(data)
            held.append(data[at:cut])
            size, at = size + cut - at, cut
            if size >= PART:
                yield held
                held, size = [], 0
    if held:
        yield held


def summed(leaves: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leaves (DEPTH rows of word numbers) in the order of their words, equal ones once with the sum of their counts."""
    words = leaves.astype(np.uint64)
    high, low = words[0] << np.uint64(32) | words[1], words[2] << np.uint64(32) | words[3]
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    first = np.flatnonzero(np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])][: len(order)])
    return leaves[:, order[first]], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def suffix_leaves(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of ``texts``, and each different suffix of their pieces, cut to DEPTH words, with its count.

    Words are numbered from 1; 0 fills up suffixes that end earlier.
    """
    data = LOWER[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
    inside = ~ENDS_WORD[data]
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    first, last = edges[::2], edges[1::2]
    offsets = np.r_[0, np.cumsum(last - first)].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]
    coded = pa.Array.from_buffers(pa.binary(), len(first), buffers).dictionary_encode()
    word = coded.indices.to_numpy().astype(np.int32) + 1
    piece = np.cumsum(ENDS_PIECE[data], dtype=np.int32)[first]
    leaves = np.zeros((DEPTH, len(word)), np.int32)
    for k in range(min(DEPTH, len(word))):
        leaves[k, : len(word) - k] = np.where(piece[k:] == piece[: len(word) - k], word[k:], 0)
    return coded.dictionary, *summed(leaves, np.ones(len(word), np.int64))


def prefix_hashes(lang: str, words: pa.Array, leaves: np.ndarray) -> list[np.ndarray]:
    """64-bit hashes of each leaf's first word, first two words, and so on."""
    of_word = np.array([0, *map(xxhash.xxh64_intdigest, words.to_pylist())], np.uint64)
    found, h = [], np.uint64(xxhash.xxh64_intdigest(lang))
    for k in range(DEPTH):
        h = mixed(h * BASE + of_word[leaves[k]])
        found.append(h)
    return found


def routes(hashes: list[np.ndarray], heavy: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and number of words of the prefix by which each leaf is dealt: the first one that is not heavy."""
    route, depth = hashes[0].copy(), np.ones(len(hashes[0]), np.int8)
    for k in range(1, DEPTH if len(heavy) else 0):
        at = np.minimum(np.searchsorted(heavy, hashes[k - 1]), len(heavy) - 1)
        longer = (depth == k) & (heavy[at] == hashes[k - 1])
        route[longer], depth[longer] = hashes[k][longer], k + 1
    return route, depth


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(lang, words, leaves, counts)`` of each language in each part of ``(lang, text)`` batches."""
    for batch in text_slices(batches, PART):
        for lang in pc.unique(batch.column(0)).to_pylist():
            for texts in _parts(batch.column(1).filter(pc.equal(batch.column(0), lang)).to_pylist()):
                yield lang, *suffix_leaves(texts)


def _frequent_prefixes(batches: Iterator[pa.RecordBatch], share: float) -> Iterator[pa.RecordBatch]:
    """``(prefix, n)``: leaves under each prefix that has at least ``share`` of a part's; prefix 0 counts all."""
    for lang, words, leaves, counts in _trees(batches):
        prefixes, sizes = [np.zeros(1, np.uint64)], [np.array([len(counts)])]
        for h in prefix_hashes(lang, words, leaves)[: DEPTH - 1]:
            # Leaves are sorted, so those with a common prefix stand side by side.
            first = np.flatnonzero(np.r_[True, h[1:] != h[:-1]][: len(h)])
            n = np.diff(np.r_[first, len(h)])
            often = n >= share * len(h)
            prefixes.append(h[first[often]])
            sizes.append(n[often])
        columns = [pa.array(np.concatenate(prefixes).view(np.int64)), pa.array(np.concatenate(sizes), pa.int64())]
        yield pa.record_batch(columns, names=["prefix", "n"])


def _dealt(batches: Iterator[pa.RecordBatch], heavy: np.ndarray, groups: int) -> Iterator[pa.RecordBatch]:
    """The leaves of each part by group, compressed, each with the words that it needs."""
    codec = pa.Codec("zstd")
    for lang, words, leaves, counts in _trees(batches):
        route, _ = routes(prefix_hashes(lang, words, leaves), heavy)
        group = (route % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        cuts = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0, True][: len(order) + 1])
        rows = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            own = leaves[:, order[a:b]]
            used, numbers = np.unique(own, return_inverse=True)
            # Number 0, no word, stays 0 whether a leaf holds it or not.
            some = used > 0
            numbers = numbers.reshape(own.shape) + int(some[0])
            text = b"\n".join(words.take(pa.array(used[some] - 1)).to_pylist())
            block = np.r_[numbers.astype(np.int32).ravel(), counts[order[a:b]].astype(np.int32)].tobytes()
            packed = (codec.compress(x, asbytes=True) for x in (text, block))
            rows.append((int(group[order[a]]), lang, len(text), *packed, int(b - a)))
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(PACKED.names, r, strict=True)) for r in rows], schema=PACKED)


PACKED = pa.schema([("group", pa.int64()), ("lang", pa.string()), ("text_size", pa.int64()), ("words", pa.binary()),
                    ("leaves", pa.binary()), ("size", pa.int64())])
NODES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("n", pa.int64())])


def _subtrees(table: pa.Table, heavy: np.ndarray, least: int) -> pa.Table:
    """Counts of all phrases below the group's prefixes that occur ``least`` times, and partial counts of those above."""
    codec, words, leaves, counts, before = pa.Codec("zstd"), [], [], [], 0
    for text_size, text, block, size in zip(*(table[c].to_pylist() for c in ("text_size", "words", "leaves", "size")), strict=True):
        own = codec.decompress(text, text_size, asbytes=True).split(b"\n")
        block = np.frombuffer(codec.decompress(block, size * LEAF_BYTES, asbytes=True), np.int32).reshape(DEPTH + 1, size)
        words.append(pa.array(own, pa.binary()))
        leaves.append(np.where(block[:DEPTH] > 0, block[:DEPTH] + before, 0))
        counts.append(block[DEPTH].astype(np.int64))
        before += len(own)
    coded = pa.concat_arrays(words).dictionary_encode()
    number = np.r_[0, coded.indices.to_numpy() + 1].astype(np.int32)
    leaves, counts = summed(number[np.concatenate(leaves, axis=1)], np.concatenate(counts))
    lang, text = table["lang"][0].as_py(), coded.dictionary.cast(pa.string())
    _, begins = routes(prefix_hashes(lang, coded.dictionary, leaves), heavy)
    found = [pa.table([[lang], [""], pa.array([0], pa.int32()), [int(counts.sum())]], schema=NODES)]
    new = np.zeros(len(counts), bool)
    new[:1] = True
    for k in range(DEPTH):
        new[1:] |= leaves[k, 1:] != leaves[k, :-1]
        first = np.flatnonzero(new)
        total = np.add.reduceat(counts, first)
        keep = (leaves[k, first] > 0) & ((total >= least) | (begins[first] > k + 1))
        node = leaves[: k + 1, first[keep]]
        phrase = pc.binary_join_element_wise(*(text.take(pa.array(w - 1)) for w in node), " ")
        size = pa.array(np.full(len(phrase), k + 1, np.int32))
        found.append(pa.table([pa.array([lang] * len(phrase), pa.string()), phrase, size, total[keep]], schema=NODES))
    return pa.concat_tables(found)


def phrase_counts(texts: DataFrame, least: int, group_leaves: int = GROUP_LEAVES) -> DataFrame:
    """``(lang, phrase, words, n)``: occurrences of each phrase of up to DEPTH words in ``(lang, text)`` found ``least`` times.

    The empty phrase of a language counts all its words.
    """
    folder = new_run_dir(texts.sparkSession, "phrases")
    n_bytes = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    # A text of n bytes has n / 2 + 1 words at most. A prefix that stays below this share in all parts is light.
    share = group_leaves / 8 / (n_bytes / 2 + 1)
    frequent = texts.mapInArrow(partial(_frequent_prefixes, share=share), "prefix bigint, n bigint")
    frequent = write_table(frequent.groupBy("prefix").agg(F.sum("n").alias("n")), os.path.join(folder, "prefixes"))
    leaves = frequent.where("prefix = 0").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # Each holds an eighth of a group's leaves, so there are 24 at most for every group.
    rows = frequent.where((F.col("prefix") != 0) & (F.col("n") >= group_leaves / 8)).select("prefix").toPandas()
    heavy = np.sort(rows["prefix"].to_numpy(np.int64).view(np.uint64))
    groups = 1 + leaves // group_leaves
    dealt = texts.mapInArrow(
        partial(_dealt, heavy=heavy, groups=groups),
        "group bigint, lang string, text_size bigint, words binary, leaves binary, size bigint",
    )
    nodes = dealt.groupBy("group", "lang").applyInArrow(
        lambda table: _subtrees(table, heavy, least), "lang string, phrase string, words int, n bigint"
    )
    total = nodes.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return write_table(total.where((F.col("n") >= least) | (F.col("words") == 0)), os.path.join(folder, "counts"))


def _inner(words: str, size: str) -> str:
    """SQL for all phrases inside ``words`` that are shorter, but at least two words long."""
    return (
        f"flatten(transform(sequence(2, {size} - 1), k -> "
        f"transform(sequence(1, {size} - k + 1), i -> array_join(slice({words}, i, k), ' '))))"
    )


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, inside: int = 80, top: int = 2_000,
    group_leaves: int = GROUP_LEAVES,
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language.

    A phrase of 2 to DEPTH words that occurs ``a >= least`` times is cut in two
    at each of its gaps. With ``l`` and ``r`` occurrences of the two parts, a
    cut scores 2,000,000 * a / (l + r), rounded down; the lowest score counts,
    and the first of equal cuts. Phrases inside a longer one that makes up
    ``inside`` per cent of their occurrences are left out. ``n`` counts all
    words of the language. A-Z are read as a-z, and phrases end at line ends
    and at ``.,;:!?``.

    Null and empty texts have no words, a null language is ``und``, repeated
    rows count each time, and an empty table gives no rows. Other columns are
    not read. Ties in the ranking go to the more frequent phrase, then to the
    first one by bytes.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text")
    )
    counts = phrase_counts(texts, least, group_leaves)
    part = counts.where("words > 0").select("lang", "phrase", "n")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    cuts = phrases.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.withColumns({"head": F.expr("array_join(slice(w, 1, k), ' ')"), "rest": F.expr("array_join(slice(w, k + 1, words), ' ')")})
    cuts = cuts.join(part.toDF("lang", "head", "l"), ["lang", "head"]).join(part.toDF("lang", "rest", "r"), ["lang", "rest"])
    score = F.expr("(cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r)")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )
    longer = phrases.where("words > 2").select("lang", F.explode(F.expr(_inner("w", "words"))).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    whole = F.expr(f"longer IS NULL OR cast(longer as decimal(20,0)) * 100 < cast(a as decimal(20,0)) * {int(inside)}")
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(whole)
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
