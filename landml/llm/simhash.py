"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Fingerprints are 64-bit majority votes over the hashes of word shingles. Equal
fingerprints are one point. Points form a binary trie over their bits; the
trie is joined with itself by walking pairs of nodes downwards together,
adding up the bits in which they differ, and leaving a pair as soon as it
exceeds the allowed distance. So that no pair of points spans two tasks, there
is a trie for each of a few orders of the bits: near points share the leading
bits in at least one of them, and Spark deals the subtrees below these to tasks.
"""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landml.llm.components import connected_components, local_roots
from landml.llm.rows import number_rows, text_slices
from landml.plans.workspace import new_run_dir, write_table

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SHINGLES_AT_ONCE = 1 << 16
# Points that a task joins, on average.
SUBTREE = 1 << 14
# Pairs of nodes, and pairs of points, that a task looks at together.
NODE_PAIRS = 1 << 18
SMALL = 32


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit SimHash of a text; 0 without words."""
    w = (text or "").encode().translate(LOWER).split()
    if not w:
        return 0
    shingles = map(b" ".join, zip(*(w[i:] for i in range(words)), strict=False)) if len(w) >= words else iter([b" ".join(w)])
    n = max(1, len(w) - words + 1)
    ones = np.zeros(64, np.int64)
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(42))
    while (part := np.fromiter(itertools.islice(hashes, SHINGLES_AT_ONCE), ">u8")).size:
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(rows: DataFrame, words: int) -> DataFrame:
    """``(row, fp)`` for ``(row, text)``; ``fp`` holds the 64 bits as a bigint."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            fps = np.array([fingerprint(t, words) for t in part.column(1).to_pylist()], np.uint64)
            yield pa.record_batch([part.column(0), pa.array(fps.view(np.int64))], names=["row", "fp"])

    return rows.select("row", "text").mapInArrow(hashed, "row bigint, fp bigint")


class Trie:
    """The binary trie over sorted distinct fingerprints: nodes by depth, as ranges of points."""

    def __init__(self, fps: np.ndarray):
        self.fps = fps
        self.levels: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def level(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The node of each point, the first point of each node (and the end), and the bit below each node's first point."""
        if depth not in self.levels:
            prefix = self.fps >> np.uint64(64 - depth) if depth else np.zeros(len(self.fps), np.uint64)
            new = np.r_[True, prefix[1:] != prefix[:-1]]
            starts = np.r_[np.flatnonzero(new), len(new)]
            bit = (self.fps[starts[:-1]] >> np.uint64(max(0, 63 - depth))).astype(np.int8) & 1
            self.levels[depth] = np.cumsum(new) - 1, starts, bit
        return self.levels[depth]

    def children(self, nodes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The 0 and the 1 child of each node at the next depth; -1 where there is none."""
        _, starts, bit = self.level(depth)
        below = self.level(depth + 1)[0]
        first, last = below[starts[nodes]], below[starts[nodes + 1] - 1]
        one_only = bit[nodes] == 1
        return np.where(one_only, -1, first), np.where(one_only | (last > first), last, -1)


def trie_join(fps: np.ndarray, distance: int, equal: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted distinct ``fps`` that agree in the first ``equal`` bits and differ in at most ``distance``, in blocks."""
    trie = Trie(fps)
    tops = np.arange(len(trie.level(equal)[1]) - 1)
    stack = [(equal, tops, tops, np.zeros(len(tops), np.int8))]
    while stack:
        depth, x, y, differ = stack.pop()
        if len(x) > NODE_PAIRS:
            half = len(x) // 2
            stack += [(depth, x[:half], y[:half], differ[:half]), (depth, x[half:], y[half:], differ[half:])]
            continue
        starts = trie.level(depth)[1]
        size = (starts[x + 1] - starts[x]) * (starts[y + 1] - starts[y])
        leaf = (size <= SMALL) | (depth == 64)
        if leaf.any():
            yield from _points(fps, starts[x[leaf]], starts[x[leaf] + 1], starts[y[leaf]], starts[y[leaf] + 1], distance)
            x, y, differ = x[~leaf], y[~leaf], differ[~leaf]
        if not len(x):
            continue
        x0, x1 = trie.children(x, depth)
        y0, y1 = trie.children(y, depth)
        below = [(x0, y0, differ), (x1, y1, differ), (x0, y1, differ + 1), (np.where(x == y, -1, x1), y0, differ + 1)]
        keep = [(p >= 0) & (q >= 0) & (d <= distance) for p, q, d in below]
        stack.append((depth + 1, *(np.concatenate([part[i][k] for part, k in zip(below, keep, strict=True)]) for i in range(3))))


def _points(fps: np.ndarray, x: np.ndarray, x_end: np.ndarray, y: np.ndarray, y_end: np.ndarray, distance: int):
    """Compares the points below small pairs of nodes bit by bit."""
    width = y_end - y
    total = np.cumsum((x_end - x) * width)
    start = 0
    while start < len(x):
        end = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + 8 * NODE_PAIRS, "right")))
        part = slice(start, end)
        n = ((x_end - x) * width)[part]
        k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        w = np.repeat(width[part], n)
        i, j = np.repeat(x[part], n) + k // w, np.repeat(y[part], n) + k % w
        near = np.bitwise_count(fps[i] ^ fps[j]) <= distance
        yield i[near], j[near]
        start = end


def bit_orders(distance: int, tasks: int) -> tuple[list[list[tuple[int, int]]], int]:
    """Orders of the 64 bits, each as blocks ``(first bit, width)``, and how many leading bits near points share in one of them.

    ``distance`` differing bits leave all but ``distance`` blocks intact. Each
    choice of intact blocks leads one order. There are as few blocks as leave
    enough shared bits to tell ``tasks`` subtrees apart.
    """
    n = next(n for n in range(max(2, distance + 1), 65) if 64 // n * (n - distance) >= math.log2(tasks))
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(a, b - a) for a, b in itertools.pairwise(edges)]
    orders = [[*intact, *(b for b in blocks if b not in intact)] for intact in itertools.combinations(blocks, n - distance)]
    return orders, 64 // n * (n - distance)


def reordered(fp: Column, blocks: list[tuple[int, int]]) -> Column:
    """The same bits with the given blocks one after the other."""
    out, left = F.lit(0).cast("bigint"), 64
    for first, width in blocks:
        left -= width
        bits = F.shiftrightunsigned(fp, 64 - first - width).bitwiseAND(F.lit((1 << width) - 1).cast("bigint"))
        out = out.bitwiseOR(F.shiftleft(bits, left))
    return out


def link_fingerprints(points: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all points within ``distance`` bits; ``points`` holds distinct ``(fp, node)``.

    Every point goes to one subtree in each order of the bits, four in all for
    a distance of 3 and up to a thousand million points. The links span the
    same components as all near pairs do, but no task returns more of them
    than it has points.
    """
    tasks = max(1, math.ceil(points.count() / SUBTREE))
    orders, equal = bit_orders(distance, tasks)
    tries = F.explode(F.array(*(F.struct(F.lit(k).alias("trie"), reordered(F.col("fp"), o).alias("bits")) for k, o in enumerate(orders))))
    subtree = F.pmod(F.xxhash64(F.shiftrightunsigned("bits", 64 - equal)), F.lit(tasks)).alias("subtree")
    dealt = points.select("node", tries.alias("t")).select("node", "t.*").select("*", subtree)

    def joined(group: pd.DataFrame) -> pd.DataFrame:
        fps, nodes = group["bits"].to_numpy().view(np.uint64), group["node"].to_numpy()
        order = np.argsort(fps)
        fps, nodes = fps[order], nodes[order]
        roots = np.arange(len(fps))
        for i, j in trie_join(fps, distance, equal):
            roots = local_roots(len(fps), i, j, roots)
        linked = roots != np.arange(len(fps))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[roots[linked]]})

    return dealt.groupBy("trie", "subtree").applyInPandas(joined, "a bigint, b bigint")


def group_rows(rows: DataFrame, words: int, distance: int) -> DataFrame:
    """``(row, fp, component)`` for ``(row, text)``; a component is named by its smallest row."""
    folder = new_run_dir(rows.sparkSession, "simhash")
    marked = write_table(fingerprints(rows, words), os.path.join(folder, "fingerprints"))
    points = marked.groupBy("fp").agg(F.min("row").alias("node"))
    parts = connected_components(link_fingerprints(points, distance))
    found = points.join(parts, "node", "left").select("fp", F.coalesce("component", "node").alias("component"))
    return marked.join(found, "fp").select("row", "fp", "component")


def near_duplicates(
    docs: DataFrame, words: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per input row.

    Documents link when their fingerprints over ``words``-word shingles differ
    in at most ``distance`` bits; a component is named by its smallest id.
    A-Z are lower-cased, words end at ASCII white space, and repeated shingles
    vote each time. Null, empty and blank texts have fingerprint 0 and link
    like any other; a shorter text is one shingle. Rows with null or repeated
    ids count as documents of their own. An empty table gives no rows.
    """
    rows, unique = number_rows(docs, id_col, {text_col: "text"})
    found = group_rows(rows, words, distance)
    fingerprint = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    if unique:
        return found.select(F.col("row").alias("doc_id"), fingerprint, F.col("component").alias("component_id"))
    names = rows.select("row", F.col("id").alias("doc_id"))
    firsts = names.toDF("component", "component_id")
    return found.join(names, "row").join(firsts, "component").select("doc_id", fingerprint, "component_id")


def keep_first_copies(
    docs: DataFrame, words: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents, with all their columns, that come first in their group of near-duplicates."""
    others = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c not in (id_col, text_col)}
    rows, _ = number_rows(docs, id_col, {text_col: "text"} | others)
    names = {id_col: "id", text_col: "text"} | others
    first = group_rows(rows, words, distance).where("row = component").select("row")
    return rows.join(first, "row", "left_semi").select(*(F.col(names[c]).alias(c) for c in docs.columns))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
