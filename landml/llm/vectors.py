"""Near-duplicate embeddings found through shared spherical caps.

A direction catches the vectors that lie closest around it. Directions form a
random product code: each is put together from one codeword per block of
coordinates, so the best directions of a vector are decoded from a few short
lists of block scores instead of testing every direction. Every vector joins
the caps of its best directions in several independent codes, wherever it
lies, and vectors that are close share caps almost surely. They are joined on
their caps, and every pair is verified by its exact cosine.
"""

from __future__ import annotations

import functools
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landml.llm.components import connected_components, local_roots
from landml.llm.rows import number_rows
from landml.plans.workspace import new_run_dir, write_table

BLOCKS = 3
# Caps that each vector joins in each code, and vectors that share a cap, about.
BEST = 16
CAP_VECTORS = 256
# Shorter vectors are placed in a space of so many dimensions, where every block tells directions apart.
LEAST_DIMS = 24
# Larger caps are compared in stripes of this many vectors, a pair of stripes at a time.
STRIPE = 2_048


class CapCode:
    """Random directions ``(c1, c2, c3) / sqrt(3)`` with unit codewords."""

    def __init__(self, dims: int, words: int, seed: int = 0):
        random = np.random.default_rng([seed, dims, words])
        wide = max(dims, LEAST_DIMS)
        # A random rotation spreads each vector's length evenly over the blocks.
        self.turn = np.linalg.qr(random.standard_normal((wide, dims)))[0].T
        self.cuts = np.linspace(0, wide, BLOCKS + 1).astype(int)
        self.words = []
        for a, b in zip(self.cuts, self.cuts[1:], strict=False):
            code = random.standard_normal((b - a, words))
            self.words.append(code / np.linalg.norm(code, axis=0))
        # A direction with the ranks a, b and c in its blocks has a * b * c - 1 others before it.
        ranks = range(1, min(BEST, words) + 1)
        self.ranks = np.array([(a, b, c) for a in ranks for b in ranks for c in ranks if a * b * c <= BEST]).T - 1

    def decode(self, unit: np.ndarray) -> np.ndarray:
        """The numbers of the BEST directions closest to each vector, one row per vector."""
        turned = unit @ self.turn
        total, number = 0.0, 0
        for a, b, code, rank in zip(self.cuts, self.cuts[1:], self.words, self.ranks, strict=False):
            score = turned[:, a:b] @ code
            word = np.argsort(-score, axis=1)[:, :BEST]
            total = total + np.take_along_axis(score, word, 1)[:, rank]
            number = number * code.shape[1] + word[:, rank]
        return np.take_along_axis(number, np.argpartition(-total, BEST - 1, axis=1)[:, :BEST], 1)


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@functools.lru_cache(64)
def cap_code(dims: int, words: int, seed: int) -> CapCode:
    return CapCode(dims, words, seed)


def code_size(most: int) -> tuple[int, int]:
    """How many codes, and codewords per block, serve ``most`` vectors in a label; cap numbers stay within 32 bits."""
    codes = max(2, math.ceil(math.log10(max(most, 1)) / 3))
    words = max(6, math.ceil((most * BEST / CAP_VECTORS) ** (1 / BLOCKS)))
    return codes, min(words, int((2**31 / codes) ** (1 / BLOCKS)))


def best_caps(unit: np.ndarray, codes: int, words: int) -> np.ndarray:
    """The caps that each vector joins in all codes, in ascending order, one row per vector."""
    found = [cap_code(unit.shape[1], words, k).decode(unit) + k * words**BLOCKS for k in range(codes)]
    return np.sort(np.concatenate(found, axis=1), axis=1).astype(np.int32)


def cap_members(points: DataFrame, codes: int, words: int) -> DataFrame:
    """Each of ``(row, copies, label, vector)`` once for every cap that it joins, with the list of all its caps."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["vector"]).to_numpy()
            for d in np.unique(dims).tolist():
                same = batch.filter(pa.array(dims == d))
                for start in range(0, same.num_rows, 1_000):
                    part = same.slice(start, 1_000)
                    joined = best_caps(unit_vectors(part["vector"]), codes, words)
                    v, cap = np.repeat(np.arange(len(joined)), joined.shape[1]), joined.ravel()
                    ends = np.arange(len(joined) + 1, dtype=np.int32) * joined.shape[1]
                    caps = pa.ListArray.from_arrays(pa.array(ends), pa.array(cap))
                    columns = [c.take(pa.array(v)) for c in (*part.columns, caps)]
                    yield pa.record_batch([*columns, pa.array(cap)], names=[*part.schema.names, "caps", "cap"])

    kind = points.schema["vector"].dataType.simpleString()
    schema = f"row bigint, copies bigint, label string, vector {kind}, caps array<int>, cap int"
    return points.select("row", "copies", "label", "vector").mapInArrow(decoded, schema)


def _met_before(caps: pa.Array, cap: int) -> np.ndarray:
    """Membership of each vector in the caps before ``cap``, one column per cap."""
    each = np.repeat(np.arange(len(caps)), pc.list_value_length(caps).to_numpy())
    number = caps.flatten().to_numpy()
    each, number = each[number < cap], number[number < cap]
    known, column = np.unique(number, return_inverse=True)
    out = np.zeros((len(caps), len(known)), np.float32)
    out[each, column] = 1
    return out


def verify_cap(table: pa.Table, least: float) -> pa.Table:
    """Compares the vectors of one cap, or of two stripes of it: each one's links found here, and a linked row that spans them.

    A pair that shares several caps counts in the first of them only.
    """
    table = table.combine_chunks()
    unit = unit_vectors(table["vector"].chunk(0))
    before = _met_before(table["caps"].chunk(0), table["cap"][0].as_py())
    row, copies, stripe = (table[c].to_numpy() for c in ("row", "copies", "stripe"))
    left = np.flatnonzero(stripe == table["low"][0].as_py())
    right = np.flatnonzero(stripe == table["high"][0].as_py())
    links, roots = np.zeros(len(row), np.int64), np.arange(len(row))
    for start in range(0, len(left), 512):
        some = left[start : start + 512]
        near = (unit[some] @ unit[right].T >= least) & (before[some] @ before[right].T == 0)
        near &= some[:, None] != right
        i, j = np.nonzero(near)
        links[some] += near @ copies[right]
        if stripe[left[0]] != stripe[right[0]]:
            links[right] += copies[some] @ near
        roots = local_roots(len(row), some[i], right[j], roots)
    found = np.flatnonzero(links)
    return pa.table({"row": row[found], "links": links[found], "other": row[roots[found]]})


def link_vectors(points: DataFrame, least: float, folder: str) -> DataFrame:
    """``(row, links, other)``: parts of each vector's number of links, and links that span the same components as all."""
    most = points.groupBy("label").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    members = cap_members(points, *code_size(most)).withColumn("dims", F.size("vector"))
    key = ["label", "dims", "cap"]
    large = members.groupBy(*key).count().where(F.col("count") > STRIPE)
    sizes = large.select(*key, F.ceil(F.col("count") / STRIPE).alias("stripes"))
    dealt = members.join(sizes, key, "left").withColumn("stripes", F.coalesce("stripes", F.lit(1)))
    dealt = dealt.withColumn("stripe", F.pmod(F.xxhash64("row"), "stripes"))
    dealt = dealt.withColumn("mate", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("stripes") - 1)))
    dealt = dealt.withColumn("low", F.least("stripe", "mate")).withColumn("high", F.greatest("stripe", "mate"))
    found = dealt.groupBy(*key, "low", "high").applyInArrow(
        lambda table: verify_cap(table, least), "row bigint, links bigint, other bigint"
    )
    return write_table(found, os.path.join(folder, "links"))


def near_duplicate_vectors(
    vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per input row.

    Vectors link if their labels are equal and their cosine is at least
    ``least``. ``component_id`` is the smallest id reachable by links, and
    ``kept`` marks the vector that carries it. Null labels, null, empty and
    zero vectors and vectors with null or non-finite components link with
    nothing; neither do vectors of different lengths. Equal vectors are
    compared once for all. Rows with null or repeated ids are vectors of their
    own.
    """
    rows, unique = number_rows(vectors, id_col, {vector_col: "vector", label_col: "label"})
    rows = rows.withColumn("label", F.col("label").cast("string"))
    folder = new_run_dir(vectors.sparkSession, "vectors")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.col("label").isNotNull() & sound).select("row", "label", "vector")
    kinds = usable.groupBy("label", "vector").agg(F.min("row").alias("node"), F.count(F.lit(1)).alias("copies"))
    kinds = write_table(kinds, os.path.join(folder, "kinds"))
    found = link_vectors(kinds.withColumnRenamed("node", "row"), least, folder)
    parts = connected_components(found.select(F.col("row").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    known = (
        kinds.join(parts, "node", "left")
        .join(links.withColumnRenamed("row", "node"), "node", "left")
        .select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n"), F.coalesce("component", "node").alias("c"))
    )
    each = usable.join(known, ["label", "vector"]).select("row", "n", "c")
    result = rows.select("row", "id").join(each, "row", "left")
    result = result.select("row", "id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("c", "row").alias("first"))
    kept = (F.col("row") == F.col("first")).alias("kept")
    if unique:
        return result.select(F.col("id").alias("vec_id"), "n_links", F.col("first").alias("component_id"), kept)
    names = rows.select(F.col("row").alias("first"), F.col("id").alias("component_id"))
    return result.join(names, "first").select(F.col("id").alias("vec_id"), "n_links", "component_id", kept)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of equal label with a cosine of 0.98 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
