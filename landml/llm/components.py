"""Connected components of links that are too many for one machine."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landml.plans.workspace import new_run_dir, write_table

# Far more than any number of links needs; reaching it means that something else is wrong.
ROUNDS = 100


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (bigint ``a``, ``b``); a component's name is its smallest node.

    Alternates two star steps: every node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows. Each round is written to
    the shared folder, so lineage stays short and a lost executor costs one
    round at most. Rounds grow with the logarithm of the component size. No
    links give no rows.
    """
    folder = new_run_dir(links.sparkSession, "components")
    edges = write_table(_downward(links), os.path.join(folder, "0"))
    seen = _state(edges)
    for k in range(1, ROUNDS):
        edges = write_table(_small_star(_large_star(edges)), os.path.join(folder, str(k)))
        now = _state(edges)
        if now == seen:
            break
        seen = now
    else:
        raise RuntimeError(f"components are still growing after {ROUNDS} rounds")
    roots = edges.select(F.col("lo").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def _downward(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(least.select("hi", F.col("m").alias("lo"))).distinct()


def local_roots(n: int, a: np.ndarray, b: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
    """The smallest index reachable from each of ``n`` points over the links ``a``-``b``, on top of earlier ``roots``."""
    roots = np.arange(n) if roots is None else roots
    while True:
        x, y = roots[a], roots[b]
        open_ = x != y
        if not open_.any():
            return roots
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (up := roots[roots]).tobytes() != roots.tobytes():
            roots = up
