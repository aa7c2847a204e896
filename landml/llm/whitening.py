"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

1. Each partition follows the eigenvectors of its own vectors one vector at a
   time, and the partitions' spectra are merged direction by direction.
2. These directions are nearly those of all vectors. One more pass measures
   the covariance along them, from centred vectors, and a rotation of the
   directions makes it exactly diagonal.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landml.llm.spectrum import EPS, Spectrum
from landml.plans.workspace import new_run_dir, write_table

STEPS_PER_UNIT = 64
OFFSET = 1_000_000
# Entries count up to this size; larger ones would not fit the exact sums.
LARGEST = float(1 << 40)
# Partial results merged by one task.
FAN = 256
PARTIAL = "part bigint, sums array<double>"


class Centre:
    """The exact mean of integer vectors, ``whole + rest / n`` in each dimension."""

    def __init__(self, sums: list[int], n: int):
        self.n = n
        self.whole = np.array([s // n for s in sums], np.int64)
        self.rest = np.array([s % n for s in sums], np.int64)

    def offsets(self, column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Whole numbers ``d`` with ``n * x - sums = n * d - rest``, and the centred vectors."""
        d = column.flatten().to_numpy().reshape(-1, len(self.whole)) - self.whole
        return d, d - self.rest / self.n

    def deviations(self, d: np.ndarray) -> pa.Array:
        """Sum of ``(n * x - sums) ** 2`` per vector; null where it passes 64 bits."""
        rough = ((self.n * d.astype(float) - self.rest) ** 2).sum(axis=1)
        fits = rough < 2.0**63 * (1 - 1e-9)
        exact = ((self.n * d[fits] - self.rest) ** 2).sum(axis=1)
        out = np.zeros(len(d), np.int64)
        out[fits] = exact
        return pa.array(out, mask=~fits)


def _scaled(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, x)`` of the vectors without null or non-finite entries, in whole steps."""
    entries = F.col(vector_col).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    step = F.transform(entries, lambda c: F.floor(STEPS_PER_UNIT * F.least(F.greatest(c, F.lit(-LARGEST)), F.lit(LARGEST))) + OFFSET)
    return vectors.where(entries.isNotNull() & finite).select(F.col(id_col).alias("vec_id"), step.alias("x"))


def _row(part: int, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([part], pa.int64()), pa.array([sums.ravel()], pa.list_(pa.float64()))], names=["part", "sums"])


def _partials(batches: Iterator[pa.RecordBatch], start: Callable, add: Callable, pack: Callable) -> Iterator[pa.RecordBatch]:
    """One packed result per partition of ``(part, x)`` rows."""
    state, part = start(), None
    for batch in batches:
        if batch.num_rows:
            part = batch.column(0)[0].as_py()
            state = add(state, batch.column(1))
    if part is not None:
        yield _row(part, pack(state))


def _merged(table: pa.Table, fold: Callable) -> pa.Table:
    rows = (r.values.to_numpy() for chunk in table["sums"].chunks for r in chunk)
    return pa.Table.from_batches([_row(table["part"][0].as_py(), fold(rows))])


def over_all(fit: DataFrame, start: Callable, add: Callable, fold: Callable, pack: Callable = np.asarray) -> np.ndarray:
    """A result of fixed size from all vectors: one per partition, merged FAN ways and then in one task."""
    numbered = fit.select(F.spark_partition_id().cast("bigint").alias("part"), "x")
    parts = numbered.mapInArrow(partial(_partials, start=start, add=add, pack=pack), PARTIAL)
    for groups in (F.col("part") % FAN, F.lit(0)):
        parts = parts.groupBy(groups.alias("fan")).applyInArrow(lambda table: _merged(table, fold), PARTIAL)
    return np.array(parts.first()["sums"])


def _seen(spectrum: Spectrum, column: pa.ListArray, centre: Centre) -> Spectrum:
    for vector in centre.offsets(column)[1]:
        spectrum.add(vector)
    return spectrum


def _packed(s: Spectrum) -> np.ndarray:
    return np.concatenate([[s.n], s.mean, s.values, s.vectors.ravel()])


def _folded_spectra(rows: Iterator[np.ndarray], dims: int) -> np.ndarray:
    total = Spectrum(dims)
    for row in rows:
        other = Spectrum(dims)
        other.n, other.mean, other.values = int(row[0]), row[1 : dims + 1], row[dims + 1 : 2 * dims + 1]
        other.vectors = row[2 * dims + 1 :].reshape(dims, dims)
        if not total.n:
            total, other.values, other.vectors = other, other.values.copy(), other.vectors.copy()
        else:
            total.merge(other)
    return _packed(total)


def scatter_along(fit: DataFrame, centre: Centre, directions: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors along the given directions (columns)."""

    def add(total: np.ndarray, column: pa.ListArray) -> np.ndarray:
        along = centre.offsets(column)[1] @ directions
        return total + along.T @ along

    size = directions.shape[1]
    return over_all(fit, lambda: np.zeros((size, size)), add, sum).reshape(size, size) / centre.n


def principal_components(fit: DataFrame, centre: Centre) -> tuple[np.ndarray, np.ndarray]:
    """Variances, falling, and unit directions (columns) of all vectors ``x`` of ``fit``."""
    dims = len(centre.whole)
    packed = over_all(
        fit, lambda: Spectrum(dims), lambda s, column: _seen(s, column, centre), lambda rows: _folded_spectra(rows, dims), _packed
    )
    near = packed[2 * dims + 1 :].reshape(dims, dims)
    # A matrix as wide as a vector: all that is left to do on the driver.
    values, turn = np.linalg.eigh(scatter_along(fit, centre, near))
    return values[::-1], (near @ turn)[:, ::-1]


def _whitened(batches: Iterator[pa.RecordBatch], centre: Centre, filters: np.ndarray, explained: np.ndarray, error: float) -> Iterator[pa.RecordBatch]:
    k = filters.shape[1]
    for batch in batches:
        if not batch.num_rows:
            continue
        d, centred = centre.offsets(batch.column(1))
        each = pa.array(np.repeat(np.arange(len(d)), k))
        yield pa.record_batch({
            "vec_id": batch.column(0).take(each),
            "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(d))),
            "n": pa.array(np.full(len(each), centre.n)),
            "deviation": centre.deviations(d).take(each),
            "whitened": pa.array((centred @ filters).ravel()),
            "explained": pa.array(np.tile(explained, len(d))),
            "identity_error": pa.array(np.full(len(each), error)),
        })


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``, a row for each vector and component.

    Entries are read in steps of 1/64. Mean and covariance weigh each of the
    ``n`` different vectors once, so copies do not shift them. ``whitened`` is
    the centred vector along the component, over its standard deviation;
    ``explained`` the component's share of all variance; ``deviation`` the
    exact squared distance from the mean, times ``n`` squared;
    ``identity_error`` the largest entry by which the measured covariance of
    the results differs from the identity.

    Vectors that are null or hold a null, NaN or infinite entry are left out,
    and so are those of another length than most. Rows with repeated or null
    ids are whitened one by one; other columns are not read. Components
    without variance do not exist: an empty table, or copies of one vector,
    give no rows. Components of equal variance may come in any rotation, the
    same for all rows. Entries beyond 2**40 count as 2**40, and a deviation
    of more than 64 bits is null.
    """
    folder = new_run_dir(vectors.sparkSession, "whitening")
    rows = _scaled(vectors, id_col, vector_col)
    schema = (
        f"vec_id {dict(rows.dtypes)['vec_id']}, component int, n bigint, deviation bigint, whitened double, "
        "explained double, identity_error double"
    )
    fit = write_table(rows.select("x").distinct(), os.path.join(folder, "fit"))
    # One row per length that occurs.
    lengths = fit.groupBy(F.size("x").alias("dims")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("dims")).first()
    nothing = vectors.sparkSession.createDataFrame([], schema)
    if not lengths or not lengths["dims"]:
        return nothing
    fit, rows = (t.where(F.size("x") == lengths["dims"]) for t in (fit, rows))
    # One number per dimension.
    sums = fit.select(F.posexplode("x").alias("k", "v")).groupBy("k").agg(F.sum(F.col("v").cast("decimal(20,0)")).alias("s"))
    centre = Centre([int(r["s"]) for r in sums.orderBy("k").collect()], lengths["n"])
    variances, directions = principal_components(fit, centre)
    total = variances.sum()
    some = int((variances[:components] > len(variances) * EPS * total).sum())
    if not some:
        return nothing
    filters = directions[:, :some] / np.sqrt(variances[:some])
    error = float(np.abs(scatter_along(fit, centre, filters) - np.eye(some)).max())
    apply = partial(_whitened, centre=centre, filters=filters, explained=variances[:some] / total, error=error)
    return rows.mapInArrow(apply, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
