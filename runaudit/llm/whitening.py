"""Whitened embeddings: their leading components, each scaled to unit variance.

The components come from shifted Cholesky QR. Every pass adds up the Gram matrix of
the centred rows, takes its triangular factor, and solves the rows against it in
the next pass, which makes them more nearly orthogonal. The product of the factors
is the R of the rows' QR decomposition, whose singular values and vectors are theirs.
So no covariance is ever decomposed itself, which would halve the digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from runaudit.llm.storage import read_table

#: Gram matrices that are factored one after the other.
PASSES = 3
COMPONENTS = 8
#: Components with less than this share of the first one's spread are rounding errors.
LEAST_SPREAD = 1e-12


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, which all have the same length, as rows."""
    column = batch.column("v")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def added_up(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure``, an array of fixed shape, over the rows of all ``vectors`` (v)."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                new = measure(matrix(batch))
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_arrays([np.arange(total.size), total.ravel(), *(np.full(total.size, n) for n in (total.shape * 2)[:2])], ["i", "x", "rows", "cols"])

    sums = vectors.mapInArrow(partial, "i long, x double, rows long, cols long").groupBy("i", "rows", "cols").sum("x")
    sums = sums.toDF("i", "rows", "cols", "x").toPandas().sort_values("i")
    return sums["x"].to_numpy().reshape(sums["rows"].iloc[0], -1)


def solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """The Q of Q @ factor = rows, for an upper triangular factor, column by column."""
    q = np.zeros_like(rows)
    for j, pivot in enumerate(np.diag(factor)):
        q[:, j] = (rows[:, j] - q[:, :j] @ factor[:j, j]) / pivot
    return q


def triangle(gram: np.ndarray, n: int, first: bool) -> np.ndarray:
    """The upper triangular factor of a Gram matrix over ``n`` rows.

    The first one gets a shift, so that it has a factor in spite of rounding errors;
    later ones do if columns depend on each other.
    """
    size = len(gram)
    unit = np.finfo(float).eps / 2 * np.trace(gram)
    shift = 11 * (n * size + size * (size + 1)) * unit if first else 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(size)).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, size * unit)


@dataclass
class Whitening:
    """What ``whiten`` needs: the rows' number and sums, and per component its direction,
    variance and share of the whole variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (self.n * rows - self.sums) / self.n

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """A column per component; NaN for those without variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return self.centred(rows) @ self.directions / np.where(self.variances > 0, np.sqrt(self.variances), np.nan)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """``vectors`` with one more column, ``v``: the vector in double precision.

    Only vectors without null or non-finite entries stay, and of those only the ones
    of the commonest length, the greatest on ties.
    """
    rows = vectors.withColumn("v", vectors[column].cast("array<double>"))
    rows = rows.where("size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    common = rows.selectExpr("size(v) size").groupBy("size").count().orderBy("count", "size", ascending=False).first()
    return rows.where(f"size(v) = {common['size'] if common else 0}")


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The leading components of all rows of ``vectors`` (v, as ``usable`` gives them); None without rows.

    The variances have the number of rows as divisor. A component's greatest entry
    is positive. There are no more components than a vector has entries.
    """
    if vectors.isEmpty():
        return None
    n, *sums = added_up(vectors.select("v"), lambda rows: np.array([[len(rows), *rows.sum(0)]]))[0]
    found = Whitening(int(n), np.array(sums), *[np.zeros(0)] * 3)
    factors: list[np.ndarray] = []

    def gram(rows: np.ndarray) -> np.ndarray:
        rows = found.centred(rows)
        for factor in factors:
            rows = solved(rows, factor)
        return rows.T @ rows

    whole = np.eye(len(sums))
    for _ in range(PASSES):
        total = added_up(vectors.select("v"), gram)
        if not np.trace(total):  # all rows are equal
            whole = np.zeros_like(total)
            break
        factors = [*factors, triangle(total, found.n, not factors)]
        whole = factors[-1] @ whole
    _, spread, directions = np.linalg.svd(whole)
    spread[spread <= LEAST_SPREAD * max(spread[0], np.abs(found.sums).max() / found.n)] = 0
    directions = directions[:components].T
    found.directions = directions * np.sign(directions[np.abs(directions).argmax(0), np.arange(directions.shape[1])])
    found.variances = spread[:components] ** 2 / found.n
    found.explained = spread[:components] ** 2 / max((spread**2).sum(), np.finfo(float).tiny)
    return found


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """How far the whitened rows' covariance is from the identity, at most, over the components with variance."""
    live = np.flatnonzero(whitening.variances)

    def moments(rows: np.ndarray) -> np.ndarray:
        white = whitening.apply(rows)[:, live]
        return np.vstack([white.T @ white, white.sum(0)])

    if not len(live):
        return 0.0
    total = added_up(vectors.select("v"), moments) / whitening.n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(len(live))).max())


def deviations(rows: np.ndarray, whitening: Whitening) -> list[int | None]:
    """For rows of whole numbers, the exact sum of (n * x - sum) ** 2; None beyond 64 bits."""
    apart = whitening.n * rows - whitening.sums
    fits = (apart**2).sum(1) < 2.0**62
    exact = (np.where(fits[:, None], apart, 0).astype(np.int64) ** 2).sum(1)
    return [int(x) if good else None for x, good in zip(exact, fits)]


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A row per embedding and component, from entries in whole steps of 1/1024.

    Null for a component without variance. ``deviation`` is the embedding's squared
    distance from the mean, times the square of the number of embeddings.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = usable(read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    rows = rows.selectExpr("vec_id", "transform(v, c -> cast(floor(1024D * c) + 100000 as double)) v")
    whitening = fit(rows)
    if whitening is None:
        return spark.createDataFrame([], schema)
    error, count = identity_error(rows, whitening), len(whitening.variances)

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, many = matrix(batch), len(batch)
                out = pd.DataFrame({
                    "vec_id": batch.column("vec_id").to_pandas(integer_object_nulls=True).repeat(count).astype("Int64").array,
                    "component": np.tile(np.arange(1, count + 1), many), "n": whitening.n,
                    "deviation": pd.Series(deviations(x, whitening), dtype="Int64").repeat(count).array,
                    "whitened": whitening.apply(x).ravel(), "explained": np.tile(whitening.explained, many), "identity_error": error,
                })
                yield pa.RecordBatch.from_pandas(out, preserve_index=False, schema=fields)

    types = {"vec_id": pa.int64(), "component": pa.int32(), "n": pa.int64(), "deviation": pa.int64()}
    fields = pa.schema([(c.split()[0], types.get(c.split()[0], pa.float64())) for c in schema.split(", ")])
    return rows.mapInArrow(lines, schema)
