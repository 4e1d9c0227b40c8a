"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the covariance come from a block of vectors ``Q``
that is multiplied by the covariance again and again. Every product ``V Q`` is
one distributed pass over the centred vectors, ``Xᵀ(X Q) / n``; the covariance
itself is never formed. A Chebyshev polynomial of the passes keeps the unwanted
part of the spectrum small while the wanted part grows. QR and a Rayleigh-Ritz
step then turn the block into eigenvector estimates, until the residual of every
wanted pair certifies it. The driver holds blocks of ``dimensions x block`` numbers only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointlake.session import fresh_dir

# Whole numbers up to this size are exact as doubles.
EXACT = 1 << 52


class Basis(NamedTuple):
    """Eigenvectors (columns of ``vectors``) of the covariance of ``n`` vectors with per-dimension sums ``sums``."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float


def on_grid(vector: Column, steps: int = 64) -> Column:
    """Every entry as the whole number ``floor(steps * entry)``, so that nearly equal vectors become equal.

    Null if the vector is null or has a null or non-finite entry. Products beyond
    ±2^52 count as that limit.
    """
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))))

    def whole(c: Column) -> Column:
        return F.greatest(F.least(F.floor(c.cast("double") * F.lit(float(steps))), F.lit(EXACT)), F.lit(-EXACT))

    return F.when(usable, F.transform(vector, whole))


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``x - sums / n``, without the rounding that large means would bring."""
    low = np.array([s // n for s in sums], np.int64)
    rest = np.array([(s % n) / n for s in sums])
    return (x - low) - rest


def _matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def covariance_times(fit: DataFrame, n: int, sums: list[int], block: np.ndarray) -> tuple[np.ndarray, float]:
    """``V @ block`` for the covariance ``V`` of the column ``x`` of ``fit``, and the trace of ``V``.

    Each task adds up its own rows; Spark adds the tasks' sums row by row.
    """
    dims, width = block.shape

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, width + 1))
        for batch in batches:
            x = _centred(_matrix(batch.column(0), dims), n, sums)
            total[:, :width] += x.T @ (x @ block)
            total[:, width] += np.einsum("ij,ij->j", x, x)
        rows = pa.FixedSizeListArray.from_arrays(total.ravel(), width + 1).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims, dtype=np.int32)), rows], ["i", "part"])

    parts = fit.select("x").mapInArrow(partial, "i int, part array<double>")
    sums_of = F.array(*(F.sum(F.col("part")[j]) for j in range(width + 1)))
    found = sorted(parts.groupBy("i").agg(sums_of.alias("row")).collect())
    product = np.array([row for _, row in found]) / n
    return product[:, :width], float(product[:, width].sum())


def fit_basis(vectors: DataFrame, components: int = 16, degree: int = 8, tolerance: float = 1e-12, seed: int = 7) -> Basis | None:
    """The leading eigenvectors of the covariance of the column ``x`` (arrays of longs of one length).

    The block has twice as many vectors as ``components`` asks for. The iteration ends
    when each wanted pair ``(e, q)`` has ``|V q - e q| <= tolerance * e_1``, or when
    rounding keeps the residuals from falling further. Directions without any
    variance are left out. None if there are no rows.
    """
    totals = vectors.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(
        F.count("*").alias("n"), F.sum(F.col("c").cast("decimal(38,0)")).alias("s")
    ).collect()
    if not totals:
        return None
    n, sums = totals[0].n, [int(row.s) for row in sorted(totals)]
    dims = len(sums)
    width = min(dims, 2 * components)
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, width)))[0]
    product, trace = covariance_times(vectors, n, sums, block)
    low, worst, stalled = np.inf, np.inf, 0
    while True:
        _, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        turn = turn[:, ::-1]
        block, product = block @ turn, product @ turn
        ritz = np.einsum("ij,ij->j", block, product)
        residual = np.linalg.norm(product - block * ritz, axis=0)
        now = residual[:components].max()
        stalled = stalled + 1 if now > worst / 2 else 0
        worst = min(worst, now)
        if now <= tolerance * ritz[0] or width == dims or stalled == 3:
            break
        # The unwanted spectrum: up to the smallest value of the block, and down to 0 if the guess of its lower end fails.
        high = ritz[-1]
        low = 0.0 if stalled else max(0.0, min(low, (ritz - residual)[-1]))
        centre, half = (high + low) / 2, max((high - low) / 2, 1e-3 * high)
        scale = first = half / (ritz[0] - centre)
        older, newer = block, (product - centre * block) * (first / half)
        for _ in range(degree - 1):
            following = 1 / (2 / first - scale)
            times, _ = covariance_times(vectors, n, sums, newer)
            older, newer = newer, (times - centre * newer) * (2 * following / half) - scale * following * older
            scale = following
        block = np.linalg.qr(newer)[0]
        product, _ = covariance_times(vectors, n, sums, block)
    kept = np.flatnonzero(ritz[:components] > 1e-12 * max(ritz[0], 0.0))
    values, vectors_found = ritz[kept], block[:, kept]
    scaled = vectors_found / np.sqrt(values)
    spread = scaled.T @ (product[:, kept] / np.sqrt(values))
    error = float(np.abs(spread - np.eye(len(kept))).max()) if len(kept) else 0.0
    return Basis(n, sums, values, vectors_found, trace, error)


def _squared_deviation(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """The exact sum of ``(n * x - sums) ** 2`` of every row; None beyond 64 bits."""
    low = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], np.int64)
    largest = n * (float(np.abs(x - low).max(initial=0)) + 1)
    if largest**2 * x.shape[1] < 2.0**62:
        return ((n * (x - low) - rest) ** 2).sum(axis=1).tolist()
    exact = ((n * (x - low).astype(object) - rest.astype(object)) ** 2).sum(axis=1)
    return [int(v) if v < 1 << 63 else None for v in exact]


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "x", components: int = 16) -> DataFrame:
    """``id_col, component, n, deviation, whitened, explained, identity_error``: each vector along each leading component.

    Vectors hold whole numbers (see ``on_grid``). The covariance is that of the ``n``
    distinct ones, so that copies carry no weight. Over them, ``whitened`` has mean 0,
    variance 1 and no correlation; ``identity_error`` is the largest departure from that.
    ``deviation`` is the exact squared distance from their mean, times ``n`` squared (null
    beyond 64 bits). Null and empty vectors are left out, and so are vectors of another
    length than the most frequent one (the longest, if several are). Repeated rows
    give repeated rows. If the vectors vary in fewer directions than ``components``, only
    those are returned: none for a single vector.
    """
    spark = vectors.sparkSession
    placed = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")).where("size(x) > 0")
    lengths = placed.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    alike = placed.where(F.size("x") == (lengths.dims if lengths else 0))
    path = fresh_dir(spark, "distinct-vectors")
    alike.select("x").distinct().write.parquet(path)
    basis = fit_basis(spark.read.schema("x array<bigint>").parquet(path), components)
    if basis is None:
        basis = Basis(0, [], np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    dims, scaled = len(basis.sums), basis.vectors / np.sqrt(basis.values)

    @F.pandas_udf("deviation bigint, whitened array<double>")
    def along(x: pd.Series) -> pd.DataFrame:
        rows = np.concatenate([np.zeros(0, np.int64), *x]).reshape(-1, dims)
        deviation = pd.array(_squared_deviation(rows, basis.n, basis.sums), dtype="Int64")
        return pd.DataFrame({"deviation": deviation, "whitened": list(_centred(rows, basis.n, basis.sums) @ scaled)})

    explained = F.array(*(F.lit(float(e / basis.trace)) for e in basis.values)).cast("array<double>")
    rows = alike.select("id", along("x").alias("a")).select("id", "a.deviation", F.posexplode("a.whitened").alias("i", "whitened"))
    return rows.select(
        F.col("id").alias(id_col), (F.col("i") + 1).alias("component"), F.lit(basis.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("i")).alias("explained"), F.lit(basis.identity_error).alias("identity_error"),
    )
