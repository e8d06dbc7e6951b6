"""Whitening of embeddings from exact sums of products, by bit slices.

Vector entries become whole numbers. Each block of rows shifts every dimension to begin at
0 and packs the bits of equal weight of all its rows into machine words. The set bits that
two such planes share, counted and weighted, add up to the exact sum of products of two
dimensions. The sums are centred as whole numbers before the eigenvectors are taken, so
nothing is lost to rounding however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole numbers are floor(SCALE * entry) + SHIFT; larger entries count as the LIMIT.
SCALE, SHIFT, LIMIT = 64, 1_000_000, 2.0**52
#: Rows whose bits are packed at once.
BLOCK = 8192
#: Eigenvalues below this share of the largest one are those of dimensions without variance.
LEAST_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Of the fit list: rows, sums and eigenvalues; a row of ``axes`` per component, scaled to variance 1."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: list[float]


def usable(vector: Column) -> Column:
    """The vector is not null and all its entries are finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """The vectors (lists of one length) as rows of whole numbers."""
    flat = pc.cast(vectors.flatten(), pa.float64()).to_numpy(zero_copy_only=False)
    scaled = np.clip(np.floor(flat.reshape(len(vectors), -1) * SCALE), -LIMIT, LIMIT)
    return scaled.astype(np.int64) + SHIFT


def product_sums(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The exact sum of each column of ``x`` and of the products of every two columns."""
    rows, width = x.shape
    lowest = x.min(axis=0)
    shifted = x - lowest
    planes, column, weight = [], [], []
    for bit in range(int(shifted.max()).bit_length()):
        bits = (shifted >> bit & 1).astype(np.uint8)
        some = np.flatnonzero(bits.any(axis=0))
        planes.append(np.packbits(np.pad(bits[:, some], ((0, -rows % 64), (0, 0))), axis=0).T)
        column.append(some)
        weight.extend([1 << bit] * len(some))
    products, sums = np.zeros((width, width), object), np.zeros(width, object)
    if weight:
        words = np.ascontiguousarray(np.concatenate(planes)).view(np.uint64)
        spread = np.zeros((len(weight), width), object)
        spread[np.arange(len(weight)), np.concatenate(column)] = weight
        # Sums of a block fit into 64 bits unless an entry is huge.
        if rows * int(shifted.max()) ** 2 < 1 << 62:
            spread = spread.astype(np.int64)
        shared = np.array([np.bitwise_count(words & plane).sum(axis=1, dtype=np.int64) for plane in words])
        products = (spread.T @ shared @ spread).astype(object)
        sums = (np.diagonal(shared) @ spread).astype(object)
    low = lowest.astype(object)
    products = products + np.outer(sums, low) + np.outer(low, sums) + rows * np.outer(low, low)
    return sums + rows * low, products


def fit(vectors: DataFrame, column: str, components: int = 32) -> Whitening | None:
    """The whitening of all rows of ``vectors``, whose vectors are usable and of one length.

    Null if there are no rows. Components without variance are left out. The tasks'
    sums are added up by Spark; only one row per two dimensions reaches the driver.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, 0, 0
        for batch in batches:
            x = whole_numbers(batch.column(0))
            for start in range(0, len(x), BLOCK):
                block_sums, block_products = product_sums(x[start : start + BLOCK])
                sums, products = sums + block_sums, products + block_products
            n += len(x)
        if n:
            values = [n, *sums.tolist(), *products[np.tril_indices(len(sums))].tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(map(Decimal, values), pa.decimal128(38, 0))], ["place", "value"])

    parts = vectors.select(column).mapInArrow(summed, "place int, value decimal(38, 0)")
    totals = [int(r.value) for r in sorted(parts.groupBy("place").agg(F.sum("value").alias("value")).collect())]
    if not totals:
        return None
    width = next(d for d in range(len(totals)) if 1 + d + d * (d + 1) // 2 == len(totals))
    n, sums, products = totals[0], totals[1 : width + 1], totals[width + 1 :]
    covariance = np.zeros((width, width))
    for i, j, product in zip(*np.tril_indices(width), products):
        covariance[i, j] = covariance[j, i] = (n * product - sums[i] * sums[j]) / n**2
    values, axes = np.linalg.eigh(covariance)
    kept = [i for i in range(width)[::-1] if values[i] > LEAST_VARIANCE * values[-1]][:components]
    return Whitening(n, sums, (axes[:, kept] / np.sqrt(values[kept])).T, (values[kept] / np.trace(covariance)).tolist())


def _deviations(x: np.ndarray, fitted: Whitening) -> np.ndarray:
    """n * x - S, as exact numbers."""
    mean = np.array([s // fitted.n for s in fitted.sums], np.int64)
    rest = [s % fitted.n for s in fitted.sums]
    centred = x - mean
    fits = len(fitted.sums) * (fitted.n * (int(np.abs(centred).max(initial=0)) + 1)) ** 2 < 1 << 63
    kind = np.int64 if fits else object
    return centred.astype(kind) * fitted.n - np.array(rest, kind)


def whiten(vector: Column, fitted: Whitening) -> Column:
    """Struct of ``deviation`` (the exact squared length of n * x - S) and ``whitened`` (one value per component)."""

    @F.arrow_udf("deviation decimal(38, 0), whitened array<double>")
    def whitened(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            apart = _deviations(whole_numbers(batch), fitted)
            lengths = pa.array(map(Decimal, (apart * apart).sum(axis=1).tolist()), pa.decimal128(38, 0))
            values = (apart / fitted.n).astype(np.float64) @ fitted.axes.T
            bounds = pa.array(np.arange(len(batch) + 1) * len(fitted.axes), pa.int32())
            yield pa.StructArray.from_arrays([lengths, pa.ListArray.from_arrays(bounds, values.ravel())], ["deviation", "whitened"])

    return whitened(vector)


def identity_error(whitened: DataFrame, column: str) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            w = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            w = np.column_stack([np.ones(len(w)), w])
            total = total + w.T @ w
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "value"])

    parts = whitened.select(column).mapInArrow(summed, "place int, value double")
    totals = np.array([r.value for r in sorted(parts.groupBy("place").agg(F.sum("value").alias("value")).collect())])
    totals = totals.reshape(round(len(totals) ** 0.5), -1)
    means = totals[0, 1:] / totals[0, 0]
    covariance = totals[1:, 1:] / totals[0, 0] - np.outer(means, means)
    return float(np.abs(covariance - np.eye(len(means))).max(initial=0.0))


def whitened_components(vectors: DataFrame, key: str, column: str, components: int = 32) -> DataFrame:
    """A row per vector and component: the key, component (from 1, by falling variance), n, deviation,
    whitened, explained and identity_error.

    Vectors that are null, empty or hold null or non-finite entries are left out, and so are
    those of another length than most. An empty table gives no rows.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(column).alias("vector")).where(usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head()
    rows = rows.where(F.size("vector") == (sizes.size if sizes else 0))
    fitted = fit(rows, "vector", components) if sizes else None
    if fitted is None:
        fitted, error = Whitening(1, [], np.zeros((0, 0)), []), 0.0
    else:
        error = identity_error(rows.select(whiten(F.col("vector"), fitted).alias("w")).select("w.whitened"), "whitened")
    explained = F.array(*map(F.lit, fitted.explained)).cast("array<double>")
    done = rows.select("key", whiten(F.col("vector"), fitted).alias("w")).select("key", "w.deviation", F.posexplode("w.whitened").alias("at", "whitened"))
    return done.select(
        F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
        "whitened", explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )
