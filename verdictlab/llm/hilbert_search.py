"""Nearest neighbours by inner product, along shifted space-filling curves.

Each curve projects the vectors onto a few random directions, shifts them and orders them by
their place on a Hilbert curve. Spark range-partitions each order; a query is compared with
the vectors in the windows around its key, and its finds on all curves are merged.

That gives each query a score that a better neighbour must beat. Runs of neighbours on the
first curve form blocks with a centre and a radius, which bound the inner product with any of
their vectors. The blocks that could still hold a better neighbour are scanned too, so the
result is exact. Queries meet blocks in bounded groups of both.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdictlab.functions.ranking import positions
from verdictlab.llm.tables import stored

#: Curves, directions and bits of each curve's keys.
CURVES, DIRECTIONS, BITS = 4, 6, 8
#: Vectors in a window; a query sees its own, the one before and the one after.
WINDOW = 512
#: Vectors in a block, blocks and queries that one task compares.
BLOCK, ROWS_AT_ONCE, QUERIES_AT_ONCE = 512, 16_384, 2048
#: Decimals to which sums of products agree whatever their order, for vectors of length near 1.
DECIMALS = 12

_FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(places: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of points with whole coordinates of so many bits (Skilling's transform)."""
    x = places.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        q = 1 << bit
        for i in range(len(x)):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> bit & 1)
    return key


def _matrix(column: pa.Array | pd.Series, size: int) -> np.ndarray:
    if isinstance(column, pd.Series):
        return np.stack(column.to_numpy()) if len(column) else np.zeros((0, size))
    return column.flatten().to_numpy().reshape(-1, size)


def _curve_keys(size: int, seed: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(2), size)
            unit = x / np.linalg.norm(x, axis=1, keepdims=True) * np.sqrt(size)
            for curve in range(CURVES):
                random = np.random.default_rng(seed + curve)
                spread = 1 / (1 + np.exp(-1.7 * (unit @ (random.standard_normal((size, DIRECTIONS)) / np.sqrt(size)))))
                shifted = (spread + random.random(DIRECTIONS)) / 2
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), curve, np.int32)), pa.array(hilbert_keys(np.minimum(shifted * (1 << BITS), (1 << BITS) - 1))), *batch.columns], ["curve", "place", "vec_id", "is_query", "vector"]
                )

    return keys


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query, its k nearest of the vectors but itself: ties to the smaller id, none below ``least``."""
    # Rounding evens out what the order of additions changes, whatever the query's length.
    unit = np.exp2(np.frexp(np.abs(queries).max(axis=1, initial=0.0))[1])[:, None]
    scores = np.round((queries / unit) @ vectors.T, DECIMALS) * unit
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    for i, row in enumerate(scores):
        bar = -np.inf if len(row) <= k else np.partition(row, len(row) - k)[len(row) - k]
        bar = bar if least is None else max(bar, least[i])
        near = np.flatnonzero((row >= bar) & (row > -np.inf))
        near = near[np.lexsort((ids[near], -row[near]))[:k]]
        if len(near):
            yield np.full(len(near), query_ids[i]), ids[near], (vectors[near] * queries[i]).sum(axis=1)


def _columns(found: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    return [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]


def _search_windows(size: int, k: int):
    """Over rows in the order of one curve or more: each query's nearest in the windows around it."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows: list[tuple[np.ndarray, ...]] = []

        def middle(at: int) -> pa.RecordBatch:
            curve, ids, asks, x = windows[at]
            near = [w for w in windows[max(0, at - 1) : at + 2] if len(w[0]) and w[0][0] == curve[0]]
            found = list(_best(x[asks], ids[asks], np.concatenate([w[3] for w in near]), np.concatenate([w[1] for w in near]), k))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in _columns(found)], ["query_id", "vec_id", "score"])

        for batch in batches:
            curve, ids, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2, 3))
            x = _matrix(batch.column(4), size)
            cuts = np.unique(np.concatenate([np.arange(0, len(ids), WINDOW), np.flatnonzero(np.diff(curve)) + 1, [len(ids)]]).astype(int))
            for a, b in zip(cuts, cuts[1:]):
                windows.append((curve[a:b], ids[a:b], asks[a:b], x[a:b]))
                if len(windows) > 1:
                    yield middle(len(windows) - 2)
                del windows[:-2]
        if windows:
            yield middle(len(windows) - 1)

    return search


def _scan_blocks(size: int, k: int):
    """A group of queries against a group of rows, block by block; skips blocks that are too far for all."""

    def scan(asks: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asks) and len(rows):
            rows = rows.sort_values(["place", "vec_id"])
            queries, x, ids = _matrix(asks["query"], size), _matrix(rows.vector, size), rows.vec_id.to_numpy()
            lengths, least, names = np.linalg.norm(queries, axis=1), asks.least.to_numpy(), asks.query_id.to_numpy()
            for at in range(0, len(x), BLOCK):
                part = x[at : at + BLOCK]
                centre = part.mean(axis=0)
                radius = np.linalg.norm(part - centre, axis=1).max()
                open_ = queries @ centre + lengths * radius >= least
                found += _best(queries[open_], names[open_], part, ids[at : at + BLOCK], k, least[open_])
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), _columns(found))))

    return scan


def _nearest(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding", seed: int = 7) -> DataFrame:
    """The k nearest of all other rows for each row where ``queries`` holds: query_id, rank, vec_id, score.

    Rows take no part if their key is null or their vector is null, all zeros, holds a null or a
    number that is not finite, or has another length than most. Rows that share a key count as
    one, with the smallest of their vectors.
    """
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.coalesce(queries, F.lit(False)).alias("is_query"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & fine)
    largest = F.max(F.array_max(F.transform("vector", F.abs)))
    usual = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"), largest.alias("largest")).orderBy(F.desc("n"), "size").first()
    size = usual.size if usual else 1
    # All numbers are brought near 1 by a power of two, which changes no digit of a score.
    unit = 2.0 ** math.frexp(usual.largest)[1] if usual else 1.0
    rows = rows.where(F.size("vector") == size).withColumn("vector", F.transform("vector", lambda x: x / unit)).groupBy("vec_id").agg(F.max("is_query").alias("is_query"), F.min("vector").alias("vector"))
    placed = stored(rows.mapInArrow(_curve_keys(size, seed), "curve int, place long, vec_id long, is_query boolean, vector array<double>"), "curves")
    ordered = placed.repartitionByRange("curve", "place", "vec_id").sortWithinPartitions("curve", "place", "vec_id")
    near = stored(_nearest(ordered.mapInArrow(_search_windows(size, k), _FOUND), k), "near")

    bars = near.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).otherwise(float("-inf")).alias("least"))
    first = placed.where("curve = 0")
    total, asked = first.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    parts, groups = -(-max(1, total) // ROWS_AT_ONCE), -(-max(1, asked) // QUERIES_AT_ONCE)
    part = F.floor(F.col("at") / ROWS_AT_ONCE).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    numbered = positions(first.select("place", "vec_id", "vector"), [F.col("place"), F.col("vec_id")], pos_col="at")
    blocks = numbered.select("place", "vec_id", "vector", part.alias("part")).withColumn("group", every(groups))
    asks = first.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).join(bars, "query_id", "left").fillna(float("-inf"), ["least"])
    asks = asks.withColumn("least", F.col("least") - 10.0**-DECIMALS).withColumn("group", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int")).withColumn("part", every(parts))
    more = asks.groupBy("part", "group").cogroup(blocks.groupBy("part", "group")).applyInPandas(_scan_blocks(size, k), _FOUND)
    found = _nearest(near.select("query_id", "vec_id", "score").unionByName(more), k)
    return found.select("query_id", "rank", "vec_id", (F.col("score") * unit * unit).alias("score"))
