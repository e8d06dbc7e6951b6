"""Tuning one-vs-rest linear SVMs, with the models of many settings fitted in the same passes.

Cross-validation needs a model per fold, regularisation and label. Fitted one by one, each takes a
dozen passes over the training rows. Here a pass serves as many of them as fit in memory: tasks sum
the hinge loss and its gradient over their rows for every model, and L-BFGS takes a step of each
model's own. As in MLlib, features are centred and scaled by their deviation in the model's training
rows, and the intercept is not regularised.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictlab.operators.metrics import metrics_from_confusion

# Weights of the models that are fitted together, and the feature values of a chunk of rows.
WEIGHTS_AT_ONCE = 1 << 21
CHUNK_VALUES = 20_000
# Steps that L-BFGS remembers, and how often it halves a step that does not lower the loss enough.
REMEMBERED = 5
HALVINGS = 10


class Chunk(NamedTuple):
    """Rows as a sparse matrix, by row and by feature. The last feature is 1 in every row."""

    labels: np.ndarray
    folds: np.ndarray
    features: np.ndarray
    values: np.ndarray
    row_starts: np.ndarray
    by_feature: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """A row per row of the chunk and a column per model."""
        return np.add.reduceat(weights[self.features] * self.values[:, None], self.row_starts)

    def add_transposed(self, per_row: np.ndarray, total: np.ndarray) -> None:
        """Add to ``total`` each feature's sum of value x ``per_row``."""
        row = np.repeat(np.arange(len(self.labels)), np.diff(self.row_starts, append=len(self.values)))
        features, starts = np.unique(self.features[self.by_feature], return_index=True)
        total[features] += np.add.reduceat(per_row[row[self.by_feature]] * self.values[self.by_feature, None], starts)


def _chunks(rows: Iterator) -> Iterator[Chunk]:
    def chunk() -> Chunk:
        features = np.concatenate([v[0] for v in vectors])
        starts = np.cumsum([0] + [len(v[0]) for v in vectors[:-1]])
        values = np.concatenate([v[1] for v in vectors])
        return Chunk(np.array(labels), np.array(folds), features, values, starts, np.argsort(features, kind="stable"))

    labels, folds, vectors, held = [], [], [], 0
    for label, fold, vector in rows:
        dense = vector.toArray() if not hasattr(vector, "indices") else None
        at = vector.indices if dense is None else np.flatnonzero(dense)
        found = vector.values if dense is None else dense[at]
        labels.append(label)
        folds.append(fold)
        vectors.append((np.append(at, vector.size), np.append(found, 1.0)))
        held += len(at) + 1
        if held >= CHUNK_VALUES:
            yield chunk()
            labels, folds, vectors, held = [], [], [], 0
    if labels:
        yield chunk()


def _summed(chunks: RDD, shape: tuple[int, int], add_chunk: Callable[[Chunk, np.ndarray], None]) -> np.ndarray:
    """The sum over all chunks of what ``add_chunk`` adds to an array of ``shape``."""

    def part(held: Iterator[Chunk]) -> Iterator[np.ndarray]:
        total = np.zeros(shape)
        for chunk in held:
            add_chunk(chunk, total)
        yield total

    return chunks.mapPartitions(part).treeReduce(add)


def minimise(loss: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], shape: tuple[int, int], steps: int) -> np.ndarray:
    """The columns that ``steps`` steps of L-BFGS from 0 lead to, each column a problem of its own.

    ``loss`` takes some columns and their numbers and returns their losses and gradients.
    """
    dot = lambda a, b: np.einsum("ij,ij->j", a, b)
    ratio = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=b > 1e-12)
    at = np.zeros(shape)
    value, slope = loss(at, np.arange(shape[1]))
    past: list[tuple[np.ndarray, np.ndarray]] = []
    moving = np.ones(shape[1], bool)
    for _ in range(steps):
        way, shares = -slope, []
        for moved, turned in reversed(past):
            shares.append(ratio(dot(moved, way), dot(moved, turned)))
            way -= shares[-1] * turned
        if past:
            scale = ratio(dot(*past[-1]), dot(past[-1][1], past[-1][1]))
            way *= np.where(scale > 0, scale, 1.0)
        for (moved, turned), share in zip(past, reversed(shares)):
            way += (share - ratio(dot(turned, way), dot(moved, turned))) * moved
        descent = dot(way, slope)
        size = np.ones(shape[1]) if past else ratio(np.ones(shape[1]), np.sqrt(dot(slope, slope)))
        before, before_slope, open_ = at.copy(), slope.copy(), np.flatnonzero(moving & (descent < 0))
        for _ in range(HALVINGS):
            if not len(open_):
                break
            tried = before[:, open_] + size[open_] * way[:, open_]
            new, new_slope = loss(tried, open_)
            good = new <= value[open_] + 1e-4 * size[open_] * descent[open_]
            done = open_[good]
            at[:, done], slope[:, done], value[done] = tried[:, good], new_slope[:, good], new[good]
            open_ = open_[~good]
            size[open_] /= 2
        # Where no step helps, the next one would not either.
        moving &= (at != before).any(0)
        past = [*past, (at - before, slope - before_slope)][-REMEMBERED:]
    return at


def _fit(chunks: RDD, folds: np.ndarray, labels: np.ndarray, penalties: np.ndarray, moments: np.ndarray, steps: int) -> np.ndarray:
    """A column of weights per model, the intercept last. A model learns to tell its label from
    the others, on the rows outside its fold."""
    context = chunks.context
    n = moments[0, -1, folds]
    mean = moments[0][:, folds] / n
    deviation = np.sqrt(np.maximum(moments[1][:, folds] / n - mean**2, 0.0))
    scale = np.divide(1.0, deviation, out=np.zeros_like(deviation), where=deviation > 1e-9)
    mean[-1], scale[-1] = 0.0, 1.0

    def unscaled(weights: np.ndarray, models: np.ndarray) -> np.ndarray:
        plain = weights * scale[:, models]
        plain[-1] -= (mean[:, models] * plain).sum(0)
        return plain

    def loss(weights: np.ndarray, models: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shared = context.broadcast((unscaled(weights, models), labels[models], folds[models]))

        def add_chunk(chunk: Chunk, total: np.ndarray) -> None:
            plain, label, fold = shared.value
            sign = np.where(chunk.labels[:, None] == label, 1.0, -1.0)
            short = np.maximum(1.0 - sign * chunk.times(plain), 0.0) * (chunk.folds[:, None] != fold)
            total[-1] += short.sum(0)
            chunk.add_transposed(np.where(short > 0, -sign, 0.0), total)

        total = _summed(chunks, (len(weights) + 1, len(models)), add_chunk) / n[models]
        shared.destroy()
        slope = (total[:-1] - mean[:, models] * total[-2]) * scale[:, models]
        slope[:-1] += penalties[models] * weights[:-1]
        return total[-1] + penalties[models] / 2 * (weights[:-1] ** 2).sum(0), slope

    return unscaled(minimise(loss, (len(mean), len(folds)), steps), np.arange(len(folds)))


def best_regularisation(rows: DataFrame, choices: Sequence[float], k: int, steps: int) -> float:
    """The one of ``choices`` with the best mean weighted F1 over k folds, ties to the first.

    ``rows`` hold label, features and fold. The label of the largest margin wins, among those that
    the fold's training rows have.
    """
    spark = rows.sparkSession
    context = spark.sparkContext
    sizes = {(r["fold"], r["label"]): r["n"] for r in rows.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    present = sorted({label for _, label in sizes})
    known = np.array([[any(sizes.get((f, c)) for f in range(k) if f != h) for c in present] for h in range(k)])
    width = rows.select("features").head()[0].size + 1
    spread = rows.select("label", "fold", "features").repartition(max(rows.rdd.getNumPartitions(), context.defaultParallelism))
    chunks = spread.rdd.mapPartitions(_chunks).persist(StorageLevel.MEMORY_AND_DISK)

    def add_moments(chunk: Chunk, total: np.ndarray) -> None:
        outside = (chunk.folds[:, None] != np.arange(k)).astype(float)
        chunk.add_transposed(outside, total[:width])
        chunk._replace(values=chunk.values**2).add_transposed(outside, total[width:])

    moments = _summed(chunks, (2 * width, k), add_moments).reshape(2, width, k)
    settings = [(fold, i) for fold in range(k) for i in range(len(choices))]
    together = max(1, WEIGHTS_AT_ONCE // (width * len(present)))
    confusion: Counter = Counter()
    for start in range(0, len(settings), together):
        group = settings[start : start + together]
        folds, chosen = (np.repeat([s[j] for s in group], len(present)) for j in (0, 1))
        weights = _fit(chunks, folds, np.tile(present, len(group)), np.array(choices)[chosen], moments, steps)
        shared = context.broadcast(weights)

        def judged(held: Iterator[Chunk], group=group, shared=shared) -> Iterator[Counter]:
            found: Counter = Counter()
            for chunk in held:
                margins = chunk.times(shared.value).reshape(len(chunk.labels), len(group), len(present))
                for j, (fold, i) in enumerate(group):
                    mine = chunk.folds == fold
                    winner = np.where(known[fold], margins[mine, j], -np.inf).argmax(1)
                    found.update((fold, i, label, present[w]) for label, w in zip(chunk.labels[mine].tolist(), winner))
            yield found

        confusion += chunks.mapPartitions(judged).treeReduce(add)
        shared.destroy()
    chunks.unpersist()
    counted = spark.createDataFrame([(*key, n) for key, n in confusion.items()], "fold int, choice int, label_id double, prediction double, n long")
    scores = metrics_from_confusion(counted, ["fold", "choice"]).groupBy("choice").agg((F.sum("f1") / k).alias("f1"))
    return choices[max(scores.collect(), key=lambda r: (r["f1"], -r["choice"]))["choice"]]
