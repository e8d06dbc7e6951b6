"""Toxic passages as maximal-scoring segments of token log-odds.

Words get a log-likelihood ratio between toxic and clean documents, smoothed with a
Dirichlet prior that follows the corpus frequencies. One linear scan per text finds
every maximal segment of positive score. Since the word scores are log-likelihood
ratios, the best segment of a clean text follows an extreme-value law with rate 1: about
``n * exp(-S)`` segments of a clean text with n words reach the score S. The passages'
evidence beyond that expectation is calibrated to a probability on the labelled rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictlab.llm.words import coded_slices

#: Labelled rows that the model is fitted on, at most (chosen by a hash of the key).
TRAINING_ROWS = 40_000
#: Word beginnings that share evidence between inflected forms of one stem.
STEM_LENGTHS = (4, 5, 6)
#: Weight of the prior, as a share of all counted words.
PRIOR_SHARE = 0.01
#: Standard errors by which a word's log-odds must exceed zero to count as toxic.
LEAST_Z = 3.0
#: Passages are reported when a clean text would hold fewer of their kind than this.
SIGNIFICANCE = 0.05
#: Distinct words that a task remembers between texts.
MEMO_WORDS = 300_000
#: Bytes of text that are scored at once. A worker keeps the memory that it once took.
SLICE_BYTES = 2 << 20

RESULT = "struct<score: double, passages: array<struct<start: int, end: int, score: double>>>"
RESULT_ARROW = pa.struct({"score": pa.float64(), "passages": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "score": pa.float64()}))})
_PUNCTUATION = " \t\n.,;:!?\"'()[]{}<>|*&%$#@/\\-_=+~`…«»“”„’‘"


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of toxic words and stems, of any other word, and the calibration."""

    odds: dict[str, float] = field(default_factory=dict)
    other: float = -0.01
    slope: float = 1.0
    intercept: float = -3.0


def _units(word: str) -> list[str]:
    """The word itself (marked, as stems are other units) and its beginnings, longest first."""
    return [f"{word}$", *(word[:k] for k in reversed(STEM_LENGTHS) if len(word) >= k)]


def _count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that hold each unit, by label; one partial row per task and unit."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())

    def rows() -> pa.RecordBatch:
        units = list(counts[0].keys() | counts[1].keys())
        columns = [[c[u] for u in units] for c in counts]
        for c in counts:
            c.clear()
        return pa.RecordBatch.from_arrays([pa.array(units, pa.string()), *(pa.array(c, pa.int64()) for c in columns)], ["unit", "clean", "toxic"])

    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            words = {w.strip(_PUNCTUATION) for w in set((text.as_py() or "").lower().split())} - {""}
            counts[toxic].update({u for w in words if len(w) <= 64 for u in _units(w)})
            counts[toxic][""] += len(words)
        if len(counts[0]) + len(counts[1]) > MEMO_WORDS:
            yield rows()
    yield rows()


class _Scanner:
    """Finds the maximal-scoring segments of texts."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model, self.memo = model, {}

    def _odds(self, token: str) -> float:
        word = token.lower().strip(_PUNCTUATION)
        found = next((self.model.odds[u] for u in _units(word) if u in self.model.odds), 0.0)
        if len(self.memo) >= MEMO_WORDS:
            self.memo.clear()
        if len(token) <= 64:
            self.memo[token] = found
        return found

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """For each text, its number of words and its maximal segments."""
        for coded in coded_slices(texts, size=SLICE_BYTES):
            memo = self.memo
            odds = np.array([memo[w] if w in memo else self._odds(w) for w in coded.words])[coded.codes]
            hits = np.flatnonzero(odds)
            first = np.searchsorted(hits, coded.bounds)
            for i, n in enumerate(coded.counts().tolist()):
                own = hits[first[i] : first[i + 1]]
                yield n, self.segments(zip((own - coded.bounds[i]).tolist(), odds[own].tolist())) if len(own) else []

    def segments(self, hits: Iterable[tuple[int, float]]) -> list[tuple[int, int, float]]:
        """(start, end, score) of every maximal segment, from the positions and odds of the model's words.

        A segment is maximal if no longer one around it scores more and every part of it
        that starts it or ends it is positive. Words outside the model all score the same
        small loss, so the scan only stops at the model's words.
        """
        # Each segment so far: start, end, total before it, total at its end, and the last one
        # before it that starts at a lower total (searches go from one to the next of these).
        segments: list[tuple[int, int, float, float, int]] = []
        total, last = 0.0, 0
        for i, odds in hits:
            before = total + self.model.other * (i - last)
            total, last = before + odds, i + 1
            start, low = i, before
            while True:
                j = len(segments) - 1
                while j >= 0 and segments[j][2] >= low:
                    j = segments[j][4]
                if j < 0 or segments[j][3] >= total:
                    break
                start, low = segments[j][0], segments[j][2]
                del segments[j:]
            segments.append((start, i + 1, low, total, j))
        return [(s, e, high - low) for s, e, low, high, _ in segments]

    def evidence(self, n: int, found: list[tuple[int, int, float]]) -> float:
        """Log of how much rarer the passages are than those of a clean text of n words."""
        expected = math.log(n + 1)
        beyond = [s - expected for _, _, s in found]
        return sum(x for x in beyond if x > 0) or max(beyond, default=-expected)


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit on rows of text and a label 0 or 1; other labels are left out.

    The caller bounds the rows (see ``bounded_labels``). Without toxic or without clean
    rows the model knows no toxic word and calls every text clean.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic"))
    counts = rows.mapInArrow(_count_units, "unit string, clean long, toxic long").groupBy("unit").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    totals = counts.where("unit = ''").first()
    if totals is None or not totals.clean or not totals.toxic:
        return ToxicityModel()
    prior = PRIOR_SHARE * (totals.clean + totals.toxic)
    share = prior * (F.col("clean") + F.col("toxic")) / (totals.clean + totals.toxic)
    scored = counts.where("unit != ''").select(
        "unit", "clean", "toxic",
        (F.log((F.col("toxic") + share) / (totals.toxic + prior)) - F.log((F.col("clean") + share) / (totals.clean + prior))).alias("odds"),
        F.sqrt(1 / (F.col("toxic") + share) + 1 / (F.col("clean") + share)).alias("error"),
    )
    toxic = scored.where((F.col("odds") > 1) & (F.col("odds") > LEAST_Z * F.col("error"))).collect()
    words = [r for r in toxic if r.unit.endswith("$")]
    lost = [min(0.5, sum(getattr(r, k) for r in words) / getattr(totals, k)) for k in ("toxic", "clean")]
    model = ToxicityModel({r.unit: r.odds for r in toxic}, min(-0.005, math.log1p(-lost[0]) - math.log1p(-lost[1])))
    return _calibrated(model, rows)


def _calibrated(model: ToxicityModel, rows: DataFrame) -> ToxicityModel:
    """Logistic regression of the label on the evidence, over a histogram of the rows."""

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(model)
        for batch in batches:
            found = [round(min(30.0, scanner.evidence(*x)) * 2) for x in scanner.scan(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), batch.column(1)], ["x", "toxic"])

    seen = rows.mapInArrow(evidence, "x int, toxic int").groupBy("x", "toxic").count().collect()
    x = np.array([r.x / 2 for r in seen])
    y = np.array([r.toxic for r in seen], dtype=float)
    n = np.array([r["count"] for r in seen], dtype=float)
    design, weights = np.stack([x, np.ones_like(x)], axis=1), np.array([0.5, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (n * (y - p)) - 0.1 * weights
        curve = (design * (n * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return ToxicityModel(model.odds, model.other, max(0.05, float(weights[0])), float(weights[1]))


def bounded_labels(labels: DataFrame, key: str = "doc_id", label: str = "toxic", rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` labelled keys at most, one row each, chosen by a hash of the key."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    keep = min(1.0, rows / max(1, known.count()))
    drawn = F.pmod(F.xxhash64(F.col(key), F.lit("training")), F.lit(1_000_000)) < int(keep * 1_000_000)
    return known.where(drawn).groupBy(key).agg(F.max(label).alias(label))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of ``score`` (0 to 1) and ``passages`` (word positions, end exclusive).

    A null, empty or blank text has no passage and gets the score of a clean text.
    """

    @F.arrow_udf(RESULT)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(model)
        for texts in batches:
            rows = []
            for n, found in scanner.scan(texts):
                x = model.slope * min(30.0, scanner.evidence(n, found)) + model.intercept
                least = math.log((n + 1) / SIGNIFICANCE)
                passages = [{"start": s, "end": e, "score": v} for s, e, v in found if v >= least]
                rows.append({"score": 1 / (1 + math.exp(-max(-700.0, x))), "passages": passages})
            yield pa.array(rows, RESULT_ARROW)

    return score(text)
