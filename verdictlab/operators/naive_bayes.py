"""Multinomial naive Bayes as DataFrame aggregations over long-form term counts.

The model is a table ``(label_id, term, log_prior, log_theta)``: one shuffle of the
training counts by (label, term) fits it, and scoring is a join of the test counts
with the model plus one aggregation per post. Predictions are the true label ids
even when a label is missing from training, and exact score ties go to the lowest
id.

With smoothing l, C labels present and V training terms:
log_prior_c = ln((n_c + l) / (N + C l)),  log_theta_cj = ln((s_cj + l) / (s_c + V l)).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictlab.operators.metrics import metrics_from_confusion
from verdictlab.settings import stable


def _safe_log(x: Column) -> Column:
    """ln(x), with ln(0) = -infinity (smoothing 0 can give empty cells)."""
    return F.when(x > F.lit(0.0), F.log(x)).otherwise(F.lit(float("-inf")))


def fit(counts: DataFrame, docs: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Fit on training ``counts`` (oid, term, count) and ``docs`` (oid, label_id).

    Returns (label_id, term, log_prior, log_theta), one row per present label and
    training term, zero counts included. The per-(label, term) sums are computed once;
    label-level figures (one row per label) are read on the driver, and the model is
    checkpointed so scoring reads it without recomputing the fit.
    """
    lam = float(smoothing)
    priors = {r["label_id"]: r["n"] for r in docs.groupBy("label_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    present = sorted(priors)
    n_rows, n_classes = sum(priors.values()), len(present)
    labelled = counts if "label_id" in counts.columns else counts.join(docs.select("oid", "label_id"), "oid")
    s_cj = (
        labelled.groupBy("label_id", "term")
        .agg(F.sum("count").cast("double").alias("s_cj"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    terms = s_cj.select("term").distinct()
    n_terms = terms.count()
    s_c = {r["label_id"]: r["s_c"] for r in s_cj.groupBy("label_id").agg(F.sum("s_cj").alias("s_c")).collect()}
    classes = F.array(
        *[
            F.struct(
                F.lit(c).alias("label_id"),
                F.lit(math.log((priors[c] + lam) / (n_rows + n_classes * lam))).alias("log_prior"),
                F.lit(float(s_c.get(c, 0.0)) + n_terms * lam).alias("denominator"),
            )
            for c in present
        ]
    )
    cells = terms.select("term", F.inline(classes)).join(s_cj, ["label_id", "term"], "left").fillna(0.0, ["s_cj"])
    log_theta = _safe_log(F.try_divide(F.col("s_cj") + F.lit(lam), F.col("denominator")))
    model = cells.select(
        F.col("label_id").cast("int").alias("label_id"), "term", "log_prior", log_theta.alias("log_theta")
    )
    # The model is scored against many rows; write it once and release the sums.
    model = stable(model)
    s_cj.unpersist()
    return model


def predict(counts: DataFrame, model: DataFrame, keys: Sequence[str] = ("oid", "label_id")) -> DataFrame:
    """Score documents from their term ``counts`` (*keys, term, count), where a document
    without tokens has one row with a null term. Terms not in the model are ignored.
    Returns (*keys, prediction).

    The model joins as one row per term with a weight per label, so a term count meets one
    row, and each document's scores come from a single aggregation.
    """
    priors = {r["label_id"]: r["log_prior"] for r in model.select("label_id", "log_prior").distinct().collect()}
    weight = lambda c: F.max(F.when(F.col("label_id") == c, F.col("log_theta"))).alias(f"_weight{c}")
    weights = model.groupBy("term").agg(*[weight(c) for c in sorted(priors)])
    total = lambda c: F.coalesce(F.sum(F.col("count") * F.col(f"_weight{c}")), F.lit(0.0))
    scores = [F.struct((F.lit(p) + total(c)).alias("score"), F.lit(-c).alias("neg_c")) for c, p in sorted(priors.items())]
    best = F.array_max(F.array(*scores)).alias("_best")
    scored = counts.join(weights, "term", "left").groupBy(*keys).agg(best)
    return scored.select(*keys, (-F.col("_best.neg_c")).cast("int").alias("prediction"))


def absorb_terms(model: DataFrame, terms: DataFrame, value: float) -> DataFrame:
    """``model`` for posts that all have ``value`` for each of ``terms``: what these add to a
    label's score moves to its prior, so the posts need no rows for them."""
    fixed = model.join(F.broadcast(terms.select("term")), "term")
    added = {r["label_id"]: r["added"] for r in fixed.groupBy("label_id").agg(F.sum("log_theta").alias("added")).collect()}
    if not added:
        return model
    more = F.coalesce(*[F.when(F.col("label_id") == c, F.lit(value * total)) for c, total in added.items()], F.lit(0.0))
    return model.join(F.broadcast(terms.select("term")), "term", "left_anti").withColumn("log_prior", F.col("log_prior") + more)


def with_every_document(counts: DataFrame, docs: DataFrame) -> DataFrame:
    """``counts`` with a row of no term for each of ``docs``, so that those without terms are scored too."""
    keys = [c for c in counts.columns if c not in ("term", "count")]
    none = docs.select(*keys, F.lit(None).cast("string").alias("term"), F.lit(0).cast(counts.schema["count"].dataType).alias("count"))
    return counts.unionByName(none)


def _log(x: float) -> float:
    return math.log(x) if x > 0 else float("-inf")


def label_sums(counts: DataFrame, labels: Sequence[int]) -> DataFrame:
    """(fold, term, s<label>...): the summed counts of each term in the training rows of each fold's model."""
    sums = [F.sum(F.when(F.col("label_id") == c, F.col("count")).otherwise(F.lit(0))).cast("double").alias(f"s{c}") for c in labels]
    return counts.groupBy("fold", "term").agg(*sums)


def predict_by_fold(
    sums: DataFrame, sizes: dict[int, dict[int, int]], held_out: DataFrame, smoothings: Sequence[float] = (1.0,)
) -> DataFrame:
    """(fold, oid, label_id, setting, prediction): every fold's rows judged by a model of its own.

    ``sums`` (fold, term, s<label>...) holds each model's terms and is read twice. ``sizes`` gives
    each model's training rows by label, and ``held_out`` (oid, label_id, fold, term, count) what
    to judge, a row without a term for each document included. Without a ``fold`` there, every
    model judges all rows. ``setting`` numbers the smoothings.

    A model is one row per term with a weight per smoothing and label, so a term of a post
    meets one row, and a post's scores under all smoothings come from one aggregation.
    """
    labels = sorted({c for n in sizes.values() for c in n})
    grid = [(i, c) for i in range(len(smoothings)) for c in labels]
    totals = {r["fold"]: r for r in sums.groupBy("fold").agg(F.count(F.lit(1)).alias("terms"), *[F.sum(f"s{c}").alias(f"s{c}") for c in labels]).collect()}

    # A row per fold: figures that depend on the fold and not on the term.
    figures = []
    for fold, n in sizes.items():
        rows, present = sum(n.values()), sum(x > 0 for x in n.values())
        prior = [_log((n[c] + smoothings[i]) / (rows + present * smoothings[i])) if n.get(c) else None for i, c in grid]
        size = [_log(totals[fold][f"s{c}"] + totals[fold]["terms"] * smoothings[i]) if fold in totals else 0.0 for i, c in grid]
        figures.append((fold, prior, [x if math.isfinite(x) else 0.0 for x in size]))
    figures = F.broadcast(sums.sparkSession.createDataFrame(figures, "fold int, prior array<double>, size array<double>"))

    weights = [(_safe_log(F.col(f"s{c}") + F.lit(float(smoothings[i]))) - F.col("size")[at]).alias(f"w{at}") for at, (i, c) in enumerate(grid)]
    model = sums.join(figures, "fold").select("fold", "term", *weights)
    names = [f"w{at}" for at in range(len(grid))]
    score_of = lambda w: F.coalesce(F.sum(F.col("count") * F.col(w)), F.lit(0.0)).alias(w)
    if "fold" in held_out.columns:
        scored = held_out.join(model, ["fold", "term"], "left").groupBy("oid", "label_id", "fold").agg(*map(score_of, names))
    else:
        # One row per term holds the weights of all models, so the counts are not repeated for each.
        wide = {(f, w): f"{w}_{f}" for f in sorted(sizes) for w in names}
        every = model.groupBy("term").agg(*[F.max(F.when(F.col("fold") == f, F.col(w))).alias(c) for (f, w), c in wide.items()])
        by_fold = F.array(*[F.struct(F.lit(f).alias("fold"), *[F.col(wide[f, w]).alias(w) for w in names]) for f in sorted(sizes)])
        judged = held_out.join(every, "term", "left").groupBy("oid", "label_id").agg(*map(score_of, wide.values()))
        scored = judged.select("oid", "label_id", F.inline(by_fold))
    scored = scored.join(figures, "fold")
    # Labels that a model never saw have no prior, and array_max passes over nulls.
    score = lambda at, c: F.when(F.col("prior")[at].isNotNull(), F.struct((F.col("prior")[at] + F.col(f"w{at}")).alias("score"), F.lit(-c).alias("neg_c")))
    best = [F.array_max(F.array(*[score(at, c) for at, (j, c) in enumerate(grid) if j == i])).getField("neg_c") for i in range(len(smoothings))]
    return scored.select("fold", "oid", "label_id", F.posexplode(F.array(*[-b for b in best])).alias("setting", "prediction"))


def cross_validate_smoothing(
    counts: DataFrame,
    docs: DataFrame,
    smoothings: list[float],
    k: int,
    fixed_vocabulary: bool = False,
) -> DataFrame:
    """k-fold grid search of the smoothing on weighted F1, all fits in one plan.

    ``docs`` holds (oid, label_id, fold) and ``counts`` (oid, label_id, fold, term, count). The
    counts are summed once per term, with a sum per fold and label, from which every
    held-out fold's model takes those of the other folds.

    Held-out terms that the other folds lack are ignored, unless the vocabulary is
    ``fixed``: then it holds all terms. Returns (smoothing, mean_f1, best); ties in mean F1
    go to the smaller smoothing.
    """
    spark = counts.sparkSession
    sizes = {(r["fold"], r["label_id"]): r["n"] for r in docs.groupBy("fold", "label_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    labels, smoothings = sorted({c for _, c in sizes}), sorted(float(s) for s in smoothings)
    if not labels:
        return spark.createDataFrame([], "smoothing double, mean_f1 double, best boolean")

    cell = lambda f, c: F.sum(F.when((F.col("fold") == f) & (F.col("label_id") == c), F.col("count")).otherwise(F.lit(0))).cast("double")
    by_term = counts.groupBy("term").agg(*[cell(f, c).alias(f"_{f}_{c}") for f in range(k) for c in labels])
    outside = lambda h, c: sum((F.col(f"_{f}_{c}") for f in range(k) if f != h), F.lit(0.0)).alias(f"s{c}")
    models = F.array(*[F.struct(F.lit(h).alias("fold"), *[outside(h, c) for c in labels]) for h in range(k)])
    sums = by_term.select("term", F.inline(models)).persist(StorageLevel.MEMORY_AND_DISK)
    seen = sum((F.col(f"s{c}") for c in labels), F.lit(0.0)) > 0
    others = {h: {c: sum(sizes.get((f, c), 0) for f in range(k) if f != h) for c in labels} for h in range(k)}

    held_out = with_every_document(counts.select("oid", "label_id", "fold", "term", "count"), docs)
    predicted = predict_by_fold(sums if fixed_vocabulary else sums.where(seen), others, held_out, smoothings)
    confusion = predicted.groupBy("fold", "setting", "label_id", "prediction").agg(F.count(F.lit(1)).alias("n"))
    mean = metrics_from_confusion(confusion, ["fold", "setting"]).groupBy("setting").agg((F.sum("f1") / F.lit(k)).alias("mean_f1"))
    found = {r["setting"]: r["mean_f1"] for r in mean.collect()}
    sums.unpersist()
    top = max(found, key=lambda i: (found[i], -i))
    rows = [(smoothings[i], float(f1), i == top) for i, f1 in sorted(found.items())]
    return spark.createDataFrame(rows, "smoothing double, mean_f1 double, best boolean")
