"""Laws of the jobs whose values are learned or approximate, on the sf0.01 tables."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdictlab import jobs
from verdictlab.operators import sketches
from verdictlab.plans import train as train_plan


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_approx_top_words_error_bounds(spark, data_dir):
    occ = jobs.filter_ignored_words(spark, data_dir).repartition(8)
    exact = {(r["label"], r["word"]): r["n"] for r in jobs.word_counts_by_label(spark, data_dir).collect()}
    totals = {}
    for (label, _), n in exact.items():
        totals[label] = totals.get(label, 0) + n
    for r in sketches.approx_top_words_by_label(occ).collect():
        assert abs(r["est"] - exact[(r["label"], r["word"])]) <= 0.001 * totals[r["label"]]
    for label, total in totals.items():
        counts = sorted(((n, w) for (lab, w), n in exact.items() if lab == label), reverse=True)
        c30 = counts[min(29, len(counts) - 1)][0]
        got = {r["word"] for r in sketches.approx_top_words_by_label(occ).where(F.col("label") == label).collect()}
        assert len(got) <= 30 and {w for n, w in counts if n > c30 + 0.002 * total} <= got


def test_approx_vocabulary_size_within_five_percent(spark, data_dir):
    words = jobs.explode_label_words(spark, data_dir)
    exact = {r["label"]: r["n"] for r in words.groupBy("label").agg(F.countDistinct("word").alias("n")).collect()}
    exact[None] = words.select("word").distinct().count()
    got = {r["label"]: r["distinct_words"] for r in jobs.approx_vocabulary_size(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for label, n in exact.items():
        assert abs(got[label] - n) <= 0.05 * n


def test_index_documents_unique(spark, data_dir):
    ids = jobs.index_documents(spark, data_dir)
    assert ids.select("doc_index").distinct().count() == ids.count() == ids.select("oid").distinct().count()


def test_topics_laws(spark, data_dir):
    terms = jobs.topic_terms(spark, data_dir).collect()
    vocab = {r["term"] for r in jobs.fit_vocabulary(spark, data_dir).collect()}
    by_topic = {}
    for r in terms:
        by_topic.setdefault(r["topic"], []).append(r)
    assert sorted(by_topic) == list(range(15))
    for rows in by_topic.values():
        rows.sort(key=lambda r: r["rank"])
        weights = [r["weight"] for r in rows]
        assert all(0 <= w <= 1 for w in weights) and sum(weights) <= 1 + 1e-9
        assert weights == sorted(weights, reverse=True)
        assert len({r["term"] for r in rows}) == len(rows) and {r["term"] for r in rows} <= vocab
    mixtures = jobs.lda_topic_mixtures(spark, data_dir).collect()
    assert len(mixtures) == spark.read.parquet(f"{data_dir}/extracted_posts.parquet").count()
    for r in mixtures:
        assert len(r["topics"]) == 15 and min(r["topics"]) >= 0 and math.isclose(sum(r["topics"]), 1.0, abs_tol=1e-6)


def test_train_needs_parts_and_enough_rows(spark, data_dir):
    docs = jobs.token_documents(spark, data_dir)
    with pytest.raises(ValueError):
        train_plan.train(docs, None, "nb")
    with pytest.raises(ValueError):
        train_plan.train(docs, "bow", "knn")
    tiny = jobs.token_documents(spark, f"{data_dir}/../sf0.001")
    with pytest.raises(ValueError, match="too few training rows"):
        train_plan.train(tiny, "bow", "nb")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_naive_bayes_predict_matches_brute_force(spark, data_root, scale):
    import collections

    data_dir = f"{data_root}/{scale}"
    model, test = jobs._nb_model(spark, data_dir)
    theta, prior = collections.defaultdict(dict), {}
    for r in model.collect():
        theta[r["label_id"]][r["term"]] = r["log_theta"]
        prior[r["label_id"]] = r["log_prior"]
    pred = {r["oid"]: (r["label_id"], r["prediction"]) for r in jobs.naive_bayes_predict(spark, data_dir).collect()}
    rows = test.collect()
    assert len(pred) == len(rows)
    for r in rows:
        counts = collections.Counter(r["tokens"])
        scores = {c: prior[c] + sum(n * theta[c][t] for t, n in counts.items() if t in theta[c]) for c in prior}
        ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))
        if len(ranked) > 1 and abs(ranked[0][1] - ranked[1][1]) < 1e-9 * abs(ranked[0][1]):
            continue
        assert pred[r["oid"]] == (r["label_id"], ranked[0][0])


def test_cross_validate_matches_brute_force(spark, data_root):
    import collections

    from verdictlab.operators import sampling

    data_dir = f"{data_root}/sf0.01"
    balanced, _ = jobs._balanced(spark, data_dir)
    rows = [(r["label_id"], r["fold"], collections.Counter(r["tokens"])) for r in sampling.cv_folds(balanced).collect()]
    got = {r["smoothing"]: (r["mean_f1"], r["best"]) for r in jobs.cross_validate(spark, data_dir).collect()}

    def weighted_f1(pairs):
        labels = {y for y, _ in pairs}
        total, f1 = len(pairs), 0.0
        for c in labels:
            tp = sum(1 for y, p in pairs if y == c and p == c)
            t = sum(1 for y, _ in pairs if y == c)
            p = sum(1 for _, q in pairs if q == c)
            pr, re = (tp / p if p else 0.0), tp / t
            f1 += t / total * (2 * pr * re / (pr + re) if pr + re else 0.0)
        return f1

    for lam in [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]:
        scores = []
        for h in range(7):
            train = [(y, c) for y, f, c in rows if f != h]
            n_c = collections.Counter(y for y, _ in train)
            s = collections.defaultdict(collections.Counter)
            for y, c in train:
                s[y].update(c)
            vocab = set().union(*[set(s[y]) for y in s])
            classes = sorted(n_c)

            def log(x):
                return math.log(x) if x > 0 else float("-inf")

            pairs = []
            for y, f, c in rows:
                if f != h:
                    continue
                best = None
                for k in classes:
                    denom = sum(s[k].values()) + len(vocab) * lam
                    score = log((n_c[k] + lam) / (len(train) + len(classes) * lam))
                    score += sum(n * log((s[k][t] + lam) / denom) for t, n in c.items() if t in vocab)
                    if best is None or score > best[0]:
                        best = (score, k)
                pairs.append((y, best[1]))
            scores.append(weighted_f1(pairs))
        assert got[lam][0] == pytest.approx(sum(scores) / 7, abs=1e-9)
    top = max(got, key=lambda lam: (got[lam][0], -lam))
    assert [lam for lam, (_, b) in got.items() if b] == [top]
