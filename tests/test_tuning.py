"""Naive Bayes on sparse features, featurizer parameters and topic counts, on small made-up corpora."""

import random
from collections import Counter

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F

from verdictlab import jobs
from verdictlab.operators import features, naive_bayes
from verdictlab.operators.features import FeatureSettings
from verdictlab.operators.featurizers import clip_to_unit, fit_featurizer
from verdictlab.plans import train, tune

COMMON = ["story", "day", "family", "house", "money"]
TOPICS = {0: ["wedding", "dress", "guest", "cake"], 1: ["dog", "cat", "vet", "leash"], 2: ["boss", "shift", "office", "salary"]}


@pytest.fixture(scope="module")
def posts():
    """(oid, key, label_id, tokens): every post has "story", and none but the first has "once"."""
    draw = random.Random(8)
    rows = []
    for i in range(60):
        label = i % 3
        words = ["story"] + draw.choices(COMMON[1:], k=6) + draw.choices(TOPICS[label], k=draw.randint(1, 5)) + draw.choices(TOPICS[(label + 1) % 3], k=2)
        rows.append((f"o{i}", f"p{i}", label, words + ["once"] * (i == 0)))
    return rows


@pytest.fixture(scope="module")
def docs(spark, posts):
    return spark.createDataFrame(posts, "oid string, key string, label_id int, tokens array<string>").repartition(3).cache()


@pytest.mark.parametrize("featurizer", ["bow", "tfidf"])
def test_sparse_naive_bayes_agrees_with_vectors(spark, docs, featurizer):
    fitted = docs.where("oid <> 'o0'")
    rows = [("a", 0, ["wedding", "cake", "new"]), ("b", 1, ["story"] + ["dog"] * 7), ("c", 2, []), ("d", 2, ["boss", "day"])]
    held_out = spark.createDataFrame(rows, "oid string, label_id int, tokens array<string>")
    n = fitted.count()
    model = fit_featurizer(featurizer, fitted)
    rows = model.transform(fitted).select(F.col("label_id").cast("double").alias("label"), "features")
    vectors = NaiveBayes(smoothing=0.4).fit(rows).transform(model.transform(held_out).withColumn("features", clip_to_unit("features")))
    terms = train.scaled_terms(features.term_counts(fitted, ("label_id",)), n, featurizer)
    sparse = naive_bayes.fit(terms.values, fitted.select("oid", "label_id"), 0.4)
    sparse = naive_bayes.absorb_terms(sparse, terms.ranges.where("lo = hi"), 0.5)
    # The same scores, not only the same winners: each label's log joint probability.
    values = features.scale_counts(features.term_counts(held_out, ("label_id",)), terms.ranges)
    priors = {r.label_id: r.log_prior for r in sparse.select("label_id", "log_prior").distinct().collect()}
    sums = {(r.oid, r.c): r.s for r in values.join(sparse.select(F.col("label_id").alias("c"), "term", "log_theta"), "term").groupBy("oid", "c").agg(F.sum(F.col("count") * F.col("log_theta")).alias("s")).collect()}
    predicted = {r.oid: r.prediction for r in naive_bayes.predict(naive_bayes.with_every_document(values, held_out), sparse).collect()}
    for r in vectors.collect():
        assert [priors[c] + sums.get((r.oid, c), 0.0) for c in range(3)] == pytest.approx(list(r.rawPrediction))
        assert predicted[r.oid] == r.prediction


def test_featurizer_parameters(docs, posts):
    grid = [("bow", "min_tf", (1, 2, 3)), ("bow", "min_df", (2, 5)), ("tfidf", "min_doc_freq", (0, 5)), ("embedding", "vector_size", (4,))]
    rows = tune.tune_featurizers(docs, grid, k=3).collect()
    assert [(r.featurizer, r.setting, r.value) for r in rows] == [(f, s, v) for f, s, values in grid for v in values]
    split = train.prepare(docs, k=3)
    tokens = [r.tokens for r in split.train.select("tokens").collect()]
    split.release()
    held = Counter(t for ts in tokens for t in set(ts))
    expected = [len({t for ts in tokens for t, n in Counter(ts).items() if n >= least}) for least in (1, 2, 3)]
    expected += [sum(n >= least for n in held.values()) for least in (2, 5)]
    expected += [sum(least <= n < len(tokens) for n in held.values()) for least in (0, 5)] + [4]
    assert [r.n_features for r in rows] == expected
    assert Counter(r.featurizer for r in rows if r.best) == {"bow": 1, "tfidf": 1, "embedding": 1}
    assert all(0 <= r.mean_f1 <= 1 for r in rows) and rows[0].mean_f1 > 0.5


def test_vectors_follow_the_settings(docs):
    settings = FeatureSettings(min_tf=2, min_df=5)
    model = fit_featurizer("bow", docs, settings=settings, scale=False)
    ranges = features.term_ranges(features.term_counts(docs), docs.count(), settings)
    used = model.transform(docs).select("features").rdd.flatMap(lambda r: r.features.indices.tolist()).distinct().count()
    assert used == ranges.count()


def test_number_of_topics(spark, docs, posts):
    fitted, held_out = docs.where("oid < 'o3'"), docs.where("oid >= 'o3'")
    rows = tune.tune_topic_count(fitted, held_out, (3, 2), max_iter=10).collect()
    known = {t for oid, _, _, tokens in posts if oid < "o3" for t in tokens}
    n_words = sum(t in known for oid, _, _, tokens in posts if oid >= "o3" for t in tokens)
    assert [(r.k, r.n_words) for r in rows] == [(2, n_words), (3, n_words)]
    assert all(0 <= r.log_perplexity < 10 for r in rows)
    assert [r.best for r in rows] == [r.log_perplexity == min(x.log_perplexity for x in rows) for r in rows]
    strange = spark.createDataFrame([("x", ["unseen"])], "oid string, tokens array<string>")
    nothing = tune.tune_topic_count(fitted, strange, (3, 2), max_iter=2).collect()
    assert [tuple(r) for r in nothing] == [(2, 0, None, True), (3, 0, None, False)]


def test_embeddings_are_judged_with_empty_folds(spark, data_root):
    """So few posts that some folds have none."""
    docs = jobs.token_documents(spark, f"{data_root}/sf0.001")
    (row,) = tune.tune_featurizers(docs, [("embedding", "vector_size", (5,))]).collect()
    assert row["best"] and row["n_features"] == 5 and 0 <= row["mean_f1"] <= 1
