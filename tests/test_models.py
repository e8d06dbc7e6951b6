"""Features, sampling, naive Bayes and metrics on small made-up inputs."""

import math

import pytest
from pyspark.ml.classification import NaiveBayes, RandomForestClassifier
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T

from verdictlab import jobs
from verdictlab.functions.calendar import epoch_weekday
from verdictlab.operators import classifiers, features, metrics, naive_bayes, sampling
from pyspark.sql import functions as F


def _docs(spark, token_lists, labels=None):
    labels = labels or [0] * len(token_lists)
    rows = [(f"d{i}", f"k{i}", lab, toks) for i, (toks, lab) in enumerate(zip(token_lists, labels))]
    return spark.createDataFrame(rows, "oid string, key string, label_id int, tokens array<string>")


def test_idf_and_scaling(spark):
    docs = _docs(spark, [["a", "a", "b"], ["a", "c"], ["a", "b", "b"]])
    vocab = features.fit_vocabulary(docs)
    assert [r["term"] for r in vocab.orderBy("term_index").collect()] == ["a", "b", "c"]
    idf = {r["term"]: r["idf"] for r in features.idf_weights(vocab, 3).collect()}
    assert idf["a"] == pytest.approx(0.0) and idf["b"] == pytest.approx(0.287682, abs=1e-6)
    assert idf["c"] == pytest.approx(0.693147, abs=1e-6)
    scaled = {(r["oid"], r["term"]): r["value"] for r in features.min_max_scale(features.bag_of_words(docs, vocab), 3).collect()}
    assert scaled == {("d0", "a"): 1.0, ("d0", "b"): 0.5, ("d2", "b"): 1.0, ("d1", "c"): 1.0}


def test_scaling_counts_the_terms_once(spark, monkeypatch):
    """The scaled counts come from those kept for the vocabulary; posts repeated, empty or without an id included."""
    rows = [("d0", ["a", "a", "b"]), ("d1", []), ("d2", ["a", "c"]), ("d2", ["c"]), (None, ["b", "b"])]
    docs = spark.createDataFrame(rows, "oid string, tokens array<string>")
    monkeypatch.setattr(jobs, "token_documents", lambda *_: docs)
    scaled = jobs.min_max_scale(spark, "")
    leaves = scaled._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert not any("tokens" in leaves.apply(i).output().toString() for i in range(leaves.size()))
    found = {(r["oid"], r["term"]): r["value"] for r in scaled.collect()}
    assert found == {("d0", "a"): 1.0, ("d0", "b"): 0.5, ("d2", "a"): 0.5, ("d2", "c"): 1.0, (None, "b"): 1.0}


def test_metrics_example(spark):
    pairs = [(0, 0), (0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 2), (3, 0)]
    pred = spark.createDataFrame(pairs, "label_id int, prediction int")
    row = metrics.classification_metrics(pred).collect()[0]
    assert row["f1"] == pytest.approx(0.583333, abs=1e-6)
    assert row["accuracy"] == pytest.approx(0.625) and row["recall"] == pytest.approx(0.625)
    assert row["precision"] == pytest.approx(0.55)


def test_naive_bayes_keeps_true_label_ids(spark):
    docs = spark.createDataFrame([("a", 0), ("b", 3)], "oid string, label_id int")
    counts = spark.createDataFrame([("a", "x", 1), ("b", "y", 1)], "oid string, term string, count long")
    model = naive_bayes.fit(counts, docs, 1.0)
    scoring = spark.createDataFrame(
        [("a", 0, "x", 1), ("b", 3, "y", 1), ("e", 3, None, 0), ("u", 0, "unseen", 2)],
        "oid string, label_id int, term string, count long",
    )
    pred = {r["oid"]: r["prediction"] for r in naive_bayes.predict(scoring, model).collect()}
    # empty and unseen-only documents fall back to the priors, which tie: lowest id wins
    assert pred == {"a": 0, "b": 3, "e": 0, "u": 0}
    rows = {(r["label_id"], r["term"]): r for r in model.collect()}
    assert rows[(0, "x")]["log_theta"] == pytest.approx(math.log(2 / 3))
    assert rows[(0, "x")]["log_prior"] == pytest.approx(math.log(2 / 4))


def test_mllib_wrapper_keeps_true_label_ids(spark):
    schema = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("features", VectorUDT())])
    rows = spark.createDataFrame([(0.0, Vectors.dense([1.0, 0.0])), (3.0, Vectors.dense([0.0, 1.0]))], schema)
    for est in (NaiveBayes(smoothing=1.0), RandomForestClassifier(numTrees=3, maxDepth=2, seed=1)):
        model = classifiers.PresentLabels(est).fit(rows)
        got = sorted(r["prediction"] for r in model.transform(rows).collect())
        assert set(got) <= {0.0, 3.0}
    nb = classifiers.PresentLabels(NaiveBayes(smoothing=1.0)).fit(rows)
    assert [r["prediction"] for r in nb.transform(rows).orderBy("label").collect()] == [0.0, 3.0]


def test_split_sample_and_folds_are_repeatable_and_even(spark):
    docs = _docs(spark, [["w"]] * 400, [i % 4 for i in range(400)])
    split = sampling.train_test_split(docs)
    again = sampling.train_test_split(docs.repartition(7))
    assert sorted(map(tuple, split.select("oid", "split").collect())) == sorted(map(tuple, again.select("oid", "split").collect()))
    train = split.where(F.col("split") == "train")
    fractions = sampling.undersample_fractions(train)
    assert max(r["fraction"] for r in fractions.collect()) == 1.0
    folds = sampling.cv_folds(sampling.undersample(train, fractions), 7)
    sizes = folds.groupBy("label_id", "fold").count().collect()
    by_label = {}
    for r in sizes:
        by_label.setdefault(r["label_id"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in by_label.values())
    folds2 = sampling.cv_folds(sampling.undersample(train.repartition(3), fractions), 7)
    assert sorted(map(tuple, folds.select("oid", "fold").collect())) == sorted(map(tuple, folds2.select("oid", "fold").collect()))


def test_weekday_in_a_time_zone(spark):
    df = spark.createDataFrame([(1577836800,)], "t long")
    row = df.select(epoch_weekday(F.col("t")).alias("u"), epoch_weekday(F.col("t"), "America/Toronto").alias("x")).collect()[0]
    assert (row["u"], row["x"]) == (2, 1)


def test_too_few_rows_for_folds_fails(spark):
    docs = _docs(spark, [["w"]] * 5, [0, 0, 0, 1, 1])
    with pytest.raises(ValueError):
        sampling.check_fold_sizes(docs, 7)
