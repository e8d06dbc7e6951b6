"""Learning on generated corpora with known structure (made up for the test)."""

import random

import pytest
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import HashingTF
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import functions as F

from verdictlab.operators import classifiers, features, topics
from verdictlab.operators.featurizers import Featurizer, fit_featurizer
from verdictlab.operators.metrics import classification_metrics
from verdictlab.plans import train as train_plan


def _separable(spark):
    """Four labels with 200, 100, 60 and 40 documents of 30 tokens: half from ten
    words unique to the label, half from forty shared words."""
    rng = random.Random(7)
    shared = [f"shared{i}" for i in range(40)]
    rows = []
    for label, n in enumerate([200, 100, 60, 40]):
        own = [f"l{label}w{i}" for i in range(10)]
        for d in range(n):
            toks = [rng.choice(own) for _ in range(15)] + [rng.choice(shared) for _ in range(15)]
            rng.shuffle(toks)
            rows.append((f"d{label}_{d}", f"k{label}_{d}", label, toks))
    return spark.createDataFrame(rows, "oid string, key string, label_id int, tokens array<string>")


def test_planted_topics_are_recovered(spark):
    rng = random.Random(3)
    vocabularies = [[f"t{t}w{i}" for i in range(20)] for t in range(3)]
    rows = [
        (f"d{t}_{d}", 0, [rng.choice(vocab) for _ in range(50)])
        for t, vocab in enumerate(vocabularies)
        for d in range(100)
    ]
    docs = spark.createDataFrame(rows, "oid string, label_id int, tokens array<string>")
    vocab = features.fit_vocabulary(docs).cache()
    corpus = topics.topic_corpus(docs, vocab).cache()
    model = topics.fit_lda(corpus, k=3, max_iter=50)
    terms = topics.topic_terms(model, vocab, 10).collect()
    found = set()
    for t in range(3):
        owners = {r["term"].split("w")[0] for r in terms if r["topic"] == t}
        assert len(owners) == 1
        found |= owners
    assert found == {"t0", "t1", "t2"}


def test_naive_bayes_train_command_on_separable_corpus(spark):
    out = train_plan.train(_separable(spark), "bow", "nb").collect()[0]
    assert out["accuracy"] >= 0.95 and out["recall"] == out["accuracy"]
    assert 0 < out["n_train"] and 0 < out["n_test"]


def test_own_parts_and_metrics_log(spark, scratch_dir):
    hashed = Featurizer("hashed", [HashingTF(numFeatures=256, inputCol="tokens", outputCol="raw")])
    tree = DecisionTreeClassifier()
    own = classifiers.Classifier("tree", tree, ParamGridBuilder().addGrid(tree.maxDepth, [3, 8]).build())
    out = train_plan.train(_separable(spark), hashed, own, log_path=f"{scratch_dir}/log", k=2).collect()
    assert [(r["featurizer"], r["classifier"]) for r in out] == [("hashed", "tree")]
    assert out[0]["recall"] == out[0]["accuracy"] >= 0.8
    lines = [r["value"] for r in spark.read.text(f"{scratch_dir}/log").collect()]
    assert len(lines) == 1 and lines[0].startswith("hashed tree ") and f"f1={out[0]['f1']:.6f}" in lines[0]


def test_first_trees_of_a_forest_vote_like_the_whole(spark):
    docs = _separable(spark)
    rows = fit_featurizer("bow", docs).transform(docs).select(F.col("label_id").cast("double").alias("label"), "features")
    forest = RandomForestClassifier(numTrees=7, maxDepth=3, seed=1).fit(rows)
    whole = forest.transform(rows).groupBy("label", "prediction").count()
    first = classifiers.first_trees_predictions(forest, rows, [7, 2])
    assert first.where("trees = 2").count() == rows.count()
    counted = first.where("trees = 7").groupBy("label", F.col("prediction").cast("double").alias("prediction")).count()
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, counted.collect()))


def test_missing_parts_fail_before_any_work(spark):
    for parts in ((None, "nb"), ("bow", None), ("bow", "other")):
        with pytest.raises(ValueError, match="is required"):
            train_plan.train(None, *parts)


def test_forest_and_svm_on_separable_corpus(spark):
    split = train_plan.prepare(_separable(spark))
    try:
        model = fit_featurizer("bow", split.train)
        rows = model.transform(split.train).select(F.col("label_id").cast("double").alias("label"), "features", "fold")
        test = model.transform(split.test).select("label_id", "features")
        forest = RandomForestClassifier(impurity="gini", maxBins=31, seed=42)
        grids = {
            "rf": (forest, ParamGridBuilder().addGrid(forest.maxDepth, [5]).addGrid(forest.numTrees, [17]).build()),
            "svm": classifiers.make_classifier("svm"),
        }
        for name, (est, grid) in grids.items():
            if name == "svm":
                grid = grid[:1]
            tuned = classifiers.cross_validate(est, grid, rows, parallelism=4)
            metrics = classification_metrics(tuned.bestModel.transform(test)).collect()[0]
            assert metrics["accuracy"] >= 0.9, name
    finally:
        split.release()
