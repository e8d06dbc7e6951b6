"""Reports on models of growing or earlier training posts, against one model fitted at a time."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from verdictlab.functions.hashing import uniform
from verdictlab.operators import features, naive_bayes, sampling
from verdictlab.operators.metrics import classification_metrics
from verdictlab.plans import effects

METRICS = ("f1", "accuracy", "precision", "recall")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up posts over four months; label 2 appears in the third one, and some posts are empty."""
    draw = random.Random(9)
    words = {0: ["wedding", "dress", "day"], 1: ["dog", "vet", "day"], 2: ["boss", "shift", "day"]}
    rows = []
    for i in range(160):
        month = i // 40
        label = draw.choice([0, 0, 1, 2] if month > 1 else [0, 0, 1])
        rows.append((f"o{i}", f"p{i}", label, draw.choices(words[label] + words[(label + 1) % 3], k=draw.randint(0, 4)), f"2022-{month + 1:02}"))
    return spark.createDataFrame(rows, "oid string, key string, label_id int, tokens array<string>, month string").cache()


def _judged(train, test):
    """Metrics of one model of ``train``, fitted by itself."""
    model = naive_bayes.fit(features.term_counts(train), train.select("oid", "label_id"), 1.0)
    predicted = naive_bayes.predict(features.term_counts(test, ("label_id",), keep_empty=True), model)
    return [train.count(), test.count()] + [pytest.approx(v) for v in classification_metrics(predicted).select(*METRICS).head()]


def _balanced(train):
    return sampling.undersample(train, sampling.undersample_fractions(train))


def test_backtest_fits_a_model_per_month(docs):
    found = {r.month: [r.n_train, r.n_test, *(r[m] for m in METRICS)] for r in effects.backtest_by_month(docs).collect()}
    assert sorted(found) == ["2022-02", "2022-03", "2022-04"]
    for month, row in found.items():
        assert row == _judged(_balanced(docs.where(F.col("month") < month)), docs.where(F.col("month") == month))
    shorter = {r.month: r.n_train for r in effects.backtest_by_month(docs.where("month < '2022-04'")).collect()}
    assert shorter == {m: found[m][0] for m in ("2022-02", "2022-03")}


def test_posts_are_judged_once(docs, monkeypatch):
    """The report's own plan holds no work on the posts: reading it only relates counts per model."""
    judged, predict = [], naive_bayes.predict_by_fold

    def once(*args):
        found = predict(*args)
        seen = docs.sparkSession.sparkContext.accumulator(0)
        judged.append(seen)
        return found.sparkSession.createDataFrame(found.rdd.map(lambda r: seen.add(1) or r), found.schema)

    monkeypatch.setattr(naive_bayes, "predict_by_fold", once)
    report = effects.backtest_by_month(docs)
    assert sum(r.n_test for r in report.collect()) == judged[0].value


def test_backtest_keeps_repeated_and_empty_posts(docs):
    """A post stored twice in a month is counted twice and judged once, on the words of both rows."""
    months = docs.where("month < '2022-03'").select("oid", "key", "label_id", "tokens", "month")
    found = effects.backtest_by_month(months.unionByName(months.where("month = '2022-02'"))).head()
    train, test = _balanced(months.where("month = '2022-01'")), months.where("month = '2022-02'")
    expected = _judged(train, test.unionByName(test))
    assert [found[c] for c in ("n_train", "n_test", *METRICS)] == expected
    assert effects.backtest_by_month(docs.limit(0)).count() == 0


def test_learning_curve_fits_a_model_per_share(docs):
    split = sampling.train_test_split(docs)
    balanced, test = _balanced(split.where("split = 'train'")), split.where("split = 'test'")
    found = {r.share: r for r in effects.learning_curve(split, (0.0, 0.3, 1.0)).collect()}
    assert found[0.0].n_train == 0 and found[0.0].n_test == test.count() and found[0.0].f1 is None
    for share in (0.3, 1.0):
        part = balanced.where(uniform("curve", F.col("key"), 42) < share)
        assert [found[share][c] for c in ("n_train", "n_test", *METRICS)] == _judged(part, test)


def test_learning_curve_counts_held_out_terms_once(docs, monkeypatch):
    """However many models judge a post, its terms are counted and joined once."""
    split = sampling.train_test_split(docs)
    counted, count = [], features.term_counts
    monkeypatch.setattr(features, "term_counts", lambda rows, *more, **named: counted.append(rows.count()) or count(rows, *more, **named))
    effects.learning_curve(split, (0.3, 0.6, 1.0))
    assert counted == [split.where("split = 'test'").count()]


def test_posts_without_a_fold_are_judged_by_every_model(spark):
    """Predictions are those of the posts listed under each fold; one post is stored twice, one is empty, one has new words."""
    sums = spark.createDataFrame([(0, "a", 3.0, 0.0), (0, "b", 1.0, 2.0), (2, "a", 0.0, 4.0), (2, "c", 5.0, 1.0)], "fold int, term string, s0 double, s1 double")
    sizes = {0: {0: 3, 1: 2}, 2: {0: 4, 1: 4}, 3: {1: 2}}
    posts = [("p", 0, list("aab")), ("p", 0, ["c"]), ("q", 1, []), ("r", 1, ["x"]), ("s", 0, list("cb")), ("t", 1, ["b"])]
    held_out = spark.createDataFrame(posts, "oid string, label_id int, tokens array<string>")
    listed = held_out.select("*", F.explode(F.array(*map(F.lit, sizes))).alias("fold"))
    found, expected = (
        sorted(tuple(r) for r in naive_bayes.predict_by_fold(sums, sizes, counts, (0.0, 1.0)).collect())
        for counts in (features.term_counts(held_out, ("label_id",), keep_empty=True), features.term_counts(listed, ("label_id", "fold"), keep_empty=True))
    )
    assert found == expected and len(found) == 5 * len(sizes) * 2


def test_misleading_words(spark):
    weights = {(0, "a"): -1.0, (1, "a"): -3.0, (0, "b"): -2.0, (1, "b"): -1.0, (0, "c"): -4.0, (1, "c"): -1.5}
    model = spark.createDataFrame([(c, t, 0.0, w) for (c, t), w in weights.items()], "label_id int, term string, log_prior double, log_theta double")
    posts = {"1": (0, 1, "abbc"), "2": (0, 1, "bx"), "3": (1, 0, "aac"), "4": (1, 1, "b"), "5": (3, 1, "b")}
    predicted = spark.createDataFrame([(o, c, p) for o, (c, p, _) in posts.items()], "oid string, label_id int, prediction int")
    counts = spark.createDataFrame([(o, t, n) for o, (_, _, text) in posts.items() for t, n in Counter(text).items()], "oid string, term string, count long")
    found = sorted(tuple(r) for r in effects.misleading_words(predicted, counts, model, n=2).collect())
    assert found == [(0, 1, 1, "b", 2, 3.0), (0, 1, 2, "c", 1, 2.5), (1, 0, 1, "a", 1, 4.0)]
