"""What choices about the training posts cost or gain, judged on the same held-out posts.

Every model is multinomial naive Bayes with smoothing 1. ``split`` holds oid, key, label_id,
tokens and split ('train' or 'test').
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdictlab.functions.hashing import SAMPLE_SALT, uniform
from verdictlab.operators import features, naive_bayes, sampling
from verdictlab.operators.labels import LabelSet
from verdictlab.operators.metrics import classification_metrics, metrics_from_confusion
from verdictlab.settings import DEFAULT_SEED, stable

CURVE_SALT = "curve"
SHARES = (0.1, 0.2, 0.4, 0.6, 0.8, 1.0)


def _predicted(train: DataFrame, test: DataFrame) -> DataFrame:
    """(oid, label_id, prediction) of ``test`` by a model of ``train``."""
    model = naive_bayes.fit(features.term_counts(train, ("label_id",)), train.select("oid", "label_id"), 1.0)
    return naive_bayes.predict(features.term_counts(test, ("label_id",), keep_empty=True), model)


def _balanced(train: DataFrame) -> DataFrame:
    return sampling.undersample(train, sampling.undersample_fractions(train))


def _by_label(train: DataFrame, predicted: DataFrame, labels: LabelSet) -> DataFrame:
    """Counts, precision, recall and F1 of every label, zeros included."""
    counted = lambda label, **n: F.struct(
        F.col(label).alias("label_id"), *[F.lit(n.get(c, 0)).cast("bigint").alias(c) for c in ("n_train", "n_test", "n_predicted")],
        (F.col("label_id") == F.col("prediction")).cast("bigint").alias("n_correct") if "n_test" in n else F.lit(0).cast("bigint").alias("n_correct"),
    )
    trained = train.select("label_id", F.lit(None).cast("int").alias("prediction")).select(F.inline(F.array(counted("label_id", n_train=1))))
    judged = predicted.select(F.inline(F.array(counted("label_id", n_test=1), counted("prediction", n_predicted=1))))
    columns = ("n_train", "n_test", "n_predicted", "n_correct")
    sums = trained.unionByName(judged).groupBy("label_id").agg(*[F.sum(c).alias(c) for c in columns])
    every = labels.spine(train.sparkSession).select("label_id").join(sums, "label_id", "left").fillna(0, list(columns))
    share = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    rated = every.withColumns({"precision": share(F.col("n_correct"), F.col("n_predicted")), "recall": share(F.col("n_correct"), F.col("n_test"))})
    return rated.withColumn("f1", share(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def undersampling_effect(split: DataFrame, labels: LabelSet) -> DataFrame:
    """Held-out precision, recall and F1 of each label, trained with and without undersampling."""
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    reports = [
        _by_label(rows, _predicted(rows, test), labels).select(F.lit(balanced).alias("balanced"), "*")
        for balanced, rows in ((True, _balanced(train)), (False, train))
    ]
    return reduce(DataFrame.unionByName, reports)


def compare_fault_grouping(split: DataFrame, fault_ids: Sequence[int]) -> DataFrame:
    """How well the author's fault is predicted by a model of the labels and by one of the fault itself.

    ``fault_ids`` are the labels that find the author at fault.
    """
    fault: dict[str, Column] = {c: F.col(c).isin(*fault_ids).cast("int") for c in ("label_id", "prediction")}
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    by_label, by_fault = _balanced(train), _balanced(train.withColumn("label_id", fault["label_id"]))
    predictions = {
        "four_way": (by_label, _predicted(by_label, test).withColumns(fault)),
        "two_way": (by_fault, _predicted(by_fault, test.withColumn("label_id", fault["label_id"]))),
    }
    reports = [
        classification_metrics(predicted).select(
            F.lit(model).alias("model"), F.lit(rows.count()).cast("bigint").alias("n_train"), F.col("n").alias("n_test"), "f1", "accuracy", "precision", "recall"
        )
        for model, (rows, predicted) in predictions.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def _report_by_fold(training: DataFrame, models: DataFrame, held_out: DataFrame) -> DataFrame:
    """(fold, n_train, n_test, f1, accuracy, precision, recall) of a model per row of ``models``.

    ``training`` and ``held_out`` hold oid, label_id, fold and tokens. A post trains each of the
    models that it is listed with in ``training``, and is judged by that of its fold in ``held_out``,
    or by all of them if ``held_out`` has no fold.
    """
    own = [c for c in held_out.columns if c == "fold"]
    rows = stable(training.groupBy("fold", "label_id").agg(F.count(F.lit(1)).alias("n")))
    sizes: dict[int, dict[int, int]] = {}
    for r in rows.collect():
        sizes.setdefault(r["fold"], {})[r["label_id"]] = r["n"]
    trained = models.join(rows.groupBy("fold").agg(F.sum("n").alias("n_train")), "fold", "left")
    n_test = held_out.groupBy(*own).agg(F.count(F.lit(1)).alias("n_test"))
    tested = (trained.join(n_test, own, "left") if own else trained.crossJoin(n_test)).fillna(0, ["n_train", "n_test"])
    metrics = ["f1", "accuracy", "precision", "recall"]
    if not sizes:
        return tested.select("*", *[F.lit(None).cast("double").alias(m) for m in metrics])
    words = training.select("label_id", "fold", F.explode("tokens").alias("term"), F.lit(1).alias("count"))
    sums = stable(naive_bayes.label_sums(words, sorted({c for n in sizes.values() for c in n})))
    counts = features.term_counts(held_out, ("label_id", *own), keep_empty=True)
    predicted = naive_bayes.predict_by_fold(sums, sizes, counts).where(F.col("prediction").isNotNull())
    # The metrics read these few counts more than once, and must not judge the posts anew each time.
    confusion = stable(predicted.groupBy("fold", "label_id", "prediction").agg(F.count(F.lit(1)).alias("n")))
    return tested.join(metrics_from_confusion(confusion, ["fold"]).select("fold", *metrics), "fold", "left")


def learning_curve(split: DataFrame, shares: Sequence[float] = SHARES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out metrics of models trained on growing shares of the balanced training posts.

    Each post draws a number once, so a larger share keeps the posts of every smaller one. Metrics
    are null where nothing is left to train on or to judge.
    """
    folds = F.array(*[F.struct(F.lit(i).alias("fold"), F.lit(float(s)).alias("share")) for i, s in enumerate(shares)])
    columns = ["oid", "label_id", "tokens"]
    drawn = _balanced(split.where("split = 'train'")).select(*columns, uniform(CURVE_SALT, F.col("key"), seed).alias("drawn"), F.inline(folds))
    held_out = split.where("split = 'test'").select(*columns)
    models = split.sparkSession.createDataFrame(list(enumerate(map(float, shares))), "fold int, share double")
    return _report_by_fold(drawn.where(F.col("drawn") < F.col("share")), models, held_out).drop("fold")


def backtest_by_month(docs: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """How well each month's verdicts are predicted by a model of all earlier months.

    ``docs`` holds oid, key, label_id, tokens and month ('YYYY-MM'). Before each month the earlier
    posts are balanced anew, so a post can be left out of one model and be part of a later one.
    The first month has nothing before it and gives no row.
    """
    spark, by_month = docs.sparkSession, {}
    for r in docs.groupBy("month", "label_id").agg(F.count(F.lit(1)).alias("n")).collect():
        by_month.setdefault(r["month"], {})[r["label_id"]] = r["n"]
    months, earlier, fractions = sorted(by_month), {}, []
    for fold, month in enumerate(months):
        fractions += [(fold, label, min(earlier.values()) / n) for label, n in earlier.items()]
        for label, n in by_month[month].items():
            earlier[label] = earlier.get(label, 0) + n
    # A row per month and label at most.
    numbers = F.broadcast(spark.createDataFrame(list(enumerate(months)), "fold int, month string"))
    chances = F.broadcast(spark.createDataFrame(fractions, "fold int, label_id int, fraction double"))
    rows = docs.join(numbers.withColumnRenamed("fold", "own"), "month").withColumn("drawn", uniform(SAMPLE_SALT, F.col("key"), seed))
    training = rows.join(chances, "label_id").where((F.col("own") < F.col("fold")) & (F.col("drawn") < F.col("fraction")))
    held_out = rows.select("oid", "label_id", "tokens", F.col("own").alias("fold"))
    columns = ["oid", "label_id", "fold", "tokens"]
    return _report_by_fold(training.select(columns), numbers.where("fold > 0"), held_out.select(columns).where("fold > 0")).drop("fold")


def misleading_words(predicted: DataFrame, counts: DataFrame, model: DataFrame, n: int = 20) -> DataFrame:
    """The words that did most to mislead ``model``, for each pair of true and predicted label.

    ``predicted`` holds (oid, label_id, prediction) and ``counts`` (oid, term, count) of the same
    posts. In a misjudged post a word pushes towards the prediction by its count times the
    difference of its two weights. Posts whose label the model doesn't know are left out. Returns
    (label_id, prediction, rank, term, n_posts, push), pushes of 0 or less left out.
    """
    weights = model.groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct("label_id", "log_theta"))).alias("weights"))
    wrong = predicted.where(F.col("label_id") != F.col("prediction"))
    pushed = F.col("count") * (F.try_element_at("weights", F.col("prediction")) - F.try_element_at("weights", F.col("label_id")))
    words = counts.select("oid", "term", "count").join(wrong, "oid").join(weights, "term")
    sums = words.groupBy("label_id", "prediction", "term").agg(F.count(F.lit(1)).alias("n_posts"), F.round(F.sum(pushed), 6).alias("push"))
    order = Window.partitionBy("label_id", "prediction").orderBy(F.desc("push"), "term")
    ranked = sums.where(F.col("push") > 0).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("label_id", "prediction", "rank", "term", "n_posts", "push")
