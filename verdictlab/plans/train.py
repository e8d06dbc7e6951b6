"""The train command: featurize, split, balance, tune, refit and evaluate.

Protocol (shared by every featurizer and classifier, so results are comparable):

1. Token documents of the cleaned posts get a repeatable 80/20 split on their key.
2. Training rows are undersampled to balance the labels (repeatable per key).
3. Balanced rows are dealt into k folds, evenly within each label.
4. The featurizer is fitted on the balanced rows and min-max scaled.
5. The classifier's grid is tuned by k-fold cross-validation on weighted F1 and the
   best setting is refitted on all balanced rows.
6. Metrics come from the held-out (still imbalanced) test rows.

Featurizers and classifiers are named built-in ones, or a caller's own ``Featurizer`` and
``Classifier``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictlab.operators import features, naive_bayes, sampling
from verdictlab.operators.classifiers import NB_SMOOTHING, Classifier, tune
from verdictlab.operators.features import FeatureSettings
from verdictlab.operators.featurizers import FEATURIZERS, Featurizer, clip_to_unit, fit_featurizer
from verdictlab.operators.metrics import classification_metrics
from verdictlab.settings import DEFAULT_SEED, K_FOLDS, TRAIN_RATIO, stable
from verdictlab.sources import sinks

CLASSIFIERS = ("nb", "rf", "svm")
# Rows per partition of the featurized training set; small sets are packed into
# few partitions so that each of the many tuning fits runs few tasks.
ROWS_PER_PARTITION = 20_000
# Fits of one classifier that run at the same time during tuning.
CONCURRENT_FITS = 8

METRICS_SCHEMA = (
    "featurizer string, classifier string, n_train bigint, n_test bigint, "
    "f1 double, accuracy double, precision double, recall double"
)


@dataclass
class Split:
    """The shared split: balanced training rows with folds, and test rows."""

    train: DataFrame
    test: DataFrame
    n_train: int
    n_test: int

    def release(self) -> None:
        self.train.unpersist()
        self.test.unpersist()


def prepare(
    docs: DataFrame,
    ratio: float = TRAIN_RATIO,
    seed: int = DEFAULT_SEED,
    k: int = K_FOLDS,
    balance: bool = True,
) -> Split:
    """Split, balance (unless ``balance`` is False) and fold ``docs``
    (oid, key, label_id, tokens)."""
    split = stable(sampling.train_test_split(docs, ratio, seed))
    train = split.where(F.col("split") == "train")
    balanced = sampling.undersample(train, sampling.undersample_fractions(train), seed) if balance else train
    folded = sampling.cv_folds(balanced, k, seed).persist(StorageLevel.MEMORY_AND_DISK)
    test = split.where(F.col("split") == "test").persist(StorageLevel.MEMORY_AND_DISK)
    return Split(folded, test, folded.count(), test.count())


def _checked(part, own: type, built_in: Sequence[str], kind: str) -> str:
    """The name of a featurizer or classifier; a missing or unknown one fails."""
    if isinstance(part, own):
        return part.name
    if not part or part not in built_in:
        raise ValueError(f"a {kind} is required, one of {', '.join(built_in)} or your own; got {part!r}")
    return part


@dataclass
class ScaledTerms:
    """Term counts of the balanced training rows, scaled to [0, 1], in long form."""

    values: DataFrame
    ranges: DataFrame
    min_tf: int


def scaled_terms(counts: DataFrame, n_train: int, featurizer: str, settings: FeatureSettings = FeatureSettings()) -> ScaledTerms:
    """The features of ``bow`` or ``tfidf`` from the training ``counts`` (oid, label_id, fold, term, count)."""
    ranges = stable(features.term_ranges(counts, n_train, settings, idf=featurizer == "tfidf"))
    return ScaledTerms(features.scale_counts(counts, ranges, settings.min_tf), ranges, settings.min_tf)


def tuned_naive_bayes(split: Split, featurizer: str, k: int = K_FOLDS, settings: FeatureSettings = FeatureSettings()) -> DataFrame:
    """(oid, label_id, prediction) of the test rows by naive Bayes on ``bow`` or ``tfidf`` features.

    Works on scaled term counts in long form, so a post takes as much room as its own words and
    not as the vocabulary.
    """
    counts = features.term_counts(split.train, ("label_id", "fold"))
    terms = scaled_terms(counts, split.n_train, featurizer, settings)
    values, rows = terms.values.persist(StorageLevel.MEMORY_AND_DISK), split.train.select("oid", "label_id", "fold")
    tried = naive_bayes.cross_validate_smoothing(values, rows, NB_SMOOTHING, k, fixed_vocabulary=True)
    model = naive_bayes.fit(values, rows, tried.where("best").head()["smoothing"])
    values.unpersist()
    # Terms of a single value count the same in every post, whether it holds them or not.
    model = naive_bayes.absorb_terms(model, terms.ranges.where(F.col("lo") == F.col("hi")), 0.5)
    test = features.scale_counts(features.term_counts(split.test, ("label_id",)), terms.ranges, terms.min_tf)
    return naive_bayes.predict(naive_bayes.with_every_document(test, split.test), model)


def evaluate_classifiers(
    split: Split,
    featurizer: str | Featurizer | None,
    classifiers: Sequence[str | Classifier | None],
    k: int = K_FOLDS,
    seed: int = DEFAULT_SEED,
    parallelism: int = CONCURRENT_FITS,
    settings: FeatureSettings = FeatureSettings(),
) -> list[tuple]:
    """A row of ``METRICS_SCHEMA`` per classifier, all on one fit of the featurizer.

    The classifiers are tuned at the same time, each with up to ``parallelism`` fits at once.
    Naive Bayes on term counts needs no vectors.
    """
    name = _checked(featurizer, Featurizer, FEATURIZERS, "featurizer")
    names = [_checked(c, Classifier, CLASSIFIERS, "classifier") for c in classifiers]
    sampling.check_fold_sizes(split.train, k)
    on_terms = lambda classifier: classifier == "nb" and featurizer in ("bow", "tfidf")
    rows = test = None
    if not all(map(on_terms, classifiers)):
        model = fit_featurizer(featurizer, split.train, seed, settings=settings)
        rows = model.transform(split.train).select(F.col("label_id").cast("double").alias("label"), "features", "fold")
        rows = rows.repartition(-(-split.n_train // ROWS_PER_PARTITION) or 1).persist(StorageLevel.MEMORY_AND_DISK)
        test = model.transform(split.test).select("label_id", "features").persist(StorageLevel.MEMORY_AND_DISK)

    def evaluated(classifier: str | Classifier) -> tuple:
        if on_terms(classifier):
            predicted = tuned_naive_bayes(split, featurizer, k, settings)
        else:
            # Held-out rows can fall outside the scale, and naive Bayes needs features of 0 or more.
            held_out = test.withColumn("features", clip_to_unit("features")) if classifier == "nb" else test
            predicted = tune(classifier, rows, k, parallelism, seed).transform(held_out)
        m = classification_metrics(predicted, "label_id", "prediction").collect()[0]
        return m["f1"], m["accuracy"], m["precision"], m["recall"]

    try:
        if rows is not None:
            rows.count()
        with ThreadPool(len(names)) as pool:
            metrics = pool.map(inheritable_thread_target(split.train.sparkSession)(evaluated), classifiers, chunksize=1)
    finally:
        if rows is not None:
            rows.unpersist()
            test.unpersist()
    return [(name, classifier, split.n_train, split.n_test, *m) for classifier, m in zip(names, metrics)]


def _run(docs, featurizers, classifiers, log_path, seed, k, parallelism, ratio, balance, settings) -> DataFrame:
    for f in featurizers:
        _checked(f, Featurizer, FEATURIZERS, "featurizer")
    for c in classifiers:
        _checked(c, Classifier, CLASSIFIERS, "classifier")
    split = prepare(docs, ratio=ratio, seed=seed, k=k, balance=balance)
    try:
        rows = [r for f in featurizers for r in evaluate_classifiers(split, f, classifiers, k, seed, parallelism, settings)]
    finally:
        split.release()
    out = docs.sparkSession.createDataFrame(rows, METRICS_SCHEMA)
    if log_path is not None:
        sinks.append_metrics_log(out, log_path)
    return out


def train(
    docs: DataFrame,
    featurizer: str | Featurizer | None,
    classifier: str | Classifier | None,
    log_path: str | None = None,
    seed: int = DEFAULT_SEED,
    k: int = K_FOLDS,
    parallelism: int = CONCURRENT_FITS,
    ratio: float = TRAIN_RATIO,
    balance: bool = True,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Run the protocol for one featurizer and classifier; append the metrics line
    to the log at ``log_path``."""
    return _run(docs, [featurizer], [classifier], log_path, seed, k, parallelism, ratio, balance, settings)


def compare_models(
    docs: DataFrame,
    log_path: str | None = None,
    seed: int = DEFAULT_SEED,
    k: int = K_FOLDS,
    parallelism: int = CONCURRENT_FITS,
    ratio: float = TRAIN_RATIO,
    balance: bool = True,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Every built-in featurizer x classifier pair on one shared split: nine rows."""
    return _run(docs, FEATURIZERS, CLASSIFIERS, log_path, seed, k, parallelism, ratio, balance, settings)
