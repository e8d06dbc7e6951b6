"""Choosing what the models leave open: the featurizers' parameters and the number of topics."""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictlab.operators import classifiers, features, naive_bayes, topics
from verdictlab.operators.features import FeatureSettings
from verdictlab.operators.featurizers import fit_featurizer
from verdictlab.plans.train import Split, prepare, scaled_terms
from verdictlab.settings import DEFAULT_SEED, K_FOLDS, stable

# Values to try for one setting at a time, the others at their defaults.
FEATURE_GRID = [
    ("bow", "min_tf", (1, 2, 3)),
    ("bow", "min_df", (1, 2, 5)),
    ("tfidf", "min_doc_freq", (0, 2, 5)),
    ("embedding", "vector_size", (50, 100, 200)),
]
TOPIC_COUNTS = (5, 10, 15, 20, 30)
# Models that are fitted at the same time.
CONCURRENT_MODELS = 4
SMOOTHING = 1.0


def _vectors_f1(split: Split, settings: FeatureSettings, k: int, seed: int) -> float:
    """Mean weighted F1 of naive Bayes on scaled document embeddings."""
    model = fit_featurizer("embedding", split.train, seed, settings=settings)
    rows = model.transform(split.train).select(F.col("label_id").cast("double").alias("label"), "features", "fold")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    # MLlib takes no empty folds. Few posts leave some, which count as 0 here as they do for terms.
    folds = sorted(r["fold"] for r in rows.select("fold").distinct().collect())
    f1 = 0.0
    if len(folds) > 1:
        number = F.array_position(F.array(*map(F.lit, folds)), F.col("fold")) - 1
        filled = rows.withColumn("fold", number.cast("int"))
        tried = classifiers.cross_validate(NaiveBayes(smoothing=SMOOTHING), [{}], filled, len(folds), seed=seed)
        f1 = float(tried.avgMetrics[0]) * len(folds) / k
    rows.unpersist()
    return f1


def tune_featurizers(
    docs: DataFrame,
    grid: Sequence[tuple[str, str, Sequence[int]]] = FEATURE_GRID,
    k: int = K_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """(featurizer, setting, value, n_features, mean_f1, best) for every value of ``grid``.

    Each setting is judged by naive Bayes over k folds of the balanced training rows. All
    settings on terms start from one table of term counts. ``n_features`` counts the
    features that are not 0 in some training post. Ties for the best go to the first in the grid.
    """
    split = prepare(docs, seed=seed, k=k)
    counts = stable(features.term_counts(split.train, ("label_id", "fold")))
    rows = split.train.select("oid", "label_id", "fold")

    def judged(featurizer: str, settings: FeatureSettings) -> tuple[int, float]:
        if featurizer == "embedding":
            return settings.vector_size, _vectors_f1(split, settings, k, seed)
        terms = scaled_terms(counts, split.n_train, featurizer, settings)
        tried = naive_bayes.cross_validate_smoothing(terms.values, rows, [SMOOTHING], k, fixed_vocabulary=True).head()
        return terms.ranges.where("weighs").count(), tried["mean_f1"] if tried else 0.0

    tries = [(f, name, value, FeatureSettings(**{name: value})) for f, name, values in grid for value in values]
    # Defaults come up once for each setting of a featurizer, and are judged once.
    distinct = list(dict.fromkeys((f, settings) for f, _, _, settings in tries))
    with ThreadPool(CONCURRENT_MODELS) as pool:
        run = inheritable_thread_target(docs.sparkSession)(lambda pair: judged(*pair))
        found = dict(zip(distinct, pool.map(run, distinct, chunksize=1)))
    split.release()
    best: dict[str, int] = {}
    for i, (f, _, _, settings) in enumerate(tries):
        if f not in best or found[f, settings][1] > found[f, tries[best[f]][3]][1]:
            best[f] = i
    result = [(f, name, value, *found[f, settings], best[f] == i) for i, (f, name, value, settings) in enumerate(tries)]
    schema = "featurizer string, setting string, value int, n_features bigint, mean_f1 double, best boolean"
    return docs.sparkSession.createDataFrame(result, schema)


def tune_topic_count(
    train: DataFrame,
    test: DataFrame,
    counts: Sequence[int] = TOPIC_COUNTS,
    max_iter: int = topics.MAX_ITER,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """(k, n_words, log_perplexity, best): how well a model of k topics explains the ``test`` posts.

    The models and their vocabulary are fitted on ``train``. ``n_words`` counts the test posts'
    words in that vocabulary. ``log_perplexity`` is the bound of ``topics.held_out_bounds`` per
    word, lower being better, and null without words; ties for the best go to the fewer topics.
    """
    vocab = stable(features.fit_vocabulary(train))
    held_out = features.term_counts(test).join(F.broadcast(vocab.select("term")), "term")
    n_words = held_out.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n")).head()["n"]
    found: dict[int, float | None] = dict.fromkeys(sorted(counts))
    if n_words:
        corpus, judged = (topics.topic_corpus(d, vocab).select("features") for d in (train, test))
        bounds = topics.held_out_bounds(topics.fit_topic_models(corpus, list(found), max_iter, seed), judged)
        found = {k: -bound / n_words for k, bound in zip(found, bounds)}
    best = min(found, key=lambda k: (found[k] or 0.0, k), default=None)
    rows = [(k, n_words, value, k == best) for k, value in found.items()]
    return train.sparkSession.createDataFrame(rows, "k int, n_words bigint, log_perplexity double, best boolean")
