"""The featurizers of the train command, each followed by min-max scaling.

- ``bow``: term counts over the training vocabulary (count descending, then term).
- ``tfidf``: the counts times ln((N + 1) / (df + 1)), fitted on training rows.
- ``embedding``: the mean of the document's skip-gram word vectors.
- a ``Featurizer``: any pipeline stages of the caller's.

Each is fitted on training rows only and returned as a ``PipelineModel`` mapping
``tokens`` to ``features``. Note that min-max scaling divides out the IDF factor of
every column, so scaled TF-IDF and scaled counts differ only for terms whose IDF is
0 (in every training document), which scale to a constant.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, MinMaxScaler, SQLTransformer, Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictlab.operators.features import FeatureSettings, count_vectorizer, fit_vocabulary, vocabulary_list
from verdictlab.settings import DEFAULT_SEED, VOCAB_CAP

FEATURIZERS = ("bow", "tfidf", "embedding")
# Word-vector settings of the embedding featurizer.
VECTOR_SIZE = 100
WINDOW_SIZE = 5
MIN_COUNT = 5
# Partitions that word vectors are learnt on; their results are averaged, so the vectors
# depend on this number, and vary a little between runs.
VECTOR_PARTITIONS = 8


@dataclass(frozen=True)
class Featurizer:
    """A caller's own featurizer: pipeline stages from ``tokens`` to the vector column ``raw``."""

    name: str
    stages: list


def word2vec(
    seed: int = DEFAULT_SEED,
    num_partitions: int = VECTOR_PARTITIONS,
    output_col: str = "raw",
    vector_size: int = VECTOR_SIZE,
    min_count: int = MIN_COUNT,
) -> Word2Vec:
    return Word2Vec(
        vectorSize=vector_size,
        windowSize=WINDOW_SIZE,
        minCount=min_count,
        seed=seed,
        numPartitions=num_partitions,
        inputCol="tokens",
        outputCol=output_col,
    )


def clip_to_unit(features: str) -> Column:
    """The vector column ``features`` with every value moved into [0, 1]."""
    one = lambda x: F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))
    return array_to_vector(F.transform(vector_to_array(features), one))


def fit_featurizer(
    featurizer: str | Featurizer,
    train: DataFrame,
    seed: int = DEFAULT_SEED,
    vocab_cap: int = VOCAB_CAP,
    scale: bool = True,
    settings: FeatureSettings = FeatureSettings(),
) -> PipelineModel:
    """Fit ``featurizer`` on the ``tokens`` of ``train``; output ``features``.

    With ``scale`` the raw features are min-max scaled to [0, 1] on the training rows.
    """
    if isinstance(featurizer, Featurizer):
        stages = [Pipeline(stages=featurizer.stages).fit(train)]
    elif featurizer in ("bow", "tfidf"):
        vocabulary = fit_vocabulary(train, vocab_cap).where(F.col("n_docs") >= settings.min_df)
        counts = count_vectorizer(vocabulary_list(vocabulary), "tokens", "raw" if featurizer == "bow" else "counts", settings.min_tf)
        stages = [counts]
        if featurizer == "tfidf":
            stages.append(IDF(inputCol="counts", outputCol="raw", minDocFreq=settings.min_doc_freq).fit(counts.transform(train)))
    elif featurizer == "embedding":
        stages = [word2vec(seed, vector_size=settings.vector_size).fit(train)]
    else:
        raise ValueError(f"unknown featurizer: {featurizer!r} (expected one of {', '.join(FEATURIZERS)})")
    if scale:
        raw = PipelineModel(stages).transform(train)
        stages.append(MinMaxScaler(inputCol="raw", outputCol="features").fit(raw))
    else:
        stages.append(SQLTransformer(statement="SELECT *, raw AS features FROM __THIS__"))
    return PipelineModel(stages)
