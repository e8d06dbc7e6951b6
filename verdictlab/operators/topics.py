"""Topic analysis: online latent Dirichlet allocation over the cleaned posts' term counts.

The posts are dealt into random parts once. Each update reads one part, so the updates together
read the corpus a few times and not once each. Within a part, posts are fitted to the topics in
the tasks, and the word statistics are added up by blocks of the vocabulary. Models with
different numbers of topics can share the updates. The topic prior is fixed and the fit is seeded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictlab.operators.features import vocabulary_list
from verdictlab.settings import DEFAULT_SEED, VOCAB_CAP, work_dir

NUM_TOPICS = 15
WORDS_PER_TOPIC = 10
MAX_ITER = 100
# Random parts of the corpus, one for each update in turn.
PARTS = 20
# An update weighs (DELAY + its number) ** -DECAY against what was learnt before.
DELAY, DECAY = 1024, 0.51
# A post's mixture is settled once its weights change by less than this on average.
SETTLED, MAX_ROUNDS, FARTHEST = 1e-3, 100, 100
# Term counts that are fitted at once, and words in a block of the statistics.
COUNTS_AT_ONCE, BLOCK = 1 << 15, 1 << 16
# Posts worth a task of their own; starting more tasks for fewer takes longer than the fit.
POSTS_PER_TASK = 500
# Posts among which the topics' first examples are chosen.
EXAMPLES = 500
FEATURES = "struct<terms:array<int>,counts:array<float>>"
# Sums over posts for the words of one block of the vocabulary, as the bytes of two arrays.
SUMS = "model int, block int, words binary, sums binary"
SUMS_ARROW = pa.schema([("model", pa.int32()), ("block", pa.int32()), ("words", pa.binary()), ("sums", pa.binary())])


@dataclass(frozen=True)
class TopicModel:
    """The weight of each word (row, by term index) in each topic (column)."""

    weights: np.ndarray

    @property
    def k(self) -> int:
        return self.weights.shape[1]

    def expected(self) -> np.ndarray:
        """exp(E[log p(word | topic)]), the factors by which posts are fitted."""
        return np.exp(_digamma(self.weights) - _digamma(self.weights.sum(axis=0))).astype(np.float32)


def _digamma(x: np.ndarray) -> np.ndarray:
    below = sum(1 / (x + i) for i in range(6))
    x = x + 6
    square = 1 / (x * x)
    return np.log(x) - 0.5 / x - square * (1 / 12 - square * (1 / 120 - square / 252)) - below


def _log_gamma(x: np.ndarray) -> np.ndarray:
    below = sum(np.log(x + i) for i in range(6))
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - below


def index_documents(cleaned: DataFrame) -> DataFrame:
    """(oid, doc_index): a unique, not necessarily consecutive, row id per post."""
    return cleaned.select("oid", F.monotonically_increasing_id().alias("doc_index"))


def _counter(vocabulary: list[str]) -> Callable[[Column], Column]:
    """A function of ``tokens``: the indices of the vocabulary terms in it and their counts."""
    shared = pa.array(vocabulary, pa.string())

    @F.arrow_udf(FEATURES)
    def count(tokens: pa.Array) -> pa.Array:
        found = pc.index_in(tokens.flatten(), value_set=shared)
        known = found.is_valid()
        rows = pc.list_parent_indices(tokens).filter(known).to_numpy().astype(np.int64)
        width = max(1, len(shared))
        pairs, counts = np.unique(rows * width + found.filter(known).to_numpy(), return_counts=True)
        bounds = pa.array(np.searchsorted(pairs, np.arange(len(tokens) + 1) * width), pa.int32())
        terms = pa.ListArray.from_arrays(bounds, pa.array(pairs % width, pa.int32()))
        return pa.StructArray.from_arrays([terms, pa.ListArray.from_arrays(bounds, pa.array(counts, pa.float32()))], ["terms", "counts"])

    return count


def topic_corpus(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """Documents with their vocabulary terms and counts in the column ``features``."""
    return docs.withColumn("features", _counter(vocabulary_list(vocab))(F.col("tokens")))


def _alike(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Posts in groups of similar numbers of terms, each small enough to be fitted at once."""
    order = np.argsort(-sizes, kind="stable")
    start = 0
    while start < len(order):
        end = start + max(1, COUNTS_AT_ONCE // max(1, int(sizes[order[start]])))
        yield order[start:end]
        start = end


def _mix(factors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The variational mixture weights of posts, from their words' ``factors`` (post, word, topic).

    The plain updates settle slowly, so after every two of them the weights are moved on along
    the way they went, as far as the change in their steps suggests (squared extrapolation).
    """
    prior = 1 / factors.shape[2]

    def updated(weights: np.ndarray) -> np.ndarray:
        theta = _theta(weights)
        return prior + theta * np.matmul((counts / _likelihood(factors, theta))[:, None, :], factors)[:, 0]

    start = np.outer(1 + counts.sum(axis=1, dtype=np.float64), np.full(factors.shape[2], prior))
    mixtures, moving = start.copy(), np.arange(len(counts))
    for _ in range(MAX_ROUNDS):
        first = updated(start)
        step = first - start
        mixtures[moving] = first
        still = np.abs(step).mean(axis=1) > SETTLED
        if not still.any():
            break
        if 4 * still.sum() < 3 * len(still):
            moving, factors, counts, start, first, step = (x[still] for x in (moving, factors, counts, start, first, step))
        bend = updated(first) - first - step
        far = np.linalg.norm(step, axis=1, keepdims=True) / np.maximum(np.linalg.norm(bend, axis=1, keepdims=True), 1e-12)
        far = np.clip(far, 1, FARTHEST)
        start = np.maximum(prior, start + 2 * far * step + far**2 * bend)
    return mixtures


def _theta(mixtures: np.ndarray) -> np.ndarray:
    return np.exp(_digamma(mixtures) - _digamma(mixtures.sum(axis=1, keepdims=True))).astype(np.float32)


def _likelihood(factors: np.ndarray, theta: np.ndarray) -> np.ndarray:
    return np.maximum(np.matmul(factors, theta[:, :, None])[:, :, 0], np.float32(1e-37))


def _fitted(terms: pa.Array, counts: pa.Array, expected: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Groups of posts: their numbers, terms, counts (0 where a post has fewer terms), factors and mixtures."""
    sizes = pc.list_value_length(terms).to_numpy()
    starts = np.cumsum(sizes) - sizes
    flat, often = terms.flatten().to_numpy(), counts.flatten().to_numpy()
    for group in _alike(sizes):
        place = np.arange(max(1, int(sizes[group[0]])))
        filled = place < sizes[group, None]
        at = np.where(filled, starts[group, None] + place, 0)
        words = flat[at] if len(flat) else np.zeros(at.shape, np.int32)
        n = np.where(filled, often[at], np.float32(0)) if len(flat) else np.zeros(at.shape, np.float32)
        factors = expected[words]
        yield group, words, n, factors, _mix(factors, n)


def _statistics(models):
    """For each block of the vocabulary and each model, how often the topics account for its words."""

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = batch.columns
            used, local = np.unique(terms.flatten().to_numpy(), return_inverse=True)
            if not len(used):
                continue
            terms = pa.ListArray.from_arrays(_bounds(terms), pa.array(local, pa.int32()))
            cuts = np.searchsorted(used, np.arange(0, used[-1] + BLOCK + 1, BLOCK))
            for number, expected in enumerate(models.value):
                own = expected[used]
                total = np.zeros(own.shape)
                for _, words, n, factors, mixtures in _fitted(terms, counts, own):
                    theta = _theta(mixtures)
                    share = n / _likelihood(factors, theta)
                    for topic in range(own.shape[1]):
                        total[:, topic] += np.bincount(words.ravel(), (share * theta[:, topic, None]).ravel(), len(used))
                total = (total * own).astype(np.float32)
                for block, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    if end > start:
                        words = (used[start:end] - block * BLOCK).astype(np.int32)
                        yield pa.RecordBatch.from_pylist([{"model": number, "block": block, "words": words.tobytes(), "sums": total[start:end].tobytes()}], SUMS_ARROW)

    return statistics


def _bounds(lists: pa.Array) -> pa.Array:
    return pa.array(np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy())), pa.int32())


def _add(parts: pd.DataFrame) -> pd.DataFrame:
    """The statistics of one block of one model, added up."""
    words = [np.frombuffer(w, np.int32) for w in parts.words]
    sums = [np.frombuffer(s, np.float32).reshape(len(w), -1) for w, s in zip(words, parts.sums)]
    total = np.zeros((1 + max(w.max() for w in words), sums[0].shape[1]))
    for w, s in zip(words, sums):
        total[w] += s
    used = np.unique(np.concatenate(words))
    row = (parts.model.iloc[0], parts.block.iloc[0], used.tobytes(), total[used].astype(np.float32).tobytes())
    return pd.DataFrame([row], columns=parts.columns)


def _first_weights(posts: list[tuple], n_terms: int, k: int, rng: np.random.Generator) -> np.ndarray:
    """Random weights, with those of one post's words raised in each topic.

    The posts are chosen to be unlike each other (greedy k-means++ on their cosines), as topics
    that start alike may end up as one. The updates then learn from all posts.
    """
    weights = rng.gamma(100, 0.01, (n_terms, k))
    if not posts:
        return weights
    used, place = np.unique(np.concatenate([terms for terms, _ in posts]), return_inverse=True)
    counts = np.zeros((len(posts), len(used)), np.float32)
    counts[np.repeat(np.arange(len(posts)), [len(terms) for terms, _ in posts]), place] = np.concatenate([n for _, n in posts])
    unit = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    apart = np.maximum(0, 1 - unit @ unit.T).astype(np.float64) ** 2
    nearest = np.ones(len(posts))
    for topic in range(k):
        chance = nearest if nearest.sum() > 1e-6 else np.ones(len(posts))
        tried = rng.choice(len(posts), 2 + int(np.log(k)), p=chance / chance.sum())
        best = min(tried, key=lambda i: np.minimum(nearest, apart[i]).sum())
        nearest = np.minimum(nearest, apart[best])
        weights[used, topic] += counts[best]
    return weights


def fit_topic_models(corpus: DataFrame, counts: Sequence[int], max_iter: int = MAX_ITER, seed: int = DEFAULT_SEED) -> list[TopicModel]:
    """A model for each number of topics in ``counts``, all fitted in the same updates.

    What an update hands on is bounded by the size of the vocabulary.
    """
    spark = corpus.sparkSession
    path = work_dir(spark, "topic_corpus")
    corpus.select("features", F.floor(F.rand(seed) * PARTS).cast("int").alias("part")).write.partitionBy("part").parquet(path)
    posts = spark.read.schema(f"features {FEATURES}, part int").parquet(path).select("features.*", "part").where(F.size("terms") > 0)
    found = posts.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.max(F.array_max("terms")).alias("last")).collect()
    sizes = {r["part"]: r["n"] for r in found}
    parts = {i: posts.where(F.col("part") == i).select("terms", "counts").coalesce(-(-n // POSTS_PER_TASK)) for i, n in sizes.items()}
    n_terms = 1 + max((r["last"] for r in found), default=-1)
    examples = [(r["terms"], r["counts"]) for r in posts.limit(EXAMPLES).collect()]
    models = [TopicModel(_first_weights(examples, n_terms, k, np.random.default_rng(seed))) for k in counts]
    for step in range(max_iter):
        part = step % PARTS
        if part not in parts:
            continue
        shared = spark.sparkContext.broadcast([m.expected() for m in models])
        sums = parts[part].mapInArrow(_statistics(shared), SUMS).groupBy("model", "block").applyInPandas(_add, SUMS).collect()
        shared.destroy()
        rate = (DELAY + step + 1) ** -DECAY
        for model in models:
            model.weights[:] = (1 - rate) * model.weights + rate / model.k
        for row in sums:
            words = np.frombuffer(row["words"], np.int32) + row["block"] * BLOCK
            added = np.frombuffer(row["sums"], np.float32).reshape(len(words), -1)
            models[row["model"]].weights[words] += rate * sum(sizes.values()) / sizes[part] * added
    return models


def fit_lda(corpus: DataFrame, k: int = NUM_TOPICS, max_iter: int = MAX_ITER, seed: int = DEFAULT_SEED) -> TopicModel:
    return fit_topic_models(corpus, [k], max_iter, seed)[0]


def held_out_bounds(models: Sequence[TopicModel], corpus: DataFrame) -> list[float]:
    """For each model, a lower bound of the natural log-likelihood of the words of ``corpus``.

    The bound charges for the posts' mixtures, but not for the topics themselves, so models with
    different numbers of topics compare by the words alone.
    """
    shared = corpus.sparkSession.sparkContext.broadcast([m.expected() for m in models])

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, expected in enumerate(shared.value):
                total, prior = 0.0, 1 / expected.shape[1]
                for _, _, n, factors, mixtures in _fitted(*batch.column(0).flatten(), expected):
                    length = mixtures.sum(axis=1)
                    total += (n * np.log(_likelihood(factors, _theta(mixtures)).astype(np.float64))).sum()
                    total += ((prior - mixtures) * (_digamma(mixtures) - _digamma(length)[:, None])).sum()
                    total += (_log_gamma(mixtures) - _log_gamma(np.float64(prior))).sum() - _log_gamma(length).sum()
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([total])], ["model", "bound"])

    found = corpus.select("features").mapInArrow(bounds, "model int, bound double").groupBy("model").agg(F.sum("bound").alias("bound"))
    by_model = {r["model"]: r["bound"] for r in found.collect()}
    return [by_model.get(i, 0.0) for i in range(len(models))]


def _mixer(model: TopicModel) -> Callable[[Column], Column]:
    """A function of ``features``: the post's share of each topic; without known words, all are equal."""
    expected = model.expected()

    @F.arrow_udf("array<double>")
    def mixture(features: pa.Array) -> pa.Array:
        shares = np.zeros((len(features), expected.shape[1]))
        for group, *_, mixtures in _fitted(*features.flatten(), expected):
            shares[group] = mixtures / mixtures.sum(axis=1, keepdims=True)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(shares) + 1) * shares.shape[1], pa.int32()), pa.array(shares.ravel()))

    return mixture


def mixture_stages(k: int = NUM_TOPICS, max_iter: int = MAX_ITER, seed: int = DEFAULT_SEED) -> list:
    """Pipeline stages from ``tokens`` to the topic mixture ``raw``, for a featurizer."""
    counts = CountVectorizer(inputCol="tokens", outputCol="counts", vocabSize=VOCAB_CAP)
    lda = LDA(k=k, maxIter=max_iter, optimizer="online", seed=seed, optimizeDocConcentration=False, featuresCol="counts")
    return [counts, lda.setTopicDistributionCol("raw")]


def topic_terms(model: TopicModel, vocab: DataFrame, n: int = WORDS_PER_TOPIC) -> DataFrame:
    """(topic, rank, term, weight): each topic's ``n`` heaviest terms."""
    shares = model.weights / model.weights.sum(axis=0)
    heaviest = np.argsort(-shares, axis=0, kind="stable")[:n]
    rows = [(t, rank + 1, int(i), float(shares[i, t])) for t in range(model.k) for rank, i in enumerate(heaviest[:, t])]
    found = vocab.sparkSession.createDataFrame(rows, "topic int, rank int, term_index int, weight double")
    return vocab.select("term_index", "term").join(F.broadcast(found), "term_index").select("topic", "rank", "term", "weight")


def topic_mixtures(model: TopicModel, corpus: DataFrame) -> DataFrame:
    """(oid, topics): the topic mixture of each post; one without vocabulary terms has equal shares."""
    return corpus.select("oid", _mixer(model)(F.col("features")).alias("topics"))
