"""The topic models: how posts are fitted to topics, and what the updates share."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from verdictlab.operators import features, topics


def test_gamma_functions():
    x = np.array([1 / 30, 0.5, 1.0, 3.7, 250.0, 1e7])
    assert np.allclose(topics._log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-9, atol=1e-9)
    slope = [(math.lgamma(v * (1 + 1e-5)) - math.lgamma(v * (1 - 1e-5))) / (2e-5 * v) for v in x]
    assert np.allclose(topics._digamma(x), slope, rtol=1e-4, atol=1e-4)


def test_mixtures_settle_where_plain_updates_do():
    """Overlapping topics settle slowly; few rounds must reach what 20,000 plain ones do."""
    rng = np.random.default_rng(5)
    expected = topics.TopicModel(rng.gamma(2.0, 1.0, (40, 3)) * 50).expected()
    posts = [np.sort(rng.choice(40, n, replace=False)) for n in (30, 1, 12)]
    counts = [rng.integers(1, 9, len(p)) for p in posts]
    lists = pa.array([p.tolist() for p in posts], pa.list_(pa.int32())), pa.array([c.tolist() for c in counts], pa.list_(pa.float32()))
    for group, *_, mixtures in topics._fitted(*lists, expected):
        for i, mixture in zip(group, mixtures):
            plain = np.full((1, 3), 1 / 3 + counts[i].sum() / 3)
            for _ in range(20_000):
                theta = topics._theta(plain).astype(float)
                share = counts[i] / (expected[posts[i]] @ theta[0])
                plain = 1 / 3 + theta * (share @ expected[posts[i]])
            assert np.allclose(mixture, plain[0], atol=0.02 * counts[i].sum())


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(11)
    rows = [(f"o{d}", [rng.choice("abcdefgh"[d % 2 * 4 :][:4]) for _ in range(20)]) for d in range(200)] + [("none", []), ("null", None)]
    docs = spark.createDataFrame(rows, "oid string, tokens array<string>")
    return topics.topic_corpus(docs, features.fit_vocabulary(docs)).cache()


def test_mixtures_and_bound(corpus):
    model = topics.fit_lda(corpus, 2, max_iter=40)
    shares = {r["oid"]: r["topics"] for r in topics.topic_mixtures(model, corpus).collect()}
    assert len(shares) == 202 and shares["none"] == shares["null"] == [0.5, 0.5]
    assert all(abs(sum(s) - 1) < 1e-9 for s in shares.values())
    assert {np.argmax(shares[f"o{d}"]) for d in range(0, 200, 2)} != {np.argmax(shares[f"o{d}"]) for d in range(1, 200, 2)}
    # Each word is one of four that are equally likely once the post's topic is known.
    (bound,) = topics.held_out_bounds([model], corpus)
    assert -1.8 < bound / 4000 < -math.log(4) + 0.01
