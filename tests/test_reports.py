"""Reports on words, lengths and model choices, against plain recomputation."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sql_compare import duckdb_rows

from verdictlab import jobs
from verdictlab.operators import cleaning, explore, features, ingest
from verdictlab.sources import tables


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def test_post_lengths(spark, data_dir):
    lengths, short = defaultdict(list), Counter()
    for r in jobs.cleaned(spark, data_dir).collect():
        lengths[r.label].append(len(r.header.split()) + len(r.content.split()))
        short[r.label] += len(r.content.split()) <= 1
    rows = jobs.post_length_by_label(spark, data_dir).collect()
    assert {r.label for r in rows} == set(lengths)
    for r in rows:
        own = lengths[r.label]
        assert (r.n, r.n_short, r.words, r.shortest, r.longest) == (len(own), short[r.label], sum(own), min(own), max(own))
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            assert v in own
            assert sum(x <= v for x in own) >= (q - 0.01) * len(own)
            assert sum(x >= v for x in own) >= (0.99 - q) * len(own)


def test_word_lift_needs_two_labels(spark):
    counts = "label string, word string, n long"
    assert explore.label_word_lift(spark.createDataFrame([("a", "x", 3), ("a", "y", 1)], counts)).count() == 0
    assert explore.label_word_lift(spark.createDataFrame([], counts)).count() == 0
    lifted = explore.label_word_lift(spark.createDataFrame([("a", "x", 3), ("b", "y", 1), ("b", "x", 1)], counts)).collect()
    assert {(r.label, r.word) for r in lifted} == {("a", "x"), ("b", "y")}


def test_pending_verdicts(spark, data_dir):
    _, expected = duckdb_rows(
        data_dir,
        """SELECT s.sub_id FROM (SELECT DISTINCT ON (sub_id) sub_id, forum FROM submissions ORDER BY sub_id, retrieved_at) s
        LEFT JOIN (SELECT DISTINCT ON (fullname) fullname, data FROM post_info WHERE http_status = 200 ORDER BY fullname, fetched_at DESC) i
          ON i.fullname = 't3_' || s.sub_id
        WHERE lower(forum) = 'wasiwrong' AND i.data.children[1].data.link_flair_text IS NULL
          AND s.sub_id NOT IN (SELECT post_id FROM extracted_posts WHERE post_id IS NOT NULL)""",
    )
    got = {r.sub_id: (r.prediction, r.label) for r in jobs.predict_pending_verdicts(spark, data_dir).collect()}
    assert sorted(got) == sorted(r[0] for r in expected) and got

    theta, prior = {}, {}
    for r in jobs.naive_bayes_model(spark, data_dir).collect():
        theta[r.label_id, r.term], prior[r.label_id] = r.log_theta, r.log_prior
    pending = ingest.pending_posts(tables.scan_submissions(spark, data_dir), tables.load(spark, data_dir, "post_info"), tables.stored_posts(spark, data_dir))
    names = dict(zip(jobs.label_set(spark, data_dir).ids, jobs.label_set(spark, data_dir).labels))
    for r in cleaning.clean_posts(pending, jobs.cleaning_rules(spark, data_dir)).select("oid", features.post_tokens().alias("tokens")).collect():
        scores = {c: prior[c] + math.fsum(theta.get((c, t), 0.0) for t in r.tokens) for c in prior}
        best = max(scores, key=lambda c: (scores[c], -c))
        assert got[r.oid] == (best, names[best])


def test_effects_agree_with_the_plain_model(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    predicted = Counter((r.label_id, r.prediction) for r in jobs.naive_bayes_predict(spark, data_dir).collect())
    n_test = sum(predicted.values())
    rows = jobs.undersampling_effect(spark, data_dir).collect()
    assert sorted((r.balanced, r.label_id) for r in rows) == [(b, i) for b in (False, True) for i in range(4)]
    for r in rows:
        assert r.precision == pytest.approx(r.n_correct / r.n_predicted if r.n_predicted else 0)
        assert r.recall == pytest.approx(r.n_correct / r.n_test if r.n_test else 0)
        assert r.n_test == sum(n for (label, _), n in predicted.items() if label == r.label_id)
        if r.balanced:
            assert r.n_correct == predicted[r.label_id, r.label_id]
            assert r.n_predicted == sum(n for (_, p), n in predicted.items() if p == r.label_id)
    for balanced in (False, True):
        assert sum(r.n_predicted for r in rows if r.balanced == balanced) == n_test

    models = {r.model: r for r in jobs.compare_fault_grouping(spark, data_dir).collect()}
    right = sum(n for (label, p), n in predicted.items() if (label in (1, 3)) == (p in (1, 3)))
    assert models["four_way"].accuracy == pytest.approx(right / n_test)
    assert models["four_way"].n_train == jobs.undersample(spark, data_dir).count()
    fault = Counter(jobs.train_test_split(spark, data_dir).where("split = 'train'").select(F.col("label_id").isin(1, 3)).toPandas().iloc[:, 0])
    assert min(fault.values()) <= models["two_way"].n_train <= 2.5 * min(fault.values())
    assert all(r.n_test == n_test and r.recall == pytest.approx(r.accuracy) for r in models.values())
