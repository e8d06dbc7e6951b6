"""All built-in featurizers and classifiers run on one split, and the single models keep their shape."""

import random

import pytest
from pyspark.sql import functions as F

from verdictlab import jobs
from verdictlab.plans import train

WORDS = {0: ["wedding", "dress", "guest"], 1: ["dog", "cat", "vet"], 3: ["boss", "shift", "office"]}


def test_nine_pairs_share_one_split(spark, scratch_dir):
    # Made-up posts whose words tell their verdict; verdict 2 never occurs.
    draw = random.Random(6)
    rows = []
    for i in range(90):
        label = (0, 1, 3)[i % 3]
        rows.append((f"o{i}", f"p{i}", label, draw.choices(WORDS[label], k=12) + draw.choices(["day", "house"], k=3)))
    docs = spark.createDataFrame(rows, "oid string, key string, label_id int, tokens array<string>")
    found = train.compare_models(docs, log_path=f"{scratch_dir}/log", k=2).collect()
    assert [(r.featurizer, r.classifier) for r in found] == [(f, c) for f in ("bow", "tfidf", "embedding") for c in ("nb", "rf", "svm")]
    assert len({(r.n_train, r.n_test) for r in found}) == 1 and found[0].n_test > 0
    for r in found:
        assert r.recall == pytest.approx(r.accuracy) and all(0 <= x <= 1 for x in (r.f1, r.precision))
        assert r.featurizer == "embedding" or r.f1 > 0.9
    assert spark.read.text(f"{scratch_dir}/log").count() == 9


@pytest.mark.parametrize("job", [jobs.random_forest_predict, jobs.svm_one_vs_rest_predict])
def test_every_held_out_post_gets_a_true_label(spark, data_root, job):
    data_dir = f"{data_root}/sf0.01"
    test = jobs.train_test_split(spark, data_dir).where("split = 'test'").select("oid", "label_id")
    found = job(spark, data_dir).cache()
    assert found.columns == ["oid", "label_id", "prediction"]
    assert sorted(map(tuple, found.select("oid", "label_id").collect())) == sorted(map(tuple, test.collect()))
    assert found.where(~F.col("prediction").isin(0, 1, 2, 3)).count() == 0
    # Always naming the commonest verdict would find one of four.
    assert found.where("prediction <> 0 and prediction = label_id").count() > 0
