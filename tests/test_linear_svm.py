"""Regularisation of the linear SVMs is chosen over all folds and settings at once."""

import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T

from verdictlab.operators import classifiers, linear_svm

SCHEMA = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("features", VectorUDT()), T.StructField("fold", T.IntegerType())])


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up vectors whose largest of three places tells the label; label 2 never occurs.
    draw, out = random.Random(3), []
    for i in range(120):
        at = i % 3
        values = [draw.random() * 0.3 + (c == at) for c in range(3)] + [0.0]
        vector = Vectors.dense(values) if i % 2 else Vectors.sparse(4, {c: v for c, v in enumerate(values) if v})
        out.append(((0.0, 1.0, 3.0)[at], vector, i // 3 % 3))
    return spark.createDataFrame(out, SCHEMA).cache()


def test_settings_share_their_passes(spark, rows):
    context = spark.sparkContext
    context.setJobGroup("svm tuning", "all settings together")
    try:
        model = classifiers.tune("svm", rows, k=3)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    # A fit for each fold, setting and label takes a dozen jobs, some 600 in all.
    assert 0 < len(context.statusTracker().getJobIdsForGroup("svm tuning")) < 200
    assert model.transform(rows).where("label <> prediction").count() == 0


@pytest.mark.parametrize("together", [1, linear_svm.WEIGHTS_AT_ONCE])
def test_best_setting_wins_and_ties_go_to_the_first(rows, monkeypatch, together):
    monkeypatch.setattr(linear_svm, "WEIGHTS_AT_ONCE", together)
    # Weights can't grow under the heavy penalty, so its margins are all alike.
    assert linear_svm.best_regularisation(rows, [1e9, 0.1, 0.2], 3, 3) == 0.1


def test_each_column_finds_its_own_minimum():
    goal, steepness = np.array([[1.0, -2.0], [3.0, 0.5]]), np.array([[1.0, 9.0], [4.0, 2.0]])

    def loss(at, columns):
        off = at - goal[:, columns]
        return (steepness[:, columns] * off**2).sum(0) / 2, steepness[:, columns] * off

    assert linear_svm.minimise(loss, (2, 2), 20) == pytest.approx(goal, abs=1e-4)
