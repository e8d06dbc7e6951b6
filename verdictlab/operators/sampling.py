"""Repeatable split, class balancing and cross-validation folds.

Every draw is a hash of the post's key (see ``functions.hashing``), so results are
the same on every run and under any partitioning, and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdictlab.functions.hashing import FOLD_SALT, SAMPLE_SALT, SPLIT_SALT, uniform
from verdictlab.functions.ranking import positions
from verdictlab.settings import DEFAULT_SEED, K_FOLDS, TRAIN_RATIO


def train_test_split(docs: DataFrame, ratio: float = TRAIN_RATIO, seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``split``: 'train' when u('split') < ratio, else 'test'. Not stratified."""
    u = uniform(SPLIT_SALT, F.col("key"), seed)
    return docs.withColumn("split", F.when(u < F.lit(ratio), F.lit("train")).otherwise(F.lit("test")))


def undersample_fractions(train: DataFrame) -> DataFrame:
    """(label_id, n, fraction): smallest class count / the class's count.

    The class counts are one row per label, so the minimum over them is taken on
    the aggregated rows.
    """
    counts = train.groupBy("label_id").agg(F.count(F.lit(1)).alias("n"))
    smallest = F.min("n").over(Window.partitionBy())
    return counts.select("label_id", "n", (smallest / F.col("n")).cast("double").alias("fraction"))


def undersample(train: DataFrame, fractions: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Training rows kept with their label's fraction: u('sample') < fraction.

    The fraction table has one row per label and is broadcast.
    """
    u = uniform(SAMPLE_SALT, F.col("key"), seed)
    joined = train.join(F.broadcast(fractions.select("label_id", "fraction")), "label_id")
    return joined.where(u < F.col("fraction")).drop("fraction")


def cv_folds(rows: DataFrame, k: int = K_FOLDS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``fold`` in 0..k-1, dealt round-robin within each label in u('fold') order.

    Fold sizes within a label differ by at most one. Positions within a label are
    computed with a distributed sort, not a per-label window, so a large class is
    not funnelled through one task.
    """
    keyed = rows.withColumn("_u", uniform(FOLD_SALT, F.col("key"), seed))
    ranked = positions(keyed, [F.asc("_u"), F.asc("key"), F.asc("oid")], ["label_id"], "_pos")
    return ranked.withColumn("fold", F.pmod(F.col("_pos"), F.lit(k)).cast("int")).drop("_u", "_pos")


def check_fold_sizes(rows: DataFrame, k: int = K_FOLDS) -> None:
    """Fail when some label has fewer than ``k`` rows, which would leave a fold
    without that label."""
    short = rows.groupBy("label_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < F.lit(k)).collect()
    if short:
        detail = ", ".join(f"label {r['label_id']}: {r['n']} rows" for r in short)
        raise ValueError(f"too few training rows for {k} folds ({detail})")
