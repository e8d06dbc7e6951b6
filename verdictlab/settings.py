"""Defaults shared by the jobs, and helpers that read settings from the session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Target forum of the ingest, compared with the lower-cased forum column.
DEFAULT_FORUM = "wasiwrong"
# Submissions must score strictly above this to be harvested.
MIN_SCORE_EXCLUSIVE = 10
# Candidates per newest-first page of the harvest loop.
PAGE_SIZE = 100
# Posts every verdict must reach before the harvest stops.
DEFAULT_QUOTA = 100
# Prefix of an info-lookup key: fullname = 't3_' + sub_id.
FULLNAME_PREFIX = "t3_"
# HTTP status of a successful info lookup.
HTTP_OK = 200

# Words per verdict in the word-frequency report.
TOP_WORDS = 30
# Largest vocabulary kept by the bag-of-words featurizer.
VOCAB_CAP = 262_144
# Default seed of every repeatable draw (split, sampling, folds, models).
DEFAULT_SEED = 42
# Share of posts assigned to training.
TRAIN_RATIO = 0.8
# Folds of the cross-validation.
K_FOLDS = 7


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the cluster's shared checkpoint folder.

    Jobs that write (sinks, streams, checkpoints) put their output here. The folder
    comes from ``spark.checkpoint.dir`` (or the context's checkpoint folder); jobs
    never fall back to a machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return f"{base.rstrip('/')}/verdictlab/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared checkpoint folder."""
    if spark.sparkContext.getCheckpointDir():
        return
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(base)


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result is read more than once and must not be recomputed, for
    example positions derived from ``monotonically_increasing_id``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt over ``spark.verdictlab.textPartitions`` partitions if the session sets it.

    Worth setting for a small table stored as one row group, whose text work would run in a
    single task. Large tables come in many file splits and need no such shuffle.
    """
    partitions = df.sparkSession.conf.get("spark.verdictlab.textPartitions", None)
    return df.repartition(int(partitions)) if partitions else df
