"""Approximate word statistics for corpora too large to count exactly.

Heavy hitters use Spark's mergeable frequent-items sketch (``approx_top_k``), whose size
does not depend on the vocabulary. Distinct counts use HyperLogLog++
(``approx_count_distinct``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdictlab.settings import TOP_WORDS

# Words that the frequent-items sketch of a label tracks.
TRACKED_WORDS = 20_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_top_words_by_label(occurrences: DataFrame, n: int = TOP_WORDS, tracked: int = TRACKED_WORDS) -> DataFrame:
    """(label, rank, word, est): the ``n`` words with the largest estimated counts."""
    top = occurrences.groupBy("label").agg(F.expr(f"approx_top_k(word, {int(n)}, {int(tracked)})").alias("top"))
    est = top.select("label", F.inline("top").alias("word", "est"))
    order = Window.partitionBy("label").orderBy(F.desc("est"), F.asc("word"))
    return est.select("label", F.row_number().over(order).cast("int").alias("rank"), "word", F.col("est").cast("bigint").alias("est"))


def approx_vocabulary_size(occurrences: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(label, distinct_words): estimated distinct words per label, and overall
    (label null)."""
    return (
        occurrences.rollup("label")
        .agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))
        .select("label", "distinct_words")
    )
