"""Maintenance of the stored posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictlab.sources.schemas import POST_COLUMNS


def dedupe_stored_posts(posts: DataFrame) -> DataFrame:
    """One row per group of rows equal in the five post columns (null equals null).

    The kept row is the earliest stored (ties: smallest store id). Grouping lets
    Spark collapse repeats within each partition before the shuffle.
    """
    first = F.min_by(F.col("oid"), F.struct(F.col("inserted_at"), F.col("oid")))
    return posts.groupBy(*POST_COLUMNS).agg(first.alias("oid")).select("oid", *POST_COLUMNS)
