"""Scans of JSON dumps as a crawler writes them.

A submission page is ``{"data": [{...submission...}, ...]}`` (100 newest-first
records per page); an info lookup is one JSON object per line with the lookup key,
time, HTTP status and the response listing. Both are read with declared schemas,
so a record missing a field reads as null and nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdictlab.sources.schemas import POST_INFO, SUBMISSIONS

SUBMISSION_PAGE = T.StructType([T.StructField("data", T.ArrayType(SUBMISSIONS))])


def scan_submission_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per element of each page's ``data`` array, with the submission columns."""
    pages = spark.read.schema(SUBMISSION_PAGE).json(path)
    return pages.select(F.inline(F.coalesce(F.col("data"), F.array().cast(SUBMISSION_PAGE["data"].dataType))))


def scan_post_info_dump(spark: SparkSession, path: str) -> DataFrame:
    """Info lookups from JSON lines, one row per lookup."""
    return spark.read.schema(POST_INFO).json(path)
