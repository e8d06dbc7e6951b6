"""Scans of the stored tables with their declared schemas.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``. The
format is a parameter so the same jobs can run over JSON dumps or another source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictlab.sources import schemas


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def load(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan table ``name`` of ``data_dir`` with its declared schema."""
    return spark.read.format(fmt).schema(schemas.TABLES[name]).load(table_path(data_dir, name, fmt))


def scan_submissions(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Raw submission dump records, one row per record, values unchanged."""
    return load(spark, data_dir, "submissions", fmt)


def stored_posts(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The stored (raw) labelled posts with ``oid`` lifted out of ``_id``."""
    df = load(spark, data_dir, "extracted_posts", fmt)
    return df.select(F.col("_id.oid").alias("oid"), *[c for c in df.columns if c != "_id"])


def verdict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "verdict_labels")


def word_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """One column ``word``: the distinct words of list ``list_name``."""
    return (
        load(spark, data_dir, "word_lists")
        .where(F.col("list_name") == list_name)
        .select("word")
        .distinct()
    )


def lemma_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "lemma_lexicon")
