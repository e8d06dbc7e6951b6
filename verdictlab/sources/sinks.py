"""Sinks of the stored posts, the cleaned posts and the metrics log.

The stored posts are plain Parquet folders with the stored-post schema (``_id``, the five post
fields and ``inserted_at``). Appends add files and never de-duplicate. Merges are keyed on
``post_id`` and idempotent.

Replacing a table writes the new rows to a folder of their own and then moves the catalog
view of the table's name there. Nothing is deleted: who began to read the old rows reads
them to the end, and a run that fails half way leaves the name as it was.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictlab.settings import work_dir
from verdictlab.sources.schemas import POST_COLUMNS, STORED_POSTS

OID_HEX_DIGITS = 24


def _new_oids(run_id: str) -> Column:
    """A store id per row: 24 hex digits, unique within and across runs."""
    seed = F.concat(F.lit(f"{run_id}:"), F.monotonically_increasing_id().cast("string"))
    return F.substring(F.md5(seed), 1, OID_HEX_DIGITS)


def _stamp(batch: DataFrame, run_id: str) -> DataFrame:
    return batch.select(
        F.struct(_new_oids(run_id).alias("oid")).alias("_id"),
        *POST_COLUMNS,
        F.current_timestamp().alias("inserted_at"),
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored posts at ``path`` with the stored-post schema."""
    return spark.read.schema(STORED_POSTS).parquet(path)


def replace_table(rows: DataFrame, name: str) -> DataFrame:
    """Make ``name`` the table of ``rows``, and return it as read by that name.

    ``name`` may have catalog and schema parts. It is a view of the newest folder; an
    ordinary table of that name fails the run before anything is written. ``rows`` may come
    from the table that they replace.
    """
    spark = rows.sparkSession
    quoted = ".".join(f"`{part}`" for part in name.replace("`", "").split("."))
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        raise ValueError(f"{name} is an ordinary table; a replaceable one is a view of its newest folder")
    path = work_dir(spark, name.replace("`", "").rsplit(".", 1)[-1])
    rows.write.mode("errorifexists").parquet(path)
    columns = ", ".join(f"`{c}`" for c in rows.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {quoted} AS SELECT {columns} FROM parquet.`{path}`")
    return spark.table(name)


def init_store(stored: DataFrame, path: str) -> None:
    """Write ``stored`` (with the stored-post schema) to the new folder ``path``."""
    stored.select(*STORED_POSTS.fieldNames()).write.mode("errorifexists").parquet(path)


def append_posts(batch: DataFrame, path: str) -> bool:
    """Append ``batch`` (the five post columns) to the stored posts at ``path``.

    Nothing is merged or replaced: appending a batch twice stores each row twice.
    An empty batch writes nothing. Returns whether anything was written.
    """
    rows = batch.select(*POST_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if rows.isEmpty():
            return False
        _stamp(rows, uuid.uuid4().hex).write.mode("append").parquet(path)
        return True
    finally:
        rows.unpersist()


def merge_posts(batch: DataFrame, table: str) -> DataFrame:
    """Merge ``batch`` into the stored posts of the replaceable table ``table`` by ``post_id``.

    For a post id in the batch the batch values win; a stored row that already holds
    exactly those values keeps its store id and insert time, so merging the same batch
    again changes nothing. A post id only in the store keeps its latest stored row
    (ties: smallest store id). Rows with a null post id are kept as stored. Returns
    the merged table as read back by its name.
    """
    store = batch.sparkSession.table(table)
    row = F.struct("_id", *POST_COLUMNS, "inserted_at")
    newest_first = F.struct((-F.unix_micros("inserted_at")).alias("t"), F.col("_id.oid").alias("oid"))
    stored = store.where("post_id is not null").groupBy("post_id").agg(F.min_by(row, newest_first).alias("s"))
    incoming = batch.where("post_id is not null").select("post_id", F.struct(*POST_COLUMNS).alias("b"))
    unchanged = F.col("s").isNotNull()
    for c in POST_COLUMNS:
        unchanged = unchanged & F.col(f"b.{c}").eqNullSafe(F.col(f"s.{c}"))
    keep = F.col("b").isNull() | unchanged
    fresh = F.struct(_new_oids(uuid.uuid4().hex).alias("oid"))
    merged = incoming.join(stored, "post_id", "full").select(
        F.when(keep, F.col("s._id")).otherwise(fresh).alias("_id"),
        *[F.when(keep, F.col(f"s.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in POST_COLUMNS],
        F.when(keep, F.col("s.inserted_at")).otherwise(F.current_timestamp()).alias("inserted_at"),
    )
    return replace_table(merged.unionByName(store.where("post_id is null")), table)


def append_metrics_log(metrics: DataFrame, path: str) -> None:
    """Append one text line per row of ``metrics`` to the log folder at ``path``.

    A line reads ``<featurizer> <classifier> f1=... accuracy=... precision=... recall=...``.
    """
    line = F.format_string(
        "%s %s n_train=%d n_test=%d f1=%.6f accuracy=%.6f precision=%.6f recall=%.6f",
        "featurizer",
        "classifier",
        "n_train",
        "n_test",
        "f1",
        "accuracy",
        "precision",
        "recall",
    )
    metrics.select(line.alias("value")).coalesce(1).write.mode("append").text(path)
