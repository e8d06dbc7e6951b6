"""Streaming ingest of submission dumps, and running counts per verdict.

``start_ingest`` reads dump files as they arrive (in arrival order, which is
retrieval order), keeps the first capture of every post with a state of the
ids seen so far, filters and labels it against the static lookup table and appends it to a
stored-posts folder (the stored-post schema). The file sink and the state store are checkpointed, so a
restart after a stop neither loses nor repeats posts. There is no event-time
watermark: pages arrive newest first and an old post arriving late is still kept.

``start_late_verdicts`` also reads the info lookups as a stream, for posts whose verdict comes
after them: whichever of the two arrives first waits for the other in a state.

``start_label_counts`` reads that posts folder as a stream and keeps the running
count per label (complete mode), writing after every batch the counts and the quota
status of all labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from verdictlab.operators import ingest
from verdictlab.operators.labels import LabelSet
from verdictlab.sources.schemas import POST_COLUMNS, POST_INFO, STORED_POSTS, SUBMISSIONS
from verdictlab.settings import DEFAULT_FORUM, DEFAULT_QUOTA, stable

CAPTURE_COLUMNS = ["sub_id", "forum", "created_utc", "retrieved_at", "score", "selftext"]
CAPTURE_SCHEMA = (
    "sub_id string, forum string, created_utc long, retrieved_at timestamp, score long, selftext string"
)
# Posts share a state by the hash of their id: one call for each post would cost more than its work.
# The number is part of a stream's checkpoint and must stay the same while it runs on.
BUCKETS = 1024
SEEN_SCHEMA = "seen array<string>"


def _first_captures(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit the earliest capture of each post of a bucket that was not seen before."""
    seen = list(state.get[0]) if state.exists else []
    new = None
    for captures in batches:
        captures = captures[~captures["sub_id"].isin(seen)]
        both = captures if new is None else pd.concat([new, captures])
        new = both.sort_values("retrieved_at", kind="stable").drop_duplicates("sub_id")
    if new is not None and len(new):
        state.update((seen + new["sub_id"].tolist(),))
        yield new[CAPTURE_COLUMNS]


def first_captures_stream(stream: DataFrame) -> DataFrame:
    """The first capture of every post, emitted once, across all micro-batches."""
    return (
        stream.select(*CAPTURE_COLUMNS, F.pmod(F.xxhash64("sub_id"), F.lit(BUCKETS)).alias("bucket"))
        .groupBy("bucket")
        .applyInPandasWithState(
            _first_captures, CAPTURE_SCHEMA, SEEN_SCHEMA, "append", GroupStateTimeout.NoTimeout
        )
    )


def ingested_posts(
    stream: DataFrame,
    lookups: DataFrame,
    labels: LabelSet,
    forum: str = DEFAULT_FORUM,
    start_epoch: int | None = None,
    end_epoch: int = 0,
) -> DataFrame:
    """Streaming posts: first captures that pass the filters and carry a verdict."""
    firsts = first_captures_stream(stream).where(
        ingest.in_forum(forum) & ingest.scores_enough() & ingest.in_time_range(start_epoch, end_epoch)
    )
    joined = firsts.join(lookups.select("sub_id", "flair", "title"), "sub_id")
    return ingest.project_posts(ingest.normalize_labels(joined, labels))


# What the state of a bucket holds: the ids of posts that were stored or turned down, the posts
# that wait for a verdict, and the verdicts that wait for a post.
WAITING_SCHEMA = (
    "done array<string>, post_id array<string>, created_at array<long>, content array<string>, "
    "judged_id array<string>, label array<string>, header array<string>"
)
WAITING_POST, WAITING_VERDICT = ["post_id", "created_at", "content"], ["post_id", "label", "header"]
LATE_POSTS = "post_id string, label string, header string, content string, created_at long"


def _lists(rows: pd.DataFrame) -> list[list]:
    """The columns as lists, with None for what is missing."""
    return [[None if pd.isna(value) else value for value in rows[column]] for column in rows]


def _verdicts_and_posts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit each post of a bucket when both its first capture and its first verdict are there, and only once."""
    done, *waiting = state.get if state.exists else [[] for _ in range(7)]
    events = pd.concat([part[~part["post_id"].isin(done)] for part in batches]).sort_values("at", kind="stable")
    if events.empty:
        return
    events["created_at"] = events["created_at"].astype("Int64")

    def first(columns: list[str], known: list[list], new: pd.DataFrame) -> pd.DataFrame:
        known = pd.DataFrame(dict(zip(columns, known)), dtype=object)
        return pd.concat([known, new[columns].astype(object)], ignore_index=True).drop_duplicates("post_id")

    posts = first(WAITING_POST, waiting[:3], events[events["is_post"]])
    verdicts = first(WAITING_VERDICT, waiting[3:], events[~events["is_post"]])
    unwanted = posts["content"].isna()
    complete = posts[~unwanted].merge(verdicts, on="post_id")
    finished = [*complete["post_id"], *posts["post_id"][unwanted]]
    posts, verdicts = (rows[~rows["post_id"].isin(finished)] for rows in (posts, verdicts))
    state.update(([*done, *finished], *_lists(posts), *_lists(verdicts)))
    if len(complete):
        yield complete[["post_id", "label", "header", "content", "created_at"]].astype({"created_at": "Int64"})


def posts_with_late_verdicts(
    submissions: DataFrame,
    post_info: DataFrame,
    labels: LabelSet,
    forum: str = DEFAULT_FORUM,
) -> DataFrame:
    """Streaming posts from two streams, each in the order of its times, however they interleave.

    A post's first capture decides whether it is wanted, and its first successful lookup with a
    verdict gives label and title. There is no limit on how long one waits for the other. Only
    lookups with a verdict, and only the texts of wanted posts, reach the state.
    """
    nothing = F.lit(None).cast("string")
    wanted = F.coalesce(ingest.in_forum(forum) & ingest.scores_enough(), F.lit(False))
    captures = submissions.select(
        F.col("sub_id").alias("post_id"),
        F.col("retrieved_at").alias("at"),
        F.lit(True).alias("is_post"),
        F.when(wanted, F.col("created_utc")).alias("created_at"),
        F.when(wanted, F.coalesce("selftext", F.lit(""))).alias("content"),
        nothing.alias("label"),
        nothing.alias("header"),
    )
    verdicts = ingest.successful_lookups(post_info).withColumn("label", ingest.verdict_label(labels)).where(F.col("label").isNotNull())
    verdicts = verdicts.select(
        F.col("sub_id").alias("post_id"),
        F.col("fetched_at").alias("at"),
        F.lit(False).alias("is_post"),
        F.lit(None).cast("long").alias("created_at"),
        nothing.alias("content"),
        "label",
        F.col("title").alias("header"),
    )
    events = captures.unionByName(verdicts).withColumn("bucket", F.pmod(F.xxhash64("post_id"), F.lit(BUCKETS)))
    return events.groupBy("bucket").applyInPandasWithState(
        _verdicts_and_posts, LATE_POSTS, WAITING_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def _stored_rows(posts: DataFrame) -> DataFrame:
    """Posts in the stored-post shape. Each post is appended once, so its store id can be
    derived from the post id; a replayed batch then writes the same ids."""
    oid = F.substring(F.md5(F.concat(F.lit("post:"), F.col("post_id"))), 1, 24)
    return posts.select(F.struct(oid.alias("oid")).alias("_id"), *POST_COLUMNS, F.current_timestamp().alias("inserted_at"))


def _append(posts: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    """Append streaming posts to the stored posts at ``sink_path``."""
    writer = _stored_rows(posts).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink_path)


def _dump_stream(spark: SparkSession, source: str, schema: StructType, fmt: str, max_files_per_trigger: int | None) -> DataFrame:
    """The files at ``source`` (a folder or glob) as a stream, in the order of their arrival."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def start_late_verdicts(
    spark: SparkSession,
    submissions: str,
    post_info: str,
    labels: LabelSet,
    sink_path: str,
    checkpoint_path: str,
    forum: str = DEFAULT_FORUM,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Start storing posts as their verdicts come in, from dump files of submissions and lookups."""
    captures = _dump_stream(spark, submissions, SUBMISSIONS, fmt, max_files_per_trigger)
    lookups = _dump_stream(spark, post_info, POST_INFO, fmt, max_files_per_trigger)
    return _append(posts_with_late_verdicts(captures, lookups, labels, forum), sink_path, checkpoint_path, available_now)


def start_ingest(
    spark: SparkSession,
    source: str,
    post_info: DataFrame,
    labels: LabelSet,
    sink_path: str,
    checkpoint_path: str,
    forum: str = DEFAULT_FORUM,
    start_epoch: int | None = None,
    end_epoch: int = 0,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream from dump files at ``source`` (a folder or glob)."""
    stream = _dump_stream(spark, source, SUBMISSIONS, fmt, max_files_per_trigger)
    # Reduced once, when the stream starts, and read by every batch.
    lookups = stable(ingest.latest_lookups(post_info))
    posts = ingested_posts(stream, lookups, labels, forum, start_epoch, end_epoch)
    return _append(posts, sink_path, checkpoint_path, available_now)


def start_label_counts(
    spark: SparkSession,
    posts_path: str,
    labels: LabelSet,
    counts_path: str,
    checkpoint_path: str,
    quota_path: str | None = None,
    quota: int = DEFAULT_QUOTA,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the running count per label over the ingested posts at ``posts_path``.

    After each batch the complete counts are appended to the table at ``counts_path``
    with the batch's number and, with ``quota_path``, the quota status of all labels to
    that table (``read_counts`` and ``read_quota_status`` give each label's latest row).
    """
    spark.createDataFrame([], f"{COUNTS_SCHEMA}, batch long").write.mode("append").parquet(counts_path)
    posts = spark.readStream.schema(STORED_POSTS).parquet(posts_path)
    counts = posts.groupBy("label").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch appends the same complete counts again, which readers
        # see once.
        counts = batch.persist(StorageLevel.MEMORY_AND_DISK)
        number = F.lit(batch_id).cast("long").alias("batch")
        counts.select("*", number).write.mode("append").parquet(counts_path)
        if quota_path is not None:
            status = ingest.quota_status_from_counts(counts, labels, quota)
            status.select("*", number).write.mode("append").parquet(quota_path)
        counts.unpersist()

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


COUNTS_SCHEMA = "label string, n long"
QUOTA_SCHEMA = "label string, n long, met boolean, all_met boolean"


def _latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Each label's row of its last batch."""
    rows = spark.read.schema(f"{schema}, batch long").parquet(path)
    last = F.max_by(F.struct(*[c for c in rows.columns if c != "batch"]), "batch")
    return rows.groupBy("label").agg(last.alias("last")).select("last.*")


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    return _latest(spark, path, COUNTS_SCHEMA)


def read_quota_status(spark: SparkSession, path: str) -> DataFrame:
    return _latest(spark, path, QUOTA_SCHEMA)


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """The ingested posts (the five post columns) from the stream's stored-posts folder."""
    return spark.read.schema(STORED_POSTS).parquet(path).select(*POST_COLUMNS)
