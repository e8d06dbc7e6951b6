"""Ingest: from raw submission dumps and info lookups to labelled posts.

Both inputs are large and dirty. Submissions are captured repeatedly (the first
capture counts), lookups are repeated and sometimes fail (the latest successful one
counts). Both are reduced to one row per post id and keyed on the same column,
``sub_id``, so the join between them reuses the partitioning of the two
aggregations instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdictlab.functions.ranking import positions, running_total
from verdictlab.operators.labels import LabelSet
from verdictlab.settings import (
    DEFAULT_FORUM,
    FULLNAME_PREFIX,
    HTTP_OK,
    MIN_SCORE_EXCLUSIVE,
    PAGE_SIZE,
)

DAY_SECONDS = 86_400

SUBMISSION_COLUMNS = [
    "sub_id",
    "forum",
    "author",
    "created_utc",
    "retrieved_at",
    "score",
    "num_comments",
    "selftext",
]


def first_captures(submissions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``sub_id``: its record with the earliest ``retrieved_at``.

    Records that tie on (sub_id, retrieved_at) are copies, so any of them will do.
    Aggregating (rather than ranking in a window) lets Spark pre-aggregate each
    partition before the shuffle, which also collapses a post captured very often.
    """
    columns = columns or [c for c in SUBMISSION_COLUMNS if c in submissions.columns]
    rest = [c for c in columns if c != "sub_id"]
    if "retrieved_at" not in rest:
        rest = ["retrieved_at", *rest]
    first = F.min_by(F.struct(*rest), F.col("retrieved_at")).alias("_first")
    out = submissions.groupBy("sub_id").agg(first)
    return out.select("sub_id", *[F.col(f"_first.{c}").alias(c) for c in rest if c in columns])


def in_forum(forum: str = DEFAULT_FORUM) -> Column:
    """The record belongs to ``forum`` (case-insensitive, not trimmed)."""
    return F.lower(F.col("forum")) == F.lit(forum)


def scores_enough() -> Column:
    """Score strictly above the threshold; a null score fails."""
    return F.coalesce(F.col("score") > F.lit(MIN_SCORE_EXCLUSIVE), F.lit(False))


def in_time_range(start_epoch: int | None = None, end_epoch: int = 0) -> Column:
    """``end_epoch <= created_utc < start_epoch``; with no start only the lower bound."""
    cond = F.col("created_utc") >= F.lit(end_epoch)
    if start_epoch is not None:
        cond = cond & (F.col("created_utc") < F.lit(start_epoch))
    return F.coalesce(cond, F.lit(False))


def filter_submissions(submissions: DataFrame, forum: str = DEFAULT_FORUM) -> DataFrame:
    """Records of ``forum`` with score above the threshold; repeats kept."""
    return submissions.where(in_forum(forum) & scores_enough())


def filter_time_range(
    submissions: DataFrame, start_epoch: int | None = None, end_epoch: int = 0
) -> DataFrame:
    """Records posted in ``[end_epoch, start_epoch)``; repeats kept."""
    return submissions.where(in_time_range(start_epoch, end_epoch))


def _first_child(post_info: DataFrame) -> Column:
    return F.get(F.col("data.children"), 0).getField("data")


def scan_post_info(post_info: DataFrame) -> DataFrame:
    """One row per lookup with its first child's name, title and flair.

    ``n_children`` is the number of children, null when the lookup has no data.
    """
    child = _first_child(post_info)
    return post_info.select(
        "fullname",
        "fetched_at",
        "http_status",
        child.getField("name").alias("name"),
        child.getField("title").alias("title"),
        child.getField("link_flair_text").alias("flair"),
        F.when(F.col("data").isNull(), F.lit(None).cast("int"))
        .otherwise(F.size(F.col("data.children")))
        .cast("int")
        .alias("n_children"),
    )


def successful_lookups(post_info: DataFrame) -> DataFrame:
    """One row per successful lookup of a post: sub_id, fetched_at, has_child, flair, title.

    Failed lookups are ignored even when they carry a flair; lookups of keys that are not
    post keys are ignored too.
    """
    child = _first_child(post_info)
    return post_info.where(
        (F.col("http_status") == F.lit(HTTP_OK))
        & F.col("fullname").startswith(FULLNAME_PREFIX)
    ).select(
        F.substring(F.col("fullname"), len(FULLNAME_PREFIX) + 1, 1 << 30).alias("sub_id"),
        "fetched_at",
        F.coalesce(F.size(F.col("data.children")) > F.lit(0), F.lit(False)).alias("has_child"),
        child.getField("link_flair_text").alias("flair"),
        child.getField("title").alias("title"),
    )


def latest_lookups(post_info: DataFrame) -> DataFrame:
    """The latest successful lookup per post: sub_id, has_child, flair, title."""
    latest = F.max_by(F.struct("has_child", "flair", "title"), F.col("fetched_at")).alias("_l")
    return successful_lookups(post_info).groupBy("sub_id").agg(latest).select(
        "sub_id", "_l.has_child", "_l.flair", "_l.title"
    )


def join_post_info(firsts: DataFrame, lookups: DataFrame) -> DataFrame:
    """First captures with the flair and title of their latest successful lookup.

    Both sides are already partitioned on ``sub_id`` by their aggregations, so the
    left join adds no exchange of its own.
    """
    return firsts.join(lookups, "sub_id", "left").select(
        *firsts.columns, "has_child", "flair", "title"
    )


def verdict_label(labels: LabelSet, flair: Column | None = None) -> Column:
    """The stored label of a flair: upper-cased, not trimmed; null if not a verdict."""
    upper = F.upper(flair if flair is not None else F.col("flair"))
    return F.when(labels.is_label(upper), upper)


def normalize_labels(joined: DataFrame, labels: LabelSet) -> DataFrame:
    """Joined submissions whose upper-cased flair is a verdict label, with ``label``."""
    return joined.withColumn("label", verdict_label(labels)).where(F.col("label").isNotNull())


def project_posts(labelled: DataFrame) -> DataFrame:
    """Labelled submissions in the stored-post shape."""
    return labelled.select(
        F.col("sub_id").alias("post_id"),
        "label",
        F.col("title").alias("header"),
        F.coalesce(F.col("selftext"), F.lit("")).alias("content"),
        F.col("created_utc").alias("created_at"),
    )


def candidates(
    submissions: DataFrame,
    post_info: DataFrame,
    labels: LabelSet,
    forum: str = DEFAULT_FORUM,
    start_epoch: int | None = None,
    end_epoch: int = 0,
) -> DataFrame:
    """Harvest candidates: first captures of the forum that score enough and fall in
    the time range, with the label of their latest successful lookup (null when it
    is missing or not a verdict) and the title. The bodies are not read (see ``with_texts``)."""
    firsts = first_captures(submissions, ["sub_id", "forum", "created_utc", "retrieved_at", "score"])
    firsts = firsts.where(in_forum(forum) & scores_enough() & in_time_range(start_epoch, end_epoch))
    joined = join_post_info(firsts, latest_lookups(post_info))
    return joined.withColumn("label", verdict_label(labels))


def pending_posts(submissions: DataFrame, post_info: DataFrame, posts: DataFrame, forum: str = DEFAULT_FORUM) -> DataFrame:
    """First captures of the forum that have no verdict yet, shaped like stored posts.

    A post is pending if its latest successful lookup shows no flair, or there is none, and
    its id is not among the stored ``posts``. Columns: oid and post_id (both the submission's
    id), label (null), header, content, created_at; null texts become ''.
    """
    firsts = first_captures(submissions, ["sub_id", "forum", "created_utc", "retrieved_at", "selftext"])
    waiting = join_post_info(firsts.where(in_forum(forum)), latest_lookups(post_info)).where(F.col("flair").isNull())
    stored = posts.select(F.col("post_id").alias("sub_id"))
    return waiting.join(stored, "sub_id", "left_anti").select(
        F.col("sub_id").alias("oid"),
        F.col("sub_id").alias("post_id"),
        F.lit(None).cast("string").alias("label"),
        F.coalesce("title", F.lit("")).alias("header"),
        F.coalesce("selftext", F.lit("")).alias("content"),
        F.col("created_utc").alias("created_at"),
    )


def newest_before(cands: DataFrame, cursor: int | None = None, n: int = PAGE_SIZE) -> DataFrame:
    """The ``n`` newest candidates posted before ``cursor``, or of all without one, ranked 1..n.

    Spark takes the top ``n`` per partition before merging, so only ``n`` rows per
    partition travel; ties in time are broken by ``sub_id``.
    """
    earlier = cands if cursor is None else cands.where(F.col("created_utc") < F.lit(cursor))
    top = earlier.orderBy(F.desc("created_utc"), F.asc("sub_id")).limit(n).select("sub_id", "created_utc")
    order = Window.orderBy(F.desc("created_utc"), F.asc("sub_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "sub_id", "created_utc")


def harvest_horizon(cands: DataFrame, labels: LabelSet, quota: int, page_size: int = PAGE_SIZE) -> int | None:
    """A time such that the harvest's pages hold no older candidates; None if it takes them all.

    Counts candidates per day and label (one row each, however many candidates there are)
    and goes back day by day until every label has its quota, and then to the end of the page
    on which that happens.
    """
    day = F.floor(F.col("created_utc") / F.lit(DAY_SECONDS)).alias("day")
    days: dict[int, dict] = {}
    for r in cands.groupBy(day, "label").agg(F.count(F.lit(1)).alias("n")).collect():
        days.setdefault(r["day"], {})[r["label"]] = r["n"]
    missing, total, needed = dict.fromkeys(labels.labels, quota), 0, None
    for day in sorted(days, reverse=True):
        total += sum(days[day].values())
        for label in missing:
            missing[label] -= days[day].get(label, 0)
        if needed is None and max(missing.values()) <= 0:
            needed = -(-total // page_size) * page_size
        if needed is not None and total >= needed:
            return day * DAY_SECONDS
    return None


def with_texts(posts: DataFrame, submissions: DataFrame) -> DataFrame:
    """``posts`` (sub_id, ...) with the ``selftext`` of their first captures.

    Only captures of these posts take part in the shuffle, so no other text leaves its scan.
    """
    captures = submissions.select("sub_id", "retrieved_at", "selftext").join(posts.select("sub_id"), "sub_id", "left_semi")
    return posts.join(first_captures(captures, ["sub_id", "selftext"]), "sub_id")


def paged(cands: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Candidates with their newest-first ``page`` (from 1); unlabelled ones take slots.

    Every column of ``cands`` is carried along, so callers project first.
    """
    ranked = positions(cands, [F.desc("created_utc"), F.asc("sub_id")])
    return ranked.withColumn(
        "page", (F.floor(F.col("pos") / F.lit(page_size)) + F.lit(1)).cast("int")
    )


def harvest_progress(pages: DataFrame, labels: LabelSet) -> DataFrame:
    """Running posts per label after each page: four rows per page, zeros included."""
    counts = (
        pages.where(F.col("label").isNotNull())
        .groupBy("page", "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spark = pages.sparkSession
    last = pages.agg(F.max("page").alias("p")).collect()[0]["p"] or 0
    spine = spark.range(1, last + 1).select(
        F.col("id").cast("int").alias("page"),
        F.explode(F.array(*[F.lit(x) for x in labels.labels])).alias("label"),
    )
    filled = spine.join(counts, ["page", "label"], "left").fillna(0, ["n"])
    out = running_total(filled, ["label"], "page", "n", "n_cum")
    return out.select("page", "label", F.col("n_cum").cast("bigint").alias("n_cum"))


def quota_cutoff(progress: DataFrame, labels: LabelSet, quota: int) -> int | None:
    """The last page to keep: the fewest leading pages in which every label reaches
    ``quota``. Returns None to keep every page (some label never reaches it) and 0 to
    keep none (a quota of zero or less)."""
    if quota <= 0:
        return 0
    reached = (
        progress.where(F.col("n_cum") >= F.lit(quota))
        .groupBy("label")
        .agg(F.min("page").alias("page"))
        .collect()
    )
    if len(reached) < len(labels.labels):
        return None
    return max(r["page"] for r in reached)


def ingest_rejects(
    submissions: DataFrame,
    post_info: DataFrame,
    labels: LabelSet,
    forum: str = DEFAULT_FORUM,
    start_epoch: int | None = None,
    end_epoch: int = 0,
) -> DataFrame:
    """Why each submission did not become a stored post: the first failing test."""
    firsts = first_captures(submissions, ["sub_id", "forum", "created_utc", "retrieved_at", "score"])
    joined = firsts.join(latest_lookups(post_info), "sub_id", "left")
    reason = (
        F.when(~F.coalesce(in_forum(forum), F.lit(False)), F.lit("forum"))
        .when(~scores_enough(), F.lit("score"))
        .when(~in_time_range(start_epoch, end_epoch), F.lit("time"))
        .when(F.col("has_child").isNull(), F.lit("no_lookup"))
        .when(~F.col("has_child"), F.lit("no_child"))
        .when(F.col("flair").isNull(), F.lit("no_flair"))
        .when(verdict_label(labels).isNull(), F.lit("unknown_flair"))
    )
    return joined.select("sub_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def quota_status(posts: DataFrame, labels: LabelSet, quota: int) -> DataFrame:
    """Posts per label (all labels, zeros included) and whether each and all reach ``quota``."""
    counts = posts.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return quota_status_from_counts(counts, labels, quota)


def quota_status_from_counts(counts: DataFrame, labels: LabelSet, quota: int) -> DataFrame:
    """Quota status from per-label counts (label, n); labels without a count get 0.

    Works on the per-label rows only, so the all-labels test is a window over at
    most one row per label.
    """
    spine = labels.spine(counts.sparkSession).select("label", "label_id")
    out = spine.join(counts.select("label", "n"), "label", "left").fillna(0, ["n"])
    out = out.withColumn("met", F.col("n") >= F.lit(quota))
    everyone = Window.partitionBy()
    out = out.withColumn("all_met", F.min(F.col("met").cast("int")).over(everyone) == F.lit(1))
    return out.orderBy("label_id").select(
        "label", F.col("n").cast("bigint").alias("n"), "met", "all_met"
    )
