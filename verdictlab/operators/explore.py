"""Exploration of the stored posts: class balance, weekdays, word frequencies.

All reports are aggregations first; anything ranked or stacked afterwards works on
the aggregated rows (labels x weekdays, or labels x vocabulary), never on raw posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdictlab.functions import text as tx
from verdictlab.functions.calendar import epoch_month, epoch_weekday
from verdictlab.operators.labels import LabelSet
from verdictlab.settings import TOP_WORDS

WEEKDAYS = 7
# Stacking order of the weekday bars, by label id (bottom first).
STACK_ORDER = (2, 1, 0, 3)
# Weight of the word-lift prior, in word occurrences.
PRIOR_OCCURRENCES = 1000


def class_distribution(posts: DataFrame) -> DataFrame:
    """Posts per label; posts stored twice count twice."""
    return posts.groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def with_weekday(posts: DataFrame, time_zone: str = "UTC") -> DataFrame:
    return posts.withColumn("weekday", epoch_weekday(F.col("created_at"), time_zone))


def label_weekday_counts(posts: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Posts per (label, weekday) that occur."""
    return (
        with_weekday(posts.select("label", "created_at"), time_zone)
        .groupBy("label", "weekday")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _weekday_spine(spark) -> DataFrame:
    return spark.range(WEEKDAYS).select(F.col("id").cast("int").alias("weekday"))


def label_weekday_pivot(posts: DataFrame, labels: LabelSet, time_zone: str = "UTC") -> DataFrame:
    """Seven rows, one per weekday, with one zero-filled count column per label.

    Count columns are named by the labels' short names, lower-cased.
    """
    counts = label_weekday_counts(posts, time_zone)
    wide = counts.groupBy("weekday").pivot("label", list(labels.labels)).agg(F.sum("n"))
    out = _weekday_spine(posts.sparkSession).join(wide, "weekday", "left")
    cols = [
        F.coalesce(F.col(f"`{label}`"), F.lit(0)).cast("bigint").alias(short.lower())
        for label, short in zip(labels.labels, labels.short_names)
    ]
    return out.select("weekday", *cols).orderBy("weekday")


def time_analysis(posts: DataFrame, labels: LabelSet, time_zone: str = "UTC") -> DataFrame:
    """28 rows (weekday x label) with counts and stacked-bar offsets, zeros filled.

    ``offset`` sums the counts of the labels stacked below on the same weekday, in
    label-id order 2, 1, 0, 3.
    """
    spark = posts.sparkSession
    counts = label_weekday_counts(posts, time_zone)
    stack_pos = {lid: i for i, lid in enumerate(STACK_ORDER)}
    rank = [
        (label, stack_pos.get(lid, len(STACK_ORDER) + lid))
        for label, lid in zip(labels.labels, labels.ids)
    ]
    stacked = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(pos).alias("stack")) for label, pos in rank])
    spine = _weekday_spine(spark).select("weekday", F.inline(stacked))
    grid = spine.join(counts, ["weekday", "label"], "left").fillna(0, ["n"])
    below = Window.partitionBy("weekday").orderBy("stack").rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumn("offset", F.coalesce(F.sum("n").over(below), F.lit(0)))
    return grid.orderBy("weekday", "stack").select(
        "weekday", "label", F.col("n").cast("bigint").alias("n"), F.col("offset").cast("bigint").alias("offset")
    )


def document_words(cleaned: DataFrame) -> DataFrame:
    """Per cleaned post: header tokens then content tokens, lower-cased, no empties."""
    tokens = F.concat(tx.split_tokens(F.lower(F.col("header"))), tx.split_tokens(F.lower(F.col("content"))))
    return cleaned.select("oid", "label", tokens.alias("tokens"))


def explode_label_words(cleaned: DataFrame) -> DataFrame:
    """One row per word occurrence: oid, label, position in the post's list, word."""
    # The outer generator keeps Catalyst from inferring a non-empty filter on the
    # token list and evaluating the whole cleaning expression a second time below it.
    return (
        document_words(cleaned)
        .select("oid", "label", F.posexplode_outer("tokens").alias("position", "word"))
        .where(F.col("word").isNotNull())
        .withColumn("position", F.col("position").cast("int"))
    )


def filter_ignored_words(occurrences: DataFrame, ignore: list[str]) -> DataFrame:
    """Drop occurrences of ignore-list words; positions are not renumbered."""
    if not ignore:
        return occurrences
    return occurrences.where(~F.col("word").isin(ignore))


def filter_by_label(posts: DataFrame, label: str) -> DataFrame:
    return posts.where(F.col("label") == F.lit(label))


def word_counts_by_label(occurrences: DataFrame) -> DataFrame:
    """Occurrences per (label, word). Map-side partial counts collapse common words
    before the shuffle."""
    return occurrences.groupBy("label", "word").agg(F.count(F.lit(1)).alias("n"))


def top_words_by_label(counts: DataFrame, n: int = TOP_WORDS) -> DataFrame:
    """The ``n`` most frequent words per label, ties by word, ranked 1..n.

    The rank filter lets Spark keep only the top ``n`` per label in each partition
    before the shuffle, so a label with a huge vocabulary moves ``n`` rows per
    partition.
    """
    order = Window.partitionBy("label").orderBy(F.desc("n"), F.asc("word"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= F.lit(n))
        .select("label", F.col("rank").cast("int").alias("rank"), "word", F.col("n").cast("bigint").alias("n"))
    )


def label_word_lift(counts: DataFrame, n: int = TOP_WORDS, prior: float = PRIOR_OCCURRENCES) -> DataFrame:
    """The ``n`` words most over-represented under each label, from (label, word, n) counts.

    Log-odds of a word under the label against the whole corpus, smoothed by ``prior``
    occurrences spread like the corpus, ranked by their z-score; ties by word. Words that are
    no more frequent under the label than overall do not qualify.
    """
    sizes = {r["label"]: r["n"] for r in counts.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if not sizes:
        return counts.selectExpr("label", "0 as rank", "word", "n", "0D as log_odds", "0D as z")
    # A word has at most one count per label, so its list stays short.
    words = counts.groupBy("word").agg(F.sum("n").alias("c"), F.collect_list(F.struct("label", "n")).alias("by_label"))
    label_sizes = F.map_from_arrays(F.array(*map(F.lit, sizes)), F.array(*[F.lit(s).cast("bigint") for s in sizes.values()]))
    cells = words.select("word", "c", F.inline("by_label")).withColumn("size", F.element_at(label_sizes, F.col("label")))
    total = sum(sizes.values())
    exact = lambda x: x.cast("decimal(19,0)")
    more_frequent = exact(F.col("n")) * exact(F.lit(total)) > exact(F.col("c")) * exact(F.col("size"))
    p, y = F.col("c") / F.lit(float(total)), F.col("n")
    expected = F.lit(float(prior)) * p
    odds = F.try_divide(y + expected, F.col("size") + F.lit(float(prior)) - y - expected)
    log_odds = F.log(odds) - F.log(F.try_divide(p, 1 - p))
    z = log_odds / F.sqrt(1 / (y + expected) + 1 / (F.col("c") + expected))
    scored = cells.where(more_frequent).select("label", "word", "n", log_odds.alias("log_odds"), z.alias("z"))
    order = Window.partitionBy("label").orderBy(F.desc("z"), F.asc("word"))
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("label", "rank", "word", "n", "log_odds", "z")


def post_length_by_label(cleaned: DataFrame) -> DataFrame:
    """Words per cleaned post, by label: number of posts, posts with a content of at most one
    word, sum, extremes and approximate quantiles (from a mergeable summary)."""
    words = lambda field: F.size(tx.split_tokens(F.col(field))).cast("bigint")
    sizes = cleaned.select("label", words("header").alias("header"), words("content").alias("content"))
    length = F.col("header") + F.col("content")
    shares = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    summary = sizes.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("content") <= 1).alias("n_short"),
        F.sum(length).alias("words"),
        F.min(length).alias("shortest"),
        F.percentile_approx(length, list(shares.values())).alias("quantiles"),
        F.max(length).alias("longest"),
    )
    quantiles = [F.col("quantiles")[i].alias(name) for i, name in enumerate(shares)]
    return summary.select("label", "n", "n_short", "words", "shortest", *quantiles, "longest")


def verdict_drift_by_month(posts: DataFrame, labels: LabelSet) -> DataFrame:
    """Each label's share of every month's posts, and how far it is from its overall share.

    One pass counts all labels of a month side by side; the overall shares are sums over the
    months.
    """
    counts = [F.count_if(F.col("label") == label).alias(f"n{i}") for i, label in enumerate(labels.labels)]
    months = posts.groupBy(epoch_month(F.col("created_at")).alias("month")).agg(F.count(F.lit(1)).alias("posts"), *counts)
    overall = lambda c: F.sum(c).over(Window.partitionBy())
    cells = [
        F.struct(F.lit(label).alias("label"), F.col(f"n{i}").alias("n"), (overall(f"n{i}") / overall("posts")).alias("usual"))
        for i, label in enumerate(labels.labels)
    ]
    rows = months.select("month", "posts", F.array(*cells).alias("cells")).select("month", "posts", F.inline("cells"))
    share = F.col("n") / F.col("posts")
    return rows.select("month", "label", "n", share.alias("share"), (share - F.col("usual")).alias("drift"))
