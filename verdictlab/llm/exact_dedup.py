"""Exact duplicates by distributed radix partitioning on the texts' bytes.

Texts are split into groups by their length and first bytes, and groups of more than one
text are split again by ever longer runs of the bytes that follow, until a group is down
to one text or its texts have ended. The bytes themselves are compared, no digest of them.
Texts that stand alone after the first round, most of them as a rule, are not moved again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictlab.llm.tables import stored

#: Bytes compared in the first round, in the second, and the growth from one to the next.
FIRST_BYTES, NEXT_BYTES, GROWTH = 64, 1024, 16


def normalized(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as the empty text."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.regexp_replace(spaced, " {2,}", " ")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, keep_id, group_size, kept and text_sha256.

    Of rows with equal normalized texts, the one with the smallest key is kept; a null key
    counts as the largest, and of rows that share the smallest key one is kept. Null and
    blank-free empty texts are equal to each other.
    """
    texts = docs.select(F.col(key).alias("key"), normalized(F.col(text)).cast("binary").alias("bytes"))
    texts = texts.withColumns({"length": F.octet_length("bytes"), "digits": F.substring("bytes", 1, FIRST_BYTES)})
    shared = texts.groupBy("length", "digits").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    found = texts.join(shared.withColumn("shared", F.lit(True)), ["length", "digits"], "left").select(
        "key", F.monotonically_increasing_id().alias("row"), F.sha2("bytes", 256).alias("text_sha256"),
        F.col("length").cast("long").alias("part"), "length", F.when(F.col("shared"), F.col("bytes")).alias("rest"),
    )
    found = stored(found, "radix")
    first = F.struct(F.col("key").isNull().alias("last"), "key", "row")
    done = found.where("rest is null").select("key", "text_sha256", F.col("key").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    open_groups, read, width = found.where("rest is not null"), 0, NEXT_BYTES
    while not open_groups.isEmpty():
        texts = open_groups.withColumn("digits", F.substring("rest", 1, width))
        groups = texts.groupBy("part", "digits").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("group_size"))
        read += width
        split = texts.join(groups, ["part", "digits"]).select(
            "key", "row", "text_sha256", F.col("first.row").alias("part"), "length", "first", "group_size",
            F.when((F.col("group_size") > 1) & (F.col("length") > read), F.expr(f"substring(rest, {width + 1})")).alias("rest"),
        )
        split = stored(split, "radix")
        done = done.unionByName(
            split.where("rest is null").select("key", "text_sha256", F.col("first.key").alias("keep_id"), "group_size", (F.col("first.row") == F.col("row")).alias("kept"))
        )
        open_groups, width = split.where("rest is not null").drop("first", "group_size"), width * GROWTH
    return done.select(F.col("key").alias(key), "keep_id", "group_size", "kept", "text_sha256")
