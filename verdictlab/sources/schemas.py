"""Declared schemas of every table the package reads or writes.

Scans never infer a schema from the data: a dump with a missing column reads as
nulls and a column of the wrong type fails at the scan.
"""

from pyspark.sql import types as T

SUBMISSIONS = T.StructType(
    [
        T.StructField("sub_id", T.StringType()),
        T.StructField("forum", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("retrieved_at", T.TimestampType()),
        T.StructField("score", T.LongType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("selftext", T.StringType()),
    ]
)

CHILD_DATA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("link_flair_text", T.StringType()),
        T.StructField("over_18", T.BooleanType()),
    ]
)

POST_INFO = T.StructType(
    [
        T.StructField("fullname", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField(
                        "children",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("kind", T.StringType()),
                                    T.StructField("data", CHILD_DATA),
                                ]
                            )
                        ),
                    )
                ]
            ),
        ),
    ]
)

STORED_POSTS = T.StructType(
    [
        T.StructField("_id", T.StructType([T.StructField("oid", T.StringType())])),
        T.StructField("post_id", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("created_at", T.LongType()),
        T.StructField("inserted_at", T.TimestampType()),
    ]
)

VERDICT_LABELS = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("label_id", T.IntegerType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("flair_text", T.StringType()),
    ]
)

WORD_LISTS = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("word", T.StringType()),
    ]
)

LEMMA_LEXICON = T.StructType(
    [
        T.StructField("form", T.StringType()),
        T.StructField("lemma", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)

# The five columns of a harvested post, as appended to the stored posts.
POST_COLUMNS = ["post_id", "label", "header", "content", "created_at"]

POSTS = T.StructType(
    [
        T.StructField("post_id", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("created_at", T.LongType()),
    ]
)

TABLES = {
    "submissions": SUBMISSIONS,
    "post_info": POST_INFO,
    "extracted_posts": STORED_POSTS,
    "verdict_labels": VERDICT_LABELS,
    "word_lists": WORD_LISTS,
    "lemma_lexicon": LEMMA_LEXICON,
}
