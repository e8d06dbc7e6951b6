"""Features of the cleaned posts: token lists, vocabulary, term counts, TF-IDF, scaling.

Long-form results are keyed by term, ``(oid, term, value)``, never by vector index,
so they are readable and joinable. The vector forms for MLlib come from the same
vocabulary, whose order is fixed (count descending, then term), so indices are
repeatable under any partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictlab.functions import text as tx
from verdictlab.functions.hashing import post_key
from verdictlab.functions.ranking import positions
from verdictlab.operators.labels import LabelSet
from verdictlab.settings import VOCAB_CAP, stable


@dataclass(frozen=True)
class FeatureSettings:
    """Parameters of the built-in featurizers.

    A term counts in a post only if it occurs there ``min_tf`` times. Vocabulary terms
    occur in ``min_df`` training posts; TF-IDF drops those in fewer than ``min_doc_freq``.
    ``vector_size`` is the length of the word vectors.
    """

    min_tf: int = 1
    min_df: int = 1
    min_doc_freq: int = 0
    vector_size: int = 100


def post_tokens() -> Column:
    """The words of a cleaned post: those of the header, then those of the content."""
    return F.concat(tx.split_tokens(F.col("header")), tx.split_tokens(F.col("content")))


def document_tokens(cleaned: DataFrame, labels: LabelSet, *more: Column) -> DataFrame:
    """One row per cleaned post: oid, key, label_id, tokens and any ``more`` columns.

    tokens are the header split on single spaces followed by the content split on
    single spaces, empty tokens dropped. ``key`` (post id, or store id when null) is
    the key of repeatable draws. An unknown label fails the job.
    """
    return cleaned.select(
        "oid",
        post_key(F.col("post_id"), F.col("oid")).alias("key"),
        labels.id_or_fail(F.col("label")).alias("label_id"),
        post_tokens().alias("tokens"),
        *more,
    )


def term_counts(docs: DataFrame, carry: tuple[str, ...] = (), keep_empty: bool = False) -> DataFrame:
    """(oid, *carry, term, count) for every term of every document.

    ``carry`` columns (such as the label) travel with the counts so later steps need
    no join back to the documents. With ``keep_empty`` a document without tokens
    keeps one row with a null term and count 0. A post's tokens live in one
    partition, so the partial aggregation before the shuffle already reduces each
    post to its distinct terms.
    """
    keys = ["oid", *carry]
    exploded = docs.select(*keys, F.explode_outer("tokens").alias("term"))
    if not keep_empty:
        exploded = exploded.where(F.col("term").isNotNull())
    return exploded.groupBy(*keys, "term").agg(F.count("term").alias("count"))


def term_stats(counts: DataFrame) -> DataFrame:
    """(term, n, n_docs): total occurrences and documents containing the term."""
    return counts.groupBy("term").agg(
        F.sum("count").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_docs")
    )


def fit_vocabulary(docs: DataFrame, cap: int = VOCAB_CAP) -> DataFrame:
    """(term, term_index, n, n_docs): the ``cap`` most frequent terms, ties by term.

    Terms are numbered by a distributed sort, so no task sees more than its share of them.
    """
    ranked = positions(term_stats(term_counts(docs)), [F.desc("n"), F.asc("term")])
    return ranked.where(F.col("pos") < cap).select(
        "term", F.col("pos").cast("int").alias("term_index"), "n", F.col("n_docs").cast("bigint").alias("n_docs")
    )


def vocabulary_list(vocab: DataFrame) -> list[str]:
    """The vocabulary terms in index order (at most the vocabulary cap)."""
    return [r["term"] for r in vocab.orderBy("term_index").select("term").collect()]


def bag_of_words(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """(oid, term, count) for vocabulary terms; other tokens are ignored.

    The vocabulary is bounded by its cap, so it is broadcast.
    """
    counts = term_counts(docs)
    return counts.join(F.broadcast(vocab.select("term")), "term").select(
        "oid", "term", F.col("count").cast("bigint").alias("count")
    )


def idf_weights(vocab: DataFrame, n_documents: int) -> DataFrame:
    """(term, n_docs, idf) with idf = ln((N + 1) / (n_docs + 1))."""
    idf = F.log((F.lit(n_documents) + F.lit(1.0)) / (F.col("n_docs") + F.lit(1.0)))
    return vocab.select("term", "n_docs", idf.alias("idf"))


def tf_idf(bow: DataFrame, idf: DataFrame) -> DataFrame:
    """(oid, term, value) with value = count x idf; no length normalisation."""
    return bow.join(F.broadcast(idf.select("term", "idf")), "term").select(
        "oid", "term", (F.col("count") * F.col("idf")).alias("value")
    )


def term_ranges(
    counts: DataFrame,
    n_documents: int,
    settings: FeatureSettings = FeatureSettings(),
    idf: bool = False,
    cap: int = VOCAB_CAP,
) -> DataFrame:
    """(term, lo, hi, weighs): the range of each feature over the training ``counts``.

    An absent (post, term) pair counts 0, so ``lo`` is 0 unless the term occurs in every post.
    IDF multiplies a term's counts by one number, which scaling to the range divides out again.
    It only matters for terms in every post, whose weight is 0: their range is a single value and
    ``weighs`` is false. Terms that no post holds often enough are left out, and so are
    the rarest ones beyond ``cap``.
    """
    used = F.when(F.col("count") >= settings.min_tf, F.col("count")).otherwise(F.lit(0))
    stats = counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("_docs"), F.sum("count").alias("_n"), F.min(used).alias("lo"), F.max(used).alias("hi")
    )
    least = max(settings.min_df, settings.min_doc_freq if idf else 0)
    stats = stable(stats.where((F.col("_docs") >= least) & (F.col("hi") > 0)))
    if stats.count() > cap:
        stats = positions(stats, [F.desc("_n"), F.asc("term")]).where(F.col("pos") < cap)
    everywhere = F.col("_docs") >= F.lit(n_documents)
    weightless = everywhere & F.lit(idf)
    lo = F.when(weightless, F.col("hi")).when(everywhere, F.col("lo")).otherwise(F.lit(0))
    return stats.select("term", lo.alias("lo"), "hi", (~weightless).alias("weighs"))


def scale_counts(counts: DataFrame, ranges: DataFrame, min_tf: int = 1) -> DataFrame:
    """``counts`` (..., term, count) with each count moved from its term's range to [0, 1].

    Counts outside the range go to its ends, and a term with a single value scales to 0.5. Only
    non-zero values of known terms are returned, so the result is as sparse as the counts. The
    ranges have a row per vocabulary term at most, so they are broadcast.
    """
    scaled = (F.col("count") - F.col("lo")) / (F.col("hi") - F.col("lo"))
    value = F.when(F.col("hi") == F.col("lo"), F.lit(0.5)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), scaled)))
    joined = counts.where(F.col("count") >= min_tf).join(F.broadcast(ranges.select("term", "lo", "hi")), "term")
    return joined.select(*[value.cast("double").alias(c) if c == "count" else c for c in counts.columns]).where(F.col("count") > 0)


def min_max_scale(bow: DataFrame, n_documents: int) -> DataFrame:
    """(oid, term, value): each term's counts rescaled to [0, 1] over all posts, zeros left out."""
    return scale_counts(bow, term_ranges(bow, n_documents)).select("oid", "term", F.col("count").alias("value"))


def count_vectorizer(vocabulary: list[str], input_col: str = "tokens", output_col: str = "features", min_tf: int = 1):
    """An MLlib count vectorizer over a fixed, ordered vocabulary."""
    return CountVectorizerModel.from_vocabulary(vocabulary, inputCol=input_col, outputCol=output_col).setMinTF(min_tf)
