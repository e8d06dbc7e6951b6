"""The corpus jobs over a folder of Parquet tables; each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictlab.llm import exact_dedup, hilbert_search, line_templates, mixing, packing, personal_data, piece_encoding, shingle_join, suffix_tree, token_alignment, token_counts, toxicity, whitening
from verdictlab.llm.tables import stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    labels = toxicity.bounded_labels(_table(spark, data_dir, "labels").where(_remainder(5) != 0))
    model = toxicity.fit(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))
    scored = docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("t"))
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.passages")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    with open(_tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack_documents(_table(spark, data_dir, "documents"), file.read())


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance in a mix with flattened shares of sources, languages and topics."""
    text = F.col("text")
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "lang", mixing.topic(text).alias("topic"), mixing.word_count(text).alias("tokens"))
    return mixing.mix(stored(docs, "attributes"), {"source": 0.7, "lang": 0.7, "topic": 0.9}, F.col("tokens"), budget=0.5)


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    vocabulary = token_counts.read_vocabulary(_tokenizer_file("piece_bpe_32k.model"))
    return _table(spark, data_dir, "documents").select("doc_id", token_counts.token_counts(F.col("text"), vocabulary).alias("n")).select("doc_id", "n.*")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return _table(spark, data_dir, "documents").select("doc_id", personal_data.personal_data(F.col("text")).alias("found")).select("doc_id", "found.*")


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group with equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learnt from all but the held-out seventh."""
    scored = suffix_tree.score_texts(_table(spark, data_dir, "documents"), _remainder(7) != 2)
    return scored.select("doc_id", (~F.col("in_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document: four-word shingles, similarity 0.85."""
    return shingle_join.similar_documents(_table(spark, data_dir, "documents"), words=4, percent=85)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return hilbert_search.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    done = whitening.whitened_components(_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    # Null where the exact figure outgrows a long, which takes millions of rows.
    return done.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's piece tokens, and the digest of the text they decode to."""
    vocabulary = piece_encoding.read_vocabulary(_tokenizer_file("piece_bpe_32k.model"))
    return piece_encoding.encode(_table(spark, data_dir, "documents"), "doc_id", vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in every document."""
    with open(_tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    vocabulary = piece_encoding.read_vocabulary(_tokenizer_file("piece_bpe_32k.model"))
    aligned = token_alignment.align(_table(spark, data_dir, "documents"), "doc_id", definition, vocabulary)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
