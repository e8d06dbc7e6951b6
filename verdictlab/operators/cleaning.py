"""Cleaning: stored posts to lower-case noun lemmas, header and body separately.

The whole clean is one projection over the stored posts: no shuffle and no Python. The
stop list and the lexicon are small fixed tables, so their words are literals of the plan.

Without a lexicon the nouns come from the posts themselves, by joins of their vocabulary with
its own suffix rewrites (``clean_posts_by_own_words``).

The step-by-step tables (sentences, words, each keep rule, lemmas) expose the
intermediate results of the same rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictlab.functions import text as tx
from verdictlab.settings import stable

FIELDS = ("header", "content")
# Shortest word of the posts that counts as a noun when there is no lexicon.
LEAST_NOUN = 3


@dataclass
class CleaningRules:
    """Stop words and noun lexicon of the clean."""

    stop_words: list[str]
    lexicon: tx.Lexicon
    case_sensitive: bool = True
    drop_proper_nouns: bool = True

    @classmethod
    def from_tables(
        cls,
        stop_table: DataFrame,
        lexicon_table: DataFrame,
        case_sensitive: bool = True,
        drop_proper_nouns: bool = True,
    ) -> CleaningRules:
        """Rules from the fixed tables of stop words (word) and lemmas (form, lemma, kind)."""
        stop = sorted({r["word"] for r in stop_table.select("word").collect()})
        forms = lexicon_table.select("form", "lemma", "kind").collect()
        irregular = {r["form"]: r["lemma"] for r in forms if r["kind"] == "irregular"}
        lexicon = tx.Lexicon(irregular, [r["form"] for r in forms])
        return cls(stop, lexicon, case_sensitive, drop_proper_nouns)


def _fields(stored: DataFrame) -> DataFrame:
    """One row per (post, field) with the field's text; null text counts as ''."""
    pairs = F.array(
        *[F.struct(F.lit(f).alias("field"), tx.text_or_empty(F.col(f)).alias("text")) for f in FIELDS]
    )
    return stored.select("oid", F.inline(pairs))


def split_sentences(stored: DataFrame) -> DataFrame:
    """One row per sentence of each post's header and content, numbered from 0."""
    return _fields(stored).select(
        "oid",
        "field",
        F.posexplode(tx.sentences(F.col("text"))).alias("sentence_no", "sentence"),
    ).withColumn("sentence_no", F.col("sentence_no").cast("int"))


def tokenize_words(sentences: DataFrame) -> DataFrame:
    """The ordered words of each sentence."""
    return sentences.select("oid", "field", "sentence_no", tx.words(F.col("sentence")).alias("tokens"))


def remove_stopwords(tokens: DataFrame, stop_words: list[str], case_sensitive: bool = True) -> DataFrame:
    """Drop stop words from each sentence's tokens, order and repeats kept."""
    return tokens.withColumn("tokens", tx.drop_stop_words("tokens", stop_words, case_sensitive))


def keep_alphanumeric(tokens: DataFrame) -> DataFrame:
    return tokens.withColumn("tokens", F.filter("tokens", tx.is_alphanumeric))


def remove_numbers(tokens: DataFrame) -> DataFrame:
    return tokens.withColumn("tokens", F.filter("tokens", lambda t: ~tx.is_number(t)))


def remove_proper_nouns(tokens: DataFrame) -> DataFrame:
    """Drop capitalised words that do not open their sentence, except 'I'."""
    return tokens.withColumn(
        "tokens", F.filter("tokens", lambda t, i: ~tx.is_proper_noun(t, i))
    )


def lemmatize_tokens(stored: DataFrame, rules: CleaningRules) -> DataFrame:
    """Noun lemma of each distinct kept word (lower-cased) over all headers and bodies."""
    kept = tx.kept_words("text", rules.stop_words, rules.case_sensitive, rules.drop_proper_nouns)
    words = _fields(stored).select(F.explode_outer(kept).alias("word")).where(F.col("word").isNotNull())
    return words.distinct().select("word", rules.lexicon.lemma("word").alias("lemma"))


def clean_posts(stored: DataFrame, rules: CleaningRules) -> DataFrame:
    """The cleaned posts: one row per stored row, text replaced by joined lemmas.

    Columns: oid, post_id, label, header, content, created_at. Row count, labels and
    times are unchanged; an empty text gives ''.
    """
    cleaned = {
        f: tx.clean_text(f, rules.stop_words, rules.lexicon, rules.case_sensitive, rules.drop_proper_nouns).alias(f)
        for f in FIELDS
    }
    return stored.select("oid", "post_id", "label", cleaned["header"], cleaned["content"], "created_at")


def own_lemmas(vocabulary: DataFrame) -> DataFrame:
    """(word, lemma) of the words of ``vocabulary`` (word, each once) that have another lemma.

    The vocabulary serves as the noun list, but for words under ``LEAST_NOUN`` characters. A
    lemma is the shortest, then first in code-point order, of a word and its suffix rewrites
    that are nouns.
    """
    nouns = vocabulary.where(F.length("word") >= LEAST_NOUN).select(F.col("word").alias("lemma"))
    rewritten = vocabulary.where(tx.has_noun_suffix(F.col("word")))
    tried = rewritten.select("word", F.explode(F.array_compact(tx.suffix_candidates(F.col("word")))).alias("lemma"))
    best = F.min(F.struct(F.length("lemma").alias("n"), "lemma"))
    found = tried.join(nouns, "lemma").groupBy("word").agg(best.alias("best"))
    return found.select("word", "best.lemma").where(F.col("word") != F.col("lemma"))


def clean_posts_by_own_words(
    stored: DataFrame, stop_words: list[str], case_sensitive: bool = True, drop_proper_nouns: bool = True
) -> DataFrame:
    """``clean_posts`` for a corpus without a lexicon: 'dogs' becomes 'dog' if some post has 'dog'.

    Only words with a noun's suffix are looked up, once per post, so the shuffles carry a small
    part of the words. The kept words are written once and read for the noun list, the
    lookups and the result.
    """
    kept = {f: tx.kept_words(f, stop_words, case_sensitive, drop_proper_nouns).alias(f) for f in FIELDS}
    row = F.monotonically_increasing_id().alias("_row")
    posts = stable(stored.select(row, "oid", "post_id", "label", kept["header"], kept["content"], "created_at"))
    words = posts.select("_row", F.explode(F.array_distinct(F.concat(*FIELDS))).alias("word"))
    lemmas = own_lemmas(words.select("word").distinct())
    changed = words.where(tx.has_noun_suffix(F.col("word"))).join(lemmas, "word")
    by_post = changed.groupBy("_row").agg(F.map_from_entries(F.collect_list(F.struct("word", "lemma"))).alias("_lemmas"))
    lemma = lambda w: F.when(tx.has_noun_suffix(w), F.coalesce(F.try_element_at("_lemmas", w), w)).otherwise(w)
    text = {f: F.array_join(F.transform(f, lemma), " ").alias(f) for f in FIELDS}
    return posts.join(by_post, "_row", "left").select("oid", "post_id", "label", text["header"], text["content"], "created_at")
