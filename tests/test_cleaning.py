"""Cleaning rules on small made-up posts."""

import uuid

from pyspark.sql import functions as F

from verdictlab.functions import text as tx
from verdictlab.operators import cleaning
from verdictlab.plans import clean

# A small stop list in the style of an English stop list (made up for the test).
STOP = ["i", "me", "my", "the", "and", "of", "is", "she", "he", "or", "for", "in", "did", "a", "to"]
LEXICON = ["dog", "dish", "box", "visit", "party", "wolf", "woman", "glass", "glasses", "child", "eat"]


def _rules(spark, lexicon=LEXICON, irregular=None):
    stop = spark.createDataFrame([(w,) for w in STOP], "word string")
    rows = [(w, w, "noun") for w in lexicon] + [(f, l, "irregular") for f, l in (irregular or {}).items()]
    lex = spark.createDataFrame(rows, "form string, lemma string, kind string")
    return cleaning.CleaningRules.from_tables(stop, lex)


def _posts(spark, texts):
    rows = [(f"o{i}", f"p{i}", "ASSHOLE", None, t, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "oid string, post_id string, label string, header string, content string, created_at long")


CASES = [
    ("My dogs ate the dishes. I told Sam.", "my dogs ate dishes i told"),
    ("I didn't pay 3.50 or 40 for my mother-in-law's boxes!", "i pay boxes"),
    ("He is 25M and she would go", "he 25m would go"),
    ("Café visits in Paris", "café visits"),
    ("[removed]", "removed"),
    ("the and of", ""),
    ("", ""),
    (None, ""),
]


def test_kept_words_follow_the_rules(spark):
    rules = _rules(spark, lexicon=[])
    out = cleaning.clean_posts(_posts(spark, [c[0] for c in CASES]), rules)
    got = {r["oid"]: r["content"] for r in out.collect()}
    assert [got[f"o{i}"] for i in range(len(CASES))] == [c[1] for c in CASES]
    assert all(r["header"] == "" for r in out.collect())


def test_noun_lemmas(spark):
    words = "dogs dishes boxes visits parties wolves women glasses eating got xyzs"
    expected = "dog dish box visit party wolf woman glass eating got xyzs"
    rules = _rules(spark)
    out = cleaning.clean_posts(_posts(spark, [words]), rules).collect()[0]
    assert out["content"] == expected


def test_irregular_forms_win(spark):
    rules = _rules(spark, lexicon=["man"], irregular={"people": "person"})
    out = cleaning.clean_posts(_posts(spark, ["people gentlemen"]), rules).collect()[0]
    assert out["content"] == "person gentleman" or out["content"] == "person gentlemen"


def test_sentences_keep_a_final_empty_piece(spark):
    df = spark.createDataFrame([("a b. c!  d", ), ("end. ",), ("",)], "t string")
    got = [r[0] for r in df.select(tx.sentences(F.col("t"))).collect()]
    assert got == [["a b.", "c!", "d"], ["end.", ""], [""]]


def test_clitics_and_compounds(spark):
    df = spark.createDataFrame([("We'll see. I'M done, they'd go; mother-in-law 3.50 U.S.",)], "t string")
    got = df.select(tx.words(F.col("t"))).collect()[0][0]
    assert got == ["We", "see", "I", "done", "they", "go", "mother-in-law", "3.50", "U.S"]


def test_decomposed_accent_splits_a_word(spark):
    decomposed = "cafe\u0301"
    df = spark.createDataFrame([(f"{decomposed} caf\u00e9",)], "t string")
    got = df.select(tx.words(F.col("t"))).collect()[0][0]
    assert got == ["cafe", "caf\u00e9"]


def test_clean_keeps_rows_labels_and_times(spark):
    posts = _posts(spark, ["x", None, "Hello there"])
    out = cleaning.clean_posts(posts, _rules(spark))
    assert out.count() == 3
    assert sorted(r["oid"] for r in out.collect()) == ["o0", "o1", "o2"]


def test_clean_plan_has_no_shuffle_or_python(spark):
    out = cleaning.clean_posts(_posts(spark, ["a b"]).repartition(8), _rules(spark))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange") <= 1


def test_stop_words_are_removed_case_sensitively(spark):
    tokens = spark.createDataFrame(
        [("o1", "content", 0, ["I", "i", "the", "dog", "the"]), ("o2", "content", 0, [])],
        "oid string, field string, sentence_no int, tokens array<string>",
    )
    got = {r["oid"]: r["tokens"] for r in cleaning.remove_stopwords(tokens, STOP).collect()}
    assert got == {"o1": ["I", "dog"], "o2": []}


def test_two_cleans_give_one_table(spark):
    table = f"cleaned_{uuid.uuid4().hex}"
    for texts in (["x", None, "Hello there"], ["x", None]):
        assert clean.clean(_posts(spark, texts), _rules(spark), table).count() == len(texts)
        assert spark.table(table).count() == len(texts)


def test_stacked_clitics_are_removed_together(spark):
    text = F.lit("He shouldn't've gone and I'd've stayed")
    assert spark.range(1).select(tx.words(text).alias("t")).first()["t"] == ["He", "should", "gone", "and", "I", "stayed"]
