"""Physical plans keep to the intended shape: JVM-only cleaning and exploration,
partial top-k, and no extra shuffle for the ingest join."""

import pytest

from verdictlab import jobs
from verdictlab.operators import cleaning, ingest
from verdictlab.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", ["clean_posts", "top_words_by_label", "word_counts_by_label", "time_analysis"])
def test_no_python_in_cleaning_and_exploration(spark, data_dir, name):
    df = jobs.cleaned(spark, data_dir) if name == "clean_posts" else getattr(jobs, name)(spark, data_dir)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_words_limits_before_the_shuffle(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.top_words_by_label(spark, data_dir))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("WindowGroupLimit") == 2
    assert "partial_count" in plan


def test_ingest_join_reuses_the_aggregation_partitioning(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.join_post_info(spark, data_dir))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_scans_prune_columns_and_push_filters(spark, data_dir):
    df = jobs.join_post_info(spark, data_dir)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "EqualTo(http_status,200)" in text and "StringStartsWith(fullname,t3_)" in text
    assert "ReadSchema: struct<sub_id:string,created_utc:bigint,retrieved_at:timestamp,score:bigint,selftext:string>" in text


def test_first_page_reads_submissions_once_and_no_text(spark, data_dir):
    plan = _plan(jobs.newest_before(spark, data_dir))
    assert plan.count("Scan parquet") - plan.count("post_info") <= 1 and "selftext" not in plan


def test_harvest_candidates_carry_no_text(spark, data_dir):
    labels = jobs.label_set(spark, data_dir)
    sources = [tables.load(spark, data_dir, name) for name in ("submissions", "post_info")]
    assert "selftext" not in _plan(ingest.candidates(*sources, labels))


def test_lemmas_without_a_lexicon_hold_no_word_list(spark):
    words = spark.createDataFrame([("dogs",), ("dog",), ("buses",), ("bus",), ("women",), ("glass",), ("as",)], "word string")
    lemmas = cleaning.own_lemmas(words)
    assert {tuple(r) for r in lemmas.collect()} == {("dogs", "dog"), ("buses", "bus")}
    assert " IN (" not in _plan(lemmas) and "INSET" not in _plan(lemmas)
