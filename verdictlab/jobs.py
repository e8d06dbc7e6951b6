"""Every job of the package as a function of ``(spark, data_dir)``.

``data_dir`` holds the stored tables (``submissions``, ``post_info``,
``extracted_posts``, ``verdict_labels``, ``word_lists``, ``lemma_lexicon``) as
Parquet datasets named ``<table>.parquet``. Each job reads them with declared
schemas and returns a DataFrame; jobs that write (appends, merges, the clean
command, streams, metrics logs) write under the session's shared checkpoint folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.classification import LinearSVC, MultilayerPerceptronClassifier, OneVsRest, RandomForestClassifier
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictlab.functions.calendar import epoch_month
from verdictlab.operators import (
    classifiers,
    cleaning,
    embeddings,
    explore,
    featurizers,
    features,
    ingest,
    metrics,
    naive_bayes,
    sampling,
    sketches,
    store,
    topics,
)
from verdictlab.operators.labels import LabelSet
from verdictlab.plans import clean, effects, extract, train, tune
from verdictlab.settings import DEFAULT_SEED, spread, stable, work_dir
from verdictlab.sources import sinks, tables
from verdictlab.sources.schemas import POST_COLUMNS
from verdictlab.streaming import ingest as streaming


# ---------------------------------------------------------------- shared inputs


def label_set(spark: SparkSession, data_dir: str) -> LabelSet:
    return LabelSet.from_table(tables.verdict_labels(spark, data_dir))


def cleaning_rules(spark: SparkSession, data_dir: str) -> cleaning.CleaningRules:
    return cleaning.CleaningRules.from_tables(
        tables.word_list(spark, data_dir, "stop"), tables.lemma_lexicon(spark, data_dir)
    )


def _word_list(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """The words of the small fixed list ``name``."""
    return sorted(r["word"] for r in tables.word_list(spark, data_dir, name).collect())


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored posts, dealt out for the work on their texts if the session asks for it."""
    return spread(tables.stored_posts(spark, data_dir))


def _table_name(name: str) -> str:
    """A table name of this run's own, where the caller gives none."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def ignore_words(spark: SparkSession, data_dir: str) -> list[str]:
    return _word_list(spark, data_dir, "ignore")


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned posts of the stored posts (computed, not written)."""
    return cleaning.clean_posts(_texts(spark, data_dir), cleaning_rules(spark, data_dir))


# ---------------------------------------------------------------- ingest


def scan_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_submissions(spark, data_dir)


def scan_post_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.scan_post_info(tables.load(spark, data_dir, "post_info"))


def first_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.first_captures(tables.scan_submissions(spark, data_dir))


def filter_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.filter_submissions(tables.scan_submissions(spark, data_dir))


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.filter_time_range(tables.scan_submissions(spark, data_dir))


def join_post_info(spark: SparkSession, data_dir: str) -> DataFrame:
    firsts = ingest.first_captures(
        tables.scan_submissions(spark, data_dir), ["sub_id", "created_utc", "retrieved_at", "score", "selftext"]
    )
    joined = ingest.join_post_info(firsts, ingest.latest_lookups(tables.load(spark, data_dir, "post_info")))
    return joined.select("sub_id", "created_utc", "score", "selftext", "flair", "title")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    firsts = ingest.first_captures(
        tables.scan_submissions(spark, data_dir), ["sub_id", "created_utc", "retrieved_at", "selftext"]
    )
    joined = ingest.join_post_info(firsts, ingest.latest_lookups(tables.load(spark, data_dir, "post_info")))
    return ingest.normalize_labels(joined, label_set(spark, data_dir))


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled(spark, data_dir).select("sub_id", "label")


def project_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.project_posts(_labelled(spark, data_dir))


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.candidates(
        tables.scan_submissions(spark, data_dir),
        tables.load(spark, data_dir, "post_info"),
        label_set(spark, data_dir),
    )


def newest_before(spark: SparkSession, data_dir: str, cursor: int | None = None) -> DataFrame:
    """The 100 newest candidates before ``cursor``; without one, the harvest's first page."""
    return ingest.newest_before(_candidates(spark, data_dir), cursor)


def harvest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = ingest.paged(_candidates(spark, data_dir).select("sub_id", "created_utc", "label"))
    return ingest.harvest_progress(pages, label_set(spark, data_dir))


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_rejects(
        tables.scan_submissions(spark, data_dir),
        tables.load(spark, data_dir, "post_info"),
        label_set(spark, data_dir),
    )


def quota_status(spark: SparkSession, data_dir: str, quota: int = 100) -> DataFrame:
    return ingest.quota_status(tables.stored_posts(spark, data_dir), label_set(spark, data_dir), quota)


# ---------------------------------------------------------------- cleaning


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.split_sentences(_texts(spark, data_dir))


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.tokenize_words(split_sentences(spark, data_dir))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.remove_stopwords(tokenize_words(spark, data_dir), _word_list(spark, data_dir, "stop"))


def keep_alphanumeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.keep_alphanumeric(tokenize_words(spark, data_dir))


def remove_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.remove_numbers(tokenize_words(spark, data_dir))


def remove_proper_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.remove_proper_nouns(tokenize_words(spark, data_dir))


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.lemmatize_tokens(_texts(spark, data_dir), cleaning_rules(spark, data_dir))


# ---------------------------------------------------------------- exploration


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.class_distribution(tables.stored_posts(spark, data_dir))


def epoch_weekday(spark: SparkSession, data_dir: str, time_zone: str = "UTC") -> DataFrame:
    posts = tables.stored_posts(spark, data_dir).select("oid", "created_at")
    return explore.with_weekday(posts, time_zone).select("oid", "weekday")


def label_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.label_weekday_counts(tables.stored_posts(spark, data_dir))


def label_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.label_weekday_pivot(tables.stored_posts(spark, data_dir), label_set(spark, data_dir))


def time_analysis(spark: SparkSession, data_dir: str, time_zone: str = "UTC") -> DataFrame:
    return explore.time_analysis(tables.stored_posts(spark, data_dir), label_set(spark, data_dir), time_zone)


def filter_by_label(spark: SparkSession, data_dir: str, label: str = "EVERYONE SUCKS") -> DataFrame:
    posts = explore.filter_by_label(tables.stored_posts(spark, data_dir), label)
    return posts.select("oid", "post_id", "header", "content", "created_at")


def explode_label_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.explode_label_words(cleaned(spark, data_dir))


def filter_ignored_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.filter_ignored_words(explode_label_words(spark, data_dir), ignore_words(spark, data_dir))


def word_counts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.word_counts_by_label(filter_ignored_words(spark, data_dir))


def top_words_by_label(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    return explore.top_words_by_label(word_counts_by_label(spark, data_dir), n)


def label_word_lift(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    return explore.label_word_lift(stable(word_counts_by_label(spark, data_dir)), n)


def post_length_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.post_length_by_label(cleaned(spark, data_dir))


def verdict_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.verdict_drift_by_month(tables.stored_posts(spark, data_dir), label_set(spark, data_dir))


# ---------------------------------------------------------------- approximate statistics


def approx_top_words_by_label(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    return sketches.approx_top_words_by_label(filter_ignored_words(spark, data_dir), n)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_vocabulary_size(explode_label_words(spark, data_dir))


# ---------------------------------------------------------------- stored posts


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = label_set(spark, data_dir)
    posts = tables.stored_posts(spark, data_dir)
    return posts.select("oid", labels.id_or_fail(F.col("label")).alias("label_id"))


def dedupe_stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.dedupe_stored_posts(tables.stored_posts(spark, data_dir))


def append_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored posts to a fresh store, append the harvested batch, read back."""
    path = work_dir(spark, "stored_posts")
    sinks.init_store(tables.load(spark, data_dir, "extracted_posts"), path)
    sinks.append_posts(project_posts(spark, data_dir), path)
    return sinks.read_store(spark, path).select(*POST_COLUMNS)


def upsert_posts(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Make the stored posts a table, merge the harvested batch into it, read it by its name."""
    table = table or _table_name("stored_posts")
    sinks.replace_table(tables.load(spark, data_dir, "extracted_posts"), table)
    return sinks.merge_posts(project_posts(spark, data_dir), table).select(*POST_COLUMNS)


def extract_posts(spark: SparkSession, data_dir: str, quota: int = 100) -> DataFrame:
    """The extract command into a fresh copy of the stored posts; returns the harvest."""
    path = work_dir(spark, "stored_posts")
    sinks.init_store(tables.load(spark, data_dir, "extracted_posts"), path)
    return extract.extract_posts(
        tables.scan_submissions(spark, data_dir),
        tables.load(spark, data_dir, "post_info"),
        label_set(spark, data_dir),
        store_path=path,
        quota=quota,
    )


def clean_posts(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The clean command, replacing the table of cleaned posts; returns it as read by its name."""
    return clean.clean(_texts(spark, data_dir), cleaning_rules(spark, data_dir), table or _table_name("cleaned_posts"))


def clean_without_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned posts of a forum without a noun list: lemmas come from the posts' own words."""
    return cleaning.clean_posts_by_own_words(_texts(spark, data_dir), _word_list(spark, data_dir, "stop"))


def reclean_posts(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Clean all stored posts, then those left by a tidy-up of the store, into one table."""
    table = table or _table_name("cleaned_posts")
    rules, posts = cleaning_rules(spark, data_dir), _texts(spark, data_dir)
    clean.clean(posts, rules, table)
    clean.clean(store.dedupe_stored_posts(posts), rules, table)
    return spark.table(table)


# ---------------------------------------------------------------- streaming


def _stream_posts(spark: SparkSession, data_dir: str) -> tuple[str, LabelSet]:
    labels = label_set(spark, data_dir)
    root = work_dir(spark, "stream")
    query = streaming.start_ingest(
        spark,
        tables.table_path(data_dir, "submissions") + "*",
        tables.load(spark, data_dir, "post_info"),
        labels,
        f"{root}/posts",
        f"{root}/checkpoints/ingest",
    )
    query.awaitTermination()
    return root, labels


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root, _ = _stream_posts(spark, data_dir)
    return streaming.read_posts(spark, f"{root}/posts")


def stream_late_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts stored as their verdicts arrive, with submissions and lookups both read as streams."""
    root = work_dir(spark, "late_verdicts")
    sources = [tables.table_path(data_dir, name) + "*" for name in ("submissions", "post_info")]
    query = streaming.start_late_verdicts(spark, *sources, label_set(spark, data_dir), f"{root}/posts", f"{root}/checkpoints")
    query.awaitTermination()
    return streaming.read_posts(spark, f"{root}/posts")


def _stream_counts(spark: SparkSession, data_dir: str, quota: int) -> str:
    root, labels = _stream_posts(spark, data_dir)
    query = streaming.start_label_counts(
        spark,
        f"{root}/posts",
        labels,
        f"{root}/label_counts",
        f"{root}/checkpoints/counts",
        quota_path=f"{root}/quota_status",
        quota=quota,
    )
    query.awaitTermination()
    return root


def stream_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_counts(spark, data_dir, 100)
    return streaming.read_counts(spark, f"{root}/label_counts")


def stream_quota_status(spark: SparkSession, data_dir: str, quota: int = 100) -> DataFrame:
    root = _stream_counts(spark, data_dir, quota)
    return streaming.read_quota_status(spark, f"{root}/quota_status")


# ---------------------------------------------------------------- features


def token_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token documents of the cleaned posts: oid, key, label_id, tokens."""
    return features.document_tokens(cleaned(spark, data_dir), label_set(spark, data_dir))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_documents(spark, data_dir).select("oid", "label_id", "tokens")


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.index_documents(cleaned(spark, data_dir))


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.fit_vocabulary(token_documents(spark, data_dir))


def _docs_and_vocab(spark: SparkSession, data_dir: str, keep_counts: bool = False) -> tuple[DataFrame, DataFrame]:
    """The posts' words and their vocabulary.

    ``keep_counts`` is for jobs that count the terms of the same posts again: Spark then reads the
    kept counts wherever ``features.term_counts(docs)`` is part of a plan. They stay on the executors'
    disks until the session ends or clears its cache, as the job's result is read later.
    """
    docs = stable(token_documents(spark, data_dir))
    if keep_counts:
        features.term_counts(docs).persist(StorageLevel.DISK_ONLY)
    return docs, features.fit_vocabulary(docs)


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, vocab = _docs_and_vocab(spark, data_dir)
    return features.bag_of_words(docs, vocab)


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, vocab = _docs_and_vocab(spark, data_dir)
    return features.idf_weights(vocab, docs.count())


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, vocab = _docs_and_vocab(spark, data_dir)
    return features.tf_idf(features.bag_of_words(docs, vocab), features.idf_weights(vocab, docs.count()))


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, vocab = _docs_and_vocab(spark, data_dir, keep_counts=True)
    return features.min_max_scale(features.bag_of_words(docs, vocab), docs.count())


# ---------------------------------------------------------------- topics


def _lda(spark: SparkSession, data_dir: str):
    docs, vocab = _docs_and_vocab(spark, data_dir)
    vocab = vocab.persist(StorageLevel.MEMORY_AND_DISK)
    corpus = topics.topic_corpus(docs, vocab)
    return topics.fit_lda(corpus), corpus, vocab


def topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _, vocab = _lda(spark, data_dir)
    return topics.topic_terms(model, vocab)


def lda_topic_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    model, corpus, _ = _lda(spark, data_dir)
    return topics.topic_mixtures(model, corpus)


# ---------------------------------------------------------------- split and sampling


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.train_test_split(token_documents(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir).select("oid", "label_id", "split")


def undersample_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _split(spark, data_dir).where(F.col("split") == "train")
    return sampling.undersample_fractions(train)


def _balanced(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    split = stable(_split(spark, data_dir))
    train = split.where(F.col("split") == "train")
    balanced = sampling.undersample(train, sampling.undersample_fractions(train))
    return balanced, split.where(F.col("split") == "test")


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    return _balanced(spark, data_dir)[0].select("oid", "label_id")


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.cv_folds(_balanced(spark, data_dir)[0]).select("oid", "label_id", "fold")


# ---------------------------------------------------------------- embeddings


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip-gram vectors of the words of the training posts."""
    return embeddings.fit_word_vectors(stable(_split(spark, data_dir).where(F.col("split") == "train")))


def doc_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = stable(_split(spark, data_dir))
    vectors = embeddings.fit_word_vectors(docs.where(F.col("split") == "train"))
    return embeddings.doc_embeddings(vectors, docs)


# ---------------------------------------------------------------- naive Bayes (DataFrame form)


def _nb_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    balanced, test = _balanced(spark, data_dir)
    model = naive_bayes.fit(features.term_counts(balanced, ("label_id",)), balanced.select("oid", "label_id"), 1.0)
    return model, test


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _nb_model(spark, data_dir)[0]


def naive_bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    model, test = _nb_model(spark, data_dir)
    counts = features.term_counts(test, ("label_id",), keep_empty=True)
    return naive_bayes.predict(counts, model)


def predict_pending_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely verdict of every post of the forum that has none yet."""
    labels = label_set(spark, data_dir)
    pending = ingest.pending_posts(
        tables.scan_submissions(spark, data_dir), tables.load(spark, data_dir, "post_info"), tables.stored_posts(spark, data_dir)
    )
    words = cleaning.clean_posts(pending, cleaning_rules(spark, data_dir)).select("oid", features.post_tokens().alias("tokens"))
    predicted = naive_bayes.predict(features.term_counts(words, keep_empty=True), naive_bayes_model(spark, data_dir), ["oid"])
    return predicted.select(F.col("oid").alias("sub_id"), "prediction", labels.label_of(F.col("prediction")).alias("label"))


def undersampling_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return effects.undersampling_effect(stable(_split(spark, data_dir)), label_set(spark, data_dir))


def compare_fault_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault is found by the verdicts ASSHOLE and EVERYONE SUCKS."""
    labels = label_set(spark, data_dir)
    at_fault = [i for i, label in zip(labels.ids, labels.labels) if label in ("ASSHOLE", "EVERYONE SUCKS")]
    return effects.compare_fault_grouping(stable(_split(spark, data_dir)), at_fault)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of naive Bayes as its training set grows."""
    columns = ["share", "n_train", "n_test", "f1", "accuracy", "precision", "recall"]
    return effects.learning_curve(stable(_split(spark, data_dir))).select(columns)


def backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each month's verdicts would have been predicted from earlier posts."""
    month = epoch_month(F.col("created_at")).alias("month")
    docs = features.document_tokens(cleaned(spark, data_dir), label_set(spark, data_dir), month)
    columns = ["month", "n_train", "n_test", "f1", "accuracy", "precision", "recall"]
    return effects.backtest_by_month(stable(docs)).select(columns)


def misleading_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that did most to mislead naive Bayes on the held-out posts."""
    model, test = _nb_model(spark, data_dir)
    counts = stable(features.term_counts(test, ("label_id",), keep_empty=True))
    return effects.misleading_words(naive_bayes.predict(counts, model), counts, model)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(naive_bayes_predict(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_metrics(naive_bayes_predict(spark, data_dir))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    balanced, _ = _balanced(spark, data_dir)
    folded = sampling.cv_folds(balanced)
    return naive_bayes.cross_validate_smoothing(
        features.term_counts(folded, ("label_id", "fold")),
        folded.select("oid", "label_id", "fold"),
        classifiers.NB_SMOOTHING,
        7,
    )


# ---------------------------------------------------------------- MLlib classifiers


def _single_fit_predict(spark: SparkSession, data_dir: str, estimator) -> DataFrame:
    balanced, test = _balanced(spark, data_dir)
    model = featurizers.fit_featurizer("bow", balanced)
    rows = model.transform(balanced).select(F.col("label_id").cast("double").alias("label"), "features")
    fitted = classifiers.PresentLabels(estimator).fit(rows)
    pred = fitted.transform(model.transform(test).select("oid", "label_id", "features"))
    return pred.select("oid", F.col("label_id").cast("int"), F.col("prediction").cast("int"))


def random_forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    forest = RandomForestClassifier(impurity="gini", maxBins=31, maxDepth=5, numTrees=5, seed=42)
    return _single_fit_predict(spark, data_dir, forest)


def svm_one_vs_rest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_fit_predict(spark, data_dir, OneVsRest(classifier=LinearSVC(regParam=0.1, maxIter=10)))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return train.compare_models(token_documents(spark, data_dir), log_path=work_dir(spark, "metrics_log"))


def tune_featurizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The featurizers' own parameters, judged by cross-validation on the training posts."""
    return tune.tune_featurizers(token_documents(spark, data_dir))


def tune_topic_count(spark: SparkSession, data_dir: str, counts: Sequence[int] = tune.TOPIC_COUNTS) -> DataFrame:
    """How well models with different numbers of topics explain the held-out posts."""
    split = stable(_split(spark, data_dir))
    train_rows, test_rows = (split.where(F.col("split") == part) for part in ("train", "test"))
    return tune.tune_topic_count(train_rows, test_rows, counts)


def _train(spark: SparkSession, data_dir: str, featurizer: str, classifier: str) -> DataFrame:
    return train.train(token_documents(spark, data_dir), featurizer, classifier, log_path=work_dir(spark, "metrics_log"))


def train_own_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train command with parts of the caller's: topic mixtures and a neural network."""
    topic_mixtures = featurizers.Featurizer("topics", topics.mixture_stages())
    network = MultilayerPerceptronClassifier(maxIter=50, seed=DEFAULT_SEED)
    labels = len(label_set(spark, data_dir).ids)
    shapes = [[topics.NUM_TOPICS, 16, 8, labels], [topics.NUM_TOPICS, 32, 16, labels]]
    grid = ParamGridBuilder().addGrid(network.layers, shapes).build()
    perceptron = classifiers.Classifier("mlp", network, grid)
    return train.train(token_documents(spark, data_dir), topic_mixtures, perceptron, log_path=work_dir(spark, "metrics_log"))


def train_nb_bow(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train(spark, data_dir, "bow", "nb")


def train_nb_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train(spark, data_dir, "tfidf", "nb")


def train_nb_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train(spark, data_dir, "embedding", "nb")


def train_rf_bow(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train(spark, data_dir, "bow", "rf")


def train_rf_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train(spark, data_dir, "tfidf", "rf")


def train_rf_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train(spark, data_dir, "embedding", "rf")


def train_svm_bow(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train(spark, data_dir, "bow", "svm")


def train_svm_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train(spark, data_dir, "tfidf", "svm")


def train_svm_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train(spark, data_dir, "embedding", "svm")
