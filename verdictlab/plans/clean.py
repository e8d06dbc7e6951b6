"""The clean command: stored posts to a table of cleaned posts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from verdictlab.operators.cleaning import CleaningRules, clean_posts
from verdictlab.sources.sinks import replace_table


def clean(stored: DataFrame, rules: CleaningRules, table: str) -> DataFrame:
    """Clean ``stored`` (oid, post_id, label, header, content, created_at, ...) into ``table``.

    Each run replaces the whole table under its name, so a reader sees the posts of the
    latest run, each once. Returns the table as read back by its name.
    """
    return replace_table(clean_posts(stored, rules), table)
