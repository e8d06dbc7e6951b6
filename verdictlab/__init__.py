"""verdictlab: Spark-native analytics for forum posts labelled with a community verdict.

The package ingests raw submission dumps and info lookups, stores labelled posts,
cleans them into noun lemmas, profiles them (class balance, weekdays, top words,
topics) and trains and compares text classifiers, all as DataFrame, MLlib and
Structured Streaming jobs.

Layout:

- ``sources``    declared schemas, table scans and sinks (append, merge, overwrite).
- ``functions``  column expressions: text rules, repeatable hashing, calendars, ranking.
- ``operators``  DataFrame -> DataFrame building blocks, one module per area.
- ``plans``      the commands (extract, clean, train) composed from operators.
- ``streaming``  the streaming ingest and its running counts.
- ``jobs``       every job as a function of ``(spark, data_dir)``.
"""

__all__ = ["jobs"]
