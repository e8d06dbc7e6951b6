"""Classification metrics from one confusion table.

All four metrics come from ``groupBy(label, prediction).count()``, a table of at
most labels^2 rows, instead of one pass over the predictions per metric. They agree
with MLlib's weighted metrics: each class is weighted by its true count, a class
never predicted has precision 0, and weighted recall equals accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_matrix(pred: DataFrame, label_col: str = "label_id", prediction_col: str = "prediction") -> DataFrame:
    """(label_id, prediction, n) for every pair that occurs."""
    return pred.groupBy(
        F.col(label_col).cast("int").alias("label_id"), F.col(prediction_col).cast("int").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("n"))


def metrics_from_confusion(cm: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """n, f1, accuracy, precision, recall (weighted by true class counts), one row
    per group of ``group_cols`` (one row overall when empty)."""
    g = list(group_cols)
    true_n = cm.groupBy(*g, "label_id").agg(F.sum("n").alias("t"))
    pred_n = cm.groupBy(*g, F.col("prediction").alias("label_id")).agg(F.sum("n").alias("p"))
    hits = cm.where(F.col("label_id") == F.col("prediction")).select(*g, "label_id", F.col("n").alias("tp"))
    per = true_n.join(pred_n, [*g, "label_id"], "left").join(hits, [*g, "label_id"], "left").fillna(0, ["p", "tp"])
    precision = F.when(F.col("p") > 0, F.col("tp") / F.col("p")).otherwise(F.lit(0.0))
    recall = F.col("tp") / F.col("t")
    per = per.select(*g, "t", "tp", precision.alias("pr"), recall.alias("re"))
    f1 = F.when(F.col("pr") + F.col("re") > 0, 2 * F.col("pr") * F.col("re") / (F.col("pr") + F.col("re"))).otherwise(
        F.lit(0.0)
    )
    per = per.withColumn("f1", f1)
    total = F.sum("t")
    return per.groupBy(*g).agg(
        total.cast("bigint").alias("n"),
        (F.sum(F.col("t") * F.col("f1")) / total).cast("double").alias("f1"),
        (F.sum("tp") / total).cast("double").alias("accuracy"),
        (F.sum(F.col("t") * F.col("pr")) / total).cast("double").alias("precision"),
        (F.sum(F.col("t") * F.col("re")) / total).cast("double").alias("recall"),
    )


def classification_metrics(pred: DataFrame, label_col: str = "label_id", prediction_col: str = "prediction") -> DataFrame:
    return metrics_from_confusion(confusion_matrix(pred, label_col, prediction_col))
