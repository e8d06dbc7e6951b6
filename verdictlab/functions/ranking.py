"""Distributed positions and running totals.

A position in a total order (or within a group) is often computed with
``row_number()`` over a window with no partition, which moves every row into one
task. These helpers compute the same numbers with a range-partitioned sort and a
small per-partition summary, so the work stays spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdictlab.settings import stable

# Bits of monotonically_increasing_id that hold the row's index within its partition.
_ROW_BITS = 33


def positions(
    df: DataFrame,
    order: Sequence[Column],
    group_cols: Sequence[str] = (),
    pos_col: str = "pos",
) -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row in ``order`` within its group.

    ``order`` must be a total order within a group (end it with a unique key), so the
    positions are repeatable. The sort is range partitioned; each partition counts its
    rows per group, a running total over that summary (one row per partition and
    group) gives each partition's offset, and the offset is joined back.
    """
    group_cols = list(group_cols)
    tagged = df.orderBy(*[F.col(g) for g in group_cols], *order).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    # The ids depend on the physical layout; materialise them once so every later
    # read sees the same ids.
    tagged = stable(tagged).withColumn("_part", F.shiftright("_mid", _ROW_BITS))
    summary = tagged.groupBy("_part", *group_cols).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary = summary.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    out = tagged.join(summary.drop("_n"), ["_part", *group_cols])
    out = out.withColumn(pos_col, F.col("_before") + F.col("_mid") - F.col("_first"))
    return out.drop("_mid", "_part", "_first", "_before")


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    block: int = 4096,
) -> DataFrame:
    """Add ``out_col``: the running sum of ``value_col`` by integer ``order_col`` per group.

    Rows are cut into blocks of ``block`` consecutive order values. Block totals get a
    running sum over the (small) block summary, and each block adds its own running
    sum, so no task ever holds more than one block of a group.
    """
    group_cols = list(group_cols)
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / F.lit(block)))
    totals = blocked.groupBy(*group_cols, "_block").agg(F.sum(value_col).alias("_block_sum"))
    earlier = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = totals.withColumn(
        "_offset", F.coalesce(F.sum("_block_sum").over(earlier), F.lit(0))
    ).drop("_block_sum")
    inner = Window.partitionBy(*group_cols, "_block").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = blocked.join(totals, [*group_cols, "_block"]).withColumn(
        out_col, F.col("_offset") + F.sum(value_col).over(inner)
    )
    return out.drop("_block", "_offset")
