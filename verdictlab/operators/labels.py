"""The verdict label set: stored label text, fixed class id and short name.

The set is small and fixed, so it is read once and used as literals in plans
(membership tests, id lookups, pivot values, zero-filled spines).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LabelSet:
    labels: tuple[str, ...]
    ids: tuple[int, ...]
    short_names: tuple[str, ...]

    @classmethod
    def from_table(cls, verdict_labels: DataFrame) -> LabelSet:
        rows = verdict_labels.select("label", "label_id", "short_name").collect()
        rows = sorted(rows, key=lambda r: r["label_id"])
        return cls(
            tuple(r["label"] for r in rows),
            tuple(int(r["label_id"]) for r in rows),
            tuple(r["short_name"] for r in rows),
        )

    def is_label(self, col: Column) -> Column:
        return col.isin(list(self.labels))

    def id_of(self, col: Column) -> Column:
        """The class id of a label column, null for an unknown label."""
        table = F.map_from_arrays(
            F.array(*[F.lit(x) for x in self.labels]), F.array(*[F.lit(i) for i in self.ids])
        )
        return F.try_element_at(table, col)

    def label_of(self, label_id: Column) -> Column:
        """The stored label of a class id."""
        table = F.map_from_arrays(F.array(*[F.lit(i) for i in self.ids]), F.array(*[F.lit(x) for x in self.labels]))
        return F.try_element_at(table, label_id)

    def id_or_fail(self, col: Column) -> Column:
        """The class id of a label column; an unknown label makes the job fail."""
        found = self.id_of(col)
        return F.when(found.isNotNull(), found).otherwise(
            F.raise_error(F.concat(F.lit("unknown verdict label: "), F.coalesce(col, F.lit("null"))))
        ).cast("int")

    def spine(self, spark) -> DataFrame:
        """One row per label: label, label_id, short_name."""
        return spark.createDataFrame(
            list(zip(self.labels, self.ids, self.short_names)),
            "label string, label_id int, short_name string",
        )
