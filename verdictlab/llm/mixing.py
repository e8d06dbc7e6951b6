"""Sampling a corpus to target shares of several attributes at once, by raking.

Documents' words are counted by cell (one value of every attribute). Iterative
proportional fitting scales the cells to the tokens wanted of each attribute's values in turn
until all hold. The cells' factors are the probabilities with which their documents are drawn.

A token budget sets the size of the sample. Values too rare for their share are wanted whole,
and the others fill the budget, so a rare value does not shrink the sample.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictlab.llm.tables import stored

#: Rounds of fitting at most, and the largest error of a share at which it ends before.
ROUNDS, TOLERANCE = 30, 1e-3
#: Rounds between two looks at the error.
ROUNDS_AT_ONCE = 2
#: What a document is about, as far as its wording shows: the first topic with a phrase in it.
TOPICS = {
    "licensing": ("icensed under", "Public License", "All rights reserved"),
    "contact": ("@", "+1 ("),
    "credentials": ("password=", "token = ", "AKIA"),
    "tabular": (" | ",),
}


def topic(text: Column, phrases: Mapping[str, tuple[str, ...]] = TOPICS) -> Column:
    """The name of the first topic one of whose phrases is in the text; ``general`` if none is."""
    named = F.lit("general")
    for name, some in reversed(phrases.items()):
        named = F.when(reduce(Column.__or__, (text.contains(p) for p in some)), name).otherwise(named)
    return named


def word_count(text: Column) -> Column:
    """Words of a text, by its single spaces and line ends; 0 for null and empty."""
    blanks = F.length(text) - F.length(F.translate(text, " \n\t", ""))
    return F.when(F.length(text) > 0, blanks + 1).otherwise(0).cast("long")


def wanted_tokens(cells: DataFrame, attribute: str, power: float, budget: float, weight: str = "tokens") -> DataFrame:
    """Tokens ``wanted`` of each value, ``budget`` in all: in proportion to the present ones to ``power``, but no more than there are."""
    present = stored(cells.groupBy(attribute).agg(F.sum(weight).cast("double").alias("has")).where("has > 0"), "values")
    flat, scale = F.pow("has", F.lit(power)), 0.0
    while True:
        whole = flat * scale >= F.col("has")
        held, others = present.agg(F.sum(F.when(whole, F.col("has")).otherwise(0.0)), F.sum(F.when(whole, 0.0).otherwise(flat))).first()
        larger = (budget - held) / others if others else scale
        if larger <= scale * (1 + 1e-9):
            return present.select(attribute, F.least("has", flat * scale).alias("wanted"))
        scale = larger


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], budget: float, weight: str = "tokens") -> DataFrame:
    """``cells`` with a ``factor`` of at most 1 that brings the weights to the targets.

    Each target is a table of an attribute's values and the weight ``wanted`` of them,
    ``budget`` in all. Cells at 1 stay there while the others of their value make up for them.
    Cells whose value has no target, or no weight, get factor 0.
    """
    names = cells.columns
    for attribute, target in targets.items():
        wanted = target.select(F.col(attribute).alias(f"_{attribute}"), F.col("wanted").alias(f"_wanted_{attribute}"))
        cells = cells.join(wanted, F.col(attribute).eqNullSafe(F.col(f"_{attribute}")), "left").drop(f"_{attribute}")
    wanted = [F.coalesce(F.col(f"_wanted_{a}"), F.lit(0.0)) for a in targets]
    start = F.when(F.least(F.lit(1.0), *wanted) > 0, F.lit(1.0)).otherwise(0.0)
    fitted = stored(cells.withColumn("factor", F.when(F.col(weight) > 0, start).otherwise(0.0)), "cells")
    mass = F.col(weight) * F.col("factor")
    for done in range(0, ROUNDS, ROUNDS_AT_ONCE):
        for _ in range(ROUNDS_AT_ONCE):
            for attribute in targets:
                now = fitted.groupBy(F.col(attribute).alias("_value")).agg(F.sum(mass).alias("_now"))
                fitted = fitted.join(now, F.col(attribute).eqNullSafe(F.col("_value")))
                scaled = F.least(F.lit(1.0), F.col("factor") * F.col(f"_wanted_{attribute}") / F.col("_now"))
                fitted = fitted.withColumn("factor", F.when(F.col("_now") > 0, scaled).otherwise(0.0)).drop("_value", "_now")
        fitted = stored(fitted, "cells")
        errors = [
            fitted.groupBy(F.col(a).cast("string")).agg(F.abs(F.sum(mass) - F.max(f"_wanted_{a}")).alias("error")).select("error") for a in targets
        ]
        if (reduce(DataFrame.unionByName, errors).agg(F.max("error")).first()[0] or 0.0) <= TOLERANCE * budget:
            break
    return fitted.select(*names, "factor")


def mix(docs: DataFrame, powers: Mapping[str, float], tokens: Column, key: str = "doc_id", seed: int = 42, budget: float = 0.25) -> DataFrame:
    """``docs`` with ``probability`` and ``sampled``: a draw to flattened shares of each attribute.

    ``powers`` names the attributes and how far the shares keep their present ratio (1: as
    they are, 0: all equal); ``tokens`` is a document's size, and ``budget`` the share of all
    tokens to draw. The larger it is, the more values are drawn whole and stay below their
    flattened share. A null attribute is a value of its own. A document's draw depends on its key and size alone, so repeated rows are drawn
    together. Documents without tokens are always drawn.
    """
    cells = stored(docs.groupBy(*powers).agg(F.sum(tokens).alias("tokens")), "cells")
    size = budget * (cells.agg(F.sum("tokens")).first()[0] or 0)
    factors = rake(cells, {a: wanted_tokens(cells, a, power, size) for a, power in powers.items()}, size)
    factors = factors.select(*(F.col(a).alias(f"_{a}") for a in powers), F.col("factor").alias("_chance"))
    same = reduce(Column.__and__, (docs[a].eqNullSafe(F.col(f"_{a}")) for a in powers))
    drawn = F.pmod(F.xxhash64(F.col(key), tokens, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    chance = F.when(tokens > 0, F.coalesce("_chance", F.lit(1.0))).otherwise(1.0)
    columns = [c for c in docs.columns if c not in ("probability", "sampled")]
    return docs.join(factors, same, "left").select(*(docs[c] for c in columns), chance.alias("probability"), (drawn < chance).alias("sampled"))
