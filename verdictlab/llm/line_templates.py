"""Recurring lines, found as templates in a fixed-depth tree, and texts without them.

A line's place in the tree is its number of words and its leading words, with words that
hold a digit read as a variable field. In leaves that unrelated documents share, a word
stays a constant of the template if it recurs at its position; the others become variable
fields too. Lines of templates that recur across documents are dropped from all of them.

Copies of one document are not what makes a line recur: texts that share one of their rarest
lines count as one document, however many they are. A line is known by its first or last words,
so copies may differ by a few words. Blank lines and lines that recur themselves tell nothing
about a text's origin and are left out. Copies are left to the document-level operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictlab.llm.tables import stored

FIELD = "<*>"
#: Leading words that place a line in the tree.
DEPTH = 3
#: Different documents that make a template recur: more for lines of few words, which meet by chance.
LEAST_DOCUMENTS, LEAST_DOCUMENTS_SHORT, SHORT_WORDS = 3, 10, 10
#: Rarest lines by which copies of a document are known, but no more than half of its lines.
RAREST = 3
#: Share of its words that a template must hold as constants.
LEAST_CONSTANT = 0.7


def _masked(line: Column) -> Column:
    """The line with every word that holds a digit as a variable field."""
    return F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"[^\s0-9]*+[0-9]\S*", FIELD)).otherwise(line)


def _opening(line: Column) -> Column:
    return F.xxhash64(F.substring_index(line, " ", DEPTH))


def _least(words: Column) -> Column:
    return F.when(words >= SHORT_WORDS, LEAST_DOCUMENTS).otherwise(LEAST_DOCUMENTS_SHORT)


def _split(docs: DataFrame, text: str) -> DataFrame:
    """One row per different line of a text that is not blank: the text's hash as ``body``, and ``line``."""
    lines = docs.where(F.length(text) > 0).select(F.xxhash64(text).alias("body"), F.explode(F.array_distinct(F.split(text, "\n"))).alias("line"))
    return lines.where("trim(line) != ''")


def _origins(marks: DataFrame) -> DataFrame:
    """Each ``body`` with its ``document``: the least body that shares one of its rarest lines."""
    lines = marks.groupBy("body", "line").agg(F.max(F.struct("often", "mark")).alias("known"))
    rarest = lines.groupBy("body").agg(F.array_sort(F.collect_list("known")).alias("known"))
    rarest = rarest.select("body", F.explode(F.slice("known", 1, F.least(F.lit(RAREST), F.ceil(F.size("known") / 2).cast("int")))["mark"]).alias("mark"))
    rarest = stored(rarest, "rarest_lines")
    first = stored(rarest.groupBy("mark").agg(F.min("body").alias("first")), "first_texts")
    return stored(rarest.join(first, "mark").groupBy("body").agg(F.min("first").alias("document")), "origins")


def _documents(docs: DataFrame, text: str) -> DataFrame:
    """Each text's ``body`` with its ``document``; texts that are not listed have no line of their own."""
    ends = F.array_distinct(F.array(_opening(F.col("line")), F.xxhash64(F.substring_index("line", " ", -DEPTH))))
    marks = stored(_split(docs, text).select("body", F.xxhash64("line").alias("line"), F.explode(ends).alias("mark")).distinct(), "line_ends")
    often = stored(marks.groupBy("mark").agg(F.count(F.lit(1)).alias("often")), "line_end_counts")
    marks = marks.join(often, "mark")
    spread = marks.where(F.col("often") >= LEAST_DOCUMENTS).join(_origins(marks), "body").select("mark", "document").distinct()
    recurring = stored(spread.groupBy("mark").agg(F.count(F.lit(1)).alias("d")).where(F.col("d") >= LEAST_DOCUMENTS).select("mark"), "recurring_ends")
    return _origins(marks.join(recurring, "mark", "left_anti"))


def _lines(docs: DataFrame, text: str) -> DataFrame:
    """One row per line: the text's hash, number of words, leaf (a hash of that and the leading words), masked line."""
    masked = _split(docs, text).select("body", F.trim(_masked(F.trim("line"))).alias("line"))
    n = F.size(F.split("line", " "))
    return masked.select("body", n.alias("n"), F.xxhash64(n, F.substring_index("line", " ", DEPTH)).alias("leaf"), "line")


def recurring_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """The masked lines whose template recurs across documents: ``line``, ``template``, ``documents``.

    ``line`` is the masked line's ``xxhash64``: a line has a row per word on the way to its
    template, and those rows are the bulk of what is shuffled.
    """
    lines = _lines(docs, text)
    leaves = lines.select("n", "leaf", "body").distinct().groupBy("n", "leaf").agg(F.count(F.lit(1)).alias("d"))
    leaves = stored(leaves.where(F.col("d") >= _least(F.col("n"))).select("leaf"), "leaves")
    found = lines.join(leaves, "leaf").join(_documents(docs, text), "body", "left")
    held = stored(found.select("n", "leaf", "line", F.coalesce("document", F.lit(0)).alias("document")).distinct(), "leaf_lines")
    by_line = held.groupBy("n", "leaf", "line").agg(F.count(F.lit(1)).alias("documents"))
    words = by_line.select("n", "leaf", F.xxhash64("line").alias("line"), "documents", F.posexplode(F.split("line", " ")).alias("at", "word"))
    constant = words.groupBy("n", "leaf", "at", "word").agg(F.sum("documents").alias("d")).where(F.col("d") >= _least(F.col("n"))).drop("n", "d")
    fields = words.join(constant.withColumn("constant", F.lit(True)), ["leaf", "at", "word"], "left")
    template = F.transform(F.array_sort(F.collect_list(F.struct("at", F.when(F.col("constant"), F.col("word")).otherwise(FIELD).alias("word")))), lambda x: x["word"])
    templates = fields.groupBy("n", "line").agg(F.array_join(template, " ").alias("template"), F.count("constant").alias("constants"))
    templates = templates.where(F.col("constants") >= LEAST_CONSTANT * F.col("n")).select("line", "n", "template")
    seen = held.select(F.xxhash64("line").alias("line"), "document").join(templates, "line")
    by_template = seen.select("n", "template", "document").distinct().groupBy("n", "template").agg(F.count(F.lit(1)).alias("documents"))
    recurring = by_template.where(F.col("documents") >= _least(F.col("n")))
    return templates.join(recurring.select("n", "template", "documents"), ["n", "template"]).select("line", "template", "documents")


def drop_recurring_lines(docs: DataFrame, text: str = "text", count: str = "dropped_lines") -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and their number in ``count``.

    All rows and other columns stay; a column named like ``count`` is replaced. Texts that
    lose no line keep every character, null texts stay null, and a text of nothing but
    recurring lines becomes empty.
    """
    dropped = stored(recurring_lines(docs, text).select("line").distinct(), "recurring_lines")
    key = [F.xxhash64(text).alias("_text"), F.length(text).alias("_length")]
    lines = docs.where(F.length(text) > 0).select(*key, F.posexplode(F.split(text, "\n")).alias("at", "line"))
    lines = lines.select("_text", "_length", "at", F.xxhash64(F.trim(_masked(F.trim("line")))).alias("line"))
    places = stored(lines.join(dropped, "line", "left_semi").groupBy("_text", "_length").agg(F.collect_set("at").alias("_places")), "dropped_places")
    # The caller's columns travel in one struct, so that none can clash with those added here.
    kept_columns = docs.drop(count)
    marked = kept_columns.select(F.struct(*kept_columns.columns).alias("row"), *key).join(places.hint("merge"), ["_text", "_length"], "left")
    whole, intact = F.col("row")[text], F.col("_places").isNull()
    kept = F.array_join(F.filter(F.split(whole, "\n"), lambda _, at: ~F.array_contains("_places", at)), "\n")
    changed = F.col("row").withField(text, F.when(intact, whole).otherwise(kept))
    return marked.select(changed.alias("row"), F.when(intact, 0).otherwise(F.size("_places")).alias("dropped")).select("row.*", F.col("dropped").alias(count))
