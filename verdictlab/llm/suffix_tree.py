"""Language-model scores of texts by a probabilistic suffix tree over characters.

The tree's states are the contexts that the training text holds often enough and whose
next symbols differ from those of the shorter context (a divergence test). Each state's
distribution is smoothed with its parent's, and a symbol is scored in the state of the
longest suffix of what came before it. Contexts inside a word predict its next letter;
contexts at the end of a word predict how the next word begins.

Every distinct word is counted and spelled out once, in a table that grows with the corpus.
Texts are scored with the commonest words at hand, whose number has a fixed bound, and a join
with that table for all others, so that no hot word is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictlab.llm.tables import stored
from verdictlab.llm.words import CodedTexts, coded_slices

#: Longest context inside a word, and least share of all characters that a context follows.
DEPTH, LEAST_SHARE = 6, 2e-5
#: Longest context across words, letters of the next word that it predicts, and least shares of both.
ENDING, OPENING, ENDING_SHARE, OPENING_SHARE = 3, 3, 1e-3, 1e-4
#: Nats by which a context's next symbols must diverge from its parent's.
LEAST_DIVERGENCE = 0.002
#: Words with this share of all tokens or more are looked up at hand: at most one in so many.
COMMON_SHARE = 1 / 150_000
#: Pairs that a task counts before it sorts them together.
PAIRS_AT_ONCE = 4_000_000
#: The token that ends each text. White space, so no word equals it.
END = "\n"

_START, _STOP, _SYMBOLS = 2, 3, 0x110000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _spelled(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All characters with a start and a stop around each word, each one's place, and each word's size."""
    text = "".join(f"\x02{w}\x03" for w in words)
    symbols = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    return symbols, np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes), sizes


def _contexts(symbols: np.ndarray, place: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length up to DEPTH: the characters that have so long a context, and hashes of it and its parent."""
    at = np.flatnonzero(place >= 1)
    context = np.zeros(len(at), np.uint64)
    yield at, context, context
    for length in range(1, DEPTH + 1):
        longer = place[at] >= length
        at, parent = at[longer], context[longer]
        context = (parent ^ (symbols[at - length] + np.uint64(length << 32))) * _MIX
        context ^= context >> np.uint64(29)
        yield at, context, parent


def _key(context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    key = (context + symbol.astype(np.uint64) + np.uint64(1)) * _MIX
    return key ^ (key >> np.uint64(32))


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of each context and next symbol over a table of words and their counts."""
    for batch in batches:
        symbols, place, sizes = _spelled(batch.column(0).to_pylist())
        weight = np.repeat(batch.column(1).to_numpy(), sizes).astype(np.float64)
        for length, (at, context, parent) in enumerate(_contexts(symbols, place)):
            _, first, same = np.unique(_key(context, symbols[at]), return_index=True, return_inverse=True)
            n = np.bincount(same, weight[at]).astype(np.int64)
            columns = [context[first].astype(np.int64), parent[first].astype(np.int64), np.full(len(first), length, np.int32), symbols[at][first].astype(np.int32), n]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["context", "parent", "length", "symbol", "n"])


@dataclass(frozen=True)
class SpellingTree:
    """States (sorted), the log10 weight of their parents, and log10 probabilities by state and symbol."""

    states: np.ndarray
    back: np.ndarray
    keys: np.ndarray
    logs: np.ndarray

    @classmethod
    def grow(cls, counts: pd.DataFrame) -> SpellingTree:
        """From the counts of the contexts that are common enough."""
        logs: dict[tuple[int, int], float] = {}
        back: dict[int, float] = {}
        above: dict[int, int] = {}

        def log(context: int, symbol: int) -> float:
            lost = 0.0
            while (context, symbol) not in logs:
                if not context:
                    return lost + back.get(0, 0.0) - math.log(_SYMBOLS)
                lost, context = lost + back[context], above[context]
            return lost + logs[context, symbol]

        for (_, context), rows in counts.groupby(["length", "context"]):
            parent = int(rows.parent.iloc[0])
            while parent and parent not in back:
                parent = above.get(parent, 0)
            total, kinds = rows.n.sum(), len(rows)
            lost = math.log(kinds / (total + kinds))
            own = {}
            divergence = 0.0
            for symbol, n in zip(rows.symbol.tolist(), rows.n.tolist()):
                before = log(parent, symbol) if context else -math.log(_SYMBOLS)
                own[symbol] = math.log((n + kinds * math.exp(before)) / (total + kinds))
                divergence += n / total * (math.log(n / total) - before)
            context = int(context)
            if context and divergence < LEAST_DIVERGENCE:
                above[context] = parent
                continue
            above[context], back[context] = parent, lost
            logs.update({(context, s): v for s, v in own.items()})
        states = np.array(sorted(back), np.int64)
        pairs = np.array(list(logs), np.int64).reshape(-1, 2)
        keys = _key(pairs[:, 0].astype(np.uint64), pairs[:, 1])
        order = np.argsort(keys)
        scale = 1 / math.log(10)
        return cls(states, np.array([back[s] for s in states.tolist()]) * scale, keys[order], np.array(list(logs.values()))[order] * scale)

    def spell(self, words: list[str]) -> np.ndarray:
        """The log10 probability of each word's characters and its end."""
        if not words:
            return np.zeros(0)
        symbols, place, sizes = _spelled(words)
        score, open_ = np.zeros(len(symbols)), place >= 1
        for at, context, _ in reversed(list(_contexts(symbols, place))):
            todo = open_[at]
            at, context = at[todo], context[todo]
            state = np.minimum(np.searchsorted(self.states, context.astype(np.int64)), len(self.states) - 1)
            known = self.states[state] == context.astype(np.int64) if len(self.states) else np.zeros(len(at), bool)
            at, context, state = at[known], context[known], state[known]
            keys = _key(context, symbols[at])
            found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hit = self.keys[found] == keys if len(self.keys) else np.zeros(len(at), bool)
            score[at[hit]] += self.logs[found[hit]]
            score[at[~hit]] += self.back[state[~hit]]
            open_[at[hit]] = False
        score[open_] -= math.log10(_SYMBOLS)
        return np.add.reduceat(score, np.cumsum(sizes) - sizes)


def _endings(word: str) -> list[str]:
    return [word[-k:] for k in range(min(ENDING, len(word)), 0, -1)]


@dataclass(frozen=True)
class BoundaryTree:
    """How contexts at a word's end change the log10 probability of the next word's opening."""

    endings: dict[str, int]
    openings: dict[str, int]
    gains: np.ndarray

    @classmethod
    def grow(cls, counts: pd.DataFrame, endings: list[str], openings: list[str]) -> BoundaryTree:
        """From counts by ending ("": all) and opening ("": any that is not listed)."""
        column = {o: i for i, o in enumerate(["", *openings])}
        table = {e: np.zeros(len(column)) for e in ["", *endings]}
        for ending, opening, n in zip(counts.ending, counts.opening, counts.n):
            table[ending][column[opening]] += n
        root = (table[""] + 0.5) / (table[""] + 0.5).sum()
        rows, states = [np.zeros(len(column))], {"": 0}
        smoothed = {"": root}
        for ending in sorted(endings, key=len):
            parent = next(smoothed[e] for e in (*_endings(ending[1:]), "") if e in smoothed)
            n, kinds = table[ending], np.count_nonzero(table[ending])
            own = (n + kinds * parent) / (n.sum() + kinds)
            if (own * np.log(own / parent)).sum() >= LEAST_DIVERGENCE:
                smoothed[ending], states[ending] = own, len(rows)
                rows.append(np.log10(own / root))
        return cls(states, column, np.array(rows))

    def state(self, word: str) -> int:
        return next((self.endings[e] for e in _endings(word) if e in self.endings), 0)


def _follow(texts: CodedTexts, ending: np.ndarray, opening: np.ndarray, end: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token but a text's first, and for its end: text, what the token before it ends in, what it opens with."""
    filled = texts.filled[texts.codes]
    codes = texts.codes[filled]
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))[filled]
    last = np.append(owner[1:] != owner[:-1], True) if len(owner) else np.zeros(0, bool)
    inside = ~last[:-1]
    before = np.concatenate([ending[codes[:-1][inside]], ending[codes[last]]])
    after = np.concatenate([opening[codes[1:][inside]], np.full(last.sum(), end[1])])
    return np.concatenate([owner[:-1][inside], owner[last]]), before, after


def _by_part(words: pa.Array, start: int, stop: int | None, number: Callable[[str], int]) -> np.ndarray:
    """The number of a part of each word, found once per distinct part."""
    parts = pc.utf8_slice_codeunits(words, start, stop).dictionary_encode()
    return np.array([number(x) for x in parts.dictionary.to_pylist()], np.int64)[parts.indices.to_numpy()]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of words (``opening`` null) and of endings before openings; words outside training count 0."""
    names: dict[str, int] = {}
    number = lambda x: names.setdefault(x, len(names))
    pairs: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(pairs), return_counts=True) if pairs else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        listed = list(names)
        pairs.clear()
        return rows([listed[i] for i in (found >> 32).tolist()], [listed[i] for i in (found & 0xFFFFFFFF).tolist()], n)

    def rows(first: pa.Array | list[str], second: list[str] | None, n: np.ndarray) -> pa.RecordBatch:
        openings = pa.nulls(len(n), pa.string()) if second is None else pa.array(second, pa.string())
        return pa.RecordBatch.from_arrays([first if isinstance(first, pa.Array) else pa.array(first, pa.string()), openings, pa.array(n, pa.int64())], ["word", "opening", "n"])

    for batch in batches:
        train = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        at = 0
        for texts in coded_slices(batch.column(0), lower=True):
            own = train[at : at + len(texts)]
            at += len(texts)
            counts = np.bincount(texts.codes, np.repeat(own, np.diff(texts.bounds)), len(texts.dictionary)).astype(np.int64)
            yield rows(texts.dictionary.filter(pa.array(texts.filled)), None, counts[texts.filled])
            yield rows([END], None, np.array([own.sum()]))
            ending, opening = _by_part(texts.dictionary, -ENDING, None, number), _by_part(texts.dictionary, 0, OPENING, number)
            owner, before, after = _follow(texts, ending, opening, (0, number(END)))
            pairs.append((before << 32 | after)[own[owner]])
            if sum(map(len, pairs)) > PAIRS_AT_ONCE:
                yield counted()
    yield counted()


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, in_training, n_tokens, n_known, train_tokens, base_score, score.

    Learns from the rows where ``training`` holds and scores all. A text's tokens are its
    lower-cased words and one end. ``base_score`` is the log10 probability by single tokens
    with one added to each count, ``score`` that of the suffix tree. A null text counts as
    empty; it has one token, the end.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counted = rows.select("text", "training").mapInArrow(_count_tokens, "word string, opening string, n long").groupBy("word", "opening").agg(F.sum("n").alias("n"))
    counted = stored(counted, "token_counts")
    words = counted.where("opening is null and word is not null").select("word", F.col("n").alias("c"))
    total, distinct = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.when(F.col("c") > 0, 1))).first()

    contexts = words.where(F.col("c") > 0).mapInArrow(_count_contexts, "context long, parent long, length int, symbol int, n long")
    contexts = stored(contexts.groupBy("context", "symbol").agg(F.first("parent").alias("parent"), F.first("length").alias("length"), F.sum("n").alias("n")), "contexts")
    sizes = contexts.groupBy("context").agg(F.sum("n").alias("size"))
    characters = contexts.where("length = 0").agg(F.sum("n")).first()[0] or 0
    tree = SpellingTree.grow(contexts.join(sizes.where(F.col("size") >= LEAST_SHARE * characters), "context").drop("size").toPandas())
    boundary = _boundary(counted.where("opening is not null"))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.spell(batch.column(0).to_pylist()))], ["word", "c", "spelled"])

    words = stored(words.mapInArrow(spell, "word string, c long, spelled double"), "spelled_words")
    common = words.where((F.col("c") >= COMMON_SHARE * total) & (F.col("c") > 0) | (F.col("word") == END)).toPandas()

    scored = rows.mapInArrow(_score_batches(common, boundary), f"row long, key {rows.schema['key'].dataType.simpleString()}, training boolean, n_tokens long, n_known long, base double, score double, others array<struct<word: string, n: long>>")
    others = scored.select("row", "key", "training", "n_tokens", "n_known", "base", "score", F.explode_outer("others").alias("o")).select("*", F.col("o.word").alias("word"), F.col("o.n").alias("n")).drop("o")
    found = others.join(words, "word", "left").groupBy("row", "key", "training", "n_tokens", "n_known", "base", "score").agg(
        F.coalesce(F.sum(F.when(F.col("c") > 0, F.col("n"))), F.lit(0)).alias("known"),
        F.coalesce(F.sum(F.col("n") * F.log10(F.col("c") + 1)), F.lit(0.0)).alias("more_base"),
        F.coalesce(F.sum(F.col("n") * F.col("spelled")), F.lit(0.0)).alias("more_score"),
    )
    return found.select(
        F.col("key").alias(key), F.col("training").alias("in_training"), "n_tokens", (F.col("n_known") + F.col("known")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("more_base") - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"), (F.col("score") + F.col("more_score")).alias("score"),
    )


def _boundary(pairs: DataFrame) -> BoundaryTree:
    """The contexts across words that are common enough, from counts of endings before openings."""
    total = pairs.agg(F.sum("n")).first()[0] or 0
    openings = [r.opening for r in pairs.groupBy("opening").agg(F.sum("n").alias("n")).where(F.col("n") >= max(1, OPENING_SHARE * total)).collect()]
    lengths = F.explode(F.transform(F.sequence(F.lit(0), F.length("word")), lambda k: F.when(k > 0, F.substring("word", -k, ENDING)).otherwise("")))
    listed = F.when(F.col("opening").isin(openings), F.col("opening")).otherwise("")
    by_ending = stored(pairs.select("word", listed.alias("opening"), "n").groupBy("word", "opening").agg(F.sum("n").alias("n")).select(lengths.alias("ending"), "opening", "n").groupBy("ending", "opening").agg(F.sum("n").alias("n")), "boundaries")
    endings = by_ending.groupBy("ending").agg(F.sum("n").alias("size")).where((F.col("size") >= max(1, ENDING_SHARE * total)) | (F.col("ending") == ""))
    counts = by_ending.join(endings, "ending").drop("size").toPandas()
    return BoundaryTree.grow(counts, [e for e in counts.ending.unique() if e], openings)


def _score_batches(common: pd.DataFrame, boundary: BoundaryTree):
    numbers = np.stack([common.c > 0, np.log10(common.c.astype(float) + 1), common.spelled, np.ones(len(common))])
    numbers = np.append(numbers, np.zeros((4, 1)), axis=1)  # the last is that of words not at hand
    words, end = common.word.tolist(), numbers[:, common.word.tolist().index(END) if END in set(common.word) else -1]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        at_hand = pa.array(words, pa.string())
        for batch in batches:
            at = 0
            for texts in coded_slices(batch.column(1), lower=True):
                found = pc.fill_null(pc.index_in(texts.dictionary, at_hand), len(words)).to_numpy()
                known, base, spelled, common_word = numbers[:, found]
                rare = (common_word == 0) & texts.filled
                ending = _by_part(texts.dictionary, -ENDING, None, boundary.state)
                opening = _by_part(texts.dictionary, 0, OPENING, lambda x: boundary.openings.get(x, 0))
                owner, before, after = _follow(texts, ending, opening, (0, boundary.openings.get(END, 0)))
                gains = np.bincount(owner, boundary.gains[before, after], len(texts))
                places = np.flatnonzero(rare[texts.codes])
                owners = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))[places]
                pairs, n = np.unique(owners << 32 | texts.codes[places], return_counts=True)
                starts = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)).astype(np.int32)
                others = texts.dictionary.take(pa.array(pairs & 0xFFFFFFFF))
                others = pa.ListArray.from_arrays(pa.array(starts), pa.StructArray.from_arrays([others, pa.array(n, pa.int64())], ["word", "n"]))
                columns = [
                    np.arange(row, row + len(texts)), batch.column(0).slice(at, len(texts)), batch.column(2).slice(at, len(texts)), texts.counts() + 1,
                    texts.sums(known).astype(np.int64) + int(end[0]), texts.sums(base) + end[1], texts.sums(spelled) + end[2] + gains, others,
                ]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["row", "key", "training", "n_tokens", "n_known", "base", "score", "others"])
                at += len(texts)
                row += len(texts)

    return score
