"""Which tokens of two tokenizers cover the same text, and how usual each match is.

Every token start looks up the other side's covering token with an as-of merge, document by
document. The links of both directions together are all overlaps. Ends that both sides
share cut the tokens into groups. How many documents link a pair of ids is counted over the
whole corpus and summed up again for each document.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from verdictlab.llm.chunks import ChunkedTexts, chunked_slices, ragged
from verdictlab.llm.piece_encoding import PieceVocabulary, encode_words
from verdictlab.llm.tables import stored

#: Pairs of ids whose counts are broadcast at most: those that most documents hold.
USUAL_PAIRS = 1 << 20
#: Bytes of text that are aligned at once.
SLICE_BYTES = 1 << 20
#: Distinct chunks whose ids a worker remembers.
MEMO_CHUNKS = 250_000
#: How byte-level BPE tokenizers split a text before they merge.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

ALIGNMENT = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a: int, b: int, n: int>>"


@dataclass
class Tokens:
    """Tokens in the order of their texts: document, id, and first and end byte among all texts."""

    doc: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def placed(cls, ids: np.ndarray, bounds: np.ndarray, lengths: np.ndarray, first_bytes: np.ndarray) -> Tokens:
        """Text i has ``ids[bounds[i]:bounds[i + 1]]`` and begins at ``first_bytes[i]``."""
        doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        sizes = lengths[ids]
        ends = np.cumsum(sizes)
        shift = first_bytes[:-1] - np.append(0, ends)[bounds[:-1]]
        ends = ends + shift[doc]
        return cls(doc, ids, ends - sizes, ends)

    def of(self, docs: np.ndarray) -> Tokens:
        """The tokens of the documents that are true in ``docs``."""
        kept = docs[self.doc]
        return Tokens(self.doc[kept], self.ids[kept], self.starts[kept], self.ends[kept])


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_encoding(definition: str) -> Encoding:
    """The byte-level BPE tokenizer of a JSON ``definition``, with special tokens as plain text.

    Fails if its ids don't follow the order of its merges.
    """
    parts = json.loads(definition)
    letters, vocabulary = byte_letters(), parts["model"]["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]]
    order = [vocabulary[a + b] for a, b in merges]
    if parts["normalizer"] or parts["pre_tokenizer"]["type"] != "ByteLevel" or order != sorted(order):
        raise ValueError("not a plain byte-level BPE tokenizer whose ids follow its merges")
    tokens = [*letters, *(a + b for a, b in merges)]
    ranks = {bytes(letters[c] for c in token): vocabulary[token] for token in tokens}
    return Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})


class PairedEncoder:
    """Both tokenizers' ids of chunks, remembered from one slice of texts to the next."""

    def __init__(self, a_definition: str, b_vocabulary: PieceVocabulary) -> None:
        self.encoding, self.pieces = byte_level_encoding(a_definition), b_vocabulary
        tokens = {self.encoding.encode_single_token(t): len(t) for t in self.encoding.token_byte_values()}
        self.lengths = [np.array([tokens.get(i, 0) for i in range(max(tokens) + 1)]), np.diff(b_vocabulary.piece_bounds)]
        self._forget()

    def _forget(self) -> None:
        self.known, self.whole = pa.array([], pa.string()), np.zeros(0, bool)
        self.ids, self.bounds = [np.zeros(0, np.int32)] * 2, [np.zeros(1, np.int64)] * 2

    def _learn(self, chunks: pa.Array) -> None:
        # A chunk begins with a space, so the ids of chunks in a row are those of each alone,
        # unless white space comes before.
        open_ended = pc.utf8_is_space(pc.utf8_slice_codeunits(chunks, -1))
        alone = chunks.filter(open_ended)
        chunks = pa.concat_arrays([chunks.filter(pc.invert(open_ended)), alone])
        ends = np.cumsum(pc.binary_length(chunks).to_numpy(zero_copy_only=False))
        texts = ["".join(chunks[: len(chunks) - len(alone)].to_pylist()), *alone.to_pylist()]
        ids = np.concatenate([self.encoding.encode_to_numpy(t, disallowed_special=()) for t in texts]).astype(np.int32)
        sides = [(ids, np.append(0, np.searchsorted(np.cumsum(self.lengths[0][ids]), ends) + 1)), encode_words(chunks, self.pieces)]
        self.known = pa.concat_arrays([self.known, chunks])
        self.whole = np.append(self.whole, spells(*sides[1], self.pieces, "".join(texts).encode(), ends))
        for side, (new, bounds) in enumerate(sides):
            self.bounds[side] = np.append(self.bounds[side], len(self.ids[side]) + bounds[1:])
            self.ids[side] = np.append(self.ids[side], new)

    def encode(self, texts: ChunkedTexts) -> tuple[Tokens, Tokens]:
        """The tokens of both sides, of the texts that both spell byte for byte."""
        if len(self.known) > MEMO_CHUNKS:
            self._forget()
        new = texts.chunks.filter(pc.is_null(pc.index_in(texts.chunks, self.known)))
        if len(new):
            self._learn(new)
        at = pc.index_in(texts.chunks, self.known).to_numpy(zero_copy_only=False)
        docs = np.diff(np.append(0, np.cumsum(~self.whole[at][texts.codes]))[texts.bounds]) == 0
        found = []
        for ids, bounds, lengths in zip(self.ids, self.bounds, self.lengths):
            spread = texts.spread(ids, bounds[at], bounds[at + 1] - bounds[at])
            found.append(Tokens.placed(*spread, lengths, texts.text_bytes).of(docs))
        return found[0], found[1]


def spells(ids: np.ndarray, bounds: np.ndarray, vocabulary: PieceVocabulary, text: bytes, ends: np.ndarray) -> np.ndarray:
    """Whether the ids of each chunk give just its bytes; chunk c ends at ``ends[c]`` of ``text``."""
    lengths = np.diff(vocabulary.piece_bounds)
    written_ends, starts = np.append(0, np.cumsum(lengths[ids]))[bounds], np.append(0, ends[:-1])
    same = np.diff(written_ends) == ends - starts
    sizes = (ends - starts)[same]
    written = vocabulary.piece_bytes[ragged(vocabulary.piece_bounds[ids], lengths[ids])]
    differs = written[ragged(written_ends[:-1][same], sizes)] != np.frombuffer(text, np.uint8)[ragged(starts[same], sizes)]
    same[same] = np.diff(np.append(0, np.cumsum(differs))[np.append(0, np.cumsum(sizes))]) == 0
    return same


def overlaps(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Indexes into ``a`` and ``b`` of every two tokens that share a byte."""
    sides = [pd.DataFrame({"doc": t.doc, "start": t.starts, "token": np.arange(len(t.ids))}) for t in (a, b)]
    covering = pd.merge_asof(sides[0], sides[1], on="start", by="doc", suffixes=("_a", "_b"))
    covered = pd.merge_asof(sides[1], sides[0], on="start", by="doc", suffixes=("_b", "_a"))
    # A token of b that begins with one of a was found from the other side.
    covered = covered[a.starts[covered.token_a.to_numpy(np.int64)] != b.starts]
    pairs = pd.concat([covering[["token_a", "token_b"]], covered[["token_a", "token_b"]]])
    return pairs.token_a.to_numpy(np.int64), pairs.token_b.to_numpy(np.int64)


def _written_groups(a: Tokens, b: Tokens, texts: int) -> tuple[np.ndarray, pa.Array]:
    """The number of groups of each text, and their ids as ``a1,a2|b1;a3|b2,b3``."""
    shared = np.intersect1d(a.ends, b.ends, assume_unique=True)
    group_a, group_b = np.searchsorted(shared, a.ends), np.searchsorted(shared, b.ends)
    before_a = np.append(0, np.cumsum(np.bincount(group_b, minlength=len(shared))))
    through_b = np.cumsum(np.bincount(group_a, minlength=len(shared)))
    place_a, place_b = np.arange(len(a.ids)) + before_a[group_a], np.arange(len(b.ids)) + through_b[group_b]
    total = len(a.ids) + len(b.ids)
    ids, mark = np.empty(total, np.int32), np.zeros(total, np.int8)
    ids[place_a], ids[place_b] = a.ids, b.ids
    mark[place_a[np.diff(group_a, append=-1) != 0]] = 1
    mark[place_b[np.diff(group_b, append=-1) != 0]] = 2
    sizes = np.bincount(a.doc, minlength=texts) + np.bincount(b.doc, minlength=texts)
    ends = np.append(0, np.cumsum(sizes))
    mark[ends[1:][sizes > 0] - 1] = 3
    marks = pa.array([",", "|", ";", ""]).take(pa.array(mark))
    written = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), marks, "")
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), written), "")
    last = a.doc[np.diff(group_a, append=-1) != 0]
    return np.bincount(last, minlength=texts), joined


def _aligned(texts: ChunkedTexts, encoder: PairedEncoder) -> list[pa.Array]:
    """The columns of ``ALIGNMENT`` for one slice of texts."""
    count = len(texts)
    a, b = encoder.encode(texts)
    n_groups, groups = _written_groups(a, b, count)
    link_a, link_b = overlaps(a, b)
    # One number for each text and pair of ids, so that equal links meet in one sort.
    width_a, width_b = map(len, encoder.lengths)
    keys = (a.doc[link_a] * width_a + a.ids[link_a]) * width_b + b.ids[link_b]
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    doc, id_a, id_b = keys[first] // width_b // width_a, keys[first] // width_b % width_a, keys[first] % width_b
    times = np.diff(np.append(first, len(keys)))
    links = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in (id_a, id_b, times)], ["a", "b", "n"])
    bounds = pa.array(np.searchsorted(doc, np.arange(count + 1)).astype(np.int32))
    totals = [np.bincount(of, minlength=count) for of in (a.doc, b.doc)] + [n_groups, np.bincount(a.doc[link_a], minlength=count)]
    return [*(pa.array(t.astype(np.int64)) for t in totals), groups, pa.ListArray.from_arrays(bounds, links)]


def align(docs: DataFrame, key: str, a_definition: str, b_vocabulary: PieceVocabulary, text: str = "text") -> DataFrame:
    """The ``key`` of each document with the alignment of its tokens.

    ``a_definition`` is the JSON of a byte-level BPE tokenizer, ``b_vocabulary`` that of a piece
    tokenizer; both read the text with a space in front. ``groups`` lists the ids between
    shared ends as ``a1,a2|b1;a3|b2,b3``. ``links`` counts each pair of ids that overlap.
    Null and empty texts, and texts that the tokens of a side don't spell, have no tokens: zeros,
    an empty string and an empty list.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairedEncoder(a_definition, b_vocabulary)
        for batch in batches:
            done = 0
            for texts in chunked_slices(batch.column(1), SLICE_BYTES):
                columns = _aligned(texts, encoder)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), *columns], names)
                done += len(texts)

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, {ALIGNMENT}"
    names = ["key", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]
    return rows.mapInArrow(aligned, schema).withColumnRenamed("key", key)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``.

    The count of a pair of ids is the number of rows that link it. ``count_sum`` adds it up over
    a row's links; ``n_best`` counts the links whose count is the highest of their first id.
    Rows without links get zeros. ``aligned`` is read several times, so it should be a stored table.
    """
    rows = stored(aligned.select(F.struct([c for c in aligned.columns if c != "links"]).alias("row"), "links", F.monotonically_increasing_id().alias("number")), "aligned")
    links = rows.select("number", F.inline("links"))
    counts = stored(links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("docs")), "link_counts")
    # One row per token of a vocabulary at most.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("docs").alias("highest")))
    judged = counts.join(highest, "a").select("a", "b", "docs", (F.col("docs") == F.col("highest")).cast("long").alias("best"))
    # At most USUAL_PAIRS pairs can each hold more than that share of all links, so these are
    # broadcast. No other pair is common enough to burden a task, and those are shuffled.
    total = counts.agg(F.coalesce(F.sum("docs"), F.lit(0))).collect()[0][0]
    usual = F.col("docs") > F.lit(total // USUAL_PAIRS)
    common = F.broadcast(judged.where(usual))
    sums = [F.sum(F.col("n") * F.col("best")).alias("n_best"), F.sum(F.col("n") * F.col("docs")).alias("count_sum")]
    found = links.join(common, ["a", "b"]).groupBy("number").agg(*sums)
    others = links.join(common, ["a", "b"], "left_anti").join(judged.where(~usual).hint("merge"), ["a", "b"]).groupBy("number").agg(*sums)
    summed = found.union(others).groupBy("number").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.join(summed, "number", "left").select("row.*", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")])
