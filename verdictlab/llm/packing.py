"""Best-fit packing of documents into training sequences, by a tree of merges.

Each partition turns its texts into token ids and packs the pieces best-fit into
sequences. Sequences that are nearly full are done. The others go up a tree as single
items: groups of partitions pack them best-fit again, round after round, until one group
is left. Only lengths travel; texts and ids stay where they are read.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdictlab.llm.tables import stored
from verdictlab.llm.words import CodedTexts, coded_slices

#: A sequence with this share of its tokens filled is not packed again.
NEARLY_FULL = 0.995
#: Groups that meet in one group of the next round.
FAN_IN = 16
#: Sequences that a group hands on at most: the emptiest. The others are final as they are.
CARRIED = 8192
#: Words whose ids a worker remembers; longer words are not remembered.
MEMO_WORDS, MEMO_LENGTH = 500_000, 64
#: Bytes of text that are encoded at once. A worker keeps the memory that it once took.
SLICE_BYTES = 2 << 20

PIECES = "piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, used int"
_ITEMS = "round_group long, sequence_id long, used int, members array<struct<sequence_id: long, shift: int>>"
#: Letters that are lower-cased one by one and have no decomposed form in a word of them.
_PLAIN = re.compile(r"[\x21-\x7e\xa1-\u012f\u0132-\u024f]+")


def _plain_split(definition: str) -> regex.Pattern | None:
    """The tokenizer's own pattern for parts of words, if it lower-cases and then finds those."""
    parts = json.loads(definition)
    steps = [n["type"] for n in (parts["normalizer"] or {}).get("normalizers", [])]
    split, *more = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    if steps == ["NFC", "Replace", "Lowercase"] and split.get("behavior") == "Removed" and split.get("invert") and [m["type"] for m in more] == ["ByteLevel"]:
        return regex.compile(split["pattern"]["Regex"])
    return None


def _byte_letters() -> dict[int, str]:
    """The printable letter by which byte-level vocabularies write each byte."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokenizer:
    """Ids of texts, from remembered ids of their words.

    Right for tokenizers that drop white space and never join what it separates. Words in
    Latin letters go to the vocabulary's merges directly, part by part; any others go
    through the whole tokenizer.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.memo, self.parts = Tokenizer.from_str(definition), {"": b""}, {}
        self.split, self.letters = _plain_split(definition), _byte_letters()
        self.merges = self.tokenizer.model

    def _part(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            written = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            found = self.parts[part] = array("I", [t.id for t in self.merges.tokenize(written)]).tobytes()
        return found

    def word(self, word: str) -> bytes:
        """The ids of one word."""
        if self.split and (word.isascii() and word.isprintable() or _PLAIN.fullmatch(word)) and "<|" not in word:
            return b"".join(map(self._part, self.split.findall(word.lower())))
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: CodedTexts) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's ids begin (with the end of the last)."""
        memo = self.memo
        if len(memo) > MEMO_WORDS:
            memo.clear()
            self.parts.clear()
        found = []
        for word in texts.words:
            ids = memo.get(word)
            if ids is None:
                ids = self.word(word)
                if len(word) <= MEMO_LENGTH:
                    memo[word] = ids
            found.append(ids)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        each = sizes[texts.codes]
        ends = np.cumsum(each)
        total = int(ends[-1]) if len(ends) else 0
        at = np.repeat(starts[texts.codes] - (ends - each), each) + np.arange(total)
        return np.frombuffer(b"".join(found), "<u4")[at], np.concatenate([[0], ends])[texts.bounds]


_TOKENIZERS: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """One per worker process, which serves several tasks."""
    key = zlib.crc32(definition.encode())
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = WordTokenizer(definition)
    return _TOKENIZERS[key]


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Bin and offset of each item, and the bins' fill: longest first, each where least room is left."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, []  # bit r of rooms: there are bins with room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(used)
            used.append(0)
        bins[item], offsets[item] = chosen, used[chosen]
        used[chosen] += length
        if room > length:
            by_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins, offsets, used


def _pack_partition(definition: str, capacity: int, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _tokenizer(definition), np.array([end_id], "<u4").tobytes()
        keys, owner, pieces, i = [], [], [], 0
        for batch in batches:
            keys.append(batch.column(0))
            for texts in coded_slices(batch.column(1), size=SLICE_BYTES):
                ids, bounds = tokenizer.encode(texts)
                for first, last in zip(bounds.tolist(), bounds[1:].tolist()):
                    own = ids[first:last].tobytes() + end
                    for piece, start in enumerate(range(0, len(own), 4 * capacity)):
                        part = own[start : start + 4 * capacity]
                        owner.append(i)
                        pieces.append((piece, start // 4, len(part) // 4, zlib.crc32(part)))
                    i += 1
        if not owner:
            return
        piece, start, length, crc = (np.array(x, np.int64) for x in zip(*pieces))
        bins, offsets, used = best_fit(length, capacity)
        first_id = TaskContext.get().partitionId() << 32
        key = pa.chunked_array(keys).take(pa.array(owner)).combine_chunks()
        key = key if isinstance(key, pa.Array) else pa.concat_arrays(key.chunks)
        columns = [key, pa.array(piece, pa.int32()), *map(pa.array, (start, length, crc, first_id + bins, offsets)), pa.array(np.array(used)[bins], pa.int32())]
        whole = pa.RecordBatch.from_arrays(columns, ["key", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "used"])
        for at in range(0, len(whole), 100_000):
            yield whole.slice(at, 100_000)

    return pack


def _merge_group(capacity: int):
    def merge(items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values("sequence_id", ignore_index=True)
        bins, offsets, used = best_fit(items.used.to_numpy(), capacity)
        members: list[list[dict]] = [[] for _ in used]
        heads = [0] * len(used)
        for inside, chosen, offset, own in zip(items.members, bins, offsets, items.sequence_id):
            members[chosen] += [{"sequence_id": m["sequence_id"], "shift": int(m["shift"] + offset)} for m in inside]
            if offset == 0:
                heads[chosen] = own
        return pd.DataFrame({"round_group": items.round_group.iloc[0], "sequence_id": heads, "used": used, "members": members})

    return merge


def pack_documents(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: key, piece, start, length, ids_crc32, sequence_id and offset.

    ``definition`` is a tokenizer's JSON text. Each document's ids end in ``end_id``; one of
    more than ``capacity`` ids is cut, and only its last piece may be shorter. A null or
    empty text is the end id alone. Repeated rows are packed as often as they come.
    """
    typed = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    pieces = typed.mapInArrow(_pack_partition(definition, capacity, end_id), f"key {typed.schema['key'].dataType.simpleString()}, {PIECES}")
    pieces = stored(pieces, "pieces")

    def carried(bins: DataFrame) -> DataFrame:
        """The emptiest sequences of each group that are not nearly full."""
        emptiest = F.row_number().over(Window.partitionBy("round_group").orderBy("used", "sequence_id"))
        return bins.where(F.col("used") < NEARLY_FULL * capacity).withColumn("place", emptiest).where(F.col("place") <= CARRIED).drop("place")

    alone = F.array(F.struct("sequence_id", F.lit(0).alias("shift")))
    items = carried(pieces.where("offset = 0").select(F.shiftright("sequence_id", 32).alias("round_group"), "sequence_id", "used", alone.alias("members")))
    groups, moves = (pieces.agg(F.max("sequence_id")).first()[0] or 0) // (1 << 32) + 1, []
    while groups > 1:
        groups = -(-groups // FAN_IN)
        merged = items.withColumn("round_group", F.expr(f"round_group div {FAN_IN}")).groupBy("round_group").applyInPandas(_merge_group(capacity), _ITEMS)
        merged = stored(merged, "sequences")
        items = carried(merged)
        done = merged if groups == 1 else merged.join(items.select("sequence_id"), "sequence_id", "left_anti")
        moves.append(done.select(F.col("sequence_id").alias("target"), F.explode("members").alias("m")).select("target", F.col("m.sequence_id").alias("sequence_id"), "m.shift"))
    placed = pieces.drop("used")
    if moves:
        moved = moves[0]
        for more in moves[1:]:
            moved = moved.unionByName(more)
        placed = placed.join(moved.where("target != sequence_id"), "sequence_id", "left").withColumns(
            {"sequence_id": F.coalesce("target", "sequence_id"), "offset": F.col("offset") + F.coalesce("shift", F.lit(0))}
        )
    return placed.select(F.col("key").alias(key), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
