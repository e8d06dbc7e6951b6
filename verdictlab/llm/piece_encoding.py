"""Sentencepiece BPE encoding and decoding, by merge rounds over whole batches of words.

The characters of all distinct words lie in one flat array of symbols. In each round every
word merges its best pair: the one whose joined piece has the highest score, the leftmost
first. Merged symbols close up, words without a pair leave, and the rounds end when no
word is left. Characters outside the vocabulary become tokens of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictlab.llm.chunks import chunked_slices, ragged

SPACE = "▁"
#: Numbers of characters begin here, above all piece ids; no pair has this rank or more.
CHARACTER, NO_RANK = 1 << 24, np.iinfo(np.int32).max
#: Bytes of distinct words that go through the merge rounds together.
BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class PieceVocabulary:
    """A BPE vocabulary with byte fallback, as arrays for lookups of whole batches.

    ``symbols`` number the characters that are pieces, ``pairs`` (sorted) the pairs of
    symbols that join to a piece, and ``joined`` and ``ranks`` give that piece and its rank.
    ``hasty`` pieces can join further at a rank no worse than their own.
    """

    characters: np.ndarray
    symbols: np.ndarray
    pairs: np.ndarray
    joined: np.ndarray
    ranks: np.ndarray
    hasty: np.ndarray
    byte_ids: np.ndarray
    piece_bytes: np.ndarray
    piece_bounds: np.ndarray


def _symbol(part: str, ids: dict[str, int]) -> int | None:
    return ids.get(part, CHARACTER + ord(part) if len(part) == 1 else None)


def vocabulary_of(pieces: list[str], scores: list[float], byte_ids: list[int], hidden: set[int]) -> PieceVocabulary:
    """The vocabulary of ``pieces`` and their scores, as ids number them.

    ``byte_ids`` are the ids of the bytes 0 to 255; ids in ``hidden`` never stand for text.
    """
    ids = {p: i for i, p in enumerate(pieces) if i not in hidden and i not in byte_ids}
    rank_of_score = {s: r for r, s in enumerate(sorted({scores[i] for i in ids.values()}, reverse=True))}
    ranks = {i: rank_of_score[scores[i]] for i in ids.values()}
    found, hasty = {}, np.zeros(len(pieces), bool)
    for piece, i in ids.items():
        for cut in range(1, len(piece)):
            left, right = _symbol(piece[:cut], ids), _symbol(piece[cut:], ids)
            if left is not None and right is not None:
                found[left << 32 | right] = i
                for part in (left, right):
                    if part < CHARACTER and ranks[i] <= ranks[part]:
                        hasty[part] = True
    pairs = np.array(sorted(found), np.int64)
    joined = np.array([found[p] for p in pairs.tolist()], np.int64)
    characters = sorted((ord(p), i) for p, i in ids.items() if len(p) == 1)
    written = [p.replace(SPACE, " ").encode() if i in ranks else b"" for i, p in enumerate(pieces)]
    for byte, i in enumerate(byte_ids):
        written[i] = bytes([byte])
    return PieceVocabulary(
        np.array([c for c, _ in characters], np.int64), np.array([i for _, i in characters], np.int64),
        pairs, joined, np.array([ranks[i] for i in joined.tolist()], np.int32), hasty, np.array(byte_ids, np.int64),
        np.frombuffer(b"".join(written), np.uint8), np.cumsum([0, *map(len, written)]),
    )


def read_vocabulary(model_file: str) -> PieceVocabulary:
    """The vocabulary of a sentencepiece BPE model that leaves texts as they are.

    Fails for models that rewrite texts, lack byte tokens, or have pieces with a space after
    another character: their texts can't be encoded word by word.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids]
    byte_ids = [i for i in ids if model.is_byte(i)]
    inner_space = any(SPACE in p.lstrip(SPACE) for p in pieces)
    if len(byte_ids) != 256 or inner_space or model.normalize(" ﬁ  Ａ ") != f"{SPACE * 2}ﬁ{SPACE * 2}Ａ{SPACE}":
        raise ValueError(f"{model_file} is not a plain BPE model with byte tokens")
    return vocabulary_of(pieces, [model.get_score(i) for i in ids], byte_ids, {i for i in ids if model.is_control(i) or model.is_unknown(i)})


def _join(left: np.ndarray, right: np.ndarray, vocabulary: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The piece of each pair of neighbours and its rank, ``NO_RANK`` where there is none."""
    if not len(vocabulary.pairs):
        return np.zeros_like(left), np.full(len(left), NO_RANK, np.int32)
    key = left << 32 | right
    at = np.minimum(np.searchsorted(vocabulary.pairs, key), len(vocabulary.pairs) - 1)
    return vocabulary.joined[at], np.where(vocabulary.pairs[at] == key, vocabulary.ranks[at], NO_RANK)


def _merge_rounds(symbols: np.ndarray, word: np.ndarray, vocabulary: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """All symbols after the last merge, with their words, in order."""
    done = []
    last = np.append(word[1:] != word[:-1], True)
    piece, rank = _join(symbols, np.append(symbols[1:], 0), vocabulary)
    rank[last] = NO_RANK
    while len(symbols):
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        sizes = np.diff(np.append(starts, len(word)))
        lowest = np.minimum.reduceat(rank, starts)
        going = np.repeat(lowest != NO_RANK, sizes)
        if not going.all():
            done.append((symbols[~going], word[~going]))
            symbols, word, piece, rank = symbols[going], word[going], piece[going], rank[going]
            sizes, lowest = sizes[lowest != NO_RANK], lowest[lowest != NO_RANK]
            if not len(symbols):
                break
        best = np.flatnonzero(rank == np.repeat(lowest, sizes))
        # Of overlapping pairs, every other one merges, from the left.
        opens = np.append(True, np.diff(best) != 1)
        run = np.maximum.accumulate(np.where(opens, np.arange(len(best)), 0))
        first = np.append(True, word[best[1:]] != word[best[:-1]])
        # A hasty piece may join on before the word's next pair is due, so it merges alone.
        alone = np.maximum.reduceat(vocabulary.hasty[piece[best]], np.flatnonzero(first))[np.cumsum(first) - 1]
        merge = best[np.where(alone, first, (np.arange(len(best)) - run) % 2 == 0)]
        symbols[merge] = piece[merge]
        stays = np.ones(len(symbols), bool)
        stays[merge + 1] = False
        at = merge - np.arange(len(merge))
        symbols, word, piece, rank = symbols[stays], word[stays], piece[stays], rank[stays]
        beside = np.zeros(len(symbols), bool)
        beside[at] = beside[np.maximum(at - 1, 0)] = True
        changed = np.flatnonzero(beside)
        after = np.minimum(changed + 1, len(symbols) - 1)
        piece[changed], rank[changed] = _join(symbols[changed], symbols[after], vocabulary)
        rank[changed[(after == changed) | (word[after] != word[changed])]] = NO_RANK
    if not done:
        return symbols, word
    symbols, word = (np.concatenate(parts) for parts in zip(*done))
    order = np.argsort(word, kind="stable")
    return symbols[order], word[order]


def _encode_block(words: pa.Array, vocabulary: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, and how many each has."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    characters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
    characters[characters == 32] = ord(SPACE)
    symbols = CHARACTER + characters
    if len(vocabulary.characters):
        at = np.minimum(np.searchsorted(vocabulary.characters, characters), len(vocabulary.characters) - 1)
        symbols = np.where(vocabulary.characters[at] == characters, vocabulary.symbols[at], symbols)
    symbols, word = _merge_rounds(symbols, np.repeat(np.arange(len(words)), lengths), vocabulary)
    unknown = np.flatnonzero(symbols >= CHARACTER)
    if len(unknown):
        codes = symbols[unknown] - CHARACTER
        spelt = codes.astype(np.uint32).tobytes().decode("utf-32-le").encode()
        sizes = np.ones(len(symbols), np.int64)
        sizes[unknown] += (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
        symbols, word = np.repeat(symbols, sizes), np.repeat(word, sizes)
        symbols[symbols >= CHARACTER] = vocabulary.byte_ids[np.frombuffer(spelt, np.uint8)]
    return symbols.astype(np.int32), np.bincount(word, minlength=len(words))


def encode_words(words: pa.Array, vocabulary: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each word (spaces written as such): ``ids[bounds[w]:bounds[w + 1]]``."""
    block = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False)) // BLOCK_BYTES
    cuts = np.unique([0, *np.flatnonzero(np.diff(block)) + 1, len(words)])
    done = [_encode_block(words.slice(a, b - a), vocabulary) for a, b in zip(cuts, cuts[1:])]
    ids, counts = (np.concatenate([np.zeros(0, np.int32), *parts]) for parts in (zip(*done) if done else ([], [])))
    return ids, np.append(0, np.cumsum(counts))


def decode_ids(ids: np.ndarray, bounds: np.ndarray, vocabulary: PieceVocabulary) -> pa.Array:
    """The text of each list ``ids[bounds[i]:bounds[i + 1]]``, without the space that encoding puts in front."""
    lengths = np.diff(vocabulary.piece_bounds)[ids]
    written = vocabulary.piece_bytes[ragged(vocabulary.piece_bounds[ids], lengths)].tobytes()
    ends = np.append(0, np.cumsum(lengths))[bounds].tolist()
    return pa.array([written[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(ends, ends[1:])], pa.string())


def encode(docs: DataFrame, key: str, vocabulary: PieceVocabulary, text: str = "text") -> DataFrame:
    """The ``key`` of each document with the token ``ids`` of its text, and the text ``decoded`` from them.

    Begin and end tokens are left out. Null and empty texts have no ids. Any number of
    rows may share a key.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in chunked_slices(batch.column(1)):
                ids, bounds = encode_words(texts.chunks, vocabulary)
                ids, bounds = texts.spread(ids, bounds[:-1], np.diff(bounds))
                columns = [pa.ListArray.from_arrays(bounds.astype(np.int32), ids), decode_ids(ids, bounds, vocabulary)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), *columns], ["key", "ids", "decoded"])
                done += len(texts)

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, ids array<int>, decoded string"
    return rows.mapInArrow(encoded, schema).withColumnRenamed("key", key)


def decode(ids: Column, vocabulary: PieceVocabulary) -> Column:
    """The text of an array of token ids, without the space that encoding puts in front; null for null.

    Control tokens give nothing. Bytes that aren't UTF-8 give replacement characters.
    """

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts = pc.fill_null(pc.list_value_length(batch), 0).to_numpy()
            texts = decode_ids(batch.flatten().to_numpy(), np.append(0, np.cumsum(counts)), vocabulary)
            yield pc.if_else(batch.is_valid(), texts, None)

    return decoded(ids)
