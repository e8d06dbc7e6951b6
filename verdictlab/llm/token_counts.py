"""Token counts under a unigram vocabulary, with forward scores shared along a trie.

The number of tokens of a word is that of its likeliest split into vocabulary pieces.
Distinct words, in sorted order, are the depth-first walk of their trie: the path to a
word's node is its beginning, and the forward score of each node on it is computed once,
however many words share it. The counts at the words' ends are remembered and summed by
document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from verdictlab.llm.words import coded_slices

#: Distinct words that a task remembers between texts; longer words are not remembered.
MEMO_WORDS, MEMO_LENGTH = 500_000, 64
#: Extra log loss of each byte that stands for a character outside the vocabulary.
BYTE_LOSS = 10.0
WORD_START = "▁"


@dataclass(frozen=True)
class UnigramVocabulary:
    """Log probabilities of the pieces, and that of one byte of any other character."""

    pieces: dict[str, float]
    byte: float


def zipf_vocabulary(pieces: Iterable[str]) -> UnigramVocabulary:
    """Log probabilities by Zipf's law for pieces listed from the commonest."""
    pieces = list(pieces)
    total = math.log(sum(1 / (rank + 1) for rank in range(len(pieces)))) if pieces else 0.0
    scores = {piece: -math.log(rank + 1) - total for rank, piece in enumerate(pieces)}
    return UnigramVocabulary(scores, min(scores.values(), default=0.0) - BYTE_LOSS)


def read_vocabulary(model_file: str) -> UnigramVocabulary:
    """The ordinary pieces of a sentencepiece model, in the order of their ids."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return zipf_vocabulary(model.id_to_piece(i) for i in range(model.get_piece_size()) if not special(i))


def count_pieces(words: Iterable[str], vocabulary: UnigramVocabulary) -> Iterator[tuple[str, int]]:
    """Each distinct word with its number of tokens, in sorted order."""
    pieces, longest = vocabulary.pieces, max(map(len, vocabulary.pieces), default=1)
    before = ""
    path = [(0.0, 0)]  # for each beginning of the word: best log probability, tokens
    for word in sorted(set(words)):
        shared = 0
        for a, b in zip(before, word):
            if a != b:
                break
            shared += 1
        del path[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "surrogatepass"))
            score, tokens = path[end - 1]
            best, count = score + size * vocabulary.byte, tokens + size
            for start in range(max(0, end - longest), end):
                found = pieces.get(word[start:end])
                if found is not None and path[start][0] + found > best:
                    best, count = path[start][0] + found, path[start][1] + 1
            path.append((best, count))
        before = word
        yield word, path[-1][1]


def token_counts(text: Column, vocabulary: UnigramVocabulary) -> Column:
    """Struct of ``n_words`` and ``n_tokens``; both are 0 for a null, empty or blank text."""

    @F.pandas_udf("n_words long, n_tokens long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memo: dict[str, int] = {}
        for batch in batches:
            parts = [pd.DataFrame({"n_words": [], "n_tokens": []}, dtype="int64")]
            for texts in coded_slices(pa.array(batch, pa.string())):
                if len(memo) > MEMO_WORDS:
                    memo.clear()
                new = dict(count_pieces((WORD_START + w for w in texts.words if w and w not in memo), vocabulary))
                known = [memo[w] if w in memo else new.get(WORD_START + w, 0) for w in texts.words]
                memo.update((w[1:], n) for w, n in new.items() if len(w) <= MEMO_LENGTH)
                parts.append(pd.DataFrame({"n_words": texts.counts(), "n_tokens": texts.sums(np.array(known, np.int64))}))
            yield pd.concat(parts, ignore_index=True)

    return count(text)
