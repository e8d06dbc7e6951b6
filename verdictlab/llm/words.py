"""Words of a batch of texts as numbers, so that work on a word is done once per batch."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are coded at once.
SLICE_BYTES = 12 << 20


class CodedTexts:
    """Texts split at ASCII white space: ``words[codes[bounds[i]:bounds[i + 1]]]`` are those of text i.

    Null counts as empty. White space at the ends and empty texts give the word "", which
    callers give no weight.
    """

    def __init__(self, texts: pa.Array, lower: bool = False) -> None:
        texts = pc.fill_null(texts, "")
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        coded = split.flatten().dictionary_encode()
        self.dictionary: pa.Array = coded.dictionary
        self.codes = coded.indices.to_numpy()
        offsets = split.offsets.to_numpy()
        self.bounds = (offsets - offsets[0]).astype(np.int64)
        self.filled = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)

    @cached_property
    def words(self) -> list[str]:
        """The distinct words, as the codes number them."""
        return self.dictionary.to_pylist()

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum over each text's words of a value per distinct word."""
        total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values[self.codes])])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return self.sums(self.filled.astype(np.int64))


def coded_slices(texts: pa.Array, lower: bool = False, size: int = SLICE_BYTES) -> Iterator[CodedTexts]:
    """The texts in order, about ``size`` bytes at a time; ``lower`` lower-cases A to Z."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield CodedTexts(texts.slice(start, end - start), lower)
