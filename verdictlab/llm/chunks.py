"""Texts cut before their spaces, so that work on a recurring chunk is done once per batch.

A chunk begins at a text's start or at a space that follows a character other than white
space. Tokenizers whose tokens hold a space at their start only never join two chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are cut at once.
SLICE_BYTES = 4 << 20
#: Unicode white space, and the letter by which vocabularies write a space.
_SPACES = [*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x2581, 0x3000]
#: White space in UTF-8, as numbers of one, two and three bytes.
_SPACE_CODES = [np.array([int.from_bytes(s) for s in (chr(c).encode() for c in _SPACES) if len(s) == size]) for size in (1, 2, 3)]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers starts[i] to starts[i] + lengths[i] - 1 of every i, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class ChunkedTexts:
    """Texts as ``chunks[codes[bounds[i]:bounds[i + 1]]]``; each text that isn't empty gets a space in front."""

    def __init__(self, texts: pa.Array) -> None:
        texts = pc.fill_null(texts.cast(pa.string()), "")
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
        _, offsets, data = pa.concat_arrays([spaced]).buffers()
        ends = np.frombuffer(offsets, np.int32)[: len(texts) + 1]
        self.bytes = np.frombuffer(data, np.uint8)[: ends[-1]] if data else np.zeros(0, np.uint8)
        spaces = np.flatnonzero(self.bytes == 32)
        spaces = spaces[spaces > 0]
        before = np.zeros(len(spaces), np.int64)
        after_space = np.zeros(len(spaces), bool)
        for back, codes in enumerate(_SPACE_CODES, 1):
            before += np.where(spaces >= back, self.bytes[spaces - back].astype(np.int64) << 8 * (back - 1), 0)
            after_space |= np.isin(before, codes)
        begins = np.zeros(len(self.bytes) + 1, bool)
        begins[spaces[~after_space]] = begins[ends] = True
        cuts = np.flatnonzero(begins).astype(np.int32)
        self.starts = cuts[:-1].astype(np.int64)
        coded = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data or pa.py_buffer(b"")).dictionary_encode()
        self.chunks: pa.Array = coded.dictionary
        self.codes = coded.indices.to_numpy()
        #: Each text's first chunk, with the end of the last, and its first byte likewise.
        self.bounds, self.text_bytes = np.searchsorted(cuts, ends), ends.astype(np.int64)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def spread(self, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of all chunks in the order of the texts, and where each text's begin.

        The distinct chunk c has ``lengths[c]`` values, from ``values[starts[c]]`` on.
        """
        lengths = lengths[self.codes]
        ends = np.append(0, np.cumsum(lengths))
        return values[ragged(starts[self.codes], lengths)], ends[self.bounds]


def chunked_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[ChunkedTexts]:
    """The texts in order, about ``size`` bytes at a time."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield ChunkedTexts(texts.slice(start, end - start))
