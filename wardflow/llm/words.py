"""Tokenize and hash batches of text without creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from wardflow.llm.arrays import (
    to_binary_column,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Regular expression for SQL that matches the same words as `TokenizedTexts`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 40


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.text_offsets = flatten_bytes(texts)
        self._inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[:-1] & self._inside[1:]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def column(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        return to_binary_column(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        first_chunks = (
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = mix64(first_chunks + lengths.astype(np.uint64) * HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] + chunks)
            pending = pending[remaining_bytes > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def window_starts(self, ngram_size: int) -> np.ndarray:
        """Return the first word index of each n-gram that does not cross a text boundary."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - ngram_size + 1, 0)
        )

    def passages(self, first: np.ndarray, last: np.ndarray):
        """Yield the bytes of each span from word index ``first`` to ``last``, inclusive."""
        data = self.data.tobytes()
        return (
            data[start:end]
            for start, end in zip(self.starts[first].tolist(), self.ends[last].tolist())
        )


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` words, including those that cross text boundaries."""
    count = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = word_hashes[:count].copy()
    for offset in range(1, ngram_size):
        hashes *= HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + count]
    return mix64(hashes)
