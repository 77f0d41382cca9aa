"""Vectorized word splitting and hashing for a batch of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from blocktime.llm.arrays import mix64, owners, find_true_runs, to_bytes

# Words up to this many bytes are hashed in vectorized 8-byte steps; longer ones individually.
SHORT_WORD_BYTES = 64
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# Base of the polynomial rolling hash over word sequences: 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15
INVERSE_HASH_BASE = pow(HASH_BASE, -1, 2**64)


class Words:
    """Words split on ASCII whitespace (space and U+0009 to U+000D), indexed across the batch.

    ``data`` holds the texts' bytes, each followed by a space, and ``text_bounds`` their offsets.
    Word ``i`` is ``data[starts[i]:ends[i]]``, and ``bounds`` holds the texts' offsets in words.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = to_bytes(texts)
        self.data = np.insert(data, offsets[1:], ord(" "))
        self.text_bounds = offsets + np.arange(len(offsets))
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self.starts, self.ends = find_true_runs(self.in_word)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.text_of = owners(self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def positions(self) -> np.ndarray:
        """Zero-based index of each word within its text."""
        return np.arange(len(self)) - self.bounds[self.text_of]

    @cached_property
    def remaining(self) -> np.ndarray:
        """Number of words from each word to the end of its text, inclusive."""
        return self.counts[self.text_of] - self.positions

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * HASH_BASE
        pending = np.flatnonzero(lengths <= SHORT_WORD_BYTES)
        for offset in range(0, SHORT_WORD_BYTES, 8):
            bytes_left = lengths[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[bytes_left > 8]
        for i in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums of the hashes weighted by powers of the base, and the inverse powers."""
        powers, inverses = (
            np.cumprod(np.full(len(self), factor, np.uint64))
            for factor in (HASH_BASE, INVERSE_HASH_BASE)
        )
        return np.append(np.uint64(0), np.cumsum(self.hashes * powers)), inverses

    def ngrams(self, size: int) -> np.ndarray:
        """Hash the ``size``-word n-gram starting at each word, truncated at the end of its text."""
        prefix_sums, inverses = self._polynomial
        ends = np.arange(len(self)) + np.minimum(self.remaining, size)
        return mix64((prefix_sums[ends] - prefix_sums[:-1]) * inverses)


class WordWindows:
    """Sliding windows of ``size`` consecutive words within each text.

    ``at`` holds each window's start index. Identical windows in the same text share a group id,
    ``kind``, assigned in order of first occurrence.
    """

    def __init__(self, words: Words, size: int):
        self.at = np.flatnonzero(words.remaining >= size)
        self.hashes = words.ngrams(size)[self.at]
        group_keys = self.hashes + words.text_of[self.at].astype(np.uint64) * HASH_BASE
        self.kind = pa.array(group_keys).dictionary_encode().indices.to_numpy()

    @cached_property
    def leading(self) -> np.ndarray:
        """Index of the first window in each group."""
        return np.flatnonzero(np.diff(np.maximum.accumulate(self.kind), prepend=-1))
