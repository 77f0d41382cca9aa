"""Word-level encoding cache that lets a task encode each distinct word only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blocktime.llm import arrays

# Larger than the slice size used elsewhere, to amortize the per-call cost of cache lookups.
SLICE_BYTES = 4 * 2**20
# The cache is cleared once its words exceed this size.
CACHE_BYTES = 12 * 2**20
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def ends_in_non_whitespace(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return whether the character before each byte offset is definitely not whitespace."""
    last_byte = data[ends - 1]
    prev_byte = data[np.maximum(ends - 2, 0)]
    return (last_byte > 0x20) & ~(
        (last_byte >= 0x80) & np.isin(prev_byte, MULTIBYTE_SPACE_BYTES)
    )


class WordCache:
    """Caches token ids per word, splitting texts before each space that follows non-whitespace.

    No token may span such a boundary. ``encode_words`` maps an array of words to a list array of
    their token ids.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]):
        self._encode_words = encode_words
        self._clear()

    def _clear(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache index and the texts' word offsets, encoding any cache misses."""
        data, offsets = arrays.to_bytes(texts)
        spaces = np.flatnonzero(data == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[ends_in_non_whitespace(data, spaces)]] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary(data, boundaries).view(pa.string()).dictionary_encode()

        if self._words.nbytes > CACHE_BYTES:
            self._clear()
        dict_idx = pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words.dictionary), -1, np.int32)
        cache_idx[dict_idx[dict_idx >= 0]] = np.flatnonzero(dict_idx >= 0)
        misses = words.dictionary.filter(cache_idx < 0)
        if len(misses):
            cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, misses])
            self._ids = pa.concat_arrays([self._ids, self._encode_words(misses)])
        return cache_idx[words.indices.to_numpy()], np.searchsorted(boundaries, offsets)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        cache_idx, offsets = self._look_up(texts)
        return arrays.row_sums(arrays.list_lengths(self._ids)[cache_idx], offsets)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        cache_idx, offsets = self._look_up(texts)
        ids = self._ids.take(cache_idx)
        return arrays.to_lists(ids.values, ids.offsets.to_numpy()[offsets])
