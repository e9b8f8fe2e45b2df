"""Word splitting, hashing and caching, so expensive work runs once per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

ASCII_SPACES = b" \t\n\v\f\r"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_MARKER_BYTES = b"\x80\x81\x9a\xc2"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordIndex(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    Text ``t`` consists of ``distinct[i]`` for ``i`` in ``index[bounds[t]:bounds[t + 1]]``.
    """

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray


def split_words(texts: Sequence[bytes], separators: bytes = ASCII_SPACES) -> WordIndex:
    """Split UTF-8 texts before each separator that follows a non-whitespace character.

    The split is lossless: each word keeps its leading whitespace. Word-based tokenizers never
    merge across these boundaries, so tokenizing a text is equivalent to tokenizing its words.
    """
    content = b"".join(texts)
    data = np.frombuffer(content, np.uint8)
    text_starts = sizes_to_offsets([len(text) for text in texts])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _is_in(data[1:], separators) & ~_is_in(data[:-1], ASCII_SPACES)
    is_boundary[2:-1] &= ~(
        _is_in(data[:-2], _UNICODE_SPACE_MARKER_BYTES) & (data[1:-1] >= 0x80)
    )
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    bounds = np.searchsorted(offsets, text_starts)
    return WordIndex(words.dictionary, words.indices.to_numpy(), bounds)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive 64-bit hashes."""
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    mixed *= _HASH_MULTIPLIER
    return mixed


def window_hashes(words: Sequence[bytes], width: int) -> np.ndarray:
    """Return a 64-bit hash per n-gram of ``width`` words, or an empty array for shorter input."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = word_hashes
    for shift in range(1, width):
        hashes = combine_hashes(hashes[:-1], word_hashes[shift:])
    return hashes


class ArrowLRUCache:
    """Size-bounded cache of per-word results, backed by Arrow arrays.

    When the cache is full, the least recently used half is evicted.
    """

    def __init__(self, result_type: pa.DataType, max_bytes: int = 20 << 20):
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._results = pa.array([], result_type)
        self._idle_calls = np.zeros(0, np.int32)

    def get(
        self, words: pa.Array, compute: Callable[[list[bytes]], pa.Array]
    ) -> pa.Array:
        """Return results for ``words``, which must be distinct, calling ``compute`` on cache misses."""
        if self._words.nbytes + self._results.nbytes > self._max_bytes:
            mru_indices = np.argsort(self._idle_calls, kind="stable")[
                : len(self._words) // 2
            ]
            self._words, self._results = self._words.take(
                mru_indices
            ), self._results.take(mru_indices)
            self._idle_calls = self._idle_calls[mru_indices]
        query_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._results = pa.concat_arrays([self._results, compute(misses.to_pylist())])
        self._words = pa.concat_arrays([self._words, misses])
        self._idle_calls = np.pad(self._idle_calls + 1, (0, len(misses)))
        self._idle_calls[cache_indices] = 0
        return self._results.take(cache_indices)


def _is_in(data: np.ndarray, members: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == member for member in members])
