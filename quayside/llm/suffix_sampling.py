"""Minimizer-based suffix sampling for finding every duplicate window in a corpus.

Each window is anchored at its minimum-hash substring (a minimizer; Roberts et al., 2004). The anchor
depends only on the window's content, so identical windows have it at the same offset and adjacent
windows usually share one. Sorting only the suffixes at anchors (about 1 in 85 for 200-byte windows)
is therefore enough to find every pair of identical windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from quayside.llm.suffix_runs import ORIGIN_STRUCT, SuffixEntry
from quayside.llm.words import combine_hashes, sizes_to_offsets

# Texts are hashed in slabs small enough to fit in the CPU cache.
_SLAB_BYTES = 1 << 16
_POSITION_MASK = np.uint64((1 << 20) - 1)


class Slab(NamedTuple):
    """Concatenated text chunks and their blocks (consecutive windows that share an anchor).

    Block ``i`` is ``data[start[i]:end[i]]``, with anchor offset ``anchor[i]`` and anchor hash
    ``anchor_hash[i]``. It belongs to document ``keys[i]``; adding ``shift[i]`` converts slab
    offsets to document offsets. Identical blocks have the same ``content_hash[i]``.
    """

    data: bytes
    keys: list[bytes]
    shift: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    end: np.ndarray
    anchor_hash: np.ndarray
    content_hash: np.ndarray


def anchor_length(window: int) -> int:
    """Return a power-of-two length that keeps anchors rare but small relative to the window."""
    return 1 << (max(1, min(32, window // 4)).bit_length() - 1)


def iter_slabs(documents: Iterable[tuple[bytes, bytes]], window: int) -> Iterator[Slab]:
    """Yield slabs from ``(key, text)`` pairs. Every window belongs to exactly one block."""
    chunks, size = [], 0
    for key, text in documents:
        for position in range(0, len(text) - window + 1, _SLAB_BYTES):
            chunks.append(
                (key, position, text[position : position + _SLAB_BYTES + window - 1])
            )
            size += len(chunks[-1][2])
            if size >= _SLAB_BYTES:
                yield _find_blocks(chunks, window)
                chunks, size = [], 0
    if chunks:
        yield _find_blocks(chunks, window)


def iter_suffixes(
    slab: Slab, window: int, n_buckets: int, skewed_anchors: frozenset[int]
) -> Iterator[SuffixEntry]:
    """Yield one entry per block, bucketed by anchor hash.

    Anchors in ``skewed_anchors`` occur in too many distinct blocks for one bucket. Their windows
    are emitted individually instead, bucketed by a hash of the full window.
    """
    data, reversed_data = slab.data, slab.data[::-1]
    size, pack = len(data), ORIGIN_STRUCT.pack
    columns = (slab.shift, slab.start, slab.anchor, slab.end, slab.anchor_hash)
    for key, shift, start, anchor, end, anchor_hash in zip(
        slab.keys, *(col.tolist() for col in columns)
    ):
        if anchor_hash in skewed_anchors:
            for pos in range(start, end - window + 1):
                content = data[pos : pos + window]
                yield content, b"", pack(
                    xxh3_64_intdigest(content) % n_buckets, key, pos + shift
                )
        else:
            context = reversed_data[size - anchor : size - start]
            yield data[anchor:end], context, pack(
                anchor_hash % n_buckets, key, anchor + shift
            )


def _find_blocks(chunks: list[tuple[bytes, int, bytes]], window: int) -> Slab:
    keys, positions, texts = zip(*chunks)
    data = b"".join(texts)
    bounds = sizes_to_offsets([len(text) for text in texts])
    length = anchor_length(window)
    hashes = _substring_hashes(data, length)
    anchors = _sliding_argmin(hashes, window - length + 1)
    for bound in bounds[1:-1].tolist():
        anchors[bound - window + 1 : bound] = -1
    block_bounds = np.concatenate(
        [[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [len(anchors)]]
    )
    within_chunk = anchors[block_bounds[:-1]] >= 0
    start = block_bounds[:-1][within_chunk]
    end = block_bounds[1:][within_chunk] + window - 1
    anchor = anchors[start]
    chunk_indices = np.searchsorted(bounds, start, side="right") - 1
    shift = (np.array(positions) - bounds[:-1])[chunk_indices]
    prefix_sums = np.cumsum(hashes)
    content_hash = combine_hashes(
        prefix_sums[end - length] - prefix_sums[start], hashes[start]
    )
    doc_keys = [keys[index] for index in chunk_indices.tolist()]
    return Slab(data, doc_keys, shift, start, anchor, end, hashes[anchor], content_hash)


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    width = min(length, 8)
    packed = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))
    hashes = combine_hashes(packed.astype(np.uint64), np.uint64(1))
    while width < length:
        hashes = combine_hashes(hashes[:-width], hashes[width:])
        width *= 2
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, comparing only the high bits."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _POSITION_MASK).view(np.int64)
