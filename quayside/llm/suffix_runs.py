"""Front coding and longest-common-prefix (LCP) aware merging of sorted suffix runs.

The merge avoids redundant byte comparisons with the loser tree from Bingmann, Eberle and Sanders,
"Engineering parallel string sorting" (2017). The exchange format follows Bingmann, Sanders and
Schimek, "Communication-efficient string sorting" (2020).
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard

from quayside.llm.frames import ROW_KEY_BYTES

# (truncated suffix, preceding bytes in reverse order, origin packed with ORIGIN_STRUCT)
SuffixEntry = tuple[bytes, bytes, bytes]
# (LCP length with the previous suffix, entry)
RankedEntry = tuple[int, SuffixEntry]
# A suffix's target bucket, document key and byte offset within the document.
ORIGIN_STRUCT = struct.Struct(f"<I{ROW_KEY_BYTES}si")

_COUNT_STRUCT = struct.Struct("<I")
_LENGTH_DTYPE = np.dtype("<u2")
MAX_LENGTH = np.iinfo(_LENGTH_DTYPE).max


def common_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Return the LCP length of two byte strings, assuming their first ``start`` bytes match."""
    if a[start : start + 1] != b[start : start + 1]:
        return start
    end = min(len(a), len(b))
    diff_bits = int.from_bytes(a[start:end], "big") ^ int.from_bytes(
        b[start:end], "big"
    )
    return end - (diff_bits.bit_length() + 7) // 8


def encode_run(entries: Sequence[SuffixEntry]) -> bytes:
    """Serialise sorted entries, omitting the prefix each suffix shares with the previous one."""
    lengths, parts, previous = [], [], b""
    for suffix, context, _ in entries:
        lcp = common_prefix(previous, suffix)
        lengths.append((lcp, len(context), len(suffix) - lcp))
        # Store the context in forward order so it compresses well with the suffixes.
        parts += (context[::-1], suffix[lcp:])
        previous = suffix
    columns = np.array(lengths, _LENGTH_DTYPE).view(np.uint8).T.tobytes()
    origins = np.frombuffer(b"".join(entry[2] for entry in entries), np.uint8)
    header = zstandard.compress(
        columns + origins.reshape(-1, ORIGIN_STRUCT.size).T.tobytes(), 1
    )
    return (
        _COUNT_STRUCT.pack(len(header))
        + header
        + zstandard.compress(b"".join(parts), 1)
    )


def decode_run(run: bytes) -> Iterator[RankedEntry]:
    """Yield the entries of an encoded run with their stored LCP lengths."""
    header_end = _COUNT_STRUCT.size + _COUNT_STRUCT.unpack_from(run)[0]
    header = np.frombuffer(
        zstandard.decompress(run[_COUNT_STRUCT.size : header_end]), np.uint8
    )
    record_struct = struct.Struct(f"<3H{ORIGIN_STRUCT.size}s")
    records = record_struct.iter_unpack(
        header.reshape(record_struct.size, -1).T.tobytes()
    )
    payload = zstandard.decompress(run[header_end:])
    suffix = b""
    end = 0
    for lcp, context_len, tail_len, origin in records:
        start = end
        context_end = end + context_len
        end = end + context_len + tail_len
        suffix = suffix[:lcp] + payload[context_end:end]
        yield lcp, (suffix, payload[start:context_end][::-1], origin)


def merge_runs(runs: Iterable[Iterator[RankedEntry]]) -> Iterator[RankedEntry]:
    """Perform a k-way merge of runs sorted by suffix and context.

    Each tree node stores the loser of its last comparison and that loser's LCP with the winner. A
    new entry and the losers on its path to the root all have LCPs relative to the last emitted
    suffix. The longer LCP therefore wins without a byte comparison; bytes are compared only on a
    tie, starting after the common prefix.
    """
    runs = list(runs)
    n_runs = len(runs)
    heads: list[SuffixEntry | None] = [None] * n_runs
    losers: list[int | None] = [None] * n_runs
    loser_lcps = [0] * n_runs

    def advance(run: int) -> tuple[int, int]:
        lcp, heads[run] = next(runs[run], (-1, None))
        node = (n_runs + run) >> 1
        while node:
            other_run = losers[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if loser_lcps[node] > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    loser_lcps[node],
                )
            elif loser_lcps[node] == lcp >= 0:
                current, other = heads[run], heads[other_run]
                pos = loser_lcps[node] = common_prefix(current[0], other[0], lcp)
                if (other[0][pos : pos + 1], other[1]) < (
                    current[0][pos : pos + 1],
                    current[1],
                ):
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    winner, lcp = 0, -1
    for run_index in range(n_runs):
        winner, lcp = advance(run_index)
    while lcp >= 0:
        yield lcp, heads[winner]
        winner, lcp = advance(winner)
