"""Exact substring deduplication using a distributed merge sort of suffixes.

1. Each task sorts the sampled suffixes of its texts and emits them as front-coded runs.
2. A loser tree merges each bucket's runs, producing that bucket's part of the suffix array and the
   longest common prefix (LCP) lengths of adjacent suffixes.
3. Two suffixes mark a repeat if their LCP plus the matching bytes before them cover a full window.

Comparisons use bytes rather than hashes, so the result is exact. Bucket skew is prevented in two
ways: identical blocks are marked and deduplicated in the first task that sees them together, and
the windows of an anchor that occurs in many distinct blocks are spread across all buckets.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count_distinct,
    desc,
    lit,
    struct,
    transform,
)

from quayside.llm.frames import releasing_shuffles, row_key, text_bytes, join_by_row_key
from quayside.llm.spans import byte_range, let, merge_spans, replace_spans
from quayside.llm.suffix_runs import (
    MAX_LENGTH,
    ORIGIN_STRUCT,
    SuffixEntry,
    RankedEntry,
    common_prefix,
    decode_run,
    encode_run,
    merge_runs,
)
from quayside.llm.suffix_sampling import anchor_length, iter_slabs, iter_suffixes
from quayside.llm.workers import prepare_workers
from quayside.runtime import ScratchSpace, write_aside

WINDOW_BYTES = 200
# The sort is planned from a 1-in-N sample of blocks. The plan affects load balance, not results.
_DOWNSAMPLE_FACTOR = 64
_MAX_SKEWED_ANCHORS = 1 << 20

# A message to a merge task holds either a sorted run or a span already known to be a duplicate.
_MESSAGE_DDL = "task long, run binary, key binary, start int, end int"
_MESSAGE_TYPE = pa.struct(
    {"task": pa.int64(), "run": pa.binary(), "key": pa.binary()}
    | {"start": pa.int32(), "end": pa.int32()}
)


@dataclass(frozen=True)
class SortSettings:
    """Per-task limits for the sort. Each suffix uses about 600 bytes of Python worker memory.

    A task partitions its suffixes into at most ``fan_out`` runs, keeping them long enough to
    compress well. With more buckets than that, runs are merged and repartitioned in several levels.
    """

    suffixes_per_task: int = 100_000
    fan_out: int = 8192


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_BYTES, settings: SortSettings = SortSettings()
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single text. Matches
    never cross documents. Adds ``removed``, the maximal removed byte ranges with ``start`` and
    ``end``; ``kept_bytes``, the exact remaining bytes; and ``kept_text``, which also drops any
    partially removed characters.

    Requires a ``doc_id`` column, which may contain nulls or duplicates. Nothing is removed from
    texts that are null, empty or shorter than the window. Long texts are not truncated. Duplicate
    rows match each other, and no copy is preferred. Empty input gives empty output.
    """
    joined_df = join_by_row_key(docs, find_repeats(docs, window, settings), sparse=True)
    joined_df = joined_df.withColumn("removed", coalesce("removed", array()))

    def remove_spans(data: Column, spans: Column) -> Column:
        return replace_spans(data, spans, lambda _: lit(""))

    def build_kept_text(data: Column) -> Column:
        aligned_spans = transform(
            "removed", lambda span: _align_to_char_boundaries(data, span)
        )
        return let(aligned_spans, lambda spans: remove_spans(data, spans)).cast(
            "string"
        )

    return joined_df.withColumns(
        {
            "kept_bytes": let(
                text_bytes(), lambda data: remove_spans(data, F.col("removed"))
            ),
            "kept_text": let(text_bytes(), build_kept_text),
        }
    )


def find_repeats(docs: DataFrame, window: int, settings: SortSettings) -> DataFrame:
    """Return a materialised table of ``key`` and ``removed`` ranges for documents with repeats."""
    if not 1 <= window <= MAX_LENGTH or settings.fan_out < 2:
        raise ValueError(
            f"The window must be 1 to {MAX_LENGTH} bytes and the fan-out at least 2."
        )
    spark = docs.sparkSession
    sc = prepare_workers(spark)
    texts = docs.select(row_key().alias("key"), text_bytes().alias("text"))
    with releasing_shuffles(spark):
        levels, skewed_anchors = _plan_sort(texts, window, settings)
        skewed_anchors_bc = sc.broadcast(skewed_anchors)
        first_level = levels[0]

        def build_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries = (
                entry
                for slab in iter_slabs(_iter_documents(batches), window)
                for entry in iter_suffixes(
                    slab, window, first_level.buckets, skewed_anchors_bc.value
                )
            )
            while sorted_entries := sorted(islice(entries, settings.suffixes_per_task)):
                yield first_level.send(sorted_entries, TaskContext.get().partitionId())
                sorted_entries.clear()

        def find_bucket_repeats(messages: pa.Table) -> pa.Table:
            repeats = RepeatedSpans()
            mark_repeats(_merge_message_runs(messages), window, repeats)
            return _forward_spans(
                messages,
                _to_record_batch([(0, None, *span) for span in repeats.spans()]),
            )

        # Sort within partitions so that task retries produce identical output.
        messages = texts.sortWithinPartitions("key").mapInArrow(
            build_runs, _MESSAGE_DDL
        )
        for level in levels[1:]:
            messages = level.relay(messages)
        spans = messages.groupBy("task").applyInArrow(find_bucket_repeats, _MESSAGE_DDL)
        removed = merge_spans(collect_list(struct("start", "end")))
        return write_aside(spans.groupBy("key").agg(removed.alias("removed")))


class RepeatedSpans:
    """Collects the duplicate spans found by one task."""

    def __init__(self) -> None:
        self._found: list[tuple[bytes, int, int]] = []

    def add(self, origin: bytes, bytes_before: int, bytes_after: int) -> None:
        """Record a duplicate span around the start position of a suffix."""
        _, key, position = ORIGIN_STRUCT.unpack(origin)
        self._found.append((key, position - bytes_before, position + bytes_after))

    def spans(self) -> list[list]:
        """Return ``[key, start, end]`` for each span, merging overlapping or adjacent spans."""
        merged: list[list] = []
        for key, start, end in sorted(self._found):
            if merged and merged[-1][0] == key and start <= merged[-1][2]:
                merged[-1][2] = max(merged[-1][2], end)
            else:
                merged.append([key, start, end])
        return merged


@dataclass(frozen=True)
class ShuffleLevel:
    """One shuffle, after which each task holds suffixes from only ``width`` adjacent buckets."""

    buckets: int
    width: int

    def send(
        self, sorted_entries: Iterable[SuffixEntry], sender_id: int
    ) -> pa.RecordBatch:
        """Partition sorted entries into one run per target task, deduplicating identical blocks."""
        runs: dict[int, list[SuffixEntry]] = defaultdict(list)
        repeats = RepeatedSpans()
        previous = (None, None, None)
        task_offset = sender_id % self.width
        for entry in sorted_entries:
            suffix, context, origin = entry
            if suffix == previous[0] and context == previous[1]:
                repeats.add(origin, len(context), len(suffix))
                repeats.add(previous[2], len(context), len(suffix))
            else:
                bucket = ORIGIN_STRUCT.unpack(origin)[0]
                runs[bucket - bucket % self.width + task_offset].append(
                    previous := entry
                )
        messages = [
            (task, encode_run(run), None, None, None) for task, run in runs.items()
        ]
        for key, start, end in repeats.spans():
            messages.append(
                (int.from_bytes(key, "big") % self.buckets, None, key, start, end)
            )
        return _to_record_batch(messages)

    def relay(self, messages: DataFrame) -> DataFrame:
        """Merge each task's runs from the previous level and repartition them for this level."""

        def merge(received: pa.Table) -> pa.Table:
            sorted_entries = (entry for _, entry in _merge_message_runs(received))
            return _forward_spans(
                received, self.send(sorted_entries, received["task"][0].as_py())
            )

        return messages.groupBy("task").applyInArrow(merge, _MESSAGE_DDL)


def mark_repeats(
    sorted_entries: Iterable[RankedEntry], window: int, repeats: RepeatedSpans
) -> None:
    """Add the duplicate windows around the entries of a suffix array to ``repeats``.

    Suffixes are merged into groups, longest LCP first, as in a bottom-up suffix tree traversal.
    Each group keeps its contexts sorted, so a context's longest match is always adjacent to it.
    """
    min_lcp = anchor_length(window)
    stack: list[tuple[int, list]] = []
    group: list = []
    for lcp, (_, context, origin) in sorted_entries:
        while stack and stack[-1][0] >= lcp:
            group = _merge_groups(*stack.pop(), group, window, repeats)
        if lcp >= min_lcp:
            stack.append((lcp, group))
        group = [(context, origin)]
    while stack:
        group = _merge_groups(*stack.pop(), group, window, repeats)


def _merge_groups(
    lcp: int, left: list, right: list, window: int, repeats: RepeatedSpans
) -> list:
    smaller, larger = sorted((left, right), key=len)
    for member in smaller:
        index = bisect(larger, member)
        for context, origin in larger[max(index - 1, 0) : index + 1]:
            context_lcp = common_prefix(member[0], context)
            if context_lcp + lcp >= window:
                repeats.add(member[1], context_lcp, lcp)
                repeats.add(origin, context_lcp, lcp)
        larger.insert(index, member)
    return larger


def _plan_sort(
    texts: DataFrame, window: int, settings: SortSettings
) -> tuple[list[ShuffleLevel], frozenset[int]]:
    """Return the shuffle levels and the skewed anchors, whose distinct blocks exceed half a bucket."""

    def sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in iter_slabs(_iter_documents(batches), window):
            is_sampled = slab.content_hash < np.uint64(2**64 // _DOWNSAMPLE_FACTOR)
            columns = (slab.anchor_hash[is_sampled], slab.content_hash[is_sampled])
            yield pa.record_batch(
                [col.view(np.int64) for col in columns], ["anchor", "block"]
            )

    spark = texts.sparkSession
    with ScratchSpace(spark) as scratch:
        blocks = scratch.table(
            texts.mapInArrow(sample_blocks, "anchor long, block long")
        )
        n_blocks = blocks.count()
        target_buckets = max(
            math.ceil(n_blocks * _DOWNSAMPLE_FACTOR / settings.suffixes_per_task),
            min(int(spark.conf.get("spark.sql.shuffle.partitions")), settings.fan_out),
        )
        depth = max(1, math.ceil(math.log(target_buckets, settings.fan_out)))
        fan_out = math.ceil(target_buckets ** (1 / depth))
        n_buckets = fan_out**depth
        counts_df = blocks.groupBy("anchor").agg(count_distinct("block").alias("n"))
        skewed_df = counts_df.filter(F.col("n") > max(1, n_blocks / n_buckets / 2))
        top_df = skewed_df.orderBy(desc("n"), "anchor").limit(
            min(2 * n_buckets, _MAX_SKEWED_ANCHORS)
        )
        anchors = frozenset(row.anchor % 2**64 for row in top_df.collect())
    return [
        ShuffleLevel(n_buckets, fan_out**height) for height in reversed(range(depth))
    ], anchors


def _iter_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, bytes]]:
    for batch in batches:
        yield from zip(batch["key"].to_pylist(), batch["text"].to_pylist())


def _merge_message_runs(messages: pa.Table) -> Iterator[RankedEntry]:
    return merge_runs(
        decode_run(run.as_buffer()) for run in messages["run"].drop_null()
    )


def _to_record_batch(messages: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(messages, _MESSAGE_TYPE))


def _forward_spans(received: pa.Table, output_batch: pa.RecordBatch) -> pa.Table:
    spans = received.filter(received["run"].is_null()).cast(output_batch.schema)
    return pa.Table.from_batches([*spans.to_batches(), output_batch])


def _align_to_char_boundaries(data: Column, span: Column) -> Column:
    def find_boundary(position: Column, direction: int) -> Column:
        candidates = array(*(position + direction * step for step in range(4)))
        continuation_range = lit(b"\x80"), lit(b"\xbf")
        return F.filter(
            candidates,
            lambda i: ~byte_range(data, i, i + 1).between(*continuation_range),
        )[0]

    return struct(
        find_boundary(span["start"], -1).alias("start"),
        find_boundary(span["end"], 1).alias("end"),
    )
