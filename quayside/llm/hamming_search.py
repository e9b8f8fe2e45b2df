"""Exact nearest neighbour search on binary codes using multi-index hashing (Norouzi et al., 2012).

Each code is split into m segments, with one hash table per segment. The tables are probed in turn
at radius 0, then at radius 1, and so on. A code not found after s probes differs from the query in
at least s bits, so a query terminates as soon as its k-th verified distance is below s.

Codes are hash-partitioned into shards and queries into blocks, both of bounded size. Every block is
searched against every shard, and the per-shard results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    get,
    length,
    lit,
    lpad,
    nanvl,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    unhex,
    when,
)

from quayside.llm.words import sizes_to_offsets
from quayside.llm.workers import prepare_workers

# Number of probes or candidates held in memory per batch.
_AT_ONCE = 1 << 19
_GROUP_KEYS = ("shard", "block", "width")
_NO_NEIGHBOUR = np.iinfo(np.int64).max


def binarize_vector(vector: Column) -> Column:
    """Encode a vector as one bit per element, set if positive. Null or empty vectors return null.

    The fraction of differing bits estimates the angle between two centred vectors.
    """

    def encode_byte(offset: Column) -> Column:
        elements = (nanvl(get(vector, offset + bit), lit(0.0)) for bit in range(8))
        value = sum(
            when(x > 0, 128 >> bit).otherwise(0) for bit, x in enumerate(elements)
        )
        return lpad(F.hex(value), 2, "0")

    offsets = sequence(lit(0), size(vector) - 1, lit(8))
    return when(
        size(vector) > 0, unhex(array_join(transform(offsets, encode_byte), ""))
    )


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = 10,
    skip_own_id: bool = False,
    shard_rows: int = 500_000,
    block_rows: int = 50_000,
) -> DataFrame:
    """Find the ``k`` nearest codes to each query by exact Hamming distance.

    Both inputs need an integer ``id`` and a binary ``code``; other columns are ignored. Returns
    ``query_id``, ``rank``, ``neighbour_id`` and ``distance``, with ties broken by lower id. Codes of
    different lengths are never compared, so a query may have fewer than k neighbours. Rows with a
    null id or a null or empty code are dropped, and the rest are deduplicated. The result is empty
    if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    context = prepare_workers(codes.sparkSession)
    codes = _filter_valid_codes(codes)
    queries = _filter_valid_codes(queries)
    min_splits = math.ceil(math.sqrt(context.defaultParallelism))
    n_shards = max(min_splits, math.ceil(codes.count() / shard_rows))
    n_blocks = max(min_splits, math.ceil(queries.count() / block_rows))

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_idx = neighbours = distances = np.empty(0, np.int64)
        if len(shard) and len(block):
            index = MultiIndex(shard["id"].to_numpy(), _as_matrix(shard["code"]), k + 1)
            exclude_ids = block["id"].to_numpy() if skip_own_id else None
            query_idx, neighbours, distances = index.search(
                _as_matrix(block["code"]), k, exclude_ids
            )
        columns = [
            block["id"].take(query_idx),
            block["code"].take(query_idx),
            neighbours,
            distances,
        ]
        return pa.table(columns, ["query_id", "code", "neighbour_id", "distance"])

    # Each shard/block pair is CPU-heavy for its size, so Spark must not coalesce small partitions.
    n_partitions = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    code_shards = _partition_and_replicate(
        codes, "shard", n_shards, "block", n_blocks
    ).repartition(n_partitions, *_GROUP_KEYS)
    query_blocks = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).repartition(n_partitions, *_GROUP_KEYS)
    candidates_df = (
        code_shards.groupBy(*_GROUP_KEYS)
        .cogroup(query_blocks.groupBy(*_GROUP_KEYS))
        .applyInArrow(
            search_shard, "query_id long, code binary, neighbour_id long, distance long"
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "code").orderBy("distance", "neighbour_id")
    )
    ranked_df = candidates_df.select(
        "query_id", rank.alias("rank"), "neighbour_id", "distance"
    )
    return ranked_df.filter(col("rank") <= k)


class MultiIndex:
    """Per-segment hash tables for one shard.

    Among identical codes, only the ``max_copies`` lowest ids are indexed, as the rest cannot affect
    the result.
    """

    def __init__(self, ids: np.ndarray, codes: np.ndarray, max_copies: int):
        order = np.lexsort((ids, *codes.T))
        is_redundant = np.zeros(len(ids), bool)
        is_redundant[order[max_copies:]] = (
            codes[order[max_copies:]] == codes[order[:-max_copies]]
        ).all(axis=1)
        id_order = np.argsort(ids, kind="stable")
        id_order = id_order[~is_redundant[id_order]]
        self._ids = ids[id_order]
        self._words = _as_words(codes[id_order])
        self._bits = codes.shape[1] * 8
        # Segments of about log2(n) bits give roughly one code per bucket.
        n_segments = math.ceil(self._bits / max(4, len(id_order).bit_length()))
        self._segments = np.array_split(np.arange(self._bits), n_segments)
        self._tables = []
        for segment, values in zip(
            self._segments, self._segment_values(codes[id_order])
        ):
            bucket_offsets = sizes_to_offsets(
                np.bincount(values, minlength=1 << len(segment))
            )
            self._tables.append((bucket_offsets, np.argsort(values, kind="stable")))

    def search(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and distance of each query's ``k`` nearest neighbours.

        If given, ``exclude_ids`` holds one id to skip per query.
        """
        n_codes = len(self._ids)
        words = _as_words(queries)
        values = self._segment_values(queries)
        # Rows are sorted by id, so the key distance * n_codes + row orders by distance, then id.
        top_k = np.full((len(queries), k), _NO_NEIGHBOUR)
        active = np.arange(len(queries))
        for probe in count():
            radius, segment = divmod(probe, len(self._segments))
            for query_idx, rows in self._candidates(
                segment, radius, active, values[segment]
            ):
                distances = np.bitwise_count(words[query_idx] ^ self._words[rows]).sum(
                    1, np.int64
                )
                keys = distances * n_codes + rows
                is_better = keys < top_k[query_idx, -1]
                if exclude_ids is not None:
                    is_better &= self._ids[rows] != exclude_ids[query_idx]
                _merge_top_k(top_k, query_idx[is_better], keys[is_better])
            active = active[top_k[active, -1] // n_codes > probe]
            if not len(active) or probe == self._bits:
                break
        query_idx, rank = np.nonzero(top_k != _NO_NEIGHBOUR)
        distances, rows = np.divmod(top_k[query_idx, rank], n_codes)
        return query_idx, self._ids[rows], distances

    def _candidates(
        self, segment: int, radius: int, active: np.ndarray, values: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, row) indices whose segments differ in exactly ``radius`` bits."""
        bucket_offsets, rows = self._tables[segment]
        masks = np.flatnonzero(
            np.bitwise_count(np.arange(len(bucket_offsets) - 1)) == radius
        )
        for query_batch in np.array_split(
            active, len(active) * len(masks) // _AT_ONCE + 1
        ):
            buckets = (values[query_batch, None] ^ masks).ravel()
            probe_offsets = sizes_to_offsets(
                bucket_offsets[buckets + 1] - bucket_offsets[buckets]
            )
            for start in range(0, probe_offsets[-1], _AT_ONCE):
                candidate_idx = np.arange(
                    start, min(start + _AT_ONCE, probe_offsets[-1])
                )
                probes = np.searchsorted(probe_offsets, candidate_idx, side="right") - 1
                positions = (
                    bucket_offsets[buckets[probes]]
                    + candidate_idx
                    - probe_offsets[probes]
                )
                yield query_batch[probes // len(masks)], rows[positions]

    def _segment_values(self, codes: np.ndarray) -> list[np.ndarray]:
        def get_bit(position: int) -> np.ndarray:
            return (codes[:, position // 8] >> position % 8 & 1).astype(np.int64)

        return [
            sum(
                get_bit(position) << shift
                for shift, position in enumerate(segment.tolist())
            )
            for segment in self._segments
        ]


def _merge_top_k(top_k: np.ndarray, query_idx: np.ndarray, keys: np.ndarray) -> None:
    """Merge new keys into the sorted rows of ``top_k`` in place, deduplicating per query."""
    k = top_k.shape[1]
    affected_queries = np.unique(query_idx)
    query_idx = np.concatenate([query_idx, np.repeat(affected_queries, k)])
    keys = np.concatenate([keys, top_k[affected_queries].ravel()])
    order = np.lexsort((keys, query_idx))
    query_idx, keys = query_idx[order], keys[order]
    is_new = (np.diff(query_idx, prepend=-1) != 0) | (np.diff(keys, prepend=0) != 0)
    query_idx, keys = query_idx[is_new], keys[is_new]
    rank = np.arange(len(keys)) - np.searchsorted(query_idx, query_idx)
    top_k[query_idx[rank < k], rank[rank < k]] = keys[rank < k]


def _filter_valid_codes(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("bigint(id) AS id", "code").filter(
        "id IS NOT NULL AND length(code) > 0"
    )


def _partition_and_replicate(
    rows: DataFrame, part: str, parts: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash each distinct row into one of ``parts`` buckets and replicate it ``n_replicas`` times."""
    return rows.distinct().select(
        col("id").alias("id"),
        col("code").alias("code"),
        length("code").alias("width"),
        pmod(F.hash("id", "code"), lit(parts)).alias(part),
        explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
    )


def _as_matrix(codes: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)


def _as_words(codes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8)))).view(
        np.uint64
    )
