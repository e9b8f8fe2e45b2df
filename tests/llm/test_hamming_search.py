import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from quayside.llm import hamming_search, queries
from quayside.llm.hamming_search import MultiIndex, find_nearest_codes, binarize_vector
from tests.support import rows

SCHEMA = "id long, code binary"


def brute_force_knn(codes, query_codes, k, exclude_self):
    neighbors = []
    for query_id, query in query_codes:
        ranked = sorted(
            (
                (
                    int.from_bytes(code, "big") ^ int.from_bytes(query, "big")
                ).bit_count(),
                code_id,
            )
            for code_id, code in codes
            if len(code) == len(query) and not (exclude_self and code_id == query_id)
        )
        neighbors += [
            (query_id, rank, code_id, distance)
            for rank, (distance, code_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(neighbors)


@pytest.mark.parametrize(
    ("size", "width", "k"), [(1, 1, 3), (900, 1, 7), (3000, 8, 10), (200, 21, 1)]
)
def test_index_search_is_exact_with_small_batch_size(monkeypatch, size, width, k):
    monkeypatch.setattr(hamming_search, "_AT_ONCE", 1000)
    rng = np.random.default_rng(size)
    ids = rng.permutation(size) - 5
    codes = rng.integers(0, 256, (size, width), np.uint8)
    codes[: size // 3] = codes[0]
    query_codes = np.concatenate(
        [codes[:2], ~codes[:1], rng.integers(0, 256, (20, width), np.uint8)]
    )
    actual = zip(
        *(array.tolist() for array in MultiIndex(ids, codes, k).search(query_codes, k))
    )
    id_code_pairs = list(zip(ids.tolist(), map(bytes, codes)))
    expected = brute_force_knn(
        id_code_pairs, enumerate(map(bytes, query_codes)), k, False
    )
    assert list(actual) == [
        (query_id, code_id, distance) for query_id, _, code_id, distance in expected
    ]


def test_nearest_embeddings_matches_brute_force(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet").to_pydict()
    sign_bits = np.packbits(np.array(table["embedding"]) > 0, axis=1)
    codes = list(zip(table["vec_id"], map(bytes, sign_bits)))
    expected = brute_force_knn(
        codes, [pair for pair in codes if pair[0] % 20 == 0], 10, True
    )
    assert rows(queries.nearest_embeddings(spark, str(data_dir / "sf0.1"))) == expected


def test_handles_edge_case_rows_across_multiple_shards(spark):
    valid_rows = [(n, bytes([n % 7, n % 3])) for n in range(90)] + [
        (100, b"a"),
        (101, b"b" * 500),
    ]
    input_rows = [*valid_rows, *valid_rows[:9], (None, b"ab"), (200, None), (201, b"")]
    codes = spark.createDataFrame(input_rows, SCHEMA).withColumns(
        {"shard": lit(1), "rank": lit("x")}
    )
    actual = find_nearest_codes(codes, codes, 6, shard_rows=20, block_rows=25)
    assert rows(actual) == brute_force_knn(valid_rows, valid_rows, 6, False)


def test_returns_no_rows_when_either_input_is_empty(spark):
    codes = spark.createDataFrame([(1, b"a")], SCHEMA)
    assert find_nearest_codes(codes, codes.limit(0)).isEmpty()
    assert find_nearest_codes(codes.limit(0), codes).isEmpty()


def test_binarize_vector_sets_bits_only_for_positive_elements(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.0, 0.0, 3.0], [], None]
    df = spark.createDataFrame(list(enumerate(vectors)), "id long, v array<float>")
    assert rows(df.select("id", binarize_vector(col("v")))) == [
        (0, b"\x84\x80"),
        (1, None),
        (2, None),
    ]
