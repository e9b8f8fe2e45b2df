"""Tests for token counting and packing, using the tokenizers library as the reference."""

import json
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import queries
from quayside.llm.packing import (
    CachingEncoder,
    HarmonicPacker,
    Piece,
    assemble_sequences,
    pack_documents,
)
from quayside.llm.token_counts import TokenCounter, count_merges
from quayside.llm.words import ArrowLRUCache
from quayside.llm.workers import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    write_corpus,
    generate_prose,
    collect_sorted_records,
    load_sample_texts,
)
from tests.support import get_executed_plan

TEXT_FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　aZ1.'é́Σ🙂", "'s", "<|endoftext|>", " the"]
TEXTS_STRATEGY = st.lists(
    st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
    min_size=1,
    max_size=4,
)
LONG_TEXTS = [generate_prose(1, 50_000), "ab" * 30_000, " " * 20_000]


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def load(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    return tokenizer_json, Tokenizer.from_str(tokenizer_json)


def test_bpe_merges_by_lowest_rank_then_leftmost_position():
    assert count_merges([*"abc"], {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges([*"aaab"], {("a", "a"): 0, ("a", "b"): 1, ("aa", "ab"): 2}) == 3
    assert count_merges(["a"], {}) == 0


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def test_token_counts_match_reference_tokenizer(name):
    tokenizer_json, tokenizer = load(name)
    counter = TokenCounter(tokenizer_json)

    @settings(deadline=None, max_examples=400)
    @given(TEXTS_STRATEGY)
    def assert_matches_reference(texts):
        counts = counter.count([text.encode() for text in texts])
        assert counts.tolist() == [
            len(ids) for ids in reference_token_ids(tokenizer, texts)
        ]

    assert_matches_reference()


def test_unsupported_tokenizer_is_rejected():
    spec = json.loads(load(queries.COUNTING_TOKENIZER)[0])
    with pytest.raises(ValueError, match="byte-level"):
        CachingEncoder(json.dumps(spec))
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(json.dumps(spec))


def test_token_count_report_matches_reference_tokenizer(spark, tmp_path, data_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        *load_sample_texts(data_dir),
        *LONG_TEXTS,
        "a " * 2048,
        "a " * 2049,
    ]
    rows = collect_sorted_records(
        queries.token_count_report(spark, write_corpus(tmp_path, texts))
    )
    expected = reference_token_ids(load(queries.COUNTING_TOKENIZER)[1], texts)
    assert [[*row.values()][1:] for row in rows] == [
        [len((text or "").encode()), len(ids), len(ids) > 2048]
        for text, ids in zip(texts, expected)
    ]


def test_lru_cache_recomputes_evicted_words():
    cache = ArrowLRUCache(pa.int64(), max_bytes=5000)
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int64())

    for length in [*range(1000, 1030), 1000]:
        words = pa.array([b"b" * length, b"a"], pa.large_binary())
        assert cache.get(words, compute_lengths).to_pylist() == [length, 1]
    assert (cache_misses.count(b"a"), cache_misses.count(b"b" * 1000)) == (1, 2)


def test_per_word_encoding_matches_full_text_encoding():
    tokenizer_json, tokenizer = load(queries.PACKING_TOKENIZER)
    encoder = CachingEncoder(tokenizer_json)

    @settings(deadline=None, max_examples=400)
    @given(TEXTS_STRATEGY)
    def assert_matches_reference(texts):
        encoded = encoder.encode([text.encode() for text in texts])
        assert [ids.tolist() for ids in encoded] == reference_token_ids(
            tokenizer, texts
        )

    assert_matches_reference()


def test_size_class_closes_sequences_at_fixed_piece_count():
    packer = HarmonicPacker(capacity=120, classes=10)
    for length in (120, 58, 39, 60, 40, 38, 110, 70, 55):
        packer.add(Piece(length, length, 0, np.zeros(length)))
    lengths = [[len(piece.ids) for piece in pieces] for pieces in packer.take_closed()]
    assert lengths == [[120], [58, 60], [39, 40, 38], [110], [60, 55]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 700)), st.integers(1, 300), st.integers(2, 40))
def test_only_last_sequence_may_be_underfilled(lengths, capacity, num_classes):
    packer = HarmonicPacker(capacity, num_classes)
    for length in lengths:
        packer.add(Piece(None, length, 0, np.zeros(length)))
    packer.close_all()
    sequence_lengths = [
        sum(len(piece.ids) for piece in pieces) for pieces in packer.take_closed()
    ]
    assert sum(sequence_lengths) == sum(lengths) and all(
        0 < n_tokens <= capacity for n_tokens in sequence_lengths
    )
    assert all(
        (capacity - n_tokens) * num_classes <= capacity
        for n_tokens in sequence_lengths[:-1]
    )


def test_packed_pieces_cover_documents_and_fill_sequences(spark, tmp_path, data_dir):
    texts = [*EDGE_CASE_TEXTS, *load_sample_texts(data_dir), *LONG_TEXTS]
    report_df = queries.packing_report(spark, write_corpus(tmp_path, texts))
    assert "Exchange" not in get_executed_plan(report_df)
    expected = [
        [*ids, 1]
        for ids in reference_token_ids(load(queries.PACKING_TOKENIZER)[1], texts)
    ]
    pieces = report_df.collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda row: row.start):
        ids = np.array(expected[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (doc_offsets[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start :][: piece.length].tobytes()
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == dict(enumerate(map(len, expected)))
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) > 0.98 * 2048 * len(sequence_lengths)


def test_sequences_from_multiple_tasks_are_assembled_and_padded(spark):
    texts = [generate_prose(n, n) for n in range(60)]
    tokenizer_path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    pieces_df = pack_documents(
        make_corpus_df(spark, texts, [None, 1] * 30),
        tokenizer_path,
        50256,
        64,
        classes=4,
    )
    tokens = []
    for row in assemble_sequences(pieces_df, pad_id=99_999, capacity=64).collect():
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert len(ids) == (row.n_tokens if row.n_tokens.bit_count() == 1 else 64)
        assert set(ids[row.n_tokens :]) <= {99_999} and row.offsets[0] == 0
        tokens += ids[: row.n_tokens]
    expected = reference_token_ids(Tokenizer.from_file(tokenizer_path), texts)
    assert sorted(tokens) == sorted(
        token for ids in expected for token in [*ids, 50256]
    )
