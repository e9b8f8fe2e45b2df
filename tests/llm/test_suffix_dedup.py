import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries, suffix_runs
from quayside.llm.suffix_dedup import (
    ShuffleLevel,
    RepeatedSpans,
    SortSettings,
    mark_repeats,
    remove_repeated_passages,
)
from quayside.llm.suffix_runs import ORIGIN_STRUCT, decode_run, encode_run, merge_runs
from quayside.llm.suffix_sampling import iter_slabs, iter_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    make_corpus_df,
    write_corpus,
    generate_prose,
    collect_sorted_records,
    load_sample_texts,
)

SHORT_BYTES_STRATEGY = st.text("ab\0", max_size=12).map(str.encode)


def brute_force_duplicate_ranges(texts, window):
    """Return each text's merged duplicate ranges by counting every window across all texts."""
    counts = Counter(
        t[offset : offset + window]
        for t in texts
        for offset in range(len(t) - window + 1)
    )
    ranges_per_text = []
    for text in texts:
        ranges = []
        for offset in range(len(text) - window + 1):
            if counts[text[offset : offset + window]] > 1:
                start = (
                    ranges.pop()[0] if ranges and offset <= ranges[-1][1] else offset
                )
                ranges.append((start, offset + window))
        ranges_per_text.append(ranges)
    return ranges_per_text


def as_bytes(texts):
    return [(text or "").encode() for text in texts]


def as_runs(suffix_lists):
    origin = ORIGIN_STRUCT.pack(0, bytes(12), 0)
    return [
        sorted((suffix, context, origin) for suffix, context in pairs)
        for pairs in suffix_lists
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(SHORT_BYTES_STRATEGY, SHORT_BYTES_STRATEGY), min_size=1),
        max_size=9,
    )
)
def test_merging_front_coded_runs_yields_sorted_entries_with_lcp_lengths(suffix_lists):
    runs = as_runs(suffix_lists)
    sorted_entries = sorted(entry for run in runs for entry in run)
    suffixes = [b"", *(entry[0] for entry in sorted_entries)]
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert list(merge_runs(decode_run(encode_run(run)) for run in runs)) == [
        *zip(lcp_lengths, sorted_entries)
    ]


def test_merge_skips_known_common_prefixes(monkeypatch):
    suffix_lists = [
        [(b"x" * 150 + bytes([n, run]), b"") for n in range(100)] for run in range(8)
    ]
    encoded_runs = [encode_run(run) for run in as_runs(suffix_lists)]
    original_common_prefix = suffix_runs.common_prefix
    bytes_compared = []

    def common_prefix_spy(a, b, known_length):
        bytes_compared.append(original_common_prefix(a, b, known_length) - known_length)
        return known_length + bytes_compared[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    assert len(list(merge_runs(map(decode_run, encoded_runs)))) == 800
    assert sum(bytes_compared) <= 7 * 150 + 800


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", max_size=90), max_size=8),
    st.integers(1, 16),
    st.integers(1, 4),
)
def test_sampled_suffixes_find_all_repeats_regardless_of_hot_anchors(
    texts, window, modulus
):
    documents = [(bytes([n] * 12), text.encode()) for n, text in enumerate(texts)]
    entries = []
    for slab in iter_slabs(documents, window):
        hot_anchors = frozenset(
            anchor for anchor in slab.anchor_hash.tolist() if anchor % modulus == 1
        )
        entries += iter_suffixes(slab, window, 3, hot_anchors)
    repeats = RepeatedSpans()
    for message in ShuffleLevel(3, 1).send(sorted(entries), 0).to_pylist():
        if message["run"]:
            mark_repeats(decode_run(message["run"]), window, repeats)
        else:
            repeats.add(
                ORIGIN_STRUCT.pack(0, message["key"], 0),
                -message["start"],
                message["end"],
            )
    ranges_by_key = {
        k: [tuple(s[1:]) for s in spans]
        for k, spans in groupby(repeats.spans(), lambda s: s[0])
    }
    assert [
        ranges_by_key.get(key, []) for key, _ in documents
    ] == brute_force_duplicate_ranges(as_bytes(texts), window)


def test_repeated_passage_report_matches_brute_force(spark, tmp_path, data_dir):
    long_text = generate_prose(1, 30_000)
    passage = generate_prose(2, 100)
    texts = [
        *EDGE_CASE_TEXTS,
        *load_sample_texts(data_dir),
        long_text,
        f"<{long_text[65_400:65_700]}>",
        "a" * 201,
    ]
    texts += [
        f"1{passage[:200]}2",
        f"3{passage[:200]}4",
        f"5{passage[300:499]}6",
        "b" * 200,
    ]
    texts += [
        f"7{passage[300:499]}8",
        long_text[1000:1100],
        long_text[1100:1200],
        "xy" * 40_000,
    ]
    rows = collect_sorted_records(
        queries.repeated_passage_report(spark, write_corpus(tmp_path, texts))
    )
    encoded_texts = as_bytes(texts)
    for text, ranges, row in zip(
        encoded_texts,
        brute_force_duplicate_ranges(encoded_texts, 200),
        rows,
        strict=True,
    ):
        boundaries = [0, *(offset for pair in ranges for offset in pair), len(text)]
        deduplicated = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        digest = hashlib.sha256(deduplicated).hexdigest()
        assert [*row.values()][1:] == [
            len(text),
            len(text) - len(deduplicated),
            len(ranges),
            digest,
        ]


@pytest.mark.parametrize(
    "sort", [SortSettings(), SortSettings(suffixes_per_task=150, fan_out=4)]
)
def test_dedup_matches_brute_force_with_skew_and_multilevel_merge(spark, sort):
    rng = random.Random(4)
    shared_line = generate_prose(0, 12)
    texts = [
        f"{generate_prose(n, 20)} {shared_line[rng.randint(0, 25) : -rng.randint(1, 25)]} {generate_prose(n + 900, 9)}"
        for n in range(1, 900)
    ]
    texts += [generate_prose(5000, 30)] * 300
    removed_spans = column(
        remove_repeated_passages(make_corpus_df(spark, texts), 48, sort), "removed"
    )
    assert [
        [(s["start"], s["end"]) for s in spans] for spans in removed_spans
    ] == brute_force_duplicate_ranges(as_bytes(texts), 48)


def test_kept_text_drops_partial_utf8_characters(spark):
    # In UTF-8, é and © share their last byte, and é and è share their first byte.
    rows = collect_sorted_records(
        remove_repeated_passages(
            make_corpus_df(spark, ["aéshared!éz", "b©shared!èy"]), 8
        )
    )
    assert [row["kept_bytes"] for row in rows] == [b"a\xc3\xa9z", b"b\xc2\xa8y"]
    assert [row["kept_text"] for row in rows] == ["az", "by"]


def test_rows_with_null_or_duplicate_ids_get_separate_results(spark):
    texts = ["one shared part", "shared part two", "all alone here", "a repeated row"]
    docs_df = make_corpus_df(spark, [*texts, texts[-1]], [None, 1, 1, 2, 2])
    deduplicated_texts = column(remove_repeated_passages(docs_df, 8), "kept_text")
    assert sorted(deduplicated_texts) == ["", "", " two", "all alone here", "one "]
