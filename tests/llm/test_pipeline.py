"""Pipeline tests on a synthetic corpus with one injected case per stage."""

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from quayside.llm import queries
from quayside.llm.workers import get_tokenizer_path
from tests.llm.support import (
    make_corpus_df,
    write_corpus,
    generate_prose,
    collect_sorted_records,
)

STAGES = dict(corpus_pipeline.STAGES)
CONFLICTING_COLUMNS = [
    "row",
    "edited",
    "removed",
    "pii",
    "p_good",
    "n_words",
    "key",
    "task",
    "start",
    "a.b",
]


def test_packed_tokens_reflect_every_stage(spark, tmp_path):
    clean_texts = [generate_prose(n, 150) for n in range(40)]
    passage = generate_prose(100, 60)
    cases = [
        (None, None),
        (generate_prose(101, 90).upper().replace(" ", "!! "), None),
        (clean_texts[0], None),
        (f"{clean_texts[1]} And one more.", None),
        (f"{generate_prose(102, 90)} ({passage})", f"{generate_prose(102, 90)} ()"),
        (f"[{passage}] {generate_prose(103, 90)}", f"[] {generate_prose(103, 90)}"),
        (passage, None),
        (
            f"{generate_prose(104, 90)} Write to ann@example.com",
            f"{generate_prose(104, 90)} Write to [EMAIL]",
        ),
        (generate_prose(105, 20_000), generate_prose(105, 20_000)),
    ]
    corpus_dir = write_corpus(
        tmp_path, [*clean_texts, *(input_text for input_text, _ in cases)]
    )
    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))
    expected = enumerate([*clean_texts, *(expected_text for _, expected_text in cases)])
    assert {ids[-1] for ids in tokens_by_doc.values()} == {queries.END_OF_DOCUMENT}
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == {doc_id: text for doc_id, text in expected if text}


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, name):
    assert STAGES[name](spark, make_corpus_df(spark, []), "").collect() == []


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_rules", [1, 1, None]),
        ("jaccard_join", [1, 2, 3, None]),
        ("suffix_dedup", [2, 3, None]),
        ("pii", [1, 1, 2, 3, None]),
    ],
)
def test_stage_preserves_columns_with_conflicting_names(spark, name, kept_ids):
    texts = [
        generate_prose(1, 80),
        generate_prose(1, 80),
        None,
        "",
        f"{generate_prose(2, 80)} ann@example.com",
    ]
    docs_df = make_corpus_df(spark, texts, [1, 1, 2, 3, None]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )
    result_df = STAGES[name](spark, docs_df, "")
    rows = collect_sorted_records(result_df)
    assert (
        result_df.dtypes == docs_df.dtypes
        and [row["doc_id"] for row in rows] == kept_ids
    )
    for row in rows:
        assert {row[col_name] for col_name in CONFLICTING_COLUMNS} == {"mine"}
        assert row["n_chars"] == (None if row["doc_id"] == 2 else len(row["text"]))


def test_packing_emits_end_token_for_null_and_empty_texts(spark):
    docs_df = make_corpus_df(spark, [None, "", ""], [None, 1, 1]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit(7))
    )
    rows = collect_sorted_records(STAGES["packing"](spark, docs_df, ""))
    assert [(row["doc_id"], row["token_ids"]) for row in rows] == [
        (doc_id, b"\x01\0\0\0") for doc_id in (1, 1, None)
    ]
