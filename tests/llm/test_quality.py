import re
from collections import Counter

import numpy as np
import pytest

from quayside.llm import queries
from quayside.llm.quality import (
    LabelingRule,
    expectation_maximisation,
    fit_label_model,
    score_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    write_corpus,
    generate_prose,
    collect_sorted_records,
    load_sample_texts,
    generate_random_text,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_signals_match_reference_counts(spark, tmp_path, data_dir):
    fragments = ["a ", "b ", "é", "\n", "\r\n", "<|", " ", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *load_sample_texts(data_dir),
        *(generate_random_text(n, fragments, 90) for n in range(50)),
    ]
    # Boundary cases: exactly 20% of the words repeat, then just over 20%.
    texts += [f"a b c d e {' '.join(map(str, range(n)))} a b c d e" for n in (40, 39)]
    texts.append(generate_prose(1, 60_000))
    rows = collect_sorted_records(
        queries.quality_report(spark, write_corpus(tmp_path, texts))
    )
    for text, row in zip((text or "" for text in texts), rows, strict=True):
        words, lines = WORD_PATTERN.findall(text), [
            line for line in text.split("\n") if WORD_PATTERN.search(line)
        ]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
        failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
        assert [*row.values()][1:7] == [
            len(words),
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            len(repeated_positions),
            failed,
        ]
        assert row["kept"] == (not failed and row["p_good"] >= 0.5)


def test_em_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    rules = [LabelingRule(f"rule_{n}", n >= 4, "true") for n in range(6)]
    p_vote_if_good = [0.01, 0.02, 0.3, 0.05, 0.9, 0.6]
    p_vote_if_bad = [0.6, 0.5, 0.35, 0.7, 0.2, 0.1]
    is_good = rng.random(50_000) < 0.7
    votes = rng.random((50_000, 6)) < np.where(
        is_good[:, None], p_vote_if_good, p_vote_if_bad
    )
    model = expectation_maximisation(
        rules, *np.unique(votes, axis=0, return_counts=True)
    )
    true_accuracies = [
        (is_good[votes[:, n]] == rule.says_good).mean() for n, rule in enumerate(rules)
    ]
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert list(model.accuracies().values()) == pytest.approx(true_accuracies, abs=0.03)


def test_predictions_match_held_out_labels(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    scored_df = queries.quality_report(spark, corpus_dir).filter("NOT base_failed")
    labelled_df = scored_df.join(
        queries.read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter((row.quality, row.kept) for row in labelled_df.collect())
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.03 * confusion_matrix[0, False]


def test_rejecting_a_document_requires_multiple_negative_votes(spark):
    # Synthetic defects: a repeated line in clean prose, all caps, and symbols after every word.
    repeated_line_text = "\n".join(
        line for n in range(6) for line in (generate_prose(900 + n, 60), "Oh no.")
    )
    low_quality_texts = [
        generate_prose(n, 80).upper().replace(" ", "!! ") for n in range(10)
    ]
    low_quality_texts += [generate_prose(n, 80).replace(" ", "### ") for n in range(10)]
    rows = collect_sorted_records(
        score_quality(
            make_corpus_df(
                spark,
                [
                    repeated_line_text,
                    *low_quality_texts,
                    *(generate_prose(n, 90) for n in range(200)),
                ],
            )
        )
    )
    assert "repeated_lines" in rows[0]["votes"]
    assert [row["p_good"] > 0.5 for row in rows] == [True] + [False] * 20 + [True] * 200


def test_clean_corpus_is_retained(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    good_labels_df = queries.read_table(spark, corpus_dir, "labels").filter(
        "quality = 1"
    )
    scored_df = score_quality(
        queries.read_table(spark, corpus_dir).join(good_labels_df, "doc_id", "semi")
    )
    predictions = [
        row.p_good >= 0.5
        for row in scored_df.filter("n_words >= 10").select("p_good").collect()
    ]
    assert sum(predictions) >= 0.99 * len(predictions)


def test_model_with_custom_rules_scores_another_corpus(spark):
    model = fit_label_model(
        make_corpus_df(spark, []), [LabelingRule("tiny", False, "n_words < 2")]
    )
    low_row, high_row = collect_sorted_records(
        score_quality(make_corpus_df(spark, [None, "two words"]), model)
    )
    assert (low_row["votes"], high_row["votes"]) == (["tiny"], [])
    assert low_row["p_good"] < 0.5 < high_row["p_good"]
