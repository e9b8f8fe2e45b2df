"""Tests for license, secret and PII scans. All credentials and numbers here are synthetic."""

import hashlib
import random
import re
import string

import pytest

from quayside.llm import queries
from quayside.llm.license_rules import FAMILY, RULES, Rule
from quayside.llm.licenses import scan_licenses
from quayside.llm.pii import detect_pii
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    make_corpus_df,
    write_corpus,
    collect_sorted_records,
    load_sample_texts,
    generate_random_text,
)

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TRACKED_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
}
TRACKED_PHRASES["cc by nc"] = "cc-by-nc"


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def assert_reported_spans(row, spans, kinds):
    assert (
        row["base_sha256"] == hashlib.sha256(format_spans(spans).encode()).hexdigest()
    ), row["spans"]
    assert [row[f"n_{kind}"] for kind in kinds] == [
        [s[0] for s in spans].count(k) for k in kinds
    ]
    reported_spans = [
        span for span in row["spans"].split(",") if span.split(":")[0] in kinds
    ]
    assert ",".join(reported_spans) == format_spans(spans)


def test_license_report_finds_all_tracked_phrases(spark, tmp_path, data_dir):
    fragments = [
        "under the MIT",
        " License",
        "cc",
        " by",
        "-NC",
        "-sa",
        " Apache License, Version 2",
    ]
    fragments += [".0", " ", "\n", "é", "not licensed ", "_"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(n, fragments, 80) for n in range(60)),
        *load_sample_texts(data_dir),
    ]
    texts.append("CC BY-NC and " * 20_000)
    rows = collect_sorted_records(
        queries.license_report(spark, write_corpus(tmp_path, texts))
    )
    for text, row in zip(texts, rows, strict=True):
        words = WORD_PATTERN.findall((text or "").encode().lower().decode())
        matches = [
            (start, label)
            for start in range(len(words))
            for phrase, label in TRACKED_PHRASES.items()
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = {label for _, label in matches}
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert row["first_word"] == min(starts, default=None)
        assert row["last_word"] == max(starts, default=None)
        assert row["base_labels"] == ",".join(sorted(labels))
        assert labels <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_overlapping_license_detections_are_resolved(spark):
    cases = {
        "GNU Lesser General Public License, version 2.1": (["lgpl-2.1"], 0.9),
        "Licensed under the GNU General Public License.": (["gpl"], 0.7),
        "Licensed under CC BY-NC-SA 4.0": (["cc-by-nc-sa"], 0.9),
        "This is not licensed under the MIT license.": ([], 0.0),
        "Licensed under the Frobnitz terms": (["unknown"], 0.3),
        "SPDX-License-Identifier: BSD-3-Clause\nAll rights reserved.": (
            ["bsd-3-clause", "proprietary"],
            0.9,
        ),
        "Permission is hereby granted, free of\ncharge, to any person obtaining a copy": (
            ["mit"],
            1.0,
        ),
        "Er kam mit dem Apache und ging mit 0 Punkten.": ([], 0.0),
    }
    rows = collect_sorted_records(scan_licenses(make_corpus_df(spark, list(cases))))
    assert [(row["licenses"], row["license_score"]) for row in rows] == list(
        cases.values()
    )


def test_license_rule_ties_are_broken_by_rule_order(spark):
    rules = [
        Rule("first", "open terms"),
        Rule("second", "open terms?"),
        Rule("low", "open", FAMILY),
    ]
    assert column(
        scan_licenses(make_corpus_df(spark, ["open terms"]), rules), "licenses"
    ) == [["first"]]


def test_prefilter_and_overlap_sweep_match_brute_force(spark):
    assert len(RULES) > 200 and all(rule.keywords for rule in RULES)
    fragments = [
        f"{' '.join(t for t in r.signature.split() if t.isalnum())} " for r in RULES
    ]
    fragments += ["license ", "version 2 ", "licensed under the ", "gnu ", "not "] * 40
    texts = [generate_random_text(seed, fragments, 40) for seed in range(60)]
    for text, detections in zip(
        texts, column(scan_licenses(make_corpus_df(spark, texts)), "detections")
    ):
        normalized_text = f" {' '.join(WORD_PATTERN.findall(text))} "
        all_matches = sorted(
            (
                *(normalized_text.count(" ", 0, offset) for offset in match.span()),
                rank,
                rule.priority,
            )
            for rank, rule in enumerate(RULES)
            for match in re.finditer(rule.pattern.replace("++", "+"), normalized_text)
        )

        def is_suppressed(start, end, rank, priority):
            return any(
                (p > priority and s < end and start < e)
                or (
                    p == priority
                    and s <= start
                    and end <= e
                    and (s, -e, r) < (start, -end, rank)
                )
                for s, e, r, p in all_matches
            )

        expected = [
            (*match[:2], RULES[match[2]].signature, is_suppressed(*match))
            for match in all_matches
        ]
        assert [
            (d["start"], d["end"], d["signature"], d["suppressed"]) for d in detections
        ] == expected


def passes_luhn(value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def test_pii_report_finds_all_core_spans(spark, tmp_path, data_dir):
    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda phone: 9 <= sum(map(str.isdigit, phone)) <= 15,
        ),
    }
    fragments = [
        "a",
        "@",
        "b.c",
        ".",
        "_",
        "+",
        "+1 (20",
        ") ",
        "555-01",
        "255.",
        "256",
        "0007.",
        "1.",
    ]
    fragments += ["4111 1111 1111 1111", " ", "-", "é", "🙂", "\n", "x@y.z"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(n, fragments, 200) for n in range(80)),
        *load_sample_texts(data_dir),
    ]
    rows = collect_sorted_records(
        queries.pii_report(spark, write_corpus(tmp_path, texts))
    )
    for text, row in zip(texts, rows, strict=True):
        spans = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in detectors.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        assert_reported_spans(row, spans, list(detectors))


def test_pii_detection_validates_checksums_and_scores_by_context(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.8)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE88370400440532013000": [],
        "4111111111111111": [("card", 0.7)],
        "Visa 4111111111111111": [("card", 1.0)],
        "tracking 4111111111111111": [("card", 0.4)],
        "Visa 4111111111111112": [],
        "version 1.2.3.4": [("ip", 0.4)],
        "routing 123456780": [("us_routing", 0.5)],
        "123456780": [],
        "routing 123456789": [],
        "NHS 943 476 5919": [("uk_nhs", 0.5)],
        "DNI 12345678Z, no 12345678A": [("es_dni", 0.8)],
        "SSN 123-45-6789 and 000-45-6789": [("us_ssn", 0.7)],
        "call (202) 555-0142": [("local_phone", 0.6)],
        "call +1 (202) 555-0142": [("phone", 1.0)],
        "2001:db8::1 and 00:00:5e:00:53:af at 12:30:45": [("ipv6", 0.5), ("mac", 0.5)],
    }
    spans_per_doc = column(detect_pii(make_corpus_df(spark, list(cases))), "pii")
    assert (
        dict(
            zip(
                cases,
                ([(s["kind"], s["score"]) for s in spans] for spans in spans_per_doc),
            )
        )
        == cases
    )


def test_redaction_merges_overlaps_and_handles_very_long_texts(spark):
    cases = {
        None: "",
        "é🙂 ann@example.com, é 192.0.2.1é": "é🙂 [EMAIL], é [IP]é",
        "root@192.0.2.1!": "[EMAIL]!",
        "é a@b.example" * 20_000: "é [EMAIL]" * 20_000,
        "a" * 400_000 + " @": "a" * 400_000 + " @",
        "1 " * 200_000: "1 " * 200_000,
        "a@b" + ".c" * 200_000: "[EMAIL]",
    }
    assert column(detect_pii(make_corpus_df(spark, list(cases))), "redacted") == list(
        cases.values()
    )
