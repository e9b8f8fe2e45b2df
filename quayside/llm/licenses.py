"""License statements: ordered signature rules behind a keyword prefilter.

One pass over a text's words finds the keywords it has. Only rules whose keywords are all there are
run, which for most texts is none. Built-in functions do all the work, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    coalesce,
    concat,
    exists,
    flatten,
    forall,
    greatest,
    lit,
    lower,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from quayside.llm.frames import sanitized_text, with_struct_fields
from quayside.llm.license_rules import RULES, Rule
from quayside.llm.spans import nested_literal, find_all, let, array_or_empty

# All of ASCII but digits and lower-case letters.
_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_FIELDS = (
    "rank int, label string, signature string, priority int, confidence double, "
    "pattern string, keywords array<string>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, all ``detections``, the sorted distinct ``licenses`` and ``license_score``.

    A detection has the ``start`` and ``end`` of its words (from 0, end exclusive), its rule's
    ``label``, ``signature``, ``priority`` and ``confidence``, and whether it is ``suppressed``: by
    a detection of higher priority that overlaps it, or by one of equal priority that contains it.
    In a tie, the earlier rule stays. Licenses and score, the greatest confidence or else 0, come
    from the detections that stay.

    Rows are treated one by one, so repeated rows get the same result and an empty table stays
    empty. A null or empty text has no words and no detections. Long texts are read whole.
    """
    table = [
        {
            **asdict(rule),
            "rank": rank,
            "pattern": rule.pattern,
            "keywords": rule.keywords,
        }
        for rank, rule in enumerate(rules)
    ]
    keywords = nested_literal(
        sorted({word for rule in rules for word in rule.keywords}), "array<string>"
    )

    def gated(present: Column) -> Column:
        return F.filter(
            nested_literal(table, f"array<struct<{_RULE_FIELDS}>>"),
            lambda rule: forall(
                rule["keywords"], lambda word: array_contains(present, word)
            ),
        )

    def scan(words: Column) -> Column:
        active = let(array_intersect(words, keywords), gated)
        found = let(
            active,
            lambda some: array_or_empty(size(some) > 0, _detect_licenses(words, some)),
        )
        return let(found, lambda detections: _summarize_detections(words, detections))

    words = array_remove(split(lower(sanitized_text()), _WORD_SEPARATOR_PATTERN), "")
    return with_struct_fields(docs, let(words, scan))


def _detect_licenses(words: Column, rules: Column) -> Column:
    def matches(line: Column, rule: Column) -> Column:
        names = ("rank", "priority", "label", "signature", "confidence")
        about = [rule[name].alias(name) for name in names]
        return transform(
            find_all(line, rule["pattern"], _count_spaces),
            lambda span: struct(
                span["start"].alias("start"), span["end"].alias("end"), *about
            ),
        )

    found = let(
        concat(lit(" "), array_join(words, " "), lit(" ")),
        lambda line: flatten(transform(rules, lambda rule: matches(line, rule))),
    )
    return let(
        sort_array(found), lambda ordered: _resolve_overlaps(ordered, size(rules))
    )


def _resolve_overlaps(ordered: Column, n_rules: Column) -> Column:
    """Mark the suppressed among detections ordered by start.

    A rule starts at most once per word, so all rivals of a detection stand close to it.
    """

    def marked(own: Column, index: Column, reach: Column) -> Column:
        nearby = F.slice(ordered, greatest(index - reach, lit(0)) + 1, 2 * reach + 1)
        beaten = exists(nearby, lambda rival: _suppresses(rival, own))
        return own.withField("suppressed", beaten).dropFields("rank")

    longest = array_max(transform(ordered, lambda own: own["end"] - own["start"]))
    return let(
        longest * n_rules,
        lambda reach: transform(ordered, lambda own, i: marked(own, i, reach)),
    )


def _suppresses(rival: Column, own: Column) -> Column:
    overlaps = (rival["start"] < own["end"]) & (own["start"] < rival["end"])
    contains = (rival["start"] <= own["start"]) & (own["end"] <= rival["end"])
    is_longer = rival["end"] - rival["start"] > own["end"] - own["start"]
    return when(
        rival["priority"] == own["priority"],
        contains & (is_longer | (rival["rank"] < own["rank"])),
    ).otherwise(overlaps & (rival["priority"] > own["priority"]))


def _summarize_detections(words: Column, detections: Column) -> Column:
    staying = F.filter(
        detections, lambda own: ~own["suppressed"] & own["label"].isNotNull()
    )
    return struct(
        size(words).cast("long").alias("n_words"),
        detections.alias("detections"),
        sort_array(array_distinct(staying["label"])).alias("licenses"),
        coalesce(array_max(staying["confidence"]), lit(0.0)).alias("license_score"),
    )


def _count_spaces(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(" ")))
