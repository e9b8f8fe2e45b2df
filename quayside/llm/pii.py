"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust the score.

Built-in functions do all the work, row by row and without a shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    forall,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from quayside.llm.frames import sanitized_text, with_struct_fields
from quayside.llm.spans import (
    byte_range,
    find_all,
    let,
    merge_spans,
    array_or_empty,
    replace_spans,
)

MIN_SCORE = 0.4
CONTEXT_WEIGHT = 0.3
CONTEXT_BYTES = 48


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    A match of ``pattern`` that ``validator`` confirms starts with ``score``. One of the words
    ``for_it`` close by raises that and one of ``against_it`` lowers it. Texts in which the cheap
    pattern ``gate`` finds nothing are not searched.
    """

    kind: str
    pattern: str
    score: float
    for_it: str
    against_it: str = "order|invoice|isbn|serial|tracking|sku"
    validator: Callable[[Column], Column] | None = None
    gate: str = "[0-9]"


def is_card_number(value: Column) -> Column:
    """13 to 19 digits that pass the Luhn check."""

    def term(digit: Column, place: Column) -> Column:
        doubled = when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return when(place % 2 == 1, doubled).otherwise(digit)

    checksum = _array_sum(transform(reverse(_extract_digits(value)), term))
    return _digit_count(value).between(13, 19) & (checksum % 10 == 0)


def is_iban(value: Column) -> Column:
    """15 to 34 characters that leave 1 modulo 97 once the first four are moved to the end."""

    def append(rest: Column, symbol: Column) -> Column:
        digit = rest * 10 + F.ascii(symbol) - 48
        letter = rest * 100 + F.ascii(symbol) - 55
        return when(symbol <= "9", digit).otherwise(letter) % 97

    moved = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    remainder = aggregate(split(moved, ""), lit(0), append)
    return length(moved).between(15, 34) & (remainder == 1)


def is_ip_address(value: Column) -> Column:
    """No part is above 255, however many zeros lead it."""
    return forall(split(value, r"\."), lambda part: part.cast("double") <= 255)


def is_spanish_id(value: Column) -> Column:
    """The final letter encodes the number modulo 23."""
    place = substring(value, 1, 8).cast("int") % 23
    return value.endswith(substring(lit("TRWAGMYFPDXBNJZSQVHLCKE"), place + 1, 1))


def make_checksum_validator(
    weights: Sequence[int], modulus: int
) -> Callable[[Column], Column]:
    """A validator for numbers whose weighted digits add up to a multiple of ``modulus``."""

    def validator(value: Column) -> Column:
        terms = zip_with(_extract_digits(value), lit(list(weights)), lambda a, b: a * b)
        return _array_sum(terms) % modulus == 0

    return validator


# Possessive repeats and look-behinds change no match. They keep Java's matcher from retrying inside
# a long run and from recursing once per repeat.
_ALONE = r"(?<![\w.+-])(?<![0-9)] )"
_END = r"(?![\w-]|[ .][0-9])"
_PHONE_CONTEXT_WORDS = "phone|tel|telephone|mobile|call|fax|telefon|teléfono|téléphone"

# These four stay at or above MIN_SCORE whatever stands near them.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        for_it="e-?mail|contact|write|correo|courriel",
        against_it="ssh|scp|git",
        gate="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        for_it="ip|address|host|client|server",
        against_it="version|release|build|section",
        validator=is_ip_address,
    ),
    Recognizer(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        0.7,
        for_it="card|visa|mastercard|amex|credit|debit|karte|tarjeta|carte",
        validator=is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        for_it=_PHONE_CONTEXT_WORDS,
        validator=lambda value: _digit_count(value).between(9, 15),
    ),
)
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        0.8,
        for_it="iban|account|bank|konto|cuenta|compte",
        validator=is_iban,
    ),
    Recognizer(
        "ipv6",
        r"(?i)(?<![\w:])(?:(?:[0-9a-f]{1,4}:){7}|(?:[0-9a-f]{1,4}:){1,6}:(?:[0-9a-f]{1,4}:){0,5})"
        r"[0-9a-f]{1,4}(?![\w:])",
        0.5,
        for_it="ip|ipv6|address|host|client|server",
        validator=lambda value: value.rlike("^[23fF][0-9a-fA-F]{3}:"),
    ),
    Recognizer(
        "mac",
        r"(?i)(?<![\w:-])[0-9a-f]{2}([:-])(?:[0-9a-f]{2}\1){4}[0-9a-f]{2}(?![\w:-])",
        0.5,
        for_it="mac|ether|hardware|device|bssid",
    ),
    Recognizer(
        "us_ssn",
        f"{_ALONE}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_END}",
        0.4,
        for_it="ssn|social security|taxpayer",
        validator=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$"),
    ),
    Recognizer(
        "us_routing",
        f"{_ALONE}[0-9]{{9}}{_END}",
        0.2,
        for_it="routing|aba|bank",
        validator=make_checksum_validator((3, 7, 1) * 3, 10),
    ),
    Recognizer(
        "uk_nhs",
        f"{_ALONE}[0-9]{{3}} ?[0-9]{{3}} ?[0-9]{{4}}{_END}",
        0.2,
        for_it="nhs|patient",
        validator=make_checksum_validator(range(10, 0, -1), 11),
    ),
    Recognizer(
        "es_dni",
        f"{_ALONE}[0-9]{{8}}-?[A-Z]{_END}",
        0.5,
        for_it="dni|nif|documento",
        validator=is_spanish_id,
    ),
    Recognizer(
        "local_phone",
        rf"{_ALONE}(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}{_END}",
        0.3,
        for_it=_PHONE_CONTEXT_WORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add the spans of personal data as ``pii``, and the text without them as ``redacted``.

    A span has its ``kind``, ``score`` (0 to 1), ``value``, ``start`` and ``end`` in code points and
    ``byte_start`` and ``byte_end``. Spans are ordered by recognizer, then by start. A match that
    its validator refuses is dropped and no part of it is tried again. Spans of different kinds may
    overlap; ``redacted`` then has one marker such as ``[EMAIL]`` for all, named after the first.

    Rows are treated one by one, so repeated rows get the same result and an empty table stays
    empty. A null or empty text has no spans and an empty ``redacted``. Long texts are read whole.
    """
    gates = sorted({recognizer.gate for recognizer in recognizers})

    def scan(text: Column, data: Column) -> Column:
        def recognized(passed: Column) -> Column:
            each = [
                array_or_empty(
                    passed[gates.index(recognizer.gate)],
                    _recognize(text, data, recognizer),
                )
                for recognizer in recognizers
            ]
            return F.filter(concat(*each), lambda span: span["score"] >= min_score)

        return let(
            let(array(*map(text.rlike, gates)), recognized),
            lambda spans: struct(
                spans.alias("pii"), _redact(data, spans).alias("redacted")
            ),
        )

    result = let(
        sanitized_text(),
        lambda text: let(text.cast("binary"), lambda data: scan(text, data)),
    )
    return with_struct_fields(docs, result)


def _recognize(text: Column, data: Column, recognizer: Recognizer) -> Column:
    def scored(span: Column) -> Column:
        start, end = span["byte_start"], span["byte_end"]
        before = byte_range(data, greatest(start - CONTEXT_BYTES, lit(0)), start)
        after = byte_range(data, end, end + CONTEXT_BYTES)
        context = concat_ws(" ", before.cast("string"), after.cast("string"))
        raised, lowered = (
            context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")
            for words in (recognizer.for_it, recognizer.against_it)
        )
        score = F.round(recognizer.score + CONTEXT_WEIGHT * (raised - lowered), 6)
        bounded = greatest(lit(0.0), least(score, lit(1.0)))
        return span.withField("kind", lit(recognizer.kind)).withField("score", bounded)

    spans = find_all(text, recognizer.pattern)
    if recognizer.validator:
        spans = F.filter(spans, lambda span: recognizer.validator(span["value"]))
    return transform(spans, scored)


def _redact(data: Column, spans: Column) -> Column:
    def marked(span: Column) -> Column:
        marker = concat(lit("["), upper(span["kind"]), lit("]")).alias("marker")
        return struct(
            span["byte_start"].alias("start"), span["byte_end"].alias("end"), marker
        )

    return let(
        merge_spans(transform(spans, marked)),
        lambda merged: replace_spans(data, merged, operator.itemgetter("marker")).cast(
            "string"
        ),
    )


def _digit_count(value: Column) -> Column:
    return length(regexp_replace(value, "[^0-9]", ""))


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda total, number: total + number)
