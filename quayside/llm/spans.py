"""Finding, merging and cutting out stretches of a text with built-in functions only.

Everything here stays close to linear in the length of the text and the number of spans, so that one
very long document with very many matches cannot stall a task.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    greatest,
    length,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body mentions it."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: list | dict, ddl: str) -> Column:
    """A nested Python value as one literal, instead of one expression per element."""
    return from_json(lit(json.dumps(value)), ddl)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """The running totals of an array of integers, or its running maxima with ``F.greatest``.

    Arrays are immutable, so appending one total at a time would take quadratic time. Each pass
    doubles the stretch that an element covers instead (Hillis and Steele, 1986).
    """

    def widen(totals: Column, stride: Column) -> Column:
        return transform(
            totals,
            lambda own, i: when(i < stride, own).otherwise(
                combine(totals[i - stride], own)
            ),
        )

    def scan(start: Column) -> Column:
        passes = sequence(lit(0), log2(greatest(F.size(start), lit(1))).cast("int"))
        return aggregate(
            transform(passes, lambda n: F.pow(2, n).cast("int")), start, widen
        )

    return let(values, scan)


def find_all(
    text: Column, pattern: Column | str, measure: Callable[[Column], Column] = length
) -> Column:
    """The leftmost non-overlapping matches of a pattern that never matches the empty string.

    Each has its ``value``, its ``start`` and ``end`` in the units of ``measure``, and its
    ``byte_start`` and ``byte_end``. Offsets count from 0 and ends are exclusive.
    """
    pattern = lit(pattern)

    def locate(values: Column, gaps: Column) -> Column:
        def ends(size: Callable[[Column], Column]) -> Column:
            return prefix_scan(
                transform(values, lambda value, i: size(gaps[i]) + size(value))
            )

        def span(value: Column, end: Column, byte_end: Column) -> Column:
            return struct(
                (end - measure(value)).alias("start"),
                end.alias("end"),
                (byte_end - octet_length(value)).alias("byte_start"),
                byte_end.alias("byte_end"),
                value.alias("value"),
            )

        return let(
            array(ends(measure), ends(octet_length)),
            lambda at: transform(
                values, lambda value, i: span(value, at[0][i], at[1][i])
            ),
        )

    return let(
        regexp_extract_all(text, pattern, 0),
        lambda values: array_or_empty(
            F.size(values) > 0,
            let(split(text, pattern), lambda gaps: locate(values, gaps)),
        ),
    )


def array_or_empty(condition: Column, elements: Column) -> Column:
    """An array that is computed only under a condition, and is empty otherwise."""
    return when(condition, elements).otherwise(array())


def merge_spans(spans: Column) -> Column:
    """Join spans that overlap or touch. A joined span takes its other fields from its first part.

    The spans are structs that begin with ``start`` and have an ``end``.
    """

    def merge(ordered: Column, reach: Column) -> Column:
        openers = transform(
            ordered,
            lambda span, i: when((i == 0) | (span["start"] > get(reach, i - 1)), i),
        )

        def joined(firsts: Column, first: Column, n: Column) -> Column:
            following = coalesce(get(firsts, n + 1), F.size(ordered))
            return ordered[first].withField("end", reach[following - 1])

        return let(
            F.filter(openers, lambda i: i.isNotNull()),
            lambda firsts: transform(firsts, lambda first, n: joined(firsts, first, n)),
        )

    return let(
        sort_array(spans),
        lambda ordered: let(
            prefix_scan(ordered["end"], greatest), lambda ends: merge(ordered, ends)
        ),
    )


def byte_range(data: Column, start: Column, end: Column) -> Column:
    """The bytes from ``start`` up to ``end``. Unlike characters, they are found without a scan."""
    return substring(data, start + 1, end - start)


def replace_spans(
    data: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """The bytes ``data`` with each of the ordered byte ranges ``spans`` replaced by a string."""

    def after(index: Column, end: Column) -> Column:
        start = coalesce(get(spans, index)["end"], lit(0))
        return byte_range(data, start, end).cast("string")

    parts = transform(
        spans, lambda span, i: concat(after(i - 1, span["start"]), replacement(span))
    )
    tail = after(F.size(spans) - 1, octet_length(data))
    return concat(array_join(parts, ""), tail).cast("binary")
