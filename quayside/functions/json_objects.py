"""Strict, single-pass parsing of JSON objects whose keys are not known in advance.

:func:`parse_json_object` adds two parallel arrays to each row: the object's keys and its values as
strings. The other helpers build SQL over those arrays, so a single parse is enough to check which
keys exist, test them for null and extract their values.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from quayside.functions.kinds import EXPONENT_PATTERN, PLAIN_NUMBER_PATTERN
from quayside.functions.sql_text import evaluate_once, to_sql_list

KEYS_COLUMN = "_json_keys"
VALUES_COLUMN = "_json_values"
IS_OBJECT = f"{KEYS_COLUMN} IS NOT NULL"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRICT_OPTIONS_SQL = f"map({to_sql_list(token for option in STRICT_JSON_OPTIONS.items() for token in option)})"
_END_SENTINEL = "end of text"
# Randomly generated per process so that input cannot be crafted to contain the tag.
_NUMBER_TAG = f"~{uuid.uuid4().hex[-12:]}"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def parse_json_object(df: DataFrame, column: str) -> DataFrame:
    """Parse ``column`` into arrays of keys and values.

    Both arrays are null unless the input is exactly one strictly valid JSON object. String values
    are unquoted; other values are returned as JSON text, with numbers preserved exactly as written.
    """
    # from_json ignores anything after the first value. Wrap the input in an array ending with a
    # sentinel, so trailing content or concatenated objects fail to parse or shift the sentinel.
    wrapped_sql = (
        f"""concat('[', {_tag_numbers(column)}, ',{{"{_END_SENTINEL}":null}}]')"""
    )
    parse_sql = (
        f"from_json({wrapped_sql}, 'array<map<string,string>>', {_STRICT_OPTIONS_SQL})"
    )
    is_single_object = (
        f"size(_framed) = 2 AND map_contains_key(get(_framed, 1), '{_END_SENTINEL}')"
    )

    parsed_df = evaluate_once(df, _framed=parse_sql)
    parsed_df = evaluate_once(
        parsed_df, _object=f"IF({is_single_object}, _framed[0], NULL)"
    )
    # Reverse the arrays so that looking up a duplicate key returns its last value.
    array_exprs = {
        KEYS_COLUMN: "reverse(map_keys(_object))",
        VALUES_COLUMN: "reverse(map_values(_object))",
    }
    return evaluate_once(parsed_df, **array_exprs).drop("_framed", "_object")


def value_at(key: str) -> str:
    """Return SQL that looks up a string value by the SQL expression ``key``; null if absent."""
    return _untag_numbers(
        f"get({VALUES_COLUMN}, int(array_position({KEYS_COLUMN}, {key})) - 1)"
    )


def value_of(name: str) -> str:
    """Return SQL for the string value of the literal key ``name``; null if absent or JSON null."""
    return value_at(f"'{name}'")


def object_elements(array_sql: str) -> str:
    """Return SQL that extracts the non-empty objects of a JSON array as JSON strings."""
    # Tag objects, since the parser returns the same text for an object and a string encoding one.
    tagged_prefix = f'{{"{_NUMBER_TAG}!":null,'
    object_start_pattern = rf'\G((?:[^"{{]++|{_JSON_STRING_PATTERN}|\{{\s*+\}})*+)\{{'
    tagged_sql = f"regexp_replace({_tag_numbers(array_sql)}, r'{object_start_pattern}', '$1{tagged_prefix}')"
    elements_sql = f"from_json({tagged_sql}, 'array<string>', {_STRICT_OPTIONS_SQL})"
    untagged_sql = _untag_numbers(f"replace(element, '{tagged_prefix}', '{{')")
    objects_sql = (
        f"filter({elements_sql}, element -> startswith(element, '{tagged_prefix}'))"
    )
    return f"transform({objects_sql}, element -> {untagged_sql})"


def _tag_numbers(json_sql: str) -> str:
    """Return SQL that converts numbers to tagged strings so they are not parsed as doubles.

    The pattern scans from the start and skips whole string literals, so it never matches inside one.
    """
    number_pattern = rf"{PLAIN_NUMBER_PATTERN}(?:{EXPONENT_PATTERN})?(?=\s*+[,}}\]])"
    pattern = rf'\G((?:[^"0-9-]++|{_JSON_STRING_PATTERN})*+)({number_pattern})'
    return f"""regexp_replace({json_sql}, r'{pattern}', '$1"{_NUMBER_TAG}$2{_NUMBER_TAG}"')"""


def _untag_numbers(value_sql: str) -> str:
    return f"""replace(replace(replace({value_sql}, '"{_NUMBER_TAG}'), '{_NUMBER_TAG}"'), '{_NUMBER_TAG}')"""
