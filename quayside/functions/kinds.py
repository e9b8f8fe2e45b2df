"""Column types: each pairs a Spark data type with a rule for parsing it from a string.

Spark's own casts are too lenient for incoming data. They trim whitespace, accept ``yes`` as true
and ``12:30`` as a time today, and truncate 2.6 to 2. Each type therefore validates the format first.

The rules are SQL strings rather than ``Column`` objects: a staging plan contains hundreds of them,
and strings reach the JVM in one call where columns would need thousands.
"""

from __future__ import annotations

from dataclasses import dataclass

UUID_PATTERN = (
    "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
)
UUID_LIST_PATTERN = rf'\[(?:"{UUID_PATTERN}"(?:,"{UUID_PATTERN}")*+)?\]'
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = (
    r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?:Z|[+-][0-9]{2}:[0-9]{2})?"
)
PLAIN_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?"
EXPONENT_PATTERN = "[eE][+-]?[0-9]+"
# How the master file reader represents a number that overflows a double.
OVERFLOW_PATTERN = '"-?Infinity"'

_INPUT_PLACEHOLDER = "$text"


@dataclass(frozen=True)
class ColumnType:
    """A column type with SQL templates for parsing and error reasons; ``$text`` is the input."""

    name: str
    sql_type: str
    read_rule: str
    fault_rule: str = "'bad_value'"
    max_length: int | None = None

    def read(self, input_sql: str) -> str:
        """Return SQL that parses ``input_sql`` as this type; null if the value is invalid."""
        return self.read_rule.replace(_INPUT_PLACEHOLDER, input_sql)

    def fault(self, input_sql: str) -> str:
        """Return SQL for the reason ``input_sql`` fails validation; null if it is valid or null."""
        reason_sql = self.fault_rule.replace(_INPUT_PLACEHOLDER, input_sql)
        return f"IF({input_sql} IS NOT NULL AND {self.read(input_sql)} IS NULL, {reason_sql}, NULL)"


def _matches_pattern(pattern: str) -> str:
    return rf"{_INPUT_PLACEHOLDER} RLIKE r'\A(?:{pattern})\z'"


def _cast_if_matches(pattern: str, sql_type: str) -> str:
    return f"IF({_matches_pattern(pattern)}, try_cast({_INPUT_PLACEHOLDER} AS {sql_type}), NULL)"


def _cast_rounded(sql_type: str) -> str:
    # Detect near-zero values in scientific notation using a double: as a decimal, 1e-999999999
    # would be expanded digit by digit and 0e99 would overflow.
    return f"""CASE
        WHEN {_matches_pattern(PLAIN_NUMBER_PATTERN)} THEN try_cast({_INPUT_PLACEHOLDER} AS {sql_type})
        WHEN {_matches_pattern(PLAIN_NUMBER_PATTERN + EXPONENT_PATTERN)}
        THEN try_cast(IF(abs(try_cast({_INPUT_PLACEHOLDER} AS double)) < 1e-9, '0', {_INPUT_PLACEHOLDER}) AS {sql_type})
    END"""


_IS_NUMERIC_SQL = _matches_pattern(
    f"{PLAIN_NUMBER_PATTERN}(?:{EXPONENT_PATTERN})?|{OVERFLOW_PATTERN}"
)
_NUMERIC_ERROR_SQL = f"IF({_IS_NUMERIC_SQL}, 'out_of_range', 'bad_value')"


def text(max_length: int) -> ColumnType:
    """Create a string type that accepts up to ``max_length`` code points, unmodified."""
    rule = f"IF(char_length({_INPUT_PLACEHOLDER}) <= {max_length}, {_INPUT_PLACEHOLDER}, NULL)"
    return ColumnType(f"text{max_length}", "string", rule, "'too_long'", max_length)


def decimal(precision: int) -> ColumnType:
    """Create a decimal type with scale 2 that rounds half away from zero."""
    sql_type = f"decimal({precision},2)"
    return ColumnType(
        f"decimal{precision}", sql_type, _cast_rounded(sql_type), _NUMERIC_ERROR_SQL
    )


def enum_type(name: str, **codes: str) -> ColumnType:
    """Create an enum type that maps each allowed value to its stored code."""
    branches = " ".join(
        f"WHEN '{value}' THEN '{code}'" for value, code in codes.items()
    )
    return ColumnType(name, "string", f"CASE {_INPUT_PLACEHOLDER} {branches} END")


ANY_TEXT = ColumnType("text", "string", _INPUT_PLACEHOLDER)
INT = ColumnType(
    "int",
    "int",
    f"try_cast({_cast_rounded('decimal(10,0)')} AS int)",
    _NUMERIC_ERROR_SQL,
)
BIGINT = ColumnType(
    "bigint",
    "bigint",
    f"try_cast({_cast_rounded('decimal(19,0)')} AS bigint)",
    _NUMERIC_ERROR_SQL,
)
DOUBLE = ColumnType(
    "double",
    "double",
    f"IF({_IS_NUMERIC_SQL}, try_cast({_INPUT_PLACEHOLDER} AS double), NULL)",
)
BOOLEAN = ColumnType(
    "boolean",
    "boolean",
    f"IF({_INPUT_PLACEHOLDER} IN ('true', 'false'), {_INPUT_PLACEHOLDER} = 'true', NULL)",
)
DATE = ColumnType("date", "date", _cast_if_matches(DATE_PATTERN, "date"))
TIMESTAMP = ColumnType(
    "timestamp",
    "timestamp",
    _cast_if_matches(f"{DATE_PATTERN}(?:[T ]{TIME_PATTERN})?", "timestamp"),
)
UUID = ColumnType(
    "uuid",
    "string",
    f"IF({_matches_pattern(UUID_PATTERN)}, lower({_INPUT_PLACEHOLDER}), NULL)",
    max_length=36,
)
UUID_LIST = ColumnType(
    "uuid_list",
    "array<string>",
    f"""IF({_matches_pattern(UUID_LIST_PATTERN)},
        regexp_extract_all(lower({_INPUT_PLACEHOLDER}), '{UUID_PATTERN}', 0), NULL)""",
)
TEXT_LIST = ColumnType(
    "text_list", "array<string>", f"from_json({_INPUT_PLACEHOLDER}, 'array<string>')"
)
