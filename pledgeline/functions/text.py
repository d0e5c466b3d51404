"""Strict parsers for numeric strings.

Spark's casts accept formats that are invalid in the source systems (tabs, exponents, a bare `3.`), so
values are validated with a regex first. Malformed or overflowing values become null and never fail a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"


def parse_integer(text: str) -> Column:
    """Parse ASCII digits as a 64-bit integer, allowing a sign, leading zeros and surrounding spaces."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({text} AS BIGINT) END"
    )


def parse_rounded_integer(text: str) -> Column:
    """Parse a decimal string to the nearest integer, rounding half away from zero (`-2.5` becomes -3)."""
    rounded = f"try_cast(try_cast({text} AS DECIMAL(38, 0)) AS BIGINT)"
    return F.expr(f"CASE WHEN {text} RLIKE r'{DECIMAL_PATTERN}' THEN {rounded} END")


def is_decimal_text(text: str) -> Column:
    """Check whether `text` is a 64-bit integer with an optional fractional part."""
    integer_part = f"try_cast(substring_index({text}, '.', 1) AS BIGINT)"
    return F.expr(f"{text} RLIKE r'{DECIMAL_PATTERN}' AND {integer_part} IS NOT NULL")


def sql_string_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
