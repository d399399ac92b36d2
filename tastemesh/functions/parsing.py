"""Strict parsing of text fields.

A plain cast accepts more than the file formats allow (`4.5f`, `0x1p2`, `NaN`, control characters),
so each field is validated against a regex first. Leading and trailing spaces and tabs are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Patterns for the supported field formats: ids, decimal numbers and missing values.
ID_PATTERN = r"[+-]?[0-9]++"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
MISSING_VALUE_PATTERN = r"(?i:|[+-]?(?:nan|inf|infinity))"


def split_fields(line: str, n_fields: int) -> Column:
    """Split on the first `n_fields` commas, leaving the rest unsplit. Quoting is not supported."""
    return expr(f"split({line}, ',', {n_fields + 1})")


def parse_id(field: str) -> Column:
    """Parse optionally signed ASCII digits as a bigint, or null if invalid or out of range."""
    return expr(f"if({_matches(field, ID_PATTERN)}, try_cast({field} AS bigint), NULL)")


def parse_number(field: str) -> Column:
    """Parse a decimal with optional sign and exponent as a double. May overflow to infinity."""
    return expr(
        f"if({_matches(field, NUMBER_PATTERN)}, try_cast({field} AS double), NULL)"
    )


def is_missing_value(field: str) -> Column:
    """Check for the missing-value markers used in exports: an empty field, NaN or infinity."""
    return expr(_matches(field, MISSING_VALUE_PATTERN))


def _matches(field: str, pattern: str) -> str:
    return f"{field} RLIKE r'\\A[ \\t]*+{pattern}[ \\t]*+\\z'"
