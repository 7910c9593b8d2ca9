"""Strict parsers for numeric strings. Malformed input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A *([+-]?[0-9]{1,15})(?:\.[0-9]+)? *\z"


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer. Surrounding spaces are rejected."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal such as ``' -12.50 '``. Exponents and decimal commas are rejected."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_price(text: Column) -> Column:
    """Parse a non-negative plain decimal."""
    return F.when(parse_decimal(text) >= 0, parse_decimal(text))


def parse_integer_part(text: Column) -> Column:
    """Parse the integer part of a plain decimal."""
    return F.regexp_extract(text, DECIMAL_PATTERN, 1).try_cast("bigint")
