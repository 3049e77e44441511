"""Strict numeric parsing.

Spark's casts accept padding, exponents, `NaN` and `1d`. In these files such values indicate corrupt data, so only plain
decimals are valid: an optional minus sign, ASCII digits, then optionally a decimal point and more digits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    greatest,
    least,
    lit,
    log10,
    raise_error,
    split,
    transform,
    when,
)

from tabml.functions.text import is_full_match

INTEGER = r"-?[0-9]++"
PLAIN_DECIMAL = rf"{INTEGER}(?:\.[0-9]++)?+"
# Sentinel that some CSV writers emit for missing values.
MISSING_TEXT = "null"

_VERY_LARGE = 1e300


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal as a double. Any other input yields null."""
    return when(is_full_match(text, PLAIN_DECIMAL), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a plain integer as a bigint. Overflow or any other input yields null."""
    return when(is_full_match(text, INTEGER), text.try_cast("bigint"))


def is_decimal_list(text: Column, length: int) -> Column:
    """Check whether `text` consists of exactly `length` comma-separated plain decimals."""
    return is_full_match(text, f"{PLAIN_DECIMAL}(?:,{PLAIN_DECIMAL}){{{length - 1}}}+")


def parse_decimal_list(text: Column) -> Column:
    """Parse a string accepted by `is_decimal_list` into an array of doubles.

    The JSON parser is twice as fast as splitting and casting, but rejects leading zeros and very long numbers. The
    split-and-cast fallback also adds zero to normalize -0.0 to 0.0, which `pyspark.ml` would treat as distinct values.
    """
    parsed_json = when(
        ~text.contains("-0"),
        from_json(concat(lit("["), text, lit("]")), "array<double>"),
    )
    return coalesce(
        parsed_json,
        transform(split(text, ","), lambda field: field.cast("double") + 0.0),
    )


def number_or_default(
    text: Column, default: float = 0.0, strict: bool = False
) -> Column:
    """Parse a plain decimal, filling missing values with `default`.

    Malformed input yields null, or fails the query if `strict` is set.
    """
    number = when(text.isNull() | (text == MISSING_TEXT), float(default)).otherwise(
        parse_decimal(text)
    )
    if strict:
        return coalesce(number, raise_error(concat(lit("not a plain decimal: "), text)))
    return number


def log10_or_zero(number: Column) -> Column:
    """Return the base-10 logarithm, or 0 for non-positive numbers. Nulls are preserved."""
    return when(number <= 0, 0.0).otherwise(log10(number))


def is_finite(number: Column) -> Column:
    """Check whether `number` is finite. Returns false for null, NaN and infinities."""
    return number.isNotNull() & (F.abs(number) < float("inf"))


def made_finite(number: Column) -> Column:
    """Clamp infinities and NaN to large finite values and normalize -0.0 to 0.0 for training with `pyspark.ml`."""
    return greatest(lit(-_VERY_LARGE), least(lit(_VERY_LARGE), number)) + 0.0
