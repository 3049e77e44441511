"""Column expressions for raw CSV text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    octet_length,
    replace,
    rtrim,
    split,
    substring_index,
    transform,
    when,
)

# Placeholder for a comma inside quotes, so that an escaped line can be split on every remaining comma.
QUOTED_COMMA = "__OR__"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the regex matches the entire string. Unlike `$`, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def count_char(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def replace_tokens(text: Column, tokens: Iterable[str], replacement: str) -> Column:
    """Replace each literal token in order. Matching is case-sensitive."""
    for token in tokens:
        text = replace(text, lit(token), lit(replacement))
    return text


def protect_quoted_commas(line: Column) -> Column:
    """Replace commas inside each successive pair of quotes with `QUOTED_COMMA` and strip those quotes.

    A final unmatched quote is preserved, and commas after it are not escaped.
    """
    quote_count = count_char(line, '"')
    escaped_parts = transform(
        split(line, '"'),
        lambda part, index: when(
            index % 2 == 1, replace(part, lit(","), lit(QUOTED_COMMA))
        ).otherwise(part),
    )
    unmatched_suffix = concat(lit('"'), substring_index(line, '"', -1))
    return (
        when(~line.contains('"'), line)
        .when(quote_count % 2 == 0, array_join(escaped_parts, ""))
        .otherwise(
            concat(
                array_join(F.slice(escaped_parts, 1, quote_count), ""), unmatched_suffix
            )
        )
    )


def quoted_if_needed(field: Column) -> Column:
    """Quote and escape a CSV field if it contains a comma, a quote or a line break."""
    quote = lit('"')
    quoted = concat(quote, replace(field, quote, lit('""')), quote)
    return when(field.rlike('[,"\r\n]'), quoted).otherwise(field)


def drop_trailing_commas(line: Column) -> Column:
    """Remove trailing empty fields. Trimming scans the whole line, so only lines ending in a comma are trimmed."""
    return when(line.endswith(","), rtrim(line, lit(","))).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line on commas, dropping trailing empty fields."""
    return split(drop_trailing_commas(line), ",")


def line_rejection_reason(
    line: Column, is_header: Column, field_count: Column, expected_count: int
) -> Column:
    """Return the rejection reason (`header`, `empty`, `too_few` or `too_many` fields), or null for a valid data row."""
    return (
        when(is_header, "header")
        .when(line == "", "empty")
        .when(field_count < expected_count, "too_few")
        .when(field_count > expected_count, "too_many")
    )
