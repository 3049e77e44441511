"""Convert free text, id lists and JSON attributes to sets for similarity comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_remove,
    array_size,
    coalesce,
    concat_ws,
    from_json,
    lit,
    lower,
    map_entries,
    map_keys,
    octet_length,
    regexp_extract_all,
    size,
    split,
    transform,
    trim,
    try_divide,
    when,
)

from tabml.functions.text import is_full_match

_WORD = r"[\p{L}\p{Nd}]++"

# Matches a JSON object whose values are all strings (RFC 8259). Spark's JSON parser alone would also accept single
# quotes, numbers and trailing text. Possessive quantifiers prevent a stack overflow on long values.
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_MEMBER = rf"{_JSON_STRING}{_JSON_WHITESPACE}:{_JSON_WHITESPACE}{_JSON_STRING}{_JSON_WHITESPACE}"
_JSON_STRING_OBJECT = rf"{_JSON_WHITESPACE}\{{{_JSON_WHITESPACE}(?:{_JSON_MEMBER}(?:,{_JSON_WHITESPACE}{_JSON_MEMBER})*+)?+\}}{_JSON_WHITESPACE}"


def word_set(text: Column) -> Column:
    """Return the distinct lowercase tokens (runs of Unicode letters and digits), or an empty array for null."""
    return array_distinct(
        regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD), 0)
    )


def item_set(text: Column) -> Column:
    """Return the distinct, trimmed, non-empty items of a comma-separated list, or an empty array for null."""
    items = transform(split(coalesce(text, lit("")), ","), lambda item: trim(item))
    return array_distinct(array_remove(items, ""))


def parse_attributes(text: Column) -> Column:
    """Parse a JSON object of strings into a map that may have duplicate keys. Any other input yields null."""
    return when(
        is_full_match(text, _JSON_STRING_OBJECT), from_json(text, "map<string, string>")
    )


def attribute_key_set(attributes: Column) -> Column:
    """Return the distinct keys of a parsed attribute map."""
    return array_distinct(map_keys(attributes))


def attribute_entry_set(attributes: Column) -> Column:
    """Encode each key-value pair as a string, keeping the last value for duplicate keys."""
    entries = map_entries(attributes)
    keys = map_keys(attributes)
    deduplicated = when(
        size(attribute_key_set(attributes)) == size(keys), entries
    ).otherwise(
        F.filter(
            entries,
            lambda entry, index: ~array_contains(
                F.slice(keys, index + 2, size(keys)), entry.key
            ),
        )
    )
    # The length prefix makes the key boundary unambiguous, whatever characters the key contains.
    return transform(
        deduplicated,
        lambda entry: concat_ws(":", octet_length(entry.key), entry.key, entry.value),
    )


def intersection_size(left: Column, right: Column) -> Column:
    """Return the size of the intersection of two sets, or null if either set is null."""
    return array_size(array_intersect(left, right))


def jaccard_similarity(overlap_size: Column, left: Column, right: Column) -> Column:
    """Return the Jaccard index of two sets given their `intersection_size`, or 0 if both are empty."""
    return coalesce(
        try_divide(overlap_size, size(left) + size(right) - overlap_size), lit(0.0)
    )
