"""Lists of integers from 0 to 255, such as greyscale pixels, packed into one byte per value instead of eight."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTE = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Small enough for a batch of strings to stay in the CPU cache during parsing.
_PARSE_BATCH_SIZE = 128


def parse_byte_list(text: Column, length: int, skip: int = 0) -> Column:
    """Parse a string accepted by `is_decimal_list` into a struct of packed `bytes` and their maximum, `peak`.

    The first `skip` values are dropped. Returns null unless every value is an integer literal from 0 to 255.
    """

    def parse(texts: pa.Array) -> pa.Array:
        is_valid = pc.match_substring_regex(
            texts, rf"\A{_BYTE}(?:,{_BYTE})*\z"
        ).fill_null(False)
        valid_texts = texts.filter(is_valid).cast(pa.string())
        values = np.empty((len(valid_texts), length - skip), np.uint8)
        for start in range(0, len(valid_texts), _PARSE_BATCH_SIZE):
            batch_slice = slice(start, start + _PARSE_BATCH_SIZE)
            values[batch_slice] = _parse_byte_values(valid_texts[batch_slice]).reshape(
                -1, length
            )[:, skip:]
        packed = pa.Array.from_buffers(
            pa.binary(length - skip), len(values), [None, pa.py_buffer(values.ravel())]
        )
        parsed = pa.StructArray.from_arrays(
            [packed.cast(pa.binary()), values.max(axis=1) * 1.0], ["bytes", "peak"]
        )
        valid_mask = np.asarray(is_valid)
        return parsed.take(pa.array(valid_mask.cumsum() - 1, mask=~valid_mask))

    return arrow_udf(parse, "struct<bytes: binary, peak: double>")(text)


def _parse_byte_values(texts: pa.Array) -> np.ndarray:
    """Parse all strings into one flat array, decoding each value from the three characters before its comma."""
    characters = bytes_of(pc.binary_join_element_wise("00", texts, ",", ""))
    is_digit = characters != ord(",")
    digits = (characters - ord("0")) * is_digit
    values = digits[2:-1] + 10 * digits[1:-2] + 100 * digits[:-3] * is_digit[1:-2]
    return values.compress(~is_digit[3:])


def bytes_of(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of a string or binary array."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data_buffer = binary_array.buffers()
    start, end = np.frombuffer(
        offsets, np.int64, binary_array.offset + len(binary_array) + 1
    )[[binary_array.offset, -1]]
    return np.frombuffer(data_buffer, np.uint8)[start:end]
