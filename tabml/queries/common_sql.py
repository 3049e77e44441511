"""DuckDB SQL expressions shared by the reference queries."""


def decimal(text: str) -> str:
    """Return SQL that parses `text` as a plain decimal, or yields null if it is invalid."""
    return rf"CASE WHEN regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({text} AS DOUBLE) END"


def integer(text: str) -> str:
    """Return SQL that parses `text` as a 64-bit integer, or yields null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def number_or_default(text: str, default: int) -> str:
    """Return SQL that parses `text` as a plain decimal, yielding `default` if it is missing and null if invalid."""
    return f"CASE WHEN {text} IS NULL OR {text} = 'null' THEN {default}::DOUBLE ELSE {decimal(text)} END"


def log10_or_zero(number: str) -> str:
    """Return SQL for the base-10 logarithm of `number`, or 0 if it is zero or negative."""
    return f"CASE WHEN {number} > 0 THEN log10({number}) WHEN {number} <= 0 THEN 0 END"


def frequency_index(column: str, training_table: str, row_alias: str) -> str:
    """Return SQL for the zero-based rank of `row_alias.column` by descending frequency in `training_table`."""
    return f"""(
        SELECT position FROM (
            SELECT {column} AS known, row_number() OVER (ORDER BY count(*) DESC, {column}::VARCHAR) - 1 AS position
            FROM {training_table} WHERE {column} IS NOT NULL GROUP BY {column}
        ) WHERE known = {row_alias}.{column}
    )::DOUBLE"""
