"""Shared brute-force reference implementations and DuckDB helpers for the corpus tables."""

from collections.abc import Callable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tabml.sources.tables import table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "embeddings"):
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return conn.sql(sql).to_arrow_table()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of a table as dicts."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def compute_degrees_and_components(
    ids: Sequence, has_edge: Callable[[int, int], bool]
) -> tuple[list[int], list]:
    """Return each node's degree and the minimum id in its connected component, by checking all pairs of indices."""
    degrees = [0] * len(ids)
    components = [{node} for node in range(len(ids))]
    for left, right in combinations(range(len(ids)), 2):
        if has_edge(left, right):
            degrees[left] += 1
            degrees[right] += 1
            merged = components[left] | components[right]
            for node in merged if components[left] is not components[right] else ():
                components[node] = merged
    return degrees, [
        min((ids[node] for node in nodes if ids[node] is not None), default=None)
        for nodes in components
    ]


def canonicalize_rows(rows) -> list[str]:
    """Normalize rows for an order-independent, null-safe comparison."""
    return sorted(repr(tuple(row)) for row in rows)
