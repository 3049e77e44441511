"""Predefined queries over a directory of Parquet tables.

Every query is a function of `(spark, data_dir)` that returns a DataFrame; `tabml.schemas` lists the tables. A query
that runs a job gives it a new output directory under `spark.checkpoint.dir`. The `*_sql` modules provide DuckDB SQL
reference implementations of the queries with exact results, for the tests to compare against.
"""
