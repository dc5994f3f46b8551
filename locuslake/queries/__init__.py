"""Predefined queries over a directory of Parquet tables. Each takes `(spark, data_dir)`.

Queries that can be expressed in SQL are paired with an equivalent DuckDB statement. It serves as
the reference implementation that the tests compare the query against.
"""
