"""Predefined queries over a folder of Parquet tables. Each takes (spark, folder) and returns a DataFrame.

Queries never write to the input folder; those that run a job write to a new target in the shared scratch space.
The `*_SQL` constants are simple, equivalent DuckDB queries that the tests use as reference implementations.
"""
