"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write tables accept an optional `store` and default to a scratch store.
Queries that return full report rows pack the source values into a single `source_cells`
column; pass `packed=False` to return them as separate columns.
"""
