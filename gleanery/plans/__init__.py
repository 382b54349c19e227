"""Predefined queries, each running a job with fixed parameters on a directory of Parquet tables.

A query is a function of ``(spark, data_dir)`` that returns a DataFrame. Where the result can be
expressed in plain SQL, a constant named after the query with an ``_SQL`` suffix holds the DuckDB
equivalent, and the tests compare the two results. Queries that write data use a new scratch
directory, so they never modify their input tables.
"""
