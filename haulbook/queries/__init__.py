"""Predefined queries. Each takes a SparkSession and the input table directory and returns one DataFrame.

Queries that run a job write its outputs to a scratch path and return the written data; call the job directly to choose
the output path. ``sql/`` holds DuckDB reference implementations of many queries, and the tests compare the results.
"""
