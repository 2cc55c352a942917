"""Predefined queries that take a SparkSession and a data directory and return a DataFrame.

A data directory holds the tables defined in :mod:`featurefuse.sources.schemas` as
``<name>.parquet``. Queries that write tables or models use the session's shared scratch directory;
the jobs in :mod:`featurefuse.plans` take persistent output paths instead.

Queries that can be expressed in SQL have an equivalent DuckDB statement in an adjacent ``..._SQL``
constant, and the tests compare the two results.
"""
