"""Predefined analyses of a data directory. Each is a function taking ``(spark, data_dir)``.

The ``*_sql`` modules contain equivalent DuckDB queries that the tests use as a reference.
"""
