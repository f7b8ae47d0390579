"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files
accept an ``output`` directory; without one, the files last only as long as the application.

Where a result can be specified exactly, the matching ``*_sql`` module provides a DuckDB reference
query, and the tests compare the two.
"""
