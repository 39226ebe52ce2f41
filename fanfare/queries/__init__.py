"""Predefined jobs over a dataset folder. Each takes `(spark, folder)` and returns a DataFrame.

Jobs pass the tables of a `Dataset` to the library with fixed reporting dates. Any output tables
are written to a scratch folder. Each module has a matching `<module>_sql` with the DuckDB reference
queries that the tests compare its results against.
"""
