"""Predefined queries over a data directory, using the default settings.

Each query takes a SparkSession and the directory containing the tables defined in
`distillframe.sources.tables`, and returns a DataFrame. Intermediate outputs are written to the session's
scratch directory; to retain outputs or change settings, call the underlying job or operator directly.

Each `_sql` module provides DuckDB reference queries used to test the corresponding query module.
"""
