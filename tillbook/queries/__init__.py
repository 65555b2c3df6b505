"""Predefined queries over a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame with monetary amounts as doubles.
Additional parameters are keyword-only and have defaults. Queries that write files or persist data
use scratch storage unless a location is specified.

Most queries have a companion ``.sql`` file with a plain, sequential DuckDB reference
implementation. The tests compare the two results; see :mod:`tillbook.queries.statements`.
"""
