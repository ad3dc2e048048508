"""Predefined queries over a directory of listing tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also take ``output``, which
defaults to a new directory under ``spark.checkpoint.dir``. Each query module has a matching ``*_sql`` module
with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
