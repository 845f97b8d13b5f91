"""Predefined pipelines that run on a directory of input tables.

Each plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Any output is written to a
new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB SQL queries.
"""
