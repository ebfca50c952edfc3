"""Predefined queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that also write
output take an optional ``out_dir``, which defaults to a new directory in the shared workspace.

Each module has a companion ``<module>_sql.py`` with equivalent DuckDB SQL. These reference queries
favour clarity over speed, and the tests compare the Spark results against them.
"""
