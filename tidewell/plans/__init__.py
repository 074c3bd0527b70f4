"""Batch loads, checks and analyses.

Each takes DataFrames or a warehouse. Its ``*_job(spark, data_dir)`` wrapper runs it on a directory of Parquet tables.
The ``*_sql`` modules contain equivalent DuckDB queries, which the tests use as a reference.
"""
