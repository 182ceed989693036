"""Batch queries and jobs that connect operators to inputs and outputs.

A *query* takes ``(spark, data_dir)``, reads the tables in that directory and returns a DataFrame.
A *job* takes explicit input and output paths and also writes files. Each plan module has a matching
``*_sql`` module with reference implementations in DuckDB SQL, and the tests compare their results.
"""
