"""Runnable jobs. Each takes a SparkSession and an input folder and returns its result as a DataFrame.

Modules ending in ``_sql`` contain DuckDB SQL reference implementations of the matching job modules, used by the tests.
"""
