"""Predefined jobs and reports. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Jobs that write tables use a new scratch warehouse, so they can run on any folder without modifying it. Each
`*_sql` module is an independent DuckDB SQL reference implementation of its PySpark counterpart, used in tests.
"""
