"""Named queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Each query module has a companion module of equivalent DuckDB SQL, which the tests use as a reference.
"""
