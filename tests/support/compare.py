"""Helpers for comparing results regardless of row order."""

import importlib
import io
import math
import re
from contextlib import redirect_stdout
from functools import partial

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tonewatch.plans.catalogue import Query
from tonewatch.session import run_in_parallel
from tonewatch.sources.tables import TABLE_SCHEMAS, table_path


def get_reference_sql(query: Query) -> str:
    """Return a named query's reference SQL from its sibling ``_sql`` module."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"),
        f"{query.__name__.upper()}_SQL",
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list of rows to a sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        map(tuple, result), key=lambda row: [_sort_key(value) for value in row]
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    spark: SparkSession, query: Query, sql: str, *data_dirs: str
) -> list[DataFrame]:
    """Assert that the query's column names, types and rows match the SQL's, checking data directories in parallel."""

    def check(data_dir: str) -> DataFrame:
        result = query(spark.newSession(), data_dir)
        actual = result.toArrow()
        expected = run_sql(sql, data_dir)
        try:
            assert (
                actual.column_names == expected.column_names
            ), f"{actual.column_names} != {expected.column_names}"
            assert (
                actual.schema.types == expected.schema.types
            ), f"{actual.schema.types} != {expected.schema.types}"
            assert_same_rows(actual, expected)
        except AssertionError as error:
            error.add_note(f"on the tables in {data_dir}")
            raise
        return result

    return run_in_parallel(spark, (partial(check, data_dir) for data_dir in data_dirs))


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def measure_shuffle_bytes(df: DataFrame) -> float:
    """Execute the DataFrame and return the total shuffle size in bytes reported by its final plan."""
    df.collect()
    sizes = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w)",
        physical_plan(df),
    )
    return sum(float(size) * 1024 ** "BKMG".index(unit) for size, unit in sizes)


def _sort_key(value) -> tuple:
    return (
        (False,)
        if value is None
        else (True, round(value, 7) if isinstance(value, float) else value)
    )


def _same_value(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
