"""Helpers for building small tables and comparing results."""

import math

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql.types import StructType

from paylens.execution import create_local_table
from paylens.sources.catalog import SCHEMAS, table_path


def table(spark, schema, rows):
    """Create a DataFrame from tuples, or from scalars for a single-column schema."""
    names = StructType.fromDDL(schema).names
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return create_local_table(
        spark, [dict(zip(names, row, strict=True)) for row in tuples], schema
    )


def column(df, name):
    return df.select(name).toArrow()[0].to_pylist()


def collect_as_dict(df, key_col, value_col):
    return {row[0]: row[1] for row in df.select(key_col, value_col).collect()}


def lost_once(df):
    """Return the same rows, failing each task's first attempt midway to simulate executor loss."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def brute_force_density(values):
    """Evaluate a Gaussian kernel density estimate at 200 points by summing over all values."""
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    z = (np.linspace(values.min(), values.max(), 200)[:, None] - values) / bandwidth
    return np.exp(-z * z / 2).mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))


def _sort_rows(rows):
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = [tuple(row.values()) for row in rows.to_pylist()]

    def sort_key(row):
        exact_values = [
            str(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_equal(left, right):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Compare DataFrames, Arrow tables or lists of tuples in any order, up to float rounding."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)
