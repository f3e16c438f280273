"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spreadhouse.sources.tables import TABLE_SCHEMAS


def at(text):
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_df(spark, rows, schema):
    """Create a JVM-backed DataFrame from tuples, so scanning it does not start a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _sort_rows(rows):
    def sort_key(row):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def collect_tuples(df, *columns):
    """Collect rows as tuples, preserving their order and converting timestamps to UTC."""
    return [
        tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in row)
        for row in (df.select(*columns) if columns else df).collect()
    ]


def collect_multiset(df, *columns):
    """Collect rows into a Counter, ignoring order and counting duplicates."""
    return Counter(collect_tuples(df, *columns))


def run_sql(sql, data_dir):
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return result.columns, [
            tuple(
                v.replace(tzinfo=timezone.utc) if isinstance(v, datetime) else v
                for v in row
            )
            for row in result.fetchall()
        ]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, tolerating float error caused by summation order."""

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return a == b

    unexpected = _sort_rows((Counter(actual) - Counter(expected)).elements())
    missing = _sort_rows((Counter(expected) - Counter(actual)).elements())
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"


def assert_rows(df, columns, *expected):
    """Assert that the space-separated ``columns`` contain exactly the expected rows, in any order."""
    assert_same_rows(collect_tuples(df, *columns.split()), expected)


def assert_matches_sql(df, sql, data_dir, *, besides=()):
    """Assert that ``df`` matches the columns and rows of ``sql``, excluding columns in ``besides``."""
    columns, expected = run_sql(sql, data_dir)
    assert set(besides) <= set(df.columns)
    assert df.drop(*besides).columns == columns
    assert_same_rows(collect_tuples(df, *columns), expected)


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
