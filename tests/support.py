"""Shared test helpers."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from corate.operators.matrix import RatingMatrix
from corate.sources.tables import SCHEMAS

CELLS_SCHEMA = "user_id bigint, item_id bigint, rating double"
DATASETS = ["sample", "odd", "empty"]


def make_df(spark, rows, schema=CELLS_SCHEMA):
    """Create a DataFrame from tuples, using Arrow so that no Python worker is needed."""
    names = [field.split()[0] for field in schema.split(", ")]
    table = pa.table({name: [row[i] for row in rows] for i, name in enumerate(names)})
    return spark.createDataFrame(table, schema)


def make_rating_matrix(spark, rows):
    return RatingMatrix(make_df(spark, rows))


def collect_sorted_rows(df):
    return sorted((tuple(row) for row in df.collect()), key=_nulls_first_key)


def run_sql(folder, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(folder, statement):
    return [tuple(row.values()) for row in run_sql(folder, statement).to_pylist()]


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert equal columns and rows, ignoring row order and rounding in a score's ninth decimal."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name
        for field in actual.schema
        if pa.types.is_floating(getattr(field.type, "value_type", field.type))
    ]

    def sort_rows(table):
        sort_columns = [
            name for name in table.column_names if name not in float_columns
        ]
        return sorted(
            table.to_pylist(),
            key=lambda row: _nulls_first_key(row[name] for name in sort_columns),
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row == expected_row | {
            name: pytest.approx(expected_row[name], abs=2e-9) for name in float_columns
        }


def run_in_background(tasks):
    """Run a dict of slow Spark jobs concurrently and yield a dict of their futures."""
    pool = ThreadPoolExecutor(max_workers=6)
    yield {key: pool.submit(task) for key, task in tasks.items()}
    pool.shutdown(cancel_futures=True)


def get_python_operators(df):
    """Return the operators after the plan's last join that each hold a Python worker per task."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"\w+EvalPython|MapIn\w+", plan.partition("Join")[0])


def read_output_lines(folder):
    """Read the lines of all part files in ``folder``, in filename order."""
    files = sorted(Path(folder).glob("part-*"))
    return [line for file in files for line in file.read_text().splitlines()]


def _nulls_first_key(values):
    return [(value is not None, value) for value in values]
