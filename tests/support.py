"""Helpers that build small inputs and compare results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelstitch.sources.tables import SCHEMAS
from reelstitch.sql_definitions import build_standalone_sql


def make_df(spark, schema, rows):
    """Create a small DataFrame spread over several partitions."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_physical_plan(df):
    """Return the physical plan as text; after ``collect`` this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(data_dir, statement):
    """Run DuckDB SQL on the standard tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def run_sql_definition(data_dir, name):
    """Run the named SQL definition and return its rows as dictionaries."""
    columns, rows = run_sql(data_dir, build_standalone_sql(name))
    return [dict(zip(columns, row)) for row in rows]


def _sort_key(row):
    non_float_key = repr([None if isinstance(value, float) else value for value in row])
    return non_float_key, [
        f"{value + 0.0:.8e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_same_rows(actual, expected):
    """Assert that a DataFrame or rows match ``expected``, ignoring row order and float rounding."""
    rows = actual.collect() if hasattr(actual, "collect") else actual
    rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for row, expected_row in zip(rows, expected_rows):
        matches = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert matches, f"got {row!r:.1500}\nnot {expected_row!r:.1500}"
    assert len(rows) == len(
        expected_rows
    ), f"got {len(rows)} rows, not {len(expected_rows)}"
