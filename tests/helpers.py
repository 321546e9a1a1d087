"""Helpers for reading, writing and comparing small tables without Spark."""

import csv
import importlib.util
import json
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from dealsieve.sources.tables import TABLE_SCHEMAS, TREE_NODE_TYPE

NODE_FIELDS = {
    "feature": pa.string(),
    "category": pa.string(),
    "threshold": pa.float64(),
    "left_child": pa.int32(),
    "right_child": pa.int32(),
    "probability": pa.float64(),
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    f"array<{TREE_NODE_TYPE}>": pa.list_(pa.struct(NODE_FIELDS)),
    "array<struct<key: string, value: string>>": pa.list_(
        pa.struct({"key": pa.string(), "value": pa.string()})
    ),
    "array<struct<key: string, value: double>>": pa.list_(
        pa.struct({"key": pa.string(), "value": pa.float64()})
    ),
}


def write_table(data_dir, name, rows, part=None):
    """Write dicts as a Parquet input table, or as one of its part files. Missing columns are written as null."""
    path = Path(data_dir, f"{name}.parquet")
    if part is not None:
        path = path / f"part-{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in TABLE_SCHEMAS[name].items()
        }
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(data_dir)


def read_rows(data_dir, name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def read_csv(data_dir, name):
    """Read a directory of CSV part files as a list of dicts with string values."""
    rows = []
    for path in sorted(Path(data_dir, f"{name}.csv").glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def read_json(data_dir, name):
    return json.loads(Path(data_dir, f"{name}.json").read_text(encoding="utf-8"))


def collect_rows(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def get_job_sql(job):
    """Return a job's DuckDB reference query from its sibling `_sql` module, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query against the input tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {name} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows and columns match, ignoring row order and comparing floats within `tolerance`."""
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert list(row) == list(expected_row)
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _is_close(row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {row}"


def _sort_key(row):
    normalized = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in row.values()
    ]
    return [
        repr(value)
        for value, raw in zip(normalized, row.values(), strict=True)
        if not isinstance(raw, float | list)
    ]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
