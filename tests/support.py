"""Helpers for building small inputs and comparing results."""

import importlib
import json
import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from issueclock import schemas

CONCURRENT_QUERIES = 5

NOON = datetime(2025, 2, 3, 12, tzinfo=UTC)
HOUR_FOLDER = "topics/git_data/year=2025/month=02/day=03/hour=12"


def to_arrow(schema, rows):
    """Build an Arrow table from dicts or tuples. Fields missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema, rows):
    return spark.createDataFrame(to_arrow(schema, rows), schema)


def write_tables(folder, **tables):
    """Write all input tables to `folder` as Parquet. Tables not provided are written empty."""
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            to_arrow(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_file(root, path, content):
    file = Path(root, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content if isinstance(content, bytes) else content.encode())
    return file


def get_file_mtimes(root):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(root).rglob("*")
        if file.is_file()
    }


def issue(number, days=0, **fields):
    closed_date = date(2024, 2, 27) + timedelta(days)
    return {
        "id": number,
        "title": f"title {number}",
        "body": f"body {number}",
        "state": "closed",
        "created_at": "2024-02-27T23:59:00Z",
        "closed_at": f"{closed_date}T23:59:30Z",
        **fields,
    }


def message(*issues, **fields):
    return {
        "id": 1,
        "name": "app",
        "full_name": "team/app",
        "language": "Go",
        "stars": 5,
        "created_at": "2021-01-01T00:00:00Z",
        "closed_issues": list(issues),
        **fields,
    }


def message_json(*issue_ids, **fields):
    return json.dumps(message(*map(issue, issue_ids), **fields))


def make_stored_row(row_id, days=0, **fields):
    created_at = fields.pop("created_at", date(2023, 1, 1))
    return {
        "row_id": row_id,
        "issue_id": row_id,
        "title": "",
        "body": "",
        "state": "closed",
        "created_at": created_at,
        "closed_at": None if days is None else created_at + timedelta(days),
        "language": "Go",
        "stars": 1,
        "duration_class": 1,
        **fields,
    }


def collect_dicts(df):
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Return the sorted values of one column, or tuples for multiple columns, nulls first."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_reference_sql(query):
    """Return the reference SQL for a named query, or None if it has none."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).arrow().read_all()


def assert_matches_sql(df, sql, data_dir):
    """Assert equal schemas and rows, ignoring row order; doubles must agree to nine digits."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual.schema) == _column_types(expected.schema)
    assert actual.num_rows == expected.num_rows
    sorted_rows = [
        sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _column_types(fields):
    def normalize_type(data_type):
        if pa.types.is_list(data_type):
            return [normalize_type(data_type.value_type)]
        if pa.types.is_struct(data_type):
            return _column_types(data_type)
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in fields]


def _sort_key(row):
    normalized = [
        value.astimezone(UTC) if isinstance(value, datetime) else value
        for value in row.values()
    ]
    non_floats = [repr(value) for value in normalized if not isinstance(value, float)]
    return non_floats, [value for value in normalized if isinstance(value, float)]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
