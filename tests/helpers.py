"""Helpers for building test tables and comparing results."""

import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storefront.operators.skew import MIN_HOT_ROWS_SETTING
from storefront.sources.schemas import RAW_TABLES
from storefront.sources.warehouse import Table
from storefront.specs import load_sql_spec

START = datetime(2024, 6, 1)

# Disable automatic broadcast joins and lower the hot-key threshold to a few rows.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_HOT_ROWS_SETTING: "4",
}


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


@contextmanager
def stop_before_publishing(table_name):
    """Inject a failure just before the enclosed job publishes a change to the table."""
    original_publish = Table._publish

    def publish_or_fail(table, *args):
        if table.location.endswith(f"/{table_name}"):
            raise RuntimeError("stopped on purpose")
        original_publish(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Table, "_publish", publish_or_fail)
        yield


def make_df(spark, ddl, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(RAW_TABLES[table_name]))


def make_raw_df(spark, table_name, rows):
    """Create a raw table DataFrame from dictionaries; omitted columns are null."""
    return spark.createDataFrame(
        _make_arrow_table(table_name, rows), RAW_TABLES[table_name]
    )


def append_rows(data_dir, table_name, rows):
    """Append rows to a raw table in ``data_dir`` as a new Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir, **tables):
    """Write all raw tables to ``data_dir``; omitted tables are written empty."""
    for table_name in RAW_TABLES:
        append_rows(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def write_files(base_dir, files):
    """Write text files from a mapping of relative path to content and return ``base_dir``."""
    for relative_path, text in files.items():
        path = Path(base_dir, relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(base_dir)


def timestamp_at(seconds):
    """Return ``START`` plus ``seconds`` as a timestamp string, or None if ``seconds`` is None."""
    return None if seconds is None else str(START + timedelta(seconds=seconds))


def make_click_json(event_id, session_id, seconds, event_type="home", **fields):
    """Serialise a click event as a JSON line."""
    event = {"id": event_id, "session_id": session_id, "event_type": event_type}
    return json.dumps({**event, "created_at": timestamp_at(seconds), **fields})


def make_click_rows(lines, prefix="file"):
    """Build raw click table rows, with a separate source file for each line."""
    return [
        {
            "event_data": line,
            "metadata_filename": f"{prefix}-{index:04d}.json",
            "metadata_file_row_number": 1,
            "ingested_at": START + timedelta(minutes=index),
        }
        for index, line in enumerate(lines)
    ]


def make_click_file_rows(files):
    """Build ``click_files`` rows from a mapping of file name to body."""
    return [
        {"file_name": name, "arrived_at": START, "body": body}
        for name, body in files.items()
    ]


def make_csv_record_rows(files):
    """Build ``csv_records`` rows from a mapping of file path to records."""
    return [
        {"file_path": path, "record_no": record_no, "record_text": text}
        for path, records in files.items()
        for record_no, text in enumerate(records, 1)
    ]


def collect_rows(df, *columns):
    """Collect a DataFrame as tuples, optionally selecting only the given columns."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def get_physical_plan(df):
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def brute_force_min_cost(costs, capacities):
    """Return the minimum cost of assigning as many jobs as capacity allows, by exhaustive search."""
    min_costs = {tuple(capacities): 0}
    for job_costs in costs:
        for remaining, cost in list(min_costs.items()):
            for source in filter(remaining.__getitem__, range(len(remaining))):
                next_state = (
                    *remaining[:source],
                    remaining[source] - 1,
                    *remaining[source + 1 :],
                )
                min_costs[next_state] = min(
                    min_costs.get(next_state, float("inf")), cost + job_costs[source]
                )
    return min((sum(remaining), cost) for remaining, cost in min_costs.items())[1]


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the raw tables in ``data_dir``; return column names and rows."""
    with duckdb.connect() as connection:
        for table_name in RAW_TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
            )
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 5) for value in row if isinstance(value, float)]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql_spec(df, spec_name, data_dir):
    """Assert that the columns and rows of ``df`` match the named SQL spec run on ``data_dir``."""
    columns, expected = run_sql(data_dir, load_sql_spec(spec_name))
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected)
