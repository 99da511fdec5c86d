"""Compare each query with its SQL spec, where one exists, on ordinary, skewed and empty tables."""

import random
import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from storefront.queries import QUERIES
from storefront.sources.schemas import RAW_TABLES
from storefront.specs import SQL_FILES
from tests.helpers import LARGE_DATA_SETTINGS, assert_matches_sql_spec, write_tables

# Queries without a SQL spec run only on empty tables, where they must return no rows.
CASES = [
    (scenario, name)
    for scenario in ("ordinary", "skewed", "empty")
    for name in QUERIES
    if name in SQL_FILES or scenario == "empty"
]
CONCURRENT_CASES = 6

HOT_COLUMNS = {
    "raw_users": ["country"],
    "raw_orders": ["user_id", "created_at"],
    "raw_order_items": ["user_id", "order_id", "product_id", "inventory_item_id"],
    "raw_products": ["id", "distribution_center_id"],
    "raw_inventory_items": ["product_id", "product_distribution_center_id"],
    "raw_distribution_centers": [],
    "raw_events": ["user_id", "session_id", "uri"],
}


def _add_skew_and_noise(rows, hot_columns, rng):
    """Set about a third of each hot column to one value, then add random nulls and duplicates."""
    hot_values = {
        column: next(row[column] for row in rows if row[column])
        for column in hot_columns
    }
    for row in rows:
        row.update(
            {
                column: value
                for column, value in hot_values.items()
                if rng.random() < 1 / 3
            }
        )
        row.update({column: None for column in row if rng.random() < 0.03})
    return rows + rng.sample(rows, len(rows) // 10)


@pytest.fixture(scope="module")
def skewed_dir(data_root, tmp_path_factory):
    """Write a copy of the smallest dataset with synthetic hot keys, nulls and duplicates."""
    rng = random.Random(7)
    tables = {
        name: pq.read_table(data_root / "sf0.001" / f"{name}.parquet").to_pylist()
        for name in RAW_TABLES
    }
    for name, hot_columns in HOT_COLUMNS.items():
        tables[name] = _add_skew_and_noise(tables[name], hot_columns, rng)
    clicks = tables["raw_clickstream"]
    for row in clicks[::3]:
        row["event_data"] = re.sub(
            '"session_id": "[^"]*"', '"session_id": "x"', row["event_data"]
        )
    for row in clicks[1::6]:
        row["event_data"] = clicks[1]["event_data"]
    return write_tables(tmp_path_factory.mktemp("skewed"), **tables)


@pytest.fixture(scope="module")
def scenarios(spark, data_root, skewed_dir, tmp_path_factory):
    """Return the Spark session and data directory for each scenario.

    The skewed scenario exercises the large-data code paths and uses a different time zone.
    """
    skewed_session = spark.newSession()
    for key, value in {
        **LARGE_DATA_SETTINGS,
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }.items():
        skewed_session.conf.set(key, value)
    return {
        "ordinary": (spark, str(data_root / "sf0.01")),
        "skewed": (skewed_session, skewed_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }


def compare(name, spark, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    if name in SQL_FILES:
        assert_matches_sql_spec(result_df, name, data_dir)
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def comparisons(request, scenarios):
    """Run the selected cases concurrently, since Spark is mostly idle on small tables."""
    tests = [item for item in request.session.items if item.module is request.module]
    selected = [
        (test.callspec.params["tables"], test.callspec.params["name"]) for test in tests
    ]
    pool = ThreadPoolExecutor(CONCURRENT_CASES)
    yield {
        (scenario, name): pool.submit(compare, name, *scenarios[scenario])
        for scenario, name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_spec(comparisons, tables, name):
    comparisons[tables, name].result()
