"""Test the physical plan properties that determine how the models perform at scale."""

import re

import pytest

from storefront.analytics import logistics
from storefront.models.catalog import MODELS, Models
from storefront.operators.projection import select_with_pushdown_barrier
from storefront.operators.skew import MIN_HOT_ROWS_SETTING
from storefront.plans import landing
from tests.helpers import get_physical_plan, settings


@pytest.fixture
def models(spark, data_root):
    return Models.from_folder(spark, str(data_root / "sf0.001"))


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_models_avoid_cross_joins_and_python_udfs(models, any_size):
    forbidden = {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "ArrowEvalPython",
    }
    for name in MODELS:
        assert not forbidden & set(get_plan_operators(models[name])), name


@pytest.mark.parametrize("name", [name for name in MODELS if name.startswith("stg_")])
def test_staging_does_not_shuffle(models, name):
    assert "Exchange" not in get_plan_operators(models[name])


def test_filter_does_not_reparse_json_payloads(models):
    carts_df = models["stg_clickstream"].filter(
        "event_action = 'cart' AND event_id > 0"
    )
    assert get_physical_plan(carts_df).count("from_json(") == 1


def test_pushdown_barrier_prevents_reparsing_timestamps(models):
    timestamps_df = select_with_pushdown_barrier(models["stg_orders"], "created_at_ts")
    june_df = timestamps_df.filter(
        "year(created_at_ts) = 2024 AND month(created_at_ts) = 6"
    )
    assert get_physical_plan(june_df).count("regexp_extract(") == 1
    assert get_scanned_columns(june_df) == [{"created_at"}]


def test_sessionization_shuffles_and_sorts_once_without_materializing(
    spark, models, any_size
):
    with settings(spark, {MIN_HOT_ROWS_SETTING: "1000"}):
        events_df = models["int_sessionized_events"]
    operators = get_plan_operators(events_df)
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)
    assert events_df.inputFiles() == models["raw_clickstream"].inputFiles()


def test_resolving_logistics_view_triggers_no_spark_job(spark, models, as_if_large):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "naming")
    try:
        assert models["int_order_logistics_joined"].columns
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert get_job_ids("naming") == []


def test_customer_orders_prune_columns_and_push_down_status_filter(models):
    orders_df = models["int_customer_orders"]
    assert {
        "order_id",
        "user_id",
        "status",
        "created_at",
        "sale_price",
    } in get_scanned_columns(orders_df)
    assert "Not(In(status, [Cancelled,Returned]))" in get_physical_plan(orders_df)


def test_margins_read_only_keys_costs_and_locations(models):
    scans = get_scanned_columns(models["fct_logistics_optimization"])
    assert {"id", "cost", "product_distribution_center_id"} in scans
    assert {"id", "latitude", "longitude"} in scans


def test_large_tables_are_not_broadcast(models, as_if_large):
    for name in ("int_customer_orders", "dim_products", "fct_logistics_optimization"):
        assert "BroadcastExchange" not in get_plan_operators(models[name]), name


def test_rankings_apply_window_group_limit_before_shuffle(models):
    ranking_df = logistics.find_loss_making_products(
        models["fct_logistics_optimization"]
    )
    assert re.search(r"row_number\(\), 10, Partial", get_physical_plan(ranking_df))


def test_loading_single_dataset_pushes_down_file_path_filter(models):
    validated_df = landing.validate_records(models["csv_records"], ["users"])
    assert "StringStartsWith(file_path,raw/users)" in get_physical_plan(validated_df)
