"""Tests for audits and reconciliations, using rows with one injected defect each."""

from datetime import timedelta

from storefront.quality import ingestion, queries
from tests.helpers import (
    START,
    assert_same_rows,
    make_click_rows,
    make_raw_df,
    collect_rows,
    write_tables,
)


def test_payload_profile_reports_new_keys_and_type_changes(spark, tmp_path):
    # The last two lines are deliberately not valid JSON objects.
    lines = [
        '{"id": 1, "city": NaN}',
        '{"id": 2.5, "city": null}',
        '{"id": "3", "city": "NaN"}',
    ]
    lines += ['{"app": {"id": 1}, "tags": [], "beta": true}', "{}", '{"id": 4', "[5]"]
    data_dir = write_tables(tmp_path, raw_clickstream=make_click_rows(lines))
    profile_df = queries.click_payload_profile(spark, data_dir)
    assert_same_rows(
        collect_rows(profile_df, "payload_key", "json_type", "declared", "row_count"),
        [
            ("id", "number", True, 2),
            ("id", "string", True, 1),
            ("city", "null", True, 2),
            ("city", "string", True, 1),
            ("app", "object", False, 1),
            ("tags", "array", False, 1),
            ("beta", "boolean", False, 1),
        ],
    )


def test_recent_loads_window_bounds_are_inclusive(spark):
    raw_df = make_raw_df(spark, "raw_clickstream", make_click_rows(["{}"] * 70))
    loads_df = ingestion.get_recent_loads(raw_df, now=START + timedelta(minutes=65))
    time_offsets = sorted(row.last_ingested_at - START for row in loads_df.collect())
    assert time_offsets == [timedelta(minutes=minute) for minute in range(5, 66)]


def test_stock_reconciliation_detects_each_discrepancy_type(spark, tmp_path):
    sales = [
        (1, 10, 7),
        (1, 10, 7),
        (2, 11, 7),
        (2, 12, 7),
        (3, 13, 8),
        (4, 14, None),
        (9, 15, 7),
    ]
    order_items = [
        {
            "inventory_item_id": unit_id,
            "order_id": order_id,
            "product_id": product_id,
            "status": "Shipped",
        }
        for unit_id, order_id, product_id in sales
    ]
    order_items.append({"inventory_item_id": 1, "order_id": 16, "status": "Returned"})
    sold_at = {1: "2024-01-01", 2: "2024-01-01", 3: "2024-01-01", 4: "n/a", 5: None}
    inventory_items = [
        {"id": unit_id, "product_id": 7, "sold_at": day}
        for unit_id, day in sold_at.items()
    ]
    data_dir = write_tables(
        tmp_path, raw_order_items=order_items, raw_inventory_items=inventory_items
    )
    discrepancies_df = queries.stock_sale_reconciliation(spark, data_dir)
    assert dict(collect_rows(discrepancies_df, "inventory_item_id", "problem")) == {
        2: "sold_twice",
        3: "other_product",
        4: "still_in_stock",
        9: "unknown_unit",
    }


def test_items_missing_from_margins_report_first_unmatched_join_key(
    spark, tmp_path, any_size
):
    foreign_keys = {
        1: (1, 1),
        2: (9, 9),
        3: (None, 1),
        4: (2, 9),
        5: (1, 9),
        6: (1, None),
    }
    data_dir = write_tables(
        tmp_path,
        raw_order_items=[
            {"id": item_id, "inventory_item_id": unit_id, "user_id": user_id}
            for item_id, (unit_id, user_id) in foreign_keys.items()
        ],
        raw_inventory_items=[
            {"id": unit_id, "product_distribution_center_id": center_id}
            for unit_id, center_id in [(1, 1), (1, 9), (2, None), (None, 1)]
        ],
        raw_users=[{"id": 1}, {"id": 1}, {"id": None}],
        raw_distribution_centers=[{"id": 1}, {"id": None}],
    )
    missing_df = queries.logistics_missing_items(spark, data_dir)
    assert_same_rows(
        collect_rows(missing_df, "order_item_id", "missing_link"),
        [(2, "unit"), (3, "unit"), (4, "center"), (5, "user"), (6, "user")],
    )
