"""Tests for SCD Type 2 customer history and PII erasure. All customer data is synthetic."""

from datetime import date

import pytest

from storefront.plans import customer_history, erasure
from storefront.sources.raw import create_seeded_warehouse
from tests.helpers import (
    assert_matches_sql_spec,
    assert_same_rows,
    make_click_rows,
    make_raw_df,
    collect_rows,
    stop_before_publishing,
    write_tables,
)


def test_history_tracks_changes_across_interrupted_and_replayed_loads(spark, warehouse):
    def load_snapshot(month, *user_emails):
        users_df = make_raw_df(
            spark,
            "raw_users",
            [{"id": user_id, "email": email} for user_id, email in user_emails],
        )
        customer_history.apply_user_snapshot(users_df, date(2025, month, 1), warehouse)

    load_snapshot(1, (1, None), (1, "a"), (2, None), (3, "c"), (None, "x"))
    with stop_before_publishing(customer_history.CUSTOMER_HISTORY):
        load_snapshot(3, (1, "lost"))
    load_snapshot(3, (1, "typo"))
    for _ in range(2):
        load_snapshot(3, (1, "b"), (2, None), (4, ""))
    load_snapshot(5, (1, "a"), (2, ""))
    load_snapshot(3, (1, "b"))
    with pytest.raises(customer_history.OutOfOrderLoadError):
        load_snapshot(4, (1, "late"))

    history_table = warehouse.table(customer_history.CUSTOMER_HISTORY)
    assert history_table.version == 4
    versions_df = history_table.read().selectExpr(
        "user_id", "month(valid_from)", "month(valid_to)", "email"
    )
    expected = [(1, 1, 3, "a"), (1, 3, 5, "b"), (1, 5, None, "a"), (2, 1, 5, None)]
    expected += [(2, 5, None, ""), (3, 1, None, "c"), (4, 3, None, "")]
    assert_same_rows(collect_rows(versions_df), expected)


def test_erasure_nulls_only_pii_and_is_safe_to_retry(spark, tmp_path):
    redacted_by_original = {
        '{"ip_address":"192.0.2.1","user_id":1.0,"city":NaN}': (
            '{"ip_address": null,"user_id":1.0,"city":NaN}'
        ),
        r'{"user_id": "1", "via": {"ip_address": 7}, "\u0069p_address": ["\"},", 2] }': (
            r'{"user_id": "1", "via": {"ip_address": 7}, "\u0069p_address": null}'
        ),
    }
    unchanged_payloads = [
        '{"user_id": 1, "uri": "ip_address"}',
        '{"user_id": 1, "ip_address": "cut',
    ]
    unchanged_payloads += [
        '{"user_id": 2, "ip_address": "192.0.2.2", "created_at": "2024-07-01"}'
    ]
    unchanged_payloads += [
        '{"user_id": 9, "ip_address": "192.0.2.9", "created_at": "2020-01-01"}'
    ]
    data_dir = write_tables(
        tmp_path,
        raw_users=[
            {"id": n, "email": "e", "created_at": "2020-01-01"} for n in (1, 1, 2, None)
        ],
        raw_events=[
            {"user_id": n, "ip_address": "192.0.2.3"} for n in (1.0, 1.5, 2.0, None)
        ],
        raw_clickstream=make_click_rows([*redacted_by_original, *unchanged_payloads]),
    )
    warehouse = create_seeded_warehouse(spark, data_dir, *erasure.ACTIVITY_TABLES)
    with stop_before_publishing("raw_events"):
        erasure.erase_inactive_customers(warehouse, date(2024, 7, 1))
    report_df = erasure.erase_inactive_customers(warehouse, date(2024, 7, 1))

    assert_matches_sql_spec(report_df, "inactive_customer_erasure", data_dir)
    events_df = warehouse.read("raw_events")
    assert events_df.count() == 4 and collect_rows(
        events_df.filter("ip_address IS NULL"), "user_id"
    ) == [(1,)]
    stored_payloads = [
        row.event_data for row in warehouse.read("raw_clickstream").collect()
    ]
    assert sorted(stored_payloads) == sorted(
        [*redacted_by_original.values(), *unchanged_payloads]
    )
