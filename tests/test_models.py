"""Tests for the data models' business rules, using handcrafted edge cases."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from storefront.models import queries
from storefront.models.catalog import MODELS, Models
from tests.helpers import (
    assert_same_rows,
    make_click_json,
    make_click_rows,
    make_raw_df,
    collect_rows,
    settings,
    write_tables,
)


def make_models(spark, **tables):
    return Models(lambda name: make_raw_df(spark, name, tables.get(name, [])))


def collect_staged_column(spark, lines, column):
    events = make_models(spark, raw_clickstream=make_click_rows(lines))[
        "stg_clickstream"
    ]
    return [row[column] for row in events.orderBy("metadata_filename").collect()]


def test_models_are_listed_in_dependency_order():
    names = list(MODELS)
    for index, model in enumerate(MODELS.values()):
        assert all(
            name.startswith("raw_") or name in names[:index] for name in model.inputs
        )


def test_user_ids_are_normalized_to_strings(spark):
    expected = {
        "5.0": "5",
        "5": "5",
        '"5"': "5",
        '"5.0"': "5.0",
        "900007611.0": "900007611",
        "1e16": "10000000000000000",
        "5.5": "5.5",
        '""': "",
        r'"gäst \"x\""': 'gäst "x"',
        "NaN": "anonymous",
        '"NaN"': "anonymous",
        "null": "anonymous",
        '"null"': "null",
    }
    lines = [f'{{"user_id": {literal}}}' for literal in expected]
    lines += ["{}", '{"USER_ID": 1, "client": {"user_id": 2}}']
    assert collect_staged_column(spark, lines, "user_id") == [
        *expected.values(),
        "anonymous",
        "anonymous",
    ]


def test_event_ids_are_parsed_from_integers_or_digit_strings(spark):
    expected = {"17": 17, '"17"': 17, '"017"': 17, "17.0": 17, "1e2": 100, "-3": -3}
    expected[str(2**63 - 1)] = 2**63 - 1
    expected |= dict.fromkeys(
        ['"x"', '"-3"', '"17.0"', '" 1"', "1.5", "true", "NaN", str(2**63)]
    )
    lines = [f'{{"id": {literal}}}' for literal in expected]
    assert collect_staged_column(spark, lines, "event_id") == list(expected.values())


def test_text_fields_are_decoded_but_not_trimmed(spark):
    expected = {
        r'" 店 "': " 店 ",
        '""': "",
        '"a: NaN,"': "a: NaN,",
        "NaN": None,
        '"NaN"': None,
    }
    expected |= dict.fromkeys([r'"\"NaN\""', r'"\u0022NaN\u0022"'], '"NaN"')
    lines = [f'{{"uri": {literal}}}' for literal in expected]
    lines += [r'{"note": "a \"NaN\"", "user_id": NaN, "uri": NaN}']
    assert collect_staged_column(spark, lines, "page_url") == [*expected.values(), None]


def test_rejects_lines_that_are_not_a_single_json_object(spark):
    # These invalid lines are synthetic test data.
    invalid_lines = [
        "",
        "null",
        "5",
        '"ping"',
        "[]",
        '[{"id": 1}]',
        '{"id": 1',
        '{"id": 1,}',
        "{'id': 1}",
    ]
    invalid_lines += ['{"id": 1} x', '{"id": 1}}', '{"id": 1}]']
    invalid_lines += ['{"id": 1}{"id": 2}', '{"id": 1},{"id": 2}']
    invalid_lines += [r'{"uri": "\q"}', '{"other": tru}', '{"id": 1}]}', "timed out"]
    invalid_lines += [
        '{"id":1}],"closed":true} garbage',
        '{"id":2}],"x":[',
        '{"id":2},{}],"x":[0',
    ]
    invalid_lines += ['{"user_id": Infinity}', '{"other": [-INF]}', '{"id": 1}, "x": 2']
    valid_line = ' {"id": 9, "uri": "/Info/Infinity"}\r'
    models = make_models(
        spark, raw_clickstream=make_click_rows([*invalid_lines, valid_line])
    )
    assert collect_rows(models["stg_clickstream"], "event_id") == [(9,)]
    assert sorted(
        row.event_data for row in models["non_event_lines"].collect()
    ) == sorted(invalid_lines)


def test_sessions_split_when_gap_exceeds_1800_whole_seconds(spark, any_size):
    cases = [
        ("a", 0, 1, "a-1"),
        ("a", 1800, 0, "a-1"),
        ("a", 3601, 1, "a-2"),
        ("a", 3601, 0, "a-2"),
        ("a", None, 0, "a-2"),
        ("a", None, 1, "a-3"),
        ("b", 0.9, 1, "b-1"),
        ("b", 1801, 1, "b-2"),
        ("b", 3601.9, 0, "b-2"),
        ("", None, 1, "-1"),
        (None, 0, 1, None),
        (None, 5, 0, None),
    ]
    lines = [
        make_click_json(n, visitor, seconds)
        for n, (visitor, seconds, *_) in enumerate(cases)
    ]
    events = make_models(spark, raw_clickstream=make_click_rows(lines[::-1]))[
        "int_sessionized_events"
    ]
    result = collect_rows(
        events.orderBy("event_id"), "is_new_session_flag", "enhanced_session_id"
    )
    assert result == [case[2:] for case in cases]


def test_journey_joins_users_on_exact_id_string(spark, any_size):
    users = [
        {"id": 5, "first_name": "Ada", "last_name": "Oak"},
        {"id": 5, "first_name": None, "last_name": "Oak"},
        {"id": None, "first_name": "No", "last_name": "Id"},
    ]
    lines = [
        make_click_json(n, "s", n, user_id=user)
        for n, user in enumerate([5.0, "05", None, 6])
    ]
    models = make_models(spark, raw_users=users, raw_clickstream=make_click_rows(lines))
    assert_same_rows(
        collect_rows(
            models["fct_clickstream_sessions"], "event_id", "user_id", "customer_name"
        ),
        [
            (0, 5, "Ada Oak"),
            (0, 5, None),
            (1, None, None),
            (2, None, None),
            (3, None, None),
        ],
    )


@pytest.mark.parametrize("visitors", [1, 400])
def test_journey_avoids_partition_skew_for_anonymous_events(
    spark, as_if_large, visitors
):
    anonymous_ids = [None, "", "guest"]
    lines = [
        make_click_json(n, f"s{n % visitors}", n, user_id=anonymous_ids[n % 3])
        for n in range(800)
    ]
    users = [{"id": n} for n in range(50)]
    models = make_models(spark, raw_users=users, raw_clickstream=make_click_rows(lines))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = Counter(
            collect_rows(models["fct_clickstream_sessions"], spark_partition_id())
        )
    assert partition_sizes.total() == len(lines)
    assert max(partition_sizes.values()) < len(lines) / 2


def test_customer_segment_boundaries(spark):
    cases = {
        1: ([500.01], "High Value"),
        2: ([499.9, 0.1], "Medium Value"),
        3: ([0.1] * 1000, "Medium Value"),
        4: ([99.99], "Low Value"),
        5: ([0.1, 0.2, -0.3], "Lead"),
        6: ([-5.0], "Lead"),
        7: ([None], "Lead"),
        8: ([], "Lead"),
    }
    items = [
        {"user_id": user, "status": "Complete", "sale_price": price}
        for user, (prices, _) in cases.items()
        for price in prices
    ]
    excluded_statuses = ("Cancelled", "Returned", None)
    items += [
        {"user_id": 8, "status": status, "sale_price": 900.0}
        for status in excluded_statuses
    ]
    models = make_models(
        spark, raw_users=[{"id": user} for user in cases], raw_order_items=items
    )
    result = dict(
        collect_rows(models["int_customer_orders"], "user_id", "customer_segment")
    )
    assert result == {user: segment for user, (_, segment) in cases.items()}


def test_average_order_value_is_mean_of_non_null_item_prices(spark):
    item = {"user_id": 1, "order_id": 1, "status": "returned"}
    items = [{**item, "sale_price": price} for price in (10.0, 20.0, None)]
    models = make_models(spark, raw_users=[{"id": 1}], raw_order_items=items)
    customers = models["int_customer_orders"]
    assert collect_rows(customers, "total_orders", "average_order_value") == [(1, 15.0)]


def test_daily_sales_are_sorted_by_date_descending_nulls_first(spark, tmp_path):
    days = ["2024-01-01", "2024-01-01 23:59:59+07:00", "2024-01-03", "n/a"]
    orders = [{"order_id": n, "created_at": day} for n, day in enumerate(days)]
    result = queries.fct_daily_sales(spark, write_tables(tmp_path, raw_orders=orders))
    assert collect_rows(result) == [
        (None, 1, 0, None, 0, 1),
        (datetime(2024, 1, 3), 1, 0, None, 0, 2),
        (datetime(2024, 1, 1), 2, 0, None, 0, None),
    ]


@pytest.mark.parametrize(
    ("items", "figures"),
    [
        ([("Returned", 10.0)], (0.0, 10.0, -10.0, 0.0)),
        ([("Complete", 10.0), ("Returned", 20.0)], (10.0, 20.0, -10.0, 200.0)),
        ([("Complete", None)], (None, 0.0, None, 0.0)),
        ([(None, 10.0)], (0.0, 0.0, 0.0, 0.0)),
    ],
)
def test_revenue_metrics(spark, items, figures):
    rows = [{"status": status, "sale_price": price} for status, price in items]
    revenue = make_models(spark, raw_order_items=rows)["fct_revenue_performance"]
    assert collect_rows(revenue.drop("report_date", "total_orders")) == [figures]


def test_margins_require_matching_join_keys_and_coordinates(spark):
    user_coordinates = {1: (40.0, -74.0), 2: (34.0, -118.0), 3: (None, -74.0)}
    models = make_models(
        spark,
        raw_users=[
            {"id": n, "latitude": lat, "longitude": lng}
            for n, (lat, lng) in user_coordinates.items()
        ],
        raw_distribution_centers=[{"id": 1, "latitude": 40.0, "longitude": -74.0}],
        raw_inventory_items=[
            {"id": center, "cost": 10.1, "product_distribution_center_id": center}
            for center in (1, 99)
        ],
        raw_order_items=[
            {
                "order_id": user,
                "user_id": user,
                "inventory_item_id": unit,
                "sale_price": 30.3,
            }
            for user, unit in [(1, 1), (2, 1), (3, 1), (4, 1), (1, 99), (1, None)]
        ],
    )
    margins = models["fct_logistics_optimization"].orderBy("order_id")
    result = collect_rows(margins, "estimated_shipping_cost", "net_profit_margin")
    assert result == [(2.0, 18.2), (198.18, -177.98), (None, None)]
