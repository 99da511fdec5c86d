"""Tests for ML models on a small synthetic dataset with known patterns, dirty rows and a reseller."""

import random
from datetime import date, timedelta

import pytest

from storefront.learning import queries
from tests.helpers import make_click_json, make_click_rows, collect_rows, write_tables

FIRST_DAY = date(2023, 1, 2)
RESELLER_ID = 1000


def is_regular(user):
    """Return True for even user IDs, which buy about monthly; odd IDs buy in one early month only."""
    return user % 2 == 0


def get_preference_group(entity_id):
    """Return the preference group for a user or product ID.

    Users buy only products in their own group, and only group 0 products have returns.
    """
    return entity_id % 3


def order_items():
    rng = random.Random(13)

    def make_item(user, day):
        product = rng.randrange(get_preference_group(user), 120, 3)
        return {
            "order_id": user * 1000 + day,
            "user_id": user,
            "product_id": product,
            "status": (
                "Returned"
                if get_preference_group(product) == 0 and day % 2
                else "Complete"
            ),
            "created_at": str(FIRST_DAY + timedelta(days=day)),
            "sale_price": rng.choice([20.0, 30.0, 40.0]),
        }

    items = [
        make_item(user, day + rng.randrange(28))
        for user in range(90)
        for day in (range(0, 700, 30) if is_regular(user) else [user] * 3)
    ]
    items += [make_item(RESELLER_ID, day) for day in range(700)]
    dirty_overrides = [
        {"sale_price": -900.0},
        {"created_at": "n/a"},
        {"product_id": -1},
    ]
    dirty_overrides += [{column: None} for column in items[0]]
    return [
        *items,
        *items[:5],
        *({**make_item(1, 2), **override} for override in dirty_overrides),
        {},
    ]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    products = [
        {"id": n, "category": f"category {get_preference_group(n)}"} for n in range(120)
    ]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        raw_order_items=order_items(),
        raw_products=[*products, *products[:9], {"id": 3}, {}],
    )


def assert_separates(scores, is_positive):
    """Assert that every key matching ``is_positive`` scores higher than every non-matching key."""
    positive_scores = [score for key, score in scores if is_positive(key)]
    negative_scores = [score for key, score in scores if not is_positive(key)]
    assert min(positive_scores) > max(negative_scores) >= 0


def test_regular_buyers_have_higher_predicted_revenue(spark, shop):
    predictions = queries.clv_prediction(spark, shop)
    assert_separates(
        collect_rows(predictions, "user_id", "predicted_revenue"), is_regular
    )


def test_one_time_buyers_have_higher_churn_probability(spark, shop):
    probabilities = collect_rows(
        queries.churn_prediction(spark, shop), "user_id", "churn_probability"
    )
    assert_separates(probabilities, lambda user: not is_regular(user))


def test_no_cluster_mixes_regular_and_one_time_buyers(spark, shop):
    assignments = collect_rows(
        queries.customer_clusters(spark, shop), "user_id", "cluster_id"
    )
    cluster_buyer_types = {(cluster, is_regular(user)) for user, cluster in assignments}
    assert sorted(cluster for cluster, _ in cluster_buyer_types) == [0, 1, 2, 3]


def test_frequently_returned_category_has_higher_return_risk(spark, shop):
    probabilities = collect_rows(
        queries.return_risk(spark, shop), "product_id", "return_probability"
    )
    assert_separates(probabilities, lambda product: get_preference_group(product) == 0)


def test_recommendations_match_customer_preference_group(spark, shop):
    recommendations = collect_rows(
        queries.product_recommendations(spark, shop), "user_id", "product_id"
    )
    group_matches = [
        get_preference_group(user) == get_preference_group(product)
        for user, product in recommendations
    ]
    assert sum(group_matches) >= 0.9 * len(group_matches) > 0


def test_converting_traffic_source_has_higher_purchase_propensity(spark, tmp_path):
    lines = []
    for day in range(200):
        source = ["Newsletter", "Banner", None, float("nan")][day % 4]
        visitor, start = f"{source}{day}", day * 24 * 3600
        lines.append(make_click_json(1, visitor, start, traffic_source=source))
        lines.append(
            make_click_json(
                2, visitor, start + 5, "purchase" if source == "Newsletter" else None
            )
        )
    lines += [make_click_json(None, None, 0), make_click_json(3, "undated", None), "{}"]
    data_dir = write_tables(tmp_path, raw_clickstream=make_click_rows(lines))
    sessions = queries.session_purchase_propensity(spark, data_dir)
    probabilities = collect_rows(
        sessions, "enhanced_session_id", "purchase_probability"
    )
    assert_separates(probabilities, lambda session: session.startswith("Newsletter"))


def test_forecast_captures_weekly_seasonality(spark, tmp_path):
    days = [date(2024, 12, 31) - timedelta(days=n) for n in range(20 * 7)]
    units = [
        {"product_category": category, "sold_at": str(day)}
        for category, base_demand in (("Hats", 2), ("", 6), (None, 1))
        for day in days
        for _ in range(base_demand * (3 if day.weekday() == 5 else 1))
    ]
    units += [
        {"product_category": "Unsold", "sold_at": sold_at} for sold_at in ("n/a", None)
    ]
    forecast = queries.demand_forecast(
        spark, write_tables(tmp_path, raw_inventory_items=units)
    )
    rows = collect_rows(forecast, "predicted_units", "actual_units")
    assert len(rows) == 2 * 28
    assert all(
        predicted == pytest.approx(actual, rel=0.02) for predicted, actual in rows
    )
