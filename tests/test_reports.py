"""Test the reports' business rules on handcrafted edge cases."""

import itertools
import random
from collections import Counter
from datetime import date, timedelta

import pytest

from storefront.analytics import navigation, queries
from storefront.models.staging import click_events
from tests.helpers import (
    START,
    assert_same_rows,
    timestamp_at,
    make_click_json,
    make_click_rows,
    make_raw_df,
    collect_rows,
    write_tables,
)

WEEK_SECONDS = 7 * 24 * 3600


def make_session_clicks(**actions_by_visitor):
    """Build raw click rows with one session per visitor, where the n-th event has the URI /n."""
    return make_click_rows(
        make_click_json(step, visitor, step, action, uri=f"/{step}")
        for visitor, actions in actions_by_visitor.items()
        for step, action in enumerate(actions)
    )


def make_order_items(*purchases):
    """Build raw order items from (user, day, price) tuples."""
    defaults = {"status": "Shipped"}
    return [
        {
            **defaults,
            "order_id": n,
            "user_id": user,
            "created_at": day,
            "sale_price": price,
        }
        for n, (user, day, price) in enumerate(purchases)
    ]


def test_funnel_steps_must_occur_in_order(spark, tmp_path):
    clicks = make_session_clicks(
        buys=["product", "home", "cart", None, "purchase"],
        buys_first=["purchase", "product", "cart"],
        carts_first=["cart", "product", "purchase"],
        views_nothing=["Product", "cart", "purchase"],
    )
    funnel_df = queries.session_funnel(
        spark, write_tables(tmp_path, raw_clickstream=clicks)
    )
    assert collect_rows(funnel_df) == [(START.date(), 4, 3, 2, 1, 0.25)]


def test_cart_is_abandoned_unless_purchase_follows_last_cart_event(spark, tmp_path):
    clicks = make_session_clicks(
        buys=["product", "cart", "purchase"],
        returns_to_cart=["product", "cart", "purchase", "product", "cart", "product"],
        only_cart=["cart"],
    )
    carts_df = queries.abandoned_carts(
        spark, write_tables(tmp_path, raw_clickstream=clicks)
    )
    pages = dict(collect_rows(carts_df, "enhanced_session_id", "product_page"))
    assert pages == {"returns_to_cart-1": "/3", "only_cart-1": None}


@pytest.mark.parametrize("count", [2, 5, 100])
def test_top_paths_are_complete_and_exact_with_small_chunks(spark, count):
    rng = random.Random(12)
    sessions = [rng.choices(["a", "b", None], k=rng.randint(1, 4)) for _ in range(60)]
    sessions += [list("abc" * 5)] * 8 + [list("cba" * 5)] * 2 + [list("ab" * 30)]
    path_counts = Counter(
        ">".join(action or "(none)" for action, _ in itertools.groupby(actions))
        for actions in sessions
    )
    top_paths = sorted(path_counts.items(), key=lambda entry: (-entry[1], entry[0]))[
        :count
    ]

    clicks = make_session_clicks(
        **{f"visitor{n}": actions for n, actions in enumerate(sessions)}
    )
    events_df = click_events(make_raw_df(spark, "raw_clickstream", clicks))
    assert_same_rows(
        collect_rows(
            navigation.find_top_journey_paths(events_df, count, piece_events=4)
        ),
        [
            (rank, path, n, n / len(sessions))
            for rank, (path, n) in enumerate(top_paths, 1)
        ],
    )


@pytest.mark.parametrize(
    "crawled, is_listed", [("ab", True), ("ca", False), ("za", False)]
)
def test_long_path_is_assembled_only_if_it_wins_tiebreak(
    spark, monkeypatch, crawled, is_listed
):
    def most_common_paths_spy(chunks_df, count):
        chunk_counts.append(chunks_df.count())
        return original_most_common_paths(chunks_df, count)

    original_most_common_paths = navigation._most_common_paths
    chunk_counts = []
    monkeypatch.setattr(navigation, "_most_common_paths", most_common_paths_spy)
    clicks = make_session_clicks(one=["b"], other=["c"], crawler=list(crawled * 20))
    events_df = click_events(make_raw_df(spark, "raw_clickstream", clicks))
    paths_df = navigation.find_top_journey_paths(events_df, count=2, piece_events=4)
    expected = sorted(["b", "c", ">".join(crawled * 20)])[:2]
    assert sorted(collect_rows(paths_df, "path_rank", "journey_path")) == list(
        enumerate(expected, 1)
    )
    assert (max(chunk_counts) > 2) == is_listed


def test_attribution_window_includes_both_bounds(spark, tmp_path, any_size):
    views = [
        (-0.5, "Early"),
        (0, "Search"),
        (0, "Email"),
        (9, None),
        (WEEK_SECONDS + 0.5, "Late"),
    ]
    views += [
        (WEEK_SECONDS, "Banner"),
        (WEEK_SECONDS, "Social"),
        (WEEK_SECONDS, "Social"),
    ]
    orders = [(1, WEEK_SECONDS), (1, 3 * WEEK_SECONDS), (1, None), (None, WEEK_SECONDS)]
    data_dir = write_tables(
        tmp_path,
        raw_events=[
            {
                "user_id": user,
                "created_at": timestamp_at(seconds),
                "traffic_source": source,
            }
            for seconds, source in views
            for user in (1.0, 1.5, None)
        ],
        raw_orders=[
            {"user_id": user, "created_at": timestamp_at(seconds)}
            for user, seconds in orders
        ],
    )
    attributed_df = queries.order_attribution(spark, data_dir)
    assert_same_rows(
        collect_rows(attributed_df, "touches", "first_source", "last_source"),
        [(5, "Email", "Social"), *[(0, None, None)] * 3],
    )


def test_identity_stitching_links_households_transitively(spark, tmp_path):
    links = [("a", 3.0), ("a", 2.9), ("b", 2.0), ("b", 1.0), ("c", 3.0), ("c", None)]
    links += [("alone", 7.0), ("anonymous", None), (" ", 7.0), (" ", 1.0), (None, 8.0)]
    events = [{"session_id": session, "user_id": user} for session, user in links]
    assert_same_rows(
        collect_rows(
            queries.identity_stitching(spark, write_tables(tmp_path, raw_events=events))
        ),
        [
            *((session, 1, 3, 3) for session in "abc"),
            ("alone", 7, 1, 1),
            ("anonymous", None, 0, 1),
        ],
    )


def test_rolling_buyer_count_uses_28_day_window(spark, tmp_path):
    items = make_order_items(
        (1, "2024-01-01", 1.0), (1, "2024-01-02", None), (None, "2024-01-30", 2.0)
    )
    rolling_df = queries.revenue_rolling(
        spark, write_tables(tmp_path, raw_order_items=items)
    )
    metrics_by_day = {row[0]: row[1:] for row in collect_rows(rolling_df)}
    assert sorted(metrics_by_day) == [
        date(2024, 1, 1) + timedelta(days=n) for n in range(30)
    ]
    assert metrics_by_day[date(2024, 1, 7)] == (0.0, 1.0, 1.0, 1)
    assert metrics_by_day[date(2024, 1, 29)] == (0.0, 0.0, 0.0, 1)
    assert metrics_by_day[date(2024, 1, 30)] == (2.0, 2.0, 2.0, 0)


def test_refund_downgrades_customer_segment(spark, tmp_path):
    prices = {1: 60.0, 2: 40.0, 3: 400.0, 4: -400.01}
    items = make_order_items(
        *((1, f"2024-01-0{day}", price) for day, price in prices.items())
    )
    history_df = queries.segment_history(
        spark, write_tables(tmp_path, raw_order_items=items)
    )
    assert sorted(collect_rows(history_df.drop("user_id"))) == [
        (date(2024, 1, 1), date(2024, 1, 2), "Low Value", 60.0),
        (date(2024, 1, 2), date(2024, 1, 4), "Medium Value", 100.0),
        (date(2024, 1, 4), None, "Low Value", 99.99),
    ]


def test_rfm_assigns_equal_scores_to_tied_spend(spark, tmp_path):
    spends = [None, 5.0, 5.0, 5.0, 9.0]
    items = make_order_items(
        *((user, "2024-01-01", spend) for user, spend in enumerate(spends))
    )
    scores_df = queries.customer_rfm(
        spark, write_tables(tmp_path, raw_order_items=items)
    )
    result = collect_rows(scores_df.orderBy("user_id"), "r_score", "m_score")
    assert result == [(1, 1), (1, 2), (1, 2), (1, 2), (1, 5)]


def test_margin_quantiles_ignore_null_margins(spark, tmp_path):
    location = {"id": 1, "latitude": 10.0, "longitude": 20.0}
    prices = [None, *(float(price) for price in range(3, 24))] * 2
    data_dir = write_tables(
        tmp_path,
        raw_users=[location, {"id": 1}],
        raw_distribution_centers=[location, {"id": 1, "name": "Nowhere"}],
        raw_inventory_items=[
            {"id": 1, "cost": 0.0, "product_distribution_center_id": 1}
        ],
        raw_order_items=[
            {"user_id": 1, "inventory_item_id": 1, "sale_price": p} for p in prices
        ],
    )
    quantiles = collect_rows(queries.approx_margin_quantiles(spark, data_dir))
    assert quantiles == [(None, 42, 2.0, 11.0, 20.0, 0.0)]
