"""Tests for reports with no exact SQL equivalent, checked against brute force or error bounds."""

import math
import random
from collections import defaultdict
from datetime import date

import numpy as np

from storefront.analytics import allocation, audience, queries
from storefront.functions.geo import EARTH_RADIUS_KM
from storefront.models.catalog import Models
from storefront.specs import load_sql_spec
from tests.helpers import (
    assert_same_rows,
    brute_force_min_cost,
    collect_rows,
    run_sql,
    write_tables,
)


def to_unit_vector(lat, lng):
    lat, lng = np.radians([lat, lng])
    return np.array([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)])


def great_circle_km(a, b):
    return EARTH_RADIUS_KM * math.atan2(np.linalg.norm(np.cross(a, b)), np.dot(a, b))


def make_location_rows(locations):
    return [
        {"id": key, "latitude": lat, "longitude": lng} for key, lat, lng in locations
    ]


def test_approx_active_visitors_is_within_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact_rows = sorted(run_sql(data_dir, load_sql_spec("exact_active_visitors"))[1])
    approx_rows = sorted(collect_rows(queries.approx_active_visitors(spark, data_dir)))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    exact_counts, approx_counts = (
        np.array([row[2:] for row in rows]) for rows in (exact_rows, approx_rows)
    )
    assert (
        abs(approx_counts - exact_counts) <= np.maximum(2, 0.05 * exact_counts)
    ).all()


def test_estimates_audience_for_date_range_from_stored_sketches(
    spark, warehouse, tmp_path
):
    visits = [
        ("", 1.0, 1),
        ("a", 1.0, 1),
        ("a", 1.5, 2),
        (None, None, 3),
        ("b", 3.0, 4),
    ]
    events = [
        {"session_id": s, "user_id": u, "created_at": f"2024-01-0{d}"}
        for s, u, d in visits
    ]
    models = Models.from_folder(
        spark, write_tables(tmp_path / "raw", raw_events=events)
    )
    sketches_df = warehouse.store(
        "sketches", audience.daily_sketches(models["batch_events"])
    )
    estimate_df = audience.estimate_audience_between(
        sketches_df, date(2024, 1, 1), date(2024, 1, 3)
    )
    assert collect_rows(estimate_df) == [(2, 2)]


def test_margin_quantile_rank_error_is_within_one_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    statement = f"SELECT dc_name, margin::DOUBLE, distance_km FROM ({load_sql_spec('shipments')})"
    shipments_by_center = defaultdict(list)
    for center, *values in run_sql(data_dir, f"{statement} WHERE margin IS NOT NULL")[
        1
    ]:
        shipments_by_center[center].append(values)

    result = collect_rows(queries.approx_margin_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in result} == {
        key: len(rows) for key, rows in shipments_by_center.items()
    }
    for center, count, *estimates in result:
        margins, distances = np.sort(shipments_by_center[center], axis=0).T
        quantile_specs = [
            (margins, 0.05),
            (margins, 0.5),
            (margins, 0.95),
            (distances, 0.95),
        ]
        for estimate, (values, quantile) in zip(estimates, quantile_specs, strict=True):
            lower_bound = values[max(math.floor((quantile - 0.01) * count), 1) - 1]
            upper_bound = values[math.ceil((quantile + 0.01) * count) - 1]
            assert lower_bound - 1e-6 <= estimate <= upper_bound + 1e-6


def test_center_relocation_matches_spherical_k_means(spark, tmp_path):
    rng = random.Random(9)
    user_locations = [
        (n % 50, rng.uniform(-60, 60), rng.uniform(-180, 180)) for n in range(60)
    ]
    buyer_ids = [rng.choice([1, rng.randrange(55)]) for _ in range(200)]
    initial_centers = {
        1: (10.0, 179.0),
        2: (10.0, 179.0),
        3: (-20.0, 30.0),
        4: (89.9, 0.0),
        5: (5.0, -60.0),
    }
    invalid_centers = [(3, 50.0, 0.0), (6, None, 1.0), (None, 0.0, 0.0)]
    data_dir = write_tables(
        tmp_path,
        raw_users=make_location_rows([*user_locations, (1, None, 3.0)]),
        raw_distribution_centers=make_location_rows(
            [*((n, *coords) for n, coords in initial_centers.items()), *invalid_centers]
        ),
        raw_order_items=[
            {"user_id": buyer_id, "status": status}
            for buyer_id in buyer_ids
            for status in ("Shipped", "Returned")
        ],
    )

    points = [
        to_unit_vector(lat, lng)
        for buyer_id in buyer_ids
        for user_id, lat, lng in user_locations
        if user_id == buyer_id
    ]
    centroids = {
        key: to_unit_vector(*coords) for key, coords in initial_centers.items()
    }
    for remaining_iterations in range(10, -1, -1):
        clusters = defaultdict(list)
        for point in points:
            clusters[
                min(
                    (great_circle_km(point, centroid), key)
                    for key, centroid in centroids.items()
                )[1]
            ].append(point)
        if remaining_iterations:
            centroids |= {
                key: np.sum(members, axis=0) for key, members in clusters.items()
            }
    expected = [
        (
            key,
            math.degrees(math.asin(centroid[2] / np.linalg.norm(centroid))),
            math.degrees(math.atan2(centroid[1], centroid[0])),
            len(clusters[key]),
            (
                round(
                    float(
                        np.mean([great_circle_km(p, centroid) for p in clusters[key]])
                    ),
                    3,
                )
                if clusters[key]
                else None
            ),
        )
        for key, centroid in centroids.items()
    ]
    assert_same_rows(collect_rows(queries.center_relocation(spark, data_dir)), expected)


def test_stock_allocation_is_feasible_and_minimizes_cost(
    spark, warehouse, tmp_path, any_size
):
    rng = random.Random(10)
    user_locations = {n: (rng.uniform(35, 60), rng.uniform(0, 30)) for n in range(12)}
    centers = {n: (rng.uniform(35, 60), rng.uniform(0, 30)) for n in (1, 2, 3)}
    order_items = {
        n: (rng.choice([1, 1, 1, 2, 3, 9]), rng.randrange(14)) for n in range(50)
    }
    inventory = {n: (rng.choice([1, 2, 2, 3, 8]), rng.randint(1, 4)) for n in range(60)}
    order_item_rows = [
        {"id": n, "product_id": product_id, "user_id": user_id, "status": status}
        for n, (product_id, user_id) in [*order_items.items(), (99, (None, 1))]
        for status in ("Processing", "Shipped")
    ]
    inventory_rows = [
        {
            "id": n,
            "product_id": product_id,
            "product_distribution_center_id": center_id,
            "sold_at": sold_at,
        }
        for n, (product_id, center_id) in inventory.items()
        for sold_at in (rng.choice([None, "n/a"]), "2024-01-01")
    ]
    data_dir = write_tables(
        tmp_path / "raw",
        raw_users=make_location_rows(
            [
                *((n, *coords) for n, coords in user_locations.items()),
                (1, 80.0, 0.0),
                (12, None, 0.0),
            ]
        ),
        raw_distribution_centers=make_location_rows(
            [*((n, *coords) for n, coords in centers.items()), (4, None, None)]
        ),
        raw_order_items=order_item_rows,
        raw_inventory_items=inventory_rows,
    )

    def compute_cost_cents(user_id, center_id):
        return round(
            200
            + 5
            * great_circle_km(
                to_unit_vector(*user_locations[user_id]),
                to_unit_vector(*centers[center_id]),
            )
        )

    expected = []
    for product_id in (1, 2, 3, 9):
        user_ids = [
            user_id
            for item_product_id, user_id in order_items.values()
            if item_product_id == product_id and user_id in user_locations
        ]
        stock_counts = [
            list(inventory.values()).count((product_id, center_id))
            for center_id in centers
        ]
        cost = brute_force_min_cost(
            [
                [compute_cost_cents(user_id, center_id) for center_id in centers]
                for user_id in user_ids
            ],
            stock_counts,
        )
        demand, supply = len(user_ids), sum(stock_counts)
        expected.append((product_id, demand, supply, min(demand, supply), cost / 100))

    inputs = Models.from_folder(spark, data_dir).inputs_of("shipments")
    assert_same_rows(
        collect_rows(allocation.allocate_stock(*inputs, warehouse).summary), expected
    )
    plan = collect_rows(warehouse.read(allocation.ALLOCATION_PLAN))
    assert len({row[1] for row in plan}) == len({row[2] for row in plan}) == len(plan)
    for product_id, item_id, unit_id, center_id, cost in plan:
        assert (
            inventory[unit_id] == (product_id, center_id)
            and order_items[item_id][0] == product_id
        )
        assert cost == compute_cost_cents(order_items[item_id][1], center_id) / 100
