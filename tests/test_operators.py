"""Test the generic operators against brute-force results on data with hot keys, nulls and ties."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id, xxhash64

from storefront.functions.geo import unit_vector
from storefront.operators import assignment
from storefront.operators.assignment import assign_min_cost
from storefront.operators.cooccurrence import find_frequent_pairs
from storefront.operators.graphs import connected_components, page_rank
from storefront.operators.nearest import with_nearest_site
from storefront.operators.ordered import OrderedGroups
from storefront.operators.ranking import exact_percentiles
from storefront.operators.skew import (
    skew_aware_join,
    build_hot_key_predicate,
    null_skew_left_join,
)
from storefront.operators.transport import solve_transport
from tests.helpers import (
    assert_same_rows,
    make_df,
    brute_force_min_cost,
    collect_rows,
    settings,
)


def generate_skewed_rows(count=300):
    """Generate (key, time, id, value) rows skewed toward one hot key and the null key."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot", None, f"cold-{rng.randrange(30)}"]),
            rng.choice([None, 5, rng.randrange(20)]),
            row_id,
            rng.choice([None, None, None, rng.randrange(-9, 10)]),
        )
        for row_id in range(count)
    ]


@pytest.fixture
def skewed(spark):
    return make_df(
        spark, "key string, time int, id int, value bigint", generate_skewed_rows()
    )


def test_hot_key_predicate_matches_only_skewed_keys(skewed, as_if_large):
    hot_df = skewed.filter(build_hot_key_predicate(skewed, ["key"]))
    assert {row.key for row in hot_df.collect()} == {"hot", None}
    assert build_hot_key_predicate(skewed, ["id"]) is None


def test_ordered_groups_match_sequential_scan(skewed, any_size):
    groups = defaultdict(list)
    for row in sorted(
        generate_skewed_rows(), key=lambda row: (row[1] is None, row[1], row[2])
    ):
        groups[row[0]].append(row)
    expected = []
    for rows in groups.values():
        values = [row[3] for row in rows]
        for i, row in enumerate(rows):
            preceding, cumulative, following, all_values = (
                [value for value in frame if value is not None]
                for frame in (values[:i], values[: i + 1], values[i + 1 :], values)
            )
            expected.append(
                (
                    *row,
                    values[i - 1] if i else None,
                    preceding[-1] if preceding else None,
                    following[0] if following else None,
                    sum(cumulative) if cumulative else None,
                    sum(all_values) if all_values else None,
                )
            )

    value = col("value")
    ordered = OrderedGroups.of(skewed, ["key"], ["time", "id"]).previous(previous=value)
    ordered = ordered.last_known(last=value).next_known(next=value)
    assert_same_rows(
        collect_rows(ordered.running_sum(sum=value).total(total=value).rows()), expected
    )


def test_ordered_groups_split_tied_rows_across_partitions(spark, as_if_large):
    tied_df = spark.range(8000).select(
        "id", lit("same").alias("key"), lit(0).alias("time")
    )
    numbered_df = (
        OrderedGroups.of(tied_df, ["key"], ["time", "id"]).running_sum(n=lit(1)).rows()
    )
    result = collect_rows(numbered_df, "id", "n", spark_partition_id())
    assert all(row_number == row_id + 1 for row_id, row_number, _ in result)
    assert max(Counter(partition_id for *_, partition_id in result).values()) < 8000 / 4


def test_ordered_groups_are_deterministic_after_shuffle_output_loss(
    spark, skewed, as_if_large
):
    numbered_df = (
        OrderedGroups.of(skewed, ["key"], ["time", "id"]).running_sum(n=lit(1)).rows()
    )
    expected = collect_rows(numbered_df)

    # In local mode one executor holds all shuffle output, so Spark must recompute every stage.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    assert_same_rows(collect_rows(numbered_df), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_regular_join(spark, skewed, as_if_large, how):
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("cold-1", 4), ("unused", 5)]
    lookup_df = make_df(spark, "key string, extra int", lookup_rows)
    expected = collect_rows(skewed.join(lookup_df, "key", how))
    assert_same_rows(
        collect_rows(skew_aware_join(skewed, lookup_df, ["key"], how)), expected
    )


def test_skew_aware_join_distributes_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(800, numPartitions=8).select(floor(col("id") / 800).alias("id"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_ids = collect_rows(
            skew_aware_join(df, spark.range(3), ["id"]), spark_partition_id()
        )
    assert len(partition_ids) == 800
    assert max(Counter(partition_ids).values()) <= 800 / 2


def test_null_skew_left_join_matches_regular_join(spark, any_size):
    rows = list(itertools.product([None, -1, 0, 1, 2], [None, "a", "b"]))
    df = make_df(spark, "key long, visitor string", rows * 2)
    lookup_df = make_df(
        spark, "key long, name string", [(None, "n"), (0, "x"), (1, "y"), (1, "z")]
    )
    joined_df = null_skew_left_join(df, lookup_df, "key", "visitor")
    expected_df = df.join(lookup_df, "key", "left")
    assert joined_df.columns == expected_df.columns
    assert_same_rows(collect_rows(joined_df), collect_rows(expected_df))


def test_null_skew_left_join_ignores_salted_key_collisions(spark, any_size):
    df = make_df(spark, "key long, visitor string", [(None, "a")]).repartition(1)
    lookup_df = spark.range(1).select(xxhash64(lit("a"), lit(0)).alias("key"), "id")
    assert collect_rows(null_skew_left_join(df, lookup_df, "key", "visitor")) == [
        (None, "a", None)
    ]


def test_exact_percentiles_match_numpy(skewed, any_size):
    times_by_key = defaultdict(list)
    for key, time, *_ in generate_skewed_rows():
        if time is not None:
            times_by_key[key].append(time)
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    expected = [
        (key, len(times), *np.quantile(times, list(quantiles.values())).tolist())
        for key, times in times_by_key.items()
    ]
    assert_same_rows(
        collect_rows(exact_percentiles(skewed, ["key"], "time", quantiles)), expected
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(100, 160), 60)
    edges = [*itertools.pairwise(chain), *((99, leaf) for leaf in range(50, 90))]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (7, 7)]
    expected = [(node, 100) for node in range(101, 160)] + [(2, 1), (3, 1)]
    expected += [(node, 50) for node in [*range(51, 90), 99]]
    result_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert_same_rows(collect_rows(result_df), expected)


def test_page_rank_matches_power_iteration(spark, any_size):
    weights = np.zeros((9, 9), dtype=int)
    weights[0, 1:8] = range(1, 8)
    weights[1, 0] = weights[2, 0] = weights[2, 3] = weights[3, 4] = 2
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 9
    )
    scores = np.full(9, 1 / 9)
    for _ in range(7):
        scores = 0.15 / 9 + 0.85 * scores @ transition_matrix

    nodes_df = make_df(
        spark, "node int, weight_out bigint", enumerate(out_weights.ravel().tolist())
    )
    edges = [(a, b, weights[a, b]) for a, b in np.argwhere(weights).tolist()]
    edges_df = make_df(spark, "source int, target int, weight bigint", edges)
    result_df = page_rank(nodes_df, edges_df, iterations=7, damping=0.85)
    assert_same_rows(
        collect_rows(result_df, "node", "score"), list(enumerate(scores.tolist()))
    )


@pytest.mark.parametrize("block_size", [2, 5, 100])
def test_frequent_pairs_are_exact_for_any_block_size(spark, block_size):
    rng = random.Random(3)
    baskets = [
        rng.sample(range(40), size) for size in [38, 25, 25, 12, 1, *[2, 3, 4, 6] * 8]
    ]
    counts = Counter(
        pair for items in baskets for pair in itertools.combinations(sorted(items), 2)
    )
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    result_df = find_frequent_pairs(
        make_df(spark, "basket bigint, item bigint", rows), block_size
    )
    assert_same_rows(
        collect_rows(result_df), [(*pair, n) for pair, n in counts.items() if n >= 2]
    )


def test_frequent_pairs_avoid_pair_explosion_on_large_basket(spark):
    large_basket_df = spark.range(200_000).select(
        lit(0).cast("bigint").alias("basket"), col("id")
    )
    baskets_df = make_df(
        spark, "basket bigint, item bigint", [(1, 5), (1, 6), (2, 6), (2, -1)]
    )
    assert collect_rows(find_frequent_pairs(baskets_df.union(large_basket_df))) == [
        (5, 6, 2)
    ]


@pytest.mark.parametrize("seed", range(40))
def test_transport_solver_finds_minimum_cost(seed):
    rng = random.Random(seed)
    quantities = [rng.randint(1, 3) for _ in range(rng.randint(1, 7))]
    costs = [[rng.randrange(12) for _ in range(4)] for _ in quantities]
    supply = Counter(rng.choices(range(4), k=sum(quantities)))
    capacities = [supply[source] for source in range(4)]

    flows, _ = solve_transport(costs, quantities, capacities)

    assert np.sum(flows, axis=0).tolist() == capacities
    assert np.sum(flows, axis=1).tolist() == quantities
    job_costs = np.repeat(costs, quantities, axis=0).tolist()
    assert np.sum(np.multiply(flows, costs)) == brute_force_min_cost(
        job_costs, capacities
    )


@pytest.mark.parametrize("highest_cost", [3, 100_000])
def test_dual_prices_certify_optimality_of_large_transport_plan(highest_cost):
    rng = np.random.default_rng(0)
    costs = rng.integers(highest_cost, size=(20_000, 6))
    quantities = rng.integers(1, 4, len(costs))
    capacities = rng.multinomial(quantities.sum(), [0.6, 0.3, 0.05, 0.04, 0.009, 0.001])

    flows, dual_prices = solve_transport(costs, quantities, capacities)

    assert flows.min() == 0 and np.array_equal(flows.sum(axis=0), capacities)
    assert np.array_equal(flows.sum(axis=1), quantities)
    lower_bound = (costs + dual_prices).min(
        axis=1
    ) @ quantities - dual_prices @ capacities
    assert (flows * costs).sum() == lower_bound


@pytest.mark.parametrize("max_rows_per_task", [3, 1000])
def test_assignment_is_optimal_with_and_without_dual_prices(spark, max_rows_per_task):
    rng = random.Random(4)
    supply = {
        1: [9, 0, 14, 3],
        2: [20, 20, 1, 12],
        3: [10, 10, 10, 10],
        5: [1, 1, 1, 1],
    }
    supply |= {6: [40, 40, 0, 40], 7: [0, 15, 0, 0]}
    costs = {
        problem: [[rng.randrange(3000) for _ in range(4)] for _ in range(20)] * 2
        for problem in (1, 2, 3, 4, 6, 7)
    }
    jobs = [
        (problem, n, job) for problem in costs for n, job in enumerate(costs[problem])
    ]
    assignments = assign_min_cost(
        make_df(spark, "problem bigint, job int, costs array<bigint>", jobs),
        make_df(spark, "problem bigint, capacities array<bigint>", supply.items()),
        ["job"],
        max_rows_per_task,
    ).collect()

    assert {row.problem for row in assignments} == {1, 2, 3, 6, 7}
    for problem in (1, 2, 3, 6, 7):
        rows = [row for row in assignments if row.problem == problem]
        assert (
            len({row.job for row in rows}) == len(rows) == min(40, sum(supply[problem]))
        )
        assert len({(row.source, row.slot) for row in rows}) == len(rows)
        assert all(1 <= row.slot <= supply[problem][row.source] for row in rows)
        total_cost = sum(row.costs[row.source] for row in rows)
        assert total_cost == brute_force_min_cost(costs[problem], supply[problem])


def test_large_assignment_problem_is_reduced_before_solving(spark, monkeypatch):
    def solve_spy(demand_df, problems_df):
        profile_counts.append(demand_df.select("profile").distinct().count())
        return original_solve(demand_df, problems_df)

    original_solve = assignment._solve
    profile_counts = []
    monkeypatch.setattr(assignment, "_solve", solve_spy)
    costs = np.random.default_rng(0).integers(2000, size=(30_000, 2))
    jobs = [(1, n, job) for n, job in enumerate(costs.tolist())]
    assignments = assign_min_cost(
        make_df(spark, "problem bigint, job int, costs array<bigint>", jobs),
        make_df(
            spark, "problem bigint, capacities array<bigint>", [(1, [5000, 25_000])]
        ),
        ["job"],
    ).collect()

    assert Counter(row.source for row in assignments) == {0: 5000, 1: 25_000}
    min_cost = costs[:, 1].sum() + np.sort(costs[:, 0] - costs[:, 1])[:5000].sum()
    assert sum(row.costs[row.source] for row in assignments) == min_cost
    assert max(profile_counts) < 100


@pytest.mark.parametrize("sites_per_pass", [1, 1000])
def test_nearest_site_ties_resolve_to_first_site(spark, sites_per_pass):
    def make_locations(lat, longitudes):
        locations_df = make_df(spark, "id int, lng double", enumerate(longitudes))
        return locations_df.withColumns(unit_vector(lit(lat), "lng"))

    sites_df = make_locations(47.3, (30.0, 12.1, 10.1, 12.1))
    points_df = make_locations(46.0, (11.1, 10.0, 13.0))
    result_df = with_nearest_site(points_df, sites_df, sites_per_pass).orderBy("id")
    assert collect_rows(result_df, "site.id") == [(1,), (2,), (1,)]
