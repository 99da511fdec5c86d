"""Exact min-cost assignment of jobs to a few sources, for many independent problems at once.

A problem skips the solver if it has one source or every job fits at its cheapest source. Otherwise,
jobs with identical costs are aggregated and the problem is solved in a single task. Problems still
too large for one task are first reduced by computing dual prices for their sources. With
near-optimal prices, most jobs have one clearly cheapest source and the exact reduced costs of the
others do not matter, so reduced costs are capped and jobs that become identical are aggregated.
Capping only lowers costs, so a plan that uses no capped cost is also optimal for the true costs.
Prices are computed by cost scaling, solving these aggregated problems from coarse to fine with one
aggregation per iteration.

A job's ``profile`` is the cost vector passed to the solver: its original costs or, for large
problems, its capped reduced costs.
"""

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_max,
    array_min,
    array_position,
    call_function,
    coalesce,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    size,
    transform,
    when,
    zip_with,
)

from storefront.operators import transport
from storefront.operators.ordered import add_row_numbers
from storefront.operators.skew import skew_aware_join, get_shuffle_partitions
from storefront.sources.scratch import materialize

# Serialize the solver by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(transport)

MAX_ROWS_PER_TASK = 20_000

# Reduced costs are capped at _COST_CAP units; each refinement divides the unit by _SCALING_FACTOR.
_COST_CAP = 32
_SCALING_FACTOR = 8


def assign_min_cost(
    jobs: DataFrame,
    supply: DataFrame,
    job_order: Sequence[str],
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Assign as many jobs as possible in each ``problem`` at minimum total cost.

    ``jobs`` has non-negative integer ``costs``, one per source, and ``job_order`` must uniquely
    identify its rows. ``supply`` has one row per problem with the sources' ``capacities``. Returns
    the assigned jobs with a 0-based ``source`` index and a 1-based ``slot`` within that source.
    """
    offers = zip_with(
        "costs", "capacities", lambda cost, capacity: when(capacity > 0, cost)
    )
    best_source = array_position("offers", array_min("offers")) - 1
    candidates = materialize(
        skew_aware_join(jobs, supply, ["problem"])
        .withColumn("offers", offers)
        .withColumns(
            {"source": best_source, "has_choice": size(array_compact("offers")) > 1}
        )
        .withColumn("room", get("capacities", col("source").cast("int")))
        .drop("offers", "capacities")
    )
    source_demand = (
        candidates.filter("has_choice").groupBy("problem", "source", "room").count()
    )
    over_capacity = materialize(
        source_demand.filter("count > room").select("problem").distinct()
    )

    greedy_jobs = candidates.join(over_capacity, "problem", "left_anti")
    greedy_jobs = greedy_jobs.withColumn(
        "cost", get("costs", col("source").cast("int"))
    )
    ranked = add_row_numbers(
        greedy_jobs, ["problem", "source"], ["cost", *job_order], "slot"
    )
    solver_jobs = candidates.join(over_capacity, "problem", "left_semi").select(
        jobs.columns
    )
    solved = _solve_assignment(solver_jobs, supply, job_order, max_rows_per_task)
    return ranked.filter("slot <= room").select(solved.columns).union(solved)


def _solve_assignment(
    jobs: DataFrame, supply: DataFrame, job_order: Sequence[str], max_rows_per_task: int
) -> DataFrame:
    # Append a zero-cost dummy source for unassigned jobs.
    jobs = jobs.withColumn("costs", array_append("costs", lit(0).cast("bigint")))
    demand, problems = _balance_problems(jobs, supply)
    large_problems = problems.filter(col("rows") > max_rows_per_task)
    prices = (
        None
        if large_problems.isEmpty()
        else _compute_dual_prices(demand, large_problems)
    )

    def with_profile(rows: DataFrame) -> DataFrame:
        if prices is None:
            return rows.withColumn("profile", col("costs"))
        return _with_cost_profile(
            skew_aware_join(rows, prices, ["problem"], "left"), unit=1
        )

    plan = materialize(_solve(with_profile(demand), problems).drop("price_changes"))
    profile_keys = ["problem", "profile"]
    numbered = add_row_numbers(with_profile(jobs), profile_keys, job_order, "job_no")
    position = col("job_no") - col("jobs_before")
    return (
        skew_aware_join(numbered, plan, profile_keys)
        .filter(
            position.between(1, col("quantity")) & (col("source") < size("costs") - 1)
        )
        .select(*jobs.columns, "source", (col("slots_before") + position).alias("slot"))
    )


def _balance_problems(
    jobs: DataFrame, supply: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Aggregate jobs by costs and balance supply and demand with zero-cost dummy jobs or slots."""
    demand = materialize(
        jobs.groupBy("problem", "costs").agg(count("*").alias("quantity"))
    )
    totals = demand.groupBy("problem").agg(
        F.sum("quantity").alias("wanted"), count("*").alias("rows")
    )
    shortage = aggregate(
        "capacities", col("wanted"), lambda acc, capacity: acc - capacity
    )
    problems = materialize(
        totals.join(supply, "problem").select(
            "problem",
            "rows",
            array_append("capacities", greatest(shortage, lit(0))).alias("capacities"),
            (-shortage).alias("surplus"),
        )
    )
    dummy_demand = problems.filter("surplus > 0").select(
        "problem", transform("capacities", lambda capacity: capacity * 0), "surplus"
    )
    return demand.union(dummy_demand), problems


def _compute_dual_prices(demand: DataFrame, problems: DataFrame) -> DataFrame:
    """Compute dual prices under which each capped problem has the same optimum as the original."""
    demand = materialize(skew_aware_join(demand, problems, ["problem"], "left_semi"))
    # Sources with no capacity get a null price, so they are never selected as the cheapest.
    initial_prices = transform(
        "capacities", lambda capacity: when(capacity > 0, capacity * 0)
    )
    prices = problems.select("problem", initial_prices.alias("prices"))
    max_cost = demand.select(F.max(array_max("costs"))).first()[0]
    unit = 1
    while unit * _COST_CAP <= max_cost:
        unit *= _SCALING_FACTOR
    while True:
        profiles = _with_cost_profile(
            skew_aware_join(demand, prices, ["problem"]), unit
        )
        plan = materialize(_solve(profiles, problems))
        converged = plan.filter(
            get("profile", col("source").cast("int")) == _COST_CAP
        ).isEmpty()
        if converged and unit == 1:
            return prices
        prices = materialize(_update_prices(prices, plan, unit))
        if converged:
            unit //= _SCALING_FACTOR


def _update_prices(prices: DataFrame, plan: DataFrame, unit: int) -> DataFrame:
    deltas = plan.select("problem", "price_changes").distinct()
    new_prices = zip_with(
        "prices", "price_changes", lambda price, delta: price + delta * unit
    )
    return prices.join(deltas, "problem").select("problem", new_prices.alias("prices"))


def _with_cost_profile(rows: DataFrame, unit: int) -> DataFrame:
    """Add ``profile``: capped reduced costs scaled by ``unit``, or raw costs if prices are null."""

    def scale_cost(cost: Column, price: Column) -> Column:
        return call_function("div", cost + price, lit(unit))

    capped_costs = transform(
        "priced", lambda cost: least(cost - col("best"), lit(_COST_CAP))
    )
    return (
        rows.withColumn("priced", zip_with("costs", "prices", scale_cost))
        .withColumn("best", array_min("priced"))
        .withColumn("profile", coalesce(capped_costs, "costs"))
        .drop("prices", "priced", "best")
    )


def _solve(demand: DataFrame, problems: DataFrame) -> DataFrame:
    """Solve each problem, returning one row per range of a profile's jobs assigned to a source."""
    aggregated = demand.groupBy("problem", "profile").agg(
        F.sum("quantity").alias("quantity")
    )
    # Also sort by profile so task retries break ties between equal-cost plans deterministically.
    return (
        aggregated.join(problems.select("problem", "capacities"), "problem")
        .repartition(get_shuffle_partitions(aggregated), "problem")
        .sortWithinPartitions("problem", "profile")
        .mapInArrow(transport.solve_problems, transport.PLAN_SCHEMA)
    )
