"""Task-local solver for the bounded-size transportation problems created by ``assignment``."""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PLAN_SCHEMA = (
    "problem bigint, profile array<bigint>, source bigint, jobs_before bigint, quantity bigint, "
    "slots_before bigint, price_changes array<bigint>"
)

_SMALL_PROBLEM_ROWS = 128
_COARSENING_FACTOR = 8
_UNREACHABLE = 2**60


def solve_problems(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one ``PLAN_SCHEMA`` batch per problem. The input must be sorted by ``problem``."""
    buffer = []
    for batch in batches:
        _, starts = np.unique(batch["problem"].to_numpy(), return_index=True)
        for start, end in pairwise([*starts, len(batch)]):
            if buffer and buffer[0]["problem"][0] != batch["problem"][start]:
                yield _build_transport_plan(pa.concat_batches(buffer))
                buffer = []
            buffer.append(batch[start:end])
    if buffer:
        yield _build_transport_plan(pa.concat_batches(buffer))


def _build_transport_plan(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Solve one problem and map each range of jobs to a range of slots at a source."""
    costs = (
        pc.list_flatten(rows["profile"]).fill_null(0).to_numpy().reshape(len(rows), -1)
    )
    flows, prices = solve_transport(
        costs, rows["quantity"], rows["capacities"][0].as_py()
    )
    row_idx, source_idx = np.nonzero(flows)
    return pa.record_batch(
        {
            "problem": rows["problem"].take(row_idx),
            "profile": rows["profile"].take(row_idx),
            "source": source_idx,
            "jobs_before": (flows.cumsum(axis=1) - flows)[row_idx, source_idx],
            "quantity": flows[row_idx, source_idx],
            "slots_before": (flows.cumsum(axis=0) - flows)[row_idx, source_idx],
            "price_changes": pa.repeat(prices.tolist(), len(row_idx)),
        }
    )


def solve_transport(costs, demands, capacities) -> tuple[np.ndarray, np.ndarray]:
    """Solve a balanced transportation problem, where total demand equals total source capacity.

    Returns the minimum-cost ``flows[row, source]`` and a dual price per source, such that every
    row uses only the sources with its lowest price-adjusted cost.
    """
    costs, demands, capacities = map(np.asarray, (costs, demands, capacities))
    flows = np.zeros_like(costs)
    prices = np.zeros_like(capacities)
    has_capacity = capacities > 0
    flows[:, has_capacity], prices[has_capacity] = _solve(
        costs[:, has_capacity], demands, capacities[has_capacity]
    )
    return flows, prices


def _solve(
    costs: np.ndarray, demands: np.ndarray, capacities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Warm-start prices from a coarsened problem, then re-optimize only the nearly tied rows.

    The active set grows if the resulting prices change the cheapest source of any other row.
    """
    if len(costs) <= _SMALL_PROBLEM_ROWS or len(capacities) == 1:
        return _balance_flows(costs, demands, capacities, np.zeros_like(capacities))
    coarse_demands = np.add.reduceat(
        demands, np.arange(0, len(costs), _COARSENING_FACTOR)
    )
    _, prices = _solve(costs[::_COARSENING_FACTOR], coarse_demands, capacities)
    num_active = 16 * math.isqrt(len(costs))
    while True:
        num_active *= 2
        two_best = np.partition(costs + prices, 1, axis=1)
        active = np.argsort(two_best[:, 1] - two_best[:, 0], kind="stable")[:num_active]
        flows = _assign_to_cheapest_sources(costs + prices, demands)
        flows[active] = 0
        if (residual_capacities := capacities - flows.sum(axis=0)).min() >= 0:
            flows[active], prices = _balance_flows(
                costs[active], demands[active], residual_capacities, prices
            )
            adjusted_costs = costs + prices
            if not flows[
                adjusted_costs > adjusted_costs.min(axis=1, keepdims=True)
            ].any():
                return flows, prices


def _assign_to_cheapest_sources(
    adjusted_costs: np.ndarray, demands: np.ndarray
) -> np.ndarray:
    flows = np.zeros(adjusted_costs.shape, np.int64, order="F")
    flows[np.arange(len(adjusted_costs)), adjusted_costs.argmin(axis=1)] = demands
    return flows


def _balance_flows(
    costs: np.ndarray, demands: np.ndarray, capacities: np.ndarray, prices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each row to its cheapest source, then push excess along successive shortest paths.

    Each edge of a path moves flow between two sources, using the rows with the lowest added cost.
    """
    flows = _assign_to_cheapest_sources(costs + prices, demands)
    excess = flows.sum(axis=0) - capacities
    edge_costs = np.empty((len(prices), len(prices)), np.int64)
    path = range(len(prices))
    while excess.any():
        for source in path:
            assigned_costs = costs[flows[:, source] > 0]
            edge_costs[source] = (assigned_costs - assigned_costs[:, [source]]).min(
                axis=0, initial=_UNREACHABLE
            )
        path, price_deltas = _find_augmenting_path(
            edge_costs + prices - prices[:, None], excess
        )
        prices = prices + price_deltas

        steps = []
        for start, end in pairwise(path):
            rows = np.flatnonzero(flows[:, start])
            rows = rows[costs[rows, end] - costs[rows, start] == edge_costs[start, end]]
            steps.append((start, end, rows, flows[rows, start].cumsum()))
        bottleneck = min(
            excess[path[0]], -excess[path[-1]], *(step[3][-1] for step in steps)
        )
        for start, end, rows, cumulative_flow in steps:
            flow_deltas = np.diff(np.minimum(cumulative_flow, bottleneck), prepend=0)
            flows[rows, start] -= flow_deltas
            flows[rows, end] += flow_deltas
        excess[[path[0], path[-1]]] += -bottleneck, bottleneck
    return flows, prices


def _find_augmenting_path(
    reduced_costs: np.ndarray, excess: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Return the shortest path from an overloaded to an underused source, and price increases."""
    distances = np.where(excess > 0, 0, _UNREACHABLE)
    predecessors = np.full(len(excess), -1)
    while (
        is_shorter := (candidates := distances[:, None] + reduced_costs).min(axis=0)
        < distances
    ).any():
        predecessors[is_shorter] = candidates.argmin(axis=0)[is_shorter]
        distances[is_shorter] = candidates.min(axis=0)[is_shorter]
    path = [np.where(excess < 0, distances, _UNREACHABLE).argmin()]
    while predecessors[path[0]] >= 0:
        path.insert(0, predecessors[path[0]])
    return path, np.maximum(distances[path[-1]] - distances, 0)
