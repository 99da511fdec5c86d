"""Link 64-bit fingerprints within a Hamming distance threshold using pivot filtering.

A *pivot table* stores each fingerprint's distances to a set of reference fingerprints. By the
triangle inequality, the largest coordinate difference between two rows is a lower bound on their
Hamming distance. Pairs whose bound exceeds the threshold are pruned, and the rest are verified.

Pivot distances also provide blocking keys. The bits are split into ``max_distance + 2`` *zones*,
each with pivots that differ from a base pivot only within that zone. The distance to a zone pivot
minus the distance to the base depends only on that zone's bits. Fingerprints within the threshold
match in at least two whole zones, and so in those zones' coordinates, which form their *cell* key.
Blocking therefore produces no false negatives.

Oversized cells are split recursively before searching. Their matching pairs can differ only in the
remaining *free* bits, which are split into new zones with new pivots.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from storefront.llm.batches import Batches, map_batches, rebatch_by_key
from storefront.llm.forest import find_component_roots
from storefront.llm.hashing import mix_bits
from storefront.llm.steps import store, stored_step
from storefront.operators.skew import skew_aware_join

MAX_CELL_ROWS = 1024

_ALL_BITS = 2**64 - 1
_BASE_PIVOT = np.random.default_rng(0).integers(2**64, size=1, dtype=np.uint64)
# Eight one-byte coordinates are packed and compared as a single 64-bit integer.
_PIVOTS_PER_ZONE = 8
_CELLS_SCHEMA = "cell long, free long, fingerprint long"


@stored_step
def near_links(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect near duplicates among distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    Each task emits at most one edge per input row, regardless of how many pairs match.
    """
    if not 0 <= max_distance <= 30:
        raise ValueError("The distance must be between 0 and 30 bits")
    zone_count = max_distance + 2
    rows_to_split = fingerprints.selectExpr("0L AS cell", "-1L AS free", "fingerprint")
    leaf_cells, n_free_bits = [], 64
    while True:
        cells = map_batches(
            rows_to_split, partial(_split_cells, zone_count=zone_count), _CELLS_SCHEMA
        )
        n_free_bits -= 2 * (n_free_bits // zone_count)
        # With this few free bits, the row replication from another split outweighs its selectivity.
        if n_free_bits <= 2 * zone_count:
            break
        oversized = store(
            cells.groupBy("cell").count().filter(col("count") > max_cell_rows)
        )
        if not oversized.count():
            break
        leaf_cells.append(skew_aware_join(cells, oversized, ["cell"], "left_anti"))
        rows_to_split = store(skew_aware_join(cells, oversized, ["cell"], "left_semi"))
    rows = reduce(DataFrame.unionByName, leaf_cells, cells).select(
        "cell", "fingerprint"
    )
    partitioned = rows.repartition("cell").sortWithinPartitions("cell")
    return map_batches(
        partitioned, partial(_search, max_distance=max_distance), "a long, b long"
    )


def compute_pivot_distances(fingerprints: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each fingerprint to each pivot."""
    return np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)


def _build_zone_masks(free_mask: int, zone_count: int) -> list[int]:
    bits = [1 << bit for bit in range(64) if free_mask >> bit & 1]
    return [sum(bits[zone::zone_count]) for zone in range(zone_count)]


def _generate_zone_pivots(zone: int) -> np.ndarray:
    bit_flips = np.random.default_rng(zone).integers(
        2**64, size=_PIVOTS_PER_ZONE, dtype=np.uint64
    )
    return _BASE_PIVOT ^ (bit_flips & np.uint64(zone))


def _compute_zone_coordinates(fingerprints: np.ndarray, zone: int) -> np.ndarray:
    base_distances = compute_pivot_distances(fingerprints, _BASE_PIVOT)
    return (
        compute_pivot_distances(fingerprints, _generate_zone_pivots(zone))
        - base_distances
    ).view(np.uint64)[:, 0]


def _split_cells(batches: Batches, zone_count: int) -> Iterator[list]:
    """Replicate each row into one child cell per pair of zones in its free bits."""
    for batch in batches:
        columns = (batch[name].to_numpy() for name in ("cell", "free", "fingerprint"))
        all_cells, free_masks, all_fingerprints = (
            column.view(np.uint64) for column in columns
        )
        for free_mask in np.unique(free_masks).tolist():
            parents, fingerprints = (
                all_cells[free_masks == free_mask],
                all_fingerprints[free_masks == free_mask],
            )
            zones = _build_zone_masks(free_mask, zone_count)
            coordinates = {
                zone: _compute_zone_coordinates(fingerprints, zone) for zone in zones
            }
            for zone_a, zone_b in combinations(zones, 2):
                child_masks = np.full(
                    len(parents), free_mask - zone_a - zone_b, np.uint64
                )
                key_parts = child_masks, coordinates[zone_a], coordinates[zone_b]
                cells = reduce(
                    lambda acc, part: mix_bits(acc ^ part), key_parts, parents
                )
                yield [
                    column.view(np.int64)
                    for column in (cells, child_masks, fingerprints)
                ]


def _search(batches: Batches, max_distance: int) -> Iterator[tuple]:
    zone_pivots = map(
        _generate_zone_pivots, _build_zone_masks(_ALL_BITS, max_distance + 2)
    )
    pivots = np.concatenate([_BASE_PIVOT, *zone_pivots])
    for batch in rebatch_by_key(batches, "cell"):
        cells = batch["cell"].to_numpy()
        signed_fingerprints = batch["fingerprint"].to_numpy()
        fingerprints = signed_fingerprints.view(np.uint64)
        pivot_table = compute_pivot_distances(fingerprints, pivots)
        row_ids = left = np.arange(len(cells))
        edges = []
        # Vectorized across cells: compare each row with the one `offset` rows later in its cell.
        for offset in count(1):
            left = left[left + offset < len(cells)]
            left = left[cells[left] == cells[left + offset]]
            candidates = left[
                np.abs(pivot_table[left] - pivot_table[left + offset]).max(axis=1)
                <= max_distance
            ]
            distances = np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            matches = candidates[distances <= max_distance]
            edges.append((matches, matches + offset))
            if not len(left):
                break
        roots = find_component_roots(len(cells), *np.concatenate(edges, axis=1))
        yield signed_fingerprints[roots != row_ids], signed_fingerprints[
            roots[roots != row_ids]
        ]
