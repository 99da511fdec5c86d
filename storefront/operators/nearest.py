"""Nearest-neighbour search that matches points to sites without a join."""

import json
import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    element_at,
    from_json,
    get,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType

from storefront.sources.scratch import materialize

# Maximum number of sites sent to tasks at once; more sites require extra passes over the points.
SITES_PER_PASS = 10_000

# Distances within floating-point error of each other are treated as ties.
_TIE_TOLERANCE_FACTOR = 1 + 1e-12


def with_nearest_site(
    points: DataFrame, sites: DataFrame, sites_per_pass: int = SITES_PER_PASS
) -> DataFrame:
    """Add ``site``: the nearest row of ``sites`` as a struct, or null if there are no sites.

    Both inputs must have a ``geo.unit_vector`` in ``x``, ``y`` and ``z``. Ties are broken by the
    site's columns in ascending order.
    """
    site = struct(*sites.columns)
    points = points.withColumns(
        {"site": lit(None).cast(sites.schema), "_gap": lit(math.inf)}
    )
    while batch := sites.orderBy(site).take(sites_per_pass):
        batch_json = json.dumps([row.asDict() for row in batch])
        candidates = from_json(lit(batch_json), ArrayType(sites.schema))
        points = (
            points.withColumn(
                "_found", _build_nearest_site_search(batch)("x", "y", "z", "_gap")
            )
            .withColumn("site", coalesce(get(candidates, "_found.index"), "site"))
            .withColumn("_gap", col("_found.gap"))
            .drop("_found")
        )
        if len(batch) < sites_per_pass:
            break
        points = materialize(points)
        sites = sites.filter(site > element_at(candidates, -1))
    return points.drop("_gap")


def _build_nearest_site_search(sites: Sequence[Row]) -> Callable[..., Column]:
    """Build a UDF that returns the nearest site's ``index`` and the point's updated ``gap``.

    The index is -1 if no site is closer than the current ``gap``. This is the squared chord
    distance, which has the same ordering as great-circle distance but needs no trigonometry.
    """
    vectors = np.array([(site.x, site.y, site.z) for site in sites])

    @arrow_udf("index int, gap double")
    def search(
        x: pa.Array, y: pa.Array, z: pa.Array, best_sq_dist: pa.Array
    ) -> pa.Array:
        points = np.array([x, y, z])
        min_sq_dists = np.array(best_sq_dist)
        indexes = np.full(len(min_sq_dists), -1, dtype=np.int32)
        for index, vector in enumerate(vectors):
            sq_dists = np.square(points - vector[:, None]).sum(axis=0)
            is_closer = sq_dists * _TIE_TOLERANCE_FACTOR < min_sq_dists
            indexes[is_closer], min_sq_dists[is_closer] = index, sq_dists[is_closer]
        return pa.StructArray.from_arrays([indexes, min_sq_dists], ["index", "gap"])

    return search
