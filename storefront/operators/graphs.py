"""Connected components and PageRank implemented with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
    zeroifnull,
)

from storefront.operators.skew import (
    skew_aware_join,
    build_hot_key_predicate,
    is_broadcastable,
    salted_join,
)
from storefront.sources.scratch import materialize

# PageRank iterations between two checkpoints run as one query and reuse one shuffle of the edges.
ITERATIONS_PER_CHECKPOINT = 5

# ID of the virtual node that holds the base score shared by all nodes.
_ALL_NODES_ID = -1


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the (``a``, ``b``) edges with the minimum node of its ``component``.

    The minimum node itself is omitted. The algorithm alternates large-star and small-star steps
    (Kiveris et al., 2014), so even a long chain converges in a logarithmic number of iterations.
    """
    high = col("high")
    low = col("low")
    parent = col("parent")
    oriented = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = materialize(oriented.filter(high != low).distinct())
    while not _is_star_forest(edges):
        large_star = _with_parent(edges, "low").select(
            high, coalesce(parent, low).alias("low")
        )
        edges = materialize(large_star)
        small_star = _with_parent(edges, "high").select(
            when(low == parent, high).otherwise(low).alias("high"), parent.alias("low")
        )
        edges = materialize(small_star.distinct())
    return edges.toDF("node", "component")


def _with_parent(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``parent``: the endpoint's minimum neighbour, or null if none is smaller than it."""
    parents = edges.groupBy("high").agg(F.min("low")).toDF(endpoint_col, "parent")
    return skew_aware_join(edges, parents, [endpoint_col], "left")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return nodes.filter("is_high = 1 AND edges > 1").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add the weighted PageRank ``score`` to distinct nodes.

    ``nodes`` has ``node`` and its ``weight_out``; ``edges`` has ``source``, ``target`` and
    ``weight``. Dangling nodes distribute their score uniformly, so the scores always sum to 1.

    A score is the sum of incoming contributions plus a base score shared by all nodes. A virtual
    node holds the base score, so each iteration is one join and one aggregation on integer IDs.
    """
    nodes = materialize(nodes.withColumn("id", monotonically_increasing_id()))
    node_count = max(nodes.count(), 1)
    transitions = materialize(
        _build_transition_edges(nodes, edges, damping, node_count)
    )
    can_broadcast = is_broadcastable(nodes)
    is_hot = None if can_broadcast else build_hot_key_predicate(transitions, ["id"])

    virtual_node = nodes.sparkSession.range(
        _ALL_NODES_ID, _ALL_NODES_ID + 1, numPartitions=1
    )
    ranks = virtual_node.withColumn("amount", lit(1 / node_count))
    target_id = col("target_id").alias("id")
    incoming_rank = F.sum(col("amount") * col("share")).alias("amount")
    for remaining in reversed(range(iterations)):
        # There is at most one rank per node, so the ranks can be broadcast if the nodes can.
        lookup = broadcast(ranks) if can_broadcast else ranks
        contributions = salted_join(transitions, lookup, ["id"], "inner", is_hot)
        ranks = contributions.groupBy(target_id).agg(incoming_rank)
        if remaining % ITERATIONS_PER_CHECKPOINT == 0:
            ranks = materialize(ranks)

    base_score = ranks.filter(col("id") == _ALL_NODES_ID).select("amount").scalar()
    scored = nodes.join(ranks, "id", "left")
    return scored.withColumn("score", zeroifnull("amount") + base_score).drop(
        "id", "amount"
    )


def _build_transition_edges(
    nodes: DataFrame, edges: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Compute the ``share`` of its rank that node ``id`` passes to ``target_id`` per iteration."""
    sources = nodes.select(col("node").alias("source"), "id", "weight_out")
    targets = nodes.select(col("node").alias("target"), col("id").alias("target_id"))
    out_edges = skew_aware_join(edges, sources, ["source"])
    edge_shares = skew_aware_join(
        out_edges, targets, ["target"], keys_from=edges
    ).select(
        "id", "target_id", (col("weight") / col("weight_out") * damping).alias("share")
    )
    teleport_share = (
        when(col("weight_out") > 0, 1 - damping).otherwise(1.0) / node_count
    )
    transitions = edge_shares.union(
        nodes.select("id", lit(_ALL_NODES_ID), teleport_share)
    )
    # Every score includes the base score, so replicate each transition for the virtual node.
    source_ids = explode(array("id", lit(_ALL_NODES_ID)))
    all_transitions = transitions.withColumn("id", source_ids)
    return all_transitions.groupBy("id", "target_id").agg(F.sum("share").alias("share"))
