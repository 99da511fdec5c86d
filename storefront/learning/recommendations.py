"""Product recommendations using cluster-based collaborative filtering.

Customers are clustered by preference. Each cluster is seeded with the buyers of one best seller.
The algorithm then alternates between computing product-cluster affinities and reassigning customers
based on the affinities of their purchases. Customers are recommended their cluster's top products
that they have not purchased yet. Every step is linear in the number of purchases, with no pairwise
comparison of customers or of a customer's products.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asc,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
)

from storefront.models.sales import get_purchases
from storefront.operators.ordered import add_row_numbers
from storefront.operators.ranking import top_n_per_key
from storefront.operators.skew import skew_aware_join, get_shuffle_partitions
from storefront.sources.scratch import materialize

NUM_PREFERENCE_CLUSTERS = 16
ITERATIONS = 3

# Weight of global popularity in a product-cluster affinity; stabilises small clusters.
GLOBAL_PRIOR_WEIGHT = 0.3

# Votes each product splits across clusters. Integer votes make the sums order-independent.
_VOTE_SCALE = 1_000_000

# Candidates are generated in blocks of this size and repartitioned to avoid skew from resellers.
_RANKS_PER_BLOCK = 10_000


def recommend(order_items: DataFrame, cut_off: date, top_n: int = 10) -> DataFrame:
    """Recommend ``top_n`` products per existing customer, using purchases before the cut-off."""
    history = get_purchases(order_items).filter(col("order_date") < cut_off)
    purchases = materialize(history.select("user_id", "product_id").dropna().distinct())
    best_sellers = (
        purchases.groupBy("product_id").count().orderBy(desc("count"), "product_id")
    )
    # Fall back to a single empty cluster if there are no purchases.
    seeds = [row.product_id for row in best_sellers.take(NUM_PREFERENCE_CLUSTERS)] or [
        None
    ]
    clusters = range(len(seeds))

    seed_indicators = [(col("product_id") == seed).cast("double") for seed in seeds]
    purchase_affinities = purchases.withColumn("likings", array(*seed_indicators))
    for _ in range(ITERATIONS):
        customers = materialize(_assign_clusters(purchase_affinities, clusters))
        affinities = materialize(
            _compute_cluster_affinities(purchases, customers, clusters)
        )
        purchase_affinities = skew_aware_join(purchases, affinities, ["product_id"])
    return _get_top_unpurchased_products(
        customers, _rank_products_by_cluster(affinities), purchases, top_n
    )


def _assign_clusters(purchase_affinities: DataFrame, clusters: range) -> DataFrame:
    """Return each customer's product count (``owned``) and assigned cluster (``taste``).

    The cluster is the one with the most votes from their products, or null if there are no votes.
    """
    total_affinity = expr(" + ".join(f"likings[{cluster}]" for cluster in clusters))
    votes = [
        expr(f"sum(bigint(try_divide({_VOTE_SCALE} * likings[{cluster}], total)))")
        for cluster in clusters
    ]
    best_cluster = array_position("votes", array_max("votes")) - 1
    return (
        purchase_affinities.withColumn("total", total_affinity)
        .groupBy("user_id")
        .agg(array(*votes).alias("votes"), count("*").alias("owned"))
        .select("user_id", "owned", best_cluster.cast("int").alias("taste"))
    )


def _compute_cluster_affinities(
    purchases: DataFrame, customers: DataFrame, clusters: range
) -> DataFrame:
    """Compute each product's smoothed share of every cluster's purchases (``likings``)."""
    # Safe to collect: one row per cluster.
    cluster_totals = dict(customers.groupBy("taste").sum("owned").collect())
    global_share = f"count(*) / {max(sum(cluster_totals.values()), 1)}"

    def compute_affinity(cluster: int) -> Column:
        cluster_share = (
            f"count_if(taste = {cluster}) / {cluster_totals.get(cluster, 1)}"
        )
        return expr(
            f"{cluster_share} * (1 - {GLOBAL_PRIOR_WEIGHT}) + {global_share} * {GLOBAL_PRIOR_WEIGHT}"
        )

    clustered = skew_aware_join(purchases, customers, ["user_id"])
    return clustered.groupBy("product_id").agg(
        array(*map(compute_affinity, clusters)).alias("likings")
    )


def _rank_products_by_cluster(affinities: DataFrame) -> DataFrame:
    """Rank products within each cluster (``taste``) by descending affinity, starting at 1."""
    exploded = affinities.select(
        "product_id", posexplode("likings").alias("taste", "liking")
    )
    with_sort_key = exploded.select(
        "product_id", "taste", (-col("liking")).alias("dislike")
    )
    return add_row_numbers(
        with_sort_key, ["taste"], ["dislike", "product_id"], "rank"
    ).drop("dislike")


def _get_top_unpurchased_products(
    customers: DataFrame, rankings: DataFrame, purchases: DataFrame, top_n: int
) -> DataFrame:
    """Return each customer's ``top_n`` highest-ranked unpurchased products.

    For a customer who has purchased m products, only the cluster's best top_n + m are candidates.
    """
    max_rank = col("owned") + top_n
    block_start = col("block_start")
    block_starts = sequence(lit(1), max_rank, lit(_RANKS_PER_BLOCK))
    ranks = sequence(block_start, least(block_start + _RANKS_PER_BLOCK - 1, max_rank))
    candidate_ranks = (
        customers.withColumn("block_start", explode(block_starts))
        .repartition(get_shuffle_partitions(customers), "user_id", "block_start")
        .withColumn("rank", explode(ranks))
    )
    candidates = skew_aware_join(candidate_ranks, rankings, ["taste", "rank"])
    unpurchased = candidates.join(purchases, ["user_id", "product_id"], "left_anti")
    top_products = top_n_per_key(
        unpurchased, ["user_id"], [asc("rank")], top_n, "suggestion_rank"
    )
    return top_products.select("user_id", "suggestion_rank", "product_id")
