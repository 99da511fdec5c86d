"""Exact co-occurrence counts for item pairs that share at least two baskets.

Pair generation is quadratic in basket size, which is fine for a shopping cart but infeasible for a
bulk order of half the catalogue. Each item is therefore first pruned from its largest bulk basket.
This undercounts a pair by at most one: if each item's largest basket also contains the other item,
the two are the same basket. Every pair with at least two baskets is thus still generated, and one
lookup per pair corrects its count. After pruning, a bulk basket only generates pairs among the
items it shares with larger baskets, in bounded-size blocks distributed across all tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from storefront.operators.ranking import first_per_key
from storefront.operators.skew import skew_aware_join, get_shuffle_partitions
from storefront.sources.scratch import materialize

BLOCK_SIZE = 64


def find_frequent_pairs(
    basket_items: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return item pairs ``a`` < ``b`` with their count of shared ``baskets``, if at least two.

    The input must have distinct (``basket``, ``item``) rows. Baskets with more than ``block_size``
    items are treated as bulk; the result does not depend on ``block_size``.
    """
    bulk_sizes = materialize(
        _get_basket_sizes(basket_items).filter(col("size") > block_size)
    )
    regular_items = skew_aware_join(basket_items, bulk_sizes, ["basket"], "left_anti")
    regular_baskets = regular_items.groupBy("basket").agg(
        collect_list("item").alias("left")
    )
    blocks = regular_baskets.select("left", col("left").alias("right"))
    if bulk_sizes.isEmpty():
        return _count_pairs(blocks).filter("baskets >= 2")

    bulk_items = materialize(skew_aware_join(basket_items, bulk_sizes, ["basket"]))
    pruned_items = materialize(
        first_per_key(bulk_items, ["item"], [desc("size"), desc("basket")])
    )
    remaining_items = bulk_items.join(
        pruned_items, ["basket", "item"], "left_anti"
    ).drop("size")
    pairs = _count_pairs(
        blocks.unionByName(_blocks(materialize(remaining_items), block_size))
    )
    return _restore_pruned_counts(materialize(pairs), bulk_items, pruned_items).filter(
        "baskets >= 2"
    )


def _get_basket_sizes(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("basket").agg(count("*").alias("size"))


def _count_pairs(blocks: DataFrame) -> DataFrame:
    """Count pairs ``a`` < ``b`` in the cross product of each block's ``left`` and ``right``."""
    pairs = blocks.select(explode("left").alias("a"), "right").withColumn(
        "b", explode("right")
    )
    return pairs.filter("a < b").groupBy("a", "b").agg(count("*").alias("baskets"))


def _blocks(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Hash each basket into buckets of about ``block_size`` items and return all bucket pairs."""
    buckets = (
        skew_aware_join(basket_items, _get_basket_sizes(basket_items), ["basket"])
        .withColumn("parts", ceil(col("size") / block_size))
        .groupBy("basket", "parts", pmod(xxhash64("item"), "parts").alias("part"))
        .agg(collect_list("item").alias("items"))
        .withColumn("partner", explode(sequence(lit(0), col("parts") - 1)))
    )
    join_keys = ["basket", "row", "column"]
    left = buckets.select("basket", "part", "partner", "items").toDF(*join_keys, "left")
    right = buckets.select("basket", "partner", "part", "items").toDF(
        *join_keys, "right"
    )
    repartitioned = left.repartition(get_shuffle_partitions(basket_items), *join_keys)
    return repartitioned.join(right.hint("shuffle_hash"), join_keys).select(
        "left", "right"
    )


def _restore_pruned_counts(
    pairs: DataFrame, bulk_items: DataFrame, pruned_items: DataFrame
) -> DataFrame:
    """Increment the count of pairs that co-occur in a basket either item was pruned from."""
    largest_baskets = pruned_items.select("item", struct("size", "basket"))
    enriched = pairs
    for side in ("a", "b"):
        lookup = largest_baskets.toDF(side, f"largest_{side}")
        enriched = skew_aware_join(enriched, lookup, [side], "left", keys_from=pairs)
    # Only the smaller of the two largest baskets can contain both items.
    largest_a = col("largest_a")
    largest_b = col("largest_b")
    probes = enriched.withColumns(
        {
            "basket": least(largest_a, largest_b)["basket"],
            "item": when(largest_a <= largest_b, col("b")).when(
                largest_b < largest_a, col("a")
            ),
        }
    )
    joined = skew_aware_join(probes, bulk_items, ["basket", "item"], "left")
    correction = col("size").isNotNull().cast("bigint")
    return joined.select("a", "b", (col("baskets") + correction).alias("baskets"))
