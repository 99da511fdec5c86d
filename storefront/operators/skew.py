"""Hot key detection and skew-aware joins that distribute a hot key's rows across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Session config: keys with fewer rows are not split. One task sorts a million rows in seconds,
# which is roughly the cost of the extra passes needed for splitting.
MIN_HOT_ROWS_SETTING = "spark.storefront.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 1_000_000

# The sampling fraction is chosen to yield about this many rows for the smallest hot key.
_SAMPLED_ROWS_PER_HOT_KEY = 100


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark would hand such data to every task anyway, so no key in it can overload one.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions, preferring AQE's initial partition count if set."""
    conf = df.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], row_key: Sequence[str] = ()
) -> Column | None:
    """Return a predicate that matches hot keys, or None if there are none.

    A hot key has more rows than both the configured minimum and the average shuffle partition, so
    there are at most as many hot keys as partitions. They are estimated from a sample and
    identified by hash; false positives and negatives affect only partitioning, never results.

    ``row_key`` names stored columns that identify a row. Sampling on their hash happens during the
    scan, before any expensive expressions are evaluated.
    """
    if is_broadcastable(df):
        return None
    min_rows = int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    num_partitions = get_shuffle_partitions(df)
    key_hash = xxhash64(*keys)
    if row_key:
        sample = df.filter(pmod(xxhash64(*row_key), 2**30) < fraction * 2**30)
    else:
        sample = df.select(*keys).sample(fraction, seed=0)
    sampled_keys = sample.select(key_hash.alias("key"))
    # The rollup's grand total has a null key and is among the largest counts.
    counts = dict(
        sampled_keys.rollup("key")
        .count()
        .orderBy(desc("count"))
        .take(num_partitions + 1)
    )
    threshold = max(min_rows * fraction, counts.pop(None, 0) / num_partitions)
    hot_hashes = [key for key, count in counts.items() if count > threshold]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that stays parallel when ``df`` has hot keys.

    A small lookup is left for Spark to broadcast. Otherwise the rows of each hot key, including
    null, are salted across all tasks and only the lookup rows for those keys are replicated.
    ``keys_from`` is an optional cheaper DataFrame to sample for the hot keys of ``df``.
    """
    if is_broadcastable(lookup):
        return salted_join(df, lookup, keys, how, is_hot=None)
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(*keys).distinct()
    is_hot = build_hot_key_predicate(df if keys_from is None else keys_from, keys)
    return salted_join(df, lookup, keys, how, is_hot)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    is_hot: Column | None,
) -> DataFrame:
    """Join like ``skew_aware_join``, using a precomputed ``build_hot_key_predicate`` result."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied lookup rows")
    if is_hot is None:
        return df.join(lookup, list(keys), how)
    if df.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"Join keys {keys} must have the same types on both sides to hash alike"
        )

    num_salts = get_shuffle_partitions(df)
    # Salt by input partition ID: unlike a random salt it is stable across task retries, and
    # unlike a row hash it also separates exact duplicates.
    row_salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    salted_lookup = lookup.withColumn("_salt", explode(all_salts))
    return (
        df.withColumn("_salt", row_salt)
        .join(salted_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )


def null_skew_left_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join on an integer key that is often null, without sending all nulls to one task.

    Null-key rows are shuffled by ``spread_by`` and their input partition, and remain unmatched.
    Unlike ``skew_aware_join`` this does not sample, so an expensive input is computed only once.
    """
    synthetic_key = xxhash64(spread_by, spark_partition_id())
    left = df.withColumn("_route", coalesce(key, synthetic_key))
    right = lookup.withColumnRenamed(key, "_target")
    # A synthetic key may collide with a real key.
    join_condition = (col("_route") == col("_target")) & col(key).isNotNull()
    return left.join(right, join_condition, "left").drop("_route", "_target")
