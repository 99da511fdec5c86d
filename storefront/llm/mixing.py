"""Sample a corpus to match target token shares across sources, languages and topics jointly.

Token counts are aggregated per *cell*, a unique combination of dimension values. Iterative
proportional fitting, or raking (Deming and Stephan, 1940), then scales the cell weights to match
each dimension's targets in turn until they converge. A cell's weight, capped at 1, is the sampling
probability for each of its documents.

The implementation uses only DataFrame expressions. Documents are only aggregated and filtered, so
skew, such as one source holding a third of all rows, adds no extra cost.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    least,
    lit,
    lower,
    regexp_count,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from storefront.llm.corpus import WORD_PATTERN
from storefront.llm.steps import store, stored_step
from storefront.operators.skew import skew_aware_join, is_broadcastable

# Lowercase keywords that identify each topic; the first matching topic is assigned.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright", "rights reserved"),
    "technical": ("token", "password", "://"),
    "contact": ("@",),
}

_SWEEPS_PER_STEP = 4

# Prevents unbounded weight growth when a value has too few tokens to reach its target.
_MAX_WEIGHT = 1e12


@dataclass(frozen=True)
class Target:
    """The target token share for each value of a column or expression.

    A value's share is proportional to ``weight * tokens ** exponent``. With exponent 0, the weights
    are the shares; with exponent 1 and no weights, the existing distribution is preserved.
    Values missing from ``weights`` default to ``other_weight``; the key None matches null.
    """

    by: str | Column
    weights: Mapping[object, float] = field(default_factory=dict)
    exponent: float = 0.0
    other_weight: float = 1.0

    def __post_init__(self):
        if min([self.other_weight, *self.weights.values()]) < 0:
            raise ValueError("A weight cannot be negative")

    def claim(self, value: Column, tokens: Column) -> Column:
        """Return the unnormalized target share for a value with the given token count."""
        weight_cases = [
            when(value.eqNullSafe(key), float(w)) for key, w in self.weights.items()
        ]
        weight = coalesce(*weight_cases, lit(float(self.other_weight)))
        return when(tokens > 0, weight * tokens**self.exponent).otherwise(0.0)


def word_count(column: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return zeroifnull(regexp_count(column, lit(WORD_PATTERN)))


def assign_topic_by_keyword(
    column: str = "text", keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Infer a topic for unlabeled text: the first with a matching keyword, or ``general``."""

    def match_topic(text: Column) -> Column:
        matches = {
            name: reduce(or_, map(text.contains, terms))
            for name, terms in keywords.items()
        }
        return coalesce(*map(when, matches.values(), matches), lit("general"))

    # Binding the text through transform() lowercases it once instead of once per keyword.
    return transform(array(lower(column)), match_topic)[0]


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    tokens: Column | None = None,
    seed: int = 0,
    details: str | None = None,
) -> DataFrame:
    """Sample about ``token_share`` of all tokens, matching the target shares in every dimension.

    Returns the sampled rows with all input columns. If ``details`` is given, that column is set to
    a struct of the row's ``cell`` and ``probability``. ``tokens`` is the per-row token count and
    defaults to the word count.

    Sampling hashes ``seed``, ``doc_id`` and ``text``, so it is deterministic and duplicate rows are
    kept or dropped together. It is done without replacement, so a value with too few tokens for its
    target is included in full. Null is treated as a regular value, and rows with no tokens use
    their cell's probability. Empty input returns an empty DataFrame.
    """
    cells = calibrate(docs, targets, token_share, tokens).select("cell", "probability")
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / 2**53
    # Pack the input columns into a struct to avoid name collisions in the join.
    packed = docs.select(
        struct("*").alias("row"), _cell_key(targets), uniform_hash.alias("draw")
    )
    sampled = skew_aware_join(packed, cells, ["cell"]).filter("draw < probability")
    if details:
        row = col("row").withField(details, struct("cell", "probability"))
        sampled = sampled.withColumn("row", row)
    return sampled.select("row.*")


@stored_step
def calibrate(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    tokens: Column | None = None,
    tolerance: float = 1e-4,
    max_sweeps: int = 60,
) -> DataFrame:
    """Return each ``cell`` with its ``documents``, ``tokens`` and calibrated ``probability``.

    Raking stops when a sweep changes every probability by less than ``tolerance``, or after
    ``max_sweeps``. If the targets conflict, the last dimension takes precedence.
    """
    if not targets or not 0 <= token_share <= 1:
        raise ValueError("Mixing needs a target and a token share between 0 and 1")
    token_sum = zeroifnull(F.sum(word_count() if tokens is None else tokens)).alias(
        "tokens"
    )
    cells = store(
        docs.groupBy(_cell_key(targets)).agg(count("*").alias("documents"), token_sum)
    )
    # Coalesce a small table to one partition so that raking needs no shuffle.
    is_small = is_broadcastable(cells)
    cells = _with_target_tokens(
        cells.coalesce(1) if is_small else cells, targets, token_share
    )
    cells = cells.withColumn("weight", lit(float(token_share)))

    probability = least("weight", lit(1.0))
    for sweep in range(1, max_sweeps + 1):
        cells = cells.withColumn("before", probability)
        for index, dimension in enumerate(targets):
            cells = _with_marginal_total(
                cells, dimension, col("tokens") * probability, is_small
            )
            correction = coalesce(try_divide(f"goal_{index}", "margin"), lit(1.0))
            weight = least(col("weight") * correction, lit(_MAX_WEIGHT))
            cells = cells.withColumn("weight", weight).drop("margin")
        if sweep % _SWEEPS_PER_STEP == 0:
            cells = store(cells).coalesce(1) if is_small else store(cells)
            if cells.filter(F.abs(probability - col("before")) >= tolerance).isEmpty():
                break
    return cells.select("cell", "documents", "tokens", probability.alias("probability"))


def _cell_key(targets: Mapping[str, Target]) -> Column:
    values = {
        name: col(t.by) if isinstance(t.by, str) else t.by
        for name, t in targets.items()
    }
    return struct(*(value.alias(name) for name, value in values.items())).alias("cell")


def _dimension_value(dimension: str) -> Column:
    """Return a cell's value for one dimension, wrapped in a struct to make a null-safe join key."""
    return struct(col("cell")[dimension].alias("of")).alias("value")


def _with_marginal_total(
    cells: DataFrame, dimension: str, amount: Column, is_small: bool
) -> DataFrame:
    """Add ``margin``, the sum of ``amount`` over all cells that share a ``dimension`` value."""
    if is_small:
        window = Window.partitionBy(col("cell")[dimension])
        return cells.withColumn("margin", F.sum(amount).over(window))
    # With one source per website, a single language has too many cells for one window partition.
    cells = store(cells.select("*", _dimension_value(dimension)))
    marginals = cells.groupBy("value").agg(F.sum(amount).alias("margin"))
    return cells.join(marginals, "value").drop("value")


def _with_target_tokens(
    cells: DataFrame, targets: Mapping[str, Target], token_share: float
) -> DataFrame:
    """Add one column per dimension with the target marginal token count for the cell's value."""
    result = cells
    for index, (dimension, target) in enumerate(targets.items()):
        value = _dimension_value(dimension)
        marginals = cells.groupBy(value).agg(F.sum("tokens").alias("tokens"))
        marginals = marginals.withColumn(
            "claim", target.claim(col("value.of"), col("tokens"))
        )
        (scale,) = marginals.agg(
            try_divide(F.sum("tokens") * token_share, F.sum("claim"))
        ).first()
        target_tokens = marginals.select(
            "value", (col("claim") * (scale or 0.0)).alias(f"goal_{index}")
        )
        result = (
            result.withColumn("value", value).join(target_tokens, "value").drop("value")
        )
    return result
