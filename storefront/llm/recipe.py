"""Production settings shared by the named queries and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession

from storefront.llm.corpus import assign_fold, read_table
from storefront.llm.mixing import Target, assign_topic_by_keyword
from storefront.llm.quality import QualityModel, fit_quality_model
from storefront.llm.token_files import TokenStore
from storefront.llm.url_filter import UrlRule
from storefront.sources.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"

MIXED_TOKEN_SHARE = 0.5

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def get_mixture_targets() -> dict[str, Target]:
    """Return the data mixture targets for topic, language and source.

    The exponents smooth the source distribution most, upweight low-resource languages and leave
    the topic distribution nearly unchanged.
    """
    return {
        "topic": Target(assign_topic_by_keyword(), exponent=0.9),
        "lang": Target("lang", exponent=0.7),
        "source": Target("source", exponent=0.5),
    }


def is_quality_holdout() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for testing."""
    return assign_fold(5).eqNullSafe(0)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labelled documents in ``data_dir``, excluding the holdout."""
    labels = read_table(spark, data_dir, "labels").filter(~is_quality_holdout())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def write_tokens(
    docs: DataFrame, location: str | None = None, tokenizer_dir: str | None = None
) -> TokenStore:
    """Write a token store, defaulting to a scratch path and the tokenizer in ``$TOKENIZER_DIR``."""
    spark = docs.sparkSession
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return TokenStore(spark, location or new_scratch_path(spark)).write(
        docs, tokenizer_path
    )
