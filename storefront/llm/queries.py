"""Queries that run each operator on its full input table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    regexp_replace,
    sha2,
    trim,
    zeroifnull,
)

from storefront.llm import quality, recipe
from storefront.llm.archive import Archive
from storefront.llm.corpus import assign_fold, read_table
from storefront.llm.decontamination import flag_contaminated
from storefront.llm.embeddings import embedding_groups
from storefront.llm.lm_scoring import score_with_language_model
from storefront.llm.mixing import sample_mixture
from storefront.llm.simhash import find_near_duplicate_groups
from storefront.llm.substrings import remove_repeated_passages
from storefront.llm.warc import parse_page_records, build_page_records
from storefront.sources.scratch import new_scratch_path


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return each document's word counts and a digest of the kept text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the item with the best coverage."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contaminated(docs, benchmark)
    return flagged.withColumn("n_tiles", zeroifnull(array_size("tiles"))).drop("tiles")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files and decode each document's position, length and checksum from them."""
    return recipe.write_tokens(read_table(spark, data_dir, "documents")).digests()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id",
        recipe.is_quality_holdout().alias("held_out"),
        recipe.train_quality_model(spark, data_dir).score().alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.THRESHOLD).cast("int")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents for the target mixture, adding their topic and sampling probability."""
    docs = read_table(spark, data_dir, "documents")
    sampled = sample_mixture(
        docs, recipe.get_mixture_targets(), recipe.MIXED_TOKEN_SHARE, details="draw"
    )
    detail_columns = {
        "topic": col("draw.cell.topic"),
        "probability": col("draw.probability"),
    }
    return sampled.withColumns(detail_columns).drop("draw")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on six of seven corpus folds."""
    return score_with_language_model(
        read_table(spark, data_dir, "documents"), assign_fold(7) == 2
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each page's WARC record through a content-addressed archive."""
    records = build_page_records(read_table(spark, data_dir, "pages"))
    pages = parse_page_records(
        Archive(spark, new_scratch_path(spark)).write(records).records()
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))
