"""Corpus table access and the document key and word definitions shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from storefront.sources.raw import raw_path

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY_COLUMNS = ["rank", "row_hash"]

_MAX_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(raw_path(data_dir, name))


def text_bytes(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as empty."""
    return make_valid_utf8(coalesce(column, lit(""))).cast("binary").alias(column)


def assign_fold(num_folds: int) -> Column:
    """Hash ``doc_id`` to a deterministic fold from 0 to ``num_folds - 1``; null for a null id."""
    return crc32(col("doc_id").cast("string")) % num_folds


def build_document_key(docs: DataFrame) -> list[Column]:
    """Build a non-null composite key that identifies and orders documents, even if ids repeat.

    Rows with the same ``doc_id`` and ``text`` share a key. Rows with a null id sort last.
    """
    doc_id = docs["doc_id"].cast("long")
    return [
        coalesce(doc_id, lit(_MAX_ID)).alias("rank"),
        xxhash64(doc_id, docs["text"]).alias("row_hash"),
    ]


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on the document key, preserving all columns."""
    keys = excluded.select(struct(*DOCUMENT_KEY_COLUMNS).alias("key"))
    return docs.join(
        keys, struct(*build_document_key(docs)) == keys["key"], "left_anti"
    )
