"""Near-duplicate document detection with SimHash fingerprints (Charikar, 2002).

A fingerprint bit is set if it is set in more than half of the text's XXH64 shingle hashes.
Fingerprints are deduplicated before the search, so a million copies cost as much as one.
``pivots`` finds edges between the distinct fingerprints, and each connected component is a group.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, lpad, struct

from storefront.llm.batches import Batches, iter_chunks, map_batches
from storefront.llm.corpus import DOCUMENT_KEY_COLUMNS, build_document_key, text_bytes
from storefront.llm.pivots import near_links
from storefront.llm.steps import store, stored_step
from storefront.operators.graphs import connected_components
from storefront.operators.skew import skew_aware_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, hexadecimal ``fingerprint`` and group ``component_id``.

    ``component_id`` is the smallest id reachable through edges with a Hamming distance of at most
    ``max_distance``. Words are ASCII-lowercased, and long texts are not truncated. A text shorter
    than a shingle is treated as one shingle; a null text or one without words has fingerprint 0
    and is matched like any other. Grouping depends only on the text, so ids may repeat; a group
    whose ids are all null has a null ``component_id``. Extra columns are ignored.
    """
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", fingerprint_hex, col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, choosing the smallest id and preserving all columns."""
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    representatives = grouped.select(
        *(f"first.{name}" for name in DOCUMENT_KEY_COLUMNS)
    ).distinct()
    # Pack the input columns into a struct to avoid name collisions with the helper columns.
    keyed_docs = docs.select(struct("*").alias("row"), *build_document_key(docs))
    # The window and the join use the same keys, so the texts are shuffled only once.
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(*DOCUMENT_KEY_COLUMNS)
    )
    return (
        keyed_docs.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(representatives, DOCUMENT_KEY_COLUMNS)
        .select("row.*")
    )


@stored_step
def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, document key, ``fingerprint`` and group representative (``first``)."""
    if shingle_words < 1:
        raise ValueError("A shingle holds at least one word")
    doc_fingerprints = store(
        map_batches(
            docs.select(
                col("doc_id").cast("long"), *build_document_key(docs), text_bytes()
            ),
            partial(_fingerprint_texts, shingle_words=shingle_words),
            "doc_id long, rank long, row_hash long, fingerprint long",
        )
    )
    representative = F.min(struct(*DOCUMENT_KEY_COLUMNS, "doc_id")).alias("first")
    distinct_fingerprints = store(
        doc_fingerprints.groupBy("fingerprint").agg(representative)
    )
    components = connected_components(near_links(distinct_fingerprints, max_distance))
    labelled = distinct_fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "fingerprint"))
    representatives = labelled.groupBy("component").agg(F.min("first").alias("first"))
    groups = skew_aware_join(
        labelled.drop("first"), store(representatives), ["component"]
    ).drop("component")
    return skew_aware_join(doc_fingerprints, groups, ["fingerprint"])


def _fingerprint_texts(batches: Batches, shingle_words: int) -> Iterator[tuple]:
    for chunk in iter_chunks(batches, "text"):
        packed = b"".join(
            _fingerprint(text, shingle_words) for text in chunk["text"].to_pylist()
        )
        yield *chunk.drop_columns(["text"]).columns, np.frombuffer(
            packed, ">i8"
        ).astype(np.int64)


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED))), np.uint8
    )
    bits = np.unpackbits(hashes).reshape(-1, 64)
    return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()
