"""Exact substring deduplication with relative Lempel-Ziv parsing.

A document's reference is all preceding text: documents with smaller ids, and its own prefix.

1. **Index.** Each sliding window of words is keyed by its *anchor* (minimizer), the smallest hash
   of any short seed in it. Consecutive windows with the same anchor form a *block*. Equal windows
   have equal anchors, so a block can only match blocks with the same anchor, and an anchor that
   occurs only once needs no parsing. Most text is therefore never compared.
2. **Parse.** Each remaining block is factorized greedily against earlier blocks with its anchor:
   look up the current window in the reference, then extend the match as far as possible. Words
   are compared as bytes; hashes only determine which blocks are compared.
3. **Check the boundaries.** Resuming at the end of a factor would miss a repeat that starts inside
   it and ends beyond it. Parsing resumes at the first window that crosses the boundary instead.

The factors therefore cover exactly the words of windows that have an earlier occurrence.

A common phrase can cause skew by giving a third of all documents the same anchor. Blocks of such a
*hot* anchor (the ``crowded`` column) are first parsed against a task-local index, and each unmatched
window is rekeyed by a hash of all its words. Each key then gets at most about one row per task.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_set, when

from storefront.llm.batches import (
    Batches,
    rows_to_column_batches,
    batches_to_rows,
    iter_chunks,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    sum_runs,
)
from storefront.llm.corpus import DOCUMENT_KEY_COLUMNS, build_document_key, text_bytes
from storefront.llm.hashing import RollingHash, mix_bits, hash_words
from storefront.llm.steps import store, stored_step
from storefront.operators.skew import skew_aware_join

WINDOW_WORDS = 20

# Neither limit affects results: the first determines where a block is parsed, and a window evicted
# from the task-local index is simply emitted again.
MAX_BLOCKS_PER_ANCHOR = 128
_MAX_INDEXED_WINDOWS = 100_000

_FACTORS_SCHEMA = "rank long, row_hash long, start int, length int, source_rank long, source_start int"
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, max_blocks: int = MAX_BLOCKS_PER_ANCHOR
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that has an earlier occurrence.

    Returns each row's ``doc_id``, remaining ``text`` with whitespace preserved, ``n_words``,
    ``n_removed`` and removed ``spans`` (``start`` and ``length`` in words). Repeats are detected
    in the original input, not in the text left after removal.

    Null text is treated as empty, texts shorter than the window are unchanged, and long texts are
    parsed in full. Null ids sort last. Rows with the same id and text count as one document and
    get the same result; other ties on id are broken by a hash. Extra columns are ignored.
    """
    extents = collect_set(array("start", col("start") + col("length"))).alias("extents")
    extents_by_doc = (
        factorize(docs, window, max_blocks).groupBy(*DOCUMENT_KEY_COLUMNS).agg(extents)
    )
    texts = docs.select(
        col("doc_id").cast("long"), *build_document_key(docs), text_bytes()
    )
    return map_batches(
        texts.join(store(extents_by_doc), DOCUMENT_KEY_COLUMNS, "left").select(
            "doc_id", "text", "extents"
        ),
        _remove_spans_from_batches,
        "doc_id long, text string, n_words long, n_removed long,"
        " spans array<struct<start: int, length: int>>",
    )


@stored_step
def factorize(
    docs: DataFrame, window: int = WINDOW_WORDS, max_blocks: int = MAX_BLOCKS_PER_ANCHOR
) -> DataFrame:
    """Return the Lempel-Ziv factors of at least ``window`` words; adjacent factors overlap.

    The ``length`` words at ``start`` in the document keyed by ``rank`` and ``row_hash`` match
    those at ``source_start`` in the document whose id is ``source_rank``.
    """
    if window < 1:
        raise ValueError("A window holds at least one word")
    texts = docs.select(*build_document_key(docs), text_bytes())
    candidates = texts.join(_find_shared_anchors(texts, window, max_blocks), "row_hash")
    blocks = map_batches(
        candidates.select(
            *DOCUMENT_KEY_COLUMNS, "text", "ordinary", "crowded"
        ).sortWithinPartitions(*DOCUMENT_KEY_COLUMNS),
        lambda batches: rows_to_column_batches(
            _emit_blocks_and_factors(batches, window)
        ),
        f"anchor long, text binary, {_FACTORS_SCHEMA}",
    )
    return map_batches(
        blocks.repartition("anchor").sortWithinPartitions(
            "anchor", *DOCUMENT_KEY_COLUMNS, "start"
        ),
        lambda batches: rows_to_column_batches(_parse_blocks(batches, window)),
        _FACTORS_SCHEMA,
    )


@stored_step
def _find_shared_anchors(texts: DataFrame, window: int, max_blocks: int) -> DataFrame:
    """Return each document's non-unique anchors, split into ``ordinary`` and hot (``crowded``)."""
    extract_anchors = partial(_extract_anchors, window=window)
    anchors = store(
        map_batches(texts.drop("rank"), extract_anchors, "row_hash long, anchor long")
    )
    shared_anchors = store(anchors.groupBy("anchor").count().filter("count > 1"))
    is_hot = col("count") > max_blocks
    return (
        skew_aware_join(anchors, shared_anchors, ["anchor"])
        .groupBy("row_hash")
        .agg(
            collect_set(when(~is_hot, col("anchor"))).alias("ordinary"),
            collect_set(when(is_hot, col("anchor"))).alias("crowded"),
        )
    )


class _ReferenceIndex:
    """Index of each window's first occurrence, built from blocks added in corpus order."""

    def __init__(self, window: int):
        self._window = window
        self._latest = None
        self.index: dict[tuple, tuple] = {}

    def parse(
        self, rank: int, row_hash: int, start: int, words: tuple
    ) -> tuple[list, list]:
        """Index the next block and return its factors and the offsets of unseen windows."""
        factors = []
        new_offsets = []
        window = self._window
        # Skip duplicate rows so that a document does not match itself.
        if self._latest and (rank, row_hash, start) <= self._latest:
            return factors, new_offsets
        self._latest = rank, row_hash, start
        pos = 0
        while pos + window <= len(words):
            occurrence = words, pos, rank, start
            first_occurrence = self.index.setdefault(
                words[pos : pos + window], occurrence
            )
            if first_occurrence is occurrence:
                new_offsets.append(pos)
                pos += 1
                continue
            source_words, source_pos, source_rank, source_start = first_occurrence
            length = window
            max_length = min(len(words) - pos, len(source_words) - source_pos)
            while (
                length < max_length
                and words[pos + length] == source_words[source_pos + length]
            ):
                length += 1
            factors.append(
                (
                    rank,
                    row_hash,
                    start + pos,
                    length,
                    source_rank,
                    source_start + source_pos,
                )
            )
            pos += length - window + 1
        return factors, new_offsets


def _split_into_blocks(
    documents: list[list[bytes]], window: int
) -> tuple[np.ndarray, ...]:
    """Return each block's document index, anchor, start and end word offsets, and self-match flag.

    A block can only match itself if its anchor occurs more than once within it.
    """
    lengths = np.array([len(words) for words in documents])
    window_counts = np.maximum(lengths - window + 1, 0)
    doc_indices = np.repeat(np.arange(len(documents)), window_counts)
    starts = concat_ranges(np.zeros_like(window_counts), window_counts)
    positions = lengths_to_offsets(lengths)[doc_indices] + starts

    # Longer seeds produce fewer chance matches; shorter seeds produce fewer blocks.
    seed_words = max(1, window * 2 // 5)
    hashes = RollingHash(hash_words(chain.from_iterable(documents)))
    min_hashes = seed_hashes = mix_bits(hashes.runs(seed_words)).view(np.int64)
    for _ in range(window - seed_words):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    anchors = min_hashes[positions]

    is_block_start = (starts == 0) | (anchors != np.roll(anchors, 1))
    anchors, starts, ends = (
        anchors[is_block_start],
        starts[is_block_start],
        starts[np.roll(is_block_start, -1)] + window,
    )
    seed_counts = ends - starts - seed_words + 1
    is_anchor = seed_hashes[
        concat_ranges(positions[is_block_start], seed_counts)
    ] == np.repeat(anchors, seed_counts)
    return (
        doc_indices[is_block_start],
        anchors,
        starts,
        ends,
        sum_runs(is_anchor, seed_counts) > 1,
    )


def _extract_anchors(batches: Batches, window: int) -> Iterator[tuple]:
    for chunk in iter_chunks(batches, "text"):
        documents = [text.split() for text in chunk["text"].to_pylist()]
        doc_indices, anchors, _, _, is_repeated = _split_into_blocks(documents, window)
        yield chunk["row_hash"].take(
            np.repeat(doc_indices, 1 + is_repeated)
        ), np.repeat(anchors, 1 + is_repeated)


def _emit_blocks_and_factors(batches: Batches, window: int) -> Iterator[tuple]:
    """Yield blocks that still need parsing, with their text, and factors found within this task."""
    local_reference = _ReferenceIndex(window)
    for chunk in iter_chunks(batches, "text"):
        rows = list(batches_to_rows([chunk]))
        documents = [text.split() for _, _, text, _, _ in rows]
        doc_indices, *columns, _ = _split_into_blocks(documents, window)
        blocks = list(zip(*(column.tolist() for column in columns)))
        bounds = pairwise(np.searchsorted(doc_indices, np.arange(len(rows) + 1)))
        for (*doc_key, _, ordinary_anchors, hot_anchors), words, (lo, hi) in zip(
            rows, documents, bounds
        ):
            ordinary_anchors = set(ordinary_anchors)
            hot_anchors = set(hot_anchors)
            for anchor, start, end in blocks[lo:hi]:
                if anchor in ordinary_anchors:
                    yield anchor, b" ".join(
                        words[start:end]
                    ), *doc_key, start, None, None, None
                elif anchor in hot_anchors:
                    factors, new_offsets = local_reference.parse(
                        *doc_key, start, tuple(words[start:end])
                    )
                    yield from (
                        (doc_key[1] ^ anchor, None, *factor) for factor in factors
                    )
                    for offset in new_offsets:
                        text = b" ".join(
                            words[start + offset : start + offset + window]
                        )
                        shuffle_key = xxhash.xxh3_64_intdigest(text) >> 1
                        yield shuffle_key, text, *doc_key, start + offset, None, None, None
            if len(local_reference.index) > _MAX_INDEXED_WINDOWS:
                local_reference.index.clear()


def _parse_blocks(batches: Batches, window: int) -> Iterator[tuple]:
    for _, rows in groupby(batches_to_rows(batches), key=itemgetter(0)):
        reference = _ReferenceIndex(window)
        for _, text, *factor in rows:
            if text is None:
                yield factor
            else:
                yield from reference.parse(*factor[:3], tuple(text.split()))[0]


def _remove_spans_from_batches(batches: Batches) -> Iterator[list]:
    for chunk in iter_chunks(batches, "text"):
        cleaned_rows = [
            (doc_id, *_remove_spans(text, extents or []))
            for doc_id, text, extents in batches_to_rows([chunk])
        ]
        yield list(zip(*cleaned_rows))


def _remove_spans(
    text: bytes, extents: list[list[int]]
) -> tuple[bytes, int, int, list[tuple]]:
    """Merge factor extents into spans and remove each span with its trailing whitespace."""
    spans: list[list[int]] = []
    for start, end in sorted(extents):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    in_word = np.frombuffer((b" " + text).translate(_IS_WORD_BYTE), bool)
    word_starts = np.append(np.flatnonzero(in_word[1:] > in_word[:-1]), len(text))
    boundaries = [0, *(word_starts[i] for i in chain.from_iterable(spans)), len(text)]
    cleaned_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    removed_spans = [(start, end - start) for start, end in spans]
    return (
        cleaned_text,
        len(word_starts) - 1,
        sum(length for _, length in removed_spans),
        removed_spans,
    )
