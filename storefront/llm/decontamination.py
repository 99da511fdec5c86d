"""Benchmark contamination detection using greedy string tiling (Wise, 1993).

Texts are tokenised into lowercase alphanumeric sequences. In scripts written without spaces such a
sequence would be a whole clause, so each character is a token instead. A document and a benchmark
item are joined on shared *seeds*, n-grams of ``min_tile`` tokens. If the seeds could cover enough
of the item, the pair is tiled: the longest match still unmarked in both is repeatedly found with
Karp-Rabin hashes and marked. Tiles may occur in any order, so an item is still detected after its
sentences are reordered or a few of its words are replaced.

The benchmark seeds are the build side of a map-side hash join, so no text is shuffled and frequent
seeds cause no skew. A benchmark larger than ``block_bytes`` is joined block by block, with one scan
of the documents per block; a task needs about ten times the block size in memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from storefront.llm.batches import (
    Batches,
    rows_to_column_batches,
    iter_chunks,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from storefront.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    build_document_key,
    text_bytes,
    exclude_documents,
)
from storefront.llm.hashing import RollingHash, hash_words
from storefront.llm.steps import store

BLOCK_BYTES = 8 * 2**20

_ASCII_SEPARATORS = bytes(
    b if b > 127 or bytes([b]).isalnum() else ord(" ") for b in range(256)
)
_OTHER_SEPARATORS = r"[^\pL\pM\pN\x00-\x7F]+"
# The explicit code points are letters with no specific Unicode script, e.g. the kana length mark.
_UNSPACED_CHARACTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
    r"\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}"
    r"\x{3006}\x{30FC}\x{FF70}\x{FF9E}\x{FF9F}]\pM*"
)
_OVERLAPS_SCHEMA = (
    "doc_id long, rank long, row_hash long, item_id long, coverage double,"
    " tiles array<struct<item_start: int, doc_start: int, length: int>>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """An item has leaked if tiles of at least ``min_tile`` tokens cover ``min_coverage`` of it.

    A single minimum-length tile is insufficient evidence, so tiles must also cover twice
    ``min_tile`` tokens or the whole item. A tile of ``sure_tile`` tokens counts as a verbatim quote
    and is sufficient regardless of item length. Items shorter than ``min_tile`` never match.
    """

    min_tile: int = 4
    min_coverage: float = 0.5
    sure_tile: int = 13

    def suffices(
        self, covered: ArrayLike, max_tile: ArrayLike, item_len: ArrayLike
    ) -> ArrayLike:
        """Return whether the covered token count or longest tile length indicates contamination."""
        has_min_tokens = covered >= np.minimum(item_len, 2 * self.min_tile)
        has_min_coverage = covered / item_len >= self.min_coverage
        return has_min_tokens & has_min_coverage | (max_tile >= self.sure_tile)


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row for each row of ``docs`` and each benchmark item that contaminates it.

    The output has ``doc_id``, the document key, ``item_id``, the item's ``coverage`` and the
    ``tiles`` in selection order. Ties in match length are broken by earliest position in the item,
    then in the document. Null and empty texts never match, long texts are not truncated, items are
    deduplicated, ids may be null, and extra columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long"), *build_document_key(docs), text_bytes()
    )
    block_overlaps = [
        store(map_batches(texts, _SeedIndex(items, rule).overlaps, _OVERLAPS_SCHEMA))
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    ]
    return reduce(DataFrame.union, block_overlaps)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and highest-coverage benchmark item.

    ``item_id`` and ``tiles`` are null and ``coverage`` is 0 for a clean document. Coverage ties
    are broken by smallest item id. An empty benchmark flags no documents.
    """
    best_match = min_by(
        struct("item_id", "coverage", "tiles"),
        struct(-col("coverage"), "item_id", "tiles"),
    )
    overlaps = find_benchmark_overlaps(docs, benchmark, rule, block_bytes)
    best_matches = overlaps.groupBy(*DOCUMENT_KEY_COLUMNS).agg(best_match.alias("best"))
    return (
        docs.select("doc_id", *build_document_key(docs))
        .join(best_matches, DOCUMENT_KEY_COLUMNS, "left")
        .select(
            "doc_id",
            col("best").isNotNull().alias("contaminated"),
            "best.item_id",
            coalesce("best.coverage", lit(0.0)).alias("coverage"),
            "best.tiles",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop documents contaminated by any benchmark item, preserving all columns."""
    return exclude_documents(
        docs, find_benchmark_overlaps(docs, benchmark, rule, block_bytes)
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield blocks of distinct items, each at most ``block_bytes`` excluding its longest item."""
    items = benchmark.select(col("item_id").cast("long"), text_bytes())
    item_bytes = octet_length("text") + 8
    num_blocks = -(-(items.agg(F.sum(item_bytes)).first()[0] or 1) // block_bytes)
    if num_blocks > 1:
        items = store(items.distinct())
    key = xxhash64("item_id", "text")
    excess = (F.sum(item_bytes) - F.max(item_bytes) - block_bytes).alias("excess")
    while num_blocks > 1 and items.groupBy(pmod(key, num_blocks)).agg(excess).filter(
        "excess > 0"
    ).take(1):
        num_blocks += num_blocks // 4 + 1
    for block_id in range(num_blocks):
        block = items.filter(pmod(key, num_blocks) == block_id).toArrow()
        yield block.group_by(["item_id", "text"]).aggregate([])


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and each text's offset into it."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    cleaned = pc.replace_substring_regex(lowercased, _OTHER_SEPARATORS, " ")
    cleaned = pc.replace_substring_regex(cleaned, _UNSPACED_CHARACTER, r" \0 ").cast(
        pa.binary()
    )
    tokens = [text.translate(_ASCII_SEPARATORS).split() for text in cleaned.to_pylist()]
    return hash_words(chain.from_iterable(tokens)), lengths_to_offsets(
        [len(seq) for seq in tokens]
    )


class _SeedIndex:
    """An index of the seed positions in a block of benchmark items, sorted by seed hash."""

    def __init__(self, items: pa.Table, rule: ContaminationRule):
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        self._tokens, self._offsets = _tokenize(items["text"])
        seed_counts = np.maximum(np.diff(self._offsets) - rule.min_tile + 1, 0)
        positions = concat_ranges(self._offsets[:-1], seed_counts)
        seeds = RollingHash(self._tokens).runs(rule.min_tile)[positions]
        order = np.argsort(seeds)
        self._seeds = seeds[order]
        self._places = positions[order]
        # A sparse bitmap of hash prefixes filters out most seeds before the binary search.
        prefix_bits = len(seeds).bit_length() + 4
        self._shift = 64 - prefix_bits
        self._may_hold = np.zeros(2**prefix_bits, bool)
        self._may_hold[seeds >> self._shift] = True

    def overlaps(self, batches: Batches) -> Iterator[list]:
        """Probe the index with one partition's documents and yield the overlaps."""
        for chunk in iter_chunks(batches, "text"):
            yield from rows_to_column_batches(self._chunk_overlaps(chunk))

    def _chunk_overlaps(self, chunk: pa.RecordBatch) -> Iterator[tuple]:
        tokens, offsets = _tokenize(chunk["text"])
        seeds = RollingHash(tokens).runs(self._rule.min_tile)
        hits = np.flatnonzero(self._may_hold[seeds >> self._shift])
        hits = hits[self._entries(seeds[hits])[1] > 0]
        rows = np.searchsorted(offsets, hits, "right") - 1
        row_starts = find_run_starts(rows)
        for row, shared_seeds in zip(
            rows[row_starts], np.split(seeds[hits], row_starts[1:])
        ):
            document = tokens[offsets[row] : offsets[row + 1]]
            for item_idx in self._candidates(shared_seeds):
                item = self._tokens[
                    self._offsets[item_idx] : self._offsets[item_idx + 1]
                ]
                tiles = find_greedy_tiles(item, document, self._rule.min_tile)
                covered = sum(length for _, _, length in tiles)
                if tiles and self._rule.suffices(covered, tiles[0][2], len(item)):
                    key = (
                        chunk[name][row].as_py()
                        for name in ("doc_id", *DOCUMENT_KEY_COLUMNS)
                    )
                    yield *key, self._ids[item_idx], covered / len(item), tiles

    def _entries(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.searchsorted(self._seeds, seeds)
        return starts, np.searchsorted(self._seeds, seeds, "right") - starts

    def _candidates(self, shared_seeds: np.ndarray) -> np.ndarray:
        """Return indices of items with enough seed coverage, an upper bound on tile coverage."""
        positions = self._places[concat_ranges(*self._entries(np.unique(shared_seeds)))]
        covered_positions = np.unique(
            positions[:, None] + np.arange(self._rule.min_tile)
        )
        item_indices = np.searchsorted(self._offsets, covered_positions, "right") - 1
        items, counts = np.unique(item_indices, return_counts=True)
        item_lengths = self._offsets[items + 1] - self._offsets[items]
        return items[self._rule.suffices(counts, counts, item_lengths)]


def find_greedy_tiles(
    item: np.ndarray, document: np.ndarray, min_tile: int
) -> list[tuple]:
    """Greedily select non-overlapping matches of at least ``min_tile`` tokens, longest first."""
    sides = [
        (RollingHash(tokens), np.zeros(len(tokens), bool))
        for tokens in (item, document)
    ]

    def find_match(length: int) -> tuple[int, int, int] | None:
        (item_starts, item_hashes), (doc_starts, doc_hashes) = (
            _find_unmarked_runs(*side, length) for side in sides
        )
        for hit in np.flatnonzero(np.isin(item_hashes, doc_hashes)):
            item_pos = item_starts[hit]
            for doc_pos in doc_starts[doc_hashes == item_hashes[hit]]:
                if np.array_equal(
                    item[item_pos : item_pos + length],
                    document[doc_pos : doc_pos + length],
                ):
                    return int(item_pos), int(doc_pos), length
        return None

    tiles = []
    max_length = min(len(item), len(document))
    while max_length >= min_tile and (
        tile := find_match(max_length) or find_match(min_tile)
    ):
        while tile[2] < max_length:
            mid = (tile[2] + max_length + 1) // 2
            if longer_tile := find_match(mid):
                tile = longer_tile
            else:
                max_length = mid - 1
        tiles.append(tile)
        for (_, marked), start in zip(sides, tile):
            marked[start : start + max_length] = True
    return tiles


def _find_unmarked_runs(
    hashes: RollingHash, marked: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    marked_cumsum = lengths_to_offsets(marked)
    starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
    return starts, hashes.runs(length)[starts]
