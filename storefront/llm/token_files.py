"""Read and write a corpus as compressed token ids.

A token store is a directory::

    blocks/part=N/   Parquet, in document order; each row is one block of whole documents
    format.json      the frequency table shared by all blocks, and the codec settings

``format.json`` is written last and acts as the commit marker. A block holds its ``start`` and
``end`` offsets in the global token stream, its documents' ``doc_ids`` and ``lengths``, and the
fields of an ``EncodedBlock``. Blocks are independent, so they can be decoded in parallel. A range
read skips blocks outside the range and starts decoding at the nearest checkpoint.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, inline, lit, xxhash64

from storefront.llm.batches import (
    Batches,
    batches_to_rows,
    iter_chunks,
    map_batches,
    lengths_to_offsets,
)
from storefront.llm.corpus import text_bytes
from storefront.llm.rans import (
    RansCodec,
    EncodedBlock,
    ids_crc32,
    normalize_frequencies,
)
from storefront.llm.steps import store
from storefront.llm.tokenization import PieceEncoder
from storefront.sources.files import (
    path_exists,
    read_small_file,
    create_file_atomically,
)
from storefront.sources.scratch import scratch_scope

_DOCUMENT_FIELDS = "start long, doc_ids array<long>, lengths array<long>, n_tokens long"
_RAW_BLOCKS_SCHEMA = f"part int, {_DOCUMENT_FIELDS}, ids binary, counts array<struct<id: int, count: long>>"
_ENCODED_BLOCKS_SCHEMA = (
    f"{_DOCUMENT_FIELDS}, stream binary, states array<binary>, positions array<long>,"
    " checksums array<long>"
)


@dataclass(frozen=True)
class BlockLayout:
    """Block settings: text bytes per block, number of rANS lanes and steps between checkpoints."""

    block_text_bytes: int = 4 * 2**20
    lanes: int = 2048
    steps_per_segment: int = 256


class TokenStore:
    """A tokenized corpus stored in a directory on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._blocks_path = f"{location}/blocks"
        self._format_path = f"{location}/format.json"

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int = 0,
        layout: BlockLayout = BlockLayout(),
    ) -> "TokenStore":
        """Tokenize each text in full, append ``end_id`` and write in ascending ``doc_id`` order.

        Null text is treated as empty and produces only ``end_id``. Every row is written: ties on
        id are broken by a hash of the text, and null ids sort last. Empty input produces an empty
        store, and extra columns are ignored. Raises ``FileExistsError`` if the store exists.
        """
        if path_exists(self._spark, self._blocks_path):
            raise FileExistsError(self._blocks_path)
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        tokenizer = self._spark.sparkContext.broadcast({"definition": definition})
        sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
        texts = docs.select(col("doc_id").cast("long"), text_bytes())
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        tokenize = partial(_tokenize, tokenizer=tokenizer, end_id=end_id, layout=layout)
        with scratch_scope(self._spark):
            raw_blocks = store(map_batches(sorted_texts, tokenize, _RAW_BLOCKS_SCHEMA))
            codec_config = {
                "lanes": layout.lanes,
                "steps_per_segment": layout.steps_per_segment,
                "frequencies": normalize_frequencies(
                    _count_token_ids(raw_blocks)
                ).tolist(),
            }
            encode = partial(
                _encode,
                coder=RansCodec(**codec_config),
                part_starts=_compute_partition_offsets(raw_blocks),
            )
            blocks = map_batches(
                raw_blocks.drop("counts"), encode, f"part int, {_ENCODED_BLOCKS_SCHEMA}"
            )
            blocks = blocks.withColumn("end", col("start") + col("n_tokens"))
            store(
                blocks.sortWithinPartitions("part", "start"), self._blocks_path, "part"
            )
        tokenizer.destroy()
        metadata = {
            "tokenizer": Path(tokenizer_path).name,
            "end_id": end_id,
            "coder": codec_config,
        }
        create_file_atomically(self._spark, self._format_path, json.dumps(metadata))
        return self

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset and ``ids``, including the end id."""

        def build_id_lists(ids: np.ndarray, offsets: np.ndarray) -> list:
            return [
                pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))
            ]

        return self._per_document(build_id_lists, "ids array<int>")

    def digests(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and CRC-32 of decoded ids."""

        def compute_digests(ids: np.ndarray, offsets: np.ndarray) -> list:
            checksums = [ids_crc32(ids[start:end]) for start, end in pairwise(offsets)]
            return [np.diff(offsets), checksums]

        return self._per_document(compute_digests, "n_tokens long, ids_crc32 long")

    def between(self, start: int, end: int) -> DataFrame:
        """Read the token range ``[start, end)`` as chunks of ``ids`` with their start offsets."""
        coder = self._coder()

        def decode(batches: Batches) -> Iterator[tuple]:
            for block_start, _, _, block in _iter_encoded_blocks(batches):
                offset = max(start - block_start, 0)
                ids = coder.decode(
                    block, offset, min(end - block_start, block.n_tokens)
                )
                yield [block_start + offset], [ids.astype(np.int32)]

        overlaps = (col("start") < end) & (col("end") > start) & lit(start < end)
        return map_batches(
            self._blocks().filter(overlaps), decode, "start long, ids array<int>"
        )

    def _per_document(
        self, build_columns: Callable[..., list], extra_schema: str
    ) -> DataFrame:
        coder = self._coder()

        def decode(batches: Batches) -> Iterator[tuple]:
            for start, doc_ids, lengths, block in _iter_encoded_blocks(batches):
                ids = coder.decode(block, 0, block.n_tokens)
                offsets = lengths_to_offsets(lengths)
                yield doc_ids, start + offsets[:-1], *build_columns(ids, offsets)

        return map_batches(
            self._blocks(), decode, f"doc_id long, start long, {extra_schema}"
        )

    def _coder(self) -> RansCodec:
        return RansCodec(
            **json.loads(read_small_file(self._spark, self._format_path))["coder"]
        )

    def _blocks(self) -> DataFrame:
        reader = self._spark.read.schema(f"{_ENCODED_BLOCKS_SCHEMA}, end long")
        return reader.parquet(self._blocks_path, recursiveFileLookup=True)


def _tokenize(
    batches: Batches, tokenizer: Broadcast, end_id: int, layout: BlockLayout
) -> Iterator[list]:
    """Tokenize a partition into blocks with partition-relative offsets and token id counts."""
    # Python workers reuse broadcast values across tasks, so the encoder's piece cache is reused too.
    worker_state = tokenizer.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = PieceEncoder(worker_state["definition"])
    partition_id, start = TaskContext.get().partitionId(), 0
    for chunk in iter_chunks(batches, "text", layout.block_text_bytes):
        ids, offsets = worker_state["encoder"].encode(chunk["text"].to_pylist())
        id_type = np.promote_types(ids.dtype, np.min_scalar_type(end_id))
        ids = np.insert(ids.astype(id_type, copy=False), offsets[1:], end_id)
        counts = np.bincount(ids)
        distinct_ids = np.flatnonzero(counts)
        counts = list(zip(distinct_ids.tolist(), counts[distinct_ids].tolist()))
        doc_fields = chunk["doc_id"].to_pylist(), np.diff(offsets) + 1
        yield [
            [value]
            for value in (
                partition_id,
                start,
                *doc_fields,
                len(ids),
                ids.tobytes(),
                counts,
            )
        ]
        start += len(ids)


def _count_token_ids(raw_blocks: DataFrame) -> np.ndarray:
    """Count each token id across the corpus; the collect is bounded by the vocabulary size."""
    totals = dict(
        raw_blocks.select(inline("counts")).groupBy("id").sum("count").collect()
    )
    counts = np.zeros(max(totals, default=0) + 1, np.int64)
    counts[list(totals)] = list(totals.values())
    return counts


def _compute_partition_offsets(raw_blocks: DataFrame) -> dict[int, int]:
    """Return each sorted partition's start offset in the global token stream."""
    sizes = dict(sorted(raw_blocks.groupBy("part").sum("n_tokens").collect()))
    return dict(zip(sizes, accumulate(sizes.values(), initial=0)))


def _encode(
    batches: Batches, coder: RansCodec, part_starts: dict[int, int]
) -> Iterator[list]:
    for partition_id, start, doc_ids, lengths, n_tokens, ids in batches_to_rows(
        iter_chunks(batches, "ids")
    ):
        block = coder.encode(np.frombuffer(ids, f"u{len(ids) // n_tokens}"))
        yield [
            [value]
            for value in (
                partition_id,
                part_starts[partition_id] + start,
                doc_ids,
                lengths,
                *block,
            )
        ]


def _iter_encoded_blocks(
    batches: Batches,
) -> Iterator[tuple[int, list, list, EncodedBlock]]:
    for start, doc_ids, lengths, *fields, _ in batches_to_rows(
        iter_chunks(batches, "stream")
    ):
        yield start, doc_ids, lengths, EncodedBlock(*fields)
