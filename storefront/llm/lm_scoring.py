"""Score documents with a log-bilinear language model trained on the same corpus.

Training runs for a single epoch. The training documents are split into shards that are processed
sequentially. For each shard, every task trains a model replica on its own partition, and the
replicas are then averaged (iterative parameter mixing; McDonald, Hall and Mann, 2010).
"""

from collections.abc import Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from storefront.llm.batches import (
    Batches,
    batches_to_rows,
    iter_chunks,
    map_batches,
    sum_runs,
)
from storefront.llm.bilinear import ModelConfig, BilinearModel
from storefront.llm.corpus import text_bytes
from storefront.llm.steps import store, stored_step
from storefront.llm.vocabulary import (
    ENCODED_COLUMNS,
    SYMBOL_TYPE,
    Vocabulary,
    build_vocabulary,
    count_tokens,
)
from storefront.operators.skew import skew_aware_join

HEAD_WORDS = 2**18
NUM_SHARDS = 4

# Weights are averaged in this many chunks, so no single task has to read every replica in full.
_NUM_WEIGHT_CHUNKS = 1024
_ENCODE_CHUNK_BYTES = 8 * 2**20


@stored_step
def score_with_language_model(
    docs: DataFrame,
    held_out: Column,
    shape: ModelConfig = ModelConfig(),
    shards: int = NUM_SHARDS,
    head_words: int = HEAD_WORDS,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score every row.

    Each text is tokenized into ASCII-lowercased words followed by an end token. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and the text's log10 probability under the add-one smoothed unigram model
    (``base_score``) and under the trained model (``score``).

    Null text is treated as empty and yields only the end token; long texts are not truncated.
    Duplicate rows are all counted and scored, ids may be null, and extra columns are ignored. With
    no training rows, every token is unknown. ``score`` varies slightly with input partitioning,
    which determines the replicas that are averaged; the other columns are unaffected.
    """
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = docs.select(col("doc_id").cast("long"), held_out, text_bytes())
    token_counts = count_tokens(texts.filter("NOT held_out"))
    vocabulary = build_vocabulary(token_counts, shape.symbols, head_words)
    encoded = _encode(texts, vocabulary)

    model = BilinearModel(vocabulary.symbol_counts, shape)
    for shard in range(shards):
        _train_on_shard(
            model, encoded.filter(~col("held_out") & (col("row") % shards == shard))
        )

    tail_tokens = encoded.select("row", explode("tail").alias("token"))
    tail_stats = (
        skew_aware_join(tail_tokens, token_counts, ["token"])
        .groupBy("row")
        .agg(
            count("*").alias("known"),
            F.sum(log10(col("count") + 1)).alias("log_counts"),
        )
    )
    tail_log_counts = zeroifnull("log_counts")
    log_total = float(np.log10(vocabulary.tokens + vocabulary.distinct_tokens + 1))
    base_score = col("head_log_counts") + tail_log_counts - col("n_tokens") * log_total
    n_known = col("head_known") + zeroifnull("known") if vocabulary.tokens else lit(0)
    return (
        _score_symbols(encoded, model)
        .join(tail_stats, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            n_known.cast("long").alias("n_known"),
            lit(vocabulary.tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            (col("symbol_score") + col("spelling") + tail_log_counts).alias("score"),
        )
    )


def _encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode texts as symbols and add a ``row`` id, materializing the result to keep it stable."""

    def encode_batches(batches: Batches) -> Iterator[tuple]:
        for chunk in iter_chunks(batches, "text", _ENCODE_CHUNK_BYTES):
            yield chunk["doc_id"], chunk["held_out"], *vocabulary.encode(chunk["text"])

    encoded = map_batches(
        texts, encode_batches, f"doc_id long, held_out boolean, {ENCODED_COLUMNS}"
    )
    return store(encoded.withColumn("row", monotonically_increasing_id()))


def _unpack_symbols(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    symbols = np.frombuffer(b"".join(chunk["symbols"].to_pylist()), SYMBOL_TYPE)
    return symbols.astype(np.int64), chunk["n_tokens"].to_numpy()


def _train_on_shard(model: BilinearModel, shard: DataFrame) -> None:
    """Train one replica per task and update ``model`` in place with their token-weighted mean."""

    def train_replica(batches: Batches) -> Iterator[tuple]:
        replica = deepcopy(model)
        squared_grad_sums = np.ones_like(model.weights)
        n_tokens = 0
        for symbols, lengths in map(_unpack_symbols, iter_chunks(batches, "symbols")):
            replica.train(symbols, lengths, squared_grad_sums)
            n_tokens += len(symbols)
        if n_tokens:
            chunks = np.array_split(replica.weights.reshape(-1), _NUM_WEIGHT_CHUNKS)
            yield range(_NUM_WEIGHT_CHUNKS), [n_tokens] * _NUM_WEIGHT_CHUNKS, [
                chunk.tobytes() for chunk in chunks
            ]

    schema = "piece int, tokens long, weights binary"
    replicas = map_batches(shard.select("symbols", "n_tokens"), train_replica, schema)
    averaged = map_batches(
        replicas.repartition("piece"), _average_weights, "piece int, weights binary"
    )
    if chunks := sorted(averaged.collect()):
        weights = np.frombuffer(b"".join(weights for _, weights in chunks), np.float32)
        model.weights = weights.reshape(model.weights.shape).copy()


def _average_weights(batches: Batches) -> Iterator[tuple]:
    sums, token_totals = {}, {}
    for chunk_id, n_tokens, weights in batches_to_rows(iter_chunks(batches, "weights")):
        sums[chunk_id] = sums.get(chunk_id, 0) + np.frombuffer(
            weights, np.float32
        ) * np.float64(n_tokens)
        token_totals[chunk_id] = token_totals.get(chunk_id, 0) + n_tokens
    yield list(sums), [
        (sums[i] / token_totals[i]).astype(np.float32).tobytes() for i in sums
    ]


def _score_symbols(encoded: DataFrame, model: BilinearModel) -> DataFrame:
    """Replace each text's symbols with their total log10 probability, ``symbol_score``."""
    passthrough_schema = encoded.drop("symbols", "tail").schema

    def score_batches(batches: Batches) -> Iterator[tuple]:
        for chunk in iter_chunks(batches, "symbols"):
            symbols, lengths = _unpack_symbols(chunk)
            scores = sum_runs(
                model.log_probabilities(symbols, lengths), lengths
            ) / np.log(10)
            yield *chunk.select(passthrough_schema.names).columns, scores

    return map_batches(
        encoded.drop("tail"),
        score_batches,
        f"{passthrough_schema.toDDL()}, symbol_score double",
    )
