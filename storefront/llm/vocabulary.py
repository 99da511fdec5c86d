"""Count the words in a corpus and encode texts as language model symbols.

The counts table grows with the corpus, so it stays distributed. Only its *head*, a bounded set of
frequent short words, is sent to tasks; the remaining *tail* words are resolved later with a join.

The most frequent words each have a dedicated symbol. Any other word maps to the symbol for its
first byte and gets a share of that symbol's probability based on its add-one smoothed count.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, length, lit, substring

from storefront.llm.batches import Batches, iter_chunks, map_batches
from storefront.llm.steps import store

# Words are never empty, so the empty token can serve as the end-of-text marker.
END = b""

SYMBOL_TYPE = np.dtype("<u2")

ENCODED_COLUMNS = (
    "symbols binary, n_tokens long, head_known long, head_log_counts double, spelling double,"
    " tail array<binary>"
)

_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
_MAX_HEAD_WORD_BYTES = 64
_COUNT_BATCH_BYTES = 32 * 2**20


class Vocabulary(NamedTuple):
    """Lookup tables and count statistics needed by tasks.

    ``symbol``, ``log_count`` and ``spelling`` have one entry per token in ``head``, followed by 256
    fallback entries for tail words, indexed by first byte.
    """

    head: pa.Array
    symbol: np.ndarray
    log_count: np.ndarray
    spelling: np.ndarray
    symbol_counts: np.ndarray
    tokens: int
    distinct_tokens: int

    def encode(self, texts: pa.Array) -> list:
        """Encode a batch of texts into ``ENCODED_COLUMNS``.

        ``head_log_counts`` sums log10(count + 1), and ``spelling`` sums the log10 probability of
        each token given its symbol. Neither yet includes log10(count + 1) for words in ``tail``.
        """
        token_lists = _tokens(texts)
        tokens = token_lists.values
        offsets = token_lists.offsets.to_numpy()
        vocab_indices = (
            pc.index_in(tokens, self.head).fill_null(-1).to_numpy().astype(np.intp)
        )
        tail_positions = np.flatnonzero(vocab_indices < 0)
        lengths = np.diff(offsets)
        tail = tokens.take(tail_positions)
        first_bytes = pc.index_in(pc.binary_slice(tail, 0, 1), pa.array(_SINGLE_BYTES))
        vocab_indices[tail_positions] = first_bytes.to_numpy() + len(self.head)
        tail_offsets = np.searchsorted(tail_positions, offsets)
        return [
            [
                symbols.tobytes()
                for symbols in np.split(self.symbol[vocab_indices], offsets[1:-1])
            ],
            lengths,
            lengths - np.diff(tail_offsets),
            np.add.reduceat(self.log_count[vocab_indices], offsets[:-1]),
            np.add.reduceat(self.spelling[vocab_indices], offsets[:-1]),
            pa.ListArray.from_arrays(tail_offsets.astype(np.int32), tail),
        ]


def _tokens(texts: pa.Array) -> pa.ListArray:
    # Append a space so that splitting produces a trailing empty token (END).
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded)).cast(
        pa.list_(pa.binary())
    )


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return each distinct ``token`` in the binary ``text`` column with its ``count``."""

    def count_partition(batches: Batches) -> Iterator[list]:
        for chunk in iter_chunks(batches, "text", _COUNT_BATCH_BYTES):
            yield _tokens(chunk["text"]).values.value_counts().flatten()

    partial_counts = map_batches(
        texts.select("text"), count_partition, "token binary, count long"
    )
    return store(partial_counts.groupBy("token").agg(F.sum("count").alias("count")))


def build_vocabulary(counts: DataFrame, max_symbols: int, head_size: int) -> Vocabulary:
    """Build a vocabulary from token counts; words that occur once get no dedicated symbol."""
    if not 256 < max_symbols <= np.iinfo(SYMBOL_TYPE).max:
        raise ValueError("A model has 257 to 65,535 symbols")
    by_first_byte = counts.groupBy(substring("token", 1, 1)).agg(
        F.sum("count"), count("*")
    )
    totals = {bytes(prefix): sums for prefix, *sums in by_first_byte.collect()}
    end_count = totals.get(END, (0, 0))[0]
    byte_token_counts, byte_word_counts = np.array(
        [totals.get(byte, (0, 0)) for byte in _SINGLE_BYTES]
    ).T

    head = _get_frequent_words(counts, head_size)
    words = head["token"].to_pylist()
    entry_counts = np.concatenate(
        [[end_count], head["count"].to_numpy(), np.zeros(256, np.int64)]
    )
    n_dedicated = min(max_symbols - 256, 1 + np.count_nonzero(entry_counts[1:] > 1))
    first_bytes = np.array([0, *(word[0] for word in words), *range(256)])
    rare_token_counts = byte_token_counts - np.bincount(
        first_bytes[1:n_dedicated], entry_counts[1:n_dedicated], 256
    )
    rare_word_counts = byte_word_counts - np.bincount(
        first_bytes[1:n_dedicated], minlength=256
    )

    symbol_counts = np.concatenate([entry_counts[:n_dedicated], rare_token_counts])
    frequency_order = np.argsort(-symbol_counts, kind="stable")
    symbols = np.argsort(frequency_order)[
        np.concatenate(
            [np.arange(n_dedicated), n_dedicated + first_bytes[n_dedicated:]]
        )
    ]
    log_counts = np.log10(entry_counts + 1)
    emission_log_probs = (
        log_counts - np.log10(rare_token_counts + rare_word_counts + 1)[first_bytes]
    )
    emission_log_probs[:n_dedicated] = 0
    return Vocabulary(
        head=pa.array([END, *words]),
        symbol=symbols.astype(SYMBOL_TYPE),
        log_count=log_counts,
        spelling=emission_log_probs,
        symbol_counts=symbol_counts[frequency_order],
        tokens=sum(n_tokens for n_tokens, _ in totals.values()),
        distinct_tokens=sum(n_distinct for _, n_distinct in totals.values()),
    )


def _get_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` short words by descending count, keeping or dropping ties together."""
    words = counts.filter(length("token").between(1, _MAX_HEAD_WORD_BYTES))
    histogram = words.groupBy("count").agg(count("*").alias("words"))
    top_bins = histogram.orderBy(desc("count")).limit(limit).toArrow()
    eligible_counts = top_bins["count"].to_numpy()[
        np.cumsum(top_bins["words"].to_numpy()) <= limit
    ]
    frequent_words = words.filter(
        col("count") >= int(eligible_counts[-1]) if len(eligible_counts) else lit(False)
    )
    return frequent_words.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
