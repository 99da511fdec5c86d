"""Tests for token files, using round trips and full-text tokenization as the reference."""

import os
import struct
import zlib
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from storefront.llm import queries
from storefront.llm.rans import RansCodec, normalize_frequencies
from storefront.llm.token_files import BlockLayout, TokenStore
from storefront.llm.tokenization import PieceEncoder
from tests.helpers import collect_rows
from tests.helpers import settings as session_settings
from tests.llm.helpers import BLANK_TEXTS, documents, generate_text, read_stored_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000'.,<|>-a7\u00e9\u00d7\u0301\u4e2d\U0001f600",
    *("  ", "'s", "'ll", "the", "<|endoftext|>"),
]


def get_tokenizer_path(file_name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], file_name))


def encode_whole_texts(texts):
    encodings = Tokenizer.from_file(get_tokenizer_path()).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    return PieceEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
@settings(deadline=None, database=None, max_examples=300)
def test_piece_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=200),
    st.integers(1, 9),
    st.integers(1, 9),
)
@settings(deadline=None, database=None)
def test_every_segment_decodes_from_its_checkpoint(ids, lanes, steps):
    codec = RansCodec(normalize_frequencies(np.bincount(ids)).tolist(), lanes, steps)
    block = codec.encode(np.array(ids))
    for segment, start in enumerate(range(0, len(ids), lanes * steps)):
        assert (
            codec.decode_segment(block, segment).tolist()
            == ids[start : start + lanes * steps]
        )


def test_codec_compresses_near_entropy_and_detects_corruption():
    ids = np.random.default_rng(0).zipf(1.3, 200_000) % 50_000
    counts = np.bincount(ids)
    codec = RansCodec(normalize_frequencies(counts).tolist(), 64, 1000)
    block = codec.encode(ids)
    assert np.array_equal(codec.decode(block, 0, len(ids)), ids)
    assert 8 * len(block.stream) < 1.02 * -np.log2(counts[ids] / len(ids)).sum()

    # Deliberately corrupt the first 32-bit word of the stream.
    corrupted_block = block._replace(
        stream=bytes(b ^ 255 for b in block.stream[:4]) + block.stream[4:]
    )
    with pytest.raises(ValueError, match="checksum"):
        codec.decode_segment(corrupted_block, 0)
    assert np.array_equal(
        codec.decode(corrupted_block, 64_000, 130_000), ids[64_000:130_000]
    )


def test_store_round_trips_edge_cases_in_order_and_supports_range_reads(
    spark, tmp_path
):
    rows = [(n * 11 % 47 - 9, generate_text(n * 3, n)) for n in range(47)]
    rows += [
        (50, generate_text(60_000, "long")),
        (51, "twice"),
        (51, "twice"),
        *enumerate(BLANK_TEXTS, 60),
    ]
    rows = [*sorted(rows), (None, "no id")]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store = TokenStore(spark, str(tmp_path)).write(
            documents(spark, rows[::-1]),
            get_tokenizer_path(),
            layout=BlockLayout(900, 16, 5),
        )
    ids = encode_whole_texts([text for _, text in rows])
    expected = zip(
        (doc_id for doc_id, _ in rows), accumulate(map(len, ids), initial=0), ids
    )
    assert collect_rows(
        TokenStore(spark, str(tmp_path)).documents().orderBy("start")
    ) == list(expected)

    blocks_pdf = pq.read_table(tmp_path / "blocks").to_pandas().astype({"part": int})
    start_offsets = blocks_pdf.sort_values("part", kind="stable")["start"]
    assert blocks_pdf["part"].nunique() > 1 and start_offsets.is_monotonic_increasing

    chunks = sorted(collect_rows(store.between(1234, 5678)))
    assert chunks[0][0] == 1234 and len(chunks) > 1
    assert [*chain.from_iterable(chunk for _, chunk in chunks)] == [
        *chain.from_iterable(ids)
    ][1234:5678]
    with pytest.raises(FileExistsError):
        store.write(documents(spark, []), get_tokenizer_path())


def test_handles_empty_input(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path)).write(
        documents(spark, []), get_tokenizer_path()
    )
    assert store.digests().collect() == []


def test_token_digests_match_reference_tokenizer(spark, data_root):
    doc_ids, texts = zip(
        *sorted(read_stored_rows(data_root / "sf0.01", "documents", "doc_id", "text"))
    )
    ids = encode_whole_texts(texts)
    checksums = [
        zlib.crc32(struct.pack(f"<{len(doc_tokens)}I", *doc_tokens))
        for doc_tokens in ids
    ]
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    result_df = queries.token_digests(spark, str(data_root / "sf0.01"))
    assert sorted(
        collect_rows(result_df, "doc_id", "start", "n_tokens", "ids_crc32")
    ) == list(expected)
