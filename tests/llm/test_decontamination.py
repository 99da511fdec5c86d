"""Tests for benchmark decontamination, checked against brute-force greedy string tiling."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from storefront.llm import queries
from storefront.llm.decontamination import (
    ContaminationRule,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
    find_greedy_tiles,
)
from tests.helpers import make_df, collect_rows
from tests.llm.helpers import BLANK_TEXTS, documents, generate_text, read_stored_rows


def brute_force_tiles(item, document, min_tile):
    item = list(item)
    document = list(document)
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for item_start in range(len(item)):
            for doc_start in range(len(document)):
                pairs = [*zip(item[item_start:], document[doc_start:]), (None, None)]
                length = next(
                    n for n, (a, b) in enumerate(pairs) if a is None or a != b
                )
                if length > longest_match[2]:
                    longest_match = item_start, doc_start, length
        item_start, doc_start, length = longest_match
        if length < min_tile:
            return tiles
        tiles.append(longest_match)
        item[item_start : item_start + length] = document[
            doc_start : doc_start + length
        ] = [None] * length


def make_benchmark_df(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


tokens = st.lists(st.integers(1, 3), max_size=25)


@given(tokens, tokens, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_greedy_tiles_match_brute_force(item, document, min_tile):
    tiles = find_greedy_tiles(
        np.array(item, np.uint64), np.array(document, np.uint64), min_tile
    )
    assert tiles == brute_force_tiles(item, document, min_tile)


def test_finds_all_overlaps_when_benchmark_is_split_into_blocks(spark):
    rng = random.Random(1)
    items = [rng.choices("abcd", k=rng.randint(2, 14)) for _ in range(12)]
    texts = [rng.choices("abcd", k=rng.randint(0, 40)) for _ in range(30)]
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = brute_force_tiles(item, text, 3)
            if sum(tile[2] for tile in tiles) >= max(
                0.6 * len(item), min(len(item), 6)
            ):
                expected[doc_id, item_id] = tiles
    overlaps = find_benchmark_overlaps(
        documents(spark, list(enumerate(map(" ".join, texts)))),
        make_benchmark_df(spark, list(enumerate(map(" ".join, items))) * 2),
        ContaminationRule(min_tile=3, min_coverage=0.6),
        block_bytes=200,
    ).collect()
    assert len(overlaps) == len(expected) > 10
    assert {(row.doc_id, row.item_id): row.tiles for row in overlaps} == expected


def test_flags_reordered_and_reformatted_items_but_not_incidental_overlap(spark):
    first, second, third = (generate_text(10, seed) for seed in "abc")
    rows = [
        (
            1,
            f"{generate_text(50, 1)} {third}. {generate_text(5, 2)} {first}!\n{second}",
        ),
        (2, f"\u201c{first.upper()}\u201d, {second}"),
        (3, f"{generate_text(50, 3)} {first} {first} {first}"),
        (4, f"{generate_text(250_000, 4)} {first} {second} {third}"),
    ]
    benchmark_df = make_benchmark_df(
        spark, [(n, f"{first}. {second}. {third}.") for n in (8, 7)]
    )
    result_df = flag_contaminated(documents(spark, rows), benchmark_df)
    assert sorted(
        collect_rows(result_df, "doc_id", "contaminated", "item_id", "coverage")
    ) == [
        (1, True, 7, 1.0),
        (2, True, 7, 2 / 3),
        (3, False, None, 0.0),
        (4, True, 7, 1.0),
    ]


def test_drops_excerpt_of_long_item_but_keeps_scattered_phrases(spark):
    words = generate_text(200, "item").split()
    phrases = [" ".join(words[start : start + 12]) for start in (0, 50, 100)]
    docs_df = documents(
        spark, [(1, " ".join(words[90:103])), (2, " and ".join(phrases))]
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(0, " ".join(words))])
    )
    assert collect_rows(clean_df, "doc_id") == [(2,)]


def test_detects_embedded_items_in_languages_without_word_spacing(spark):
    # Synthetic questions and documents in Chinese, Japanese and Thai.
    items = [
        "哪一条河流经过这座城市？",
        "このコーヒーは1杯いくらですか。",
        "แม่น้ำสายใดยาวที่สุด",
    ]
    rows = [
        (0, "老师问哪一条河流经过这座城市大家都不知道"),
        (1, "客はこのコーヒーは1杯いくらですかと尋ねた"),
        (2, "ครูถามว่าแม่น้ำสายใดยาวที่สุดในโลก"),
        (3, "哪一条河流\n经过这座城市"),
        (4, "这座城市的冬天很冷"),
    ]
    result_df = flag_contaminated(
        documents(spark, rows), make_benchmark_df(spark, list(enumerate(items)))
    )
    assert sorted(collect_rows(result_df, "doc_id", "item_id", "coverage")) == [
        (0, 0, 1.0),
        (1, 1, 1.0),
        (2, 2, 1.0),
        (3, 0, 1.0),
        (4, None, 0.0),
    ]


def test_handles_edge_case_rows(spark, any_size):
    item = generate_text(20, 0)
    benchmark_df = make_benchmark_df(
        spark, [(None, item), (1, None), (2, ""), (3, "too short")]
    )
    clean_rows = [(7, "too short"), (None, "clean"), *enumerate(BLANK_TEXTS)]
    docs_df = documents(spark, [(7, item), (7, item), (None, item), *clean_rows])
    actual = drop_contaminated(docs_df, benchmark_df).collect()
    assert sorted(actual, key=str) == sorted(
        documents(spark, clean_rows).collect(), key=str
    )
    assert flag_contaminated(docs_df, benchmark_df).filter("contaminated").count() == 3


def test_handles_empty_inputs(spark):
    rows = [(1, generate_text(20, 0))]
    assert (
        flag_contaminated(
            documents(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(documents(spark, rows), make_benchmark_df(spark, [])).count()
        == 1
    )


def test_query_flags_documents_containing_benchmark_items(spark, data_root):
    def read_normalized_texts(table_name):
        rows = read_stored_rows(data_root / "sf0.01", table_name, 0, "text")
        return {key: " ".join(re.findall(r"\w+", text.lower())) for key, text in rows}

    items = read_normalized_texts("benchmark").values()
    expected_ids = {
        key
        for key, text in read_normalized_texts("documents").items()
        if any(i in text for i in items)
    }
    result_df = queries.benchmark_contamination(spark, str(data_root / "sf0.01"))
    assert (
        expected_ids
        and {row.doc_id for row in result_df.collect() if row.contaminated}
        == expected_ids
    )
