"""Tests for SimHash near-duplicate groups, checked against all-pairs fingerprint comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from storefront.llm import queries
from storefront.llm.corpus import read_table
from storefront.llm.pivots import near_links
from storefront.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.helpers import make_df, get_physical_plan, collect_rows
from tests.llm.helpers import (
    BLANK_TEXTS,
    documents,
    generate_text,
    find_connected_components,
    read_stored_rows,
)


def compute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def brute_force_duplicate_groups(rows):
    fingerprints = {doc_id: compute_simhash(text) for doc_id, text in rows}
    links = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    components = find_connected_components(fingerprints, links)
    return sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )


@pytest.mark.parametrize(
    ("limit", "max_cell_rows"), [(0, 9), (1, 9), (2, 1000), (2, 4), (3, 40)]
)
def test_links_preserve_connected_components_for_clusters_and_chains(
    spark, limit, max_cell_rows
):
    rng, fingerprints = random.Random(limit), set()
    for cluster in range(12):
        value = center = rng.getrandbits(64)
        variable_bits = rng.sample(range(64), 10 if cluster % 3 == 0 else 64)
        for _ in range(60):
            flip_mask = sum(
                1 << bit for bit in rng.sample(variable_bits, rng.randint(1, limit + 1))
            )
            value = (value if cluster % 2 else center) ^ flip_mask
            fingerprints.add(value - 2**63)
    fingerprints_df = make_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    links = collect_rows(near_links(fingerprints_df, limit, max_cell_rows))
    expected_links = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= limit
    ]
    assert find_connected_components(fingerprints, links) == find_connected_components(
        fingerprints, expected_links
    )


def test_handles_short_long_and_blank_texts(spark, any_size):
    long_text = generate_text(60_000, 0)
    texts = [
        *BLANK_TEXTS,
        "One",
        "one\n",
        "\u00c9 b",
        "\u00e9 B",
        "a b c d",
        long_text,
        f"{long_text} more",
    ]
    rows = list(enumerate([*texts, *[generate_text(50, 1)] * 30], -3))
    assert sorted(
        collect_rows(find_near_duplicate_groups(documents(spark, rows)))
    ) == brute_force_duplicate_groups(rows)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    first, second, third = (generate_text(40, seed) for seed in range(3))
    unique_rows = [(1, first), (1, second), (None, third), (4, None)]
    duplicate_rows = [
        (1, first),
        (2, first.replace(" ", "\n")),
        (None, second),
        (None, third),
        (5, ""),
    ]
    actual = drop_near_duplicates(
        documents(spark, duplicate_rows + unique_rows)
    ).collect()
    assert sorted(actual, key=str) == sorted(
        documents(spark, unique_rows).collect(), key=str
    )


def test_deduplication_shuffles_documents_and_representatives_once_each(
    spark, data_root, as_if_large
):
    docs_df = read_table(spark, str(data_root / "sf0.001"), "documents")
    assert (
        get_physical_plan(drop_near_duplicates(docs_df)).count("hashpartitioning") == 2
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    expected = brute_force_duplicate_groups(
        read_stored_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    )
    result_df = queries.near_duplicate_documents(spark, str(data_root / "sf0.01"))
    assert (
        sorted(collect_rows(result_df, "doc_id", "fingerprint", "component_id"))
        == expected
    )
