"""Tests for near-duplicate embedding groups, checked against all-pairs cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from storefront.llm import embeddings as embeddings_module
from storefront.llm import queries
from storefront.llm.embeddings import (
    IndexSettings,
    embedding_groups,
    compute_link_recall,
)
from tests.helpers import assert_same_rows, make_df, collect_rows
from tests.llm.helpers import (
    find_connected_components,
    read_stored_rows,
    with_clashing_columns,
)


def make_embeddings_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<float>", rows)
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_duplicate_groups(vectors):
    vectors = l2_normalize(np.array(vectors, np.float32).astype(float))
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum(), component_id, n == component_id)
        for n, component_id in components.items()
    ]


def test_high_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(0)
    points = l2_normalize(rng.normal(size=(3000, 64)))
    orthogonal = rng.normal(size=(3000, 64))
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * points).sum(axis=1, keepdims=True) * points
    )
    cosines = rng.uniform(0.895, 0.91, (3000, 1))
    vectors = np.vstack(
        [points, 7 * (cosines * points + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    groups_df = embedding_groups(
        embeddings_df, settings=IndexSettings(sample_size=2500)
    )

    actual = np.array(
        [n_links for _, n_links in sorted(collect_rows(groups_df, "vec_id", "n_links"))]
    )
    expected = np.array(
        [n_links for _, n_links, _, _ in brute_force_duplicate_groups(vectors)]
    )
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum() > 3000
    recall = compute_link_recall(embeddings_df, groups_df, col("vec_id") % 100 == 0)
    assert recall == pytest.approx(actual[::100].sum() / expected[::100].sum())


def test_counts_each_link_once_for_sparse_cluster_spanning_tiles(spark, any_size):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=10) + rng.normal(0, 0.3, (150, 10))
    vectors = np.vstack(
        [rng.normal(size=(200, 10)), cluster, cluster[:20], [cluster[0]] * 60]
    )
    settings = IndexSettings(
        recall=1.0, tile_members=16, tile_queries=48, copies_per_pass=16
    )
    groups_df = embedding_groups(
        make_embeddings_df(spark, list(enumerate(vectors.tolist()))), 0.9, settings
    )
    assert sorted(collect_rows(groups_df)) == brute_force_duplicate_groups(vectors)


@pytest.mark.parametrize(("cosine", "least_recall"), [(0.92, 1.0), (0.8, 0.98)])
def test_maintains_recall_for_large_cluster_spanning_inverted_lists(
    spark, cosine, least_recall
):
    rng = np.random.default_rng(5)
    noise_std = np.sqrt((1 / cosine - 1) / 64)
    cluster = l2_normalize(rng.normal(size=(1, 64))) + rng.normal(
        0, noise_std, (4000, 64)
    )
    vectors = np.vstack([cluster, rng.normal(size=(1000, 64))]).astype(np.float32)
    groups_df = embedding_groups(
        make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    )

    actual = np.array(
        [n_links for _, n_links in sorted(collect_rows(groups_df, "vec_id", "n_links"))]
    )
    unit_vectors = l2_normalize(vectors.astype(float))
    expected = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    assert (actual <= expected).all() and actual.sum() / expected.sum() >= least_recall


def test_merges_links_across_blocks_within_a_tile(spark, monkeypatch):
    monkeypatch.setattr(embeddings_module, "_PAIRS_AT_ONCE", 50)
    angles = np.random.default_rng(4).permutation(np.r_[0:2.5:0.1, 3.5:5:0.1])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    groups_df = embedding_groups(
        make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    )
    assert sorted(collect_rows(groups_df)) == brute_force_duplicate_groups(vectors)
    assert groups_df.filter("kept").count() == 2


def test_counts_near_duplicates_without_pairwise_comparison(spark, monkeypatch):
    def in_tiles_spy(*args):
        tiles_df = original_in_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    original_in_tiles = embeddings_module._in_tiles
    tile_row_counts = []
    monkeypatch.setattr(embeddings_module, "_in_tiles", in_tiles_spy)
    rng = np.random.default_rng(2)
    center = l2_normalize(rng.normal(size=(1, 16)))
    near_duplicates = center + rng.normal(0, 0.01, (2000, 16))
    boundary_offsets = rng.normal(0, 0.12, (30, 16))
    vectors = np.vstack(
        [
            near_duplicates,
            near_duplicates[:5],
            center + boundary_offsets,
            -near_duplicates[:100],
        ]
    )
    settings = IndexSettings(
        sample_size=200, recall=1.0, tile_members=200, tile_queries=200
    )
    groups_df = embedding_groups(
        make_embeddings_df(spark, list(enumerate(vectors.tolist()))), 0.9, settings
    )
    assert sorted(collect_rows(groups_df)) == brute_force_duplicate_groups(vectors)
    # Pairwise comparison would replicate each vector to ten tiles as a member and ten as a query.
    assert tile_row_counts[0] < 10 * len(near_duplicates)


def test_shuffle_size_per_pass_is_bounded(spark, monkeypatch):
    def in_passes_spy(*args):
        passes = original_in_passes(*args)
        pass_row_counts.extend(tiles_df.count() for tiles_df in passes)
        return passes

    original_in_passes = embeddings_module._in_passes
    pass_row_counts = []
    monkeypatch.setattr(embeddings_module, "_in_passes", in_passes_spy)
    rng = np.random.default_rng(3)
    points = rng.normal(size=(2000, 64))
    vectors = np.vstack([points, points + rng.normal(0, 0.05, points.shape)])
    groups_df = embedding_groups(
        make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    )
    assert sorted(collect_rows(groups_df)) == brute_force_duplicate_groups(vectors)
    assert len(pass_row_counts) >= 3 and max(pass_row_counts) < 2.5 * len(vectors)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [3e38, 1e37]),
        (21, [1e-44, -0.0]),
    ]
    rows += [
        (22, [1.0]),
        (23, [1.0, 0.0, 0.0]),
        (None, [0.0, 1.0]),
        *enumerate(invalid_vectors),
    ]
    expected = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (None, 3, 20, False),
        (21, 3, 20, False),
    ]
    expected += [(n, 0, n, True) for n in (22, 23, None, *range(len(invalid_vectors)))]
    assert_same_rows(
        collect_rows(embedding_groups(make_embeddings_df(spark, rows))), expected
    )


def test_preserves_double_precision(spark):
    cosines = [1.0, 0.9 + 1e-12, 0.9 - 1e-12]
    rows = [(n, [c, (-1) ** n * math.sqrt(1 - c * c)]) for n, c in enumerate(cosines)]
    groups_df = embedding_groups(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )
    assert sorted(collect_rows(groups_df)) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_handles_empty_input(spark):
    assert embedding_groups(make_embeddings_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    rows = sorted(
        read_stored_rows(data_root / "sf0.1", "embeddings", "vec_id", "embedding")
    )
    result_df = queries.near_duplicate_embeddings(spark, str(data_root / "sf0.1"))
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(collect_rows(result_df)) == brute_force_duplicate_groups(
        [vector for _, vector in rows]
    )
