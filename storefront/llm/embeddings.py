"""Near-duplicate embedding detection using a product-quantised inverted index (IVF-PQ).

Identical vectors are deduplicated first. Each distinct vector is then a *member* of one inverted
list and a *query* against the lists it probes. Lookup tables give the distance from each query to
each encoded member. Subtracting the member's quantisation error gives a lower bound on the true
distance, so this filter has no false negatives; candidates are verified with exact cosine
similarity. A link is missed only if neither vector probes the other's list.

To handle skew, lists are searched in *tiles* with a bounded number of members and queries, so even
a list with a third of all vectors is spread over many tasks. A tile emits one row per linked vector
rather than per pair. A large group of near-duplicates forms a *dense cluster* (the ``crowd``
column), whose vectors are guaranteed to link. Their internal links are counted without comparison,
and they are searched only against vectors outside the cluster.

Each vector is replicated to many tiles. Tiles are searched in *passes*, each of which cleans up its
shuffle files when it ends, so scratch space does not grow with the number of probes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from storefront.llm.batches import Batches, map_batches
from storefront.llm.forest import find_component_roots
from storefront.llm.quantizer import (
    Quantizer,
    assign_dense_clusters,
    fit_quantizer,
    padded_size,
    sample_size,
)
from storefront.llm.steps import store, stored_step
from storefront.operators.graphs import connected_components
from storefront.operators.skew import skew_aware_join, get_shuffle_partitions

MIN_COSINE = 0.9

_ENCODED_SCHEMA = "lists array<int>, codes array<tinyint>, error float, crowd long"
_TILE_KEYS = ["list", "member_crowd", "query_crowd", "member_slice", "query_slice"]
_LINKS_SCHEMA = "node long, links long, root long"
_VECTOR_BATCH_SIZE = 1024
_PAIRS_AT_ONCE = 2**18

# Allows for float32 rounding error in squared distances.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class IndexSettings:
    """Settings for fitting and searching the index.

    The index is fitted on at most ``sample_size`` vectors but contains all vectors. It probes
    enough lists to reach ``recall`` both for pairs exactly at the threshold and for the true links
    in the sample. Vectors in dense regions probe more lists than those in sparse regions.

    The other settings do not affect results. A task holds one tile of up to about ``tile_members``
    members and ``tile_queries`` queries, and a pass shuffles about ``copies_per_pass`` times the
    total number of vectors.
    """

    sample_size: int = 131_072
    recall: float = 0.99
    tile_members: int = 8192
    tile_queries: int = 32_768
    copies_per_pass: float = 2.0


@stored_step
def embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link the ``embedding`` vectors whose float64 cosine similarity is at least ``min_cosine``.

    Returns each row's ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id``
    (smallest id in its connected component) and ``kept`` (whether the two ids are equal).

    Vectors that are null, empty, all zero or contain null or non-finite values never link, nor do
    vectors of different lengths. Each row counts as a separate vector, so duplicate rows link to
    each other; a group whose ids are all null has a null id. Extra columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    rows = embeddings.select(col("vec_id").cast("long"), "embedding")
    valid = rows.filter(_is_valid_embedding())
    deduped = valid.groupBy("embedding").agg(
        F.min("vec_id").alias("first"), count("*").alias("copies")
    )
    nodes = store(
        deduped.select(
            "*", _hash_embedding(), monotonically_increasing_id().alias("node")
        )
    )

    matches = _search(nodes, min_cosine, settings)
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(matches.selectExpr("node AS a", "root AS b"))
    labelled = nodes.join(components, "node", "left")
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    min_ids = store(
        labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    )
    results = skew_aware_join(
        labelled.join(link_counts, "node", "left"), min_ids, ["component"]
    ).select(
        "digest",
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        "component_id",
    )
    linked = skew_aware_join(
        valid.select("vec_id", _hash_embedding()), results, ["digest"]
    ).drop("digest")
    invalid = rows.filter(~_is_valid_embedding()).selectExpr(
        "vec_id", "0L", "vec_id AS component_id"
    )
    return linked.union(invalid).withColumn("kept", expr("vec_id <=> component_id"))


def compute_link_recall(
    embeddings: DataFrame,
    groups: DataFrame,
    is_query: Column,
    min_cosine: float = MIN_COSINE,
) -> float:
    """Compute the link recall of ``embedding_groups`` on query vectors; 1 if they have no links.

    ``is_query`` is a predicate on ``vec_id``. Ground truth comes from a brute-force comparison of
    the selected vectors with all others, one block of queries at a time.
    """

    def count_links(batches: Batches, block: pa.Array) -> Iterator[list]:
        width = _list_lengths(block).max()
        queries = _to_unit_vectors(block, width)
        for batch in batches:
            targets = batch["embedding"].filter(
                _list_lengths(batch["embedding"]) <= width
            )
            is_similar = queries @ _to_unit_vectors(targets, width).T >= min_cosine
            yield [
                [
                    (
                        is_similar
                        & (_list_lengths(block)[:, None] == _list_lengths(targets))
                    ).sum()
                ]
            ]

    valid = embeddings.select("vec_id", "embedding").filter(_is_valid_embedding())
    queries = valid.filter(is_query).toLocalIterator()
    true_links = 0
    while block := [row.embedding for row in islice(queries, _VECTOR_BATCH_SIZE)]:
        counts = map_batches(
            valid, partial(count_links, block=pa.array(block)), "links long"
        )
        true_links += counts.agg(F.sum("links")).first()[0] - len(block)
    found_links = groups.filter(is_query).agg(F.sum("n_links")).first()[0]
    return found_links / true_links if true_links > 0 else 1.0


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return coalesce(
        is_finite & exists("embedding", lambda value: value != 0), lit(False)
    )


def _hash_embedding() -> Column:
    """Hash a vector to a 128-bit join key, so joining results back does not shuffle the vector."""
    return array(*(xxhash64(lit(seed), "embedding") for seed in range(2))).alias(
        "digest"
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _to_unit_vectors(embeddings: pa.Array, width: int) -> np.ndarray:
    vectors = np.zeros((len(embeddings), width))
    has_value = np.arange(width) < _list_lengths(embeddings)[:, None]
    vectors[has_value] = pc.list_flatten(embeddings).to_numpy()
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@stored_step
def _search(nodes: DataFrame, min_cosine: float, settings: IndexSettings) -> DataFrame:
    """Return the ``links`` count and local component ``root`` per tile and linked ``node``."""
    spark = nodes.sparkSession
    num_nodes, dimensions = nodes.agg(count("*"), F.max(F.size("embedding"))).first()
    if not num_nodes:
        return spark.createDataFrame([], _LINKS_SCHEMA)
    hash_key = xxhash64("embedding")
    size = min(settings.sample_size, sample_size(num_nodes))
    sample = (
        nodes.filter(pmod(hash_key, num_nodes) < size)
        .orderBy(hash_key)
        .limit(size)
        .toArrow()
    )
    sample_vectors = _to_unit_vectors(sample["embedding"], padded_size(dimensions))
    fitted = fit_quantizer(sample_vectors, num_nodes, min_cosine, settings.recall)
    quantizer = spark.sparkContext.broadcast(tuple(fitted))

    vectors = nodes.select("node", "copies", "embedding")
    encode = partial(_encode, quantizer=quantizer, min_cosine=min_cosine)
    encoded = map_batches(
        vectors, encode, f"{vectors.schema.toDDL()}, {_ENCODED_SCHEMA}"
    )
    cluster_id = when(F.size("embedding") == dimensions, col("crowd")).otherwise(-1)
    index = store(encoded.withColumn("crowd", cluster_id))

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, Quantizer(*quantizer.value), min_cosine)

    pass_results = (
        store(tiles.groupBy(_TILE_KEYS).applyInArrow(search_tile, _LINKS_SCHEMA))
        for tiles in _in_passes(
            _in_tiles(index, settings), num_nodes * settings.copies_per_pass
        )
    )
    return reduce(DataFrame.union, pass_results).union(_link_dense_clusters(index))


def _in_passes(tiles: DataFrame, rows_per_pass: float) -> list[DataFrame]:
    """Partition tiles into passes of about ``rows_per_pass`` rows, keeping each tile intact."""
    num_passes = max(1, math.ceil(tiles.count() / rows_per_pass))
    pass_id = expr("list + member_slice + query_slice") % num_passes
    return [tiles.filter(pass_id == i) for i in range(num_passes)]


def _link_dense_clusters(index: DataFrame) -> DataFrame:
    members = index.filter("crowd >= 0")
    clusters = members.groupBy("crowd").agg(
        F.sum("copies").alias("n"), F.min("node").alias("root")
    )
    # Safe to broadcast: there are fewer dense clusters than sampled vectors.
    return members.join(broadcast(clusters), "crowd").selectExpr(
        "node", "n - copies", "root"
    )


def _encode(
    batches: Batches, quantizer: Broadcast, min_cosine: float
) -> Iterator[tuple]:
    encoder = Quantizer(*quantizer.value)
    for batch in batches:
        for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
            chunk = batch.slice(start, _VECTOR_BATCH_SIZE)
            vectors = _to_unit_vectors(chunk["embedding"], encoder.centers.shape[1])
            lists, codes, errors = encoder.encode(vectors)
            cluster_ids = assign_dense_clusters(vectors, encoder.crowds, min_cosine)
            yield *chunk.columns, lists, list(codes.view(np.int8)), errors, cluster_ids


def _in_tiles(index: DataFrame, settings: IndexSettings) -> DataFrame:
    """Replicate each row to the tiles in which it is a member or a query."""
    members = index.withColumn("list", col("lists")[0])
    queries = index.select(
        "node",
        "copies",
        "embedding",
        "crowd",
        F.slice("lists", 1, 1).alias("lists"),
        explode("lists").alias("list"),
    )

    # Larger tiles reduce replication, but none should be much larger than an average partition.
    max_rows = max(index.count() // get_shuffle_partitions(index), _VECTOR_BATCH_SIZE)

    def count_slices(df: DataFrame, role: str, size: int) -> DataFrame:
        groups = df.groupBy("list", col("crowd").alias(f"{role}_crowd"))
        return groups.agg(
            ceil(count("*") / min(size, max_rows)).alias(f"{role}_slices")
        )

    slice_counts = count_slices(members, "member", settings.tile_members).join(
        count_slices(queries, "query", settings.tile_queries), "list"
    )
    slice_counts = store(
        slice_counts.filter("member_crowd < 0 OR member_crowd != query_crowd")
    )

    def assign_tiles(df: DataFrame, role: str, other: str) -> DataFrame:
        df = df.withColumnRenamed("crowd", f"{role}_crowd")
        return skew_aware_join(df, slice_counts, ["list", f"{role}_crowd"]).select(
            "*",
            lit(role == "member").alias("is_member"),
            pmod(xxhash64("node"), col(f"{role}_slices")).alias(f"{role}_slice"),
            explode(sequence(lit(0), col(f"{other}_slices") - 1)).alias(
                f"{other}_slice"
            ),
        )

    members = assign_tiles(members, "member", "query")
    queries = assign_tiles(queries, "query", "member")
    tiles = members.unionByName(queries, allowMissingColumns=True)
    return tiles.drop("member_slices", "query_slices")


def _search_tile(tile: pa.Table, quantizer: Quantizer, min_cosine: float) -> pa.Table:
    nodes, first_row, inverse = np.unique(tile["node"].to_numpy(), True, True)
    copies = tile["copies"].to_numpy()[first_row]
    is_member = tile["is_member"].to_numpy()
    members = tile.filter(is_member)
    queries = tile.filter(~is_member)
    member_to_node = inverse[is_member]
    query_to_node = inverse[~is_member]
    links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for member_idx, query_idx in _find_similar_pairs(
        members, queries, quantizer, min_cosine
    ):
        left = member_to_node[member_idx]
        right = query_to_node[query_idx]
        np.add.at(links, np.r_[left, right], copies[np.r_[right, left]])
        roots = find_component_roots(len(nodes), roots[left], roots[right])[roots]
    return pa.table({"node": nodes, "links": links, "root": nodes[roots]}).filter(
        links > 0
    )


def _find_similar_pairs(
    members: pa.Table, queries: pa.Table, quantizer: Quantizer, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the member and query indices of similar pairs in bounded batches.

    Each pair is emitted by only one tile: if both vectors probe each other's list, it is emitted
    where the query has the smaller node id.
    """
    if not len(members) or not len(queries):
        return
    num_lists, width = quantizer.centers.shape
    list_id = members["list"][0].as_py()
    codes = _to_matrix(members["codes"]).view(np.uint8)
    radius = np.sqrt(2 - 2 * min_cosine) + members["error"].to_numpy()[:, None]
    max_sq_distance = (np.square(radius) + _ROUNDING_TOLERANCE).astype(np.float32)
    vectors = _to_unit_vectors(members["embedding"], width)
    lengths = _list_lengths(members["embedding"])
    nodes = members["node"].to_numpy()
    is_probed = np.zeros((len(members), num_lists), bool)
    probe_rows = np.repeat(np.arange(len(members)), _list_lengths(members["lists"]))
    is_probed[probe_rows, pc.list_flatten(members["lists"]).to_numpy()] = True

    block_size = max(1, _PAIRS_AT_ONCE // len(members))
    for start in range(0, len(queries), block_size):
        block = queries.slice(start, block_size)
        block_vectors = _to_unit_vectors(block["embedding"], width)
        is_candidate = (
            quantizer.distances(list_id, codes, block_vectors) <= max_sq_distance
        )
        rows, columns = (np.flatnonzero(is_candidate.any(axis=axis)) for axis in (1, 0))
        is_similar = vectors[rows] @ block_vectors[columns].T >= min_cosine
        row_idx, col_idx = np.nonzero(is_candidate[np.ix_(rows, columns)] & is_similar)
        member_idx = rows[row_idx]
        query_idx = columns[col_idx]
        is_mutual = is_probed[member_idx, _to_matrix(block["lists"])[query_idx, 0]]
        should_emit = ~is_mutual | (
            block["node"].to_numpy()[query_idx] < nodes[member_idx]
        )
        should_emit &= (
            lengths[member_idx] == _list_lengths(block["embedding"])[query_idx]
        )
        yield member_idx[should_emit], start + query_idx[should_emit]
