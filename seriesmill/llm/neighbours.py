"""Approximate nearest-neighbour search by cosine similarity, using forests of random-projection trees.

The top tree levels are fitted on a bounded sample and partition the space into cells. Each cell is stored as one or
more shards, and each shard holds the lower levels of a full forest, so task memory is independent of table size.
A query is routed only to the cells it probes in the top levels. Within a shard, one priority queue holds the unexplored
branches of all trees and always expands the branch with the smallest margin violation. Candidates from the visited
leaves are reranked by exact cosine similarity, and the top results of each shard are merged.

The search radius is calibrated on the sample. On clustered data, queries probe one or two cells. On unstructured data
the splits are uninformative, so queries probe most cells to preserve recall.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriesmill.llm.arrays import lists, slices, concat_ranges
from seriesmill.llm.frames import lasting, quoted_col, build_output_schema
from seriesmill.llm.routing import Router

# Projections are quantized to this many bits, so identical vectors tie exactly and three values fit in one sort key.
_PROJECTION_BITS = 21
_MAX_SHARD_SIZE = 1 << 20
# Vector components per routing slice. This bounds memory, since each vector may fan out to every cell.
_ROUTED_COMPONENTS = 1 << 13


@dataclass(frozen=True)
class TreeShape:
    """Forest settings. Each tree bisects a shard along one random direction per level, down to ``leaf_size`` or less."""

    trees: int = 64
    leaf_size: int = 32
    seed: int = 0

    def depth(self, vectors: int) -> int:
        return (math.ceil(vectors / self.leaf_size) - 1).bit_length()

    def project(self, vectors: np.ndarray, tree: int, depth: int) -> np.ndarray:
        """Return the quantized projections of unit vectors onto a tree's directions, one row per level."""
        directions = np.random.default_rng([self.seed, tree]).normal(
            size=(depth, vectors.shape[1])
        )
        projections = _l2_normalize(directions) @ vectors.T
        return np.rint((projections + 1) / 2 * ((1 << _PROJECTION_BITS) - 1)).astype(
            np.int64
        )


@dataclass(frozen=True)
class Forest:
    """A sharded index. ``table`` has one row per (length, cell, shard); ``cells`` has each cell's ``shards`` count."""

    table: DataFrame
    cells: DataFrame
    routers: dict[int, Router]
    shape: TreeShape


def build_forest(
    df: DataFrame,
    shape: TreeShape = TreeShape(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_size: int = 16_384,
    sample_size: int = 16_384,
    coverage: float = 0.99,
) -> Forest:
    """Index every row that has a non-null id and a non-null, non-zero vector with only finite components.

    The top levels are fitted on at most ``sample_size`` distinct vectors, and route queries to the cells containing a
    ``coverage`` fraction of their neighbours. Rows are deduplicated, vectors may have any dimension, and other columns
    are ignored.
    """
    if not 0 < shard_size <= _MAX_SHARD_SIZE or shape.leaf_size < 2 or shape.trees < 1:
        raise ValueError(
            f"shard_size must be within 1 to {_MAX_SHARD_SIZE}, leaf_size above 1, and trees positive"
        )
    vectors = _filter_valid_vectors(df, id_column, vector_column)
    sample_fraction = min(1.0, sample_size / max(df.count(), 1))
    sampled_df = (
        vectors.filter(F.xxhash64("vector") / 2.0**64 + 0.5 <= sample_fraction)
        .select("length", "vector")
        .distinct()
    )
    sample = sampled_df.orderBy(F.xxhash64("vector")).limit(sample_size).toArrow()
    routers = {
        length: Router.fit(
            _l2_normalize(_to_scaled_matrix(group)),
            sample_fraction * shard_size,
            coverage,
            shape.seed,
        )
        for length, group in _group_by_length(sample)
    }
    routed_vectors = lasting(
        _route_to_cells(vectors, routers, searching=False), "placed-vectors"
    )
    num_shards = F.ceil(F.count("*") / shard_size).alias("shards")
    cells = lasting(routed_vectors.groupBy("length", "cell").agg(num_shards), "cells")
    sharded_vectors = routed_vectors.join(cells, ["length", "cell"]).withColumn(
        "shard", F.expr("pmod(xxhash64(id, vector), shards)")
    )
    ids = vectors.select(F.array("id").alias("ids"))
    schema = build_output_schema(
        ids,
        "ids",
        "length int, cell long, shard long, vectors binary, splits binary, leaves binary",
    )
    table = sharded_vectors.groupBy("length", "cell", "shard").applyInArrow(
        lambda shard: _build_shard_trees(shard, shape), schema
    )
    return Forest(table, cells, routers, shape)


def nearest_neighbours(
    forest: Forest,
    queries: DataFrame,
    k: int = 5,
    leaves: int = 320,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_size: int = 8192,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id``, 1-based ``rank``, id and ``score``.

    The score is the double-precision cosine similarity, with ties broken by the smaller id. A query can match any
    indexed vector of the same dimension, except those with its own id. ``leaves`` is the number of leaves searched per
    shard; higher values trade speed for recall. Queries are filtered and deduplicated like indexed rows. Empty input
    returns no rows.
    """
    shape = forest.shape
    vectors = _filter_valid_vectors(queries, id_column, vector_column)
    cell_keys = ["length", "cell"]
    routed_queries = lasting(
        _route_to_cells(vectors, forest.routers, searching=True), "visits"
    )
    block_counts = routed_queries.groupBy(cell_keys).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    probed_cells = lasting(forest.cells.join(block_counts, cell_keys), "visited-cells")
    query_blocks = routed_queries.join(probed_cells, cell_keys).selectExpr(
        *routed_queries.columns,
        "explode(sequence(0L, shards - 1)) AS shard",
        "pmod(xxhash64(id, vector), blocks) AS block",
    )
    index_shards = forest.table.join(probed_cells, cell_keys).withColumn(
        "block", F.expr("explode(sequence(0L, blocks - 1))")
    )
    query_id_type = vectors.schema["id"].dataType
    neighbour_id_type = forest.table.schema["ids"].dataType.elementType
    schema = (
        StructType()
        .add("query_id", query_id_type)
        .add("id", neighbour_id_type)
        .add("score", "double")
    )
    group_keys = (*cell_keys, "shard", "block")
    cogrouped = index_shards.groupBy(*group_keys).cogroup(
        query_blocks.groupBy(*group_keys)
    )
    candidates = cogrouped.applyInArrow(
        lambda shard, query_block: _search_shard(shard, query_block, shape, k, leaves),
        schema,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_column), "score"
    )
    return ranked.filter(F.col("rank") <= k)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        quoted_col(id_column).alias("id"),
        quoted_col(vector_column).cast("array<double>").alias("vector"),
    )
    # This also rejects NaN, which Spark orders above infinity, and null components, which make the predicate null.
    is_valid = "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    return vectors.filter(is_valid).distinct().withColumn("length", F.size("vector"))


def _route_to_cells(
    vectors: DataFrame, routers: dict[int, Router], searching: bool
) -> DataFrame:
    """Assign each vector to its ``cell`` or, when ``searching``, emit one row per cell it probes.

    Vector lengths missing from the sample have no router and use a single cell.
    """

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, group in chain.from_iterable(
            map(_group_by_length, slices(batches, "vector", _ROUTED_COMPONENTS))
        ):
            row_indices = np.arange(len(group))
            cells = np.zeros(len(group), np.int64)
            if router := routers.get(length):
                row_indices, cells, _ = router.visits(
                    _l2_normalize(_to_scaled_matrix(pa.table(group))),
                    router.reach if searching else -1.0,
                )
            yield group.take(row_indices).append_column("cell", pa.array(cells))

    return vectors.mapInArrow(
        route_batches,
        StructType(vectors.schema.toNullable().fields).add("cell", "long"),
    )


def _group_by_length[Rows: (pa.Table, pa.RecordBatch)](
    vectors: Rows,
) -> Iterator[tuple[int, Rows]]:
    lengths = vectors["length"].to_numpy()
    return (
        (length, vectors.filter(lengths == length))
        for length in np.unique(lengths).tolist()
    )


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Stack the vectors, scaling each by a power of two to avoid overflow when squaring. Cosines are unaffected."""
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _node_offsets(size: int, level: int) -> np.ndarray:
    """Return a level's node offsets into a tree's vectors. Splitting by rank stays balanced even with duplicates."""
    return np.arange((1 << level) + 1) * size >> level


def _build_shard_trees(shard: pa.Table, shape: TreeShape) -> pa.Table:
    """Build a shard's trees, each stored as its vector indices in leaf order and one split threshold per node.

    The children of node n are 2n and 2n + 1.
    """
    shard = shard.sort_by("id")
    vectors = _to_scaled_matrix(shard)
    size = len(shard)
    depth = shape.depth(len(shard))
    unit_vectors = _l2_normalize(vectors)
    splits = np.zeros((shape.trees, 1 << depth), np.int32)
    leaves = np.empty((shape.trees, size), np.int32)
    for tree in range(shape.trees):
        order = np.arange(size)
        for level, projections in enumerate(shape.project(unit_vectors, tree, depth)):
            nodes = np.repeat(
                np.arange(1 << level), np.diff(_node_offsets(size, level))
            )
            sort_keys = (
                nodes << _PROJECTION_BITS | projections[order]
            ) << _PROJECTION_BITS | order
            order = np.sort(sort_keys) & ((1 << _PROJECTION_BITS) - 1)
            midpoints = _node_offsets(size, level + 1)[1::2]
            splits[tree, 1 << level : 2 << level] = (
                projections[order[midpoints - 1]] + projections[order[midpoints]]
            ) // 2
        leaves[tree] = order
    serialized = {
        "vectors": [vectors.tobytes()],
        "splits": [splits.tobytes()],
        "leaves": [leaves.tobytes()],
    }
    ids = lists(shard["id"].combine_chunks(), [0, size])
    return pa.table(
        {
            "ids": ids,
            **{key: shard[key][:1] for key in ("length", "cell", "shard")},
            **serialized,
        }
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, shape: TreeShape, k: int, max_leaves: int
) -> pa.Table:
    ids = shard["ids"].combine_chunks().flatten()
    query_indices = []
    neighbour_indices = []
    scores = []
    if len(shard) and len(query_block):
        depth = shape.depth(len(ids))
        queries = _to_scaled_matrix(query_block)
        vectors = np.frombuffer(shard["vectors"][0].as_py()).reshape(len(ids), -1)
        splits = (
            np.frombuffer(shard["splits"][0].as_py(), np.int32)
            .reshape(shape.trees, -1)
            .tolist()
        )
        leaf_members = np.frombuffer(shard["leaves"][0].as_py(), np.int32)
        norms = np.linalg.norm(vectors, axis=1)
        leaf_offsets = _node_offsets(len(ids), depth)
        sorted_ids = np.asarray(ids)
        unit_queries = _l2_normalize(queries)
        projections = np.array(
            [shape.project(unit_queries, tree, depth) for tree in range(shape.trees)],
            np.int32,
        )
        for query_index, (query_id, query) in enumerate(
            zip(query_block["id"].to_numpy(), queries)
        ):
            trees, leaves = _nearest_leaves(
                projections[:, :, query_index].tolist(), splits, max_leaves
            )
            is_candidate = np.zeros(len(ids), bool)
            is_candidate[
                leaf_members[
                    concat_ranges(
                        trees * len(ids) + leaf_offsets[leaves],
                        np.diff(leaf_offsets)[leaves],
                    )
                ]
            ] = True
            is_candidate[
                sorted_ids.searchsorted(query_id) : sorted_ids.searchsorted(
                    query_id, "right"
                )
            ] = False
            candidates = np.flatnonzero(is_candidate)
            # Unlike a matrix product, einsum sums every row in the same order, so equal vectors get equal scores.
            dot_products = np.einsum("ij,j->i", vectors.take(candidates, axis=0), query)
            cosines = dot_products / (norms[candidates] * np.linalg.norm(query))
            top_k = _top_k_indices(cosines, k)
            query_indices += [query_index] * len(top_k)
            neighbour_indices += candidates[top_k].tolist()
            scores += cosines[top_k].tolist()
    query_ids = query_block["id"].take(pa.array(query_indices, pa.int64()))
    neighbour_ids = ids.take(pa.array(neighbour_indices, pa.int64()))
    return pa.table(
        {
            "query_id": query_ids,
            "id": neighbour_ids,
            "score": pa.array(scores, pa.float64()),
        }
    )


def _nearest_leaves(
    projections: list[list[int]], splits: list[list[int]], max_leaves: int
) -> np.ndarray:
    """Return the tree and leaf indices of up to ``max_leaves`` leaves, using best-first search across all trees.

    A branch's cost is the sum of the squared margins of the splits crossed to reach it.
    """
    first_leaf = len(splits[0])
    queue = [(0, tree, 1) for tree in range(len(splits))]
    visited_leaves = []
    while queue and len(visited_leaves) < max_leaves:
        cost, tree, node = heapq.heappop(queue)
        tree_splits = splits[tree]
        for projection in projections[tree][node.bit_length() - 1 :]:
            margin = projection - tree_splits[node]
            node = 2 * node + (margin > 0)
            heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
        visited_leaves.append((tree, node - first_leaf))
    return np.array(visited_leaves, np.int64).reshape(-1, 2).T


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest values, largest first, breaking ties by the lower index."""
    candidates = np.flatnonzero(
        values >= (np.partition(values, -k)[-k] if len(values) > k else -np.inf)
    )
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]
