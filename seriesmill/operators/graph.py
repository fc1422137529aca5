"""Join-based iterative graph algorithms. Every iteration is written to storage, so progress survives executor loss."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.operators.keyed import earliest_per_key, skew_join, union_by_name
from seriesmill.operators.ordering import with_row_number
from seriesmill.sources import files
from seriesmill.sources.scratch import (
    materialize,
    materialize_with_metrics,
    saved,
    temporary_tables,
    written,
)

logger = logging.getLogger(__name__)

# Number of levels to expand in one job before checkpointing them and renumbering the frontier.
LEVELS_PER_BATCH = 6
# A batch with chain shortcuts follows chains of any length, and up to this many consecutive non-chain edges.
SIDE_EDGES_PER_BATCH = 12
# Longer chains are split into segments of this many nodes to bound the size of a task.
CHAIN_SEGMENT_LENGTH = 100_000

# The traversal's columns, and their expressions for an edge's target and for an already visited node.
_NODE_FIELDS = "node, depth, turn, parent, head, steps, is_frontier"
_NEXT_NODE_EXPRS = "target, depth + 1, turn || hop, source, if(continues, head, target), if(continues, steps + 1, 0), true"
_CURRENT_NODE_EXPRS = "node, depth, turn, parent, head, steps, false"


def breadth_first_search(
    start: DataFrame, edges: DataFrame, checkpoint_dir: str
) -> DataFrame:
    """Return every ``node`` reachable from the ``start`` node, with its ``depth``, ``turn`` and ``parent``.

    ``edges`` has one row per ``source`` and ``target`` with a ``hop``, a fixed-length string that orders a source's
    edges. Sorting by (depth, turn) gives the visit order of a FIFO queue without maintaining one. ``turn`` is a recent
    ancestor's row number followed by the hops from that ancestor, so its length doesn't grow with the depth.

    Edges where ``continues`` is true form chains, and ``steps`` is a node's distance from its chain's ``head``. Once a
    chain exceeds ``LEVELS_PER_BATCH`` edges, the search uses chain shortcuts. Progress is saved in ``checkpoint_dir``,
    and a rerun resumes from there.
    """
    spark = edges.sparkSession
    root = start.selectExpr(
        f"stack(1, node, 0, '', string(NULL), node, 0, true) AS ({_NODE_FIELDS})"
    )
    checkpoint_paths = [f"{checkpoint_dir}/start"]
    reader = spark.read.schema(root.schema)
    latest_batch = saved(root, checkpoint_paths[0])
    while True:
        visited = reader.parquet(*checkpoint_paths)
        depth, max_steps = (
            latest_batch.filter("is_frontier")
            .selectExpr("max(depth)", "max(steps)")
            .first()
        )
        if depth is None:
            return visited.drop("is_frontier")
        checkpoint_paths.append(f"{checkpoint_dir}/beyond-{depth:09d}")
        if not files.exists(spark, checkpoint_paths[-1]):
            logger.info("Walking on from depth %d", depth)
            remaining_edges = edges.join(visited, F.expr("target = node"), "left_anti")
            with temporary_tables(spark):
                frontier = (
                    _renumber_frontier(latest_batch.filter("is_frontier"))
                    if depth
                    else latest_batch
                )
                if max_steps <= LEVELS_PER_BATCH:
                    written(
                        _expand_levels(frontier, remaining_edges), checkpoint_paths[-1]
                    )
                else:
                    remaining_chains = _checkpoint_chains(edges, checkpoint_dir).join(
                        visited.filter(f"depth < {depth}"), "node", "left_anti"
                    )
                    written(
                        _expand_with_chain_shortcuts(
                            frontier, remaining_edges, remaining_chains
                        ).filter(f"depth > {depth}"),
                        checkpoint_paths[-1],
                    )
        latest_batch = reader.parquet(checkpoint_paths[-1])


def _renumber_frontier(frontier: DataFrame) -> DataFrame:
    return (
        with_row_number(frontier, ["turn"], "number")
        .withColumn("turn", F.lpad(F.hex("number"), 16, "0"))
        .drop("number")
    )


def _keep_first_visits(visits: DataFrame) -> DataFrame:
    return earliest_per_key(visits, ["node"], ["depth", "turn"])


def _expand_frontier(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    outgoing_edges = nodes.join(edges, F.expr("node = source"))
    return _keep_first_visits(
        outgoing_edges.selectExpr(f"stack(1, {_NEXT_NODE_EXPRS}) AS ({_NODE_FIELDS})")
    )


def _expand_levels(frontier: DataFrame, remaining_edges: DataFrame) -> DataFrame:
    """Expand the frontier by ``LEVELS_PER_BATCH`` levels, accumulating the new nodes with one shuffle per level."""
    reached = _expand_frontier(frontier, remaining_edges)
    for _ in range(LEVELS_PER_BATCH - 1):
        joined = reached.join(
            remaining_edges, F.expr("node = source AND is_frontier"), "left"
        )
        candidates = joined.selectExpr(
            f"stack(2, {_CURRENT_NODE_EXPRS}, {_NEXT_NODE_EXPRS}) AS ({_NODE_FIELDS})"
        )
        reached = _keep_first_visits(candidates.filter("node IS NOT NULL"))
    return reached


def _expand_with_chain_shortcuts(
    frontier: DataFrame, remaining_edges: DataFrame, chains: DataFrame
) -> DataFrame:
    """Find shortest paths, treating any part of a chain as one weighted edge so side edges don't stall the search.

    Each iteration relaxes the outgoing edges of nodes whose path just improved, then propagates along the chains.
    ``turn`` omits hops within a chain but still sorts like the full path. A path still on its chain ends in 1. That
    digit becomes 0 if the path exits by a link before the chain's own, or 2 if by a later one, followed by the exit
    position in ascending or descending order respectively. Levels up to the minimum improved depth are final.
    """
    remaining_edges = materialize(remaining_edges, "unspent")
    chains = materialize(chains, "chains")
    exit_suffix = "if(hop < onward, '0' || lpad(hex(place), 8, '0'), '2' || right(hex(~place), 8))"
    exit_sort_key = F.expr(f"left(turn, len(turn) - 1) || {exit_suffix}")
    candidate_paths = frontier.withColumn("turn", F.expr("turn || '1'"))
    for _ in range(SIDE_EDGES_PER_BATCH + 1):
        min_depth_agg = F.min(F.when(F.col("is_frontier"), F.col("depth")))
        best_paths, (min_improved_depth,) = materialize_with_metrics(
            _propagate_along_chains(candidate_paths, chains), "leap", min_depth_agg
        )
        if min_improved_depth is None:
            return best_paths.select(frontier.columns)
        outgoing_edges = (
            best_paths.filter("is_frontier")
            .join(remaining_edges, F.expr("node = source"))
            .withColumn("turn", exit_sort_key)
        )
        new_paths = outgoing_edges.selectExpr(
            f"stack(1, {_NEXT_NODE_EXPRS}) AS ({_NODE_FIELDS})"
        ).withColumn("turn", F.expr("turn || '1'"))
        candidate_paths = (
            best_paths.filter("is_entry")
            .select(frontier.columns)
            .withColumn("is_frontier", F.lit(False))
            .union(new_paths)
        )
    final_paths = best_paths.select(frontier.columns).filter(
        F.col("depth") <= min_improved_depth
    )
    return final_paths.withColumn("is_frontier", F.col("depth") == min_improved_depth)


def _propagate_along_chains(candidate_paths: DataFrame, chains: DataFrame) -> DataFrame:
    """Select each node's best path, either direct or via an earlier node in its chain, using a running minimum."""
    best_path = F.min(
        F.struct("depth", "turn", "is_frontier", "parent", "head", "steps")
    ).alias("path")
    nodes = (
        candidate_paths.groupBy("node")
        .agg(best_path)
        .join(chains, "node", "full")
        .fillna(0, "place")
    )
    segment_window = Window.partitionBy(
        F.coalesce("chain", "node"), F.expr(f"place DIV {CHAIN_SEGMENT_LENGTH}")
    ).orderBy("place")
    chain_entry = F.expr(
        "if(path IS NULL, NULL, struct(path.depth - place AS lead, path.turn, path, place))"
    )
    reached = nodes.withColumn("best", F.min(chain_entry).over(segment_window)).filter(
        "best IS NOT NULL"
    )
    return reached.selectExpr(
        "node",
        "best.lead + place AS depth",
        "best.turn",
        "if(place = best.place, best.path.parent, before) AS parent",
        "best.path.head",
        "best.path.steps + place - best.place AS steps",
        "best.path.is_frontier",
        "place = best.place AS is_entry",
        "place",
        "onward",
    )


def _checkpoint_chains(edges: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Compute or load each chain node's position (``place``), predecessor (``before``) and next hop (``onward``).

    Where chains fork or merge, only one edge stays in the chain. Pointer doubling finds each chain's first node (the
    minimum node in a cycle), which becomes the ``chain`` id.
    """
    spark = edges.sparkSession
    path = f"{checkpoint_dir}/chains"
    if files.exists(spark, path):
        return spark.read.parquet(path)
    chain_edges = earliest_per_key(
        earliest_per_key(edges.filter("continues"), ["source"], ["hop"]),
        ["target"],
        ["source"],
    )
    endpoints = union_by_name(
        chain_edges.selectExpr("source AS node", "hop"),
        chain_edges.selectExpr("target AS node", "source"),
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("source").alias("before"), F.max("hop").alias("onward")
    )
    initial_head = (
        "struct(before IS NOT NULL AS is_inner, node AS chain, 0 AS place) AS first"
    )
    nodes = materialize(nodes.selectExpr("*", "before AS jump", initial_head), "chains")
    jump_distance = 1
    changed = True
    while changed:
        candidate_head = F.col("first").withField(
            "place", F.col("first.place") + jump_distance
        )
        ancestors = nodes.select("node", "jump", candidate_head).toDF(
            "jump", "further", "offer"
        )
        joined = (
            nodes.drop("is_moved")
            .join(ancestors, "jump", "left")
            .withColumn("is_moved", F.expr("offer < first"))
        )
        doubled = joined.withColumns(
            {"jump": F.col("further"), "first": F.least("first", "offer")}
        )
        nodes, (changed,) = materialize_with_metrics(
            doubled.drop("further", "offer"), "chains", F.count_if("is_moved")
        )
        jump_distance *= 2
    return written(
        nodes.select("node", "first.chain", "first.place", "before", "onward"), path
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``source``-``target`` graph with the minimum node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). They never increase the edge count and converge in a logarithmic number of iterations, even for long
    chains. Nodes with only self-loops are omitted.
    """
    canonical_edges = edges.filter("source != target").select(
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("other"),
    )
    canonical_edges = materialize(canonical_edges.distinct(), "components")
    while not _is_star_forest(canonical_edges):
        canonical_edges = materialize(
            _small_star(_large_star(canonical_edges)), "components"
        )
    roots = canonical_edges.selectExpr("other AS node", "other").distinct()
    return canonical_edges.union(roots).withColumnRenamed("other", "component")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("other")).alias("least")
    )
    return skew_join(edges, min_neighbours, ["node"], "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    return (
        _with_min_neighbour(symmetric_edges)
        .filter("other > node")
        .selectExpr("other AS node", "least AS other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    relinked_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _with_min_neighbour(edges)
        .select(relinked_node.alias("node"), F.col("least").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_greater)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("count(*) > 1 AND bool_or(is_greater) AS moves"))
        .filter("moves")
        .isEmpty()
    )
