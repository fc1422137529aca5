"""Find near-duplicate groups with bottom-k MinHash sketches, verifying every match on the full shingle sets.

1. Sketch each document with a single hash function. Documents with identical shingle sets are linked immediately and
   deduplicated to one representative.
2. Build an inverted index on the sketch values. Similar sets share many values, so prefix filtering drops as many of
   each set's most frequent values as possible while it still shares a posting list with every similar set. This keeps
   boilerplate from producing long posting lists.
3. Compare the members of each posting list with one pivot instead of pairwise, so a large group of duplicates is
   merged in linear time.
4. Where a pivot's members still span several components, reindex them by the shingles they share with other
   components. A member is indexed from its rarest shingle onward, as long as enough shingles remain for a match.
   Within a posting list, members outside the largest component are compared with all others, and each pair is compared
   only in the first list that contains both. No edge that would merge two components is lost.

Comparisons run in tiles of bounded size, and tasks emit only the edges that merge components.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.llm.arrays import (
    flatten_lists,
    lists,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from seriesmill.llm.frames import (
    document_key,
    select_kept_rows,
    lasting,
    text_or_empty,
    workspace,
)
from seriesmill.llm.mapping import map_column
from seriesmill.llm.sketches import SimilarityConfig, shingle_sets, find_spanning_edges
from seriesmill.operators.graph import connected_components
from seriesmill.operators.keyed import skew_join
from seriesmill.sources.scratch import materialize


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_size: int = 1 << 18,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` for each row of ``docs``.

    The similarity threshold is inclusive. Null or blank text has no shingles and no matches, and texts are never
    truncated. Rows that share an id, including duplicate rows, form one document with the matches of all its texts.
    A row with a null id has no matches, gets a null component, and is kept. Empty input returns no rows, and other
    columns are ignored. Each side of a tile holds about ``tile_size`` shingles; this does not affect the result.
    """
    groups = _find_duplicate_groups(docs, similarity, id_column, text_column, tile_size)
    return groups.select(
        F.col("document.id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_size: int = 1 << 18,
) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, with all their columns. Duplicate rows are returned once."""
    groups = _find_duplicate_groups(docs, similarity, id_column, text_column, tile_size)
    return select_kept_rows(docs, document_key(id_column, text_column), groups)


def _find_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_column: str,
    text_column: str,
    tile_size: int,
) -> DataFrame:
    texts = docs.select(
        document_key(id_column, text_column), text_or_empty(text_column).alias("text")
    )
    texts = texts.withColumn("id", F.col("document.id"))
    with workspace(docs.sparkSession):
        sketches = materialize(_compute_sketches(texts, similarity), "sketches")
        valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
        sketch_aggs = [F.first(name).alias(name) for name in ("sketch", "needed")]
        distinct_sketches = materialize(
            valid_sketches.groupBy("digest").agg(F.min("id").alias("id"), *sketch_aggs),
            "distinct-sketches",
        )
        representatives = distinct_sketches.selectExpr("digest", "id AS target")
        exact_match_edges = valid_sketches.join(representatives, "digest").selectExpr(
            "id AS source", "target"
        )

        members = materialize(
            _assign_pivots(materialize(_build_postings(distinct_sketches), "postings")),
            "candidates",
        )
        candidate_ids = members.selectExpr("explode(array(id, pivot)) AS id")
        doc_shingles = materialize(
            _compute_shingle_sets(
                texts.join(candidate_ids, "id", "left_semi"), similarity
            ),
            "shingle-sets",
        )
        pivots = members.selectExpr("pivot", "pivot AS id").distinct()
        pivot_groups = pivots.union(members).selectExpr(
            "*", "id AS component", "id = pivot AS is_probe"
        )
        pivot_groups = pivot_groups.withColumn("earlier", F.array().cast("array<long>"))
        components = connected_components(
            _links(pivot_groups, doc_shingles, similarity, tile_size).union(
                exact_match_edges
            )
        )
        components = components.withColumnRenamed("node", "id")
        members = members.join(components, "id", "left").withColumn(
            "component", F.coalesce("component", "id")
        )
        undecided = _filter_multi_component_pivots(
            _build_prefix_postings(
                _filter_multi_component_pivots(members), doc_shingles, similarity
            )
        )
        merged_components = connected_components(
            _links(_meetings(undecided), doc_shingles, similarity, tile_size)
        )

        labelled = sketches.join(components, "id", "left").withColumn(
            "node", F.coalesce("component", "id")
        )
        component_id = F.coalesce("component", "node")
        groups = labelled.drop("component").join(merged_components, "node", "left")
        is_kept = component_id.eqNullSafe(F.col("id")).alias("kept")
        return lasting(
            groups.select(
                "document", "n_shingles", component_id.alias("component_id"), is_kept
            ),
            "near-duplicates",
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(batch, similarity.words)
        sizes = np.array([len(hashes) for hashes in sets])
        sketch_values = np.concatenate(
            [hashes[: similarity.sketch_size] for hashes in sets]
        )
        return [
            pa.array(sizes),
            pa.array(
                [hashlib.sha256(hashes).digest()[:16] for hashes in sets], pa.binary()
            ),
            lists(
                sketch_values,
                lengths_to_offsets(np.minimum(sizes, similarity.sketch_size)),
            ),
            pa.array(similarity.least_shared(sizes)),
        ]

    output_ddl = "n_shingles long, digest binary, sketch array<long>, needed int"
    return map_column(texts, "text", F.col("text"), sketch_batch, output_ddl)


def _compute_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(batch, similarity.words)
        sizes = np.array([len(hashes) for hashes in sets])
        return [pa.array(sizes), lists(np.concatenate(sets), lengths_to_offsets(sizes))]

    distinct_texts = texts.select("id", "text").distinct()
    return map_column(
        distinct_texts,
        "text",
        F.col("text"),
        shingle_batch,
        "size long, shingles array<long>",
    ).filter("size > 0")


def _build_postings(sketches: DataFrame) -> DataFrame:
    """Build the inverted index from each sketch's shared values, dropping the ``needed`` - 1 most frequent.

    The rarest value shared by two similar sets always remains in the postings of both.
    """
    sketch_values = sketches.select("id", "needed", F.explode("sketch").alias("value"))
    frequencies = sketch_values.groupBy("value").count().filter("count > 1")
    shared_by_doc = skew_join(sketch_values, frequencies, ["value"], "inner").groupBy(
        "id", "needed"
    )
    ranked = shared_by_doc.agg(
        F.expr("sort_array(collect_list(struct(count, value))).value AS values")
    )
    prefixes = ranked.filter("size(values) >= needed").withColumn(
        "entries", F.expr("size(values) - needed + 1")
    )
    return prefixes.selectExpr(
        "id",
        "entries / needed AS centrality",
        "explode(slice(values, 1, entries)) AS value",
    )


def _assign_pivots(postings: DataFrame) -> DataFrame:
    """Pair each ``id`` with the ``pivot`` of each of its posting lists: the member that overlaps most with others."""
    pivots = postings.groupBy("value").agg(
        F.expr("min(struct(-centrality, id)).id AS pivot")
    )
    return (
        skew_join(postings, pivots, ["value"], "inner")
        .filter("id != pivot")
        .select("pivot", "id")
        .distinct()
    )


def _filter_multi_component_pivots(members: DataFrame) -> DataFrame:
    """Keep the members of pivot groups that span multiple components, adding each group's ``largest`` component."""
    component_sizes = members.groupBy("pivot", "component").count().groupBy("pivot")
    pivot_stats = component_sizes.agg(
        F.expr("max(struct(count, component)).component AS largest"),
        F.expr("count(*) AS parts"),
    )
    return materialize(
        skew_join(members, pivot_stats.filter("parts > 1"), ["pivot"], "inner"),
        "divided",
    )


def _build_prefix_postings(
    members: DataFrame, doc_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Index members by the shingles shared across components. Posting lists with the same members share a ``pivot``.

    Two similar sets overlap only from their rarest shared shingle onward, so at that position both have enough
    ``remaining`` shingles to match the list's smallest set. This filter prunes most comparisons for templated texts
    and for documents on the periphery of a large group.
    """
    member_sets = members.select("id", "component").distinct().join(doc_shingles, "id")
    shingles = member_sets.select(
        "id", "component", "size", F.explode("shingles").alias("value")
    )
    shingle_stats = shingles.groupBy("value").agg(
        F.expr("min(component) < max(component) AS crosses"),
        F.expr("count(*) AS count"),
        F.expr("bit_xor(xxhash64(id)) AS pivot"),
    )
    shared_shingles = skew_join(
        shingles, shingle_stats.filter("crosses"), ["value"], "inner"
    )
    by_posting = shared_shingles.groupBy("id", "size", "component", "count", "pivot")
    remaining = F.sum(F.count("*")).over(
        Window.partitionBy("id", "size").orderBy(F.desc("count"), "pivot")
    )
    postings = by_posting.agg(remaining.alias("remaining")).filter(
        f"100 * remaining >= {similarity.percent} * size"
    )
    candidates = materialize(postings, "hopeful")
    min_sizes = candidates.groupBy("pivot").agg(F.min("size").alias("smallest"))
    can_reach_threshold = (
        f"100 * remaining >= {similarity.percent} * (size + smallest - remaining)"
    )
    return (
        skew_join(candidates, min_sizes, ["pivot"])
        .filter(can_reach_threshold)
        .select("pivot", "id", "component")
        .distinct()
    )


def _meetings(undecided: DataFrame) -> DataFrame:
    """Mark members outside a posting list's largest component as probes, and add each member's ``earlier`` lists."""
    preceding_window = (
        Window.partitionBy("id")
        .orderBy("pivot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    probe_columns = F.expr("component != largest AS is_probe"), F.collect_list(
        "pivot"
    ).over(preceding_window).alias("earlier")
    return undecided.select("pivot", "id", "component", *probe_columns)


def _links(
    members: DataFrame,
    doc_shingles: DataFrame,
    similarity: SimilarityConfig,
    tile_size: int,
) -> DataFrame:
    """Find edges between components by comparing each pivot's probes with all its other members.

    Probes are hash-partitioned into the leading blocks and non-probes into the trailing blocks. Each probe block is
    compared with itself and with every later block, one tile per pair of blocks.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(
                F.when(condition, F.col("size") + similarity.sketch_size).otherwise(0)
            )
            / tile_size
        )

    is_probe = F.col("is_probe")
    count_aggs = (
        count_blocks(is_probe).alias("rows"),
        count_blocks(~is_probe).alias("columns"),
        F.count_if(is_probe).alias("probes"),
    )
    block_pairs = skew_join(
        members,
        members.join(doc_shingles, "id").groupBy("pivot").agg(*count_aggs),
        ["pivot"],
        "inner",
    ).selectExpr(
        "*",
        "if(is_probe, pmod(xxhash64(id), rows), rows + pmod(xxhash64(id), columns)) AS own",
        "explode(sequence(0, if(is_probe, rows + columns, rows) - 1)) AS other",
    )
    tile_expr = "least(own, other) * (rows + columns) + greatest(own, other) AS tile"
    side_exprs = "own <= other AS asks", "own >= other AS answers"
    tiles = block_pairs.filter("own != other OR probes > 1").selectExpr(
        "pivot", tile_expr, *side_exprs, "id", "component", "earlier"
    )
    schema = members.selectExpr(
        "component AS source", "component AS target"
    ).schema.toNullable()
    grouped = tiles.join(doc_shingles.drop("size"), "id").groupBy("pivot", "tile")
    return grouped.applyInArrow(lambda tile: _compare_tile(tile, similarity), schema)


def _compare_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    # Row order determines which edges are skipped, so sort to keep task retries deterministic.
    tile = tile.sort_by("id")
    side_indices = [
        np.flatnonzero(tile[side].to_numpy()) for side in ("asks", "answers")
    ]
    row_indices = np.concatenate(side_indices)
    is_probe = np.repeat([True, False], list(map(len, side_indices)))
    is_self_join, tile = len(row_indices) > len(tile), tile.take(row_indices)
    shingles, offsets = flatten_lists(tile["shingles"].combine_chunks())
    earlier_pivots, pivot_offsets = flatten_lists(tile["earlier"].combine_chunks())
    earlier_pivots, parent_indices = earlier_pivots.to_numpy(), lengths_to_row_indices(
        np.diff(pivot_offsets)
    )

    def get_skip_mask(probe: int) -> np.ndarray:
        skip_mask = (row_indices <= row_indices[probe]) & is_self_join
        skip_mask[
            parent_indices[
                np.isin(
                    earlier_pivots,
                    earlier_pivots[pivot_offsets[probe] : pivot_offsets[probe + 1]],
                )
            ]
        ] = True
        return skip_mask

    components = tile["component"].combine_chunks()
    labels = components.dictionary_encode().indices.to_numpy()
    edges = find_spanning_edges(
        shingles.to_numpy(), offsets, is_probe, labels, similarity, get_skip_mask
    )
    sources, targets = np.array(list(edges), np.int64).reshape(-1, 2).T
    return pa.table(
        {"source": components.take(sources), "target": components.take(targets)}
    )
