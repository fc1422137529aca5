"""A prefix trie over conversations, used to measure the savings from prefix caching in training or serving.

Each conversation is represented as a *path* of turn digests. After sorting, a node's members form a contiguous interval
in which adjacent paths have a longest common prefix (LCP) of at least the node's depth. The interval bounds of each
candidate prefix are found independently, by binary search in a sparse table over the LCP array. Every node metric is
then a range minimum or a difference of prefix sums, so no stack is needed.

The sorted paths are split into blocks, each including the next block's first path as a lookahead. Metrics are additive
across blocks, so a very large node, such as the root or a common system prompt, is aggregated from one row per block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    lists,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from seriesmill.llm.frames import lasting, quoted_col, text_or_empty, workspace
from seriesmill.llm.range_minimum import SparseTable
from seriesmill.operators.keyed import union_by_name
from seriesmill.sources.scratch import materialize

_DIGEST_BYTES = 16
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PART_SCHEMA = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, members array<long>"
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are keyed by ``conv_id`` (the minimum member id) and ``depth``.

    ``nodes`` also has ``parent_conv_id`` (null for the root), ``n_convs`` (member count), ``n_children``, ``n_leaves``
    (leaf count of the subtree) and ``saved_tokens``: the byte length of each node's last turn times ``n_convs - 1``,
    summed over the subtree. A subtree includes its own root.

    ``endings`` lists the ``members`` that end at each node, in sorted, non-overlapping chunks of bounded size.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-separated ids that end at each node."""
        chunks = self.endings.select(
            "conv_id",
            "depth",
            F.col("members")[0].alias("first"),
            F.concat_ws(",", "members").alias("listed"),
        )
        sorted_chunks = chunks.repartition("conv_id", "depth").sortWithinPartitions(
            "conv_id", "depth", "first"
        )
        digests = sorted_chunks.mapInArrow(
            _digest_endings, "conv_id long, depth long, ends_sha256 string"
        )
        nodes_with_digests = self.nodes.join(digests, ["conv_id", "depth"], "left")
        return nodes_with_digests.fillna(hashlib.sha256().hexdigest(), "ends_sha256")


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    block_size: int = 1 << 14,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> PrefixTrie:
    """Build a trie from ``turns``, including any ``conversations`` that have no turns. Ids must be integers.

    Turns are compared by a 128-bit truncated SHA-256 of role and full text, treating null as empty in both. They are
    sorted by ``order_column``, nulls first, with ties broken by digest, so input order doesn't matter. Duplicate rows
    count as repeated turns, rows with a null id are dropped, and other columns are ignored. Empty input produces no
    nodes, not even the root. Each task holds ``block_size`` conversations in memory, at 24 bytes per turn.
    """
    role = text_or_empty(role_column)
    text = text_or_empty(text_column)
    digest = F.unhex(
        F.left(
            F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256),
            F.lit(2 * _DIGEST_BYTES),
        )
    )
    step = F.struct(
        quoted_col(order_column).alias("turn"),
        digest.alias("digest"),
        F.octet_length(text).alias("size"),
    )
    member = quoted_col(id_column).cast("long").alias("member")
    steps = turns.select(member, step.alias("step"))
    if conversations is not None:
        steps = union_by_name(steps, conversations.select(member))
    grouped = (
        steps.filter("member IS NOT NULL")
        .groupBy("member")
        .agg(F.sort_array(F.collect_list("step")).alias("s"))
    )
    paths = grouped.selectExpr(
        "unhex(array_join(transform(s.digest, d -> hex(d)), '')) AS path",
        "member",
        "s.size",
    )

    with workspace(turns.sparkSession):
        blocks = _sort_into_blocks(materialize(paths, "paths"), block_size)
        partial_nodes = lasting(
            blocks.groupBy("block").applyInArrow(_build_block_nodes, _PART_SCHEMA),
            "trie-parts",
        )
        agg_exprs = [
            F.min("conv_id").alias("conv_id"),
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
        ]
        boundary_nodes = partial_nodes.filter("key IS NOT NULL")
        merged_nodes = lasting(
            boundary_nodes.groupBy("key", "parent_key", "depth").agg(*agg_exprs),
            "trie-spans",
        )

    def resolve_node_ids(
        df: DataFrame, key_column: str, output_column: str
    ) -> DataFrame:
        min_ids = merged_nodes.select(
            F.col("key").alias("spanning"), F.col("conv_id").alias("smallest")
        )
        resolved = df.join(min_ids, F.col(key_column) == F.col("spanning")).withColumn(
            output_column, F.col("smallest")
        )
        return union_by_name(df.filter(F.col(key_column).isNull()), resolved)

    nodes = resolve_node_ids(
        union_by_name(partial_nodes.filter("key IS NULL"), merged_nodes),
        "parent_key",
        "parent_conv_id",
    )
    endings = resolve_node_ids(
        partial_nodes.filter("size(members) > 0"), "key", "conv_id"
    )
    return PrefixTrie(
        nodes.select("conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS),
        endings.select("conv_id", "depth", "members"),
    )


def _sort_into_blocks(paths: DataFrame, block_size: int) -> DataFrame:
    """Sort paths and assign each a position (``place``) and a ``block``, flagging lookahead rows with ``is_next``.

    The id is part of the sort key, so duplicate conversations are spread across partitions and blocks without skew.
    """
    sorted_paths = paths.repartitionByRange("path", "member").sortWithinPartitions(
        "path", "member"
    )
    indexed = materialize(
        sorted_paths.withColumn("place", F.monotonically_increasing_id()),
        "sorted-paths",
    )
    # The generated id has the partition id in its upper bits and the row number in its lower 33 bits.
    offset_in_block = F.col("place") % (1 << 33) % block_size
    block_rows = indexed.withColumns(
        {"block": F.col("place") - offset_in_block, "is_next": F.lit(False)}
    )
    # This unpartitioned window only processes two values per block.
    prev_blocks = block_rows.filter("place = block").select(
        "place", F.lag("place").over(Window.orderBy("place")).alias("block")
    )
    lookahead_rows = indexed.filter(offset_in_block == 0).join(
        prev_blocks.filter("block IS NOT NULL"), "place"
    )
    return union_by_name(block_rows, lookahead_rows.withColumn("is_next", F.lit(True)))


def _build_block_nodes(block: pa.Table) -> pa.Table:
    """Build the trie nodes for one block's conversations, with a partial aggregate for each metric."""
    block = block.sort_by("place").combine_chunks().to_batches()[0]
    count = len(block) - block["is_next"][-1].as_py()
    digests = np.frombuffer(
        flatten_bytes(block["path"])[0].tobytes(), f"V{_DIGEST_BYTES}"
    )
    sizes, offsets = flatten_lists(block["size"])
    members = block["member"].to_numpy()[:count]
    lengths = np.diff(offsets)[:count]
    byte_offsets = lengths_to_offsets(sizes.to_numpy())
    # LCP with the next conversation. The last one overall has no successor, so it gets -1 (not even the root is shared).
    lcp = np.append(_common_prefix_lengths(digests, offsets), -1)[:count]

    # Candidate nodes are the prefixes that a conversation doesn't share with the previous one.
    prev_lcp = np.insert(lcp[:-1], 0, -1)
    rows = lengths_to_row_indices(lengths - prev_lcp)
    depths = concat_ranges(prev_lcp + 1, lengths - prev_lcp)
    lcp_table = SparseTable(lcp[:-1])
    member_table = SparseTable(members)

    def find_intervals(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return lcp_table.reach_left(rows, depth), lcp_table.reach_right(rows, depth) + 1

    def sum_ranges(values: np.ndarray, range_stops: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[range_stops] - prefix_sums[starts]

    (starts, stops), (parent_starts, parent_stops) = find_intervals(
        depths
    ), find_intervals(depths - 1)
    # Each member except the last saves the bytes it shares with the next, starting at the node's own turn.
    shared_stops = stops - (lcp[stops - 1] < depths)
    shared_bytes = (
        byte_offsets[offsets[:count] + np.maximum(lcp, 0)]
        - byte_offsets[offsets[:count]]
    )
    ancestor_bytes = (
        byte_offsets[offsets[rows] + np.maximum(depths - 1, 0)]
        - byte_offsets[offsets[rows]]
    )
    # Count each child only in the block that contains its last member.
    parents = (
        lengths_to_offsets(lengths - prev_lcp)[parent_starts]
        + depths
        - 1
        - (prev_lcp[parent_starts] + 1)
    )
    child_counts = np.bincount(
        parents[(depths > 0) & (shared_stops < stops)], minlength=len(rows)
    )
    ending_counts = np.bincount(
        lengths_to_offsets(lengths - prev_lcp)[1:] - 1, minlength=len(rows)
    )

    first_keys, last_keys = (
        _prefix_keys(digests[offsets[row] : offsets[row + 1]]) for row in (0, count - 1)
    )
    boundary_keys = pa.array(first_keys + last_keys, pa.binary())

    def get_merge_keys(
        depth: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> pa.Array:
        """Return a global key for boundary nodes, which may span blocks, and null for all other nodes."""
        is_null = ((start > 0) & (stop < count)) | (depth < 0)
        return boundary_keys.take(
            pa.array(depth + (start > 0) * len(first_keys), mask=is_null)
        )

    return pa.table(
        {
            "key": get_merge_keys(depths, starts, stops),
            "parent_key": get_merge_keys(depths - 1, parent_starts, parent_stops),
            "conv_id": member_table.minimum(starts, stops),
            "depth": depths,
            "parent_conv_id": pa.array(
                member_table.minimum(parent_starts, parent_stops), mask=depths == 0
            ),
            "n_convs": stops - starts,
            "n_children": child_counts,
            "n_leaves": sum_ranges(lcp < lengths, stops),
            "saved_tokens": sum_ranges(shared_bytes, shared_stops)
            - (shared_stops - starts) * ancestor_bytes,
            "members": lists(members, lengths_to_offsets(ending_counts)),
        }
    )


def _common_prefix_lengths(digests: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the LCP array: the number of leading turns that each path shares with the next."""
    lengths = np.diff(offsets)
    lcp = np.minimum(lengths[:-1], lengths[1:])
    rows = lengths_to_row_indices(lcp)
    depths = concat_ranges(0, lcp)
    is_mismatch = digests[offsets[rows] + depths] != digests[offsets[rows + 1] + depths]
    np.minimum.at(lcp, rows[is_mismatch], depths[is_mismatch])
    return lcp


def _prefix_keys(path: np.ndarray) -> list[bytes]:
    keys = [b""]
    for digest in path:
        keys.append(
            hashlib.sha256(keys[-1] + digest.tobytes()).digest()[:_DIGEST_BYTES]
        )
    return keys


def _digest_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's id chunks sequentially, since partial SHA-256 digests can't be combined."""

    def iter_digests() -> Iterator[dict]:
        chunks = (
            chunk for batch in batches for chunk in zip(*batch.to_pydict().values())
        )
        for (conv_id, depth), node_chunks in groupby(chunks, lambda chunk: chunk[:2]):
            hasher = hashlib.sha256()
            for i, (*_, joined_ids) in enumerate(node_chunks):
                hasher.update((b"," if i else b"") + joined_ids.encode())
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": hasher.hexdigest(),
            }

    return (
        pa.RecordBatch.from_pylist(rows) for rows in batched(iter_digests(), 10_000)
    )
