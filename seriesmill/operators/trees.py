"""Aggregate over subtrees by pointer doubling, using O(log height) joins and no ancestor lists."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.operators.ordering import with_row_number
from seriesmill.sources.scratch import materialize

# Hash siblings into this many buckets so that no single task sorts all children of a high-degree node.
_SIBLING_BUCKETS = 1024


@dataclass(frozen=True)
class Tree:
    """``nodes`` maps each ``node`` to its ``parent``; ``jumps[k]`` maps it to its ``ancestor`` 2^k levels up."""

    nodes: DataFrame
    jumps: list[DataFrame]

    @classmethod
    def of(cls, nodes: DataFrame, height: int) -> Tree:
        jumps = [
            nodes.filter("parent IS NOT NULL").selectExpr("node", "parent AS ancestor")
        ]
        while len(jumps) < height.bit_length():
            next_jump = (
                jumps[-1]
                .toDF("node", "halfway")
                .join(jumps[-1].toDF("halfway", "ancestor"), "halfway")
            )
            jumps.append(materialize(next_jump.drop("halfway"), "ancestors"))
        return cls(nodes.select("node", "parent"), jumps)

    def subtree_sums(self, values: DataFrame) -> DataFrame:
        """Sum every value column over the subtree of each ``node``, omitting nodes whose subtree has no values."""
        sums = [F.sum(name).alias(name) for name in values.columns if name != "node"]
        for jump in self.jumps:
            target_nodes = F.explode(F.array_compact(F.array("node", "ancestor")))
            values = (
                values.join(jump, "node", "left")
                .withColumn("node", target_nodes)
                .groupBy("node")
                .agg(*sums)
            )
        return values

    def places(self, sizes: DataFrame) -> DataFrame:
        """Compute the depth-first preorder position (``place``) of each ``node`` from its subtree ``size``."""
        node_sizes = self.nodes.join(sizes, "node").withColumn(
            "lot", F.pmod(F.xxhash64("node"), F.lit(_SIBLING_BUCKETS))
        )
        buckets = node_sizes.groupBy("parent", "lot").agg(F.sum("size").alias("total"))
        buckets = buckets.withColumn(
            "before",
            F.sum("total").over(Window.partitionBy("parent").orderBy("lot"))
            - buckets.total,
        )
        offset_in_bucket = F.sum("size").over(
            Window.partitionBy("parent", "lot").orderBy("node")
        ) - F.col("size")
        offset_from_parent = F.zeroifnull("before") + offset_in_bucket + 1
        positions = node_sizes.join(buckets, ["parent", "lot"], "left").select(
            "node", offset_from_parent.alias("place")
        )
        for jump in self.jumps:
            ancestor_or_self = jump.union(self.nodes.select("node", "node"))
            offsets = positions.withColumnRenamed("node", "ancestor").join(
                ancestor_or_self, "ancestor"
            )
            positions = offsets.groupBy("node").agg(F.sum("place").alias("place"))
        return materialize(positions, "places")

    def distinct_sums(self, items: DataFrame, positions: DataFrame) -> DataFrame:
        """Compute ``subtree_sums`` over rows of ``node``, ``item`` and values, counting each item once per subtree.

        For each pair of an item's consecutive occurrences in depth-first order, its values are subtracted once at their
        lowest common ancestor to avoid double counting.
        """
        value_cols = [name for name in items.columns if name not in ("node", "item")]
        ranked_df = with_row_number(
            items.join(positions, "node"), ["item", "place"], "turn"
        )
        duplicates = ranked_df.join(
            ranked_df.selectExpr("item", "turn + 1 AS turn", "place AS earlier"),
            ["item", "turn"],
        )
        corrections = duplicates.groupBy("node", "earlier").agg(
            *[(-F.sum(name)).alias(name) for name in value_cols]
        )
        for jump in reversed(self.jumps):
            candidates = corrections.join(
                jump.join(positions.toDF("ancestor", "place"), "ancestor"),
                "node",
                "left",
            )
            corrections = candidates.selectExpr(
                "if(place > earlier, ancestor, node) AS node", "earlier", *value_cols
            )
        lca_corrections = corrections.join(self.nodes, "node").select(
            "parent", *value_cols
        )
        return self.subtree_sums(
            items.select("node", *value_cols).union(lca_corrections)
        )
