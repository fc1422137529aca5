"""Tests for the conversation prefix trie. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from seriesmill.llm.prefix_trie import build_prefix_trie
from seriesmill.llm.range_minimum import SparseTable
from tests.llm.corpus import (
    to_multiset,
    generate_text,
    create_df,
    with_conflicting_columns,
)


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    bytes_saved = defaultdict(int)
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        leaf_counts[node] += not child_counts[node]
        if node:
            bytes_saved[node] += (len(ids_by_prefix[node]) - 1) * len(
                node[-1][1].encode()
            )
            child_counts[node[:-1]] += 1
            leaf_counts[node[:-1]] += leaf_counts[node]
            bytes_saved[node[:-1]] += bytes_saved[node]
    return [
        (
            ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(ids),
            child_counts[node],
            leaf_counts[node],
            bytes_saved[node],
            hashlib.sha256(
                ",".join(
                    str(conv_id)
                    for conv_id in ids
                    if len(conversations[conv_id]) == len(node)
                ).encode()
            ).hexdigest(),
        )
        for node, ids in ids_by_prefix.items()
    ]


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "conv_id long, turn long, role string, text string")
    )


def build_trie_from_conversations(spark, conversations, **options):
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    ids_df = create_df(spark, [(conv_id,) for conv_id in conversations], "conv_id long")
    return build_prefix_trie(create_turns_df(spark, rows), ids_df, **options)


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 33])
def test_sparse_table_matches_linear_scan(size):
    values = np.random.default_rng(size).integers(0, 5, size)
    table = SparseTable(values)
    positions = np.arange(size + 1)
    for threshold in range(6):
        indices_below, thresholds = np.flatnonzero(values < threshold), np.full(
            size + 1, threshold
        )
        assert list(table.reach_right(positions, thresholds)) == [
            min(indices_below[indices_below >= i], default=size) for i in positions
        ]
        assert list(table.reach_left(positions, thresholds)) == [
            max(indices_below[indices_below < i], default=-1) + 1 for i in positions
        ]
    starts, stops = np.triu_indices(size + 1, 1)
    assert list(table.minimum(starts, stops)) == [
        values[start:stop].min() for start, stop in zip(starts, stops)
    ]


@pytest.mark.parametrize("block_size", [1, 7, 10_000])
def test_nodes_match_reference_trie_regardless_of_block_size(spark, block_size):
    rng = random.Random(block_size)
    turns = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("use", "rhi"),
        ("user", "né 日本"),
        ("", ""),
    ]
    ids = rng.sample(range(-500, 5000), 400)
    conversations = {
        conv_id: rng.choices(turns, k=rng.randint(0, 5)) for conv_id in ids[:260]
    }
    # About a third are duplicates of one conversation, which is also the prefix of a very long one.
    conversations |= dict.fromkeys(ids[260:], turns[:3])
    conversations |= {
        2**63 - 1: [*turns[:3], ("user", generate_text(1, 50_000)), *turns * 100],
        -(2**63): turns[:1],
    }
    trie = build_trie_from_conversations(spark, conversations, block_size=block_size)
    assert to_multiset(trie.with_ending_digests()) == to_multiset(
        reference_trie(conversations)
    )
    id_chunks = [row.members for row in trie.endings.collect()]
    assert (
        sorted(conv_id for chunk in id_chunks for conv_id in chunk)
        == sorted(conversations)
        and max(map(len, id_chunks)) <= block_size
    )


def test_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, None, "a"),
        (1, 0, "user", None),
        (2, -5, "", "a"),
        (2, 9, "user", ""),
        (None, 0, "user", "lost"),
    ]
    rows += [(3, 0, "user", "b"), (3, 0, "user", "b")]
    rows += [(4, 1, "x", "c"), (4, 1, "x", "d"), (5, 7, "x", "d"), (5, 7, "x", "c")]
    expected = dict.fromkeys((1, 2), [("", "a"), ("user", "")]) | dict.fromkeys(
        (4, 5), [("x", "c"), ("x", "d")]
    )
    expected[3] = [("user", "b")] * 2
    assert to_multiset(
        build_prefix_trie(create_turns_df(spark, rows)).with_ending_digests()
    ) == to_multiset(reference_trie(expected))


@pytest.mark.parametrize("conversations", [{}, {4: [], 2: []}])
def test_no_turns(spark, conversations):
    assert to_multiset(
        build_trie_from_conversations(spark, conversations).with_ending_digests()
    ) == to_multiset(reference_trie(conversations))
