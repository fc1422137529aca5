"""Align the tokens of two tokenizers over a corpus, to transfer labels or probabilities between their vocabularies.

Both tokenizers split the same bytes. An A token and a B token that end at the same byte offset form a *link*, which
closes a *group* of tokens spanning the same bytes on both sides. The corpus is deduplicated by shuffling on the full
text, so each distinct text is tokenized and aligned once. Its links are materialized, counted with the text's frequency
as their weight, and then scored against those counts. Only the resulting metrics are joined back to the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    lengths_to_row_indices,
    run_start_mask,
    run_lengths,
    slices,
)
from seriesmill.llm.encoders import Encoder, prepend_space
from seriesmill.llm.frames import lasting, quoted_col, text_or_empty, workspace
from seriesmill.llm.mapping import map_column
from seriesmill.llm.sharing import broadcast_with_code
from seriesmill.sources.scratch import materialize

# Each distinct word in a slice is encoded once, so larger slices avoid more repeated work.
_SLICE_BYTES = 4 << 20
# Bits per token id when a pair of ids is packed into one integer.
_ID_BITS = 20
_METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


@dataclass(frozen=True)
class Alignment:
    """The result of aligning two tokenizers.

    ``documents`` holds per-document metrics. ``pairs`` has one row per linked ``a_id`` and ``b_id``, with its
    corpus-wide link ``count`` and ``is_best``, which flags the highest count for each B id, including ties.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame,
    a: Encoder,
    b: Encoder,
    groups_as: Callable[[Column], Column] = lambda groups: groups,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Alignment:
    """Align both tokenizations of each document's full text.

    Each row of ``docs`` produces one row of ``documents`` with: its id; the token counts ``n_a`` and ``n_b``;
    ``n_groups`` and ``n_links``; ``n_best``, the number of links whose pair is flagged ``is_best``; ``count_sum``, the
    sum of its links' corpus counts; and its ``groups`` as token ids, such as ``a1,a2|b1;a3|b2,b3``. The groups are
    several times longer than the text, so ``groups_as`` can reduce them before they are stored and joined.

    Text that is null or empty, or that doesn't round-trip byte for byte through both tokenizers, has no tokens and
    gets zero counts and empty groups. Invalid UTF-8 is replaced with U+FFFD. Duplicate rows and texts are all counted,
    ids may be null or non-unique, empty input produces no rows, and other columns are ignored.
    """
    if max(len(a.token_bytes), len(b.token_bytes)) > 1 << _ID_BITS:
        raise ValueError(f"a vocabulary may have up to {1 << _ID_BITS} ids")
    spark = docs.sparkSession
    texts = docs.select(
        quoted_col(id_column).alias("id"),
        F.make_valid_utf8(text_or_empty(text_column)).alias("text"),
    )
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    with workspace(spark):
        distinct_texts = (
            texts.groupBy("text")
            .agg(F.count("*").alias("copies"))
            .select("text", digest, "copies")
        )
        aligned = materialize(
            _compute_alignments(distinct_texts, a, b).withColumn(
                "groups", groups_as(F.col("groups"))
            ),
            "aligned",
        )
        pairs = lasting(_count_pairs(aligned), "token-pairs")
        metrics = lasting(_compute_metrics(aligned, pairs), "alignment")
    documents = (
        texts.select("id", digest)
        .join(metrics, "digest")
        .select(F.col("id").alias(id_column), *_METRIC_COLUMNS)
    )
    id_exprs = (
        f"int(shiftright(pair, {_ID_BITS})) AS a_id",
        f"int(pair & {(1 << _ID_BITS) - 1}) AS b_id",
    )
    return Alignment(documents, pairs.selectExpr(*id_exprs, "count", "is_best"))


def _compute_alignments(distinct_texts: DataFrame, a: Encoder, b: Encoder) -> DataFrame:
    """Map each text to its token, group and link counts, its groups, and its ``links`` (distinct pairs with counts)."""
    encoders = broadcast_with_code(distinct_texts.sparkSession, (a, b))
    schema = "digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary"
    names = [field.split()[0] for field in schema.split(", ")]

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            columns = _align_texts(batch["text"], *encoders.value)
            yield pa.record_batch(
                [batch["digest"], batch["copies"], *columns], names=names
            )

    return distinct_texts.mapInArrow(align_batches, schema)


def _count_pairs(aligned: DataFrame) -> DataFrame:
    def sum_weighted_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "links", 4 * _SLICE_BYTES):
            pairs, link_counts, offsets = _unpack_pair_counts(batch["links"])
            weighted = pa.table(
                {
                    "pair": pairs,
                    "count": link_counts * np.repeat(batch["copies"], np.diff(offsets)),
                }
            )
            sums = weighted.group_by("pair", use_threads=False).aggregate(
                [("count", "sum")]
            )
            yield from sums.select(["pair", "count_sum"]).rename_columns(
                ["pair", "count"]
            ).to_batches()

    partial_counts = aligned.select("links", "copies").mapInArrow(
        sum_weighted_counts, "pair long, count long"
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))
    # Window partitions are bounded: each B id has at most one row per A id.
    max_count = F.max("count").over(Window.partitionBy(F.col("pair") % (1 << _ID_BITS)))
    return counts.withColumn("is_best", F.col("count") == max_count)


def _compute_metrics(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute each text's ``n_best`` and ``count_sum`` from a broadcast lookup of the pair counts.

    When two tokens end at the same offset, one is a suffix of the other. The number of pairs is therefore bounded by
    roughly the vocabularies' size in bytes (a few hundred thousand), regardless of corpus size.
    """
    table = pairs.toArrow()
    columns = (
        pd.Index(table["pair"].to_numpy()),
        table["count"].to_numpy(),
        table["is_best"].to_numpy(),
    )
    pair_lookup = aligned.sparkSession.sparkContext.broadcast(columns)

    def compute_batch_metrics(links: pa.Array) -> list[pa.Array]:
        (pair_index, counts, is_best), (linked_pairs, link_counts, offsets) = (
            pair_lookup.value,
            _unpack_pair_counts(links),
        )
        indices = pair_index.get_indexer(linked_pairs)
        return [
            pa.array(
                np.diff(lengths_to_offsets(link_counts * values[indices])[offsets])
            )
            for values in (is_best, counts)
        ]

    return map_column(
        aligned.drop("copies"),
        "links",
        F.col("links"),
        compute_batch_metrics,
        "n_best long, count_sum long",
    )


@dataclass(frozen=True)
class _Tokens:
    """One tokenizer's flattened ids, per-text offsets into them, and token end byte offsets across all texts."""

    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, id_lists: pa.Array, encoder: Encoder, is_valid: np.ndarray) -> _Tokens:
        ids = flatten_lists(id_lists.filter(is_valid))[0].to_numpy()
        offsets = flatten_lists(id_lists)[1]
        ends = np.cumsum(pc.binary_length(encoder.token_bytes).to_numpy()[ids])
        return cls(ids, lengths_to_offsets(np.diff(offsets) * is_valid), ends)

    def linked_with(self, other: _Tokens) -> np.ndarray:
        """Return the indices of tokens that end at the same byte offset as a token in ``other``."""
        is_end = np.zeros(other.ends[-1] + 1 if len(other.ends) else 0, bool)
        is_end[other.ends] = True
        return np.flatnonzero(is_end[self.ends])


def _align_texts(texts: pa.Array, *encoders: Encoder) -> list[pa.Array]:
    id_lists = [encoder.encode(texts) for encoder in encoders]
    prefixed_texts = to_binary_array(*prepend_space(texts))
    is_lossless = np.all(
        [
            _tokens_match_text(ids, encoder, prefixed_texts)
            for ids, encoder in zip(id_lists, encoders)
        ],
        axis=0,
    )
    a, b = (
        _Tokens.of(ids, encoder, is_lossless)
        for ids, encoder in zip(id_lists, encoders)
    )
    a_links = a.linked_with(b)
    b_links = b.linked_with(a)
    link_offsets = np.searchsorted(a_links, a.offsets)
    pairs = a.ids[a_links].astype(np.int64) << _ID_BITS | b.ids[b_links]
    # No token is empty, so every group ends in exactly one link.
    sizes = [
        pa.array(np.diff(offsets))
        for offsets in (a.offsets, b.offsets, link_offsets, link_offsets)
    ]
    return [
        *sizes,
        _format_groups(a, b, a_links, b_links),
        _pack_pair_counts(pairs, link_offsets),
    ]


def _tokens_match_text(
    id_lists: pa.Array, encoder: Encoder, prefixed_texts: pa.Array
) -> np.ndarray:
    """Return whether each list of token ids decodes to exactly the bytes of its text."""
    ids, offsets = flatten_lists(id_lists)
    data, token_offsets = flatten_bytes(encoder.token_bytes.take(ids))
    return pc.equal(
        to_binary_array(data, token_offsets[offsets]), prefixed_texts
    ).to_numpy(zero_copy_only=False)


def _format_groups(
    a: _Tokens, b: _Tokens, a_links: np.ndarray, b_links: np.ndarray
) -> pa.Array:
    """Format each text's groups as a string such as ``a1,a2|b1;a3|b2,b3``.

    Ids are interleaved by group and written with trailing commas, then each side's last comma becomes ``|`` or ``;``.
    """
    side_sizes = np.column_stack(
        [np.diff(a_links, prepend=-1), np.diff(b_links, prepend=-1)]
    ).ravel()
    is_b = np.repeat(np.tile([False, True], len(a_links)), side_sizes)
    ids = np.empty(len(is_b), np.int32)
    ids[~is_b], ids[is_b] = a.ids, b.ids
    id_strings = pc.binary_join_element_wise(
        pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string()), "", ","
    )
    data, offsets = flatten_bytes(id_strings.take(ids))
    data = data.copy()
    side_ends = offsets[np.cumsum(side_sizes)] - 1
    data[side_ends[0::2]], data[side_ends[1::2]] = ord("|"), ord(";")
    return pc.ascii_rtrim(
        to_binary_array(data, offsets[a.offsets + b.offsets]).view(pa.string()), ";"
    )


def _pack_pair_counts(pairs: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each text's distinct pairs into one binary value of (pair, count) entries."""
    keys = np.sort(
        lengths_to_row_indices(np.diff(offsets)).astype(np.int64) << 2 * _ID_BITS
        | pairs
    )
    is_run_start = run_start_mask(keys)
    row_indices, distinct_pairs = np.divmod(keys[is_run_start], 1 << 2 * _ID_BITS)
    entries = np.column_stack([distinct_pairs, run_lengths(is_run_start)]).ravel()
    return to_binary_array(
        entries, 2 * np.searchsorted(row_indices, np.arange(len(offsets)))
    )


def _unpack_pair_counts(links: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(links)
    entries = np.frombuffer(data.tobytes(), np.int64)
    return entries[0::2], entries[1::2], offsets // (2 * entries.itemsize)
