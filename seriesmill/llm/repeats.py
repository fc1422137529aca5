"""Deduplicate substrings with a depth-limited radix sort of the corpus's suffixes.

An MSD radix sort orders suffixes by only their first ``depth`` bytes (their window). The groups that are still equal
at that depth are exactly the duplicate windows.

One record per suffix would be many times the size of the corpus, so suffixes are shuffled in groups. Each window has
an anchor (a minimizer): the position with the lowest hash among its first ``reach`` positions. Equal windows have the
same anchor offset. Consecutive suffixes with the same anchor form a segment, whose bucket key is the hash of its core,
the bytes common to all its windows.

1. Compute bucket sizes on narrow rows. Most suffixes are in singleton buckets and need no sorting.
2. Extract the bytes of the remaining segments from their texts.
3. While a bucket is too large for a task, deduplicate its segments and split it using a longer core.
4. Radix-sort each bucket's suffixes, and remove the duplicate windows from their documents.

Hashes are used only for partitioning. Equality is always checked on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    lists,
    lengths_to_offsets,
    lengths_to_row_indices,
    run_start_mask,
    run_lengths,
    slices,
    concat_ranges,
    rebatch_by_key,
)
from seriesmill.llm.frames import (
    document_key,
    lasting,
    build_output_schema,
    text_or_empty,
    workspace,
)
from seriesmill.llm.words import GOLDEN_GAMMA, uint64_windows, hash_slices
from seriesmill.operators.keyed import skew_join, repartition_if_small, union_by_name
from seriesmill.sources.scratch import materialize

# A segment covers ``windows`` consecutive suffixes beginning at ``start``; ``lead`` is the anchor offset in the first.
# ``copies`` counts back-to-back occurrences of the same segment, which arise in periodic text.
_SEGMENT_COLUMNS = ("core", "start", "windows", "lead", "copies")
_SEGMENT_SCHEMA = "core long, start int, windows int, lead int, copies int"
_SPLIT_FACTOR = 8
_SCAN_BYTES = 1 << 17


def remove_duplicate_substrings(
    docs: DataFrame,
    depth: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_limit: int = 4096,
) -> DataFrame:
    """Return the id, ``n_bytes``, maximal removed ``spans`` and ``kept`` bytes for each row of ``docs``.

    A UTF-8 byte is removed if it is part of a ``depth``-byte substring that also occurs elsewhere in the input,
    including in the same text. All occurrences are removed, so no tie-breaking is needed, and duplicate rows count as
    duplicate text. Each span has a ``start`` and an exclusive ``end``, which may fall inside a multi-byte character.

    Null texts are treated as empty, and texts shorter than ``depth`` are unchanged. Task memory is proportional to the
    longest text and to ``bucket_limit``, the maximum number of segments sorted as one bucket. Ids may be null, empty
    input returns no rows, and other columns are ignored.
    """
    if depth < 1 or bucket_limit < 1:
        raise ValueError("depth and bucket_limit must be positive")
    texts = docs.select(
        document_key(id_column, text_column),
        text_or_empty(text_column).cast("binary").alias("text"),
    )
    with workspace(docs.sparkSession):
        segments, known_spans = _split_oversized_buckets(
            _find_candidate_segments(texts, depth, bucket_limit), depth, bucket_limit
        )
        buckets = segments.repartition("core").sortWithinPartitions("core")
        detected_spans = buckets.mapInArrow(
            partial(_find_duplicate_spans, depth),
            build_output_schema(texts, "document", "start int, end int"),
        )
        spans_by_doc = union_by_name(detected_spans, *known_spans).groupBy("document")
        removals = lasting(
            spans_by_doc.agg(
                F.expr("sort_array(collect_set(struct(start, end))) AS spans")
            ),
            "repeats",
        )
    schema = build_output_schema(
        texts,
        "document",
        "n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )
    cleaned = texts.join(removals, "document", "left").mapInArrow(_remove_spans, schema)
    return cleaned.select(
        F.col("document.id").alias(id_column), "n_bytes", "spans", "kept"
    )


def _reach(depth: int) -> int:
    """Return the number of candidate anchor positions: a power of two leaving over a third of the window as core."""
    return 1 << max(0, (2 * depth // 3).bit_length() - 1)


def _find_candidate_segments(
    texts: DataFrame, depth: int, bucket_limit: int
) -> DataFrame:
    """Return segments in non-singleton buckets, with their ``bytes`` and a ``crowded`` flag for oversized buckets."""
    segments = repartition_if_small(texts).mapInArrow(
        partial(_locate_segments, depth),
        build_output_schema(texts, "document", _SEGMENT_SCHEMA),
    )
    segments = materialize(segments, "segments")
    bucket_sizes = segments.groupBy("core").agg(
        F.sum("copies").alias("total"), (F.count("*") > bucket_limit).alias("crowded")
    )
    candidates = skew_join(
        segments, bucket_sizes.filter("total > 1"), ["core"], "inner"
    )
    candidates_by_doc = candidates.groupBy("document").agg(
        F.collect_set(F.struct(*_SEGMENT_COLUMNS, "crowded")).alias("segments")
    )
    schema = build_output_schema(
        texts, "document", f"{_SEGMENT_SCHEMA}, crowded boolean, bytes binary"
    )
    extracted = texts.join(
        materialize(candidates_by_doc, "wanted"), "document"
    ).mapInArrow(partial(_extract_segment_bytes, depth), schema)
    return materialize(extracted, "shared-segments")


def _split_oversized_buckets(
    segments: DataFrame, depth: int, bucket_limit: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return segments rebucketed to fit ``bucket_limit``, and the spans of duplicate segments merged in the process.

    Each pass reduces ``reach``. At a reach of one the core is the whole window, so a bucket collapses to one segment.
    """
    within_limit = [segments.filter("NOT crowded")]
    known_spans = []
    reach = _reach(depth)
    while not (oversized := segments.filter("crowded")).isEmpty():
        merged = oversized.groupBy("core", "windows", "lead", "bytes").agg(
            F.sum("copies").alias("total"),
            F.min(F.struct("document", "start")).alias("first"),
        )
        bucket_sizes = merged.groupBy("core").agg(
            (F.count("total") > bucket_limit).alias("crowded")
        )
        distinct = materialize(
            skew_join(merged, bucket_sizes, ["core"]), "distinct-segments"
        )
        duplicates = oversized.join(distinct.filter("total > 1"), "bytes", "left_semi")
        known_spans.append(
            duplicates.selectExpr(
                "document", "start", f"start + copies * windows + {depth - 1} AS end"
            )
        )
        representatives = distinct.selectExpr(
            "first.*", "core", "windows", "lead", "1 AS copies", "crowded", "bytes"
        )
        within_limit.append(representatives.filter("NOT crowded"))
        reach = max(1, reach // _SPLIT_FACTOR)
        segments = _split_segments(representatives.filter("crowded"), depth, reach)
    return union_by_name(*within_limit), known_spans


def _split_segments(segments: DataFrame, depth: int, reach: int) -> DataFrame:
    """Split segments into bands of ``reach`` anchor offsets. Windows in the same band share a longer core."""
    bands = segments.selectExpr(
        "*",
        f"explode(sequence((lead - windows + 1) DIV {reach}, lead DIV {reach})) AS band",
    )
    offsets = bands.selectExpr(
        "*",
        f"int(least(lead, (band + 1) * {reach} - 1)) AS highest",
        f"int(greatest(lead - windows + 1, band * {reach})) AS lowest",
    )
    return offsets.selectExpr(
        "document",
        f"xxhash64(core, band, substring(bytes, int(lead - band * {reach}) + 1, {depth - reach + 1})) AS core",
        "start + lead - highest AS start",
        "highest - lowest + 1 AS windows",
        "highest AS lead",
        "copies",
        "crowded",
        f"substring(bytes, lead - highest + 1, highest - lowest + {depth}) AS bytes",
    )


def _locate_segments(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    reach = _reach(depth)
    core_bytes = depth - reach + 1
    for batch in slices(batches, "text", _SCAN_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        anchors = _anchors(data, reach, min(core_bytes, 8))
        start_limits = np.maximum(offsets[1:] - depth + 1, offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(anchors)] = run_start_mask(anchors)
        is_boundary[offsets] = is_boundary[start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        has_windows = boundaries[:-1] < start_limits[rows]
        rows = rows[has_windows]
        starts = boundaries[:-1][has_windows]
        window_counts = np.diff(boundaries)[has_windows]

        is_run_start = _differs_from_previous(data, starts, window_counts, depth)
        rows = rows[is_run_start]
        starts = starts[is_run_start]
        window_counts = window_counts[is_run_start]
        core_hashes = hash_slices(
            data, anchors[starts], np.full(len(starts), core_bytes)
        ).view(np.int64)
        int_columns = (
            starts - offsets[rows],
            window_counts,
            anchors[starts] - starts,
            run_lengths(is_run_start),
        )
        columns = [
            batch["document"].take(rows),
            core_hashes,
            *[column.astype(np.int32) for column in int_columns],
        ]
        yield pa.record_batch(columns, names=["document", *_SEGMENT_COLUMNS])


def _anchors(data: np.ndarray, reach: int, hashed_bytes: int) -> np.ndarray:
    """Return the leftmost minimum-hash position in each run of ``reach`` positions (a sliding minimum by doubling)."""
    keys = uint64_windows(data) << (64 - 8 * hashed_bytes)
    keys *= GOLDEN_GAMMA
    keys &= 0xFFFFFFFF << 32
    keys |= np.arange(len(data), dtype=np.uint64)
    for step in range(reach.bit_length() - 1):
        keys = np.minimum(keys[: -(1 << step)], keys[1 << step :])
    return keys.astype(np.int32)


def _differs_from_previous(
    data: np.ndarray, starts: np.ndarray, window_counts: np.ndarray, depth: int
) -> np.ndarray:
    """Return False for each segment that directly follows an identical one. Overlapping bytes are compared once."""
    candidates = np.flatnonzero(
        (window_counts[1:] == window_counts[:-1])
        & (np.diff(starts) == window_counts[:-1])
    )
    periods = window_counts[candidates]
    lengths = periods + (np.diff(candidates, append=len(starts)) > 1) * (depth - 1)
    positions = concat_ranges(starts[candidates], lengths)
    cumulative_mismatches = lengths_to_offsets(
        data[positions] != data[positions + np.repeat(periods, lengths)]
    )
    range_starts = lengths_to_offsets(lengths)[:-1]
    differs = np.ones(len(starts), bool)
    differs[candidates + 1] = (
        cumulative_mismatches[range_starts + periods + depth - 1]
        > cumulative_mismatches[range_starts]
    )
    return differs


def _extract_segment_bytes(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", _SCAN_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        all_segments, segment_offsets = flatten_lists(batch["segments"])
        segment_rows = lengths_to_row_indices(np.diff(segment_offsets))
        chunk_size = max(1, 8 * _SCAN_BYTES // depth)
        for chunk_start in range(0, len(all_segments), chunk_size):
            segments = pa.RecordBatch.from_struct_array(
                all_segments.slice(chunk_start, chunk_size)
            )
            rows = segment_rows[chunk_start : chunk_start + chunk_size]
            lengths = segments["windows"].to_numpy() + (depth - 1)
            segment_bytes = data[
                concat_ranges(offsets[rows] + segments["start"].to_numpy(), lengths)
            ]
            keyed_segments = segments.add_column(
                0, "document", batch["document"].take(rows)
            )
            yield keyed_segments.append_column(
                "bytes", to_binary_array(segment_bytes, lengths_to_offsets(lengths))
            )


def _find_duplicate_spans(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort each bucket's suffixes to find duplicate spans. Identical segments are known duplicates, so sort just one."""
    for batch in rebatch_by_key(slices(batches, "bytes"), "core"):
        core_hashes, starts, window_counts, anchor_offsets, copies = (
            batch[name].to_numpy() for name in _SEGMENT_COLUMNS
        )
        encoded = batch["bytes"].dictionary_encode()
        data, offsets = flatten_bytes(encoded.dictionary)
        segment_ids = encoded.indices.to_numpy()
        first_rows = np.unique(segment_ids, return_index=True)[1]
        is_unique = np.bincount(segment_ids, copies) == 1

        bucket_ids = np.cumsum(run_start_mask(core_hashes[first_rows]))
        needs_sort = (np.bincount(bucket_ids) > 1) & (
            np.bincount(bucket_ids, is_unique) > 0
        )
        suffix_counts = window_counts[first_rows] * needs_sort[bucket_ids]
        suffixes = concat_ranges(offsets[:-1], suffix_counts)
        group_keys = (
            np.repeat(
                bucket_ids * depth + anchor_offsets[first_rows] + offsets[:-1],
                suffix_counts,
            )
            - suffixes
        )
        duplicates = np.sort(
            _find_duplicate_suffixes(data, suffixes, group_keys, depth)
        )

        source_segments = np.searchsorted(offsets, duplicates, "right") - 1
        duplicates = duplicates[is_unique[source_segments]]
        source_segments = source_segments[is_unique[source_segments]]
        is_run_start = run_start_mask(
            duplicates - np.arange(len(duplicates))
        ) | run_start_mask(source_segments)
        partial_match_rows = first_rows[source_segments[is_run_start]]
        full_match_rows = np.flatnonzero(~is_unique[segment_ids])
        span_starts = np.concatenate(
            [
                starts[partial_match_rows]
                + (duplicates - offsets[source_segments])[is_run_start],
                starts[full_match_rows],
            ]
        )
        span_ends = (
            span_starts
            + np.concatenate(
                [run_lengths(is_run_start), (window_counts * copies)[full_match_rows]]
            )
            + (depth - 1)
        )
        documents = batch["document"].take(
            np.concatenate([partial_match_rows, full_match_rows])
        )
        yield pa.record_batch(
            {
                "document": documents,
                "start": span_starts.astype(np.int32),
                "end": span_ends.astype(np.int32),
            }
        )


def _find_duplicate_suffixes(
    data: np.ndarray, suffixes: np.ndarray, keys: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes whose key and first ``depth`` bytes match another suffix, in sorted order.

    Each radix pass refines the groups by the next digit and drops singleton groups. A digit is as many bytes as can be
    packed into 64 bits alongside the group id.
    """
    digits = uint64_windows(data).view(">u8")
    sorted_bytes = 0
    while True:
        order = np.argsort(keys, kind="stable")
        is_group_start = run_start_mask(keys[order])
        has_duplicate = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[order[has_duplicate]]
        group_ids = np.cumsum(is_group_start[has_duplicate], dtype=np.uint64)
        if sorted_bytes == depth or not len(suffixes):
            return suffixes
        digit_bytes = min(
            depth - sorted_bytes, (64 - int(group_ids[-1]).bit_length()) // 8
        )
        keys = group_ids << (8 * digit_bytes) | digits[suffixes + sorted_bytes] >> (
            64 - 8 * digit_bytes
        )
        sorted_bytes += digit_bytes


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge overlapping or adjacent spans and remove them from each text. Spans must already be sorted."""
    for batch in slices(batches, "text"):
        data, offsets = flatten_bytes(batch["text"])
        spans, span_offsets = flatten_lists(batch["spans"])
        rows = lengths_to_row_indices(np.diff(span_offsets))
        starts = offsets[rows] + spans.field("start").to_numpy()
        ends = np.maximum.accumulate(offsets[rows] + spans.field("end").to_numpy())
        is_new_span = run_start_mask(rows) | (starts > np.roll(ends, 1))
        rows = rows[is_new_span]
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]

        keep_mask = np.ones(len(data), bool)
        keep_mask[concat_ranges(starts, ends - starts)] = False
        merged_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        merged_spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        kept_bytes = to_binary_array(
            data[keep_mask], offsets - lengths_to_offsets(ends - starts)[merged_offsets]
        )
        yield pa.record_batch(
            {
                "document": batch["document"],
                "n_bytes": np.diff(offsets),
                "spans": lists(merged_spans, merged_offsets),
                "kept": kept_bytes,
            }
        )
