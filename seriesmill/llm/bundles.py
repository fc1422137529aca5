"""Pack records of a few 64-bit integers into bundles for shuffling: one Spark row holds many records for one shard.

Within a task, records are stored as a matrix with one row per field. Using one Spark row per record would take several
times the disk space and run time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from seriesmill.llm.arrays import run_start_mask
from seriesmill.llm.words import GOLDEN_GAMMA, mix64

BUNDLE_FIELDS = "shard int, bundle binary"
# Approximate number of records that a task processes at a time.
_MAX_BUFFERED_RECORDS = 1 << 19
# Values at or above this threshold are stored at their full eight-byte width.
_LARGE = 2**32 - 1


def pack(records: np.ndarray, stepwise: bool = False) -> bytes:
    """Serialize records into a bundle: small values split into byte planes to compress better, then large values.

    The size per record is roughly independent of the bundle size. ``stepwise`` delta-encodes the last field, which
    suits values that mostly increase in small increments.
    """
    if stepwise:
        records = np.vstack([records[:-1], np.diff(records[-1], prepend=np.uint64(0))])
    values = records.ravel()
    # Adding one wraps around, so zero is the sentinel for a large value.
    codes = np.minimum(values, _LARGE).astype("<u4") + 1
    large_values = values.take(np.flatnonzero(codes == 0))
    body = b"".join(
        [*[(codes >> bits).astype(np.uint8) for bits in (0, 8, 16, 24)], large_values]
    )
    return np.array(
        [*records.shape, len(large_values), stepwise], "<u4"
    ).tobytes() + pa.compress(body, "zstd", asbytes=True)


def unpack(bundle: bytes) -> np.ndarray:
    n_fields, n_records, n_large, stepwise = np.frombuffer(bundle, "<u4", 4).tolist()
    body = np.frombuffer(
        pa.decompress(bundle[16:], 4 * n_fields * n_records + 8 * n_large, "zstd"),
        np.uint8,
    )
    codes = (
        np.stack(list(body[: 4 * n_fields * n_records].reshape(4, -1)), axis=1)
        .view("<u4")
        .ravel()
    )
    values = np.subtract(codes, 1, dtype=np.uint64)
    values[np.flatnonzero(codes == 0)] = body[4 * n_fields * n_records :].view(
        np.uint64
    )
    records = values.reshape(n_fields, n_records)
    if stepwise:
        records[-1] = np.cumsum(records[-1])
    return records


def pack_by_shard(
    records: np.ndarray, shard_ids: np.ndarray, stepwise: bool = False
) -> dict[str, pa.Array]:
    """Return ``shard`` and ``bundle`` columns with one row per non-empty shard, preserving record order within each."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max())), kind="stable"
    )
    shard_starts = np.flatnonzero(run_start_mask(shard_ids[order]))
    bundles = [
        pack(records.take(indices, axis=1), stepwise)
        for indices in np.split(order, shard_starts[1:])
    ]
    return {
        "shard": pa.array(shard_ids[order[shard_starts]], pa.int32()),
        "bundle": pa.array(bundles, pa.binary()),
    }


def unpack_by_key(
    batches: Iterable[pa.RecordBatch], key: str = "shard"
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Group consecutive bundles by ``key``, yielding each key value with its lazily unpacked bundles."""
    rows = (
        row for batch in batches for row in zip(batch[key].to_pylist(), batch["bundle"])
    )
    for value, group in groupby(rows, itemgetter(0)):
        yield value, (unpack(bundle.as_py()) for _, bundle in group)


def rebatch_records(
    chunks: Iterable[np.ndarray], min_records: int = _MAX_BUFFERED_RECORDS
) -> Iterator[np.ndarray]:
    """Buffer chunks and yield a batch once it reaches ``min_records``. The last may be smaller, but is never empty."""
    pending, n_pending = [], 0
    for chunk in chunks:
        pending.append(chunk)
        n_pending += chunk.shape[1]
        if n_pending >= min_records:
            yield np.hstack(pending)
            pending, n_pending = [], 0
    if n_pending:
        yield np.hstack(pending)


def hash_records(fields: np.ndarray) -> np.ndarray:
    """Hash each record. A single-field record hashes to its own value."""
    hashes = fields[0]
    for field in fields[1:]:
        hashes = mix64(hashes * GOLDEN_GAMMA + field)
    return hashes


def sum_by_key(records: np.ndarray) -> np.ndarray:
    """Group records by the hash of all fields except the last, and sum the last field within each group."""
    hashes = hash_records(records[:-1])
    order = np.argsort(hashes)
    group_starts = np.flatnonzero(run_start_mask(hashes[order]))
    sums = records.take(order[group_starts], axis=1)
    sums[-1] = np.add.reduceat(records[-1][order], group_starts)
    return sums
