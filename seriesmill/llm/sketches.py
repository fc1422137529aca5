"""Build shingle sets and bottom-k sketches, and compare two small batches of sets within a task.

A set is stored as its sorted 64-bit shingle hashes, so its sketch is simply its first k values.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seriesmill.llm.arrays import lengths_to_offsets, run_start_mask, concat_ranges
from seriesmill.llm.words import ngrams, hash_words

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: a Jaccard similarity of at least ``percent`` between sets of ``words``-word shingles.

    Sketches retain ``sketch_size`` values. ``miss_chance`` bounds the sketch filter's false negative rate per pair.
    """

    words: int = 5
    percent: int = 75
    sketch_size: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if (
            self.words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(
                "words must be positive, percent within 1 to 100, and miss_chance between 0 and 1"
            )
        if (1 - self.percent / 100) ** self.sketch_size > self.miss_chance:
            raise ValueError(
                "sketches of this size would miss more pairs than miss_chance allows"
            )

    def least_overlap(
        self, sample_size: np.ndarray | int, max_union_size: np.ndarray
    ) -> np.ndarray:
        """Return the minimum overlap of two similar sets among the ``sample_size`` smallest values of their union.

        Hoeffding's bound holds for both the sample and the remainder, so there is no slack if all values are sampled.
        """
        threshold = self.percent / 100
        unsampled = np.maximum(max_union_size - sample_size, 0)
        slack = np.sqrt(
            np.minimum(sample_size, unsampled) * math.log(1 / self.miss_chance) / 2
        )
        return (
            threshold * sample_size
            - np.minimum(slack, (1 - threshold) * unsampled)
            - _ROUNDING_TOLERANCE
        )

    def least_shared(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the minimum number of values its sketch shares with any similar set's sketch."""
        threshold = self.percent / 100
        sampled_bound = self.least_overlap(self.sketch_size, sizes / threshold)
        return np.maximum(
            np.ceil(np.minimum(threshold * sizes - _ROUNDING_TOLERANCE, sampled_bound)),
            1,
        ).astype(np.int32)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each ASCII-lowercased text's shingle set. Too-short texts get one shingle, or none if they lack words."""
    hashes, offsets = hash_words(pc.ascii_lower(texts))
    ngram_hashes = [
        gram.view(np.int64) for gram, _ in ngrams(hashes, offsets, shingle_size)
    ]
    sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        prefix_length = min(shingle_size, max(end - start, 1)) - 1
        values = np.sort(ngram_hashes[prefix_length][start + prefix_length : end])
        sets.append(values[run_start_mask(values)])
    return sets


def find_spanning_edges(
    values: np.ndarray,
    offsets: np.ndarray,
    is_probe: np.ndarray,
    labels: np.ndarray,
    similarity: SimilarityConfig,
    is_compared_elsewhere: Callable[[int], np.ndarray] = lambda probe: np.False_,
) -> Iterator[tuple[int, int]]:
    """Yield enough similar (probe, non-probe) pairs to connect the same component ``labels`` as all such pairs would.

    An inverted index of the sketches generates candidates, which are filtered by the sketch of each union and verified
    on the full sets. Sets already in the probe's component, or flagged by ``is_compared_elsewhere``, are skipped.
    """
    sizes = np.diff(offsets)
    sketch_sizes = np.minimum(np.diff(offsets), similarity.sketch_size)
    # A sketch contains all of its set's values up to its cutoff.
    cutoffs = np.where(
        sizes > sketch_sizes,
        values[offsets[:-1] + sketch_sizes - 1],
        np.iinfo(np.int64).max,
    )
    indexed_sets = np.flatnonzero(~is_probe)
    index_hashes = values[
        concat_ranges(offsets[indexed_sets], sketch_sizes[indexed_sets])
    ]
    order = np.argsort(index_hashes)
    index_hashes = index_hashes[order]
    index_set_ids = np.repeat(indexed_sets, sketch_sizes[indexed_sets])[order]
    labels = labels.copy()

    for probe in np.flatnonzero(is_probe):
        probe_hashes = values[offsets[probe] : offsets[probe + 1]]
        sketch = probe_hashes[: similarity.sketch_size]
        starts = index_hashes.searchsorted(sketch)
        ends = index_hashes.searchsorted(sketch, "right")
        overlaps = np.bincount(
            index_set_ids[concat_ranges(starts, ends - starts)], minlength=len(sizes)
        )
        counts_within_cutoff = np.bincount(
            index_set_ids[: index_hashes.searchsorted(cutoffs[probe], "right")],
            minlength=len(sizes),
        )
        sample_sizes = (
            counts_within_cutoff + sketch.searchsorted(cutoffs, "right") - overlaps
        )
        min_overlaps = similarity.least_overlap(
            sample_sizes, (sizes + len(probe_hashes)) / (1 + similarity.percent / 100)
        )
        is_eligible = (labels != labels[probe]) & ~is_compared_elsewhere(probe)
        candidates = np.flatnonzero(
            is_eligible & (overlaps >= np.maximum(min_overlaps, 1))
        )
        if not len(candidates):
            continue
        candidate_hashes = values[concat_ranges(offsets[candidates], sizes[candidates])]
        is_shared = (
            probe_hashes.take(probe_hashes.searchsorted(candidate_hashes), mode="clip")
            == candidate_hashes
        )
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * intersection_sizes
            >= similarity.percent
            * (sizes[candidates] + len(probe_hashes) - intersection_sizes)
        ]
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        labels[np.isin(labels, matched_labels)] = labels[probe]
        yield from ((probe, other) for other in matches[first_indices])
