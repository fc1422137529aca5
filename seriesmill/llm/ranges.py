"""Range partitioning that exposes its sampled partition boundaries (splitters) to the caller.

Spark's range partitioner hides its boundaries. Exposing them shows which groups span two ranges and which ranges an
interval overlaps. They are fixed before the job starts, so partitioning is deterministic across task retries.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLES_PER_RANGE = 40
# Truncating sampled keys limits the data collected to the driver. It is safe because any string is a valid splitter.
_SPLITTER_LENGTH = 160


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges of string keys, indexed from 0. Each splitter is the next range's inclusive lower bound."""

    splitters: tuple[str, ...]

    @classmethod
    def sampled(
        cls, df: DataFrame, key: Column, n_ranges: int | None = None
    ) -> KeyRanges:
        """Sample ``df`` to build up to ``n_ranges`` evenly sized ranges, defaulting to one per shuffle partition."""
        n_ranges = n_ranges or int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        fraction = min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(df.count(), 1))
        sample = df.sample(fraction=fraction, seed=0).select(
            F.substring(key, 1, _SPLITTER_LENGTH)
        )
        keys = sorted(row[0] for row in sample.collect())
        return cls(
            tuple(
                sorted(
                    {
                        keys[len(keys) * i // n_ranges]
                        for i in range(1, n_ranges)
                        if keys
                    }
                )
            )
        )

    def number_of(self, key: Column) -> Column:
        """Return the index of the range containing ``key``, using binary search."""
        splitters = F.from_json(F.lit(json.dumps(self.splitters)), "array<string>")
        steps = F.lit(
            [1 << bit for bit in range(len(self.splitters).bit_length(), -1, -1)]
        )

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.try_element_at(splitters, index + step) <= key, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    def partition(self, df: DataFrame, range_column: str) -> DataFrame:
        """Repartition ``df``, using the range index in ``range_column`` as the partition id."""
        return df.repartitionById(len(self.splitters) + 1, F.col(range_column))
