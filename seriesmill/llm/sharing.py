"""Broadcast instances of this package's classes to executors that don't have the package installed."""

from __future__ import annotations

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class _PickledByValue:
    """A wrapper for an object pickled together with its code. Unpickling it returns the original object."""

    contents: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.contents,)


def broadcast_with_code[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast ``value`` with its code. Each Python worker deserializes it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(value)))
