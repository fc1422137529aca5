"""Prevent Spark from evaluating an expensive expression more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    # Aggregating an empty array passes the initial value to ``func``. Unlike ``transform``, it doesn't copy the result.
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: func(acc))


def runs_of(items: Column) -> Column:
    """Split an array into chunks of roughly sqrt(n) items. It must be cheap to reference, such as a lambda argument.

    Spark copies the accumulator at every step of ``aggregate``, so a growing one is built per chunk and then merged.
    """
    count = F.array_size(items)
    chunk_size = F.sqrt(count).cast("int") + 64

    def slice_chunk(start: Column) -> Column:
        return F.slice(items, start, chunk_size)

    return F.transform(
        F.sequence(F.lit(1), F.greatest(count, F.lit(1)), chunk_size), slice_chunk
    )


def prefix_sums(numbers: Column) -> Column:
    """Return the exclusive prefix sums of an integer array, followed by its total."""

    def make_state(total: Column, sums_text: Column) -> Column:
        return F.struct(total.alias("total"), sums_text.alias("written"))

    def add_number(acc: Column, number: Column) -> Column:
        return make_state(
            acc["total"] + number,
            F.concat(acc["written"], F.lit(" "), acc["total"] + number),
        )

    def add_chunk(acc: Column, chunk: Column) -> Column:
        def merge_state(chunk_acc: Column) -> Column:
            return make_state(
                chunk_acc["total"], F.concat(acc["written"], chunk_acc["written"])
            )

        return F.aggregate(
            chunk, make_state(acc["total"], F.lit("")), add_number, merge_state
        )

    initial = make_state(F.lit(0).cast("long"), F.lit("0"))
    return F.split(
        F.aggregate(evaluate_once(numbers, runs_of), initial, add_chunk)["written"], " "
    ).cast("array<long>")


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown, which would evaluate it again at the scan."""
    return F.explode(F.array(value))
