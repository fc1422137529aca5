"""Derive new columns from a single column on the executors, processing Arrow batches in bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from seriesmill.llm.arrays import SLICE_SIZE, slices
from seriesmill.llm.frames import quoted_col
from seriesmill.operators.keyed import repartition_if_small


def map_column(
    df: DataFrame,
    column_name: str,
    input_expr: Column,
    transform: Callable[[pa.Array], Sequence[pa.Array]],
    output_ddl: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Replace ``column_name`` with the ``output_ddl`` columns, computed by applying ``transform`` to ``input_expr``.

    Other columns pass through unchanged, unless a new column of the same name replaces them.
    """
    new_fields = StructType.fromDDL(output_ddl)
    replaced_names = {name.lower() for name in (column_name, *new_fields.names)}
    passthrough_fields = [
        field for field in df.schema if field.name.lower() not in replaced_names
    ]
    schema = StructType([*passthrough_fields, *new_fields])

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0, slice_size):
            yield pa.record_batch(
                [*batch.columns[1:], *transform(batch.column(0))], names=schema.names
            )

    inputs = [input_expr, *[quoted_col(field.name) for field in passthrough_fields]]
    return repartition_if_small(
        df.select(*[column.alias(f"c{n}") for n, column in enumerate(inputs)])
    ).mapInArrow(map_batches, schema)
