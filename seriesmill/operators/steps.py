"""Define a transformation as a sequence of column expressions, each of which may reference earlier ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.evaluation import with_pushdown_barrier

ColumnSteps = Iterator[dict[str, Column]]


def column_steps(define: Callable[[], ColumnSteps]) -> Callable[[DataFrame], DataFrame]:
    """Turn a generator of ``withColumns`` arguments into a function that applies them to a DataFrame in order.

    Columns with a leading underscore are temporary and are dropped at the end. Output columns go behind a predicate
    pushdown barrier: pushing a filter through the steps would inline each into the next and blow up the expression
    size. Building a parser takes thousands of JVM calls, so the expressions are cached per Spark context.
    """

    @lru_cache(maxsize=1)
    def build_steps(spark_context: SparkContext) -> list[dict[str, Column]]:
        steps = list(define())
        output_cols = [
            name for step in steps for name in step if not name.startswith("_")
        ]
        guarded_outputs = {
            name: F.when(F.col("_fence"), F.col(name)) for name in output_cols
        }
        return [*steps, {"_fence": with_pushdown_barrier(F.lit(True))}, guarded_outputs]

    @wraps(define)
    def transform(df: DataFrame) -> DataFrame:
        steps = build_steps(df.sparkSession.sparkContext)
        temp_cols = [name for step in steps for name in step if name.startswith("_")]
        return reduce(lambda acc, step: acc.withColumns(step), steps, df).drop(
            *temp_cols
        )

    return transform
