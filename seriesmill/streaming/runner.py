"""Write streams to versioned tables, committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from seriesmill.operators.keyed import union_by_name
from seriesmill.sources.schemas import Table
from seriesmill.sources.scratch import materialize
from seriesmill.sources.versioned import Changes, VersionedTables

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # All state stores on an executor share one memory budget and keep the remaining state on local disk.
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
}


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process the files that have arrived since the checkpoint, then stop; a scheduler starts the next run."""
    writer.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()


def commit_batches(
    stream: DataFrame,
    tables: VersionedTables,
    stream_name: str,
    build_changes: Callable[[DataFrame], Changes],
    output_mode: str = "append",
) -> None:
    """Run the stream and commit the result of ``build_changes`` for each micro-batch.

    The checkpoint is stored with the tables to keep batch ids and commits in sync. After a restart Spark may replay the
    last batch; if it is already committed, it isn't applied again. Once the stream finishes, the tables that were
    merged into are compacted where worthwhile.
    """
    merged_tables: set[Table] = set()

    def process_batch(batch: DataFrame) -> Changes:
        changes = build_changes(batch)
        merged_tables.update(changes.merge)
        return changes

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        run_id = f"{stream_name}-batch-{batch_id}"
        if tables.has_applied(run_id):
            # Consume the replayed batch anyway: Spark only updates streaming state when the batch is read.
            batch.write.format("noop").mode("append").save()
        else:
            tables.apply_once(run_id, lambda: process_batch(batch))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    run_available_now(writer, f"{tables.location}/checkpoints/{stream_name}")
    if merged_tables:
        tables.maintain(*merged_tables)


def repartition_batch(batch: DataFrame) -> DataFrame:
    """Repartition a batch that has fewer partitions than cores, to parallelize expensive parsing."""
    parallelism = batch.sparkSession.sparkContext.defaultParallelism
    return (
        batch.repartition(parallelism)
        if batch.rdd.getNumPartitions() < parallelism
        else batch
    )


def read_rows_for_series(
    batch: DataFrame, tables: VersionedTables, table: Table
) -> DataFrame:
    """Read the rows of ``table`` for the series in ``batch``. For a small batch, other rows aren't shuffled."""
    return tables.read(table).join(
        batch.select("series_id").distinct(), "series_id", "left_semi"
    )


def union_with_existing_rows(
    new_rows: DataFrame, tables: VersionedTables, table: Table
) -> DataFrame:
    """Union ``new_rows`` with the existing rows of ``table`` that have the same keys."""
    new_rows = materialize(new_rows, table.name)
    return union_by_name(
        new_rows, tables.read(table).join(new_rows, list(table.key), "left_semi")
    )


def with_state_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Clone the session with ``num_partitions`` streaming state partitions, each of which writes a file per batch."""
    return _clone_session(spark, {"spark.sql.shuffle.partitions": str(num_partitions)})


def with_rocksdb_state(spark: SparkSession) -> SparkSession:
    """Clone the session with the RocksDB state store and changelog checkpointing enabled.

    A stream that was started with another state store provider keeps the one recorded in its checkpoint.
    """
    return _clone_session(spark, _ROCKSDB_STATE_SETTINGS)


def _clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if session.conf.get(name, None) != value:
            # Spark rejects changes to application-wide settings, which the new session already shares.
            with suppress(AnalysisException):
                session.conf.set(name, value)
    return session
