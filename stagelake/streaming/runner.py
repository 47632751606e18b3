"""Write a stream to a table, applying every micro-batch exactly once.

All streaming jobs return their running query. Without an ``interval`` it processes the available data
and stops, which suits scheduled runs; with one, such as ``"1 minute"``, it keeps running. No job sets
a watermark, because rows may arrive weeks late and must still be included.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stagelake.sources.stage import FILE_STREAM_OPTIONS
from stagelake.sources.storage import literal_glob
from stagelake.tables.database import Table, TableState


def stream_folder(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Stream the rows of Parquet files as they arrive in a folder or its subfolders."""
    reader = spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS)
    return reader.parquet(literal_glob(location))


def start(
    writer: DataStreamWriter, checkpoint_location: str, interval: str | None
) -> StreamingQuery:
    """Start a query that resumes from its checkpoint."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
        .start()
    )


def stream_into(
    table: Table,
    stream_df: DataFrame,
    apply_batch: Callable[[TableState, DataFrame], TableState],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Stream into a declared table; ``apply_batch`` writes a batch and returns the table's next state.

    The batch ID is committed with that state, so a batch that Spark replays after a restart is
    detected. The table also stores its checkpoint location, so truncating it resets the stream.
    """
    initial_state = table.state()
    if "checkpoint" not in initial_state.progress:
        state_with_checkpoint = initial_state.with_progress(
            {"checkpoint": table.new_folder(), "batch_id": -1}
        )
        table.commit(
            f"create stream on {table.name}", initial_state, state_with_checkpoint
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_state = table.state()
        expected_batch_id = current_state.progress["batch_id"] + 1
        if batch_id > expected_batch_id:
            raise RuntimeError(
                f"{table.name} was set back behind its stream; truncate it to reload"
            )
        if batch_id < expected_batch_id:
            # This batch is already committed, but a stateful query must still run it to update its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        new_state = apply_batch(current_state, batch_df).with_progress(
            {"batch_id": batch_id}
        )
        table.commit(
            f"stream batch {batch_id} into {table.name}", current_state, new_state
        )

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return start(writer, table.state().progress["checkpoint"], interval)
