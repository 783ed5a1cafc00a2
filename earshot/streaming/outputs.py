"""Helpers for building and running a job's streaming outputs."""

from collections.abc import Callable
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from earshot.session import cleanup_intermediates
from earshot.sources.files import WriteConflictError, path_exists
from earshot.sources.tables import Table
from earshot.sources.warehouse import Warehouse

POLL_SECONDS = 1

# Number of micro-batches between small-file compactions for foreachBatch outputs.
BATCHES_PER_MERGE = 60


class Output(NamedTuple):
    """A streaming query that is ready to start. ``name`` is also its checkpoint folder name."""

    name: str
    writer: DataStreamWriter
    every: str
    must_resume: bool = False


def build_append_output(table: Table, rows: DataFrame, trigger_interval: str) -> Output:
    """Build an output that appends each batch exactly once through Spark's Parquet sink."""
    return Output(
        table.spec.name,
        table.stream_writer(rows),
        trigger_interval,
        table.has_streamed(),
    )


def build_foreach_batch_output(
    name: str,
    rows: DataFrame,
    write_batch: Callable[[DataFrame], None],
    trigger_interval: str,
    tables_to_compact: list[Table],
    mode: str = "append",
) -> Output:
    """Build a ``foreachBatch`` output for custom writes. ``write_batch`` must tolerate replays.

    The small files it writes to ``tables_to_compact`` are compacted periodically.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cleanup_intermediates(batch.sparkSession):
            write_batch(batch)
        if (batch_id + 1) % BATCHES_PER_MERGE == 0:
            for table in tables_to_compact:
                # A write conflict with a maintenance job should not fail the stream.
                with suppress(WriteConflictError):
                    table.merge_recent_loads()

    return Output(
        name,
        rows.writeStream.foreachBatch(process_batch).outputMode(mode),
        trigger_interval,
    )


def run_outputs(
    warehouse: Warehouse, outputs: list[Output], checkpoint_dir: str | None, live: bool
) -> None:
    """Run the outputs concurrently until all terminate. If one fails, stop the rest and raise."""
    checkpoint_root = checkpoint_dir or f"{warehouse.root}/checkpoints"
    active_queries: list[StreamingQuery] = []
    try:
        for output in outputs:
            checkpoint = f"{checkpoint_root}/{output.name}"
            # With a new checkpoint, the sink would skip the first batches as already committed.
            if output.must_resume and not path_exists(warehouse.spark, checkpoint):
                raise FileNotFoundError(
                    f"{output.name} has streamed before: {checkpoint} is gone"
                )
            trigger = (
                {"processingTime": output.every} if live else {"availableNow": True}
            )
            active_queries.append(
                output.writer.trigger(**trigger).start(checkpointLocation=checkpoint)
            )
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
