"""Apply each micro-batch of a stream to a table store exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from reelstitch.sources.store import Table, TableStore
from reelstitch.workspace import scratch_scope

BatchChanges = Callable[[DataFrame], Mapping[Table, DataFrame]]


def build_store_writer(
    stream_df: DataFrame,
    store: TableStore,
    compute_changes: BatchChanges,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that appends each micro-batch's changes to the store. No trigger is set.

    Changes to all tables are committed together with the batch ID. When Spark replays the last
    batch after a restart, it is applied only if it has not already been committed.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = store.position
        if last_committed_id is not None and batch_id <= last_committed_id:
            # Force evaluation: a stateful query saves its state only if the batch is computed.
            batch_df.write.format("noop").save(mode="append")
        else:
            with scratch_scope():
                store.commit(append=compute_changes(batch_df), position=batch_id)

    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/stream_checkpoint")
        .foreachBatch(commit_batch)
    )
