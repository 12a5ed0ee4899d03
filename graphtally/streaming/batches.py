"""Exactly-once handling of micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from graphtally.runtime.scratch import scratch_scope
from graphtally.sources.commits import CommitFolder


def commit_batches(
    stream: DataFrame,
    output: str,
    final_commits: CommitFolder,
    handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Call ``handler(batch, step)`` for each micro-batch. The handler must pass ``step`` to all its writes.

    After a failure, Spark replays the batch with the same step and completed writes are skipped. A handler must
    therefore write a table only after every write that depends on that table's previous contents. ``final_commits``
    is the commit folder that the handler writes last.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        step = batch_id + 1
        if step == final_commits.last_step():
            # Stateful operators commit their state only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
        else:
            with scratch_scope(batch.sparkSession):
                handler(batch, step)

    return stream.writeStream.option(
        "checkpointLocation", f"{output}/checkpoint"
    ).foreachBatch(process_batch)
