"""Write a stream to a warehouse with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hirelake.sources.scratch import scratch_scope
from hirelake.sources.tables import literal_table
from hirelake.sources.warehouse import Snapshot, Transaction, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: input ``rows``, a micro-batch handler ``apply`` and a ``result`` reader.

    Each batch's writes are committed with its batch ID, so a batch replayed after a restart is
    skipped. The checkpoint is stored inside the warehouse to keep it with the data.
    Use a separate warehouse for each job, since a warehouse supports one writer at a time.
    """

    name: str
    rows: DataFrame
    apply: Callable[[Transaction, DataFrame], None]
    result: Callable[[Snapshot], DataFrame]

    def start(
        self, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query with a trigger ``interval``, or ``availableNow`` if None."""
        last_batch_key = f"last_batch_of_{self.name}"

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            txn = warehouse.draft()
            if txn.notes.get(last_batch_key, -1) >= batch_id:
                # Stateful operators commit their state only when their output is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            with scratch_scope(warehouse.spark):
                self.apply(txn, batch_df)
            txn.notes[last_batch_key] = batch_id
            warehouse.publish(txn)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", f"{warehouse.folder}/checkpoints/{self.name}")
            .trigger(**trigger)
            .foreachBatch(commit_batch)
            .start()
        )

    def catch_up(self, warehouse: Warehouse) -> DataFrame:
        """Process all input that has arrived since the last run and return the current result."""
        self.start(warehouse).awaitTermination()
        txn = warehouse.draft()
        if f"last_batch_of_{self.name}" not in txn.notes:
            self.apply(txn, literal_table(warehouse.spark, [], self.rows.schema))
        return self.result(txn)


def repartition_across_cores(batch_df: DataFrame) -> DataFrame:
    """Repartition a batch with few partitions across all cores before expensive per-row work."""
    num_cores = batch_df.sparkSession.sparkContext.defaultParallelism
    return (
        batch_df.repartition(num_cores)
        if 2 * batch_df.rdd.getNumPartitions() <= num_cores
        else batch_df
    )
