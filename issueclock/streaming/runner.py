"""Run streaming queries with exactly-once table writes."""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from issueclock.session import cached, using_shuffle_partitions
from issueclock.sources.tables import Table

BatchWriter = Callable[[DataFrame, str], object]
Selection = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query with the given checkpoint location and trigger.

    Without ``interval`` it processes the available data and returns. With one, such as
    ``"30 seconds"``, it runs until stopped.

    ``state_partitions`` is fixed when an aggregation first uses its checkpoint. Every micro-batch
    commits all state partitions, so the default is one per core, not one per shuffle partition.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def run(
        self,
        stream_df: DataFrame,
        write_batch: BatchWriter,
        output_mode: str = "append",
    ) -> None:
        """Call ``write_batch`` with each micro-batch and its batch id.

        On restart, Spark replays the last batch with the same id, so a table can skip it.
        The id includes the checkpoint's query id, making it unique across streams.
        """
        sc = stream_df.sparkSession.sparkContext

        def write_with_batch_id(batch_df: DataFrame, epoch_id: int) -> None:
            write_batch(
                batch_df, f"{sc.getLocalProperty('sql.streaming.queryId')}-{epoch_id}"
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).trigger(**trigger)
        with self._sized_for_state(
            stream_df.sparkSession, has_state=output_mode != "append"
        ):
            query = writer.foreachBatch(write_with_batch_id).start(
                checkpointLocation=self.checkpoint
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def fan_out(self, stream_df: DataFrame, sinks: dict[Table, Selection]) -> None:
        """Cache each micro-batch, then apply each sink's transform and append to its table."""

        def write_batch(batch_df: DataFrame, batch_id: str) -> None:
            with cached(batch_df):
                for table, transform in sinks.items():
                    table.append(transform(batch_df), batch_id)

        self.run(stream_df, write_batch)

    def keep_current(self, aggregate_df: DataFrame, summary: Table) -> None:
        """Overwrite a small summary table with the complete aggregate after every micro-batch."""

        def write_batch(batch_df: DataFrame, batch_id: str) -> None:
            if summary.has_batch(batch_id):
                # Spark commits a replayed batch's state only if its rows are consumed.
                batch_df.write.save(format="noop", mode="append")
            else:
                summary.replace(batch_df, batch_id)

        self.run(aggregate_df, write_batch, "complete")

    def _sized_for_state(
        self, spark: SparkSession, has_state: bool
    ) -> AbstractContextManager:
        """Temporarily set a stateful query's partition count. Queries copy the config at start."""
        if not has_state:
            return nullcontext()
        num_partitions = self.state_partitions or spark.sparkContext.defaultParallelism
        return using_shuffle_partitions(spark, num_partitions)
