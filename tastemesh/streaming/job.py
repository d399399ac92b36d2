"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tastemesh.sources.location import Location
from tastemesh.sources.scratch import materialize, scratch_scope
from tastemesh.sources.tables import literal_table


class StreamJob(ABC):
    """Applies each micro-batch of a stream to tables stored alongside the stream's checkpoint.

    Spark may replay the last batch after a restart, so `apply` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, location: Location) -> None:
        self.location = location
        self.spark = location.spark

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    def prepare(self, batch: DataFrame) -> DataFrame:
        """Apply row-level transformations that need the batch as read, before materialization."""
        return batch

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Update the stored tables with a micro-batch. A replayed batch has the same `label`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last applied batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every `interval`, such as '1 minute'. If None, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(
                lambda batch, batch_id: self._run_batch(batch, f"batch{batch_id}")
            )
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the `result`."""
        self.start(stream).awaitTermination()
        try:
            return self.result()
        except FileNotFoundError:
            # No data has arrived yet, so run an empty batch to create the tables.
            empty_batch = literal_table(
                self.spark, [], self.transform(stream).schema.toDDL()
            )
            self._run_batch(empty_batch, "start")
            return self.result()

    def append(self, name: str, rows: DataFrame, label: str) -> None:
        """Append a batch's rows to the directory `name`, unless that batch was already written."""
        (self.location / name / label).publish_once(
            lambda target: rows.write.parquet(target.path)
        )

    def appended(self, name: str) -> DataFrame:
        """Read all rows appended to the directory `name`."""
        output_dir = self.location / name
        if not output_dir.complete_children():
            raise FileNotFoundError(f"nothing has been added to {output_dir}")
        return self.spark.read.parquet(output_dir.path, recursiveFileLookup=True)

    def _run_batch(self, batch: DataFrame, label: str) -> None:
        # Materialize the batch so stateful operators run exactly once. Read it back in the job's
        # own session, because the stream's cloned session may have adaptive execution disabled.
        with scratch_scope(self.spark):
            self.apply(materialize(self.prepare(batch), "batch", self.spark), label)
