"""Streaming job runner that writes each micro-batch to the warehouse exactly once.

A micro-batch's tables and batch ID are committed in one release. On restart, Spark replays the
last batch not marked complete in its checkpoint; if that ID is already published, it is skipped.

These jobs don't use watermarks, because they must never drop late rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linewright.sources.scratch import scratch_scope
from linewright.sources.warehouse import Release, Snapshot, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the handler that writes each micro-batch to a release.

    `apply` can read the batch ID from the release's notes, keyed by the job name.
    """

    name: str
    stream: DataFrame
    apply: Callable[[Release, DataFrame], object]
    output_mode: str = "append"

    def start(self, warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
        """Start or resume the job. With a trigger interval such as `"1 minute"` it keeps running."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                (warehouse.root / f"_checkpoints/{self.name}").path,
            )
            .foreachBatch(
                lambda rows, batch_id: self._release_once(warehouse, rows, batch_id)
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, warehouse: Warehouse) -> Snapshot:
        """Process all available input, then stop. If none has ever arrived, create empty tables."""
        self.start(warehouse).awaitTermination()
        if self.name not in warehouse.snapshot().notes:
            self._release(
                warehouse, warehouse.spark.createDataFrame([], self.stream.schema), -1
            )
        return warehouse.snapshot()

    def _release_once(
        self, warehouse: Warehouse, rows: DataFrame, batch_id: int
    ) -> None:
        if batch_id <= warehouse.snapshot().notes.get(self.name, -1):
            # Stateful operators commit their state only if the micro-batch is fully consumed.
            rows.write.format("noop").mode("append").save()
        else:
            self._release(warehouse, rows, batch_id)

    def _release(self, warehouse: Warehouse, rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark), warehouse.release() as release:
            release.notes[self.name] = batch_id
            self.apply(release, rows)
