"""Checkpointing, triggers and exactly-once writes shared by all streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reeltally.sources import files
from reeltally.sources.scratch import scratch_scope
from reeltally.sources.tables import Table
from reeltally.sources.warehouse import Warehouse


class StaleStreamError(RuntimeError):
    """Raised when a job's tables were built from source data that has since been replaced."""


@dataclass(eq=False)
class StreamJob:
    """A streaming DataFrame and a callback that writes each micro-batch under a label.

    On restart, Spark replays the unfinished batch with the same rows and label. Writes are
    idempotent because tables skip labels they have already committed. The checkpoint is stored in
    the warehouse because it must stay consistent with the tables in ``owns``. Both are valid only
    for the versions of ``sources`` they started from, which are encoded in the ``run`` name.
    """

    warehouse: Warehouse
    name: str
    stream: DataFrame
    store: Callable[[DataFrame, str], None]
    sources: Sequence[Table] = ()
    owns: Sequence[Table] = ()
    output_mode: str = "append"
    run: str = field(init=False)

    def __post_init__(self) -> None:
        self.run = ".".join(
            [self.name, *(f"v{table.version()}" for table in self.sources)]
        )

    def is_outdated(self) -> bool:
        """Return whether a source has been reset or restated since the job first ran."""
        checkpointed_runs = files.list_names(self.warehouse.spark, self._checkpoints())
        return bool(checkpointed_runs) and self.run not in checkpointed_runs

    def start_over(self) -> None:
        """If the job is outdated, clear its tables and reset it to reprocess all source data."""
        if self.is_outdated():
            for table in self.owns:
                table.clear()
            files.make_folder(self.warehouse.spark, f"{self._checkpoints()}/{self.run}")

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()

    def keep_running(self, interval: str = "1 minute") -> StreamingQuery:
        """Poll for new data at the given interval until the returned query is stopped."""
        return self._start(processingTime=interval)

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.warehouse.spark):
            self.store(batch_df, f"{self.run}-{batch_id}")

    def _checkpoints(self) -> str:
        return f"{self.warehouse.root}/checkpoints/{self.name}"

    def _start(self, **trigger_options) -> StreamingQuery:
        if self.is_outdated():
            raise StaleStreamError(
                f"the sources of {self.name} were replaced; start the job over"
            )
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._checkpoints()}/{self.run}")
            .foreachBatch(self._store_batch)
            .trigger(**trigger_options)
            .start()
        )
