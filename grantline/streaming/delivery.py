"""Streaming query execution: triggers, checkpoints and write retries."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from grantline.sources.folders import Folder

logger = logging.getLogger(__name__)

BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamTrigger:
    """Trigger and retry settings. A query runs until stopped if ``interval`` is set, and uses ``availableNow`` otherwise."""

    interval: str | None = None
    attempts: int = 3
    pause_seconds: float = 5.0

    def __post_init__(self):
        if self.attempts < 1:
            raise ValueError("a micro-batch needs at least one attempt")

    def start(
        self,
        df: DataFrame,
        write_batch: BatchWriter,
        checkpoint: Folder,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``write_batch``, which must be idempotent."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode(mode)
            .foreachBatch(
                lambda batch_df, batch_id: self.attempt(write_batch, batch_df, batch_id)
            )
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )

    def attempt(
        self, write_batch: BatchWriter, batch_df: DataFrame, batch_id: int
    ) -> None:
        """Write a batch with retries. If the last attempt fails, the query stops and a restart replays the batch."""
        for attempt in range(1, self.attempts):
            try:
                return write_batch(batch_df, batch_id)
            except Exception as error:
                logger.warning(
                    "batch %d failed, attempt %d of %d: %s",
                    batch_id,
                    attempt,
                    self.attempts,
                    error,
                )
                time.sleep(self.pause_seconds)
        return write_batch(batch_df, batch_id)


AVAILABLE_NOW_TRIGGER = StreamTrigger()
SERVICE_TRIGGER = StreamTrigger(interval="10 seconds")


def skip_empty_batches(write_batch: BatchWriter) -> BatchWriter:
    """Wrap a writer to skip empty micro-batches. Stateless queries only: the check would update state twice."""

    def write_if_not_empty(batch_df: DataFrame, batch_id: int) -> None:
        # ``take`` stops at the first non-empty split, whereas ``isEmpty`` starts reading every split.
        if batch_df.select().take(1):
            write_batch(batch_df, batch_id)

    return write_if_not_empty


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and the table it maintains; ``read()`` returns the table's current contents."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()
