"""Parquet tables used as streaming sinks, with one directory per micro-batch."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from grantline.sources.folders import Folder, Manifest

_BATCH_DIR_PREFIX = "batches-"


class StreamTable(Protocol):
    """Interface for a table that a streaming query writes to."""

    checkpoint: Folder

    def create(self) -> None:
        """Create an empty table if it does not exist."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent: replaying a batch must not duplicate its rows."""

    def read(self) -> DataFrame:
        """Return the current contents of the table."""


class BatchTable:
    """An append-only table that writes each micro-batch exactly once, even if it is replayed.

    Batch IDs are only meaningful for the checkpoint that issued them, so the stream's
    checkpoint is stored inside the table directory.
    """

    def __init__(self, folder: Folder, schema: StructType):
        self.folder = folder
        self.schema = schema
        self.checkpoint = folder / "_checkpoint"

    def create(self) -> None:
        self.folder.create()

    def append(self, df: DataFrame, batch_id: int) -> None:
        if not self._write_once(df, batch_id, batch_id):
            # A stateful query only commits its state when the batch is evaluated, so evaluate replayed batches too.
            df.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        reader = self.folder.spark.read.schema(self.schema)
        return reader.option("recursiveFileLookup", True).parquet(self.folder.path)

    def _part(self, first_id: int, last_id: int) -> Folder:
        return self.folder / f"{_BATCH_DIR_PREFIX}{first_id}-{last_id}"

    def _write_once(self, df: DataFrame, first_id: int, last_id: int) -> bool:
        """Write the part for a range of batch IDs unless it exists. Return whether it was written."""
        if self._part(first_id, last_id).exists():
            return False
        with self.folder.commit(f"{_BATCH_DIR_PREFIX}{first_id}-{last_id}") as staging:
            staging.write(df)
        return True


class MergeOnReadTable(BatchTable):
    """A keyed table that merges micro-batches at read time, so write cost depends only on batch size.

    ``merge`` aggregates to one row per key and preserves the schema. Like sum or max, it must give
    the same result regardless of which rows have already been merged.

    Compaction is tiered: every ``fan_in`` batches are compacted into one part, every ``fan_in`` of those into
    a larger one, and so on. Readers open few parts, and write amplification is logarithmic. A manifest tracks
    the live parts, which avoids listing the directory.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        fan_in: int = 16,
    ):
        super().__init__(folder, schema)
        self.merge = merge
        self.fan_in = fan_in
        self._manifest = Manifest(folder / "_manifest")

    def append(self, df: DataFrame, batch_id: int) -> None:
        super().append(self.merge(df), batch_id)
        parts = self.live_parts()
        if parts and parts[-1][1] >= batch_id:
            return
        n_batches = 1
        while (batch_id + 1) % (n_batches * self.fan_in) == 0:
            n_batches *= self.fan_in
        first_id = batch_id + 1 - n_batches
        older_parts = [part for part in parts if part[0] < first_id]
        if n_batches > 1:
            self._write_once(
                self._merged([*parts[len(older_parts) :], (batch_id, batch_id)]),
                first_id,
                batch_id,
            )
        self._manifest.write([*older_parts, (first_id, batch_id)])

    def read(self) -> DataFrame:
        return self._merged(self.live_parts())

    def live_parts(self) -> list[tuple[int, int]]:
        """Return the first and last batch ID of each live part. All other parts have been compacted into these."""
        return list(map(tuple, self._manifest.read([])))

    def _merged(self, parts: list[tuple[int, int]]) -> DataFrame:
        df = self.folder.spark.read.schema(self.schema).parquet(
            *[self._part(*part).path for part in parts]
        )
        return self.merge(df) if len(parts) > 1 else df
