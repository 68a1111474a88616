"""Incremental CSV export that writes only the rows changed by each batch of upserts."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantline.operators.evaluation import spread
from grantline.operators.upsert import changes_by_batch
from grantline.schema import FIELD_TYPES, LONG, FUNDINGS_SCHEMA, STRING, make_schema
from grantline.sources.csv_export import as_exported, read_csv, write_csv
from grantline.sources.folders import Folder

logger = logging.getLogger(__name__)

_CHANGES_SCHEMA = make_schema(batch_id=LONG, uuid=STRING, change=STRING, **FIELD_TYPES)
_COUNTS_SCHEMA = make_schema(batch_id=LONG, n_rows=LONG)
_INCREMENT_DIR_PREFIX = "up_to_batch="


class ChangeExport:
    """An initial snapshot in ``full``, plus the rows changed by batch b in ``changes/up_to_batch=<n>/batch_id=<b>``.

    Applying the latest change for each uuid to the snapshot is equivalent to a full export of the merged table.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._changes = folder / "changes"

    def update(self, base_df: DataFrame, upserts_df: DataFrame) -> DataFrame:
        """Export any new batches and return ``n_rows`` for each. Existing files are never modified.

        ``upserts_df`` must contain every write since the ``base_df`` snapshot, with no partial batches.
        """
        if not (self.folder / "full").exists():
            with self.folder.commit("full") as staging:
                logger.info(
                    "first export: %d rows",
                    write_csv(spread(base_df.select(*FUNDINGS_SCHEMA.names)), staging),
                )
        self._changes.create()
        last_exported_id = self._changes.highest(_INCREMENT_DIR_PREFIX)
        is_new = (
            F.lit(True)
            if last_exported_id is None
            else F.col("batch_id") > last_exported_id
        )
        new_batches_df = (
            upserts_df.filter(is_new)
            .select("batch_id")
            .distinct()
            .withColumn("n_rows", F.lit(0).cast(LONG))
        )
        max_batch_id = new_batches_df.agg(F.max("batch_id")).first()[0]
        if max_batch_id is None:
            return new_batches_df

        with self._changes.commit(f"{_INCREMENT_DIR_PREFIX}{max_batch_id}") as staging:
            changes_df = changes_by_batch(base_df, upserts_df, as_exported).filter(
                is_new
            )
            n_rows = write_csv(
                changes_df.hint("rebalance", "batch_id"), staging, "batch_id"
            )
            written_df = (
                read_csv(staging, _CHANGES_SCHEMA)
                .selectExpr("batch_id", "1L AS n_rows")
                .unionAll(new_batches_df)
            )
            (staging / "_counts").write(
                written_df.groupBy("batch_id").agg(F.sum("n_rows").alias("n_rows"))
            )
        counts_dir = (
            self._changes / f"{_INCREMENT_DIR_PREFIX}{max_batch_id}" / "_counts"
        )
        logger.info(
            "%d changed rows exported; their number for each batch is in %s",
            n_rows,
            counts_dir.path,
        )
        return (counts_dir / "*.parquet").read(_COUNTS_SCHEMA)

    def full(self) -> DataFrame:
        """Read the initial snapshot."""
        return read_csv(self.folder / "full")

    def changes(self) -> DataFrame:
        """Read all exported changes: ``batch_id``, ``uuid``, the ``change`` type and the updated record."""
        return (
            read_csv(self._changes, _CHANGES_SCHEMA)
            .fillna({"uuid": ""})
            .select(*_CHANGES_SCHEMA.names)
        )
