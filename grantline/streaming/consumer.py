"""Streaming jobs that load tables from the message log, flat files and keyed writes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantline.functions.identity import deterministic_uuid, random_uuid
from grantline.operators import flat_files, messages, upsert
from grantline.operators.evaluation import persisted, spread
from grantline.schema import FIELD_TYPES, STRING, WRITES_SCHEMA, make_schema
from grantline.sources.batch_tables import BatchTable, MergeOnReadTable, StreamTable
from grantline.sources.folders import Folder
from grantline.streaming.delivery import (
    AVAILABLE_NOW_TRIGGER,
    StreamTrigger,
    LiveTable,
    skip_empty_batches,
)

CONSUMED_SCHEMA = make_schema(
    **messages.MESSAGE_METADATA_TYPES, uuid=STRING, **FIELD_TYPES
)
VALIDATED_SCHEMA = make_schema(**messages.MESSAGE_METADATA_TYPES, **FIELD_TYPES)


def repeatable_uuid() -> Column:
    """Derive a deterministic row key from the message key (or position, if null), for sinks that deduplicate by key."""
    position_uuid = deterministic_uuid("topic", *messages.POSITION_COLUMNS)
    return F.when(F.col("msg_key").isNull(), position_uuid).otherwise(
        deterministic_uuid("topic", "msg_key")
    )


def consume_log(
    log_df: DataFrame,
    table: StreamTable,
    *,
    decode: Callable[[DataFrame], DataFrame] = messages.decode_strictly,
    row_key: Callable[[], Column] = random_uuid,
    delivery: StreamTrigger = AVAILABLE_NOW_TRIGGER,
) -> LiveTable:
    """Append one ``CONSUMED_SCHEMA`` row per message to a table, exactly once across failures and restarts."""
    table.create()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            decode(spread(batch_df))
            .withColumn("uuid", row_key())
            .selectExpr(*CONSUMED_SCHEMA.names),
            batch_id,
        )

    return LiveTable(
        delivery.start(log_df, skip_empty_batches(write_batch), table.checkpoint),
        table.read,
    )


def consume_validated(
    log_df: DataFrame, folder: Folder, delivery: StreamTrigger = AVAILABLE_NOW_TRIGGER
) -> LiveTable:
    """Write parseable messages to ``records``, with numbers and codes restored, and the rest to ``quarantine``."""
    records_table = BatchTable(folder / "records", VALIDATED_SCHEMA)
    quarantine_table = BatchTable(folder / "quarantine", messages.QUARANTINE_SCHEMA)
    records_table.create()
    quarantine_table.create()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = messages.with_restored_codes(
            messages.decode_leniently(spread(batch_df))
        ).selectExpr(
            *VALIDATED_SCHEMA.names,
            "sent IS NOT NULL AS readable",
            "if(sent IS NULL, msg_value, NULL) AS msg_value",
        )
        with persisted(decoded_df):
            records_table.append(
                decoded_df.filter("readable").drop("readable", "msg_value"), batch_id
            )
            quarantine_df = messages.to_quarantine_records(
                decoded_df.filter("NOT readable"), messages.parse_failure_reason()
            )
            quarantine_table.append(quarantine_df, batch_id)

    return LiveTable(
        delivery.start(
            log_df, skip_empty_batches(write_batch), records_table.checkpoint
        ),
        records_table.read,
    )


def load_flat_files(
    files_df: DataFrame, folder: Folder, delivery: StreamTrigger = AVAILABLE_NOW_TRIGGER
) -> LiveTable:
    """Load incoming flat files into ``records``; rejected files and overlong lines go to ``quarantine``."""
    records_table = BatchTable(folder / "records", flat_files.FILE_RECORDS_SCHEMA)
    quarantine_table = BatchTable(folder / "quarantine", flat_files.FILE_ERRORS_SCHEMA)
    records_table.create()
    quarantine_table.create()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(flat_files.validate_files(spread(batch_df))) as validated_df:
            records_table.append(flat_files.parse_clean_records(validated_df), batch_id)
            quarantine_table.append(flat_files.defects(validated_df), batch_id)

    return LiveTable(
        delivery.start(
            files_df, skip_empty_batches(write_batch), records_table.checkpoint
        ),
        records_table.read,
    )


class KeyedTable(MergeOnReadTable):
    """A table that supports upserts by key. Nulls and late writes never overwrite existing or newer values, respectively."""

    def __init__(self, folder: Folder):
        super().__init__(folder / "cells", upsert.CELLS_SCHEMA, upsert.latest_cells)
        self.keyless_writes = BatchTable(folder / "keyless_writes", WRITES_SCHEMA)

    def create(self) -> None:
        super().create()
        self.keyless_writes.create()

    def append(self, df: DataFrame, batch_id: int) -> None:
        skip_empty_batches(self.keyless_writes.append)(
            upsert.find_null_key_writes(df), batch_id
        )
        super().append(upsert.to_cells(df), batch_id)

    def read(self) -> DataFrame:
        return upsert.extract_cell_values(super().read())


def upsert_writes(
    writes_df: DataFrame,
    table: KeyedTable,
    delivery: StreamTrigger = AVAILABLE_NOW_TRIGGER,
) -> LiveTable:
    """Upsert a stream of keyed writes. A batch that exhausts its retries fails the query rather than being dropped."""
    table.create()
    return LiveTable(
        delivery.start(writes_df, skip_empty_batches(table.append), table.checkpoint),
        table.read,
    )
