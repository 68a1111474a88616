"""Batch-mode producer: publishes each line of semicolon-delimited files to the log, with values unchanged."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from grantline.functions.csv import is_blank, split_cells
from grantline.functions.identity import deterministic_uuid
from grantline.operators import flat_files
from grantline.operators.evaluation import persisted, spread
from grantline.operators.joins import broadcast_if_small
from grantline.operators.messages import BATCH, encode
from grantline.schema import LONG, make_schema
from grantline.sources.batch_tables import BatchTable, MergeOnReadTable
from grantline.sources.csv_files import TruncatedFileError, read_lines
from grantline.sources.folders import Folder
from grantline.sources.landing import read_delivered_files
from grantline.sources.log import MessageLog
from grantline.sources.tables import create_small_df
from grantline.streaming.delivery import AVAILABLE_NOW_TRIGGER, StreamTrigger

logger = logging.getLogger(__name__)

_REJECTIONS_SCHEMA = make_schema(
    batch_id=LONG,
    **{field.name: field.dataType for field in flat_files.FILE_ERRORS_SCHEMA},
)


@dataclass(frozen=True)
class FilePublishReport:
    """The number of lines a run published and the validation errors of the files it rejected."""

    n_sent: int
    defects: DataFrame


class FileProducer:
    """Publishes each file in a ``flat_files`` stream once. A file with any validation error is rejected entirely.

    A redelivered file has a new ``file_id`` and is published again. Files are recorded in ``done`` after their
    messages are written, so a crash in between retries the same append under the same idempotency key.
    ``rejected`` stores the validation errors from all runs.
    """

    def __init__(self, log: MessageLog, state: Folder):
        self.log = log
        self.done = MergeOnReadTable(
            state / "done", make_schema(file_id=LONG), lambda file_ids_df: file_ids_df
        )
        self.rejected = BatchTable(state / "rejected", _REJECTIONS_SCHEMA)

    def run(
        self, files_df: DataFrame, delivery: StreamTrigger = AVAILABLE_NOW_TRIGGER
    ) -> FilePublishReport:
        """Run the query until it terminates and return a report on the newly processed files."""
        self.log.check_reachable()
        self.rejected.create()
        n_sent_by_batch: dict[int, int] = {}

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_files_df = self._not_done(batch_df)
            with persisted(
                flat_files.validate_files(spread(new_files_df))
            ) as validated_df:
                n_files, digest = self._record_defects(validated_df, batch_id)
                if not n_files:
                    return
                messages_df = _encode_file_messages(
                    flat_files.lines_as_json(validated_df), "record_no"
                )
                n_sent_by_batch[batch_id] = n_sent_by_batch.get(
                    batch_id, 0
                ) + self.log.append(f"files-{n_files}-{digest}", messages_df)
            logger.info(
                "%d new flat files: %d lines sent", n_files, n_sent_by_batch[batch_id]
            )
            self.done.append(new_files_df.select("file_id"), batch_id)

        delivery.start(files_df, publish_batch, self.done.checkpoint).awaitTermination()
        logger.info(
            "absent and rejected files are listed in %s", self.rejected.folder.path
        )
        errors_df = self.rejected.read().filter(
            F.col("batch_id") >= min(n_sent_by_batch, default=None)
        )
        return FilePublishReport(
            sum(n_sent_by_batch.values()), errors_df.drop("batch_id")
        )

    def _record_defects(
        self, validated_df: DataFrame, batch_id: int
    ) -> tuple[int, str | None]:
        """Append validation errors to ``rejected`` and return the file count and digest, computed in the same pass."""
        observation = Observation()
        digest = F.hex(F.bit_xor(F.xxhash64(*flat_files.FILE_METADATA_COLUMNS)))
        observed_df = validated_df.observe(
            observation, F.count("*").alias("n_files"), digest.alias("digest")
        )
        self.rejected.append(
            flat_files.defects(observed_df).withColumn(
                "batch_id", F.expr(f"{batch_id}L")
            ),
            batch_id,
        )
        return observation.get["n_files"], observation.get["digest"]

    def _not_done(self, files_df: DataFrame) -> DataFrame:
        """Filter out processed files. The checkpoint only tracks the table's data files, so a rewrite would replay them."""
        if not self.done.live_parts():
            return files_df
        processed_df = self.done.read().join(
            broadcast_if_small(files_df.select("file_id")), "file_id", "left_semi"
        )
        return (
            files_df
            if processed_df.isEmpty()
            else files_df.join(processed_df, "file_id", "left_anti")
        )


def publish_large_file(
    path: str, log: MessageLog, report_folder: Folder
) -> FilePublishReport:
    """Publish a file of any size directly from storage. Nothing is published if it has any validation error.

    The file is split and parsed in parallel, and each message carries its source ``line_no``. A file-based log
    deduplicates files by name and timestamp. Validation errors are also written to ``report_folder``.
    """
    log.check_reachable()
    spark = report_folder.spark
    file_metadata = (
        read_delivered_files(spark, path)
        .select(*flat_files.FILE_METADATA_COLUMNS)
        .first()
        if Folder(spark, path).is_file()
        else None
    )

    def reject(reason: str) -> FilePublishReport:
        rejection = {
            "file_id": file_metadata and file_metadata.file_id,
            "file_name": path,
            "defect": reason,
        }
        return FilePublishReport(
            0,
            report_folder.publish(
                create_small_df(spark, [rejection], flat_files.FILE_ERRORS_SCHEMA)
            ),
        )

    if not Folder(spark, path).is_file():
        return reject("absent")
    try:
        lines_df = read_lines(spark, path, flat_files.SEPARATOR, spread_out=True)
    except TruncatedFileError:
        return reject("broken")

    with persisted(lines_df) as cached_lines_df:
        # Filter after caching; otherwise each condition in the filter would recompute the line text.
        lines_df = cached_lines_df.filter(~is_blank(F.col("line_text")))
        cells = split_cells(F.col("line_text"), flat_files.SEPARATOR).alias("cells")
        header = lines_df.orderBy("line_no").limit(1).select("line_no", cells).first()
        if not header or not header.cells:
            return reject("broken" if header else "no_header")
        body_df = _with_file_metadata(
            lines_df.filter(F.col("line_no") > header.line_no), file_metadata
        )
        errors_df = report_folder.publish(
            flat_files.find_line_errors(body_df, header.cells)
        )
        if not errors_df.isEmpty():
            return FilePublishReport(0, errors_df)
        messages_df = _encode_file_messages(
            flat_files.body_as_json(body_df, header.cells), "line_no"
        )
        return FilePublishReport(
            log.append(f"file-{file_metadata.file_id}", messages_df), errors_df
        )


def _with_file_metadata(lines_df: DataFrame, file_metadata: Row) -> DataFrame:
    metadata_columns = {
        "file_id": F.lit(file_metadata.file_id).cast("bigint"),
        "file_name": F.lit(file_metadata.file_name),
        "received_at": F.lit(file_metadata.received_at.isoformat()).cast(
            "timestamp_ntz"
        ),
    }
    return lines_df.withColumns(metadata_columns)


def _encode_file_messages(lines_df: DataFrame, row_number_col: str) -> DataFrame:
    key = deterministic_uuid(*flat_files.FILE_METADATA_COLUMNS, row_number_col)
    timestamp = F.col("received_at")
    return encode(
        lines_df,
        value=F.col("json"),
        key=key,
        time=timestamp,
        source_type=BATCH,
        trace=("file_id", row_number_col),
    )
