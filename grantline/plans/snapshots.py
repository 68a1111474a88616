"""Jobs that parse, validate and diff the polled snapshots."""

from pyspark.sql import DataFrame, SparkSession

from grantline.operators import (
    csv_records,
    flat_files,
    history,
    snapshot_diffs,
    snapshots,
)
from grantline.operators.evaluation import spread
from grantline.schema import FIELDS
from grantline.sources.folders import resolve_output_folder
from grantline.sources.tables import read_table


def _read_polls_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "polls"), spread(
        read_table(spark, data_dir, "snapshot_lines")
    )


def csv_snapshot_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each snapshot using its own header and write one typed table, partitioned by poll."""
    return resolve_output_folder(spark, output_dir).publish(
        snapshots.read_records(*_read_polls_and_lines(spark, data_dir)), "poll_id"
    )


def csv_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the snapshot lines that the reader skips or pads, to prevent silent data loss."""
    return resolve_output_folder(spark, output_dir).publish(
        snapshots.find_bad_lines(*_read_polls_and_lines(spark, data_dir))
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each type per snapshot column and report the column's inferred type."""
    return snapshots.infer_column_types(*_read_polls_and_lines(spark, data_dir))


def heading_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise snapshot and flat-file headers to column names, flagging unknown names and collisions."""
    polls_df = snapshots.get_successful_polls(read_table(spark, data_dir, "polls"))
    files_df = flat_files.parse_file_headers(read_table(spark, data_dir, "flat_files"))
    headers_df = polls_df.selectExpr(
        "'poll' AS source", "poll_id AS source_id", "headings"
    ).unionByName(
        files_df.selectExpr("'file' AS source", "file_id AS source_id", "headings")
    )
    return csv_records.describe_headers(headers_df)


def snapshot_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fields that are dropped, re-added, reordered or emptied between consecutive snapshots."""
    return snapshots.detect_schema_drift(*_read_polls_and_lines(spark, data_dir))


def stable_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a content fingerprint and a deterministic key for each snapshot record."""
    return snapshots.generate_record_keys(*_read_polls_and_lines(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the records in the latest snapshot that are absent from the previous one."""
    return snapshot_diffs.diff_latest_snapshot(*_read_polls_and_lines(spark, data_dir))


def publish_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metrics per poll: lines fetched, records parsed and published, and the resulting saved snapshot."""
    return snapshot_diffs.compute_poll_metrics(*_read_polls_and_lines(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of added, changed and removed participations from the full snapshots."""
    return history.build_change_feed(
        history.build_participation_history(*_read_polls_and_lines(spark, data_dir))
    )


def snapshot_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each participation with its validity period (SCD Type 2)."""
    return resolve_output_folder(spark, output_dir).publish(
        history.build_participation_history(*_read_polls_and_lines(spark, data_dir))
    )


def snapshot_merge_into_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest snapshot into a copy of the stored table and write the result."""
    merged_df = history.merge_latest_snapshot(
        *_read_polls_and_lines(spark, data_dir), read_table(spark, data_dir, "fundings")
    )
    published_df = resolve_output_folder(spark, output_dir).publish(merged_df)
    return published_df.selectExpr(
        "if(outcome = 'inserted', NULL, uuid) AS old_uuid", "outcome", *FIELDS
    )
