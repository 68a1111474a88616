"""Jobs that audit the message log and maintain streaming tables from it."""

from pyspark.sql import DataFrame, SparkSession

from grantline.operators import log_audit, log_recovery, messages
from grantline.operators.delivery_trace import trace_deliveries
from grantline.operators.evaluation import spread
from grantline.sources.folders import Folder, resolve_output_folder
from grantline.sources.tables import read_table, stream_table
from grantline.streaming import live_tables
from grantline.streaming.frequent_actors import track_frequent_actors


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "topic_messages"))


def log_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid messages with their log position, reason and raw value for inspection."""
    return resolve_output_folder(spark, output_dir).publish(
        messages.find_invalid_messages(_read_messages(spark, data_dir))
    )


def log_type_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that strict typing drops per numeric field, and how many are recoverable."""
    return log_audit.audit_type_losses(_read_messages(spark, data_dir))


def log_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON keys that producers send and flag those that the fixed schema ignores."""
    return log_audit.detect_key_drift(_read_messages(spark, data_dir))


def log_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each log partition for missing offsets, late messages and size."""
    return log_audit.audit_offsets(read_table(spark, data_dir, "topic_messages"))


def log_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the log with the stored table to find lost batches, missing revisions and duplicate loads."""
    return log_audit.reconcile_log_with_table(
        _read_messages(spark, data_dir), read_table(spark, data_dir, "fundings")
    )


def source_delivery_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each participation from polls and flat files through the log to the table to detect data loss."""
    polls_df, stored_df = (
        read_table(spark, data_dir, name) for name in ("polls", "fundings")
    )
    lines_df, files_df = (
        spread(read_table(spark, data_dir, name))
        for name in ("snapshot_lines", "flat_files")
    )
    return trace_deliveries(
        polls_df, lines_df, files_df, _read_messages(spark, data_dir), stored_df
    )


def log_field_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover and write the full records of messages with misspelled keys, whose values the consumer ignores."""
    return resolve_output_folder(spark, output_dir).publish(
        log_recovery.recover_misnamed_fields(_read_messages(spark, data_dir))
    )


def table_backfill_from_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rows missing from the stored table due to lost batches, ready to be appended."""
    missing_df = log_recovery.find_missing_records(
        _read_messages(spark, data_dir), read_table(spark, data_dir, "fundings")
    )
    return resolve_output_folder(spark, output_dir).publish(missing_df)


def _open_stream_and_output(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, Folder]:
    return stream_table(spark, data_dir, "topic_messages"), resolve_output_folder(
        spark, output_dir
    )


def stream_region_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running totals per region and theme."""
    return live_tables.track_region_totals(
        *_open_stream_and_output(spark, data_dir, output_dir)
    ).final()


def stream_ingest_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track message volume and unparseable values per source in ten-second windows."""
    return live_tables.track_ingest_rate(
        *_open_stream_and_output(spark, data_dir, output_dir)
    ).final()


def stream_publish_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group messages into bursts to reconstruct the producers' publish calls."""
    return live_tables.track_publish_bursts(
        *_open_stream_and_output(spark, data_dir, output_dir)
    ).final()


def stream_drop_resends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate messages by value, regardless of how late a duplicate arrives."""
    return live_tables.deduplicate_messages(
        *_open_stream_and_output(spark, data_dir, output_dir)
    ).final()


def stream_latest_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest record per project and actor from a log containing revisions and duplicates."""
    return live_tables.track_latest_records(
        *_open_stream_and_output(spark, data_dir, output_dir)
    ).final()


def stream_amount_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit a row whenever the authorised amount for a project and actor changes in the log."""
    return live_tables.track_amount_revisions(
        *_open_stream_and_output(spark, data_dir, output_dir)
    ).final()


def stream_new_projects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit the projects that appear in the log but are not yet in the stored table."""
    log_df, output_folder = _open_stream_and_output(spark, data_dir, output_dir)
    return live_tables.track_new_projects(
        log_df, read_table(spark, data_dir, "fundings"), output_folder
    ).final()


def approx_frequent_actors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the most frequent actors in the log, using state that does not grow with actor cardinality."""
    return track_frequent_actors(
        *_open_stream_and_output(spark, data_dir, output_dir)
    ).final()
