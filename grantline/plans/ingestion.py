"""Jobs that ingest the publisher's files through the message log into the stored table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.analytics.measures import n_projects, n_rows, sum_amounts
from grantline.functions.json import get_header
from grantline.functions.money import plain_sum
from grantline.operators import flat_files, messages, snapshots
from grantline.operators.evaluation import spread
from grantline.schema import FIELDS
from grantline.sources.catalog import CatalogTable
from grantline.sources.csv_export import export_table, read_export
from grantline.sources.folders import resolve_output_folder
from grantline.sources.log import FileLog
from grantline.sources.tables import read_table, stream_table
from grantline.streaming.consumer import (
    CONSUMED_SCHEMA,
    consume_log,
    consume_validated,
    load_flat_files,
)
from grantline.streaming.producer import INGEST_MODES, ingest, republish_table

logger = logging.getLogger(__name__)


def snapshot_poll_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each poll's records that are new since the saved snapshot; return one row per message."""
    output_folder = resolve_output_folder(spark, output_dir)
    log = FileLog(output_folder / "log")
    ingest(
        spark,
        data_dir,
        log.folder.path,
        (output_folder / "state").path,
        messages.REALTIME,
    )
    source_key_cols = [get_header(name, "bigint") for name in snapshots.LINE_KEY]
    return messages.decode_verbatim(log.read()).select(
        *source_key_cols, "source_type", *FIELDS
    )


def flat_file_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every line of the valid flat files verbatim; return one row per cell of each message."""
    output_folder = resolve_output_folder(spark, output_dir)
    log = FileLog(output_folder / "log")
    ingest(
        spark, data_dir, log.folder.path, (output_folder / "state").path, messages.BATCH
    )
    source_key_cols = [get_header(name, "bigint") for name in flat_files.RECORD_KEY]
    published_df = log.read().select(
        *source_key_cols, get_header("source_type"), "msg_value"
    )
    exploded_cells = F.explode(
        F.from_json(F.col("msg_value").cast("string"), "map<string, string>")
    )
    return published_df.select(
        *flat_files.RECORD_KEY, exploded_cells.alias("heading", "cell"), "source_type"
    )


def flat_file_clean_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream flat files of any layout into typed records, quarantining unparseable input."""
    return load_flat_files(
        stream_table(spark, data_dir, "flat_files"),
        resolve_output_folder(spark, output_dir),
    ).final()


def log_consume_to_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume the log into the stored table as one strictly typed row per message, each with a new uuid."""
    table = CatalogTable(resolve_output_folder(spark, output_dir), CONSUMED_SCHEMA)
    stored_df = consume_log(
        stream_table(spark, data_dir, "topic_messages"), table
    ).final()
    return stored_df.drop("msg_time", "source_type")


def log_consume_validated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume the log into a clean table, recovering numbers and codes and quarantining unparseable messages."""
    log_df = stream_table(spark, data_dir, "topic_messages")
    return (
        consume_validated(log_df, resolve_output_folder(spark, output_dir))
        .final()
        .drop("msg_time")
    )


def ingest_by_mode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest polls and flat files into one log, load it into the table, and aggregate by source type."""
    output_folder = resolve_output_folder(spark, output_dir)
    log = FileLog(output_folder / "log")
    for mode in INGEST_MODES:
        ingest(spark, data_dir, log.folder.path, (output_folder / "state").path, mode)
    # Flat-file messages encode numbers as strings, which strict typing would drop.
    stored_df = consume_log(
        log.stream(),
        CatalogTable(output_folder, CONSUMED_SCHEMA),
        decode=messages.decode_leniently,
    ).final()
    return stored_df.groupBy("source_type").agg(
        n_rows(),
        F.count_if(F.col("code_projet").isNull()).alias("n_without_project"),
        n_projects(),
        *sum_amounts("authorised", add=plain_sum),
    )


def snapshots_to_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline: publish new snapshot records to the log, load the table and export it as CSV."""
    output_folder = resolve_output_folder(spark, output_dir)
    log = FileLog(output_folder / "log")
    n_published = ingest(
        spark,
        data_dir,
        log.folder.path,
        (output_folder / "state").path,
        messages.REALTIME,
    )
    stored_df = consume_log(
        log.stream(),
        CatalogTable(output_folder, CONSUMED_SCHEMA),
        decode=messages.decode_verbatim,
    ).final()
    n_exported = export_table(stored_df, output_folder / "export")
    logger.info("%d records published, %d rows exported", n_published, n_exported)
    return read_export(output_folder / "export")


def table_republish_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish the stored table to a log; return each message's raw JSON and decoded record."""
    log = FileLog(resolve_output_folder(spark, output_dir) / "log")
    republish_table(spread(read_table(spark, data_dir, "fundings")), log)
    published_df = messages.decode_verbatim(log.read())
    return published_df.selectExpr(
        "string(msg_key) AS uuid", "string(msg_value) AS message", *FIELDS
    )
