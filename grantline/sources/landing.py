"""Ingestion of the publisher's CSV files into the input tables that the producers read."""

import datetime
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from grantline.functions.dates import to_utc_ntz
from grantline.schema import POLLS_SCHEMA
from grantline.sources.counting import write_and_count
from grantline.sources.csv_files import TruncatedFileError, read_lines
from grantline.sources.folders import Folder
from grantline.sources.tables import read_table, create_small_df, table_folder

logger = logging.getLogger(__name__)


def land_snapshot(
    spark: SparkSession, path: str, data_dir: str, http_status: int | None = 200
) -> int:
    """Ingest a downloaded CSV snapshot (a file or a directory of parts) as a new poll and return its poll_id.

    A download that is missing or truncated inside a quoted field is recorded as a failed poll. The poll row is
    committed last, so producers never see a poll with incomplete lines.
    """
    polls_dir, lines_dir = (
        table_folder(spark, data_dir, name) for name in ("polls", "snapshot_lines")
    )
    lines_dir.create()
    now = datetime.datetime.now(datetime.UTC)
    poll = {
        "poll_id": int(now.timestamp() * 1_000),
        "fetched_at": now.replace(tzinfo=None),
    }
    try:
        if not Folder(spark, path).exists():
            raise FileNotFoundError(f"{path} does not exist")
        lines_df = read_lines(spark, path)
    except (FileNotFoundError, TruncatedFileError) as error:
        logger.warning("poll %d failed: %s", poll["poll_id"], error)
    else:
        with lines_dir.commit(f"poll_id={poll['poll_id']}") as staging:
            poll |= {
                "http_status": http_status,
                "header_line": _write_data_lines(lines_df, staging),
            }
    with polls_dir.commit(f"poll-{poll['poll_id']}") as staging:
        staging.write(create_small_df(spark, [poll], POLLS_SCHEMA))
    return poll["poll_id"]


def _write_data_lines(lines_df: DataFrame, folder: Folder) -> str | None:
    """Write the data lines and return the header shared by all part files, or None if they are empty."""
    header = F.when(F.col("is_header"), F.col("line_text"))
    observation = Observation()
    observed_df = lines_df.observe(
        observation, F.min(header).alias("one"), F.max(header).alias("other")
    )
    folder.write(observed_df.filter("NOT is_header").drop("is_header"))
    if observation.get["one"] != observation.get["other"]:
        raise ValueError(
            f"the parts of a snapshot must have the same header, not {observation.get}"
        )
    return observation.get["one"]


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Load the files at a path as ``flat_files`` rows. File contents are only read if ``file_text`` is used."""
    return spark.read.load(path, format="binaryFile").select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.col("path").alias("file_name"),
        to_utc_ntz(F.col("modificationTime")).alias("received_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("file_text"),
    )


def land_flat_files(spark: SparkSession, path: str, data_dir: str) -> int:
    """Append new files at a path to ``flat_files``, deduplicating by name and modification time. Return the count.

    Each file becomes a single value that must fit in task memory. Use ``publish_large_file`` for files of any size.
    """
    table_dir = table_folder(spark, data_dir, "flat_files")
    table_dir.create()
    existing_df = read_table(spark, data_dir, "flat_files")
    new_files_df = read_delivered_files(spark, path).join(
        existing_df, ["file_name", "received_at"], "left_anti"
    )
    with table_dir.commit(
        f"delivery-{(table_dir.highest('delivery-') or 0) + 1}"
    ) as staging:
        return write_and_count(new_files_df, staging.write)
