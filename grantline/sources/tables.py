"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a Parquet file or a directory tree of them.

A file-based log can therefore be read as ``topic_messages``, and the consumer's output table as ``fundings``.
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grantline import schema
from grantline.sources.folders import Folder

TABLE_SCHEMAS = {
    "polls": schema.POLLS_SCHEMA,
    "snapshot_lines": schema.SNAPSHOT_LINES_SCHEMA,
    "flat_files": schema.FLAT_FILES_SCHEMA,
    "topic_messages": schema.MESSAGES_SCHEMA,
    "fundings": schema.FUNDINGS_SCHEMA,
    "funding_writes": schema.WRITES_SCHEMA,
}

# Cap the micro-batch size when processing a backlog, to bound the work reprocessed after a failure.
MAX_BATCH_BYTES = 64 * 2**30


def table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the location of an input table."""
    return Folder(spark, data_dir) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full input table with its predefined schema."""
    table = table_folder(spark, data_dir, name)
    return (
        spark.read.schema(TABLE_SCHEMAS[name])
        .options(**_file_listing_options(table))
        .parquet(table.path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, processing each existing and new file once."""
    table = table_folder(spark, data_dir, name)
    # The streaming file source only accepts a single file if its path is a glob pattern.
    path = re.sub(r"(\w)$", r"[\1]", table.path) if table.is_file() else table.path
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.options(
        **_file_listing_options(table), maxBytesPerTrigger=MAX_BATCH_BYTES
    ).parquet(path)


def _file_listing_options(table: Folder) -> dict[str, bool]:
    """Enable recursive file lookup unless the table is partitioned, since it disables partition discovery."""
    return {"recursiveFileLookup": not table.names("*=")}


def create_small_df(
    spark: SparkSession, rows: list[dict], df_schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(df_schema)), df_schema
    )
