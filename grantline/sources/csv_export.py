"""CSV exports of the fundings table for reporting tools, written and read in parallel."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from grantline.schema import DOUBLE, FUNDINGS_SCHEMA, STRING
from grantline.sources.counting import write_and_count
from grantline.sources.folders import MultipartFile, Folder

logger = logging.getLogger(__name__)

# RFC 4180 quoting. A fixed line separator and no whitespace trimming let strings round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # Defaults to NUL, which would make the reader drop NUL characters that are adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so limit their size.
_ROWS_PER_FILE = 500_000


def write_csv(
    df: DataFrame,
    folder: Folder,
    *partition_by: str,
    single_file: bool = False,
    separator: str = ",",
) -> int:
    """Write the DataFrame as CSV files with a header and return the row count.

    Nulls, NaN and empty strings are written as empty fields. ``single_file`` is for tools that can only open one
    file: part files are written in parallel and then concatenated. It falls back to a single write task if the
    file system does not support concatenation or ``partition_by`` is given.
    """
    output_df = df.selectExpr(*map(_nan_to_null, df.schema))
    options = {
        **_CSV_OPTIONS,
        "emptyValue": "",
        "maxRecordsPerFile": 0 if single_file else _ROWS_PER_FILE,
    }
    if (
        single_file
        and not partition_by
        and (multipart := MultipartFile(folder)).can_join()
    ):
        return _write_single_file(output_df, multipart, options | {"sep": separator})
    return write_and_count(
        output_df.coalesce(1) if single_file else output_df,
        lambda observed_df: observed_df.write.options(**options)
        .partitionBy(*partition_by)
        .csv(folder.path, sep=separator),
    )


def _write_single_file(df: DataFrame, multipart: MultipartFile, options: dict) -> int:
    """Write the header and the data as separate part files, concatenate them, and return the row count."""

    def append_parts(part_df: DataFrame, header: bool = False) -> None:
        part_df.write.options(**options).csv(
            multipart.folder.path, mode="append", header=header
        )

    with multipart:
        append_parts(df.limit(0), header=True)
        [header_part] = multipart.names()
        n_rows = write_and_count(df, append_parts)
        multipart.join(
            [header_part, *(name for name in multipart.names() if name != header_part)]
        )
    return n_rows


def _nan_to_null(column: StructField) -> str:
    name = f"`{column.name}`"
    return f"nanvl({name}, NULL) AS {name}" if column.dataType == DOUBLE else name


def as_exported(value: Column, kind: DataType) -> Column:
    """Normalise a value as a CSV round trip would: empty strings and NaN become null."""
    if kind == STRING:
        return F.when(value != "", value)
    return F.when(~F.isnan(value), value) if kind == DOUBLE else value


def read_csv(folder: Folder, schema: StructType = FUNDINGS_SCHEMA) -> DataFrame:
    """Read files written by ``write_csv``, failing on any record that does not match the schema."""
    reader = folder.spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(folder.path)


def export_table(df: DataFrame, folder: Folder, *, single_file: bool = False) -> int:
    """Export each row's uuid and record fields, superseding the previous export. Return the row count."""
    with folder.new_version() as staging:
        n_rows = write_csv(
            df.selectExpr(*FUNDINGS_SCHEMA.names), staging, single_file=single_file
        )
    logger.info("exported %d rows to %s", n_rows, folder.current_version().path)
    return n_rows


def read_export(folder: Folder) -> DataFrame:
    """Read the latest export in a folder using the fundings schema."""
    return read_csv(folder.current_version())
