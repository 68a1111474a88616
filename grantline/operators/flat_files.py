"""Parse and validate delivered flat files: semicolon-delimited CSV, each with its own header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantline.functions.csv import (
    cells_at,
    drop_byte_order_mark,
    first_line,
    is_blank,
    find_header_positions,
    split_cells,
    split_lines,
)
from grantline.operators.csv_records import field_positions, parse_typed_records
from grantline.operators.evaluation import with_column_evaluated_once
from grantline.schema import FIELD_TYPES, LONG, STRING, make_schema

SEPARATOR = ";"
FILE_METADATA_COLUMNS = ("file_id", "file_name", "received_at")
RECORD_KEY = ("file_id", "record_no")

FILE_RECORDS_SCHEMA = make_schema(file_id=LONG, record_no=LONG, **FIELD_TYPES)
FILE_ERRORS_SCHEMA = make_schema(
    file_id=LONG, file_name=STRING, record_no=LONG, defect=STRING, line_text=STRING
)

_LINES_PER_BLOCK = 2_000


def _file_text() -> Column:
    return drop_byte_order_mark(F.col("file_text"))


def parse_file_headers(files: DataFrame) -> DataFrame:
    """Return ``file_id`` and ``headings`` (null if the header is malformed) for each file with a non-blank line."""
    with_header = with_column_evaluated_once(
        files, "header", first_line(_file_text(), SEPARATOR)
    ).filter(~is_blank(F.col("header")))
    return with_header.select(
        "file_id", split_cells(F.col("header"), SEPARATOR).alias("headings")
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Split each file into ``headings`` and a ``body`` of data lines, and flag validation errors.

    ``defect`` is "absent", "no_header" or "broken" for a file that cannot be read at all. ``over_long``
    lists the record numbers of the lines with more cells than headings.
    """
    last_line = F.try_element_at("lines", F.lit(-1))
    defect = (
        F.when(F.col("lines").isNull(), "absent")
        .when(last_line.isNull(), "no_header")
        .when(split_cells(last_line, SEPARATOR).isNull(), "broken")
    )

    def record_no_if_over_long(line: Column, index: Column) -> Column:
        # Cheap pre-check: counting all separators, quoted or not, rules out most lines without splitting them.
        n_separators = F.octet_length(line) - F.octet_length(
            F.replace(line, F.lit(SEPARATOR))
        )
        n_columns = F.size("headings")
        return F.when(
            (n_separators >= n_columns)
            & (F.size(split_cells(line, SEPARATOR)) > n_columns),
            index,
        )

    with_lines = with_column_evaluated_once(
        files, "lines", split_lines(_file_text(), SEPARATOR)
    )
    return with_column_evaluated_once(
        with_lines, "headings", split_cells(F.get("lines", 0), SEPARATOR)
    ).select(
        *FILE_METADATA_COLUMNS,
        "headings",
        F.slice("lines", 2, F.size("lines")).alias("body"),
        last_line.alias("last_line"),
        defect.alias("defect"),
        F.array_compact(F.transform("lines", record_no_if_over_long)).alias(
            "over_long"
        ),
    )


def defects(validated_files: DataFrame) -> DataFrame:
    """Return one error row per unreadable file and per over-long line of a readable file, with the offending text."""
    record_no = F.explode(F.expr("if(defect IS NULL, over_long, array(NULL))"))
    return validated_files.withColumn("record_no", record_no).selectExpr(
        "file_id",
        "file_name",
        "bigint(record_no) AS record_no",
        "coalesce(defect, 'over_long') AS defect",
        "if(defect IS NULL, body[record_no - 1], last_line) AS line_text",
    )


def parse_clean_records(
    validated_files: DataFrame, keep: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Parse readable files into typed records, normalising headings, padding short lines and skipping over-long ones."""
    lines = _parse_data_lines(
        with_column_evaluated_once(
            _split_into_blocks(validated_files.filter("defect IS NULL")),
            "positions",
            field_positions(),
        )
    )
    return parse_typed_records(lines.filter("size(cells) <= size(headings)"), keep)


def lines_as_json(validated_files: DataFrame) -> DataFrame:
    """Serialise each line of the error-free files as ``json``: strings keyed by raw heading, last duplicate wins."""
    blocks = _split_into_blocks(
        validated_files.filter("defect IS NULL AND size(over_long) = 0")
    )
    with_keys = blocks.withColumn("keys", F.array_distinct("headings"))
    lines = _parse_data_lines(
        with_column_evaluated_once(
            with_keys,
            "positions",
            find_header_positions(F.col("keys"), F.col("headings")),
        )
    )
    cell_map = F.map_from_arrays("keys", cells_at(F.col("cells"), F.col("positions")))
    return lines.select(
        *FILE_METADATA_COLUMNS, "record_no", F.to_json(cell_map).alias("json")
    )


def find_line_errors(data_lines: DataFrame, headings: Sequence[str]) -> DataFrame:
    """Like ``defects``, but for the pre-split data lines of a single file. ``record_no`` is their ``line_no``."""
    lines = with_column_evaluated_once(
        data_lines, "cells", split_cells(F.col("line_text"), SEPARATOR)
    )
    defect = F.when(F.col("cells").isNull(), "broken").when(
        F.size("cells") > len(headings), "over_long"
    )
    validated_lines = lines.withColumns(
        {"record_no": F.col("line_no"), "defect": defect}
    )
    return validated_lines.filter("defect IS NOT NULL").select(
        *FILE_ERRORS_SCHEMA.names
    )


def body_as_json(data_lines: DataFrame, headings: Sequence[str]) -> DataFrame:
    """Like ``lines_as_json``, but for the pre-split data lines of a single file."""
    positions = {
        heading: position for position, heading in enumerate(headings, start=1)
    }
    cell_map = F.map_from_arrays(
        F.lit(list(positions)),
        cells_at(F.col("cells"), F.lit(list(positions.values()))),
    )
    return with_column_evaluated_once(
        data_lines, "cells", split_cells(F.col("line_text"), SEPARATOR)
    ).withColumn("json", F.to_json(cell_map))


def _split_into_blocks(validated_files: DataFrame) -> DataFrame:
    """Split each file's lines into blocks and repartition them, so that a large file is parsed in parallel."""
    starts = F.sequence(F.lit(0), F.size("body"), F.lit(_LINES_PER_BLOCK))
    blocks = F.transform(
        starts, lambda start: F.slice("body", start + 1, _LINES_PER_BLOCK)
    )
    exploded = validated_files.select(
        *FILE_METADATA_COLUMNS,
        "headings",
        F.posexplode(blocks).alias("block_no", "block"),
    )
    return exploded.repartition("file_id", "block_no")


def _parse_data_lines(blocks: DataFrame) -> DataFrame:
    """Explode the blocks into one row per line, with its ``record_no`` and ``cells``."""
    lines = blocks.select("*", F.posexplode("block").alias("index", "line_text")).drop(
        "block"
    )
    numbered = lines.withColumn(
        "record_no",
        F.col("block_no").cast("bigint") * _LINES_PER_BLOCK + F.col("index") + 1,
    )
    return with_column_evaluated_once(
        numbered, "cells", split_cells(F.col("line_text"), SEPARATOR)
    )
