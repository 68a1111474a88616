"""Parse polled CSV snapshots, each using its own header.

``polls_df`` has one row per fetch attempt, and ``lines_df`` holds the lines that follow each header.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantline.functions.csv import drop_byte_order_mark, is_blank, present, split_cells
from grantline.functions.identity import deterministic_uuid, fingerprint
from grantline.functions.money import safe_divide
from grantline.functions.numbers import parse_double
from grantline.functions.text import normalise
from grantline.operators.csv_records import (
    field_names,
    field_positions,
    parse_typed_records,
)
from grantline.operators.evaluation import with_column_evaluated_once
from grantline.operators.joins import broadcast_if_small, lookup
from grantline.operators.ordered import with_preceding_aggregates
from grantline.schema import FIELDS
from grantline.sources.folders import materialise

SEPARATOR = ","
LINE_KEY = ("poll_id", "line_no")


@cache
def poll_headings() -> Column:
    """Return a poll's header names, or null if the request failed or the header is blank or malformed."""
    header = drop_byte_order_mark(F.col("header_line"))
    return F.when(
        (F.col("http_status") < 400) & ~is_blank(header), split_cells(header, SEPARATOR)
    )


def get_successful_polls(polls_df: DataFrame) -> DataFrame:
    """Return poll_id, fetched_at and headings for the polls that fetched a snapshot."""
    headers_df = polls_df.select(
        "poll_id", "fetched_at", poll_headings().alias("headings")
    )
    return headers_df.filter("headings IS NOT NULL")


def get_latest_poll_ids(polls_df: DataFrame, n: int) -> list[int]:
    """Return the IDs of the latest ``n`` successful polls, newest first."""
    return [
        poll.poll_id
        for poll in get_successful_polls(polls_df)
        .select("poll_id")
        .orderBy(F.desc("poll_id"))
        .take(n)
    ]


def filter_by_poll_ids(df: DataFrame, poll_ids: Sequence[int]) -> DataFrame:
    """Filter to the given polls using a predicate that can be pushed down to the scan."""
    return df.filter(F.col("poll_id").isin(list(poll_ids)))


def validate_lines(polls_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add each line's parsed ``cells``, its poll's column layout and a ``verdict``, which is null for valid lines."""
    layouts_df = get_successful_polls(polls_df).select(
        "poll_id",
        "fetched_at",
        F.size("headings").alias("n_headings"),
        field_positions().alias("positions"),
    )
    joined_df = lines_df.join(broadcast_if_small(layouts_df), "poll_id", "left")
    return with_column_evaluated_once(
        joined_df, "cells", _split_line_cells()
    ).withColumn("verdict", _line_status())


@cache
def _split_line_cells() -> Column:
    return split_cells(F.col("line_text"), SEPARATOR)


@cache
def _line_status() -> Column:
    return (
        F.when(F.col("n_headings").isNull(), "no_good_poll")
        .when(is_blank(F.col("line_text")), "blank")
        .when(F.col("cells").isNull(), "broken")
        .when(F.size("cells") > F.col("n_headings"), "over_long")
        .when(F.size("cells") < F.col("n_headings"), "short")
    )


def _filter_parsable_lines(polls_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    return validate_lines(polls_df, lines_df).filter(
        "verdict IS NULL OR verdict = 'short'"
    )


def read_records(
    polls_df: DataFrame, lines_df: DataFrame, keep: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Return the ``keep`` columns and typed fields of every parsable line. Short lines are padded."""
    return parse_typed_records(_filter_parsable_lines(polls_df, lines_df), keep)


def read_fingerprinted_records(
    polls_df: DataFrame, lines_df: DataFrame, keep: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Read records and add a binary ``fingerprint`` of their typed fields, independent of column layout and formatting."""
    return with_column_evaluated_once(
        read_records(polls_df, lines_df, keep), "fingerprint", F.unhex(fingerprint())
    )


def find_bad_lines(polls_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the lines that the reader skips or pads, with the reason and the raw text."""
    has_wrong_cell_count = F.col("verdict").isin("over_long", "short")
    return (
        validate_lines(polls_df, lines_df)
        .filter("verdict IS NOT NULL")
        .select(
            *LINE_KEY,
            "verdict",
            F.when(has_wrong_cell_count, F.size("cells")).alias("n_cells"),
            F.when(has_wrong_cell_count, F.col("n_headings")).alias("n_headings"),
            (F.col("verdict") == "short").alias("kept"),
            "line_text",
        )
    )


def generate_record_keys(polls_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each record's fingerprint, the poll in which it first appeared, and a unique deterministic key.

    The key is derived from the poll ID, the fingerprint and ``copy_no``, the record's number among its duplicates
    in the poll. A snapshot therefore yields the same keys in any line order, and exact duplicates get distinct keys.
    """
    fingerprints_df = materialise(
        read_fingerprinted_records(polls_df, lines_df).select(*LINE_KEY, "fingerprint")
    )
    first_seen_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("poll_id").alias("first_poll_id")
    )
    ranked_df = with_preceding_aggregates(
        fingerprints_df, ["poll_id", "fingerprint"], ["line_no"]
    )
    numbered_df = ranked_df.select(
        *LINE_KEY, "fingerprint", (F.col("n_before") + 1).alias("copy_no")
    )
    joined_df = lookup(numbered_df, first_seen_df, ["fingerprint"]).withColumn(
        "fingerprint", F.lower(F.hex("fingerprint"))
    )
    return joined_df.withColumn(
        "record_key", deterministic_uuid("poll_id", "fingerprint", "copy_no")
    )


def infer_column_types(polls_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Count cells by type for each poll and column, and report the type that schema inference would choose.

    A reader that infers types parses codes as integers, dropping their leading zeros, and promotes an
    integer column to floating point if any cell is missing.
    """
    cells_df = _filter_parsable_lines(polls_df, lines_df).select(
        "poll_id", F.posexplode("cells").alias("index", "cell")
    )
    cell = F.col("cell")
    cell_type = (
        F.when(present(cell).isNull(), "missing")
        .when(parse_double(cell).isNull(), "text")
        .when(cell.rlike("[.eE]"), "fraction")
        .otherwise("integer")
    )
    type_counts_df = cells_df.groupBy(
        "poll_id", "index", cell_type.alias("kind")
    ).count()
    headers_df = get_successful_polls(polls_df).select(
        "poll_id", F.posexplode("headings").alias("index", "heading")
    )

    def count_cells(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    type_names = ("integer", "fraction", "text")
    column_stats_df = (
        headers_df.unionByName(type_counts_df, allowMissingColumns=True)
        .groupBy("poll_id", "index")
        .agg(
            normalise(F.max("heading")).alias("name"),
            count_cells(F.lit(True)).alias("n_cells"),
            *[
                count_cells(F.col("kind") == name).alias(f"n_{name}")
                for name in type_names
            ],
        )
    )
    # Every line has at least one cell, so the maximum cell count across columns equals the line count.
    n_lines = F.max("n_cells").over(Window.partitionBy("poll_id"))
    n_present = F.col("n_integer") + F.col("n_fraction") + F.col("n_text")
    inferred_type = (
        F.when(n_present == 0, "empty")
        .when(F.col("n_text") > 0, "text")
        .when(F.col("n_fraction") + F.col("n_missing") > 0, "float")
        .otherwise("integer")
    )
    return column_stats_df.withColumn("n_missing", n_lines - n_present).select(
        "poll_id",
        (F.col("index") + 1).alias("position"),
        "name",
        "n_missing",
        *[f"n_{name}" for name in type_names],
        inferred_type.alias("inferred"),
    )


def detect_schema_drift(polls_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Compare each field's column position and fill rate between consecutive successful polls."""
    non_null_counts_df = (
        read_records(polls_df, lines_df)
        .groupBy("poll_id")
        .agg(
            F.count("*").alias("n_records"),
            F.array(*map(F.count, FIELDS)).alias("filled"),
        )
    )
    layouts_df = get_successful_polls(polls_df).select(
        "poll_id", field_positions().alias("positions")
    )
    field_stats_df = (
        layouts_df.join(non_null_counts_df, "poll_id", "left")
        .select("*", F.posexplode("positions").alias("index", "position"))
        .withColumns(
            {
                "field": F.get(field_names(), "index"),
                "n_records": F.coalesce("n_records", F.lit(0)),
                "n_filled": F.coalesce(F.get("filled", "index"), F.lit(0)),
            }
        )
        .withColumn("fill_rate", safe_divide("n_filled", "n_records"))
    )
    field_window = Window.partitionBy("field").orderBy("poll_id")
    position = F.col("position")
    previous_position = F.lag("position").over(field_window)
    drift = (
        F.when(F.lag("poll_id").over(field_window).isNull(), "first")
        .when(position.eqNullSafe(previous_position), "same")
        .when(position.isNull(), "vanished")
        .when(previous_position.isNull(), "appeared")
        .otherwise("moved")
    )
    return field_stats_df.select(
        "poll_id",
        "field",
        "position",
        drift.alias("drift"),
        "n_records",
        "n_filled",
        "fill_rate",
        F.lag("fill_rate").over(field_window).alias("previous_fill_rate"),
    )
