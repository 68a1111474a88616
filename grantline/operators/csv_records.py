"""Convert CSV cells and headers to typed records. Shared by polled snapshots and flat files."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantline.functions.csv import cells_at, find_header_positions, typed_field
from grantline.functions.text import normalise
from grantline.operators.evaluation import with_column_evaluated_once
from grantline.schema import FIELDS


@cache
def field_names() -> Column:
    """Return the record schema's field names as an array column."""
    return F.split(F.lit(",".join(FIELDS)), ",")


@cache
def field_positions() -> Column:
    """Return, for each field, the position of the last entry in ``headings`` that normalises to its name."""
    return find_header_positions(field_names(), F.transform("headings", normalise))


def parse_typed_records(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Parse lines with ``cells`` and ``positions`` into typed fields, passing the ``keep`` columns through."""
    with_raw_values = with_column_evaluated_once(
        lines, "_texts", cells_at(F.col("cells"), F.col("positions"))
    )
    return with_raw_values.select(
        *keep, *[typed_field(name, "_texts") for name in FIELDS]
    )


def describe_headers(headers: DataFrame) -> DataFrame:
    """Explode ``(source, source_id, headings)`` into one row per heading, with its normalised column name.

    ``is_field`` is true if the name is in the record schema. ``collides`` is true if another heading in the
    same header normalises to the same name, in which case only the last one is read.
    """
    exploded = headers.select(
        "source", "source_id", F.posexplode("headings").alias("position", "heading")
    )
    normalised = exploded.withColumns(
        {"position": F.col("position") + 1, "name": normalise(F.col("heading"))}
    )
    name_count = F.count("*").over(Window.partitionBy("source", "source_id", "name"))
    return normalised.withColumns(
        {
            "is_field": F.array_contains(field_names(), F.col("name")),
            "collides": name_count > 1,
        }
    )
