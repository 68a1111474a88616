"""Recover data that is missing from the stored table by reprocessing the message log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantline.functions.csv import find_header_positions, typed_field
from grantline.functions.identity import deterministic_uuid
from grantline.functions.json import parse_string_entries
from grantline.functions.markers import nullify_nan_markers
from grantline.functions.text import concat_flag_names
from grantline.operators.csv_records import field_names, field_positions
from grantline.operators.evaluation import with_column_evaluated_once
from grantline.operators.joins import lookup
from grantline.operators.messages import (
    MESSAGE_ORDER,
    POSITION_COLUMNS,
    parse_records,
    with_restored_codes,
)
from grantline.schema import FIELDS, PARTICIPATION_KEY


def recover_misnamed_fields(messages: DataFrame) -> DataFrame:
    """Return the full records of messages whose JSON keys use display headings or different casing.

    The consumer ignores such keys. Here a field with no exact key match falls back to the last key that
    normalises to its name. ``recovered_fields`` lists the fields that were populated this way.
    """
    entries = with_column_evaluated_once(
        messages, "entries", parse_string_entries(F.col("msg_value"))
    )
    lines = entries.selectExpr(
        *POSITION_COLUMNS,
        "map_keys(entries) AS headings",
        "map_values(entries) AS cells",
    )
    candidates = lines.filter(F.size(F.array_except("headings", field_names())) > 0)
    with_positions = with_column_evaluated_once(
        candidates, "exact", find_header_positions(field_names(), F.col("headings"))
    )
    raw_values = F.zip_with(
        "exact",
        field_positions(),
        lambda exact, fallback: F.get("cells", F.coalesce(exact, fallback) - 1),
    )
    records = with_column_evaluated_once(with_positions, "texts", raw_values).select(
        *POSITION_COLUMNS, "exact", *[typed_field(name, "texts") for name in FIELDS]
    )
    recovered_flags = {
        name: F.expr(f"exact[{index}] IS NULL AND {name} IS NOT NULL")
        for index, name in enumerate(FIELDS)
    }
    flagged = with_column_evaluated_once(
        nullify_nan_markers(records),
        "recovered_fields",
        concat_flag_names(recovered_flags),
    )
    return flagged.filter("recovered_fields != ''").selectExpr(
        *POSITION_COLUMNS, "recovered_fields", *FIELDS
    )


def find_missing_records(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows to backfill after lost batches: one per participation and amount found only in the log.

    Each row comes from the latest such message, with its numbers and codes recovered. Its uuid depends only
    on the participation and the amount, so retrying the write to a keyed table is idempotent.
    """
    match_columns = (*PARTICIPATION_KEY, "total_autorise")
    other_fields = [name for name in FIELDS if name not in match_columns]
    records = parse_records(messages, *FIELDS).dropna(subset=list(PARTICIPATION_KEY))
    latest_records = records.groupBy(*match_columns).agg(
        F.max(F.struct(*MESSAGE_ORDER, *other_fields)).alias("last")
    )
    missing = lookup(
        latest_records,
        nullify_nan_markers(stored, *match_columns).distinct(),
        match_columns,
        "left_anti",
    )
    backfill_rows = with_restored_codes(
        missing.select(
            deterministic_uuid(*match_columns).alias("uuid"), *match_columns, "last.*"
        )
    )
    return backfill_rows.selectExpr(*POSITION_COLUMNS, "uuid", *FIELDS)
