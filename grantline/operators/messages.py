"""Encode records as log messages and decode them. The decoders support both batch and streaming DataFrames."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from grantline.functions.json import (
    get_header,
    make_headers,
    parse_fields,
    parse_keys,
    strict_number,
)
from grantline.functions.markers import NAN_MARKER
from grantline.functions.numbers import parse_as, restore_code
from grantline.operators.csv_records import field_names
from grantline.operators.evaluation import with_column_evaluated_once
from grantline.schema import (
    CODE_WIDTHS,
    FIELD_TYPES,
    FIELDS,
    INT,
    LONG,
    RECORD_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)

REALTIME = "realtime_from_api"
BATCH = "batch"

POSITION_COLUMNS = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("msg_time", *POSITION_COLUMNS)
MESSAGE_METADATA_TYPES = {
    "msg_partition": INT,
    "msg_offset": LONG,
    "msg_time": TIMESTAMP_NTZ,
    "source_type": STRING,
}
QUARANTINE_SCHEMA = make_schema(**MESSAGE_METADATA_TYPES, reason=STRING, raw_hex=STRING)

# The codes that producers are known to send as JSON numbers.
_NUMERIC_CODES = ("siret", "siren", "code_epci")


def encode(
    df: DataFrame,
    *,
    value: Column,
    key: Column,
    time: Column,
    source_type: str,
    trace: Sequence[str] = (),
) -> DataFrame:
    """Build one outgoing message per row. The ``trace`` columns record its lineage and become headers."""
    return df.select(
        time.alias("msg_time"),
        key.cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
        make_headers(
            source_type=F.lit(source_type), **{name: F.col(name) for name in trace}
        ).alias("headers"),
    )


def with_source_type(messages: DataFrame) -> DataFrame:
    """Add ``source_type`` from the header that producers set to identify a message's origin."""
    return messages.withColumn("source_type", get_header("source_type"))


def parse(
    messages: DataFrame, fields: Sequence[str] = FIELDS, *, typed: bool = False
) -> DataFrame:
    """Add ``source_type`` and ``sent``, a struct of the raw field values that is null for an unparseable message."""
    return with_source_type(
        with_column_evaluated_once(
            messages, "sent", parse_fields(F.col("msg_value"), fields, typed=typed)
        )
    )


def with_json_keys(messages: DataFrame) -> DataFrame:
    """Add ``source_type`` and ``json_keys``: the top-level keys, or null for an unparseable message."""
    return with_source_type(
        with_column_evaluated_once(
            messages, "json_keys", parse_keys(F.col("msg_value"))
        )
    )


@cache
def _parse_field(
    name: str, read_number: Callable[[Column, DataType], Column]
) -> Column:
    raw_value = F.col(f"sent.{name}")
    data_type = FIELD_TYPES[name]
    return (
        F.when(raw_value != NAN_MARKER, raw_value)
        if data_type == STRING
        else read_number(raw_value, data_type)
    ).alias(name)


def decode_strictly(messages: DataFrame) -> DataFrame:
    """Add the record fields, requiring numbers to have the field's JSON type. Unparseable messages yield nulls."""
    return parse(messages, typed=True).select(
        "*", *[_parse_field(name, strict_number) for name in FIELDS]
    )


def decode_leniently(messages: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Add the record fields, accepting numbers in any format. Unparseable messages yield nulls."""
    return parse(messages, fields).select(
        "*", *[_parse_field(name, parse_as) for name in fields]
    )


def decode_verbatim(messages: DataFrame) -> DataFrame:
    """Add the record fields without coercion or cleaning, for logs of typed records written by this package."""
    record = F.from_json(
        F.col("msg_value").cast("string"), RECORD_SCHEMA, {"mode": "FAILFAST"}
    )
    return with_source_type(messages).select("*", F.inline(F.array(record)))


def parse_records(messages: DataFrame, *fields: str) -> DataFrame:
    """Leniently decode only the given fields, dropping unparseable messages."""
    return decode_leniently(messages, fields).filter("sent IS NOT NULL")


def with_restored_codes(records: DataFrame) -> DataFrame:
    """Restore the digits and leading zeros of codes that were sent as numbers."""
    return records.withColumns(
        {name: restore_code(F.col(name), CODE_WIDTHS[name]) for name in _NUMERIC_CODES}
    )


def parse_failure_reason() -> Column:
    """Classify an unparseable message value as "null", "blank" or "unreadable"."""
    value = F.col("msg_value")
    is_blank = value.cast("string").rlike(r"^[ \t\r\n]*+\z")
    return (
        F.when(value.isNull(), "null").when(is_blank, "blank").otherwise("unreadable")
    )


def to_quarantine_records(messages: DataFrame, reason: Column) -> DataFrame:
    """Convert messages to the quarantine schema: message metadata, reason and the full hex-encoded value."""
    return messages.select(
        *MESSAGE_METADATA_TYPES,
        reason.alias("reason"),
        F.hex("msg_value").alias("raw_hex"),
    )


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return quarantine records for messages that are unparseable or contain none of the schema's fields."""
    keys = F.col("json_keys")
    invalid_messages = with_json_keys(messages).filter(
        keys.isNull() | ~F.arrays_overlap(keys, field_names())
    )
    return to_quarantine_records(
        invalid_messages,
        F.when(keys.isNull(), parse_failure_reason()).otherwise("no_known_key"),
    )
