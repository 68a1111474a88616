"""Message log audits: type conversion losses, key drift, offset gaps and reconciliation with the stored table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantline.functions.dates import micros_between
from grantline.functions.json import lenient_number, strict_number
from grantline.functions.markers import nullify_nan_markers
from grantline.functions.text import normalise
from grantline.operators.csv_records import field_names
from grantline.operators.messages import parse, parse_records, with_json_keys
from grantline.operators.ordered import with_preceding_aggregates
from grantline.schema import DOUBLE, FIELD_TYPES, INT, NUMERIC_FIELDS, PARTICIPATION_KEY

_PARSE_OUTCOMES = ("absent", "null", "nan", "strict", "recoverable", "unusable")


def value_size_bytes() -> Column:
    """Return the size of the message value in bytes, or 0 if it is null."""
    return F.coalesce(F.octet_length("msg_value"), F.lit(0)).cast("bigint")


def audit_type_losses(messages: DataFrame) -> DataFrame:
    """Count values by parse outcome (strictly valid, leniently recoverable, etc.) per source type and numeric field."""
    parsed = parse(messages, NUMERIC_FIELDS, typed=True).filter("sent IS NOT NULL")
    values = parsed.select("source_type", "sent.*").unpivot(
        "source_type", list(NUMERIC_FIELDS), "field", "value"
    )
    value = F.col("value")
    is_int = F.col("field").isin(
        [name for name in NUMERIC_FIELDS if FIELD_TYPES[name] == INT]
    )

    def is_parseable(read_number) -> Column:
        return F.when(is_int, read_number(value, INT).isNotNull()).otherwise(
            read_number(value, DOUBLE).isNotNull()
        )

    outcome = (
        F.when(value.isNull(), "absent")
        .when(F.is_variant_null(value), "null")
        .when(is_parseable(strict_number), "strict")
        .when(
            (F.schema_of_variant(value) == "DOUBLE")
            & F.isnan(value.try_cast("double")),
            "nan",
        )
        .when(is_parseable(lenient_number), "recoverable")
        .otherwise("unusable")
    )
    return (
        values.withColumn("fate", outcome)
        .groupBy("source_type", "field")
        .agg(
            *[
                F.count_if(F.col("fate") == name).alias(f"n_{name}")
                for name in _PARSE_OUTCOMES
            ]
        )
    )


def detect_key_drift(messages: DataFrame) -> DataFrame:
    """List the JSON keys observed per source type, when they were first and last seen, and their likely schema field."""
    keys = with_json_keys(messages).select("source_type", "msg_time", "json_keys")
    key_stats = (
        keys.select("source_type", "msg_time", F.explode("json_keys").alias("json_key"))
        .groupBy("source_type", "json_key")
        .agg(
            F.count("*").alias("n_messages"),
            F.min("msg_time").alias("first_time"),
            F.max("msg_time").alias("last_time"),
        )
    )
    normalised_key = normalise(F.col("json_key"))
    return key_stats.withColumns(
        {
            "is_field": F.array_contains(field_names(), F.col("json_key")),
            "likely_field": F.when(
                F.array_contains(field_names(), normalised_key), normalised_key
            ),
        }
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report offset gaps, out-of-order timestamps and message sizes per log partition."""
    positions = messages.select(
        "msg_partition", "msg_offset", "msg_time", value_size_bytes().alias("size")
    )
    ordered = with_preceding_aggregates(
        positions, ["msg_partition"], ["msg_offset"], maxima=["msg_offset", "msg_time"]
    )
    lateness = micros_between(F.col("msg_time"), F.col("previous_msg_time"))
    return ordered.groupBy("msg_partition").agg(
        F.count("*").alias("n_messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if(F.col("msg_offset") > F.col("previous_msg_offset") + 1).alias(
            "n_gaps"
        ),
        (F.max("msg_offset") - F.min("msg_offset") + 1 - F.count("*")).alias(
            "n_missing"
        ),
        F.count_if(F.col("msg_time") < F.col("previous_msg_time")).alias("n_late"),
        F.greatest(F.max(lateness), F.lit(0)).alias("max_late_micros"),
        F.sum("size").alias("n_bytes"),
        F.max("size").alias("max_bytes"),
    )


def reconcile_log_with_table(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare message and stored row counts per logged participation, and count messages whose amount was never stored.

    Both sides are unioned and aggregated instead of joined, so a participation with many messages and
    many rows costs their sum rather than their product.
    """
    match_columns = (*PARTICIPATION_KEY, "total_autorise")
    log_records = parse_records(messages, *match_columns).selectExpr(
        *match_columns, "true AS logged"
    )
    combined = log_records.unionByName(
        nullify_nan_markers(stored, *match_columns).withColumn("logged", F.lit(False))
    )
    counts_by_amount = (
        combined.dropna(subset=list(PARTICIPATION_KEY))
        .groupBy(*match_columns)
        .agg(
            F.count_if("logged").alias("in_log"),
            F.count_if(~F.col("logged")).alias("in_table"),
        )
    )
    counts_by_key = counts_by_amount.groupBy(*PARTICIPATION_KEY).agg(
        F.sum("in_log").alias("n_messages"),
        F.sum("in_table").alias("n_stored"),
        F.sum(F.when(F.col("in_table") == 0, F.col("in_log")).otherwise(0)).alias(
            "n_unstored_amounts"
        ),
    )
    n_messages = F.col("n_messages")
    n_stored = F.col("n_stored")
    status = (
        F.when(n_stored == 0, "absent")
        .when(n_stored < n_messages, "fewer")
        .when(n_stored == n_messages, "equal")
        .otherwise("more")
    )
    columns = (
        *PARTICIPATION_KEY,
        "n_messages",
        "n_stored",
        status.alias("status"),
        "n_unstored_amounts",
    )
    return counts_by_key.filter(n_messages > 0).select(*columns)
