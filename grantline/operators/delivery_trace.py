"""Trace published records from the source through the message log to the stored table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantline.functions.markers import nullify_nan_markers
from grantline.operators.flat_files import parse_clean_records, validate_files
from grantline.operators.messages import parse_records
from grantline.operators.snapshots import read_records
from grantline.schema import PARTICIPATION_KEY


def trace_deliveries(
    polls: DataFrame,
    lines: DataFrame,
    files: DataFrame,
    messages: DataFrame,
    stored: DataFrame,
) -> DataFrame:
    """Report when each participation in a successful poll or readable file was published and the stage it ``reached``.

    The four datasets are unioned and aggregated instead of joined, so a hot key costs the sum of its row
    counts rather than their product, and is partially aggregated before the shuffle.
    """
    poll_records = read_records(polls, lines, keep=("poll_id", "fetched_at"))
    file_records = parse_clean_records(
        validate_files(files), keep=("file_id", "received_at")
    )
    stage_dfs = [
        poll_records.selectExpr(*PARTICIPATION_KEY, "poll_id", "fetched_at AS offered"),
        file_records.selectExpr(
            *PARTICIPATION_KEY, "file_id", "received_at AS offered"
        ).distinct(),
        parse_records(messages, *PARTICIPATION_KEY).select(
            *PARTICIPATION_KEY, "msg_time"
        ),
        stored.selectExpr(*PARTICIPATION_KEY, "true AS is_stored"),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), stage_dfs
    )
    traced = (
        nullify_nan_markers(combined)
        .groupBy(*PARTICIPATION_KEY)
        .agg(
            F.min("poll_id").alias("first_poll_id"),
            F.max("poll_id").alias("last_poll_id"),
            F.count("file_id").alias("n_files"),
            F.min("offered").alias("first_offered"),
            F.count("msg_time").alias("n_messages"),
            F.min("msg_time").alias("first_sent"),
            F.count("is_stored").alias("n_stored"),
        )
        .dropna(subset=[*PARTICIPATION_KEY, "first_offered"])
    )
    furthest_stage = (
        F.when(F.col("n_stored") > 0, "table")
        .when(F.col("n_messages") > 0, "log")
        .otherwise("source")
    )
    return traced.withColumn("reached", furthest_stage)
