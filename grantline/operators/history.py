"""Track changes to each participation (project and actor) across successive full snapshots.

Duplicate participations within a snapshot are deduplicated by keeping the last line.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantline.functions.identity import random_uuid
from grantline.functions.markers import nullify_nan_markers
from grantline.functions.text import concat_flag_names
from grantline.operators.joins import fits_broadcast, lookup
from grantline.operators.snapshots import (
    LINE_KEY,
    read_fingerprinted_records,
    get_latest_poll_ids,
    filter_by_poll_ids,
    read_records,
)
from grantline.schema import FIELDS, PARTICIPATION_KEY
from grantline.sources.folders import materialise

_RECORD_STRUCT_SQL = f"struct({', '.join(FIELDS)})"


def build_participation_history(polls: DataFrame, lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of consecutive snapshots in which a participation is unchanged.

    A version is valid from its first poll until the first poll after the run; ``to_poll_id`` and ``valid_to``
    are null if it is current. Polls without records are skipped, as an empty response does not mean that
    everything was deleted. Runs are detected on fingerprints, and only a version's first line is fully parsed.
    """
    fingerprints = materialise(
        read_fingerprinted_records(polls, lines)
        .groupBy("poll_id", *PARTICIPATION_KEY)
        .agg(
            F.max("line_no").alias("line_no"),
            F.max_by("fingerprint", "line_no").alias("fingerprint"),
        )
    )
    poll_window = Window.orderBy("poll_id")
    poll_sequence = polls.join(
        fingerprints.select("poll_id").distinct(), "poll_id", "left_semi"
    ).select(
        "poll_id",
        "fetched_at",
        F.lead("poll_id").over(poll_window).alias("next_poll_id"),
        F.lead("fetched_at").over(poll_window).alias("next_fetched_at"),
    )
    if fits_broadcast(polls.count()):
        poll_sequence = F.broadcast(poll_sequence)

    key_window = Window.partitionBy(*PARTICIPATION_KEY).orderBy("poll_id")
    is_consecutive = F.lag("next_poll_id").over(key_window) == F.col("poll_id")
    is_unchanged = F.lag("fingerprint").over(key_window) == F.col("fingerprint")
    versions = (
        fingerprints.dropna(subset=list(PARTICIPATION_KEY))
        .join(poll_sequence, "poll_id")
        .withColumn("opens", F.when(is_consecutive & is_unchanged, 0).otherwise(1))
        .withColumn("version_no", F.sum("opens").over(key_window))
        .groupBy(*PARTICIPATION_KEY, "version_no")
        .agg(
            F.min("poll_id").alias("poll_id"),
            F.min_by("line_no", "poll_id").alias("line_no"),
            F.min_by("fetched_at", "poll_id").alias("valid_from"),
            F.max_by("next_poll_id", "poll_id").alias("to_poll_id"),
            F.max_by("next_fetched_at", "poll_id").alias("valid_to"),
        )
        .drop(*PARTICIPATION_KEY)
    )
    validity_columns = ("valid_from", "to_poll_id", "valid_to")
    records = read_records(
        polls,
        lines.join(versions, list(LINE_KEY)),
        keep=("poll_id", "version_no", *validity_columns),
    )
    return records.selectExpr(
        *FIELDS, "version_no", "poll_id AS from_poll_id", *validity_columns
    )


def build_change_feed(versions: DataFrame) -> DataFrame:
    """Convert versions to change events per poll and participation: added, changed (with the fields) or removed."""
    key_window = Window.partitionBy(*PARTICIPATION_KEY).orderBy("version_no")
    packed = versions.selectExpr(
        *PARTICIPATION_KEY,
        "version_no",
        "from_poll_id",
        "to_poll_id",
        f"{_RECORD_STRUCT_SQL} AS new",
    )
    is_consecutive = F.lag("to_poll_id").over(key_window) == F.col("from_poll_id")
    with_previous = packed.withColumns(
        {
            "old": F.when(is_consecutive, F.lag("new").over(key_window)),
            "withdrawn": ~F.col("to_poll_id").eqNullSafe(
                F.lead("from_poll_id").over(key_window)
            ),
        }
    )
    is_update = F.col("old").isNotNull()
    changed_fields = concat_flag_names(
        {name: F.expr(f"NOT (old.{name} <=> new.{name})") for name in FIELDS}
    )
    upsert_event = F.struct(
        F.col("from_poll_id").alias("poll_id"),
        F.when(is_update, "changed").otherwise("added").alias("change"),
        F.when(is_update, changed_fields).alias("changed_fields"),
        F.col("old.total_autorise").alias("old_total"),
        F.col("new.total_autorise").alias("new_total"),
    )
    delete_event = F.struct(
        F.col("to_poll_id").alias("poll_id"),
        F.lit("removed").alias("change"),
        F.lit(None).alias("changed_fields"),
        F.col("new.total_autorise").alias("old_total"),
        F.lit(None).alias("new_total"),
    )
    events = with_previous.select(
        *PARTICIPATION_KEY,
        F.inline(F.array(upsert_event, F.when(F.col("withdrawn"), delete_event))),
    )
    columns = (
        "poll_id",
        *PARTICIPATION_KEY,
        "change",
        "changed_fields",
        "old_total",
        "new_total",
    )
    return events.filter("change IS NOT NULL").select(*columns)


def merge_latest_snapshot(
    polls: DataFrame, lines: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the stored table with the latest snapshot upserted by participation key; nothing is deleted.

    Every row has a ``uuid`` and an ``outcome``: "updated" or "unchanged" if it matches a snapshot record,
    "kept" if it is only in the table, and "inserted", with a new uuid, if it is only in the snapshot.
    """
    records = read_records(
        polls, filter_by_poll_ids(lines, get_latest_poll_ids(polls, 1))
    ).dropna(subset=list(PARTICIPATION_KEY))
    source = materialise(
        records.groupBy(*PARTICIPATION_KEY).agg(
            F.expr(f"max_by({_RECORD_STRUCT_SQL}, line_no) AS new")
        )
    )
    target = nullify_nan_markers(stored).selectExpr(
        "uuid", *PARTICIPATION_KEY, f"{_RECORD_STRUCT_SQL} AS old"
    )

    outcome = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("new") == F.col("old"), "unchanged")
        .otherwise("updated")
    )
    existing = lookup(target, source, PARTICIPATION_KEY).select(
        "uuid", outcome.alias("outcome"), F.coalesce("new", "old").alias("record")
    )
    inserted = lookup(
        source,
        target.select(*PARTICIPATION_KEY).distinct(),
        PARTICIPATION_KEY,
        "left_anti",
    ).select(
        random_uuid().alias("uuid"),
        F.lit("inserted").alias("outcome"),
        F.col("new").alias("record"),
    )
    return existing.unionByName(inserted).select("uuid", "outcome", "record.*")
