"""Tables maintained incrementally from the message log.

Messages can arrive days late and must still be counted, so no watermarks are used. Where key cardinality grows
with the log, each micro-batch is aggregated independently and merged into a stored table, so executors hold no
state for it. Results do not depend on micro-batch boundaries or restarts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantline.functions.money import plain_sum
from grantline.operators.evaluation import persisted
from grantline.operators.joins import lookup
from grantline.operators.log_audit import value_size_bytes
from grantline.operators.messages import (
    MESSAGE_ORDER,
    POSITION_COLUMNS,
    decode_leniently,
    parse,
    parse_records,
    with_source_type,
)
from grantline.operators.ordered import with_preceding_aggregates
from grantline.operators.slots import in_slot_order, lookup_by_keys, with_bucket
from grantline.schema import (
    DOUBLE,
    DURATION,
    INT,
    LONG,
    NOTIFICATION_DATE,
    PARTICIPATION_KEY,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from grantline.session import ROCKSDB_STATE_CONF, setting
from grantline.sources.batch_tables import BatchTable, MergeOnReadTable
from grantline.sources.folders import Folder, ScratchSpace
from grantline.streaming.delivery import (
    AVAILABLE_NOW_TRIGGER,
    StreamTrigger,
    LiveTable,
    skip_empty_batches,
)

# The producer's polling interval.
POLL_INTERVAL = "10 seconds"

_LATEST_RECORD_FIELDS = (
    "thematique",
    "libelle_region",
    NOTIFICATION_DATE,
    DURATION,
    "total_autorise",
    "total_contractualise",
    "total_indus",
)
_DEDUP_SALT_BUCKETS = 256
_REVISIONS_SCHEMA = make_schema(
    msg_partition=INT,
    msg_offset=LONG,
    msg_time=TIMESTAMP_NTZ,
    code_projet=STRING,
    acteur=STRING,
    old_total=DOUBLE,
    new_total=DOUBLE,
    revision_no=LONG,
    as_of_batch=LONG,
)


def _make_merge_fn(
    *keys: str, **agg_fns: Callable[[str], Column]
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``MergeOnReadTable`` merge function that groups by ``keys`` and aggregates each named column."""
    return lambda df: df.groupBy(*keys).agg(
        *[agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]
    )


def _initial_message_count() -> Column:
    return F.lit(1).cast("bigint").alias("n_messages")


def _start_merge_stream(
    df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    folder: Folder,
    delivery: StreamTrigger,
) -> LiveTable:
    table = MergeOnReadTable(folder, df.schema, merge_fn)
    return LiveTable(
        delivery.start(df, skip_empty_batches(table.append), table.checkpoint),
        table.read,
    )


def track_region_totals(
    log_df: DataFrame, folder: Folder, delivery: StreamTrigger = AVAILABLE_NOW_TRIGGER
) -> LiveTable:
    """Track message counts and amounts per region and theme. Key cardinality is low, so Spark's state store is used."""
    keys = ("libelle_region", "thematique")
    totals_df = (
        parse_records(log_df, *keys, "total_autorise", "total_contractualise")
        .groupBy(*keys)
        .agg(
            F.struct(
                F.count("*").alias("n_messages"),
                plain_sum("total_autorise").alias("authorised"),
                plain_sum("total_contractualise").alias("contracted"),
                F.max("msg_time").alias("last_time"),
            ).alias("totals")
        )
    )
    # The message count per key increases monotonically, so the max struct holds the latest totals.
    table = MergeOnReadTable(
        folder, totals_df.schema, _make_merge_fn(*keys, totals=F.max)
    )
    query = delivery.start(totals_df, table.append, table.checkpoint, mode="update")
    return LiveTable(query, lambda: table.read().select(*keys, "totals.*"))


def _window_start() -> Column:
    return F.window("msg_time", POLL_INTERVAL)["start"].alias("window_start")


def track_ingest_rate(
    log_df: DataFrame, folder: Folder, delivery: StreamTrigger = AVAILABLE_NOW_TRIGGER
) -> LiveTable:
    """Count messages, parse failures and bytes per source type and ten-second window of producer time."""
    unreadable_count = F.col("sent").isNull().cast("bigint").alias("n_unreadable")
    metrics_df = parse(log_df, ()).select(
        _window_start(),
        "source_type",
        _initial_message_count(),
        unreadable_count,
        value_size_bytes().alias("n_bytes"),
    )
    merge_fn = _make_merge_fn(
        "window_start",
        "source_type",
        n_messages=F.sum,
        n_unreadable=F.sum,
        n_bytes=F.sum,
    )
    return _start_merge_stream(metrics_df, merge_fn, folder, delivery)


def track_publish_bursts(
    log_df: DataFrame, folder: Folder, delivery: StreamTrigger = AVAILABLE_NOW_TRIGGER
) -> LiveTable:
    """Sessionize each source type's messages into publish bursts, split at gaps longer than the poll interval.

    A session window would shuffle all messages of a source type to one task. Instead, they are pre-aggregated
    into tumbling windows of one poll interval, which cannot contain a gap that long. Only those windows are
    sessionized, and there are at most 8,640 per day regardless of volume.
    """
    time_columns = (
        F.col("msg_time").alias("first_time"),
        F.col("msg_time").alias("last_time"),
    )
    metrics_df = with_source_type(log_df).select(
        "source_type",
        _window_start(),
        *time_columns,
        _initial_message_count(),
        value_size_bytes().alias("n_bytes"),
    )
    agg_fns = {
        "first_time": F.min,
        "last_time": F.max,
        "n_messages": F.sum,
        "n_bytes": F.sum,
    }
    windowed_table = _start_merge_stream(
        metrics_df,
        _make_merge_fn("source_type", "window_start", **agg_fns),
        folder,
        delivery,
    )

    def sessionize() -> DataFrame:
        window_spec = Window.partitionBy("source_type").orderBy("window_start")
        is_same_burst = F.col("first_time") <= F.lag("last_time").over(
            window_spec
        ) + F.expr(f"INTERVAL {POLL_INTERVAL}")
        bursts_df = windowed_table.read().withColumn(
            "opens", F.when(is_same_burst, 0).otherwise(1)
        )
        bursts_df = bursts_df.withColumn("burst", F.sum("opens").over(window_spec))
        return _make_merge_fn("source_type", "burst", **agg_fns)(bursts_df).drop(
            "burst"
        )

    return LiveTable(windowed_table.query, sessionize)


def deduplicate_messages(
    log_df: DataFrame, folder: Folder, delivery: StreamTrigger = AVAILABLE_NOW_TRIGGER
) -> LiveTable:
    """Append each distinct message value when it is first seen. The state store holds only digests, in RocksDB.

    Streaming deduplication has no map-side combine. A first stage therefore deduplicates on a salted key,
    so that a heavily repeated value does not skew a single task.
    """
    fields = (*PARTICIPATION_KEY, "total_autorise")
    decoded_df = decode_leniently(
        log_df.filter("msg_value IS NOT NULL"), fields
    ).select(F.sha2("msg_value", 256).alias("value_digest"), *fields, *POSITION_COLUMNS)
    salted_df = decoded_df.withColumn(
        "lane", F.pmod(F.hash(*POSITION_COLUMNS), F.lit(_DEDUP_SALT_BUCKETS))
    )
    deduplicated_df = (
        salted_df.dropDuplicates(["value_digest", "lane"])
        .drop("lane")
        .dropDuplicates(["value_digest"])
    )
    table = BatchTable(folder, deduplicated_df.schema)
    with setting(log_df.sparkSession, ROCKSDB_STATE_CONF):
        return LiveTable(
            delivery.start(deduplicated_df, table.append, table.checkpoint), table.read
        )


def track_latest_records(
    log_df: DataFrame, folder: Folder, delivery: StreamTrigger = AVAILABLE_NOW_TRIGGER
) -> LiveTable:
    """Track the latest record for each participation, ordered by message time and position, null fields included."""
    records_df = parse_records(
        log_df, *PARTICIPATION_KEY, *_LATEST_RECORD_FIELDS
    ).dropna(subset=list(PARTICIPATION_KEY))
    updates_df = records_df.select(
        *PARTICIPATION_KEY,
        F.struct(*MESSAGE_ORDER, *_LATEST_RECORD_FIELDS).alias("last"),
        _initial_message_count(),
    )
    latest_table = _start_merge_stream(
        updates_df,
        _make_merge_fn(*PARTICIPATION_KEY, last=F.max, n_messages=F.sum),
        folder,
        delivery,
    )
    return LiveTable(
        latest_table.query,
        lambda: latest_table.read().select(*PARTICIPATION_KEY, "last.*", "n_messages"),
    )


def track_amount_revisions(
    log_df: DataFrame, folder: Folder, delivery: StreamTrigger = AVAILABLE_NOW_TRIGGER
) -> LiveTable:
    """Track each change to a participation's authorised amount, numbered in message order.

    A late message can add, alter or renumber any later revision. The full amount history is therefore stored,
    and each micro-batch recomputes and replaces the revisions of only the participations it affects.
    """
    required_fields = (*PARTICIPATION_KEY, "total_autorise")
    amounts_df = (
        parse_records(log_df, *required_fields)
        .dropna(subset=list(required_fields))
        .select(*POSITION_COLUMNS, "msg_time", *required_fields)
    )
    amounts_df = with_bucket(amounts_df, PARTICIPATION_KEY)

    def keep_latest_batch_per_key(df: DataFrame) -> DataFrame:
        latest_batches_df = df.groupBy(*PARTICIPATION_KEY).agg(
            F.max("as_of_batch").alias("as_of_batch")
        )
        return lookup(df, latest_batches_df, latest_batches_df.columns, "left_semi")

    history_table = MergeOnReadTable(
        folder / "amounts", amounts_df.schema, in_slot_order
    )
    revisions_table = MergeOnReadTable(
        folder, _REVISIONS_SCHEMA, keep_latest_batch_per_key
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df), ScratchSpace() as scratch:
            history_table.append(batch_df, batch_id)
            affected_df = scratch.store(
                lookup_by_keys(history_table.read(), batch_df, PARTICIPATION_KEY)
            )
            with_previous_df = with_preceding_aggregates(
                affected_df, PARTICIPATION_KEY, MESSAGE_ORDER, latest=["total_autorise"]
            )
            transitions_df = with_previous_df.withColumnsRenamed(
                {"previous_total_autorise": "old_total", "total_autorise": "new_total"}
            )
            changes_df = scratch.store(
                transitions_df.filter("old_total != new_total").drop("n_before")
            )
            revision_columns = {
                "revision_no": F.col("n_before") + 1,
                "as_of_batch": F.lit(batch_id).cast("bigint"),
            }
            revisions_df = with_preceding_aggregates(
                changes_df, PARTICIPATION_KEY, MESSAGE_ORDER
            ).withColumns(revision_columns)
            revisions_table.append(
                revisions_df.select(*_REVISIONS_SCHEMA.names), batch_id
            )

    query = delivery.start(
        amounts_df, skip_empty_batches(write_batch), revisions_table.checkpoint
    )
    return LiveTable(query, lambda: revisions_table.read().drop("as_of_batch"))


def track_new_projects(
    log_df: DataFrame,
    stored_df: DataFrame,
    folder: Folder,
    delivery: StreamTrigger = AVAILABLE_NOW_TRIGGER,
) -> LiveTable:
    """Track projects that appear in the log but not in ``stored_df``, with their actor count and maximum amount.

    ``stored_df`` is read only on the first run in ``folder``; later batches and restarts use the saved project codes.
    """
    stored_codes_df = with_bucket(
        stored_df.select("code_projet").distinct(), ["code_projet"]
    )
    if not (folder / "stored_codes").exists():
        with folder.commit("stored_codes") as staging:
            staging.write(in_slot_order(stored_codes_df))
    stored_codes_df = (folder / "stored_codes").read(stored_codes_df.schema)

    records_df = parse_records(log_df, *PARTICIPATION_KEY, "total_autorise").dropna(
        subset=["code_projet"]
    )
    updates_df = records_df.select(
        *PARTICIPATION_KEY,
        F.col("msg_time").alias("first_time"),
        _initial_message_count(),
        F.col("total_autorise").alias("max_authorised"),
    )
    merge_fn = _make_merge_fn(
        *PARTICIPATION_KEY, first_time=F.min, n_messages=F.sum, max_authorised=F.max
    )
    table = MergeOnReadTable(folder, updates_df.schema, merge_fn)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(merge_fn(batch_df)) as aggregated_df:
            matched_codes_df = lookup_by_keys(
                stored_codes_df,
                with_bucket(aggregated_df, ["code_projet"]),
                ["code_projet"],
            )
            table.append(
                lookup(aggregated_df, matched_codes_df, ["code_projet"], "left_anti"),
                batch_id,
            )

    def read_new_projects() -> DataFrame:
        return (
            table.read()
            .groupBy("code_projet")
            .agg(
                F.min("first_time").alias("first_time"),
                F.sum("n_messages").alias("n_messages"),
                F.count("acteur").alias("n_actors"),
                F.max("max_authorised").alias("max_authorised"),
            )
        )

    return LiveTable(
        delivery.start(updates_df, skip_empty_batches(write_batch), table.checkpoint),
        read_new_projects,
    )
