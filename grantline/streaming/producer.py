"""Producers that publish polled snapshots, flat files and stored rows to the message log."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grantline.functions.dates import to_utc_ntz
from grantline.functions.identity import deterministic_uuid
from grantline.functions.json import record_json
from grantline.functions.markers import nullify_nan_markers
from grantline.operators.evaluation import persisted, spread
from grantline.operators.messages import BATCH, REALTIME, encode
from grantline.operators.snapshot_diffs import (
    POLL_OUTCOMES_SCHEMA,
    POLLS_PER_CHUNK,
    PollOutcome,
    count_fingerprints_by_poll,
    compute_poll_outcomes,
    get_required_poll_ids,
    select_new_lines,
    outcomes_to_df,
    iter_poll_chunks,
    get_poll_fingerprints,
)
from grantline.operators.snapshots import (
    LINE_KEY,
    read_fingerprinted_records,
    filter_by_poll_ids,
    read_records,
)
from grantline.schema import BINARY, LONG, make_schema
from grantline.session import ADAPTIVE_CACHE_CONF, setting
from grantline.sources.batch_tables import BatchTable
from grantline.sources.folders import Folder
from grantline.sources.log import MessageLog, open_log
from grantline.sources.tables import read_table, stream_table
from grantline.streaming.delivery import AVAILABLE_NOW_TRIGGER, StreamTrigger
from grantline.streaming.file_producer import FileProducer

logger = logging.getLogger(__name__)

INGEST_MODES = (REALTIME, BATCH)
_LINEAGE_COLUMNS = (*LINE_KEY, "fetched_at")


class SavedSnapshot:
    """Persisted producer state: the distinct fingerprints of the latest poll that contained new records."""

    _PREFIX = "snapshot-"
    _SCHEMA = make_schema(poll_id=LONG, fingerprint=BINARY)

    def __init__(self, folder: Folder):
        self.folder = folder
        self.checkpoint = folder / "_checkpoint"

    def poll_id(self) -> int | None:
        """Return the ID of the saved poll, or None if no poll has been saved yet."""
        return self.folder.highest(self._PREFIX)

    def read(self, poll_id: int) -> DataFrame:
        return (self.folder / f"{self._PREFIX}{poll_id}").read(self._SCHEMA)

    def replace(self, poll_id: int, fingerprints_df: DataFrame) -> None:
        with self.folder.commit(f"{self._PREFIX}{poll_id}") as staging:
            staging.write(
                filter_by_poll_ids(fingerprints_df, [poll_id])
                .select(*self._SCHEMA.names)
                .distinct()
            )


class SnapshotProducer:
    """Publishes the records of each poll that are not in the saved snapshot.

    The ``polls`` table is read as a stream. A poll's row acts as the commit marker for its lines, so it
    must be written after them. Messages are published before the snapshot is saved, so a crash in between
    retries the same append under the same idempotency key instead of losing records. ``reports`` stores one row
    per poll with the number of records published. A poll older than the saved snapshot is marked ``late`` and
    publishes nothing, because its data is stale.
    """

    def __init__(
        self,
        data_dir: str,
        log: MessageLog,
        saved_snapshot: SavedSnapshot,
        polls_per_step: int = POLLS_PER_CHUNK,
    ):
        self.spark = saved_snapshot.folder.spark
        self.data_dir = data_dir
        self.log = log
        self.saved = saved_snapshot
        self.reports = BatchTable(
            saved_snapshot.folder / "reports", POLL_OUTCOMES_SCHEMA
        )
        self.polls_per_step = polls_per_step
        self.n_sent = 0

    def start(
        self, polls_df: DataFrame, delivery: StreamTrigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Check that the log is reachable, then start publishing from a stream of polls."""
        self.log.check_reachable()
        return delivery.start(polls_df, self._publish_batch, self.saved.checkpoint)

    def run(self, delivery: StreamTrigger = AVAILABLE_NOW_TRIGGER) -> int:
        """Follow the ``polls`` table until the stream ends, and return the number of messages sent."""
        self.start(
            stream_table(self.spark, self.data_dir, "polls"), delivery
        ).awaitTermination()
        return self.n_sent

    def _publish_batch(self, polls_df: DataFrame, batch_id: int) -> None:
        for chunk in iter_poll_chunks(polls_df, self.polls_per_step):
            for result in self._publish_step(polls_df, chunk):
                logger.info(
                    "poll %d: %s, %d records sent",
                    result.poll_id,
                    result.outcome,
                    result.n_sent,
                )

    def _publish_step(
        self, polls_df: DataFrame, chunk: Sequence[Row]
    ) -> list[PollOutcome]:
        saved_poll_id = self.saved.poll_id()
        pending_polls = [
            poll
            for poll in chunk
            if saved_poll_id is None or poll.poll_id > saved_poll_id
        ]
        all_lines_df = read_table(
            polls_df.sparkSession, self.data_dir, "snapshot_lines"
        )
        valid_poll_ids = [poll.poll_id for poll in pending_polls if poll.good]
        lines_df = spread(filter_by_poll_ids(all_lines_df, valid_poll_ids))
        # The initial poll is published in full, so serialize its records in the same pass that parses them.
        initial_poll_ids = valid_poll_ids[:1] if saved_poll_id is None else []
        json_col = F.when(F.col("poll_id").isin(initial_poll_ids), record_json()).alias(
            "json"
        )
        with persisted(
            read_fingerprinted_records(polls_df, lines_df, _LINEAGE_COLUMNS).select(
                *_LINEAGE_COLUMNS, "fingerprint", json_col
            )
        ) as parsed_df:
            fingerprints_df = parsed_df.select(*LINE_KEY, "fingerprint")
            if saved_poll_id is not None:
                fingerprints_df = fingerprints_df.unionByName(
                    self.saved.read(saved_poll_id), allowMissingColumns=True
                )
            fingerprint_counts_df = count_fingerprints_by_poll(
                fingerprints_df, get_required_poll_ids(chunk, saved_poll_id)
            )
            with setting(
                fingerprint_counts_df.sparkSession, ADAPTIVE_CACHE_CONF
            ), persisted(fingerprint_counts_df):
                outcomes = compute_poll_outcomes(
                    fingerprint_counts_df, chunk, saved_poll_id
                )
                changed_poll_ids = [
                    outcome.poll_id for outcome in outcomes if outcome.n_sent
                ]
                if changed_poll_ids:
                    incremental_outcomes = [
                        outcome
                        for outcome in outcomes
                        if outcome.poll_id not in initial_poll_ids
                    ]
                    new_lines_df = select_new_lines(
                        lines_df,
                        fingerprints_df,
                        fingerprint_counts_df,
                        incremental_outcomes,
                    )
                    records_df = read_records(
                        polls_df, new_lines_df, _LINEAGE_COLUMNS
                    ).select(*_LINEAGE_COLUMNS, record_json().alias("json"))
                    records_df = records_df.unionByName(
                        filter_by_poll_ids(parsed_df, initial_poll_ids).drop(
                            "fingerprint"
                        )
                    )
                    self.n_sent += self.log.append(
                        f"polls-{changed_poll_ids[0]}-{changed_poll_ids[-1]}",
                        _encode_poll_messages(records_df),
                    )
                self.reports.append(
                    outcomes_to_df(self.spark, outcomes).coalesce(1), chunk[0].poll_id
                )
                if changed_poll_ids:
                    self.saved.replace(
                        changed_poll_ids[-1],
                        get_poll_fingerprints(
                            fingerprint_counts_df, changed_poll_ids[-1]
                        ),
                    )
        return outcomes


def _encode_poll_messages(records_df: DataFrame) -> DataFrame:
    key = deterministic_uuid(*_LINEAGE_COLUMNS)
    timestamp = F.col("fetched_at")
    return encode(
        records_df,
        value=F.col("json"),
        key=key,
        time=timestamp,
        source_type=REALTIME,
        trace=LINE_KEY,
    )


def republish_table(stored_df: DataFrame, log: MessageLog) -> int:
    """Publish every stored row as strict JSON, keyed by its uuid, and return the number of messages."""
    log.check_reachable()
    now = to_utc_ntz(F.current_timestamp())
    messages_df = encode(
        nullify_nan_markers(stored_df),
        value=record_json(),
        key=F.col("uuid"),
        time=now,
        source_type=BATCH,
    )
    n_sent = (
        0
        if stored_df.isEmpty()
        else log.append(f"table-{uuid.uuid4().hex}", messages_df)
    )
    logger.info("stored table: %d rows sent", n_sent)
    return n_sent


def ingest(
    spark: SparkSession,
    data_dir: str,
    log_location: str,
    state_dir: str,
    mode: str = REALTIME,
    delivery: StreamTrigger = AVAILABLE_NOW_TRIGGER,
) -> int:
    """Publish polls (or flat files, in batch mode) to the log and return the number of messages."""
    if mode not in INGEST_MODES:
        raise ValueError(
            f"unknown ingestion mode {mode!r}: use one of {', '.join(INGEST_MODES)}"
        )
    log = open_log(spark, log_location)
    state_folder = Folder(spark, state_dir)
    if mode == BATCH:
        return (
            FileProducer(log, state_folder / "files")
            .run(stream_table(spark, data_dir, "flat_files"), delivery)
            .n_sent
        )
    return SnapshotProducer(data_dir, log, SavedSnapshot(state_folder)).run(delivery)
