"""Detect new records by diffing snapshots.

A record is new if the baseline snapshot contains no equal record. All duplicates of a new record are kept,
and a single match in the baseline excludes them all, so this is an anti join rather than EXCEPT or EXCEPT ALL.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from grantline.operators.joins import fits_broadcast, lookup
from grantline.operators.snapshots import (
    LINE_KEY,
    read_fingerprinted_records,
    get_latest_poll_ids,
    filter_by_poll_ids,
    poll_headings,
)
from grantline.schema import LONG, STRING, make_schema
from grantline.sources.batch_tables import BatchTable
from grantline.sources.folders import scratch_folder
from grantline.sources.tables import create_small_df

POLLS_PER_CHUNK = 32

POLL_OUTCOMES_SCHEMA = make_schema(
    poll_id=LONG,
    outcome=STRING,
    n_records=LONG,
    n_sent=LONG,
    saved_poll_id=LONG,
    n_saved=LONG,
)


@dataclass(frozen=True)
class PollOutcome:
    """The result of one poll: its record counts and the saved snapshot before and after it."""

    poll_id: int
    outcome: str
    n_records: int
    n_sent: int
    compared_with: int | None
    saved_poll_id: int | None
    n_saved: int


def outcomes_to_df(spark: SparkSession, outcomes: Sequence[PollOutcome]) -> DataFrame:
    """Convert poll outcomes to a DataFrame with ``POLL_OUTCOMES_SCHEMA``."""
    return create_small_df(spark, list(map(asdict, outcomes)), POLL_OUTCOMES_SCHEMA)


def diff_latest_snapshot(polls_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the records in the latest successful poll that are absent from the previous successful poll."""
    poll_ids = get_latest_poll_ids(polls_df, 2)
    records_df = read_fingerprinted_records(polls_df, lines_df)
    baseline_df = (
        filter_by_poll_ids(records_df, poll_ids[1:]).select("fingerprint").distinct()
    )
    return lookup(
        filter_by_poll_ids(records_df, poll_ids[:1]),
        baseline_df,
        ["fingerprint"],
        "left_anti",
    ).drop("fingerprint")


def iter_poll_chunks(
    polls_df: DataFrame, chunk_size: int = POLLS_PER_CHUNK
) -> Iterator[list[Row]]:
    """Yield ``(poll_id, good)`` rows in poll order, in chunks of at most ``chunk_size``."""
    sorted_polls_df = polls_df.select(
        "poll_id", poll_headings().isNotNull().alias("good")
    ).orderBy("poll_id")
    chunk = sorted_polls_df.take(chunk_size)
    while chunk:
        yield chunk
        chunk = (
            sorted_polls_df.filter(F.col("poll_id") > chunk[-1].poll_id).take(
                chunk_size
            )
            if len(chunk) == chunk_size
            else []
        )


def count_fingerprints_by_poll(
    fingerprints_df: DataFrame, poll_ids: Sequence[int]
) -> DataFrame:
    """Return one row per fingerprint, with an occurrence count column for each of the given polls."""
    count_exprs = [
        F.count_if(F.col("poll_id") == poll_id).alias(_poll_count_column(poll_id))
        for poll_id in sorted(set(poll_ids))
    ]
    return fingerprints_df.groupBy("fingerprint").agg(*count_exprs)


def get_poll_fingerprints(counts_df: DataFrame, poll_id: int) -> DataFrame:
    """Return poll_id and fingerprint for one poll's distinct records, given ``count_fingerprints_by_poll`` output."""
    in_poll_df = counts_df.filter(F.col(_poll_count_column(poll_id)) > 0)
    return in_poll_df.select(
        F.lit(poll_id).cast("bigint").alias("poll_id"), "fingerprint"
    )


def _poll_count_column(poll_id: int) -> str:
    return f"in_poll_{poll_id}"


def get_required_poll_ids(chunk: Sequence[Row], saved_poll_id: int | None) -> list[int]:
    """Return the poll IDs in a chunk, plus that of the saved snapshot if there is one."""
    return [poll.poll_id for poll in chunk] + (
        [] if saved_poll_id is None else [saved_poll_id]
    )


def compute_poll_outcomes(
    counts_df: DataFrame, chunk: Sequence[Row], saved_poll_id: int | None
) -> list[PollOutcome]:
    """Diff each poll in a chunk against the saved snapshot, which is replaced whenever a poll has new records.

    ``counts_df`` is the output of ``count_fingerprints_by_poll`` for the chunk and the saved snapshot. Each
    poll's baseline depends on the polls before it. To avoid one job per poll, a single job counts each poll's
    new records against every possible baseline, and the sequence is resolved on the driver from that small
    result. A poll that is no newer than the saved snapshot is marked ``late`` and is not diffed.
    """
    late_poll_ids = {
        poll.poll_id
        for poll in chunk
        if saved_poll_id is not None and poll.poll_id <= saved_poll_id
    }
    candidate_ids = [
        poll.poll_id
        for poll in chunk
        if poll.good and poll.poll_id not in late_poll_ids
    ]
    if saved_poll_id is not None:
        candidate_ids.insert(0, saved_poll_id)
    stats_by_poll = (
        _count_new_records(counts_df, candidate_ids) if candidate_ids else {}
    )

    outcomes = []
    for poll in chunk:
        baseline_id = saved_poll_id
        stats = stats_by_poll.get(poll.poll_id)
        n_records = n_sent = stats.n_records if stats else 0
        if stats and baseline_id is not None:
            n_sent = stats.n_new[candidate_ids.index(baseline_id)]
        if n_sent:
            saved_poll_id = poll.poll_id
        outcome = (
            "sent"
            if n_sent
            else (
                "late"
                if poll.poll_id in late_poll_ids
                else "nothing_new" if poll.good else "failed"
            )
        )
        n_saved = (
            0 if saved_poll_id is None else stats_by_poll[saved_poll_id].n_distinct
        )
        outcomes.append(
            PollOutcome(
                poll.poll_id,
                outcome,
                n_records,
                n_sent,
                baseline_id,
                saved_poll_id,
                n_saved,
            )
        )
    return outcomes


def _count_new_records(counts_df: DataFrame, poll_ids: Sequence[int]) -> dict[int, Row]:
    """Return n_records, n_distinct and n_new per non-empty poll; ``n_new[i]`` counts records absent from the i-th poll."""
    n_new_sql = ", ".join(
        f"sum(if(copies[{baseline_index}] = 0, n, 0))"
        for baseline_index in range(len(poll_ids))
    )
    stats_df = (
        counts_df.select(F.array(*map(_poll_count_column, poll_ids)).alias("copies"))
        .select("copies", F.posexplode("copies").alias("place", "n"))
        .filter("n > 0")
        .groupBy("place")
        .agg(
            F.sum("n").alias("n_records"),
            F.count("*").alias("n_distinct"),
            F.expr(f"array({n_new_sql}) AS n_new"),
        )
    )
    return {poll_ids[row.place]: row for row in stats_df.collect()}


def select_new_lines(
    lines_df: DataFrame,
    fingerprints_df: DataFrame,
    counts_df: DataFrame,
    outcomes: Sequence[PollOutcome],
) -> DataFrame:
    """Select the lines with new records, matched by fingerprint. A poll with no baseline contributes all its lines."""
    sent_outcomes = [outcome for outcome in outcomes if outcome.n_sent]
    initial_load_df = filter_by_poll_ids(
        lines_df,
        [outcome.poll_id for outcome in sent_outcomes if outcome.compared_with is None],
    )
    incremental_outcomes = [
        outcome for outcome in sent_outcomes if outcome.compared_with is not None
    ]
    if not incremental_outcomes:
        return initial_load_df

    def poll_id_if_new(outcome: PollOutcome) -> Column:
        current_count = F.col(_poll_count_column(outcome.poll_id))
        baseline_count = F.col(_poll_count_column(outcome.compared_with))
        return F.when(
            (current_count > 0) & (baseline_count == 0),
            F.lit(outcome.poll_id).cast("bigint"),
        )

    def maybe_broadcast(keys_df: DataFrame) -> DataFrame:
        return (
            F.broadcast(keys_df)
            if fits_broadcast(sum(outcome.n_sent for outcome in incremental_outcomes))
            else keys_df
        )

    poll_ids = [outcome.poll_id for outcome in incremental_outcomes]
    new_fingerprints_df = counts_df.select(
        F.explode(F.array(*map(poll_id_if_new, incremental_outcomes))).alias("poll_id"),
        "fingerprint",
    ).dropna()
    new_records_df = lookup(
        filter_by_poll_ids(fingerprints_df, poll_ids),
        maybe_broadcast(new_fingerprints_df),
        ["poll_id", "fingerprint"],
        "left_semi",
    )
    line_keys_df = maybe_broadcast(new_records_df.select(*LINE_KEY))
    return initial_load_df.unionByName(
        filter_by_poll_ids(lines_df, poll_ids).join(
            line_keys_df, list(LINE_KEY), "left_semi"
        )
    )


def compute_poll_metrics(
    polls_df: DataFrame, lines_df: DataFrame, polls_per_step: int = POLLS_PER_CHUNK
) -> DataFrame:
    """Compute per-poll metrics: lines fetched, records read and sent, and the resulting saved snapshot."""
    fingerprints_df = read_fingerprinted_records(polls_df, lines_df)
    outcomes_table = BatchTable(
        scratch_folder(polls_df.sparkSession), POLL_OUTCOMES_SCHEMA
    )
    saved_poll_id = None
    outcomes_table.create()
    for batch_id, chunk in enumerate(iter_poll_chunks(polls_df, polls_per_step)):
        poll_ids = get_required_poll_ids(chunk, saved_poll_id)
        outcomes = compute_poll_outcomes(
            count_fingerprints_by_poll(
                filter_by_poll_ids(fingerprints_df, poll_ids), poll_ids
            ),
            chunk,
            saved_poll_id,
        )
        outcomes_table.append(
            outcomes_to_df(polls_df.sparkSession, outcomes).coalesce(1), batch_id
        )
        saved_poll_id = outcomes[-1].saved_poll_id

    outcomes_df = outcomes_table.read()
    metrics_df = outcomes_df.join(
        lines_df.groupBy("poll_id").count(), "poll_id", "left"
    )
    n_lines = F.coalesce("count", F.lit(0)).alias("n_lines")
    return metrics_df.select(
        "poll_id", "outcome", n_lines, "n_records", "n_sent", "saved_poll_id", "n_saved"
    )
