"""Heavy-hitter detection: finds the most frequent actors in the log using bounded state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantline.operators.evaluation import persisted
from grantline.operators.messages import parse_records
from grantline.schema import LONG, STRING, make_schema
from grantline.sources.folders import Folder, Manifest
from grantline.sources.tables import create_small_df
from grantline.streaming.delivery import (
    AVAILABLE_NOW_TRIGGER,
    StreamTrigger,
    LiveTable,
    skip_empty_batches,
)

_SUMMARY_SCHEMA = make_schema(acteur=STRING, approx_messages=LONG)
_PREFIX = "summary-"


def build_misra_gries_summary(counts_df: DataFrame, n_counters: int) -> DataFrame:
    """Reduce per-actor message counts to a Misra-Gries summary of at most ``n_counters`` actors.

    The top actors are kept, each decremented by the count of the first actor excluded. After any number of
    merges, a count is underestimated by at most ``total / (n_counters + 1)`` (Agarwal et al.,
    "Mergeable summaries", 2012). The remainder goes to a row with a null actor, so the total stays exact.
    """
    with persisted(
        counts_df.groupBy("acteur").agg(F.sum("approx_messages").alias("n"))
    ) as actor_counts_df:
        total = actor_counts_df.agg(F.sum("n")).first()[0]
        top_actors = (
            actor_counts_df.filter("acteur IS NOT NULL")
            .orderBy(F.desc("n"))
            .take(n_counters + 1)
        )
    decrement = top_actors[n_counters].n if len(top_actors) > n_counters else 0
    estimates = {actor: n - decrement for actor, n in top_actors if n > decrement}
    estimates[None] = total - sum(estimates.values())
    summary_rows = [
        {"acteur": actor, "approx_messages": n} for actor, n in estimates.items()
    ]
    return create_small_df(counts_df.sparkSession, summary_rows, _SUMMARY_SCHEMA)


def track_frequent_actors(
    log_df: DataFrame,
    folder: Folder,
    delivery: StreamTrigger = AVAILABLE_NOW_TRIGGER,
    *,
    min_share: float = 0.004,
    n_counters: int = 1_000,
) -> LiveTable:
    """Track actors whose estimated count is at least ``min_share`` of all messages with a non-null actor.

    There are no false positives, and every actor above ``min_share + 1 / n_counters`` is reported.
    """
    records_df = parse_records(log_df, "acteur").dropna(subset=["acteur"])
    actors_df = records_df.selectExpr("acteur", "1L AS approx_messages")
    manifest = Manifest(folder / "_manifest")

    def read_summary() -> DataFrame:
        batch_id = manifest.read()
        if batch_id is None:
            return create_small_df(folder.spark, [], _SUMMARY_SCHEMA)
        return (folder / f"{_PREFIX}{batch_id}").read(_SUMMARY_SCHEMA)

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        if not (folder / f"{_PREFIX}{batch_id}").exists():
            with folder.commit(f"{_PREFIX}{batch_id}") as staging:
                staging.write(
                    build_misra_gries_summary(
                        batch_df.unionByName(read_summary()), n_counters
                    ).coalesce(1)
                )
        manifest.write(batch_id)

    def read_frequent_actors() -> DataFrame:
        counts_df = read_summary()
        with_total_df = counts_df.withColumn(
            "n_total", counts_df.agg(F.sum("approx_messages")).scalar()
        )
        return with_total_df.filter(
            F.col("acteur").isNotNull()
            & (F.col("approx_messages") >= F.col("n_total") * min_share)
        )

    return LiveTable(
        delivery.start(
            actors_df, skip_empty_batches(update_summary), folder / "_checkpoint"
        ),
        read_frequent_actors,
    )
