import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from grantline.operators import joins, ordered
from grantline.operators.evaluation import spread
from grantline.operators.joins import broadcast_if_small, lookup
from grantline.operators.ordered import compute_value_ranks, with_preceding_aggregates
from grantline.plans.registry import discover_jobs
from grantline.session import SKEW_JOIN_CONF
from grantline.sources.folders import materialise
from tests.support.tables import assert_same_rows, collect_rows

# Make Spark plan small test tables as if they were very large.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame in which a third of the rows have a null key."""
    configure(LARGE_TABLE_CONF)
    return spark.range(60_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 5000) AS key"
    )


def get_largest_task_share(df) -> float:
    partition_ids = df.select(F.spark_partition_id().alias("task"), "*").toArrow()[
        "task"
    ]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_lookup_splits_hot_key_against_unmaterialised_aggregate(skewed):
    joined_df = lookup(skewed, skewed.groupBy("key").count(), ["key"])
    assert get_largest_task_share(joined_df) < 0.1
    assert joined_df.filter("key IS NULL AND count = 20000").count() == 20_000


def test_materialise_splits_hot_key_with_default_session_config(
    spark, skewed, configure
):
    configure(dict.fromkeys(SKEW_JOIN_CONF, "false"))
    joined_df = skewed.fillna(0).join(
        spark.range(5_000).selectExpr("id % 5000 AS key"), "key"
    )
    per_task = joined_df.withColumn("task", F.spark_partition_id()).groupBy(
        "key", "task"
    )
    task_counts_df = per_task.agg(
        F.count("*").alias("n_rows"), F.max("id").alias("last_id")
    )
    assert max(row.n_rows for row in materialise(task_counts_df).collect()) < 10_000
    assert max(row.n_rows for row in task_counts_df.collect()) >= 20_000


def test_preceding_aggregates_split_skewed_group(skewed):
    assert (
        get_largest_task_share(
            with_preceding_aggregates(skewed, ["key"], ["id"], slice_rows=300)
        )
        < 0.15
    )


def test_ranking_splits_skewed_group(skewed):
    assert get_largest_task_share(compute_value_ranks(skewed, ["key"], "id")) < 0.1


@pytest.mark.parametrize("slice_rows", [7, 90, 5_000])
def test_sliced_preceding_aggregates_match_single_window_per_group(spark, slice_rows):
    rng = random.Random(slice_rows)
    keys = ["hot"] * 5 + [None, None, "a", "b"]
    values = [None] * 12 + list(range(5))
    rows = [
        (
            rng.choice([*keys, str(n)]),
            rng.randrange(40),
            n,
            rng.choice(values),
            rng.random(),
        )
        for n in range(900)
    ]
    df = spark.createDataFrame(
        rows, "key string, time int, id int, sparse int, size double"
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("time", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregates = {
        "n_before": F.count("*"),
        "previous_size": F.max("size"),
        "previous_sparse": F.last("sparse", True),
    }
    expected_df = df.withColumns(
        {name: agg.over(preceding_window) for name, agg in aggregates.items()}
    )
    actual_df = with_preceding_aggregates(
        df,
        ["key"],
        ["time", "id"],
        maxima=["size"],
        latest=["sparse"],
        slice_rows=slice_rows,
    )
    assert_same_rows(actual_df, collect_rows(expected_df))


@pytest.mark.parametrize(
    "name",
    [
        "stable_record_keys",
        "log_offset_audit",
        "stream_amount_revisions",
        "write_change_audit",
    ],
)
def test_slicing_does_not_change_job_output(spark, odd, monkeypatch, name):
    unsliced_rows = collect_rows(discover_jobs()[name](spark, odd.dir))
    monkeypatch.setattr(ordered, "SLICE_ROWS", 2)
    assert_same_rows(discover_jobs()[name](spark, odd.dir), unsliced_rows)


def test_ranks_are_exact_across_signs_magnitudes_and_ties(spark):
    rng = random.Random(0)
    values = [
        rng.choice([-1, 0, 1, 1])
        * rng.choice([5.0, 1e6 + rng.random(), 10 ** rng.uniform(-3, 15)])
        for _ in range(400)
    ]
    expected = [
        {
            "value": value,
            "n_equal": values.count(value),
            "n_below": sum(v < value for v in values),
            "n_group": 400,
        }
        for value in set(values)
    ]
    assert_same_rows(
        compute_value_ranks(spark.createDataFrame(values, "double"), [], "value"),
        expected,
    )


@pytest.mark.parametrize("max_rows, broadcast", [(10, True), (9, False)])
def test_table_is_broadcast_only_within_row_limit(
    spark, skewed, capsys, monkeypatch, max_rows, broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", max_rows)
    skewed.join(broadcast_if_small(spark.range(10)), "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


def test_table_over_byte_limit_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    long_keys_df = spark.range(10).selectExpr("repeat('x', 1001) AS key")
    assert broadcast_if_small(long_keys_df) is long_keys_df


@pytest.mark.parametrize(
    "name",
    [
        "table_drop_replays",
        "snapshot_poll_publish",
        "stream_new_projects",
        "upsert_ignore_nulls",
        "write_change_audit",
        "region_totals_maintenance",
        "snapshot_history",
        "territory_backfill",
        "amount_outliers",
        "top_actors_per_region",
    ],
)
def test_disabling_broadcast_joins_does_not_change_job_output(
    spark, odd, configure, monkeypatch, name
):
    rows_with_broadcast = collect_rows(discover_jobs()[name](spark, odd.dir))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert_same_rows(discover_jobs()[name](spark, odd.dir), rows_with_broadcast)


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    partitioned_df = spark.range(
        100, numPartitions=spark.sparkContext.defaultParallelism
    )
    assert spread(partitioned_df) is partitioned_df
    assert spread(spark.range(100, numPartitions=1)).count() == 100
