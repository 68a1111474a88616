"""Order-dependent operators for groups that are too large for one task.

A window function sends a whole group to one task. These operators split a group into contiguous
slices, process the slices in parallel, and combine each with an aggregate of the preceding slices.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from grantline.operators.evaluation import unique_column_name
from grantline.operators.joins import lookup

SLICE_ROWS = 5_000
_MAX_SPLIT_POINTS = 4_096

# Skip sampling for tables that fit in this many slices.
_MIN_SLICES = 5

# Number of log-scale buckets covering values within a factor of e of each other.
_BUCKETS_PER_LOG_UNIT = 256

# monotonically_increasing_id() stores the row offset in this many low bits and the partition ID above them.
_ROW_BITS = 33


def build_report_axis(labels: DataFrame, label_col: str) -> DataFrame:
    """Add a 1-based ``place`` index to a report's distinct labels, so gaps can be filled as with a calendar table."""
    return labels.withColumn("place", F.row_number().over(Window.orderBy(label_col)))


def with_row_index(
    df: DataFrame,
    order_by: list[Column],
    name: str,
    persist: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add a consecutive 0-based row index in the given order. Ties are ordered arbitrarily.

    Rows are range-partitioned, sorted in parallel and persisted; only the partition sizes are summed in a
    single task. Ties are split by source partition ID, so heavily repeated values do not overload a task.
    """
    partitioned_df = df.withColumn(name, F.spark_partition_id()).repartitionByRange(
        *order_by, name
    )
    persisted_df = persist(
        partitioned_df.sortWithinPartitions(*order_by).withColumn(
            name, F.monotonically_increasing_id()
        )
    )

    partition_id = F.shiftright(name, _ROW_BITS)
    offset_col = unique_column_name(persisted_df)
    sizes_df = persisted_df.groupBy(partition_id.alias("part")).count()
    start_index = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets_df = sizes_df.select(
        F.struct(
            "part", (start_index - F.shiftleft("part", _ROW_BITS)).alias("by")
        ).alias(offset_col)
    )
    # The broadcast side has only one row per partition.
    joined_df = persisted_df.join(
        F.broadcast(offsets_df), partition_id == F.col(offset_col)["part"]
    )
    return joined_df.withColumn(name, F.col(name) + F.col(offset_col)["by"]).drop(
        offset_col
    )


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value: str, magnitude: str | None = None
) -> DataFrame:
    """Compute the exact rank of each distinct value within its group.

    ``value`` must be numeric or increase monotonically with ``magnitude``. Returns one row per group and
    value: ``n_equal`` counts the rows with that value, ``n_below`` those with a smaller one, and ``n_group``
    all rows in the group. Ties are aggregated before the shuffle, and the distinct values are split into
    log-scale buckets; monetary amounts span a few thousand of them.
    """
    numeric_value = F.col(magnitude or value).cast("double")
    bucket = F.floor(
        F.signum(numeric_value) * F.log1p(F.abs(numeric_value)) * _BUCKETS_PER_LOG_UNIT
    )
    counts_df = (
        df.groupBy(*keys, value)
        .agg(F.count("*").alias("n_equal"))
        .withColumn("_band", bucket)
    )

    group_window = Window.partitionBy(*keys)
    buckets_df = counts_df.groupBy(*keys, "_band").agg(
        F.sum("n_equal").alias("_n_band")
    )
    buckets_df = buckets_df.select(
        *keys,
        "_band",
        (F.sum("_n_band").over(group_window.orderBy("_band")) - F.col("_n_band")).alias(
            "_below_band"
        ),
        F.sum("_n_band").over(group_window).alias("n_group"),
    )
    rank_in_bucket = F.sum("n_equal").over(
        Window.partitionBy(*keys, "_band").orderBy(value)
    ) - F.col("n_equal")
    ranked_df = lookup(
        counts_df.withColumn("_in_band", rank_in_bucket),
        buckets_df,
        [*keys, "_band"],
        "inner",
    )
    n_below = F.col("_below_band") + F.col("_in_band")
    return ranked_df.select(
        *keys, value, "n_equal", n_below.alias("n_below"), "n_group"
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    maxima: Sequence[str] = (),
    latest: Sequence[str] = (),
    slice_rows: int | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows of each group; ``order_by`` must be unique within a group.

    ``n_before`` counts the preceding rows. ``previous_<column>`` is their maximum for each column in
    ``maxima``, and their last non-null value for each in ``latest``.

    Sampling detects skewed groups and chooses their split points. It affects only the partitioning: the
    result is exact for any split points. ``df`` is scanned several times and should be materialised.
    """
    aggregates = {f"previous_{name}": F.expr(f"max(`{name}`)") for name in maxima}
    aggregates |= {
        f"previous_{name}": F.expr(f"last(`{name}`, true)") for name in latest
    }

    def aggregate_preceding(source_df: DataFrame, window: WindowSpec) -> DataFrame:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        n_before = F.coalesce(F.sum("_n_rows").over(preceding), F.lit(0))
        return source_df.withColumns(
            {"n_before": n_before}
            | {name: agg.over(preceding) for name, agg in aggregates.items()}
        )

    sort_key = F.struct(F.xxhash64(*keys).alias("_group"), *order_by)
    keyed_df = df.withColumns({"_place": sort_key, "_n_rows": F.lit(1).cast("bigint")})
    slice_number = _slice_number(keyed_df, slice_rows or SLICE_ROWS)
    if slice_number is None:
        return aggregate_preceding(
            keyed_df, Window.partitionBy(*keys).orderBy(*order_by)
        ).drop("_place", "_n_rows")

    sliced_df = keyed_df.withColumn("_slice", slice_number)
    slice_aggregates_df = (
        sliced_df.filter(F.col("_slice").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(
            F.count("*").alias("_n_rows"),
            *[F.max(name).alias(name) for name in maxima],
            *[
                F.expr(
                    f"max_by(`{name}`, if(`{name}` IS NULL, NULL, _place)) AS `{name}`"
                )
                for name in latest
            ],
        )
    )
    # Prepend a seed row with a null sort key to each slice, carrying the aggregates of all preceding slices.
    seed_rows_df = aggregate_preceding(
        slice_aggregates_df, Window.partitionBy(*keys).orderBy("_slice")
    ).selectExpr(
        *keys,
        "_slice",
        "n_before AS _n_rows",
        *[f"`previous_{name}` AS `{name}`" for name in (*maxima, *latest)],
    )
    seeded_df = sliced_df.unionByName(seed_rows_df, allowMissingColumns=True)
    result_df = aggregate_preceding(
        seeded_df,
        Window.partitionBy(*keys, "_slice").orderBy(F.col("_place").asc_nulls_first()),
    )
    return result_df.filter(F.col("_place").isNotNull()).drop(
        "_place", "_n_rows", "_slice"
    )


def _slice_number(keyed_df: DataFrame, slice_rows: int) -> Column | None:
    """Return a column mapping ``_place`` to a slice number (null outside skewed groups), or None if there is no skew."""
    n_rows = keyed_df.count()
    if n_rows <= _MIN_SLICES * slice_rows:
        return None
    sample_df = keyed_df.select("_place").sample(
        min(1 / slice_rows, _MAX_SPLIT_POINTS / n_rows), seed=0
    )
    skewed_df = sample_df.withColumn(
        "_hits", F.count("*").over(Window.partitionBy("_place._group"))
    ).filter("_hits > 1")
    split_points_json = skewed_df.agg(F.to_json(F.collect_list("_place"))).first()[0]
    group_hashes = [
        split_point["_group"] for split_point in json.loads(split_points_json)
    ]
    if not group_hashes:
        return None

    # Embed the split points (roughly _MAX_SPLIT_POINTS at most) as one literal and binary-search it for each row.
    split_points = F.sort_array(
        F.from_json(
            F.lit(split_points_json), ArrayType(keyed_df.schema["_place"].dataType)
        )
    )
    strides = F.lit(
        [2**power for power in reversed(range(len(group_hashes).bit_length()))]
    )
    slice_number = F.aggregate(
        strides,
        F.lit(0),
        lambda acc, stride: acc
        + F.when(
            F.get(split_points, acc + stride - 1) <= F.col("_place"), stride
        ).otherwise(0),
    )
    return F.when(F.col("_place._group").isin(sorted(set(group_hashes))), slice_number)
