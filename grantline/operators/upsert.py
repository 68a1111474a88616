"""Column-level upserts into the stored table, where a null field leaves the existing value unchanged.

A cell is a struct of write timestamp, write id and value. Taking the maximum cell gives last-write-wins
semantics, so the merge is idempotent and independent of write order and batching.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from grantline.functions.identity import UUID_PATTERN
from grantline.functions.markers import nullify_nan_markers
from grantline.functions.money import add_up, exact_sum
from grantline.functions.text import concat_flag_names
from grantline.operators.joins import broadcast_if_small, lookup, split_unmatched_rows
from grantline.operators.ordered import build_report_axis, with_preceding_aggregates
from grantline.schema import (
    FIELD_TYPES,
    FIELDS,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from grantline.sources.folders import materialise

CELLS_SCHEMA = make_schema(
    uuid=STRING,
    **{
        name: make_schema(written_at=TIMESTAMP_NTZ, write_id=LONG, value=data_type)
        for name, data_type in FIELD_TYPES.items()
    },
)

_REGION_TOTAL_FIELDS = ("libelle_region", "total_autorise")


def find_null_key_writes(writes_df: DataFrame) -> DataFrame:
    """Return the writes that cannot be applied because their uuid is null."""
    return writes_df.filter("uuid IS NULL")


def _drop_null_keys(writes_df: DataFrame) -> DataFrame:
    return writes_df.filter("uuid IS NOT NULL")


def to_cells(
    writes_df: DataFrame,
    keys: Sequence[str] = ("uuid",),
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Drop writes with a null uuid and wrap each non-null field in a cell struct."""
    cell_exprs = [
        f"if({name} IS NULL, NULL, struct(written_at, write_id, {name} AS value)) AS {name}"
        for name in fields
    ]
    return _drop_null_keys(writes_df).selectExpr(*keys, *cell_exprs)


def latest_cells(cells: DataFrame, keys: Sequence[str] = ("uuid",)) -> DataFrame:
    """Return the latest cell of each field per key. Partial aggregation reduces hot keys before the shuffle."""
    return cells.groupBy(*keys).agg(
        *[
            F.expr(f"max({name}) AS {name}")
            for name in cells.columns
            if name not in keys
        ]
    )


def extract_cell_values(cells: DataFrame) -> DataFrame:
    """Unwrap cell structs into plain values matching the stored table's schema."""
    return cells.selectExpr("uuid", *[f"{name}.value AS {name}" for name in FIELDS])


def _pack_stored_fields(
    stored_df: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    return stored_df.selectExpr("uuid", f"struct({', '.join(fields)}) AS stored")


def merge_writes(stored_df: DataFrame, writes_df: DataFrame) -> DataFrame:
    """Upsert the writes into the stored table; ``outcome`` marks each row as inserted, written or untouched."""
    updates_df = extract_cell_values(latest_cells(to_cells(writes_df))).withColumn(
        "written", F.lit(True)
    )
    target_df, unmatched_df = split_unmatched_rows(stored_df, writes_df.select("uuid"))
    merged_df = updates_df.join(
        _pack_stored_fields(target_df), "uuid", "full"
    ).selectExpr(
        "uuid",
        "CASE WHEN stored IS NULL THEN 'inserted' WHEN written THEN 'written' ELSE 'untouched' END AS outcome",
        *[f"coalesce({name}, stored.{name}) AS {name}" for name in FIELDS],
    )
    return merged_df.unionByName(
        unmatched_df.selectExpr("uuid", "'untouched' AS outcome", *FIELDS)
    )


def find_key_violations(stored_df: DataFrame, writes_df: DataFrame) -> DataFrame:
    """Return the uuids that are null, malformed, or would be duplicates after appending the writes."""
    pending_df = (
        writes_df.select("write_id", "uuid")
        .distinct()
        .selectExpr("uuid", "false AS is_stored")
    )
    key_counts_df = (
        stored_df.selectExpr("uuid", "true AS is_stored")
        .unionByName(pending_df)
        .groupBy("uuid")
        .agg(
            F.count_if("is_stored").alias("n_stored"),
            F.count_if(~F.col("is_stored")).alias("n_writes"),
        )
    )
    violation_type = (
        F.when(F.col("uuid").isNull(), "null")
        .when(~F.col("uuid").rlike(UUID_PATTERN), "malformed")
        .when(F.col("n_stored") + F.col("n_writes") > 1, "repeated")
    )
    return key_counts_df.select(
        "uuid", violation_type.alias("problem"), "n_stored", "n_writes"
    ).filter("problem IS NOT NULL")


def audit_changes(stored_df: DataFrame, writes_df: DataFrame) -> DataFrame:
    """List the fields changed by each distinct keyed write, applying each uuid's writes in timestamp order."""
    deduplicated_df = materialise(
        _drop_null_keys(writes_df).drop("batch_id").distinct()
    )
    with_previous_df = with_preceding_aggregates(
        deduplicated_df, ["uuid"], ["written_at", "write_id"], latest=FIELDS
    )
    change_flags = {
        name: F.expr(
            f"{name} IS NOT NULL AND NOT ({name} <=> coalesce(previous_{name}, stored.{name}))"
        )
        for name in FIELDS
    }
    target_df, _ = split_unmatched_rows(stored_df, deduplicated_df.select("uuid"))
    audit_df = lookup(
        with_previous_df, _pack_stored_fields(target_df), ["uuid"]
    ).withColumn("changed_fields", concat_flag_names(change_flags))
    change_type = (
        F.when(F.col("stored").isNull() & (F.col("n_before") == 0), "insert")
        .when(F.col("changed_fields") != "", "update")
        .otherwise("no_change")
    )
    return audit_df.select(
        "write_id", "uuid", "changed_fields", change_type.alias("effect")
    )


def changes_by_batch(
    stored_df: DataFrame,
    writes_df: DataFrame,
    format_value: Callable[[Column, DataType], Column],
) -> DataFrame:
    """Return the state of each row after every batch that inserted it or changed its values.

    ``format_value`` is applied after the writes are merged; the formatted values are compared and returned.
    """

    def format_fields(struct_name: str) -> list[Column]:
        return [
            format_value(F.col(f"{struct_name}.{name}"), data_type).alias(name)
            for name, data_type in FIELD_TYPES.items()
        ]

    states_df = _compute_before_after_states(stored_df, writes_df, FIELDS)
    before_cols = format_fields("before")
    after_cols = format_fields("after")
    changed_df = states_df.filter(
        F.col("before").isNull()
        | ~F.struct(*before_cols).eqNullSafe(F.struct(*after_cols))
    )
    return changed_df.select(
        "batch_id",
        "uuid",
        F.expr("if(before IS NULL, 'inserted', 'updated') AS change"),
        *after_cols,
    )


def region_totals_by_batch(stored_df: DataFrame, writes_df: DataFrame) -> DataFrame:
    """Return the row count and authorised amount per region as of each batch of writes.

    The table is aggregated once and the totals are then maintained incrementally: each batch subtracts
    the old state of every affected row and adds the new state.
    """
    batches_df = materialise(
        build_report_axis(writes_df.select("batch_id").distinct(), "batch_id")
    )
    baseline_df = stored_df.selectExpr("1 AS place", "1 AS sign", *_REGION_TOTAL_FIELDS)
    deltas_df = (
        _compute_region_deltas(stored_df, writes_df)
        .join(broadcast_if_small(batches_df), "batch_id")
        .drop("batch_id")
    )
    net_changes_df = (
        nullify_nan_markers(baseline_df.unionByName(deltas_df))
        .groupBy("libelle_region", "place")
        .agg(
            F.sum("sign").alias("n_rows"),
            exact_sum(F.col("sign") * F.col("total_autorise")).alias("authorised"),
        )
    )
    running_window = Window.partitionBy("libelle_region").orderBy("place")
    running_totals_df = net_changes_df.select(
        "libelle_region",
        F.sum("n_rows").over(running_window).alias("n_rows"),
        add_up("authorised", running_window)["euros"].alias("authorised"),
        F.sequence(
            "place",
            F.lead("place", default=batches_df.count() + 1).over(running_window) - 1,
        ).alias("holds_for"),
    )
    forward_filled_df = (
        running_totals_df.filter("n_rows > 0")
        .withColumn("place", F.explode("holds_for"))
        .join(batches_df, "place")
    )
    return forward_filled_df.select(
        "batch_id", "libelle_region", "n_rows", "authorised"
    )


def _compute_region_deltas(stored_df: DataFrame, writes_df: DataFrame) -> DataFrame:
    """Return each affected row's region and amount before (``sign`` -1) and after (``sign`` 1) each batch."""
    unpivoted_df = _compute_before_after_states(
        stored_df, writes_df, _REGION_TOTAL_FIELDS
    ).selectExpr("batch_id", "stack(2, -1, before, 1, after) AS (sign, state)")
    return unpivoted_df.filter("state IS NOT NULL").select(
        "batch_id", "sign", "state.*"
    )


def _compute_before_after_states(
    stored_df: DataFrame, writes_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return ``before`` and ``after`` structs of the fields per batch and affected row; ``before`` is null for inserts.

    Writes are first aggregated per uuid and batch, so a window partition holds at most one row per batch.
    """
    batch_cells_df = latest_cells(
        to_cells(writes_df, ["uuid", "batch_id"], fields), ["uuid", "batch_id"]
    )
    over_clause = "OVER (PARTITION BY uuid ORDER BY batch_id)"
    after_fields_sql = ", ".join(
        f"coalesce((max({name}) {over_clause}).value, stored.{name}) AS {name}"
        for name in fields
    )
    target_df, _ = split_unmatched_rows(stored_df, writes_df.select("uuid"))
    return (
        batch_cells_df.join(_pack_stored_fields(target_df, fields), "uuid", "left")
        .selectExpr(
            "batch_id", "uuid", "stored", f"struct({after_fields_sql}) AS after"
        )
        .selectExpr(
            "batch_id",
            "uuid",
            f"coalesce(lag(after) {over_clause}, stored) AS before",
            "after",
        )
    )
