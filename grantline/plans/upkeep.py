"""Table maintenance jobs: upserts, data quality checks and repairs. The input table is never modified."""

from pyspark.sql import DataFrame, SparkSession

from grantline.operators import quality, upsert
from grantline.operators.evaluation import spread
from grantline.schema import FUNDINGS_SCHEMA
from grantline.sources.catalog import CatalogTable
from grantline.sources.folders import resolve_output_folder
from grantline.sources.tables import read_table


def _read_fundings_and_writes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "fundings"), read_table(
        spark, data_dir, "funding_writes"
    )


def table_create_key_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create and load the table, then list the primary key violations that appending pending writes would leave."""
    stored_df, writes_df = _read_fundings_and_writes(spark, data_dir)
    table = CatalogTable(resolve_output_folder(spark, output_dir), FUNDINGS_SCHEMA)
    table.create()
    table.append(stored_df, batch_id=0)
    # Every writer calls create() on startup, so call it again to check the table as the next writer would see it.
    table.create()
    return upsert.find_key_violations(table.read(), writes_df)


def upsert_ignore_nulls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert non-null fields into a copy of the stored table, quarantining writes with a null key."""
    stored_df, writes_df = _read_fundings_and_writes(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir)
    (output_folder / "keyless_writes").publish(upsert.find_null_key_writes(writes_df))
    return (output_folder / "merged").publish(upsert.merge_writes(stored_df, writes_df))


def write_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that each keyed write changed in the stored table."""
    return upsert.audit_changes(*_read_fundings_and_writes(spark, data_dir))


def region_totals_maintenance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the regional totals as of each batch of keyed writes."""
    return resolve_output_folder(spark, output_dir).publish(
        upsert.region_totals_by_batch(*_read_fundings_and_writes(spark, data_dir))
    )


def table_drop_replays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stored table deduplicated by content, removing copies that replays loaded under different keys."""
    return resolve_output_folder(spark, output_dir).publish(
        quality.deduplicate_records(read_table(spark, data_dir, "fundings"))
    )


def table_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find participations with conflicting versions, the fields that differ, and how much they inflate totals."""
    return quality.find_version_conflicts(read_table(spark, data_dir, "fundings"))


def table_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stored table with NaN markers converted to nulls, dates parsed and codes restored."""
    return resolve_output_folder(spark, output_dir).publish(
        quality.repair_records(spread(read_table(spark, data_dir, "fundings")))
    )


def table_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report of the stored rows that violate validation rules."""
    return resolve_output_folder(spark, output_dir).publish(
        quality.find_rule_violations(read_table(spark, data_dir, "fundings"))
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of the stored table: nulls, NaN markers, distinct values, skew and ranges."""
    return quality.profile_fields(read_table(spark, data_dir, "fundings"))


def territory_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing department, region and commune group (EPCI) from other rows of the same commune."""
    return quality.backfill_territories(read_table(spark, data_dir, "fundings"))
