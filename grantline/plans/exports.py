"""Jobs that export the stored table for reporting tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.analytics.measures import n_rows, notification_year, sum_amounts
from grantline.analytics.schemes import dashboard_reports
from grantline.functions.markers import nullify_nan_markers
from grantline.functions.money import plain_sum
from grantline.functions.text import safe_dir_name
from grantline.operators.evaluation import spread
from grantline.operators.star import StarSchema, build_star_schema
from grantline.schema import FIELD_TYPES, INT, STRING, make_schema
from grantline.sources.change_export import ChangeExport
from grantline.sources.csv_export import export_table, read_csv, read_export, write_csv
from grantline.sources.folders import Folder, resolve_output_folder
from grantline.sources.tables import read_table

_PARTITIONED_EXPORT_SCHEMA = make_schema(
    uuid=STRING, **FIELD_TYPES, region=STRING, year=INT
)


def _read_fundings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "fundings"))


def table_export_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    single_file: bool = False
) -> DataFrame:
    """Export the stored table as CSV and read it back, adding the exported row count as a column."""
    output_folder = resolve_output_folder(spark, output_dir)
    n_exported = export_table(
        _read_fundings(spark, data_dir), output_folder, single_file=single_file
    )
    return read_export(output_folder).withColumn(
        "exported_rows", F.lit(n_exported).cast("bigint")
    )


def export_changes_by_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full table once, then only the rows changed by each write batch; return the exported changes."""
    export = ChangeExport(resolve_output_folder(spark, output_dir))
    export.update(
        read_table(spark, data_dir, "fundings"),
        read_table(spark, data_dir, "funding_writes"),
    )
    return export.changes()


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored table and atomically replace the dashboard's five report tables from the export."""
    output_folder = resolve_output_folder(spark, output_dir)
    export_table(_read_fundings(spark, data_dir), output_folder / "export")
    return (output_folder / "reports").publish(
        dashboard_reports(read_export(output_folder / "export")), "report"
    )


def export_by_region_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export CSV partitioned by region and notification year, with a manifest computed from the files."""
    export_df = nullify_nan_markers(read_table(spark, data_dir, "fundings")).select(
        "*",
        safe_dir_name(F.nullif("libelle_region", F.lit(""))).alias("region"),
        notification_year(),
    )
    output_folder = resolve_output_folder(spark, output_dir)
    with output_folder.new_version() as staging:
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        write_csv(
            export_df.hint("rebalance", "region", "year"),
            staging / "csv",
            "region",
            "year",
        )
        manifest_df = (
            read_csv(staging / "csv", _PARTITIONED_EXPORT_SCHEMA)
            .groupBy("region", "libelle_region", "year")
            .agg(
                n_rows(),
                *sum_amounts("authorised", add=plain_sum),
                F.coalesce(F.sum(F.length("description_courte")), F.lit(0)).alias(
                    "description_chars"
                ),
            )
        )
        (staging / "manifest").write(manifest_df)
    return (
        (output_folder.current_version() / "manifest")
        .read(manifest_df.schema)
        .drop("region")
    )


def star_schema_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write fact and dimension tables, publish them only if integrity checks pass, and return their join."""
    star = build_star_schema(read_table(spark, data_dir, "fundings"))

    def read_star_schema(folder: Folder) -> StarSchema:
        dimensions = {
            name: (folder / name).read(dimension_df.schema)
            for name, dimension_df in star.dimensions.items()
        }
        return StarSchema((folder / "facts").read(star.facts.schema), dimensions)

    output_folder = resolve_output_folder(spark, output_dir)
    with output_folder.new_version() as staging:
        for name, table_df in {**star.dimensions, "facts": star.facts}.items():
            (staging / name).write(table_df)
        read_star_schema(staging).check()
    return read_star_schema(output_folder.current_version()).joined()
