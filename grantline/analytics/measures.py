"""Measures shared by the reports, with consistent output column names."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantline.functions.dates import parse_iso_date
from grantline.functions.money import exact_sum, split_amount
from grantline.schema import AMOUNT_FIELDS, DURATION, NOTIFICATION_DATE

_AMOUNT_COLUMNS = {
    "authorised": "total_autorise",
    "contracted": "total_contractualise",
    "undue": "total_indus",
    "grants": "montants_autorises_subventions",
    "advances": "montants_autorises_ar",
    "authorised_at_first": "total_autorise_avant_indus",
    "contracted_at_first": "total_contractualise_avant_indus",
}


def sum_amounts(*names: str, add: Callable[[str], Column] = exact_sum) -> list[Column]:
    """Return a sum expression for each named amount, using the aggregate ``add`` (an exact sum by default)."""
    return [add(_AMOUNT_COLUMNS[name]).alias(name) for name in names]


def convert_amounts_to_cents(df: DataFrame) -> DataFrame:
    """Apply ``split_amount`` to every amount column once, before grouping sets replicate the rows."""
    return df.withColumns(
        {name: split_amount(name) for name in df.columns if name in AMOUNT_FIELDS}
    )


def in_euros(report: DataFrame) -> DataFrame:
    """Convert the report's exact totals to doubles. Call this after all aggregations and comparisons."""
    exact_columns = [
        name for name, dtype in report.dtypes if dtype.startswith("struct<euros:")
    ]
    return report.withColumns({name: F.col(name)["euros"] for name in exact_columns})


def n_rows() -> Column:
    """Count rows, including duplicates."""
    return F.count("*").alias("n_rows")


def n_projects() -> Column:
    """Count distinct project codes exactly. The count is not additive across groups."""
    return F.count_distinct("code_projet").alias("n_projects")


def n_actors() -> Column:
    """Count distinct sirens exactly. The count is not additive across groups."""
    return F.count_distinct("siren").alias("n_actors")


def mean_duration_months() -> Column:
    """Return the mean duration in months, ignoring non-positive values."""
    return F.avg(F.when(F.col(DURATION) > 0, F.col(DURATION))).alias("mean_months")


def notification_year() -> Column:
    """Return the year of the notification date, or null if the date is missing or invalid."""
    return F.year(parse_iso_date(NOTIFICATION_DATE)).alias("year")


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that a rollup emits a grand total, which Spark omits for empty input."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).drop("id"), allowMissingColumns=True
    )


def level(names_by_id: dict[int, str]) -> Column:
    """Map ``grouping_id()`` to a grouping set name, which distinguishes subtotals from null grouping keys."""
    cases = " ".join(
        f"WHEN {grouping_id} THEN '{name}'" for grouping_id, name in names_by_id.items()
    )
    return F.expr(f"CASE grouping_id() {cases} END").alias("level")
