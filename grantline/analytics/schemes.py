"""Funding breakdowns by sector, funding scheme and dashboard dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantline.analytics.measures import (
    convert_amounts_to_cents,
    in_euros,
    mean_duration_months,
    n_actors,
    n_projects,
    n_rows,
    notification_year,
    sum_amounts,
)
from grantline.functions.markers import nullify_nan_markers
from grantline.functions.money import add_up, exact_sum, safe_divide
from grantline.schema import DURATION, NOTIFICATION_DATE

_AMOUNT_COLUMNS = ("total_autorise", "total_contractualise", "total_indus")
_HIERARCHY_COLUMNS = ("programme", "action", "volet", "appel_a_projet")
_CROSSTAB_DIMENSIONS = ("thematique", "type_de_projet", "type_etablissement")

# Maps each dashboard report to its grouping column.
DASHBOARD_LABELS = {
    "geography": "libelle_region",
    "sector": "thematique",
    "time": "year",
    "performance": "programme",
    "territory": "code_epci",
}


def sector_share(df: DataFrame) -> DataFrame:
    """Compute funding and funding shares by project type and sector (the first two digits of the NAF code)."""
    cleaned_df = nullify_nan_markers(
        df, "code_naf", "type_de_projet", "siren", "total_autorise"
    )
    sector = F.regexp_substr("code_naf", F.lit("^[0-9]{2}")).alias("sector")
    totals_df = cleaned_df.groupBy(sector, "type_de_projet").agg(
        n_rows(), n_actors(), *sum_amounts("authorised")
    )
    share_cols = {
        "share_of_sector": safe_divide(
            "authorised.euros",
            add_up("authorised", Window.partitionBy("sector"))["euros"],
        ),
        "share_of_total": safe_divide(
            "authorised.euros",
            cleaned_df.agg(exact_sum("total_autorise")["euros"]).scalar(),
        ),
    }
    return in_euros(totals_df.withColumns(share_cols))


def programme_subtotals(df: DataFrame) -> DataFrame:
    """Roll up grants and repayable advances at each scheme level, from the grand total to the call for projects."""
    amount_cols = (
        "montants_autorises_subventions",
        "montants_autorises_ar",
        "total_autorise",
    )
    depth = (len(_HIERARCHY_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth")
    subtotals_df = (
        convert_amounts_to_cents(
            nullify_nan_markers(df, *_HIERARCHY_COLUMNS, "code_projet", *amount_cols)
        )
        .rollup(*_HIERARCHY_COLUMNS)
        .agg(
            depth,
            n_projects(),
            *sum_amounts("grants", "advances", "authorised", add=add_up),
        )
    )
    # A parent's total is the sum over its children, which share a depth and every hierarchy key but the last.
    parent_keys = [
        F.when(F.col("depth") > level, F.col(name))
        for level, name in enumerate(_HIERARCHY_COLUMNS[:-1], start=1)
    ]
    parent_total = add_up("authorised", Window.partitionBy("depth", *parent_keys))[
        "euros"
    ]
    total_aid = F.expr(
        "double(grants.cents + advances.cents) + (grants.vast + advances.vast)"
    )
    return in_euros(
        subtotals_df.select(
            "depth",
            *_HIERARCHY_COLUMNS,
            "n_projects",
            "grants",
            "advances",
            "authorised",
            safe_divide("advances.euros", total_aid).alias("advance_share"),
            F.when(
                F.col("depth") > 0, safe_divide("authorised.euros", parent_total)
            ).alias("share_of_parent"),
        )
    )


def performance_crosstab(df: DataFrame) -> DataFrame:
    """Compute contract and undue rates over a cube of theme, project type and actor type.

    ``summed_over`` is the grouping ID, a bitmask of the dimensions aggregated away: 4, 2 and 1 respectively.
    """
    cube_df = (
        convert_amounts_to_cents(
            nullify_nan_markers(
                df, *_CROSSTAB_DIMENSIONS, "code_projet", DURATION, *_AMOUNT_COLUMNS
            )
        )
        .cube(*_CROSSTAB_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("summed_over"),
            n_rows(),
            n_projects(),
            *sum_amounts("authorised", "contracted", "undue", add=add_up),
            mean_duration_months(),
        )
    )
    return in_euros(
        cube_df.select(
            "summed_over",
            *_CROSSTAB_DIMENSIONS,
            "n_rows",
            "n_projects",
            "authorised",
            safe_divide("contracted.euros", "authorised.euros").alias("contract_rate"),
            safe_divide("undue.euros", "authorised.euros").alias("undue_rate"),
            "mean_months",
        )
    )


def dashboard_reports(df: DataFrame) -> DataFrame:
    """Compute all five dashboard reports in a single scan, identified by the ``report`` column."""
    input_cols = (
        "libelle_region",
        "thematique",
        NOTIFICATION_DATE,
        "programme",
        "code_epci",
        "code_projet",
        *_AMOUNT_COLUMNS,
    )
    cleaned_df = convert_amounts_to_cents(
        nullify_nan_markers(df, *input_cols)
    ).withColumn("year", notification_year().cast("string"))
    label_cols = [
        F.col(label).alias(report) for report, label in DASHBOARD_LABELS.items()
    ]
    reports_df = (
        cleaned_df.unpivot(
            ["code_projet", *_AMOUNT_COLUMNS], label_cols, "report", "label"
        )
        .groupBy("report", "label")
        .agg(
            n_rows(),
            n_projects(),
            *sum_amounts("authorised", "contracted", "undue", add=add_up),
        )
    )
    return in_euros(
        reports_df.withColumn(
            "contract_rate", safe_divide("contracted.euros", "authorised.euros")
        )
    )
