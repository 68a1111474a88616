"""Approximate aggregates from bounded-size sketches, for tables too large to aggregate exactly on every request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantline.analytics.measures import (
    level,
    n_rows,
    notification_year,
    append_null_row,
)
from grantline.functions.markers import nullify_nan_markers
from grantline.schema import NOTIFICATION_DATE

# 2^14 registers: at most 16 KiB per sketch and a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def _build_hll_sketch(col_name: str) -> Column:
    # Hash the values first: HLL sketches ignore empty strings, which are valid values here.
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), _HLL_LG_CONFIG_K
    )


def territory_sketches(df: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog sketches of actors and projects per region and notification year."""
    return (
        nullify_nan_markers(
            df, "libelle_region", NOTIFICATION_DATE, "siren", "code_projet"
        )
        .groupBy("libelle_region", notification_year())
        .agg(
            n_rows(),
            _build_hll_sketch("siren").alias("actors"),
            _build_hll_sketch("code_projet").alias("projects"),
        )
    )


def distinct_estimates(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct actors and projects by region and year, by region, by year and overall."""
    estimates_df = (
        append_null_row(sketches_df)
        .cube("libelle_region", "year")
        .agg(
            level({0: "region_year", 1: "region", 2: "year", 3: "total"}),
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
                for name in ("actors", "projects")
            ],
        )
    )
    output_cols = (
        "level",
        "libelle_region",
        "year",
        "n_rows",
        "approx_actors",
        "approx_projects",
    )
    return estimates_df.filter("n_rows > 0 OR level = 'total'").select(*output_cols)


def amount_quantiles(
    df: DataFrame, percentiles: tuple[int, ...] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the authorised amount per theme and overall, without interpolation."""
    approx_quantiles = F.percentile_approx(
        "total_autorise",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    quantiles_df = (
        nullify_nan_markers(df, "thematique", "total_autorise")
        .dropna(subset=["total_autorise"])
        .rollup("thematique")
        .agg(
            level({0: "theme", 1: "total"}),
            F.count("*").alias("n_values"),
            approx_quantiles.alias("amounts"),
        )
    )
    exploded_quantiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "amounts")
    ).alias("percent", "amount")
    return quantiles_df.select("*", exploded_quantiles).select(
        "level", "thematique", "percent", "n_values", "amount"
    )
