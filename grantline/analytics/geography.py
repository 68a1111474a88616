"""Geographic funding reports: by administrative area, by coordinates and between regions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantline.analytics.measures import (
    in_euros,
    level,
    n_actors,
    n_projects,
    n_rows,
    sum_amounts,
    append_null_row,
)
from grantline.functions.aggregates import value_with_max_weight
from grantline.functions.markers import nullify_nan_markers
from grantline.functions.money import plain_sum, safe_divide
from grantline.operators.joins import lookup
from grantline.operators.ordered import build_report_axis, compute_value_ranks
from grantline.operators.proximity import sum_within_radius
from grantline.schema import COMMUNE_CODE, COMMUNE_NAME, LATITUDE, LONGITUDE
from grantline.sources.folders import materialise

_AMOUNT_COLUMNS = ("total_autorise", "total_contractualise", "total_indus")


def geo_spread(df: DataFrame) -> DataFrame:
    """Roll up funding by department, by region and overall, with each row's share of the authorised total."""
    geo_columns = ("libelle_region", "libelle_departement")
    rows = nullify_nan_markers(df, *geo_columns, "code_projet", *_AMOUNT_COLUMNS)
    totals = (
        append_null_row(rows.withColumn("is_row", F.lit(True)))
        .rollup(*geo_columns)
        .agg(
            level({0: "department", 1: "region", 3: "total"}),
            F.count("is_row").alias("n_rows"),
            n_projects(),
            *sum_amounts("authorised", "contracted", "undue", add=plain_sum),
        )
        .filter("n_rows > 0 OR level = 'total'")
    )
    share = safe_divide(
        "authorised", rows.agg(plain_sum("total_autorise")).scalar()
    ).alias("share")
    return totals.select(
        "level",
        *geo_columns,
        "n_rows",
        "n_projects",
        "authorised",
        "contracted",
        "undue",
        share,
    )


def territory_impact(df: DataFrame) -> DataFrame:
    """Return project, actor and commune counts, funding and rank by contracted amount per EPCI (group of communes)."""
    rows = nullify_nan_markers(
        df, "code_epci", "code_projet", "siren", COMMUNE_CODE, *_AMOUNT_COLUMNS
    ).dropna(subset=["code_epci"])
    territories = materialise(
        rows.groupBy("code_epci").agg(
            n_projects(),
            n_actors(),
            F.count_distinct(COMMUNE_CODE).alias("n_communes"),
            *sum_amounts("authorised", "contracted", "undue"),
        )
    )
    ranks = compute_value_ranks(
        territories, [], "contracted", magnitude="contracted.euros"
    ).selectExpr("contracted", "n_group - n_below - n_equal + 1 AS impact_rank")
    metrics = territories.withColumn(
        "contracted_per_actor", safe_divide("contracted.euros", "n_actors")
    )
    return in_euros(lookup(metrics, ranks, ["contracted"]))


def region_specialisation(df: DataFrame) -> DataFrame:
    """Compute the location quotient (regional share / national share) for every region and theme."""
    keys = ["libelle_region", "thematique"]
    rows = (
        nullify_nan_markers(df, *keys, "total_autorise")
        .dropna()
        .filter("total_autorise > 0")
    )
    region_theme_totals = materialise(
        rows.groupBy(*keys).agg(*sum_amounts("authorised", add=plain_sum))
    )
    region_totals = region_theme_totals.groupBy("libelle_region").agg(
        F.sum("authorised").alias("in_region")
    )
    theme_totals = build_report_axis(
        region_theme_totals.groupBy("thematique").agg(
            F.sum("authorised").alias("in_theme")
        ),
        "thematique",
    )
    theme_index = F.explode(F.sequence(F.lit(1), F.lit(theme_totals.count())))
    grid = (
        region_totals.withColumn("place", theme_index)
        .join(theme_totals, "place")
        .join(region_theme_totals, keys, "left")
        .fillna({"authorised": 0.0})
    )
    return grid.select(
        "libelle_region",
        "thematique",
        "authorised",
        safe_divide("authorised", "in_region").alias("region_share"),
        safe_divide(
            "in_theme", region_theme_totals.agg(F.sum("authorised")).scalar()
        ).alias("national_share"),
    ).withColumn("quotient", safe_divide("region_share", "national_share"))


def interregional_links(df: DataFrame) -> DataFrame:
    """For each pair of regions with shared projects, return their count and each region's funding for them.

    Projects are pre-aggregated by the set of regions they span. Only these sets are exploded into
    pairs, so that step does not grow with the number or size of the projects.
    """
    rows = nullify_nan_markers(df, "code_projet", "libelle_region", "total_autorise")
    project_region_totals = (
        rows.dropna(subset=["code_projet", "libelle_region"])
        .groupBy("code_projet", F.col("libelle_region").alias("region"))
        .agg(*sum_amounts("authorised", add=plain_sum))
    )
    region_amounts = F.sort_array(F.collect_list(F.struct("region", "authorised")))
    projects = project_region_totals.groupBy("code_projet").agg(
        region_amounts.alias("parts")
    )
    region_set_totals = materialise(
        projects.select(F.col("parts.region").alias("span"), F.inline("parts"))
        .groupBy("span", "region")
        .agg(F.count("*").alias("n"), F.sum("authorised").alias("authorised"))
    )
    is_region_a = F.col("region") < F.col("partner")
    region_pairs = (
        region_set_totals.withColumn("partner", F.explode("span"))
        .filter("region != partner")
        .groupBy(
            F.least("region", "partner").alias("region_a"),
            F.greatest("region", "partner").alias("region_b"),
        )
        .agg(
            F.sum(F.when(is_region_a, F.col("n"))).alias("n_shared"),
            F.sum(F.when(is_region_a, F.col("authorised"))).alias("authorised_a"),
            F.sum(F.when(~is_region_a, F.col("authorised"))).alias("authorised_b"),
        )
    )
    project_counts = region_set_totals.groupBy("region").agg(F.sum("n"))
    for suffix in "ab":
        region_pairs = lookup(
            region_pairs,
            project_counts.toDF(f"region_{suffix}", f"n_{suffix}"),
            [f"region_{suffix}"],
        )
    return region_pairs.withColumn(
        "overlap", safe_divide("n_shared", F.expr("n_a + n_b - n_shared"))
    ).drop("n_a", "n_b")


def _with_valid_coordinates(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with valid coordinates, renamed ``longitude`` and ``latitude``. The placeholder (0, 0) is invalid."""
    rows = nullify_nan_markers(df, LONGITUDE, LATITUDE, *columns)
    return rows.withColumnsRenamed(
        {LONGITUDE: "longitude", LATITUDE: "latitude"}
    ).filter(
        "abs(longitude) <= 180 AND abs(latitude) <= 90 AND (longitude != 0 OR latitude != 0)"
    )


def map_grid(
    df: DataFrame, cells_per_degree: tuple[int, ...] = (1, 4, 16)
) -> DataFrame:
    """Aggregate funding per grid cell at each zoom level, labelling each cell with its most frequent commune."""
    rows_by_zoom = _with_valid_coordinates(
        df, "code_projet", COMMUNE_NAME, "total_autorise"
    ).withColumn("cells_per_degree", F.explode(F.lit(list(cells_per_degree))))
    rows = rows_by_zoom.selectExpr(
        "*",
        "int(floor(longitude * cells_per_degree)) AS cell_x",
        "int(floor(latitude * cells_per_degree)) AS cell_y",
    )
    cell_keys = ["cells_per_degree", "cell_x", "cell_y"]
    funding = rows.groupBy(*cell_keys).agg(
        n_rows(), n_projects(), *sum_amounts("authorised", add=plain_sum)
    )
    labels = (
        rows.groupBy(*cell_keys, COMMUNE_NAME)
        .count()
        .groupBy(*cell_keys)
        .agg(value_with_max_weight(COMMUNE_NAME).alias("top_commune"))
    )
    return funding.join(labels, cell_keys)


def funding_within_radius(df: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Return each commune's own funding and the total within ``radius_km`` of its most frequent coordinates."""
    sites = materialise(
        _with_valid_coordinates(df, COMMUNE_CODE, "total_autorise")
        .groupBy(COMMUNE_CODE, "longitude", "latitude")
        .agg(n_rows(), *sum_amounts("authorised", add=plain_sum))
    )
    communes = (
        sites.dropna(subset=[COMMUNE_CODE])
        .withColumn("site", F.struct("longitude", "latitude"))
        .groupBy(COMMUNE_CODE)
        .agg(
            value_with_max_weight("site", "n_rows").alias("site"),
            F.sum("authorised").alias("own_authorised"),
        )
        .select(COMMUNE_CODE, "site.*", "own_authorised")
    )
    nearby_totals = sum_within_radius(
        communes, sites, ["n_rows", "authorised"], radius_km
    )
    return nearby_totals.withColumnsRenamed(
        {"n_rows": "nearby_rows", "authorised": "nearby_authorised"}
    )
