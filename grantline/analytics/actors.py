"""Reports on funding recipients (actors). Actors are keyed by their siren, exactly as stored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantline.analytics.measures import (
    in_euros,
    level,
    n_projects,
    notification_year,
    sum_amounts,
)
from grantline.functions.aggregates import value_with_max_weight
from grantline.functions.dates import parse_iso_date
from grantline.functions.markers import nullify_nan_markers
from grantline.functions.money import add_up, exact_sum, plain_sum, safe_divide
from grantline.functions.text import normalise
from grantline.operators.joins import broadcast_if_small, lookup
from grantline.operators.ordered import compute_value_ranks
from grantline.schema import NOTIFICATION_DATE
from grantline.sources.folders import materialise


def _select_actor_rows(df: DataFrame, *columns: str) -> DataFrame:
    return nullify_nan_markers(df, "siren", "total_autorise", *columns).dropna(
        subset=["siren"]
    )


def top_actors_per_region(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each region's best-funded actors, with their most frequent name and share of regional funding.

    Spark applies the limit in every task before the shuffle, so a region's task ranks only the remaining candidates.
    Names and project counts are then computed for the top actors only.
    """
    keys = ["libelle_region", "siren"]
    rows = _select_actor_rows(df, "libelle_region", "acteur", "code_projet").dropna(
        subset=["libelle_region"]
    )
    actor_totals = rows.groupBy(*keys).agg(*sum_amounts("authorised"))
    region_totals = actor_totals.groupBy("libelle_region").agg(
        add_up("authorised").alias("in_region")
    )
    rank = F.row_number().over(
        Window.partitionBy("libelle_region").orderBy(F.desc("authorised"), "siren")
    )
    ranked = actor_totals.withColumn("place", rank).filter(F.col("place") <= top_n)
    top_actors = materialise(ranked.join(region_totals, "libelle_region"))

    top_actor_rows = lookup(
        rows, broadcast_if_small(top_actors.select(*keys)), keys, "left_semi"
    )
    names = (
        top_actor_rows.groupBy(*keys, "acteur")
        .count()
        .groupBy(*keys)
        .agg(value_with_max_weight("acteur").alias("actor_name"))
    )
    report = top_actors.join(names, keys).join(
        top_actor_rows.groupBy(*keys).agg(n_projects()), keys
    )
    share = safe_divide("authorised.euros", "in_region.euros").alias("region_share")
    return in_euros(
        report.select(
            "libelle_region",
            "place",
            "siren",
            "actor_name",
            "n_projects",
            "authorised",
            share,
        )
    )


def funding_concentration(df: DataFrame) -> DataFrame:
    """Compute the Gini coefficient, Herfindahl index and top 1% share, per theme and overall.

    Only actors with a positive total are included. Tied actors hold consecutive ranks, so each formula is
    summed over distinct amounts.
    """
    group_keys = ("level", "thematique")
    actor_totals = (
        _select_actor_rows(df, "thematique")
        .groupingSets([("thematique", "siren"), ("siren",)], "thematique", "siren")
        .agg(level({0: "theme", 2: "total"}), *sum_amounts("authorised"))
        .transform(in_euros)
        .filter("authorised > 0")
    )
    amount = F.col("authorised")
    n = F.col("n_group")
    n_below = F.col("n_below")
    n_equal = F.col("n_equal")
    n_in_top_percent = F.least(
        n_equal, F.greatest(n_below + n_equal - n + F.ceil(n / 100), F.lit(0))
    )
    total = exact_sum(amount * n_equal)["euros"]
    return (
        compute_value_ranks(actor_totals, group_keys, "authorised")
        .groupBy(*group_keys)
        .agg(
            F.max(n).alias("n_actors"),
            total.alias("authorised"),
            (
                F.sum(amount * n_equal * (2 * n_below + n_equal - n))
                / (total * F.max(n))
            ).alias("gini"),
            (F.sum(amount * amount * n_equal) / (total * total)).alias("herfindahl"),
            (F.sum(amount * n_in_top_percent) / total).alias("top_percent_share"),
        )
    )


def actor_cohorts(df: DataFrame) -> DataFrame:
    """Group actors into cohorts by first notification year and count how many are funded in each later year."""
    yearly_totals = (
        _select_actor_rows(df, NOTIFICATION_DATE)
        .groupBy("siren", notification_year())
        .agg(*sum_amounts("authorised", add=plain_sum))
        .dropna(subset=["year"])
    )
    cohorts = (
        yearly_totals.withColumn(
            "cohort_year", F.min("year").over(Window.partitionBy("siren"))
        )
        .groupBy("cohort_year", "year")
        .agg(F.count("*").alias("n_actors"), F.sum("authorised").alias("authorised"))
        .withColumn(
            "cohort_size", F.max("n_actors").over(Window.partitionBy("cohort_year"))
        )
    )
    return_rate = safe_divide("n_actors", "cohort_size").alias("return_rate")
    return cohorts.select(
        "cohort_year", "year", "n_actors", "cohort_size", return_rate, "authorised"
    )


def actor_portfolio(df: DataFrame) -> DataFrame:
    """Return one summary row per actor, aggregated over its name variants, sites and projects."""
    rows = _select_actor_rows(
        df,
        "acteur",
        "siret",
        "code_projet",
        "thematique",
        "total_indus",
        NOTIFICATION_DATE,
    )
    names = (
        rows.groupBy("siren", "acteur")
        .count()
        .groupBy("siren", normalise(F.col("acteur")).alias("name_key"))
        .agg(F.sum("count").alias("count"), F.count("acteur").alias("n_spellings"))
        .groupBy("siren")
        .agg(
            value_with_max_weight("name_key").alias("name_key"),
            F.sum("n_spellings").alias("n_spellings"),
        )
    )
    distinct_counts = rows.groupBy("siren").agg(
        F.count_distinct("siret").alias("n_sites"), n_projects()
    )
    funding = (
        rows.withColumn("day", parse_iso_date(NOTIFICATION_DATE))
        .groupBy("siren", "thematique")
        .agg(
            *sum_amounts("authorised", "undue"),
            F.min("day").alias("first"),
            F.max("day").alias("last")
        )
        .groupBy("siren")
        .agg(
            add_up("authorised").alias("authorised"),
            add_up("undue").alias("undue"),
            value_with_max_weight(
                "thematique", "authorised.euros", "authorised.cents"
            ).alias("main_theme"),
            F.min("first").alias("first_notified"),
            F.max("last").alias("last_notified"),
        )
    )
    return in_euros(names.join(distinct_counts, "siren").join(funding, "siren"))
