"""Project-level analytics: KPIs, processing delays and amount outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantline.analytics.measures import (
    in_euros,
    mean_duration_months,
    n_actors,
    n_rows,
    sum_amounts,
)
from grantline.functions.dates import parse_iso_date
from grantline.functions.markers import nullify_nan_markers
from grantline.functions.money import (
    split_amount,
    safe_divide,
    weighted_sum_sign,
    round_to_cents,
)
from grantline.operators.joins import broadcast_if_small, lookup
from grantline.operators.ordered import compute_value_ranks
from grantline.schema import (
    AMOUNT_FIELDS,
    DATE_FIELDS,
    DECISION_DATE,
    DURATION,
    FILING_DATE,
    NOTIFICATION_DATE,
)
from grantline.sources.folders import materialise

_STAGE_DATE_COLUMNS = {
    "review": (FILING_DATE, DECISION_DATE),
    "contracting": (DECISION_DATE, NOTIFICATION_DATE),
}
_PEER_GROUP_COLUMNS = ("type_de_projet", "type_etablissement")


def project_kpis(df: DataFrame) -> DataFrame:
    """Compute per-project KPIs: actor counts, amounts, contract, undue and retention rates, and mean duration."""
    projects_df = (
        nullify_nan_markers(
            df, "code_projet", "siren", "libelle_region", DURATION, *AMOUNT_FIELDS
        )
        .dropna(subset=["code_projet"])
        .groupBy("code_projet")
        .agg(
            n_rows(),
            n_actors(),
            F.count_distinct("libelle_region").alias("n_regions"),
            *sum_amounts(
                "authorised",
                "contracted",
                "undue",
                "authorised_at_first",
                "contracted_at_first",
            ),
            mean_duration_months(),
        )
    )
    return in_euros(
        projects_df.select(
            "code_projet",
            "n_rows",
            "n_actors",
            "n_regions",
            "authorised",
            "contracted",
            "undue",
            safe_divide("contracted.euros", "authorised.euros").alias("contract_rate"),
            safe_divide("undue.euros", "authorised.euros").alias("undue_rate"),
            safe_divide("authorised.euros", "authorised_at_first.euros").alias(
                "authorised_kept"
            ),
            safe_divide("contracted.euros", "contracted_at_first.euros").alias(
                "contracted_kept"
            ),
            "mean_months",
        )
    )


def processing_delays(df: DataFrame) -> DataFrame:
    """Summarise the days from filing to decision and from decision to notification, per call for projects.

    Quantiles are exact and computed from a histogram of delays, so memory use does not grow with a call's row count.
    """
    delay_cols = [
        F.datediff(parse_iso_date(end), parse_iso_date(start)).alias(stage)
        for stage, (start, end) in _STAGE_DATE_COLUMNS.items()
    ]
    histogram_df = (
        nullify_nan_markers(df, "appel_a_projet", *DATE_FIELDS)
        .select("appel_a_projet", *delay_cols)
        .unpivot("appel_a_projet", None, "stage", "days")
        .filter("days IS NOT NULL")
        .groupBy("appel_a_projet", "stage", "days")
        .count()
    )
    days = F.when(F.col("days") >= 0, F.col("days"))
    count = F.col("count")
    n_delays = F.sum(F.when(days.isNotNull(), count).otherwise(0))
    return histogram_df.groupBy("appel_a_projet", "stage").agg(
        (F.sum(count) - n_delays).alias("n_reversed"),
        n_delays.alias("n_delays"),
        safe_divide(F.sum(days * count), n_delays).alias("mean_days"),
        F.percentile(days, 0.5, count).alias("median_days"),
        F.percentile(days, 0.9, count).alias("p90_days"),
        F.max(days).alias("max_days"),
    )


def amount_outliers(df: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return rows whose authorised amount exceeds ``Q3 + iqr_multiplier * IQR`` for their peer group.

    A peer group is the rows with a positive amount and the same project type and actor type. Quartiles are exact.
    """
    cleaned_df = nullify_nan_markers(df, "uuid", *_PEER_GROUP_COLUMNS, "total_autorise")
    amounts_df = cleaned_df.select(
        "uuid", *_PEER_GROUP_COLUMNS, round_to_cents("total_autorise").alias("amount")
    ).filter("amount > 0")

    def compute_quartile(quartile: int) -> Column:
        reaches_quartile = 4 * (
            F.col("n_below") + F.col("n_equal")
        ) >= quartile * F.col("n_group")
        return F.min(F.when(reaches_quartile, F.col("amount"))).alias(f"q{quartile}")

    ranks_df = compute_value_ranks(amounts_df, _PEER_GROUP_COLUMNS, "amount")
    quartiles_df = materialise(
        ranks_df.groupBy(*_PEER_GROUP_COLUMNS).agg(
            F.max("n_group").alias("n_peers"), compute_quartile(1), compute_quartile(3)
        )
    )
    exact_cols = {
        f"exact_{name}": split_amount(name) for name in ("amount", "q1", "q3")
    }
    above_q3_df = (
        lookup(
            amounts_df, broadcast_if_small(quartiles_df), _PEER_GROUP_COLUMNS, "inner"
        )
        .filter("amount > q3")
        .withColumns(exact_cols)
    )
    return above_q3_df.filter(
        weighted_sum_sign(
            exact_amount=1, exact_q3=-1 - iqr_multiplier, exact_q1=iqr_multiplier
        )
        > 0
    ).drop(*exact_cols)
