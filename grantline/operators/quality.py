"""Data quality checks and repairs for the stored table."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantline.functions.aggregates import value_with_max_weight
from grantline.functions.dates import parse_date_lenient, parse_iso_date
from grantline.functions.identity import fingerprint
from grantline.functions.markers import NAN_MARKER, nullify_nan_markers
from grantline.functions.money import (
    add_up,
    exact_sum,
    split_amount,
    weighted_sum_sign,
    round_to_cents,
)
from grantline.functions.numbers import is_finite, restore_code
from grantline.functions.text import concat_flag_names
from grantline.operators.csv_records import field_names
from grantline.operators.evaluation import spread
from grantline.operators.joins import broadcast_if_small, lookup
from grantline.schema import (
    AMOUNT_FIELDS,
    CODE_WIDTHS,
    COMMUNE_CODE,
    DATE_FIELDS,
    DURATION,
    FIELDS,
    LATITUDE,
    LONGITUDE,
    NUMERIC_FIELDS,
    PARTICIPATION_KEY,
    STRING_FIELDS,
)
from grantline.sources.folders import ScratchSpace, materialise

TERRITORY_FIELDS = (
    "code_departement",
    "libelle_departement",
    "code_region",
    "libelle_region",
    "code_epci",
)


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Deduplicate records by content, keeping the smallest uuid and adding the number of copies.

    Only fingerprints are grouped. Full rows are not shuffled unless there are too many duplicates to broadcast.
    """
    cleaned_df = nullify_nan_markers(df)
    with ScratchSpace() as scratch:
        fingerprints_df = scratch.store(
            spread(cleaned_df).select("uuid", F.unhex(fingerprint()).alias("content"))
        )
        counts_df = fingerprints_df.groupBy("content").agg(
            F.min("uuid").alias("kept"), F.count("*").alias("n_copies")
        )
        duplicates_df = materialise(
            lookup(
                fingerprints_df, counts_df.filter("n_copies > 1"), ["content"], "inner"
            ).drop("content")
        )
    deduplicated_df = cleaned_df.join(
        broadcast_if_small(duplicates_df), "uuid", "left"
    ).filter("kept IS NULL OR kept = uuid")
    return deduplicated_df.selectExpr("uuid", "nvl(n_copies, 1) AS n_copies", *FIELDS)


def find_version_conflicts(df: DataFrame) -> DataFrame:
    """Find participations with conflicting versions, reporting which fields differ and how much totals are inflated.

    ``surplus`` is the sum of the amounts minus the largest one. Fields are compared by 64-bit hash to avoid
    shuffling long strings. A row-level hash first identifies the participations with conflicts, and only
    those are compared field by field.
    """
    non_key_fields = [name for name in FIELDS if name not in PARTICIPATION_KEY]
    hashed_df = (
        nullify_nan_markers(df, *FIELDS)
        .dropna(subset=list(PARTICIPATION_KEY))
        .select(
            *PARTICIPATION_KEY,
            F.col("total_autorise").alias("amount"),
            *[F.xxhash64(name).alias(name) for name in non_key_fields],
        )
        .withColumns(
            {
                "pair": F.xxhash64(*PARTICIPATION_KEY),
                "version": F.xxhash64(*non_key_fields),
            }
        )
    )
    conflict_flags_df = hashed_df.groupBy("pair").agg(
        (F.min("version") != F.max("version")).alias("differs")
    )
    conflicting_keys_df = materialise(
        conflict_flags_df.filter("differs").select("pair")
    )
    # A semi join would be pushed below the hashing and shuffle the raw strings when the keys are too many to broadcast.
    versions_df = (
        hashed_df.join(broadcast_if_small(conflicting_keys_df), "pair")
        .groupBy(*PARTICIPATION_KEY, "amount", *non_key_fields)
        .agg(F.count("*").alias("n_rows"), exact_sum("amount").alias("total"))
    )
    conflicts_df = versions_df.groupBy(*PARTICIPATION_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_versions"),
        concat_flag_names(
            {name: F.min(name) != F.max(name) for name in non_key_fields}
        ).alias("differing_fields"),
        round_to_cents(F.min("amount")).alias("min_authorised"),
        round_to_cents(F.max("amount")).alias("max_authorised"),
        add_up("total").alias("total"),
    )
    total = F.when(F.col("max_authorised").isNotNull(), F.col("total"))
    max_amount = split_amount("max_authorised")
    surplus_cents, surplus_overflow = (
        total[part] - F.coalesce(max_amount[part], F.lit(0))
        for part in ("cents", "vast")
    )
    amounts = {
        "authorised": total["euros"],
        "surplus": surplus_cents.cast("double") + surplus_overflow,
    }
    return conflicts_df.filter("n_versions > 1").withColumns(amounts).drop("total")


def repair_records(df: DataFrame) -> DataFrame:
    """Replace NaN markers with nulls, parse dates and restore codes to their full width."""
    restored_codes = {
        name: restore_code(F.col(name), width) for name, width in CODE_WIDTHS.items()
    }
    parsed_dates = {name: parse_date_lenient(F.col(name)) for name in DATE_FIELDS}
    return nullify_nan_markers(df).withColumns(restored_codes | parsed_dates)


def _violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition. A condition that evaluates to null counts as a pass."""
    siret, siren = F.col("siret"), F.col("siren")
    is_valid_siret = siret.rlike(r"^[0-9]{14}\z")
    is_valid_siren = siren.rlike(r"^[0-9]{9}\z")
    filing_date, decision_date, notification_date = dates = [
        F.col(f"{name}_day") for name in DATE_FIELDS
    ]
    longitude = F.col(LONGITUDE)
    latitude = F.col(LATITUDE)
    return {
        "no_identity": F.col("code_projet").isNull() | F.col("acteur").isNull(),
        "siret": ~is_valid_siret,
        "siren": ~is_valid_siren,
        "siret_siren": is_valid_siret & is_valid_siren & ~siret.startswith(siren),
        "date": _any_of(
            F.col(name).isNotNull() & date.isNull()
            for name, date in zip(DATE_FIELDS, dates)
        ),
        "date_order": (filing_date > decision_date)
        | (decision_date > notification_date),
        "duration": F.col(DURATION) < 1,
        "negative": _any_of(
            (F.col(f"{name}.cents") < 0) | (F.col(f"{name}.vast") < 0)
            for name in AMOUNT_FIELDS
        ),
        "aid_sum": weighted_sum_sign(
            montants_autorises_subventions=1, montants_autorises_ar=1, total_autorise=-1
        )
        != 0,
        "undue_sum": _any_of(
            weighted_sum_sign(
                **{total_col: 1, "total_indus": 1, f"{total_col}_avant_indus": -1}
            )
            != 0
            for total_col in ("total_autorise", "total_contractualise")
        ),
        "point": (F.abs(longitude) > 180)
        | (F.abs(latitude) > 90)
        | ((longitude == 0) & (latitude == 0)),
    }


def _any_of(conditions) -> Column:
    return reduce(operator.or_, conditions)


def find_rule_violations(df: DataFrame) -> DataFrame:
    """Validate identifiers, dates, amounts and coordinates, returning one row per uuid and violated rule."""
    amounts = {name: split_amount(name) for name in AMOUNT_FIELDS}
    parsed_dates = {f"{name}_day": parse_iso_date(name) for name in DATE_FIELDS}
    violations = F.array(
        *[
            F.when(condition, rule)
            for rule, condition in _violation_conditions().items()
        ]
    )
    typed_df = (
        nullify_nan_markers(df)
        .fillna({"montants_autorises_ar": 0})
        .withColumns(amounts | parsed_dates)
    )
    return typed_df.select("uuid", F.explode(violations).alias("rule")).filter(
        "rule IS NOT NULL"
    )


def profile_fields(df: DataFrame) -> DataFrame:
    """Profile each field: null and NaN marker counts, exact distinct count, top value frequency and range."""
    string_counts_df = (
        df.selectExpr(*STRING_FIELDS)
        .unpivot([], None, "field", "text")
        .groupBy("field", "text")
        .count()
    )
    numeric_counts_df = (
        df.selectExpr(*NUMERIC_FIELDS)
        .unpivot([], None, "field", "number")
        .groupBy("field", "number")
        .count()
    )
    all_fields_df = df.sparkSession.range(1).select(
        F.explode(field_names()).alias("field"), F.lit(0).alias("count")
    )
    counts_df = string_counts_df.unionByName(
        numeric_counts_df, allowMissingColumns=True
    ).unionByName(all_fields_df, allowMissingColumns=True)

    is_valid = F.coalesce(F.col("text") != NAN_MARKER, is_finite(F.col("number")))

    def count_where(condition: Column) -> Column:
        return F.when(condition, F.col("count")).otherwise(0)

    return counts_df.groupBy("field").agg(
        F.sum(count_where(is_valid.isNull())).alias("n_null"),
        F.sum(count_where(~is_valid)).alias("n_marker"),
        F.sum(count_where(is_valid)).alias("n_values"),
        F.count_if(is_valid).alias("n_distinct"),
        F.max(count_where(is_valid)).alias("top_count"),
        F.min(F.when(is_valid, F.col("number"))).alias("min_number"),
        F.max(F.when(is_valid, F.col("number"))).alias("max_number"),
        F.max(F.when(is_valid, F.length("text"))).cast("bigint").alias("max_length"),
    )


def backfill_territories(df: DataFrame) -> DataFrame:
    """Return each row's territory fields, imputing missing values with the mode for its commune."""
    territories_df = nullify_nan_markers(df, "uuid", COMMUNE_CODE, *TERRITORY_FIELDS)
    modes_df = materialise(
        territories_df.dropna(subset=[COMMUNE_CODE])
        .groupingSets(
            [(COMMUNE_CODE, name) for name in TERRITORY_FIELDS],
            COMMUNE_CODE,
            *TERRITORY_FIELDS,
        )
        .count()
        .groupBy(COMMUNE_CODE)
        .agg(
            *[
                value_with_max_weight(name).alias(f"usual_{name}")
                for name in TERRITORY_FIELDS
            ]
        )
    )
    n_filled_sql = " + ".join(
        f"int({name} IS NULL AND usual_{name} IS NOT NULL)" for name in TERRITORY_FIELDS
    )
    return lookup(
        territories_df, broadcast_if_small(modes_df), [COMMUNE_CODE]
    ).selectExpr(
        "uuid",
        COMMUNE_CODE,
        *[f"coalesce({name}, usual_{name}) AS {name}" for name in TERRITORY_FIELDS],
        f"{n_filled_sql} AS n_filled",
    )
