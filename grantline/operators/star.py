"""Model the wide table as a star schema: a fact table with project, actor and place dimensions."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantline.functions.identity import fingerprint
from grantline.functions.markers import nullify_nan_markers
from grantline.operators.joins import lookup
from grantline.schema import (
    AMOUNT_FIELDS,
    COMMUNE_CODE,
    COMMUNE_NAME,
    DATE_FIELDS,
    DURATION,
    FIELDS,
    LATITUDE,
    LONGITUDE,
)

MEASURES = (*AMOUNT_FIELDS, *DATE_FIELDS, DURATION)
_ACTOR_FIELDS = ("acteur", "siren", "siret", "type_etablissement", "code_naf")
_PLACE_FIELDS = (
    COMMUNE_CODE,
    COMMUNE_NAME,
    LONGITUDE,
    LATITUDE,
    "code_epci",
    "code_departement",
    "libelle_departement",
    "code_region",
    "libelle_region",
)
_PROJECT_FIELDS = tuple(
    name for name in FIELDS if name not in (*MEASURES, *_ACTOR_FIELDS, *_PLACE_FIELDS)
)
DIMENSIONS = {
    "project": _PROJECT_FIELDS,
    "actor": _ACTOR_FIELDS,
    "place": _PLACE_FIELDS,
}

# 32 hex characters (128 bits) of the digest: collisions are unlikely below 10^18 dimension rows.
_KEY_LENGTH = 32


class ReferentialIntegrityError(ValueError):
    """Raised when the fact table references dimension rows that do not exist."""


@dataclass(frozen=True)
class StarSchema:
    """A fact table and its dimension tables, keyed by name and referenced through ``<name>_key`` foreign keys."""

    facts: DataFrame
    dimensions: dict[str, DataFrame]

    def check(self) -> None:
        """Raise ``ReferentialIntegrityError`` if any foreign key has no matching dimension row."""
        orphan_dfs = [
            self.facts.select(f"{name}_key")
            .distinct()
            .join(dimension_df, f"{name}_key", "left_anti")
            .select(F.lit(name))
            for name, dimension_df in self.dimensions.items()
        ]
        orphan_counts = dict(
            reduce(DataFrame.union, orphan_dfs)
            .toDF("dimension")
            .groupBy("dimension")
            .count()
            .collect()
        )
        if orphan_counts:
            raise ReferentialIntegrityError(
                f"keys without a member, by dimension: {orphan_counts}"
            )

    def joined(self) -> DataFrame:
        """Denormalise back to the wide table, retaining the dimension keys."""
        wide_df = self.facts
        for name, dimension_df in self.dimensions.items():
            wide_df = lookup(wide_df, dimension_df, [f"{name}_key"], "inner")
        return wide_df.selectExpr(
            "uuid", *[f"{name}_key" for name in DIMENSIONS], *FIELDS
        )


def _key(dimension: str) -> Column:
    return F.left(fingerprint(DIMENSIONS[dimension]), F.lit(_KEY_LENGTH)).alias(
        f"{dimension}_key"
    )


def build_star_schema(df: DataFrame) -> StarSchema:
    """Build the star schema. Surrogate keys are content hashes, so they need no join and are stable across builds."""
    cleaned_df = nullify_nan_markers(df)
    # Put the narrow dimensions first so that the long project text columns pass through only the last join.
    dimensions = {
        name: cleaned_df.select(*DIMENSIONS[name]).distinct().select(_key(name), "*")
        for name in reversed(DIMENSIONS)
    }
    return StarSchema(
        cleaned_df.select("uuid", *map(_key, DIMENSIONS), *MEASURES), dimensions
    )
