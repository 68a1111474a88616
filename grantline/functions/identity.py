"""Content fingerprints and row keys."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantline.schema import DOUBLE, FIELD_TYPES, FIELDS

UUID_PATTERN = r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


@cache
def fingerprint(columns: tuple[str, ...] = FIELDS) -> Column:
    """Compute a null-safe SHA-256 row hash over the given columns.

    Values are hashed as a JSON array sorted by column name. Unlike Spark's ``hash`` and ``concat_ws``,
    this preserves null positions, so moving a value to another column changes the hash.
    Adding 0 normalises -0.0 to 0.0, since the two compare equal.
    """
    value_exprs = [
        f"`{name}` + 0" if FIELD_TYPES.get(name) == DOUBLE else f"`{name}`"
        for name in sorted(columns)
    ]
    casts_sql = ", ".join(f"CAST({value_expr} AS STRING)" for value_expr in value_exprs)
    return F.sha2(F.to_json(F.expr(f"array({casts_sql})")), 256)


def random_uuid() -> Column:
    """Generate a random version 4 UUID for each row."""
    return F.expr("uuid()")


def deterministic_uuid(*columns: str) -> Column:
    """Derive a version 8 UUID from the given columns, so a retried write produces the same key."""
    return F.regexp_replace(
        fingerprint(columns), "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )
