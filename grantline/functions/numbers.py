"""Parsing of numbers from untrusted strings. Invalid input yields null and never raises an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from grantline.schema import DOUBLE, INT

# Stricter than Spark's cast, which also accepts "1d", "0x1p3", "NaN" and leading or trailing tabs.
_NUMBER_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def is_finite(number: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def parse_double(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation."""
    # Modulo infinity preserves finite values and turns an overflow into NaN, so the string is cast only once.
    return F.when(
        text.rlike(_NUMBER_PATTERN),
        F.nanvl(text.try_cast("double") % math.inf, F.lit(None)),
    )


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, accepting forms such as ``84``, ``084`` and ``84.0``."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_NUMBER_PATTERN) & (number == F.rint(number)), number.try_cast("int")
    )


def parse_as(text: Column, kind: DataType) -> Column:
    """Parse a string as one of the record's field types: int, double or string."""
    if kind == INT:
        return parse_int(text)
    return parse_double(text) if kind == DOUBLE else text


def restore_code(code: Column, width: int) -> Column:
    """Restore a ``width``-digit code mangled by type inference: ``1.2345678E7`` becomes ``012345678``.

    Anything other than a non-negative integer that fits the width is returned unchanged.
    """
    number = code.try_cast("double")
    is_restorable = (
        code.rlike(_NUMBER_PATTERN)
        & (number == F.rint(number))
        & number.between(0, 10**width - 1)
    )
    padded = F.lpad(number.try_cast("bigint").cast("string"), width, "0")
    return (
        F.when(code.rlike(rf"^[0-9]{{{width}}}\z"), code)
        .when(is_restorable, padded)
        .otherwise(code)
    )
