"""Handling of NaN markers, the placeholders that legacy loads stored for missing values."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantline.functions.numbers import is_finite
from grantline.schema import DOUBLE, FIELD_TYPES, STRING

# The result of reading a bare JSON NaN into a string column, quotes included.
NAN_MARKER = '"NaN"'


@cache
def unmarked(name: str) -> Column:
    """Replace a column's NaN markers with null. Only the record's string and double fields can contain them."""
    column = F.col(name)
    data_type = FIELD_TYPES.get(name)
    if data_type == STRING:
        return F.when(column != NAN_MARKER, column).alias(name)
    if data_type == DOUBLE:
        return F.when(is_finite(column), column).alias(name)
    return column


def nullify_nan_markers(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns (all by default), replacing NaN markers with null."""
    return df.select(*map(unmarked, columns or df.columns))
