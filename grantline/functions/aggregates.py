"""Aggregate functions with deterministic tie-breaking, so results do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_with_max_weight(
    value_col: str, weight_col: str = "count", *tiebreaker_cols: str
) -> Column:
    """Return the non-null value with the highest weight, breaking ties by ``tiebreaker_cols``, then by smallest value.

    Applied to per-value counts, this returns the most frequent value. It keeps one candidate per group
    in memory, whereas ``mode`` keeps them all.
    """
    sort_key = F.struct(
        *[-F.col(name) for name in (weight_col, *tiebreaker_cols)], value_col
    )
    return F.min_by(value_col, F.when(F.col(value_col).isNotNull(), sort_key))
