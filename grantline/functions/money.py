"""Sums and ratios of amounts in euros.

For exact arithmetic an amount is split into two parts, one of which is null: ``cents`` (a decimal) or ``vast`` (a
double too large for cent precision). The parts are summed separately, so no amount is lost and no decimal sum can
overflow.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_LARGE_AMOUNT_THRESHOLD = 1e20


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def split_amount(amount: Column | str) -> Column:
    """Split an amount into a struct of ``cents`` and ``vast``, rounding half cents away from zero."""
    amount = _to_column(amount)
    cents = F.when(F.abs(amount) < _LARGE_AMOUNT_THRESHOLD, amount).cast(
        "decimal(28,2)"
    )
    return F.struct(
        cents.alias("cents"),
        F.when(F.abs(amount) >= _LARGE_AMOUNT_THRESHOLD, amount).alias("vast"),
    )


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount of any magnitude to cents and return it as a double."""
    return F.coalesce(split_amount(amount)["cents"].cast("double"), amount)


def add_up(parts: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum ``split_amount`` structs or previous totals; the total is 0 if there are no values.

    The result's first field is its value, ``euros``, followed by its parts, so totals sort by value. Its cents do not
    depend on summation order, which makes it safe to rank by or to compare with zero.
    """
    sums = [F.sum(_to_column(parts)[name]) for name in ("cents", "vast")]
    cents, vast = (
        F.coalesce(total if over is None else total.over(over), F.lit(0))
        for total in sums
    )
    return F.struct(
        (cents.cast("double") + vast).alias("euros"),
        cents.alias("cents"),
        vast.alias("vast"),
    )


def exact_sum(amount: Column | str) -> Column:
    """Sum amounts after rounding each to cents."""
    return add_up(split_amount(amount))


def weighted_sum_sign(**weights: int) -> Column:
    """Return the exact sign of a weighted sum of ``split_amount`` columns, or null if any amount is null."""
    # Scaling by a power of two loses no precision and keeps the largest doubles from overflowing.
    scale = 2.0 ** -sum(map(abs, weights.values())).bit_length()
    cents = sum(
        F.coalesce(f"{name}.cents", F.lit(0)) * weights[name] for name in weights
    )
    vast = sum(
        F.nvl2(f"{name}.cents", F.lit(0.0), f"{name}.vast") * (weights[name] * scale)
        for name in weights
    )
    return F.signum(vast + cents.cast("double") * scale)


def plain_sum(amount: Column | str) -> Column:
    """Return the floating-point sum, or 0 if there are no values."""
    return F.coalesce(F.sum(amount), F.lit(0.0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )
