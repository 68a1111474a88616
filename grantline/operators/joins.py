"""Join helpers that tolerate skewed keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 64 * 2**20


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a lookup table that has one row per key, using null-safe equality.

    Adaptive query execution splits a skewed key across tasks, but only if each side reads directly from
    its own shuffle. A table just aggregated by the join keys does not, so the skewed key would stay in
    one task. The null-safe comparison partitions differently from the aggregate, which restores that
    shuffle on the smaller side.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        [F.expr(f"`{key}` <=> `{alias}`") for key, alias in key_aliases.items()],
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def fits_broadcast(n_rows: int) -> bool:
    """Return whether a narrow table (a few numeric columns) with this many rows is small enough to broadcast."""
    return n_rows <= BROADCAST_ROWS


def _is_broadcastable(table: DataFrame) -> bool:
    """Check both the row and byte limits for a broadcast, since free-text keys can be arbitrarily long."""
    row_bytes = F.octet_length(F.struct("*").cast("string"))
    n_rows, n_bytes = table.agg(F.count("*"), F.sum(row_bytes)).first()
    return fits_broadcast(n_rows) and (n_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's measured size is within the limits; otherwise leave it to be shuffled."""
    return F.broadcast(table) if _is_broadcastable(table) else table


def split_unmatched_rows(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidates for a join with these keys and rows that are known not to match.

    A small key set is broadcast to avoid shuffling a large table. With a large one, all rows are candidates.
    """
    if not _is_broadcastable(keys):
        return rows, rows.filter("false")
    broadcast_keys = F.broadcast(keys)
    return rows.join(broadcast_keys, keys.columns, "left_semi"), rows.join(
        broadcast_keys, keys.columns, "left_anti"
    )
