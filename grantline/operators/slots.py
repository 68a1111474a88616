"""Point lookups in a large stored table without a full scan.

Each key is hashed to a bucket (the ``slot`` column), and files are sorted by bucket. A bucket filter is then pushed
down to the Parquet reader, which skips row groups and pages that contain no matching bucket.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantline.operators.joins import broadcast_if_small, lookup

# Above this many buckets the filter would skip few pages, so only the join is used to select rows.
_MAX_FILTER_BUCKETS = 2_000


def with_bucket(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``slot`` column containing the hash bucket of each row's key."""
    return rows.withColumn("slot", F.hash(*keys))


def in_slot_order(rows: DataFrame) -> DataFrame:
    """Sort each partition by bucket in preparation for writing."""
    return rows.sortWithinPartitions("slot")


def lookup_by_keys(
    table_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key appears in ``keys_df``, from a table written using ``in_slot_order``."""
    buckets = [
        str(row.slot)
        for row in keys_df.select("slot").distinct().take(_MAX_FILTER_BUCKETS + 1)
    ]
    if 0 < len(buckets) <= _MAX_FILTER_BUCKETS:
        table_df = table_df.filter(f"slot IN ({', '.join(buckets)})")
    return lookup(
        table_df,
        broadcast_if_small(keys_df.select(*keys).distinct()),
        keys,
        "left_semi",
    )
