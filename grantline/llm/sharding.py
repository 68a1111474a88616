"""Deterministic shuffling into shards, using a Feistel permutation of global row indices.

Rows are indexed in key order. The permutation maps each row index to a shuffled position, and positions are
assigned to shards round-robin. The mapping is pure arithmetic in both directions, so a reader can locate any
row, or find the row in any slot, from the row count and the seed alone.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantline.llm.arrays import GOLDEN_GAMMA, mix64
from grantline.operators.evaluation import unique_column_name
from grantline.operators.ordered import with_row_index
from grantline.sources.folders import Folder, materialise

N_SHARDS = 16
ROWS_PER_FILE = 100_000
_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``range(size)`` (Black and Rogaway, 2002).

    The network permutes all integers of an even bit width. Out-of-range results are fed through it again until
    they are below ``size`` (cycle walking), which takes at most four iterations on average.
    """

    size: int
    seed: int = 0

    def positions(self, row_indices: np.ndarray) -> np.ndarray:
        """Map row indices to shuffled positions."""
        return self._walk(row_indices, self._keys())

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row indices; the inverse of ``positions``."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        rounds = np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64)
        return mix64(rounds * GOLDEN_GAMMA + np.uint64(self.seed % 2**64))

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(values, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        half_bits = math.ceil(max(self.size - 1, 1).bit_length() / 2)
        mask = 2**half_bits - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


def assign_shards(
    df: DataFrame, n_shards: int = N_SHARDS, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, the zero-based index within the shard. Shard sizes differ by at most one row.

    The result depends on the rows and the seed, not on row order or partitioning. Null keys are indexed first, and
    ties on the key are broken by a hash of the row's content. Every row gets its own slot, including duplicates
    and rows with null or empty text. Empty input gives an empty result.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    index_col = unique_column_name(df)
    content = F.struct(
        *[f"`{column.replace('`', '``')}`" for column in df.columns]
    ).cast("string")
    indexed_df = with_row_index(
        df, [F.col(key), F.xxhash64(content)], index_col, materialise
    )
    permutation = FeistelPermutation(indexed_df.count(), seed)

    @F.arrow_udf("long")
    def permute(row_indices: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_indices.to_numpy()))

    shard_columns = {
        "shard": F.expr(f"CAST({index_col} % {n_shards} AS int)"),
        "slot": F.expr(f"{index_col} div {n_shards}"),
    }
    return (
        indexed_df.withColumn(index_col, permute(index_col))
        .withColumns(shard_columns)
        .drop(index_col)
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Publish the result of ``assign_shards`` as a new version in ``output_dir``, and read it back.

    The file in partition ``shard=<s>/first_slot=<n>`` holds up to ``rows_per_file`` consecutive slots starting at n,
    in order. This lets multiple tasks write each shard in parallel.
    """
    with_first_slot = sharded_df.withColumn(
        "first_slot", F.col("slot") - F.col("slot") % rows_per_file
    )
    partitioned_df = with_first_slot.repartition(
        "shard", "first_slot"
    ).sortWithinPartitions("shard", "first_slot", "slot")
    return Folder(sharded_df.sparkSession, output_dir).publish(
        partitioned_df, "shard", "first_slot"
    )
