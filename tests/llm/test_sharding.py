from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from grantline.llm import jobs
from grantline.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.made_up import EDGE_CASE_ROWS, as_multiset


def expected_shard_positions(n_rows, n_shards):
    return as_multiset(
        [(position % n_shards, position // n_shards) for position in range(n_rows)]
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1_000, 4_097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=-3)
    indices = np.arange(size)
    assert sorted(permutation.positions(indices)) == list(indices)
    assert list(permutation.numbers(permutation.positions(indices))) == list(indices)


def test_permutation_is_uncorrelated_and_scales_to_trillions():
    indices = np.arange(20_000)
    positions_a, positions_b = (
        FeistelPermutation(20_000, seed).positions(indices) for seed in (0, 1)
    )
    assert (
        np.abs(
            np.corrcoef([indices, positions_a, positions_b, np.roll(positions_a, 1)])
            - np.eye(4)
        ).max()
        < 0.03
    )
    large_permutation = FeistelPermutation(5 * 10**12)
    assert list(
        large_permutation.numbers(large_permutation.positions([0, 5 * 10**12 - 1]))
    ) == [0, 5 * 10**12 - 1]
    with pytest.raises(ValueError):
        large_permutation.positions([-1])


def test_job_assigns_shards_by_permuted_row_index(spark, corpus_dir, documents):
    rows = (
        documents.orderBy("doc_id")
        .select("doc_id", F.octet_length("text") + 1, F.crc32("text"))
        .collect()
    )
    positions = FeistelPermutation(len(rows)).positions(np.arange(len(rows)))
    expected = [
        (*row, "rows", position % 16, position // 16, None)
        for row, position in zip(rows, positions.tolist())
    ]
    assert as_multiset(jobs.shard_manifest(spark, corpus_dir)) == as_multiset(expected)


def test_edge_case_shard_assignment_is_independent_of_partitioning(odd_docs, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sharded_df = assign_shards(odd_docs, 4)
    assert as_multiset(sharded_df.drop("shard", "slot")) == as_multiset(EDGE_CASE_ROWS)
    assert as_multiset(sharded_df.select("shard", "slot")) == expected_shard_positions(
        len(EDGE_CASE_ROWS), 4
    )
    assert (
        as_multiset(assign_shards(odd_docs.repartition(5), 4))
        == as_multiset(sharded_df)
        != as_multiset(assign_shards(odd_docs, 4, seed=1))
    )
    assert assign_shards(odd_docs.limit(0)).collect() == []


def test_skewed_duplicate_rows_are_indexed_across_multiple_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sharded_df = assign_shards(
        spark.range(0, 8_000, 1, 8).selectExpr("7L AS doc_id", "'same' AS text")
    )
    assert as_multiset(sharded_df.select("shard", "slot")) == expected_shard_positions(
        8_000, 16
    )
    assert len(sharded_df.inputFiles()) > 4


def test_files_contain_consecutive_slots_in_order(documents, tmp_path):
    sharded_df = assign_shards(documents, 3)
    assert as_multiset(
        write_shards(sharded_df, str(tmp_path), rows_per_file=100).drop("first_slot")
    ) == as_multiset(sharded_df)
    files = list(tmp_path.rglob("*.parquet"))
    assert set(Counter(path.parent for path in files).values()) == {1}
    for path in files:
        slots = pq.ParquetFile(path).read()["slot"].to_pylist()
        first_slot = int(path.parent.name.split("=")[1])
        assert len(slots) <= 100 and slots == list(
            range(first_slot, first_slot + len(slots))
        )
