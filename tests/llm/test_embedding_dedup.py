import numpy as np
import pytest

from grantline.llm import embedding_dedup, jobs
from grantline.llm.embedding_dedup import (
    BLOCK_BYTES,
    near_duplicate_vectors,
    rows_per_block,
)
from tests.llm import brute_force
from tests.llm.made_up import as_multiset

SCHEMA = "vec_id long, embedding array<double>"


def test_job_matches_brute_force(spark, corpus_dir):
    ids, vectors = zip(
        *spark.read.parquet(f"{corpus_dir}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force.vector_components(ids, np.array(vectors), 0.9)
    assert as_multiset(jobs.embedding_duplicates(spark, corpus_dir)) == as_multiset(
        expected
    )


@pytest.mark.parametrize("block_rows", [70, 4_096, None])
def test_clusters_and_exact_duplicates_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((150, 24))[
        np.maximum(rng.integers(-75, 150, 1_500), 0)
    ]
    noise_scales = rng.choice([0, 0.2, 0.35, 0.5], (1_500, 1), p=[0.1, 0.3, 0.3, 0.3])
    vectors = centres + noise_scales * rng.standard_normal(centres.shape)
    ids = rng.permutation(1_500).tolist()
    result_df = near_duplicate_vectors(
        spark.createDataFrame(zip(ids, vectors.tolist()), SCHEMA), block_rows=block_rows
    )
    assert as_multiset(result_df) == as_multiset(
        brute_force.vector_components(ids, vectors, 0.9)
    )


@pytest.fixture
def pairs_of_blocks(monkeypatch):
    """Return a list that records the candidate block pairs produced by `near_blocks` during a join."""
    pairs = []
    original_near_blocks = embedding_dedup.near_blocks

    def spy_near_blocks(*args):
        pairs_df = original_near_blocks(*args)
        pairs.extend(pairs_df.collect())
        return pairs_df

    monkeypatch.setattr(embedding_dedup, "near_blocks", spy_near_blocks)
    return pairs


def test_prunes_distant_blocks_without_losing_edges(spark, pairs_of_blocks):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((2_000, 3)) @ rng.standard_normal((3, 32))
    result_df = near_duplicate_vectors(
        spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA), 0.999, block_rows=20
    )
    assert as_multiset(result_df) == as_multiset(
        brute_force.vector_components(list(range(2_000)), vectors, 0.999)
    )
    assert len(pairs_of_blocks) < 0.2 * (100 * 101 / 2)


def test_counts_large_near_duplicate_cluster_without_pairwise_comparisons(
    spark, pairs_of_blocks
):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1_800, 64))
    vectors[:600] = vectors[0] + 0.05 * rng.standard_normal((600, 64))
    vectors = np.concatenate([vectors, vectors[::100]])
    result_df = near_duplicate_vectors(
        spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA), block_rows=100
    )
    assert as_multiset(result_df) == as_multiset(
        brute_force.vector_components(list(range(len(vectors))), vectors, 0.9)
    )
    assert sum(pair.all_link for pair in pairs_of_blocks) == 6 * 7 / 2


def test_components_are_transitive_across_fully_connected_blocks(
    spark, pairs_of_blocks
):
    # Unit vectors 0.4 radians apart are connected; those 0.6 apart are not. The grid order differs from the chain order.
    angles = np.cumsum([0.4] * 9 + [0.6] + [0.4] * 4)
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    result_df = near_duplicate_vectors(
        spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA), block_rows=1
    )
    assert as_multiset(result_df) == as_multiset(
        brute_force.vector_components(list(range(14)), vectors, 0.9)
    )
    assert all(pair.all_link for pair in pairs_of_blocks)


def test_cosines_within_float32_error_of_threshold_are_compared_exactly(spark):
    rng = np.random.default_rng(2)
    planes = np.linalg.qr(rng.standard_normal((200, 64, 2))).Q
    cosines = 0.9 + rng.choice([-1e-12, 1e-12], (200, 1))
    vectors = np.concatenate(
        [
            planes[..., 0],
            cosines * planes[..., 0] + np.sqrt(1 - cosines**2) * planes[..., 1],
        ]
    )
    result_df = near_duplicate_vectors(
        spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    )
    assert [row.n_links for row in sorted(result_df.collect())] == (
        cosines > 0.9
    ).ravel().tolist() * 2


def test_block_size_scales_with_row_count_up_to_byte_limit():
    assert 20_000 / rows_per_block(20_000, 64, 8) == 200_000 / rows_per_block(
        200_000, 64, 8
    )
    for dim in (64, 768, 4_096):
        assert BLOCK_BYTES / 2 < 8 * dim * rows_per_block(10**9, dim, 8) <= BLOCK_BYTES


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    cases = [
        (1, [3.0, 4.0], 4, 1),
        (1, [3.0, 4.0], 4, 1),
        (2, [3e300, 4.1e300], 3, 1),
        (3, [3e-300, 4.1e-300], 3, 1),
        # Cosine similarity with the first vector is exactly the threshold.
        (4, [5.0, 0.0], 2, 1),
        (5, [3.0, 4.0, 0.0], 0, 5),
        (6, [-3.0, -4.0], 0, 6),
        (None, [3.0, 4.0], 0, None),
        *[
            (vec_id, vector, 0, vec_id)
            for vec_id, vector in enumerate(invalid_vectors, 10)
        ],
    ]
    df = spark.createDataFrame(cases, f"{SCHEMA}, node long, point long")
    expected = [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, _, n_links, component_id in cases
    ]
    assert as_multiset(near_duplicate_vectors(df, threshold=0.6)) == as_multiset(
        expected
    )
    assert near_duplicate_vectors(df.limit(0)).collect() == []
