import random

import pytest

from grantline.llm import jaccard_join, jobs
from grantline.llm.jaccard_join import drop_similar, similar_groups, similar_pairs
from grantline.sources.folders import materialise
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, as_multiset, random_words


def generate_near_duplicates(seed: int, n_docs: int) -> list[tuple[int, str]]:
    """Generate new texts and edits of earlier ones, covering a wide range of similarities and long transitive chains."""
    rng, texts = random.Random(seed), []
    for i in range(n_docs):
        words = (
            list(rng.choice(texts))
            if i % 12
            else random_words(i, rng.choice([1, 4, 30, 90, 200]))
        )
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = random_words(
                rng.randrange(5), rng.randrange(3)
            )
        texts.append(words)
    return list(zip(rng.sample(range(10_000), n_docs), map(" ".join, texts)))


def test_job_matches_brute_force(spark, corpus_dir, documents):
    expected = brute_force.jaccard_components(
        documents.select("doc_id", "text").collect(), 3, 0.9
    )
    assert as_multiset(jobs.near_copy_groups(spark, corpus_dir)) == as_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("n_words", "threshold", "n_fragments"), [(3, 0.9, 8), (5, 0.8, 3), (1, 0.55, 1)]
)
def test_groups_do_not_depend_on_fragments_or_blocks(
    docs_of, n_words, threshold, n_fragments
):
    rows = generate_near_duplicates(n_words, 500)
    result_df = similar_groups(
        docs_of(rows), n_words, threshold, n_fragments=n_fragments, block_bytes=20_000
    )
    assert as_multiset(result_df) == as_multiset(
        brute_force.jaccard_components(rows, n_words, threshold)
    )


def test_returns_all_similar_pairs_of_distinct_texts(docs_of):
    rows = generate_near_duplicates(0, 300)
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    ids = list(min_id_by_text.values())
    shingle_sets = [brute_force.shingles(text, 5) for text in min_id_by_text]
    expected = [
        (
            *sorted([ids[a], ids[b]]),
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in brute_force.jaccard_edges(shingle_sets, 0.8)
    ]
    assert len(expected) > 100 and as_multiset(
        similar_pairs(docs_of(rows))
    ) == as_multiset(expected)


def test_threshold_is_inclusive_and_normalisation_is_ascii_only(docs_of):
    texts = [
        "a b c d e f g h i j k l",
        "A b\tc\nd  e f g h i j K",
        "m n o p q r s t u v w",
        "m n o p q r s t u v",
        "É x",
        "é x",
        "é x",
        " é X ",
    ]
    actual = (
        similar_groups(docs_of(enumerate(texts)), 3, 0.9).orderBy("doc_id").collect()
    )
    assert [row[1:] for row in actual] == [
        (10, 0),
        (9, 0),
        (9, 2),
        (8, 3),
        (1, 4),
        (1, 5),
        (1, 6),
        (1, 5),
    ]


def test_large_near_duplicate_group_avoids_quadratic_comparisons(docs_of, monkeypatch):
    base_words = random_words(0, 150)
    pair_counts = []
    original_links = jaccard_join._VerticalJoin.links
    variants = [
        " ".join([*base_words[: n % 150], f"edit{n}", *base_words[n % 150 + 1 :]])
        for n in range(3_000)
    ]

    def spy_links(join, pairs):
        pair_counts.append(pairs.count())
        return original_links(join, pairs)

    monkeypatch.setattr(jaccard_join._VerticalJoin, "links", spy_links)
    result_df = similar_groups(docs_of(enumerate(variants)), 3, 0.9)
    assert as_multiset(result_df.select("component_id")) == {(0,): 3_000}
    assert sum(pair_counts) < 10 * 3_000


def test_drop_similar_shuffles_documents_once_and_preserves_columns(
    odd_docs, shuffled_texts
):
    deduplicated_df = drop_similar(materialise(odd_docs.select("text", "doc_id")))
    assert len(shuffled_texts(deduplicated_df)) == 1
    assert as_multiset(deduplicated_df) == as_multiset(
        [(text, doc_id) for doc_id, text in [EDGE_CASE_TEXTS[0], *EDGE_CASE_TEXTS[3:]]]
    )


def test_handles_edge_cases(odd_docs):
    rows_with_ids = [row for row in EDGE_CASE_TEXTS if row[0] is not None]
    assert as_multiset(similar_groups(odd_docs)) == as_multiset(
        brute_force.jaccard_components(rows_with_ids, 5, 0.8) + [(None, None, None)] * 2
    )
    assert as_multiset(drop_similar(odd_docs)) == as_multiset(
        [EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[3:]]
    )
    assert similar_groups(odd_docs.limit(0)).collect() == []
