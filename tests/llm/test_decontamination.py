import pytest

from grantline.llm import corpus, jobs
from grantline.llm.decontamination import (
    drop_contaminated,
    mark_contamination,
    remove_contaminated_spans,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    as_multiset,
    random_text,
    random_words,
)

BENCHMARK_ITEMS = [
    (10, "One two three four five six seven eight nine ten eleven twelve."),
    (9, "two three four five six seven eight nine ten eleven"),
    (9, "two three four five six seven eight nine ten eleven"),
    (3, "Éclair au café?"),
    (4, " ... "),
    (5, None),
    (None, "nameless item"),
    (6, " ".join(random_words(6, 40_000)[-25:])),
    (7, random_text(7, 10)),
    (8, random_text(1, 12)),
]


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string").coalesce(
        1
    )


def test_job_matches_brute_force(spark, corpus_dir, documents):
    rows = documents.collect()
    benchmark = spark.read.parquet(f"{corpus_dir}/benchmark.parquet").collect()
    expected = [
        (
            row.doc_id,
            len(mask),
            sum(mask),
            len(item_ids),
            brute_force.sha256(",".join(sorted(map(str, item_ids))).encode()),
            any(mask),
        )
        for row, (mask, item_ids) in zip(
            rows, brute_force.find_contamination([row.text for row in rows], benchmark)
        )
    ]
    assert any(row[-1] for row in expected)
    assert as_multiset(jobs.benchmark_contamination(spark, corpus_dir)) == as_multiset(
        expected
    )


def test_matches_ngrams_and_short_items_after_normalisation(docs_of, items):
    cases = {
        "so ONE, two_three\nfour five six seven eight nine ten!": ([(1, 11)], [10]),
        "one two three four five six seven eight nine": ([], []),
        "one two three four five six seven eight nine ten eleven Éclair AU café": (
            [(0, 14)],
            [3, 9, 10],
        ),
        "Éclair au café, or Éclair au café": ([(0, 3), (4, 7)], [3]),
        "éclair au café": ([], []),
        "a nameless item": ([(1, 3)], []),
    }
    actual = mark_contamination(docs_of(enumerate(cases)), items).collect()
    assert {
        row.text: (list(map(tuple, row.spans)), row.item_ids) for row in actual
    } == cases


def test_removes_spans_from_original_text(docs_of, items):
    texts = [
        "¡ Try: Éclair au café! Then TEA, or Éclair au café.",
        "- Éclair au café",
        " clean\n",
        "",
        None,
    ]
    actual = (
        remove_contaminated_spans(docs_of(enumerate(texts)), items)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        "¡ Try: Then TEA, or ",
        "- ",
        " clean\n",
        "",
        None,
    ]


@pytest.mark.parametrize("broadcast_bytes", [10**6, 1_200])
def test_handles_edge_cases_with_single_and_chunked_broadcast(
    odd_docs, items, broadcast_bytes
):
    matches = brute_force.find_contamination(
        [text for _, text in EDGE_CASE_TEXTS], BENCHMARK_ITEMS
    )
    expected = [
        (*row, brute_force.mask_to_spans(mask), tuple(item_ids))
        for row, (mask, item_ids) in zip(EDGE_CASE_ROWS, matches)
    ]
    actual = mark_contamination(
        odd_docs, items, broadcast_bytes=broadcast_bytes
    ).collect()
    assert as_multiset(
        [
            (*row[:-2], tuple(map(tuple, row.spans)), tuple(row.item_ids))
            for row in actual
        ]
    ) == as_multiset(expected)


@pytest.mark.parametrize(("filter_words", "n_shuffled"), [(2**21, 400), (1, 2_000)])
def test_clean_documents_are_not_shuffled_unless_filter_is_saturated(
    docs_of, items, shuffled_texts, monkeypatch, filter_words, n_shuffled
):
    monkeypatch.setattr(corpus, "_FILTER_WORDS", filter_words)
    rows = [
        (doc_id, f"text {doc_id}" if doc_id % 5 else "a nameless item")
        for doc_id in range(2_000)
    ]
    clean_df = drop_contaminated(docs_of(rows), items)
    assert shuffled_texts(clean_df) == [n_shuffled]
    assert as_multiset(clean_df) == as_multiset([row for row in rows if row[0] % 5])


def test_drops_contaminated_rows_and_handles_empty_inputs(odd_docs, items):
    matches = brute_force.find_contamination(
        [text for _, text in EDGE_CASE_TEXTS], BENCHMARK_ITEMS
    )
    clean_rows = [
        row for row, (mask, _) in zip(EDGE_CASE_ROWS, matches) if not any(mask)
    ]
    assert as_multiset(drop_contaminated(odd_docs, items)) == as_multiset(clean_rows)
    assert as_multiset(drop_contaminated(odd_docs, items.limit(0))) == as_multiset(
        odd_docs
    )
    assert mark_contamination(odd_docs.limit(0), items).collect() == []
