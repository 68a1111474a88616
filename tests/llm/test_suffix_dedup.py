import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantline.llm import jobs
from grantline.llm.arrays import flatten_strings
from grantline.llm.prefix_free_parse import PrefixFreeParser, rank_strings
from grantline.llm.suffix_dedup import remove_repeated_spans, with_repeated_spans
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, as_multiset, random_text

REPETITIVE_PARTS = st.sampled_from([b"a", b"b", b"\0", b"abab", b"\xff" * 9])
REPETITIVE_BYTES = st.lists(REPETITIVE_PARTS, min_size=60, max_size=150).map(b"".join)


def collect_spans(df):
    return as_multiset(
        [(row.doc_id, row.text, tuple(map(tuple, row.spans))) for row in df.collect()]
    )


def expected_spans(rows, n_bytes=50):
    return as_multiset(
        [
            (*row, brute_force.mask_to_spans(mask))
            for row, mask in zip(rows, brute_force.mark_repeated_bytes(rows, n_bytes))
        ]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(REPETITIVE_BYTES | st.binary(min_size=60), min_size=1, max_size=5),
    st.sampled_from([8, 9, 21, 50]),
)
def test_builds_corpus_suffix_array_from_dictionary_and_parse(texts, depth):
    parser, (data, offsets) = PrefixFreeParser(depth), flatten_strings(pa.array(texts))
    phrases = parser.parse(data, offsets)
    entries = np.zeros(len(phrases), parser.entry)
    entries["nearest"], entries["farthest"] = phrases["nearest"], phrases["farthest"]
    entries["spelling"] = parser.spell(data, phrases)

    entry_indices, distances, differs_from_previous = parser.corpus_order(entries)

    sorted_windows = [
        data[start : start + depth].tobytes()
        for start in phrases["at"][entry_indices] - distances
    ]
    assert sorted_windows == sorted(
        text[i : i + depth] for text in texts for i in range(len(text) - depth + 1)
    )
    assert differs_from_previous.tolist() == [
        current != previous
        for current, previous in zip(sorted_windows, [None, *sorted_windows])
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=30).map(str.encode)))
def test_rank_equals_count_of_smaller_strings(strings):
    data, offsets = flatten_strings(pa.array(strings, pa.binary()))
    ranks = rank_strings(data, offsets[:-1], np.diff(offsets))
    assert ranks.tolist() == [
        sum(other < string for other in strings) for string in strings
    ]


def test_job_matches_brute_force(spark, corpus_dir, documents):
    rows = documents.select("doc_id", "text").collect()
    expected = []
    for (doc_id, text), mask in zip(rows, brute_force.mark_repeated_bytes(rows)):
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(text.encode(), mask) if not is_repeated
        )
        expected.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                len(brute_force.mask_to_spans(mask)),
                brute_force.sha256(retained_bytes),
            )
        )
    assert as_multiset(jobs.repeated_passages(spark, corpus_dir)) == as_multiset(
        expected
    )


def test_match_requires_fifty_bytes_from_single_earlier_document(docs_of):
    first = random_text(1, 30).encode("ascii", "ignore").decode()
    second = "0123456789" * 8
    texts = [
        first,
        second,
        f"({first[:49]})",
        f"<{first[:50]}>",
        first[-30:] + second[:30],
        first[:60] + second[:55],
    ]
    actual = with_repeated_spans(docs_of(enumerate(texts))).orderBy("doc_id").collect()
    assert [list(map(tuple, row.spans)) for row in actual] == [
        [],
        [],
        [],
        [(1, 51)],
        [],
        [(0, 115)],
    ]


@pytest.mark.parametrize("n_bytes", [12, 50])
def test_handles_skew_from_exact_duplicates_and_frequent_passage(docs_of, n_bytes):
    rng = random.Random(0)
    passage = random_text(-1, 14)
    texts = [
        rng.choice(
            [
                random_text(0, 20),
                random_text(n, 12),
                f"{random_text(n, 2)} {passage[rng.randrange(9) :]} {random_text(n + 1, 2)}",
            ]
        )
        for n in range(4_000)
    ]
    rows = list(zip(rng.sample(range(-9_999, 9_999), len(texts)), texts))
    assert collect_spans(
        with_repeated_spans(docs_of(rows), n_bytes, block_bytes=16_000)
    ) == expected_spans(rows, n_bytes)


def test_handles_edge_cases(odd_docs):
    result_df = with_repeated_spans(odd_docs)
    assert collect_spans(result_df) == expected_spans(EDGE_CASE_TEXTS)
    assert as_multiset(result_df.drop("spans")) == as_multiset(odd_docs)
    assert remove_repeated_spans(odd_docs.limit(0)).collect() == []


def test_span_removal_respects_utf8_character_boundaries(docs_of):
    shared = "0123456789" * 6
    # In UTF-8, é and © share their last byte, and 日 and 旧 share their first two bytes.
    texts = [f"é{shared}日", f"a©{shared}旧z", shared, None, ""]
    actual = (
        remove_repeated_spans(docs_of(enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.text for row in actual] == [texts[0], "a©旧z", "", None, ""]
