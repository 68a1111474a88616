"""Tests for topic detection in project descriptions. All words are synthetic, except those in the sample tables."""

import itertools
import random
import string

import pytest

from grantline.analytics.topics import description_topics
from grantline.plans import discovery as jobs
from grantline.sources.tables import read_table
from tests.support import by_hand
from tests.support.tables import Tables, collect_rows

THEMES = ["heat", "soil", "seas", "town", "fuel", "grid"]
WORD_SUFFIXES = [
    "".join(letters) for letters in itertools.product(string.ascii_lowercase, repeat=4)
]


@pytest.fixture
def words():
    rng = random.Random(0)
    return lambda stem, n, vocab_size=20: [
        stem + suffix for suffix in rng.sample(WORD_SUFFIXES[:vocab_size], n)
    ]


@pytest.fixture
def subjects_of(spark, tmp_path):
    """Return a function that takes each project's words and maps each cross-theme topic's stems to its project count."""

    def find_cross_theme_topics(descriptions: list[list[str]]) -> dict[str, int]:
        rows = [
            {
                "uuid": str(n),
                "code_projet": str(n),
                "thematique": THEMES[n % 6],
                "description_courte": description,
            }
            for n, description in enumerate(map(" et ".join, descriptions))
        ]
        topics_df = description_topics(
            read_table(spark, Tables.write(tmp_path, fundings=rows).dir, "fundings")
        )
        cross_theme_topics = topics_df.filter("cuts_across").collect()
        assert all(topic.theme_spread > 5 for topic in cross_theme_topics)
        return {
            " ".join({word[:4] for word in topic.top_words.split()}): topic.n_projects
            for topic in cross_theme_topics
        }

    return find_cross_theme_topics


def test_topic_totals_reconcile_with_input_projects_rows_and_amounts(spark, data):
    rows = by_hand.nullify_nan_markers(data["fundings"])
    topics = collect_rows(jobs.description_topics(spark, data.dir))
    assert sum(topic["n_projects"] for topic in topics) == len(
        {row["code_projet"] for row in rows} - {None}
    )
    assert sum(topic["n_rows"] for topic in topics) == len(rows)
    authorised = sum(row["total_autorise"] or 0 for row in rows)
    assert sum(topic["authorised"] for topic in topics) == pytest.approx(authorised)


def test_theme_specific_topics_in_sample_are_not_flagged_as_cross_theme(spark, sample):
    topics = (
        jobs.description_topics(spark, sample.dir)
        .filter("top_words IS NOT NULL")
        .collect()
    )
    assert len({topic.main_theme for topic in topics}) >= 10
    assert not any(
        topic.cuts_across for topic in topics if topic.main_theme_share > 0.6
    )


def test_detects_topics_despite_dominant_theme_vocabulary(subjects_of, words):
    stems = ("vent", "bois", "rail")
    descriptions = [
        words(THEMES[n % 6], 12) + words(stems[n // 300], 6) for n in range(900)
    ]
    assert subjects_of(descriptions) == dict.fromkeys(stems, 300)


def test_random_word_cooccurrence_does_not_form_a_topic(subjects_of, words):
    assert (
        subjects_of(
            [
                words(THEMES[n % 6], 12) + words("idle", 1 + n % 13, vocab_size=60)
                for n in range(900)
            ]
        )
        == {}
    )


def test_detects_topic_shared_by_half_of_projects(subjects_of, words):
    descriptions = [
        words("idle", 8, vocab_size=300) + words("vent", 6 * (n < 500), vocab_size=8)
        for n in range(1_000)
    ]
    assert subjects_of(descriptions) == {"vent": 500}


def test_detects_topic_with_words_outside_the_50k_most_frequent(subjects_of, words):
    frequent_words = [f"idle{suffix}" for suffix in WORD_SUFFIXES[:51_000]] * 7
    random.Random(0).shuffle(frequent_words)
    descriptions = [
        *map(list, itertools.batched(frequent_words, 5)),
        *[words("vent", 5, vocab_size=5) for _ in range(6)],
    ]
    assert subjects_of(descriptions) == {"vent": 6}
