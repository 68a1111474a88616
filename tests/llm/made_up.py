"""Synthetic text data and helpers for the tests."""

import random
from collections import Counter

from pyspark.sql import DataFrame

SYLLABLES = ["ka", "lo", "mi", "né", "ru", "sa", "to", "vü", "xe", "zo", "bri", "dal"]


def random_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(seed: int, n_words: int) -> str:
    return " ".join(random_words(seed, n_words))


# Column names that collide with the operators' internal columns, plus one that needs quoting.
EXTRA_COLUMNS = "_working_0 _WORKING_1 _spans_0 _digest_0 _finding_0 digest words start block size draw a.b".split()
EDGE_CASE_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    + ", ".join(f"`{name}` string" for name in EXTRA_COLUMNS)
)
EDGE_CASE_TEXTS = [
    (1, random_text(1, 60)),
    (1, random_text(1, 60)),
    (2, random_text(1, 60)),
    (3, None),
    (3, None),
    (4, ""),
    (5, " \t\r\n"),
    (6, random_text(6, 40_000)),
    (7, random_text(7, 30)),
    (7, random_text(8, 30)),
    (8, "12 + 34 = 46"),
    (9, "x" * 5_000),
    (-10, "NUL \x00, ▁, 日本語 and 🙂"),
    (None, random_text(1, 60)),
    (None, None),
]
EDGE_CASE_ROWS = [
    (
        doc_id,
        text,
        None if doc_id in (2, 4) else "xx",
        None,
        None if text is None else len(text),
        *EXTRA_COLUMNS,
    )
    for doc_id, text in EDGE_CASE_TEXTS
]


def as_multiset(rows: DataFrame | list) -> Counter:
    """Return the rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
