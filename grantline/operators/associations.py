"""Find word pairs that co-occur more often than expected by chance."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_word_associations(
    occurrences: DataFrame, candidates: DataFrame, min_passages: int, min_lift: float
) -> DataFrame:
    """Return the significantly associated ``(node, neighbour)`` pairs of ``candidates`` (``word``, ``n_passages``).

    ``occurrences`` has one row per short ``passage`` and distinct ``word`` in it, with the passage's ``length``. A
    pair must co-occur in at least ``min_passages`` passages, and at least ``min_lift`` times as often as independent
    words would in passages of these lengths. A Chernoff bound keeps the expected number of false positives across
    all pairs below one.
    """
    n_passages, n_occurrences, n_cooccurrences = occurrences.selectExpr(
        "sum(1 / length)", "count(*)", "sum(length - 1)"
    ).first()
    # Variation in passage length raises the baseline co-occurrence rate.
    baseline_rate = (
        max(n_cooccurrences / n_occurrences**2, 1 / n_passages)
        if n_occurrences
        else 1.0
    )
    significance_threshold = 2 * math.log(max(candidates.count(), 10))

    by_passage = occurrences.join(candidates, "word", "left_semi").groupBy("passage")
    passage_words = by_passage.agg(F.sort_array(F.collect_list("word")).alias("words"))
    pairs = (
        passage_words.selectExpr("words", "posexplode(words) AS (place, node)")
        .selectExpr("node", "explode(slice(words, 1, place)) AS neighbour")
        .groupBy("node", "neighbour")
        .count()
        .filter(F.col("count") >= min_passages)
    )
    for endpoint in ("node", "neighbour"):
        pairs = pairs.join(
            candidates.selectExpr(
                f"word AS {endpoint}", f"n_passages AS with_{endpoint}"
            ),
            endpoint,
        )
    observed = F.col("count")
    expected = baseline_rate * F.col("with_node") * F.col("with_neighbour")
    is_significant = (
        observed * F.log(observed / expected) - observed + expected
        > significance_threshold
    )
    return pairs.filter((observed >= min_lift * expected) & is_significant).select(
        "node", "neighbour"
    )
