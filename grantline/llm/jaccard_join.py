"""Exact Jaccard self-join of word n-gram sets using vertical partitioning (based on FS-Join; Rong et al., 2017).

N-grams are globally ordered, rarest first, and split into fragments at pivot values. The overlap of two sets is
computed per fragment and summed per pair.

Prefix and positional filtering limit the join to pairs that can reach the threshold: both sets must share an n-gram
in their prefixes, with enough n-grams remaining after it, so frequent n-grams generate no candidates. Texts are
tokenised on ASCII whitespace and only A to Z are lowercased. N-grams are compared by 57-bit hashes.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantline.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    hash_strings,
    to_list_array,
    lower_ascii,
    mix64,
    segment_ids_at,
    run_start_mask,
    find_word_spans,
)
from grantline.llm.blocks import BLOCK_BYTES, Block, TextBlocks, make_text_numbers
from grantline.llm.corpus import text_digest, merge_components, with_component_id
from grantline.operators.evaluation import (
    with_column_evaluated_once,
    unique_column_name,
)
from grantline.operators.joins import lookup
from grantline.sources.folders import ScratchSpace, materialise

N_WORDS = 5
THRESHOLD = 0.8
N_FRAGMENTS = 8

# An n-gram's global sort key is its frequency level followed by this many bits of its hash.
_HASH_BITS = 57
_PARITY_WORDS = 8
_NGRAM_SET_SCHEMA = (
    "text_number long, size long, shared array<long>, parity array<long>"
)


def similar_pairs(
    docs: DataFrame,
    n_words: int = N_WORDS,
    threshold: float = THRESHOLD,
    **options: int,
) -> DataFrame:
    """Find all pairs of distinct texts whose n-gram sets have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``other_id``, ``n_common`` and ``jaccard``. Exact duplicates are represented by their
    smallest id. Edge cases and ``options`` are handled as in ``similar_groups``, which remains efficient when the
    number of pairs is very large.
    """
    with ScratchSpace() as scratch:
        join = _VerticalJoin(docs, scratch, n_words, threshold, **options)
        postings = join.postings().withColumns(
            {"component": F.col("text_number"), "with_leader": F.lit(False)}
        )
        links = join.links(join.pairs_across_components(postings))
        for side in ("one", "other"):
            links = links.join(
                join.texts.selectExpr(f"text_number AS {side}", f"doc_id AS {side}_id"),
                side,
            )
        id_exprs = [
            "least(one_id, other_id) AS doc_id",
            "greatest(one_id, other_id) AS other_id",
        ]
        return materialise(
            links.selectExpr(
                *id_exprs, "n_common", "n_common / (sizes - n_common) AS jaccard"
            )
        )


def similar_groups(
    docs: DataFrame,
    n_words: int = N_WORDS,
    threshold: float = THRESHOLD,
    **options: int,
) -> DataFrame:
    """Cluster similar texts and return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the connected component. A text with fewer than ``n_words`` words forms
    a single n-gram. Null or blank texts have no n-grams and no links. Rows with a null id are excluded from matching
    and get null results. Rows with the same id are each evaluated on their own text. ``options`` (``n_fragments``,
    ``block_bytes``) only affect partitioning.
    """
    groups = _group_similar_texts(docs, n_words, threshold, options).select(
        "digest", "size", "component_id"
    )
    joined = docs.select("doc_id", text_digest().alias("digest")).join(
        groups, "digest", "left"
    )
    has_id = F.col("doc_id").isNotNull()
    return joined.select(
        "doc_id",
        F.when(has_id, F.coalesce("size", F.lit(0))).alias("n_shingles"),
        F.when(has_id, F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def drop_similar(
    docs: DataFrame,
    n_words: int = N_WORDS,
    threshold: float = THRESHOLD,
    **options: int,
) -> DataFrame:
    """Deduplicate to the row with the smallest id in each ``similar_groups`` cluster. Ineligible rows are all kept."""
    digest_col, first_col, rank_col = (
        unique_column_name(docs, base_name) for base_name in ("digest", "first", "copy")
    )
    groups = _group_similar_texts(docs, n_words, threshold, options)
    representatives = (
        groups.groupBy("component")
        .agg(F.min(F.struct("doc_id", "digest")).alias(first_col))
        .select(first_col)
    )
    is_first = (F.col("doc_id") == F.col(first_col)["doc_id"]) & (
        F.col(digest_col) == F.col(first_col)["digest"]
    )
    matched = with_column_evaluated_once(docs, digest_col, text_digest()).join(
        representatives, is_first, "left_semi"
    )
    # Partition the window by the join keys so that the join and the deduplication share one shuffle of the texts.
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", digest_col).orderBy("doc_id")
    )
    return (
        matched.withColumn(rank_col, row_number)
        .filter(f"{rank_col} = 1")
        .drop(digest_col, rank_col)
        .unionAll(docs.filter(~_is_eligible()))
    )


def _is_eligible() -> Column:
    return (
        F.col("doc_id").isNotNull()
        & F.col("text").isNotNull()
        & F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )


def _group_similar_texts(
    docs: DataFrame, n_words: int, threshold: float, options: dict[str, int]
) -> DataFrame:
    """Return the distinct texts with their ``size``, ``component`` and ``component_id``.

    A near-duplicate cluster has a quadratic number of links, but few are needed to connect it. Each text is first
    compared with the leader (representative text) of each of its rarest n-grams. A second pass then pairs only
    texts that are still in different components.
    """
    with ScratchSpace() as scratch:
        join = _VerticalJoin(docs, scratch, n_words, threshold, **options)
        postings = join.postings()
        leader_key = F.struct(
            (F.col("size") - F.col("rest")).alias("n_rarer"),
            "text_number",
            "size",
            "rest",
        )
        leaders = postings.groupBy("ngram").agg(
            F.min(leader_key).alias("leader"), F.count("*").alias("n_texts")
        )
        postings = scratch.store(
            lookup(postings, leaders.filter("n_texts > 1"), ["ngram"], "inner")
        )

        nodes = join.sets.select(
            "text_number", "size", F.col("text_number").alias("component")
        )
        links = scratch.store(
            join.links(join.pairs_with_leaders(postings)).select("one", "other")
        )
        nodes = scratch.store(merge_components(nodes, links))

        def select_components(side: str) -> DataFrame:
            return nodes.selectExpr(
                f"text_number AS {side}", f"component AS {side}_component"
            )

        non_leaders = postings.filter(
            "n_texts > 2 AND text_number != leader.text_number"
        )
        non_leaders = non_leaders.withColumn(
            "leader", F.col("leader.text_number")
        ).join(select_components("leader"), "leader")
        non_leaders = non_leaders.join(nodes.drop("size"), "text_number").selectExpr(
            "ngram",
            "text_number",
            "size",
            "rest",
            "component",
            "component = leader_component AS with_leader",
        )
        links = join.links(join.pairs_across_components(scratch.store(non_leaders)))
        links = links.join(select_components("one"), "one").join(
            select_components("other"), "other"
        )
        nodes = merge_components(
            nodes,
            scratch.store(links.select("one_component", "other_component").distinct()),
        )
        return materialise(
            with_component_id(
                scratch.store(nodes.join(join.texts, "text_number")), "doc_id"
            )
        )


class _VerticalJoin:
    """Candidate generation and verification over the n-gram sets of the distinct texts.

    Each pair consists of the text numbers ``one`` and ``other``, and ``sizes``, the sum of the two set sizes.
    """

    def __init__(
        self,
        docs: DataFrame,
        scratch: ScratchSpace,
        n_words: int,
        threshold: float,
        n_fragments: int = N_FRAGMENTS,
        block_bytes: int = BLOCK_BYTES,
    ):
        if n_words < 1 or n_fragments < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "n_words and n_fragments must be positive, and threshold above 0 and at most 1"
            )
        self._scratch = scratch
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        with ScratchSpace() as read_scratch:
            blocks = TextBlocks(docs.filter(_is_eligible()), read_scratch, block_bytes)
            frequencies = read_scratch.store(
                blocks.frequencies(partial(_hash_ngrams, n_words))
            )
            build_sets = partial(_build_ordered_sets, n_words, self._threshold)
            self.sets = scratch.store(
                blocks.apply(frequencies, build_sets, _NGRAM_SET_SCHEMA)
            )
            self.texts = scratch.store(blocks.texts())
        self._contenders = self.sets.filter(F.size("shared") > 0)
        self._segments = self._cut_into_segments(n_fragments)

    def _cut_into_segments(self, n_fragments: int) -> DataFrame:
        """Split each set into one row per non-empty fragment, using pivots that roughly balance n-gram counts."""
        sampled_ngrams = self._contenders.selectExpr(
            "shared[pmod(hash(text_number), size(shared))] AS ngram"
        )
        probabilities = [i / n_fragments for i in range(n_fragments)]
        pivots = [
            int(pivot)
            for pivot in sampled_ngrams.approxQuantile("ngram", probabilities, 0.01)[1:]
        ]
        segments = [
            F.expr(f"filter(shared, ngram -> ngram >= {low} AND ngram <= {high - 1})")
            for low, high in zip([0, *pivots], [*pivots, 2**63])
        ]
        exploded = self._contenders.select(
            "text_number", F.posexplode(F.array(*segments)).alias("fragment", "ngrams")
        )
        return exploded.filter(F.size("ngrams") > 0)

    def _is_enough(self, n_common: Column, total_size: Column) -> Column:
        return (
            n_common * self._threshold.denominator
            >= (total_size - n_common) * self._threshold.numerator
        )

    def postings(self) -> DataFrame:
        """Return one posting per prefix n-gram, i.e. each n-gram that could be a set's first match with a similar set.

        ``rest`` is the number of n-grams from that position to the end of the set.
        """
        min_overlap = f"(size * {self._threshold.numerator} - 1) div {self._threshold.denominator} + 1"
        prefix = f"posexplode(slice(shared, 1, CAST(size(shared) - ({min_overlap}) + 1 AS int))) AS (place, ngram)"
        exploded = self._contenders.selectExpr(
            "text_number", "size", "size(shared) AS n_shared", prefix
        )
        return exploded.selectExpr(
            "ngram", "text_number", "size", "CAST(n_shared - place AS long) AS rest"
        )

    def pairs_with_leaders(self, postings: DataFrame) -> DataFrame:
        """Pair each text with the ``leader`` of each of its postings, keeping pairs that pass the positional filter."""
        total_size = F.col("size") + F.col("leader.size")
        candidates = postings.filter("text_number != leader.text_number").filter(
            self._is_enough(F.least("rest", "leader.rest"), total_size)
        )
        return (
            candidates.select("text_number", "leader.text_number", total_size)
            .toDF("one", "other", "sizes")
            .distinct()
        )

    def pairs_across_components(self, postings: DataFrame) -> DataFrame:
        """Return candidate pairs whose texts are in different components.

        Each n-gram's postings are bucketed by ``size``, ``rest`` and ``with_leader``. Buckets are joined first, so
        texts in buckets that cannot produce a link are never paired. Parity bitmaps then prune further: each
        differing bit implies an n-gram present in only one of the two sets.
        """

        def prefix_columns(df: DataFrame, side: str) -> DataFrame:
            return df.withColumnsRenamed(
                {name: f"{side}_{name}" for name in df.columns if name != "ngram"}
            )

        buckets = postings.select("ngram", "size", "rest", "with_leader").distinct()
        total_size = F.col("one_size") + F.col("other_size")
        pairs = prefix_columns(buckets.filter("NOT with_leader"), "one").join(
            prefix_columns(buckets, "other"), "ngram"
        )
        pairs = pairs.filter(
            self._is_enough(F.least("one_rest", "other_rest"), total_size)
        )

        members = postings.join(
            self._contenders.select("text_number", "parity"), "text_number"
        )
        for side in ("one", "other"):
            pairs = pairs.join(
                prefix_columns(members, side), prefix_columns(buckets, side).columns
            )
        hamming_distance = sum(
            F.expr(f"bit_count(one_parity[{i}] ^ other_parity[{i}])")
            for i in range(_PARITY_WORDS)
        )
        pairs = pairs.filter("one_component != other_component").filter(
            self._is_enough(total_size - hamming_distance, 2 * total_size)
        )
        id_cols = ["one_text_number", "other_text_number"]
        return (
            pairs.select(F.least(*id_cols), F.greatest(*id_cols), total_size)
            .toDF("one", "other", "sizes")
            .distinct()
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with ``n_common``, their overlap summed across fragments."""
        joined = pairs.join(self._segments.toDF("one", "fragment", "ngrams"), "one")
        joined = joined.join(
            self._segments.toDF("other", "fragment", "other_ngrams"),
            ["other", "fragment"],
        )
        partial_overlap = F.size(F.array_intersect("ngrams", "other_ngrams"))
        overlaps = joined.groupBy("one", "other", "sizes").agg(
            F.sum(partial_overlap).alias("n_common")
        )
        return overlaps.filter(self._is_enough(F.col("n_common"), F.col("sizes")))


def _hash_ngrams(n_words: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every n-gram in a block and the index of the text it belongs to."""
    starts, lengths = find_word_spans(block.data, block.bounds)
    word_hashes = hash_strings(lower_ascii(block.data), starts, lengths)
    text_idx = segment_ids_at(starts, block.bounds)
    hashes = word_hashes.copy()
    is_complete = np.ones(len(word_hashes), bool)
    for shift in range(1, n_words):
        is_complete[-shift:] = False
        is_complete[:-shift] = same_text = text_idx[shift:] == text_idx[:-shift]
        np.copyto(
            hashes[:-shift],
            mix64(hashes[:-shift] * GOLDEN_GAMMA + word_hashes[shift:]),
            where=same_text,
        )
    is_ngram = is_complete | run_start_mask(text_idx)
    return hashes[is_ngram], text_idx[is_ngram]


def _build_ordered_sets(
    n_words: int, threshold: Fraction, block: Block, levels: np.ndarray
) -> pa.Table:
    """Return each text's n-gram set ``size`` and the n-grams ``shared`` with other texts, in global order.

    ``shared`` is empty for a text with too few shared n-grams to reach the threshold. Each ``parity`` bit is set
    if an odd number of the text's n-grams hash to it.
    """
    hashes, text_idx = _hash_ngrams(n_words, block)
    unique_hashes, hash_idx = np.unique(hashes, return_inverse=True)
    packed = np.sort(
        text_idx << 40 | levels[hash_idx].astype(np.int64) << 32 | hash_idx
    )
    packed = packed[run_start_mask(packed)]
    text_idx, level, hashes = (
        packed >> 40,
        packed >> 32 & 0xFF,
        unique_hashes[packed & 0xFFFFFFFF],
    )

    n_texts = len(block.doc_ids)
    sizes = np.bincount(text_idx, minlength=n_texts)
    n_shared = np.bincount(text_idx[level > 0], minlength=n_texts)
    is_candidate = n_shared * threshold.denominator >= sizes * threshold.numerator
    text_idx, level, hashes = (
        column[is_candidate[text_idx]] for column in (text_idx, level, hashes)
    )
    sort_keys = level << _HASH_BITS | (hashes >> 64 - _HASH_BITS).view(np.int64)
    parity = np.zeros((n_texts, _PARITY_WORDS), np.int64)
    np.bitwise_xor.at(
        parity, (text_idx, (sort_keys >> 6) % _PARITY_WORDS), 1 << (sort_keys & 63)
    )
    return pa.table(
        {
            "text_number": make_text_numbers(block.number, np.arange(n_texts)),
            "size": sizes,
            "shared": to_list_array(
                sort_keys[level > 0], counts_to_offsets(n_shared * is_candidate)
            ),
            "parity": to_list_array(
                parity[is_candidate].ravel(),
                counts_to_offsets(_PARITY_WORDS * is_candidate),
            ),
        }
    )
