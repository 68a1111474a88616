"""Detection and removal of benchmark text in training documents, using only Spark's built-in functions.

The hashes of all word windows (n-grams) in the benchmark are broadcast. Each document window is looked up map-side,
and hash matches are verified word for word. Only the hits and the candidate documents are shuffled.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantline.functions.reuse import bind_once
from grantline.llm.corpus import spread, text_digest, join_sparse_doc_results
from grantline.operators.evaluation import with_column_evaluated_once
from grantline.sources.folders import ScratchSpace, materialise

WINDOW_WORDS = 10

# If the benchmark's windows exceed this size, they are broadcast in shards, with one document scan per shard.
BROADCAST_BYTES = 128 * 2**20

# Java's regex engine tests the ranges of a character class in order, so the most common comes first.
_WORD_CHAR_CLASS = r"a-z\x{80}-\x{10FFFF}0-9A-Z"
_WORD = f"[{_WORD_CHAR_CLASS}]+"
_GAP = f"[^{_WORD_CHAR_CLASS}]*"
_ROW_BYTES = 64


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``spans`` and ``item_ids``, describing each document's overlap with ``benchmark`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item. ``spans`` are the
    maximal zero-based word ranges ``[start, end)`` of the document that are covered by matching windows.
    ``item_ids`` are the sorted ids of the matching items; an item with a null id produces spans but is not listed.

    Null and empty texts have no words, so they never match on either side. Every row is returned and evaluated on
    its own text, even if ids are duplicated or null.
    """
    contaminated = _find_contaminated_docs(
        docs, benchmark, window_words, broadcast_bytes
    )

    def add_result_columns(df: DataFrame, result: Column) -> DataFrame:
        return df.withColumns(
            {
                name: F.coalesce(result[name], F.array())
                for name in ("spans", "item_ids")
            }
        )

    return join_sparse_doc_results(docs, contaminated, add_result_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag and return the rest unchanged."""
    contaminated = _find_contaminated_docs(
        docs, benchmark, window_words, BROADCAST_BYTES
    ).select("doc_id", "digest")
    return join_sparse_doc_results(
        docs, contaminated, lambda df, result: df.filter(result.isNull())
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the words that ``mark_contamination`` flags, and their trailing separators, from ``text``; keep all rows.

    Spans are computed once, on the input: words that become adjacent after a removal are not checked again.
    """

    def remove_spans(df: DataFrame, result: Column) -> DataFrame:
        def select_clean_words(words: Column) -> Column:
            starts = F.concat(F.array(F.lit(0)), result["spans"]["end"])
            ends = F.concat(result["spans"]["start"], F.array(F.size(words)))
            return F.flatten(
                F.zip_with(
                    starts,
                    ends,
                    lambda start, end: F.slice(words, start + 1, end - start),
                )
            )

        leading_separator = F.regexp_extract("text", f"^{_GAP}", 0)
        clean_words = bind_once(
            F.regexp_extract_all("text", F.lit(_WORD + _GAP), 0), select_clean_words
        )
        clean_text = F.when(result.isNull(), F.col("text")).otherwise(
            F.concat(leading_separator, F.array_join(clean_words, ""))
        )
        return df.withColumn("text", clean_text)

    return join_sparse_doc_results(
        docs,
        _find_contaminated_docs(docs, benchmark, window_words, BROADCAST_BYTES),
        remove_spans,
    )


def word_count(text: Column) -> Column:
    """Count the words in a text; return 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def _with_words(df: DataFrame) -> DataFrame:
    """Add the ``words`` of each text and their ``hashes``."""
    is_ascii = F.octet_length("text") == F.length("text")
    ascii_lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(
        F.when(is_ascii, F.lower("text")).otherwise(ascii_lowered), F.lit(_WORD), 0
    )
    return with_column_evaluated_once(
        with_column_evaluated_once(df, "words", words),
        "hashes",
        F.expr("transform(words, w -> xxhash64(w))"),
    )


def _window_hash(lengths: list[int]) -> Column:
    """Hash the ``length`` words beginning at ``start``. Direct indexing avoids copying a slice and supports codegen."""
    hashes = {
        length: F.xxhash64(*[F.expr(f"hashes[start + {n}]") for n in range(length)])
        for length in lengths
    }
    return F.coalesce(
        *[
            F.when(F.col("length") == length, hashed)
            for length, hashed in hashes.items()
        ]
    )


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> DataFrame:
    """Return a materialised table of the contaminated documents: ``doc_id``, ``digest``, ``spans`` and ``item_ids``."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    starts = F.explode(F.expr("sequence(0, size(words) - length)")).alias("start")
    phrase = F.expr("array_join(slice(words, start + 1, length), ' ')")
    with ScratchSpace() as scratch:
        items = _with_words(benchmark.select("item_id", "text")).filter(
            F.size("words") > 0
        )
        items = items.withColumn(
            "length", F.least(F.size("words"), F.lit(window_words))
        ).select("*", starts)
        lengths, n_bytes = items.agg(
            F.collect_set("length"), F.sum(F.octet_length(phrase) + _ROW_BYTES)
        ).first()
        lengths, n_shards = sorted(lengths) or [window_words], math.ceil(
            (n_bytes or 1) / broadcast_bytes
        )
        item_windows = items.select(
            "item_id", _window_hash(lengths).alias("hash"), phrase.alias("phrase")
        )

        texts = _with_words(
            spread(docs).select("doc_id", "text", text_digest().alias("digest"))
        )
        texts = texts.withColumn("length", F.explode(F.lit(lengths))).filter(
            "size(words) >= length"
        )
        doc_windows = texts.select("*", starts).withColumn(
            "hash", _window_hash(lengths)
        )

        def find_verified_hits(shard: int) -> DataFrame:
            shard_windows = item_windows.filter(
                F.pmod("hash", F.lit(n_shards)) == shard
            )
            phrases_by_hash = shard_windows.groupBy("hash").agg(
                F.collect_set("phrase").alias("phrases")
            )
            hits = doc_windows.join(F.broadcast(phrases_by_hash), "hash").filter(
                F.array_contains("phrases", phrase)
            )
            return scratch.store(
                hits.select(
                    "doc_id", "digest", "start", "length", phrase.alias("phrase")
                )
            )

        hits = reduce(DataFrame.unionAll, map(find_verified_hits, range(n_shards)))
        hits = hits.select(
            F.struct("doc_id", "digest").alias("doc"), "start", "length", "phrase"
        )
        matched_items = (
            hits.select("doc", "phrase")
            .distinct()
            .join(item_windows.select("phrase", "item_id").distinct(), "phrase")
        )
        item_ids = matched_items.groupBy("doc").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        return materialise(
            _merge_hit_spans(hits)
            .join(item_ids, "doc")
            .select("doc.*", "spans", "item_ids")
        )


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent hits into ``spans`` for each ``doc``."""
    window_spec = Window.partitionBy("doc").orderBy("start")
    longest_hits = hits.groupBy("doc", "start").agg(
        F.max(F.col("start") + F.col("length")).alias("end")
    )
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_hits = longest_hits.withColumn("opens", F.col("start") > prev_max_end)
    numbered_hits = flagged_hits.withColumn(
        "span", F.count_if("opens").over(window_spec)
    )
    spans = numbered_hits.groupBy("doc", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
