"""Exact substring deduplication against earlier documents, using suffix arrays over a prefix-free parse.

1. Parse every distinct text into phrases, and count the texts that contain each closing trigger.
2. Drop suffixes whose trigger occurs in only one text, as they cannot repeat, and shuffle the remaining phrases
   by trigger. Each block deduplicates its entries before the shuffle, and skewed triggers are split up.
3. In each bucket, combine the suffix arrays of the dictionary and the parse into corpus suffix order, where equal
   strings are adjacent. Bytes are compared directly, so hash collisions cannot affect the result.
4. Shuffle the results back to their blocks and convert them to byte spans.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantline.functions.reuse import bind_once
from grantline.llm.arrays import (
    counts_to_offsets,
    hash_rows,
    to_list_array,
    apply_in_chunks,
    chunk_slices,
    run_start_mask,
)
from grantline.llm.blocks import (
    BLOCK_BYTES,
    PACKET_SCHEMA,
    Block,
    TextBlocks,
    process_packets_by_bucket,
    assign_buckets,
    build_passthrough_packet,
    unpack_packets,
    build_packets,
    make_text_numbers,
)
from grantline.llm.corpus import join_doc_results
from grantline.llm.prefix_free_parse import (
    OCCURRENCE_DTYPE,
    REPEAT_RANGE_DTYPE,
    PrefixFreeParser,
    explode_suffixes,
)
from grantline.operators.evaluation import unique_column_name
from grantline.sources.folders import ScratchSpace, materialise

MIN_BYTES = 50
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"

# To avoid skew, suffixes of a trigger found in at least 2^10 texts are bucketed by their own content hash.
_COMMON_FREQUENCY_LEVEL = 10
_ENTRY_BATCH_SIZE = 8_192

# Per-occurrence metadata: the index of the shuffled entry that supplies its result, or _RESOLVED if it is
# already known to repeat in full.
_PASSTHROUGH_DTYPE = np.dtype([("phrase", OCCURRENCE_DTYPE), ("entry", "<i4")])
_RESOLVED = -1


def with_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    *,
    column: str = "spans",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the maximal UTF-8 byte ranges ``[start, end)`` of each text that also occur in an earlier document.

    A byte is repeated if it lies in a substring of ``min_bytes`` bytes that also occurs in a document with a smaller
    ``doc_id``. Repeats within a document, or between rows with the same id, do not count. Null, empty and shorter
    texts have no spans. Rows with a null id have no spans and are never matched against. Every row is returned.
    """
    if not 8 <= min_bytes <= 10_000:
        raise ValueError("min_bytes must be between 8 and 10,000")
    parser = PrefixFreeParser(min_bytes)
    is_eligible = F.col("doc_id").isNotNull() & (F.octet_length("text") >= min_bytes)
    with ScratchSpace() as scratch:
        blocks = TextBlocks(docs.filter(is_eligible), scratch, block_bytes)
        frequencies = scratch.store(blocks.frequencies(partial(_triggers, parser)))
        entries = blocks.apply(
            frequencies,
            partial(_build_entry_packets, parser, blocks.n_buckets),
            PACKET_SCHEMA,
        )
        result_packets = process_packets_by_bucket(
            entries, parser.entry, partial(_find_repeats, parser)
        )
        spans = result_packets.groupBy("block").applyInArrow(
            lambda packets: _merge_spans(min_bytes, packets),
            f"text_number long, spans {_SPANS_SCHEMA}",
        )
        first_copies = materialise(
            blocks.texts().join(spans, "text_number", "left").drop("text_number")
        )

    def add_spans(df: DataFrame, first_copy: Column) -> DataFrame:
        full_text_span = F.array(
            F.struct(F.lit(0).alias("start"), F.octet_length("text").alias("end"))
        )
        doc_spans = F.when(is_eligible & first_copy.isNull(), full_text_span).otherwise(
            first_copy["spans"]
        )
        return df.withColumn(
            column, F.coalesce(doc_spans, F.array().cast(_SPANS_SCHEMA))
        )

    return join_doc_results(docs, first_copies, add_spans)


def remove_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by ``with_repeated_spans`` from each document's ``text``.

    A character that is only partly covered by a span is kept, so the text stays valid UTF-8. A fully duplicated
    text becomes empty, and a null text stays null.
    """
    spans_col = unique_column_name(docs, "spans")
    deduplicated_text = remove_spans(
        F.col("text"), F.col(spans_col), whole_characters=True
    ).cast("string")
    return (
        with_repeated_spans(docs, min_bytes, column=spans_col)
        .withColumn("text", deduplicated_text)
        .drop(spans_col)
    )


def remove_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Return a text's bytes outside its sorted, disjoint spans, optionally shrinking spans to character boundaries."""

    def remove_from_bytes(data: Column) -> Column:
        def is_continuation_byte(offset: Column) -> Column:
            return F.substring(data, offset + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )

        def align_offset(offset: Column, step: int) -> Column:
            if not whole_characters:
                return offset
            return F.coalesce(
                *[
                    F.when(~is_continuation_byte(offset + n * step), offset + n * step)
                    for n in range(4)
                ],
                offset,
            )

        starts = F.concat(
            F.array(F.lit(0)),
            F.transform(spans, lambda span: align_offset(span["end"], -1)),
        )
        ends = F.concat(
            F.transform(spans, lambda span: align_offset(span["start"], 1)),
            F.array(F.length(data)),
        )
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.when(data.isNotNull(), F.array_join(segments, "").cast("binary"))

    return bind_once(text.cast("binary"), remove_from_bytes)


def _triggers(parser: PrefixFreeParser, block: Block) -> tuple[np.ndarray, np.ndarray]:
    phrases = parser.parse(block.data, block.bounds)
    return parser.trigger_hashes(block.data, phrases), phrases["text"]


def _build_entry_packets(
    parser: PrefixFreeParser, n_buckets: int, block: Block, levels: np.ndarray
) -> pa.Table:
    """Build packets of the block's distinct candidate entries, plus a passthrough packet of their occurrences."""
    phrases = parser.parse(block.data, block.bounds)
    triggers = parser.trigger_hashes(block.data, phrases)
    phrase_levels = levels[np.unique(triggers, return_inverse=True)[1]]
    is_keyed_by_trigger = (phrase_levels > 0) & (
        phrase_levels < _COMMON_FREQUENCY_LEVEL
    )
    phrases = np.concatenate(
        [
            phrases[is_keyed_by_trigger],
            explode_suffixes(phrases[phrase_levels >= _COMMON_FREQUENCY_LEVEL]),
        ]
    )
    get_bytes = partial(parser.spell, block.data)
    content_hashes = apply_in_chunks(lambda chunk: hash_rows(get_bytes(chunk)), phrases)
    shuffle_keys = np.concatenate(
        [triggers[is_keyed_by_trigger], content_hashes[is_keyed_by_trigger.sum() :]]
    )
    doc_ids = block.doc_ids[phrases["text"]]

    order = np.lexsort((doc_ids, content_hashes, shuffle_keys))
    phrases, shuffle_keys, doc_ids = phrases[order], shuffle_keys[order], doc_ids[order]
    is_distinct = run_start_mask(
        content_hashes[order], phrases["nearest"], phrases["farthest"]
    )
    hash_matches = np.flatnonzero(~is_distinct)
    is_distinct[hash_matches] = apply_in_chunks(
        lambda chunk: (get_bytes(phrases[chunk]) != get_bytes(phrases[chunk - 1])).any(
            axis=1
        ),
        hash_matches,
    )

    entries = np.empty(is_distinct.sum(), parser.entry)
    entries["doc_id"], entries["lot"] = doc_ids[is_distinct], shuffle_keys[is_distinct]
    entries["spelling"] = apply_in_chunks(get_bytes, phrases[is_distinct])
    entries["nearest"], entries["farthest"] = (
        phrases["nearest"][is_distinct],
        phrases["farthest"][is_distinct],
    )

    entry_indices = np.cumsum(is_distinct) - 1
    phrases["at"] -= block.bounds[phrases["text"]]
    occurrences = np.empty(len(phrases), _PASSTHROUGH_DTYPE)
    occurrences["phrase"][order] = phrases
    occurrences["entry"][order] = np.where(
        doc_ids > entries["doc_id"][entry_indices], _RESOLVED, entry_indices
    )
    entry_packets = build_packets(
        block, assign_buckets(shuffle_keys[is_distinct], n_buckets), entries
    )
    return pa.Table.from_batches(
        [entry_packets, build_passthrough_packet(block, occurrences)]
    )


def _find_repeats(parser: PrefixFreeParser, entries: np.ndarray) -> np.ndarray:
    """Find the repeat range of each entry in a bucket, batching by ``lot``. Equal strings share the same ``lot``."""
    order = np.argsort(entries["lot"], kind="stable")
    group_offsets = counts_to_offsets(np.bincount(entries["lot"]))
    repeat_ranges = np.empty(len(entries), REPEAT_RANGE_DTYPE)
    for chunk in chunk_slices(group_offsets, _ENTRY_BATCH_SIZE):
        indices = order[group_offsets[chunk.start] : group_offsets[chunk.stop]]
        repeat_ranges[indices] = parser.repeats(entries.take(indices))
    return repeat_ranges


def _merge_spans(min_bytes: int, packets: pa.Table) -> pa.Table:
    """Merge a block's repeats into spans per text. A phrase's repeats all contain its trigger, so form one range."""
    is_passthrough = packets["bucket"].to_numpy() < 0
    occurrences = unpack_packets(packets.filter(is_passthrough), _PASSTHROUGH_DTYPE)
    repeat_ranges = unpack_packets(packets.filter(~is_passthrough), REPEAT_RANGE_DTYPE)
    phrases = occurrences["phrase"]
    entry_indices = occurrences["entry"]
    nearest, farthest = (
        np.where(
            entry_indices == _RESOLVED,
            phrases[field],
            repeat_ranges[field][entry_indices],
        )
        for field in REPEAT_RANGE_DTYPE.names
    )

    # Pack the text index into the upper bits of each position so that ranges from different texts never merge.
    positions = phrases["text"].astype(np.int64) << 32 | phrases["at"]
    has_repeat = nearest <= farthest
    starts = np.sort((positions - farthest)[has_repeat])
    ends = np.sort((positions - nearest + min_bytes)[has_repeat])
    is_span_start = starts > np.append(-1, ends)[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    text_indices, n_spans = np.unique(starts >> 32, return_counts=True)
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    text_numbers = make_text_numbers(packets["block"][0].as_py(), text_indices)
    return pa.table(
        {
            "text_number": text_numbers,
            "spans": to_list_array(spans, counts_to_offsets(n_spans)),
        }
    )
