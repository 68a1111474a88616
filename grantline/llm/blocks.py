"""Block storage for the distinct texts of a corpus, with corpus-wide key lookups for each block.

Deduplication generates a key for every few bytes of text, so one row per key would be many times the size of the
corpus. Instead, each block deduplicates its keys and shuffles them to hash buckets in binary *packets*. Every
packet gets a response with one result per key, in the same order.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantline.llm.arrays import (
    to_binary_array,
    flatten_strings,
    chunk_slices,
    run_start_mask,
)
from grantline.llm.corpus import text_digest
from grantline.sources.folders import ScratchSpace

BLOCK_BYTES = 4 * 2**20
PACKET_SCHEMA = "block long, bucket long, payload binary"

# Target bucket size: each bucket receives roughly this many blocks' worth of keys.
_BLOCKS_PER_BUCKET = 2
_BLOCKS_PER_FILE = 16
_BLOCK_SCHEMA = "doc_ids array<long>, digests array<binary>, bounds array<long>, n_bytes long, zipped binary"
_KEY_COUNT_DTYPE = np.dtype([("key", "<u4"), ("n_texts", "u1")])

# A text number holds the block number in its high bits and the index within the block in this many low bits.
_TEXT_INDEX_BITS = 20


@dataclass(frozen=True)
class Block:
    """A batch of distinct texts stored as flat bytes, each with the smallest id of the documents with that text."""

    number: int
    doc_ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


# Returns a block's 64-bit keys and, for each key, the index within the block of the text it came from.
KeyExtractor = Callable[[Block], tuple[np.ndarray, np.ndarray]]


class TextBlocks:
    """A materialised table of blocks. Identical texts are deduplicated map-side, before the shuffle."""

    def __init__(
        self, docs: DataFrame, scratch: ScratchSpace, block_bytes: int = BLOCK_BYTES
    ):
        distinct_texts = docs.groupBy(F.col("text").cast("binary").alias("text")).agg(
            F.min("doc_id").alias("doc_id")
        )
        distinct_texts = distinct_texts.select(
            F.col("doc_id").cast("long"), text_digest().alias("digest"), "text"
        )
        packed = distinct_texts.mapInArrow(
            lambda batches: _pack_blocks(batches, block_bytes), _BLOCK_SCHEMA
        )
        index_in_partition = F.monotonically_increasing_id() % 2**_TEXT_INDEX_BITS
        block_number = (
            F.shiftleft(F.spark_partition_id().cast("long"), _TEXT_INDEX_BITS)
            + index_in_partition
        )
        self._table = scratch.store(
            packed.withColumn("block", block_number), maxRecordsPerFile=_BLOCKS_PER_FILE
        )

        n_bytes = self._table.agg(F.sum("n_bytes")).first()[0] or 0
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.n_buckets = max(
            2 * n_partitions, math.ceil(n_bytes / block_bytes / _BLOCKS_PER_BUCKET)
        )

    def texts(self) -> DataFrame:
        """Return one row per distinct text with its ``text_number``, smallest ``doc_id`` and ``digest``."""
        exploded = self._table.select(
            "block", F.posexplode(F.arrays_zip("doc_ids", "digests"))
        )
        text_number = F.shiftleft("block", _TEXT_INDEX_BITS) + F.col("pos")
        return exploded.select(text_number, "col.doc_ids", "col.digests").toDF(
            "text_number", "doc_id", "digest"
        )

    def frequencies(self, extract_keys: KeyExtractor) -> DataFrame:
        """Compute each key's document frequency over all distinct texts; ``apply`` joins the results to the blocks.

        Only 32 bits of a key are compared within a bucket, so collisions inflate the count for about one key
        in 3,000. A count is never too low and is the same wherever the key occurs.
        """
        n_buckets = self.n_buckets

        def emit_key_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in _unpack_blocks(batch):
                    keys, n_texts = _count_texts_per_key(*extract_keys(block))
                    counts = np.empty(len(keys), _KEY_COUNT_DTYPE)
                    counts["key"], counts["n_texts"] = keys, np.minimum(n_texts, 255)
                    yield build_packets(block, assign_buckets(keys, n_buckets), counts)

        return process_packets_by_bucket(
            self._table.drop("digests").mapInArrow(emit_key_counts, PACKET_SCHEMA),
            _KEY_COUNT_DTYPE,
            _frequency_levels,
        )

    def apply(
        self,
        frequencies: DataFrame,
        func: Callable[[Block, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``func(block, levels)`` on every block and return the resulting rows.

        ``levels`` has one entry per distinct key of the block, in ascending key order: 0 if the key occurs in
        only one text of the corpus, and n if it occurs in at least 2^n texts.
        """

        def process_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
            return func(
                next(_unpack_blocks(block_table)),
                unpack_packets(responses, np.dtype(np.uint8)),
            )

        blocks = self._table.drop("digests").groupBy("block")
        return blocks.cogroup(frequencies.groupBy("block")).applyInArrow(
            process_block, schema
        )


def make_text_numbers(block_number: int, text_indices: np.ndarray) -> np.ndarray:
    """Return the ``text_number`` of the texts at the given indices within a block."""
    return (block_number << _TEXT_INDEX_BITS) + text_indices


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket. The mapping is a monotonic function of the upper 32 bits."""
    return (((keys >> 32) * np.uint64(n_buckets)) >> 32).astype(np.int64)


def build_packets(
    block: Block, buckets: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    """Build one packet per bucket. Records must be sorted by bucket."""
    bucket_starts = np.flatnonzero(run_start_mask(buckets))
    payloads = to_binary_array(records, np.append(bucket_starts, len(records)))
    block_numbers = np.full(len(bucket_starts), block.number)
    return pa.record_batch(
        {"block": block_numbers, "bucket": buckets[bucket_starts], "payload": payloads}
    )


def build_passthrough_packet(block: Block, records: np.ndarray) -> pa.RecordBatch:
    """Build a packet that is returned unchanged alongside the responses. A negative bucket marks it as such."""
    return build_packets(block, np.full(len(records), -1 - block.number), records)


def process_packets_by_bucket(
    packets: DataFrame, dtype: np.dtype, func: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Replace each packet's records with their results, calling ``func`` once on all the records of a bucket."""

    def process_bucket(bucket: pa.Table) -> pa.Table:
        if bucket["bucket"][0].as_py() < 0:
            return bucket
        data, offsets = flatten_strings(bucket["payload"])
        results = to_binary_array(func(data.view(dtype)), offsets // dtype.itemsize)
        return bucket.drop_columns("payload").append_column("payload", results)

    return packets.groupBy("bucket").applyInArrow(process_bucket, PACKET_SCHEMA)


def unpack_packets(packets: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Concatenate the payloads of a block's packets in the order in which the block sent them."""
    return flatten_strings(packets.sort_by("bucket")["payload"])[0].view(dtype)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Add a fixed overhead per text so that even tiny texts cannot overflow a block's text index.
        padded_offsets = flatten_strings(batch["text"])[1] + np.arange(
            len(batch) + 1
        ) * (1 + (block_bytes >> _TEXT_INDEX_BITS))
        for chunk in chunk_slices(padded_offsets, block_bytes):
            texts = batch[chunk]
            data, offsets = flatten_strings(texts["text"])
            list_columns = {
                "doc_ids": texts["doc_id"],
                "digests": texts["digest"],
                "bounds": pa.array(offsets),
            }
            row = {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_columns.items()
            }
            yield pa.record_batch(
                row
                | {
                    "n_bytes": [len(data)],
                    "zipped": [pa.compress(data, "zstd", asbytes=True)],
                }
            )


def _unpack_blocks(batch: pa.RecordBatch | pa.Table) -> Iterator[Block]:
    for number, doc_ids, offsets, compressed in zip(
        *batch.select(["block", "doc_ids", "bounds", "zipped"]).columns
    ):
        offsets = offsets.values.to_numpy()
        data = np.frombuffer(
            pa.decompress(compressed.as_buffer(), offsets[-1], "zstd"), np.uint8
        )
        yield Block(number.as_py(), doc_ids.values.to_numpy(), data, offsets)


def _count_texts_per_key(
    keys: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the number of texts that contain each."""
    distinct_keys, key_indices = np.unique(keys, return_inverse=True)
    pairs = np.sort(key_indices << _TEXT_INDEX_BITS | text_indices)
    return distinct_keys, np.bincount(pairs[run_start_mask(pairs)] >> _TEXT_INDEX_BITS)


def _frequency_levels(counts: np.ndarray) -> np.ndarray:
    _, key_indices = np.unique(counts["key"], return_inverse=True)
    return np.log2(np.bincount(key_indices, counts["n_texts"])).astype(np.uint8)[
        key_indices
    ]
