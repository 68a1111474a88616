"""Parallel splitting of CSV files of any size into logical lines, allowing for newlines in quoted fields.

Spark reads a multiline CSV file in a single task, because it cannot tell whether an arbitrary offset is inside
quotes. Here each task scans its input split speculatively for both possible start states. One summary row per split
then resolves the actual state. Only the summary rows and the fragments of multiline records are shuffled. Fragments
are partitioned by kind, so each downstream step reads only the partitions it needs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantline.functions.csv import ends_in_quotes
from grantline.operators.evaluation import spread
from grantline.operators.joins import broadcast_if_small
from grantline.sources.folders import materialise

_LINES_PER_FILE = 2**40
_SPLIT_KEY = ["file", "split"]

# Columns that flag whether text ends inside quotes, one per start state: outside quotes and inside quotes.
_QUOTE_START_STATES = ("from_outside", "from_inside")
_FRAGMENTS_SCHEMA = (
    "file string, split long, place long, piece binary, from_outside boolean, from_inside boolean, "
    "ends_from_outside long, ends_from_inside long, follows_from_outside boolean, follows_from_inside boolean, "
    "is_tally boolean"
)


class TruncatedFileError(ValueError):
    """Raised when a file ends inside a quoted field."""


def read_lines(
    spark: SparkSession, path: str, separator: str = ",", *, spread_out: bool = False
) -> DataFrame:
    """Return ``line_no``, ``is_header`` and ``line_text`` for each logical line of a UTF-8 file or directory.

    Line numbers increase across files in file name order, with gaps between files. ``spread_out`` repartitions the
    lines of a small file across idle cores, which helps callers that parse them next.
    """
    fragments_df = materialise(_read_line_fragments(spark, path, separator), "kind")
    starts_df = broadcast_if_small(
        _resolve_split_starts(fragments_df.filter("kind = 'tally'"))
    )
    candidates_df = fragments_df.filter("kind IN ('whole', 'either')")
    complete_df = _assign_line_numbers(
        spread(candidates_df) if spread_out else candidates_df, starts_df
    ).filter("NOT is_part")
    partial_df = _assign_line_numbers(
        fragments_df.filter("kind IN ('part', 'either')"), starts_df
    ).filter("is_part")
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("split", "place", "line_text"))
    )["line_text"]
    reassembled_df = partial_df.groupBy("line_no").agg(
        F.array_join(sorted_fragments, "\n").alias("line_text")
    )
    return reassembled_df.unionByName(
        complete_df.select("line_no", "line_text")
    ).select(
        "line_no",
        (F.col("line_no") % _LINES_PER_FILE == 0).alias("is_header"),
        F.regexp_replace("line_text", r"\r\z", "").alias("line_text"),
    )


def _assign_line_numbers(fragments_df: DataFrame, starts_df: DataFrame) -> DataFrame:
    """Derive each fragment's ``line_no`` and ``is_part`` (part of a longer line) from its split's start state."""
    return fragments_df.join(starts_df, _SPLIT_KEY).selectExpr(
        "split",
        "place",
        "string(piece) AS line_text",
        "first_line_no + if(starts_inside, ends_from_inside, ends_from_outside) AS line_no",
        "if(starts_inside, from_inside OR follows_from_inside, from_outside OR follows_from_outside) AS is_part",
    )


def _read_line_fragments(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read newline-delimited fragments and compute their quote state for both start states of their split.

    ``<state>`` is whether the fragment ends inside quotes, ``follows_<state>`` whether the previous fragment does,
    and ``ends_<state>`` the number of lines that end earlier in the split. ``kind`` is "whole" for a complete line,
    "part" for a partial line, or "either" if that depends on the start state. The last fragment of a split in each
    Arrow batch holds the split's running totals and is emitted again as a summary row of kind "tally".
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def scan_quote_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_split, carryover = None, {}
        for batch in batches:
            file_ids = batch["file"].dictionary_encode().indices.to_numpy()
            split_offsets = batch["split"].to_numpy()
            boundaries = (
                np.flatnonzero(np.diff(file_ids) | np.diff(split_offsets)) + 1
            ).tolist()
            for chunk in (
                batch[start:end]
                for start, end in zip([0, *boundaries], [*boundaries, len(batch)])
            ):
                if (
                    split_key := (chunk["file"][0], chunk["split"][0])
                ) != current_split:
                    current_split = split_key
                    carryover = dict(zip(_QUOTE_START_STATES, [(False, 0), (True, 0)]))
                # A fragment resets the quote state (same result for both start states), preserves it, or toggles it.
                from_outside, from_inside = (
                    chunk[state].to_numpy(zero_copy_only=False)
                    for state in _QUOTE_START_STATES
                )
                flipped = np.logical_xor.accumulate(from_outside & ~from_inside)
                last_reset = np.maximum.accumulate(
                    np.where(from_outside == from_inside, np.arange(len(chunk)), -1)
                )
                columns = dict(zip(chunk.column_names, chunk.columns))
                for state, (was_in_quotes, n_lines) in list(carryover.items()):
                    in_quotes = (
                        np.append(from_outside ^ flipped, was_in_quotes)[last_reset]
                        ^ flipped
                    )
                    line_counts = np.cumsum(np.append(n_lines, ~in_quotes))
                    prev_in_quotes = np.append(was_in_quotes, in_quotes[:-1])
                    columns |= {
                        state: in_quotes,
                        f"ends_{state}": line_counts[:-1],
                        f"follows_{state}": prev_in_quotes,
                    }
                    carryover[state] = in_quotes[-1], line_counts[-1]
                summary = {name: values[-1:] for name, values in columns.items()} | {
                    "is_tally": [True]
                }
                for output_columns in (
                    columns | {"is_tally": np.full(len(chunk), False)},
                    summary,
                ):
                    yield pa.record_batch(output_columns).select(
                        _FRAGMENTS_SCHEMA.split()[::2]
                    )

    text = F.col("value")
    fragments_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        text.cast("binary").alias("piece"),
        ends_in_quotes(text, separator).alias("from_outside"),
        ends_in_quotes(F.concat(F.lit('"'), text), separator).alias("from_inside"),
    )
    partial_from_outside, partial_from_inside = (
        F.col(state) | F.col(f"follows_{state}") for state in _QUOTE_START_STATES
    )
    kind = (
        F.when(F.col("is_tally"), "tally")
        .when(partial_from_outside != partial_from_inside, "either")
        .when(partial_from_outside, "part")
        .otherwise("whole")
    )
    return (
        fragments_df.mapInArrow(scan_quote_states, _FRAGMENTS_SCHEMA)
        .withColumn("kind", kind)
        .drop("is_tally")
    )


def _resolve_split_starts(summaries_df: DataFrame) -> DataFrame:
    """Return each split's initial quote state (``starts_inside``) and its ``first_line_no``."""
    splits_df = summaries_df.groupBy(*_SPLIT_KEY).agg(
        *[F.max_by(state, "place").alias(state) for state in _QUOTE_START_STATES],
        *[
            F.max(F.col(f"ends_{state}") + (~F.col(state)).cast("int")).alias(
                f"n_ends_{state}"
            )
            for state in _QUOTE_START_STATES
        ],
    )
    # Propagate the quote state across splits with the same prefix scan used for fragments within a split.
    file_window = Window.partitionBy("file").orderBy("split")
    from_outside, from_inside, flipped = map(F.col, (*_QUOTE_START_STATES, "flipped"))
    reset_state = F.last(
        F.when(from_outside == from_inside, from_outside != flipped), ignorenulls=True
    ).over(file_window)
    n_lines = F.expr("if(starts_inside, n_ends_from_inside, n_ends_from_outside)")
    file_line_offset = (
        F.dense_rank().over(Window.orderBy("file")).cast("bigint") - 1
    ) * _LINES_PER_FILE
    starts_df = materialise(
        splits_df.withColumn(
            "flipped",
            F.count_if(from_outside & ~from_inside).over(file_window) % 2 == 1,
        )
        .withColumn("ends_inside", F.coalesce(reset_state, F.lit(False)) != flipped)
        .withColumn(
            "starts_inside", F.lag("ends_inside", default=False).over(file_window)
        )
        .select(
            *_SPLIT_KEY,
            "starts_inside",
            (file_line_offset + F.sum(n_lines).over(file_window) - n_lines).alias(
                "first_line_no"
            ),
            (F.col("ends_inside") & F.lead("split").over(file_window).isNull()).alias(
                "cut_off"
            ),
        )
    )
    if truncated_split := starts_df.filter("cut_off").first():
        raise TruncatedFileError(f"{truncated_split.file} ends inside a quoted cell")
    return starts_df
