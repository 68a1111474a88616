"""Suffix sorting with a prefix-free parse (Boucher et al., "Prefix-free parsing for building big BWTs", 2019).

A *trigger* is a fixed-width string selected by a rolling hash of its content alone, and a *phrase* runs from one
trigger through the next. The proper suffixes of phrases that still contain the closing trigger are prefix-free.
Two corpus suffixes can therefore be compared by their phrase suffixes, with ties broken by the parse suffixes
that follow them.

Here suffixes only need sorting to a depth equal to the minimum repeat length. Triggers are closed syncmers (Edgar,
2021): their minimum hash is at their first or last position. Every string of that length then contains a whole
trigger, so equal strings have the same closing trigger, and suffixes can be partitioned by trigger and sorted
independently.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from grantline.llm.arrays import (
    counts_to_offsets,
    read_uint64_prefixes,
    hash_rows,
    segment_ids,
    segment_ids_at,
    apply_in_chunks,
    concat_ranges,
    run_start_mask,
)

_HASHED_BYTES = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# A phrase occurrence: its text index, the position of its closing trigger, and the minimum and maximum distance
# before that trigger at which a suffix of the phrase starts with at least ``depth`` bytes of text remaining.
OCCURRENCE_DTYPE = np.dtype(
    [("text", "<i4"), ("at", "<i4"), ("nearest", "<i2"), ("farthest", "<i2")]
)

# The same distance range for the repeated suffixes. It is empty if ``nearest`` exceeds ``farthest``.
REPEAT_RANGE_DTYPE = np.dtype([("nearest", "<i2"), ("farthest", "<i2")])


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parses texts into phrases and sorts their suffixes by the first ``depth`` bytes."""

    depth: int

    @property
    def trigger_bytes(self) -> int:
        """The maximum trigger width that guarantees a trigger in every window of ``depth`` bytes."""
        return (self.depth + _HASHED_BYTES + 1) // 2

    @property
    def reach(self) -> int:
        """The maximum number of bytes a ``depth``-byte window can extend on either side of a trigger it contains."""
        return self.depth - self.trigger_bytes

    @property
    def entry(self) -> np.dtype:
        """The dtype of a parse entry. ``spelling`` holds the phrase, ending at ``depth``, and the text after it."""
        spelling_field = ("spelling", "u1", (self.depth + self.reach,))
        return np.dtype(
            [
                ("doc_id", "<i8"),
                ("lot", "u1"),
                ("nearest", "<i2"),
                ("farthest", "<i2"),
                spelling_field,
            ]
        )

    def parse(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the phrase occurrences in the texts, each of which must be at least ``depth`` bytes long."""
        positions = self._triggers(data)
        text_ids = segment_ids_at(positions, bounds)
        phrases = np.empty(len(positions), OCCURRENCE_DTYPE)
        phrases["text"], phrases["at"] = text_ids, positions
        phrases["nearest"] = np.maximum(
            positions + self.depth - bounds[text_ids + 1], 0
        )
        phrases["farthest"] = np.minimum(
            np.diff(positions, prepend=-1) - 1, positions - bounds[text_ids]
        )
        return phrases[phrases["nearest"] <= phrases["farthest"]]

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        hashes = (
            np.ndarray(len(data) - _HASHED_BYTES + 1, "<u4", data, strides=(1,))
            * _HASH_MULTIPLIER
        )
        hashes_per_trigger = self.trigger_bytes - _HASHED_BYTES + 1
        rolling_min, window_size = hashes, 1
        while step := min(window_size, hashes_per_trigger - window_size):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            window_size = window_size + step
        return np.flatnonzero(
            (rolling_min == hashes[: len(rolling_min)])
            | (rolling_min == hashes[hashes_per_trigger - 1 :])
        )

    def trigger_hashes(self, data: np.ndarray, phrases: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each phrase's closing trigger."""
        windows = sliding_window_view(data, self.trigger_bytes)
        return apply_in_chunks(
            lambda positions: hash_rows(windows[positions]), phrases["at"]
        )

    def spell(self, data: np.ndarray, phrases: np.ndarray) -> np.ndarray:
        """Return the bytes covered by each phrase's suffixes up to ``depth``, trigger-aligned and zero-padded."""
        columns = np.arange(self.depth + self.reach, dtype=np.int16)
        windows = sliding_window_view(np.pad(data, self.reach), len(columns))[
            phrases["at"]
        ]
        windows *= columns >= self.reach - phrases["farthest"][:, None]
        windows *= columns < len(columns) - phrases["nearest"][:, None]
        return windows

    def corpus_order(
        self, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the suffix array of the corpus suffixes that start in these entries.

        Returns, for each suffix in lexicographic order, its entry index, its distance before the trigger, and
        whether its first ``depth`` bytes differ from those of the previous suffix.
        """
        suffix_ranks, suffix_offsets, distance_by_rank = self._dictionary_order(entries)
        parse_order, parse_classes = self._parse_order(entries)

        min_distances = entries["nearest"][parse_order].astype(np.int64)
        n_suffixes = entries["farthest"][parse_order] - min_distances + 1
        dictionary_ranks = suffix_ranks[
            concat_ranges(suffix_offsets[parse_order] + min_distances, n_suffixes)
        ]
        packed_keys = np.sort(dictionary_ranks << 32 | segment_ids(n_suffixes))
        dictionary_ranks = packed_keys >> 32
        parse_ranks = packed_keys & 0xFFFFFFFF

        distances = distance_by_rank[dictionary_ranks]
        is_group_start = run_start_mask(
            dictionary_ranks, parse_classes[parse_ranks, self.reach - distances]
        )
        return parse_order[parse_ranks], distances, is_group_start

    def _dictionary_order(
        self, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rank the suffixes of the distinct phrases, listing each phrase's suffixes shortest first.

        Returns the ranks, the offset of each entry's phrase into them, and the trigger distance for each rank.
        """
        data = entries["spelling"][:, : self.depth].ravel()
        trigger_positions = np.arange(len(entries)) * self.depth + self.reach
        max_distances = entries["farthest"].astype(np.int64)
        phrase_ranks = rank_strings(
            data, trigger_positions - max_distances, max_distances + self.trigger_bytes
        )
        _, unique_indices, phrase_ids = np.unique(
            phrase_ranks, return_index=True, return_inverse=True
        )

        n_suffixes = max_distances[unique_indices] + 1
        distances = concat_ranges(0, n_suffixes)
        starts = np.repeat(trigger_positions[unique_indices], n_suffixes) - distances
        ranks = rank_strings(data, starts, distances + self.trigger_bytes)
        distance_by_rank = np.empty_like(distances)
        distance_by_rank[ranks] = distances
        return ranks, counts_to_offsets(n_suffixes)[phrase_ids], distance_by_rank

    def _parse_order(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort the entries by the parse suffix that follows them, which is equivalent to sorting by its text.

        Returns the sort order and a table of equivalence classes: two rows in that order have the same value in
        column n if their suffixes share the first n bytes.
        """
        trailing_bytes = np.ascontiguousarray(entries["spelling"][:, self.depth :])
        starts = np.arange(len(entries)) * self.reach
        order = np.argsort(
            rank_strings(
                trailing_bytes.ravel(), starts, np.full(len(entries), self.reach)
            )
        )
        trailing_bytes = trailing_bytes[order]
        classes = np.zeros((len(entries), self.reach + 1), np.int32)
        classes[1:, 1:] = np.logical_or.accumulate(
            trailing_bytes[1:] != trailing_bytes[:-1], axis=1
        )
        return order, np.cumsum(classes, axis=0, out=classes)

    def repeats(self, entries: np.ndarray) -> np.ndarray:
        """Return each entry's range of suffixes whose first ``depth`` bytes also occur under a smaller ``doc_id``."""
        entry_indices, distances, is_group_start = self.corpus_order(entries)
        doc_ids = entries["doc_id"].copy()[entry_indices]
        min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))
        duplicates = np.flatnonzero(
            doc_ids > min_doc_ids[np.cumsum(is_group_start) - 1]
        )

        min_distances = np.full(len(entries), self.depth)
        max_distances = np.full(len(entries), -1)
        np.minimum.at(min_distances, entry_indices[duplicates], distances[duplicates])
        np.maximum.at(max_distances, entry_indices[duplicates], distances[duplicates])
        return np.rec.fromarrays([min_distances, max_distances], REPEAT_RANGE_DTYPE)


def explode_suffixes(phrases: np.ndarray) -> np.ndarray:
    """Explode each phrase occurrence into one record per suffix."""
    n_suffixes = phrases["farthest"] - phrases["nearest"] + 1
    exploded = np.repeat(phrases, n_suffixes)
    exploded["nearest"] = exploded["farthest"] = concat_ranges(
        phrases["nearest"], n_suffixes
    )
    return exploded


def rank_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each substring's rank: the number of substrings that sort before it when all are zero-padded.

    Each pass sorts only the strings still tied, by their current rank and as many more bytes as fit in 64 bits.
    """
    ranks = np.zeros(len(starts), np.uint64)
    tied = np.arange(len(starts))
    offset = 0
    step = 8
    max_length = lengths.max(initial=0)
    while len(tied) and offset < max_length:
        next_bytes = read_uint64_prefixes(
            data, starts[tied] + offset, lengths[tied] - offset
        ).byteswap()
        keys = ranks[tied] << 8 * step | next_bytes >> 64 - 8 * step
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]

        old_ranks, is_group_start = keys >> 8 * step, run_start_mask(keys)
        indices = np.arange(len(tied), dtype=np.uint64)
        new_group_starts, old_group_starts = (
            np.maximum.accumulate(indices * mask)
            for mask in (is_group_start, run_start_mask(old_ranks))
        )
        ranks[tied] = old_ranks + new_group_starts - old_group_starts
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        offset = offset + step
        step = (64 - len(starts).bit_length()) // 8
    return ranks.view(np.int64)
