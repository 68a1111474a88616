"""Vectorised NumPy and Arrow helpers for code that runs on executors.

Strings and lists are stored as one flat array plus ``offsets``: segment i is ``values[offsets[i]:offsets[i + 1]]``.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def flatten_strings(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets. Nulls are treated as empty strings."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, strings.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one segment."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(
    values: np.ndarray | pa.Array,
    offsets: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def chunk_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Split segments into consecutive slices of at most ``size`` elements, not counting each slice's last segment."""
    split_points = [
        *np.flatnonzero(run_start_mask(offsets[:-1] // size)).tolist(),
        len(offsets) - 1,
    ]
    return itertools.starmap(slice, itertools.pairwise(split_points))


def apply_in_chunks(
    func: Callable[[np.ndarray], np.ndarray], items: np.ndarray, size: int = 2**15
) -> np.ndarray:
    """Compute ``func(items)`` in chunks of ``size`` items to keep intermediate arrays small."""
    return np.concatenate(
        [func(items[start : start + size]) for start in range(0, len(items) or 1, size)]
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of every element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def segment_ids_at(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the segment index at each position. Positions must be in ascending order."""
    return segment_ids(np.diff(np.searchsorted(positions, offsets)))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def read_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read the first eight bytes of each substring, zero-padded, as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return strided_view[np.minimum(starts, len(data))] & _LOW_BYTE_MASKS.take(
        lengths, mode="clip"
    )


def hash_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each substring."""
    hashes = mix64(read_uint64_prefixes(data, starts, lengths)) + lengths.astype(
        np.uint64
    )
    long_indices = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_indices] - 1) // 8
    string_indices = np.repeat(long_indices, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunks = read_uint64_prefixes(
        data,
        starts[string_indices] + chunk_offsets,
        lengths[string_indices] - chunk_offsets,
    )
    np.add.at(
        hashes,
        string_indices,
        mix64(chunks + chunk_offsets.astype(np.uint64) * GOLDEN_GAMMA),
    )
    return mix64(hashes)


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of a byte matrix."""
    hashes = np.zeros(len(rows), np.uint64)
    for column in np.pad(rows, [(0, 0), (0, -rows.shape[1] % 8)]).view(np.uint64).T:
        hashes = mix64(hashes + column + GOLDEN_GAMMA)
    return hashes


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each word, splitting on ASCII whitespace and at text boundaries."""
    is_word_byte = (data != 32) & (data - np.uint8(9) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return starts, np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case the ASCII letters A to Z in a byte array."""
    return data | (data - np.uint8(65) < 26).view(np.uint8) << 5
