"""Sample a segmentation from the lattice of all pieces matching a text (Kudo, "Subword regularization", 2018).

A segmentation is sampled with probability proportional to the product of its pieces' weights. Forward filtering
sums the weights of all paths to each position; backward sampling then draws pieces from last to first. No piece
spans a pair of bytes that are never adjacent in the vocabulary, so the lattice splits into independent *words*.
The forward pass runs once per distinct word, and both passes are vectorised across words.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from grantline.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    counts_to_offsets,
    flatten_strings,
    mix64,
    segment_ids,
    segment_ids_at,
    chunk_slices,
    concat_ranges,
)

NO_PIECE = -1
_DEAD, _ROOT = 0, 1
_BYTES_PER_LATTICE = 2**21


@dataclass(frozen=True)
class PieceTrie:
    """A double-array byte trie. Cell ``base[node] + byte`` holds a child of ``node`` if ``parent[cell] == node``."""

    base: np.ndarray
    parent: np.ndarray
    child: np.ndarray
    piece: np.ndarray
    fallback: np.ndarray
    adjacent: np.ndarray

    @classmethod
    def build(cls, pieces: dict[bytes, int], fallback: list[int]) -> "PieceTrie":
        """Build the trie from a mapping of piece bytes to ids, and the byte-fallback ids for unknown characters."""
        children: list[dict[int, int]] = [{}, {}]
        piece_by_node = {}
        adjacent = np.zeros((256, 256), bool)
        adjacent[:, 0x80:0xC0] = True
        for piece_bytes, piece_id in pieces.items():
            node = _ROOT
            for byte in piece_bytes:
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            piece_by_node[node] = piece_id
        for pair in {
            pair for piece_bytes in pieces for pair in zip(piece_bytes, piece_bytes[1:])
        }:
            adjacent[pair] = True

        base = np.zeros(len(children), np.int32)
        cells = []
        n_cells = 256
        for node, transitions in enumerate(children):
            if transitions:
                base[node] = offset = n_cells - min(transitions)
                cells += [
                    (offset + byte, node, child) for byte, child in transitions.items()
                ]
                n_cells = offset + max(transitions) + 1
        cell_indices, parent_nodes, child_nodes = np.array(cells).T
        parent = np.full(n_cells + 256, _DEAD, np.int32)
        child = np.full(n_cells + 256, _DEAD, np.int32)
        parent[cell_indices], child[cell_indices] = parent_nodes, child_nodes
        piece = np.full(len(children), NO_PIECE, np.int32)
        piece[list(piece_by_node)] = list(piece_by_node.values())
        return cls(
            base, parent, child, piece, np.array(fallback, np.int32), adjacent.ravel()
        )

    def word_bounds(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the word boundaries: the positions in the texts that no piece can span."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.adjacent.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[bounds] = True
        return np.flatnonzero(is_boundary)

    def matches(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Return all piece matches within words as (length, starts, ids), with byte fallback for unknown characters."""
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        is_char_start[bounds] = True
        char_bounds = np.flatnonzero(is_char_start)
        char_lengths = np.zeros(len(data), np.int64)
        char_lengths[char_bounds[:-1]] = np.diff(char_bounds)
        is_known = np.zeros(len(data), bool)
        is_word_end = np.zeros(len(data), bool)
        is_word_end[bounds[1:] - 1] = True

        matches_by_length = []
        starts = np.arange(len(data))
        nodes = np.full(len(data), _ROOT)
        while len(starts):
            length = len(matches_by_length) + 1
            positions = starts + (length - 1)
            cells = self.base.take(nodes) + data.take(positions)
            nodes = self.child.take(cells) * (self.parent.take(cells) == nodes)
            ids = self.piece.take(nodes)
            hits = np.flatnonzero(ids != NO_PIECE)
            match_starts = starts.take(hits)
            matches_by_length.append((length, match_starts, ids.take(hits)))
            is_known[match_starts[char_lengths.take(match_starts) == length]] = True
            active = np.flatnonzero((nodes != _DEAD) & ~is_word_end.take(positions))
            starts = starts.take(active)
            nodes = nodes.take(active)

        unknown_starts = char_bounds[:-1][~is_known[char_bounds[:-1]]]
        fallback_positions = concat_ranges(unknown_starts, char_lengths[unknown_starts])
        return [
            *reversed(matches_by_length),
            (1, fallback_positions, self.fallback[data[fallback_positions]]),
        ]


@dataclass(frozen=True)
class _Lattice:
    """Edges grouped by target node, starting at ``first_edge[node]``. Word w runs from node w to ``last_node[w]``."""

    last_node: np.ndarray
    first_edge: np.ndarray
    source: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    chance: np.ndarray


def sample_pieces(
    trie: PieceTrie,
    log_weights: np.ndarray,
    data: np.ndarray,
    bounds: np.ndarray,
    seeds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one segmentation per text and return the piece ids and their per-text bounds.

    Each random number is a hash of the text's seed and a position in it, so no result depends on other texts.
    """
    word_bounds = trie.word_bounds(data, bounds)
    word_seeds = (seeds - bounds[:-1].astype(np.uint64) * GOLDEN_GAMMA).take(
        segment_ids_at(word_bounds[:-1], bounds)
    )
    piece_by_start = np.full(len(data), NO_PIECE, np.int32)
    for chunk in chunk_slices(word_bounds, _BYTES_PER_LATTICE):
        chunk_bounds = word_bounds[chunk.start : chunk.stop + 1]
        words = to_binary_array(
            data[chunk_bounds[0] : chunk_bounds[-1]], chunk_bounds - chunk_bounds[0]
        ).dictionary_encode()
        longest_first = np.argsort(-np.diff(flatten_strings(words.dictionary)[1]))
        lattice = _filter_forward(
            trie, log_weights, *flatten_strings(words.dictionary.take(longest_first))
        )
        nodes = lattice.last_node[np.argsort(longest_first)].take(
            words.indices.to_numpy()
        )
        for starts, ids in _sample_backward(
            lattice, nodes, chunk_bounds[1:], word_seeds[chunk]
        ):
            piece_by_start[starts] = ids
    starts = np.flatnonzero(piece_by_start != NO_PIECE)
    return piece_by_start.take(starts), np.searchsorted(starts, bounds)


def _filter_forward(
    trie: PieceTrie, log_weights: np.ndarray, data: np.ndarray, bounds: np.ndarray
) -> _Lattice:
    """Build the lattice for words sorted longest first, with each edge's probability given its target node.

    Nodes are numbered by their depth in the word and then by word, so nodes at the same depth are contiguous.
    """
    word_lengths = np.diff(bounds)
    depth_offsets = counts_to_offsets(np.cumsum(np.bincount(word_lengths)[::-1])[::-1])
    word_ids = segment_ids(word_lengths)
    depths = concat_ranges(0, word_lengths)
    node_before = depth_offsets.take(depths) + word_ids
    node_after = depth_offsets.take(depths + 1) + word_ids

    matches = [
        (
            piece_length,
            node_before.take(starts),
            node_after.take(starts + piece_length - 1),
            ids,
        )
        for piece_length, starts, ids in trie.matches(data, bounds)
    ]
    n_edges = np.bincount(
        np.concatenate([targets for _, _, targets, _ in matches]),
        minlength=depth_offsets[-1],
    )
    first_edge = counts_to_offsets(n_edges)
    source, piece, length = (np.empty(first_edge[-1], np.int32) for _ in range(3))
    next_slot = first_edge.copy()
    for piece_length, sources, targets, ids in matches:
        edges = next_slot.take(targets)
        source[edges], piece[edges], length[edges], next_slot[targets] = (
            sources,
            ids,
            piece_length,
            edges + 1,
        )

    # Nodes inside an in-vocabulary character have no incoming edges.
    target_nodes = np.flatnonzero(n_edges)
    log_alpha = np.zeros(depth_offsets[-1])
    edge_scores = log_weights.take(piece)
    for low, high in itertools.pairwise(
        np.unique(np.searchsorted(target_nodes, depth_offsets)).tolist()
    ):
        nodes = target_nodes[low:high]
        edges = slice(first_edge[nodes[0]], first_edge[nodes[-1] + 1])
        edge_scores[edges] += log_alpha.take(source[edges])
        log_alpha[nodes] = np.logaddexp.reduceat(
            edge_scores[edges], first_edge.take(nodes) - edges.start
        )
    edge_probs = np.exp(edge_scores - np.repeat(log_alpha, n_edges))
    # Each node's last edge absorbs the remaining probability mass, so rounding errors cannot push a draw past it.
    edge_probs[first_edge[len(word_lengths) + 1 :] - 1] = np.inf
    return _Lattice(
        node_after[bounds[1:] - 1], first_edge, source, piece, length, edge_probs
    )


def _sample_backward(
    lattice: _Lattice, nodes: np.ndarray, ends: np.ndarray, word_seeds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sample backward from each word's end node and position, yielding piece starts and ids at each step."""
    while len(nodes):
        edges = _sample_edges(
            lattice,
            nodes,
            (mix64(word_seeds + ends.view(np.uint64) * GOLDEN_GAMMA) >> 11) * 2.0**-53,
        )
        nodes = lattice.source.take(edges)
        ends = ends - lattice.length.take(edges)
        yield ends, lattice.piece.take(edges)
        active = np.flatnonzero(nodes >= len(lattice.last_node))
        nodes = nodes.take(active)
        ends = ends.take(active)
        word_seeds = word_seeds.take(active)


def _sample_edges(
    lattice: _Lattice, nodes: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Select one incoming edge per node by inverse transform sampling, given uniform draws from [0, 1)."""
    edges = lattice.first_edge.take(nodes)
    draws -= lattice.chance.take(edges)
    pending = np.flatnonzero(draws >= 0)
    draws = draws.take(pending)
    while len(pending):
        edges[pending] = next_edges = edges.take(pending) + 1
        draws -= lattice.chance.take(next_edges)
        still_pending = np.flatnonzero(draws >= 0)
        pending = pending.take(still_pending)
        draws = draws.take(still_pending)
    return edges
