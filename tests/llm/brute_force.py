"""Brute-force Python reference implementations of the operators."""

import hashlib
import itertools
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def mask_to_spans(mask: list[bool]) -> tuple[tuple[int, int], ...]:
    boundaries = np.flatnonzero(np.diff([False, *mask, False])).tolist()
    return tuple(zip(boundaries[::2], boundaries[1::2]))


def connected_component_ids(ids: list[int], edges: list[tuple[int, int]]) -> list[int]:
    """Return the minimum ID in each node's connected component. Edges are pairs of indices into ``ids``."""
    labels = list(ids)
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_contamination(
    texts: list[str | None], benchmark_items: list[tuple], n_words: int = 10
) -> list[tuple[list[bool], list]]:
    """Return a mask of contaminated words and the matching benchmark item IDs for each text."""

    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        for start in range(
            max(len(tokenize(text)) - n_words + 1, 1) if tokenize(text) else 0
        ):
            item_ids_by_ngram[tokenize(text)[start : start + n_words]].add(item_id)
    results = []
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for words in map(tokenize, texts):
        mask, matched_ids = [False] * len(words), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in item_ids_by_ngram:
                    mask[start : start + length] = [True] * length
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append((mask, sorted(matched_ids - {None})))
    return results


def mark_repeated_bytes(rows: list[tuple], n_bytes: int = 50) -> list[list[bool]]:
    """For each (doc_id, text), return a mask of the bytes in substrings that also occur in a document with a smaller ID."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_substring = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - n_bytes + 1):
            min_id_by_substring.setdefault(data[start : start + n_bytes], doc_id)
    results = []
    for doc_id, data in encoded_docs:
        mask = [False] * len(data)
        for start in range(len(data) - n_bytes + 1):
            if (
                doc_id is not None
                and min_id_by_substring[data[start : start + n_bytes]] < doc_id
            ):
                mask[start : start + n_bytes] = [True] * n_bytes
        results.append(mask)
    return results


def shingles(text: str | None, n_words: int) -> set[tuple]:
    words = tuple((text or "").encode().lower().split())
    return {
        words[start : start + n_words]
        for start in range(max(len(words) - n_words + 1, 1))
    } - {()}


def jaccard_edges(shingle_sets: list[set], threshold: float) -> list[tuple[int, int]]:
    min_similarity = Fraction(str(threshold))
    return [
        (a, b)
        for (a, set_a), (b, set_b) in itertools.combinations(enumerate(shingle_sets), 2)
        if not set_a.isdisjoint(set_b)
        and len(set_a & set_b) >= min_similarity * len(set_a | set_b)
    ]


def jaccard_components(
    rows: list[tuple], n_words: int, threshold: float
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id) for each (doc_id, text)."""
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [set(map(hash, shingles(text, n_words))) for _, text in rows]
    return list(
        zip(
            ids,
            map(len, shingle_sets),
            connected_component_ids(ids, jaccard_edges(shingle_sets, threshold)),
        )
    )


def vector_components(
    ids: list[int], vectors: np.ndarray, threshold: float
) -> list[tuple]:
    """Cluster vectors by cosine similarity and return (vec_id, n_links, component_id, kept) for each."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(ids), dtype=bool
    )
    component_ids = connected_component_ids(
        ids, np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, degree, component_id in zip(
            ids, adjacency.sum(1).tolist(), component_ids
        )
    ]
