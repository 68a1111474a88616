"""Exact near-duplicate detection for embeddings using the epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least t are within epsilon = sqrt(2 - 2t) of each other, as are their
projections onto the top principal axes. Vectors are sorted by their cell in an epsilon-wide grid over those axes.
Intervals of the sorted sequence are joined recursively, pruning any pair whose bounding boxes are more than epsilon
apart. Spark handles the recursion down to block level, and each task continues it within one pair of blocks.

Bounding boxes also give an upper bound on distance. Two blocks entirely within epsilon of each other are fully
connected, so links in a large near-duplicate cluster are counted from block sizes, without shuffling or comparing
its vectors.

There are no false negatives, but pruning depends on the data: if no axis spreads the vectors over several cells,
as with high-dimensional random vectors, most block pairs remain and the cost is quadratic.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantline.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    segment_ids,
    concat_ranges,
)
from grantline.llm.corpus import merge_components, with_component_id
from grantline.operators.ordered import with_row_index
from grantline.sources.folders import ScratchSpace, materialise

THRESHOLD = 0.9
N_AXES = 8
BLOCK_BYTES = 32 * 2**20

# PCA uses at most this many leading dimensions. Any orthonormal axes produce the same links.
_MAX_PCA_INPUT_DIMS = 1_024
_FAN_OUT = 16
_LEAF_ROWS = 512
_PAIRS_PER_CORE = 2

# Bounding-box checks apply this margin to squared distances so that rounding errors cannot change the result.
_ROUNDING_TOLERANCE = 1e-5


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    n_axes: int = N_AXES,
    block_rows: int | None = None,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each (``vec_id``, ``embedding``) row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``. ``component_id`` is
    the smallest id in the connected component, and the row with that id is kept. Duplicate rows link to each other.
    Rows with a null id, or whose vector is null, empty, zero or has a null or non-finite element, have no links.
    Vectors of different dimensions never link. ``block_rows`` defaults to ``rows_per_block`` and only affects
    partitioning.
    """
    if (
        not -1 <= threshold <= 1
        or n_axes < 1
        or (block_rows is not None and block_rows < 1)
    ):
        raise ValueError(
            "threshold must be a cosine, and n_axes and block_rows positive"
        )
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) <= sys.float_info.max, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = embeddings.select(
        "vec_id", F.when(is_valid, F.col("embedding")).alias("embedding")
    )

    with ScratchSpace() as scratch:
        grouped = rows.filter("embedding IS NOT NULL").groupBy("embedding")
        vectors = scratch.store(
            grouped.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n_copies"))
        )
        n_vectors, n_dims = vectors.selectExpr(
            "count(*)", "nvl(max(size(embedding)), 1)"
        ).first()
        block_rows = block_rows or rows_per_block(
            n_vectors, n_dims, rows.sparkSession.sparkContext.defaultParallelism
        )
        axes = _fit_principal_axes(vectors, min(n_dims, _MAX_PCA_INPUT_DIMS), n_axes)
        cells = F.transform(
            "point", lambda coordinate: F.floor(coordinate / _epsilon(threshold))
        )
        sequence = with_row_index(
            _with_projections(vectors, axes),
            [cells, F.col("point")],
            "node",
            scratch.store,
        )
        sequence = sequence.withColumn("block", F.expr(f"node div {block_rows}"))
        scratch.release(vectors)

        pairs = scratch.store(
            near_blocks(
                sequence,
                math.ceil(n_vectors / block_rows),
                n_axes + 2,
                threshold,
                scratch,
            )
        )
        links = _compute_pairwise_links(
            pairs.filter("NOT all_link"), sequence, axes, threshold
        )
        links = scratch.store(
            links.unionAll(
                _count_fully_connected_links(
                    pairs.filter("all_link"), sequence, block_rows
                )
            )
        )

        nodes = sequence.join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        total_links_expr = "nvl(n_links, 0) + n_copies - 1 AS n_links"
        nodes = nodes.selectExpr(
            "embedding", "vec_id", "node AS component", total_links_expr
        )
        nodes = merge_components(
            nodes.filter("n_links > 0"),
            links.filter("node != root").select("node", "root"),
        )
        linked = materialise(
            with_component_id(scratch.store(nodes), "vec_id").drop(
                "vec_id", "component"
            )
        )

    component_id = F.coalesce("component_id", "vec_id")
    return rows.join(linked, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def rows_per_block(n_vectors: int, n_dims: int, n_cores: int) -> int:
    """Return the largest block size that keeps all cores busy, capped by ``BLOCK_BYTES`` but at least one leaf.

    A vector is shuffled once for each pair its block belongs to, so fewer blocks mean less shuffled data.
    """
    target_rows = math.ceil(n_vectors / math.isqrt(2 * _PAIRS_PER_CORE * n_cores))
    return max(min(target_rows, BLOCK_BYTES // (8 * (n_dims + N_AXES))), _LEAF_ROWS)


def _epsilon(threshold: float) -> float:
    return math.sqrt(2 - 2 * threshold + _ROUNDING_TOLERANCE)


@dataclass(frozen=True)
class _PrincipalAxes:
    """An orthonormal PCA basis (``columns``) centred on the ``mean`` of the unit vectors."""

    mean: np.ndarray
    columns: np.ndarray

    def points(self, embeddings: pa.Array) -> np.ndarray:
        """Project each vector to its scaled dimension count, its coordinates on the axes and its residual norm.

        The first coordinate keeps vectors of different dimensions more than epsilon apart.
        """
        unit_vectors = _normalise_vectors(embeddings, len(self.mean))
        projections = (unit_vectors - self.mean) @ self.columns
        squared_norms = 1 - 2 * unit_vectors @ self.mean + self.mean @ self.mean
        residual_norms = np.sqrt((squared_norms - (projections**2).sum(axis=1)).clip(0))
        return np.column_stack(
            [4.0 * embeddings.value_lengths().to_numpy(), projections, residual_norms]
        )


def _fit_principal_axes(vectors: DataFrame, n_dims: int, n_axes: int) -> _PrincipalAxes:
    """Fit PCA on the first ``n_dims`` dimensions of the normalised vectors."""

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            augmented = np.pad(
                _normalise_vectors(batch["embedding"], n_dims),
                [(0, 0), (1, 0)],
                constant_values=1,
            )
            gram += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(gram.size), "part": gram.ravel()})

    sums = (
        vectors.select("embedding")
        .mapInArrow(accumulate_moments, "cell long, part double")
        .groupBy("cell")
        .sum("part")
    )
    moments = np.zeros((n_dims + 1, n_dims + 1))
    flat_indices, totals = (column.to_numpy() for column in sums.toArrow().columns)
    moments.flat[flat_indices] = totals
    mean = moments[0, 1:] / max(moments[0, 0], 1)
    sorted_axes = np.linalg.eigh(
        moments[1:, 1:] - np.outer(moments[0, 1:], mean)
    ).eigenvectors[:, ::-1]
    return _PrincipalAxes(mean, np.pad(sorted_axes, [(0, 0), (0, n_axes)])[:, :n_axes])


def _with_projections(vectors: DataFrame, axes: _PrincipalAxes) -> DataFrame:
    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        points = axes.points(embeddings)
        return to_list_array(
            points.ravel(), np.arange(len(points) + 1) * points.shape[1]
        )

    return vectors.withColumn("point", project("embedding"))


def near_blocks(
    sequence: DataFrame,
    n_blocks: int,
    n_coordinates: int,
    threshold: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the block pairs ``one <= other`` whose ``point`` bounding boxes are within epsilon.

    ``all_link`` flags pairs known to be fully connected. Starting from the whole sequence, each level splits the
    intervals of the remaining candidate pairs. The distance between two residuals is at least the difference of
    their norms and at most the sum.
    """
    dims = range(n_coordinates)

    def compute_boxes(
        df: DataFrame, interval_expr: str, low_col: str, high_col: str
    ) -> DataFrame:
        lows = F.array(*[F.min(F.col(low_col)[i]) for i in dims])
        highs = F.array(*[F.max(F.col(high_col)[i]) for i in dims])
        return (
            df.groupBy(F.expr(interval_expr))
            .agg(lows, highs)
            .toDF("interval", "low", "high")
        )

    block_boxes = scratch.store(compute_boxes(sequence, "block", "point", "point"))
    gaps = [
        f"greatest(one_low[{i}] - other_high[{i}], other_low[{i}] - one_high[{i}], 0)"
        for i in dims
    ]
    within_epsilon = sum(F.expr(gap) ** 2 for gap in gaps) <= _epsilon(threshold) ** 2
    spans = [
        f"greatest(one_high[{i}] - other_low[{i}], other_high[{i}] - one_low[{i}])"
        for i in dims[:-1]
    ]
    spans.append(f"one_high[{dims[-1]}] + other_high[{dims[-1]}]")
    all_link = (
        sum(F.expr(span) ** 2 for span in spans)
        <= 2 - 2 * threshold - _ROUNDING_TOLERANCE
    )
    pairs = sequence.sparkSession.range(1).selectExpr("id AS one", "id AS other")
    n_levels = next(level for level in range(1, 64) if _FAN_OUT**level >= n_blocks)
    for level in reversed(range(n_levels)):
        boxes = (
            compute_boxes(
                block_boxes, f"`interval` div {_FAN_OUT**level}", "low", "high"
            )
            if level
            else block_boxes
        )
        for side in ("one", "other"):
            children = F.explode(
                F.sequence(
                    F.col(side) * _FAN_OUT, F.col(side) * _FAN_OUT + _FAN_OUT - 1
                )
            )
            pairs = pairs.withColumn(side, children).join(
                boxes.toDF(side, f"{side}_low", f"{side}_high"), side
            )
        pairs = (
            pairs.filter("one <= other")
            .filter(within_epsilon)
            .select("one", "other", all_link.alias("all_link"))
        )
    return pairs


def _compute_pairwise_links(
    pairs: DataFrame, sequence: DataFrame, axes: _PrincipalAxes, threshold: float
) -> DataFrame:
    """Return ``n_links`` and the union-find ``root`` for each linked ``node`` in each block pair."""
    collected_rows = F.collect_list(F.struct("node", "n_copies", "embedding")).alias(
        "rows"
    )
    chunks = (
        sequence.groupBy("block", F.expr(f"node div {_LEAF_ROWS}"))
        .agg(collected_rows)
        .select("block", "rows")
    )
    joined = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("one", "other")))
    ).join(chunks, "block")
    return joined.groupBy("one", "other").applyInArrow(
        lambda pair: _join_blocks(pair, axes, threshold),
        "node long, n_links long, root long",
    )


def _count_fully_connected_links(
    pairs: DataFrame, sequence: DataFrame, block_rows: int
) -> DataFrame:
    """Like ``_compute_pairwise_links``, for fully connected pairs. Each block's first node serves as its root."""
    directed_pairs = pairs.selectExpr(
        "stack(2, one, other, other, one) AS (block, partner)"
    ).distinct()
    block_sizes = sequence.groupBy("block").sum("n_copies").toDF("partner", "n_rows")
    aggs = F.sum("n_rows").alias("n_rows"), F.expr(
        "bool_or(block = partner) AS with_itself"
    )
    nodes = sequence.join(
        directed_pairs.join(block_sizes, "partner").groupBy("block").agg(*aggs), "block"
    )
    link_counts = nodes.selectExpr(
        "node", "n_rows - if(with_itself, n_copies, 0)", f"block * {block_rows}"
    )
    block_edges = pairs.selectExpr(f"one * {block_rows}", "0", f"other * {block_rows}")
    return link_counts.unionAll(block_edges).toDF("node", "n_links", "root")


def _scale_vectors(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened values and offsets, with each vector scaled by a power of two.

    The scaling is exact and prevents overflow when the values are squared.
    """
    sizes = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy().astype(np.float64)
    offsets = counts_to_offsets(sizes)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return np.ldexp(values, np.repeat(-exponents, sizes)), offsets


def _normalise_vectors(embeddings: pa.Array, n_dims: int) -> np.ndarray:
    """L2-normalise each vector, then truncate or zero-pad it to ``n_dims`` dimensions."""
    values, offsets = _scale_vectors(embeddings)
    sizes = np.minimum(np.diff(offsets), n_dims)
    matrix = np.zeros((len(embeddings), n_dims))
    matrix[segment_ids(sizes), concat_ranges(0, sizes)] = values[
        concat_ranges(offsets[:-1], sizes)
    ]
    return matrix / np.sqrt(np.add.reduceat(values**2, offsets[:-1]))[:, None]


class _Interval:
    """A binary bounding-box tree over same-dimension vectors in grid order. ``rows`` holds task-local indices."""

    def __init__(self, rows: np.ndarray, points: np.ndarray, values: np.ndarray):
        self.rows = rows
        self.values = values
        self.low = points.min(axis=0)
        self.high = points.max(axis=0)
        splits = (
            [slice(len(rows) // 2), slice(len(rows) // 2, None)]
            if len(rows) > _LEAF_ROWS
            else []
        )
        self.halves = [
            _Interval(rows[split], points[split], values[split]) for split in splits
        ]
        if not self.halves:
            self.squares = np.einsum("ij,ij->i", values, values)
            self.directions = (values / np.sqrt(self.squares)[:, None]).astype(
                np.float32
            )

    def distance(self, other: "_Interval") -> float:
        return np.linalg.norm(
            np.maximum(self.low - other.high, other.low - self.high).clip(0)
        )

    def links(
        self, other: "_Interval", threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return this leaf's candidate rows and a boolean matrix of their links to later rows of ``other``.

        Similarities are computed in single precision. Those within twice the rounding error bound of the threshold
        are recomputed in double precision.
        """
        cosines = self.directions @ other.directions.T
        tolerance = (self.values.shape[1] + 2) * 2.0**-23
        candidates = np.flatnonzero(cosines.max(axis=1) >= threshold - tolerance)
        cosines = cosines[candidates]
        is_link = (cosines >= threshold - tolerance) & (
            self.rows[candidates, None] < other.rows
        )
        borderline = np.flatnonzero(is_link & (cosines < threshold + tolerance))
        for start in range(0, len(borderline), _LEAF_ROWS):
            candidate_idx, right = np.divmod(
                borderline[start : start + _LEAF_ROWS], len(other.rows)
            )
            left = candidates[candidate_idx]
            products = (self.values[left] * other.values[right]).sum(axis=1)
            is_link[candidate_idx, right] = (
                products / np.sqrt(self.squares[left] * other.squares[right])
                >= threshold
            )
        return self.rows[candidates], is_link


def _find_candidate_leaf_pairs(
    left: _Interval, right: _Interval, epsilon: float
) -> Iterator[tuple[_Interval, _Interval]]:
    if left.rows[0] >= right.rows[-1] or left.distance(right) > epsilon:
        return
    if not left.halves and not right.halves:
        yield left, right
        return
    for left_child in left.halves or [left]:
        for right_child in right.halves or [right]:
            yield from _find_candidate_leaf_pairs(left_child, right_child, epsilon)


def _join_blocks(pair: pa.Table, axes: _PrincipalAxes, threshold: float) -> pa.Table:
    """Join two blocks, or self-join one. Return one row per linked vector, regardless of its number of links."""
    chunks = pair["rows"].combine_chunks()
    block_ids = np.sort(
        np.repeat(pair["block"].to_numpy(), chunks.value_lengths().to_numpy())
    )
    node_ids, n_copies, embeddings = chunks.flatten().sort(by="node").flatten()
    node_ids = node_ids.to_numpy()
    n_copies = n_copies.to_numpy()
    points = axes.points(embeddings)
    lengths = embeddings.value_lengths().to_numpy()
    sides = np.flatnonzero(block_ids == block_ids[0]), np.flatnonzero(
        block_ids == block_ids[-1]
    )

    def build_interval(rows: np.ndarray) -> _Interval:
        return _Interval(
            rows,
            points[rows],
            _scale_vectors(embeddings.take(rows))[0].reshape(len(rows), -1),
        )

    n_links = np.zeros(len(node_ids), np.int64)
    root = np.arange(len(node_ids))
    for length in np.intersect1d(*[lengths[side] for side in sides]):
        intervals = [build_interval(side[lengths[side] == length]) for side in sides]
        for left, right in _find_candidate_leaf_pairs(*intervals, _epsilon(threshold)):
            rows, is_link = left.links(right, threshold)
            if is_link.any():
                n_links[rows] += is_link @ n_copies[right.rows]
                n_links[right.rows] += np.einsum("i,ij->j", n_copies[rows], is_link)
                cross_edges = np.flatnonzero(
                    is_link & (root[rows, None] != root[right.rows])
                )
                left_idx, right_idx = np.divmod(cross_edges, len(right.rows))
                root = _union_edges(
                    root, np.stack([rows[left_idx], right.rows[right_idx]])
                )
    return pa.table(
        {"node": node_ids, "n_links": n_links, "root": node_ids[root]}
    ).filter(n_links > 0)


def _union_edges(root: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge ``edges``, a 2 x n array of endpoints, into a union-find forest and return it fully path-compressed."""
    while not np.array_equal(*(edge_roots := root[edges])):
        np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root
