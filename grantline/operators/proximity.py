"""Spatial aggregation of the points within a radius of many geographic locations.

Locations are converted to unit vectors and binned into a 3D grid of cubes, which avoids discontinuities at the
poles and the antimeridian. Chord length increases with great-circle distance and is used as a proxy for it.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantline.sources.folders import materialise

EARTH_RADIUS_KM = 6371.0

# Number of cells along each edge of a cube. The edge length equals the search radius.
_CELLS_PER_CUBE = 16

_AXES = ("x", "y", "z")
_CUBE_COLUMNS = [f"cube_{axis}" for axis in _AXES]
_CELL_COLUMNS = [f"cell_{axis}" for axis in _AXES]


def sum_within_radius(
    centres_df: DataFrame,
    points_df: DataFrame,
    measures: Sequence[str],
    radius_km: float,
) -> DataFrame:
    """Sum ``measures`` over the points within the radius of each centre, omitting centres that have none.

    Both inputs need ``longitude`` and ``latitude``. Points are pre-aggregated per cell, and cells entirely
    within the radius contribute their totals directly. Individual points are joined only for cells on the
    boundary, so dense interior cells add no cost. The result is exact.
    """
    chord_length = 2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    vectors_df = _with_spatial_bins(points_df, "point", chord_length).select(
        *_CUBE_COLUMNS, *_CELL_COLUMNS, "point", *measures
    )
    bounding_box = [
        F.struct(*[agg_func(f"point.{axis}").alias(axis) for axis in _AXES]).alias(
            corner
        )
        for corner, agg_func in (("low", F.min), ("high", F.max))
    ]
    cells_df = vectors_df.groupBy(*_CUBE_COLUMNS, *_CELL_COLUMNS).agg(
        *bounding_box, *sum_exprs
    )

    probes_df = _with_spatial_bins(centres_df, "centre", chord_length).drop(
        *_CELL_COLUMNS
    )
    for cube_col in _CUBE_COLUMNS:
        probes_df = probes_df.withColumn(
            cube_col, F.explode(F.sequence(F.col(cube_col) - 1, F.col(cube_col) + 1))
        )
    min_dist_sq = _squared_length(
        lambda axis: F.greatest(
            _offset_from_centre("low", axis),
            -_offset_from_centre("high", axis),
            F.lit(0),
        )
    )
    max_dist_sq = _squared_length(
        lambda axis: F.greatest(
            -_offset_from_centre("low", axis), _offset_from_centre("high", axis)
        )
    )
    boundary_cell = F.when(
        max_dist_sq > chord_length**2, F.struct(*_CELL_COLUMNS)
    ).alias("rim_cell")
    candidates_df = materialise(
        probes_df.join(cells_df, _CUBE_COLUMNS)
        .filter(min_dist_sq <= chord_length**2)
        .groupBy(*centres_df.columns, "centre", boundary_cell)
        .agg(*sum_exprs)
    )
    boundary_points_df = (
        candidates_df.drop(*measures)
        .join(vectors_df.withColumn("rim_cell", F.struct(*_CELL_COLUMNS)), "rim_cell")
        .filter(
            _squared_length(lambda axis: _offset_from_centre("point", axis))
            <= chord_length**2
        )
    )
    within_radius_df = candidates_df.filter("rim_cell IS NULL").unionByName(
        boundary_points_df.select(*candidates_df.columns)
    )
    return within_radius_df.groupBy(*centres_df.columns).agg(*sum_exprs)


def _with_spatial_bins(
    df: DataFrame, vector_col: str, chord_length: float
) -> DataFrame:
    """Add each location's unit vector as ``vector_col``, along with its cube and cell indices."""
    longitude = F.radians("longitude")
    latitude = F.radians("latitude")
    components = (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    return (
        df.withColumn(
            vector_col,
            F.struct(
                *[component.alias(axis) for axis, component in zip(_AXES, components)]
            ),
        )
        .withColumns(
            {
                f"cube_{axis}": F.floor(F.col(vector_col)[axis] / chord_length)
                for axis in _AXES
            }
        )
        .withColumns(
            {
                f"cell_{axis}": F.floor(
                    F.col(vector_col)[axis] / chord_length * _CELLS_PER_CUBE
                )
                for axis in _AXES
            }
        )
    )


def _offset_from_centre(vector_col: str, axis: str) -> Column:
    return F.col(vector_col)[axis] - F.col("centre")[axis]


def _squared_length(get_component: Callable[[str], Column]) -> Column:
    return sum(get_component(axis) ** 2 for axis in _AXES)
