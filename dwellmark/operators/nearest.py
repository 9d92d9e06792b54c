"""Exact nearest-neighbour join on geographic coordinates.

Locations are converted to unit vectors, whose Euclidean distance increases with great-circle distance. Up to a few
thousand points are compared within each task, without shuffling the input. Larger point sets are first pruned to the
possible nearest neighbours for each grid cell, then joined to the input by cell.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark import limits
from dwellmark.functions.geo import great_circle_km, is_valid_coordinate
from dwellmark.operators.lookups import LookupTable
from dwellmark.sources.workspace import materialize

COORDINATE_COLUMNS = ("latitude", "longitude")
POINT_COORDINATE_COLUMNS = ("_point_latitude", "_point_longitude")
AXES = ("_x", "_y", "_z")

# Edge lengths of the cubic grid cells, in Earth radii, from an octant of the globe down to 1.6 km.
GRID_CELL_SIZES = tuple(8.0**-level for level in range(5))

# Unit-vector comparisons within this tolerance count as ties and are resolved by great-circle distance.
TIE_TOLERANCE = 1e-13


def with_nearest_point(df: DataFrame, points_df: DataFrame) -> DataFrame:
    """Add the `point_id` of the nearest point and its `distance_km`; ties go to the smaller id.

    Both DataFrames must have `latitude` and `longitude`. Rows with invalid coordinates get null results.
    """
    distinct_points_df = (
        points_df.where(is_valid_coordinate())
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.min("point_id").alias("point_id"))
    )
    points_lookup = LookupTable.of(
        distinct_points_df.withColumnsRenamed(
            dict(zip(COORDINATE_COLUMNS, POINT_COORDINATE_COLUMNS))
        )
    )
    if points_lookup.is_small:
        points_table = points_lookup.table.toArrow()
        if 0 < points_table.num_rows <= limits.NEAREST_POINTS.of(df.sparkSession):
            return _find_nearest_vectorized(df, points_table)
    return _join_by_grid(df, points_lookup.table)


def _to_unit_vector(latitude: str, longitude: str) -> list[Column]:
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return [
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    ]


def _build_candidate_struct(point: Column) -> Column:
    """Build a struct that sorts by distance and then point id, so the minimum is the nearest candidate."""
    distance = great_circle_km(
        *map(F.col, COORDINATE_COLUMNS),
        *(point[name] for name in POINT_COORDINATE_COLUMNS),
    )
    return F.struct(distance.alias("distance_km"), point["point_id"].alias("point_id"))


def _find_nearest_vectorized(df: DataFrame, points_table: pa.Table) -> DataFrame:
    """Find each row's nearest point, selecting candidates by matrix multiplication in blocks that fit the CPU cache.

    Each row has one candidate, or several in a near tie. Rows with invalid coordinates have none.
    """
    point_structs = (
        points_table.select(["point_id", *POINT_COORDINATE_COLUMNS])
        .to_struct_array()
        .combine_chunks()
    )
    point_coordinates = [
        points_table[name].to_numpy() for name in POINT_COORDINATE_COLUMNS
    ]
    tolerance = TIE_TOLERANCE
    block_size = max(1, 2**17 // points_table.num_rows)

    @F.arrow_udf(
        f"array<struct<point_id: long, {POINT_COORDINATE_COLUMNS[0]}: double, {POINT_COORDINATE_COLUMNS[1]}: double>>"
    )
    def find_closest_points(latitude: pa.Array, longitude: pa.Array) -> pa.Array:
        def to_unit_vectors(*degrees: np.ndarray) -> np.ndarray:
            lat_rad, lon_rad = np.radians(degrees)
            return np.column_stack(
                [
                    np.cos(lat_rad) * np.cos(lon_rad),
                    np.cos(lat_rad) * np.sin(lon_rad),
                    np.sin(lat_rad),
                ]
            )

        point_vectors = to_unit_vectors(*point_coordinates).T.copy()
        query_vectors = to_unit_vectors(
            latitude.to_numpy(zero_copy_only=False),
            longitude.to_numpy(zero_copy_only=False),
        )
        match_indices = []
        for start in range(0, len(query_vectors), block_size):
            cosines = query_vectors[start : start + block_size] @ point_vectors
            match_indices.append(
                np.flatnonzero(
                    cosines >= cosines.max(axis=1, keepdims=True) - tolerance
                )
                + start * len(point_structs)
            )
        query_indices, point_indices = np.divmod(
            np.concatenate(match_indices), len(point_structs)
        )
        offsets = np.searchsorted(
            query_indices, np.arange(len(query_vectors) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, point_structs.take(point_indices))

    candidates = find_closest_points(
        *(F.when(is_valid_coordinate(), F.col(name)) for name in COORDINATE_COLUMNS)
    )
    nearest = F.array_min(F.transform("_candidates", _build_candidate_struct))
    matched_df = df.withColumn("_candidates", candidates).withColumn("_best", nearest)
    return matched_df.select(*df.columns, "_best.point_id", "_best.distance_km")


def _join_by_grid(df: DataFrame, points_df: DataFrame) -> DataFrame:
    """Join each row to its nearest point by grid cell, searching once per distinct location to avoid repeated work."""
    cell_size = GRID_CELL_SIZES[-1]
    max_cell_index = F.lit(int(1 / cell_size) - 1)
    cell_indices = {
        axis: F.least(F.floor(component / cell_size), max_cell_index)
        for axis, component in zip(AXES, _to_unit_vector(*COORDINATE_COLUMNS))
    }
    locations_df = materialize(
        df.where(is_valid_coordinate())
        .groupBy(*COORDINATE_COLUMNS)
        .count()
        .withColumns(cell_indices)
    )
    candidates_df = _find_candidates_per_cell(
        materialize(locations_df.select(*AXES).distinct()), points_df
    )
    nearest = F.min(_build_candidate_struct(F.struct(*points_df.columns)))
    matches_df = (
        locations_df.join(candidates_df, list(AXES))
        .groupBy(*COORDINATE_COLUMNS, "count")
        .agg(nearest.alias("_best"))
    )
    nearest_lookup = LookupTable.of_stored(materialize(matches_df)).with_busiest(
        "count"
    )
    return nearest_lookup.select(
        *COORDINATE_COLUMNS, "_best.point_id", "_best.distance_km"
    ).attach(df, COORDINATE_COLUMNS, absent=~is_valid_coordinate())


def _find_candidates_per_cell(
    occupied_cells_df: DataFrame, points_df: DataFrame
) -> DataFrame:
    """Return the possible nearest neighbours for each occupied cell of the finest grid.

    Each of the eight octants starts with all points, and each child cell starts with its parent's candidates.
    """
    octants_df = points_df
    for axis in AXES:
        octants_df = octants_df.withColumn(axis, F.explode(F.lit([-1, 0])))
    candidates_df = _prune_candidates(octants_df, GRID_CELL_SIZES[0])
    parent_axes = [f"_parent{axis}" for axis in AXES]
    for cell_sizes in pairwise(GRID_CELL_SIZES):
        cell_indices = (
            F.floor(F.col(axis) * GRID_CELL_SIZES[-1] / cell_size)
            for cell_size in cell_sizes
            for axis in AXES
        )
        child_cells_df = (
            occupied_cells_df.select(*cell_indices).toDF(*parent_axes, *AXES).distinct()
        )
        inherited_df = child_cells_df.join(
            candidates_df.withColumnsRenamed(dict(zip(AXES, parent_axes))), parent_axes
        )
        candidates_df = _prune_candidates(
            inherited_df.drop(*parent_axes), cell_sizes[1]
        )
    return candidates_df


def _prune_candidates(candidates_df: DataFrame, cell_size: float) -> DataFrame:
    """Drop candidates whose distance from the cell centre exceeds the minimum by more than the cell diagonal.

    By the triangle inequality, these cannot be the nearest point to any location in the cell.
    """
    offsets = (
        (F.col(axis) + 0.5) * cell_size - component
        for axis, component in zip(AXES, _to_unit_vector(*POINT_COORDINATE_COLUMNS))
    )
    distance = F.sqrt(sum(offset * offset for offset in offsets))
    search_radius_df = candidates_df.groupBy(*AXES).agg(
        (F.min(distance) + cell_size * math.sqrt(3) + TIE_TOLERANCE).alias("_reach")
    )
    return materialize(
        LookupTable.of(search_radius_df)
        .attach(candidates_df, AXES)
        .where(distance <= F.col("_reach"))
        .drop("_reach")
    )
