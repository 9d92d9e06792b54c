"""Tests for the nearest-point join against a brute-force search."""

import numpy as np
import pytest

from dwellmark.operators.columns import create_local_df
from dwellmark.operators.nearest import with_nearest_point
from tests.builders import NAN
from tests.support import assert_same_rows, collect_sorted

LOCATION_SCHEMA = "row_id long, latitude double, longitude double"
POINT_SCHEMA = "point_id long, latitude double, longitude double"


def brute_force_nearest(location: tuple, points: list[tuple]) -> tuple:
    row_id, *coords = location
    lat, lon = np.radians(coords)
    point_lats, point_lons = np.radians([point[1:] for point in points]).T
    sin_half_dlat = np.sin((point_lats - lat) / 2)
    sin_half_dlon = np.sin((point_lons - lon) / 2)
    haversine = sin_half_dlat**2 + np.cos(lat) * np.cos(point_lats) * sin_half_dlon**2
    distance, point_id = min(
        zip(
            (2 * 6371 * np.arcsin(np.sqrt(haversine))).tolist(),
            (point[0] for point in points),
        )
    )
    return row_id, point_id, distance


def test_matches_brute_force_on_worldwide_coordinates(spark, either_plan):
    rng = np.random.default_rng(0)

    def sample_coords(count: int) -> list[list[float]]:
        worldwide = rng.uniform([-90, -180], [90, 180], (count, 2))
        clustered = rng.normal([34, -118], 0.05, (count, 2))
        return [*worldwide.tolist(), *clustered.tolist()]

    points = [
        (500 - i, *coords)
        for i, coords in enumerate(
            [*sample_coords(60), [10, 179.9], [10, 179.9], [10, -179.0]]
        )
    ]
    edge_cases = [[10, -179.9], [90, 0], [-90, 33], [0, 0], [0, 180], points[0][1:]]
    locations = [
        (i, *coords) for i, coords in enumerate([*sample_coords(200), *edge_cases])
    ]
    nearest_df = with_nearest_point(
        create_local_df(spark, locations, LOCATION_SCHEMA),
        create_local_df(spark, points, POINT_SCHEMA),
    )
    expected = [brute_force_nearest(location, points) for location in locations]
    assert_same_rows(
        collect_sorted(nearest_df, "row_id", "point_id", "distance_km"), expected
    )


def test_breaks_ties_by_smallest_id_and_returns_null_for_invalid_coordinates(
    spark, either_plan
):
    locations_df = create_local_df(
        spark,
        [(1, 20, 0), (2, None, 0), (3, 0, NAN), (4, 91, 0), (5, 0, -181)],
        LOCATION_SCHEMA,
    )
    nearest_df = with_nearest_point(
        locations_df,
        create_local_df(spark, [(8, 20, -1), (3, 20, 1), (9, 20, 1)], POINT_SCHEMA),
    )
    assert collect_sorted(nearest_df, "row_id", "point_id") == [
        (1, 3),
        (2, None),
        (3, None),
        (4, None),
        (5, None),
    ]


@pytest.mark.parametrize("place", [(1, 34, -118), (1, None, None)])
def test_returns_null_for_empty_points_table(spark, place):
    nearest_df = with_nearest_point(
        create_local_df(spark, [place], LOCATION_SCHEMA),
        create_local_df(spark, [], POINT_SCHEMA),
    )
    assert collect_sorted(nearest_df, "row_id", "point_id", "distance_km") == [
        (1, None, None)
    ]
