"""Geospatial distance expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellmark.functions.conditions import Range, within_ranges
from dwellmark.functions.sql_text import CODEGEN_BARRIER

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(
    lat_col: str = "latitude", lon_col: str = "longitude"
) -> Column:
    """Check that latitude and longitude are present and within their valid ranges in degrees."""
    return within_ranges([Range(lat_col, -90, 90), Range(lon_col, -180, 180)])


def great_circle_km(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Compute the haversine distance in km between two points given in degrees."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_product = F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b))
    half_chord = F.sqrt(
        haversine(latitude_b - latitude_a)
        + cos_product * haversine(longitude_b - longitude_a)
    )
    # For antipodal points, floating-point error can push the half chord just above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(half_chord), F.pi() / 2)


def nearest_anchor(
    anchors: Sequence[tuple[float, float]],
    lat_col: str = "latitude",
    lon_col: str = "longitude",
) -> Column:
    """Return the nearest of a small set of (latitude, longitude) anchors as a struct of `distance_km` and `anchor_no`.

    `anchor_no` is 1-based and ties go to the earlier anchor. Returns null for missing or invalid coordinates.
    The expression is unrolled per anchor because Spark evaluates higher-order array functions without codegen.
    """

    def build_candidate(anchor_no: int, point: tuple[float, float]) -> Column:
        distance = great_circle_km(
            F.col(lat_col),
            F.col(lon_col),
            *(F.lit(float(degrees)) for degrees in point)
        )
        return F.struct(
            distance.alias("distance_km"), F.lit(anchor_no).alias("anchor_no")
        )

    candidates = F.array(
        *(
            build_candidate(anchor_no, point)
            for anchor_no, point in enumerate(anchors, start=1)
        )
    )
    return F.when(
        is_valid_coordinate(lat_col, lon_col) & F.expr(CODEGEN_BARRIER),
        F.array_min(candidates),
    )
