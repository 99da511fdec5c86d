"""Distances on a spherical Earth. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    greatest,
    hypot,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from storefront.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0088


def great_circle_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the haversine distance between two points in km, or null if any coordinate is null."""
    half_dlat = radians(as_column(lat_b) - as_column(lat_a)) / 2
    half_dlng = radians(as_column(lng_b) - as_column(lng_a)) / 2
    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    haversine = sin(half_dlat) ** 2 + cos_lat_product * sin(half_dlng) ** 2
    clamped = greatest(least(haversine, lit(1.0)), lit(0.0))
    # least() ignores nulls, so a null coordinate would otherwise give half the circumference.
    has_coordinates = (half_dlat + half_dlng).isNotNull()
    return when(has_coordinates, asin(sqrt(clamped)) * (2 * EARTH_RADIUS_KM))


def unit_vector(lat: ColumnOrName, lng: ColumnOrName) -> dict[str, Column]:
    """Convert a point to an Earth-centered unit vector with columns ``x``, ``y`` and ``z``."""
    lat_radians = radians(lat)
    lng_radians = radians(lng)
    return {
        "x": cos(lat_radians) * cos(lng_radians),
        "y": cos(lat_radians) * sin(lng_radians),
        "z": sin(lat_radians),
    }


def vector_to_lat_lng() -> tuple[Column, Column]:
    """Convert the vector in columns ``x``, ``y`` and ``z`` to latitude and longitude."""
    return degrees(atan2("z", hypot("x", "y"))), degrees(atan2("y", "x"))
