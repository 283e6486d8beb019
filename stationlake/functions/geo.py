"""Geographic distance functions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.functions.columns import as_column

EARTH_RADIUS_KM = 6371.0088


def is_valid_coordinate(
    longitude: Column | str = "longitude", latitude: Column | str = "latitude"
) -> Column:
    """Return whether longitude is within [-180, 180] and latitude within [-90, 90] degrees."""
    return as_column(longitude).between(-180, 180) & as_column(latitude).between(
        -90, 90
    )


def to_cartesian_km(
    longitude: Column | str, latitude: Column | str
) -> tuple[Column, Column, Column]:
    """Convert to geocentric x, y and z coordinates, which avoid edge cases at the poles and the antimeridian."""
    lon_rad = F.radians(longitude)
    lat_rad = F.radians(latitude)
    axis_distance = F.cos(lat_rad) * EARTH_RADIUS_KM
    return (
        axis_distance * F.cos(lon_rad),
        axis_distance * F.sin(lon_rad),
        F.sin(lat_rad) * EARTH_RADIUS_KM,
    )


def great_circle_km(
    longitude_a: str, latitude_a: str, longitude_b: str, latitude_b: str
) -> Column:
    """Return the haversine distance between two points given in degrees."""

    def haversine(angle_a: str, angle_b: str) -> Column:
        return F.pow(F.sin(F.radians(F.col(angle_b) - F.col(angle_a)) / 2), 2)

    cos_lat_product = F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b))
    hav_central_angle = haversine(latitude_a, latitude_b) + cos_lat_product * haversine(
        longitude_a, longitude_b
    )
    return F.asin(F.sqrt(F.least(hav_central_angle, F.lit(1.0)))) * (
        2 * EARTH_RADIUS_KM
    )


def chord_to_arc_km(chord_km: Column | str) -> Column:
    """Convert a chord length to the corresponding great-circle distance."""
    diameter = 2 * EARTH_RADIUS_KM
    return F.asin(F.least(as_column(chord_km) / diameter, F.lit(1.0))) * diameter
