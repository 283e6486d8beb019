"""Batch k-nearest-neighbour search for stations, without a cross join of points and stations.

Stations are sorted along a Z-order curve and packed into a bounding-box tree with a fixed fan-out.
All query points traverse the tree together, with one equi-join per level. At each level, a point
computes a radius guaranteed to contain k stations and prunes the boxes outside it. Dense and sparse
regions therefore cost about the same, and no maximum distance is needed.
"""

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.concurrency import run_concurrently
from stationlake.functions.geo import chord_to_arc_km, to_cartesian_km, great_circle_km
from stationlake.operators.ranking import with_global_row_number, top_per_group
from stationlake.session import get_task_slots
from stationlake.sources.scratch import materialize

# Each point's search is limited to its scope, such as a district. A station has one row per scope.
POINT_COLUMNS = ("longitude", "latitude", "scope")

_AXES = ("x", "y", "z")
_SEARCH_COLUMNS = ("point", *POINT_COLUMNS, "k", *_AXES)
_FAN_OUT_BITS = 4
_CURVE_BITS = 24
# Floating-point tolerance for comparing distances that were computed in different ways.
_FLOAT_ERROR_KM = 1e-6


def nearest(
    points: DataFrame,
    stations: DataFrame,
    max_k: int,
    decimals: int | None = None,
    slack: float = 1.0,
) -> DataFrame:
    """Return the ``k`` nearest stations for each distinct point, with ``distance_km`` and ``position``.

    Args:
        points: One row per query point, with ``POINT_COLUMNS`` and ``k``.
        stations: Rows with ``POINT_COLUMNS`` and ``station_id``.
        max_k: The maximum value of ``k``.
        decimals: Round distances half up to this many decimals before ranking. Ties go to the lower station id.
        slack: If above 1, prune boxes that could only improve a distance by less than this factor.
    """
    # Among co-located stations, only the max_k lowest ids can appear in any result.
    eligible_stations = top_per_group(
        stations, POINT_COLUMNS, ["station_id"], max_k
    ).drop("position")
    station_index, points = run_concurrently(
        points.sparkSession,
        lambda: with_global_row_number(
            eligible_stations, ["scope", _z_order(), "station_id"], "rank", first=0
        ),
        lambda: materialize(
            points.withColumn("point", F.monotonically_increasing_id())
        ),
    )
    num_levels = math.ceil((station_index.count() - 1).bit_length() / _FAN_OUT_BITS)
    station_index = station_index.withColumns(_cartesian_columns("station_"))

    frontier = (
        points.repartition(get_task_slots(points.sparkSession), "point")
        .withColumns(_cartesian_columns(""))
        .withColumns({"parent": F.lit(0).cast("long"), "radius": F.lit(math.inf)})
    )
    margin = _FLOAT_ERROR_KM + (0 if decimals is None else 10**-decimals)
    for level in range(num_levels - 1, 0, -1):
        k_fits_in_box = max_k <= 2 ** (level * _FAN_OUT_BITS)
        children = _with_radius(
            _expand_frontier(frontier, _build_bounding_boxes(station_index, level)),
            k_fits_in_box,
            margin,
        )
        frontier = children.where(_is_candidate_box(slack)).select(
            *_SEARCH_COLUMNS, F.col("node").alias("parent"), "radius"
        )

    leaves = station_index.withColumnsRenamed(
        {"longitude": "station_longitude", "latitude": "station_latitude"}
    )
    distance = great_circle_km(
        "longitude", "latitude", "station_longitude", "station_latitude"
    )
    if decimals is not None:
        distance = F.floor(distance * 10**decimals + 0.5) / 10**decimals
    candidates = (
        frontier.join(
            leaves.withColumn("parent", F.shiftright("rank", _FAN_OUT_BITS)),
            ["scope", "parent"],
        )
        .where(
            _length(F.col(axis) - F.col(f"station_{axis}") for axis in _AXES)
            <= F.col("radius")
        )
        .select(
            "point", *POINT_COLUMNS, "k", "station_id", distance.alias("distance_km")
        )
    )
    ranked = top_per_group(candidates, ["point"], ["distance_km", "station_id"], max_k)
    return ranked.where(F.col("position") <= F.col("k")).drop("point", "k")


def _expand_frontier(frontier: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return the child boxes that intersect each point's radius, with their ``nearest`` and ``farthest`` distances."""
    axis_offsets = [
        (F.col(f"low_{axis}") - F.col(axis), F.col(axis) - F.col(f"high_{axis}"))
        for axis in _AXES
    ]
    bounds = {
        "nearest": _length(
            F.greatest(below, above, F.lit(0.0)) for below, above in axis_offsets
        ),
        "farthest": _length(F.least(below, above) for below, above in axis_offsets),
    }
    children = frontier.join(boxes, ["scope", "parent"]).withColumns(bounds)
    return children.where(F.col("nearest") <= F.col("radius")).select(
        *_SEARCH_COLUMNS, "node", "stations", *bounds
    )


def _with_radius(children: DataFrame, k_fits_in_box: bool, margin: float) -> DataFrame:
    """Add the smallest ``radius`` that fully encloses boxes with k stations. Skip the sort if one box can hold k."""
    point_window = Window.partitionBy("point")
    enclosed = F.col("stations")
    if not k_fits_in_box:
        enclosed = F.sum(enclosed).over(
            point_window.orderBy("farthest").rowsBetween(Window.unboundedPreceding, 0)
        )
    radius = F.min(F.when(F.col("enclosed") >= F.col("k"), F.col("farthest"))).over(
        point_window
    )
    return children.withColumn("enclosed", enclosed).withColumn(
        "radius", F.coalesce(radius + margin, F.lit(math.inf))
    )


def _is_candidate_box(slack: float) -> Column:
    """Check whether a box may contain a nearest neighbour. Boxes fully inside the radius pass regardless of slack."""
    if slack <= 1:
        return F.col("nearest") <= F.col("radius")
    return (F.col("farthest") <= F.col("radius")) | (
        chord_to_arc_km("nearest") * slack <= chord_to_arc_km("radius")
    )


def _build_bounding_boxes(station_index: DataFrame, level: int) -> DataFrame:
    return (
        station_index.groupBy(
            "scope", F.shiftright("rank", level * _FAN_OUT_BITS).alias("node")
        )
        .agg(
            F.count("*").alias("stations"),
            *(F.min(f"station_{axis}").alias(f"low_{axis}") for axis in _AXES),
            *(F.max(f"station_{axis}").alias(f"high_{axis}") for axis in _AXES),
        )
        .withColumn("parent", F.shiftright("node", _FAN_OUT_BITS))
    )


def _cartesian_columns(prefix: str) -> dict[str, Column]:
    return {
        prefix + axis: value
        for axis, value in zip(
            _AXES, to_cartesian_km("longitude", "latitude"), strict=True
        )
    }


def _length(components: Iterable[Column]) -> Column:
    return F.sqrt(reduce(add, (component * component for component in components)))


def _z_order() -> Column:
    """Return a location's Z-order key on a grid of about two metres, interleaving bits by parsing them in base 4."""
    lon_bits, lat_bits = (
        F.conv(
            F.bin(((F.col(name) + 180) / 361 * 2**_CURVE_BITS).cast("long")), 4, 10
        ).cast("long")
        for name in ("longitude", "latitude")
    )
    return lon_bits * 2 + lat_bits
