"""Decode the map service's delta-encoded polylines: a first point in degrees, then deltas in microdegrees."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.columns import all_not_null, case_when, union_all
from stationlake.functions.geo import is_valid_coordinate
from stationlake.operators.messages import filter_by_type

MAX_POINTS = 4096

_STEPS_PER_DEGREE = 1_000_000


def decoded(messages: DataFrame) -> DataFrame:
    """Return one row per point of each valid route, and one row with a ``refusal`` reason per invalid route."""
    length = F.array_size("polyline")
    rejection_reason = case_when(
        (~all_not_null("distance", "duration", "polyline"), "incomplete_reply"),
        ((length == 0) | (length % 2 == 1), "unpaired_values"),
        (length > 2 * MAX_POINTS, "too_many_points"),
        (F.exists("polyline", F.isnull), "missing_value"),
    )
    routes = (
        filter_by_type(messages, "MAP_ROUTE_PLAN")
        .select("message_id", "route.*")
        .withColumn("refusal", rejection_reason)
    )
    points = _explode_route_points(routes.where(F.col("refusal").isNull()))
    return union_all(points, routes.select("message_id", "refusal").dropna())


def _explode_route_points(routes: DataFrame) -> DataFrame:
    """Explode polylines into absolute coordinates. A route with an invalid point yields one rejected row.

    Repartitioning before the explode shuffles only one row per route. No window exceeds ``MAX_POINTS`` rows.
    """
    point_count = (F.array_size("polyline") / 2).cast("int")
    offsets = {"latitude": 0, "longitude": 1}
    is_first = F.col("point_no") == 0
    encoded_points = (
        routes.repartition("message_id")
        .withColumns(
            {
                "points": point_count,
                "distance_meters": F.round("distance").try_cast("long"),
            }
        )
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.col("points") - 1)))
        .withColumns(
            {
                name: F.get("polyline", F.col("point_no") * 2 + offset)
                for name, offset in offsets.items()
            }
        )
        .select("message_id", "point_no", *offsets, "points", "distance_meters")
    )
    route_window = Window.partitionBy("message_id").orderBy("point_no")
    running_window = route_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = route_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def decode_coordinate(name: str) -> Column:
        cumulative_delta = F.sum(F.when(is_first, 0.0).otherwise(F.col(name))).over(
            running_window
        )
        return F.first(name).over(running_window) + cumulative_delta / _STEPS_PER_DEGREE

    return (
        encoded_points.withColumns({name: decode_coordinate(name) for name in offsets})
        .withColumn(
            "refusal",
            F.when(
                ~F.bool_and(is_valid_coordinate()).over(full_window),
                "point_off_the_map",
            ),
        )
        .where(F.col("refusal").isNull() | is_first)
    )
