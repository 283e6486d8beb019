"""Favorite stations. Each valid toggle flips the state, so an odd toggle count marks a favorite."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.domain import MESSAGE_SORT_COLUMNS
from stationlake.functions.columns import (
    case_when,
    null_as_false,
    join_skewed_summary,
    union_all,
)
from stationlake.operators.fleet import with_pile_counts
from stationlake.operators.messages import arrival_order, filter_by_type
from stationlake.operators.ranking import rank_newest_first
from stationlake.operators.timeline import SUM, Timeline, running

_PAIR = ("user_id", "station_id")


def validate_toggles(
    messages: DataFrame, users: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return each toggle with its ``refusal`` reason (null if valid). Disabled stations may be favorites."""
    rejection_reason = case_when(
        (F.col("status").isNull(), "unknown_user"),
        (F.col("status") != "NORMAL", "user_frozen"),
        (F.col("station_no").isNull(), "unknown_station"),
    )
    return (
        filter_by_type(messages, "USER_STATION_FAVORITE_TOGGLE")
        .join(users.select("user_id", "status"), "user_id", "left")
        .join(stations.select("station_id", "station_no"), "station_id", "left")
        .select(*MESSAGE_SORT_COLUMNS, *_PAIR, rejection_reason.alias("refusal"))
    )


def get_current_favorites(toggles: DataFrame) -> DataFrame:
    """Return the currently favorited (user, station) pairs with their ``toggles`` count and latest toggle."""
    return (
        toggles.where(F.col("refusal").isNull())
        .groupBy(*_PAIR)
        .agg(F.count("*").alias("toggles"), F.max(arrival_order()).alias("last"))
        .where(F.col("toggles") % 2 == 1)
        .select(
            *_PAIR,
            "toggles",
            F.col("last.received_at").alias("created_at"),
            "last.message_id",
        )
    )


def build_favorite_lists(
    favorites: DataFrame, stations: DataFrame, piles: DataFrame
) -> DataFrame:
    """Rank each user's favorites newest first and add station details."""
    details = with_pile_counts(stations, piles).select(
        "station_id",
        "station_name",
        F.col("status").alias("station_status"),
        "pile_count",
        "available_count",
    )
    ranked = join_skewed_summary(
        rank_newest_first(favorites, ["user_id"], "created_at", "message_id"),
        details,
        "station_id",
    )
    return ranked.select(
        *_PAIR, "position", "toggles", "created_at", *details.columns[1:]
    )


def with_favorite_flag(
    views: DataFrame, messages: DataFrame, users: DataFrame
) -> DataFrame:
    """Add ``is_favorite`` to station views: whether the station was the user's favorite at the time of the view."""
    toggles = filter_by_type(messages, "USER_STATION_FAVORITE_TOGGLE").select(
        *MESSAGE_SORT_COLUMNS, *_PAIR, F.lit(1).alias("flips")
    )
    running_counts = (
        Timeline.of(union_all(views, toggles), _PAIR, MESSAGE_SORT_COLUMNS)
        .scan(toggles=running(SUM, "flips"))
        .rows
    )
    is_favorite = null_as_false(
        (F.col("user_status") == "NORMAL") & (F.col("toggles") % 2 == 1)
    )
    return (
        running_counts.where(F.col("flips").isNull())
        .join(
            users.select("user_id", F.col("status").alias("user_status")),
            "user_id",
            "left",
        )
        .select(*views.columns, is_favorite.alias("is_favorite"))
    )


def check_detail_visibility(
    messages: DataFrame, users: DataFrame, stations: DataFrame, piles: DataFrame
) -> DataFrame:
    """Flag each station lookup as ``visible`` if the station is enabled or was the user's favorite at the time."""
    lookups = filter_by_type(messages, "STATION_DETAIL_GET").select(
        *MESSAGE_SORT_COLUMNS, *_PAIR
    )
    is_favorite = F.col("is_favorite") & F.col("status").isNotNull()
    is_visible = null_as_false(F.col("status") == "NORMAL") | is_favorite
    flagged_lookups = with_favorite_flag(lookups, messages, users)
    return join_skewed_summary(
        flagged_lookups, with_pile_counts(stations, piles), "station_id", "left"
    ).select(
        "message_id",
        *_PAIR,
        is_favorite.alias("is_favorite"),
        is_visible.alias("visible"),
        *(
            F.when(is_visible, F.col(name)).alias(name)
            for name in ("pile_count", "available_count")
        ),
    )
