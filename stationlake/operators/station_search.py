"""Nearby station search and station recommendations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.domain import HORIZONS, MESSAGE_SORT_COLUMNS
from stationlake.functions.columns import join_skewed_summary, union_all
from stationlake.functions.geo import is_valid_coordinate
from stationlake.functions.money import total_price
from stationlake.functions.text import trim_whitespace
from stationlake.operators import predictions as forecasts
from stationlake.operators.fleet import with_pile_counts
from stationlake.operators.messages import BODY, filter_by_type, with_fields
from stationlake.operators.neighbours import POINT_COLUMNS, nearest
from stationlake.operators.ranking import top_per_group
from stationlake.sources.scratch import materialize

# Default and maximum result limits. Recommendations are selected from the NEARBY_MAX nearest stations.
NEARBY_DEFAULT, NEARBY_MAX = 20, 50
RECOMMENDED_DEFAULT, RECOMMENDED_MAX = 5, 20

# Scope for searches without a district filter.
_GLOBAL_SCOPE = ""
_RECOMMENDATION_KEY = (*POINT_COLUMNS, "horizon")


def find_nearby_stations(
    messages: DataFrame, stations: DataFrame, piles: DataFrame
) -> DataFrame:
    """Return the nearest open stations for each valid search, filtered by district if one is given."""
    searches = _parse_nearby_searches(messages)
    neighbours = _find_nearest_in_scope(searches, stations)
    details = with_pile_counts(stations, piles).select(
        "station_id",
        "pile_count",
        "available_count",
        total_price().alias("total_price_fen_per_kwh"),
    )
    return (
        searches.join(
            join_skewed_summary(neighbours, details, "station_id"), list(POINT_COLUMNS)
        )
        .where(F.col("position") <= F.col("k"))
        .select(
            *MESSAGE_SORT_COLUMNS,
            "user_id",
            "position",
            "station_id",
            "distance_km",
            *details.columns[1:]
        )
    )


def find_approx_nearby_stations(
    messages: DataFrame, stations: DataFrame, k: int, approx_factor: float
) -> DataFrame:
    """Return the approximate ``k`` nearest open stations for each search.

    The distance at each rank is at most ``approx_factor`` times the distance at that rank in an exact search.
    """
    requests = filter_by_type(
        messages, "STATION_LIST_NEARBY", "PREDICTION_RECOMMENDATION"
    )
    searches = _parse_valid_searches(requests, k=F.lit(k), scope=F.lit(_GLOBAL_SCOPE))
    neighbours = nearest(
        _deduplicate_search_points(searches),
        _get_open_stations(stations, F.lit(_GLOBAL_SCOPE)),
        k,
        slack=approx_factor,
    )
    return searches.join(neighbours, list(POINT_COLUMNS)).select(
        "message_id", "position", "station_id", "distance_km"
    )


def recommended(
    messages: DataFrame, stations: DataFrame, piles: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return the least loaded nearby stations with current and predicted availability for each valid request."""
    limit, horizon = BODY["limit"], BODY["horizon"]
    searches = _parse_valid_searches(
        filter_by_type(messages, "PREDICTION_RECOMMENDATION"),
        k=F.lit(NEARBY_MAX),
        scope=F.lit(_GLOBAL_SCOPE),
        limit=limit.if_absent(
            RECOMMENDED_DEFAULT, limit.whole_number(1, RECOMMENDED_MAX)
        ),
        horizon=horizon.if_absent(
            "1h", F.translate(trim_whitespace(horizon.string()), "H", "h")
        ),
    ).where(F.col("horizon").isin(*HORIZONS))
    neighbours = nearest(
        _deduplicate_search_points(searches),
        _get_open_stations(stations, F.lit(_GLOBAL_SCOPE)),
        NEARBY_MAX,
        decimals=2,
    )
    candidates = neighbours.join(
        searches.select(*_RECOMMENDATION_KEY).distinct(), list(POINT_COLUMNS)
    )
    metric_columns = (
        "distance_km",
        "predicted_load",
        "predicted_available_count",
        "available_count",
    )
    return (
        join_skewed_summary(
            searches,
            _rank_recommendations(candidates, piles, predictions, RECOMMENDED_MAX),
            _RECOMMENDATION_KEY,
        )
        .where(F.col("position") <= F.col("limit"))
        .select("message_id", "position", "station_id", *metric_columns)
    )


def find_nearby_with_recommendations(
    messages: DataFrame, stations: DataFrame, piles: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return nearby stations for each search, with a ``recommended`` flag.

    A search with no results gets the recommendations instead, flagged as ``fallback``. Both result
    sets come from one nearest-neighbour search, and are joined per location rather than per request.
    """
    searches = materialize(_parse_nearby_searches(messages))
    global_searches = searches.withColumns(
        {"scope": F.lit(_GLOBAL_SCOPE), "k": F.lit(NEARBY_MAX)}
    )
    neighbours = materialize(
        _find_nearest_in_scope(union_all(searches, global_searches), stations)
    )
    candidates = neighbours.where(F.col("scope") == _GLOBAL_SCOPE).withColumn(
        "horizon", F.lit("1h")
    )
    location_keys = ["longitude", "latitude"]
    result_columns = ("position", "station_id", "distance_km")
    recommendations = _rank_recommendations(
        candidates, piles, predictions, RECOMMENDED_DEFAULT
    )
    recommendations = materialize(
        recommendations.select(
            *location_keys, *result_columns, F.lit(True).alias("recommended")
        )
    )

    flagged = neighbours.join(
        recommendations.drop("position", "distance_km"),
        [*location_keys, "station_id"],
        "left",
    )
    matched = join_skewed_summary(searches, flagged, POINT_COLUMNS).where(
        F.col("position") <= F.col("k")
    )
    unmatched = searches.join(
        neighbours.where(F.col("position") == 1), list(POINT_COLUMNS), "left_anti"
    )
    results = union_all(
        matched,
        unmatched.join(recommendations, location_keys).withColumn(
            "fallback", F.lit(True)
        ),
    )
    return results.select(
        "message_id", *result_columns, "recommended", "fallback"
    ).fillna(False)


def _parse_nearby_searches(messages: DataFrame) -> DataFrame:
    limit, district = BODY["limit"], BODY["district"]
    return _parse_valid_searches(
        filter_by_type(messages, "STATION_LIST_NEARBY"),
        k=F.when(limit.is_absent_or_null(), NEARBY_DEFAULT).otherwise(
            limit.whole_number(1, NEARBY_MAX)
        ),
        scope=F.when(district.is_absent_or_null(), _GLOBAL_SCOPE).otherwise(
            trim_whitespace(district.string())
        ),
    )


def _find_nearest_in_scope(searches: DataFrame, stations: DataFrame) -> DataFrame:
    scopes = F.array_distinct(
        F.array(F.lit(_GLOBAL_SCOPE), F.coalesce("district", F.lit(_GLOBAL_SCOPE)))
    )
    return nearest(
        _deduplicate_search_points(searches),
        _get_open_stations(stations, F.explode(scopes)),
        NEARBY_MAX,
        decimals=2,
    )


def _rank_recommendations(
    candidates: DataFrame, piles: DataFrame, predictions: DataFrame, limit: int
) -> DataFrame:
    """Return the least loaded candidates with current and predicted availability, per location and horizon."""
    availability = (
        piles.where(F.col("status") == "AVAILABLE")
        .groupBy("station_id")
        .agg(F.count("*").alias("available_count"))
    )
    eligible = (
        forecasts.get_latest_predictions(predictions)
        .where(F.col("predicted_available_count") > 0)
        .join(availability, "station_id")
    )
    order_by = [
        "predicted_load",
        "distance_km",
        F.desc("predicted_available_count"),
        "station_id",
    ]
    return top_per_group(
        candidates.join(eligible, ["station_id", "horizon"]),
        _RECOMMENDATION_KEY,
        order_by,
        limit,
    )


def _parse_valid_searches(requests: DataFrame, **fields: Column) -> DataFrame:
    """Parse the coordinates and extra ``fields``, dropping requests where any of them is invalid."""
    coordinates = {
        "longitude": BODY["longitude"].number(-180, 180),
        "latitude": BODY["latitude"].number(-90, 90),
    }
    parsed = with_fields(
        requests.select(*MESSAGE_SORT_COLUMNS, "user_id", "payload"),
        **coordinates,
        **fields
    )
    return parsed.dropna(subset=[*coordinates, *fields])


def _deduplicate_search_points(searches: DataFrame) -> DataFrame:
    """Keep the largest requested ``k`` per search point, so each point is searched only once."""
    return searches.groupBy(*POINT_COLUMNS).agg(F.max("k").alias("k"))


def _get_open_stations(stations: DataFrame, scope: Column) -> DataFrame:
    is_open = (F.col("status") == "NORMAL") & is_valid_coordinate()
    return stations.where(is_open).select(
        "station_id", "longitude", "latitude", scope.alias("scope")
    )
