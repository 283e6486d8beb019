"""Queries and rankings over the stored forecasts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.domain import HORIZONS
from stationlake.errors import validate_choices, validate_range
from stationlake.functions.columns import null_as_zero
from stationlake.functions.times import timestamp_literal
from stationlake.operators.forecast_documents import HIGH_LOAD
from stationlake.operators.ranking import top_per_group

HORIZON_FILTERS = (*HORIZONS, "all")
DEFAULT_LIMIT, MAX_LIMIT = 20, 100

_FORECAST_COLUMNS = (
    "prediction_time",
    "predicted_load",
    "predicted_available_count",
    "peak_level",
)


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the most recently imported forecast per station and horizon, with a count of ``versions``."""
    forecast = F.struct(
        "prediction_id",
        "batch_id",
        "prediction_time",
        "predicted_load",
        null_as_zero("predicted_available_count").alias("predicted_available_count"),
    )
    return (
        predictions.groupBy("station_id", "horizon")
        .agg(
            F.max_by(forecast, "prediction_id").alias("newest"),
            F.count("*").alias("versions"),
        )
        .select("station_id", "horizon", "newest.*", "versions")
    )


def get_overload_warnings(
    predictions: DataFrame,
    stations: DataFrame,
    now: datetime,
    limit: int,
    horizon_filters: Sequence[str],
) -> DataFrame:
    """Return the highest upcoming loads at or above ``HIGH_LOAD`` for each horizon filter."""
    high_load_predictions = predictions.where(F.col("predicted_load") >= HIGH_LOAD)
    return _rank_upcoming(
        high_load_predictions,
        stations,
        now,
        [F.desc("predicted_load"), "prediction_time"],
        limit,
        horizon_filters,
    )


def rank_by_availability(
    predictions: DataFrame,
    stations: DataFrame,
    now: datetime,
    limit: int,
    horizon_filters: Sequence[str],
) -> DataFrame:
    """Return the upcoming forecasts with the most available piles for each horizon filter."""
    with_availability = predictions.where(F.col("predicted_available_count") > 0)
    return _rank_upcoming(
        with_availability,
        stations,
        now,
        [F.desc("predicted_available_count"), "predicted_load"],
        limit,
        horizon_filters,
    )


def list_predictions(
    predictions: DataFrame,
    stations: DataFrame,
    limit: int,
    horizon_filters: Sequence[str],
) -> DataFrame:
    """Return the earliest ``limit`` forecasts for each known station and horizon filter."""
    ranked = top_per_group(
        _explode_horizon_filters(predictions, limit, horizon_filters),
        ["station_id", "horizon_filter"],
        ["prediction_time", "prediction_id"],
        limit,
    )
    return with_station_name(ranked, stations).select(
        "station_id",
        "horizon_filter",
        "position",
        "station_name",
        "prediction_id",
        "batch_id",
        "horizon",
        *_FORECAST_COLUMNS,
        "model_name",
    )


def with_station_name(predictions: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``station_name``, dropping forecasts for unknown stations."""
    return predictions.join(stations.select("station_id", "station_name"), "station_id")


def _rank_upcoming(
    predictions: DataFrame,
    stations: DataFrame,
    now: datetime,
    order_by: list[Column | str],
    limit: int,
    horizon_filters: Sequence[str],
) -> DataFrame:
    upcoming = with_station_name(
        predictions.where(F.col("prediction_time") >= timestamp_literal(now)), stations
    )
    ranked = top_per_group(
        _explode_horizon_filters(upcoming, limit, horizon_filters),
        ["horizon_filter"],
        [*order_by, "prediction_id"],
        limit,
    )
    return ranked.select(
        "horizon_filter",
        "position",
        "prediction_id",
        "station_id",
        "station_name",
        *_FORECAST_COLUMNS,
    )


def _explode_horizon_filters(
    predictions: DataFrame, limit: int, horizon_filters: Sequence[str]
) -> DataFrame:
    """Explode each forecast into one row per requested filter it matches: its own horizon and ``all``."""
    validate_range("limit", limit, 1, MAX_LIMIT)
    validate_choices("horizon filters", horizon_filters, HORIZON_FILTERS)
    valid_horizon = F.when(F.col("horizon").isin(*HORIZONS), F.col("horizon"))
    exploded = predictions.withColumn(
        "horizon_filter", F.explode(F.array(valid_horizon, F.lit("all")))
    )
    return exploded.where(F.col("horizon_filter").isin(*horizon_filters))
