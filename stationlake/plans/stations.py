"""Jobs for station lists, searches, favorites, station creation and routes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.defaults import SNAPSHOT_AT
from stationlake.functions.times import epoch_hour, hour_start, timestamp_literal
from stationlake.operators import (
    favorites,
    fleet,
    liveness,
    occupancy,
    routes,
    station_search,
)
from stationlake.operators.operation_log import LOG_KEY, LOG_TABLE, build_log_rows
from stationlake.operators.ranking import get_next_id, with_global_row_number
from stationlake.sources.scratch import materialize
from stationlake.sources.tables import read_table, read_tables
from stationlake.sources.warehouse import Warehouse


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's total price, available pile count, online rate and occupancy.

    Reserved piles count as occupied. Pile metrics are zero for stations without piles.
    """
    return fleet.summarize_stations(
        *read_tables(spark, data_dir, "charging_station", "charging_pile")
    )


def pile_lifetime_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each pile's charge count, minutes and energy from completed orders, and publish ``pile_lifetime``.

    The totals are fully recomputed rather than incremented, so they cannot drift and the job is
    idempotent.
    """
    warehouse = Warehouse(spark, output_dir, data_dir)
    tables = map(
        warehouse.read, ("charging_pile", "charging_station", "charging_order")
    )
    return warehouse.publish("pile_lifetime", fleet.compute_lifetime_totals(*tables))


def station_downtime(
    spark: SparkSession,
    data_dir: str,
    log_start: datetime | None = None,
    log_end: datetime | None = None,
) -> DataFrame:
    """Compute fault and offline pile minutes per station and hour from the gateway log.

    Piles start in their stored status and transition on device fault, timeout and hello events. Hours without
    downtime are omitted. ``uptime`` is the fraction of pile time that was not downtime. The log bounds default
    to the first frame's timestamp rounded down to the hour and the last frame's timestamp rounded up.
    """
    frames, piles = read_tables(spark, data_dir, "device_frame", "charging_pile")
    micros = F.unix_micros("logged_at")
    hour_bounds = frames.agg(
        epoch_hour(F.min(micros)), epoch_hour(F.max(micros) - 1) + 1
    ).first()
    start, end = (
        (
            timestamp_literal(override)
            if override
            else hour_start(F.lit(hour or 0).cast("long"))
        )
        for override, hour in zip((log_start, log_end), hour_bounds, strict=True)
    )
    signals = materialize(liveness.extract_liveness_signals(frames, with_events=True))
    events = liveness.build_device_events(
        liveness.merge_heartbeat_sessions(signals), signals.dropna(subset="action"), end
    )
    transitions = materialize(liveness.transitions(materialize(events), piles))
    return occupancy.downtime(
        liveness.build_status_periods(transitions, piles, start, end), piles
    )


def station_downtime_history(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Compute the ``station_downtime`` metrics from the audit log, for weeks whose frames were not retained.

    A pile's status comes from its latest log row; the row stored later wins ties. Rows with an unknown status,
    an unknown pile or a timestamp at or after ``now`` are ignored. A pile counts as up before its first row.
    """
    history, piles = read_tables(
        spark, data_dir, "pile_status_history", "charging_pile"
    )
    return occupancy.downtime(
        liveness.build_status_periods_from_log(history, timestamp_literal(now)), piles
    )


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest open stations, with prices and pile availability, for every logged nearby search.

    A search may specify a district and a result limit. Distances are rounded to 10 m, ties are broken by
    lowest station id, and there is no maximum radius. Searches with an invalid field are skipped.
    """
    tables = read_tables(
        spark, data_dir, "api_message", "charging_station", "charging_pile"
    )
    return station_search.find_nearby_stations(*tables).drop("received_at", "user_id")


def nearest_stations_with_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nearby search results as shown in the app, flagging the user's favorites as of each search."""
    table_names = ("api_message", "charging_station", "charging_pile", "app_user")
    messages, stations, piles, users = read_tables(spark, data_dir, *table_names)
    search_results = materialize(
        station_search.find_nearby_stations(messages, stations, piles)
    )
    return favorites.with_favorite_flag(search_results, messages, users).drop(
        "received_at"
    )


def approx_nearest_stations(
    spark: SparkSession, data_dir: str, count: int = 5, slack: float = 1.1
) -> DataFrame:
    """Find the approximate nearest open stations for each search location, at lower cost than the exact search.

    The k-th result is at most ``slack`` times as far away as the true k-th nearest station. The
    returned distances are exact.
    """
    return station_search.find_approx_nearby_stations(
        *read_tables(spark, data_dir, "api_message", "charging_station"), count, slack
    )


def recommend_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least loaded of the 50 nearest stations for each recommendation request.

    A station qualifies if it has an available pile now and its latest forecast for the requested horizon
    also predicts one. Results are ranked by ascending predicted load, then distance.
    """
    tables = read_tables(
        spark,
        data_dir,
        "api_message",
        "charging_station",
        "charging_pile",
        "prediction",
    )
    return station_search.recommended(*tables)


def flag_recommended_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nearby search results as shown in the app, flagging the stations that are also recommended.

    Recommendations are the top five for the next hour at the same location, regardless of the search's
    district and limit. A search with no results returns them instead, flagged as ``fallback``.
    """
    tables = read_tables(
        spark,
        data_dir,
        "api_message",
        "charging_station",
        "charging_pile",
        "prediction",
    )
    return station_search.find_nearby_with_recommendations(*tables)


def favorite_station_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive each user's favorite stations from toggle events, and list them newest first with pile availability.

    The user-station pairs are published as ``favorite``. Toggles by unknown or frozen users, or for unknown
    stations, are written to ``refused_toggle``.
    """
    warehouse = Warehouse(spark, output_dir, data_dir)
    stations = warehouse.read("charging_station")
    toggles = favorites.validate_toggles(
        warehouse.read("api_message"), warehouse.read("app_user"), stations
    )
    with warehouse.transaction() as txn:
        txn.replace("favorite", favorites.get_current_favorites(toggles))
        txn.replace("refused_toggle", toggles.dropna(subset="refusal"))
    return favorites.build_favorite_lists(
        warehouse.read("favorite"), stations, warehouse.read("charging_pile")
    )


def station_detail_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station's visibility and pile counts for each station detail request.

    Open stations are visible to everyone. A closed station is visible only to users who had it as a
    favorite at request time.
    """
    tables = read_tables(
        spark, data_dir, "api_message", "app_user", "charging_station", "charging_pile"
    )
    return favorites.check_detail_visibility(*tables)


def create_stations_with_piles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert a station, its piles and an audit row for each valid request, and return the new piles.

    Every request is recorded in ``station_request``, with any rejection reason in ``refusal``. Subsequent
    runs process only requests that have not been recorded yet.
    """
    warehouse = Warehouse(spark, output_dir, data_dir)
    messages = warehouse.unanswered("station_request")
    with warehouse.transaction() as txn:
        txn.append(
            "station_request",
            fleet.validate_station_requests(
                messages, warehouse.read("charging_station")
            ),
        )
        first_id = get_next_id(warehouse.read("charging_pile"), "pile_id")
        valid_requests = txn.written("station_request").where(F.col("refusal").isNull())
        txn.append("charging_station", fleet.build_station_rows(valid_requests))
        txn.insert_new(
            LOG_TABLE,
            build_log_rows(valid_requests, "STATION_CREATE", "STATION"),
            LOG_KEY,
        )
        piles = with_global_row_number(
            fleet.build_pile_rows(valid_requests),
            ["station_id", "pile_no"],
            "pile_id",
            first_id,
        )
        txn.append("charging_pile", piles.drop("station_name", "price_fen_per_kwh"))
    return piles.drop("pile_id")


def decode_route_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode map service responses into the latitude and longitude of each route point.

    Points are delta-encoded, so one invalid value corrupts all subsequent points. A malformed route is
    therefore rejected entirely and published to ``refused_route`` with the reason.
    """
    decoded_points = materialize(
        routes.decoded(read_table(spark, data_dir, "api_message"))
    )
    Warehouse(spark, output_dir).publish(
        "refused_route", decoded_points.select("message_id", "refusal").dropna()
    )
    return decoded_points.where(F.col("refusal").isNull()).drop("refusal")
