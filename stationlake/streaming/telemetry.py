"""Streaming jobs for device telemetry: frame ingestion, live state and power metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.defaults import GATEWAY_LOG_END
from stationlake.domain import FRAME_SORT_COLUMNS
from stationlake.functions.columns import union_all, filter_by_key_range
from stationlake.functions.times import floor_timestamp, timestamp_literal
from stationlake.operators import devices
from stationlake.sources.warehouse import Transaction
from stationlake.streaming.runner import (
    DRAIN,
    StreamJob,
    StreamOptions,
    filter_unseen_frames,
)

_CONNECTION_KEY = list(devices.CONNECTION_KEY)
_RAW_FRAME_COLUMNS = (*FRAME_SORT_COLUMNS, *_CONNECTION_KEY, "line")
_STATION_MINUTE_KEY = ["station_id", "minute_start"]


def stream_device_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamOptions = DRAIN,
) -> DataFrame:
    """Validate incoming frames against the device protocol and return each frame's verdict.

    Valid frames are stored with typed fields in ``accepted_frame``, invalid ones with their raw line
    in ``rejected_frame``, and each pile's latest heartbeat in ``pile_heartbeat``. Frames rejected
    because their connection's handshake arrived late are moved to ``accepted_frame`` once it arrives.
    """
    job = StreamJob(spark, "device_ingest", data_dir, output_dir, stream)
    warehouse = job.warehouse
    piles = job.warehouse.read("charging_pile")
    is_accepted = F.col("verdict") == "accepted"

    def publish(frames: DataFrame, txn: Transaction) -> None:
        stored_accepted, stored_rejected = map(
            warehouse.read_if_published, ("accepted_frame", "rejected_frame")
        )
        handshakes = devices.get_first_handshakes(frames, piles)
        pending = filter_unseen_frames(
            frames.distinct(), stored_accepted, stored_rejected, bounded_by=frames
        )
        retryable = None
        if stored_rejected is not None:
            handshakes = job.settle(handshakes)
            retryable = job.settle(_get_retryable_frames(handshakes, stored_rejected))
            pending = union_all(pending, retryable)

        handshakes = _upsert_handshakes(job, txn, handshakes)
        if stored_rejected is not None:
            handshakes = job.settle(
                _filter_by_connections(
                    handshakes, job.settle(frames.select(*_CONNECTION_KEY).distinct())
                )
            )
        validated = devices.validate_frames(pending, piles, handshakes)
        validated = validated.withColumn("line", F.when(~is_accepted, F.col("line")))
        rejected = txn.append_where(
            "accepted_frame", validated, is_accepted, without=["line", "verdict"]
        )
        recovered = (
            None
            if retryable is None
            else retryable.join(rejected, "frame_id", "left_anti")
        )
        txn.upsert(
            "rejected_frame",
            rejected.select(*_RAW_FRAME_COLUMNS, "verdict"),
            ["frame_id"],
            deleted=recovered,
        )
        _upsert_last_heartbeats(job, txn, txn.written("accepted_frame"))

    job.run("device_frame", publish)
    accepted = warehouse.read("accepted_frame").withColumn("verdict", F.lit("accepted"))
    return union_all(accepted, warehouse.read("rejected_frame")).select(
        "frame_id", "pile_id", "logged_at", "verdict", "frame_type", "power_kw"
    )


def stream_pile_live_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamOptions = DRAIN,
    now: datetime = GATEWAY_LOG_END,
) -> DataFrame:
    """Upsert each pile's latest heartbeat, readings and fault into ``pile_live_state``; return the state at ``now``.

    The online flag is computed at read time, so it expires without requiring a write.
    """
    job = StreamJob(spark, "pile_live_state", data_dir, output_dir, stream)

    def publish(updates: DataFrame, txn: Transaction) -> None:
        txn.upsert("pile_live_state", updates, ["pile_id"])

    job.run("device_frame", publish, devices.latest_signals)
    return devices.compute_live_state(
        *map(job.warehouse.read, ("charging_pile", "pile_live_state")),
        timestamp_literal(now)
    )


def stream_station_power(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamOptions = DRAIN,
) -> DataFrame:
    """Upsert each station's measured power and maximum temperature per minute into ``station_power``.

    Readings are pre-aggregated by pile and minute, so piles are weighted equally regardless of
    reporting frequency and a late reading updates just one small row.
    """
    job = StreamJob(spark, "station_power", data_dir, output_dir, stream)
    warehouse = job.warehouse
    piles = warehouse.read("charging_pile").select(
        "pile_id", "station_id", F.col("power_kw").alias("rated_power_kw")
    )
    pile_minute_key = ["pile_id", "minute_start"]

    def publish(frames: DataFrame, txn: Transaction) -> None:
        valid_frames = devices.parse_valid_frames(frames, devices.TELEMETRY).where(
            devices.has_readings()
        )
        minute = floor_timestamp("logged_at", 60).alias("minute_start")
        readings = job.settle(
            valid_frames.select(
                "frame_id", "pile_id", minute, "power_kw", "temperature_c"
            ).distinct()
        )
        readings = filter_unseen_frames(
            readings, warehouse.read_if_published("counted_reading")
        )
        txn.append("counted_reading", readings.select("frame_id"))

        pile_totals = (
            readings.join(piles, "pile_id")
            .withColumn("readings", F.lit(1))
            .drop("frame_id")
        )
        pile_totals = job.with_stored(pile_totals, "pile_power", _STATION_MINUTE_KEY)
        pile_totals = job.settle(
            pile_totals.groupBy(*piles.columns, "minute_start").agg(
                F.sum("readings").alias("readings"),
                F.sum("power_kw").alias("power_kw"),
                F.max("temperature_c").alias("temperature_c"),
            )
        )
        station_totals = pile_totals.groupBy(*_STATION_MINUTE_KEY).agg(
            F.sum("readings").alias("readings"),
            F.count("*").alias("piles_reporting"),
            F.sum(F.col("power_kw") / F.col("readings")).alias("power_kw"),
            F.sum("rated_power_kw").alias("rated_power_kw"),
            F.max("temperature_c").alias("max_temperature_c"),
        )
        txn.upsert("pile_power", pile_totals, pile_minute_key)
        txn.upsert("station_power", station_totals, _STATION_MINUTE_KEY)

    job.run("device_frame", publish)
    return warehouse.read("station_power")


def _get_retryable_frames(handshakes: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the raw frames rejected as ``no_hello`` whose connection now has a handshake."""
    no_hello_frames = rejected.where(F.col("verdict") == "no_hello").select(
        *_RAW_FRAME_COLUMNS
    )
    return no_hello_frames.join(handshakes, _CONNECTION_KEY, "left_semi")


def _upsert_handshakes(
    job: StreamJob, txn: Transaction, handshakes: DataFrame
) -> DataFrame:
    """Upsert each connection's earliest handshake and return the full handshake table."""
    per_connection = job.with_stored(handshakes, "greeting", _CONNECTION_KEY).groupBy(
        *_CONNECTION_KEY
    )
    txn.upsert(
        "greeting",
        per_connection.agg(F.min("greeted").alias("greeted")),
        _CONNECTION_KEY,
    )
    return txn.read("greeting")


def _filter_by_connections(handshakes: DataFrame, connections: DataFrame) -> DataFrame:
    return filter_by_key_range(handshakes, connections, _CONNECTION_KEY).join(
        connections, _CONNECTION_KEY, "left_semi"
    )


def _upsert_last_heartbeats(
    job: StreamJob, txn: Transaction, accepted: DataFrame
) -> None:
    heartbeats = accepted.where(
        devices.is_frame_type(*devices.HEARTBEAT_FRAME_TYPES)
    ).select("pile_id", F.col("logged_at").alias("last_beat_at"))
    per_pile = job.with_stored(heartbeats, "pile_heartbeat", ["pile_id"]).groupBy(
        "pile_id"
    )
    txn.upsert(
        "pile_heartbeat",
        per_pile.agg(F.max("last_beat_at").alias("last_beat_at")),
        ["pile_id"],
    )
