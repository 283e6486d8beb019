"""Streaming jobs that update hourly load and the seasonal forecast as sessions and metrics arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.defaults import SESSIONS_FROM
from stationlake.domain import HORIZON_HOURS
from stationlake.functions.columns import join_skewed_summary, union_all
from stationlake.functions.times import HOUR_MICROS, epoch_hour, hour_start, add_seconds
from stationlake.operators import occupancy, sessions
from stationlake.operators.history import WEEK_HOURS
from stationlake.operators.occupancy import STATION_HOUR
from stationlake.sources.session_files import read_mapping
from stationlake.sources.tables import table_path
from stationlake.sources.warehouse import Transaction
from stationlake.streaming.runner import DRAIN, StreamJob, StreamOptions


def stream_hourly_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamOptions = DRAIN,
    from_date: date = SESSIONS_FROM,
) -> DataFrame:
    """Upsert the hourly aggregates affected by incoming sessions into ``live_hourly_load``.

    Rejected records are counted by reason in ``rejected_session_count``, and also by address in
    ``rejected_session_group``. State is keyed by address and mapped to stations after aggregation,
    because Spark does not apply skew join optimization in a stateful stream.
    """
    job = StreamJob(spark, "hourly_load", data_dir, output_dir, stream)
    mapping = read_mapping(spark, table_path(data_dir, "station_mapping")).stations
    is_accepted = F.col("verdict") == "accepted"
    group_cols = ["source_key", "hour_start", "well_formed"]

    def aggregate_sessions(raw_sessions: DataFrame) -> DataFrame:
        # Treat rejected records as one-second sessions at the Unix epoch, so the same aggregation counts them too.
        start_at = F.when(is_accepted, F.col("start_at")).otherwise(
            F.timestamp_seconds(F.lit(0))
        )
        end_at = add_seconds(
            start_at, F.when(is_accepted, F.col("duration_seconds")).otherwise(1)
        )
        parsed = sessions.parse(raw_sessions, from_date).withColumns(
            {"start_at": start_at, "end_at": end_at}
        )
        return (
            occupancy.hour_shares(parsed)
            .groupBy(*group_cols, "verdict")
            .agg(*occupancy.hourly_sums())
        )

    def process_batch(updates: DataFrame, changes: Transaction) -> None:
        updates = sessions.with_station(
            job.settle(updates).withColumn("if_mapped", F.col("verdict")), mapping
        )
        hourly_load = occupancy.with_port_load(updates.where(is_accepted), mapping)
        metric_cols = (
            "session_starts",
            "charging_minutes",
            "energy_kwh",
            "station_load",
        )
        changes.upsert(
            "live_hourly_load",
            hourly_load.select(*STATION_HOUR, *metric_cols),
            STATION_HOUR,
        )

        key = [*group_cols, "if_mapped"]
        rejected = updates.where(~is_accepted).select(
            *key, "verdict", F.col("session_starts").alias("lines")
        )
        changes.upsert("rejected_session_group", rejected, key)
        by_reason = changes.read("rejected_session_group").groupBy("verdict")
        changes.replace(
            "rejected_session_count", by_reason.agg(F.sum("lines").alias("lines"))
        )

    job.run("raw_session", process_batch, aggregate_sessions)
    return job.warehouse.read("live_hourly_load")


def stream_seasonal_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamOptions = DRAIN,
) -> DataFrame:
    """Upsert each station's weekly seasonal naive forecast into ``live_forecast`` as hourly metrics arrive.

    A station's latest hour never decreases, so data more than a week older cannot affect future
    forecasts. The trailing week, stored in ``recent_load``, is the job's only state.
    """
    job = StreamJob(spark, "seasonal_forecast", data_dir, output_dir, stream)

    def process_batch(metrics: DataFrame, changes: Transaction) -> None:
        recent_loads = job.settle(
            _get_latest_week_loads(
                metrics, job.warehouse.read_if_published("recent_load")
            )
        )
        changes.upsert("recent_load", recent_loads, ["station_id"])
        changes.upsert(
            "live_forecast",
            _build_seasonal_forecasts(recent_loads),
            ["station_id", "horizon_hours"],
        )

    job.run("load_history", process_batch)
    return job.warehouse.read("live_forecast")


def _get_latest_week_loads(metrics: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Return the latest hour and the trailing week of hourly loads for each station with a valid new row."""
    micros = F.unix_micros("hour_start")
    valid_metrics = metrics.where(
        F.col("station_load").between(0, 1) & (micros % HOUR_MICROS == 0)
    )
    loads = valid_metrics.select(
        "station_id",
        epoch_hour(micros).alias("hour"),
        F.col("station_load").alias("load"),
    )
    if existing is not None:
        affected_stations = existing.join(
            loads.select("station_id").distinct(), "station_id"
        )
        loads = union_all(
            loads, affected_stations.select("station_id", F.inline("week"))
        )
    return (
        join_skewed_summary(
            loads,
            loads.groupBy("station_id").agg(F.max("hour").alias("origin")),
            "station_id",
        )
        .where(F.col("hour") > F.col("origin") - WEEK_HOURS)
        .groupBy("station_id", "hour")
        .agg(F.max("load").alias("load"))
        .groupBy("station_id")
        .agg(
            F.max("hour").alias("origin"),
            F.sort_array(F.collect_list(F.struct("hour", "load"))).alias("week"),
        )
    )


def _build_seasonal_forecasts(recent_loads: DataFrame) -> DataFrame:
    origin = F.col("origin")
    horizon = F.col("horizon_hours")
    last_week_loads = F.filter(
        "week", lambda entry: entry["hour"] <= origin - WEEK_HOURS + horizon
    )["load"]
    load_count = F.array_size("loads")
    load_sum = F.aggregate("loads", F.lit(0.0), lambda acc, load: acc + load)
    return (
        recent_loads.withColumn("horizon_hours", F.explode(F.lit(list(HORIZON_HOURS))))
        .withColumn("loads", last_week_loads)
        .select(
            "station_id",
            horizon,
            hour_start(origin).alias("origin_time"),
            hour_start(origin + horizon).alias("prediction_time"),
            F.element_at("week", -1)["load"].alias("load_now"),
            load_count.cast("long").alias("hours_found"),
            F.when(load_count == horizon, load_sum / horizon).alias("predicted_load"),
        )
    )
