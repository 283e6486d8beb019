"""DuckDB reference queries for the expected output of the load streams once all rows have arrived."""

from stationlake.plans.shared_sql import HOURLY_METRICS, SESSION_CTES

STREAM_HOURLY_LOAD_SQL = f"WITH {SESSION_CTES} SELECT {HOURLY_METRICS} FROM overlap GROUP BY station_id, source_port_count, h"

STREAM_SEASONAL_FORECAST_SQL = """
WITH loads AS (
    SELECT station_id, hour_start, max(station_load) AS station_load FROM load_history
    WHERE station_load BETWEEN 0 AND 1 AND epoch_us(hour_start) % 3600000000 = 0 GROUP BY ALL
), origins AS (
    SELECT station_id, unnest([1, 6, 24]) AS horizon_hours, max(hour_start) AS origin_time,
        arg_max(station_load, hour_start) AS load_now
    FROM loads GROUP BY station_id
)
SELECT o.station_id, horizon_hours, origin_time, origin_time + to_hours(horizon_hours) AS prediction_time, load_now,
    count(hour_start) AS hours_found, CASE WHEN hours_found = horizon_hours THEN avg(station_load) END AS predicted_load
FROM origins o LEFT JOIN loads l ON l.station_id = o.station_id
    AND hour_start BETWEEN origin_time - to_hours(167) AND origin_time - to_hours(168 - horizon_hours)
GROUP BY o.station_id, horizon_hours, origin_time, load_now
"""
