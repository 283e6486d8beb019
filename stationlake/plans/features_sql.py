"""Load history validation and forecast features in DuckDB SQL."""

from stationlake.plans.shared_sql import HISTORY_CTES

_LAG_COLUMNS = (
    "load_now, load_24h_ago, load_168h_ago, mean_24, std_24, mean_168, std_168"
)
_FEATURE_COLUMNS = f"{_LAG_COLUMNS}, starts_now, energy_now, hour_sin, hour_cos, dow_sin, dow_cos, month_sin, month_cos"

VALIDATE_LOAD_HISTORY_SQL = """
SELECT station_id, count(*) AS row_count, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
    count(*) FILTER (station_load IS NULL OR isnan(station_load) OR station_load NOT BETWEEN 0 AND 1) AS bad_loads,
    count(*) FILTER (session_starts IS NULL OR energy_kwh IS NULL OR isnan(energy_kwh)
        OR session_starts < 0 OR energy_kwh < 0) AS bad_amounts,
    count(*) FILTER (total_pile_count IS NULL OR total_pile_count <= 0) AS bad_capacities,
    count(DISTINCT total_pile_count) AS capacities, count(*) - count(DISTINCT hour_start) AS repeated_hours,
    count(*) FILTER (step NOT IN (0, 3600)) AS broken_steps,
    capacities = 1 AND bad_loads + bad_amounts + bad_capacities + repeated_hours + broken_steps = 0 AS sound
FROM (
    SELECT *, epoch(hour_start) - epoch(lag(hour_start) OVER (PARTITION BY station_id ORDER BY hour_start)) AS step
    FROM load_history
) GROUP BY station_id
"""

_COVERAGE = """
SELECT s.station_id, project_pile_count,
    (SELECT count(DISTINCT hour_start) FROM load_history h WHERE h.station_id = s.station_id) AS history_hours,
    (SELECT count(*) FROM charging_pile p WHERE p.station_id = s.station_id) AS pile_count
FROM (SELECT station_id FROM station_mapping UNION SELECT station_id FROM load_history) s
LEFT JOIN station_mapping USING (station_id)
"""
STATION_COVERAGE_CHECK_SQL = f"""
SELECT *, CASE
    WHEN station_id NOT IN (SELECT station_id FROM charging_station) THEN 'unknown_station'
    WHEN project_pile_count IS NULL THEN 'not_mapped'
    WHEN history_hours = 0 THEN 'no_history' WHEN history_hours < 168 THEN 'short_history'
    WHEN project_pile_count > pile_count THEN 'piles_overstated'
    WHEN project_pile_count < pile_count THEN 'piles_understated' ELSE 'ok' END AS finding
FROM ({_COVERAGE})
"""

FORECAST_LAG_FEATURES_SQL = (
    f"WITH {HISTORY_CTES} SELECT station_id, hour_start, {_LAG_COLUMNS} FROM lagged"
)

FORECAST_CALENDAR_FEATURES_SQL = """
SELECT *, origin_time + to_hours(horizon_hours) AS target_time,
    hour(timezone('America/New_York', target_time))::INT AS local_hour,
    isodow(timezone('America/New_York', target_time))::INT - 1 AS local_weekday,
    month(timezone('America/New_York', target_time))::INT AS local_month,
    sin(2 * pi() * local_hour / 24) AS hour_sin, cos(2 * pi() * local_hour / 24) AS hour_cos,
    sin(2 * pi() * local_weekday / 7) AS dow_sin, cos(2 * pi() * local_weekday / 7) AS dow_cos,
    sin(2 * pi() * (local_month - 1) / 12) AS month_sin, cos(2 * pi() * (local_month - 1) / 12) AS month_cos
FROM (SELECT DISTINCT station_id, hour_start AS origin_time, unnest([1, 6, 24]) AS horizon_hours FROM load_history)
"""

FORECAST_TRAINING_SET_SQL = f"""
WITH {HISTORY_CTES}
SELECT station_id, horizon_hours, origin_time, dense_rank() OVER (ORDER BY station_id) - 1 AS station_index,
    {_FEATURE_COLUMNS}, target, seasonal_prediction, split
FROM examples
"""

FORECAST_INFERENCE_ROWS_SQL = f"""
WITH {HISTORY_CTES}
SELECT station_id, horizon_hours, origin_time, target_time, total_pile_count AS capacity,
    {_FEATURE_COLUMNS}, seasonal_prediction
FROM origins WHERE n >= 168 AND i = n - 1
"""

SEASONAL_BASELINE_REPORT_SQL = f"""
WITH {HISTORY_CTES}
SELECT horizon_hours, split, scope, count(*) AS examples,
    min(origin_time) AS first_origin, max(origin_time) AS last_origin,
    avg(abs(target - seasonal_prediction)) AS mae, sqrt(avg((target - seasonal_prediction) ^ 2)) AS rmse
FROM (SELECT *, unnest([station_id::VARCHAR, 'overall']) AS scope FROM examples) GROUP BY ALL
"""
