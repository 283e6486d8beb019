"""Listings and accuracy metrics for stored forecasts in DuckDB SQL."""

from stationlake.plans.shared_sql import HISTORY_CTES, NOW

_LISTED_PREDICTIONS = """(
    SELECT * FROM (
        SELECT p.*, station_name, unnest(['1h', '6h', '24h', 'all']) AS horizon_filter
        FROM prediction p JOIN charging_station USING (station_id)
    ) WHERE horizon_filter IN (horizon, 'all')
)"""


def _top_twenty_sql(condition: str, order_by: str) -> str:
    return f"""
SELECT horizon_filter,
    (row_number() OVER (PARTITION BY horizon_filter ORDER BY {order_by}, prediction_id))::INT AS position,
    prediction_id, station_id, station_name, prediction_time, predicted_load, predicted_available_count, peak_level
FROM {_LISTED_PREDICTIONS} WHERE prediction_time >= {NOW} AND {condition} QUALIFY position <= 20
"""


OVERLOAD_WARNINGS_SQL = _top_twenty_sql(
    "predicted_load >= 0.7", "predicted_load DESC, prediction_time"
)

AVAILABLE_FIRST_STATIONS_SQL = _top_twenty_sql(
    "predicted_available_count > 0", "predicted_available_count DESC, predicted_load"
)

PREDICTION_LISTING_SQL = f"""
SELECT station_id, horizon_filter, (row_number() OVER w)::INT AS position, station_name, prediction_id, batch_id,
    horizon, prediction_time, predicted_load, predicted_available_count, peak_level, model_name
FROM {_LISTED_PREDICTIONS} WINDOW w AS (PARTITION BY station_id, horizon_filter ORDER BY prediction_time, prediction_id)
QUALIFY position <= 20
"""

LATEST_PREDICTIONS_SQL = """
SELECT station_id, horizon, prediction_id, batch_id, prediction_time, predicted_load,
    coalesce(predicted_available_count, 0) AS predicted_available_count, count(*) OVER w AS versions
FROM prediction WINDOW w AS (PARTITION BY station_id, horizon) QUALIFY prediction_id = max(prediction_id) OVER w
"""

STORED_FORECAST_SKILL_SQL = f"""
WITH {HISTORY_CTES}, covered AS (
    SELECT *, rtrim(horizon, 'h')::INT AS hours, prediction_time - to_hours(unnest(range(hours))) AS covered_hour
    FROM prediction WHERE horizon IN ('1h', '6h', '24h') AND predicted_load BETWEEN 0 AND 1
), scored AS (
    SELECT horizon, unnest([c.station_id::VARCHAR, 'overall']) AS scope,
        predicted_load - avg(actual.load_now) AS miss, avg(seasonal.load_now) - avg(actual.load_now) AS seasonal_miss
    FROM covered c
    JOIN lagged actual ON actual.station_id = c.station_id AND actual.hour_start = covered_hour
    JOIN lagged seasonal ON seasonal.station_id = c.station_id AND seasonal.hour_start = covered_hour - to_hours(168)
    GROUP BY prediction_id, c.station_id, horizon, hours, predicted_load HAVING count(*) = hours
)
SELECT horizon, scope, count(*) AS scored, avg(abs(miss)) AS mae, sqrt(avg(miss ^ 2)) AS rmse,
    avg(abs(seasonal_miss)) AS seasonal_mae, sqrt(avg(seasonal_miss ^ 2)) AS seasonal_rmse,
    CASE WHEN seasonal_mae < 1e-9 THEN 0 ELSE 1 - mae / seasonal_mae END AS mae_skill
FROM scored GROUP BY horizon, scope
"""
