"""Seasonal fallback forecast in DuckDB SQL. Trained models are tested on holdout accuracy instead."""

from stationlake.plans.shared_sql import HISTORY_CTES

SEASONAL_FORECAST_BATCH_SQL = f"""
WITH {HISTORY_CTES}
SELECT station_id, horizon_hours || 'h' AS horizon,
    strftime(timezone('Asia/Shanghai', target_time), '%Y-%m-%dT%H:%M:%S+08:00') AS prediction_time,
    seasonal_prediction AS predicted_load,
    round_even(round(project_pile_count * (1 - predicted_load), 9), 0)::INT AS predicted_available_count,
    CASE WHEN round(predicted_load, 9) >= 0.7 THEN 'HIGH' WHEN round(predicted_load, 9) >= 0.4 THEN 'MEDIUM'
        ELSE 'LOW' END AS peak_level,
    'seasonal-' || horizon || '-v1' AS model_name
FROM origins JOIN station_mapping USING (station_id) WHERE n >= 168 AND i = n - 1
"""
