"""Hourly load jobs in DuckDB SQL."""

from stationlake.plans.shared_sql import HOURLY_METRICS, NOW, SESSION_CTES

# Aggregate ``intervals`` (station_id, s, e, energy_kwh; times in microseconds) into a gap-filled ``hours`` CTE.
_HOURLY_CTES = """
spine AS (
    SELECT station_id, unnest(generate_series(min(s) // 3600000000, (max(e) - 1) // 3600000000)) * 3600000000 AS h
    FROM intervals GROUP BY station_id
), pieces AS (
    SELECT spine.station_id, h, s, e, energy_kwh, greatest(s, h) AS begins, least(e, h + 3600000000) AS ends
    FROM spine JOIN intervals i ON i.station_id = spine.station_id AND s < h + 3600000000 AND e > h
), peaks AS (
    SELECT station_id, h, max(active) AS peak FROM (
        SELECT station_id, h, count(*) AS active
        FROM (SELECT DISTINCT station_id, h, begins AS t FROM pieces) JOIN pieces USING (station_id, h)
        WHERE begins <= t AND t < ends GROUP BY station_id, h, t
    ) GROUP BY ALL
), hours AS (
    SELECT station_id, to_timestamp(h // 1000000) AS hour_start, count(*) FILTER (s >= h) AS session_starts,
        coalesce(sum(ends - begins) / 60000000, 0) AS minutes,
        coalesce(sum(energy_kwh * (ends - begins) / (e - s)), 0) AS energy_kwh,
        coalesce(max(peak), 0) AS peak_occupied_count
    FROM spine LEFT JOIN pieces USING (station_id, h) LEFT JOIN peaks USING (station_id, h) GROUP BY station_id, h
)"""

PREPARE_HOURLY_LOAD_SQL = f"""
WITH {SESSION_CTES}, intervals AS (
    SELECT station_id, s * 1000000 AS s, e * 1000000 AS e, energy_kwh FROM accepted
), {_HOURLY_CTES}
SELECT station_id, hour_start, source_port_count, session_starts, minutes AS charging_minutes, energy_kwh,
    minutes / 60 AS average_occupied_count, peak_occupied_count,
    greatest(0, source_port_count - minutes / 60) AS average_available_count,
    least(1, minutes / 60 / source_port_count) AS station_load, minutes > 60 * source_port_count AS over_capacity
FROM hours JOIN station_mapping USING (station_id)
"""

BUSINESS_HOURLY_METRICS_SQL = f"""
WITH intervals AS (
    SELECT station_id, epoch_us(start_at) AS s, greatest(energy_kwh, 0) AS energy_kwh,
        epoch_us(CASE WHEN status = 'CHARGING' AND end_at IS NULL THEN {NOW} ELSE end_at END) AS e
    FROM charging_order WHERE s < e
), {_HOURLY_CTES}
SELECT station_id, hour_start, 'BUSINESS' AS source_type, total_pile_count, session_starts,
    minutes AS charging_pile_minutes, energy_kwh, peak_occupied_count,
    least(1, minutes / 60 / total_pile_count) AS station_load
FROM hours JOIN (SELECT station_id, count(*) AS total_pile_count FROM charging_pile GROUP BY ALL) USING (station_id)
"""

IMPORT_SESSION_BATCH_SQL = f"""
WITH {SESSION_CTES}
SELECT row_id, 'SESSIONS-V1' AS batch_no, row_number() OVER (ORDER BY row_id) AS session_index,
    sha256(concat_ws('|', session_index, station_id, strftime(start_at, '%Y-%m-%dT%H:%M:%S+00:00'), duration_seconds,
        rtrim(rtrim(printf('%.11e', energy_kwh)::DECIMAL(38, 20)::VARCHAR, '0'), '.'))) AS source_session_key,
    station_id, coalesce(label, '') AS source_station_name, start_at, to_timestamp(e) AS end_at,
    duration_seconds, energy_kwh
FROM accepted
"""

MERGE_SESSION_DELIVERIES_SQL = f"""
WITH {SESSION_CTES}
SELECT {HOURLY_METRICS}, min(delivery_no) AS first_delivery_no, max(delivery_no) AS last_delivery_no
FROM overlap o WHERE NOT EXISTS (
    SELECT 1 FROM accepted a WHERE a.delivery_no < o.delivery_no
    AND a.station_id = o.station_id AND a.s = o.s AND a.e = o.e AND a.energy_kwh = o.energy_kwh
) GROUP BY station_id, source_port_count, h
"""

EXPORT_LOAD_HISTORY_SQL = """
SELECT batch_no, row_number() OVER (PARTITION BY batch_no ORDER BY station_id, hour_start,
        total_pile_count NULLS FIRST, session_starts NULLS FIRST, energy_kwh NULLS FIRST, station_load NULLS FIRST
    ) AS line_no,
    strftime(hour_start, '%Y-%m-%d %H:%M:%SZ') AS hour_text,
    station_id, total_pile_count, session_starts, energy_kwh, station_load
FROM load_history SEMI JOIN charging_station USING (station_id)
"""
