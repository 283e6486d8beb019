"""DuckDB reference queries for the charging session reports."""

from stationlake.plans.shared_sql import SESSION_CTES

CLASSIFY_SESSIONS_SQL = f"""
WITH {SESSION_CTES}
SELECT row_id, source_key, station_id, start_at, duration_seconds, energy_kwh, verdict FROM classified
"""

SESSION_QUALITY_REPORT_SQL = f"""
WITH {SESSION_CTES}, scoped AS (
    SELECT *, unnest([delivery_no::VARCHAR, 'overall']) AS scope FROM classified
), spans AS (
    SELECT scope, min(s // 3600) AS first_h, max((e - 1) // 3600) AS last_h
    FROM scoped WHERE verdict = 'accepted' GROUP BY scope, station_id
), counts AS (
    SELECT coalesce(delivery_no::VARCHAR, 'overall') AS scope, count(*) AS source_rows,
        count(*) FILTER (verdict = 'invalid') AS invalid_rows,
        count(*) FILTER (verdict = 'unmapped') AS unmapped_rows,
        count(*) FILTER (verdict = 'before_from_date') AS before_from_date_rows,
        count(*) FILTER (verdict = 'accepted') AS accepted_rows
    FROM classified GROUP BY ROLLUP (delivery_no)
)
SELECT counts.*, count(first_h) AS stations, coalesce(sum(last_h - first_h + 1), 0)::BIGINT AS hourly_rows,
    to_timestamp(min(first_h) * 3600) AS first_hour, to_timestamp(max(last_h) * 3600) AS last_hour
FROM counts LEFT JOIN spans USING (scope) GROUP BY ALL
"""

PORT_CAPACITY_CHECK_SQL = f"""
WITH {SESSION_CTES}, levels AS (
    SELECT station_id, t, (sum(sum(step)) OVER w)::BIGINT AS active, lead(t) OVER w - t AS seconds
    FROM (SELECT station_id, unnest([s, e]) AS t, unnest([1, -1]) AS step FROM accepted)
    GROUP BY station_id, t WINDOW w AS (PARTITION BY station_id ORDER BY t)
)
SELECT m.station_id, source_port_count,
    (SELECT count(*) FROM accepted a WHERE a.station_id = m.station_id) AS sessions,
    coalesce(max(active), 0) AS peak_sessions, to_timestamp(first(t ORDER BY active DESC, t)) AS peak_at,
    coalesce(sum(seconds) FILTER (active >= source_port_count), 0)::BIGINT AS seconds_full,
    coalesce(sum(seconds) FILTER (active > source_port_count), 0)::BIGINT AS seconds_over
FROM station_mapping m LEFT JOIN levels USING (station_id) GROUP BY m.station_id, source_port_count
"""

UNMAPPED_ADDRESSES_SQL = f"""
WITH {SESSION_CTES}
SELECT source_key, count(*) AS sessions,
    count(DISTINCT (coalesce(address_1, ''), coalesce(zip_postal_code, ''))) AS spellings,
    sum(greatest(energy_kwh, 0)) AS energy_kwh, min(start_at) AS first_start, max(start_at) AS last_start
FROM classified WHERE verdict = 'unmapped' GROUP BY source_key
"""
