"""DuckDB SQL for the expected output of the telemetry streams after all frames are processed."""

from stationlake.plans.shared_sql import FRAME_CTES, LOG_END, number, string

_POWER = number("powerKw", 0, 100000)
_TEMPERATURE = number("temperatureC", 0, 100000)

STREAM_DEVICE_INGEST_SQL = f"""
WITH {FRAME_CTES}, screened AS (
    SELECT frames.*, CASE
        WHEN line = '' THEN 'empty' WHEN strlen(line) > 2097152 THEN 'oversized' WHEN body IS NULL THEN 'malformed'
        WHEN {number("pileId", -1e30, 1e30)} IS DISTINCT FROM pile_id THEN 'wrong_pile'
        WHEN kind = 'DEVICE_HELLO'
            AND NOT coalesce({string("pileNo")} = pile_no AND {string("protocolVersion")} = '1.0', false)
            THEN 'bad_hello' END AS flaw
    FROM frames LEFT JOIN charging_pile USING (pile_id)
)
SELECT frame_id, pile_id, logged_at, CASE
    WHEN flaw IS NOT NULL THEN flaw
    WHEN count(*) FILTER (flaw IS NULL AND kind = 'DEVICE_HELLO') OVER w = 0 THEN 'no_hello'
    WHEN kind IS NULL OR kind NOT IN ('DEVICE_HELLO', 'DEVICE_HEARTBEAT', 'DEVICE_TELEMETRY', 'DEVICE_STATUS',
        'DEVICE_COMMAND', 'DEVICE_ACK') THEN 'unknown_type'
    WHEN kind = 'DEVICE_TELEMETRY' AND NOT measures THEN 'bad_telemetry' ELSE 'accepted' END AS verdict,
    CASE WHEN verdict = 'accepted' THEN kind END AS frame_type,
    CASE WHEN verdict = 'accepted' AND measures THEN {_POWER} END AS power_kw
FROM screened WINDOW w AS (PARTITION BY connection_id, pile_id ORDER BY logged_at, frame_id)
"""

STREAM_PILE_LIVE_STATE_SQL = f"""
WITH {FRAME_CTES}, latest AS (
    SELECT pile_id, max(logged_at) FILTER (kind IN ('DEVICE_HELLO', 'DEVICE_HEARTBEAT')) AS last_heartbeat_at,
        last([{_POWER}, {_TEMPERATURE}] ORDER BY logged_at, frame_id) FILTER (measures) AS readings,
        last(CASE WHEN faults THEN [coalesce({string("faultCode")}, ''), coalesce({string("faultMessage")}, '')] END
            ORDER BY logged_at, frame_id
        ) FILTER (
            faults OR kind = 'DEVICE_ACK' AND {string("command")} = 'RESTART' AND (body -> '$.success') = 'true'
        ) AS fault
    FROM frames GROUP BY pile_id
)
SELECT pile_id, station_id, status, last_heartbeat_at,
    coalesce(last_heartbeat_at + INTERVAL 7 SECOND > {LOG_END}, false) AS device_online,
    readings[1] AS measured_power_kw, readings[2] AS temperature_c, fault[1] AS fault_code, fault[2] AS fault_message
FROM charging_pile LEFT JOIN latest USING (pile_id)
"""

STREAM_STATION_POWER_SQL = f"""
WITH {FRAME_CTES}, per_pile AS (
    SELECT pile_id, date_trunc('minute', logged_at) AS minute_start, count(*) AS readings,
        avg({_POWER}) AS mean_power, max({_TEMPERATURE}) AS temperature
    FROM frames WHERE measures GROUP BY ALL
)
SELECT station_id, minute_start, sum(readings)::BIGINT AS readings, count(*) AS piles_reporting,
    sum(mean_power) AS power_kw, sum(p.power_kw) AS rated_power_kw, max(temperature) AS max_temperature_c
FROM per_pile JOIN charging_pile p USING (pile_id) GROUP BY ALL
"""
