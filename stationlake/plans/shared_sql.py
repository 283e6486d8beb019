"""Shared SQL fragments for the DuckDB reference queries that the tests compare the jobs against.

The queries express each rule as directly as possible, are not optimized for scale, and share no code
with the operators. They assume the jobs' default arguments and a UTC connection.
"""

NOW = "TIMESTAMPTZ '2026-03-20 12:00:00+00'"
LOG_END = "TIMESTAMPTZ '2026-03-20 13:00:00+00'"
TODAY = "DATE '2026-03-20'"
ACTIVE_STATUSES = "('CREATED', 'CHARGING', 'PENDING_PAYMENT')"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def trim_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def as_json_object(expr: str) -> str:
    """Return SQL that parses a string as a JSON object, yielding null for anything else."""
    return f"CASE WHEN json_type(TRY_CAST({expr} AS JSON)) = 'OBJECT' THEN TRY_CAST({expr} AS JSON) END"


def is_absent(field: str) -> str:
    """Return SQL that checks whether a field is missing from the ``body`` JSON column."""
    return f"json_type(body, '$.{field}') IS NULL"


def string(field: str) -> str:
    """Return SQL that extracts a ``body`` field, yielding null unless it is a JSON string."""
    return f"(CASE WHEN json_type(body, '$.{field}') = 'VARCHAR' THEN body ->> '$.{field}' END)"


def number(field: str, low: float, high: float) -> str:
    """Return SQL that extracts a ``body`` field, yielding null unless it is a JSON number in [low, high]."""
    value = f"TRY_CAST(body ->> '$.{field}' AS DOUBLE)"
    is_number = f"json_type(body, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return (
        f"(CASE WHEN {is_number} AND {value} BETWEEN {low} AND {high} THEN {value} END)"
    )


def whole_number(field: str, low: int, high: int) -> str:
    """Return SQL that extracts a ``body`` field, yielding null unless it is a whole JSON number in [low, high]."""
    return f"(CASE WHEN {number(field, low, high)} % 1 = 0 THEN {number(field, low, high)}::BIGINT END)"


def requests_subquery(*message_types: str) -> str:
    """Return a subquery that selects messages of the given types, with the payload parsed as ``body``."""
    quoted_types = ", ".join(f"'{name}'" for name in message_types)
    return f"(SELECT *, {as_json_object('payload')} AS body FROM api_message WHERE message_type IN ({quoted_types}))"


def bill(power_kw: str, seconds: str) -> str:
    """Return SQL that computes the exact bill, in fen, for the order aliased as ``o``."""
    scaled_amount = (
        f"(round({power_kw} * 1000000)::HUGEINT * {seconds}"
        " * (o.price_fen_per_kwh + o.service_fee_fen_per_kwh) * o.discount_rate)"
    )
    return f"(sign({scaled_amount}) * ((abs({scaled_amount}) + 180000000000) // 360000000000))::BIGINT"


def _normalize_key_part(column: str) -> str:
    return f"upper(trim(regexp_replace(coalesce({column}, ''), '{_WHITESPACE_PATTERN}+', ' ', 'g')))"


PILE_COUNTS_CTE = """
pile_counts AS (
    SELECT station_id, count(pile_id) AS pile_count, count(*) FILTER (p.status = 'AVAILABLE') AS available_count
    FROM charging_station LEFT JOIN charging_pile p USING (station_id) GROUP BY station_id
)"""

# Classify raw sessions, then compute the overlap of each accepted interval [s, e), in epoch seconds, with each hour h.
SESSION_CTES = rf"""
fields AS (
    SELECT *, {trim_whitespace("charging_time_hh_mm_ss")} AS duration, {trim_whitespace("energy_kwh")} AS energy,
        list_transform(string_split(duration, ':'), lambda part: TRY_CAST(part AS BIGINT)) AS hms
    FROM raw_session
), parsed AS (
    SELECT row_id, delivery_no, address_1, zip_postal_code,
        {_normalize_key_part("address_1")} || '|' || {_normalize_key_part("zip_postal_code")} AS source_key,
        CASE WHEN regexp_full_match(start_date, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)')
            THEN TRY_CAST(start_date AS TIMESTAMPTZ) END AS start_at,
        CASE WHEN regexp_full_match(duration, '\d+:\d+:\d+') AND hms[2] < 60 AND hms[3] < 60
            THEN hms[1] * 3600 + hms[2] * 60 + hms[3] END AS duration_seconds,
        CASE WHEN regexp_full_match(energy, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(energy AS DOUBLE)) THEN TRY_CAST(energy AS DOUBLE) END AS energy_kwh
    FROM fields
), classified AS (
    SELECT *, CASE
        WHEN start_at IS NULL OR duration_seconds IS NULL OR energy_kwh IS NULL THEN 'invalid'
        WHEN station_id IS NULL THEN 'unmapped'
        WHEN duration_seconds = 0 OR energy_kwh < 0 THEN 'invalid'
        WHEN epoch(start_at) + duration_seconds > epoch(TIMESTAMP '9999-12-31 23:59:59') THEN 'invalid'
        WHEN start_at < TIMESTAMPTZ '2019-01-01 00:00:00+00' THEN 'before_from_date'
        ELSE 'accepted' END AS verdict,
        epoch(start_at)::BIGINT AS s, epoch(start_at)::BIGINT + duration_seconds AS e
    FROM parsed LEFT JOIN station_mapping USING (source_key)
), accepted AS (
    SELECT * FROM classified WHERE verdict = 'accepted'
), overlap AS (
    SELECT *, least(e, h * 3600 + 3600) - greatest(s, h * 3600) AS seconds
    FROM (SELECT *, unnest(generate_series(s // 3600, (e - 1) // 3600)) AS h FROM accepted)
)"""

# Hourly aggregates over ``overlap`` rows grouped by station, port count and hour.
HOURLY_METRICS = """
    station_id, to_timestamp(h * 3600) AS hour_start, count(*) FILTER (s // 3600 = h) AS session_starts,
    sum(seconds) / 60 AS charging_minutes, sum(energy_kwh * seconds / duration_seconds) AS energy_kwh,
    least(1, sum(seconds) / 3600 / source_port_count) AS station_load"""

# Compute features for hours i = 0..n-1 of stations with a valid history, expand them per horizon, then build examples.
HISTORY_CTES = """
sound AS (
    SELECT station_id FROM (
        SELECT *, epoch(hour_start) - epoch(lag(hour_start) OVER (PARTITION BY station_id ORDER BY hour_start)) AS step
        FROM load_history
    ) GROUP BY station_id
    HAVING count(DISTINCT total_pile_count) = 1 AND bool_and(coalesce(step, 3600) = 3600) AND bool_and(coalesce(
        station_load BETWEEN 0 AND 1 AND session_starts >= 0 AND energy_kwh >= 0 AND NOT isnan(energy_kwh)
        AND total_pile_count > 0, false))
), lagged AS (
    SELECT station_id, hour_start, total_pile_count, row_number() OVER w - 1 AS i,
        count(*) OVER (PARTITION BY station_id) AS n,
        station_load AS load_now, session_starts::DOUBLE AS starts_now, energy_kwh AS energy_now,
        lag(station_load, 24) OVER w AS load_24h_ago, lag(station_load, 168) OVER w AS load_168h_ago,
        CASE WHEN i >= 23 THEN avg(station_load) OVER (w ROWS 23 PRECEDING) END AS mean_24,
        CASE WHEN i >= 23 THEN stddev_samp(station_load) OVER (w ROWS 23 PRECEDING) END AS std_24,
        CASE WHEN i >= 167 THEN avg(station_load) OVER (w ROWS 167 PRECEDING) END AS mean_168,
        CASE WHEN i >= 167 THEN stddev_samp(station_load) OVER (w ROWS 167 PRECEDING) END AS std_168,
        list(station_load) OVER (w ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING) AS next_day,
        list(station_load) OVER (w ROWS BETWEEN 167 PRECEDING AND 144 PRECEDING) AS that_day_last_week
    FROM load_history JOIN sound USING (station_id) WINDOW w AS (PARTITION BY station_id ORDER BY hour_start)
), origins AS (
    SELECT *, hour_start AS origin_time, hour_start + to_hours(horizon_hours) AS target_time,
        timezone('America/New_York', target_time) AS there,
        sin(2 * pi() * hour(there) / 24) AS hour_sin, cos(2 * pi() * hour(there) / 24) AS hour_cos,
        sin(2 * pi() * (isodow(there) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(there) - 1) / 7) AS dow_cos,
        sin(2 * pi() * (month(there) - 1) / 12) AS month_sin, cos(2 * pi() * (month(there) - 1) / 12) AS month_cos,
        CASE WHEN i + horizon_hours < n THEN list_avg(next_day[1:horizon_hours]) END AS target,
        CASE WHEN i >= 167 THEN list_avg(that_day_last_week[1:horizon_hours]) END AS seasonal_prediction
    FROM (SELECT *, unnest([1, 6, 24]) AS horizon_hours FROM lagged)
), examples AS (
    SELECT *, CASE
        WHEN row_number() OVER (w ORDER BY i) <= count(*) OVER w * 70 // 100 THEN 'train'
        WHEN row_number() OVER (w ORDER BY i) <= count(*) OVER w * 85 // 100 THEN 'valid' ELSE 'test' END AS split
    FROM origins WHERE n >= 222 AND i >= 168 AND target IS NOT NULL
    WINDOW w AS (PARTITION BY station_id, horizon_hours)
)"""

_TELEMETRY_FIELDS = (
    "powerKw",
    "voltageV",
    "currentA",
    "temperatureC",
    "sessionEnergyKwh",
)

# Deduplicate frames and parse their type where possible, then derive distinct heartbeats and elapsed timeouts.
FRAME_CTES = rf"""
lines AS (
    SELECT DISTINCT frame_id, pile_id, connection_id, logged_at, regexp_replace(line, '\r\z', '') AS line
    FROM device_frame
), frames AS (
    SELECT *, {string("type")} AS kind,
        kind = 'DEVICE_TELEMETRY'
            AND {" + ".join(number(name, 0, 100000) for name in _TELEMETRY_FIELDS)} IS NOT NULL AS measures,
        kind = 'DEVICE_STATUS' AND {string("status")} = 'FAULT' AS faults
    FROM (SELECT *, CASE WHEN strlen(line) <= 2097152 THEN {as_json_object("line")} END AS body FROM lines)
), beats AS (
    SELECT DISTINCT pile_id, logged_at FROM frames WHERE kind IN ('DEVICE_HELLO', 'DEVICE_HEARTBEAT')
), timeouts AS (
    SELECT pile_id, logged_at + INTERVAL 7 SECOND AS offline_at, logged_at AS last_beat_at,
        lead(logged_at) OVER (PARTITION BY pile_id ORDER BY logged_at) AS back_at
    FROM beats QUALIFY offline_at <= {LOG_END} AND (back_at IS NULL OR back_at >= offline_at)
)"""
