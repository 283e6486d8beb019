"""DuckDB reference queries for station lists, searches, favorites and station creation."""

from stationlake.plans.predictions_sql import LATEST_PREDICTIONS_SQL
from stationlake.plans.shared_sql import (
    PILE_COUNTS_CTE,
    is_absent,
    number,
    requests_subquery,
    string,
    trim_whitespace,
    whole_number,
)

_POSITION = (
    f"{number('longitude', -180, 180)} AS lon, {number('latitude', -90, 90)} AS lat"
)

# Haversine distance from each row of ``searches`` to every open station.
_DISTANCES_CTE = """
distances AS (
    SELECT searches.*, station_id, district, price_fen_per_kwh + service_fee_fen_per_kwh AS total_price_fen_per_kwh,
        2 * 6371.0088 * asin(sqrt(least(1, sin(radians(latitude - lat) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ^ 2))) AS km,
        round(km, 2) AS distance_km
    FROM searches JOIN charging_station ON lon IS NOT NULL AND lat IS NOT NULL
    WHERE status = 'NORMAL' AND abs(longitude) <= 180 AND abs(latitude) <= 90
)"""

_TOGGLES_CTE = """
toggles AS (
    SELECT * FROM api_message SEMI JOIN charging_station USING (station_id)
    WHERE message_type = 'USER_STATION_FAVORITE_TOGGLE'
    AND user_id IN (SELECT user_id FROM app_user WHERE status = 'NORMAL')
)"""

STATION_SUMMARY_SQL = """
SELECT station_id, station_no, station_name, district, s.status = 'NORMAL' AS enabled,
    price_fen_per_kwh + service_fee_fen_per_kwh AS total_price_fen_per_kwh,
    count(pile_id) AS pile_count, count(*) FILTER (p.status = 'AVAILABLE') AS available_count,
    coalesce(avg((p.status <> 'OFFLINE')::INT), 0) AS online_rate,
    coalesce(avg((p.status IN ('RESERVED', 'CHARGING'))::INT), 0) AS occupancy
FROM charging_station s LEFT JOIN charging_pile p USING (station_id) GROUP BY ALL
"""

PILE_LIFETIME_TOTALS_SQL = """
SELECT p.pile_id, p.station_id, station_name, pile_no, pile_type, p.status,
    (row_number() OVER (PARTITION BY p.station_id ORDER BY pile_no, p.pile_id))::INT AS position,
    count(order_id) AS total_charge_count, coalesce(sum(charge_minutes), 0)::BIGINT AS total_charge_minutes,
    coalesce(sum(energy_kwh), 0) AS total_energy_kwh
FROM charging_pile p JOIN charging_station USING (station_id)
LEFT JOIN charging_order o ON o.pile_id = p.pile_id AND o.status = 'COMPLETED'
GROUP BY p.pile_id, p.station_id, station_name, pile_no, pile_type, p.status
"""

STATION_DOWNTIME_HISTORY_SQL = """
WITH periods AS (
    SELECT pile_id, after_status AS status, epoch_us(created_at) AS s,
        epoch_us(coalesce(lead(created_at) OVER (PARTITION BY pile_id ORDER BY created_at, log_id), now)) AS e
    FROM pile_status_history, (SELECT TIMESTAMPTZ '2026-03-20 12:00:00+00' AS now)
    WHERE after_status IN ('AVAILABLE', 'RESERVED', 'CHARGING', 'FAULT', 'OFFLINE', 'RESTARTING') AND created_at < now
), touched AS (
    SELECT *, unnest(range(s - s % 3600000000, e, 3600000000)) AS h
    FROM periods WHERE status IN ('FAULT', 'OFFLINE') AND s < e
), lost AS (
    SELECT *, (least(e, h + 3600000000) - greatest(s, h)) / 6e7 AS lost_minutes FROM touched
), piles AS (
    SELECT pile_id, station_id, count(*) OVER (PARTITION BY station_id) AS total_pile_count FROM charging_pile
)
SELECT station_id, to_timestamp(h // 1000000) AS hour_start, count(DISTINCT pile_id) AS piles_down,
    coalesce(sum(lost_minutes) FILTER (status = 'FAULT'), 0) AS fault_pile_minutes,
    coalesce(sum(lost_minutes) FILTER (status = 'OFFLINE'), 0) AS offline_pile_minutes,
    total_pile_count, 1 - sum(lost_minutes) / 60 / total_pile_count AS uptime
FROM lost JOIN piles USING (pile_id) GROUP BY station_id, h, total_pile_count
"""

_NEARBY_SEARCHES = f"""
    SELECT message_id, {_POSITION},
        CASE WHEN (body ->> '$.limit') IS NULL THEN 20 ELSE {whole_number("limit", 1, 50)} END AS k,
        CASE WHEN (body ->> '$.district') IS NULL THEN '' ELSE {trim_whitespace(string("district"))} END AS wanted
    FROM {requests_subquery("STATION_LIST_NEARBY")}
"""

NEAREST_STATIONS_SQL = f"""
WITH searches AS ({_NEARBY_SEARCHES}), {_DISTANCES_CTE}, {PILE_COUNTS_CTE}
SELECT message_id, (row_number() OVER (PARTITION BY message_id ORDER BY distance_km, station_id))::INT AS position,
    station_id, distance_km, pile_count, available_count, total_price_fen_per_kwh
FROM distances JOIN pile_counts USING (station_id) WHERE wanted IN ('', district) QUALIFY position <= k
"""

NEAREST_STATIONS_WITH_FAVORITES_SQL = f"""
WITH {_TOGGLES_CTE}
SELECT message_id, user_id, n.* EXCLUDE (message_id), (
    SELECT count(*) % 2 = 1 FROM toggles t WHERE t.user_id = m.user_id AND t.station_id = n.station_id
    AND (t.received_at, t.message_id) < (m.received_at, m.message_id)
) AS is_favorite
FROM ({NEAREST_STATIONS_SQL}) n JOIN api_message m USING (message_id)
"""

# The exact five nearest stations, used as ground truth for the approximate search.
EXACT_FIVE_NEAREST_SQL = f"""
WITH searches AS (
    SELECT message_id, {_POSITION} FROM {requests_subquery("STATION_LIST_NEARBY", "PREDICTION_RECOMMENDATION")}
), {_DISTANCES_CTE}
SELECT message_id, (row_number() OVER (PARTITION BY message_id ORDER BY km, station_id))::INT AS position,
    station_id, km AS distance_km, lon, lat
FROM distances QUALIFY position <= 5
"""

_RECOMMENDATION_CTES = f"""{_DISTANCES_CTE}, {PILE_COUNTS_CTE}, nearest AS (
    SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY distance_km, station_id) <= 50
)
SELECT message_id, (row_number() OVER w)::INT AS position, station_id, distance_km,
    predicted_load, predicted_available_count, available_count
FROM nearest JOIN pile_counts USING (station_id) JOIN ({LATEST_PREDICTIONS_SQL}) USING (station_id, horizon)
WHERE horizon IN ('1h', '6h', '24h') AND available_count > 0 AND predicted_available_count > 0
WINDOW w AS (PARTITION BY message_id ORDER BY predicted_load, distance_km, predicted_available_count DESC, station_id)
QUALIFY position <= k
"""

RECOMMEND_STATIONS_SQL = f"""
WITH searches AS (
    SELECT message_id, {_POSITION}, CASE WHEN {is_absent("limit")} THEN 5 ELSE {whole_number("limit", 1, 20)} END AS k,
        CASE WHEN {is_absent("horizon")} THEN '1h' ELSE lower({trim_whitespace(string("horizon"))}) END AS horizon
    FROM {requests_subquery("PREDICTION_RECOMMENDATION")}
), {_RECOMMENDATION_CTES}"""

FLAG_RECOMMENDED_STATIONS_SQL = f"""
WITH listed AS MATERIALIZED ({NEAREST_STATIONS_SQL}), offered AS MATERIALIZED (
    WITH searches AS (
        SELECT message_id, lon, lat, 5 AS k, '1h' AS horizon
        FROM ({_NEARBY_SEARCHES}) asked WHERE asked.k IS NOT NULL AND wanted IS NOT NULL
    ), {_RECOMMENDATION_CTES}
)
SELECT message_id, l.position, station_id, l.distance_km, o.position IS NOT NULL AS recommended, false AS fallback
FROM listed l LEFT JOIN offered o USING (message_id, station_id)
UNION ALL
SELECT message_id, position, station_id, distance_km, true, true FROM offered ANTI JOIN listed USING (message_id)
"""

FAVORITE_STATION_LISTS_SQL = f"""
WITH {_TOGGLES_CTE}, {PILE_COUNTS_CTE}, pairs AS (
    SELECT user_id, station_id, received_at, message_id, count(*) OVER w AS toggles FROM toggles
    WINDOW w AS (PARTITION BY user_id, station_id)
    QUALIFY row_number() OVER (w ORDER BY received_at, message_id) = count(*) OVER w AND count(*) OVER w % 2 = 1
)
SELECT user_id, station_id, row_number() OVER w AS position, toggles, received_at AS created_at,
    station_name, status AS station_status, pile_count, available_count
FROM pairs JOIN charging_station USING (station_id) JOIN pile_counts USING (station_id)
WINDOW w AS (PARTITION BY user_id ORDER BY received_at DESC, message_id DESC)
"""

STATION_DETAIL_VISIBILITY_SQL = f"""
WITH {_TOGGLES_CTE}, {PILE_COUNTS_CTE}, lookups AS (
    SELECT message_id, user_id, station_id, (
        SELECT count(*) % 2 = 1 FROM toggles t WHERE t.user_id = m.user_id AND t.station_id = m.station_id
        AND (t.received_at, t.message_id) < (m.received_at, m.message_id)
    ) AS is_favorite FROM api_message m WHERE message_type = 'STATION_DETAIL_GET'
)
SELECT lookups.*, coalesce(status = 'NORMAL', false) OR is_favorite AS visible,
    CASE WHEN visible THEN pile_count END AS pile_count, CASE WHEN visible THEN available_count END AS available_count
FROM lookups LEFT JOIN charging_station USING (station_id) LEFT JOIN pile_counts USING (station_id)
"""

CREATE_STATIONS_WITH_PILES_SQL = f"""
WITH asked AS (
    SELECT *, {_POSITION}, {trim_whitespace(string("name"))} AS station_name, {whole_number("pileCount", 1, 100)} AS piles,
        CASE WHEN {is_absent("priceFenPerKwh")} THEN 120 ELSE {whole_number("priceFenPerKwh", 1, 10000)} END AS price
    FROM {requests_subquery("ADMIN_STATION_CREATE")} ANTI JOIN charging_station USING (station_id)
), granted_requests AS (
    SELECT * FROM asked
    WHERE station_id + lon + lat + piles + price IS NOT NULL
    AND station_name <> '' AND {trim_whitespace(string("address"))} <> ''
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY received_at, message_id) = 1
)
SELECT station_id, printf('P%03d', k) AS pile_no, if(k % 2 = 1, 'FAST', 'SLOW') AS pile_type,
    if(k % 2 = 1, 60, 7)::DOUBLE AS power_kw, 'AVAILABLE' AS status, station_name,
    price AS price_fen_per_kwh, received_at AS created_at
FROM (SELECT *, unnest(generate_series(1, piles)) AS k FROM granted_requests)
"""
