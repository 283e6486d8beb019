"""Order pagination, admin searches and active order progress in DuckDB SQL."""

from stationlake.plans.shared_sql import (
    ACTIVE_STATUSES,
    NOW,
    is_absent,
    bill,
    requests_subquery,
    string,
    trim_whitespace,
    whole_number,
)

_KEYWORD = f"CASE WHEN {is_absent('phoneKeyword')} THEN '' ELSE {trim_whitespace(string('phoneKeyword'))} END AS keyword"
_STATION_PILE_JOINS = "LEFT JOIN charging_station s ON s.station_id = o.station_id LEFT JOIN charging_pile p USING (pile_id)"

USER_ORDER_PAGES_SQL = f"""
SELECT order_id, user_id, (row_number() OVER w - 1) // 20 + 1 AS page,
    ((row_number() OVER w - 1) % 20 + 1)::INT AS position, count(*) OVER (PARTITION BY user_id) AS total,
    (row_number() OVER v - 1) // 20 + 1 AS status_page, count(*) OVER (PARTITION BY user_id, o.status) AS status_total,
    order_no, o.status, station_name, pile_no, power_kw,
    o.price_fen_per_kwh + o.service_fee_fen_per_kwh AS total_price_fen_per_kwh, amount_fen
FROM charging_order o {_STATION_PILE_JOINS}
WINDOW w AS (PARTITION BY user_id ORDER BY o.created_at DESC, order_id DESC),
    v AS (PARTITION BY user_id, o.status ORDER BY o.created_at DESC, order_id DESC)
"""

ADMIN_ORDER_SEARCH_SQL = f"""
WITH searches AS (
    SELECT message_id, {_KEYWORD}, CASE WHEN {is_absent("status")} THEN '' ELSE {string("status")} END AS wanted,
        CASE WHEN {is_absent("page")} THEN 1 ELSE {whole_number("page", 1, 10**15)} END AS page,
        CASE WHEN {is_absent("pageSize")} THEN 20 ELSE {whole_number("pageSize", 1, 50)} END AS size
    FROM {requests_subquery("ADMIN_ORDER_LIST")} WHERE body IS NOT NULL
)
SELECT message_id, row_number() OVER (PARTITION BY message_id ORDER BY o.created_at DESC, order_id DESC) AS position,
    count(*) OVER (PARTITION BY message_id) AS total,
    order_id, phone AS user_phone, o.status, amount_fen, station_name, pile_no
FROM searches JOIN app_user ON contains(phone, keyword) JOIN charging_order o USING (user_id) {_STATION_PILE_JOINS}
WHERE wanted IN ('', o.status) AND wanted IN ('', 'CREATED', 'CHARGING', 'PENDING_PAYMENT', 'COMPLETED', 'CANCELLED')
QUALIFY (position - 1) // size + 1 = page
"""

ADMIN_USER_SEARCH_SQL = f"""
SELECT message_id, keyword, count(user_id) AS matches, count(*) FILTER (status = 'FROZEN') AS frozen_matches,
    coalesce(sum(balance_fen), 0)::BIGINT AS balance_fen, min(user_id) AS first_user_id, max(user_id) AS last_user_id
FROM (SELECT message_id, {_KEYWORD} FROM {requests_subquery("ADMIN_USER_LIST")} WHERE body IS NOT NULL)
LEFT JOIN app_user ON contains(phone, keyword) WHERE keyword IS NOT NULL GROUP BY ALL
"""

ACTIVE_ORDER_PROGRESS_SQL = f"""
WITH newest AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS active_orders,
        status = 'CHARGING' AND start_at IS NOT NULL AS runs,
        greatest(0, (epoch_us(if(status = 'CHARGING', {NOW}, end_at)) - epoch_us(start_at)) // 1000000) AS seconds
    FROM charging_order WHERE status IN {ACTIVE_STATUSES}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, order_id DESC) = 1
)
SELECT user_id, order_id, o.status, active_orders, seconds AS charge_seconds,
    if(runs, seconds // 60, charge_minutes) AS charge_minutes,
    if(runs, coalesce(power_kw, 0) * seconds / 3600, energy_kwh) AS energy_kwh,
    if(runs, {bill("coalesce(power_kw, 0)", "seconds")}, amount_fen) AS amount_fen, balance_fen
FROM newest o JOIN app_user USING (user_id) LEFT JOIN charging_pile USING (pile_id)
"""
