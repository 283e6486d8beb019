"""Per-request validation in DuckDB SQL. Replay jobs are tested against simple reference implementations instead."""

from stationlake.plans.shared_sql import ACTIVE_STATUSES, FRAME_CTES

BOOKING_ELIGIBILITY_SQL = f"""
SELECT message_id, CASE
    WHEN u.user_id IS NULL THEN 'unknown_user' WHEN u.status <> 'NORMAL' THEN 'user_frozen'
    WHEN busy.user_id IS NOT NULL THEN 'active_order' WHEN p.pile_id IS NULL THEN 'unknown_pile'
    WHEN p.status <> 'AVAILABLE' OR s.status IS DISTINCT FROM 'NORMAL' THEN 'pile_unavailable'
    WHEN m.coupon_id IS NOT NULL AND c.coupon_id IS NULL THEN 'coupon_unavailable' ELSE 'eligible' END AS verdict,
    CASE WHEN verdict = 'eligible' THEN s.station_id END AS station_id,
    CASE WHEN verdict = 'eligible' THEN s.price_fen_per_kwh END AS price_fen_per_kwh,
    CASE WHEN verdict = 'eligible' THEN round(s.service_fee_fen_per_kwh
        * if(is_member = 1, coalesce(membership_discount_bps, 10000), 10000) / 10000)::BIGINT
    END AS service_fee_fen_per_kwh,
    CASE WHEN verdict = 'eligible' THEN coalesce(c.discount_rate, 100) END AS discount_rate
FROM api_message m
LEFT JOIN app_user u ON u.user_id = m.user_id
LEFT JOIN (SELECT DISTINCT user_id FROM charging_order WHERE status IN {ACTIVE_STATUSES}) busy ON busy.user_id = m.user_id
LEFT JOIN charging_pile p ON p.pile_id = m.pile_id
LEFT JOIN charging_station s ON s.station_id = p.station_id
LEFT JOIN coupon c ON c.coupon_id = m.coupon_id AND c.user_id = m.user_id AND c.status = 'AVAILABLE'
WHERE message_type = 'ORDER_CREATE'
"""

RESTART_REQUEST_GATE_SQL = f"""
WITH {FRAME_CTES}
SELECT message_id, m.pile_id, CASE
    WHEN status IS NULL THEN 'unknown_pile' WHEN status IN ('RESERVED', 'CHARGING', 'RESTARTING') THEN 'busy'
    WHEN logged_at IS NULL THEN 'unmanaged' WHEN logged_at + INTERVAL 7 SECOND <= received_at THEN 'unreachable'
    ELSE 'sent' END AS outcome,
    status AS before_status,
    CASE outcome WHEN 'sent' THEN 'RESTARTING' WHEN 'unreachable' THEN 'OFFLINE' ELSE status END AS after_status,
    logged_at AS last_beat_at
FROM (SELECT * FROM api_message WHERE message_type = 'ADMIN_PILE_RESTART') m
LEFT JOIN charging_pile USING (pile_id)
ASOF LEFT JOIN beats b ON b.pile_id = m.pile_id AND m.received_at >= b.logged_at
"""
