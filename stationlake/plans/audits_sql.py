"""Data quality audit queries in DuckDB SQL."""

from stationlake.plans.shared_sql import ACTIVE_STATUSES, FRAME_CTES, NOW, bill, string

_CHECKS = {
    "app_user.balance_fen": ">= 0",
    "app_user.is_member": "IN (0, 1)",
    "app_user.membership_discount_bps": "BETWEEN 0 AND 10000",
    "app_user.status": "IN ('NORMAL', 'FROZEN')",
    "charging_station.price_fen_per_kwh": ">= 0",
    "charging_station.service_fee_fen_per_kwh": ">= 0",
    "charging_station.status": "IN ('NORMAL', 'DISABLED')",
    "charging_pile.pile_type": "IN ('FAST', 'SLOW')",
    "charging_pile.power_kw": "> 0",
    "charging_pile.status": "IN ('AVAILABLE', 'RESERVED', 'CHARGING', 'FAULT', 'OFFLINE', 'RESTARTING')",
    "charging_order.status": "IN ('CREATED', 'CHARGING', 'PENDING_PAYMENT', 'COMPLETED', 'CANCELLED')",
    "charging_order.price_fen_per_kwh": ">= 0",
    "charging_order.service_fee_fen_per_kwh": ">= 0",
    "charging_order.charge_minutes": ">= 0",
    "charging_order.energy_kwh": ">= 0",
    "charging_order.amount_fen": ">= 0",
    "coupon.discount_rate": "BETWEEN 1 AND 100",
    "coupon.status": "IN ('AVAILABLE', 'LOCKED', 'USED')",
    "wallet_record.amount_fen": "> 0",
    "wallet_record.status": "IN ('SUCCESS', 'FAILED')",
    "prediction.horizon": "IN ('1h', '6h', '24h')",
    "prediction.predicted_load": "BETWEEN 0 AND 1",
    "prediction.predicted_available_count": ">= 0",
    "prediction.peak_level": "IN ('LOW', 'MEDIUM', 'HIGH')",
    "prediction.mae": ">= 0",
    "prediction.rmse": ">= 0",
    "load_history.total_pile_count": "> 0",
    "load_history.session_starts": ">= 0",
    "load_history.energy_kwh": "BETWEEN 0 AND 'Infinity'::DOUBLE",
    "load_history.station_load": "BETWEEN 0 AND 1",
}

CHECK_CONSTRAINT_AUDIT_SQL = "\nUNION ALL ".join(
    "SELECT '{0}' AS table_name, '{1}' AS column_name, count({1}) AS checked, "
    "count(*) FILTER (NOT ({1} {2})) AS violations FROM {0}".format(
        *column.split("."), check
    )
    for column, check in _CHECKS.items()
)

_FOREIGN_KEYS = {
    "app_user.user_id": "charging_order.user_id coupon.user_id wallet_record.user_id",
    "charging_station.station_id": """charging_pile.station_id charging_order.station_id prediction.station_id
        station_mapping.station_id load_history.station_id""",
    "charging_pile.pile_id": "charging_order.pile_id",
    "coupon.coupon_id": "charging_order.coupon_id",
    "charging_order.order_id": "charging_pile.current_order_id coupon.order_id",
}

FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL ".join(
    "SELECT '{0}' AS table_name, '{1}' AS column_name, {1} AS missing_id, count(*) AS row_count FROM {0} "
    "WHERE {1} IS NOT NULL AND {1} NOT IN (SELECT {3} FROM {2}) GROUP BY {1}".format(
        *f"{foreign_key}.{primary_key}".split(".")
    )
    for primary_key, foreign_keys in _FOREIGN_KEYS.items()
    for foreign_key in foreign_keys.split()
)

ORDER_BILLING_AUDIT_SQL = f"""
WITH expected AS (
    SELECT o.*, power_kw,
        CASE WHEN start_at <= end_at AND power_kw IS NOT NULL
            THEN (epoch_us(end_at) - epoch_us(start_at)) // 1000000 END AS seconds,
        {bill("power_kw", "seconds")} AS expected_amount_fen, seconds // 60 AS expected_minutes,
        power_kw * seconds / 3600 AS expected_energy_kwh
    FROM charging_order o LEFT JOIN charging_pile USING (pile_id) WHERE o.status IN ('PENDING_PAYMENT', 'COMPLETED')
)
SELECT order_id, CASE
    WHEN start_at IS NULL OR end_at IS NULL OR end_at < start_at THEN 'bad_times'
    WHEN power_kw IS NULL THEN 'unknown_pile' WHEN abs(amount_fen - expected_amount_fen) > 1 THEN 'wrong_amount'
    WHEN abs(energy_kwh - expected_energy_kwh) > 0.001 THEN 'wrong_energy'
    WHEN charge_minutes <> expected_minutes THEN 'wrong_minutes' END AS finding,
    amount_fen, expected_amount_fen, expected_minutes, expected_energy_kwh
FROM expected WHERE finding IS NOT NULL
"""

ORDER_OVERLAP_AUDIT_SQL = f"""
WITH holds AS (
    SELECT order_id, created_at, rule, if(rule = 'pile', pile_id, user_id) AS holder_id, CASE
        WHEN status IN ('CREATED', 'CHARGING') THEN {NOW} WHEN status = 'CANCELLED' THEN cancelled_at
        WHEN status = 'PENDING_PAYMENT' THEN if(rule = 'pile', end_at, {NOW})
        WHEN status = 'COMPLETED' THEN if(rule = 'pile', end_at, paid_at) END AS ends
    FROM (SELECT *, unnest(['pile', 'user']) AS rule FROM charging_order) WHERE ends > created_at
)
SELECT later.order_id, rule, holder_id, count(*) AS open_holds, max(earlier.ends) AS held_until
FROM holds later JOIN holds earlier USING (rule, holder_id)
WHERE (earlier.created_at, earlier.order_id) < (later.created_at, later.order_id) AND earlier.ends > later.created_at
GROUP BY ALL
"""

PILE_ORDER_CONSISTENCY_SQL = f"""
WITH agreeing AS (
    SELECT p.pile_id, order_id FROM charging_pile p JOIN charging_order o USING (pile_id)
    WHERE current_order_id = order_id AND (p.status, o.status) IN (('RESERVED', 'CREATED'), ('CHARGING', 'CHARGING'))
), findings AS (
    SELECT if(status IN ('RESERVED', 'CHARGING'), 'pile_without_order', 'stale_pointer') AS finding,
        pile_id AS subject_id, status AS subject_status, current_order_id AS order_id
    FROM charging_pile ANTI JOIN agreeing USING (pile_id)
    WHERE status IN ('RESERVED', 'CHARGING') OR current_order_id IS NOT NULL
    UNION ALL
    SELECT 'order_without_pile', order_id, status, order_id FROM charging_order ANTI JOIN agreeing USING (order_id)
    WHERE status IN ('CREATED', 'CHARGING')
    UNION ALL
    SELECT 'stuck_coupon', coupon_id, status, order_id
    FROM coupon ANTI JOIN (SELECT * FROM charging_order WHERE status IN {ACTIVE_STATUSES}) USING (order_id, coupon_id)
    WHERE status = 'LOCKED'
)
SELECT findings.*, status AS order_status FROM findings LEFT JOIN charging_order USING (order_id)
"""

STATUS_TRANSITION_AUDIT_SQL = f"""
WITH {FRAME_CTES}, reports AS (
    SELECT *, {string("status")} AS after_status FROM frames WHERE kind = 'DEVICE_STATUS' AND after_status IS NOT NULL
)
SELECT frame_id, pile_id, logged_at, lag(frame_id) OVER w AS previous_frame_id,
    lag(after_status) OVER w AS before_status, after_status
FROM reports WINDOW w AS (PARTITION BY pile_id ORDER BY logged_at, frame_id)
QUALIFY NOT (after_status IN (before_status, 'FAULT', 'OFFLINE')
    OR after_status = 'RESERVED' AND before_status = 'AVAILABLE'
    OR after_status = 'CHARGING' AND before_status = 'RESERVED'
    OR after_status = 'AVAILABLE' AND before_status IN ('RESERVED', 'CHARGING', 'OFFLINE', 'RESTARTING')
    OR after_status = 'RESTARTING' AND before_status IN ('AVAILABLE', 'FAULT', 'OFFLINE'))
"""
