"""DuckDB reference queries for the expected output of the liveness streams once all frames have arrived."""

from stationlake.plans.shared_sql import FRAME_CTES, LOG_END, bill, string

STREAM_HEARTBEAT_OUTAGES_SQL = f"""
WITH {FRAME_CTES}
SELECT *, (epoch_us(coalesce(back_at, {LOG_END})) - epoch_us(offline_at)) / 1000000 AS offline_seconds FROM timeouts
"""

STREAM_ORDER_INTERRUPTS_SQL = f"""
WITH {FRAME_CTES}, first_down AS (
    SELECT * FROM (
        SELECT pile_id, logged_at AS interrupted_at, 'FAULT' AS cause FROM frames WHERE faults
        UNION ALL SELECT pile_id, offline_at, 'OFFLINE' FROM timeouts
    ) QUALIFY row_number() OVER (PARTITION BY pile_id ORDER BY interrupted_at, cause DESC) = 1
)
SELECT p.pile_id, o.order_id, interrupted_at, cause,
    if(o.status = 'CHARGING', 'PENDING_PAYMENT', 'CANCELLED') AS new_status,
    if(o.status = 'CHARGING', greatest(0, (epoch_us(interrupted_at) - epoch_us(start_at)) // 1000000), 0)
        AS charge_seconds,
    power_kw * charge_seconds / 3600 AS energy_kwh, {bill("power_kw", "charge_seconds")} AS amount_fen,
    c.coupon_id AS released_coupon_id
FROM first_down JOIN charging_pile p USING (pile_id) JOIN charging_order o ON o.order_id = p.current_order_id
LEFT JOIN coupon c ON c.coupon_id = o.coupon_id AND c.order_id = o.order_id
    AND c.status = 'LOCKED' AND o.status = 'CREATED'
WHERE (p.status, o.status) IN (('RESERVED', 'CREATED'), ('CHARGING', 'CHARGING'))
"""

STREAM_RESTART_OUTCOMES_SQL = f"""
WITH {FRAME_CTES}, restarts AS (
    SELECT *, {string("commandId")} AS command_id, logged_at + INTERVAL 5 SECOND AS deadline
    FROM frames WHERE {string("command")} = 'RESTART' AND command_id IS NOT NULL
)
SELECT c.frame_id, c.pile_id, c.command_id, c.logged_at AS sent_at, CASE
    WHEN (a.body -> '$.success') = 'true' THEN 'succeeded' WHEN a.frame_id IS NOT NULL THEN 'failed'
    WHEN c.deadline > {LOG_END} THEN 'pending' ELSE 'timeout' END AS outcome,
    CASE outcome WHEN 'succeeded' THEN 'AVAILABLE' WHEN 'pending' THEN 'RESTARTING' ELSE 'FAULT' END AS after_status,
    if(outcome = 'timeout', c.deadline, a.logged_at) AS finished_at
FROM restarts c LEFT JOIN restarts a ON a.kind = 'DEVICE_ACK' AND a.pile_id = c.pile_id
    AND a.command_id = c.command_id AND a.logged_at BETWEEN c.logged_at AND c.deadline
WHERE c.kind = 'DEVICE_COMMAND'
QUALIFY row_number() OVER (PARTITION BY c.frame_id ORDER BY a.logged_at, a.frame_id) = 1
"""
