"""Revenue, fleet and dashboard reports in DuckDB SQL."""

from stationlake.plans.shared_sql import TODAY

_PAID_ORDERS = "(SELECT *, paid_at::DATE AS paid_on FROM charging_order WHERE status = 'COMPLETED')"

REVENUE_SUMMARY_SQL = f"""
SELECT coalesce(sum(amount_fen) FILTER (paid_on = {TODAY}), 0)::BIGINT AS today_revenue_fen,
    coalesce(sum(amount_fen) FILTER (paid_on BETWEEN date_trunc('month', {TODAY}) AND {TODAY}), 0)::BIGINT
        AS month_revenue_fen,
    coalesce(sum(amount_fen), 0)::BIGINT AS total_revenue_fen, count(*) AS completed_orders
FROM {_PAID_ORDERS}
"""

REVENUE_TREND_SQL = f"""
SELECT range_days, revenue_date, coalesce(sum(amount_fen), 0)::BIGINT AS revenue_fen,
    coalesce(sum(energy_kwh), 0) AS energy_kwh, count(order_id) AS order_count
FROM (SELECT *, {TODAY} - unnest(range(range_days))::INT AS revenue_date FROM (VALUES (7), (30)) r(range_days))
LEFT JOIN {_PAID_ORDERS} ON paid_on = revenue_date GROUP BY ALL
"""

STATION_REVENUE_TREND_SQL = f"""
SELECT station_id, revenue_date,
    coalesce(sum(amount_fen) FILTER (paid_on = revenue_date), 0)::BIGINT AS revenue_fen,
    coalesce(sum(energy_kwh) FILTER (paid_on = revenue_date), 0) AS energy_kwh,
    count(*) FILTER (paid_on = revenue_date) AS order_count,
    coalesce(sum(amount_fen) FILTER (paid_on BETWEEN revenue_date - 6 AND revenue_date), 0)::BIGINT AS week_revenue_fen,
    coalesce(sum(amount_fen) FILTER (paid_on BETWEEN date_trunc('month', revenue_date) AND revenue_date), 0)::BIGINT
        AS month_revenue_fen
FROM (SELECT station_id, {TODAY} - unnest(range(30))::INT AS revenue_date FROM charging_station)
LEFT JOIN {_PAID_ORDERS} USING (station_id) GROUP BY station_id, revenue_date
"""

# Exact distinct counts used to validate the approximate active user counts.
EXACT_ACTIVE_USERS_SQL = f"""
SELECT range_days, scope, count(*) AS order_count, count(DISTINCT user_id) AS active_users
FROM (SELECT *, unnest([station_id::VARCHAR, 'overall']) AS scope FROM {_PAID_ORDERS})
JOIN (VALUES (1), (7), (30)) r(range_days) ON paid_on BETWEEN {TODAY} - range_days + 1 AND {TODAY} GROUP BY ALL
"""

PILE_STATUS_DISTRIBUTION_SQL = """
SELECT status, count(pile_id) AS pile_count, (SELECT count(*) FROM charging_pile) AS total_piles,
    count(pile_id) / (SELECT greatest(count(*), 1) FROM charging_pile) AS ratio, count(pile_id) > 0 AS charted
FROM (SELECT unnest(['AVAILABLE', 'RESERVED', 'CHARGING', 'FAULT', 'OFFLINE', 'RESTARTING']) AS status)
LEFT JOIN charging_pile USING (status) GROUP BY status
"""

PUBLISH_DASHBOARD_SNAPSHOT_SQL = f"""
WITH trend AS ({REVENUE_TREND_SQL}), statuses AS ({PILE_STATUS_DISTRIBUTION_SQL})
SELECT 'summary' AS topic, 'all' AS item,
    unnest(['todayEnergyKwh', 'todayRevenueFen', 'totalOrderCount', 'stationLoad']) AS metric,
    unnest([energy_kwh, revenue_fen, (SELECT count(*) FROM {_PAID_ORDERS}),
        (SELECT sum(ratio) FROM statuses WHERE status IN ('RESERVED', 'CHARGING'))]) AS value
FROM trend WHERE range_days = 7 AND revenue_date = {TODAY}
UNION ALL SELECT 'pileStatus', status, 'count', pile_count FROM statuses
UNION ALL SELECT 'revenueTrend', range_days || 'd/' || revenue_date,
    unnest(['revenueFen', 'energyKwh', 'orderCount']), unnest([revenue_fen, energy_kwh, order_count]) FROM trend
UNION ALL (
    SELECT 'prediction', prediction_id::VARCHAR, 'predictedLoad', predicted_load
    FROM prediction SEMI JOIN charging_station USING (station_id)
    ORDER BY prediction_time, station_id, prediction_id LIMIT 100
)
"""
