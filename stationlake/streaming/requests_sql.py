"""DuckDB SQL for the expected output of the request and order streams after all rows are processed."""

from stationlake.plans import dashboard_sql
from stationlake.plans.shared_sql import requests_subquery, string, whole_number

STREAM_DASHBOARD_REFRESH_SQL = dashboard_sql.PUBLISH_DASHBOARD_SNAPSHOT_SQL

STREAM_REQUEST_DEDUPE_SQL = f"""
SELECT user_id, request_id, message_id, received_at, {whole_number("amountFen", 1, 100000000)} AS amount_fen,
    count(*) OVER w - 1 AS duplicates
FROM {requests_subquery("USER_RECHARGE")} JOIN app_user USING (user_id) WHERE status = 'NORMAL' AND amount_fen IS NOT NULL
WINDOW w AS (PARTITION BY user_id, request_id) QUALIFY row_number() OVER (w ORDER BY received_at, message_id) = 1
"""

STREAM_TOPIC_LATEST_SQL = f"""
WITH pushes AS (
    SELECT *, {string("topic")} AS topic, coalesce(json_type(body, '$.data') = 'OBJECT', false) AS good
    FROM {requests_subquery("DASHBOARD_UPDATE")}
)
SELECT topic, last(message_id ORDER BY received_at, message_id) FILTER (good) AS message_id,
    max(received_at) FILTER (good) AS received_at,
    last(payload ORDER BY received_at, message_id) FILTER (good) AS payload,
    count(*) FILTER (good) AS accepted, count(*) FILTER (NOT good) AS ignored
FROM (SELECT unnest(['summary', 'pileStatus', 'revenueTrend', 'prediction']) AS topic)
LEFT JOIN pushes USING (topic) GROUP BY topic
"""
