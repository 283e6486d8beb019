"""DuckDB reference query for account freeze and unfreeze requests."""

FREEZE_CHANGES_SQL = """
SELECT message_id, user_id, admin_id, coalesce(lag(wanted) OVER w, status) AS before_status, wanted AS after_status,
    before_status <> wanted AS changed, lead(message_id) OVER w IS NULL AS is_final
FROM (
    SELECT *, if(message_type = 'ADMIN_USER_FREEZE', 'FROZEN', 'NORMAL') AS wanted
    FROM api_message WHERE message_type IN ('ADMIN_USER_FREEZE', 'ADMIN_USER_UNFREEZE')
) JOIN app_user USING (user_id) WINDOW w AS (PARTITION BY user_id ORDER BY received_at, message_id)
"""
