"""DuckDB reference queries for the wallet reports. Sequential payment jobs are tested against simple replays."""

from stationlake.plans.shared_sql import NOW

WALLET_LEDGER_SQL = """
WITH entries AS (
    SELECT kind AS source, record_id AS source_id, user_id, created_at AS entry_at,
        if(kind = 'RECHARGE', amount_fen, -amount_fen) AS delta_fen
    FROM wallet_record WHERE status = 'SUCCESS' AND kind IN ('RECHARGE', 'MEMBERSHIP')
    UNION ALL
    SELECT 'ORDER', order_id, user_id, coalesce(paid_at, created_at), -amount_fen
    FROM charging_order WHERE status = 'COMPLETED'
)
SELECT source, source_id, user_id, row_number() OVER w AS entry_no, entry_at, delta_fen,
    (sum(delta_fen) OVER w)::BIGINT AS balance_after_fen
FROM entries WINDOW w AS (
    PARTITION BY user_id ORDER BY entry_at, list_position(['RECHARGE', 'MEMBERSHIP', 'ORDER'], source), source_id
)
"""


def _total_amount_sql(table: str, condition: str) -> str:
    return f"(SELECT coalesce(sum(amount_fen), 0)::BIGINT FROM {table} t WHERE t.user_id = u.user_id AND {condition})"


WALLET_RECONCILIATION_SQL = f"""
SELECT * EXCLUDE (stored), recharged_fen - membership_fen - charged_fen AS expected_fen, stored AS balance_fen,
    stored - expected_fen AS difference_fen, difference_fen = 0 AS reconciled
FROM (
    SELECT user_id, balance_fen AS stored,
        {_total_amount_sql("wallet_record", "t.status = 'SUCCESS' AND kind = 'RECHARGE'")} AS recharged_fen,
        {_total_amount_sql("wallet_record", "t.status = 'SUCCESS' AND kind = 'MEMBERSHIP'")} AS membership_fen,
        {_total_amount_sql("charging_order", "t.status = 'COMPLETED'")} AS charged_fen,
        {_total_amount_sql("charging_order", "t.status = 'PENDING_PAYMENT'")} AS pending_fen
    FROM app_user u
)
"""

REFRESH_MEMBERSHIP_STATUS_SQL = f"""
SELECT user_id, runs AS is_member,
    if(runs, ceil((epoch(membership_expires_at) - epoch({NOW})) / 86400), 0)::INT AS remaining_days,
    CASE WHEN runs THEN membership_expires_at END AS expires_at,
    if(runs, least(greatest(stored_bps, 0), 10000), 10000) AS discount_bps,
    runs <> was_member OR expires_at IS DISTINCT FROM membership_expires_at OR discount_bps <> stored_bps AS changed
FROM (
    SELECT user_id, membership_expires_at, coalesce(membership_expires_at > {NOW}, false) AS runs,
        coalesce(is_member, 0) <> 0 AS was_member, coalesce(membership_discount_bps, 10000) AS stored_bps
    FROM app_user
)
"""

MEMBERSHIP_PRODUCT_SALES_SQL = """
WITH cards(product_no, duration_days, sale_price_fen, service_fee_discount_bps, position) AS (
    VALUES ('VIP-MONTH', 30, 64800, 8000, 1), ('VIP-SEASON', 90, 99900, 8000, 2)
)
SELECT c.*, count(record_id) AS purchases, count(DISTINCT user_id) AS buyers,
    coalesce(sum(amount_fen), 0)::BIGINT AS revenue_fen
FROM cards c LEFT JOIN wallet_record r ON r.product_no = c.product_no AND kind = 'MEMBERSHIP' AND status = 'SUCCESS'
GROUP BY ALL
"""
