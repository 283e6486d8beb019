"""Wallet ledgers, recharges and bill settlement."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.domain import MESSAGE_SORT_COLUMNS
from stationlake.functions.columns import (
    case_when,
    map_lookup,
    null_as_zero,
    sum_where,
    union_all,
)
from stationlake.functions.times import timestamp_literal
from stationlake.operators import memberships
from stationlake.operators.messages import (
    BODY,
    REQUEST_KEY,
    get_first_per_key,
    filter_by_type,
    with_fields,
)
from stationlake.operators.spending import apply_debits_in_order
from stationlake.operators.timeline import SUM, Timeline, row_number, running
from stationlake.sources.scratch import materialize

MAX_RECHARGE_FEN = 100_000_000

# Credits sort before debits with the same timestamp, to avoid a spurious dip in the running balance.
_LEDGER_SOURCES = ("RECHARGE", "MEMBERSHIP", "ORDER")


def build_ledger(records: DataFrame, orders: DataFrame) -> DataFrame:
    """Build each user's ledger of recharges, memberships and paid orders, with a running balance."""
    entries = _build_wallet_transactions(records, orders).where(
        F.col("source").isin(*_LEDGER_SOURCES)
    )
    delta = F.when(F.col("source") == "RECHARGE", F.col("amount_fen")).otherwise(
        -F.col("amount_fen")
    )
    precedence = map_lookup(
        "source", {source: index for index, source in enumerate(_LEDGER_SOURCES)}
    )
    entries = entries.withColumns({"delta_fen": delta, "precedence": precedence})
    return (
        Timeline.of(entries, ["user_id"], ["entry_at", "precedence", "source_id"])
        .scan(entry_no=row_number(), balance_after_fen=running(SUM, "delta_fen"))
        .rows.select(
            "source",
            "source_id",
            "user_id",
            "entry_no",
            "entry_at",
            "delta_fen",
            "balance_after_fen",
        )
    )


def reconcile_balances(
    users: DataFrame, records: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compare each user's stored balance with the balance computed from their transactions."""
    column_by_source = {
        "RECHARGE": "recharged_fen",
        "MEMBERSHIP": "membership_fen",
        "ORDER": "charged_fen",
        "BILL": "pending_fen",
    }
    sums = [
        sum_where(F.col("source") == source, "amount_fen").alias(name)
        for source, name in column_by_source.items()
    ]
    expected = F.col("recharged_fen") - F.col("membership_fen") - F.col("charged_fen")
    difference = F.col("balance_fen") - expected
    return (
        users.select("user_id", "balance_fen")
        .join(
            _build_wallet_transactions(records, orders).groupBy("user_id").agg(*sums),
            "user_id",
            "left",
        )
        .fillna(0)
        .select(
            "user_id",
            *column_by_source.values(),
            expected.alias("expected_fen"),
            "balance_fen",
            difference.alias("difference_fen"),
            (difference == 0).alias("reconciled"),
        )
    )


def settle_pending_bills(
    orders: DataFrame, users: DataFrame, now: datetime
) -> DataFrame:
    """Return the outcome of settling each user's pending bills oldest first, skipping unaffordable ones."""
    pending = _get_pending_orders(orders).select(
        "order_id", "user_id", "amount_fen", "created_at"
    )
    wallets = users.select("user_id", F.col("balance_fen").alias("funds_fen"))
    debits = pending.join(wallets, "user_id").withColumn("token", F.col("order_id"))
    is_paid = F.col("accepted")
    processed = apply_debits_in_order(
        Timeline.of(debits, ["user_id"], ["created_at", "order_id"], sized_by=pending)
    )
    processed = processed.scan(spent=running(SUM, F.when(is_paid, F.col("amount_fen"))))
    outcome = case_when(
        (is_paid, "paid"), (~is_paid, "insufficient_balance"), otherwise="unknown_user"
    )
    return union_all(
        processed.rows, pending.join(users, "user_id", "left_anti")
    ).select(
        "order_id",
        "user_id",
        "amount_fen",
        outcome.alias("outcome"),
        F.when(is_paid, "COMPLETED").otherwise("PENDING_PAYMENT").alias("new_status"),
        F.when(is_paid, timestamp_literal(now)).alias("paid_at"),
        (F.col("funds_fen") - null_as_zero("spent")).alias("balance_after_fen"),
    )


def apply_balance_deltas(
    users: DataFrame, transactions: DataFrame, delta: Column | str
) -> DataFrame:
    """Add the sum of ``delta`` to each user's balance, returning only users with transactions."""
    net_deltas = transactions.groupBy("user_id").agg(F.sum(delta).alias("_delta"))
    return (
        users.join(net_deltas, "user_id")
        .withColumn("balance_fen", F.col("balance_fen") + F.col("_delta"))
        .drop("_delta")
    )


def parse_recharge_requests(messages: DataFrame) -> DataFrame:
    """Parse ``amount_fen`` from recharge messages, using null for invalid amounts. Supports streaming input."""
    requests = filter_by_type(messages, "USER_RECHARGE").select(
        *MESSAGE_SORT_COLUMNS, *REQUEST_KEY, "payload"
    )
    return with_fields(
        requests, amount_fen=BODY["amountFen"].whole_number(1, MAX_RECHARGE_FEN)
    )


def validate_recharges(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Return recharge requests with the user's ``balance_fen`` and a ``refusal`` reason (null if valid)."""
    rejection_reason = case_when(
        (F.col("amount_fen").isNull(), "invalid_amount"),
        (F.col("status").isNull(), "unknown_user"),
        (F.col("status") != "NORMAL", "user_frozen"),
    )
    accounts = users.select("user_id", "status", "balance_fen")
    return (
        parse_recharge_requests(messages)
        .join(accounts, "user_id", "left")
        .withColumn("refusal", rejection_reason)
        .drop("status")
    )


def process_recharges(
    messages: DataFrame, users: DataFrame, existing_postings: DataFrame | None
) -> DataFrame:
    """Post valid recharge requests idempotently. Retries report the balance after the original posting."""
    requests = materialize(validate_recharges(messages, users))
    deduplicated = get_first_per_key(
        requests.where(F.col("refusal").isNull()),
        REQUEST_KEY,
        "amount_fen",
        "balance_fen",
    )
    if existing_postings is not None:
        deduplicated = deduplicated.join(
            existing_postings, list(REQUEST_KEY), "left_anti"
        )
    postings = (
        Timeline.of(deduplicated, ["user_id"], MESSAGE_SORT_COLUMNS, sized_by=requests)
        .scan(added=running(SUM, "amount_fen"))
        .rows.withColumn("balance_after_fen", F.col("balance_fen") + F.col("added"))
        .select(
            *REQUEST_KEY, F.col("message_id").alias("posted_by"), "balance_after_fen"
        )
    )
    if existing_postings is not None:
        postings = union_all(
            postings, existing_postings.select(*REQUEST_KEY, "balance_after_fen")
        )
    is_original = F.col("message_id") == F.col("posted_by")
    return requests.join(postings, list(REQUEST_KEY), "left").select(
        *MESSAGE_SORT_COLUMNS,
        *REQUEST_KEY,
        F.coalesce(
            "refusal", F.when(is_original, "posted").otherwise("duplicate")
        ).alias("outcome"),
        F.when(is_original, F.col("amount_fen")).otherwise(0).alias("posted_fen"),
        F.when(F.col("refusal").isNull(), F.col("balance_after_fen")).alias(
            "balance_after_fen"
        ),
    )


def replay_wallet_requests(
    messages: DataFrame, users: DataFrame, orders: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Replay recharges, purchases and settlements against each user's balance and return per-user totals.

    Recharges never depend on the balance, so they are simply added to each debit's funds as a running sum.
    """
    recharges = get_first_per_key(
        parse_recharge_requests(messages).dropna(), REQUEST_KEY, "amount_fen"
    )
    purchases = memberships.parse_purchase_requests(messages, catalogue).dropna(
        subset="amount_fen"
    )
    settlements = filter_by_type(messages, "ORDER_SETTLE").join(
        _get_pending_orders(orders), ["order_id", "user_id"]
    )
    attempts = union_all(
        _build_attempts(recharges, "recharged_fen", "request_id"),
        _build_attempts(purchases, "membership_fen", "request_id"),
        _build_attempts(settlements, "settled_fen", "order_id"),
    )
    is_allowed = (F.col("status") == "NORMAL") | (F.col("kind") == "settled_fen")
    attempts = materialize(
        attempts.join(
            users.select("user_id", "status", "balance_fen"), "user_id"
        ).where(is_allowed)
    )

    is_credit = F.col("kind") == "recharged_fen"
    debits = (
        Timeline.of(attempts, ["user_id"], MESSAGE_SORT_COLUMNS)
        .scan(added=running(SUM, F.when(is_credit, F.col("amount_fen"))))
        .with_columns(funds_fen=F.col("balance_fen") + null_as_zero("added"))
        .transform(lambda df: df.where(~is_credit))
    )
    successes = union_all(
        attempts.where(is_credit), apply_debits_in_order(debits).rows.where("accepted")
    )
    requests = filter_by_type(
        messages, "USER_RECHARGE", "MEMBERSHIP_PURCHASE", "ORDER_SETTLE"
    )
    kinds = ("recharged_fen", "membership_fen", "settled_fen")
    totals = (
        union_all(
            successes.select("user_id", "kind", "amount_fen"),
            requests.select("user_id", "message_id"),
        )
        .groupBy("user_id")
        .agg(
            *(
                sum_where(F.col("kind") == kind, "amount_fen").alias(kind)
                for kind in kinds
            ),
            F.count("kind").alias("succeeded"),
            (F.count("message_id") - F.count("kind")).alias("failed"),
        )
    )
    closing_balance = (
        F.col("balance_fen")
        + F.col("recharged_fen")
        - F.col("membership_fen")
        - F.col("settled_fen")
    )
    return totals.join(users, "user_id").select(
        *totals.columns, closing_balance.alias("closing_fen")
    )


def _build_attempts(requests: DataFrame, kind: str, idempotency_key: str) -> DataFrame:
    token = F.concat_ws(" ", F.lit(kind), idempotency_key)
    return requests.select(
        *MESSAGE_SORT_COLUMNS,
        "user_id",
        "amount_fen",
        F.lit(kind).alias("kind"),
        token.alias("token"),
    )


def _get_pending_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("status") == "PENDING_PAYMENT")


def _build_wallet_transactions(records: DataFrame, orders: DataFrame) -> DataFrame:
    """Union successful wallet records, paid orders (source ORDER) and unpaid bills (source BILL)."""
    posted = records.where(
        (F.col("status") == "SUCCESS") & F.col("kind").isin("RECHARGE", "MEMBERSHIP")
    )
    billed = orders.where(F.col("status").isin("COMPLETED", "PENDING_PAYMENT"))
    columns = ("source", "source_id", "user_id", "entry_at", "amount_fen")
    source = F.when(F.col("status") == "COMPLETED", "ORDER").otherwise("BILL")
    return union_all(
        posted.select("kind", "record_id", "user_id", "created_at", "amount_fen").toDF(
            *columns
        ),
        billed.select(
            source,
            "order_id",
            "user_id",
            F.coalesce("paid_at", "created_at"),
            "amount_fen",
        ).toDF(*columns),
    )
