"""Jobs for wallet and membership reporting and payment processing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.defaults import SNAPSHOT_AT
from stationlake.operators import memberships, wallets
from stationlake.operators.messages import REQUEST_KEY, arrival_order, serial_number
from stationlake.sources.scratch import materialize
from stationlake.sources.tables import read_table, read_tables
from stationlake.sources.warehouse import Warehouse


def wallet_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each user's ledger entries with a running balance as ``wallet_ledger``.

    Entries are successful recharges and membership purchases, and completed orders. Amounts are used as
    stored, so duplicate postings remain visible.
    """
    warehouse = Warehouse(spark, output_dir, data_dir)
    return warehouse.publish(
        "wallet_ledger",
        wallets.build_ledger(*map(warehouse.read, ("wallet_record", "charging_order"))),
    )


def wallet_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each stored wallet balance against recharges minus spending.

    Returns one row per user. Unpaid bills are reported but not deducted. Mismatches are published as
    ``wallet_mismatch``.
    """
    warehouse = Warehouse(spark, output_dir, data_dir)
    report = materialize(
        wallets.reconcile_balances(
            *map(warehouse.read, ("app_user", "wallet_record", "charging_order"))
        )
    )
    warehouse.publish("wallet_mismatch", report.where(~F.col("reconciled")))
    return report


def settle_pending_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = SNAPSHOT_AT,
) -> DataFrame:
    """Settle pending orders from wallets, oldest first, skipping bills that exceed the remaining balance.

    Paid orders, their coupons and the balances are updated in one transaction. Paid orders are marked
    completed, so a rerun never charges them twice.
    """
    warehouse = Warehouse(spark, output_dir, data_dir)
    users = warehouse.read("app_user")
    outcomes = materialize(
        wallets.settle_pending_bills(warehouse.read("charging_order"), users, now)
    )
    paid_orders = outcomes.where(F.col("outcome") == "paid")
    order_updates = paid_orders.select(
        "order_id", F.col("new_status").alias("status"), "paid_at"
    )
    locked_coupons = (
        warehouse.read("coupon")
        .where(F.col("status") == "LOCKED")
        .drop("status", "used_at")
    )
    coupon_updates = paid_orders.select(
        "order_id", F.lit("USED").alias("status"), F.col("paid_at").alias("used_at")
    )
    with warehouse.transaction() as txn:
        txn.update("charging_order", order_updates, "order_id")
        txn.upsert(
            "app_user",
            wallets.apply_balance_deltas(users, paid_orders, -F.col("amount_fen")),
            ["user_id"],
        )
        txn.upsert(
            "coupon", locked_coupons.join(coupon_updates, "order_id"), ["coupon_id"]
        )
    return outcomes


def post_recharges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Post each valid recharge request exactly once, publishing its ``recharge_record`` with the new balance.

    Subsequent runs process only messages without a ``recharge_outcome``, and still detect retries of
    previously posted requests. Returns the outcomes of all runs.
    """
    warehouse = Warehouse(spark, output_dir, data_dir)
    users = warehouse.read("app_user")
    messages = warehouse.unanswered("recharge_outcome")
    existing_records = warehouse.read_if_published("recharge_record")
    with warehouse.transaction() as txn:
        txn.append(
            "recharge_outcome",
            wallets.process_recharges(messages, users, existing_records),
        )
        posted_recharges = txn.written("recharge_outcome").where(
            F.col("outcome") == "posted"
        )
        records = posted_recharges.select(
            serial_number("R").alias("record_no"),
            *REQUEST_KEY,
            F.col("posted_fen").alias("amount_fen"),
            "balance_after_fen",
            F.col("received_at").alias("created_at"),
        )
        txn.append("recharge_record", records)
        txn.upsert(
            "app_user",
            wallets.apply_balance_deltas(users, posted_recharges, "posted_fen"),
            ["user_id"],
        )
    return warehouse.read("recharge_outcome").drop("received_at", "request_id")


def purchase_memberships(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalogue_path: str | None = None,
) -> DataFrame:
    """Charge membership purchases to wallets, publishing each ``membership_purchase`` with its account update.

    Uses the default products, or those on sale in the Parquet table at ``catalogue_path``.
    Subsequent runs process only messages without a ``purchase_outcome``.
    """
    warehouse = Warehouse(spark, output_dir, data_dir)
    outcomes = memberships.process_purchases(
        warehouse.unanswered("purchase_outcome"),
        warehouse.read("app_user"),
        read_catalogue(spark, catalogue_path),
        warehouse.read_if_published("membership_purchase"),
    )
    with warehouse.transaction() as txn:
        txn.append("purchase_outcome", outcomes)
        purchases = txn.written("purchase_outcome").where(
            F.col("outcome") == "purchased"
        )
        records = purchases.select(
            serial_number("MP").alias("purchase_no"),
            *REQUEST_KEY,
            "product_no",
            F.col("paid_fen").alias("amount_fen"),
            "balance_after_fen",
            "expires_at",
            F.col("received_at").alias("created_at"),
        )
        user_updates = purchases.groupBy("user_id").agg(
            F.max_by("balance_after_fen", arrival_order()).alias("balance_fen"),
            F.lit(1).alias("is_member"),
            F.max("expires_at").alias("membership_expires_at"),
            F.max_by("service_fee_discount_bps", arrival_order()).alias(
                "membership_discount_bps"
            ),
        )
        txn.append("membership_purchase", records)
        txn.update("app_user", user_updates, "user_id")
    return warehouse.read("purchase_outcome").select(
        "message_id",
        "user_id",
        "outcome",
        "paid_fen",
        "balance_after_fen",
        "expires_at",
    )


def wallet_request_replay(
    spark: SparkSession, data_dir: str, catalogue_path: str | None = None
) -> DataFrame:
    """Compute each user's closing balance by replaying recharges, membership purchases and settlements in order.

    A payment succeeds only if the balance at that point covers it. A request succeeds at most
    once, and failed requests may be retried.
    """
    tables = read_tables(spark, data_dir, "api_message", "app_user", "charging_order")
    return wallets.replay_wallet_requests(
        *tables, read_catalogue(spark, catalogue_path)
    )


def membership_expiry_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validity period of each recorded membership purchase.

    An early renewal starts when the previous period ends, so no days are lost. ``spell_no`` increments
    after each lapse in membership.
    """
    return memberships.compute_membership_periods(
        read_table(spark, data_dir, "wallet_record")
    )


def membership_product_sales(
    spark: SparkSession, data_dir: str, catalogue_path: str | None = None
) -> DataFrame:
    """Return the purchase count, distinct buyer count and revenue for each membership product on sale."""
    records = read_table(spark, data_dir, "wallet_record")
    return memberships.summarize_product_sales(
        records, read_catalogue(spark, catalogue_path)
    )


def refresh_membership_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = SNAPSHOT_AT,
) -> DataFrame:
    """Recompute each account's membership status from its expiry, and merge the changed accounts into ``app_user``.

    The stored flag dates from the user's last login and may be stale. Expired members lose their
    discount; accounts that predate memberships get the defaults.
    """
    warehouse = Warehouse(spark, output_dir, data_dir)
    refreshed = memberships.refresh_memberships(warehouse.read("app_user"), now)
    user_updates = refreshed.where("changed").select(
        "user_id",
        "is_member",
        F.col("expires_at").alias("membership_expires_at"),
        F.col("discount_bps").alias("membership_discount_bps"),
    )
    with warehouse.transaction() as txn:
        txn.update("app_user", user_updates, "user_id")
    return refreshed


def read_catalogue(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the membership product catalogue from Parquet, or return the default one if ``path`` is None."""
    return (
        memberships.build_default_catalogue(spark)
        if path is None
        else spark.read.parquet(path)
    )
