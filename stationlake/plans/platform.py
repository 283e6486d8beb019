"""Replay the API message log and the device log against the full snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.concurrency import run_concurrently
from stationlake.defaults import GATEWAY_LOG_END
from stationlake.functions.columns import union_all
from stationlake.functions.times import timestamp_literal
from stationlake.operators import accounts, coupons, fleet
from stationlake.operators.messages import filter_by_type
from stationlake.operators.operation_log import LOG_KEY, LOG_TABLE, build_log_rows
from stationlake.operators.platform import bids, outcome, votes
from stationlake.operators.platform.newcomers import Newcomers
from stationlake.operators.ranking import get_next_id, with_global_row_number
from stationlake.session import with_adaptive_broadcasts
from stationlake.sources.scratch import materialize
from stationlake.sources.tables import read_tables
from stationlake.sources.warehouse import Warehouse

_SNAPSHOT_TABLES = (
    "app_user",
    "charging_station",
    "charging_pile",
    "charging_order",
    "coupon",
)


def platform_request_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_end: datetime = GATEWAY_LOG_END,
) -> DataFrame:
    """Apply all requests and device events to the snapshot under all business rules and return the audit log.

    Unlike the single-purpose replays, effects propagate across rules: a freeze blocks a booking, or a
    fault triggers a bill that exhausts the wallet, leaving an unpaid order that blocks the next booking.
    A login ends an expired membership, and users and piles created in the log are included from their
    creation time. Users, stations, piles, orders, coupons, wallet records and ``operation_log`` are
    published in one transaction. Each run starts from the snapshot, so reruns are idempotent.
    """
    root = _replay(with_adaptive_broadcasts(spark), data_dir, output_dir, log_end)
    return Warehouse(spark, root).read(LOG_TABLE).drop(*LOG_KEY)


def _replay(
    spark: SparkSession, data_dir: str, output_dir: str | None, log_end: datetime
) -> str:
    """Replay both logs, publish the updated tables and return the warehouse root directory."""
    base_snapshot = bids.Snapshot(*read_tables(spark, data_dir, *_SNAPSHOT_TABLES))
    messages, frames, wallet_records = read_tables(
        spark, data_dir, "api_message", "device_frame", "wallet_record"
    )
    logins, new_stations = run_concurrently(
        spark,
        lambda: materialize(accounts.parse_login_requests(messages)),
        lambda: materialize(
            fleet.validate_station_requests(messages, base_snapshot.stations).where(
                F.col("refusal").isNull()
            )
        ),
    )
    new_entities = Newcomers.of(base_snapshot, logins, new_stations)
    snapshot, messages = new_entities.added_to(
        base_snapshot
    ), new_entities.timely_messages(messages)
    issued_coupons, device_signals, requests = run_concurrently(
        spark,
        lambda: materialize(
            coupons.select_issue_messages(messages, snapshot.coupons, snapshot.users)
        ),
        lambda: bids.build_device_signals(
            frames,
            snapshot.piles,
            timestamp_literal(log_end),
            new_entities.timely_frames,
        ),
        lambda: bids.get_user_requests(messages, logins, snapshot.users),
    )
    candidate_bids, wallet_requests = run_concurrently(
        spark,
        lambda: bids.all_bids(
            snapshot, messages, requests, issued_coupons, device_signals
        ),
        lambda: votes.build_wallet_requests(requests, snapshot.users),
    )
    converged = votes.vote_until_converged(
        candidate_bids,
        wallet_requests,
        filter_by_type(requests, "USER_LOGIN"),
        device_signals,
        snapshot,
    )
    wallet_transactions = union_all(
        filter_by_type(wallet_requests, "USER_RECHARGE"), converged.payments
    )

    pile_changes, new_wallet_records = run_concurrently(
        spark,
        lambda: materialize(
            outcome.get_pile_changes(converged.bids, device_signals, snapshot.piles)
        ),
        lambda: _with_ids(
            outcome.wallet_records(wallet_transactions),
            ["created_at", "record_no"],
            wallet_records,
        ),
    )
    changed_piles = snapshot.piles.drop("status", "current_order_id").join(
        outcome.compute_final_pile_states(pile_changes), "pile_id"
    )
    unchanged_new_piles = new_entities.piles.drop("created_by").join(
        pile_changes, "pile_id", "left_anti"
    )
    upserts_by_table = {
        "app_user": outcome.build_user_rows(
            converged.memberships, requests, wallet_transactions, snapshot.users
        ),
        "charging_station": new_entities.stations,
        "charging_pile": union_all(changed_piles, unchanged_new_piles),
        "charging_order": outcome.build_order_rows(converged.bids, snapshot.orders),
        "coupon": outcome.build_coupon_rows(
            converged.bids, snapshot.coupons, issued_coupons
        ),
        "wallet_record": new_wallet_records.select(*wallet_records.columns),
    }
    audit_log = union_all(
        outcome.build_order_log(converged.bids),
        outcome.build_pile_log(pile_changes),
        outcome.build_freeze_log(requests),
        build_log_rows(issued_coupons, "COUPON_ISSUE", "USER"),
        build_log_rows(new_stations, "STATION_CREATE", "STATION"),
    )
    warehouse = Warehouse(spark, output_dir, data_dir)
    with warehouse.transaction() as txn:
        txn.replace(LOG_TABLE, audit_log)
        for (table_name, upserts_df), base_df in zip(
            upserts_by_table.items(),
            read_tables(spark, data_dir, *upserts_by_table),
            strict=True,
        ):
            txn.replace(table_name, base_df)
            txn.upsert(table_name, upserts_df, base_df.columns[:1])
    return warehouse.root


def _with_ids(df: DataFrame, order_by: list[str], target_df: DataFrame) -> DataFrame:
    return with_global_row_number(
        df, order_by, target_df.columns[0], get_next_id(target_df, target_df.columns[0])
    )
