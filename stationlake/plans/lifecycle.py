"""Jobs that apply bookings, order transitions, coupon requests and restarts from the message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.concurrency import run_concurrently
from stationlake.domain import BUSY_PILE_STATUSES
from stationlake.functions.columns import union_all
from stationlake.operators import accounts, booking, coupons, devices, lifecycle
from stationlake.operators.operation_log import LOG_KEY, LOG_TABLE, build_log_rows
from stationlake.operators.ranking import rank_newest_first
from stationlake.sources.scratch import materialize
from stationlake.sources.tables import read_table, read_tables
from stationlake.sources.warehouse import Warehouse

_BOOKING_TABLES = ("app_user", "charging_order", "charging_pile", "charging_station")


def booking_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each booking against the stored tables and return its eligibility and tariff.

    Requests are evaluated independently. ``verdict`` is the first failed user, pile or coupon check,
    or ``eligible`` if all pass. Membership discounts apply to the service fee.
    """
    bookings = booking.validate_bookings(
        *read_tables(spark, data_dir, "api_message", *_BOOKING_TABLES)
    )
    return booking.check_eligibility(bookings, read_table(spark, data_dir, "coupon"))


def booking_admission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve conflicting bookings in arrival order, admitting at most one per user and per pile.

    Each admitted booking's CREATED order and RESERVED pile are published in one transaction. The order
    uses the ID from the request, or a new one if that ID is missing or already in use.
    """
    warehouse = Warehouse(spark, output_dir, data_dir)
    bookings = booking.validate_bookings(
        warehouse.unanswered("booking_request"), *map(warehouse.read, _BOOKING_TABLES)
    )
    with warehouse.transaction() as txn:
        txn.append("booking_request", bookings)
        candidates = txn.written("booking_request").where(F.col("refusal").isNull())
        txn.append("booking_outcome", booking.resolve_admission(candidates))
        admitted = txn.written("booking_outcome").where(F.col("outcome") == "admitted")
        admitted = booking.assign_unique_order_ids(
            admitted, warehouse.read("charging_order")
        )
        reservation_cols = F.lit("RESERVED").alias("status"), F.col("order_id").alias(
            "current_order_id"
        )
        txn.append("charging_order", booking.build_new_orders(admitted))
        txn.update(
            "charging_pile", admitted.select("pile_id", *reservation_cols), "pile_id"
        )
    return warehouse.read("booking_outcome").select(
        "message_id", "user_id", "pile_id", "outcome", "blocked_by"
    )


def order_lifecycle_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply order requests to ``charging_order`` chronologically, rejecting invalid state transitions.

    Each request is recorded in ``order_request`` with an ``applied`` flag, and later runs process only
    unrecorded requests. New orders are assigned a tariff and stopped orders are billed so that they can
    be settled later. Returns every order with its counts of applied and rejected requests.
    """
    warehouse = Warehouse(spark, output_dir, data_dir)
    orders = warehouse.read("charging_order")
    with warehouse.transaction() as txn:
        txn.append(
            "order_request",
            lifecycle.replay_order_requests(
                warehouse.unanswered("order_request"), orders
            ),
        )
        replayed_requests = txn.written("order_request")
        txn.append(
            "rejected_order_request",
            replayed_requests.where(~F.col("applied")).drop("applied"),
        )
        pricing_tables = map(
            warehouse.read, ("charging_pile", "charging_station", "app_user", "coupon")
        )
        txn.upsert(
            "charging_order",
            lifecycle.price_orders(
                lifecycle.get_changed_orders(orders, replayed_requests), *pricing_tables
            ),
            ["order_id"],
        )
    return (
        warehouse.read("charging_order")
        .select(
            "order_id",
            "user_id",
            "status",
            "start_at",
            "end_at",
            "paid_at",
            "cancelled_at",
        )
        .join(
            lifecycle.count_order_requests(warehouse.read("order_request")),
            "order_id",
            "left",
        )
        .fillna(0, ["applied", "rejected"])
    )


def pile_lifecycle_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay order requests against the stored piles and merge their final states into ``charging_pile``.

    A booking reserves an available pile. Start, stop and cancel requests apply only if their order holds
    the pile. Returns every pile with its counts of state transitions and rejected bookings.
    """
    messages, piles = read_tables(spark, data_dir, "api_message", "charging_pile")
    final_states = materialize(
        lifecycle.compute_final_pile_states(
            piles, lifecycle.resolve_pile_holds(messages, piles)
        )
    )
    with Warehouse(spark, output_dir, data_dir).transaction() as txn:
        changed_piles = final_states.where(F.col("transitions") > 0).select(
            "pile_id", "status", "current_order_id"
        )
        txn.update("charging_pile", changed_piles, "pile_id")
    return final_states


def coupon_lifecycle_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay coupon events, upsert the results into ``coupon`` and return each user's coupons, newest first.

    Admins issue coupons, and each issuance is logged. A booking by the owner locks the coupon; cancelling
    that order releases it, and settling the order permanently marks it as used.
    """
    messages, existing_coupons, users = read_tables(
        spark, data_dir, "api_message", "coupon", "app_user"
    )
    issued_coupons = materialize(
        coupons.select_issue_messages(messages, existing_coupons, users)
    )
    warehouse = Warehouse(spark, output_dir, data_dir)
    with warehouse.transaction() as txn:
        txn.insert_new(
            LOG_TABLE, build_log_rows(issued_coupons, "COUPON_ISSUE", "USER"), LOG_KEY
        )
        txn.upsert(
            "coupon",
            coupons.replay_coupon_events(existing_coupons, issued_coupons, messages),
            ["coupon_id"],
        )
    return rank_newest_first(
        warehouse.read("coupon"), ["user_id"], "issued_at", "coupon_id"
    ).select(
        "coupon_id",
        "user_id",
        "position",
        "discount_rate",
        "status",
        "order_id",
        "issued_at",
        "used_at",
    )


def restart_request_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check whether each pile restart request can be sent, and log the accepted requests.

    Requests for unknown, reserved, charging or already restarting piles are rejected. Otherwise, a pile
    that has never sent a heartbeat is ``unmanaged``, and one with no heartbeat for seven seconds is
    ``unreachable`` and goes OFFLINE.
    """
    tables = read_tables(
        spark, data_dir, "api_message", "charging_pile", "device_frame"
    )
    evaluated_requests = materialize(devices.evaluate_restart_requests(*tables))
    with Warehouse(spark, output_dir).transaction() as txn:
        accepted_requests = evaluated_requests.where(
            ~F.col("outcome").isin("busy", "unknown_pile")
        )
        txn.insert_new(
            LOG_TABLE,
            build_log_rows(accepted_requests, "PILE_RESTART", "PILE"),
            LOG_KEY,
        )
    return evaluated_requests.select(
        "message_id",
        "pile_id",
        "outcome",
        "before_status",
        "after_status",
        "last_beat_at",
    )


def build_operation_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconstruct the audit log of order, pile and user changes and insert it into ``operation_log``.

    Order transitions, pile transitions, freezes and restarts are replayed independently from the stored
    tables. Log IDs are derived from the change itself, so reruns are idempotent.
    """
    table_names = ("api_message", "charging_order", "charging_pile", "app_user")
    messages, orders, piles, users = read_tables(spark, data_dir, *table_names)
    order_changes, pile_changes, freezes = run_concurrently(
        spark,
        lambda: lifecycle.get_order_changes(
            lifecycle.replay_order_requests(messages, orders)
        ),
        lambda: lifecycle.get_pile_changes(
            lifecycle.resolve_pile_holds(messages, piles)
        ),
        lambda: accounts.freeze_changes(messages, users),
    )
    restarts = devices.get_restart_requests(messages, piles).where(
        ~F.col("before_status").isin(*BUSY_PILE_STATUSES)
    )
    audit_log = union_all(
        build_log_rows(order_changes, "ORDER_STATE_CHANGE", "ORDER"),
        build_log_rows(pile_changes, "PILE_STATUS_CHANGE", "PILE"),
        accounts.build_freeze_audit_log(freezes),
        build_log_rows(
            restarts.withColumn("after_status", F.lit("RESTARTING")),
            "PILE_RESTART",
            "PILE",
        ),
    )
    audit_log = materialize(audit_log)
    with Warehouse(spark, output_dir).transaction() as txn:
        txn.insert_new(LOG_TABLE, audit_log, LOG_KEY)
    return audit_log.drop(*LOG_KEY)
