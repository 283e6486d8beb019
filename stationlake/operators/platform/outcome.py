"""Build business table and audit log rows from granted bids and accepted debits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.columns import (
    case_when,
    null_as_false,
    map_lookup,
    named_struct,
    null_as_zero,
    union_all,
)
from stationlake.operators import coupons, liveness
from stationlake.operators.messages import filter_by_type, serial_number
from stationlake.operators.operation_log import build_log_rows
from stationlake.operators.orders import charge_metrics
from stationlake.operators.platform.bids import BOOKING, FREEZES, RESTART, WAIT_OVER_ID
from stationlake.operators.platform.votes import (
    charge_seconds,
    is_billed,
    is_granted,
    with_pile_statuses,
    event_timestamp,
)


def build_order_rows(bids: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the final rows for newly booked and previously active orders."""
    is_stopped = is_billed() & F.col("ended").isNotNull()
    is_new = F.col("kind") == BOOKING
    booking_columns = (
        "user_id",
        "station_id",
        "pile_id",
        "coupon_id",
        "price_fen_per_kwh",
        "service_fee_fen_per_kwh",
    )
    cancel_reason = F.coalesce(map_lookup("cut_by", liveness.CANCEL_REASONS), "reason")
    updates = {
        **{
            name: F.when(is_new, F.col(name))
            for name in (*booking_columns, "discount_rate")
        },
        "order_no": F.when(is_new, serial_number("O")),
        "created_at": F.col("received_at"),
        "status": _final_order_status(),
        "start_at": event_timestamp("started"),
        "end_at": F.when(is_stopped, event_timestamp("ended")),
        **{
            name: F.when(is_stopped, value).when(is_new, 0)
            for name, value in charge_metrics(charge_seconds()).items()
        },
        "paid_at": event_timestamp("paid"),
        "cancelled_at": F.when(_is_cancelled(), event_timestamp("ended")),
        "cancel_reason": F.when(_is_cancelled(), cancel_reason),
    }
    return _merge_changes(
        _get_granted_orders(bids).select(
            "order_id", named_struct(**updates).alias("new")
        ),
        orders,
        "order_id",
    )


def build_order_log(bids: DataFrame) -> DataFrame:
    """Build one audit row per order status transition."""
    status_before_end = F.when(is_billed(), "CHARGING").otherwise("CREATED")
    transitions = (
        (F.when(F.col("kind") == BOOKING, F.col("at")), None, "CREATED"),
        (F.col("started"), "CREATED", "CHARGING"),
        (
            F.col("ended"),
            status_before_end,
            F.when(is_billed(), "PENDING_PAYMENT").otherwise("CANCELLED"),
        ),
        (F.col("paid"), "PENDING_PAYMENT", "COMPLETED"),
    )
    transition_structs = (
        named_struct(at=position, before_status=F.lit(old), after_status=F.lit(new))
        for position, old, new in transitions
    )
    changes = (
        _get_granted_orders(bids)
        .select("order_id", F.inline(F.array(*transition_structs)))
        .dropna(subset="at")
    )
    return _build_audit_rows(changes, F.lit("ORDER_STATE_CHANGE"), "ORDER")


def get_pile_changes(
    bids: DataFrame, signals: DataFrame, piles: DataFrame
) -> DataFrame:
    """Return every pile status change caused by bookings, restarts or device events."""
    is_restart = F.col("kind") == RESTART
    end_status = F.when(is_restart, F.coalesce("leaves", "pile_state")).when(
        F.col("cut_by").isNull(), "AVAILABLE"
    )
    transitions = (
        ("at", map_lookup("kind", {BOOKING: "RESERVED", RESTART: "RESTARTING"})),
        ("started", F.lit("CHARGING")),
        ("ended", end_status),
    )
    transition_structs = (
        named_struct(at=position, step=F.lit(step), sets=status)
        for step, (position, status) in enumerate(transitions)
    )
    events = bids.where(is_granted()).select(
        "pile_id",
        "order_id",
        "admin_id",
        F.when(is_restart, "PILE_RESTART")
        .otherwise("PILE_STATUS_CHANGE")
        .alias("action"),
        F.when(is_restart, F.col("ended")).alias("deaf_until"),
        F.inline(F.array(*transition_structs)),
    )
    statuses = with_pile_statuses(
        events.dropna(subset=["pile_id", "at", "sets"]), signals, piles
    )
    return statuses.where(F.col("before_status") != F.col("after_status"))


def compute_final_pile_states(changes: DataFrame) -> DataFrame:
    """Return the final status and current order of each pile in :func:`get_pile_changes`."""
    current_order_id = F.when(
        F.col("after_status").isin("RESERVED", "CHARGING"), F.col("order_id")
    )
    latest_change = F.max(
        named_struct(
            at="at",
            step="step",
            status="after_status",
            current_order_id=current_order_id,
        )
    )
    return (
        changes.groupBy("pile_id")
        .agg(latest_change.alias("last"))
        .select("pile_id", "last.status", "last.current_order_id")
    )


def build_pile_log(changes: DataFrame) -> DataFrame:
    """Build one audit row per change from :func:`get_pile_changes`."""
    return _build_audit_rows(changes, F.col("action"), "PILE")


def build_freeze_log(requests: DataFrame) -> DataFrame:
    """Build one audit row per freeze or unfreeze that changed a user's status."""
    status_columns = {
        "before_status": F.col("user_status"),
        "after_status": map_lookup("message_type", FREEZES),
    }
    changes = requests.withColumns(status_columns).where(
        F.col("before_status") != F.col("after_status")
    )
    return build_log_rows(changes, F.replace("message_type", F.lit("ADMIN_")), "USER")


def build_coupon_rows(
    bids: DataFrame, stored_coupons: DataFrame, issued_coupons: DataFrame
) -> DataFrame:
    """Build the final rows for coupons that were newly issued or held by an order."""
    status = case_when(
        (_is_cancelled(), "AVAILABLE"),
        (F.col("paid").isNotNull(), "USED"),
        otherwise="LOCKED",
    )
    transition = named_struct(
        at="at", status=status, order_id="order_id", used_at=event_timestamp("paid")
    )
    latest_transitions = (
        _get_granted_orders(bids)
        .dropna(subset="coupon_id")
        .groupBy("coupon_id")
        .agg(F.max(transition).alias("move"))
    )
    return coupons.apply_coupon_transitions(
        union_all(stored_coupons, coupons.build_issued_coupons(issued_coupons)),
        latest_transitions,
    )


def wallet_records(transactions: DataFrame) -> DataFrame:
    """Build wallet record rows for successful recharges and purchases. Ids are not assigned yet."""
    is_recharge = F.col("message_type") == "USER_RECHARGE"
    records = filter_by_type(
        transactions, "USER_RECHARGE", "MEMBERSHIP_PURCHASE"
    ).withColumn("received_at", event_timestamp("at"))
    return records.select(
        F.when(is_recharge, serial_number("R"))
        .otherwise(serial_number("MP"))
        .alias("record_no"),
        "user_id",
        F.when(is_recharge, "RECHARGE").otherwise("MEMBERSHIP").alias("kind"),
        "amount_fen",
        F.lit("SUCCESS").alias("status"),
        "product_no",
        "duration_days",
        F.col("received_at").alias("created_at"),
    )


def build_user_rows(
    membership_events: DataFrame,
    requests: DataFrame,
    transactions: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Build the final rows for users whose status, balance, membership or last login changed."""
    is_recharge, is_login = (
        F.col("message_type") == message_type
        for message_type in ("USER_RECHARGE", "USER_LOGIN")
    )
    user_events = union_all(
        transactions.select(
            "user_id",
            (F.col("amount_fen") * F.when(is_recharge, 1).otherwise(-1)).alias("delta"),
        ),
        membership_events,
        filter_by_type(requests, *FREEZES).select(
            "user_id", "at", map_lookup("message_type", FREEZES).alias("sets")
        ),
    )

    def latest_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.col("at")))

    changes = user_events.groupBy("user_id").agg(
        named_struct(
            status=latest_non_null("sets"),
            last_login_at=F.max(F.when(is_login, event_timestamp("at"))),
        ).alias("new"),
        latest_non_null("membership").alias("membership"),
        null_as_zero(F.sum("delta")).alias("delta"),
    )
    membership_columns = {
        name: F.when(F.col("membership").isNull(), F.col(name)).otherwise(
            F.col("membership")[name]
        )
        for name in membership_events.schema["membership"].dataType.names
    }
    return _merge_changes(
        changes,
        users,
        "user_id",
        balance_fen=F.col("balance_fen") + F.col("delta"),
        **membership_columns,
    )


def _get_granted_orders(bids: DataFrame) -> DataFrame:
    return bids.where(is_granted() & F.col("order_id").isNotNull())


def _is_cancelled() -> Column:
    return F.col("ended").isNotNull() & ~is_billed()


def _final_order_status() -> Column:
    return case_when(
        (F.col("paid").isNotNull(), "COMPLETED"),
        (is_billed(), "PENDING_PAYMENT"),
        (F.col("ended").isNotNull(), "CANCELLED"),
        (F.col("started").isNotNull(), "CHARGING"),
        otherwise=F.col("status"),
    )


def _merge_changes(
    changes: DataFrame, table: DataFrame, key: str, **computed_columns: Column
) -> DataFrame:
    """Build the rows to upsert: non-null fields of the ``new`` struct override any existing values in the table."""
    merged_columns = {
        name: F.coalesce(f"new.{name}", name)
        for name in changes.schema["new"].dataType.names
    }
    return (
        changes.join(table, key, "left")
        .withColumns({**merged_columns, **computed_columns})
        .select(*table.columns)
    )


def _build_audit_rows(
    changes: DataFrame, action: Column, target_type: str
) -> DataFrame:
    audit_columns = {
        "message_id": F.when(
            null_as_false(F.col("at.id") > WAIT_OVER_ID), F.col("at.id")
        ),
        "changed_at": event_timestamp("at"),
    }
    return build_log_rows(
        changes.withColumns(audit_columns),
        action,
        target_type,
        "changed_at",
        ["at.time", "at.id", "after_status"],
    )
