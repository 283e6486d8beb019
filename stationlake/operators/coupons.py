"""Coupon lifecycle: issued, locked by a booking, then released or redeemed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.domain import MESSAGE_SORT_COLUMNS
from stationlake.functions.columns import (
    case_when,
    null_as_false,
    join_skewed_summary,
    union_all,
)
from stationlake.operators.claims import grant_claims_in_order, event_position
from stationlake.operators.messages import (
    arrival_order,
    get_first_per_key,
    filter_by_type,
)
from stationlake.operators.ranking import build_newest_first_timeline
from stationlake.operators.timeline import LAST, running

# Percentage of the price payable with a newly issued coupon.
ISSUED_DISCOUNT_RATE = 80


def select_issue_messages(
    messages: DataFrame, coupons: DataFrame, users: DataFrame
) -> DataFrame:
    """For each new coupon ID, return the first issue message that references a known user."""
    requests = (
        filter_by_type(messages, "ADMIN_COUPON_ISSUE")
        .dropna(subset="coupon_id")
        .join(users, "user_id", "left_semi")
    )
    return get_first_per_key(requests, ["coupon_id"], "user_id", "admin_id").join(
        coupons, "coupon_id", "left_anti"
    )


def build_issued_coupons(issue_messages: DataFrame) -> DataFrame:
    """Build coupon rows from :func:`select_issue_messages` output, with the log position as ``issue``."""
    return issue_messages.select(
        "coupon_id",
        "user_id",
        F.lit(ISSUED_DISCOUNT_RATE).alias("discount_rate"),
        F.lit("AVAILABLE").alias("status"),
        F.col("admin_id").alias("issued_by"),
        F.col("received_at").alias("issued_at"),
        arrival_order().alias("issue"),
    )


def replay_coupon_events(
    coupons: DataFrame, issue_messages: DataFrame, messages: DataFrame
) -> DataFrame:
    """Replay messages and return the final state of the coupons that were issued or locked.

    A booking that references a coupon locks it until the owner next cancels that order. Settling
    the order instead redeems the coupon, so the claim is never released.
    """
    all_coupons = union_all(coupons, build_issued_coupons(issue_messages))
    order_keys = ["user_id", "order_id"]
    is_booking = F.col("message_type") == "ORDER_CREATE"
    requests = filter_by_type(
        messages, "ORDER_CREATE", "ORDER_CANCEL", "ORDER_SETTLE"
    ).dropna(subset=order_keys)
    requests = requests.where(~is_booking | F.col("coupon_id").isNotNull())
    end_event = F.struct(*MESSAGE_SORT_COLUMNS, "message_type")

    bookings = (
        build_newest_first_timeline(
            requests.select(
                *MESSAGE_SORT_COLUMNS, *order_keys, "message_type", "coupon_id"
            ),
            order_keys,
            *MESSAGE_SORT_COLUMNS,
        )
        .scan(ending=running(LAST, F.when(~is_booking, end_event)))
        .rows.where(is_booking)
        .join(
            all_coupons.select("coupon_id", "user_id", "status", "issue"),
            ["coupon_id", "user_id"],
        )
        .where(
            F.col("status").isin("AVAILABLE", "LOCKED")
            & ~null_as_false(arrival_order() < F.col("issue"))
        )
    )
    first_end_events = (
        requests.where(~is_booking)
        .groupBy(*order_keys)
        .agg(F.min(end_event).alias("ending"))
    )
    existing_locks = join_skewed_summary(
        coupons.where(F.col("status") == "LOCKED"), first_end_events, order_keys, "left"
    )

    is_released, is_used = (
        F.col("ending.message_type") == message_type
        for message_type in ("ORDER_CANCEL", "ORDER_SETTLE")
    )
    claims = union_all(bookings, existing_locks).select(
        "coupon_id",
        *MESSAGE_SORT_COLUMNS,
        F.when(
            is_released, event_position("ending.received_at", "ending.message_id")
        ).alias("released"),
        case_when(
            (is_released, "AVAILABLE"), (is_used, "USED"), otherwise="LOCKED"
        ).alias("status"),
        "order_id",
        F.when(is_used, F.col("ending.received_at")).alias("used_at"),
    )
    last_claim = F.max(F.struct(*MESSAGE_SORT_COLUMNS, "status", "order_id", "used_at"))
    granted = grant_claims_in_order(
        claims, ["coupon_id"], event_position(*MESSAGE_SORT_COLUMNS), F.col("released")
    ).where("accepted")
    return apply_coupon_transitions(
        all_coupons, granted.groupBy("coupon_id").agg(last_claim.alias("move"))
    )


def apply_coupon_transitions(
    all_coupons: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Apply each coupon's latest transition (``move``), returning only newly issued or transitioned coupons."""
    has_transition = F.col("move").isNotNull()
    linked_order_id = F.when(
        F.col("move.status") != "AVAILABLE", F.col("move.order_id")
    )
    updated_columns = {
        "status": F.coalesce("move.status", "status"),
        "order_id": F.when(has_transition, linked_order_id).otherwise(
            F.col("order_id")
        ),
        "used_at": F.coalesce("move.used_at", "used_at"),
    }
    affected_coupons = all_coupons.join(transitions, "coupon_id", "left").where(
        has_transition | F.col("issue").isNotNull()
    )
    return affected_coupons.withColumns(updated_columns).drop("move", "issue")
