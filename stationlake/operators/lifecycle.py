"""Replay order requests against the order and pile state machines.

An order only moves forward, through at most four transitions. Each transition is therefore the
first eligible request after the previous state was reached, so no fold is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.domain import (
    FULL_RATE_PERCENT,
    MESSAGE_SORT_COLUMNS,
    OCCUPIED_PILE_STATUSES,
)
from stationlake.functions.columns import (
    all_not_null,
    null_as_false,
    join_skewed_summary,
    map_lookup,
    named_struct,
    null_as_zero,
    union_all,
)
from stationlake.functions.money import member_fee
from stationlake.functions.times import seconds_between
from stationlake.operators.claims import grant_claims_in_order, event_position
from stationlake.operators.messages import arrival_order, filter_by_type, serial_number
from stationlake.operators.orders import charge_metrics
from stationlake.operators.timeline import FIRST, Timeline, running

# Request type -> (order status before, order status after, timestamp column).
ORDER_TRANSITIONS = {
    "ORDER_CREATE": (None, "CREATED", "created_at"),
    "ORDER_START": ("CREATED", "CHARGING", "start_at"),
    "ORDER_STOP": ("CHARGING", "PENDING_PAYMENT", "end_at"),
    "ORDER_SETTLE": ("PENDING_PAYMENT", "COMPLETED", "paid_at"),
    "ORDER_CANCEL": ("CREATED", "CANCELLED", "cancelled_at"),
}
# Request type -> (status before, status after) of the pile that the order holds.
PILE_TRANSITIONS = {
    "ORDER_CREATE": ("AVAILABLE", "RESERVED"),
    "ORDER_START": ("RESERVED", "CHARGING"),
    "ORDER_STOP": ("CHARGING", "AVAILABLE"),
    "ORDER_CANCEL": ("RESERVED", "AVAILABLE"),
}

_REQUEST_COLUMNS = (*MESSAGE_SORT_COLUMNS, "message_type", "admin_id")


def replay_order_requests(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each order request with an ``applied`` flag. Only an order's owner can change its status."""
    requests = filter_by_type(messages, *ORDER_TRANSITIONS).select(
        *_REQUEST_COLUMNS, "order_id", "user_id", "pile_id", "coupon_id"
    )
    has_required_ids = all_not_null("order_id", "user_id")
    valid_requests = requests.where(has_required_ids)
    stored_orders = orders.select(
        "order_id",
        F.col("status").alias("stored_status"),
        F.col("user_id").alias("stored_owner"),
    )
    replayed = _apply_order_transitions(
        valid_requests.join(stored_orders, "order_id", "left"), valid_requests
    ).select(*requests.columns, "applied")
    return union_all(
        replayed, requests.where(~has_required_ids).withColumn("applied", F.lit(False))
    )


def count_order_requests(requests: DataFrame) -> DataFrame:
    """Count ``applied`` and ``rejected`` requests per order, ignoring those without an order id or user id."""
    counts = F.count_if("applied").alias("applied"), F.count_if(
        ~F.col("applied")
    ).alias("rejected")
    return (
        requests.dropna(subset=["order_id", "user_id"]).groupBy("order_id").agg(*counts)
    )


def get_changed_orders(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Return created or updated orders with a ``was_stopped`` flag. :func:`price_orders` fills in their pricing."""

    def get_request_value(message_type: str, value: Column) -> Column:
        return F.max(F.when(F.col("message_type") == message_type, value))

    new_values = {
        "status": F.max_by(
            _transition_status_columns(ORDER_TRANSITIONS)["after_status"],
            arrival_order(),
        ),
        "order_no": get_request_value("ORDER_CREATE", serial_number("O")),
        **{
            name: get_request_value("ORDER_CREATE", F.col(name))
            for name in ("user_id", "pile_id", "coupon_id")
        },
        **{
            column: get_request_value(message_type, F.col("received_at"))
            for message_type, (_, _, column) in ORDER_TRANSITIONS.items()
        },
    }
    updates = (
        requests.where("applied")
        .groupBy("order_id")
        .agg(named_struct(**new_values).alias("new"))
    )
    merged_columns = {name: F.coalesce(f"new.{name}", name) for name in new_values}
    was_stopped = F.col("new.end_at").isNotNull().alias("was_stopped")
    return (
        updates.join(orders, "order_id", "left")
        .withColumns(merged_columns)
        .select(*orders.columns, was_stopped)
    )


def price_orders(
    changed_orders: DataFrame,
    piles: DataFrame,
    stations: DataFrame,
    users: DataFrame,
    coupons: DataFrame,
) -> DataFrame:
    """Build order table rows from :func:`get_changed_orders`, setting the tariff on new orders and billing stopped ones.

    The tariff comes from the pile's station, less discounts for membership or an available coupon the user owns.
    This replay never rejects a booking because of its pile, so a missing pile or station is recorded as 0 and costs nothing.
    """
    tariff = F.struct(
        "station_id", "price_fen_per_kwh", F.col("service_fee_fen_per_kwh").alias("fee")
    )
    pile_tariffs = piles.join(stations, "station_id", "left").select(
        "pile_id", "power_kw", tariff.alias("place")
    )
    coupon_rates = coupons.where(F.col("status") == "AVAILABLE").withColumnRenamed(
        "discount_rate", "coupon_rate"
    )
    pricing_defaults = {
        "pile_id": F.lit(0),
        "station_id": F.col("place.station_id"),
        "price_fen_per_kwh": F.col("place.price_fen_per_kwh"),
        "service_fee_fen_per_kwh": member_fee(
            "place.fee", F.col("is_member") == 1, "membership_discount_bps"
        ),
        "discount_rate": F.coalesce("coupon_rate", F.lit(FULL_RATE_PERCENT)),
    }
    billing_columns = {
        name: F.when(F.col("was_stopped"), metric).otherwise(null_as_zero(name))
        for name, metric in charge_metrics(
            seconds_between("start_at", "end_at"), null_as_zero("power_kw")
        ).items()
    }
    return (
        join_skewed_summary(changed_orders, pile_tariffs, "pile_id", "left")
        .join(
            users.select("user_id", "is_member", "membership_discount_bps"),
            "user_id",
            "left",
        )
        .join(
            coupon_rates.select("coupon_id", "user_id", "coupon_rate"),
            ["coupon_id", "user_id"],
            "left",
        )
        .withColumns(
            {
                name: F.coalesce(name, null_as_zero(value))
                for name, value in pricing_defaults.items()
            }
        )
        .withColumns(billing_columns)
        .select(*changed_orders.drop("was_stopped").columns)
    )


def get_order_changes(requests: DataFrame) -> DataFrame:
    """Return the applied requests with the order's ``before_status`` and ``after_status``."""
    return requests.where("applied").withColumns(
        _transition_status_columns(ORDER_TRANSITIONS)
    )


def resolve_pile_holds(messages: DataFrame, piles: DataFrame) -> DataFrame:
    """Return each existing or requested hold on a pile with its ``accepted`` flag and ``steps``.

    A hold's lifecycle depends only on its order's requests, so all lifecycles are computed first,
    with at most three transitions each. The holds are then granted sequentially per pile.
    """
    requests = (
        filter_by_type(messages, *PILE_TRANSITIONS)
        .dropna(subset="order_id")
        .select(*_REQUEST_COLUMNS, "order_id", "pile_id")
    )
    existing_holds = piles.where(F.col("status") != "AVAILABLE").select(
        "pile_id",
        F.when(
            F.col("status").isin(*OCCUPIED_PILE_STATUSES), F.col("current_order_id")
        ).alias("order_id"),
        F.when(F.col("status") == "RESERVED", "CREATED")
        .otherwise("CHARGING")
        .alias("stored_status"),
    )
    lifecycle_keys = ["order_id", "stored_status"]
    lifecycle_requests = union_all(
        requests,
        requests.join(existing_holds.select(*lifecycle_keys).distinct(), "order_id"),
    )
    placeholder_owner = {
        "user_id": F.lit(0),
        "stored_owner": F.when(F.col("stored_status").isNotNull(), 0),
    }
    lifecycles = (
        _apply_order_transitions(
            lifecycle_requests.withColumns(placeholder_owner),
            requests,
            within=["stored_status"],
        )
        .where("applied")
        .groupBy(*lifecycle_keys)
        .agg(
            F.max(
                F.when(F.col("message_type") == "ORDER_CREATE", F.col("pile_id"))
            ).alias("pile_id"),
            F.sort_array(F.collect_list(F.struct(*_REQUEST_COLUMNS))).alias("steps"),
        )
    )
    first_step = F.get("steps", 0)
    last_step = F.try_element_at("steps", F.lit(-1))
    bookings = lifecycles.join(piles, "pile_id", "left_semi")
    claims = union_all(
        bookings,
        join_skewed_summary(
            existing_holds, lifecycles.drop("pile_id"), lifecycle_keys, "left"
        ),
    )
    is_released = last_step["message_type"].isin("ORDER_STOP", "ORDER_CANCEL")
    booking_position = F.when(
        F.col("stored_status").isNull(),
        event_position(*(first_step[name] for name in MESSAGE_SORT_COLUMNS)),
    )
    release_position = F.when(
        is_released, event_position(*(last_step[name] for name in MESSAGE_SORT_COLUMNS))
    )
    return grant_claims_in_order(
        claims, ["pile_id"], booking_position, release_position
    ).select("pile_id", "order_id", "accepted", "steps")


def get_pile_changes(holds: DataFrame) -> DataFrame:
    """Return the requests that changed a pile, with its ``before_status`` and ``after_status``."""
    return (
        holds.where("accepted")
        .select("pile_id", "order_id", F.inline("steps"))
        .withColumns(_transition_status_columns(PILE_TRANSITIONS))
    )


def compute_final_pile_states(piles: DataFrame, holds: DataFrame) -> DataFrame:
    """Compute each pile's final status and order, with counts of transitions, reservations and refused bookings."""
    is_accepted = F.col("accepted")
    last_step = F.try_element_at("steps", F.lit(-1))
    counts = {
        "transitions": F.sum(F.when(is_accepted, F.array_size("steps"))),
        "reservations": F.count_if(
            is_accepted & (F.get("steps", 0)["message_type"] == "ORDER_CREATE")
        ),
        "refused_bookings": F.count_if(~is_accepted),
    }
    last_change = F.max(
        F.when(
            is_accepted & last_step.isNotNull(),
            named_struct(step=last_step, order_id="order_id"),
        )
    ).alias("last")
    updates = holds.groupBy("pile_id").agg(
        *(count.alias(name) for name, count in counts.items()), last_change
    )
    new_status = _transition_status_columns(PILE_TRANSITIONS, "last.step.message_type")[
        "after_status"
    ]
    order_id = F.when(new_status.isNull(), F.col("current_order_id")).when(
        new_status != "AVAILABLE", F.col("last.order_id")
    )
    return (
        piles.join(updates, "pile_id", "left")
        .fillna(0, list(counts))
        .select(
            "pile_id",
            F.coalesce(new_status, "status").alias("status"),
            order_id.alias("current_order_id"),
            *counts,
            F.col("last.step.received_at").alias("changed_at"),
        )
    )


def _apply_order_transitions(
    requests: DataFrame, sizing_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``applied`` to requests that include their order's ``stored_status`` and ``stored_owner`` (null if not stored)."""
    message_type = F.col("message_type")
    stored_status = F.col("stored_status")
    is_owner = F.col("user_id") == F.coalesce("stored_owner", "opened.user_id")
    conditions = {
        "opened": (message_type == "ORDER_CREATE") & stored_status.isNull(),
        "begun": is_owner
        & message_type.isin("ORDER_START", "ORDER_CANCEL")
        & (stored_status.isNull() | (stored_status == "CREATED")),
        "stopped": is_owner
        & (message_type == "ORDER_STOP")
        & ((stored_status == "CHARGING") | F.col("begun.is_start")),
        "settled": is_owner
        & (message_type == "ORDER_SETTLE")
        & ((stored_status == "PENDING_PAYMENT") | F.isnotnull("stopped")),
    }
    request = F.struct(
        "message_id", "user_id", (message_type == "ORDER_START").alias("is_start")
    )
    timeline = Timeline.of(requests, ["order_id"], MESSAGE_SORT_COLUMNS, sizing_df)
    for transition, is_eligible in conditions.items():
        timeline = timeline.scan(
            within, **{transition: running(FIRST, F.when(is_eligible, request))}
        )
    is_applied = null_as_false(
        F.col("message_id").isin(
            *(F.col(f"{transition}.message_id") for transition in conditions)
        )
    )
    return timeline.rows.withColumn("applied", is_applied).drop(*conditions)


def _transition_status_columns(
    transitions: dict[str, tuple], type_column: str = "message_type"
) -> dict[str, Column]:
    return {
        name: map_lookup(
            type_column,
            {
                message_type: statuses[index]
                for message_type, statuses in transitions.items()
            },
        )
        for index, name in enumerate(("before_status", "after_status"))
    }
