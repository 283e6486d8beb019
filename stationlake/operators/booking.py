"""Validation, tariff lookup and conflict resolution for booking requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.domain import FULL_RATE_PERCENT, MESSAGE_SORT_COLUMNS
from stationlake.functions.columns import case_when, join_skewed_summary, union_all
from stationlake.functions.money import member_fee
from stationlake.operators.components import connected_components
from stationlake.operators.folds import fold_in_chunks
from stationlake.operators.messages import (
    arrival_order,
    get_first_per_key,
    filter_by_type,
    serial_number,
)
from stationlake.operators.orders import get_users_with_active_orders
from stationlake.operators.ranking import get_next_id, with_global_row_number
from stationlake.operators.rivals import accept_bookings_in_order
from stationlake.operators.timeline import Timeline
from stationlake.sources.scratch import materialize

TARIFF_COLUMNS = (
    "station_id",
    "price_fen_per_kwh",
    "service_fee_fen_per_kwh",
    "discount_rate",
)

_CONFLICT_KEYS = ("user_id", "pile_id")


def validate_bookings(
    messages: DataFrame,
    users: DataFrame,
    orders: DataFrame,
    piles: DataFrame,
    stations: DataFrame,
) -> DataFrame:
    """Return bookings with ``TARIFF_COLUMNS`` and a ``refusal`` reason, null if the user and pile checks pass."""
    accounts = users.select(
        "user_id",
        F.col("status").alias("user_status"),
        "is_member",
        "membership_discount_bps",
    )
    open_stations = stations.where(F.col("status") == "NORMAL").select(
        *TARIFF_COLUMNS[:3]
    )
    pile_statuses = piles.select(
        "pile_id", "station_id", F.col("status").alias("pile_status")
    )
    refusal_reason = case_when(
        (F.col("user_status").isNull(), "unknown_user"),
        (F.col("user_status") != "NORMAL", "user_frozen"),
        (F.col("has_order"), "active_order"),
        (F.col("pile_status").isNull(), "unknown_pile"),
        (
            (F.col("pile_status") != "AVAILABLE") | F.col("price_fen_per_kwh").isNull(),
            "pile_unavailable",
        ),
    )
    service_fee = member_fee(
        "service_fee_fen_per_kwh", F.col("is_member") == 1, "membership_discount_bps"
    )
    requests = filter_by_type(messages, "ORDER_CREATE").select(
        *MESSAGE_SORT_COLUMNS, *_CONFLICT_KEYS, "order_id", "coupon_id"
    )
    return (
        join_skewed_summary(
            requests,
            accounts.join(get_users_with_active_orders(orders), "user_id", "left"),
            "user_id",
            "left",
        )
        .join(
            pile_statuses.join(open_stations, "station_id", "left"), "pile_id", "left"
        )
        .withColumns(
            {
                "service_fee_fen_per_kwh": service_fee,
                "discount_rate": F.lit(FULL_RATE_PERCENT),
            }
        )
        .select(*requests.columns, *TARIFF_COLUMNS, refusal_reason.alias("refusal"))
    )


def check_eligibility(bookings: DataFrame, coupons: DataFrame) -> DataFrame:
    """Check coupons on :func:`validate_bookings` output and return each ``verdict``, with the tariff if eligible."""
    available_coupons = coupons.where(F.col("status") == "AVAILABLE")
    coupon_rates = available_coupons.select(
        "coupon_id", "user_id", F.col("discount_rate").alias("rate")
    )
    is_coupon_unavailable = F.col("coupon_id").isNotNull() & F.col("rate").isNull()
    verdict = F.coalesce(
        "refusal",
        F.when(is_coupon_unavailable, "coupon_unavailable").otherwise("eligible"),
    )
    tariff_exprs = [
        F.when(F.col("verdict") == "eligible", F.col(name)).alias(name)
        for name in TARIFF_COLUMNS
    ]
    return (
        bookings.join(coupon_rates, ["coupon_id", "user_id"], "left")
        .withColumns(
            {"verdict": verdict, "discount_rate": F.coalesce("rate", "discount_rate")}
        )
        .select("message_id", "verdict", *tariff_exprs)
    )


def resolve_admission(candidates: DataFrame) -> DataFrame:
    """Add each candidate's first-come, first-served ``outcome`` and any blocking message ID as ``blocked_by``."""
    admitted = _select_admitted(candidates)
    is_blocked = {
        key: F.col(f"holder_of_{key}") < arrival_order() for key in _CONFLICT_KEYS
    }
    outcome = case_when(
        (is_blocked["user_id"], "user_busy"),
        (is_blocked["pile_id"], "pile_taken"),
        otherwise="admitted",
    )
    blocked_by = case_when(
        *(
            (is_blocked[key], F.col(f"holder_of_{key}.message_id"))
            for key in _CONFLICT_KEYS
        )
    )
    joined = candidates
    for key in _CONFLICT_KEYS:
        joined = joined.join(
            admitted.select(key, arrival_order().alias(f"holder_of_{key}")), key, "left"
        )
    return joined.select(
        *candidates.columns, outcome.alias("outcome"), blocked_by.alias("blocked_by")
    )


def assign_unique_order_ids(admitted: DataFrame, orders: DataFrame) -> DataFrame:
    """Assign a new order ID to bookings whose ID is null or already in use."""
    with_valid_id = get_first_per_key(
        admitted.dropna(subset="order_id").join(orders, "order_id", "left_anti"),
        ["order_id"],
    )
    without_valid_id = materialize(
        admitted.join(with_valid_id, "message_id", "left_anti").drop("order_id")
    )
    if without_valid_id.isEmpty():
        return admitted
    first_id = get_next_id(
        union_all(orders.select("order_id"), admitted.select("order_id")), "order_id"
    )
    renumbered = with_global_row_number(
        without_valid_id, ["message_id"], "order_id", first_id
    )
    return union_all(
        admitted.join(without_valid_id, "message_id", "left_anti"), renumbered
    )


def build_new_orders(admitted: DataFrame) -> DataFrame:
    """Build order rows from bookings that have an ``order_id`` and ``TARIFF_COLUMNS``."""
    return admitted.select(
        "order_id",
        serial_number("O").alias("order_no"),
        *_CONFLICT_KEYS,
        *TARIFF_COLUMNS,
        F.lit("CREATED").alias("status"),
        *(
            F.lit(0).alias(name)
            for name in ("charge_minutes", "energy_kwh", "amount_fen")
        ),
        F.col("received_at").alias("created_at"),
    )


def _select_admitted(candidates: DataFrame) -> DataFrame:
    """Return the candidates that would be admitted if processed sequentially in arrival order.

    A candidate that is the earliest pending one for both its user and its pile is always admitted. This
    resolves most candidates in parallel, regardless of key skew, and repeats while it halves the pending set.
    A chain of conflicts only advances one link per iteration, so the remainder is processed sequentially
    within each connected component of users and piles, with very large components split into bounded chunks.
    """
    pending = candidates.select(*MESSAGE_SORT_COLUMNS, *_CONFLICT_KEYS)
    admitted = []
    previous_count = pending.count()
    while True:
        admitted.append(materialize(_select_earliest_candidates(pending)))
        pending = materialize(_drop_blocked_candidates(pending, admitted[-1]))
        pending_count = pending.count()
        if not pending_count:
            return union_all(*admitted)
        if 2 * pending_count > previous_count:
            return union_all(*admitted, materialize(_admit_sequentially(pending)))
        previous_count = pending_count


def _select_earliest_candidates(pending: DataFrame) -> DataFrame:
    first_per_pile = get_first_per_key(pending, ["pile_id"])
    return get_first_per_key(pending, ["user_id"], "pile_id").join(
        first_per_pile, "message_id", "left_semi"
    )


def _drop_blocked_candidates(candidates: DataFrame, admitted: DataFrame) -> DataFrame:
    return candidates.join(admitted, "user_id", "left_anti").join(
        admitted, "pile_id", "left_anti"
    )


def _admit_sequentially(candidates: DataFrame) -> DataFrame:
    """Admit candidates in arrival order within each connected component of users and piles.

    Node IDs are hashes. A collision would only merge two components, which does not affect the result.
    """

    def admit_chunk(
        df: DataFrame, partition_keys: Sequence[str], sort_columns: Sequence[str]
    ) -> DataFrame:
        return accept_bookings_in_order(
            df.repartition(*partition_keys).sortWithinPartitions(*sort_columns),
            F.lit(0),
            F.lit(1),
            F.lit(1),
        )

    user_node, pile_node = (
        F.xxhash64(F.lit(key), key).alias(key) for key in _CONFLICT_KEYS
    )
    components = connected_components(candidates.select(user_node, pile_node))
    with_component = candidates.withColumn("node", user_node).join(
        components, "node", "left"
    )
    with_component = materialize(
        with_component.select(
            *candidates.columns, F.coalesce("component", "node").alias("tangle")
        )
    )
    return fold_in_chunks(
        Timeline.of(with_component, ["tangle"], MESSAGE_SORT_COLUMNS),
        admit_chunk,
        _drop_blocked_candidates,
    ).drop("tangle")
