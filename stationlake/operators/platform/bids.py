"""Build bids: candidate claims on a pile or a user, each with the lifecycle it would have if granted.

A bid has a ``kind`` and a unique event position ``at``. ``started`` and ``ended`` are the positions
at which charging would start and the pile would be released, or null if that never happens.
``cut_by`` is the device status that would end the hold early.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.concurrency import run_concurrently
from stationlake.domain import (
    BUSY_PILE_STATUSES,
    FRAME_SORT_COLUMNS,
    FULL_RATE_PERCENT,
    MESSAGE_SORT_COLUMNS,
)
from stationlake.functions.columns import (
    case_when,
    null_as_false,
    map_lookup,
    named_struct,
    union_all,
)
from stationlake.functions.text import trim_whitespace
from stationlake.functions.times import SECOND_MICROS
from stationlake.operators import coupons, liveness
from stationlake.operators import orders as order_lists
from stationlake.operators.claims import ALWAYS, NEVER, event_position
from stationlake.operators.lifecycle import ORDER_TRANSITIONS
from stationlake.operators.messages import (
    BODY,
    arrival_order,
    filter_by_type,
    with_fields,
)
from stationlake.operators.ranking import build_reverse_timeline
from stationlake.operators.timeline import (
    LAST,
    MAX,
    Timeline,
    aggregate_preceding,
    overall,
)
from stationlake.sources.scratch import materialize

BOOKING = "booking"
RESTART = "restart"
LOGIN = "login"
STORED = "stored"

FREEZES = {"ADMIN_USER_FREEZE": "FROZEN", "ADMIN_USER_UNFREEZE": "NORMAL"}

# A pile with no device stays in RESTARTING for this long, then reverts to its previous status.
UNMANAGED_RESTART_MICROS = 1_500_000
_ACK_MICROS = liveness.ACK_TIMEOUT_SECONDS * SECOND_MICROS

# Tie-breaker ids for events with the same timestamp. Message ids sort after all of them.
_TIMEOUT_ID = -(2**63)
_FRAME_ID_OFFSET = -(2**62)
WAIT_OVER_ID = -(2**61)


@dataclass(frozen=True)
class Snapshot:
    """The business tables before the logs are applied."""

    users: DataFrame
    stations: DataFrame
    piles: DataFrame
    orders: DataFrame
    coupons: DataFrame


def get_user_requests(
    messages: DataFrame, logins: DataFrame, users: DataFrame
) -> DataFrame:
    """Return requests by or about known users, each with the ``user_status`` as of its arrival."""
    user_messages = filter_by_type(
        messages, "USER_RECHARGE", "MEMBERSHIP_PURCHASE", *ORDER_TRANSITIONS, *FREEZES
    ).drop("route", "station_id")
    logins = logins.join(users.select("phone", "user_id"), "phone").withColumn(
        "message_type", F.lit("USER_LOGIN")
    )
    requests = union_all(user_messages.dropna(subset="user_id"), logins.drop("phone"))
    previous_status = aggregate_preceding(LAST, map_lookup("message_type", FREEZES))
    timeline = Timeline.of(requests, ["user_id"], MESSAGE_SORT_COLUMNS).scan(
        set=previous_status
    )
    return materialize(
        timeline.rows.join(users.select("user_id", "status"), "user_id")
        .withColumns(
            {
                "user_status": F.coalesce("set", "status"),
                "at": event_position(*MESSAGE_SORT_COLUMNS),
            }
        )
        .drop("set", "status")
    )


def build_device_signals(
    frames: DataFrame,
    piles: DataFrame,
    log_end: Column,
    filter_frames: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each pile's ``action`` events, restart ``command`` outcomes and heartbeat session starts.

    ``filter_frames`` selects the valid frames. It is applied after they have been reduced to the few relevant ones.
    """
    signals = materialize(
        filter_frames(liveness.extract_liveness_signals(frames, with_events=True))
    )
    sessions = liveness.merge_heartbeat_sessions(signals)
    frame_id = F.coalesce(F.col("frame_id") + _FRAME_ID_OFFSET, F.lit(_TIMEOUT_ID))
    events = union_all(
        liveness.build_device_events(
            sessions, signals.dropna(subset="action"), log_end
        ),
        sessions.select(
            "pile_id",
            F.col("first_beat_at").alias("logged_at"),
            F.lit(-(2**61)).alias("frame_id"),
            F.unix_micros(liveness.offline_at()).alias("reachable_until"),
        ),
    )
    eligible_piles = piles.where(F.col("status") != "RESTARTING")
    positioned_events = events.withColumn(
        "at", event_position("logged_at", frame_id)
    ).drop(*FRAME_SORT_COLUMNS)
    commands = _build_restart_commands(
        materialize(filter_frames(liveness.parse_restart_frames(frames)))
    )
    return materialize(
        union_all(positioned_events, commands).join(
            eligible_piles, "pile_id", "left_semi"
        )
    )


def all_bids(
    snapshot: Snapshot,
    messages: DataFrame,
    requests: DataFrame,
    issued_coupons: DataFrame,
    signals: DataFrame,
) -> DataFrame:
    """Return the bids from the log, plus one always-granted bid for each existing hold in the snapshot."""
    candidates = union_all(
        _get_eligible_bookings(snapshot, requests, issued_coupons),
        _build_snapshot_bids(snapshot),
    )
    holds, restarts = run_concurrently(
        requests.sparkSession,
        lambda: _truncate_holds_at_outage(
            _with_order_lifecycle(candidates, requests), signals
        ),
        lambda: _build_restart_bids(messages, snapshot.piles, signals),
    )
    # A frozen user may log in only with an active order, so these bids check whether an order holds the user.
    frozen_logins = filter_by_type(requests, "USER_LOGIN").where(
        F.col("user_status") == "FROZEN"
    )
    return union_all(
        holds,
        restarts,
        frozen_logins.select(F.lit(LOGIN).alias("kind"), "at", "user_id"),
    )


def _get_eligible_bookings(
    snapshot: Snapshot, requests: DataFrame, issued_coupons: DataFrame
) -> DataFrame:
    """Return the bookings that pass every check that does not depend on other bids."""
    bookings = (
        filter_by_type(requests, "ORDER_CREATE")
        .where(F.col("user_status") == "NORMAL")
        .dropna(subset="order_id")
    )
    open_stations = snapshot.stations.where(F.col("status") == "NORMAL")
    full_fee = F.col("service_fee_fen_per_kwh").alias("full_fee")
    tariffs = open_stations.select("station_id", "price_fen_per_kwh", full_fee)
    usable_coupons = union_all(
        snapshot.coupons.where(F.col("status") == "AVAILABLE"),
        _get_active_coupon_locks(snapshot),
        coupons.build_issued_coupons(issued_coupons),
    )
    has_coupon = F.col("discount_rate").isNotNull() & ~null_as_false(
        arrival_order() < F.col("issue")
    )
    return (
        bookings.select(
            *MESSAGE_SORT_COLUMNS, "at", "user_id", "pile_id", "order_id", "coupon_id"
        )
        .join(snapshot.orders, "order_id", "left_anti")
        .join(
            snapshot.piles.select("pile_id", "station_id", "power_kw").join(
                tariffs, "station_id"
            ),
            "pile_id",
        )
        .join(
            snapshot.users.select("user_id", "is_member", "membership_discount_bps"),
            "user_id",
        )
        .join(
            usable_coupons.select("coupon_id", "user_id", "discount_rate", "issue"),
            ["coupon_id", "user_id"],
            "left",
        )
        .where(F.col("coupon_id").isNull() | has_coupon)
        .fillna(FULL_RATE_PERCENT, "discount_rate")
        .withColumns({"kind": F.lit(BOOKING), "status": F.lit("CREATED")})
        .drop("issue")
    )


def _get_active_coupon_locks(snapshot: Snapshot) -> DataFrame:
    """Return the coupons locked to an active order that also references them."""
    locked_coupons = snapshot.coupons.where(F.col("status") == "LOCKED")
    return locked_coupons.join(
        order_lists.active(snapshot.orders), ["coupon_id", "order_id"], "left_semi"
    )


def _build_snapshot_bids(snapshot: Snapshot) -> DataFrame:
    """Build bids for active orders and busy piles. A matching pair is one bid; an unmatched order cannot start, stop or cancel."""
    coupon_locks = _get_active_coupon_locks(snapshot).select("order_id", "coupon_id")
    expected_pile_status = map_lookup(
        "status", {"CREATED": "RESERVED", "CHARGING": "CHARGING"}
    )
    active_orders = (
        order_lists.active(snapshot.orders)
        .drop("coupon_id")
        .join(coupon_locks, "order_id", "left")
    )
    active_orders = active_orders.withColumnsRenamed(
        {"pile_id": "own_pile_id", "service_fee_fen_per_kwh": "full_fee"}
    )
    busy_piles = snapshot.piles.where(F.col("status").isin(*BUSY_PILE_STATUSES))
    busy_piles = busy_piles.select(
        "pile_id", "power_kw", "current_order_id", F.col("status").alias("pile_status")
    )
    join_conditions = [
        F.col("own_pile_id") == F.col("pile_id"),
        F.col("order_id") == F.col("current_order_id"),
        expected_pile_status == F.col("pile_status"),
    ]
    has_order = F.col("order_id").isNotNull()
    position = named_struct(
        time=F.when(has_order, ALWAYS).otherwise(ALWAYS + 1),
        id=F.coalesce("order_id", "pile_id"),
    )
    billing_columns = (
        "price_fen_per_kwh",
        "full_fee",
        "discount_rate",
        "power_kw",
        "start_at",
    )
    return active_orders.join(busy_piles, join_conditions, "full").select(
        F.lit(STORED).alias("kind"),
        position.alias("at"),
        *("user_id", "pile_id", "order_id", "coupon_id", "status", *billing_columns),
        F.when(F.col("status") == "PENDING_PAYMENT", F.col("amount_fen")).alias(
            "stored_bill"
        ),
    )


def _with_order_lifecycle(bids: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``started`` and ``ended`` from the user's subsequent requests, and ``last_settle`` from the last settlement request."""
    message_type = F.col("message_type")
    transitions = filter_by_type(requests, "ORDER_START", "ORDER_STOP", "ORDER_SETTLE")
    transitions = union_all(
        transitions.where(
            (message_type != "ORDER_START") | (F.col("user_status") == "NORMAL")
        ),
        with_fields(
            filter_by_type(requests, "ORDER_CANCEL"),
            reason=trim_whitespace(BODY["reason"].string()),
        ),
    ).select("user_id", "order_id", "at", "message_type", "reason")
    start_or_cancel = F.struct(
        "at", (message_type == "ORDER_START").alias("starts"), "reason", "stop"
    )
    timeline = (
        build_reverse_timeline(
            materialize(union_all(bids, transitions)),
            ["user_id", "order_id"],
            "at.time",
            "at.id",
        )
        .scan(
            stop=aggregate_preceding(
                LAST, F.when(message_type == "ORDER_STOP", F.col("at"))
            ),
            last_settle=overall(
                MAX, F.when(message_type == "ORDER_SETTLE", F.col("at"))
            ),
        )
        .scan(
            begin=aggregate_preceding(
                LAST,
                F.when(
                    message_type.isin("ORDER_START", "ORDER_CANCEL"), start_or_cancel
                ),
            )
        )
    )
    status = F.when(F.col("pile_id").isNotNull(), F.col("status"))
    starts_charging = (status == "CREATED") & F.col("begin.starts")
    end_position = case_when(
        (status == "CHARGING", F.col("stop")),
        (starts_charging, F.col("begin.stop")),
        (status == "CREATED", F.col("begin.at")),
    )
    return timeline.rows.where(F.col("kind").isNotNull()).select(
        *bids.columns,
        F.when(starts_charging, F.col("begin.at")).alias("started"),
        end_position.alias("ended"),
        "begin.reason",
        "last_settle",
    )


def _truncate_holds_at_outage(bids: DataFrame, signals: DataFrame) -> DataFrame:
    """End each hold at its pile's next fault or timeout, if that comes first."""
    outages = signals.where(
        F.col("action").isin(liveness.FAULT, liveness.OFFLINE)
    ).select("pile_id", "at", "action")
    outage = F.when(F.col("action").isNotNull(), F.struct("at", "action"))
    events = materialize(union_all(bids, outages))
    timeline = build_reverse_timeline(
        events.dropna(subset="pile_id"), ["pile_id"], "at.time", "at.id"
    ).scan(down=aggregate_preceding(LAST, outage))
    outage_position = F.col("down.at")
    lifecycle_columns = {
        "started": F.when(
            ~null_as_false(outage_position < F.col("started")), F.col("started")
        ),
        "ended": F.least("ended", outage_position),
        "cut_by": F.when(
            ~null_as_false(F.col("ended") < outage_position),
            map_lookup("down.action", liveness.EVENT_STATUS),
        ),
    }
    pile_bids = timeline.rows.where(F.col("kind").isNotNull()).withColumns(
        lifecycle_columns
    )
    return union_all(pile_bids, events.where(F.col("pile_id").isNull())).select(
        *bids.columns, "cut_by"
    )


def _build_restart_commands(restart_frames: DataFrame) -> DataFrame:
    """Build restart commands, ordered after requests with the same timestamp. An ack only ends the command with its id."""
    sent_position = named_struct(time=F.unix_micros("sent_at"), id=F.lit(NEVER))
    ack_position = event_position(
        "answer.logged_at", F.col("answer.frame_id") + _FRAME_ID_OFFSET
    )
    outcome = named_struct(
        ended=F.coalesce(ack_position, _offset_position(sent_position, _ACK_MICROS)),
        leaves=F.when(F.col("answer.success"), "AVAILABLE").otherwise("FAULT"),
    )
    return liveness.match_restart_acks(restart_frames).select(
        "pile_id", sent_position.alias("at"), outcome.alias("command")
    )


def _build_restart_bids(
    messages: DataFrame, piles: DataFrame, signals: DataFrame
) -> DataFrame:
    """Build bids for restart requests. ``leaves`` is the resulting pile status, or null if unchanged.

    Each request is matched to the next command sent to its pile, and fails if none is logged before the ack timeout.
    """
    requests = filter_by_type(messages, "ADMIN_PILE_RESTART").join(
        piles, "pile_id", "left_semi"
    )
    requests = requests.select(
        F.lit(RESTART).alias("kind"),
        event_position(*MESSAGE_SORT_COLUMNS).alias("at"),
        "pile_id",
        "admin_id",
    )
    events = union_all(materialize(requests), signals.where(F.col("action").isNull()))
    with_reachability = (
        Timeline.of(events, ["pile_id"], ["at"])
        .scan(reach=aggregate_preceding(LAST, "reachable_until"))
        .rows
    )
    timeline = build_reverse_timeline(
        with_reachability, ["pile_id"], "at.time", "at.id"
    ).scan(
        sent=aggregate_preceding(
            LAST,
            F.when(
                F.col("command").isNotNull(),
                F.struct("at", "command.ended", "command.leaves"),
            ),
        )
    )
    position = F.col("at")
    deadline = _offset_position(position, _ACK_MICROS)
    outcome = case_when(
        (
            F.col("reach").isNull(),
            named_struct(
                ended=_offset_position(position, UNMANAGED_RESTART_MICROS),
                leaves=F.lit(None),
            ),
        ),
        (
            F.col("reach") <= position["time"],
            named_struct(ended=position, leaves=F.lit("OFFLINE")),
        ),
        (
            F.col("sent.at") < deadline,
            named_struct(
                ended=F.greatest("sent.ended", position), leaves="sent.leaves"
            ),
        ),
        otherwise=named_struct(ended=deadline, leaves=F.lit("FAULT")),
    )
    restarts = timeline.rows.where(F.col("kind").isNotNull()).withColumn(
        "course", outcome
    )
    return restarts.select(*requests.columns, "course.*")


def _offset_position(position: Column, micros: int) -> Column:
    return named_struct(time=position["time"] + micros, id=F.lit(WAIT_OVER_ID))
