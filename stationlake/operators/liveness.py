"""Derive pile and order status changes from heartbeat timeouts, faults and restart acks.

Heartbeats are by far the most common frames, but only the gaps between them matter. They are
therefore aggregated into *sessions*: intervals with no gap long enough to time out. Sessions can be
merged in any order, so the streaming jobs use them as their state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.domain import FRAME_SORT_COLUMNS, PILE_STATUSES
from stationlake.functions.columns import (
    case_when,
    null_as_false,
    map_lookup,
    union_all,
)
from stationlake.functions.times import (
    SECOND_MICROS,
    floor_timestamp,
    add_seconds,
    seconds_between,
)
from stationlake.operators.devices import (
    ACK,
    HEARTBEAT_FRAME_TYPES,
    COMMAND,
    HELLO,
    HEARTBEAT_TIMEOUT_SECONDS,
    STATUS,
    is_frame_type,
    parse_valid_frames,
)
from stationlake.operators.orders import charge_metrics
from stationlake.operators.timeline import (
    LAST,
    MAX,
    Timeline,
    aggregate_preceding,
    lead_value,
    overall,
    lag_value,
    row_number,
    running,
)

# How long the server waits for a device to acknowledge a restart.
ACK_TIMEOUT_SECONDS = 5

# Device event types and the pile status that each results in.
FAULT = "DEVICE_FAULT"
OFFLINE = "DEVICE_OFFLINE"
RECONNECTED = "DEVICE_RECONNECTED"
EVENT_STATUS = {FAULT: "FAULT", OFFLINE: "OFFLINE", RECONNECTED: "AVAILABLE"}

# User-facing reasons: "cancelled automatically" due to a device fault or the device going offline.
CANCEL_REASONS = {"FAULT": "设备故障自动取消", "OFFLINE": "设备离线自动取消"}

HEARTBEAT_SESSION_COLUMNS = ("pile_id", "first_beat_at", "last_beat_at")
EVENT_COLUMNS = ("pile_id", *FRAME_SORT_COLUMNS, "action")


def extract_liveness_signals(frames: DataFrame, with_events: bool) -> DataFrame:
    """Aggregate frames in one pass into partial heartbeat sessions and, optionally, fault and reconnect events.

    Heartbeats are bucketed by the timeout interval, so no timeout can occur within a bucket. A pile
    therefore yields at most one session per bucket, even if several devices report under its id.
    """
    action = F.lit(None).cast("string")
    if with_events:
        action = case_when(
            (is_frame_type(HELLO), RECONNECTED), (F.col("status") == "FAULT", FAULT)
        )
    heartbeat_at = F.when(is_frame_type(*HEARTBEAT_FRAME_TYPES), F.col("logged_at"))
    return (
        parse_valid_frames(
            frames, *HEARTBEAT_FRAME_TYPES, *([STATUS] if with_events else [])
        )
        .where(is_frame_type(*HEARTBEAT_FRAME_TYPES) | action.isNotNull())
        .groupBy(
            "pile_id",
            floor_timestamp("logged_at", HEARTBEAT_TIMEOUT_SECONDS).alias("period"),
            action.alias("action"),
            F.when(action.isNotNull(), F.col("frame_id")).alias("frame_id"),
        )
        .agg(
            F.min(heartbeat_at).alias("first_beat_at"),
            F.max(heartbeat_at).alias("last_beat_at"),
            F.max("logged_at").alias("logged_at"),
        )
        .drop("period")
    )


def merge_heartbeat_sessions(sessions: DataFrame) -> DataFrame:
    """Merge sessions not separated by a timeout and add ``back_at``, the start of the pile's next session."""
    is_new_session = ~null_as_false(
        F.col("first_beat_at") < add_seconds("heard_until", HEARTBEAT_TIMEOUT_SECONDS)
    )
    return (
        Timeline.of(
            sessions.select(*HEARTBEAT_SESSION_COLUMNS).dropna(),
            ["pile_id"],
            HEARTBEAT_SESSION_COLUMNS[1:],
        )
        .scan(
            heard_until=aggregate_preceding(MAX, "last_beat_at"),
            last_heard=overall(MAX, "last_beat_at"),
        )
        .transform(lambda df: df.where(is_new_session))
        .scan(next=lead_value(F.struct("first_beat_at", "heard_until")))
        .rows.select(
            "pile_id",
            "first_beat_at",
            F.coalesce("next.heard_until", "last_heard").alias("last_beat_at"),
            F.col("next.first_beat_at").alias("back_at"),
        )
    )


def offline_at() -> Column:
    """Return the timestamp at which a heartbeat session times out."""
    return add_seconds("last_beat_at", HEARTBEAT_TIMEOUT_SECONDS)


def detect_outages(sessions: DataFrame, now: Column) -> DataFrame:
    """Return one outage per merged session that timed out by ``now``. Ongoing outages are measured up to ``now``."""
    duration_micros = F.unix_micros(F.coalesce("back_at", now)) - F.unix_micros(
        offline_at()
    )
    return sessions.where(offline_at() <= now).select(
        "pile_id",
        offline_at().alias("offline_at"),
        "last_beat_at",
        "back_at",
        (duration_micros / SECOND_MICROS).alias("offline_seconds"),
    )


def build_device_events(
    sessions: DataFrame, reported_events: DataFrame, now: Column
) -> DataFrame:
    """Union reported events with timeouts up to ``now``. Timeouts have a null frame id, so they sort first on ties."""
    timeouts = sessions.select(
        "pile_id", offline_at().alias("logged_at"), F.lit(OFFLINE).alias("action")
    )
    return union_all(
        reported_events.select(*EVENT_COLUMNS),
        timeouts.where(F.col("logged_at") <= now),
    )


def transitions(events: DataFrame, piles: DataFrame) -> DataFrame:
    """Return the status changes caused by device events, numbered per pile.

    The status before an event is derived from three window expressions: the last fault or timeout,
    whether the device has reconnected since, and whether the pile's order has been cleared.
    """
    eligible_piles = piles.where(F.col("status") != "RESTARTING").select(
        "pile_id", "status", "current_order_id"
    )
    after = F.col("after_status")
    is_reconnect = F.col("action") == RECONNECTED
    pile_events = events.join(eligible_piles, "pile_id").withColumn(
        "after_status", map_lookup("action", EVENT_STATUS)
    )

    active_order_id = F.when(
        ~null_as_false(F.col("was_cleared")), F.col("current_order_id")
    )
    down_status = F.coalesce("last_down", "status")
    has_recovered = (
        (down_status == "OFFLINE") & active_order_id.isNull() & F.col("was_greeted")
    )
    before = F.col("before_status")
    is_change = F.when(
        is_reconnect, (before == "OFFLINE") & active_order_id.isNull()
    ).otherwise(before != after)
    return (
        Timeline.of(pile_events, ["pile_id"], FRAME_SORT_COLUMNS, sized_by=events)
        .scan(
            last_down=aggregate_preceding(LAST, F.when(~is_reconnect, after)),
            was_cleared=aggregate_preceding(
                MAX, ~is_reconnect & (after != F.col("status"))
            ),
            was_greeted=lag_value(is_reconnect),
        )
        .with_columns(
            before_status=F.when(has_recovered, "AVAILABLE").otherwise(down_status)
        )
        .transform(lambda df: df.where(is_change))
        .scan(change_no=row_number())
        .rows.select(
            "pile_id",
            "change_no",
            F.col("logged_at").alias("changed_at"),
            "action",
            before,
            after,
            active_order_id.alias("released_order_id"),
        )
    )


def build_status_periods(
    status_changes: DataFrame, piles: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Build each pile's status periods from ``start`` to ``end``, using its stored status and :func:`transitions`."""
    statuses = union_all(
        piles.select("pile_id", F.lit(0).alias("change_no"), "status"),
        status_changes.select(
            "pile_id", "change_no", "changed_at", F.col("after_status").alias("status")
        ),
    )
    timeline = Timeline.of(statuses, ["pile_id"], ["change_no"]).scan(
        next_change=lead_value("changed_at")
    )
    periods = timeline.rows.select(
        "pile_id",
        "status",
        F.greatest("changed_at", start).alias("start_at"),
        F.least("next_change", end).alias("end_at"),
    )
    return periods.where(F.col("start_at") < F.col("end_at"))


def build_status_periods_from_log(audit_log: DataFrame, now: Column) -> DataFrame:
    """Build status periods from the audit log, each ending at the pile's next row with a valid status or at ``now``."""
    changes = audit_log.where(
        F.col("after_status").isin(*PILE_STATUSES) & (F.col("created_at") < now)
    )
    changes = changes.select("pile_id", "log_id", "after_status", "created_at")
    timeline = Timeline.of(changes, ["pile_id"], ["created_at", "log_id"]).scan(
        next_change=lead_value("created_at")
    )
    periods = timeline.rows.select(
        "pile_id", "after_status", "created_at", F.coalesce("next_change", now)
    )
    return periods.toDF("pile_id", "status", "start_at", "end_at").where(
        F.col("start_at") < F.col("end_at")
    )


def get_running_orders(piles: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the current orders of reserved or charging piles, with the pile's id as ``holder_id`` and its power."""
    pile_orders = piles.select(
        F.col("pile_id").alias("holder_id"),
        "power_kw",
        F.col("current_order_id").alias("order_id"),
        map_lookup("status", {"RESERVED": "CREATED", "CHARGING": "CHARGING"}).alias(
            "status"
        ),
    )
    return orders.where(F.col("status").isin("CREATED", "CHARGING")).join(
        pile_orders, ["order_id", "status"]
    )


def compute_order_interrupts(
    events: DataFrame, running_orders: DataFrame, coupons: DataFrame
) -> DataFrame:
    """Compute how each pile's first fault or timeout interrupts its order from :func:`get_running_orders`."""
    first_down = F.min(
        F.struct(*FRAME_SORT_COLUMNS, map_lookup("action", EVENT_STATUS).alias("cause"))
    ).alias("down")
    failures = (
        events.where(F.col("action") != RECONNECTED)
        .groupBy(F.col("pile_id").alias("holder_id"))
        .agg(first_down)
    )
    locked_coupons = coupons.where(F.col("status") == "LOCKED")
    locked_coupons = locked_coupons.select(
        "coupon_id", "order_id", F.col("coupon_id").alias("released_coupon_id")
    )
    is_charging = F.col("status") == "CHARGING"
    metrics = charge_metrics("charge_seconds")
    return (
        running_orders.join(failures, "holder_id")
        .join(locked_coupons, ["coupon_id", "order_id"], "left")
        .withColumn(
            "charge_seconds",
            seconds_between(F.when(is_charging, F.col("start_at")), "down.logged_at"),
        )
        .select(
            F.col("holder_id").alias("pile_id"),
            "order_id",
            F.col("down.logged_at").alias("interrupted_at"),
            "down.cause",
            F.when(is_charging, "PENDING_PAYMENT")
            .otherwise("CANCELLED")
            .alias("new_status"),
            "charge_seconds",
            *(metrics[name].alias(name) for name in ("energy_kwh", "amount_fen")),
            F.when(~is_charging, F.col("released_coupon_id")).alias(
                "released_coupon_id"
            ),
        )
    )


def parse_restart_frames(frames: DataFrame) -> DataFrame:
    """Return deduplicated restart commands and acks that have a command id. ``success`` is set only for acks."""
    restarts = parse_valid_frames(frames, COMMAND, ACK).where(
        (F.col("command") == "RESTART") & F.col("command_id").isNotNull()
    )
    return restarts.select(
        "pile_id", "command_id", *FRAME_SORT_COLUMNS, "success"
    ).distinct()


def match_restart_acks(restarts: DataFrame) -> DataFrame:
    """Match each command from :func:`parse_restart_frames` to its first ack within the timeout.

    The ack is returned as ``answer``, which is null if there is none. In reverse time order it is
    simply the last ack seen, which avoids joining commands to every ack that shares their id.
    """
    is_command = F.col("success").isNull()
    reverse_sort_keys = {
        "_age": F.bitwise_not(F.unix_micros("logged_at")),
        "_is_command": is_command,
        "_tie": F.bitwise_not("frame_id"),
    }
    within_timeout = F.col("answer.logged_at") <= add_seconds(
        "logged_at", ACK_TIMEOUT_SECONDS
    )
    return (
        Timeline.of(
            restarts.withColumns(reverse_sort_keys),
            ["pile_id", "command_id"],
            list(reverse_sort_keys),
        )
        .scan(
            answer=running(
                LAST, F.when(~is_command, F.struct(*FRAME_SORT_COLUMNS, "success"))
            )
        )
        .rows.where(is_command)
        .withColumns(
            {
                "sent_at": F.col("logged_at"),
                "answer": F.when(within_timeout, F.col("answer")),
            }
        )
        .select("frame_id", "pile_id", "command_id", "sent_at", "answer")
    )


def restart_outcomes(commands: DataFrame, now: Column) -> DataFrame:
    """Return the outcome and resulting pile status as of ``now`` for each command from :func:`match_restart_acks`."""
    deadline = add_seconds("sent_at", ACK_TIMEOUT_SECONDS)
    outcome = case_when(
        (F.col("answer.success"), "succeeded"),
        (F.col("answer").isNotNull(), "failed"),
        (deadline <= now, "timeout"),
        otherwise="pending",
    )
    after = F.coalesce(
        map_lookup("outcome", {"succeeded": "AVAILABLE", "pending": "RESTARTING"}),
        F.lit("FAULT"),
    )
    finished_at = F.coalesce("answer.logged_at", F.when(deadline <= now, deadline))
    results = commands.withColumn("outcome", outcome).withColumns(
        {"after_status": after, "finished_at": finished_at}
    )
    return results.drop("answer")
