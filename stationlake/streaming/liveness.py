"""Streaming jobs that handle device faults, heartbeat timeouts and unacknowledged restarts.

A timeout fires when the clock passes its deadline, even if the pile never sends another frame. The clock
is ``now``, or the latest gateway log timestamp when ``now=None``, which suits long-running streams.
A late frame can retract a timeout but cannot affect anything before its own event time. Each micro-batch
therefore recomputes every affected pile from its earliest change and replaces the published rows from then on.
"""

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.defaults import GATEWAY_LOG_END
from stationlake.functions.columns import (
    null_as_false,
    join_skewed_summary,
    map_lookup,
    union_all,
)
from stationlake.functions.times import add_seconds, integer_divide
from stationlake.operators import liveness
from stationlake.operators.devices import HEARTBEAT_TIMEOUT_SECONDS
from stationlake.operators.operation_log import LOG_KEY, LOG_TABLE, build_log_rows
from stationlake.sources.tables import read_table, read_tables
from stationlake.sources.warehouse import Transaction
from stationlake.streaming.runner import (
    DRAIN,
    StreamJob,
    StreamOptions,
    filter_unseen_frames,
)


class _PileActivity:
    """Merges one micro-batch into a job's stored heartbeat sessions and events.

    ``piles`` lists the affected piles, each with the time of its earliest change in ``since``.
    """

    def __init__(
        self, job: StreamJob, changes: Transaction, signals: DataFrame, now: Column
    ):
        self._job = job
        self._changes = changes
        self.now = now
        self._signals = sessions = job.settle(signals)
        change_times = self._signals.select(
            "pile_id", F.least("first_beat_at", "logged_at").alias("since")
        )
        table = f"{job.name}_spell"
        if existing := job.warehouse.read_if_published(table):
            was_expired, is_expired = (
                F.col("last_beat_at") <= add_seconds(ts, -HEARTBEAT_TIMEOUT_SECONDS)
                for ts in (job.clock(), now)
            )
            newly_expired = existing.where(
                is_expired & (job.clock().isNull() | ~was_expired)
            )
            change_times = union_all(
                change_times,
                newly_expired.select("pile_id", liveness.offline_at().alias("since")),
            )
        self.piles = change_times.groupBy("pile_id").agg(F.min("since").alias("since"))
        if existing:
            self.piles = job.settle(self.piles)
            sessions = union_all(sessions, self.recent(existing, "back_at"))
        self.spells = self.replace(
            table,
            liveness.merge_heartbeat_sessions(sessions),
            ["pile_id", "first_beat_at"],
            "back_at",
        )

    def events(self) -> DataFrame:
        """Store new fault and handshake events; return each pile's events from ``since`` on, including timeouts."""
        table = f"{self._job.name}_event"
        existing = self._job.warehouse.read_if_published(table)
        new_events = filter_unseen_frames(
            self._signals.select(*liveness.EVENT_COLUMNS).dropna(), existing
        )
        self._changes.append(table, new_events)
        if existing is None:
            return liveness.build_device_events(self.spells, new_events, self.now)
        events = liveness.build_device_events(
            self.spells, union_all(new_events, existing), self.now
        )
        return self._job.settle(self.recent(events, "logged_at"))

    def concerned(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the piles affected by this batch or by a new heartbeat timeout."""
        return join_skewed_summary(df, self.piles, "pile_id", "left_semi")

    def recent(self, df: DataFrame, time_col: str) -> DataFrame:
        """Return the affected piles' rows that may change: ``time_col`` is at or after ``since``, or null (open)."""
        df = df.where(
            F.col(time_col).isNull() | (F.col(time_col) >= self._earliest_news)
        )
        return (
            join_skewed_summary(df, self.piles, "pile_id")
            .where(~null_as_false(F.col(time_col) < F.col("since")))
            .drop("since")
        )

    def settled(self, table: str, time_col: str) -> DataFrame | None:
        """Return the affected piles' rows from before ``since``, or None if the table has not been published."""
        existing = self._job.warehouse.read_if_published(table)
        return existing and join_skewed_summary(existing, self.piles, "pile_id").where(
            F.col(time_col) < F.col("since")
        )

    def replace(
        self, table: str, df: DataFrame, key: list[str], time_col: str
    ) -> DataFrame:
        """Replace the table's :meth:`recent` rows with ``df`` and return the materialized new rows."""
        return self._changes.replace_subset(
            table, df, key, lambda existing: self.recent(existing, time_col)
        )

    @cached_property
    def _earliest_news(self) -> Column:
        return F.timestamp_micros(
            F.lit(self.piles.agg(F.unix_micros(F.min("since"))).first()[0]).cast("long")
        )


def stream_heartbeat_outages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamOptions = DRAIN,
    now: datetime | None = GATEWAY_LOG_END,
) -> DataFrame:
    """Maintain ``pile_outage`` with every interval in which a connected pile exceeded the heartbeat timeout."""
    job = StreamJob(spark, "heartbeat_outages", data_dir, output_dir, stream)

    def process_batch(frames: DataFrame, changes: Transaction) -> None:
        clock = job.advance_clock(changes, frames, now)
        activity = _PileActivity(
            job,
            changes,
            liveness.extract_liveness_signals(frames, with_events=False),
            clock,
        )
        outages = liveness.detect_outages(activity.spells, activity.now).drop(
            "offline_seconds"
        )
        activity.replace("pile_outage", outages, ["pile_id", "offline_at"], "back_at")

    job.run("device_frame", process_batch)
    return liveness.detect_outages(job.warehouse.read("pile_outage"), job.clock())


def stream_pile_transitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamOptions = DRAIN,
    now: datetime | None = GATEWAY_LOG_END,
) -> DataFrame:
    """Set piles to FAULT, OFFLINE or AVAILABLE, recording each change in ``pile_transition`` and the operation log."""
    job = StreamJob(spark, "pile_transitions", data_dir, output_dir, stream)
    piles = read_table(spark, data_dir, "charging_pile")

    def process_batch(frames: DataFrame, changes: Transaction) -> None:
        clock = job.advance_clock(changes, frames, now)
        activity = _PileActivity(
            job,
            changes,
            liveness.extract_liveness_signals(frames, with_events=True),
            clock,
        )
        prior_state = _apply_transitions(
            activity.concerned(piles), activity.settled("pile_transition", "changed_at")
        )
        prior_state = job.settle(prior_state)
        transitions = liveness.transitions(activity.events(), prior_state).join(
            prior_state.select("pile_id", "changes"), "pile_id"
        )
        transitions = transitions.withColumn(
            "change_no", F.col("change_no") + F.col("changes")
        ).drop("changes")
        transitions = activity.replace(
            "pile_transition", transitions, ["pile_id", "change_no"], "changed_at"
        )

        def select_stale_log_rows(log: DataFrame) -> DataFrame:
            device_log = log.where(F.col("action").isin(*liveness.EVENT_STATUS))
            return activity.recent(
                device_log.withColumn("pile_id", F.col("target_id")), "created_at"
            )

        log = build_log_rows(
            transitions, F.col("action"), "PILE", at="changed_at", cause=["change_no"]
        )
        changes.upsert(
            "charging_pile",
            _apply_transitions(prior_state, transitions).drop("changes"),
            ["pile_id"],
        )
        changes.replace_subset(LOG_TABLE, log, LOG_KEY, select_stale_log_rows)

    job.run("device_frame", process_batch)
    return job.warehouse.read("pile_transition")


def stream_order_interrupts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamOptions = DRAIN,
    now: datetime | None = GATEWAY_LOG_END,
) -> DataFrame:
    """Bill running orders and cancel reservations when their pile goes down, recording it in ``order_interrupt``.

    Orders, piles and coupons are always derived from their source rows and the pile's first
    interruption, and committed atomically, so later faults or timeouts cannot cause double billing.
    """
    job = StreamJob(spark, "order_interrupts", data_dir, output_dir, stream)
    piles, orders, coupons = read_tables(
        spark, data_dir, "charging_pile", "charging_order", "coupon"
    )
    running_orders = job.settle(liveness.get_running_orders(piles, orders))
    occupied_piles = running_orders.select(
        F.col("holder_id").alias("pile_id"), "order_id"
    )

    def process_batch(frames: DataFrame, changes: Transaction) -> None:
        signals = liveness.extract_liveness_signals(frames, with_events=True).join(
            occupied_piles, "pile_id", "left_semi"
        )
        activity = _PileActivity(
            job, changes, signals, job.advance_clock(changes, frames, now)
        )
        new_interrupts = liveness.compute_order_interrupts(
            activity.events(), running_orders, coupons
        )
        if prior_interrupts := activity.settled("order_interrupt", "interrupted_at"):
            new_interrupts = new_interrupts.join(
                prior_interrupts, "pile_id", "left_anti"
            )
        activity.replace(
            "order_interrupt", new_interrupts, ["pile_id"], "interrupted_at"
        )
        affected_piles = activity.concerned(occupied_piles)
        interrupts = changes.read("order_interrupt")
        affected_orders = (
            running_orders.join(affected_piles, "order_id", "left_semi")
            .select(*orders.columns)
            .distinct()
        )
        status_updates = interrupts.select(
            "pile_id", F.col("cause").alias("new_status")
        )
        locked_coupons = coupons.where(F.col("status") == "LOCKED").join(
            affected_piles, "order_id", "left_semi"
        )
        changes.upsert(
            "charging_order",
            _apply_order_interrupts(affected_orders, interrupts),
            ["order_id"],
        )
        changes.upsert(
            "charging_pile",
            _update_pile_statuses(activity.concerned(piles), status_updates),
            ["pile_id"],
        )
        changes.upsert(
            "coupon", _release_coupons(locked_coupons, interrupts), ["coupon_id"]
        )

    job.run("device_frame", process_batch)
    return job.warehouse.read("order_interrupt")


def stream_restart_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamOptions = DRAIN,
    now: datetime | None = GATEWAY_LOG_END,
) -> DataFrame:
    """Match restart commands to device acknowledgements in ``restart_outcome``, and log each finished restart."""
    job = StreamJob(spark, "restart_outcomes", data_dir, output_dir, stream)
    command_key = ["pile_id", "command_id"]

    def process_batch(frames: DataFrame, changes: Transaction) -> None:
        clock = job.advance_clock(changes, frames, now)
        existing = job.warehouse.read_if_published("restart_frame")
        changes.append(
            "restart_frame",
            filter_unseen_frames(
                liveness.parse_restart_frames(frames), existing, bounded_by=frames
            ),
        )
        restarts = changes.written("restart_frame")
        if existing is not None:
            pending = job.warehouse.read("restart_outcome").where(
                F.col("outcome") == "pending"
            )
            affected_keys = union_all(
                restarts.select(*command_key), pending.select(*command_key)
            ).distinct()
            restarts = job.settle(
                union_all(
                    restarts,
                    join_skewed_summary(
                        existing, affected_keys, command_key, "left_semi"
                    ),
                )
            )
        outcomes = job.settle(
            liveness.restart_outcomes(liveness.match_restart_acks(restarts), clock)
        )
        finished = outcomes.dropna(subset="finished_at").withColumn(
            "before_status", F.lit("RESTARTING")
        )
        changes.upsert("restart_outcome", outcomes, ["frame_id"])
        changes.upsert(
            LOG_TABLE,
            build_log_rows(
                finished, "PILE_RESTART", "PILE", "finished_at", ["frame_id"]
            ),
            LOG_KEY,
        )

    job.run("device_frame", process_batch)
    return job.warehouse.read("restart_outcome")


def _apply_transitions(piles: DataFrame, transitions: DataFrame | None) -> DataFrame:
    """Apply each pile's latest transition and store its sequence number in ``changes`` (0 if there is none)."""
    if transitions is None:
        return piles.withColumn("changes", F.lit(0))
    latest = transitions.groupBy("pile_id").agg(
        F.max_by("after_status", "change_no"), F.max("change_no")
    )
    updated_piles = _update_pile_statuses(
        piles.drop("changes"), latest.toDF("pile_id", "new_status", "changes")
    )
    return updated_piles.fillna(0, "changes")


def _update_pile_statuses(piles: DataFrame, status_updates: DataFrame) -> DataFrame:
    """Set each updated pile to its ``new_status`` and clear its current order. Other piles are unchanged."""
    updated_columns = {
        "status": F.coalesce("new_status", "status"),
        "current_order_id": F.when(
            F.col("new_status").isNull(), F.col("current_order_id")
        ),
    }
    return (
        piles.join(status_updates, "pile_id", "left")
        .withColumns(updated_columns)
        .drop("new_status")
    )


def _apply_order_interrupts(orders: DataFrame, interrupts: DataFrame) -> DataFrame:
    """Bill or cancel interrupted orders. If several piles reference one order, use the earliest interruption."""
    interrupt = F.struct(
        "interrupted_at",
        "pile_id",
        "cause",
        "new_status",
        "charge_seconds",
        "energy_kwh",
        "amount_fen",
    )
    first_interrupts = interrupts.groupBy("order_id").agg(F.min(interrupt).alias("cut"))
    updates_by_status = {
        "PENDING_PAYMENT": {
            "end_at": F.col("cut.interrupted_at"),
            "charge_minutes": integer_divide(F.col("cut.charge_seconds"), 60),
            "energy_kwh": F.col("cut.energy_kwh"),
            "amount_fen": F.col("cut.amount_fen"),
        },
        "CANCELLED": {
            "cancelled_at": F.col("cut.interrupted_at"),
            "cancel_reason": map_lookup("cut.cause", liveness.CANCEL_REASONS),
        },
    }
    updated_columns = {
        name: F.when(F.col("cut.new_status") == status, value).otherwise(F.col(name))
        for status, columns in updates_by_status.items()
        for name, value in columns.items()
    }
    updated_columns["status"] = F.coalesce("cut.new_status", "status")
    return (
        orders.join(first_interrupts, "order_id", "left")
        .withColumns(updated_columns)
        .drop("cut")
    )


def _release_coupons(locked_coupons: DataFrame, interrupts: DataFrame) -> DataFrame:
    released = interrupts.select(
        F.col("released_coupon_id").alias("coupon_id"),
        F.lit("AVAILABLE").alias("new_status"),
    )
    updated_columns = {
        "status": F.coalesce("new_status", "status"),
        "order_id": F.when(F.col("new_status").isNull(), F.col("order_id")),
    }
    return (
        locked_coupons.join(released.dropna().distinct(), "coupon_id", "left")
        .withColumns(updated_columns)
        .drop("new_status")
    )
