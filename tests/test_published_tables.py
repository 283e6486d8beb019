"""Test that published tables match job results and that reruns are idempotent."""

import inspect
import json
import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pytest

from stationlake.plans.dashboard import read_topic
from stationlake.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.support.expected import EXACT_JOBS, JOBS
from tests.support.replays import get_log_messages
from tests.support.tables import NOON

PUBLISHING_JOBS = [
    name
    for name in EXACT_JOBS
    if "output_dir" in inspect.signature(JOBS[name]).parameters
]


@dataclass(frozen=True)
class JobRun:
    """The result rows and warehouse snapshot from a job's first run, plus the snapshot after a rerun."""

    result: list[dict]
    output: Warehouse
    output_of_rerun: Warehouse

    def where(self, **filters) -> list[dict]:
        """Return the result rows matching the given column values, asserting that there is at least one."""
        rows = [row for row in self.result if filters.items() <= row.items()]
        assert rows
        return rows

    def table(self, name: str) -> dict:
        """Return a published table's rows keyed by the first column, which must be unique."""
        rows = collect_rows(self.output.read(name))
        rows_by_id = {next(iter(row.values())): row for row in rows}
        assert len(rows_by_id) == len(rows)
        return rows_by_id

    def logged_messages(self) -> list[int]:
        return sorted(row["message_id"] for row in self.table("operation_log").values())


def ids(rows: list[dict], column: str = "message_id") -> list:
    return sorted(row[column] for row in rows)


@pytest.fixture(scope="module")
def runs(spark, awkward, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("published")

    def run_twice(name: str) -> JobRun:
        output_dir = str(base_dir / name)
        result = collect_rows(JOBS[name](spark, awkward.dir, output_dir))
        first_snapshot = Warehouse(spark, output_dir)
        JOBS[name](spark, awkward.dir, output_dir)
        return JobRun(result, first_snapshot, Warehouse(spark, output_dir))

    pool = ThreadPoolExecutor(os.cpu_count())
    futures = {name: pool.submit(run_twice, name) for name in PUBLISHING_JOBS}
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


# Settlement is tested separately below: a refund from the first run lets the rerun pay a previously skipped bill.
@pytest.mark.parametrize(
    "name", [name for name in PUBLISHING_JOBS if name != "settle_pending_orders"]
)
def test_rerun_is_idempotent(runs, together, name):
    def assert_idempotent(name: str) -> None:
        outputs = runs(name).output, runs(name).output_of_rerun
        assert outputs[0].folders().keys() == outputs[1].folders().keys()
        for table in outputs[0].table_names():
            assert_same_rows(
                *(
                    output.read(table).drop("imported_at", "generated_at")
                    for output in outputs
                )
            )

    together(assert_idempotent)


def test_settlement_charges_each_completed_order_once_and_redeems_coupon(runs, awkward):
    run = runs("settle_pending_orders")
    input_orders = awkward.by_id("charging_order")
    for output in (run.output_of_rerun, run.output):
        paid_orders = [
            order
            for order in collect_rows(output.read("charging_order"))
            if order != input_orders[order["order_id"]]
        ]
        users = awkward.by_id("app_user")
        coupons = awkward.rows("coupon")
        for order in paid_orders:
            assert order == input_orders[order["order_id"]] | {
                "status": "COMPLETED",
                "paid_at": NOON,
            }
            users[order["user_id"]]["balance_fen"] -= order["amount_fen"]
        for coupon in coupons:
            if coupon["status"] == "LOCKED" and coupon["order_id"] in ids(
                paid_orders, "order_id"
            ):
                coupon.update(status="USED", used_at=NOON)
        assert_same_rows(output.read("app_user"), list(users.values()))
        assert_same_rows(output.read("coupon"), coupons)
    assert ids(paid_orders, "order_id") == ids(run.where(outcome="paid"), "order_id")


def test_balance_changes_match_recharge_records(runs, awkward):
    run = runs("post_recharges")
    users = awkward.by_id("app_user")
    records = list(run.table("recharge_record").values())
    for record in records:
        users[record["user_id"]]["balance_fen"] += record["amount_fen"]
    assert run.table("app_user") == users
    assert ids(records, "balance_after_fen") == ids(
        run.where(outcome="posted"), "balance_after_fen"
    )


def test_latest_purchase_sets_membership_balance_and_expiry(runs, awkward):
    run = runs("purchase_memberships")
    users = awkward.by_id("app_user")
    sales = sorted(run.where(outcome="purchased"), key=lambda sale: sale["expires_at"])
    for sale in sales:
        users[sale["user_id"]].update(is_member=1, membership_discount_bps=8000)
        users[sale["user_id"]].update(
            balance_fen=sale["balance_after_fen"],
            membership_expires_at=sale["expires_at"],
        )
    assert run.table("app_user") == users
    assert len(run.table("membership_purchase")) == len(sales)


def test_only_changed_memberships_are_updated(runs, awkward):
    run = runs("refresh_membership_status")
    users = awkward.by_id("app_user")
    for row in run.where(changed=True):
        updates = {
            "membership_expires_at": row["expires_at"],
            "membership_discount_bps": row["discount_bps"],
        }
        users[row["user_id"]].update(is_member=int(row["is_member"]), **updates)
    assert run.table("app_user") == users


def test_unknown_phones_are_registered_as_normal_users_with_zero_balance(runs, awkward):
    run = runs("login_and_register")
    users = run.table("app_user")
    assert {user_id: user["last_login_at"] for user_id, user in users.items()} == {
        row["user_id"]: row["last_login_at"] for row in run.result
    }
    new_users = [users[row["user_id"]] for row in run.where(is_new=True)]
    assert {(user["status"], user["balance_fen"]) for user in new_users} == {
        ("NORMAL", 0)
    }
    attempt_count = sum(row["logins"] + row["refused"] for row in run.result)
    assert attempt_count + run.output.read("invalid_login").count() == len(
        get_log_messages(awkward, "USER_LOGIN")
    )


def test_freezes_log_only_status_changes_and_store_final_statuses(runs, awkward):
    run = runs("freeze_changes")
    users = awkward.by_id("app_user")
    for row in run.where(is_final=True):
        users[row["user_id"]]["status"] = row["after_status"]
    assert run.table("app_user") == users
    assert run.logged_messages() == ids(run.where(changed=True))


def test_each_admitted_booking_creates_order_and_reserves_pile(runs, awkward):
    run = runs("booking_admission")
    orders = run.table("charging_order")
    piles = run.table("charging_pile")
    admitted = run.where(outcome="admitted")
    for row in admitted:
        pile = piles[row["pile_id"]]
        order = orders[pile["current_order_id"]]
        assert (pile["status"], order["status"]) == ("RESERVED", "CREATED")
        assert (order["user_id"], order["pile_id"]) == (row["user_id"], row["pile_id"])
    assert len(orders) == len(awkward.rows("charging_order")) + len(admitted)


def test_pile_replay_updates_only_status_and_current_order(runs, awkward):
    run = runs("pile_lifecycle_replay")
    piles = awkward.by_id("charging_pile")
    for row in run.result:
        piles[row["pile_id"]].update(
            status=row["status"], current_order_id=row["current_order_id"]
        )
    assert run.table("charging_pile") == piles


def test_every_order_request_is_applied_or_recorded_as_rejected(runs, awkward):
    run = runs("order_lifecycle_replay")
    applied_count = sum(row["applied"] for row in run.result)
    assert applied_count + run.output.read("rejected_order_request").count() == len(
        get_log_messages(awkward, "ORDER_")
    )


def test_audit_rows_match_changes(runs, awkward):
    coupon_run, restart_run, audit_run = map(
        runs, ("coupon_lifecycle_replay", "restart_request_gate", "build_operation_log")
    )
    accepted_restarts = [
        row
        for row in restart_run.result
        if row["outcome"] not in ("busy", "unknown_pile")
    ]
    assert len(coupon_run.logged_messages()) == len(coupon_run.result) - len(
        awkward.rows("coupon")
    )
    assert restart_run.logged_messages() == ids(accepted_restarts)
    assert audit_run.logged_messages() == ids(audit_run.result)


def test_station_creation_adds_piles_and_audit_row(runs, awkward):
    run = runs("create_stations_with_piles")
    stations = run.table("charging_station")
    new_stations = [
        stations[station_id] for station_id in set(ids(run.result, "station_id"))
    ]
    assert {
        (station["status"], station["service_fee_fen_per_kwh"])
        for station in new_stations
    } == {("NORMAL", 0)}
    assert (
        len(set(ids(new_stations, "station_no")))
        == len(run.logged_messages())
        == len(new_stations)
    )
    assert len(run.table("charging_pile")) == len(awkward.rows("charging_pile")) + len(
        run.result
    )
    rejected_count = run.output.read("station_request").dropna(subset="refusal").count()
    assert rejected_count + len(new_stations) == len(
        get_log_messages(awkward, "ADMIN_STATION_CREATE")
    )


@pytest.mark.parametrize(
    ("name", "table", "column", "is_finding"),
    [
        (
            "wallet_reconciliation",
            "wallet_mismatch",
            "user_id",
            lambda row: not row["reconciled"],
        ),
        (
            "stream_device_ingest",
            "rejected_frame",
            "frame_id",
            lambda row: row["verdict"] != "accepted",
        ),
    ],
)
def test_data_quality_tables_match_failed_records(
    runs, name, table, column, is_finding
):
    failed_ids = {row[column] for row in runs(name).result if is_finding(row)}
    assert failed_ids
    assert (
        set(collect_sorted_values(runs(name).output.read(table), column)) == failed_ids
    )


def test_violation_counts_match_published_rows(runs):
    run = runs("check_constraint_audit")
    published_counts = Counter(
        collect_sorted_values(
            run.output.read("constraint_violation"), "table_name", "column_name"
        )
    )
    assert published_counts == Counter(
        {
            (row["table_name"], row["column_name"]): row["violations"]
            for row in run.result
        }
    )


def test_favorites_are_deduplicated_and_rejected_toggles_record_reason(runs):
    run = runs("favorite_station_lists")
    expected_pairs = sorted({(row["user_id"], row["station_id"]) for row in run.result})
    assert (
        collect_sorted_values(run.output.read("favorite"), "user_id", "station_id")
        == expected_pairs
    )
    rejection_reasons = set(
        collect_sorted_values(run.output.read("refused_toggle"), "refusal")
    )
    assert rejection_reasons == {"unknown_user", "user_frozen", "unknown_station"}


def test_every_dashboard_update_is_accepted_or_recorded_as_ignored(runs, awkward):
    run = runs("stream_topic_latest")
    errors = collect_sorted_values(run.output.read("ignored_push"), "fault")
    assert set(errors) == {"broken_payload", "unknown_topic", "data_not_an_object"}
    assert len(errors) + sum(row["accepted"] for row in run.result) == len(
        get_log_messages(awkward, "DASHBOARD_UPDATE")
    )


def test_each_finished_restart_is_logged(runs):
    run = runs("stream_restart_outcomes")
    finished = [
        (row["pile_id"], row["finished_at"], row["after_status"])
        for row in run.where()
        if row["finished_at"]
    ]
    assert collect_sorted_values(
        run.output.read("operation_log"), "target_id", "created_at", "after_status"
    ) == sorted(finished)


def test_every_route_is_decoded_or_rejected(runs, awkward):
    run = runs("decode_route_points")
    assert sorted([*set(ids(run.result)), *run.table("refused_route")]) == ids(
        get_log_messages(awkward, "MAP_ROUTE_PLAN")
    )


def test_dashboard_topics_are_json_and_unknown_topics_are_rejected(runs):
    output = runs("publish_dashboard_snapshot").output
    summary, trend, forecasts = (
        json.loads(read_topic(output, t))
        for t in ("summary", "revenueTrend", "prediction")
    )
    assert (
        trend["ranges"]["7d"]["items"][-1]["revenueFen"] == summary["todayRevenueFen"]
    )
    assert {"stationName", "predictedLoad", "peakLevel", "generatedAt"} <= forecasts[
        "items"
    ][0].keys()
    with pytest.raises(ValueError, match="topic"):
        read_topic(output, "weather")


def test_ingest_stores_rejected_lines_and_latest_heartbeat_per_pile(runs, awkward):
    run = runs("stream_device_ingest")
    frames = awkward.by_id("device_frame")
    latest_heartbeats = {}
    for row in sorted(run.result, key=lambda row: row["logged_at"]):
        if row["frame_type"] in ("DEVICE_HELLO", "DEVICE_HEARTBEAT"):
            latest_heartbeats[row["pile_id"]] = row["logged_at"]
    assert (
        dict(
            collect_sorted_values(
                run.output.read("pile_heartbeat"), "pile_id", "last_beat_at"
            )
        )
        == latest_heartbeats
    )
    rejected = collect_sorted_values(
        run.output.read("rejected_frame"), "frame_id", "line"
    )
    assert all(line == frames[frame_id]["line"] for frame_id, line in rejected)


def test_device_transitions_are_logged_and_final_pile_state_is_stored(runs, awkward):
    run = runs("stream_pile_transitions")
    piles = awkward.by_id("charging_pile")
    for row in sorted(run.result, key=lambda row: row["change_no"]):
        piles[row["pile_id"]].update(status=row["after_status"], current_order_id=None)
    assert run.table("charging_pile") == piles
    assert [row["admin_id"] for row in run.table("operation_log").values()] == [
        None
    ] * len(run.result)


def test_interrupt_ends_order_and_releases_pile_and_coupon(runs):
    run = runs("stream_order_interrupts")
    orders, piles, coupons = map(
        run.table, ("charging_order", "charging_pile", "coupon")
    )
    for row in run.where():
        assert orders[row["order_id"]]["status"] == row["new_status"]
        assert (
            piles[row["pile_id"]]["status"],
            piles[row["pile_id"]]["current_order_id"],
        ) == (row["cause"], None)
        if row["new_status"] == "PENDING_PAYMENT":
            assert orders[row["order_id"]]["amount_fen"] == row["amount_fen"]
        if row["released_coupon_id"] is not None:
            assert coupons[row["released_coupon_id"]]["status"] == "AVAILABLE"
