"""Compare the full platform replay with a sequential event simulator."""

import pytest

from stationlake.operators.platform import bids
from stationlake.plans.platform import platform_request_replay
from stationlake.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_sorted_values
from tests.support.platform import PlatformSimulator
from tests.support.tables import Tables, at, make_frame, make_message


def assert_sequential_jobs_match_replay(
    spark, tables: Tables, output_dir: str
) -> Warehouse:
    log_df = platform_request_replay(spark, tables.dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    expected = PlatformSimulator(tables)

    def assert_matches_dicts(actual_df, rows):
        assert_same_rows(
            actual_df,
            [{name: row.get(name) for name in actual_df.columns} for row in rows],
        )

    def assert_matches_tuples(actual_df, rows):
        assert_matches_dicts(
            actual_df, [dict(zip(actual_df.columns, row, strict=True)) for row in rows]
        )

    max_record_id = max(tables.by_id("wallet_record"), default=0)
    new_records_df = warehouse.read("wallet_record").where(
        f"record_id > {max_record_id}"
    )
    changes_df = log_df.select(
        "created_at",
        "target_type",
        "target_id",
        "action",
        "before_status",
        "after_status",
    )
    assert_matches_dicts(
        warehouse.read("charging_order").drop("order_no"), expected.orders.values()
    )
    assert_matches_dicts(warehouse.read("charging_pile"), expected.piles.values())
    assert_matches_dicts(warehouse.read("app_user"), expected.users.values())
    assert_matches_dicts(warehouse.read("coupon"), expected.coupons.values())
    assert_matches_tuples(
        new_records_df.select("created_at", "user_id", "kind", "amount_fen"),
        expected.records,
    )
    assert_matches_tuples(changes_df.dropna(subset="after_status"), expected.log)
    assert (
        warehouse.read("operation_log").select("log_id").distinct().count()
        == log_df.count()
    )
    return warehouse


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_replay_matches_sequential_simulation(
    spark, sample, awkward, tmp_path_factory, together, tables
):
    inputs = {"sample": sample, "awkward": awkward}
    base_dir = tmp_path_factory.getbasetemp() / "platform"
    together(
        lambda tables: assert_sequential_jobs_match_replay(
            spark, inputs[tables], str(base_dir / tables)
        )
    )


def test_fault_bills_order_and_unpaid_bill_blocks_next_booking(
    spark, make_tables, output
):
    station_payload = {
        "name": "New",
        "address": "Road",
        "longitude": 1,
        "latitude": 1,
        "pileCount": 1,
    }
    tables = make_tables(
        app_user=[{"balance_fen": 1000}],
        charging_station=[{}],
        charging_pile=[{}, {}],
        coupon=[{}],
        device_frame=[make_frame(1, 610, "STATUS", status="FAULT")],
        api_message=[
            make_message(
                "ORDER_CREATE", 0, user_id=1, pile_id=1, order_id=1, coupon_id=1
            ),
            make_message("ORDER_START", 10, user_id=1, order_id=1),
            make_message("ORDER_SETTLE", 700, user_id=1, order_id=1),
            make_message("ORDER_CREATE", 710, user_id=1, pile_id=2, order_id=2),
            make_message("USER_RECHARGE", 720, {"amountFen": 500}, user_id=1),
            make_message("ORDER_SETTLE", 730, user_id=1, order_id=1),
            make_message("ORDER_CREATE", 740, user_id=1, pile_id=2, order_id=2),
            make_message("USER_LOGIN", 750, {"phone": "10000004321"}),
            make_message("ADMIN_STATION_CREATE", 760, station_payload, station_id=2),
        ],
    )
    warehouse = assert_sequential_jobs_match_replay(spark, tables, output)

    orders = collect_sorted_values(
        warehouse.read("charging_order"),
        "order_id",
        "status",
        "amount_fen",
        "created_at",
    )
    assert orders == [(1, "COMPLETED", 1200, at(0)), (2, "CREATED", 0, at(740))]
    piles = collect_sorted_values(
        warehouse.read("charging_pile"), "pile_id", "station_id", "status"
    )
    assert piles == [(1, 1, "FAULT"), (2, 1, "RESERVED"), (3, 2, "AVAILABLE")]
    users = collect_sorted_values(
        warehouse.read("app_user"), "user_id", "nickname", "balance_fen"
    )
    assert users == [(1, "n", 300), (2, "用户4321", 0)]


@pytest.fixture(scope="module")
def stories(spark, tmp_path_factory) -> Warehouse:
    """Replay four scenarios with disjoint users and piles and return the resulting warehouse."""

    def make_restart_frames(pile_id: int, acked_id: str) -> list[dict]:
        return [
            make_frame(10 * pile_id, 3595, "HEARTBEAT", pile_id),
            make_frame(
                10 * pile_id + 1,
                3596,
                "COMMAND",
                pile_id,
                command="RESTART",
                commandId="right",
            ),
            make_frame(
                10 * pile_id + 2,
                3597,
                "ACK",
                pile_id,
                command="RESTART",
                commandId=acked_id,
                success=True,
            ),
        ]

    def make_booking_messages(seconds: int, user_id: int, pile_id: int) -> list[dict]:
        keys = {"user_id": user_id, "order_id": seconds}
        return [
            make_message("ORDER_CREATE", seconds, pile_id=pile_id, **keys),
            make_message("ORDER_CANCEL", seconds, **keys),
        ]

    expired_membership = {
        "is_member": 1,
        "membership_expires_at": at(-9 * 86_400),
        "membership_discount_bps": 5000,
    }
    station_payload = {
        "name": "New",
        "address": "Road",
        "longitude": 1,
        "latitude": 1,
        "pileCount": 1,
        "priceFenPerKwh": 99,
    }
    tables = Tables.write(
        tmp_path_factory.mktemp("stories"),
        app_user=[{"balance_fen": 64_800, **expired_membership}],
        charging_station=[{}],
        charging_pile=[
            {},
            {},
            {"status": "OFFLINE", "current_order_id": 77},
            {"status": "OFFLINE"},
            {},
        ],
        device_frame=[
            *make_restart_frames(1, "stale"),
            *make_restart_frames(2, "right"),
            *(make_frame(n, 3599, "HELLO", n) for n in (3, 4)),
        ],
        api_message=[
            *(
                make_message("ADMIN_PILE_RESTART", 3596, pile_id=pile_id)
                for pile_id in (1, 2)
            ),
            *(
                message
                for seconds in (10, 30, 50)
                for message in make_booking_messages(seconds, user_id=1, pile_id=5)
            ),
            make_message("USER_LOGIN", 20, {"phone": "10000000000"}),
            make_message(
                "MEMBERSHIP_PURCHASE", 40, {"productNo": "VIP-MONTH"}, user_id=1
            ),
            make_message("USER_RECHARGE", 100, {"amountFen": 1}, user_id=2),
            make_message("USER_LOGIN", 110, {"phone": "10000004321"}),
            make_message("USER_RECHARGE", 120, {"amountFen": 500}, user_id=2),
            make_message("ADMIN_STATION_CREATE", 140, station_payload, station_id=2),
            *(
                message
                for seconds in (130, 150)
                for message in make_booking_messages(seconds, user_id=2, pile_id=6)
            ),
        ],
    )
    return assert_sequential_jobs_match_replay(spark, tables, f"{tables.dir}/output")


def test_restart_succeeds_only_on_ack_with_matching_command_id(stories):
    finished_df = stories.read("operation_log").where("before_status = 'RESTARTING'")
    expected = [(1, "FAULT", at(3601)), (2, "AVAILABLE", at(3597))]
    assert (
        collect_sorted_values(finished_df, "target_id", "after_status", "created_at")
        == expected
    )


def test_login_deactivates_expired_membership_until_next_purchase(stories):
    orders_df = stories.read("charging_order").where("user_id = 1")
    assert collect_sorted_values(orders_df, "order_id", "service_fee_fen_per_kwh") == [
        (10, 15),
        (30, 30),
        (50, 24),
    ]


def test_hello_frame_does_not_release_offline_pile_with_current_order(stories):
    piles_df = stories.read("charging_pile").where("pile_id IN (3, 4)")
    assert collect_sorted_values(piles_df, "pile_id", "status", "current_order_id") == [
        (3, "OFFLINE", 77),
        (4, "AVAILABLE", None),
    ]


def test_requests_apply_to_new_users_and_piles_only_after_creation(stories):
    orders_df = stories.read("charging_order").where("user_id = 2")
    assert collect_sorted_values(
        orders_df, "order_id", "pile_id", "station_id", "price_fen_per_kwh"
    ) == [(150, 6, 2, 99)]
    assert collect_sorted_values(
        stories.read("app_user").where("user_id = 2"), "balance_fen"
    ) == [500]


def test_highly_compressed_order_ids_are_not_broadcast(
    spark, make_tables, monkeypatch, capsys
):
    def explain_bookings(snapshot, _messages, requests, issued_coupons, _device_events):
        bookings_df = bids._get_eligible_bookings(snapshot, requests, issued_coupons)
        assert len(bookings_df.collect()) == 1
        bookings_df.explain()
        raise InterruptedError

    tables = make_tables(
        app_user=[{}],
        charging_station=[{}],
        charging_pile=[{}],
        charging_order=[{}] * 20_000,
        api_message=[
            make_message("ORDER_CREATE", 0, user_id=1, pile_id=1, order_id=20_001)
        ],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    monkeypatch.setattr(bids, "all_bids", explain_bookings)
    with pytest.raises(InterruptedError):
        platform_request_replay(session, tables.dir)
    plan = capsys.readouterr().out
    anti_joins = [line for line in plan.splitlines() if "LeftAnti" in line]
    assert anti_joins and not any("Broadcast" in line for line in anti_joins)
    assert "BroadcastHashJoin" in plan
    assert session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "64k"


@pytest.mark.parametrize(
    ("limit", "broadcast"), [("10m", [100, 20_000]), ("64k", [100]), ("-1", [])]
)
def test_replay_caps_broadcast_threshold_at_one_megabyte(
    spark, monkeypatch, capsys, limit, broadcast
):
    broadcast_row_counts = []

    def run_anti_joins(session, *_):
        for row_count in (100, 20_000, 200_000):
            unmatched_df = session.range(row_count + 1).join(
                session.range(row_count), "id", "left_anti"
            )
            assert unmatched_df.collect() == [(row_count,)]
            unmatched_df.explain()
            if "BroadcastHashJoin" in capsys.readouterr().out:
                broadcast_row_counts.append(row_count)
        raise InterruptedError

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    monkeypatch.setattr("stationlake.plans.platform._replay", run_anti_joins)
    with pytest.raises(InterruptedError):
        platform_request_replay(session, "unread")
    assert broadcast_row_counts == broadcast
