"""Tests for incremental runs, where jobs resume from their previous output. All phone numbers are synthetic."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stationlake.operators.memberships import CATALOGUE_COLUMNS
from stationlake.plans import wallets
from stationlake.plans.dashboard import read_topic
from stationlake.sources.warehouse import Warehouse
from stationlake.streaming.liveness import (
    stream_heartbeat_outages,
    stream_order_interrupts,
    stream_pile_transitions,
)
from stationlake.streaming.requests import (
    stream_dashboard_refresh,
    stream_request_dedupe,
)
from stationlake.streaming.runner import StreamOptions
from tests.support.compare import assert_same_rows, collect_sorted_values
from tests.support.tables import NOON, at, make_frame, make_message, write_rows


def test_recharge_retried_in_later_run_returns_original_balance(
    spark, make_tables, output
):
    messages = [
        make_message("USER_RECHARGE", 0, {"amountFen": 500}, user_id=1, request_id="a")
    ]
    tables = make_tables(app_user=[{"balance_fen": 1000}], api_message=messages)
    wallets.post_recharges(spark, tables.dir, output)
    messages += [
        make_message(
            "USER_RECHARGE", 9, {"amountFen": 70}, user_id=1, request_id=request_id
        )
        for request_id in "ba"
    ]
    write_rows(Path(tables.dir) / "api_message.parquet", "api_message", messages)

    outcomes_df = wallets.post_recharges(spark, tables.dir, output)
    expected = [(1, "posted", 1500), (2, "posted", 1570), (3, "duplicate", 1500)]
    assert (
        collect_sorted_values(outcomes_df, "message_id", "outcome", "balance_after_fen")
        == expected
    )
    assert collect_sorted_values(
        Warehouse(spark, output).read("app_user"), "balance_fen"
    ) == [1570]


def test_jobs_with_same_output_dir_share_balances(spark, make_tables, tmp_path, output):
    products = [
        ("WEEK", 7, 400, 9000, "ON_SALE"),
        ("VIP-MONTH", 30, 1, 8000, "OFF_SALE"),
    ]
    catalogue_path = tmp_path / "cards.parquet"
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(CATALOGUE_COLUMNS, product, strict=True)) for product in products]
        ),
        catalogue_path,
    )
    purchases = [
        make_message("MEMBERSHIP_PURCHASE", 5, {"productNo": product[0]}, user_id=1)
        for product in products
    ]
    recharge = make_message("USER_RECHARGE", 0, {"amountFen": 500}, user_id=1)
    tables = make_tables(app_user=[{}], api_message=[*purchases, recharge])

    wallets.post_recharges(spark, tables.dir, output)
    outcomes_df = wallets.purchase_memberships(
        spark, tables.dir, output, str(catalogue_path)
    )
    assert collect_sorted_values(outcomes_df, "outcome", "balance_after_fen") == [
        ("purchased", 100),
        ("unknown_product", None),
    ]


def test_legacy_user_schema_gets_membership_defaults(spark, make_tables):
    tables = make_tables(app_user=[{}])
    path = f"{tables.dir}/app_user.parquet"
    membership_columns = [
        "is_member",
        "membership_expires_at",
        "membership_discount_bps",
    ]
    pq.write_table(pq.read_table(path).drop_columns(membership_columns), path)
    refreshed_df = wallets.refresh_membership_status(spark, tables.dir)
    assert collect_sorted_values(refreshed_df, *refreshed_df.columns) == [
        (1, False, 0, None, 10_000, False)
    ]


def test_heartbeat_timeout_bills_order_and_late_heartbeat_reverts_it(
    spark, make_tables, tmp_path, output
):
    tables = make_tables(
        charging_pile=[{"status": "CHARGING", "current_order_id": 1}],
        charging_order=[
            {"status": "CHARGING", "start_at": at(-593), "discount_rate": 80}
        ],
    )
    source_dir = tmp_path / "inbox"

    def ingest_frame(row: dict) -> list:
        write_rows(source_dir / f"{row['frame_id']}.parquet", "device_frame", [row])
        interrupts_df = stream_order_interrupts(
            spark, tables.dir, output, StreamOptions(str(source_dir)), now=None
        )
        return collect_sorted_values(interrupts_df, "interrupted_at", "amount_fen")

    assert ingest_frame(make_frame(1, 0, "HEARTBEAT")) == []
    assert ingest_frame(make_frame(2, 10, "HEARTBEAT", pile_id=2)) == [(at(7), 1200)]
    assert collect_sorted_values(
        Warehouse(spark, output).read("charging_order"), "status"
    ) == ["PENDING_PAYMENT"]
    assert ingest_frame(make_frame(3, 5, "HEARTBEAT")) == []
    for name in ("charging_order", "charging_pile"):
        assert_same_rows(Warehouse(spark, output).read(name), tables.rows(name))


def test_rows_written_per_batch_do_not_grow_with_history(
    spark, make_tables, tmp_path, output
):
    source_dir, num_batches = tmp_path / "inbox", 5
    for batch in range(num_batches):
        hello_frames = [
            make_frame(frame_id, 10 * frame_id, "HELLO")
            for frame_id in range(20 * batch, 20 * batch + 20)
        ]
        write_rows(source_dir / f"{batch}.parquet", "device_frame", hello_frames)
        os.utime(
            source_dir / f"{batch}.parquet", (time.time() - num_batches + batch,) * 2
        )
    options = StreamOptions(str(source_dir), max_files_per_batch=1)
    transitions_df = stream_pile_transitions(
        spark, make_tables(charging_pile=[{}]).dir, output, options, now=None
    )

    assert collect_sorted_values(transitions_df, "change_no") == list(
        range(1, 40 * num_batches - 1)
    )
    files_per_version = [
        Path(output).glob(f"*/v{version}-*/*.parquet")
        for version in range(3, num_batches + 1)
    ]
    assert (
        len(
            {
                sum(pq.read_metadata(file).num_rows for file in files)
                for files in files_per_version
            }
        )
        == 1
    )


def test_streams_support_json_lines_input(spark, make_tables, tmp_path):
    rows = [
        make_frame(frame_id, seconds, "HEARTBEAT") | {"connection_id": 1}
        for frame_id, seconds in enumerate((0, 6, 13))
    ]
    (tmp_path / "frames.json").write_text(
        "\n".join(json.dumps(row, default=str) for row in rows)
    )
    outages_df = stream_heartbeat_outages(
        spark, make_tables().dir, stream=StreamOptions(str(tmp_path), "json")
    )
    assert collect_sorted_values(outages_df, "offline_at", "back_at") == [
        (at(13), at(13)),
        (at(20), None),
    ]


def test_stream_rejects_new_checkpoint_dir_for_existing_output(
    spark, awkward, tmp_path, output
):
    stream_request_dedupe(spark, awkward.dir, output)
    with pytest.raises(ValueError, match="another restart folder"):
        stream_request_dedupe(
            spark,
            awkward.dir,
            output,
            StreamOptions(checkpoint_dir=str(tmp_path / "fresh")),
        )


def test_dashboard_in_follow_mode_publishes_on_startup_and_on_new_orders(
    spark, make_tables, tmp_path, output
):
    session = spark.newSession()
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    warehouse = Warehouse(spark, output)
    options = StreamOptions(str(source_dir), follow=True)

    def wait_for_revenue(expected_fen: int) -> None:
        deadline = time.monotonic() + 120
        while (
            not warehouse.version
            or json.loads(read_topic(warehouse, "summary"))["todayRevenueFen"]
            != expected_fen
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)
            warehouse.refresh()

    with ThreadPoolExecutor() as pool:
        pool.submit(
            stream_dashboard_refresh, session, make_tables().dir, output, options
        )
        try:
            wait_for_revenue(0)
            write_rows(
                tmp_path / "orders.parquet",
                "charging_order",
                [{"amount_fen": 720, "paid_at": NOON}],
            )
            (tmp_path / "orders.parquet").rename(source_dir / "orders.parquet")
            wait_for_revenue(720)
        finally:
            for query in session.streams.active:
                query.stop()
