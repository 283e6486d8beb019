"""Small test cases with manually calculated expected values."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stationlake.operators.memberships import CATALOGUE_COLUMNS
from stationlake.plans.lifecycle import order_lifecycle_replay
from stationlake.plans.stations import flag_recommended_stations, station_downtime
from stationlake.plans.wallets import membership_product_sales, settle_pending_orders
from stationlake.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted_values
from tests.support.tables import at, make_frame, make_message


def test_replayed_orders_are_billed_and_settled_without_overdraft(
    spark, make_tables, output
):
    tables = make_tables(
        app_user=[
            {"balance_fen": 1200, "is_member": 1, "membership_discount_bps": 5000}
        ],
        charging_station=[{}],
        charging_pile=[{}],
        coupon=[{}],
        charging_order=[{"status": "CHARGING", "start_at": at(-3000)}],
        api_message=[
            make_message("ORDER_STOP", 600, user_id=1, order_id=1),
            make_message(
                "ORDER_CREATE", 0, user_id=1, order_id=2, pile_id=1, coupon_id=1
            ),
            make_message("ORDER_START", 10, user_id=1, order_id=2),
            make_message("ORDER_STOP", 610, user_id=1, order_id=2),
            *(
                make_message(f"ORDER_{action}", 700, user_id=1, order_id=3)
                for action in ("CREATE", "START", "STOP")
            ),
        ],
    )
    order_lifecycle_replay(spark, tables.dir, output)
    settle_pending_orders(spark, tables.dir, output)

    warehouse = Warehouse(spark, output)
    columns = (
        "station_id",
        "pile_id",
        "price_fen_per_kwh",
        "service_fee_fen_per_kwh",
        "discount_rate",
        "charge_minutes",
    )
    assert collect_sorted_values(
        warehouse.read("charging_order"),
        "order_id",
        "status",
        *columns,
        "energy_kwh",
        "amount_fen",
    ) == [
        (1, "PENDING_PAYMENT", 1, 1, 120, 30, 100, 60, 60.0, 9000),
        (2, "COMPLETED", 1, 1, 120, 15, 80, 10, 10.0, 1080),
        (3, "COMPLETED", 0, 0, 0, 0, 100, 0, 0.0, 0),
    ]
    assert collect_sorted_values(warehouse.read("app_user"), "balance_fen") == [120]


def test_downtime_spans_entire_log_and_is_split_into_hourly_buckets(spark, make_tables):
    frames = [
        make_frame(1, 3960, "STATUS", status="FAULT"),
        make_frame(2, 12_600, "STATUS", pile_id=2, status="FAULT"),
    ]
    downtime_df = station_downtime(
        spark, make_tables(charging_pile=[{}, {}], device_frame=frames).dir
    )
    assert collect_sorted_values(
        downtime_df, "hour_start", "piles_down", "fault_pile_minutes", "uptime"
    ) == [
        (at(3600), 1, 54.0, pytest.approx(0.55)),
        (at(7200), 1, 60.0, 0.5),
        (at(10_800), 2, 90.0, 0.25),
    ]


def test_nearby_search_flags_recommendations_and_falls_back_to_them_when_empty(
    spark, make_tables
):
    location = {"longitude": 116.4, "latitude": 39.9}
    tables = make_tables(
        charging_station=[{}, {"latitude": 39.91}],
        charging_pile=[{}, {"station_id": 2}],
        prediction=[{"station_id": 2, "predicted_available_count": 1}],
        api_message=[
            make_message("STATION_LIST_NEARBY", 0, location | params)
            for params in ({}, {"limit": 1}, {"district": "X"})
        ],
    )
    stations_df = flag_recommended_stations(spark, tables.dir)
    assert collect_sorted_values(stations_df, *stations_df.columns) == [
        (1, 1, 1, 0.0, False, False),
        (1, 2, 2, 1.11, True, False),
        (2, 1, 1, 0.0, False, False),
        (3, 1, 2, 1.11, True, True),
    ]


def test_membership_products_on_sale_are_ordered_by_duration(
    spark, make_tables, tmp_path
):
    products = [
        ("A-YEAR", 365, 9, 7000, "ON_SALE"),
        ("B-DAY", 1, 1, 9000, "OFF_SALE"),
        ("C-WEEK", 7, 2, 9000, "ON_SALE"),
    ]
    path = tmp_path / "cards.parquet"
    pq.write_table(
        pa.table(list(zip(*products, strict=True)), names=CATALOGUE_COLUMNS), path
    )
    sales_df = membership_product_sales(spark, make_tables().dir, str(path))
    assert collect_sorted_values(sales_df, "position", "product_no") == [
        (1, "C-WEEK"),
        (2, "A-YEAR"),
    ]
