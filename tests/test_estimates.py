"""Tests that approximate reports match the exact results within their documented error bounds."""

import math

import pytest

from stationlake.plans.dashboard import approx_active_users
from stationlake.plans.dashboard_sql import EXACT_ACTIVE_USERS_SQL
from stationlake.plans.stations import approx_nearest_stations
from stationlake.plans.stations_sql import EXACT_FIVE_NEAREST_SQL
from tests.support.compare import collect_rows
from tests.support.tables import Tables


@pytest.fixture(params=["sample", "awkward"])
def tables(request) -> Tables:
    return request.getfixturevalue(request.param)


def chord_distance_km(*coordinates: tuple[float, float]) -> float:
    """Compute great-circle distance from the chord length, independently of the library's formula."""
    radians = [tuple(map(math.radians, point)) for point in coordinates]
    vectors = [
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lon, lat in radians
    ]
    return 2 * 6371.0088 * math.asin(min(1.0, math.dist(*vectors) / 2))


def test_approx_nearest_station_distances_are_within_ten_percent(spark, tables):
    stations = tables.by_id("charging_station")
    exact = {
        (row["message_id"], row["position"]): row
        for row in tables.query(EXACT_FIVE_NEAREST_SQL).to_pylist()
    }
    estimates = collect_rows(approx_nearest_stations(spark, tables.dir))

    assert (
        len({(row["message_id"], row["station_id"]) for row in estimates})
        == len(estimates)
        == len(exact)
    )
    for row in estimates:
        expected = exact[row["message_id"], row["position"]]
        station = stations[row["station_id"]]
        true_km = chord_distance_km(
            (expected["lon"], expected["lat"]),
            (station["longitude"], station["latitude"]),
        )
        assert row["distance_km"] == pytest.approx(true_km, abs=1e-3)
        assert row["distance_km"] <= 1.1 * expected["distance_km"] + 1e-3


def test_approx_active_users_are_within_five_percent(spark, tables):
    exact = {
        (row["range_days"], row["scope"]): row
        for row in tables.query(EXACT_ACTIVE_USERS_SQL).to_pylist()
    }
    estimates = collect_rows(approx_active_users(spark, tables.dir))
    assert len(estimates) == len(exact)
    for row in estimates:
        expected = exact[row["range_days"], row["scope"]]
        assert row["order_count"] == expected["order_count"]
        assert row["active_users"] == pytest.approx(expected["active_users"], rel=0.05)
