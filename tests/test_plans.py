"""Tests for job behavior on empty input and for query plan properties that matter at scale."""

import pytest
from tests.support.expected import JOBS
from tests.support.tables import Tables


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> Tables:
    """Create empty tables, except for the one station mapping row that jobs require to start."""
    return Tables.write(tmp_path_factory.mktemp("empty"), station_mapping=[{}])


@pytest.mark.parametrize(
    ("name", "wanted", "unwanted"),
    [
        (
            "revenue_trend",
            ["EqualTo(status,COMPLETED)", "GreaterThanOrEqual(paid_at"],
            ["cancel_reason"],
        ),
        (
            "admin_user_search",
            ["EqualTo(message_type,ADMIN_USER_LIST)"],
            ["polyline", "nickname"],
        ),
        ("nearest_stations", ["WindowGroupLimit"], ["polyline"]),
    ],
)
def test_plans_prune_scans_and_avoid_cartesian_joins(
    spark, sample, capsys, name, wanted, unwanted
):
    JOBS[name](spark, sample.dir).explain("formatted")
    plan = capsys.readouterr().out
    assert [text for text in wanted if text not in plan] == []
    assert [
        text
        for text in (*unwanted, "CartesianProduct", "NestedLoopJoin", "EvalPython")
        if text in plan
    ] == []
