"""Compare each job that has an exact result with its independent reference implementation."""

import pytest

from tests.support.compare import assert_same_rows
from tests.support.expected import (
    EXACT_JOBS,
    JOBS,
    expected_rows,
    validate_result_schema,
)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_reference_on_sample_tables(spark, sample, together, name):
    def assert_matches_reference(name: str) -> None:
        assert_same_rows(
            validate_result_schema(name, JOBS[name](spark, sample.dir)),
            expected_rows(name, sample),
        )

    together(assert_matches_reference)


@pytest.mark.parametrize(
    "name", [name for name in EXACT_JOBS if not name.startswith("stream_")]
)
def test_matches_reference_on_edge_cases_with_hot_keys(
    harsh_session, awkward, together, name
):
    def assert_matches_reference(name: str) -> None:
        expected = expected_rows(name, awkward)
        assert len(expected) > 0
        assert_same_rows(JOBS[name](harsh_session, awkward.dir), expected)

    together(assert_matches_reference)
