import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from stationlake.session import FOLD_ROWS_CONF, HOT_KEY_ROWS_CONF, build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="compare the jobs on this folder of tables instead of the sample ones",
    )
    parser.addoption(
        "--awkward-seed",
        type=int,
        default=1,
        help="seed of the generated awkward tables",
    )


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "8g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(request) -> Tables:
    """Realistic sample tables for a network of 100 stations."""
    return Tables(
        request.config.getoption("--tables")
        or Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    )


@pytest.fixture(scope="session")
def awkward(request, tmp_path_factory) -> Tables:
    """Small edge-case tables with ties, nulls, duplicates, skewed keys and malformed text."""
    rows_by_table = generate_edge_case_tables(
        request.config.getoption("--awkward-seed")
    )
    return Tables.write(tmp_path_factory.mktemp("awkward"), **rows_by_table)


@pytest.fixture(scope="session")
def harsh_session(spark):
    """A session with a low hot-key threshold and a time zone far from UTC that has a DST transition in March."""
    session = spark.newSession()
    for key, value in {
        HOT_KEY_ROWS_CONF: "8",
        FOLD_ROWS_CONF: "24",
        "spark.sql.session.timeZone": "America/St_Johns",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def _started_cases():
    pool = ThreadPoolExecutor(os.cpu_count())
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def together(request, _started_cases):
    """Run ``check(**parameters)`` concurrently for all cases of a parametrized test and report this case's result.

    On small tables, single-threaded query planning dominates a job's runtime, so this is several times faster.
    """
    pool, futures = _started_cases

    def run(check) -> None:
        if request.node not in futures:
            cases = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            futures.update(
                {case: pool.submit(check, **case.callspec.params) for case in cases}
            )
        futures[request.node].result()

    return run


@pytest.fixture
def output(tmp_path) -> str:
    """The path to an output directory that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def make_tables(tmp_path_factory):
    """A factory that writes tables from ``table=rows`` arguments. Omitted tables are empty; omitted columns get defaults."""
    return lambda **rows_by_table: Tables.write(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )
