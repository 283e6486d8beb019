"""Test that streaming jobs converge to the batch result regardless of row order, file splits and crashes."""

import random
from pathlib import Path

import pytest

from stationlake.sources.warehouse import Warehouse
from stationlake.streaming.runner import StreamOptions
from tests.support.compare import assert_same_rows
from tests.support.expected import JOBS, expected_rows
from tests.support.tables import Tables, write_rows

SOURCE_TABLE_BY_JOB = {
    "stream_hourly_load": "raw_session",
    "stream_seasonal_forecast": "load_history",
    "stream_request_dedupe": "api_message",
    "stream_topic_latest": "api_message",
    "stream_dashboard_refresh": "charging_order",
}


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between publishing and committing a micro-batch."""
    last_commit = max(
        (
            path
            for path in (checkpoint_dir / "commits").iterdir()
            if path.name.isdigit()
        ),
        key=lambda p: int(p.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def assert_handles_out_of_order_data_and_crash(
    spark, tables: Tables, base_dir: Path, job_name: str
) -> None:
    source_table = SOURCE_TABLE_BY_JOB.get(job_name, "device_frame")
    rows = tables.rows(source_table)
    random.Random(0).shuffle(rows)
    source_dir = base_dir / "inbox"
    checkpoint_dir = base_dir / "restart"
    output_dir = str(base_dir / "output")
    options = StreamOptions(
        source_dir=str(source_dir),
        checkpoint_dir=str(checkpoint_dir),
        max_files_per_batch=1,
    )

    write_rows(source_dir / "0.parquet", source_table, rows[0::3])
    JOBS[job_name](spark, tables.dir, output_dir, options)
    version_before_crash = Warehouse(spark, output_dir).version
    delete_last_commit(checkpoint_dir)
    write_rows(source_dir / "1.parquet", source_table, rows[1::3])
    write_rows(source_dir / "2.parquet", source_table, rows[2::3])

    assert_same_rows(
        JOBS[job_name](spark, tables.dir, output_dir, options),
        expected_rows(job_name, tables),
    )
    assert Warehouse(spark, output_dir).version == version_before_crash + 2

    JOBS[job_name](spark, tables.dir, str(base_dir / "at_once"))
    incremental = Warehouse(spark, output_dir)
    single_batch = Warehouse(spark, str(base_dir / "at_once"))
    for table in single_batch.table_names():
        assert_same_rows(
            *(
                warehouse.read(table).drop("generated_at")
                for warehouse in (incremental, single_batch)
            )
        )


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_results_are_unaffected_by_out_of_order_data_and_crash(
    harsh_session, awkward, tmp_path_factory, together, name
):
    base_dir = tmp_path_factory.getbasetemp() / "streams"
    together(
        lambda name: assert_handles_out_of_order_data_and_crash(
            harsh_session, awkward, base_dir / name, name
        )
    )
