"""Test that publishing is atomic and that reads stay efficient after repeated table updates."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stationlake.concurrency import run_concurrently
from stationlake.errors import PublishConflictError
from stationlake.sources import warehouse as warehouse_module
from stationlake.sources.filesystem import Location
from stationlake.sources.scratch import (
    materialize,
    scratch_scope,
    get_shared_checkpoint_dir,
)
from stationlake.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_sorted_values


def rows(spark, start: int, end: int, value: str = "old"):
    return spark.range(start, end, numPartitions=1).withColumn("value", F.lit(value))


def test_failed_transaction_publishes_no_tables(spark, output):
    Warehouse(spark, output).publish("a", rows(spark, 0, 1))
    with pytest.raises(PySparkException), Warehouse(spark, output).transaction() as txn:
        txn.replace("a", rows(spark, 0, 1, "new"))
        txn.replace(
            "b",
            rows(spark, 0, 1).withColumn("value", F.raise_error("lost").cast("string")),
        )

    warehouse = Warehouse(spark, output)
    assert warehouse.table_names() == ["a"]
    assert collect_sorted_values(warehouse.read("a"), "value") == ["old"]


def test_stale_reader_keeps_snapshot_and_raises_conflict_on_publish(spark, output):
    Warehouse(spark, output).publish("a", rows(spark, 0, 1))
    reader = Warehouse(spark, output)
    Warehouse(spark, output).publish("a", rows(spark, 0, 1, "new"))

    assert collect_sorted_values(reader.read("a"), "value") == ["old"]
    with pytest.raises(PublishConflictError):
        reader.publish("a", rows(spark, 0, 1, "stale"))
    reader.refresh()
    assert collect_sorted_values(reader.read("a"), "value") == ["new"]


def test_upsert_keeps_latest_change_per_key(spark, output):
    warehouse = Warehouse(spark, output)
    warehouse.publish("a", rows(spark, 0, 3))
    with warehouse.transaction() as txn:
        txn.upsert("a", rows(spark, 2, 5, "first"), ["id"], deleted=rows(spark, 0, 1))
        txn.upsert("a", rows(spark, 3, 4, "second"), ["id"], deleted=rows(spark, 4, 5))
    assert collect_sorted_values(warehouse.read("a"), "id", "value") == [
        (1, "old"),
        (2, "first"),
        (3, "second"),
    ]

    with warehouse.transaction() as txn:
        txn.insert_new("a", rows(spark, 0, 2, "third"), ["id"])
    assert collect_sorted_values(warehouse.read("a"), "id", "value") == [
        (0, "third"),
        (1, "old"),
        (2, "first"),
        (3, "second"),
    ]
    assert_same_rows(spark.read.parquet(*warehouse.folders()["a"]), warehouse.read("a"))


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "a" / "with space")
    partitioned_df = spark.range(9, numPartitions=3).withColumn("value", F.lit("old"))
    original_files = set(warehouse.publish("a", partitioned_df).inputFiles())
    for row_id, unchanged_file_count in ((4, 2), (3, 2), (8, 1)):
        with warehouse.transaction() as txn:
            txn.upsert("a", rows(spark, row_id, row_id + 1, "new"), ["id"])
        assert (
            len(original_files & set(warehouse.read("a").inputFiles()))
            == unchanged_file_count
        )
    assert collect_sorted_values(warehouse.read("a"), "id", "value") == [
        (n, "new" if n in (3, 4, 8) else "old") for n in range(9)
    ]


def test_small_files_are_compacted_periodically(spark, output, monkeypatch):
    monkeypatch.setattr(warehouse_module, "CHANGES_PER_MERGE", 3)
    warehouse = Warehouse(spark, output)
    part_counts = []
    for row_id in range(11):
        with warehouse.transaction() as txn:
            txn.append("a", rows(spark, row_id, row_id + 1))
            assert collect_sorted_values(txn.written("a"), "id") == [row_id]
        part_counts.append(len(warehouse.folders()["a"]))

    assert part_counts == [1, 2, 2, 3, 4, 2, 3, 4, 2, 3, 4]
    assert collect_sorted_values(Warehouse(spark, output).read("a"), "id") == list(
        range(11)
    )


@pytest.mark.parametrize("kept", [0, 2, 4])
def test_append_where_appends_matching_rows_and_returns_unmatched(spark, output, kept):
    warehouse = Warehouse(spark, output)
    with warehouse.transaction() as txn:
        unmatched_df = txn.append_where(
            "a", rows(spark, 0, 4), F.col("id") < kept, without=["value"]
        )

    assert warehouse.read("a").columns == ["id"]
    assert collect_sorted_values(warehouse.read("a"), "id") == list(range(kept))
    assert collect_sorted_values(unmatched_df, *unmatched_df.columns) == [
        (row_id, "old") for row_id in range(kept, 4)
    ]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file,) = materialize(rows(spark, 0, 1)).inputFiles()
    assert get_shared_checkpoint_dir(spark).removeprefix("file:") in file


def test_cluster_without_shared_checkpoint_dir_raises_instead_of_using_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_deletes_only_files_written_in_scope(spark):
    outer_df = materialize(rows(spark, 0, 1))
    with scratch_scope(spark):
        (file,) = run_concurrently(spark, lambda: materialize(outer_df).inputFiles()[0])
        assert Location(spark, file).exists()
    assert not Location(spark, file).exists()
    assert materialize(outer_df).count() == 1
