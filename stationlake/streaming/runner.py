"""Stream files into a warehouse, committing each micro-batch exactly once."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.errors import validate_choices
from stationlake.functions.columns import (
    create_empty_df,
    union_all,
    filter_by_key_range,
)
from stationlake.functions.times import epoch_micros
from stationlake.session import apply_defaults
from stationlake.sources.filesystem import Location
from stationlake.sources.schemas import SCHEMAS
from stationlake.sources.scratch import materialize, scratch_scope
from stationlake.sources.tables import table_path
from stationlake.sources.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class StreamOptions:
    """Source, checkpoint and trigger settings for a streaming query.

    Attributes:
        source_dir: The input directory. Defaults to the table's path in ``data_dir``.
        source_format: ``parquet``, or ``json`` for JSON Lines files.
        checkpoint_dir: The checkpoint location. Defaults to a subdirectory of the output directory.
        max_files_per_batch: The maximum number of files to process per micro-batch.
        follow: Poll for new files until stopped, instead of exiting once all available files are processed.
        refresh_seconds: The trigger interval when ``follow`` is enabled.
    """

    source_dir: str | None = None
    source_format: str = "parquet"
    checkpoint_dir: str | None = None
    max_files_per_batch: int | None = None
    follow: bool = False
    refresh_seconds: int = 3


DRAIN = StreamOptions()


class StreamJob:
    """A named streaming query and its target warehouse."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str | None,
        options: StreamOptions,
    ):
        validate_choices("source format", [options.source_format], ("parquet", "json"))
        apply_defaults(spark)
        self.spark = spark
        self.name = name
        self.options = options
        self.warehouse = Warehouse(spark, output_dir, data_dir)

    def run(
        self,
        table: str,
        publish: Callable[[DataFrame, Transaction], None],
        aggregate: Callable[[DataFrame], DataFrame] = lambda df: df,
        output_mode: str = "update",
        publish_first: bool = False,
    ) -> None:
        """Stream a table's incoming files through ``aggregate`` and call ``publish`` on each micro-batch.

        The batch ID is committed in the same transaction as the batch's rows. If Spark replays a
        committed batch after a restart, it goes to the noop sink so that only Spark's state is updated.
        An empty batch initialises the tables if no files arrive, or at startup if ``publish_first`` is set.
        """
        checkpoint = (
            self.options.checkpoint_dir
            or f"{self.warehouse.root}/_checkpoints/{self.name}"
        )

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.warehouse.refresh()
            if batch_id <= self.warehouse.mark(self.name, -2):
                batch_df.write.format("noop").mode("append").save()
                return
            with scratch_scope(self.spark), self.warehouse.transaction() as txn:
                publish(batch_df, txn)
                txn.mark(self.name, batch_id)

        def create_tables() -> None:
            if self.warehouse.mark(self.name) is None:
                commit_batch(aggregate(create_empty_df(self.spark, SCHEMAS[table])), -1)

        if (
            self.warehouse.mark(self.name, -1) >= 0
            and not (Location(self.spark, checkpoint) / "offsets").exists()
        ):
            raise ValueError(
                f"{self.warehouse.root} was filled by {self.name} from another restart folder"
            )
        if publish_first:
            create_tables()
        interval = f"{self.options.refresh_seconds} seconds"
        query = (
            aggregate(self._arrivals(table))
            .writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(
                **(
                    {"processingTime": interval}
                    if self.options.follow
                    else {"availableNow": True}
                )
            )
            .foreachBatch(commit_batch)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        create_tables()

    def settle(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame derived from a batch so that multiple writes can reuse it without recomputation."""
        return materialize(df, spark=self.spark)

    def with_stored(
        self, df: DataFrame, table: str, key_columns: list[str]
    ) -> DataFrame:
        """Union ``df`` with the published rows of ``table`` that match its keys, for re-aggregation."""
        if not self.warehouse.has(table):
            return df
        df = self.settle(df)
        existing = filter_by_key_range(self.warehouse.read(table), df, key_columns)
        return union_all(
            df, existing.join(df.select(*key_columns).distinct(), key_columns)
        )

    def advance_clock(
        self, txn: Transaction, frames: DataFrame, now: datetime | None
    ) -> Column:
        """Record and return the timeout cutoff: ``now`` if given, otherwise the latest event time seen."""
        if now is None:
            max_event_time = F.greatest(F.max("logged_at"), self.clock())
            micros = frames.agg(F.unix_micros(max_event_time)).first()[0]
        else:
            micros = epoch_micros(now)
        txn.mark(f"{self.name}.clock", micros)
        return F.timestamp_micros(F.lit(micros).cast("long"))

    def clock(self) -> Column:
        """Return the last committed cutoff from :meth:`advance_clock`, or null if there is none yet."""
        return F.timestamp_micros(
            F.lit(self.warehouse.mark(f"{self.name}.clock")).cast("long")
        )

    def _arrivals(self, table: str) -> DataFrame:
        path = self.options.source_dir or table_path(self.warehouse.data_dir, table)
        if Location(self.spark, path).is_file():
            # The file source requires a directory or a glob, so express a single file as a glob.
            path = "{}/{{{}}}".format(*os.path.split(path))
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if self.options.max_files_per_batch:
            reader = reader.option(
                "maxFilesPerTrigger", self.options.max_files_per_batch
            )
        return reader.load(path, self.options.source_format, mode="FAILFAST")


def filter_unseen_frames(
    frames: DataFrame,
    *stored_tables: DataFrame | None,
    bounded_by: DataFrame | None = None,
) -> DataFrame:
    """Return the frames whose ``frame_id`` is not in any of the stored tables.

    Deduplicating against tables rather than streaming state avoids unbounded state growth. IDs
    increase over time, so a range filter lets the scan skip nearly all stored row groups. If
    ``frames`` is expensive to compute, pass its source batch as ``bounded_by`` to supply the range.
    """
    stored_tables = [table for table in stored_tables if table is not None]
    if stored_tables:
        batch_df = frames if bounded_by is None else bounded_by
        in_id_range = F.col("frame_id").between(
            *batch_df.agg(F.min("frame_id"), F.max("frame_id")).first()
        )
        for table in stored_tables:
            frames = frames.join(
                table.where(in_id_range).select("frame_id"), "frame_id", "left_anti"
            )
    return frames
