"""Per-key window computations that stay parallel under data skew.

A window partitioned by user, pile or station sorts all rows of a key in one task. A timeline
first detects the few hot keys and range-partitions each into consecutive slices at sampled
boundaries. Windows then run per slice, and the partial aggregates of earlier slices (such as sum,
maximum or last value) are computed separately and merged in. The results are identical to those
of a regular window, which is used for all other keys.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationlake.functions.columns import as_column, with_columns_evaluated_once
from stationlake.session import (
    get_fold_chunk_size,
    get_hot_key_threshold,
    get_task_slots,
)
from stationlake.sources.scratch import materialize

# Slices of a hot key are numbered from 1.
SLICE_COLUMN = "_slice"

_SAMPLES_PER_SLICE = 32
_SLICES_PER_SLOT = 2


@dataclass(frozen=True)
class Reducer:
    """An aggregate that ignores nulls and can be merged from partial results over consecutive rows."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    pick_by_position: Callable[[Column, Column], Column] | None = None

    def summarise(self, value: Column, sort_key: Column) -> Column:
        """Aggregate an unordered group, using ``sort_key`` if the reducer is order-sensitive."""
        if self.pick_by_position is None:
            return self.aggregate(value)
        return self.pick_by_position(value, F.when(value.isNotNull(), sort_key))


SUM = Reducer(F.sum, lambda left, right: F.coalesce(left + right, left, right))
MAX = Reducer(F.max, F.greatest)
FIRST = Reducer(lambda value: F.first(value, ignorenulls=True), F.coalesce, F.min_by)
LAST = Reducer(
    lambda value: F.last(value, ignorenulls=True),
    lambda left, right: F.coalesce(right, left),
    F.max_by,
)


@dataclass(frozen=True)
class Scan:
    """A window computation for one column, decomposed into the four steps needed for a sliced key."""

    within_slice: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda result: result


def running(reducer: Reducer, value: Column | str) -> Scan:
    """Aggregate the key's rows up to and including the current row."""
    return _prefix_scan(reducer, as_column(value), Window.currentRow)


def aggregate_preceding(reducer: Reducer, value: Column | str) -> Scan:
    """Aggregate the key's rows before the current row."""
    return _prefix_scan(reducer, as_column(value), -1)


def overall(reducer: Reducer, value: Column | str) -> Scan:
    """Aggregate all rows of the key."""
    value = as_column(value)

    def aggregate_all(column: Column, window: WindowSpec) -> Column:
        return reducer.aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return Scan(
        lambda window: aggregate_all(value, window),
        lambda sort_key: reducer.summarise(value, sort_key),
        aggregate_all,
        F.coalesce,
    )


def lag_value(value: Column | str) -> Scan:
    """Get the value from the key's previous row."""
    return _offset_scan(F.lag, F.max_by, as_column(value))


def lead_value(value: Column | str) -> Scan:
    """Get the value from the key's next row."""
    return _offset_scan(F.lead, F.min_by, as_column(value))


def row_number() -> Scan:
    """Number the rows of each key, starting at 1."""
    return running(SUM, F.lit(1))


def row_count() -> Scan:
    """Count the rows of each key."""
    return overall(SUM, F.lit(1))


def _prefix_scan(reducer: Reducer, value: Column, frame_end: int) -> Scan:
    return Scan(
        lambda window: reducer.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        ),
        lambda sort_key: reducer.summarise(value, sort_key),
        lambda summary, window: reducer.aggregate(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        reducer.merge,
    )


def _offset_scan(offset_fn: Callable, boundary_fn: Callable, value: Column) -> Scan:
    """Build a lag or lead scan, wrapping the value in a struct to distinguish a null value from a missing row."""
    wrapped = F.struct(value.alias("value"))
    return Scan(
        lambda window: offset_fn(wrapped).over(window),
        lambda sort_key: boundary_fn(wrapped, sort_key),
        lambda summary, window: offset_fn(summary).over(window),
        LAST.merge,
        lambda result: result["value"],
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``, ascending. Build one with :meth:`of`."""

    ordinary: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> "Timeline":
        """Build a timeline, slicing any hot keys. ``order`` must be unique within each key.

        If ``df`` is expensive to compute, pass as ``sized_by`` a cheaper DataFrame with the same key
        and order columns and a superset of its rows. It only affects how keys are sliced.
        """
        keys, order = tuple(keys), tuple(order)
        sizing_df = df if sized_by is None else sized_by
        hot_key_sizes = _find_hot_keys(sizing_df, keys)
        if not hot_key_sizes:
            return cls(df, keys, order)
        spark = df.sparkSession
        rows_per_slice = max(
            get_hot_key_threshold(spark),
            sum(hot_key_sizes.values()) // (_SLICES_PER_SLOT * get_task_slots(spark)),
        )
        boundaries = _sample_slice_boundaries(
            sizing_df, keys, order, list(hot_key_sizes), rows_per_slice
        )
        df = df if sized_by is None else materialize(df)
        is_hot = F.xxhash64(*keys).isin(list(hot_key_sizes))
        return cls(
            df.where(~is_hot),
            keys,
            order,
            _with_slices(df.where(is_hot), keys, order, boundaries),
        )

    @property
    def is_split(self) -> bool:
        """Whether any key was large enough to be sliced."""
        return self.hot is not None

    @property
    def rows(self) -> DataFrame:
        """All rows as a single DataFrame, including the columns added so far."""
        return (
            self.ordinary.unionByName(self.hot.drop(SLICE_COLUMN))
            if self.is_split
            else self.ordinary
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Filter rows or add columns between scans. ``func`` must preserve existing columns."""
        return replace(
            self,
            ordinary=func(self.ordinary),
            hot=func(self.hot) if self.is_split else None,
        )

    def with_columns(self, **columns: Column) -> "Timeline":
        """Add row-wise columns between scans."""
        return self.transform(lambda df: df.withColumns(columns))

    def scan(self, within: Sequence[str] = (), **scans: Scan) -> "Timeline":
        """Add a column for each scan, partitioning by the timeline's keys and any ``within`` columns."""
        partition_keys = [*self.keys, *within]
        window = Window.partitionBy(*partition_keys).orderBy(*self.order)
        window_columns = {
            name: scan.finish(scan.within_slice(window)) for name, scan in scans.items()
        }
        hot = self._scan_slices(partition_keys, scans) if self.is_split else None
        return replace(
            self, ordinary=self.ordinary.withColumns(window_columns), hot=hot
        )

    def _scan_slices(
        self, partition_keys: list[str], scans: dict[str, Scan]
    ) -> DataFrame:
        """Run the scans on hot keys, materializing their rows once for both the slice summaries and the windows."""
        df = materialize(self.hot)
        sort_key = F.struct(*self.order)
        summaries = df.groupBy(*partition_keys, SLICE_COLUMN).agg(
            *(
                scan.summary(sort_key).alias(f"_summary_{name}")
                for name, scan in scans.items()
            )
        )
        summary_window = Window.partitionBy(*partition_keys).orderBy(SLICE_COLUMN)
        carryover = summaries.select(
            *(
                F.col(name).alias(f"_of_{name}")
                for name in (*partition_keys, SLICE_COLUMN)
            ),
            *(
                scans[name]
                .across_slices(F.col(f"_summary_{name}"), summary_window)
                .alias(f"_carried_{name}")
                for name in scans
            ),
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_of_{name}"))
            for name in (*partition_keys, SLICE_COLUMN)
        ]
        window = Window.partitionBy(*partition_keys, SLICE_COLUMN).orderBy(*self.order)
        merged = {
            name: scan.finish(
                scan.merge(F.col(f"_carried_{name}"), scan.within_slice(window))
            )
            for name, scan in scans.items()
        }
        return (
            df.join(materialize(carryover), join_condition, "left")
            .withColumns(merged)
            .drop(*carryover.columns)
        )


def _find_hot_keys(df: DataFrame, keys: tuple[str, ...]) -> dict[int, int]:
    """Return estimated row counts, by key hash, for keys large enough to cause straggler tasks.

    One key per task slot is enough: any further key has fewer rows than an average shuffle
    partition. Hash collisions are harmless, as colliding keys just share slice boundaries.
    """
    spark = df.sparkSession
    fraction = min(1.0, _SAMPLES_PER_SLICE / get_hot_key_threshold(spark))
    sample = df.select(F.xxhash64(*keys).alias("key")).sample(fraction, seed=0)
    sizes = sample.rollup("key").agg(
        (F.count("*") / fraction).cast("long").alias("size")
    )
    largest = (
        sizes.where(F.col("size") > get_hot_key_threshold(spark))
        .orderBy(F.desc("size"))
        .limit(get_task_slots(spark) + 1)
    )
    size_by_key = dict(largest.collect())
    skew_threshold = min(
        size_by_key.pop(None, 0) // (_SLICES_PER_SLOT * get_task_slots(spark)),
        get_fold_chunk_size(spark),
    )
    return {key: size for key, size in size_by_key.items() if size > skew_threshold}


def _sample_slice_boundaries(
    df: DataFrame,
    keys: tuple[str, ...],
    order: tuple[str, ...],
    hot_key_hashes: list[int],
    rows_per_slice: int,
) -> DataFrame:
    """Return the sorted slice boundaries for each hot key.

    The sample has about ``_SAMPLES_PER_SLICE`` rows per slice and there are about
    ``_SLICES_PER_SLOT`` slices per task slot in total, so neither grows with the data.
    """
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample = (
        df.select(
            F.xxhash64(*keys).alias("_key_hash"), F.struct(*order).alias("_position")
        )
        .where(F.col("_key_hash").isin(hot_key_hashes))
        .sample(stride / rows_per_slice, seed=0)
    )
    boundaries = F.filter(
        F.sort_array(F.collect_list("_position")),
        lambda _, index: index % stride == stride // 2,
    )
    return materialize(sample.groupBy("_key_hash").agg(boundaries.alias("_cuts")))


def _with_slices(
    df: DataFrame, keys: tuple[str, ...], order: tuple[str, ...], boundaries: DataFrame
) -> DataFrame:
    """Assign slice numbers by binary search over the boundaries, unrolled to stay in whole-stage codegen."""
    max_boundaries = 4 * _SLICES_PER_SLOT * get_task_slots(df.sparkSession)
    sort_key = F.struct(*order)
    slice_index = F.col(SLICE_COLUMN)
    sliced = df.join(
        F.broadcast(boundaries), F.xxhash64(*keys) == F.col("_key_hash"), "left"
    ).withColumn(SLICE_COLUMN, F.lit(0))
    for bit in reversed(range(math.ceil(math.log2(max_boundaries)))):
        reached_boundary = F.get("_cuts", slice_index + (2**bit - 1)) <= sort_key
        sliced = sliced.withColumn(
            SLICE_COLUMN,
            F.when(reached_boundary, slice_index + 2**bit).otherwise(slice_index),
        )
    # Block predicate pushdown: a pushed filter expression would grow fourfold with each search step.
    return with_columns_evaluated_once(sliced, **{SLICE_COLUMN: slice_index + 1}).drop(
        *boundaries.columns
    )
