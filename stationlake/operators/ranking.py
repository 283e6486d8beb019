"""Row numbering and top-N helpers that never sort a whole table or a hot key in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.operators.timeline import Timeline, row_number
from stationlake.sources.scratch import materialize

# monotonically_increasing_id() stores the row's index within its partition in the low bits.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their 1-based ``position``.

    Spark also applies limits of up to 1000 before the shuffle, so skewed groups are truncated on the map side.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= limit)


def build_reverse_timeline(
    df: DataFrame, keys: Sequence[str], time_micros: Column | str, tie_breaker: str
) -> Timeline:
    """Build a timeline ordered by descending time, then descending id, so the preceding row is the next one in time."""
    sort_columns = {
        "_age": F.bitwise_not(time_micros),
        "_tie": F.bitwise_not(tie_breaker),
    }
    return Timeline.of(df.withColumns(sort_columns), keys, list(sort_columns))


def build_newest_first_timeline(
    df: DataFrame, keys: Sequence[str], time_column: str, tie_breaker: str
) -> Timeline:
    """Like :func:`build_reverse_timeline`, but for a timestamp column."""
    return build_reverse_timeline(df, keys, F.unix_micros(time_column), tie_breaker)


def rank_newest_first(
    df: DataFrame, keys: Sequence[str], time_column: str, tie_breaker: str
) -> DataFrame:
    """Add each row's ``position`` within its key, starting at 1 for the newest."""
    return (
        build_newest_first_timeline(df, keys, time_column, tie_breaker)
        .scan(position=row_number())
        .rows.drop("_age", "_tie")
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, first: int = 1
) -> DataFrame:
    """Number all rows consecutively by ``order_by``, which must be a unique sort key. The result is materialized.

    The rows are sorted into range partitions, and only one count per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_column, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_column, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=first,
    )
    partition_offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return sorted_df.withColumn(
        output_column, partition_offset + F.col(output_column) % 2**_ROW_BITS
    )


def get_next_id(table: DataFrame, id_column: str) -> int:
    """Return the smallest positive id greater than every id in the table."""
    return max(table.agg(F.max(id_column)).first()[0] or 0, 0) + 1
