"""Partition a corpus into shards of similar documents, balanced by byte size, using a k-d tree.

Each document is a point whose coordinates come from its metadata. Each tree node covers a range of shards
and is split along its widest dimension, dividing the bytes in proportion to the shards on each side. All
nodes of a level are split together, using one distributed running total over rows that exclude the text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stationlake.errors import validate_range
from stationlake.functions.columns import join_skewed_summary, null_as_zero
from stationlake.llm.tasks import checkpoint_and_cleanup, unique_column_name
from stationlake.session import get_task_slots

# Duplicate texts are co-located unless the group exceeds this fraction of a shard or this row count.
_GROUP_SHARE, _GROUP_ROWS = 0.01, 100_000


def assign_shards(
    docs: DataFrame,
    *,
    shards: int | None = None,
    target_bytes: int = 512 << 20,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and zero-based ``slot`` in the shard.

    If ``shards`` is not given, it is chosen so that each shard holds about ``target_bytes``. A document's size
    is the UTF-8 byte length of its text plus 1; null text has the size and checksum of empty text. Each split
    is off by at most half the largest document or 0.5% of a shard, so small inputs can leave a shard empty.

    Numeric ``dimensions`` are ordered by value, treating null and non-finite values as 0. Other types only
    group equal values. Duplicate texts share a shard when that stays within the error bound above. Ties
    are broken by text hash and then by ``doc_id``; duplicate rows each get their own slot.
    """
    validate_range("target_bytes", target_bytes, 1, 2**62)
    validate_range("the number of dimensions", len(dimensions), 1, 64)
    points_df = checkpoint_and_cleanup(_embed_documents(docs, dimensions))
    total_bytes, max_doc_bytes, extents = points_df.agg(
        F.sum("size"), F.max("size"), F.array(*_axis_ranges(len(dimensions)))
    ).first()
    total_bytes = total_bytes or 0
    shards = max(1, -(-total_bytes // target_bytes)) if shards is None else shards
    validate_range("shards", shards, 1, 2**30)

    df = _bundle_duplicates(
        points_df, max(max_doc_bytes or 0, _GROUP_SHARE * total_bytes / shards)
    )
    df = checkpoint_and_cleanup(
        df.withColumns({"shard": F.lit(0), "shard_end": F.lit(shards)})
    )
    for _ in range((shards - 1).bit_length()):
        df = checkpoint_and_cleanup(_split_nodes(df, extents, total_bytes / shards))
    numbered_df = _with_running_total(
        df, ["shard", "doc_id", "text_key", "row"], F.lit(1), restart=["shard"]
    )
    return numbered_df.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("running") - 1).alias("slot")
    )


def write_shards(docs: DataFrame, assignment_df: DataFrame, path: str) -> None:
    """Write documents to a new directory, partitioned by shard, with one Parquet file per shard sorted by slot.

    Rows with the same id and text are all written to their lowest assigned shard and slot.
    """
    shard_col, slot_col, id_col, checksum_col = (
        unique_column_name(docs, name)
        for name in ("shard", "slot", "same_id", "same_text")
    )
    lookup_df = assignment_df.groupBy("doc_id", "text_crc32").agg(
        F.min(F.struct("shard", "slot")).alias("place")
    )
    lookup_df = lookup_df.select("doc_id", "text_crc32", "place.*").toDF(
        id_col, checksum_col, shard_col, slot_col
    )
    joined_df = docs.join(
        lookup_df,
        F.col("doc_id").eqNullSafe(F.col(id_col))
        & (_text_checksum() == F.col(checksum_col)),
    )
    sorted_df = joined_df.repartition(shard_col).sortWithinPartitions(
        shard_col, slot_col
    )
    sorted_df.drop(slot_col, id_col, checksum_col).write.partitionBy(shard_col).parquet(
        path
    )


def _text_checksum() -> Column:
    return null_as_zero(F.crc32("text"))


def _embed_documents(docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    def to_coordinate(name: str) -> Column:
        if not isinstance(docs.select(name).schema[0].dataType, NumericType):
            return F.xxhash64(F.col(name).cast("string")).cast("double")
        value = F.col(name).cast("double")
        return F.when(F.abs(value) < 1e300, value).otherwise(0.0)

    return docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        (null_as_zero(F.octet_length("text")).cast("long") + 1).alias("size"),
        _text_checksum().alias("text_crc32"),
        F.xxhash64("text").alias("text_key"),
        F.array(*map(to_coordinate, dimensions)).alias("point"),
    )


def _bundle_duplicates(points_df: DataFrame, max_group_bytes: float) -> DataFrame:
    """Group duplicate texts at a single point. Rows in a group share the same ``text_key`` and ``tie``."""
    groups_df = (
        points_df.groupBy("text_key")
        .agg(
            F.sum("size").alias("weight"),
            F.count("*").alias("copies"),
            F.min("point").alias("shared_point"),
        )
        .where(
            F.col("copies").between(2, _GROUP_ROWS)
            & (F.col("weight") <= max_group_bytes)
        )
    )
    return (
        join_skewed_summary(points_df, groups_df, "text_key", "left")
        .withColumn("tie", F.when(F.col("copies").isNull(), F.struct("doc_id", "row")))
        .withColumns(
            {
                "weight": F.coalesce("weight", "size"),
                "point": F.coalesce("shared_point", "point"),
            }
        )
        .drop("copies", "shared_point")
    )


def _axis_ranges(dimensions: int) -> list[Column]:
    return [
        F.max(F.col("point")[axis]) - F.min(F.col("point")[axis])
        for axis in range(dimensions)
    ]


def _split_nodes(
    df: DataFrame, extents: list[float | None], shard_bytes: float
) -> DataFrame:
    """Bisect every node's shard range. The running byte total spans all nodes, so errors do not accumulate."""
    relative_widths = F.array(
        *(
            width / (extent or 1)
            for width, extent in zip(_axis_ranges(len(extents)), extents, strict=True)
        )
    )
    axes_df = df.groupBy("shard").agg(
        F.array_position(relative_widths, F.array_max(relative_widths))
        .cast("int")
        .alias("axis")
    )
    projected_df = join_skewed_summary(df, axes_df, "shard").withColumn(
        "along", F.element_at("point", F.col("axis"))
    )
    cumulative_df = _with_running_total(
        projected_df, ["shard", "along", "text_key", "tie"], F.col("size")
    )

    start, end = F.col("shard"), F.col("shard_end")
    mid = start + F.shiftright(end - start, 1)
    is_left = (mid > start) & (
        F.col("running") - F.col("weight") / 2 < mid * shard_bytes
    )
    child_range = {
        "shard": F.when(is_left, start).otherwise(mid),
        "shard_end": F.when(is_left, mid).otherwise(end),
    }
    return cumulative_df.withColumns(child_range).select(*df.columns)


def _with_running_total(
    df: DataFrame, order_cols: list[str], value: Column, restart: Sequence[str] = ()
) -> DataFrame:
    """Add ``running``, the cumulative sum including ties, reset for each value of the leading ``restart`` columns.

    Rows are range-partitioned and checkpointed. Each partition is summed separately, then offset by preceding totals.
    """
    ranged_df = df.repartitionByRange(get_task_slots(df.sparkSession), *order_cols)
    ranged_df = checkpoint_and_cleanup(
        ranged_df.withColumn("range", F.spark_partition_id())
    )
    keys = [*restart, "range"]
    preceding_window = (
        Window.partitionBy(*restart)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = ranged_df.groupBy(*keys).agg(F.sum(value).alias("total"))
    offsets_df = totals_df.select(
        *keys, null_as_zero(F.sum("total").over(preceding_window)).alias("before")
    )
    local_sum = F.sum(value).over(Window.partitionBy(*keys).orderBy(*order_cols))
    return (
        ranged_df.join(offsets_df, keys)
        .withColumn("running", F.col("before") + local_sum)
        .drop("range", "before")
    )
