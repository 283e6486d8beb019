"""General-purpose column and projection helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_RANGE_BLOCK_SIZE = 4096


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named_struct(**fields: Column | str) -> Column:
    """Build a struct with one field per keyword argument."""
    return F.struct(*(as_column(value).alias(name) for name, value in fields.items()))


def case_when(*cases: tuple[Column, object], otherwise: object = None) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    return reduce(
        lambda acc, branch: acc.when(*branch), cases[1:], F.when(*cases[0])
    ).otherwise(otherwise)


def map_lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up each key in a small Python mapping, returning null for missing keys."""
    key = as_column(key)
    return case_when(*((key == map_key, value) for map_key, value in mapping.items()))


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false so it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions)


def all_not_null(*column_names: str) -> Column:
    """Return whether all the given columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in column_names))


def null_as_zero(value: Column | str) -> Column:
    """Coalesce null to 0."""
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum over the rows that match the condition, returning 0 if there are none."""
    return null_as_zero(F.sum(F.when(condition, as_column(value))))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``."""
    return F.greatest(F.least(value, F.lit(high)), F.lit(low))


def scope_label(key: str) -> Column:
    """Label rollup rows with the key as a string, or ``overall`` for the grand total. Input keys must be non-null."""
    return F.coalesce(F.col(key).cast("string"), F.lit("overall")).alias("scope")


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, such as parsed text, evaluating each only once.

    Catalyst inlines a projected expression into every filter that uses it, so one JSON line would
    be parsed many times. A generator acts as an optimization barrier, hence the one-element array.
    """
    passthrough = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).selectExpr(
        *(f"`{name}`" for name in passthrough),
        f"inline(array(struct({', '.join(f'`{name}`' for name in columns)})))",
    )


def join_skewed_summary(
    rows: DataFrame,
    summary_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a summary already grouped or joined on those keys.

    Spark only splits a skewed join if both sides come directly from a shuffle, and it would not
    reshuffle the summary. Projecting its keys as new columns forces a shuffle, unless it is broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return rows.join(
        with_columns_evaluated_once(summary_df, **{key: F.col(key) for key in keys}),
        keys,
        how,
    )


def filter_by_key_range(
    df: DataFrame, keys_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the min/max range of ``keys_df`` on each integer or timestamp key column.

    The bounds are collected as literals so the scan can skip files outside the range.
    """
    dtypes = dict(keys_df.dtypes)
    exprs = {
        name: F.col(name) for name in key_columns if dtypes[name] in ("int", "bigint")
    }
    exprs |= {
        name: F.unix_micros(name) for name in key_columns if dtypes[name] == "timestamp"
    }
    key_ranges = (
        keys_df.agg(
            *(F.array(F.min(expr), F.max(expr)) for expr in exprs.values())
        ).first()
        if exprs
        else []
    )
    for name, key_range in zip(exprs, key_ranges, strict=True):
        bounds = [F.lit(bound).cast("long") for bound in key_range]
        low, high = (
            map(F.timestamp_micros, bounds) if dtypes[name] == "timestamp" else bounds
        )
        df = df.where(F.col(name).between(low, high))
    return df


def explode_range(rows: DataFrame, name: str, start: Column, end: Column) -> DataFrame:
    """Repeat each row for every integer in ``[start, end]``, exploding in blocks to limit array size."""
    block_start = F.col("_block")
    return (
        rows.withColumn(
            "_block", F.explode(F.sequence(start, end, F.lit(_RANGE_BLOCK_SIZE)))
        )
        .withColumn(
            name,
            F.explode(
                F.sequence(
                    block_start, F.least(block_start + (_RANGE_BLOCK_SIZE - 1), end)
                )
            ),
        )
        .drop("_block")
    )


def create_values_df(spark: SparkSession, name: str, values: Iterable) -> DataFrame:
    """Create a single-column DataFrame of fixed values, so a report has a row for each even without data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(name)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>))").limit(
        0
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(*dfs[:mid]).unionByName(
        union_all(*dfs[mid:]), allowMissingColumns=True
    )


def repartition_small_scan(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with few splits so expensive per-row work uses every core; larger scans are unchanged.

    Pass a plain scan only: counting the partitions of a join would trigger its shuffles.
    """
    if rows.isStreaming:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, key)
        if 4 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )
