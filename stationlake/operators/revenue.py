"""Revenue metrics. Only COMPLETED orders count, attributed to their UTC payment date."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.errors import validate_choices
from stationlake.functions.columns import (
    case_when,
    create_values_df,
    null_as_zero,
    scope_label,
    sum_where,
    union_all,
)
from stationlake.functions.times import timestamp_literal, to_utc_date

TREND_RANGES = (7, 30)
DAILY_METRICS = ("revenue_fen", "energy_kwh", "order_count")

_USER_RANGES = (1, 7, 30)
# HyperLogLog sketches with 2^14 buckets estimate distinct counts with a standard error below 1%.
_SKETCH_BITS = 14


def completed(orders: DataFrame) -> DataFrame:
    """Return the completed orders, which count toward revenue."""
    return orders.where(F.col("status") == "COMPLETED")


def summary(orders: DataFrame, today: date) -> DataFrame:
    """Return one row with today's, month-to-date and total revenue, and the completed order count."""
    return completed(orders).agg(
        sum_where(_paid_between(today, today), "amount_fen").alias("today_revenue_fen"),
        sum_where(_paid_between(today.replace(day=1), today), "amount_fen").alias(
            "month_revenue_fen"
        ),
        null_as_zero(F.sum("amount_fen")).alias("total_revenue_fen"),
        F.count("*").alias("completed_orders"),
    )


def aggregate_recent_days(orders: DataFrame, today: date) -> DataFrame:
    """Aggregate ``DAILY_METRICS`` by ``revenue_date``, which is null outside the longest trend range.

    The result has at most 31 rows, which also keeps the state bounded when ``orders`` is a stream.
    """
    revenue_date = F.when(
        _paid_in_last_days(max(TREND_RANGES), today), to_utc_date("paid_at")
    )
    return (
        completed(orders)
        .groupBy(revenue_date.alias("revenue_date"))
        .agg(*_daily_aggregates())
    )


def trend(
    orders: DataFrame, today: date, ranges: Sequence[int] = TREND_RANGES
) -> DataFrame:
    """Return one row of metrics per range and date, zero-filling dates with no payments."""
    validate_choices("trend ranges", ranges, TREND_RANGES)
    daily_metrics = aggregate_recent_days(
        orders.where(_paid_in_last_days(max(ranges), today)), today
    )
    day_offsets = create_values_df(orders.sparkSession, "age", range(max(ranges)))
    return (
        union_all(
            daily_metrics,
            day_offsets.select(F.date_sub(F.lit(today), "age").alias("revenue_date")),
        )
        .groupBy("revenue_date")
        .agg(*(null_as_zero(F.sum(name)).alias(name) for name in DAILY_METRICS))
        .select(
            F.explode(F.lit(sorted(set(ranges)))).alias("range_days"),
            "revenue_date",
            *DAILY_METRICS
        )
        .where(F.date_diff(F.lit(today), "revenue_date") < F.col("range_days"))
    )


def compute_station_trend(
    orders: DataFrame, stations: DataFrame, today: date, days: int = max(TREND_RANGES)
) -> DataFrame:
    """Return daily metrics per station, with rolling 7-day and month-to-date revenue."""
    report_start = today - timedelta(days=days - 1)
    lookback_start = min(report_start.replace(day=1), report_start - timedelta(days=6))
    daily_metrics = (
        completed(orders)
        .where(_paid_between(lookback_start, today))
        .groupBy("station_id", to_utc_date("paid_at").alias("revenue_date"))
        .agg(*_daily_aggregates())
    )
    date_spine = F.lit(
        [
            lookback_start + timedelta(days=n)
            for n in range((today - lookback_start).days + 1)
        ]
    )
    station_window = Window.partitionBy("station_id").orderBy("revenue_date")
    month_window = Window.partitionBy(
        "station_id", F.trunc("revenue_date", "month")
    ).orderBy("revenue_date")
    return (
        stations.select("station_id", F.explode(date_spine).alias("revenue_date"))
        .join(daily_metrics, ["station_id", "revenue_date"], "left")
        .fillna(0)
        .withColumn(
            "week_revenue_fen",
            F.sum("revenue_fen").over(station_window.rowsBetween(-6, 0)),
        )
        .withColumn("month_revenue_fen", F.sum("revenue_fen").over(month_window))
        .where(F.col("revenue_date") >= F.lit(report_start))
    )


def active_users(orders: DataFrame, today: date) -> DataFrame:
    """Estimate distinct paying users per station and overall, for today and the last 7 and 30 days.

    Each order is added to one HyperLogLog sketch, keyed by its station and shortest matching range.
    Longer ranges and overall totals are unions of those sketches.
    """
    shortest_range = case_when(
        *((_paid_in_last_days(days, today), days) for days in _USER_RANGES)
    )
    sketches = (
        completed(orders)
        .where(_paid_in_last_days(max(_USER_RANGES), today))
        .groupBy("station_id", shortest_range.alias("shortest"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
        )
    )
    approx_user_count = F.hll_sketch_estimate(F.hll_union_agg("users"))
    return (
        sketches.withColumn("range_days", F.explode(F.lit(list(_USER_RANGES))))
        .where(F.col("shortest") <= F.col("range_days"))
        .groupingSets(
            [["range_days"], ["range_days", "station_id"]], "range_days", "station_id"
        )
        .agg(
            F.sum("orders").alias("order_count"),
            approx_user_count.alias("active_users"),
        )
        .select("range_days", scope_label("station_id"), "order_count", "active_users")
    )


def _daily_aggregates() -> list[Column]:
    aggregates = (F.sum("amount_fen"), F.sum("energy_kwh"), F.count("*"))
    return [
        expr.alias(name) for expr, name in zip(aggregates, DAILY_METRICS, strict=True)
    ]


def _paid_in_last_days(days: int, today: date) -> Column:
    return _paid_between(today - timedelta(days=days - 1), today)


def _paid_between(start: date, end: date) -> Column:
    """Build an inclusive date range predicate on the raw timestamp, so the scan can skip row groups."""
    return (F.col("paid_at") >= timestamp_literal(start)) & (
        F.col("paid_at") < timestamp_literal(end + timedelta(days=1))
    )
