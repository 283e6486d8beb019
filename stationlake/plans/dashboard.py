"""Revenue, fleet and dashboard reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.defaults import TODAY
from stationlake.domain import DASHBOARD_TOPICS
from stationlake.errors import validate_choices
from stationlake.operators import dashboard, fleet, revenue
from stationlake.sources.tables import read_table, read_tables
from stationlake.sources.warehouse import Warehouse

TOPIC_TABLE = "dashboard_topic"


def publish_dashboard_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Publish all four dashboard topics together to ``dashboard_topic`` and return their metrics."""
    warehouse = Warehouse(spark, output_dir, data_dir)
    non_order_metrics = dashboard.compute_non_order_metrics(
        *map(warehouse.read, ("charging_pile", "prediction", "charging_station"))
    )
    topics = dashboard.build_topic_payloads(
        revenue.aggregate_recent_days(warehouse.read("charging_order"), today),
        non_order_metrics,
        today,
    )
    return dashboard.extract_published_metrics(warehouse.publish(TOPIC_TABLE, topics))


def read_topic(warehouse: Warehouse, topic: str) -> str:
    """Return the published JSON payload for a topic."""
    validate_choices("topic", [topic], DASHBOARD_TOPICS)
    return warehouse.read(TOPIC_TABLE).where(F.col("topic") == topic).first().payload


def revenue_summary(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return today's, month-to-date and all-time revenue in a single row.

    Only completed orders are included, attributed to their UTC payment date. Orders without a payment
    date count only towards the all-time total.
    """
    return revenue.summary(read_table(spark, data_dir, "charging_order"), today)


def revenue_trend(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    ranges: Sequence[int] = revenue.TREND_RANGES,
) -> DataFrame:
    """Return network-wide daily revenue, energy and order counts for the 7-day and 30-day charts.

    Each range ends on ``today``, inclusive. Days without payments are zero-filled so that the charts
    have no gaps.
    """
    return revenue.trend(read_table(spark, data_dir, "charging_order"), today, ranges)


def station_revenue_trend(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return daily revenue by station for the last 30 days, for comparison across stations.

    There is one row per station and day, including days without orders. Rolling 7-day and month-to-date
    totals include revenue from before the 30-day window where needed.
    """
    return revenue.compute_station_trend(
        *read_tables(spark, data_dir, "charging_order", "charging_station"), today
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Estimate distinct paying users per station and network-wide over 1, 7 and 30 days.

    Distinct user counts are approximated with sketches, with a standard error below 1%. Order counts
    are exact.
    """
    return revenue.active_users(read_table(spark, data_dir, "charging_order"), today)


def pile_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of piles in each of the six statuses, for the status chart.

    A status with no piles still gets a row, with ``charted`` set to false. Piles with an unrecognized
    status count only towards the total.
    """
    return fleet.compute_status_distribution(
        read_table(spark, data_dir, "charging_pile")
    )


def clean_dashboard_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse forecasts pushed by other charging operators into validated rows for charting.

    Supports the current and legacy payload schemas, and numeric strings. Rows whose load is missing or
    outside [0, 1] are dropped; other invalid values become null, or UNKNOWN for the peak level.
    """
    return dashboard.clean_predictions(read_table(spark, data_dir, "api_message"))


def clean_dashboard_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse revenue trends pushed by other charging operators into daily rows in yuan.

    Supports the current and legacy payload schemas, and numeric strings. Each row requires a valid date,
    energy and revenue; zero values are kept.
    """
    return dashboard.clean_revenue(read_table(spark, data_dir, "api_message"))
