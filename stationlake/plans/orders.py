"""Batch jobs for user and admin queries on orders and accounts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stationlake.defaults import SNAPSHOT_AT
from stationlake.operators import orders
from stationlake.sources.tables import read_tables


def user_order_pages(
    spark: SparkSession, data_dir: str, page_size: int = orders.DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Paginate each user's orders, newest first, so that the app can fetch any page by key.

    Returns one row per order with its station, its pile and two page numbers: one across all of the
    user's orders and one across the user's orders with the same status.
    """
    return orders.paginate_user_orders(
        *read_tables(
            spark, data_dir, "charging_order", "charging_station", "charging_pile"
        ),
        page_size
    )


def admin_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all logged order searches in one batch and return the requested page for each.

    Each search filters on a literal substring of the user's phone number and an optional status. Matches
    are ranked newest first and include the ``total`` match count. Searches with an invalid field are skipped.
    """
    table_names = (
        "api_message",
        "charging_order",
        "app_user",
        "charging_station",
        "charging_pile",
    )
    return orders.search_orders(*read_tables(spark, data_dir, *table_names))


def admin_user_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all logged user searches in one batch and return the match count and total balance for each.

    Each search filters on a literal substring of the phone number; an empty string matches all users.
    A search with no matches returns a row of zeros.
    """
    return orders.search_users(*read_tables(spark, data_dir, "api_message", "app_user"))


def active_order_progress(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Return each user's latest active order and balance for the app's home screen.

    Orders that are still charging are billed up to ``now`` at the pile's rated power; other orders keep
    their stored values.
    """
    return orders.compute_active_order_progress(
        *read_tables(spark, data_dir, "charging_order", "charging_pile", "app_user"),
        now
    )
