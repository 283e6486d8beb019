"""Data quality audits for the stored tables and the device log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stationlake.defaults import SNAPSHOT_AT
from stationlake.operators import audits, devices
from stationlake.sources.tables import read_table, read_tables
from stationlake.sources.warehouse import Warehouse


def check_constraint_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate CHECK constraints, which Parquet files do not enforce.

    Returns one row per rule in ``audits.VALUE_RULES``, with counts of checked and failed values.
    Nulls pass. Violating rows are published to ``constraint_violation`` with the rule they failed.
    """
    tables = {name: read_table(spark, data_dir, name) for name in audits.VALUE_RULES}
    Warehouse(spark, output_dir).publish(
        "constraint_violation", audits.violating_rows(tables)
    )
    return audits.rule_counts(tables)


def foreign_key_audit(
    spark: SparkSession, data_dir: str, must_pass: bool = False
) -> DataFrame:
    """Find foreign keys that reference a missing user, station, pile, order or coupon.

    With ``must_pass``, any violation fails the job, so that a scheduler can block publishing.
    """
    table_names = {
        name for table, _, target in audits.FOREIGN_KEYS for name in (table, target)
    }
    violations = audits.dangling_keys(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )
    if must_pass:
        audits.require_no_dangling_keys(violations)
    return violations


def order_billing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect billing errors by recomputing the bill for each unpaid or completed order.

    The bill is derived from charging time, pile power and the order's tariff. Only the first finding
    per order is reported. Comparisons allow a tolerance of one fen and one watt-hour.
    """
    return audits.billing_findings(
        *read_tables(spark, data_dir, "charging_order", "charging_pile")
    )


def order_overlap_audit(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Detect double bookings: orders with overlapping holds on the same pile or user.

    An order holds its pile until it is stopped or cancelled, and its user until it is paid or
    cancelled. The later order is reported, with the number of holds active at its start and their
    latest end time.
    """
    return audits.overlapping_holds(read_table(spark, data_dir, "charging_order"), now)


def pile_order_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect partial updates that leave an orphaned lock on a pile or coupon.

    Reports occupied piles without a matching order, free piles that still reference one, active orders
    without a matching pile, and coupons locked to an order that has ended or does not reference them.
    """
    return audits.pointer_findings(
        *read_tables(spark, data_dir, "charging_pile", "charging_order", "coupon")
    )


def status_transition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect invalid pile status transitions, which indicate faulty firmware or lost frames.

    Each status report is compared with the same pile's previous report and checked against
    ``devices.ALLOWED_STATUS_TRANSITIONS``.
    """
    return devices.find_invalid_transitions(read_table(spark, data_dir, "device_frame"))
