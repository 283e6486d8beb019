"""User logins, registrations, account freezes and coupon notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.domain import FULL_RATE_BPS, MESSAGE_SORT_COLUMNS
from stationlake.functions.columns import join_skewed_summary, null_as_zero, union_all
from stationlake.functions.text import is_phone, trim_whitespace
from stationlake.operators.coupons import select_issue_messages
from stationlake.operators.messages import BODY, filter_by_type, with_fields
from stationlake.operators.operation_log import build_log_rows
from stationlake.operators.orders import get_users_with_active_orders
from stationlake.operators.ranking import with_global_row_number
from stationlake.operators.timeline import (
    SUM,
    Timeline,
    lead_value,
    overall,
    lag_value,
    running,
)

# The default nickname is "user" in Chinese, followed by the last digits of the phone number.
NICKNAME_PREFIX, NICKNAME_DIGITS = "用户", 4


def parse_login_requests(messages: DataFrame) -> DataFrame:
    """Return login messages with a trimmed ``phone``, set to null if it is not a valid mobile number."""
    phone = trim_whitespace(BODY["phone"].string())
    requests = with_fields(
        filter_by_type(messages, "USER_LOGIN").select(*MESSAGE_SORT_COLUMNS, "payload"),
        phone=phone,
    )
    return requests.withColumn("phone", F.when(is_phone("phone"), F.col("phone")))


def count_attempts_per_phone(requests: DataFrame) -> DataFrame:
    """Count login attempts per valid phone number, with the first and last attempt timestamps."""
    timestamp_aggs = F.min("received_at").alias("first_at"), F.max("received_at").alias(
        "last_at"
    )
    return (
        requests.dropna(subset="phone")
        .groupBy("phone")
        .agg(F.count("*").alias("attempts"), *timestamp_aggs)
    )


def build_new_users(attempts: DataFrame, users: DataFrame, first_id: int) -> DataFrame:
    """Build user rows for unregistered phone numbers, including their ``logins`` count."""
    return with_global_row_number(
        attempts.join(users, "phone", "left_anti"),
        ["first_at", "phone"],
        "user_id",
        first_id,
    ).select(
        "user_id",
        "phone",
        F.concat(
            F.lit(NICKNAME_PREFIX), F.right("phone", F.lit(NICKNAME_DIGITS))
        ).alias("nickname"),
        F.lit(0).cast("long").alias("balance_fen"),
        F.lit(0).alias("is_member"),
        F.lit(FULL_RATE_BPS).alias("membership_discount_bps"),
        F.lit("NORMAL").alias("status"),
        F.col("last_at").alias("last_login_at"),
        F.col("first_at").alias("created_at"),
        F.col("attempts").alias("logins"),
    )


def update_user_logins(
    attempts: DataFrame, users: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return all existing users with an updated ``last_login_at`` and their ``logins`` and ``refused`` counts.

    Frozen users with an active order may still log in, so that they can stop and pay for it.
    """
    is_refused = (F.col("status") == "FROZEN") & F.col("has_order").isNull()
    login_columns = {
        "last_login_at": F.coalesce(
            F.when(~is_refused, F.col("last_at")), "last_login_at"
        ),
        "logins": null_as_zero(F.when(~is_refused, F.col("attempts"))),
        "refused": null_as_zero(F.when(is_refused, F.col("attempts"))),
    }
    joined = users.join(attempts, "phone", "left").join(
        get_users_with_active_orders(orders), "user_id", "left"
    )
    return joined.withColumns(login_columns).select(*users.columns, "logins", "refused")


def freeze_changes(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Return freeze and unfreeze requests for known users, with the status before and after each request."""
    requests = filter_by_type(
        messages, "ADMIN_USER_FREEZE", "ADMIN_USER_UNFREEZE"
    ).select(
        *MESSAGE_SORT_COLUMNS,
        "user_id",
        "admin_id",
        F.when(F.col("message_type") == "ADMIN_USER_FREEZE", "FROZEN")
        .otherwise("NORMAL")
        .alias("after_status"),
    )
    timeline = Timeline.of(
        requests.dropna(subset="user_id"), ["user_id"], MESSAGE_SORT_COLUMNS
    ).scan(
        status_set_before=lag_value("after_status"),
        next_message=lead_value("message_id"),
    )
    before_status = F.coalesce("status_set_before", "status")
    return timeline.rows.join(users.select("user_id", "status"), "user_id").select(
        *MESSAGE_SORT_COLUMNS,
        "user_id",
        "admin_id",
        before_status.alias("before_status"),
        "after_status",
        (before_status != F.col("after_status")).alias("changed"),
        F.col("next_message").isNull().alias("is_final"),
    )


def build_freeze_audit_log(changes: DataFrame) -> DataFrame:
    """Build audit log rows for the requests from :func:`freeze_changes` that changed a user's status."""
    action = F.when(F.col("after_status") == "FROZEN", "USER_FREEZE").otherwise(
        "USER_UNFREEZE"
    )
    return build_log_rows(changes.where("changed"), action, "USER")


def build_coupon_notices(
    messages: DataFrame, coupons: DataFrame, users: DataFrame
) -> DataFrame:
    """For each coupon list view, return the user's coupon count and the coupons issued since the previous view."""
    view_events = (
        filter_by_type(messages, "USER_COUPON_LIST")
        .join(users, "user_id", "left_semi")
        .select(*MESSAGE_SORT_COLUMNS, "user_id")
    )
    issue_events = select_issue_messages(messages, coupons, users).select(
        *MESSAGE_SORT_COLUMNS, "user_id", "coupon_id"
    )
    is_view = F.col("coupon_id").isNull()
    coupon_messages = filter_by_type(messages, "USER_COUPON_LIST", "ADMIN_COUPON_ISSUE")
    timeline = Timeline.of(
        union_all(view_events, issue_events),
        ["user_id"],
        MESSAGE_SORT_COLUMNS,
        coupon_messages,
    ).scan(
        looks=running(SUM, is_view.cast("int")),
        gained=running(SUM, (~is_view).cast("int")),
        all_looks=overall(SUM, is_view.cast("int")),
    )
    # Group each issued coupon with the next view, which reports it. The first view reports no new coupons.
    view_no = F.col("looks") + (~is_view).cast("int")
    notices = (
        timeline.rows.where(is_view | view_no.between(2, F.col("all_looks")))
        .groupBy("user_id", view_no.alias("look_no"))
        .agg(
            F.max(F.when(is_view, F.col("message_id"))).alias("message_id"),
            F.max("gained").alias("gained"),
            F.sort_array(F.collect_list("coupon_id")).alias("new_coupon_ids"),
        )
    )
    return join_skewed_summary(
        notices, coupons.groupBy("user_id").count(), "user_id", "left"
    ).select(
        "message_id",
        "user_id",
        (null_as_zero("count") + F.col("gained")).alias("coupon_count"),
        "new_coupon_ids",
        (F.array_size("new_coupon_ids") > 0).alias("notify"),
    )
