"""Jobs that apply account requests from the message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.columns import union_all
from stationlake.operators import accounts
from stationlake.operators.operation_log import LOG_KEY, LOG_TABLE
from stationlake.operators.ranking import get_next_id
from stationlake.sources.scratch import materialize
from stationlake.sources.tables import read_tables
from stationlake.sources.warehouse import Warehouse


def login_and_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register new phone numbers, reject frozen accounts and upsert each user's last login into ``app_user``.

    Messages without a valid phone number are written to ``invalid_login``. Registration is
    idempotent: a rerun finds the numbers already stored and creates no duplicate users.
    """
    warehouse = Warehouse(spark, output_dir, data_dir)
    users = warehouse.read("app_user")
    requests = materialize(accounts.parse_login_requests(warehouse.read("api_message")))
    attempts = accounts.count_attempts_per_phone(requests)
    existing_users = accounts.update_user_logins(
        attempts, users, warehouse.read("charging_order")
    )
    new_users = accounts.build_new_users(attempts, users, get_next_id(users, "user_id"))
    all_users = union_all(
        existing_users.withColumn("is_new", F.lit(False)),
        new_users.withColumn("is_new", F.lit(True)),
    )
    with warehouse.transaction() as txn:
        txn.replace(
            "invalid_login", requests.where(F.col("phone").isNull()).drop("phone")
        )
        txn.upsert(
            "app_user",
            all_users.where(F.col("logins") > 0).select(*users.columns),
            ["user_id"],
        )
    return all_users.fillna(0, "refused").select(
        "phone",
        "user_id",
        "is_new",
        "nickname",
        "created_at",
        "last_login_at",
        "logins",
        "refused",
    )


def freeze_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply freeze and unfreeze requests to ``app_user``, logging only those that change the status."""
    warehouse = Warehouse(spark, output_dir, data_dir)
    outcomes = accounts.freeze_changes(
        warehouse.unanswered("freeze_outcome"), warehouse.read("app_user")
    )
    with warehouse.transaction() as txn:
        txn.append("freeze_outcome", outcomes)
        outcomes = txn.written("freeze_outcome")
        final_statuses = outcomes.where("is_final").select(
            "user_id", F.col("after_status").alias("status")
        )
        txn.insert_new(LOG_TABLE, accounts.build_freeze_audit_log(outcomes), LOG_KEY)
        txn.update("app_user", final_statuses, "user_id")
    return warehouse.read("freeze_outcome").drop("received_at")


def new_coupon_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build new-coupon notifications for each coupon list request.

    Returns one row per request, with the user's coupon count and the ids issued since their previous
    request. A user's first request produces no notifications, and no coupon is reported twice.
    """
    return accounts.build_coupon_notices(
        *read_tables(spark, data_dir, "api_message", "coupon", "app_user")
    )
