"""Build audit log rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_TABLE = "operation_log"
LOG_KEY = ("log_id",)


def build_log_rows(
    changes: DataFrame,
    action: Column | str,
    target_type: str,
    at: str = "received_at",
    cause: Sequence[str] = ("message_id",),
) -> DataFrame:
    """Build one audit row per change to the record identified by ``<target_type>_id``.

    The id is a hash of the target and the ``cause`` columns, so a change gets the same id across
    jobs and reruns. The message id, status and admin id columns default to null if missing.
    """

    def col_or_null(name: str, data_type: str) -> Column:
        return (
            F.col(name)
            if name in changes.columns
            else F.lit(None).cast(data_type).alias(name)
        )

    target_id = F.col(f"{target_type.lower()}_id")
    return changes.select(
        F.sha2(
            F.concat_ws(
                "|", F.lit(target_type), target_id, F.lit(",".join(cause)), *cause
            ),
            256,
        ).alias("log_id"),
        col_or_null("message_id", "long"),
        F.lit(target_type).alias("target_type"),
        target_id.alias("target_id"),
        F.lit(action).alias("action"),
        col_or_null("before_status", "string"),
        col_or_null("after_status", "string"),
        col_or_null("admin_id", "long"),
        F.col(at).alias("created_at"),
    )
