"""Process membership purchases and compute membership expiry."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.domain import FULL_RATE_BPS, MESSAGE_SORT_COLUMNS
from stationlake.functions.columns import (
    clip,
    case_when,
    null_as_false,
    null_as_zero,
    union_all,
)
from stationlake.functions.text import trim_whitespace
from stationlake.functions.times import DAY_MICROS, epoch_micros, integer_divide
from stationlake.operators.messages import (
    BODY,
    REQUEST_KEY,
    filter_by_type,
    with_fields,
)
from stationlake.operators.ranking import with_global_row_number
from stationlake.operators.spending import apply_debits_in_order
from stationlake.operators.timeline import (
    MAX,
    SUM,
    Timeline,
    aggregate_preceding,
    running,
)

# The default membership products.
CATALOGUE_COLUMNS = (
    "product_no",
    "duration_days",
    "sale_price_fen",
    "service_fee_discount_bps",
    "status",
)
CATALOGUE = (
    ("VIP-MONTH", 30, 64800, 8000, "ON_SALE"),
    ("VIP-SEASON", 90, 99900, 8000, "ON_SALE"),
)


def build_default_catalogue(spark: SparkSession) -> DataFrame:
    """Return the default membership products as a DataFrame."""
    products = F.array(*(F.struct(*map(F.lit, product)) for product in CATALOGUE))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(products))
        .toDF(*CATALOGUE_COLUMNS)
    )


def summarize_product_sales(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each on-sale product with its terms, ``position`` by ascending duration, and sales from wallet records."""
    metrics = {
        "purchases": F.count("*"),
        "buyers": F.count_distinct("user_id"),
        "revenue_fen": F.sum("amount_fen"),
    }
    purchases = records.where(
        (F.col("kind") == "MEMBERSHIP") & (F.col("status") == "SUCCESS")
    )
    sales = purchases.groupBy("product_no").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    on_sale = (
        catalogue.where(F.col("status") == "ON_SALE")
        .select(*CATALOGUE_COLUMNS)
        .drop("status")
    )
    ranked_products = with_global_row_number(
        on_sale, ["duration_days", "product_no"], "position"
    )
    return ranked_products.join(sales, "product_no", "left").fillna(0, list(metrics))


def parse_purchase_requests(messages: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Parse purchase messages and add the product's terms and price (``amount_fen``), null if it is not on sale."""
    requests = filter_by_type(messages, "MEMBERSHIP_PURCHASE").select(
        *MESSAGE_SORT_COLUMNS, *REQUEST_KEY, "payload"
    )
    price = F.col("sale_price_fen").cast("long").alias("amount_fen")
    on_sale = catalogue.where(F.col("status") == "ON_SALE")
    terms = on_sale.select(
        "product_no", "duration_days", price, "service_fee_discount_bps"
    )
    return with_fields(
        requests, product_no=trim_whitespace(BODY["productNo"].string())
    ).join(terms, "product_no", "left")


def with_expiry(
    purchases: Timeline,
    time_col: str,
    days: Column,
    stored_expiry_col: str | None = None,
) -> Timeline:
    """Add the resulting ``expires_at`` and an ``after_lapse`` flag to each purchase. Null ``days`` add no time.

    Each period starts at the later of its purchase time and the previous expiry. In closed form, the
    expiry is the cumulative days purchased plus the latest anchor: a purchase time minus the days
    purchased before it. This needs only a running sum and a running max, not a sequential fold.
    """
    duration_micros = days.cast("long") * DAY_MICROS
    max_prior_anchor = F.col("_earlier_anchor")
    if stored_expiry_col is not None:
        max_prior_anchor = F.greatest(
            max_prior_anchor, F.unix_micros(stored_expiry_col)
        )
    return (
        purchases.scan(_bought=running(SUM, duration_micros))
        .with_columns(
            _anchor=F.unix_micros(time_col) - (F.col("_bought") - duration_micros)
        )
        .scan(_earlier_anchor=aggregate_preceding(MAX, "_anchor"))
        .with_columns(
            expires_at=F.timestamp_micros(
                F.greatest("_anchor", max_prior_anchor) + F.col("_bought")
            ),
            after_lapse=~null_as_false(F.col("_anchor") <= max_prior_anchor),
        )
    )


def compute_membership_periods(records: DataFrame) -> DataFrame:
    """Return the period covered by each recorded purchase. A user's contiguous periods share a ``spell_no``."""
    days = F.col("duration_days")
    purchases = records.where(
        (F.col("kind") == "MEMBERSHIP") & (F.col("status") == "SUCCESS") & (days > 0)
    )
    timeline = with_expiry(
        Timeline.of(purchases, ["user_id"], ["created_at", "record_id"]),
        "created_at",
        days,
    )
    starts_at = F.timestamp_micros(
        F.unix_micros("expires_at") - days.cast("long") * DAY_MICROS
    )
    return timeline.scan(
        spell_no=running(SUM, F.col("after_lapse").cast("int"))
    ).rows.select(
        "record_id", "user_id", starts_at.alias("starts_at"), "expires_at", "spell_no"
    )


def process_purchases(
    messages: DataFrame,
    users: DataFrame,
    catalogue: DataFrame,
    prior_purchases: DataFrame | None,
) -> DataFrame:
    """Debit membership purchases from wallet balances in message order, at most once per request id."""
    accounts = users.select(
        "user_id",
        "status",
        F.col("balance_fen").alias("funds_fen"),
        "membership_expires_at",
    )
    requests = parse_purchase_requests(messages, catalogue).join(
        accounts, "user_id", "left"
    )
    already_purchased = F.lit(False)
    if prior_purchases is not None:
        requests = requests.join(
            prior_purchases.select(*REQUEST_KEY, "purchase_no"),
            list(REQUEST_KEY),
            "left",
        )
        already_purchased = F.col("purchase_no").isNotNull()
    rejection_reason = case_when(
        (F.col("amount_fen").isNull(), "unknown_product"),
        (F.col("status").isNull(), "unknown_user"),
        (F.col("status") != "NORMAL", "user_frozen"),
        (already_purchased, "duplicate"),
    )
    debits = requests.where(rejection_reason.isNull()).withColumn(
        "token", F.col("request_id")
    )
    is_accepted = F.col("accepted")
    processed = apply_debits_in_order(
        Timeline.of(
            debits,
            ["user_id"],
            MESSAGE_SORT_COLUMNS,
            filter_by_type(messages, "MEMBERSHIP_PURCHASE"),
        )
    )
    processed = (
        with_expiry(
            processed,
            "received_at",
            F.when(is_accepted, F.col("duration_days")),
            "membership_expires_at",
        )
        .scan(spent=running(SUM, F.when(is_accepted, F.col("amount_fen"))))
        .scan(["request_id"], repeats_sale=aggregate_preceding(MAX, is_accepted))
    )
    outcome = case_when(
        (is_accepted, "purchased"),
        (F.col("repeats_sale"), "duplicate"),
        otherwise="insufficient_balance",
    )
    rejected = requests.withColumn("outcome", rejection_reason).dropna(subset="outcome")
    return union_all(processed.rows.withColumn("outcome", outcome), rejected).select(
        *MESSAGE_SORT_COLUMNS,
        *REQUEST_KEY,
        "product_no",
        "service_fee_discount_bps",
        "outcome",
        F.when(is_accepted, F.col("amount_fen")).otherwise(0).alias("paid_fen"),
        F.when(is_accepted, F.col("funds_fen") - F.col("spent")).alias(
            "balance_after_fen"
        ),
        F.when(is_accepted, F.col("expires_at")).alias("expires_at"),
    )


def refresh_memberships(users: DataFrame, now: datetime) -> DataFrame:
    """Return each account's membership as of ``now``. Legacy accounts with null membership fields get the defaults."""
    micros_left = F.unix_micros("membership_expires_at") - epoch_micros(now)
    is_member = null_as_false(micros_left > 0)
    stored_discount = F.coalesce("membership_discount_bps", F.lit(FULL_RATE_BPS))
    expires_at = F.when(is_member, F.col("membership_expires_at"))
    discount = F.when(is_member, clip(stored_discount, 0, FULL_RATE_BPS)).otherwise(
        FULL_RATE_BPS
    )
    has_changed = (
        (is_member != (null_as_zero("is_member") != 0))
        | ~expires_at.eqNullSafe(F.col("membership_expires_at"))
        | (discount != stored_discount)
    )
    return users.select(
        "user_id",
        is_member.alias("is_member"),
        F.when(is_member, integer_divide(micros_left - 1, DAY_MICROS) + 1)
        .otherwise(0)
        .cast("int")
        .alias("remaining_days"),
        expires_at.alias("expires_at"),
        discount.alias("discount_bps"),
        has_changed.alias("changed"),
    )
