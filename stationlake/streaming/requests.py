"""Streaming jobs over the message log and the order table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.defaults import TODAY
from stationlake.domain import DASHBOARD_TOPICS, MESSAGE_SORT_COLUMNS
from stationlake.functions.columns import create_values_df, null_as_zero, union_all
from stationlake.operators import dashboard, revenue, wallets
from stationlake.operators.messages import REQUEST_KEY
from stationlake.plans.dashboard import TOPIC_TABLE
from stationlake.sources.warehouse import Transaction
from stationlake.streaming.runner import DRAIN, StreamJob, StreamOptions


def stream_request_dedupe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamOptions = DRAIN,
) -> DataFrame:
    """Deduplicate valid recharge requests into ``admitted_recharge``, however late a retry arrives.

    The state keeps each request's earliest message by event time rather than arrival order, so an
    original message that arrives after its retry replaces that retry.
    """
    job = StreamJob(spark, "request_dedupe", data_dir, output_dir, stream)

    def aggregate(messages: DataFrame) -> DataFrame:
        return (
            wallets.parse_recharge_requests(messages)
            .dropna()
            .groupBy(*REQUEST_KEY)
            .agg(
                F.min(F.struct(*MESSAGE_SORT_COLUMNS, "amount_fen")).alias("first"),
                (F.count("*") - 1).alias("duplicates"),
            )
            .select(
                *REQUEST_KEY,
                "first.message_id",
                "first.received_at",
                "first.amount_fen",
                "duplicates",
            )
        )

    def publish(updates: DataFrame, txn: Transaction) -> None:
        # Join users here because Spark does not split a skewed join inside a stateful stream.
        normal_users = job.warehouse.read("app_user").where(F.col("status") == "NORMAL")
        txn.upsert(
            "admitted_recharge",
            job.settle(updates).join(normal_users, "user_id", "left_semi"),
            REQUEST_KEY,
        )

    job.run("api_message", publish, aggregate)
    return job.warehouse.read("admitted_recharge")


def stream_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamOptions = DRAIN,
    today: date = TODAY,
) -> DataFrame:
    """Publish the four dashboard topics at startup and whenever orders arrive; return the latest metrics."""
    job = StreamJob(spark, "dashboard_refresh", data_dir, output_dir, stream)
    static_tables = map(
        job.warehouse.read, ("charging_pile", "prediction", "charging_station")
    )
    static_metrics = job.settle(dashboard.compute_non_order_metrics(*static_tables))

    def publish(daily_totals: DataFrame, txn: Transaction) -> None:
        txn.replace(
            TOPIC_TABLE,
            dashboard.build_topic_payloads(daily_totals, static_metrics, today),
        )

    def aggregate(orders: DataFrame) -> DataFrame:
        return revenue.aggregate_recent_days(orders, today)

    job.run(
        "charging_order", publish, aggregate, output_mode="complete", publish_first=True
    )
    return dashboard.extract_published_metrics(job.warehouse.read(TOPIC_TABLE))


def stream_topic_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamOptions = DRAIN,
) -> DataFrame:
    """Store each topic's latest valid payload in ``latest_push`` and append invalid pushes to ``ignored_push``."""
    job = StreamJob(spark, "topic_latest", data_dir, output_dir, stream)

    def publish(messages: DataFrame, txn: Transaction) -> None:
        pushes = job.settle(dashboard.parse_push_updates(messages).drop("body"))
        is_valid = F.col("fault").isNull()
        updates = pushes.dropna(subset="topic").select(
            "topic",
            *(
                F.when(is_valid, F.col(name)).alias(name)
                for name in (*MESSAGE_SORT_COLUMNS, "payload")
            ),
            is_valid.cast("long").alias("accepted"),
            (~is_valid).cast("long").alias("ignored"),
        )
        existing = job.warehouse.read_if_published("latest_push")
        if existing is None:
            existing = create_values_df(spark, "topic", DASHBOARD_TOPICS)
        latest = (
            union_all(existing, updates)
            .groupBy("topic")
            .agg(
                F.max(F.struct(*MESSAGE_SORT_COLUMNS, "payload")).alias("last"),
                *(
                    null_as_zero(F.sum(name)).alias(name)
                    for name in ("accepted", "ignored")
                ),
            )
            .select(
                "topic",
                "last.message_id",
                "last.received_at",
                "last.payload",
                "accepted",
                "ignored",
            )
        )
        txn.replace("latest_push", latest)
        txn.append("ignored_push", pushes.where(~is_valid))

    job.run("api_message", publish)
    return job.warehouse.read("latest_push")
