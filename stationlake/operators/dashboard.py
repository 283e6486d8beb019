"""Build the four operations dashboard topics and clean externally pushed updates."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.domain import (
    DASHBOARD_TOPICS,
    MESSAGE_SORT_COLUMNS,
    OCCUPIED_PILE_STATUSES,
    PEAK_LEVELS,
    PILE_STATUSES,
)
from stationlake.functions.columns import (
    with_columns_evaluated_once,
    case_when,
    named_struct,
    null_as_zero,
    safe_divide,
    sum_where,
)
from stationlake.functions.json_values import Json
from stationlake.functions.times import parse_date, format_utc_timestamp
from stationlake.operators import predictions as forecasts
from stationlake.operators.messages import BODY, filter_by_type, with_body
from stationlake.operators.revenue import TREND_RANGES

# Maximum number of forecasts in the prediction topic.
MAX_PREDICTION_ITEMS = 100

_SUMMARY_METRICS = (
    "todayEnergyKwh",
    "todayRevenueFen",
    "totalOrderCount",
    "stationLoad",
)
_TREND_METRICS = {
    "revenueFen": "revenue_fen",
    "energyKwh": "energy_kwh",
    "orderCount": "order_count",
}


def compute_non_order_metrics(
    piles: DataFrame, predictions: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return a single row of the metrics not derived from orders: pile counts, occupancy and forecasts."""
    sort_columns = ("prediction_time", "station_id", "prediction_id")
    item = named_struct(
        predictionId="prediction_id",
        batchId="batch_id",
        stationId="station_id",
        stationName="station_name",
        predictionTime=format_utc_timestamp("prediction_time"),
        horizon="horizon",
        predictedLoad="predicted_load",
        predictedAvailableCount="predicted_available_count",
        peakLevel="peak_level",
        modelName="model_name",
        mae="mae",
        rmse="rmse",
        generatedAt=format_utc_timestamp("generated_at"),
    )
    earliest_predictions = (
        forecasts.with_station_name(predictions, stations)
        .orderBy(*sort_columns)
        .limit(MAX_PREDICTION_ITEMS)
    )
    items = earliest_predictions.agg(
        F.sort_array(F.collect_list(F.struct(*sort_columns, item.alias("item"))))[
            "item"
        ]
    )
    status = F.col("status")
    return piles.agg(
        named_struct(
            **{name: F.count_if(status == name) for name in PILE_STATUSES}
        ).alias("pile_counts"),
        safe_divide(
            F.count_if(status.isin(*OCCUPIED_PILE_STATUSES)), F.count("*")
        ).alias("occupancy"),
    ).withColumn("forecasts", items.scalar())


def build_topic_payloads(
    daily_revenue: DataFrame, non_order_metrics: DataFrame, today: date
) -> DataFrame:
    """Build one JSON ``payload`` row per topic from ``revenue.aggregate_recent_days`` and :func:`compute_non_order_metrics`."""
    is_today = F.col("revenue_date") == F.lit(today)
    daily_entry = F.when(
        F.col("revenue_date").isNotNull(),
        F.struct("revenue_date", F.struct(*_TREND_METRICS.values())),
    )
    metrics = daily_revenue.agg(
        sum_where(is_today, "energy_kwh").alias("todayEnergyKwh"),
        sum_where(is_today, "revenue_fen").alias("todayRevenueFen"),
        null_as_zero(F.sum("order_count")).alias("totalOrderCount"),
        F.map_from_entries(F.collect_list(daily_entry)).alias("by_day"),
    ).withColumn("standing", non_order_metrics.select(F.struct("*")).scalar())

    def build_trend_item(days_ago: Column) -> Column:
        day = F.date_sub(F.lit(today), days_ago)
        values = {
            metric: null_as_zero(F.col("by_day")[day][name])
            for metric, name in _TREND_METRICS.items()
        }
        return named_struct(date=day.cast("string"), **values)

    def build_trend_range(num_days: int) -> Column:
        items = F.transform(F.sequence(F.lit(num_days - 1), F.lit(0)), build_trend_item)
        return named_struct(range=F.lit(f"{num_days}d"), items=items).alias(
            f"{num_days}d"
        )

    payloads = {
        "summary": F.struct(*_SUMMARY_METRICS),
        "pileStatus": named_struct(counts="standing.pile_counts"),
        "revenueTrend": named_struct(
            ranges=F.struct(*map(build_trend_range, TREND_RANGES))
        ),
        "prediction": named_struct(items="standing.forecasts"),
    }
    rows = [
        named_struct(
            topic=F.lit(topic),
            payload=F.to_json(payload, {"ignoreNullFields": "false"}),
        )
        for topic, payload in payloads.items()
    ]
    return metrics.withColumn("stationLoad", F.col("standing.occupancy")).select(
        F.inline(F.array(*rows)), F.current_timestamp().alias("generated_at")
    )


def extract_published_metrics(topic_payloads: DataFrame) -> DataFrame:
    """Flatten :func:`build_topic_payloads` output into one numeric value per ``topic``, ``item`` and ``metric``."""
    summary_fields = ", ".join(f"{metric} double" for metric in _SUMMARY_METRICS)
    trend_fields = ", ".join(
        ["date: string", *(f"{metric}: double" for metric in _TREND_METRICS)]
    )
    payload_schema = f"""{summary_fields}, counts map<string, double>, ranges map<string, struct<items: array<struct<{trend_fields}>>>>,
        items array<struct<predictionId: string, predictedLoad: double>>"""

    def build_item(name: Column, **metrics: Column) -> Column:
        return named_struct(
            item=name,
            metrics=F.map_from_arrays(F.lit(list(metrics)), F.array(*metrics.values())),
        )

    def extract_trend_items(entry: Column) -> Column:
        return F.transform(
            entry["value"]["items"],
            lambda row: build_item(
                F.concat_ws("/", entry["key"], row["date"]),
                **{m: row[m] for m in _TREND_METRICS},
            ),
        )

    data = F.col("data")
    items = F.coalesce(
        F.transform(
            F.map_entries(data["counts"]),
            lambda entry: build_item(entry["key"], count=entry["value"]),
        ),
        F.flatten(F.transform(F.map_entries(data["ranges"]), extract_trend_items)),
        F.transform(
            data["items"],
            lambda row: build_item(
                row["predictionId"], predictedLoad=row["predictedLoad"]
            ),
        ),
        F.array(
            build_item(F.lit("all"), **{name: data[name] for name in _SUMMARY_METRICS})
        ),
    )
    return (
        with_columns_evaluated_once(
            topic_payloads, data=F.from_json("payload", payload_schema)
        )
        .select("topic", F.inline(items))
        .select("topic", "item", F.explode("metrics").alias("metric", "value"))
    )


def parse_push_updates(messages: DataFrame) -> DataFrame:
    """Parse pushed updates, adding ``body``, ``topic`` (null if unknown) and a ``fault`` code (null if valid)."""
    updates = with_body(
        filter_by_type(messages, "DASHBOARD_UPDATE").select(
            *MESSAGE_SORT_COLUMNS, "payload"
        )
    )
    validation_error = case_when(
        (F.col("body").isNull(), "broken_payload"),
        (F.col("topic").isNull(), "unknown_topic"),
        (~BODY["data"].is_object(), "data_not_an_object"),
    )
    return with_columns_evaluated_once(
        updates, topic=BODY["topic"].one_of(DASHBOARD_TOPICS)
    ).withColumn("fault", validation_error)


def clean_predictions(messages: DataFrame) -> DataFrame:
    """Clean pushed forecasts for charting. Drop rows with an invalid load; other invalid values become null or ``UNKNOWN``."""
    current_items = BODY["data"]["items"].elements()
    legacy_items = BODY["data"]["predictions"].elements()
    rows = _filter_valid_pushes(messages, "prediction").select(
        "message_id", current_items.alias("current"), legacy_items.alias("older")
    )
    rows = rows.withColumn("legacy", F.col("current").isNull()).select(
        "message_id",
        "legacy",
        F.posexplode(F.coalesce("current", "older")).alias("item_no", "row"),
    )
    row = Json("row")
    parsed_rows = with_columns_evaluated_once(
        rows,
        station_id=row["stationId"].lenient_whole_number(),
        horizon=row["horizon"].string(),
        predicted_load=row["predictedLoad"].lenient_number(),
        free_piles=row["predictedAvailableCount"].lenient_whole_number(),
        level=row["peakLevel"].one_of(PEAK_LEVELS),
    )
    return parsed_rows.where(F.col("predicted_load").between(0, 1)).select(
        "message_id",
        "item_no",
        "legacy",
        "station_id",
        "horizon",
        "predicted_load",
        F.when(F.col("free_piles") >= 0, F.col("free_piles")).alias(
            "predicted_available_count"
        ),
        F.coalesce("level", F.lit("UNKNOWN")).alias("peak_level"),
    )


def clean_revenue(messages: DataFrame) -> DataFrame:
    """Return pushed daily revenue rows with a valid date and numeric metrics, converting revenue to yuan."""
    data = BODY["data"]

    def extract_range(num_days: int) -> Column:
        range_name = f"{num_days}d"
        range_json = data["ranges"][f"{num_days}d"]
        current_items = F.when(
            range_json["range"].string() == range_name, range_json["items"].elements()
        )
        legacy_items = data[f"days{num_days}"].elements()
        return named_struct(
            range_name=F.lit(range_name),
            rows=F.when(F.col("legacy"), legacy_items).otherwise(current_items),
        )

    rows = (
        _filter_valid_pushes(messages, "revenueTrend")
        .withColumn("legacy", ~data["ranges"].is_object())
        .select(
            "message_id", "legacy", F.inline(F.array(*map(extract_range, TREND_RANGES)))
        )
        .select(
            "message_id",
            "range_name",
            F.posexplode("rows").alias("item_no", "row"),
            "legacy",
        )
    )
    row = Json("row")
    parsed_rows = with_columns_evaluated_once(
        rows,
        revenue_date=parse_date(row["date"].string()),
        energy_kwh=row["energyKwh"].lenient_number(),
        revenue_yuan=row["revenueFen"].lenient_number() / 100,
    )
    return parsed_rows.drop("row").dropna()


def _filter_valid_pushes(messages: DataFrame, topic: str) -> DataFrame:
    return parse_push_updates(messages).where(
        (F.col("topic") == topic) & F.col("fault").isNull()
    )
