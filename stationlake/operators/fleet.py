"""Station and pile operators: counts, lifetime totals and station creation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.domain import (
    MESSAGE_SORT_COLUMNS,
    OCCUPIED_PILE_STATUSES,
    PILE_STATUSES,
)
from stationlake.functions.columns import (
    all_not_null,
    case_when,
    join_skewed_summary,
    named_struct,
    safe_divide,
)
from stationlake.functions.money import total_price
from stationlake.functions.text import blank_to_null, trim_whitespace
from stationlake.operators.messages import (
    BODY,
    arrival_order,
    filter_by_type,
    with_fields,
)
from stationlake.operators.revenue import completed
from stationlake.operators.timeline import Timeline, row_number

# Limits and defaults for new stations. Odd-numbered piles are fast and even-numbered piles are slow.
MAX_NEW_PILES = 100
DEFAULT_PRICE_FEN, MAX_PRICE_FEN = 120, 10_000
FAST_POWER_KW, SLOW_POWER_KW = 60.0, 7.0


def with_pile_counts(stations: DataFrame, piles: DataFrame) -> DataFrame:
    """Add total, available, online and occupied pile counts to each station."""
    status = F.col("status")
    counts = {
        "pile_count": F.count("*"),
        "available_count": F.count_if(status == "AVAILABLE"),
        "online_count": F.count_if(status != "OFFLINE"),
        "occupied_count": F.count_if(status.isin(*OCCUPIED_PILE_STATUSES)),
    }
    station_counts = piles.groupBy("station_id").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return stations.join(station_counts, "station_id", "left").fillna(0, list(counts))


def summarize_stations(stations: DataFrame, piles: DataFrame) -> DataFrame:
    """Return each station's total price, pile counts, online rate and current occupancy."""
    return with_pile_counts(stations, piles).select(
        "station_id",
        "station_no",
        "station_name",
        "district",
        (F.col("status") == "NORMAL").alias("enabled"),
        total_price().alias("total_price_fen_per_kwh"),
        "pile_count",
        "available_count",
        safe_divide("online_count", "pile_count").alias("online_rate"),
        safe_divide("occupied_count", "pile_count").alias("occupancy"),
    )


def compute_status_distribution(piles: DataFrame) -> DataFrame:
    """Return one row for each of the six pile statuses. Piles with any other status only count towards the total."""
    status = F.col("status")
    counts = [
        named_struct(status=F.lit(name), pile_count=F.count_if(status == name))
        for name in PILE_STATUSES
    ]
    return (
        piles.agg(F.array(*counts).alias("counts"), F.count("*").alias("total_piles"))
        .select(F.inline("counts"), "total_piles")
        .withColumns(
            {
                "ratio": safe_divide("pile_count", "total_piles"),
                "charted": F.col("pile_count") > 0,
            }
        )
    )


def compute_lifetime_totals(
    piles: DataFrame, stations: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the piles of known stations with their list position and totals recomputed from completed orders."""
    totals = {
        "total_charge_count": F.count("*"),
        "total_charge_minutes": F.sum("charge_minutes"),
        "total_energy_kwh": F.sum("energy_kwh"),
    }
    pile_totals = (
        completed(orders)
        .groupBy("pile_id")
        .agg(*(total.alias(name) for name, total in totals.items()))
    )
    ranked_piles = (
        Timeline.of(piles, ["station_id"], ["pile_no", "pile_id"])
        .scan(position=row_number())
        .rows
    )
    return (
        ranked_piles.join(stations.select("station_id", "station_name"), "station_id")
        .join(pile_totals, "pile_id", "left")
        .fillna(0, list(totals))
        .withColumn("position", F.col("position").cast("int"))
        .select(
            "pile_id",
            "station_id",
            "station_name",
            "pile_no",
            "pile_type",
            "status",
            "position",
            *totals,
        )
    )


def validate_station_requests(messages: DataFrame, stations: DataFrame) -> DataFrame:
    """Parse each station creation request and add its ``refusal`` reason (null if valid)."""
    price = BODY["priceFenPerKwh"]
    fields = {
        "station_name": blank_to_null(trim_whitespace(BODY["name"].string())),
        "address": blank_to_null(trim_whitespace(BODY["address"].string())),
        "longitude": BODY["longitude"].number(-180, 180),
        "latitude": BODY["latitude"].number(-90, 90),
        "pile_count": BODY["pileCount"].whole_number(1, MAX_NEW_PILES),
        "price_fen_per_kwh": price.if_absent(
            DEFAULT_PRICE_FEN, price.whole_number(1, MAX_PRICE_FEN)
        ),
    }
    requests = filter_by_type(messages, "ADMIN_STATION_CREATE").select(
        *MESSAGE_SORT_COLUMNS, "admin_id", "station_id", "payload"
    )
    requests = with_fields(requests, **fields)
    is_complete = all_not_null("station_id", *fields)
    first_requests = (
        requests.where(is_complete)
        .groupBy("station_id")
        .agg(F.min(arrival_order()).alias("first"))
    )
    rejection_reason = case_when(
        (~is_complete, "invalid_fields"),
        (
            F.col("station_no").isNotNull() | (arrival_order() > F.col("first")),
            "station_exists",
        ),
    )
    return (
        join_skewed_summary(requests, first_requests, "station_id", "left")
        .join(stations.select("station_id", "station_no"), "station_id", "left")
        .withColumn("refusal", rejection_reason)
        .drop("first", "station_no")
    )


def build_station_rows(accepted_requests: DataFrame) -> DataFrame:
    """Build station table rows. ``station_no`` is unique because it ends with the station id."""
    return accepted_requests.select(
        "station_id",
        F.format_string("ST%d-%d", F.unix_millis("received_at"), "station_id").alias(
            "station_no"
        ),
        "station_name",
        "address",
        "longitude",
        "latitude",
        "price_fen_per_kwh",
        F.lit(0).alias("service_fee_fen_per_kwh"),
        F.lit("NORMAL").alias("status"),
        F.col("received_at").alias("created_at"),
    )


def build_pile_rows(accepted_requests: DataFrame) -> DataFrame:
    """Build the pile rows for each new station, without assigning pile ids."""
    is_fast = F.col("number") % 2 == 1
    return accepted_requests.withColumn(
        "number", F.explode(F.sequence(F.lit(1), "pile_count"))
    ).select(
        "station_id",
        F.format_string("P%03d", "number").alias("pile_no"),
        F.when(is_fast, "FAST").otherwise("SLOW").alias("pile_type"),
        F.when(is_fast, FAST_POWER_KW).otherwise(SLOW_POWER_KW).alias("power_kw"),
        F.lit("AVAILABLE").alias("status"),
        "station_name",
        "price_fen_per_kwh",
        F.col("received_at").alias("created_at"),
    )
