"""Order history pagination, active order progress, and admin searches by phone number substring."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.domain import ACTIVE_ORDER_STATUSES, ORDER_STATUSES
from stationlake.errors import validate_range
from stationlake.functions.columns import (
    as_column,
    join_skewed_summary,
    null_as_zero,
    repartition_small_scan,
)
from stationlake.functions.money import bill, charged_energy, total_price
from stationlake.functions.text import trim_whitespace
from stationlake.functions.times import (
    DAY_SECONDS,
    floor_timestamp,
    timestamp_literal,
    integer_divide,
    seconds_between,
)
from stationlake.operators.messages import BODY, filter_by_type, with_fields
from stationlake.operators.ranking import build_newest_first_timeline, rank_newest_first
from stationlake.operators.timeline import row_count, row_number
from stationlake.sources.scratch import materialize

DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE = 20, 50

# Pages beyond this are empty for any table, and their row offsets would overflow.
_MAX_PAGE = 2**56
# An order search is keyed by phone substring and status filter. An empty filter matches any status.
_SEARCH_KEY = ["keyword", "wanted"]


def active(orders: DataFrame) -> DataFrame:
    """Return the active orders, which block their users from booking again."""
    return orders.where(F.col("status").isin(*ACTIVE_ORDER_STATUSES))


def get_users_with_active_orders(orders: DataFrame) -> DataFrame:
    """Return the users with an active order, flagged with ``has_order`` for use in a left join."""
    return (
        active(orders).select("user_id").distinct().withColumn("has_order", F.lit(True))
    )


def with_station_and_pile_details(
    orders: DataFrame, stations: DataFrame, piles: DataFrame
) -> DataFrame:
    """Add the station name, pile number and pile power, null where the station or pile is missing."""
    with_station = orders.join(
        stations.select("station_id", "station_name"), "station_id", "left"
    )
    return with_station.join(
        piles.select("pile_id", "pile_no", "power_kw"), "pile_id", "left"
    )


def charge_metrics(
    seconds: Column | str, power_kw: Column | str = "power_kw"
) -> dict[str, Column]:
    """Return the minutes, energy and billed amount for the given charging duration."""
    return {
        "charge_minutes": integer_divide(as_column(seconds), 60),
        "energy_kwh": charged_energy(power_kw, seconds),
        "amount_fen": bill(power_kw, seconds),
    }


def paginate_user_orders(
    orders: DataFrame, stations: DataFrame, piles: DataFrame, page_size: int
) -> DataFrame:
    """Paginate each user's order history, newest first, both with and without a status filter."""
    validate_range("page size", page_size, 1, MAX_PAGE_SIZE)
    ranked = (
        build_newest_first_timeline(orders, ["user_id"], "created_at", "order_id")
        .scan(rank=row_number(), total=row_count())
        .scan(["status"], status_rank=row_number(), status_total=row_count())
    )
    return with_station_and_pile_details(ranked.rows, stations, piles).select(
        "order_id",
        "user_id",
        (integer_divide(F.col("rank") - 1, page_size) + 1).alias("page"),
        ((F.col("rank") - 1) % page_size + 1).cast("int").alias("position"),
        "total",
        (integer_divide(F.col("status_rank") - 1, page_size) + 1).alias("status_page"),
        "status_total",
        "order_no",
        "status",
        "station_name",
        "pile_no",
        "power_kw",
        total_price().alias("total_price_fen_per_kwh"),
        "amount_fen",
    )


def compute_active_order_progress(
    orders: DataFrame, piles: DataFrame, users: DataFrame, now: datetime
) -> DataFrame:
    """Return the latest active order for each known user. Orders that are charging are billed up to ``now``."""
    metric_cols = ("charge_minutes", "energy_kwh", "amount_fen")
    tariff_cols = ("price_fen_per_kwh", "service_fee_fen_per_kwh", "discount_rate")
    order = F.struct(
        "created_at",
        "order_id",
        "status",
        "pile_id",
        "start_at",
        "end_at",
        *tariff_cols,
        *metric_cols
    )
    latest = (
        active(orders)
        .groupBy("user_id")
        .agg(F.max(order).alias("order"), F.count("*").alias("active_orders"))
    )
    is_charging = F.col("status") == "CHARGING"
    seconds = seconds_between(
        "start_at",
        F.when(is_charging, timestamp_literal(now)).otherwise(F.col("end_at")),
    )
    current_metrics = [
        F.when(is_charging & F.col("start_at").isNotNull(), metric)
        .otherwise(F.col(name))
        .alias(name)
        for name, metric in charge_metrics(
            "charge_seconds", null_as_zero("power_kw")
        ).items()
    ]
    return (
        latest.select("user_id", "active_orders", "order.*")
        .join(users.select("user_id", "balance_fen"), "user_id")
        .join(piles.select("pile_id", "power_kw"), "pile_id", "left")
        .withColumn("charge_seconds", seconds)
        .select(
            "user_id",
            "order_id",
            "status",
            "active_orders",
            "charge_seconds",
            *current_metrics,
            "balance_fen"
        )
    )


def match_phone_keywords(users: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return one row per user for each ``keyword`` that their phone number contains.

    A phone number has few substrings, so they are exploded and equi-joined instead of testing every
    keyword against every number. Only substrings with the same length as some keyword are generated.
    """
    keyword_lengths = keywords.agg(F.collect_set(F.length("keyword"))).scalar()
    last_start = F.when(F.col("_length") == 0, 1).otherwise(
        F.length("phone") - F.col("_length") + 1
    )
    substrings = (
        repartition_small_scan(users, "user_id")
        .withColumn("_lengths", keyword_lengths)
        .withColumn("_length", F.explode("_lengths"))
        .where(last_start >= 1)
        .withColumn("_start", F.explode(F.sequence(F.lit(1), last_start)))
        .withColumn("keyword", F.substr("phone", "_start", "_length"))
        .where(F.position("keyword", "phone") == F.col("_start"))
        .drop("_lengths", "_length", "_start")
    )
    return join_skewed_summary(
        substrings, keywords.select("keyword").distinct(), "keyword", "left_semi"
    )


def search_users(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Return the counts, total balance and id range of the accounts matching each user search."""
    requests = filter_by_type(messages, "ADMIN_USER_LIST").select(
        "message_id", "payload"
    )
    searches = with_fields(
        requests, keyword=trim_whitespace(_text_filter("phoneKeyword"))
    ).dropna()
    totals = {
        "matches": F.count("*"),
        "frozen_matches": F.count_if(F.col("status") == "FROZEN"),
        "balance_fen": F.sum("balance_fen"),
    }
    metrics = {
        **totals,
        "first_user_id": F.min("user_id"),
        "last_user_id": F.max("user_id"),
    }
    matches = match_phone_keywords(users, searches).groupBy("keyword")
    keyword_stats = matches.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    results = join_skewed_summary(searches, keyword_stats, "keyword", "left").fillna(
        0, list(totals)
    )
    return results.select("message_id", "keyword", *metrics)


def search_orders(
    messages: DataFrame,
    orders: DataFrame,
    users: DataFrame,
    stations: DataFrame,
    piles: DataFrame,
) -> DataFrame:
    """Return the requested page of each order search, newest order first.

    A short keyword matches most orders, so searches are joined to counts pre-aggregated by user,
    status and day. Order rows are fetched only for the days needed to reach the requested pages.
    """
    requests = materialize(_parse_page_requests(messages))
    searches = requests.select(*_SEARCH_KEY).distinct()
    matched_users = materialize(
        match_phone_keywords(users.select("user_id", "phone"), searches).join(
            searches, "keyword"
        )
    )
    with_day = orders.withColumn("day", floor_timestamp("created_at", DAY_SECONDS))
    group_keys = ["user_id", "status", "day"]
    counts = materialize(with_day.groupBy(*group_keys).count())
    matches = counts.join(matched_users, "user_id").where(
        (F.col("wanted") == "") | (F.col("wanted") == F.col("status"))
    )
    detail_cols = ("order_id", "phone", "status", "amount_fen", "station_id", "pile_id")
    candidates = with_day.join(
        matches.join(
            materialize(_select_days_to_sort(matches, requests)), [*_SEARCH_KEY, "day"]
        ),
        group_keys,
    )
    candidates = materialize(
        candidates.select(*_SEARCH_KEY, "total", "created_at", *detail_cols)
    )
    positions = requests.select(
        "message_id",
        *_SEARCH_KEY,
        F.explode(F.sequence("first", "last")).alias("position")
    )
    page_rows = positions.join(
        rank_newest_first(candidates, _SEARCH_KEY, "created_at", "order_id"),
        [*_SEARCH_KEY, "position"],
    )
    return with_station_and_pile_details(page_rows, stations, piles).select(
        "message_id",
        "position",
        "total",
        "order_id",
        F.col("phone").alias("user_phone"),
        "status",
        "amount_fen",
        "station_name",
        "pile_no",
    )


def _text_filter(field: str) -> Column:
    """Extract a string field from the payload: empty if the field is absent, null if the payload is malformed."""
    return F.when(
        F.col("body").isNotNull(), BODY[field].if_absent("", BODY[field].string())
    )


def _parse_page_requests(messages: DataFrame) -> DataFrame:
    page, page_size = BODY["page"], BODY["pageSize"]
    requests = with_fields(
        filter_by_type(messages, "ADMIN_ORDER_LIST").select("message_id", "payload"),
        keyword=trim_whitespace(_text_filter("phoneKeyword")),
        wanted=_text_filter("status"),
        page=page.if_absent(1, page.whole_number(1, _MAX_PAGE)),
        size=page_size.if_absent(
            DEFAULT_PAGE_SIZE, page_size.whole_number(1, MAX_PAGE_SIZE)
        ),
    )
    last = F.col("page") * F.col("size")
    valid = requests.dropna().where(F.col("wanted").isin("", *ORDER_STATUSES))
    return valid.select(
        "message_id",
        *_SEARCH_KEY,
        (last - F.col("size") + 1).alias("first"),
        last.alias("last")
    )


def _select_days_to_sort(matches: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each search's ``total`` and the most recent days needed to reach its last non-empty requested page."""
    window = Window.partitionBy(*_SEARCH_KEY).orderBy(F.desc("day"))
    count_cols = {
        "newer": F.sum("count").over(window) - F.col("count"),
        "total": F.sum("count").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }
    days = (
        matches.groupBy(*_SEARCH_KEY, "day")
        .agg(F.sum("count").alias("count"))
        .withColumns(count_cols)
    )
    limits = (
        join_skewed_summary(requests, days.where(F.col("newer") == 0), _SEARCH_KEY)
        .where(F.col("first") <= F.col("total"))
        .groupBy(*_SEARCH_KEY)
        .agg(F.max("last").alias("depth"))
    )
    return (
        days.join(limits, _SEARCH_KEY)
        .where(F.col("newer") < F.col("depth"))
        .select(*_SEARCH_KEY, "day", "total")
    )
