"""Device gateway protocol parsing and pile state derived from its frames. Parsing also supports streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.domain import (
    BUSY_PILE_STATUSES,
    FRAME_SORT_COLUMNS,
    MESSAGE_SORT_COLUMNS,
)
from stationlake.functions.columns import (
    all_not_null,
    any_of,
    with_columns_evaluated_once,
    case_when,
    null_as_false,
    join_skewed_summary,
    map_lookup,
    repartition_small_scan,
    union_all,
)
from stationlake.functions.json_values import Json, parse_object
from stationlake.functions.times import floor_timestamp, add_seconds
from stationlake.operators.messages import filter_by_type
from stationlake.operators.timeline import MAX, Timeline, lag_value, running
from stationlake.sources.scratch import materialize

# Device protocol constants: version, frame types, readings and limits.
PROTOCOL_VERSION = "1.0"
HELLO = "DEVICE_HELLO"
HEARTBEAT = "DEVICE_HEARTBEAT"
TELEMETRY = "DEVICE_TELEMETRY"
STATUS = "DEVICE_STATUS"
COMMAND = "DEVICE_COMMAND"
ACK = "DEVICE_ACK"
FRAME_TYPES = (HELLO, HEARTBEAT, TELEMETRY, STATUS, COMMAND, ACK)
HEARTBEAT_FRAME_TYPES = (HELLO, HEARTBEAT)
READING_COLUMNS = {
    "powerKw": "power_kw",
    "voltageV": "voltage_v",
    "currentA": "current_a",
    "temperatureC": "temperature_c",
    "sessionEnergyKwh": "session_energy_kwh",
}
MAX_READING = 100_000
MAX_FRAME_BYTES = 2 * 1024 * 1024
# A pile is offline once more than 6 whole seconds have passed since its last heartbeat.
HEARTBEAT_TIMEOUT_SECONDS = 7
# A handshake is scoped to one connection and pile.
CONNECTION_KEY = ("connection_id", "pile_id")

# Valid next statuses for a pile. The same status, FAULT and OFFLINE are always allowed.
ALLOWED_STATUS_TRANSITIONS = {
    "AVAILABLE": ("RESERVED", "RESTARTING"),
    "RESERVED": ("CHARGING", "AVAILABLE"),
    "CHARGING": ("AVAILABLE",),
    "FAULT": ("RESTARTING",),
    "OFFLINE": ("AVAILABLE", "RESTARTING"),
    "RESTARTING": ("AVAILABLE",),
}

# Non-telemetry fields as (frame types, JSON key, column name, parser).
_FRAME_FIELDS = (
    ((HELLO,), "pileNo", "pile_no", Json.string),
    ((HELLO,), "protocolVersion", "protocol_version", Json.string),
    ((STATUS,), "status", "status", Json.string),
    ((STATUS,), "faultCode", "fault_code", Json.string),
    ((STATUS,), "faultMessage", "fault_message", Json.string),
    ((COMMAND, ACK), "commandId", "command_id", Json.string),
    ((COMMAND, ACK), "command", "command", Json.string),
    ((ACK,), "success", "success", Json.is_true),
)
_FAULT_FIELDS = ("fault_code", "fault_message")

# Valid telemetry in the format devices emit: no whitespace, fixed key order, plain decimal readings below the limit.
_CANONICAL_TELEMETRY_PATTERN = (
    rf'\A\{{"type":"{TELEMETRY}","pileId":[0-9]++'
    + "".join(
        rf',"{json_key}":(?:0|[1-9][0-9]{{0,4}}+)(?:\.[0-9]{{1,20}}+)?+'
        for json_key in READING_COLUMNS
    )
    + r',"timestamp":"[0-9TZ:.+-]*+"\}\z'
)


def frame_sort_key() -> Column:
    """Return a sortable struct representing a frame's position in the log."""
    return F.struct(*FRAME_SORT_COLUMNS)


def is_frame_type(*frame_types: str) -> Column:
    """Return whether a parsed frame has one of the given types."""
    return F.col("frame_type").isin(*frame_types)


def has_readings() -> Column:
    """Return whether a parsed frame is telemetry with all five readings. One invalid reading invalidates the frame."""
    return all_not_null(*READING_COLUMNS.values())


def parse_valid_frames(frames: DataFrame, *frame_types: str) -> DataFrame:
    """Return the parseable frames of the given types, with their ``frame_type`` and typed fields."""
    parsed = _parse_frames(
        repartition_small_scan(frames.where(_may_have_type(*frame_types)), "frame_id"),
        frame_types,
    )
    return parsed.where(is_frame_type(*frame_types)).drop("line", "names_own_pile")


def get_first_handshakes(frames: DataFrame, piles: DataFrame) -> DataFrame:
    """Return the log position of the first accepted handshake per ``CONNECTION_KEY`` as ``greeted``."""
    parsed = _join_stored_pile_no(
        _parse_frames(frames.where(_may_have_type(HELLO)), (HELLO,)), piles
    )
    accepted = parsed.where(
        is_frame_type(HELLO) & F.col("names_own_pile") & _is_valid_handshake()
    )
    return accepted.groupBy(*CONNECTION_KEY).agg(
        F.min(frame_sort_key()).alias("greeted")
    )


def validate_frames(
    frames: DataFrame, piles: DataFrame, handshakes: DataFrame
) -> DataFrame:
    """Parse frames and add their ``verdict``, given the :func:`get_first_handshakes` result for all frames so far."""
    verdict = case_when(
        (_line_bytes() == 0, "empty"),
        (_line_bytes() > MAX_FRAME_BYTES, "oversized"),
        (F.col("names_own_pile").isNull(), "malformed"),
        (~F.col("names_own_pile"), "wrong_pile"),
        (is_frame_type(HELLO) & ~_is_valid_handshake(), "bad_hello"),
        (~null_as_false(F.col("greeted") <= frame_sort_key()), "no_hello"),
        (~null_as_false(is_frame_type(*FRAME_TYPES)), "unknown_type"),
        (is_frame_type(TELEMETRY) & ~has_readings(), "bad_telemetry"),
        otherwise="accepted",
    )
    return (
        _join_stored_pile_no(_parse_frames(frames, FRAME_TYPES), piles)
        .join(handshakes, list(CONNECTION_KEY), "left")
        .withColumn("verdict", verdict)
        .drop("stored_pile_no", "names_own_pile", "greeted")
    )


def latest_signals(frames: DataFrame) -> DataFrame:
    """Return the latest heartbeat, readings, fault and successful restart for each pile.

    All four are max aggregates, so duplicate and late-arriving frames need no special handling.
    """

    def latest_matching(condition: Column, *fields: str) -> Column:
        return F.max(F.when(condition, F.struct(frame_sort_key().alias("at"), *fields)))

    return (
        parse_valid_frames(frames, *HEARTBEAT_FRAME_TYPES, TELEMETRY, STATUS, ACK)
        .groupBy("pile_id")
        .agg(
            F.max(
                F.when(is_frame_type(*HEARTBEAT_FRAME_TYPES), F.col("logged_at"))
            ).alias("last_heartbeat_at"),
            latest_matching(has_readings(), "power_kw", "temperature_c").alias(
                "readings"
            ),
            latest_matching(F.col("status") == "FAULT", *_FAULT_FIELDS).alias("fault"),
            latest_matching((F.col("command") == "RESTART") & F.col("success")).alias(
                "restart"
            ),
        )
    )


def compute_live_state(piles: DataFrame, signals: DataFrame, now: Column) -> DataFrame:
    """Compute each pile's state at ``now`` from :func:`latest_signals`. A later restart clears a fault."""
    has_active_fault = F.col("fault").isNotNull() & ~null_as_false(
        F.col("restart.at") > F.col("fault.at")
    )
    return piles.join(signals, "pile_id", "left").select(
        "pile_id",
        "station_id",
        "status",
        "last_heartbeat_at",
        null_as_false(
            now < add_seconds("last_heartbeat_at", HEARTBEAT_TIMEOUT_SECONDS)
        ).alias("device_online"),
        F.col("readings.power_kw").alias("measured_power_kw"),
        "readings.temperature_c",
        *(
            F.when(has_active_fault, F.coalesce(f"fault.{name}", F.lit(""))).alias(name)
            for name in _FAULT_FIELDS
        ),
    )


def find_invalid_transitions(frames: DataFrame) -> DataFrame:
    """Return status reports that are not a valid transition from the pile's previous report."""
    reports = materialize(
        parse_valid_frames(frames, STATUS)
        .select("pile_id", *FRAME_SORT_COLUMNS, "status")
        .dropna()
        .distinct()
    )
    timeline = Timeline.of(reports, ["pile_id"], FRAME_SORT_COLUMNS).scan(
        before=lag_value(F.struct("frame_id", "status"))
    )
    before = F.col("before.status")
    after = F.col("status")
    is_allowed = any_of(
        (before == status) & after.isin(*allowed)
        for status, allowed in ALLOWED_STATUS_TRANSITIONS.items()
    )
    return timeline.rows.where(
        (before != after) & ~after.isin("FAULT", "OFFLINE") & ~is_allowed
    ).select(
        "frame_id",
        "pile_id",
        "logged_at",
        F.col("before.frame_id").alias("previous_frame_id"),
        before.alias("before_status"),
        after.alias("after_status"),
    )


def get_restart_requests(messages: DataFrame, piles: DataFrame) -> DataFrame:
    """Return restart requests with the pile's stored status as ``before_status`` (null for unknown piles)."""
    requests = filter_by_type(messages, "ADMIN_PILE_RESTART").select(
        *MESSAGE_SORT_COLUMNS, "admin_id", "pile_id"
    )
    return requests.join(
        piles.select("pile_id", F.col("status").alias("before_status")),
        "pile_id",
        "left",
    )


def with_last_heartbeat(requests: DataFrame, frames: DataFrame) -> DataFrame:
    """Add ``last_beat_at``, the pile's latest heartbeat at or before each request (an as-of join).

    In a minute with no requests for a pile, only the last heartbeat can match, so the rest are dropped before sorting.
    """
    request_counts = requests.groupBy(
        "pile_id", floor_timestamp("received_at", 60).alias("minute")
    ).count()
    all_heartbeats = parse_valid_frames(frames, *HEARTBEAT_FRAME_TYPES).withColumn(
        "minute", floor_timestamp("logged_at", 60)
    )
    heartbeats = (
        join_skewed_summary(
            all_heartbeats, request_counts, ["pile_id", "minute"], "left"
        )
        .groupBy("pile_id", "minute", F.when(F.col("count") > 0, F.col("logged_at")))
        .agg(F.max("logged_at").alias("logged_at"))
        .select("pile_id", "logged_at", F.col("logged_at").alias("received_at"))
    )
    # Heartbeats have a null message id, so they sort before messages with the same timestamp.
    timeline = Timeline.of(
        materialize(union_all(requests, heartbeats)), ["pile_id"], MESSAGE_SORT_COLUMNS
    )
    events = timeline.scan(last_beat_at=running(MAX, "logged_at")).rows
    return events.where(F.col("message_id").isNotNull()).drop("logged_at")


def evaluate_restart_requests(
    messages: DataFrame, piles: DataFrame, frames: DataFrame
) -> DataFrame:
    """Determine each restart request's outcome from the stored pile status and device reachability at request time."""
    before = F.col("before_status")
    outcome = case_when(
        (before.isNull(), "unknown_pile"),
        (before.isin(*BUSY_PILE_STATUSES), "busy"),
        (F.col("last_beat_at").isNull(), "unmanaged"),
        (
            F.col("received_at")
            >= add_seconds("last_beat_at", HEARTBEAT_TIMEOUT_SECONDS),
            "unreachable",
        ),
        otherwise="sent",
    )
    after = F.coalesce(
        map_lookup("outcome", {"sent": "RESTARTING", "unreachable": "OFFLINE"}), before
    )
    requests = with_last_heartbeat(
        materialize(get_restart_requests(messages, piles)), frames
    )
    return requests.withColumn("outcome", outcome).withColumn("after_status", after)


def _may_have_type(*frame_types: str) -> Column:
    """Return a cheap prefilter on the raw line that keeps all frames of the given types, even if Unicode-escaped."""
    return any_of(F.col("line").contains(text) for text in (*frame_types, "\\u"))


def _join_stored_pile_no(frames: DataFrame, piles: DataFrame) -> DataFrame:
    return frames.join(
        piles.select("pile_id", F.col("pile_no").alias("stored_pile_no")),
        "pile_id",
        "left",
    )


def _is_valid_handshake() -> Column:
    return null_as_false(
        (F.col("pile_no") == F.col("stored_pile_no"))
        & (F.col("protocol_version") == PROTOCOL_VERSION)
    )


def _parse_frames(frames: DataFrame, frame_types: tuple[str, ...]) -> DataFrame:
    """Add ``frame_type``, ``names_own_pile`` and the fields of the given types; all null for unparseable frames.

    Nearly all frames are heartbeats or telemetry in canonical format, which is several times cheaper
    to pattern-match than to parse. Only the rest are parsed as JSON and validated field by field.
    """
    line = F.col("line")
    body = Json("_body")
    is_canonical = F.col("_usual_type").isNotNull()
    parsed = (
        frames.withColumn(
            "_usual_type", _usual_type(with_telemetry=TELEMETRY in frame_types)
        )
        .withColumn(
            "_text", F.when(~is_canonical & (_line_bytes() <= MAX_FRAME_BYTES), line)
        )
        .withColumn("_body", parse_object("_text"))
    )
    pile_id_matches = null_as_false(body["pileId"].whole_number() == F.col("pile_id"))
    parsed = with_columns_evaluated_once(
        parsed,
        frame_type=F.coalesce("_usual_type", body["type"].string()),
        names_own_pile=case_when(
            (is_canonical, True), (F.col("_body").isNotNull(), pile_id_matches)
        ),
    )
    if TELEMETRY in frame_types:
        readings = {
            name: case_when(
                (
                    is_canonical,
                    F.substring_index(F.get("_values", index), ",", 1).cast("double"),
                ),
                (is_frame_type(TELEMETRY), body[json_key].number(0, MAX_READING)),
            )
            for index, (json_key, name) in enumerate(READING_COLUMNS.items(), start=3)
        }
        values = F.when(
            F.col("_usual_type") == TELEMETRY,
            F.split(line, ":", len(READING_COLUMNS) + 3),
        )
        parsed = with_columns_evaluated_once(
            parsed.withColumn("_values", values), **readings
        )
    fields = {
        name: F.when(~is_canonical & is_frame_type(*types), parser(body[json_key]))
        for types, json_key, name, parser in _FRAME_FIELDS
        if set(types) & set(frame_types)
    }
    return parsed.withColumns(fields).drop("_usual_type", "_text", "_body", "_values")


def _usual_type(with_telemetry: bool) -> Column:
    """Return the frame type if the line is in canonical format and its ``pileId`` matches ``pile_id``, else null."""

    def build_prefix(frame_type: str, delimiter: str) -> Column:
        return F.concat(
            F.lit(f'{{"type":"{frame_type}","pileId":'),
            F.col("pile_id").cast("string"),
            F.lit(delimiter),
        )

    line = F.col("line")
    matched_type = F.when(line == build_prefix(HEARTBEAT, "}"), HEARTBEAT)
    if with_telemetry:
        matched_type = matched_type.when(
            line.startswith(build_prefix(TELEMETRY, ","))
            & line.rlike(_CANONICAL_TELEMETRY_PATTERN),
            TELEMETRY,
        )
    return matched_type


def _line_bytes() -> Column:
    return F.octet_length("line") - F.col("line").endswith("\r").cast("int")
