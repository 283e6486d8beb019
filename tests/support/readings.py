"""Plain Python reference implementations of the jobs that process nested payloads and time series."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import accumulate

import numpy as np

from stationlake.plans.features_sql import VALIDATE_LOAD_HISTORY_SQL
from tests.support.replays import (
    is_number,
    is_whole_number,
    get_log_messages,
    select_columns,
    text_of,
)
from tests.support.tables import Tables

_LEVELS = ("LOW", "MEDIUM", "HIGH")


def _try_parse(value, pattern: str, parser):
    try:
        return (
            parser(value)
            if isinstance(value, str) and re.fullmatch(pattern, value, re.ASCII)
            else None
        )
    except ValueError:
        return None


def _parse_timestamp(value) -> datetime | None:
    return _try_parse(
        value,
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)",
        datetime.fromisoformat,
    )


def _coerce_number(value) -> float | None:
    return (
        value
        if is_number(value)
        else _try_parse(text_of(value), r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", float)
    )


def _get_typed_field(value, name: str, kind: type):
    field_value = value.get(name) if isinstance(value, dict) else None
    return field_value if isinstance(field_value, kind) else None


_ITEM_RULES = {
    "stationId": lambda value: is_whole_number(value, 1),
    "predictionTime": _parse_timestamp,
    "horizon": lambda value: value in ("1h", "6h", "24h"),
    "predictedLoad": lambda value: is_number(value, 0, 1),
    "predictedAvailableCount": lambda value: is_whole_number(value, 0),
    "peakLevel": lambda value: value in ("LOW", "MEDIUM", "HIGH"),
    "modelName": text_of,
    "generatedAt": _parse_timestamp,
    "mae": lambda value: is_number(value, 0),
    "rmse": lambda value: is_number(value, 0),
}


def bad_fields(item) -> list[str]:
    if not isinstance(item, dict):
        return ["item"]
    return [
        name
        for name, is_valid in _ITEM_RULES.items()
        if not is_valid(({"mae": 0, "rmse": 0} | item).get(name))
    ]


def _has_valid_header(document) -> bool:
    batch_id = text_of(_get_typed_field(document, "batchId", str))
    return bool(
        _get_typed_field(document, "schemaVersion", str) == "1.0"
        and batch_id
        and _get_typed_field(document, "predictions", list)
    )


def index_valid_predictions(document) -> dict | None:
    """Index predictions by (station, time, horizon); return None if the document is invalid or has duplicate keys."""
    if not _has_valid_header(document) or any(map(bad_fields, document["predictions"])):
        return None
    items = document["predictions"]
    by_key = {
        (
            item["stationId"],
            _parse_timestamp(item["predictionTime"]),
            item["horizon"],
        ): item
        for item in items
    }
    return by_key if len(by_key) == len(items) else None


def check_prediction_items(tables: Tables):
    for row in get_log_messages(tables, "PREDICTION_IMPORT"):
        document = row["body"].get("document")
        seen_keys = set()
        for item_no, item in enumerate(
            _get_typed_field(document, "predictions", list) or []
        ):
            invalid = bad_fields(item)
            valid = (
                {}
                if invalid == ["item"]
                else {
                    name: value for name, value in item.items() if name not in invalid
                }
            )
            key = (
                int(valid.get("stationId", 0)) or None,
                _parse_timestamp(valid.get("predictionTime")),
                valid.get("horizon"),
            )
            yield select_columns(
                row,
                "message_id",
                item_no=item_no,
                header_valid=_has_valid_header(document),
                **dict(
                    zip(("station_id", "prediction_time", "horizon"), key, strict=True)
                ),
                predicted_load=valid.get("predictedLoad"),
                bad_fields=",".join(invalid),
                repeated_key=None not in key and key in seen_keys,
            )
            seen_keys.add(key)


def import_prediction_batches(tables: Tables):
    imported_batch_ids = {row["batch_id"] for row in tables.rows("prediction")}
    stations = tables.by_id("charging_station")
    pile_counts = Counter(row["station_id"] for row in tables.rows("charging_pile"))
    for row in get_log_messages(tables, "PREDICTION_IMPORT"):
        document = row["body"].get("document")
        batch_id, items = (
            _get_typed_field(document, "batchId", str),
            (index_valid_predictions(document) or {}).values(),
        )
        skip_reasons = {
            "invalid_document": not items,
            "already_imported": batch_id in imported_batch_ids,
            "unknown_station": any(item["stationId"] not in stations for item in items),
            "over_capacity": any(
                item["predictedAvailableCount"] > pile_counts[item["stationId"]]
                for item in items
            ),
        }
        status = next(
            (reason for reason, applies in skip_reasons.items() if applies), "imported"
        )
        if status == "imported":
            imported_batch_ids.add(batch_id)
        result = {
            "inserted": len(items) if status == "imported" else 0,
            "duplicate": status == "already_imported",
        }
        yield select_columns(
            row, "message_id", batch_id=batch_id, status=status, **result
        )


def prediction_batch_conflicts(tables: Tables):
    originals = {}
    fields = "predictedLoad predictedAvailableCount peakLevel modelName"
    for row in get_log_messages(tables, "PREDICTION_IMPORT"):
        if items := index_valid_predictions(row["body"].get("document")):
            batch_id = row["body"]["document"]["batchId"]
            original_id, original = originals.setdefault(
                batch_id, (row["message_id"], items)
            )
            counts = {
                "added": len(items.keys() - original.keys()),
                "removed": len(original.keys() - items.keys()),
                "changed": sum(
                    select_columns(items[key], fields)
                    != select_columns(original[key], fields)
                    for key in items
                    if key in original
                ),
            }
            if original_id != row["message_id"]:
                result = {
                    "batch_id": batch_id,
                    "original_message_id": original_id,
                    "conflict": any(counts.values()),
                }
                yield select_columns(row, "message_id", **result, **counts)


def _iter_dashboard_updates(tables: Tables, topic: str):
    for row in get_log_messages(tables, "DASHBOARD_UPDATE"):
        if row["body"].get("topic") == topic and isinstance(
            row["body"].get("data"), dict
        ):
            yield row["message_id"], row["body"]["data"]


def _enumerate_objects(items: list | None):
    return [
        (index, item)
        for index, item in enumerate(items or [])
        if isinstance(item, dict)
    ]


def clean_dashboard_predictions(tables: Tables):
    for message_id, data in _iter_dashboard_updates(tables, "prediction"):
        legacy = _get_typed_field(data, "items", list) is None
        for item_no, item in _enumerate_objects(
            _get_typed_field(data, "predictions" if legacy else "items", list)
        ):
            load, available_count, station_id = (
                _coerce_number(item.get(name))
                for name in ("predictedLoad", "predictedAvailableCount", "stationId")
            )
            if is_number(load, 0, 1):
                yield {
                    "message_id": message_id,
                    "item_no": item_no,
                    "legacy": legacy,
                    "station_id": (
                        int(station_id) if is_whole_number(station_id) else None
                    ),
                    "horizon": _get_typed_field(item, "horizon", str),
                    "predicted_load": load,
                    "predicted_available_count": (
                        int(available_count)
                        if is_whole_number(available_count, 0)
                        else None
                    ),
                    "peak_level": (
                        item["peakLevel"]
                        if item.get("peakLevel") in _LEVELS
                        else "UNKNOWN"
                    ),
                }


def clean_dashboard_revenue(tables: Tables):
    for message_id, data in _iter_dashboard_updates(tables, "revenueTrend"):
        legacy = _get_typed_field(data, "ranges", dict) is None
        for name, legacy_key in (("7d", "days7"), ("30d", "days30")):
            range_data = _get_typed_field(data.get("ranges"), name, dict) or {}
            range_items = (
                _get_typed_field(range_data, "items", list)
                if range_data.get("range") == name
                else None
            )
            for item_no, item in _enumerate_objects(
                _get_typed_field(data, legacy_key, list) if legacy else range_items
            ):
                revenue_date = _try_parse(
                    item.get("date"), r"\d{4}-\d\d-\d\d", date.fromisoformat
                )
                energy = _coerce_number(item.get("energyKwh"))
                revenue_fen = _coerce_number(item.get("revenueFen"))
                if None not in (revenue_date, energy, revenue_fen):
                    fields = {
                        "revenue_date": revenue_date,
                        "energy_kwh": energy,
                        "revenue_yuan": revenue_fen / 100,
                    }
                    yield {
                        "message_id": message_id,
                        "range_name": name,
                        "item_no": item_no,
                        "legacy": legacy,
                        **fields,
                    }


def decode_route_points(tables: Tables):
    for row in get_log_messages(tables, "MAP_ROUTE_PLAN"):
        route = row["route"] or {"polyline": None}
        polyline = route["polyline"]
        if (
            None in route.values()
            or None in polyline
            or len(polyline) % 2
            or not 2 <= len(polyline) <= 8192
        ):
            continue
        axes = [
            [
                polyline[i] + offset / 1e6
                for offset in accumulate(polyline[i + 2 :: 2], initial=0)
            ]
            for i in (0, 1)
        ]
        if max(map(abs, axes[0])) <= 90 and max(map(abs, axes[1])) <= 180:
            distance_m = int(route["distance"] + math.copysign(0.5, route["distance"]))
            for point_no, (latitude, longitude) in enumerate(zip(*axes, strict=True)):
                point = {
                    "point_no": point_no,
                    "latitude": latitude,
                    "longitude": longitude,
                }
                yield select_columns(
                    row,
                    "message_id",
                    **point,
                    points=len(polyline) // 2,
                    distance_meters=distance_m,
                )


def feature_leak_check(tables: Tables):
    def get_features(loads, t):
        windows = (loads[t - 23 : t + 1], loads[t - 167 : t + 1])
        return np.array(
            [
                *loads[[t, t - 24, t - 168]],
                *map(np.mean, windows),
                *(w.std(ddof=1) for w in windows),
            ]
        )

    loads_by_station = defaultdict(list)
    for row in sorted(tables.rows("load_history"), key=lambda row: row["hour_start"]):
        loads_by_station[row["station_id"]].append(row["station_load"])
    eligible_stations = tables.query(
        f"SELECT * FROM ({VALIDATE_LOAD_HISTORY_SQL}) WHERE sound AND row_count >= 222"
    )
    for station in eligible_stations.to_pylist():
        loads = np.array(loads_by_station[station["station_id"]])
        perturbed, cutoff = np.concatenate([loads[:-36], np.ones(36)]), len(loads) - 37
        changed = {
            t: abs(get_features(loads, t) - get_features(perturbed, t)).max() > 1e-7
            for t in range(168, len(loads) - 24)
        }
        pre_cutoff = [t for t in changed if t <= cutoff]
        yield {
            "station_id": station["station_id"],
            "cut_time": station["last_hour"] - timedelta(hours=36),
            "origins_before": len(pre_cutoff),
            "features_changed_before": sum(changed[t] for t in pre_cutoff),
            "targets_changed_before": sum(
                abs((loads - perturbed)[t + 1 : t + 25].mean()) > 1e-7
                for t in pre_cutoff
            ),
            "features_changed_after": sum(changed[t] for t in changed if t > cutoff),
        }
