"""Generate small, schema-valid random tables that cover edge cases.

The data has requests skewed toward a few users, piles and orders, along with timestamp ties, orphaned
foreign keys and malformed text. All of it is synthetic, including the phone numbers and corrupted lines.
"""

import json
import math
import random
from datetime import timedelta

from stationlake.domain import ORDER_STATUSES, PILE_STATUSES
from tests.support.tables import NOON, at

_MISSING = object()
_USERS = 30
_STATIONS = 320
_PILES = 60
_ORDERS = 160
_COUPONS = 24
_MALFORMED_PAYLOADS = (
    None,
    "",
    "[]",
    '"text"',
    '{"cut',
    "7",
    '{"a":1} trailing',
    '{"a":1}{"a":2}',
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Return generated rows for every source table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    orders = generator.orders()
    return {
        "raw_session": generator.sessions(),
        "station_mapping": generator.mapping(),
        "load_history": generator.history(),
        "charging_station": generator.stations(),
        "charging_pile": generator.piles(orders),
        "app_user": generator.users(),
        "charging_order": orders,
        "coupon": generator.coupons(orders),
        "wallet_record": generator.wallet_records(),
        "prediction": generator.predictions(),
        "api_message": generator.messages(orders),
        "device_frame": generator.frames(),
        "pile_status_history": generator.status_history(),
    }


def _drop_missing_fields(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not _MISSING}


class _EdgeCaseGenerator(random.Random):
    def pick(self, *choices):
        return self.choice(choices)

    def mostly(self, default, *alternatives, odds=0.15):
        return self.choice(alternatives) if self.random() < odds else default

    def crowded(self, max_id: int) -> int:
        """Return a random ID skewed toward hot key 1. It may be ``max_id + 1``, simulating an orphaned key."""
        return 1 if self.random() < 0.35 else self.randint(1, max_id + 1)

    def hours_ago(self, max_hours: int):
        return NOON - timedelta(hours=self.randint(0, max_hours))

    def status_history(self):
        return [
            {
                "pile_id": self.crowded(_PILES),
                "after_status": self.pick(
                    "FAULT", "OFFLINE", "AVAILABLE", "RESTARTING", "fault", None
                ),
                "created_at": NOON - timedelta(minutes=25 * self.randint(-2, 40)),
            }
            for _ in range(300)
        ]

    def sessions(self):
        rows = []
        for _ in range(300):
            start = f"2026-03-0{self.randint(7, 9)}T{self.randrange(24):02}:{self.pick('00', '30', '59')}:00"
            utc_offset = self.pick("Z", "+00:00", "-04:00", "+05:30")
            bad_starts = (
                start,
                "2026-02-30T10:00:00Z",
                "2018-12-31T23:59:59Z",
                None,
                f" {start}Z",
                f"{start}Z\n",
            )
            bad_durations = (
                "00:00:00",
                "00:61:00",
                "1:00",
                "-1:00:00",
                "",
                None,
                "01:00:00.5",
            )
            bad_energies = ("-1", "NaN", "inf", "7,25", "1e999", "", None, "1d", "0x10")
            rows.append(
                {
                    "delivery_no": self.randint(1, 3),
                    "start_date": self.mostly(start + utc_offset, *bad_starts),
                    "charging_time_hh_mm_ss": self.mostly(
                        self.pick("01:00:00", "0:30:00", "\xa000:01:00\t", "27:5:3"),
                        *bad_durations,
                    ),
                    "energy_kwh": self.mostly(
                        self.pick("40.000", " .25", "0", "1.25e-5", "3.14159265358979"),
                        *bad_energies,
                    ),
                    "address_1": self.mostly(
                        self.pick("kiln quay", " Kiln\xa0\t Quay ", "évrune st"),
                        "Mobile",
                        "mobile ",
                        None,
                    ),
                    "zip_postal_code": self.mostly("04817", " 04817", None),
                }
            )
        return rows + [
            {**row, "delivery_no": self.randint(1, 4)} for row in self.sample(rows, 80)
        ]

    def mapping(self):
        source_keys = [
            "KILN QUAY|04817",
            "ÉVRUNE ST|04817",
            "KILN QUAY|",
            *(f"UNUSED {n}|1" for n in range(4)),
        ]
        station_ids = [1, 2, 999, 3, 4, 5, 6]
        return [
            {
                "source_key": key,
                "station_id": station_id,
                "source_port_count": 12,
                "label": self.pick("Yard", None),
            }
            for key, station_id in zip(source_keys, station_ids, strict=True)
        ]

    def history(self):
        def make_series(station_id, n_hours):
            return [
                {
                    "station_id": station_id,
                    "batch_no": self.pick("B1", "批次 2/%", ""),
                    "hour_start": NOON
                    - timedelta(
                        hours=n_hours + 200 - hour, minutes=30 * (station_id == 3)
                    ),
                    "station_load": (
                        0.7
                        if hour % 400 > 200
                        else self.pick(0.0, 0.125, 0.4, 1.0, self.random())
                    ),
                }
                for hour in range(n_hours)
            ]

        rows = (
            make_series(1, 2300)
            + make_series(2, 222)
            + make_series(3, 221)
            + make_series(4, 168)
            + make_series(5, 167)
            + make_series(999, 1)
        )
        invalid_overrides = [
            {"station_load": math.nan},
            {"station_load": None},
            {"station_load": 1.5},
            {"energy_kwh": math.nan},
            {"session_starts": -1},
            {"total_pile_count": 5},
            {"total_pile_count": None},
            {"hour_start": NOON - timedelta(hours=225, minutes=1)},
            {"hour_start": NOON - timedelta(hours=224)},
            {"hour_start": NOON},
        ]
        for station_id, override in enumerate(invalid_overrides, 6):
            invalid_series = make_series(station_id, 30)
            invalid_series[5] |= override
            rows += invalid_series
        return rows + [rows[-1]] * 40

    def place(self):
        city_coords = (116 + self.random() / 20, 39 + self.random() / 20)
        global_coords = (self.uniform(-180, 180), self.uniform(-90, 90))
        return self.pick(
            city_coords,
            city_coords,
            city_coords,
            global_coords,
            (0.0, 0.0),
            (0.0, 0.0),
            (179.999, 5.0),
            (-180.0, 5.0),
            (12.0, 90.0),
        )

    def stations(self):
        return [
            {
                **dict(
                    zip(
                        ("longitude", "latitude"),
                        self.mostly(self.place(), (39.0, 116.0), odds=0.03),
                        strict=True,
                    )
                ),
                "station_name": f"Station {i}",
                "district": self.pick(
                    "North",
                    "North",
                    "north",
                    " North",
                    "",
                    None,
                    "Tiny" if i < 9 else None,
                ),
                "service_fee_fen_per_kwh": self.pick(25, 30, 35, -5),
                "status": (
                    "NORMAL" if i < 4 else self.mostly("NORMAL", "DISABLED", "normal")
                ),
            }
            for i in range(_STATIONS)
        ]

    def orders(self):
        rows = []
        for order_id in range(1, _ORDERS + 1):
            created_at = self.pick(self.hours_ago(6), self.hours_ago(1200))
            start = created_at + timedelta(minutes=1)
            end = created_at + timedelta(seconds=self.pick(60, 660.5, 3660, 0))
            status = self.pick(
                *ORDER_STATUSES, "COMPLETED", "PENDING_PAYMENT", "completed"
            )
            is_active = status in ORDER_STATUSES[:3]
            rows.append(
                {
                    "order_id": order_id,
                    "user_id": (
                        self.pick(2, 2, 2, 3, 4, 5, 6, 7, 99)
                        if is_active
                        else self.crowded(_USERS)
                    ),
                    "station_id": self.crowded(_STATIONS),
                    "pile_id": self.crowded(_PILES),
                    "status": status,
                    "start_at": self.mostly(start, None),
                    "end_at": None if status == "CHARGING" else self.mostly(end, None),
                    "charge_minutes": self.pick(10, 10, 60, -1),
                    "energy_kwh": self.pick(10.0, 10.0, 60.0, -2.0),
                    "amount_fen": self.pick(1500, 1501, 1200, 9000, 0, -300, 70000),
                    "coupon_id": self.pick(None, self.randint(1, _COUPONS + 1)),
                    "discount_rate": self.pick(100, 80, 50),
                    "paid_at": self.mostly(
                        end + timedelta(hours=1), None, NOON + timedelta(hours=12)
                    ),
                    "cancelled_at": self.pick(start, None),
                    "created_at": created_at,
                }
            )
        return rows

    def piles(self, orders):
        rows = [
            {
                "station_id": self.mostly(self.crowded(12), 999, odds=0.05),
                "pile_no": self.mostly(f"P{pile_id:03}", f"é{pile_id}", f"p{pile_id}"),
                "power_kw": self.pick(60.0, 60.0, 7.4, 3.5, 0.0),
                "status": self.mostly(
                    "AVAILABLE", *PILE_STATUSES, "OFFLINE", "odd", odds=0.5
                ),
                "current_order_id": self.mostly(
                    None, self.randint(1, _ORDERS + 9), odds=0.3
                ),
            }
            for pile_id in range(1, _PILES + 1)
        ]
        for order in orders:
            if pile_status := {"CREATED": "RESERVED", "CHARGING": "CHARGING"}.get(
                order["status"]
            ):
                rows[(order["pile_id"] - 1) % _PILES] |= {
                    "status": pile_status,
                    "current_order_id": order["order_id"],
                }
        rows[0] |= {
            "station_id": 1,
            "pile_no": "P001",
            "status": "AVAILABLE",
            "power_kw": 60.0,
        }
        return rows

    def users(self):
        return [
            {
                "phone": f"1000{user_id * 1111:07}",
                "balance_fen": {1: 300_000, 2: 20_000}.get(
                    user_id, self.pick(0, -200, 1500, 64800, 500_000)
                ),
                "is_member": self.pick(None, 0, 1, 1, 2),
                "membership_expires_at": self.pick(
                    None, NOON, at(0.5), at(86400), at(86400.5), at(-5), at(1000)
                ),
                "membership_discount_bps": self.pick(None, 8000, 5000, 12000, -1),
                "status": (
                    "NORMAL"
                    if user_id < 3
                    else self.mostly("NORMAL", "FROZEN", "FROZEN", "CLOSED", odds=0.25)
                ),
                "last_login_at": self.pick(None, at(-60)),
            }
            for user_id in range(1, _USERS + 1)
        ]

    def coupons(self, orders):
        rows = [
            {
                "user_id": 1 if coupon_id % 2 else coupon_id,
                "discount_rate": self.pick(80, 50, 0),
                "status": self.mostly("AVAILABLE", "USED", "LOCKED", "EXPIRED"),
                "order_id": self.mostly(None, 7, 999),
                "issued_at": self.hours_ago(2),
            }
            for coupon_id in range(1, _COUPONS + 1)
        ]
        for order in orders:
            if (
                order["status"] in ORDER_STATUSES[:3]
                and 14 < (order["coupon_id"] or 0) <= _COUPONS
            ):
                lock_fields = {
                    "status": "LOCKED",
                    "order_id": order["order_id"],
                    "user_id": order["user_id"],
                }
                rows[order["coupon_id"] - 1] |= lock_fields
        return rows

    def wallet_records(self):
        return [
            {
                "user_id": self.crowded(_USERS),
                "kind": self.pick("RECHARGE", "MEMBERSHIP", "MEMBERSHIP", "ORDER"),
                "amount_fen": self.pick(0, 500, 64800),
                "status": self.mostly("SUCCESS", "FAILED", "success"),
                "product_no": ("VIP-MONTH", "VIP-MONTH", "VIP-YEAR", None)[i % 4],
                "duration_days": self.pick(1, 1, 2, 3, 0, None),
                "created_at": NOON - timedelta(days=self.randrange(60)),
            }
            for i in range(300)
        ]

    def predictions(self):
        return [
            {
                "station_id": self.mostly(self.crowded(14), 999),
                "prediction_time": NOON
                + timedelta(hours=self.pick(-1, 0, 1, 1, -201, -202, -230, -256, -400)),
                "horizon": self.mostly(self.pick("1h", "6h", "24h"), "1H", "all"),
                "predicted_load": self.pick(0.0, 0.3, 0.7, 0.9, 1.2),
                "predicted_available_count": self.pick(None, 0, 1, 3, 3, -1),
                "peak_level": self.pick(None, "LOW", "high"),
            }
            for _ in range(400)
        ]

    def messages(self, orders):
        rows = [*self.order_requests(orders), *self.other_requests()]
        rows += [
            {
                **row,
                "received_at": row["received_at"]
                + timedelta(seconds=self.pick(0, 10, 900)),
            }
            for row in self.sample(rows, 250)
        ]
        self.shuffle(rows)
        return [
            {
                name: self.mostly(value, None, odds=0.01 * name.endswith("r_id"))
                for name, value in row.items()
            }
            for row in rows
        ]

    def order_requests(self, orders):
        order_user_pairs = [
            (order["order_id"], order["user_id"]) for order in orders[:80]
        ]
        order_user_pairs += [
            (self.mostly(_ORDERS + i, _ORDERS + 1, odds=0.06), self.crowded(_USERS))
            for i in range(1, 260)
        ]
        for order_id, user_id in order_user_pairs:
            offset_seconds = self.randrange(0, 3600, 10)
            pile_id = self.crowded(_PILES)
            coupon_id = self.mostly(None, 1, 1, 3, user_id, _COUPONS + 2, odds=0.4)
            steps = self.pick(
                ("CREATE", "START", "STOP", "SETTLE"), ("CREATE", "CANCEL")
            )
            if 1 not in (pile_id, user_id):
                steps = self.mostly(
                    steps,
                    steps[:-1],
                    steps[::-1],
                    (*steps, "START", "CANCEL"),
                    odds=0.3,
                )
            for step in ("CREATE", "CANCEL") if coupon_id == 1 else steps:
                offset_seconds += (
                    self.pick(1, 10, 10, 40)
                    if 1 in (pile_id, user_id)
                    else self.pick(0, 10, 10, 300)
                )
                sender_id = (
                    user_id
                    if user_id == 1 or pile_id == 1
                    else self.mostly(user_id, 9, odds=0.05)
                )
                extra_fields = (
                    {"pile_id": pile_id, "coupon_id": coupon_id}
                    if step == "CREATE"
                    else {}
                )
                yield {
                    "message_type": f"ORDER_{step}",
                    "received_at": at(offset_seconds),
                    "user_id": sender_id,
                    "order_id": order_id,
                    **extra_fields,
                }

    def other_requests(self):
        def make_keyword():
            return self.pick(
                "",
                "1",
                "11",
                " 222 ",
                "%",
                "_",
                "\\",
                "0001111",
                "10000001111",
                "9" * 30,
                7,
                None,
                _MISSING,
            )

        def make_coords():
            longitude, latitude = self.place()
            return {
                "longitude": self.mostly(longitude, "116", 181, None, odds=0.1),
                "latitude": latitude,
            }

        payload_factories = {
            "USER_LOGIN": lambda: {
                "phone": self.mostly(
                    f"1000{self.crowded(40) * 1111:07}",
                    " 10000002222\u3000",
                    "1000",
                    10000001111,
                )
            },
            "USER_RECHARGE": lambda: {
                "amountFen": self.mostly(
                    self.pick(500, 30000.0), 0, 2.5, "5", True, 10**8 + 1, None
                )
            },
            "MEMBERSHIP_PURCHASE": lambda: {
                "productNo": self.mostly(
                    self.pick("VIP-MONTH", " VIP-SEASON "), "vip-month", 1, _MISSING
                )
            },
            "STATION_LIST_NEARBY": lambda: {
                **make_coords(),
                "limit": self.pick(_MISSING, None, 1, 3.0, 50, 50, 51, "5"),
                "district": self.pick(
                    _MISSING, _MISSING, None, " ", " North", "Tiny", "Nowhere", 5
                ),
            },
            "PREDICTION_RECOMMENDATION": lambda: {
                **make_coords(),
                "limit": self.pick(_MISSING, _MISSING, 2, 20, None, 21),
                "horizon": self.pick(_MISSING, _MISSING, " 6H ", "24h", "all", None),
            },
            "ADMIN_USER_LIST": lambda: {"phoneKeyword": make_keyword()},
            "ADMIN_ORDER_LIST": lambda: {
                "phoneKeyword": make_keyword(),
                "status": self.pick(_MISSING, _MISSING, "", "COMPLETED", "completed"),
                "page": self.pick(_MISSING, 1, 2.0, 9, 10**12, 0),
                "pageSize": self.pick(_MISSING, 1, 7, 50, 51),
            },
            "ADMIN_STATION_CREATE": lambda: {
                **make_coords(),
                "name": self.mostly(" New ", "\xa0", 5),
                "address": self.mostly("Road", "", _MISSING),
                "pileCount": self.mostly(self.pick(1, 3, 100), 0, 101, 2.5),
                "priceFenPerKwh": self.pick(_MISSING, _MISSING, 10000, 0, None),
            },
            "PREDICTION_IMPORT": lambda: {
                "document": self.mostly(self.document(), [], _MISSING, odds=0.05)
            },
            "DASHBOARD_UPDATE": self.push,
        }
        empty_payload_types = """USER_COUPON_LIST STATION_DETAIL_GET USER_STATION_FAVORITE_TOGGLE USER_STATION_FAVORITE_TOGGLE
            ADMIN_USER_UNFREEZE ADMIN_COUPON_ISSUE ADMIN_PILE_RESTART MAP_ROUTE_PLAN""".split()
        for message_type in [*payload_factories, *empty_payload_types] * 110 + [
            "ADMIN_USER_FREEZE"
        ] * 20:
            payload = json.dumps(
                _drop_missing_fields(payload_factories.get(message_type, dict)()),
                indent=self.pick(None, 1),
            )
            station_id = (
                self.randint(_STATIONS - 5, _STATIONS + 20)
                if message_type == "ADMIN_STATION_CREATE"
                else self.crowded(30)
            )
            yield {
                "message_type": message_type,
                "request_id": f"r{self.randrange(25)}",
                "received_at": at(
                    self.randrange(
                        0, 3600 if message_type != "ADMIN_PILE_RESTART" else 300, 5
                    )
                ),
                "user_id": (
                    self.crowded(_USERS)
                    if message_type != "ADMIN_USER_FREEZE"
                    else self.randint(2, _USERS)
                ),
                "admin_id": self.pick(1, None),
                "station_id": self.mostly(station_id, None, 999, odds=0.06),
                "pile_id": self.mostly(self.crowded(_PILES), None, odds=0.03),
                "coupon_id": self.mostly(
                    self.randint(_COUPONS - 3, _COUPONS + 60), None
                ),
                "payload": self.mostly(payload, *_MALFORMED_PAYLOADS, odds=0.08),
                "route": self.route() if message_type == "MAP_ROUTE_PLAN" else None,
            }

    def route(self):
        polyline = [
            39.9,
            179.99,
            *(
                float(self.pick(0, 150, -200, 4000))
                for _ in range(2 * self.randrange(6))
            ),
        ]
        edge_case_polylines = (
            None,
            [],
            polyline[:-1],
            [*polyline, None, 1.0],
            [1.0] * 8192,
            [1.0] * 8194,
            [91.0, 0.0],
        )
        response = {
            "distance": self.pick(10.5, 11.5, -0.5, 7.4, None),
            "duration": 3.0,
            "polyline": self.mostly(polyline, *edge_case_polylines),
        }
        return self.mostly(response, None, {**response, "duration": None})

    def document(self):
        def make_prediction(station_id, hour):
            field_choices = {
                "stationId": (station_id, 0, 1.5, "1", True, 999, float(station_id)),
                "predictionTime": (
                    self.pick(
                        f"2026-03-20T1{hour}:00:00Z", f"2026-03-20T2{hour}:00:00+10:00"
                    ),
                    "2026-03-20T12:00:00",
                ),
                "horizon": ("1h", "1H", 1),
                "predictedLoad": (self.pick(0.5, 0.5, 1), 1.1, "0.5", None),
                "predictedAvailableCount": (self.pick(0, 0.0), -1, 0.5, 500, 1e30),
                "peakLevel": ("LOW", "low"),
                "modelName": ("m", " ", 5),
                "generatedAt": ("2026-03-20T20:00:00+08:00", "2026-02-30T20:00:00Z"),
                "mae": (self.pick(0.1, _MISSING), None, -1),
                "rmse": (_MISSING, "0.1"),
            }
            return _drop_missing_fields(
                {
                    name: self.mostly(*values, _MISSING, odds=0.015)
                    for name, values in field_choices.items()
                }
            )

        keys = self.sample(
            [(station_id, hour) for station_id in (1, 2) for hour in (0, 1)],
            self.randint(1, 4),
        )
        predictions = [
            self.mostly(make_prediction(*key), None, [], odds=0.02)
            for key in keys + self.mostly([], keys[:1], odds=0.08)
        ]
        return {
            "schemaVersion": self.mostly("1.0", 1.0, odds=0.05),
            "batchId": self.mostly(f"b{self.crowded(25)}", " b1", " ", 7, "stored"),
            "predictions": self.mostly(predictions, [], {}, odds=0.05),
        }

    def push(self):
        def fuzz_number(value):
            return self.mostly(
                value,
                str(value),
                "",
                None,
                True,
                "NaN",
                [1],
                2.5,
                -1,
                _MISSING,
                odds=0.3,
            )

        def make_rows(row_factory):
            return self.mostly(
                [
                    self.mostly(_drop_missing_fields(row_factory()), None, 5)
                    for _ in range(4)
                ],
                {},
                _MISSING,
                odds=0.3,
            )

        def make_prediction():
            return {
                "stationId": fuzz_number(3),
                "horizon": self.pick("1h", 6),
                "predictedLoad": fuzz_number(0.5),
                "predictedAvailableCount": fuzz_number(2.0),
                "peakLevel": self.pick("HIGH", "BAD", None),
            }

        def make_daily_totals():
            date = self.mostly(
                "2026-03-08", "2026-02-30", "2026-3-8", "2026-03-08T00:00:00", 20260308
            )
            return {
                "date": date,
                "energyKwh": fuzz_number(0),
                "revenueFen": fuzz_number(93600),
            }

        ranges = {
            name: _drop_missing_fields(
                {
                    "range": self.mostly(name, "1d"),
                    "items": make_rows(make_daily_totals),
                }
            )
            for name in ("7d", "30d")
        }
        data = {
            "items": make_rows(make_prediction),
            "predictions": make_rows(make_prediction),
            "days7": make_rows(make_daily_totals),
            "days30": make_rows(make_daily_totals),
        }
        return {
            "topic": self.pick(
                "prediction",
                "prediction",
                "revenueTrend",
                "revenueTrend",
                "summary",
                "Summary",
                None,
            ),
            "data": self.mostly(
                _drop_missing_fields(
                    {**data, "ranges": self.pick(ranges, [], _MISSING)}
                ),
                None,
                [],
                _MISSING,
            ),
        }

    def frames(self):
        rows = []
        for connection_id in range(1, 70):
            pile_id = self.crowded(_PILES)
            offset_seconds = self.pick(0, 0, 100, 1000, 3540)
            for i in range(self.randint(1, 40)):
                offset_seconds += self.pick(0, 1, 2, 2, 2, 2, 5, 6.999, 7)
                line = self.line(pile_id, "HELLO" if i == self.mostly(0, 2) else None)
                rows.append(
                    {
                        "pile_id": pile_id,
                        "connection_id": connection_id,
                        "logged_at": at(offset_seconds),
                        "line": line,
                    }
                )
        rows.append(
            {
                **rows[0],
                "line": json.dumps(
                    {"type": "DEVICE_HEARTBEAT", "pad": "é" * 2**20}, ensure_ascii=False
                ),
            }
        )
        self.shuffle(rows)
        rows = [{**row, "frame_id": frame_id} for frame_id, row in enumerate(rows, 1)]
        return rows + self.sample(rows, 150) + [rows[0]] * 30

    def line(self, pile_id: int, frame_type: str | None) -> str:
        def make_command_fields():
            return {
                "commandId": self.mostly("c1", "c2", 7),
                "command": self.mostly("RESTART", "STOP_CHARGING"),
            }

        telemetry_fields = (
            "powerKw",
            "voltageV",
            "currentA",
            "temperatureC",
            "sessionEnergyKwh",
        )
        payload_factories = {
            "HELLO": lambda: {
                "pileNo": self.mostly(f"P{pile_id:03}", "X"),
                "protocolVersion": self.mostly("1.0", 1.0),
            },
            "TELEMETRY": lambda: {
                **{
                    name: self.mostly(
                        self.randrange(90) / 4, -1, "5", None, 1e6, odds=0.04
                    )
                    for name in telemetry_fields
                },
                "timestamp": "2026-03-20T20:00:00",
            },
            "STATUS": lambda: {
                "status": self.pick(*PILE_STATUSES, "odd", 3),
                "faultCode": self.pick("E1", "E2", 7),
            },
            "COMMAND": make_command_fields,
            "ACK": lambda: {
                **make_command_fields(),
                "success": self.pick(True, True, False, "true", 1),
            },
        }
        frame_type = frame_type or self.mostly(
            "HEARTBEAT", *payload_factories, "TELEMETRY", "STATUS", "PING", odds=0.6
        )
        header = {
            "type": f"DEVICE_{frame_type}",
            "pileId": self.mostly(
                pile_id, pile_id + 1, str(pile_id), float(pile_id), odds=0.06
            ),
        }
        line = json.dumps(
            header | payload_factories.get(frame_type, dict)(),
            separators=self.pick((",", ":"), None),
        )
        edge_case_lines = (
            "",
            "\r",
            line[:20],
            f"[{line}]",
            f"{line} x",
            f"{line}\r",
            f" {line}",
            line.replace("D", "\\u0044", 1),
        )
        return self.mostly(line, *edge_case_lines, odds=0.12)
