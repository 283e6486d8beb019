"""Plain Python discrete-event simulation of the platform, used as the reference for the full replay."""

import heapq
import math
import re
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction

from stationlake.plans.stations_sql import CREATE_STATIONS_WITH_PILES_SQL
from tests.support.replays import (
    ACTIVE,
    CARDS,
    build_device_events,
    is_whole_number,
    get_log_messages,
    parse_unique_frames,
    text_of,
)
from tests.support.tables import Tables

_CANCEL_REASONS = {"FAULT": "设备故障自动取消", "OFFLINE": "设备离线自动取消"}
_PILE_STATUS_OF = {"CREATED": "RESERVED", "CHARGING": "CHARGING"}
_DEVICE, _WAIT, _REQUEST = range(3)


def _round_half_away_from_zero(value: Fraction) -> int:
    return int(math.copysign(math.floor(abs(value) + Fraction(1, 2)), value))


def _extract_phone(login: dict) -> str:
    phone = text_of(login["body"].get("phone")) or ""
    return phone if re.fullmatch("1[0-9]{10}", phone) else ""


class PlatformSimulator:
    """Replay all events to get the final tables, status transitions (``log``) and wallet transactions (``records``)."""

    def __init__(self, tables: Tables):
        table_names = (
            "app_user",
            "charging_station",
            "charging_pile",
            "charging_order",
            "coupon",
        )
        self.users, self.stations, self.piles, self.orders, self.coupons = map(
            tables.by_id, table_names
        )
        self.log, self.records, self._done = [], [], set()
        self._by_phone = {user["phone"]: user for user in self.users.values()}
        self._orders_of = defaultdict(list)
        self._frames_of = defaultdict(list)
        for order in self.orders.values():
            self._orders_of[order["user_id"]].append(order)
        self._new_user_ids, self._new_piles = self._future_users(
            tables
        ), self._future_piles(tables)
        created_at = {
            pile["pile_id"]: pile["created_at"]
            for piles in self._new_piles.values()
            for pile in piles
        }
        frames = parse_unique_frames(tables)
        frames = [
            f
            for f in frames
            if f["pile_id"] not in created_at
            or f["logged_at"] > created_at[f["pile_id"]]
        ]
        for frame in frames:
            self._frames_of[frame["pile_id"]].append(frame)

        self._agenda = [
            (ts, _DEVICE, seq, pile_id, "device", action)
            for ts, seq, pile_id, action in build_device_events(frames)
        ]
        self._agenda += [
            (row["received_at"], _REQUEST, row["message_id"], 0, "request", row)
            for row in get_log_messages(tables, "")
        ]
        heapq.heapify(self._agenda)
        while self._agenda:
            self.now, _, _, pile_id, event_type, payload = heapq.heappop(self._agenda)
            getattr(self, f"_on_{event_type}")(self.piles.get(pile_id), payload)

    def _future_users(self, tables: Tables) -> dict[str, int]:
        logins = sorted(
            (row["received_at"], _extract_phone(row))
            for row in get_log_messages(tables, "USER_LOGIN")
        )
        new_phones = dict.fromkeys(
            phone for _, phone in logins if phone and phone not in self._by_phone
        )
        return {
            phone: user_id
            for user_id, phone in enumerate(new_phones, max([0, *self.users]) + 1)
        }

    def _future_piles(self, tables: Tables) -> dict[tuple, list[dict]]:
        piles = tables.query(CREATE_STATIONS_WITH_PILES_SQL).to_pylist()
        piles_by_request = defaultdict(list)
        piles.sort(key=lambda pile: (pile["station_id"], pile["pile_no"]))
        for pile_id, pile in enumerate(piles, max([0, *self.piles]) + 1):
            piles_by_request[pile["station_id"], pile["created_at"]].append(
                pile | {"pile_id": pile_id}
            )
        return piles_by_request

    def _move(self, target_type: str, row: dict, status: str, action: str, **updates):
        self.log.append(
            (
                self.now,
                target_type,
                row[f"{target_type.lower()}_id"],
                action,
                row["status"],
                status,
            )
        )
        row.update(status=status, **updates)

    def _step(self, order: dict, status: str, **updates):
        self._move("ORDER", order, status, "ORDER_STATE_CHANGE", **updates)

    def _is_busy(self, user: dict) -> bool:
        return any(
            order["status"] in ACTIVE for order in self._orders_of[user["user_id"]]
        )

    def _pile_held_by(self, order: dict) -> dict | None:
        pile = self.piles.get(order.get("pile_id"))
        expected_state = (
            order.get("order_id"),
            _PILE_STATUS_OF.get(order.get("status")),
        )
        return (
            pile
            if pile and (pile["current_order_id"], pile["status"]) == expected_state
            else None
        )

    def _locked_coupon(self, order: dict) -> dict:
        coupon = self.coupons.get(order["coupon_id"], {})
        return (
            coupon
            if (coupon.get("status"), coupon.get("order_id"))
            == ("LOCKED", order["order_id"])
            else {}
        )

    def _end(self, order: dict, pile: dict, reason: str | None):
        if order["status"] == "CREATED":
            self._step(
                order,
                "CANCELLED",
                cancelled_at=self.now,
                **({} if reason is None else {"cancel_reason": reason}),
            )
            self._locked_coupon(order).update(status="AVAILABLE", order_id=None)
            return
        seconds = max(
            0, (self.now - (order["start_at"] or self.now)) // timedelta(seconds=1)
        )
        energy = Fraction(str(pile["power_kw"])) * seconds / 3600
        price = order["price_fen_per_kwh"] + order["service_fee_fen_per_kwh"]
        bill = {
            "energy_kwh": float(energy),
            "amount_fen": _round_half_away_from_zero(
                energy * price * order["discount_rate"] / 100
            ),
        }
        self._step(
            order,
            "PENDING_PAYMENT",
            end_at=self.now,
            charge_minutes=seconds // 60,
            **bill,
        )

    def _on_device(self, pile: dict | None, action: str):
        status = {"DEVICE_FAULT": "FAULT", "DEVICE_OFFLINE": "OFFLINE"}.get(
            action, "AVAILABLE"
        )
        if not pile or pile["status"] in (status, "RESTARTING"):
            return
        if status == "AVAILABLE" and (pile["status"], pile["current_order_id"]) != (
            "OFFLINE",
            None,
        ):
            return
        order = self.orders.get(pile["current_order_id"], {})
        if self._pile_held_by(order) is pile:
            self._end(order, pile, _CANCEL_REASONS[status])
        self._move("PILE", pile, status, action, current_order_id=None)

    def _on_restarted(self, pile: dict, status: str):
        self._move("PILE", pile, status, "PILE_RESTART")

    def _on_request(self, _, row: dict):
        message_type = row["message_type"]
        user = self.users.get(row["user_id"])
        if message_type == "USER_LOGIN":
            self._login(_extract_phone(row))
        elif message_type == "ADMIN_STATION_CREATE":
            for pile in self._new_piles.pop((row["station_id"], self.now), []):
                self.piles[pile["pile_id"]] = pile | {"current_order_id": None}
                self.stations[pile["station_id"]] = pile | {
                    "status": "NORMAL",
                    "service_fee_fen_per_kwh": 0,
                }
        elif message_type == "ADMIN_PILE_RESTART" and row["pile_id"] in self.piles:
            self._restart(self.piles[row["pile_id"]])
        elif user and message_type in ("ADMIN_USER_FREEZE", "ADMIN_USER_UNFREEZE"):
            if user["status"] != (
                status := "FROZEN" if message_type == "ADMIN_USER_FREEZE" else "NORMAL"
            ):
                self._move("USER", user, status, message_type.removeprefix("ADMIN_"))
        elif (
            user
            and message_type == "ADMIN_COUPON_ISSUE"
            and row["coupon_id"] is not None
        ):
            fields = {
                "discount_rate": 80,
                "status": "AVAILABLE",
                "issued_by": row["admin_id"],
                "issued_at": self.now,
            }
            self.coupons.setdefault(
                row["coupon_id"],
                {"coupon_id": row["coupon_id"], "user_id": row["user_id"], **fields},
            )
        elif (
            user
            and user["status"] == "NORMAL"
            and message_type in ("USER_RECHARGE", "MEMBERSHIP_PURCHASE")
        ):
            self._pay(user, row)
        elif user and user["status"] == "NORMAL" and message_type == "ORDER_CREATE":
            self._book(user, row)
        elif (
            user
            and self.orders.get(row["order_id"], {}).get("user_id") == row["user_id"]
        ):
            self._advance(user, self.orders[row["order_id"]], row)

    def _login(self, phone: str):
        if user_id := self._new_user_ids.pop(phone, None):
            self.users[user_id] = self._by_phone[phone] = {
                **{
                    "user_id": user_id,
                    "phone": phone,
                    "nickname": f"用户{phone[-4:]}",
                    "created_at": self.now,
                },
                **{"balance_fen": 0, "status": "NORMAL", "membership_expires_at": None},
            }
        user = self._by_phone.get(phone) if phone else None
        if not user or (user["status"] == "FROZEN" and not self._is_busy(user)):
            return
        user["last_login_at"] = self.now
        if (user["membership_expires_at"] or self.now) > self.now:
            bps = user["membership_discount_bps"]
            user.update(
                is_member=1,
                membership_discount_bps=(
                    10000 if bps is None else min(max(bps, 0), 10000)
                ),
            )
        else:
            user.update(
                is_member=0, membership_expires_at=None, membership_discount_bps=10000
            )

    def _pay(self, user: dict, row: dict):
        dedup_key = (row["message_type"], row["user_id"], row["request_id"])
        amount = row["body"].get("amountFen")
        days, price = CARDS.get(text_of(row["body"].get("productNo")), (None, None))
        if dedup_key in self._done:
            return
        if row["message_type"] == "USER_RECHARGE" and is_whole_number(amount, 1, 10**8):
            user["balance_fen"] += int(amount)
            self.records.append((self.now, row["user_id"], "RECHARGE", int(amount)))
            self._done.add(dedup_key)
        elif (
            row["message_type"] == "MEMBERSHIP_PURCHASE"
            and days
            and price <= user["balance_fen"]
        ):
            expiry = max(
                self.now, user["membership_expires_at"] or self.now
            ) + timedelta(days=days)
            user.update(
                is_member=1, membership_expires_at=expiry, membership_discount_bps=8000
            )
            user["balance_fen"] -= price
            self.records.append((self.now, row["user_id"], "MEMBERSHIP", price))
            self._done.add(dedup_key)

    def _book(self, user: dict, row: dict):
        pile = self.piles.get(row["pile_id"], {})
        coupon = self.coupons.get(row["coupon_id"], {})
        station = self.stations.get(pile.get("station_id"), {})
        if (
            row["order_id"] is None
            or row["order_id"] in self.orders
            or self._is_busy(user)
        ):
            return
        if (pile.get("status"), station.get("status")) != ("AVAILABLE", "NORMAL"):
            return
        is_coupon_valid = (coupon.get("status"), coupon.get("user_id")) == (
            "AVAILABLE",
            row["user_id"],
        )
        if row["coupon_id"] is not None and not is_coupon_valid:
            return
        bps = user["membership_discount_bps"] if user["is_member"] == 1 else None
        order = self.orders[row["order_id"]] = {
            **{
                name: row[name]
                for name in ("order_id", "user_id", "pile_id", "coupon_id")
            },
            **{name: station[name] for name in ("station_id", "price_fen_per_kwh")},
            **{"status": None, "charge_minutes": 0, "energy_kwh": 0.0, "amount_fen": 0},
            "discount_rate": coupon.get("discount_rate", 100),
        }
        fee = _round_half_away_from_zero(
            Fraction(
                station["service_fee_fen_per_kwh"] * (10000 if bps is None else bps),
                10000,
            )
        )
        self._orders_of[row["user_id"]].append(order)
        self._step(order, "CREATED", created_at=self.now, service_fee_fen_per_kwh=fee)
        self._move(
            "PILE",
            pile,
            "RESERVED",
            "PILE_STATUS_CHANGE",
            current_order_id=row["order_id"],
        )
        coupon.update(status="LOCKED", order_id=row["order_id"])

    def _advance(self, user: dict, order: dict, row: dict):
        transition = (order["status"], row["message_type"])
        pile = self._pile_held_by(order)
        if (
            transition == ("PENDING_PAYMENT", "ORDER_SETTLE")
            and order["amount_fen"] <= user["balance_fen"]
        ):
            user["balance_fen"] -= order["amount_fen"]
            self._step(order, "COMPLETED", paid_at=self.now)
            self._locked_coupon(order).update(status="USED", used_at=self.now)
        elif (
            pile
            and transition == ("CREATED", "ORDER_START")
            and user["status"] == "NORMAL"
        ):
            self._step(order, "CHARGING", start_at=self.now)
            self._move("PILE", pile, "CHARGING", "PILE_STATUS_CHANGE")
        elif pile and transition in (
            ("CREATED", "ORDER_CANCEL"),
            ("CHARGING", "ORDER_STOP"),
        ):
            self._end(order, pile, text_of(row["body"].get("reason")))
            self._move(
                "PILE", pile, "AVAILABLE", "PILE_STATUS_CHANGE", current_order_id=None
            )

    def _restart(self, pile: dict):
        if (previous_status := pile["status"]) in (
            "RESERVED",
            "CHARGING",
            "RESTARTING",
        ):
            return
        self._move("PILE", pile, "RESTARTING", "PILE_RESTART", current_order_id=None)
        deadline = self.now + timedelta(seconds=5)
        last_heartbeat = None
        outcome = (deadline, _WAIT, 0, "FAULT")
        restart_frames = defaultdict(list)
        for frame in self._frames_of[pile["pile_id"]]:
            logged_at, body = frame["logged_at"], frame["body"]
            if logged_at <= self.now and body.get("type") in (
                "DEVICE_HELLO",
                "DEVICE_HEARTBEAT",
            ):
                last_heartbeat = logged_at
            if (
                logged_at >= self.now
                and body.get("command") == "RESTART"
                and isinstance(body.get("commandId"), str)
            ):
                restart_frames[str(body.get("type"))].append(
                    (logged_at, frame["frame_id"], body)
                )
        for sent_at, _, command in restart_frames["DEVICE_COMMAND"][:1]:
            if sent_at < deadline:
                acks = [
                    (
                        acked_at,
                        _DEVICE,
                        frame_id,
                        "AVAILABLE" if body.get("success") is True else "FAULT",
                    )
                    for acked_at, frame_id, body in restart_frames["DEVICE_ACK"]
                    if acked_at >= sent_at and body["commandId"] == command["commandId"]
                ]
                outcome = min(
                    [(sent_at + timedelta(seconds=5), _WAIT, 0, "FAULT"), *acks]
                )
        if last_heartbeat is None:
            outcome = (self.now + timedelta(seconds=1.5), _WAIT, 0, previous_status)
        elif self.now - last_heartbeat >= timedelta(seconds=7):
            outcome = (self.now, _DEVICE, 0, "OFFLINE")
        heapq.heappush(
            self._agenda, (*outcome[:3], pile["pile_id"], "restarted", outcome[3])
        )
