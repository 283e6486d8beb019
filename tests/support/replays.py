"""The order-dependent rules, applied one row at a time in plain Python, as the yardstick for the jobs."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

from tests.support.tables import NOON, Tables, at

ACTIVE = ("CREATED", "CHARGING", "PENDING_PAYMENT")
CARDS = {"VIP-MONTH": (30, 64800), "VIP-SEASON": (90, 99900)}
LOG_END = at(3600)


def parse_json_object(text: str | None) -> dict:
    """The members of a JSON object; none for any other text."""
    try:
        value = json.loads(text or "")
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def is_number(value, low=float("-inf"), high=float("inf")) -> bool:
    return type(value) in (int, float) and low <= value <= high


def is_whole_number(value, low=float("-inf"), high=float("inf")) -> bool:
    return is_number(value, low, high) and value % 1 == 0


def text_of(value) -> str | None:
    return value.strip() if isinstance(value, str) else None


def select_columns(row: dict, columns: str, **more) -> dict:
    return {name: row.get(name) for name in columns.split()} | more


def get_log_messages(tables: Tables, *prefixes: str) -> list[dict]:
    """The messages whose type starts with one of the prefixes, in order, with their payload as ``body``."""
    picked = [
        row
        for row in tables.rows("api_message")
        if row["message_type"].startswith(prefixes)
    ]
    picked.sort(key=lambda row: (row["received_at"], row["message_id"]))
    return [row | {"body": parse_json_object(row["payload"])} for row in picked]


def parse_unique_frames(tables: Tables) -> list[dict]:
    """Each frame once, in order, with its line as ``body``."""
    frames = [
        row
        for row in tables.by_id("device_frame").values()
        if len(row["line"].removesuffix("\r").encode()) <= 2**21
    ]
    frames.sort(key=lambda row: (row["logged_at"], row["frame_id"]))
    return [row | {"body": parse_json_object(row["line"])} for row in frames]


def build_device_events(frames: list[dict], log_end: datetime = LOG_END) -> list[tuple]:
    """Faults, greetings and timeouts as (time, frame id, pile, action), in the order in which they apply."""
    events, last_beat, silence = [], {}, timedelta(seconds=7)
    for row in frames:
        pile, time, kind = row["pile_id"], row["logged_at"], row["body"].get("type")
        if kind in ("DEVICE_HELLO", "DEVICE_HEARTBEAT"):
            if pile in last_beat and time - last_beat[pile] >= silence:
                events.append((last_beat[pile] + silence, 0, pile, "DEVICE_OFFLINE"))
            last_beat[pile] = time
        if kind == "DEVICE_HELLO":
            events.append((time, row["frame_id"], pile, "DEVICE_RECONNECTED"))
        if kind == "DEVICE_STATUS" and row["body"].get("status") == "FAULT":
            events.append((time, row["frame_id"], pile, "DEVICE_FAULT"))
    events += [
        (time + silence, 0, pile, "DEVICE_OFFLINE") for pile, time in last_beat.items()
    ]
    return [
        event
        for event in sorted(events)
        if event[3] != "DEVICE_OFFLINE" or event[0] <= log_end
    ]


def stream_pile_transitions(tables: Tables, log_end: datetime = LOG_END):
    piles = tables.by_id("charging_pile")
    counts = Counter()
    for time, _, pile_id, action in build_device_events(
        parse_unique_frames(tables), log_end
    ):
        pile = piles.get(pile_id, {"status": "RESTARTING"})
        after = {"DEVICE_FAULT": "FAULT", "DEVICE_OFFLINE": "OFFLINE"}.get(
            action, "AVAILABLE"
        )
        if pile["status"] in (after, "RESTARTING"):
            continue
        if after == "AVAILABLE" and (pile["status"], pile["current_order_id"]) != (
            "OFFLINE",
            None,
        ):
            continue
        counts[pile_id] += 1
        yield {
            "pile_id": pile_id,
            "change_no": counts[pile_id],
            "changed_at": time,
            "action": action,
            "before_status": pile["status"],
            "after_status": after,
            "released_order_id": pile["current_order_id"],
        }
        pile.update(status=after, current_order_id=None)


def station_downtime(tables: Tables):
    piles = tables.by_id("charging_pile")
    moves = defaultdict(list)
    lost = defaultdict(list)
    logged = [
        (row["logged_at"] - NOON) / timedelta(hours=1)
        for row in tables.rows("device_frame")
    ] or [0]
    hours = [
        at(3600 * hour)
        for hour in range(math.floor(min(logged)), math.ceil(max(logged)) + 1)
    ]
    for move in stream_pile_transitions(tables, hours[-1]):
        moves[move["pile_id"]].append((move["changed_at"], move["after_status"]))
    for pile_id, pile in piles.items():
        for (start, status), (end, _) in pairwise(
            [(hours[0], pile["status"]), *moves[pile_id], (hours[-1], None)]
        ):
            for hour, next_hour in pairwise(hours):
                minutes = (min(end, next_hour) - max(start, hour)) / timedelta(
                    minutes=1
                )
                if minutes > 0 and status in ("FAULT", "OFFLINE"):
                    lost[pile["station_id"], hour].append((pile_id, status, minutes))
    counts = Counter(pile["station_id"] for pile in piles.values())
    for (station_id, hour), periods in lost.items():
        yield {
            "station_id": station_id,
            "hour_start": hour,
            "piles_down": len({pile_id for pile_id, _, _ in periods}),
            "fault_pile_minutes": sum(
                minutes for _, status, minutes in periods if status == "FAULT"
            ),
            "offline_pile_minutes": sum(
                minutes for _, status, minutes in periods if status == "OFFLINE"
            ),
            "total_pile_count": counts[station_id],
            "uptime": 1
            - sum(minutes for _, _, minutes in periods) / 60 / counts[station_id],
        }


def settle_pending_orders(tables: Tables):
    users = tables.by_id("app_user")
    for order in sorted(
        tables.rows("charging_order"),
        key=lambda row: (row["created_at"], row["order_id"]),
    ):
        if order["status"] == "PENDING_PAYMENT":
            user = users.get(order["user_id"])
            paid = user is not None and user["balance_fen"] >= order["amount_fen"]
            if paid:
                user["balance_fen"] -= order["amount_fen"]
            yield select_columns(
                order,
                "order_id user_id amount_fen",
                outcome=(
                    "paid"
                    if paid
                    else "insufficient_balance" if user else "unknown_user"
                ),
                new_status="COMPLETED" if paid else "PENDING_PAYMENT",
                paid_at=NOON if paid else None,
                balance_after_fen=user and user["balance_fen"],
            )


def get_account_rejection_reason(user: dict | None) -> str | None:
    return (
        "unknown_user"
        if user is None
        else None if user["status"] == "NORMAL" else "user_frozen"
    )


def post_recharges(tables: Tables):
    users, postings = tables.by_id("app_user"), {}
    for row in get_log_messages(tables, "USER_RECHARGE"):
        user = users.get(row["user_id"])
        amount = row["body"].get("amountFen")
        request = (row["user_id"], row["request_id"])
        refusal = (
            get_account_rejection_reason(user)
            if is_whole_number(amount, 1, 10**8)
            else "invalid_amount"
        )
        outcome = refusal or ("duplicate" if request in postings else "posted")
        if outcome == "posted":
            user["balance_fen"] += int(amount)
            postings[request] = user["balance_fen"]
        yield select_columns(
            row,
            "message_id user_id",
            outcome=outcome,
            posted_fen=int(amount) if outcome == "posted" else 0,
            balance_after_fen=None if refusal else postings[request],
        )


def purchase_memberships(tables: Tables):
    users, sold = tables.by_id("app_user"), set()
    for row in get_log_messages(tables, "MEMBERSHIP_PURCHASE"):
        user = users.get(row["user_id"])
        request = (row["user_id"], row["request_id"])
        now = row["received_at"]
        days, price = CARDS.get(text_of(row["body"].get("productNo")), (None, None))
        refusal = get_account_rejection_reason(user) if days else "unknown_product"
        refusal = refusal or (
            "duplicate"
            if request in sold
            else user["balance_fen"] < price and "insufficient_balance"
        )
        if refusal:
            yield select_columns(
                row,
                "message_id user_id balance_after_fen expires_at",
                outcome=refusal,
                paid_fen=0,
            )
            continue
        sold.add(request)
        user["balance_fen"] -= price
        user["membership_expires_at"] = max(
            now, user["membership_expires_at"] or now
        ) + timedelta(days=days)
        account = {
            "balance_after_fen": user["balance_fen"],
            "expires_at": user["membership_expires_at"],
        }
        yield select_columns(
            row, "message_id user_id", outcome="purchased", paid_fen=price, **account
        )


def wallet_request_replay(tables: Tables):
    users = tables.by_id("app_user")
    orders = tables.by_id("charging_order")
    done = set()
    totals = defaultdict(Counter)
    for row in get_log_messages(
        tables, "USER_RECHARGE", "MEMBERSHIP_PURCHASE", "ORDER_SETTLE"
    ):
        if (user := users.get(row["user_id"])) is None:
            continue
        once = (row["message_type"], row["user_id"], row["request_id"])
        allowed = user["status"] == "NORMAL"
        if row["message_type"] == "USER_RECHARGE":
            name, amount = "recharged_fen", row["body"].get("amountFen")
            allowed = allowed and is_whole_number(amount, 1, 10**8)
        elif row["message_type"] == "MEMBERSHIP_PURCHASE":
            name, amount = (
                "membership_fen",
                CARDS.get(text_of(row["body"].get("productNo")), (0, 0))[1],
            )
            allowed = allowed and 0 < amount <= user["balance_fen"]
        else:
            order = orders.get(row["order_id"], {})
            name, amount, once = "settled_fen", order.get("amount_fen"), row["order_id"]
            is_due = (order.get("status"), order.get("user_id")) == (
                "PENDING_PAYMENT",
                row["user_id"],
            )
            allowed = is_due and amount <= user["balance_fen"]
        if allowed and once not in done:
            done.add(once)
            user["balance_fen"] += int(amount if name == "recharged_fen" else -amount)
            totals[row["user_id"]].update({name: int(amount), "succeeded": 1})
        else:
            totals[row["user_id"]]["failed"] += 1
    for user_id, total in totals.items():
        figures = {
            name: total[name]
            for name in (
                "recharged_fen",
                "membership_fen",
                "settled_fen",
                "succeeded",
                "failed",
            )
        }
        yield {
            "user_id": user_id,
            **figures,
            "closing_fen": users[user_id]["balance_fen"],
        }


def membership_expiry_chain(tables: Tables):
    expiry, spells = {}, Counter()
    for row in sorted(
        tables.rows("wallet_record"),
        key=lambda row: (row["created_at"], row["record_id"]),
    ):
        if (row["kind"], row["status"]) == ("MEMBERSHIP", "SUCCESS") and (
            row["duration_days"] or 0
        ) > 0:
            user, bought = row["user_id"], row["created_at"]
            spells[user] += user not in expiry or bought > expiry[user]
            starts_at = max(bought, expiry.get(user, bought))
            expiry[user] = starts_at + timedelta(days=row["duration_days"])
            yield select_columns(
                row,
                "record_id user_id",
                starts_at=starts_at,
                expires_at=expiry[user],
                spell_no=spells[user],
            )


def login_and_register(tables: Tables):
    accounts = {
        row["phone"]: row | {"is_new": False, "logins": 0, "refused": 0}
        for row in tables.rows("app_user")
    }
    busy = {
        order["user_id"]
        for order in tables.rows("charging_order")
        if order["status"] in ACTIVE
    }
    last_id = max((account["user_id"] for account in accounts.values()), default=0)
    attempts = [
        (row["received_at"], text_of(row["body"].get("phone")) or "")
        for row in get_log_messages(tables, "USER_LOGIN")
    ]
    for time, phone in sorted(attempts):
        if not re.fullmatch("1[0-9]{10}", phone):
            continue
        if phone not in accounts:
            last_id += 1
            identity = {
                "user_id": last_id,
                "phone": phone,
                "nickname": f"用户{phone[-4:]}",
                "created_at": time,
            }
            accounts[phone] = identity | {
                "status": "NORMAL",
                "is_new": True,
                "logins": 0,
                "refused": 0,
            }
        account = accounts[phone]
        if account["status"] == "FROZEN" and account["user_id"] not in busy:
            account["refused"] += 1
        else:
            account.update(logins=account["logins"] + 1, last_login_at=time)
    columns = "phone user_id is_new nickname created_at last_login_at logins refused"
    return [select_columns(account, columns) for account in accounts.values()]


def new_coupon_notices(tables: Tables):
    users = tables.by_id("app_user")
    coupons = tables.by_id("coupon")
    held = Counter(coupon["user_id"] for coupon in coupons.values())
    unannounced = {}
    for row in get_log_messages(tables, "USER_COUPON_LIST", "ADMIN_COUPON_ISSUE"):
        user = row["user_id"]
        if user in users and row["message_type"] == "USER_COUPON_LIST":
            news, unannounced[user] = sorted(unannounced.get(user, [])), []
            yield select_columns(
                row,
                "message_id user_id",
                coupon_count=held[user],
                new_coupon_ids=news,
                notify=bool(news),
            )
        elif (
            user in users
            and row["coupon_id"] is not None
            and row["coupon_id"] not in coupons
        ):
            coupons[row["coupon_id"]] = row
            held[user] += 1
            unannounced.get(user, []).append(row["coupon_id"])


def booking_admission(tables: Tables):
    stations = {
        key
        for key, row in tables.by_id("charging_station").items()
        if row["status"] == "NORMAL"
    }
    piles = [
        row for row in tables.rows("charging_pile") if row["status"] == "AVAILABLE"
    ]
    free_piles = {row["pile_id"] for row in piles if row["station_id"] in stations}
    free_users = {
        row["user_id"] for row in tables.rows("app_user") if row["status"] == "NORMAL"
    }
    free_users -= {
        order["user_id"]
        for order in tables.rows("charging_order")
        if order["status"] in ACTIVE
    }
    by_user, by_pile = {}, {}
    for row in get_log_messages(tables, "ORDER_CREATE"):
        user, pile = row["user_id"], row["pile_id"]
        if user in free_users and pile in free_piles:
            outcome = (
                "user_busy"
                if user in by_user
                else "pile_taken" if pile in by_pile else "admitted"
            )
            yield select_columns(
                row,
                "message_id user_id pile_id",
                outcome=outcome,
                blocked_by=by_user.get(user, by_pile.get(pile)),
            )
            if outcome == "admitted":
                by_user[user] = by_pile[pile] = row["message_id"]


def _replay_orders(tables: Tables):
    steps = {
        ("CREATED", "ORDER_START"): ("CHARGING", "start_at"),
        ("CHARGING", "ORDER_STOP"): ("PENDING_PAYMENT", "end_at"),
        ("PENDING_PAYMENT", "ORDER_SETTLE"): ("COMPLETED", "paid_at"),
        ("CREATED", "ORDER_CANCEL"): ("CANCELLED", "cancelled_at"),
        (None, "ORDER_CREATE"): ("CREATED", "created_at"),
    }
    orders = tables.by_id("charging_order")
    rejected = Counter()
    changes = []
    for row in get_log_messages(tables, *(step for _, step in steps)):
        if None in (row["order_id"], row["user_id"]):
            continue
        order = orders.get(
            row["order_id"], select_columns(row, "order_id user_id status")
        )
        after, column = steps.get((order["status"], row["message_type"]), (None, None))
        if after and order["user_id"] == row["user_id"]:
            changes.append((row, row["order_id"], order["status"], after))
            orders[row["order_id"]] = order | {
                "status": after,
                column: row["received_at"],
            }
        else:
            rejected[row["order_id"]] += 1
    return orders, rejected, changes


def order_lifecycle_replay(tables: Tables):
    orders, rejected, changes = _replay_orders(tables)
    applied = Counter(order_id for _, order_id, _, _ in changes)
    columns = "order_id user_id status start_at end_at paid_at cancelled_at"
    return [
        select_columns(order, columns, applied=applied[key], rejected=rejected[key])
        for key, order in orders.items()
    ]


def _replay_piles(tables: Tables):
    steps = {
        ("AVAILABLE", "ORDER_CREATE"): "RESERVED",
        ("RESERVED", "ORDER_START"): "CHARGING",
        ("CHARGING", "ORDER_STOP"): "AVAILABLE",
        ("RESERVED", "ORDER_CANCEL"): "AVAILABLE",
    }
    piles = tables.by_id("charging_pile")
    booked = set()
    refused = Counter()
    changes = []
    ever_held = defaultdict(set)
    for pile in piles.values():
        ever_held[pile["current_order_id"]].add(pile["pile_id"])
    for row in get_log_messages(tables, *(step for _, step in steps)):
        order, is_booking = row["order_id"], row["message_type"] == "ORDER_CREATE"
        if order is None or (is_booking and order in booked):
            continue
        targets = [
            key for key in ever_held[order] if piles[key]["current_order_id"] == order
        ]
        if is_booking:
            booked.add(order)
            targets = [row["pile_id"]] if row["pile_id"] in piles else []
        for key in targets:
            if after := steps.get((piles[key]["status"], row["message_type"])):
                changes.append((row, key, piles[key]["status"], after))
                held = None if after == "AVAILABLE" else order
                piles[key].update(
                    status=after, current_order_id=held, changed_at=row["received_at"]
                )
                ever_held[order].add(key)
            else:
                refused[key] += is_booking
    return piles, refused, changes


def pile_lifecycle_replay(tables: Tables):
    piles, refused, changes = _replay_piles(tables)
    moves = Counter(key for _, key, _, _ in changes)
    reservations = Counter(key for _, key, _, after in changes if after == "RESERVED")
    for key, pile in piles.items():
        counts = {
            "transitions": moves[key],
            "reservations": reservations[key],
            "refused_bookings": refused[key],
        }
        yield select_columns(
            pile, "pile_id status current_order_id changed_at", **counts
        )


def coupon_lifecycle_replay(tables: Tables):
    users = tables.by_id("app_user")
    coupons = tables.by_id("coupon")
    owned = defaultdict(list)
    for coupon in coupons.values():
        owned[coupon["user_id"]].append(coupon)
    for row in get_log_messages(
        tables, "ADMIN_COUPON_ISSUE", "ORDER_CREATE", "ORDER_CANCEL", "ORDER_SETTLE"
    ):
        kind, order = row["message_type"], row["order_id"]
        if kind == "ADMIN_COUPON_ISSUE":
            if (
                row["user_id"] in users
                and row["coupon_id"] is not None
                and row["coupon_id"] not in coupons
            ):
                terms = {
                    "discount_rate": 80,
                    "status": "AVAILABLE",
                    "order_id": None,
                    "issued_at": row["received_at"],
                }
                coupons[row["coupon_id"]] = select_columns(
                    row, "coupon_id user_id", **terms
                )
                owned[row["user_id"]].append(coupons[row["coupon_id"]])
            continue
        for coupon in owned[row["user_id"]] if order is not None else []:
            is_locked_to_it = (coupon["status"], coupon["order_id"]) == (
                "LOCKED",
                order,
            )
            if kind == "ORDER_CREATE" and (coupon["coupon_id"], coupon["status"]) == (
                row["coupon_id"],
                "AVAILABLE",
            ):
                coupon.update(status="LOCKED", order_id=order)
            elif kind == "ORDER_CANCEL" and is_locked_to_it:
                coupon.update(status="AVAILABLE", order_id=None)
            elif kind == "ORDER_SETTLE" and is_locked_to_it:
                coupon.update(status="USED", used_at=row["received_at"])
    for listed in owned.values():
        listed.sort(
            key=lambda coupon: (coupon["issued_at"], coupon["coupon_id"]), reverse=True
        )
        for position, coupon in enumerate(listed, 1):
            yield select_columns(
                coupon,
                "coupon_id user_id discount_rate status order_id issued_at used_at",
                position=position,
            )


def build_operation_log(tables: Tables):
    changes = [
        (*change, "ORDER", "ORDER_STATE_CHANGE") for change in _replay_orders(tables)[2]
    ]
    changes += [
        (*change, "PILE", "PILE_STATUS_CHANGE") for change in _replay_piles(tables)[2]
    ]
    users = tables.by_id("app_user")
    piles = tables.by_id("charging_pile")
    for row in get_log_messages(tables, "ADMIN_USER_FREEZE", "ADMIN_USER_UNFREEZE"):
        user = users.get(row["user_id"])
        after = "FROZEN" if row["message_type"] == "ADMIN_USER_FREEZE" else "NORMAL"
        if user and user["status"] != after:
            changes.append(
                (
                    row,
                    row["user_id"],
                    user["status"],
                    after,
                    "USER",
                    row["message_type"].removeprefix("ADMIN_"),
                )
            )
            user["status"] = after
    for row in get_log_messages(tables, "ADMIN_PILE_RESTART"):
        pile = piles.get(row["pile_id"])
        if pile and pile["status"] not in ("RESERVED", "CHARGING", "RESTARTING"):
            changes.append(
                (
                    row,
                    row["pile_id"],
                    pile["status"],
                    "RESTARTING",
                    "PILE",
                    "PILE_RESTART",
                )
            )
    names = ("target_id", "before_status", "after_status", "target_type", "action")
    for row, *values in changes:
        yield select_columns(
            row,
            "message_id admin_id",
            created_at=row["received_at"],
            **dict(zip(names, values, strict=True)),
        )
