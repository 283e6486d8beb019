"""Determine which bids are granted by fixed-point iteration.

A booking requires its pile, user, coupon and order id to be free, and its pile to be operational.
Each resource votes on (accepts or vetoes) its bids in time order, assuming that the other votes from
the previous pass are correct. Wallets determine payment times in the same way. Passes repeat until
no vote changes. A vote depends only on earlier events, so every pass corrects the earliest wrong
vote, and the converged result is identical to a sequential replay. The number of passes depends on
the longest dependency chain across users and piles, not on the number of events. After the first
pass, only the piles, users, coupons and order ids of changed bids are re-evaluated.
"""

import logging
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.concurrency import run_concurrently
from stationlake.domain import FULL_RATE_BPS, OCCUPIED_PILE_STATUSES
from stationlake.functions.columns import (
    clip,
    case_when,
    null_as_false,
    join_skewed_summary,
    map_lookup,
    named_struct,
    null_as_zero,
    union_all,
)
from stationlake.functions.money import bill, member_fee
from stationlake.functions.times import seconds_between
from stationlake.operators import liveness, memberships, wallets
from stationlake.operators.claims import NEVER, grant_claims_in_order
from stationlake.operators.messages import (
    REQUEST_KEY,
    get_first_per_key,
    filter_by_type,
)
from stationlake.operators.platform.bids import (
    BOOKING,
    LOGIN,
    RESTART,
    STORED,
    Snapshot,
)
from stationlake.operators.rivals import accept_bookings_in_order
from stationlake.operators.spending import apply_debits_in_order
from stationlake.operators.timeline import (
    LAST,
    MAX,
    SUM,
    Timeline,
    aggregate_preceding,
    running,
)
from stationlake.sources.scratch import materialize

# Flags in a bid's ``vetoes`` bitmask: which resources were taken or out of service when the bid was made.
PILE = 1
USER = 2
COUPON = 4
ORDER_ID = 8
PILE_STATE = 16
# A heuristic veto that lasts for only one pass.
_LIKELY_LOSER_BIT = 32

_RESOURCE_KEY = ["resource", "bit"]
_VOTE_COLUMNS = ("vetoes", "pile_state", "paid", "service_fee_fen_per_kwh")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VotingResult:
    """The bids with their final votes, the accepted wallet debits, and the output of :func:`build_membership_events`."""

    bids: DataFrame
    payments: DataFrame
    memberships: DataFrame


def event_timestamp(position_column: str) -> Column:
    """Return the timestamp of an event position."""
    return F.timestamp_micros(f"{position_column}.time")


def is_granted() -> Column:
    """Return whether a bid has no vetoes."""
    return F.col("vetoes") == 0


def is_billed() -> Column:
    """Return whether a bid's order results in a bill."""
    has_charged = F.col("started").isNotNull() | (F.col("status") == "CHARGING")
    return null_as_false(
        (has_charged & F.col("ended").isNotNull())
        | (F.col("status") == "PENDING_PAYMENT")
    )


def charge_seconds() -> Column:
    """Return the charging duration of a bid's order in seconds."""
    return seconds_between(
        F.coalesce(event_timestamp("started"), "start_at"), event_timestamp("ended")
    )


def build_wallet_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return posted recharges and purchase and settlement requests, with ``funds_fen``: opening balance plus recharges so far."""
    allowed_requests = requests.where(F.col("user_status") == "NORMAL")
    catalogue = memberships.build_default_catalogue(requests.sparkSession)
    amounts = union_all(
        get_first_per_key(
            wallets.parse_recharge_requests(allowed_requests).dropna(),
            REQUEST_KEY,
            "amount_fen",
        ),
        memberships.parse_purchase_requests(allowed_requests, catalogue).dropna(),
        filter_by_type(requests, "ORDER_SETTLE").select("message_id"),
    ).drop("received_at", *REQUEST_KEY)
    wallet_requests = requests.select(
        "message_id", "message_type", "at", *REQUEST_KEY, "order_id"
    ).join(amounts, "message_id")
    credit = F.when(F.col("message_type") == "USER_RECHARGE", F.col("amount_fen"))
    return materialize(
        Timeline.of(wallet_requests, ["user_id"], ["at"], sized_by=requests)
        .scan(added=running(SUM, credit))
        .rows.join(users.select("user_id", "balance_fen"), "user_id")
        .withColumn("funds_fen", F.col("balance_fen") + null_as_zero("added"))
        .drop("added", "balance_fen")
    )


def vote_until_converged(
    bids: DataFrame,
    wallet_requests: DataFrame,
    logins: DataFrame,
    signals: DataFrame,
    snapshot: Snapshot,
) -> VotingResult:
    """Run voting passes until no vote changes, initially assuming every bid is granted and paid immediately."""
    initial_votes = {
        "vetoes": F.lit(0),
        "pile_state": F.lit(None).cast("string"),
        "paid": F.when(
            is_billed() & (F.col("last_settle") > F.col("ended")), F.col("ended")
        ),
        "service_fee_fen_per_kwh": _stored_service_fee(),
    }
    bids = materialize(bids.withColumns(initial_votes))
    changed_bids = None
    for pass_number in count(1):
        bids = _run_voting_pass(
            bids, changed_bids, wallet_requests, logins, signals, snapshot
        )
        changed_bids = bids.where("changed")
        changed_count = changed_bids.count()
        _log.info("Voting pass %d changed %d bids.", pass_number, changed_count)
        if not changed_count:
            return VotingResult(
                bids, *_replay_accounts(bids, wallet_requests, logins, snapshot.users)
            )
        bids = _with_likely_losers(bids)


def build_membership_events(
    bids: DataFrame, payments: DataFrame, logins: DataFrame, users: DataFrame
) -> DataFrame:
    """Return paid purchases, successful logins and bookings, with the ``membership`` as of the latest purchase or login.

    A login checks the expiry and ends a lapsed membership. Before a user's first login or purchase,
    ``membership`` is null and the stored one applies.
    """
    rejected_logins = bids.where((F.col("kind") == LOGIN) & is_granted())
    events = union_all(
        filter_by_type(payments, "MEMBERSHIP_PURCHASE"),
        logins.join(rejected_logins, "at", "left_anti"),
        bids.where(F.col("kind") == BOOKING).select("user_id", "at", "kind"),
    ).select(
        "user_id",
        "at",
        "kind",
        "message_type",
        "duration_days",
        "service_fee_discount_bps",
    )
    stored_memberships = users.select(
        "user_id", "membership_expires_at", "membership_discount_bps"
    )
    timeline = Timeline.of(
        events.join(stored_memberships, "user_id"), ["user_id"], ["at"], events
    ).with_columns(now=event_timestamp("at"))

    expiry = F.coalesce("card.expires_at", "membership_expires_at")
    discount = F.coalesce(
        "card.service_fee_discount_bps", "membership_discount_bps", F.lit(FULL_RATE_BPS)
    )
    is_active = null_as_false(expiry > F.col("now"))
    membership = named_struct(
        is_member=is_active.cast("int"),
        membership_expires_at=F.when(is_active, expiry),
        membership_discount_bps=F.when(
            is_active, clip(discount, 0, FULL_RATE_BPS)
        ).otherwise(FULL_RATE_BPS),
    )
    purchased_membership = F.when(
        F.col("duration_days").isNotNull(),
        F.struct("expires_at", "service_fee_discount_bps"),
    )
    return (
        memberships.with_expiry(
            timeline, "now", F.col("duration_days"), "membership_expires_at"
        )
        .scan(card=running(LAST, purchased_membership))
        .scan(membership=running(LAST, F.when(F.col("kind").isNull(), membership)))
        .rows.select("user_id", "at", "kind", "message_type", "membership")
    )


def with_pile_statuses(
    events: DataFrame, signals: DataFrame, piles: DataFrame
) -> DataFrame:
    """Union pile events with device events, and add ``before_status`` and ``after_status``.

    ``sets`` is the status an event assigns, if any. ``deaf_until`` suppresses the pile's device events until that position.
    A pile stored as OFFLINE with an order ignores reconnects until another event changes its status.
    """
    is_reconnect = null_as_false(F.col("action") == liveness.RECONNECTED)
    device_events = signals.dropna(subset="action").select(
        "pile_id",
        "at",
        "action",
        F.when(~is_reconnect, map_lookup("action", liveness.EVENT_STATUS)).alias(
            "sets"
        ),
        F.lit(True).alias("by_device"),
    )
    events = union_all(events, device_events)
    last_status = F.coalesce("last_set.sets", "status")
    has_reconnected = F.col("greeted").isNotNull() & ~null_as_false(
        F.col("greeted") < F.col("last_set.at")
    )
    before_status = F.when(
        (last_status == "OFFLINE") & has_reconnected, "AVAILABLE"
    ).otherwise(last_status)
    after_status = F.coalesce(
        "sets",
        F.when(is_reconnect & (before_status == "OFFLINE"), "AVAILABLE"),
        before_status,
    )
    is_suppressed = null_as_false(F.col("by_device") & (F.col("at") < F.col("deaf")))
    is_stuck_offline = (
        (F.col("status") == "OFFLINE")
        & F.col("current_order_id").isNotNull()
        & ~null_as_false(F.col("moved"))
    )
    exits_offline = F.col("deaf_until").isNotNull() | (F.col("sets") != "OFFLINE")
    stored_states = piles.select("pile_id", "status", "current_order_id")
    return (
        Timeline.of(
            events.join(stored_states, "pile_id"),
            ["pile_id"],
            ["at", "step"],
            sized_by=events,
        )
        .scan(
            deaf=aggregate_preceding(MAX, "deaf_until"),
            moved=aggregate_preceding(MAX, exits_offline),
        )
        .transform(
            lambda df: df.where(~is_suppressed & ~(is_reconnect & is_stuck_offline))
        )
        .scan(
            last_set=aggregate_preceding(
                LAST, F.when(F.col("sets").isNotNull(), F.struct("at", "sets"))
            ),
            greeted=aggregate_preceding(MAX, F.when(is_reconnect, F.col("at"))),
        )
        .rows.select(
            *events.columns,
            before_status.alias("before_status"),
            after_status.alias("after_status"),
        )
    )


def _run_voting_pass(
    bids: DataFrame,
    changed_bids: DataFrame | None,
    wallet_requests: DataFrame,
    logins: DataFrame,
    signals: DataFrame,
    snapshot: Snapshot,
) -> DataFrame:
    """Recompute votes for the resources in ``changed_bids``, or for all resources if it is None. Other votes are kept."""

    def filter_to_affected(key: str, *tables: DataFrame) -> list[DataFrame]:
        return [_filter_to_changed_keys([key], changed_bids, df) for df in tables]

    conflicts, pile_states, (payments, membership_events) = run_concurrently(
        bids.sparkSession,
        lambda: _find_claim_conflicts(
            _filter_to_changed_keys(
                _RESOURCE_KEY,
                changed_bids and _build_resource_claims(changed_bids),
                _build_resource_claims(bids),
            )
        ),
        lambda: _compute_pile_states(
            *filter_to_affected("pile_id", bids, signals), snapshot.piles
        ),
        lambda: _replay_accounts(
            *filter_to_affected("user_id", bids, wallet_requests, logins),
            snapshot.users,
        ),
    )
    settlements = payments.select(
        F.col("bid").alias("at"), F.col("at").alias("settled")
    ).dropna()
    recomputed_bids = _filter_to_changed_keys(["user_id"], changed_bids, bids).select(
        "at", F.lit(True).alias("recounted")
    )

    pile_state = F.coalesce("state", "pile_state")
    retained_vetoes = F.col("vetoes").bitwiseAND(
        PILE + USER + COUPON + ORDER_ID - null_as_zero("asked")
    )
    is_pile_unavailable = (F.col("kind") == BOOKING) & (pile_state != "AVAILABLE")
    service_fee = case_when(
        (
            F.col("membership").isNotNull(),
            member_fee("full_fee", F.lit(True), "membership.membership_discount_bps"),
        ),
        (F.col("recounted"), _stored_service_fee()),
        otherwise=F.col("service_fee_fen_per_kwh"),
    )
    votes = named_struct(
        vetoes=retained_vetoes
        + null_as_zero("taken")
        + F.when(is_pile_unavailable, PILE_STATE).otherwise(0),
        pile_state=pile_state,
        paid=F.when(F.col("recounted") & is_granted(), F.col("settled")).otherwise(
            F.col("paid")
        ),
        service_fee_fen_per_kwh=service_fee,
    )
    change_flags = {
        "changed": F.col("votes") != F.struct(*_VOTE_COLUMNS),
        "freed": (F.col("kind") == BOOKING)
        & ~is_granted()
        & (F.col("votes.vetoes") == 0),
    }
    updated_bids = (
        bids.join(
            membership_events.dropna(subset="kind").select("at", "membership"),
            "at",
            "left",
        )
        .join(conflicts, "at", "left")
        .join(pile_states, "at", "left")
        .join(settlements, "at", "left")
        .join(recomputed_bids, "at", "left")
        .withColumn("votes", votes)
        .withColumns(change_flags)
    )
    return materialize(
        updated_bids.select(
            *bids.drop(*change_flags, *_VOTE_COLUMNS).columns, "votes.*", *change_flags
        )
    )


def _filter_to_changed_keys(
    keys: list[str], changed_df: DataFrame | None, df: DataFrame
) -> DataFrame:
    return (
        df
        if changed_df is None
        else join_skewed_summary(
            df, changed_df.select(*keys).distinct(), keys, "left_semi"
        )
    )


def _replay_accounts(
    bids: DataFrame, wallet_requests: DataFrame, logins: DataFrame, users: DataFrame
) -> tuple[DataFrame, DataFrame]:
    payments = materialize(_compute_payments(bids, wallet_requests))
    return payments, materialize(build_membership_events(bids, payments, logins, users))


def _with_likely_losers(bids: DataFrame) -> DataFrame:
    """Provisionally resolve conflicts among bookings unblocked in the same pass, one time range per task.

    Otherwise a chain of bookings, each sharing a user or a pile with the next, would oscillate
    between all granted and all vetoed, with only one booking resolved each time.
    """
    release_times = (
        F.coalesce(_hold_ends()[resource]["time"], F.lit(NEVER))
        for resource in ("user", "pile")
    )
    resolved_bookings = accept_bookings_in_order(
        bids.where("freed").orderBy("at"), F.col("at.time"), *release_times
    )
    resolved_bookings = resolved_bookings.withColumn(
        "vetoes", F.when(F.col("accepted"), 0).otherwise(_LIKELY_LOSER_BIT)
    ).select(*bids.columns)
    return union_all(bids.where(~F.col("freed")), materialize(resolved_bookings))


def _hold_ends() -> dict[str, Column]:
    """Return the positions at which a granted bid releases its pile, user and coupon; null means never."""
    cancel_position = F.when(~is_billed(), F.col("ended"))
    return {
        "pile": F.col("ended"),
        "user": F.coalesce(cancel_position, "paid"),
        "coupon": cancel_position,
    }


def _stored_service_fee() -> Column:
    return member_fee("full_fee", F.col("is_member") == 1, "membership_discount_bps")


def _build_resource_claims(bids: DataFrame) -> DataFrame:
    """Explode bids into one claim per resource. A bid vetoed for another reason checks availability but holds nothing."""
    never = named_struct(time=F.lit(NEVER), id=F.lit(NEVER))
    hold_ends = _hold_ends()
    resources_by_bit = {
        PILE: ("pile_id", hold_ends["pile"]),
        USER: ("user_id", hold_ends["user"]),
        COUPON: ("coupon_id", hold_ends["coupon"]),
        ORDER_ID: ("order_id", never),
    }

    def build_claim(bit: int) -> Column:
        resource, hold_end = resources_by_bit[bit]
        is_check_only = (F.col("kind") == LOGIN) | ~F.col("vetoes").isin(0, bit)
        until = case_when(
            (is_check_only, F.col("at")), otherwise=F.coalesce(hold_end, never)
        )
        return named_struct(resource=resource, bit=F.lit(bit), until=until)

    return bids.select(
        "kind", "at", F.inline(F.array(*map(build_claim, resources_by_bit)))
    ).dropna(subset="resource")


def _find_claim_conflicts(claims: DataFrame) -> DataFrame:
    """Return per-bid bitmasks of the resources requested in these claims (``asked``) and those already held (``taken``)."""
    is_stored = F.col("kind") == STORED
    # Stored holds can overlap (e.g. a user with two active orders), so keep the latest end per resource.
    stored_holds = (
        claims.where(is_stored)
        .groupBy(*_RESOURCE_KEY)
        .agg(F.max("until").alias("until"))
    )
    all_claims = union_all(claims.where(~is_stored).drop("kind"), stored_holds)
    resolved_claims = grant_claims_in_order(
        all_claims, _RESOURCE_KEY, F.col("at"), F.col("until")
    ).dropna(subset="at")
    rejected_bit = F.when(~F.col("accepted"), F.col("bit"))
    return resolved_claims.groupBy("at").agg(
        F.bit_or("bit").alias("asked"), F.bit_or(rejected_bit).alias("taken")
    )


def _compute_pile_states(
    bids: DataFrame, signals: DataFrame, piles: DataFrame
) -> DataFrame:
    """Return the pile state as of each booking and restart, derived from device events and restarts and ignoring holds."""
    is_granted_restart = (F.col("kind") == RESTART) & is_granted()
    state_lookups = bids.where(F.col("kind").isin(BOOKING, RESTART)).select(
        "pile_id",
        "at",
        F.lit(0).alias("step"),
        F.when(is_granted_restart, F.col("ended")).alias("deaf_until"),
    )
    restart_completions = bids.where(is_granted_restart).select(
        "pile_id",
        F.col("ended").alias("at"),
        F.lit(1).alias("step"),
        F.col("leaves").alias("sets"),
    )
    status_without_holds = F.when(
        F.col("status").isin(*OCCUPIED_PILE_STATUSES), "AVAILABLE"
    ).otherwise(F.col("status"))
    statuses = with_pile_statuses(
        union_all(state_lookups, restart_completions),
        signals,
        piles.withColumn("status", status_without_holds),
    )
    return statuses.where(F.col("step") == 0).select(
        "at", F.col("before_status").alias("state")
    )


def _compute_payments(bids: DataFrame, wallet_requests: DataFrame) -> DataFrame:
    """Return the purchases and settlements with sufficient funds, given the bills of the currently granted bids."""
    bill_details = named_struct(
        bid="at",
        due=F.coalesce("ended", "at"),
        amount_fen=F.coalesce("stored_bill", bill("power_kw", charge_seconds())),
    )
    bills = (
        bids.where(is_granted() & is_billed())
        .groupBy("user_id", "order_id")
        .agg(F.min(bill_details).alias("bill"))
    )
    settlements = (
        join_skewed_summary(
            filter_by_type(wallet_requests, "ORDER_SETTLE"),
            bills,
            ["user_id", "order_id"],
        )
        .where(F.col("at") > F.col("bill.due"))
        .withColumns({name: F.col(f"bill.{name}") for name in ("bid", "amount_fen")})
        .withColumn("token", F.concat_ws(" ", F.lit("order"), "order_id"))
        .drop("bill")
    )
    purchases = filter_by_type(wallet_requests, "MEMBERSHIP_PURCHASE").withColumn(
        "token", F.concat(F.lit("request "), "request_id")
    )
    debits = Timeline.of(
        union_all(settlements, purchases), ["user_id"], ["at"], sized_by=wallet_requests
    )
    return apply_debits_in_order(debits).rows.where("accepted")
