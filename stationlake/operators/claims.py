"""Exclusive allocation of a resource, such as a pile or a coupon, to one claim at a time.

A claim is granted unless a previously granted claim is still active when it starts. Rejected claims
do not block later ones, so a running maximum of end times is not sufficient.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.columns import as_column, null_as_false, named_struct
from stationlake.operators.folds import FoldRule, decide_sequentially, fold_in_chunks
from stationlake.operators.timeline import (
    MAX,
    SUM,
    Timeline,
    aggregate_preceding,
    running,
)
from stationlake.sources.scratch import materialize

# Sentinel timestamps for state that predates the log and for events that never occur in it.
ALWAYS, NEVER = -(2**63), 2**63 - 1

_FROM = ("_from_time", "_from_id")
_UNTIL = ("_until_time", "_until_id")
_CLAIM_COLUMNS = (*_FROM, *_UNTIL)


def event_position(timestamp: Column | str, tiebreaker: Column | str) -> Column:
    """Return an event sort key as a struct of epoch microseconds and an ID, or null if the timestamp is null."""
    position = named_struct(
        time=F.unix_micros(timestamp), id=as_column(tiebreaker).cast("long")
    )
    return F.when(as_column(timestamp).isNotNull(), position)


def grant_claims_in_order(
    claims: DataFrame, resource_keys: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Add an ``accepted`` flag to each resource's claims, given start and end :func:`event_position` values.

    A claim with a null start represents the stored state; a claim with a null end never expires.
    """
    endpoints = ((start, ALWAYS), (end, NEVER))
    bounds = [
        F.coalesce(bound[field], F.lit(sentinel))
        for bound, sentinel in endpoints
        for field in ("time", "id")
    ]
    intervals = materialize(
        claims.withColumns(dict(zip(_CLAIM_COLUMNS, bounds, strict=True)))
    )
    resolved = decide_sequentially(
        Timeline.of(intervals, resource_keys, _FROM),
        _build_resource_rule(),
        _grant_hot_resource_claims,
    )
    return resolved.rows.drop(*_CLAIM_COLUMNS)


def _build_resource_rule() -> FoldRule:
    def get_bound(claim: Column, columns: Sequence[str]) -> Column:
        return _to_bound_struct([claim[name] for name in columns])

    return FoldRule(
        _CLAIM_COLUMNS,
        start=_to_bound_struct([F.lit(ALWAYS), F.lit(ALWAYS)]),
        allows=lambda locked_until, claim: get_bound(claim, _FROM) >= locked_until,
        after=lambda _, claim: get_bound(claim, _UNTIL),
    )


def _grant_hot_resource_claims(claims: Timeline) -> DataFrame:
    """Split claims on hot keys into groups of overlapping intervals and resolve each group independently.

    A new group begins at a claim that starts at or after the end of every earlier claim.
    """
    keys = [*claims.keys, "_stretch"]
    overlap_groups = (
        claims.scan(_contested_until=aggregate_preceding(MAX, _to_bound_struct(_UNTIL)))
        .scan(
            _stretch=running(SUM, _starts_at_or_after("_contested_until").cast("int"))
        )
        .rows.select(*keys, *_CLAIM_COLUMNS)
    )

    def drop_blocked_claims(pending: DataFrame, granted: DataFrame) -> DataFrame:
        latest_ends = granted.groupBy(*keys).agg(
            F.max(_to_bound_struct(_UNTIL)).alias("_taken_until")
        )
        return (
            pending.join(latest_ends, keys, "left")
            .where(_starts_at_or_after("_taken_until"))
            .select(*pending.columns)
        )

    return fold_in_chunks(
        Timeline.of(materialize(overlap_groups), keys, _FROM),
        _build_resource_rule(),
        drop_blocked_claims,
    )


def _to_bound_struct(columns: Sequence[Column | str]) -> Column:
    return named_struct(time=columns[0], id=columns[1])


def _starts_at_or_after(end_column: str) -> Column:
    return ~null_as_false(_to_bound_struct(_FROM) < F.col(end_column))
