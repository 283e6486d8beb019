"""Apply wallet debits in order, skipping those with insufficient funds.

Each debit has an ``amount_fen``, a ``funds_fen`` (the wallet's balance at that point, ignoring all
debits) and a ``token``. The token is an idempotency key: only the first affordable debit per token
is accepted. A running sum cannot compute this, because a skipped debit does not reduce the balance
available to later ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.columns import null_as_zero, union_all
from stationlake.operators.folds import FoldRule, decide_sequentially, fold_in_chunks
from stationlake.operators.timeline import (
    SUM,
    Timeline,
    aggregate_preceding,
    row_number,
)
from stationlake.sources.scratch import materialize

_DEBIT_COLUMNS = ("amount_fen", "funds_fen", "token")


def apply_debits_in_order(debits: Timeline) -> Timeline:
    """Add an ``accepted`` column indicating whether each debit is paid."""
    return decide_sequentially(debits, _build_wallet_rule(), _accept_hot_wallet_debits)


def _build_wallet_rule() -> FoldRule:
    return FoldRule(
        _DEBIT_COLUMNS,
        start=F.lit(0).cast("long"),
        allows=lambda spent, debit: debit["funds_fen"] - spent >= debit["amount_fen"],
        after=lambda spent, debit: spent + debit["amount_fen"],
        once_per="token",
    )


def _accept_hot_wallet_debits(debits: Timeline) -> DataFrame:
    """Return the accepted debits for hot keys.

    A first attempt that is affordable even if all earlier debits were paid bypasses the sequential fold.
    """
    keys = list(debits.keys)
    amount = F.col("amount_fen")
    is_guaranteed = (F.col("_attempt") == 1) & (
        F.col("funds_fen") - null_as_zero("_most_spent") >= amount
    )
    flagged = (
        debits.scan(_most_spent=aggregate_preceding(SUM, F.greatest(amount, F.lit(0))))
        .scan(["token"], _attempt=row_number())
        .with_columns(_certain=is_guaranteed)
        .scan(_surely_spent=aggregate_preceding(SUM, F.when(F.col("_certain"), amount)))
        .with_columns(funds_fen=F.col("funds_fen") - null_as_zero("_surely_spent"))
    )
    flagged = materialize(
        flagged.rows.select(*keys, *debits.order, *_DEBIT_COLUMNS, "_certain")
    )
    guaranteed = flagged.where("_certain")
    unresolved = materialize(flagged.join(guaranteed, [*keys, "token"], "left_anti"))

    # A negative debit is a refund, so a debit that exceeds the current balance may still become affordable.
    refunds = (
        unresolved.where(amount < 0)
        .groupBy(*keys)
        .agg(F.sum(-amount).alias("_refunds"))
    )

    def update_remaining(remaining: DataFrame, accepted: DataFrame) -> DataFrame:
        spent = accepted.groupBy(*keys).agg(F.sum(amount).alias("_spent"))
        return (
            remaining.join(spent, keys, "left")
            .join(refunds, keys, "left")
            .withColumn("funds_fen", F.col("funds_fen") - null_as_zero("_spent"))
            .where(F.col("funds_fen") + null_as_zero("_refunds") >= amount)
            .join(accepted, [*keys, "token"], "left_anti")
            .select(*remaining.columns)
        )

    return union_all(
        guaranteed,
        fold_in_chunks(
            Timeline.of(unresolved, keys, debits.order),
            _build_wallet_rule(),
            update_remaining,
        ),
    )
