"""Stateful folds for decisions that depend on earlier ones, such as accepting payments against a balance.

Window functions cannot express these, so each key's rows are collected in order and folded using
column expressions. Keys are processed in parallel. Hot keys are processed in bounded chunks, each
materialized before the next starts. Between chunks, a join prunes the rows that earlier decisions
have already ruled out.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.columns import (
    all_not_null,
    case_when,
    null_as_false,
    named_struct,
    union_all,
)
from stationlake.functions.times import integer_divide
from stationlake.operators.timeline import SLICE_COLUMN, Timeline, row_number
from stationlake.session import get_fold_chunk_size
from stationlake.sources.scratch import materialize

# Compact chunk results into one table once there are more than this many, to keep the query plan bounded.
_CHUNKS_PER_PLAN = 8
# The fold records one byte per row, because appending to a binary value is far cheaper than appending to an array.
_ACCEPTED, _REFUSED, _REPEATED = b"A", b"N", b"R"

# Adds ``accepted`` to a DataFrame, given its key and sort columns.
Decider = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]


@dataclass(frozen=True)
class FoldRule:
    """A stateful rule that accepts or rejects each key's rows in order.

    Attributes:
        inputs: The columns that the rule reads. A null in any of them fails the job.
        start: The initial state.
        allows: Given the state and a row, returns whether the row can be accepted.
        after: Given the state and an accepted row, returns the next state.
        once_per: Optional deduplication column. At most one row is accepted per value within a key.
    """

    inputs: Sequence[str]
    start: Column
    allows: Callable[[Column, Column], Column]
    after: Callable[[Column, Column], Column]
    once_per: str | None = None

    def __call__(
        self, rows: DataFrame, keys: Sequence[str], sort_columns: Sequence[str]
    ) -> DataFrame:
        row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_columns))
        null_input_error = F.raise_error(
            f"cannot decide a row that lacks one of {', '.join(self.inputs)}"
        )
        numbered = rows.withColumn(
            "_turn",
            F.when(all_not_null(*self.inputs), row_num).otherwise(null_input_error),
        )
        previous_attempt = F.lit(None).cast("int")
        if self.once_per:
            previous_attempt = F.lag("_turn").over(
                Window.partitionBy(*keys, self.once_per).orderBy("_turn")
            )
        sorted_rows = F.sort_array(
            F.collect_list(F.struct("_turn", "_last_try", *rows.columns))
        )
        grouped = (
            numbered.withColumn("_last_try", previous_attempt)
            .groupBy(*keys)
            .agg(sorted_rows.alias("row"))
        )

        folded = F.aggregate(
            "row", named_struct(state=self.start, verdicts=F.lit(b"")), self._step
        )
        with_verdicts = grouped.withColumn(
            "verdict", F.split(folded["verdicts"].cast("string"), "")
        )
        is_accepted = (F.col("verdict") == _ACCEPTED.decode()).alias("accepted")
        exploded = with_verdicts.select(F.inline_outer(F.arrays_zip("row", "verdict")))
        return exploded.select("row.*", is_accepted).drop("_turn", "_last_try")

    def _step(self, acc: Column, row: Column) -> Column:
        state, verdicts = acc["state"], acc["verdicts"]

        def append_verdict(verdict: bytes, next_state: Column) -> Column:
            return named_struct(
                state=next_state, verdicts=F.concat(verdicts, F.lit(verdict))
            )

        return case_when(
            (
                F.substring(verdicts, row["_last_try"], 1) != F.lit(_REFUSED),
                append_verdict(_REPEATED, state),
            ),
            (
                self.allows(state, row),
                append_verdict(_ACCEPTED, self.after(state, row)),
            ),
            otherwise=append_verdict(_REFUSED, state),
        )


def decide_sequentially(
    timeline: Timeline,
    decide: Decider,
    process_hot_keys: Callable[[Timeline], DataFrame],
) -> Timeline:
    """Add ``accepted`` to a timeline.

    ``process_hot_keys`` receives the rows of the hot keys, if there are any, and returns the accepted
    ones. It should use window functions where possible and fall back to :func:`fold_in_chunks`.
    """
    ordinary_rows = decide(timeline.ordinary, timeline.keys, timeline.order)
    if not timeline.is_split:
        return replace(timeline, ordinary=ordinary_rows)
    hot_rows = materialize(timeline.hot)
    join_keys = [*timeline.keys, *timeline.order]
    accepted_rows = process_hot_keys(
        replace(timeline, ordinary=hot_rows.drop(SLICE_COLUMN).limit(0), hot=hot_rows)
    )
    hot_rows = hot_rows.join(
        accepted_rows.select(*join_keys, F.lit(True).alias("accepted")),
        join_keys,
        "left",
    )
    return replace(
        timeline,
        ordinary=ordinary_rows,
        hot=hot_rows.withColumn("accepted", null_as_false(F.col("accepted"))),
    )


def fold_in_chunks(
    timeline: Timeline,
    decide: Decider,
    resume: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Return the accepted rows of a timeline, processing hot keys in fixed-size chunks.

    ``resume(rows, accepted)`` must adjust later rows so that folding from the initial state is equivalent
    to continuing after the accepted rows, and must drop rows that can no longer be accepted.
    """

    def get_accepted_rows(rows: DataFrame) -> DataFrame:
        return (
            decide(rows, timeline.keys, timeline.order)
            .where("accepted")
            .drop("accepted")
        )

    if not timeline.is_split:
        return get_accepted_rows(timeline.rows)
    chunk_id_expr = integer_divide(
        F.col("_leg") - 1, get_fold_chunk_size(timeline.hot.sparkSession)
    )
    chunks = materialize(
        timeline.scan(_leg=row_number()).hot.withColumn("_leg", chunk_id_expr), ["_leg"]
    )
    accepted, chunk_id = [], 0
    while chunk_id is not None:
        chunk = chunks.where(F.col("_leg") == chunk_id)
        accepted.append(
            materialize(
                get_accepted_rows(
                    resume(chunk, union_all(*accepted)) if accepted else chunk
                )
            )
        )
        if accepted[-1].isEmpty():
            remaining_candidates = resume(
                chunks.where(F.col("_leg") > chunk_id), union_all(*accepted)
            )
            chunk_id = remaining_candidates.agg(F.min("_leg")).first()[0]
        else:
            chunk_id += 1
        if len(accepted) > _CHUNKS_PER_PLAN:
            accepted = [materialize(union_all(*accepted))]
    return union_all(get_accepted_rows(timeline.ordinary), *accepted).drop(
        "_leg", SLICE_COLUMN
    )
