"""First-come, first-served conflict resolution for bookings that reserve both a user and a pile.

The state is a map of all users and piles seen so far. A column expression would copy it for every row,
so this rule runs over Arrow batches. It only receives the conflict chains that joins leave unresolved.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType


def accept_bookings_in_order(
    bookings: DataFrame, booked_at: Column, user_hold_end: Column, pile_hold_end: Column
) -> DataFrame:
    """Add an ``accepted`` flag that is true when the booking's user and pile are both free.

    The input must be sorted within partitions, and conflicts are only detected within a partition.
    An accepted booking holds its ``user_id`` and ``pile_id`` from ``booked_at`` until
    ``user_hold_end`` and ``pile_hold_end`` respectively.
    """

    def resolve_conflicts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        user_free_at, pile_free_at = {}, {}
        for batch in batches:
            fields, accepted = batch["_terms"].flatten(), []
            for user, pile, start, user_end, pile_end in zip(
                *(field.to_numpy().tolist() for field in fields), strict=True
            ):
                accepted.append(
                    start
                    >= max(user_free_at.get(user, start), pile_free_at.get(pile, start))
                )
                if accepted[-1]:
                    user_free_at[user], pile_free_at[pile] = user_end, pile_end
            yield batch.drop_columns("_terms").append_column(
                "accepted", pa.array(accepted, pa.bool_())
            )

    arrow_input = bookings.withColumn(
        "_terms",
        F.struct("user_id", "pile_id", booked_at, user_hold_end, pile_hold_end),
    )
    return arrow_input.mapInArrow(
        resolve_conflicts,
        StructType([*bookings.schema, StructField("accepted", BooleanType())]),
    )
