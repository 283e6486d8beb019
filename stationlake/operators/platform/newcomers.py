"""Users, stations and piles created by requests in the log.

Their creation does not depend on any other rule, so their ids are assigned first. They are then treated
as part of the snapshot, and any reference that predates their creation is treated as unknown.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.concurrency import run_concurrently
from stationlake.functions.columns import null_as_false, union_all
from stationlake.operators import accounts, fleet
from stationlake.operators.messages import arrival_order
from stationlake.operators.platform.bids import Snapshot
from stationlake.operators.ranking import get_next_id, with_global_row_number
from stationlake.sources.scratch import materialize


@dataclass(frozen=True)
class Newcomers:
    """New user, station and pile rows. Users and piles also have ``created_by``, the log position of the creating request."""

    users: DataFrame
    stations: DataFrame
    piles: DataFrame

    @classmethod
    def of(
        cls, snapshot: Snapshot, logins: DataFrame, station_requests: DataFrame
    ) -> "Newcomers":
        """Build the new rows from first logins and accepted station creation requests."""

        def build_users() -> DataFrame:
            first_id = get_next_id(snapshot.users, "user_id")
            users = accounts.build_new_users(
                accounts.count_attempts_per_phone(logins), snapshot.users, first_id
            )
            first_logins = logins.groupBy("phone").agg(
                F.min(arrival_order()).alias("created_by")
            )
            return materialize(users.drop("logins").join(first_logins, "phone"))

        def build_piles() -> DataFrame:
            piles = fleet.build_pile_rows(station_requests).drop(
                "station_name", "price_fen_per_kwh"
            )
            piles = piles.join(
                station_requests.select(
                    "station_id", arrival_order().alias("created_by")
                ),
                "station_id",
            )
            return with_global_row_number(
                piles,
                ["station_id", "pile_no"],
                "pile_id",
                get_next_id(snapshot.piles, "pile_id"),
            )

        new_users, new_piles = run_concurrently(
            station_requests.sparkSession, build_users, build_piles
        )
        return cls(new_users, fleet.build_station_rows(station_requests), new_piles)

    def added_to(self, snapshot: Snapshot) -> Snapshot:
        """Return a copy of the snapshot with the new rows appended."""
        return replace(
            snapshot,
            users=union_all(snapshot.users, self.users).drop("created_by"),
            stations=union_all(snapshot.stations, self.stations),
            piles=union_all(snapshot.piles, self.piles).drop("created_by"),
        )

    def timely_messages(self, messages: DataFrame) -> DataFrame:
        """Null out references to users and piles that did not exist yet when the message arrived."""
        for join_key, new_entities in (
            ("user_id", self.users),
            ("pile_id", self.piles),
        ):
            messages = messages.join(
                new_entities.select(join_key, "created_by"), join_key, "left"
            )
            entity_exists = ~null_as_false(arrival_order() < F.col("created_by"))
            messages = messages.withColumn(
                join_key, F.when(entity_exists, F.col(join_key))
            ).drop("created_by")
        return messages

    def timely_frames(self, frames: DataFrame) -> DataFrame:
        """Drop frames logged at or before their pile's creation time."""
        with_created_at = frames.join(
            self.piles.select("pile_id", "created_at"), "pile_id", "left"
        )
        return with_created_at.where(
            ~null_as_false(F.col("logged_at") <= F.col("created_at"))
        ).drop("created_at")
