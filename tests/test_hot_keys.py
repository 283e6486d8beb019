"""Data skew tests: a hot key with a third of all rows is split across tasks, and results match sequential processing."""

import random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from stationlake.functions.columns import join_skewed_summary
from stationlake.operators import booking, timeline
from stationlake.operators.components import connected_components
from stationlake.operators.ranking import with_global_row_number
from stationlake.operators.spending import apply_debits_in_order
from stationlake.operators.timeline import LAST, MAX, SLICE_COLUMN, SUM, Timeline
from stationlake.session import FOLD_ROWS_CONF, HOT_KEY_ROWS_CONF
from tests.support.compare import assert_same_rows, collect_sorted_values
from tests.support.tables import at


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame where a third of the keys are 0, a sixth are null, and a fifth of the values are null."""
    row_id = F.col("id")
    return spark.range(num_rows).select(
        F.when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 997).alias("key"),
        F.xxhash64(row_id).alias("turn"),
        F.when(row_id % 5 > 0, row_id % 101 - 50).alias("value"),
    )


def test_sliced_scans_match_window_functions(harsh_session):
    skewed_df = make_skewed_df(harsh_session, 3000)
    sliced = Timeline.of(skewed_df, ["key"], ["turn"])
    scanned = sliced.scan(
        number=timeline.row_number(),
        total=timeline.running(SUM, "value"),
        last=timeline.aggregate_preceding(LAST, "value"),
        most=timeline.overall(MAX, "value"),
        before=timeline.lag_value("value"),
        after=timeline.lead_value("value"),
    )
    window = Window.partitionBy("key").orderBy("turn")
    expected_columns = {
        "number": F.row_number().over(window),
        "total": F.sum("value").over(window),
        "last": F.last("value", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "most": F.max("value").over(Window.partitionBy("key")),
        "before": F.lag("value").over(window),
        "after": F.lead("value").over(window),
    }
    assert sliced.is_split
    assert_same_rows(scanned.rows, skewed_df.withColumns(expected_columns))


def test_default_config_keeps_each_slice_below_half_of_hot_key_rows(spark):
    hot_df = Timeline.of(make_skewed_df(spark, 600_000), ["key"], ["turn"]).hot
    assert (
        hot_df.groupBy("key", SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < 100_000
    )


def test_uniformly_distributed_keys_are_not_split(spark):
    assert not Timeline.of(
        spark.range(600_000).withColumn("key", F.col("id") % 997), ["key"], ["id"]
    ).is_split


def test_query_plan_stays_small_with_thousands_of_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8000")
    session.conf.set(HOT_KEY_ROWS_CONF, "100")
    hot_df = Timeline.of(make_skewed_df(session, 3000), ["key"], ["turn"]).hot
    assert hot_df.count() >= 1500


def test_uses_skew_join_when_summary_is_too_large_to_broadcast(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skewed_df = make_skewed_df(session, 60_000).dropna(subset="key")
    joined_df = join_skewed_summary(skewed_df, skewed_df.groupBy("key").count(), "key")

    assert len(joined_df.toArrow()) == 50_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("funds", [900, 20_000])
def test_hot_key_debits_match_sequential_balance_checks(harsh_session, funds):
    rng = random.Random(funds)
    debits = [
        {
            "user_id": 1,
            "turn": seq,
            "amount_fen": rng.choice([1, 7, 90, 800, -20]),
            "token": rng.randrange(90),
        }
        for seq in range(120)
    ]
    balance, accepted_by_token = funds, {}
    for debit in debits:
        if debit["token"] not in accepted_by_token and debit["amount_fen"] <= balance:
            balance -= debit["amount_fen"]
            accepted_by_token[debit["token"]] = debit["turn"]

    debits_df = harsh_session.createDataFrame(pa.Table.from_pylist(debits)).withColumn(
        "funds_fen", F.lit(funds)
    )
    result_df = apply_debits_in_order(
        Timeline.of(debits_df, ["user_id"], ["turn"])
    ).rows
    assert collect_sorted_values(result_df.where("accepted"), "turn") == list(
        accepted_by_token.values()
    )


def test_null_debit_amount_fails_the_job(spark):
    debits_df = spark.sql(
        "SELECT 1 AS user_id, 1 AS turn, CAST(NULL AS long) AS amount_fen, 9L AS funds_fen, 1 AS token"
    )
    with pytest.raises(PySparkException, match="cannot decide"):
        apply_debits_in_order(
            Timeline.of(debits_df, ["user_id"], ["turn"])
        ).rows.collect()


@pytest.mark.parametrize("leg_rows", [1500, 100_000])
def test_long_conflict_chain_admits_alternating_bookings(spark, leg_rows):
    session = spark.newSession()
    for conf_key in (HOT_KEY_ROWS_CONF, FOLD_ROWS_CONF):
        session.conf.set(conf_key, leg_rows)
    chain = [
        {
            "message_id": n,
            "received_at": at(n),
            "user_id": n // 2,
            "pile_id": (n + 1) // 2,
        }
        for n in range(3000)
    ]
    outcomes_df = booking.resolve_admission(
        session.createDataFrame(pa.Table.from_pylist(chain))
    )
    assert collect_sorted_values(
        outcomes_df.where("outcome = 'admitted'"), "message_id"
    ) == list(range(0, 3000, 2))


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(100, 120)),
        (900, 900),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in [*range(101, 120), 500]),
    ]
    assert collect_sorted_values(components_df, "node", "component") == expected


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_global_row_number(
        session.range(1000), [F.desc("id")], "number", first=10
    )
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_values(numbered_df, "id", "number") == [
        (row_id, 1009 - row_id) for row_id in range(1000)
    ]
