"""Histories on a time axis against SQL that counts and cuts them plainly, and on small rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapkeep.operators.timelines import history_from_changes, split_by_timeline, value_timeline
from snapkeep.plans import order_timelines as ot
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [(ot.order_status_counts_by_day, ot.ORDER_STATUS_COUNTS_BY_DAY_SQL),
                                       (ot.order_level_history, ot.ORDER_LEVEL_HISTORY_SQL),
                                       (ot.order_change_history, ot.ORDER_CHANGE_HISTORY_SQL)])
def test_matches_reference_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same_rows(query(spark, tables), sql, tables) > 0


def test_change_history_at_midnight_equals_each_copy(spark, sf001):
    history = ot.order_change_history(spark, sf001)
    dated = spark.read.parquet(f"{sf001}/ods_trade_order.parquet").where("date < '20240314'")
    source = spark.read.parquet(f"{sf001}/trade_order_src.parquet").select(history.drop("start_at", "expired_at").columns)
    now = history.where("expired_at is null").drop("start_at", "expired_at")
    assert now.exceptAll(source).count() == 0 == source.exceptAll(now).count()
    # A copy is read some hours after midnight; orders that changed or were created in these hours are left out.
    log = spark.read.parquet(f"{sf001}/trade_order_log.parquet").select("id", F.date_format(F.col("changed_at") - F.expr("INTERVAL 1 DAY"), "yyyyMMdd").alias("date")).distinct()
    kept = lambda df: df.join(log, ["id", "date"], "left_anti").select("id", "date", F.coalesce("status", F.lit("")), F.coalesce("pay_status", F.lit(""))).distinct()
    midnight = F.to_timestamp_ntz(F.date_add(F.to_date("date", "yyyyMMdd"), 1).cast("string"))
    seen = history.crossJoin(F.broadcast(dated.select("date").distinct())).where((F.col("start_at") < midnight) & (F.col("expired_at").isNull() | (F.col("expired_at") >= midnight)))
    assert kept(seen).exceptAll(kept(dated)).count() == 0 == kept(dated).exceptAll(kept(seen)).count()


def test_member_with_very_many_orders(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    members = spark.createDataFrame([(1, "L1", day(1), day(5)), (1, None, day(3), day(4)), (1, "L2", day(10), None), (1, "L2", day(8), day(20))],
                                    "member_id long, level string, start_at timestamp_ntz, expired_at timestamp_ntz")
    orders = spark.range(20_000).selectExpr("id", "1L as member_id", "timestamp_ntz'2024-01-02' as start_at", "cast(null as timestamp_ntz) as expired_at")
    found = split_by_timeline(orders, value_timeline(members, "member_id", "level"), "member_id", "level")
    periods = found.groupBy("level", "start_at", "expired_at").count().orderBy("start_at").collect()
    tenth = dt.timedelta(milliseconds=100)
    assert [tuple(p) for p in periods] == [("L1", day(2), day(3) - tenth, 20_000), ("", day(3), day(4), 20_000), ("L1", day(4) + tenth, day(5), 20_000),
                                           ("", day(5) + tenth, day(8) - tenth, 20_000), ("L2", day(8), None, 20_000)]


def test_states_of_one_day(spark):
    at = lambda h: dt.datetime(2024, 3, 1, h)
    schema = "log_id long, change string, changed_at timestamp_ntz, id long, status string, note string, created_at timestamp_ntz"
    log = [(1, "update_before", at(1), 1, "a", "x", at(0)), (2, "update_after", at(1), 1, "b", "x", at(0)), (3, "update_after", at(1), 1, "c", "y", at(0)),
           (5, "update_after", at(2), 1, "c", "z", at(0)), (6, "delete", at(3), 1, "c", "z", at(0)), (7, "insert", at(4), 1, "c", "w", at(0)),
           (8, "insert", at(5), 2, None, "n", at(5)), (9, "update_after", at(6), 2, "", "m", at(5))]
    source = spark.createDataFrame([(1, "c", "w", at(0)), (2, "", "m", at(5)), (3, "s", None, at(2))], "id long, status string, note string, created_at timestamp_ntz")
    found = history_from_changes(spark.createDataFrame(log + log[2:5], schema), source, "id", ["status"], source.columns)
    assert {(r[0], r[1], r[2], r[4], r[5]) for r in found.collect()} == {
        (1, "a", "x", at(0), at(1)), (1, "c", "z", at(1), at(3)), (1, "c", "w", at(4), None), (2, "", "m", at(5), None), (3, "s", None, at(2), None)}
