"""Reloads, restarts and late files must never publish or hide a wrong history."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapkeep.plans import publish as P
from snapkeep.plans.history_reports import order_status_durations
from snapkeep.plans.loads import load_table, write_staged
from snapkeep.plans.snapshot_reports import vanished_and_returned_orders
from snapkeep.session import fresh_folder, work_database
from snapkeep.sources.jdbc import FrameSource, plan_split

HISTORY = "id bigint, status string, start_at timestamp_ntz, expired_at timestamp_ntz"
T0 = dt.datetime(2024, 1, 1)


@pytest.fixture()
def db(spark):
    return work_database(spark, "restarts-test")


def history(spark, name, rows):
    spark.createDataFrame(rows, HISTORY).write.format("orc").saveAsTable(name)


def snapshot(spark, name, rows):
    spark.createDataFrame(rows, "id bigint, status string").write.mode("overwrite").saveAsTable(name)


def open_rows(spark, name):
    return {(r["id"], r["status"]) for r in spark.table(name).where("expired_at is null").collect()}


def test_orders_that_return_and_that_never_do(spark):
    folder = fresh_folder(spark, "vanished-test")
    days = {1: "134", 2: "1", 3: "1234"}
    rows = [(i, f"2024030{d}") for i, present in days.items() for d in present]
    spark.createDataFrame(rows, "id bigint, date string").write.parquet(f"{folder}/ods_trade_order.parquet")
    found = {tuple(r) for r in vanished_and_returned_orders(spark, folder).collect()}
    assert found == {(1, "20240301", "20240302", "20240303"), (2, "20240301", "20240302", None)}


def test_durations_beyond_64_bits_are_summed(spark):
    folder = fresh_folder(spark, "durations-test")
    far = dt.datetime(9999, 1, 1)
    spark.createDataFrame([(i, "DONE", dt.datetime(2, 1, 1), far) for i in range(60)], HISTORY).write.parquet(f"{folder}/dwd_trade_order_zip.parquet")
    row = order_status_durations(spark, folder).first()
    assert row["versions"] == 60 and row["avg_seconds"] == pytest.approx((far - dt.datetime(2, 1, 1)).total_seconds())


def test_an_outlying_id_does_not_put_the_read_into_one_task(spark):
    rows = spark.range(200_000).union(spark.range(9_000_000_000_000, 9_000_000_000_001))
    source = FrameSource(rows.withColumn("text", F.repeat(F.sha2(F.col("id").cast("string"), 256), 8)))
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        read = source.read(plan_split("id", *source.bounds("id"), 4_000_000, 100))
        sizes = [r["count"] for r in read.groupBy(F.spark_partition_id()).agg(F.count("*").alias("count"), F.max("text")).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    assert sum(sizes) == 200_001 and max(sizes) < 150_000


def test_a_source_column_named_like_the_partition_is_refused_in_any_case(spark, db):
    with pytest.raises(ValueError):
        load_table(spark, spark.createDataFrame([(1, "x")], "id bigint, DATE string"), f"{db}.t", "20240301")
    assert not spark.catalog.tableExists(f"{db}.t")


def test_a_lost_create_race_leaves_the_other_table(spark, db, monkeypatch):
    spark.range(3).write.saveAsTable(f"{db}.t")
    exists = type(spark.catalog).tableExists
    before = [False]  # the first look comes before the other job's table
    monkeypatch.setattr(type(spark.catalog), "tableExists", lambda self, *a: before.pop() if before else exists(self, *a))
    with pytest.raises(Exception):
        P.create_only(spark, spark.range(5).toDF("id"), f"{db}.t", "parquet")
    monkeypatch.undo()
    assert spark.table(f"{db}.t").count() == 3


def test_a_failing_full_refresh_keeps_the_old_rows(spark, db, monkeypatch):
    load_table(spark, spark.range(3).toDF("id"), f"{db}.t")
    bad = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error("made up for the test").cast("bigint")).otherwise(F.col("id")).alias("id"))
    bad.createOrReplaceTempView("failing_rows")
    with pytest.raises(Exception):
        write_staged(spark, "failing_rows", f"{db}.t")
    assert spark.table(f"{db}.t").count() == 3
