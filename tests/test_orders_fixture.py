"""A three-day order history derived from the orders table, with known counts per state.

The snapshots are derived from ``orders`` by the last digit of the key: 0 vanishes on day 1 and returns,
1 changes status and back, 2 loses its priority and gets it back, 3 changes price only, 9 is new on day 1.
"""

import os

from pyspark.sql import functions as F

from snapkeep.operators.history import END, bootstrap_history, closing_versions, merge_history, opening_versions
from snapkeep.plans import publish as P
from snapkeep.plans.history_tables import create_history_table, merge_history_tables, refresh_history_table
from snapkeep.session import work_database

KEYS, TRACKED = ["o_orderkey"], ["o_orderstatus", "o_orderpriority"]


def snapshots(spark, sf001):
    orders = spark.read.parquet(os.path.join(sf001, "orders.parquet"))
    s2 = orders.select("o_orderkey", "o_orderstatus", "o_orderpriority", "o_totalprice",
                       F.col("o_orderdate").alias("created_at"))
    digit = F.col("o_orderkey") % 10
    s0 = s2.where(digit != 9)
    s1 = s2.where(digit != 0).select(
        "o_orderkey",
        F.when(digit == 1, F.lit("X")).otherwise(F.col("o_orderstatus")).alias("o_orderstatus"),
        F.when(digit == 2, F.lit(None)).otherwise(F.col("o_orderpriority")).alias("o_orderpriority"),
        F.when(digit == 3, F.col("o_totalprice") + 1).otherwise(F.col("o_totalprice")).alias("o_totalprice"),
        "created_at")
    return s0, s1, s2


def counts(df):
    r = df.agg(F.count(F.when(F.col(END).isNull(), 1)), F.count(F.when(F.col(END).isNotNull(), 1))).collect()[0]
    return r[0], r[1]


def test_three_days_in_memory(spark, sf001):
    s0, s1, s2 = snapshots(spark, sf001)
    h0 = bootstrap_history(s0, KEYS)
    h1 = merge_history(h0, s1, KEYS, TRACKED, "20240101").checkpoint()
    h2 = merge_history(h1, s2, KEYS, TRACKED, "20240102")
    assert counts(h0) == (13_500, 0)
    assert counts(h1) == (13_500, 4_500)
    assert counts(h2) == (15_000, 7_500)
    # Closed versions never change, and the merge is its closing part plus its opening part.
    closed_before = h1.where(F.col(END).isNotNull())
    assert closed_before.exceptAll(h2).count() == 0
    parts = closing_versions(h1, s2, KEYS, TRACKED, "20240102").unionByName(
        opening_versions(h1, s2, KEYS, TRACKED, "20240102"))
    assert parts.exceptAll(h2).count() == 0 and h2.exceptAll(parts).count() == 0


def test_three_days_stored(spark, sf001, capsys):
    s0, s1, s2 = snapshots(spark, sf001)
    db = work_database(spark, "orders-fixture")
    hist, snap = f"{db}.order_history", f"{db}.order_snapshots"
    create_history_table(spark, s0, hist, KEYS)
    s1.withColumn("date", F.lit("20240101")).unionByName(s2.withColumn("date", F.lit("20240102"))) \
        .write.partitionBy("date").saveAsTable(snap)
    preview = merge_history_tables(spark, hist, snap, KEYS, TRACKED, "20240101")
    assert counts(preview) == (13_500, 4_500) and counts(spark.table(hist)) == (13_500, 0)
    # Only partition 20240101 of the snapshot table is read.
    preview.explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(date" in plan and "(date" in plan and "= 20240101)]" in plan
    refresh_history_table(spark, hist, snap, KEYS, TRACKED, "20240101")
    refresh_history_table(spark, hist, snap, KEYS, TRACKED, "20240102")
    assert counts(spark.table(hist)) == (15_000, 7_500)
    assert P.table_format(spark, hist) == "orc"
