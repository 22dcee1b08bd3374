"""Catching up with the source, archives of dated copies, and summaries that add up; small rows are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapkeep.operators.alignment import align_to_target
from snapkeep.plans import archive, span_profiles
from snapkeep.plans.catch_up import KeyRange, catch_up, differing_ranges
from snapkeep.session import work_database
from snapkeep.sources.warehouse import snapshot_day
from tests.oracle import assert_same_rows

CATCH_UP_SQL = """
WITH copy AS (SELECT DISTINCT * EXCLUDE (date) FROM ods_trade_order WHERE date = '20240314'),
src AS (SELECT id, order_no, member_id, CAST(shop_id AS BIGINT) AS shop_id, status, pay_status, amount, coupon_code, remark, created_at, updated_at FROM trade_order_src),
same AS (SELECT id FROM copy GROUP BY id HAVING count(*) = 1 INTERSECT SELECT id FROM (SELECT * FROM copy INTERSECT SELECT * FROM src))
SELECT coalesce(s.id, c.id) AS id, CASE WHEN c.id IS NULL THEN 'insert' WHEN s.id IS NULL THEN 'delete' ELSE 'update' END AS change, s.* EXCLUDE (id)
FROM src s FULL JOIN (SELECT DISTINCT id FROM copy) c ON s.id = c.id WHERE coalesce(s.id, c.id) NOT IN (SELECT id FROM same)"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_catch_up_moves_what_differs(spark, request, folder):
    tables = request.getfixturevalue(folder)
    name = f"{work_database(spark, 'catch-up')}.copies"
    dated, source = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("ods_trade_order", "trade_order_src"))
    dated.write.partitionBy("date").saveAsTable(name)
    changes, ranges = catch_up(spark, source, name, "id", "20240315")
    assert assert_same_rows(changes, CATCH_UP_SQL, tables) > 0 and ranges
    new, want = snapshot_day(spark.table(name), "20240315"), align_to_target(source, dated.drop("date").schema)
    assert new.exceptAll(want).count() == 0 == want.exceptAll(new).count()
    assert spark.table(name).where("date < '20240315'").count() == dated.count()


def test_only_differing_ranges_are_compared(spark):
    copy = spark.range(10_000).selectExpr("id", "id * 2 as v")
    source = copy.where("id <> 17").withColumn("v", F.when(F.col("id") == 7001, -1).otherwise(F.col("v")))
    ranges = differing_ranges(source, copy, "id")
    assert len(ranges) == 2
    assert 17 < ranges[0].high < 60 and 6960 < ranges[1].low <= 7001 < ranges[1].high < 7040
    assert differing_ranges(copy, copy, "id") == []
    more = source.union(spark.createDataFrame([(None, 1), (9 * 10**12, 5), (-4, 0)], "id long, v long"))
    assert KeyRange(None, ranges[0].high) in differing_ranges(more, copy, "id")
    assert len(differing_ranges(more, copy, "id")) == 3


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_archive_restores_every_date(spark, request, folder):
    tables = request.getfixturevalue(folder)
    table = archive.order_copies_archive(spark, tables)
    assert assert_same_rows(table, archive.ORDER_COPIES_ARCHIVE_SQL, tables) > 0
    dated = spark.read.parquet(f"{tables}/ods_trade_order.parquet")
    for day in ("20240301", "20240311", "20240314"):
        want, got = snapshot_day(dated, day), archive.restored(table, day)
        assert got.exceptAll(want).count() == 0 == want.exceptAll(got).count()


def test_span_profiles_keep_their_bounds(spark, sf001):
    found = span_profiles.order_span_profiles(spark, sf001).toPandas()
    rows = spark.read.parquet(f"{sf001}/ods_trade_order.parquet").select("date", "id", F.col("amount").cast("double")).dropDuplicates(["date", "id"]).toPandas()
    assert len(found) == 2 * rows["date"].nunique()
    for p in found.itertuples():
        span = rows[(rows["date"].astype(int) > int(p.date) - p.span_days) & (rows["date"] <= p.date)]
        assert abs(p.approx_orders - span["id"].nunique()) <= 0.05 * span["id"].nunique()
        amounts = np.sort(span["amount"].to_numpy())
        for name, q in span_profiles.QUANTILES.items():
            low, high = (np.searchsorted(amounts, getattr(p, name), side) / len(amounts) for side in ("left", "right"))
            assert low - 0.01 <= q <= high + 0.01


def test_a_summary_is_replaced_when_its_date_is_loaded_again(spark):
    name = f"{work_database(spark, 'profiles')}.days"
    day = lambda n, date: spark.range(n).selectExpr("id", "id as amount", f"'{date}' as date")
    span_profiles.store_summaries(spark, day(10, "20240229").union(day(50, "20240301")), name, ["20240229", "20240301"])
    span_profiles.store_summaries(spark, day(20, "20240301"), name, ["20240301"])
    found = {(r["date"], r["span_days"]): r["approx_orders"] for r in span_profiles.span_profiles(spark.table(name), (1, 2)).collect()}
    assert {k: round(v) for k, v in found.items()} == {("20240229", 1): 10, ("20240229", 2): 10, ("20240301", 1): 20, ("20240301", 2): 20}
