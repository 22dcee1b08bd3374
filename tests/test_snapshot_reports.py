import datetime as dt

import pytest

from snapkeep.plans import snapshot_reports as sr
from snapkeep.session import work_database
from tests.oracle import assert_same_rows, duck

CASES = [
    (sr.snapshot_key_quality, sr.SNAPSHOT_KEY_QUALITY_SQL),
    (sr.order_snapshot_validation, sr.ORDER_SNAPSHOT_VALIDATION_SQL),
    (sr.snapshot_daily_diff, sr.SNAPSHOT_DAILY_DIFF_SQL),
    (sr.order_status_transitions, sr.ORDER_STATUS_TRANSITIONS_SQL),
    (sr.shop_member_tier_changes, sr.SHOP_MEMBER_TIER_CHANGES_SQL),
    (sr.vanished_and_returned_orders, sr.VANISHED_AND_RETURNED_ORDERS_SQL),
    (sr.late_snapshot_rows, sr.LATE_SNAPSHOT_ROWS_SQL),
    (sr.daily_status_counts_by_shop, sr.DAILY_STATUS_COUNTS_BY_SHOP_SQL),
    (sr.hot_shop_detection, sr.HOT_SHOP_DETECTION_SQL),
    (sr.order_amount_corrections, sr.ORDER_AMOUNT_CORRECTIONS_SQL),
    (sr.shop_member_points_changes, sr.SHOP_MEMBER_POINTS_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    rows = assert_same_rows(query(spark, sf001), sql, sf001)
    # No order vanishes from the sf0.01 copies; every other report has rows there.
    assert rows > 0 or query is sr.vanished_and_returned_orders


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approximate_distinct_within_five_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = {r["date"]: r["approx_ids"] for r in sr.snapshot_distinct_orders_approx(spark, folder).collect()}
    exact = dict(duck(folder).sql("SELECT date, count(DISTINCT id) FROM ods_trade_order GROUP BY date").fetchall())
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    got = sr.order_amount_quantiles_approx(spark, sf001).collect()
    con = duck(sf001)
    for r in got:
        amounts = sorted(x[0] for x in con.sql(
            f"SELECT CAST(min(amount) AS DOUBLE) FROM ods_trade_order WHERE date = '{r['date']}' GROUP BY id"
        ).fetchall())
        n = len(amounts)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for a in amounts if a < v)
            hi = sum(1 for a in amounts if a <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["date"], q, v)


def test_validation_splits_rows_without_loss(spark):
    t = dt.datetime(2024, 3, 1)
    rows = [(1, "a", t, "20240301"), (2, "a", t, "20240301"), (2, "a", t, "20240301"), (3, "a", t, "20240301"), (3, "b", t, "20240301"),
            (3, "b", t, "20240301"), (4, "a", None, "20240301"), (None, "a", t, "20240301"), (None, "b", t, "20240301"), (3, "a", t, "20240302")]
    dated = spark.createDataFrame(rows, "id bigint, status string, created_at timestamp_ntz, date string")
    db = work_database(spark, "validation")
    report = sr.validate_snapshots(dated, f"{db}.bad", f"{db}.clean")
    assert {tuple(r) for r in report.collect()} == {
        ("20240301", 2, "repeated_row", 2), ("20240301", 3, "repeated_row", 3), ("20240301", 3, "conflicting_key", 3),
        ("20240301", 4, "null_created_at", 1), ("20240301", None, "conflicting_key", 2)}
    order = lambda found: sorted(map(tuple, found), key=str)
    assert order(spark.table(f"{db}.bad").select(dated.columns).collect()) == order(rows[3:9])
    assert order(spark.table(f"{db}.clean").select(dated.columns).collect()) == order([rows[0], rows[1], rows[9]])


def test_day_to_day_reports_leave_wide_text_behind(spark, sf0001):
    for report in (sr.snapshot_daily_diff, sr.order_status_transitions, sr.order_amount_corrections):
        plan = report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert not [line for line in plan.splitlines() if "remark" in line and ("Exchange" in line or "Window" in line)]
