import pytest

from snapkeep.operators.history import bootstrap_history, merge_history
from snapkeep.plans import history_reports as hr
from snapkeep.sources.files import read_table
from snapkeep.sources.warehouse import snapshot_day
from tests.oracle import assert_same_rows

CASES = [
    (hr.most_changed_orders, hr.MOST_CHANGED_ORDERS_SQL),
    (hr.order_status_durations, hr.ORDER_STATUS_DURATIONS_SQL),
    (hr.history_integrity_report, hr.HISTORY_INTEGRITY_REPORT_SQL),
    (hr.member_refresh_diff, hr.MEMBER_REFRESH_DIFF_SQL),
    (hr.member_level_history, hr.MEMBER_LEVEL_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert assert_same_rows(query(spark, sf001), sql, sf001) > 0


def test_shop_member_history_equals_day_by_day_fold(spark, sf001):
    built = hr.shop_member_history_build(spark, sf001)
    dated = read_table(spark, sf001, "ods_shop_member")
    keys, tracked = list(hr.SHOP_MEMBER_KEYS), list(hr.SHOP_MEMBER_TRACKED)
    days = sorted(r[0] for r in dated.select("date").distinct().collect())
    cur = bootstrap_history(snapshot_day(dated, days[0]), keys).checkpoint()
    for d in days[1:]:
        cur = merge_history(cur, snapshot_day(dated, d), keys, tracked, d).checkpoint()
    assert built.exceptAll(cur).count() == 0 and cur.exceptAll(built).count() == 0


def test_reconciliation_against_day_by_day_fold(spark, sf001):
    got = {r["id"]: r for r in hr.history_snapshot_reconciliation(spark, sf001).collect()}
    cur = read_table(spark, sf001, "dwd_trade_order_zip")
    dated = read_table(spark, sf001, "ods_trade_order")
    for d in hr.RECONCILE_DAYS:
        cur = merge_history(cur, snapshot_day(dated, d), ["id"], ["status", "pay_status"], d).checkpoint()
    cur.createOrReplaceTempView("folded")
    snapshot_day(dated, "20240305").createOrReplaceTempView("snap")
    want = spark.sql("""
        WITH h AS (SELECT id, min(struct(status, pay_status)) AS v, count(*) AS n FROM folded
                   WHERE (start_at IS NULL OR start_at <= TIMESTAMP_NTZ '2024-03-06 12:00:00')
                     AND (expired_at IS NULL OR TIMESTAMP_NTZ '2024-03-06 12:00:00' <= expired_at) GROUP BY id),
             s AS (SELECT id, min(struct(status, pay_status)) AS v FROM snap GROUP BY id)
        SELECT coalesce(h.id, s.id) AS id FROM h FULL JOIN s ON h.id = s.id
        WHERE h.id IS NULL OR s.id IS NULL OR h.n > 1
           OR coalesce(h.v.status, '') <> coalesce(s.v.status, '')
           OR coalesce(h.v.pay_status, '') <> coalesce(s.v.pay_status, '')""").collect()
    assert set(got) == {r[0] for r in want}
