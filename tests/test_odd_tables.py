"""The queries on the small tables with NULLs, repeated rows and repeated keys."""

import pytest
from pyspark.errors import PySparkException

from snapkeep.plans import history_reports as hr
from snapkeep.plans import order_history as oh
from snapkeep.plans import snapshot_reports as sr
from snapkeep.plans import source_copies as sc
from tests.oracle import assert_same_rows

MATCHING = [
    (oh.history_current_versions, oh.HISTORY_CURRENT_VERSIONS_SQL),
    (oh.order_status_as_of, oh.ORDER_STATUS_AS_OF_SQL),
    (oh.history_legacy_normalize, oh.HISTORY_LEGACY_NORMALIZE_SQL),
    (sc.split_key_bounds, sc.SPLIT_KEY_BOUNDS_SQL),
    (sc.split_range_row_counts, sc.SPLIT_RANGE_ROW_COUNTS_SQL),
    (sc.source_target_count_check, sc.SOURCE_TARGET_COUNT_CHECK_SQL),
    (sc.align_members, sc.ALIGN_MEMBERS_SQL),
    (sr.snapshot_key_quality, sr.SNAPSHOT_KEY_QUALITY_SQL),
    (sr.order_snapshot_validation, sr.ORDER_SNAPSHOT_VALIDATION_SQL),
    (sr.snapshot_daily_diff, sr.SNAPSHOT_DAILY_DIFF_SQL),
    (sr.order_status_transitions, sr.ORDER_STATUS_TRANSITIONS_SQL),
    (sr.shop_member_tier_changes, sr.SHOP_MEMBER_TIER_CHANGES_SQL),
    (sr.vanished_and_returned_orders, sr.VANISHED_AND_RETURNED_ORDERS_SQL),
    (sr.late_snapshot_rows, sr.LATE_SNAPSHOT_ROWS_SQL),
    (sr.daily_status_counts_by_shop, sr.DAILY_STATUS_COUNTS_BY_SHOP_SQL),
    (sr.hot_shop_detection, sr.HOT_SHOP_DETECTION_SQL),
    (hr.most_changed_orders, hr.MOST_CHANGED_ORDERS_SQL),
    (hr.order_status_durations, hr.ORDER_STATUS_DURATIONS_SQL),
    (hr.history_integrity_report, hr.HISTORY_INTEGRITY_REPORT_SQL),
    (hr.member_refresh_diff, hr.MEMBER_REFRESH_DIFF_SQL),
]


@pytest.mark.parametrize("query,sql", MATCHING, ids=[q.__name__ for q, _ in MATCHING])
def test_matches_reference_sql_on_odd_tables(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), sql, odd)


def test_fold_of_a_day_with_a_conflicting_key_fails(spark, odd):
    # The odd copy of 20240301 holds one order twice with different values.
    with pytest.raises(PySparkException, match="different rows for key id="):
        oh.order_history_merge(spark, odd).collect()
