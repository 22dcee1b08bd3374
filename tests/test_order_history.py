import pytest

from snapkeep.plans import order_history as oh
from tests.oracle import assert_same_rows

CASES = [
    (oh.order_history_merge, oh.ORDER_HISTORY_MERGE_SQL),
    (oh.history_closing_versions, oh.HISTORY_CLOSING_VERSIONS_SQL),
    (oh.history_opening_versions, oh.HISTORY_OPENING_VERSIONS_SQL),
    (oh.history_change_flags, oh.HISTORY_CHANGE_FLAGS_SQL),
    (oh.history_daily_changelog, oh.HISTORY_DAILY_CHANGELOG_SQL),
    (oh.history_state_counts, oh.HISTORY_STATE_COUNTS_SQL),
    (oh.history_current_versions, oh.HISTORY_CURRENT_VERSIONS_SQL),
    (oh.order_status_as_of, oh.ORDER_STATUS_AS_OF_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert assert_same_rows(query(spark, sf001), sql, sf001) > 0
