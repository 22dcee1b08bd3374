"""Order history queries over a folder of tables.

The order history is keyed on ``id`` and tracks ``status`` and ``pay_status``
(NULL and '' are the same status text; otherwise text compares exactly).  The
stored history (``dwd_trade_order_zip``) carries legacy text bounds, which are
read as timestamps.  The dated order copies are ``ods_trade_order``.

Each ``*_SQL`` constant states the same result in plain SQL over the tables,
for checking the Spark plans with an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.operators import history as H
from snapkeep.plans.history_tables import (backfill_history_table, create_history_table, normalize_history_table,
                                           rebuild_history_table, refresh_history_table)
from snapkeep.session import work_database
from snapkeep.sources.files import read_table
from snapkeep.sources.warehouse import dated_days, snapshot_day

ORDER_KEYS = ("id",)
ORDER_TRACKED = ("status", "pay_status")
HISTORY_TABLE = "dwd_trade_order_zip"
DATED_TABLE = "ods_trade_order"
MERGE_DATE = "20240301"
AS_OF_INSTANT = "2024-02-15 12:00:00"


def order_history_merge(spark: SparkSession, tables: str, date: str = MERGE_DATE) -> DataFrame:
    """The next order history after folding day ``date`` into the stored history, in memory."""
    history = read_table(spark, tables, HISTORY_TABLE)
    snapshot = snapshot_day(read_table(spark, tables, DATED_TABLE), date)
    return H.merge_history(history, snapshot, ORDER_KEYS, ORDER_TRACKED, date)


def history_closing_versions(spark: SparkSession, tables: str, date: str = MERGE_DATE) -> DataFrame:
    """Closed part of the next history: versions already closed plus those ending on ``date``."""
    history = read_table(spark, tables, HISTORY_TABLE)
    snapshot = snapshot_day(read_table(spark, tables, DATED_TABLE), date)
    return H.closing_versions(history, snapshot, ORDER_KEYS, ORDER_TRACKED, date)


def history_opening_versions(spark: SparkSession, tables: str, date: str = MERGE_DATE) -> DataFrame:
    """Open part of the next history: one current version per order of day ``date``."""
    history = read_table(spark, tables, HISTORY_TABLE)
    snapshot = snapshot_day(read_table(spark, tables, DATED_TABLE), date)
    return H.opening_versions(history, snapshot, ORDER_KEYS, ORDER_TRACKED, date)


def history_change_flags(spark: SparkSession, tables: str, date: str = MERGE_DATE) -> DataFrame:
    """Per order: in the open history, in day ``date``'s snapshot, and whether it changed."""
    history = read_table(spark, tables, HISTORY_TABLE)
    snapshot = snapshot_day(read_table(spark, tables, DATED_TABLE), date)
    return H.change_flags(history, snapshot, ORDER_KEYS, ORDER_TRACKED)


def history_daily_changelog(spark: SparkSession, tables: str, date: str = MERGE_DATE) -> DataFrame:
    """Versions the fold of ``date`` closes and opens, as change events for downstream jobs."""
    history = read_table(spark, tables, HISTORY_TABLE)
    snapshot = snapshot_day(read_table(spark, tables, DATED_TABLE), date)
    return H.daily_changelog(history, snapshot, ORDER_KEYS, ORDER_TRACKED, date)


def history_state_counts(spark: SparkSession, tables: str, date: str = MERGE_DATE) -> DataFrame:
    """Open, closed and total version counts before and after folding ``date``."""
    history = read_table(spark, tables, HISTORY_TABLE)
    snapshot = snapshot_day(read_table(spark, tables, DATED_TABLE), date)
    merged = H.merge_history(history, snapshot, ORDER_KEYS, ORDER_TRACKED, date)

    def counts(df: DataFrame, stage: str) -> DataFrame:
        is_open = F.col(H.END).isNull()
        return df.agg(F.lit(stage).alias("stage"),
                      F.count(F.when(is_open, 1)).alias("open_rows"),
                      F.count(F.when(~is_open, 1)).alias("closed_rows"),
                      F.count(F.lit(1)).alias("total_rows"))

    return counts(H.normalize_bounds(history), "before").unionByName(counts(merged, "after"))


def history_current_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Current (open) versions of the stored order history, with timestamp bounds."""
    return H.current_versions(read_table(spark, tables, HISTORY_TABLE))


def order_status_as_of(spark: SparkSession, tables: str, instant: str = AS_OF_INSTANT) -> DataFrame:
    """Tracked state of each order at ``instant``, read from the stored history."""
    history = read_table(spark, tables, HISTORY_TABLE)
    return H.as_of(history, instant, ORDER_TRACKED, ORDER_KEYS)


# --- reference SQL --------------------------------------------------------------------------

# Stored history with its text bounds read as timestamps ('yyyy-MM-dd HH:mm:ss' plus up to 6 fraction digits).
BOUND_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?"
HISTORY_CTE = (
    "hist AS (SELECT * REPLACE ("
    f"CASE WHEN regexp_full_match(start_at, '{BOUND_REGEX}') THEN TRY_CAST(start_at AS TIMESTAMP) END AS start_at, "
    f"CASE WHEN regexp_full_match(expired_at, '{BOUND_REGEX}') THEN TRY_CAST(expired_at AS TIMESTAMP) END AS expired_at"
    ") FROM dwd_trade_order_zip)"
)
_SAME = ("coalesce(h.status, '') = coalesce(s.status, '') "
         "AND coalesce(h.pay_status, '') = coalesce(s.pay_status, '')")
_MERGE_CTES = (
    "WITH snap AS (SELECT DISTINCT * EXCLUDE (date) FROM ods_trade_order WHERE date = '20240301'), "
    + HISTORY_CTE + ", "
    "open_h AS (SELECT DISTINCT * FROM hist WHERE expired_at IS NULL), "
    "closed AS (SELECT DISTINCT * FROM hist WHERE expired_at IS NOT NULL) "
)
_CLOSING = (
    "SELECT * FROM closed UNION ALL "
    "SELECT h.* REPLACE (TIMESTAMP '2024-03-01 23:59:59.9' AS expired_at) "
    "FROM open_h h LEFT JOIN snap s ON h.id = s.id WHERE s.id IS NULL OR NOT (" + _SAME + ")"
)
_OPENING = (
    "SELECT s.*, CASE WHEN h.id IS NOT NULL AND " + _SAME + " THEN h.start_at "
    "ELSE TIMESTAMP '2024-03-02 00:00:00' END AS start_at, CAST(NULL AS TIMESTAMP) AS expired_at "
    "FROM snap s LEFT JOIN open_h h ON s.id = h.id"
)
ORDER_HISTORY_MERGE_SQL = _MERGE_CTES + _CLOSING + " UNION ALL " + _OPENING
HISTORY_CLOSING_VERSIONS_SQL = _MERGE_CTES + _CLOSING
HISTORY_OPENING_VERSIONS_SQL = _MERGE_CTES + _OPENING
HISTORY_CHANGE_FLAGS_SQL = (
    _MERGE_CTES +
    "SELECT coalesce(h.id, s.id) AS id, h.id IS NOT NULL AS in_history, s.id IS NOT NULL AS in_snapshot, "
    "NOT (h.id IS NOT NULL AND s.id IS NOT NULL AND " + _SAME + ") AS changed "
    "FROM (SELECT DISTINCT id, status, pay_status FROM open_h) h "
    "FULL OUTER JOIN (SELECT DISTINCT id, status, pay_status FROM snap) s ON h.id = s.id"
)
HISTORY_DAILY_CHANGELOG_SQL = (
    _MERGE_CTES +
    "SELECT h.id, 'closed' AS event, TIMESTAMP '2024-03-01 23:59:59.9' AS at, h.status, h.pay_status "
    "FROM open_h h LEFT JOIN snap s ON h.id = s.id WHERE s.id IS NULL OR NOT (" + _SAME + ") "
    "UNION ALL "
    "SELECT s.id, 'opened', TIMESTAMP '2024-03-02 00:00:00', s.status, s.pay_status "
    "FROM snap s LEFT JOIN open_h h ON s.id = h.id WHERE h.id IS NULL OR NOT (" + _SAME + ")"
)
HISTORY_STATE_COUNTS_SQL = (
    "WITH merged AS (" + ORDER_HISTORY_MERGE_SQL + "), " + HISTORY_CTE + " "
    "SELECT 'before' AS stage, count(*) FILTER (WHERE expired_at IS NULL) AS open_rows, "
    "count(*) FILTER (WHERE expired_at IS NOT NULL) AS closed_rows, count(*) AS total_rows FROM hist "
    "UNION ALL "
    "SELECT 'after', count(*) FILTER (WHERE expired_at IS NULL), count(*) FILTER (WHERE expired_at IS NOT NULL), "
    "count(*) FROM merged"
)
HISTORY_CURRENT_VERSIONS_SQL = "WITH " + HISTORY_CTE + " SELECT * FROM hist WHERE expired_at IS NULL"
HISTORY_LEGACY_NORMALIZE_SQL = "WITH " + HISTORY_CTE + " SELECT * FROM hist"
ORDER_STATUS_AS_OF_SQL = (
    "WITH " + HISTORY_CTE + " "
    "SELECT id, start_at, "
    "first(status ORDER BY status NULLS FIRST, pay_status NULLS FIRST) AS status, "
    "first(pay_status ORDER BY status NULLS FIRST, pay_status NULLS FIRST) AS pay_status FROM hist "
    "WHERE start_at <= TIMESTAMP '2024-02-15 12:00:00' "
    "AND (expired_at IS NULL OR TIMESTAMP '2024-02-15 12:00:00' <= expired_at) GROUP BY id, start_at"
)


# --- stored order history tables ------------------------------------------------------------

def refresh_order_history(spark: SparkSession, history_table: str, snapshot_table: str, date: str) -> None:
    """Daily job: fold business date ``date`` of the dated order table into the stored order history."""
    refresh_history_table(spark, history_table, snapshot_table, ORDER_KEYS, ORDER_TRACKED, date)


def order_history_bootstrap(spark: SparkSession, tables: str, date: str = MERGE_DATE) -> DataFrame:
    """Create a new order history table from day ``date``; each order opens at its creation time."""
    target = f"{work_database(spark, 'order_history')}.order_history"
    snapshot = snapshot_day(read_table(spark, tables, DATED_TABLE), date)
    create_history_table(spark, snapshot, target, ORDER_KEYS)
    return spark.table(target)


def order_history_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Fold every dated order copy, in date order, into the stored history and write the result."""
    dated = read_table(spark, tables, DATED_TABLE)
    target = f"{work_database(spark, 'order_history')}.order_history"
    backfill_history_table(spark, read_table(spark, tables, HISTORY_TABLE), dated, target,
                           ORDER_KEYS, ORDER_TRACKED, dated_days(dated))
    return spark.table(target)


def order_history_rebuild(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the order history from the dated copies alone and write it."""
    dated = read_table(spark, tables, DATED_TABLE)
    target = f"{work_database(spark, 'order_history')}.order_history"
    rebuild_history_table(spark, dated, target, ORDER_KEYS, ORDER_TRACKED, dated_days(dated))
    return spark.table(target)


def history_legacy_normalize(spark: SparkSession, tables: str) -> DataFrame:
    """Migrate the stored order history to timestamp bounds in a new table, keeping every row."""
    target = f"{work_database(spark, 'order_history')}.order_history"
    normalize_history_table(spark, read_table(spark, tables, HISTORY_TABLE), target)
    return spark.table(target)
