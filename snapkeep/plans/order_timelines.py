"""Order histories on a time axis: states from the change log, orders by status and day, statuses by member level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapkeep.operators.timelines import counts_by_day, distinct_versions, history_from_changes, split_by_timeline, value_timeline
from snapkeep.plans import publish as P
from snapkeep.plans.history_tables import CLEAN, HISTORY_FORMAT
from snapkeep.plans.order_history import DATED_TABLE, HISTORY_CTE, HISTORY_TABLE, ORDER_TRACKED
from snapkeep.session import work_database
from snapkeep.sources.files import read_table

#: The last day of the report over the stored history.
REPORT_UNTIL = "20240229"

ORDER_STATUS_COUNTS_BY_DAY_SQL = "WITH " + HISTORY_CTE + """, versions AS (SELECT DISTINCT * FROM hist WHERE start_at IS NOT NULL),
days AS (SELECT unnest(generate_series((SELECT min(start_at)::DATE FROM versions), DATE '2024-02-29', INTERVAL 1 DAY)) + INTERVAL 12 HOUR AS noon)
SELECT strftime(noon, '%Y%m%d') AS date, status, count(*) AS orders, CAST(sum(amount) AS DECIMAL(22,2)) AS amount
FROM days JOIN versions ON start_at <= noon AND (expired_at IS NULL OR noon <= expired_at) GROUP BY ALL"""

# Cuts every order version at all bounds of its member's versions, then joins neighbouring pieces with equal levels.
ORDER_LEVEL_HISTORY_SQL = "WITH " + HISTORY_CTE + """, orders AS (
  SELECT row_number() OVER () AS n, id, member_id, status, pay_status, start_at AS s, coalesce(expired_at + INTERVAL 100 MILLISECOND, TIMESTAMP '9999-01-01') AS e
  FROM (SELECT DISTINCT * FROM hist) WHERE start_at IS NOT NULL),
levels AS (SELECT id, level, start_at AS s, expired_at, coalesce(expired_at + INTERVAL 100 MILLISECOND, TIMESTAMP '9999-01-01') AS e FROM dwd_member_zip),
cuts AS (
  SELECT n, s AS t FROM orders WHERE s < e
  UNION SELECT n, l.s FROM orders o JOIN levels l ON l.id = o.member_id AND l.s > o.s AND l.s < o.e
  UNION SELECT n, l.e FROM orders o JOIN levels l ON l.id = o.member_id AND l.e > o.s AND l.e < o.e),
pieces AS (
  SELECT n, t, coalesce(first(level ORDER BY l.s DESC, l.expired_at DESC NULLS FIRST, level DESC NULLS LAST), '') AS level
  FROM cuts JOIN orders o USING (n) LEFT JOIN levels l ON l.id = o.member_id AND l.s <= t AND t < l.e GROUP BY n, t),
starts AS (SELECT * FROM pieces QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY n ORDER BY t)),
periods AS (SELECT n, t, level, lead(t) OVER (PARTITION BY n ORDER BY t) AS after FROM starts)
SELECT id, member_id, status, pay_status, level, t AS start_at,
       CASE WHEN coalesce(after, e) < TIMESTAMP '9999-01-01' THEN coalesce(after, e) - INTERVAL 100 MILLISECOND END AS expired_at
FROM periods JOIN orders USING (n)"""

ORDER_CHANGE_HISTORY_SQL = """
WITH log AS (SELECT DISTINCT ON (log_id) * FROM trade_order_log),
numbered AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at, log_id) AS n FROM log),
events AS (
  SELECT changed_at AS since, log_id AS seq, change = 'delete' AS gone, * EXCLUDE (log_id, change, changed_at, n) FROM numbered WHERE change <> 'update_before'
  UNION ALL SELECT created_at, -1, false, * EXCLUDE (log_id, change, changed_at, n) FROM numbered WHERE n = 1 AND change IN ('update_before', 'delete') AND created_at < changed_at
  UNION ALL BY NAME SELECT created_at AS since, -1 AS seq, false AS gone, * FROM trade_order_src WHERE id NOT IN (SELECT id FROM log)),
states AS (SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY id, since ORDER BY seq DESC) = 1),
lined AS (
  SELECT *, lead(since) OVER w AS until, coalesce(NOT gone AND NOT lag(gone) OVER w AND coalesce(status, '') = coalesce(lag(status) OVER w, '')
            AND coalesce(pay_status, '') = coalesce(lag(pay_status) OVER w, ''), false) AS same FROM states WINDOW w AS (PARTITION BY id ORDER BY since)),
runs AS (SELECT *, sum(CASE WHEN same THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY since) AS run FROM lined)
SELECT id, order_no, member_id, CAST(shop_id AS BIGINT) AS shop_id, status, pay_status, amount, coupon_code, remark, created_at, updated_at,
       min(since) OVER (PARTITION BY id, run) AS start_at, until AS expired_at
FROM runs WHERE NOT gone QUALIFY since = max(since) OVER (PARTITION BY id, run)"""


def order_status_counts_by_day(spark: SparkSession, tables: str, until: str = REPORT_UNTIL) -> DataFrame:
    """Orders in each status at noon of every day, and what they were worth, from the stored history alone."""
    return counts_by_day(read_table(spark, tables, HISTORY_TABLE), "status", "amount", until)


def order_level_history(spark: SparkSession, tables: str) -> DataFrame:
    """Which status every order had while its member had which level, and when."""
    orders = distinct_versions(read_table(spark, tables, HISTORY_TABLE), ["id", "member_id", "status", "pay_status", "start_at", "expired_at"])
    levels = value_timeline(read_table(spark, tables, "dwd_member_zip"), "id", "level").withColumnRenamed("id", "member_id")
    return split_by_timeline(orders, levels, "member_id", "level")


def order_change_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build the order history from the source's change log, every state of a day included, as a new table."""
    copy = read_table(spark, tables, DATED_TABLE).drop("date").schema
    source, log = (read_table(spark, tables, name) for name in ("trade_order_src", "trade_order_log"))
    typed = lambda df: df.withColumns({f.name: df[f.name].cast(f.dataType) for f in copy.fields})
    target = f"{work_database(spark, 'order_history')}.order_changes"
    P.create_only(spark, history_from_changes(typed(log), typed(source), "id", ORDER_TRACKED, copy.names), target, HISTORY_FORMAT, extra={CLEAN: "true"})
    return spark.table(target)
