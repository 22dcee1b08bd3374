"""The member history kept by another tool: compact it, take it over, and report orders by member level."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.functions.compare import blank_text
from snapkeep.operators.compaction import compact_history
from snapkeep.operators.fold import fold_days
from snapkeep.operators.history import BOUNDS, END, START, normalize_bounds
from snapkeep.operators.referrals import reach
from snapkeep.plans import publish as P
from snapkeep.plans.history_tables import CLEAN, HISTORY_FORMAT, LAST_DATE, STOPPED_AT
from snapkeep.session import work_database
from snapkeep.sources.files import read_table
from snapkeep.sources.warehouse import PARTITION_COLUMN, dated_days

log = logging.getLogger(__name__)

MEMBER_HISTORY = "dwd_member_zip"
MEMBER_KEYS = ("id",)
MEMBER_TRACKED = ("level", "status")


def history_version_compaction(spark: SparkSession, tables: str) -> DataFrame:
    """The member history without needless versions, written as a new table."""
    target = f"{work_database(spark, 'member_history')}.{MEMBER_HISTORY}"
    compacted = compact_history(read_table(spark, tables, MEMBER_HISTORY), MEMBER_KEYS, MEMBER_TRACKED, ("updated_at",))
    P.create_only(spark, compacted, target, HISTORY_FORMAT, extra={CLEAN: "true"})
    return spark.table(target)


def take_over_history(spark: SparkSession, history_table: str, dated_table: str, target: str) -> str | None:
    """Create ``target`` from another tool's member history and all dated member copies; neither table changes.

    The history is compacted first, then every date is folded in.  Returns the date that stopped the fold because it
    holds a member twice with different values, or None; the table's properties name it too.  A member with two open
    versions makes the job fail, and nothing is created.
    """
    dated = spark.table(dated_table)
    columns = [c for c in dated.columns if c != PARTITION_COLUMN]
    history = compact_history(spark.table(history_table), MEMBER_KEYS, MEMBER_TRACKED, ("updated_at",))
    fold = fold_days(history.select(*columns, *BOUNDS), dated, MEMBER_KEYS, MEMBER_TRACKED, dated_days(dated),
                     closed_rows_distinct=True)
    if fold.stopped_at:
        log.warning("%s ends before %s: a member has two different rows that day", target, fold.stopped_at)
    P.create_only(spark, fold.history, target, HISTORY_FORMAT, extra={
        CLEAN: "true", LAST_DATE: (fold.merged_dates or [""])[-1], STOPPED_AT: fold.stopped_at or ""})
    return fold.stopped_at


def amounts_by_level(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Orders and their amount per month and member level at the time of the order ('' if unknown).

    The join carries five narrow columns.  Adaptive execution splits the orders of a member who places very many.  If a
    damaged history has several versions at that time, the latest to start counts, so each order counts once.
    """
    versions = normalize_bounds(history).select(F.col("id").alias("member_id"), START, END, "level").distinct()
    placed = orders.select("id", "member_id", "created_at", "amount")
    valid = ((placed.member_id == versions.member_id) & (F.col(START) <= F.col("created_at"))
             & (F.col(END).isNull() | (F.col("created_at") <= F.col(END))))
    version = F.struct(F.col(START), F.col(END).isNull().alias("_open"), F.col(END), F.col("level"))
    levels = (placed.join(versions, valid, "left").groupBy("id", "created_at", "amount")
              .agg(F.max(version).alias("_v")))
    return (levels.groupBy(F.date_format("created_at", "yyyyMM").alias("month"), blank_text(F.col("_v.level")).alias("level"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(22,2)").alias("amount")))


def order_amount_by_member_level(spark: SparkSession, tables: str) -> DataFrame:
    """Orders and order amounts per month by the level that each member had when ordering."""
    return amounts_by_level(read_table(spark, tables, "trade_order_src"), read_table(spark, tables, MEMBER_HISTORY))


def member_invitation_reach(spark: SparkSession, tables: str) -> DataFrame:
    """How many members each member has brought in, directly and through those they invited."""
    found = reach(read_table(spark, tables, "member_src"), "id", "invited_by")
    return found.select("id", F.col("direct").alias("direct_invites"), F.col("total").alias("total_invites"), "generations")


# --- reference SQL --------------------------------------------------------------------------

# Follows every member's chain up to its end, or to the first member met twice.
MEMBER_INVITATION_REACH_SQL = """
WITH RECURSIVE links AS (SELECT id, invited_by AS up FROM member_src WHERE invited_by <> id AND invited_by IN (SELECT id FROM member_src)),
ways AS (SELECT id, up, 1 AS steps, [id] AS met FROM links
         UNION ALL SELECT w.id, l.up, steps + 1, list_append(met, l.id) FROM ways w JOIN links l ON l.id = w.up WHERE NOT list_contains(list_append(met, l.id), l.up))
SELECT m.id, count(w.id) FILTER (steps = 1) AS direct_invites, count(w.id) AS total_invites, coalesce(max(steps), 0)::INT AS generations
FROM member_src m LEFT JOIN ways w ON w.up = m.id GROUP BY m.id
"""

HISTORY_VERSION_COMPACTION_SQL = """
WITH d AS (SELECT DISTINCT * FROM dwd_member_zip),
v AS (SELECT *, coalesce(level, '') AS same_level, coalesce(expired_at, TIMESTAMP '9999-12-31') AS until FROM d
      WHERE expired_at IS NULL OR expired_at >= start_at),
f AS (SELECT *, CASE WHEN start_at > max(until) OVER (PARTITION BY id, same_level, status ORDER BY start_at
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 100 MILLISECOND THEN 1 ELSE 0 END AS cut FROM v),
c AS (SELECT *, sum(cut) OVER (PARTITION BY id, same_level, status ORDER BY start_at ROWS UNBOUNDED PRECEDING) AS chain FROM f),
r AS (SELECT *, min(start_at) OVER g AS first_start, max(until) OVER g AS last_end, row_number() OVER (
             PARTITION BY id, same_level, status, chain ORDER BY start_at DESC, until DESC, updated_at DESC,
             level DESC NULLS LAST, nick DESC NULLS LAST, mobile DESC NULLS LAST, city DESC NULLS LAST,
             invited_by DESC NULLS LAST, ext_json DESC NULLS LAST, created_at DESC) AS place
      FROM c WINDOW g AS (PARTITION BY id, same_level, status, chain))
SELECT id, level, status, nick, mobile, city, invited_by, ext_json, created_at, updated_at, first_start AS start_at,
       nullif(last_end, TIMESTAMP '9999-12-31') AS expired_at FROM r WHERE place = 1
UNION ALL SELECT * FROM d WHERE expired_at < start_at
"""
ORDER_AMOUNT_BY_MEMBER_LEVEL_SQL = """
WITH m AS (SELECT o.id, o.created_at, o.amount, h.level, row_number() OVER (PARTITION BY o.id ORDER BY
             h.start_at DESC NULLS LAST, h.expired_at DESC NULLS FIRST, h.level DESC NULLS LAST) AS place
           FROM trade_order_src o LEFT JOIN dwd_member_zip h ON h.id = o.member_id AND h.start_at <= o.created_at
             AND (h.expired_at IS NULL OR o.created_at <= h.expired_at))
SELECT strftime(created_at, '%Y%m') AS month, coalesce(level, '') AS level, count(*) AS orders,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS amount FROM m WHERE place = 1 GROUP BY ALL
"""
