"""One night's whole run: copy every source table, merge all waiting dates into its history, and say what became of each.

The outcomes of a history's dates are kept in a table beside it.  They are written before the history is swapped in, so a
run that stopped anywhere goes on where it was: dates that the history has merged are neither copied nor merged again.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.functions.dates import closing_instant, opening_instant
from snapkeep.operators.fold import fold_days, row_fingerprint
from snapkeep.operators.history import END, START, normalize_bounds
from snapkeep.plans import publish as P
from snapkeep.plans.history_tables import CLEAN, LAST_DATE, STOPPED_AT
from snapkeep.plans.loads import sync_table
from snapkeep.plans.recovery import HELD
from snapkeep.sources.jdbc import FrameSource, JdbcSource
from snapkeep.sources.warehouse import PARTITION_COLUMN, dated_days

log = logging.getLogger(__name__)

OUTCOMES = "history string, date string, outcome string, closed_versions bigint, opened_versions bigint, open_versions bigint"


@dataclass(frozen=True)
class NightlyTable:
    """A source table, its dated copies and the history made from them (a plain table, not a segmented one)."""

    source: FrameSource | JdbcSource
    copies: str
    history: str
    keys: Sequence[str]
    tracked: Sequence[str]


def outcomes_name(history_table: str) -> str:
    return f"{history_table}_outcomes"


def _open_versions(history: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Keys with an open version, and how many of them have two different ones."""
    version = row_fingerprint([c for c in history.columns if c not in keys])
    per_key = history.where(F.col(END).isNull()).groupBy(*keys).agg(F.min(version).alias("lo"), F.max(version).alias("hi"))
    return tuple(per_key.agg(F.count(F.lit(1)), F.count_if(F.col("lo") != F.col("hi"))).first())


def _versions_by_date(before: DataFrame, after: DataFrame, dates: Sequence[str]) -> dict[str, tuple[int, int]]:
    """Versions that the merge of each date closed and opened: those in ``after`` with its bounds, less those in ``before``."""
    day = lambda t: F.date_format(t, "yyyyMMdd")
    closed, opened = day(F.col(END)), day(F.col(START) - F.expr("INTERVAL 1 DAY"))
    first, last = F.lit(dates[0]), F.lit(dates[-1])
    of_these_dates = (F.col(END).between(closing_instant(first), closing_instant(last))
                      | F.col(START).between(opening_instant(first), opening_instant(last)))

    def bounds(versions: DataFrame, sign: int) -> DataFrame:
        narrow = versions.where(of_these_dates).select(START, END, row_fingerprint(versions.columns).alias("print"))
        marks = F.array(F.when(F.col(END) == closing_instant(closed), F.struct(closed.alias("date"), F.lit(sign).alias("closed"), F.lit(0).alias("opened"))),
                        F.when(F.col(START) == opening_instant(opened), F.struct(opened.alias("date"), F.lit(0).alias("closed"), F.lit(sign).alias("opened"))))
        return (narrow.distinct() if sign < 0 else narrow).select(F.inline(F.array_compact(marks))).where(F.col("date").between(dates[0], dates[-1]))

    found = bounds(after, 1).unionByName(bounds(before, -1)).groupBy("date").agg(F.sum("closed"), F.sum("opened")).collect()
    return {row[0]: (row[1], row[2]) for row in found}


def merge_waiting_dates(spark: SparkSession, table: NightlyTable) -> DataFrame:
    """Merge every dated copy that the history lacks, in order, and return the outcome of each date (``OUTCOMES``).

    A copy that holds a key with different values is rejected, and the dates behind it are held.  If the history itself holds
    two different open versions of a key, all dates are held.
    """
    name, outcomes = table.history.rpartition(".")[2], outcomes_name(table.history)
    P.repair(spark, table.history)
    P.repair(spark, outcomes)
    last, dated = P.properties(spark, table.history).get(LAST_DATE, ""), spark.table(table.copies)
    dates = dated_days(dated.where(F.col(PARTITION_COLUMN) > last))
    if not dates:
        return spark.table(outcomes) if spark.catalog.tableExists(outcomes) else spark.createDataFrame([], OUTCOMES)
    history = normalize_bounds(spark.table(table.history))
    running, conflicts = _open_versions(history, table.keys)
    merged, stopped, rows = [], None, []
    if not conflicts:
        fold = fold_days(history, dated, table.keys, table.tracked, dates)
        merged, stopped = fold.merged_dates, fold.stopped_at
    state = {LAST_DATE: (merged or [last])[-1], STOPPED_AT: stopped or "", HELD: ",".join(d for d in dates if d not in merged and d != stopped)}
    if merged:
        staged = P.stage(spark, fold.history, table.history, f"night:{merged[-1]}", extra={CLEAN: "true", **state})
        changes = _versions_by_date(history, spark.table(staged), merged)
        for date in merged:
            closed, opened = changes.get(date, (0, 0))
            running += opened - closed
            rows.append((name, date, "merged", closed, opened, running))
    rows += [(name, d, "rejected" if d == stopped else "held", None, None, None) for d in dates if d not in merged]
    found = spark.createDataFrame(rows, OUTCOMES)
    if spark.catalog.tableExists(outcomes):
        found = spark.table(outcomes).where(F.col("date") <= last).unionByName(found)
    P.publish(spark, found.coalesce(1), outcomes, f"night:{dates[-1]}")
    if merged:
        P.swap(spark, table.history)
    else:
        P.set_properties(spark, table.history, state)
    if len(merged) < len(dates):
        log.warning("%s: merged up to %r, rejected %r, held %r", table.history, state[LAST_DATE], stopped, state[HELD])
    return spark.table(outcomes)


def nightly_run(spark: SparkSession, tables: Sequence[NightlyTable], date: str) -> DataFrame:
    """Copy every source as business date ``date``, then bring every history up to date; returns the outcomes of all dates.

    All copies are taken before the first merge, so that they lie close together in time.  A table whose dates are rejected or
    held doesn't keep the others from going on.
    """
    for table in tables:
        P.repair(spark, table.history)
        if P.properties(spark, table.history).get(LAST_DATE, "") < date:
            sync_table(spark, table.source, table.copies, date)
    return reduce(DataFrame.unionByName, [merge_waiting_dates(spark, table) for table in tables])
