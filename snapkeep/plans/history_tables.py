"""Stored type-2 history tables: create, refresh one business date, backfill, rebuild.

All writers go through ``snapkeep.plans.publish``: new contents are staged next
to the target and swapped in, so a failed or stopped run leaves the previous
history readable, and a table keeps its format (ORC for new histories).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snapkeep.functions.dates import validate_business_date
from snapkeep.operators.fold import FoldResult, fold_days, rebuild_from_days
from snapkeep.operators.history import bootstrap_history, merge_history, normalize_bounds
from snapkeep.plans import publish as P
from snapkeep.plans import segmented_history as S
from snapkeep.sources.warehouse import PARTITION_COLUMN, snapshot_day

log = logging.getLogger(__name__)

HISTORY_FORMAT = "orc"
# Set on histories written here: their closed rows hold no repeats.
CLEAN = "snapkeep.history_clean"
LAST_DATE = "snapkeep.last_business_date"
STOPPED_AT = "snapkeep.fold_stopped_at"


def create_history_table(spark: SparkSession, snapshot: DataFrame, target: str, keys: Sequence[str],
                         start_column: str = "created_at", fmt: str = HISTORY_FORMAT) -> None:
    """Bootstrap a new history table from a snapshot; fails if ``target`` exists or keys conflict."""
    P.create_only(spark, bootstrap_history(snapshot, keys, start_column), target, fmt, extra={CLEAN: "true"})


def _snapshot_of(spark: SparkSession, snapshot_table: str, date: str, partition_column: str) -> DataFrame:
    src = spark.table(snapshot_table)
    if partition_column in src.columns:
        return snapshot_day(src, date, partition_column)
    return src


def merge_history_tables(spark: SparkSession, history_table: str, snapshot_table: str, keys: Sequence[str],
                         tracked: Sequence[str], date: str, *, snapshot_date: str | None = None,
                         partition_column: str = PARTITION_COLUMN, blank_equals_null: bool = True) -> DataFrame:
    """The next history of a stored table with day ``date`` of a snapshot table folded in; writes nothing."""
    validate_business_date(date)
    snapshot = _snapshot_of(spark, snapshot_table, snapshot_date or date, partition_column)
    clean = P.properties(spark, history_table).get(CLEAN) == "true" or S.is_segmented(spark, history_table)
    return merge_history(spark.table(history_table), snapshot, keys, tracked, date,
                         blank_equals_null=blank_equals_null, closed_rows_distinct=clean)


def stage_refresh(spark: SparkSession, history_table: str, snapshot_table: str, keys: Sequence[str],
                  tracked: Sequence[str], date: str, *, snapshot_date: str | None = None,
                  partition_column: str = PARTITION_COLUMN, blank_equals_null: bool = True) -> str | None:
    """Compute the history after folding ``date`` and write it to the staging table.

    Only partition ``snapshot_date`` (default ``date``) of a dated snapshot table
    is read.  Key conflicts fail the staging write, before anything is published.
    """
    validate_business_date(date)
    snapshot = _snapshot_of(spark, snapshot_table, snapshot_date or date, partition_column)
    if S.is_segmented(spark, history_table):
        return S.stage_segmented(spark, history_table, snapshot, keys, tracked, date, blank_equals_null)
    return stage_merge(spark, history_table, snapshot, keys, tracked, date, blank_equals_null)


def stage_merge(spark: SparkSession, history_table: str, snapshot: DataFrame, keys: Sequence[str],
                tracked: Sequence[str], date: str, blank_equals_null: bool = True) -> str:
    """Stage the stored history with ``snapshot`` folded in as business date ``date``."""
    history = spark.table(history_table)
    clean = P.properties(spark, history_table).get(CLEAN) == "true"
    merged = merge_history(history, snapshot, keys, tracked, date, blank_equals_null=blank_equals_null,
                           closed_rows_distinct=clean)
    tag = P.merge_tag(snapshot, keys, tracked, date, blank_equals_null)
    return P.stage(spark, merged, history_table, tag, extra={CLEAN: "true", LAST_DATE: date})


def refresh_history_with(spark: SparkSession, history_table: str, snapshot: DataFrame, keys: Sequence[str],
                         tracked: Sequence[str], date: str, blank_equals_null: bool = True) -> None:
    """Fold a snapshot given as a DataFrame (a full-refresh source, say) into the stored history."""
    if S.is_segmented(spark, history_table):
        S.refresh_segmented(spark, history_table, snapshot, keys, tracked, date, blank_equals_null)
        return
    if not P.staged_for(spark, history_table, P.merge_tag(snapshot, keys, tracked, date, blank_equals_null)):
        stage_merge(spark, history_table, snapshot, keys, tracked, date, blank_equals_null)
    P.swap(spark, history_table)


def refresh_history_table(spark: SparkSession, history_table: str, snapshot_table: str, keys: Sequence[str],
                          tracked: Sequence[str], date: str, *, snapshot_date: str | None = None,
                          partition_column: str = PARTITION_COLUMN, blank_equals_null: bool = True) -> None:
    """Fold business date ``date`` into the stored history and publish it.

    Re-running the same date leaves the history as one run would; a run stopped after staging is completed by the
    next run without merging again, unless the snapshot was reloaded since.  A history in the segmented layout is
    refreshed in place of its open versions only.
    """
    validate_business_date(date)
    snapshot = _snapshot_of(spark, snapshot_table, snapshot_date or date, partition_column)
    refresh_history_with(spark, history_table, snapshot, keys, tracked, date, blank_equals_null)


def write_fold(spark: SparkSession, result: FoldResult, target: str, fmt: str = HISTORY_FORMAT) -> FoldResult:
    """Publish a fold's history, recording the dates merged and the date that stopped it."""
    if result.stopped_at:
        log.warning("fold into %s stopped at %s: a key has two different rows that day", target,
                    result.stopped_at)
    last = result.merged_dates[-1] if result.merged_dates else ""
    P.publish(spark, result.history, target, f"fold:{last}", fmt,
              extra={CLEAN: "true", LAST_DATE: last, STOPPED_AT: result.stopped_at or ""})
    return result


def backfill_history_table(spark: SparkSession, history: DataFrame, dated: DataFrame, target: str,
                           keys: Sequence[str], tracked: Sequence[str], dates: Sequence[str],
                           partition_column: str = PARTITION_COLUMN, fmt: str = HISTORY_FORMAT) -> FoldResult:
    """Fold ``dates`` in ascending order into ``history`` and write the result to ``target``.

    ``history`` may be ``spark.table(target)`` itself; staging makes that safe.
    A segmented ``target`` folds its own open versions instead (``history`` is
    then ignored) and writes only the versions the fold closes and opens.
    """
    if S.is_segmented(spark, target):
        return S.fold_segmented(spark, target, dated, keys, tracked, dates, partition_column)
    res = fold_days(history, dated, keys, tracked, dates, partition_column=partition_column)
    return write_fold(spark, res, target, fmt)


def rebuild_history_table(spark: SparkSession, dated: DataFrame, target: str, keys: Sequence[str],
                          tracked: Sequence[str], dates: Sequence[str], partition_column: str = PARTITION_COLUMN,
                          start_column: str = "created_at", fmt: str = HISTORY_FORMAT) -> FoldResult:
    """Rebuild a history from dated snapshots alone and write it to ``target``."""
    res = rebuild_from_days(dated, keys, tracked, dates, partition_column=partition_column,
                            start_column=start_column)
    return write_fold(spark, res, target, fmt)


def normalize_history_table(spark: SparkSession, legacy: DataFrame, target: str, fmt: str = HISTORY_FORMAT) -> None:
    """Write a legacy text-bound history as a new table with timestamp bounds, every row kept."""
    P.create_only(spark, normalize_bounds(legacy), target, fmt)
