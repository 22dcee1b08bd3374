"""Recover dated order copies and their history: repair a rejected copy, resume a stopped fold, replay a late date, take
wrong dates back.

All of them can be run again after a stop.  A history is replaced as a whole, together with the dates it says were merged,
so no date is folded twice or left out.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.functions.compare import blank_text
from snapkeep.functions.dates import closing_instant, opening_instant, validate_business_date
from snapkeep.operators.change_log import apply_changes
from snapkeep.operators.fold import first_failing_date, fold_days
from snapkeep.operators.history import END, START, normalize_bounds
from snapkeep.plans import publish as P
from snapkeep.plans import segmented_history as S
from snapkeep.plans.history_tables import CLEAN, LAST_DATE, STOPPED_AT
from snapkeep.plans.loads import load_table, stage_extract, write_staged
from snapkeep.session import ensure_checkpoint_dir, quote
from snapkeep.sources.warehouse import PARTITION_COLUMN, dated_days, snapshot_day

log = logging.getLogger(__name__)

#: Table properties: dates that wait behind a rejected one, and the keys that the last replay changed.
HELD = "snapkeep.held_dates"
REPLAYED = "snapkeep.replayed"
#: Table property: the date to merge next after a rollback.
NEXT_DATE = "snapkeep.next_business_date"
#: Up to so many keys are sent to every executor (some 100 MB), so that the tables they are looked up in needn't be shuffled.
SENT_KEYS = 2_000_000


def quarantine_name(table: str) -> str:
    return f"{table}_quarantine"


def last_copy_before(spark: SparkSession, dated_table: str, date: str) -> str | None:
    """The last business date before ``date`` whose copy has rows; older copies aren't read."""
    dated = spark.table(dated_table)
    listed = [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {quote(dated_table)}").collect()]
    earlier = sorted((d for d in listed if d < date), reverse=True)
    return next((d for d in earlier if dated_days(dated.where(F.col(PARTITION_COLUMN) == d))), None)


def repair_snapshot_day(spark: SparkSession, dated_table: str, changes: DataFrame, key: str, date: str) -> None:
    """Replace the copy of ``date`` by the previous date's copy with that day's logged changes applied.

    A copy that holds a key with different values is kept in the table's quarantine, under its date, before the partition
    ``date`` is replaced.  Nothing is changed until the new copy is complete and checked.
    """
    dated = spark.table(dated_table)
    start = dt.datetime.strptime(validate_business_date(date), "%Y%m%d")
    before = last_copy_before(spark, dated_table, date)
    if before is None:
        raise ValueError(f"{dated_table} has no copy before {date} to start from")
    since = dt.datetime.strptime(before, "%Y%m%d") + dt.timedelta(days=1)
    logged = changes.where((F.col("changed_at") >= F.lit(since.isoformat(" ")).cast("timestamp_ntz"))
                           & (F.col("changed_at") < F.lit((start + dt.timedelta(days=1)).isoformat(" ")).cast("timestamp_ntz")))
    staged = stage_extract(spark, apply_changes(snapshot_day(dated, before), logged, key), dated_table, date)
    if first_failing_date(dated, [key], [date]):
        load_table(spark, snapshot_day(dated, date), quarantine_name(dated_table), date)
    write_staged(spark, staged, dated_table, date)


def resume_history(spark: SparkSession, history_table: str, dated_table: str, keys: Sequence[str],
                   tracked: Sequence[str]) -> list[str]:
    """Fold every dated copy that the stored history lacks, in order, up to the first that fails; return those merged.

    The history's properties name the last date merged, the rejected date and the dates held back behind it.  Call it
    again once the rejected copy is repaired.
    """
    known = P.properties(spark, history_table)
    last, dated = known.get(LAST_DATE, ""), spark.table(dated_table)
    dates = dated_days(dated.where(F.col(PARTITION_COLUMN) > last))
    if not dates:
        return []
    segmented = S.is_segmented(spark, history_table)
    if segmented:
        fold = S.fold_segmented(spark, history_table, dated, keys, tracked, dates)
    else:
        fold = fold_days(spark.table(history_table), dated, keys, tracked, dates, closed_rows_distinct=known.get(CLEAN) == "true")
    held = [d for d in dates if fold.stopped_at and d > fold.stopped_at]
    outcome = {LAST_DATE: (fold.merged_dates or [last])[-1], STOPPED_AT: fold.stopped_at or "", HELD: ",".join(held)}
    if fold.stopped_at:
        log.warning("%s: copy %s rejected, held back: %s", history_table, fold.stopped_at, held)
    if fold.merged_dates and not segmented:
        P.publish(spark, fold.history, history_table, f"fold:{outcome[LAST_DATE]}", extra={CLEAN: "true", **outcome})
    else:
        P.set_properties(spark, history_table, outcome, "VIEW" if segmented else "TABLE")
    return fold.merged_dates


def changed_around(dated: DataFrame, keys: Sequence[str], tracked: Sequence[str], days: Sequence[str]) -> DataFrame:
    """Keys that are not on all ``days`` with the same tracked values: only their versions can depend on one of the days."""
    text = {name for name, kind in dated.dtypes if kind == "string"}
    state = F.struct(*[(blank_text(F.col(t)) if t in text else F.col(t)).alias(t) for t in tracked])
    on_all = F.lit(True)
    for day in days:
        on_all = on_all & F.bool_or(F.col(PARTITION_COLUMN) == day)
    return (dated.where(F.col(PARTITION_COLUMN).isin(*days)).groupBy(*keys)
            .agg(on_all.alias("_on_all"), F.min(state).alias("_lo"), F.max(state).alias("_hi"))
            .where(~F.col("_on_all") | ~F.col("_lo").eqNullSafe(F.col("_hi"))).select(*keys))


def _ended_before(date: str):
    return F.col(END) < closing_instant(F.lit(date))


def as_before(history: DataFrame, date: str) -> DataFrame:
    """The versions as they stood before ``date`` was merged; only untracked values of open ones may be newer."""
    begun = F.col(START).isNull() | (F.col(START) < opening_instant(F.lit(date)))
    return history.where(begun).withColumn(END, F.when(_ended_before(date), F.col(END)))


def roll_back(spark: SparkSession, history_table: str, dated_table: str, keys: Sequence[str], tracked: Sequence[str], first: str) -> None:
    """Take business date ``first`` and all later ones back out of a stored history, so that corrected copies can be merged.

    Versions that these dates opened go, and those that they closed are open again.  Merging the copy of the date before once
    more gives the open versions their values of that day; the copies taken back aren't read.  The history's properties name
    the date to merge next.  If the history has merged neither ``first`` nor a later date, nothing changes.
    """
    last, dated = P.properties(spark, history_table).get(LAST_DATE, ""), spark.table(dated_table)
    if last < validate_business_date(first):
        return
    good = [d for d in dated_days(dated) if d < first]
    if not good:
        raise ValueError(f"{dated_table} has no copy before {first} to take values from")
    fold = fold_days(as_before(normalize_bounds(spark.table(history_table)), first), dated, keys, tracked, good[-1:], closed_rows_distinct=True)
    if fold.stopped_at:
        raise ValueError(f"the copy of {fold.stopped_at} was merged before but now holds a key with different values")
    outcome = {LAST_DATE: good[-1], NEXT_DATE: first, STOPPED_AT: "", HELD: ""}
    if S.is_segmented(spark, history_table):
        S.roll_back(spark, history_table, fold.history, good[-1], first)
        P.set_properties(spark, history_table, outcome, "VIEW")
    else:
        P.publish(spark, fold.history, history_table, f"back:{first}", extra={CLEAN: "true", **outcome})


def replay_day(spark: SparkSession, history_table: str, dated_table: str, keys: Sequence[str], tracked: Sequence[str],
               date: str) -> int:
    """Put the late copy of ``date`` into a history whose later dates are merged; return the number of keys it changed.

    Only keys that changed around the date are folded again.  Their versions are taken back to the evening before the
    date, and the copies from that evening on are merged anew; starting with a copy already merged brings back the values
    that a version had then.  The copies must reach back to the date before.  If the late copy holds a key with different
    values, it is refused and the history stays as it was.
    """
    dated, last = spark.table(dated_table), P.properties(spark, history_table).get(LAST_DATE, "")
    days = [d for d in dated_days(dated) if d <= last]
    if date not in days[1:-1]:
        raise ValueError(f"{date} needs a copy before it and one merged after it (merged: up to {last!r})")
    if first_failing_date(dated, keys, [date]):
        raise ValueError(f"the copy of {date} holds a key with different values")
    at = days.index(date)
    ensure_checkpoint_dir(dated)
    affected = changed_around(dated, keys, tracked, days[at - 1:at + 2]).checkpoint()
    if affected.count() <= SENT_KEYS:
        affected = F.broadcast(affected)
    history = normalize_bounds(spark.table(history_table))
    old = history.join(affected, list(keys), "left_semi").select(history.columns)
    ended_before = _ended_before(date)
    back = as_before(old, date)
    copies = dated.join(affected, list(keys), "left_semi").select(dated.columns)
    fold = fold_days(back, copies, keys, tracked, days[at - 1:], closed_rows_distinct=True)
    if fold.stopped_at:
        raise ValueError(f"the copy of {fold.stopped_at} was merged before but now holds a key with different values")
    new = fold.history.select(history.columns)
    result = history.join(affected, list(keys), "left_anti").select(history.columns).unionByName(new)
    if S.is_segmented(spark, history_table):
        staged = S.stage_again(spark, history_table, result, date)
    else:
        staged = spark.table(P.stage(spark, result, history_table, f"replay:{date}", extra={CLEAN: "true", LAST_DATE: last}))
        ended_before = F.lit(False)
    mine = staged.join(affected, list(keys), "left_semi").select(history.columns)
    sides = old.where(~F.coalesce(ended_before, F.lit(False))).withColumn("_n", F.lit(-1)).unionByName(mine.withColumn("_n", F.lit(1)))
    changed = (sides.groupBy(*history.columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
               .select(*keys).distinct().count())
    if S.is_segmented(spark, history_table):
        S.publish_again(spark, history_table, [d for d in days if d >= date])
        P.set_properties(spark, history_table, {REPLAYED: f"{date}:{changed}"}, "VIEW")
    else:
        P.set_properties(spark, P.staging_name(history_table), {REPLAYED: f"{date}:{changed}"})
        P.swap(spark, history_table)
    log.info("%s: the late copy of %s changed %d keys", history_table, date, changed)
    return changed
