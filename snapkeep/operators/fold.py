"""Fold many business dates into a history in one pass.

Folding dates ``d1 < d2 < ... < dn`` one after another with ``merge_history``
costs n shuffles of the whole live history and n table rewrites.  The same
result follows from one pass: bring each key's distinct rows of all dates
together with its open version, line them up by date, and cut the sequence
into versions where the key is absent on the next date or its tracked values
change.  A version that ends after date ``d_i`` closes at
``d_{i+1} 23:59:59.9``; one that starts on ``d_i`` opens at ``d_i+1 00:00:00.0``
(or keeps the open version's ``start_at`` when it continues it), and its
untracked values are those of its last day.  Whole rows cross one shuffle, each
once; identical repeats collapse before it.  A key brings at most n + 1 rows, so
no task ever holds more than the dates of one key.

Before folding, the first date on which some key has two different rows is
found; the fold stops before it, exactly as a day-by-day fold that validates
each date would.  That search compares 64-bit row fingerprints, so it
shuffles only keys and two numbers per (key, date); the fold itself compares
whole rows and fails loudly should a fingerprint collision have hidden a
conflict, so a wrong fold is never published.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapkeep.functions.compare import same_tracked
from snapkeep.functions.dates import closing_instant, opening_instant, validate_business_date
from snapkeep.operators.history import BOUNDS, END, START, bootstrap_history, normalize_bounds, null_key
from snapkeep.sources.warehouse import calendar

_ROW = "_snapkeep_row"
_ROWS = "_snapkeep_rows"
_LAST = "_snapkeep_last_rows"
_VERSION = "_snapkeep_version"
_IDX = "_snapkeep_day"
_HSTART = "_snapkeep_history_start"


@dataclass
class FoldResult:
    """History after the fold, the dates merged, and the first date that failed validation (or None)."""

    history: DataFrame
    merged_dates: list[str]
    stopped_at: str | None


def rows_per_key(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the array of its entries (all other columns, as structs), sorted.

    The partial aggregate collapses identical repeats before the shuffle; equal entries that it can't tell apart by their
    bytes stay side by side.
    """
    entry = F.struct(*[c for c in entries.columns if c not in keys])
    return entries.groupBy(*keys).agg(F.sort_array(F.collect_set(entry)).alias(_ROWS))


def row_fingerprint(columns: Sequence[str]) -> Column:
    """64-bit hash of a row; each value is followed by its NULL flag so (NULL, 'x') and ('x', NULL) differ."""
    parts = []
    for c in columns:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def first_failing_date(dated: DataFrame, keys: Sequence[str], dates: Sequence[str],
                       partition_column: str = "date") -> str | None:
    """Earliest of ``dates`` holding a NULL key or a key with two different rows (one small result row).

    Hash-aggregated on fixed-width fingerprints: repeats collapse map-side and
    only (key, date, two longs) cross the shuffle.
    """
    values = [c for c in dated.columns if c not in keys and c != partition_column]
    fp = row_fingerprint(values)
    per_day = (dated.where(F.col(partition_column).isin(list(dates)))
               .groupBy(*keys, partition_column).agg(F.min(fp).alias("_lo"), F.max(fp).alias("_hi")))
    bad = null_key(keys) | (F.col("_lo") != F.col("_hi"))
    return per_day.where(bad).agg(F.min(partition_column)).collect()[0][0]


def fold_days(history: DataFrame, dated: DataFrame, keys: Sequence[str], tracked: Sequence[str],
              dates: Sequence[str], *, partition_column: str = "date", blank_equals_null: bool = True,
              closed_rows_distinct: bool = False) -> FoldResult:
    """Fold ``dates`` (in ascending order) of the dated table into ``history``.

    The dated rows are read twice: once narrowly to find the stop date, once
    to fold; nothing is materialized in between.
    """
    dates = sorted({validate_business_date(d) for d in dates})
    history = normalize_bounds(history)
    values = [c for c in dated.columns if c not in keys and c != partition_column]
    out_cols = [*keys, *values, *BOUNDS]
    if sorted(c for c in history.columns) != sorted(out_cols):
        raise ValueError(f"history columns {history.columns} do not match the snapshot columns plus bounds")
    out_cols = [c for c in history.columns if c not in BOUNDS] + list(BOUNDS)

    stop = first_failing_date(dated, keys, dates, partition_column)
    merged = [d for d in dates if stop is None or d < stop]

    closed = history.where(F.col(END).isNotNull()).select(*out_cols)
    if not closed_rows_distinct:
        closed = closed.dropDuplicates()
    if not merged:
        return FoldResult(closed.unionByName(history.where(F.col(END).isNull()).select(*out_cols).dropDuplicates()),
                          [], stop)

    # Open versions enter as day 0; two different open versions of a key fail the job.
    row = F.struct(*[F.col(v) for v in values]).alias(_ROW)
    numbers = F.broadcast(calendar(dated.sparkSession, merged, 1, partition_column, _IDX))
    days = (dated.where(F.col(partition_column).isin(merged)).join(numbers, partition_column)
            .select(*keys, _IDX, row, F.lit(None).cast("timestamp_ntz").alias(_HSTART)))
    day0 = history.where(F.col(END).isNull()).select(*keys, F.lit(0).alias(_IDX), row, F.col(START).alias(_HSTART))
    per_key, rows = rows_per_key(day0.unionByName(days), keys), F.col(_ROWS)

    def is_new(r: Column, i: Column) -> Column:
        return ~r.eqNullSafe(F.get(rows, i - 1))

    # Checked on the rows as collected, before equal ones are dropped: the optimizer moves this filter below that step, and
    # would otherwise repeat the step for every row of a key.
    dates_arr = F.array(*[F.lit(d) for d in merged])
    twice = F.get(F.filter(rows, lambda r, i: (r[_IDX] == F.get(rows, i - 1)[_IDX]) & is_new(r, i)), F.lit(0))[_IDX]
    conflict = (F.when(twice == 0, F.lit("history holds different open versions for one key"))
                .otherwise(F.concat(F.lit("a key has two different rows on "), F.get(dates_arr, twice - 1),
                                    F.lit(" although their fingerprints agree"))))
    check = (F.when(null_key(keys), F.raise_error(F.lit("NULL key among open versions")))
             .when(twice.isNotNull(), F.raise_error(conflict))
             .otherwise(F.lit(True)))
    per_key = per_key.where(check).withColumn(_ROWS, F.filter(rows, is_new))
    types = {f.name: f.dataType for f in dated.schema.fields}

    def ends(r: Column, i: Column) -> Column:
        following = F.get(rows, i + 1)
        return ~F.coalesce((following[_IDX] == r[_IDX] + 1)
                           & same_tracked(r[_ROW], following[_ROW], tracked, types, blank_equals_null), F.lit(False))

    # Positions of the rows that end a version; the next version starts with the row behind.
    last = F.col(_LAST)
    positions = F.filter(F.transform(rows, lambda r, i: F.when(ends(r, i), i)), lambda p: p.isNotNull())

    def version(p: Column, k: Column) -> Column:
        first = F.get(rows, F.coalesce(F.get(last, k - 1) + 1, F.lit(0)))
        return F.struct(F.get(rows, p)[_IDX].alias(_IDX), F.get(rows, p)[_ROW].alias(_ROW),
                        F.when(first[_IDX] == 0, first[_HSTART])
                        .otherwise(opening_instant(F.get(dates_arr, first[_IDX] - 1))).alias(START))

    versions = (per_key.withColumn(_LAST, positions)
                .select(*keys, F.explode(F.transform(last, version)).alias(_VERSION)).select(*keys, f"{_VERSION}.*"))
    idx, start = F.col(_IDX), F.col(START)
    end = F.when(idx < len(merged), closing_instant(F.get(dates_arr, idx)))
    inverted = end.isNotNull() & (start > end)
    live = (versions.where(F.when(inverted, F.raise_error(F.lit(
        "a fold date would close an open version that starts later"))).otherwise(F.lit(True)))
        .select(*keys, *[F.col(_ROW)[v].alias(v) for v in values], start, end.alias(END))
        .select(*out_cols))
    return FoldResult(closed.unionByName(live), merged, stop)


def rebuild_from_days(dated: DataFrame, keys: Sequence[str], tracked: Sequence[str], dates: Sequence[str], *,
                      partition_column: str = "date", start_column: str = "created_at",
                      blank_equals_null: bool = True) -> FoldResult:
    """History from dated snapshots alone: bootstrap from the first date, then fold the rest."""
    dates = sorted({validate_business_date(d) for d in dates})
    first, rest = dates[0], dates[1:]
    if first_failing_date(dated, keys, [first], partition_column) is not None:
        empty = bootstrap_history(dated.where(F.lit(False)).drop(partition_column), keys, start_column)
        return FoldResult(empty, [], first)
    boot = bootstrap_history(dated.where(F.col(partition_column) == first).drop(partition_column),
                             keys, start_column)
    if not rest:
        return FoldResult(boot, [first], None)
    res = fold_days(boot, dated, keys, tracked, rest, partition_column=partition_column,
                    blank_equals_null=blank_equals_null, closed_rows_distinct=True)
    return FoldResult(res.history, [first, *res.merged_dates], res.stopped_at)
