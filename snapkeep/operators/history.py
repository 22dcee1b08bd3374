"""Type-2 history ("zipper table") transformations.

A history holds one row per version of a key: the snapshot columns, then
``start_at`` and ``expired_at`` (``timestamp_ntz``).  A NULL ``expired_at``
marks the open version.  Folding the snapshot of business date ``D``:

* closed versions are kept as they are;
* an open version whose key vanished from the snapshot, or whose tracked
  columns changed, is closed at ``D 23:59:59.9``;
* every snapshot row becomes the open version with all its values; it keeps the
  old ``start_at`` when the tracked columns are unchanged, otherwise it starts
  at ``D+1 00:00:00.0``.

Plan shape (see ``merge_history``): closed rows stream straight to the output;
the open rows and the snapshot are each reduced to one row per key by a
partial (map-side) aggregate, shuffled once on the key, and joined once.  The
per-key ``min``/``max`` of the row struct both de-duplicates identical repeats
(even a repeat group holding a large share of all rows collapses before the
shuffle) and detects conflicting keys exactly, with bounded memory per key.
Conflicts fail the job from inside the same pass through ``raise_error``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType

from snapkeep.functions.compare import same_tracked
from snapkeep.functions.dates import (closing_instant, opening_instant, parse_bound_text,
                                      validate_business_date)

START = "start_at"
END = "expired_at"
BOUNDS = (START, END)

_H = "_snapkeep_history"
_HX = "_snapkeep_history_max"
_S = "_snapkeep_snapshot"
_SX = "_snapkeep_snapshot_max"


def _key_text(keys: Sequence[str]) -> Column:
    return F.concat_ws(", ", *[F.concat(F.lit(f"{k}="), F.coalesce(F.col(k).cast("string"), F.lit("NULL")))
                              for k in keys])


def check_shapes(history: DataFrame, snapshot: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> list[str]:
    """Validate key and tracked lists and the column sets; return the value (non-key) columns."""
    if not keys:
        raise ValueError("at least one key column is required")
    if not tracked:
        raise ValueError("at least one tracked column is required")
    snap_cols = snapshot.columns
    for c in list(keys) + list(tracked):
        if c not in snap_cols:
            raise ValueError(f"column {c!r} is not in the snapshot")
    if set(tracked) & set(keys):
        raise ValueError("a key column cannot be tracked")
    for b in BOUNDS:
        if b in snap_cols:
            raise ValueError(f"the snapshot must not carry the history column {b!r}")
    hist_cols = [c for c in history.columns if c not in BOUNDS]
    if set(hist_cols) != set(snap_cols) or not all(b in history.columns for b in BOUNDS):
        raise ValueError(f"history columns {history.columns} do not match snapshot columns {snap_cols} "
                         f"plus {list(BOUNDS)}")
    return [c for c in hist_cols if c not in keys]


def normalize_bounds(history: DataFrame) -> DataFrame:
    """Give a history ``timestamp_ntz`` bounds.

    Legacy tables store the bounds as text; such text in the stored form becomes
    the instant it names (``'2024-02-29 23:59:59.9'`` keeps its 100 ms) and any
    other text becomes NULL.  Timestamp bounds pass through unchanged.
    """
    out = history
    for b in BOUNDS:
        dt = history.schema[b].dataType
        if isinstance(dt, StringType):
            out = out.withColumn(b, parse_bound_text(b))
        elif not isinstance(dt, TimestampNTZType):
            out = out.withColumn(b, F.col(b).cast("timestamp_ntz"))
    return out


def bootstrap_history(snapshot: DataFrame, keys: Sequence[str], start_column: str = "created_at") -> DataFrame:
    """First history from a snapshot: one open version per row, starting at ``start_column``.

    Identical repeated rows count once; a key with two different rows or a NULL
    key fails the job when the result is computed.
    """
    values = [c for c in snapshot.columns if c not in keys]
    if start_column not in snapshot.columns:
        raise ValueError(f"snapshot has no {start_column!r} column to start versions from")
    one = _one_row_per_key(snapshot, keys, values, _S, _SX)
    check = (F.when(null_key(keys), F.raise_error(F.lit("NULL key in the snapshot")))
             .when(~F.col(_S).eqNullSafe(F.col(_SX)),
                   F.raise_error(F.concat(F.lit("snapshot holds different rows for key "), _key_text(keys))))
             .otherwise(F.lit(True)))
    return (one.where(check)
            .select(*keys, *[F.col(_S)[v].alias(v) for v in values])
            .withColumn(START, F.col(start_column).cast("timestamp_ntz"))
            .withColumn(END, F.lit(None).cast("timestamp_ntz")))


def _one_row_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str], lo: str, hi: str) -> DataFrame:
    row = F.struct(*[F.col(v) for v in values])
    return df.groupBy(*keys).agg(F.min(row).alias(lo), F.max(row).alias(hi))


def null_key(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def keyed_pair(history: DataFrame, snapshot: DataFrame, keys: Sequence[str], tracked: Sequence[str],
               blank_equals_null: bool = True) -> DataFrame:
    """Open versions and snapshot rows side by side, one row per key.

    Columns: the keys, ``_snapkeep_history`` (struct of the open version, NULL if
    the key has none), ``_snapkeep_snapshot`` (struct of the snapshot row, NULL if
    absent) and ``same`` (both present with equal tracked values).  Fails when a
    key has two different rows on one side, or a NULL key.
    """
    values = check_shapes(history, snapshot, keys, tracked)
    history = normalize_bounds(history)
    open_rows = history.where(F.col(END).isNull()).select(*keys, *values, START)
    h = _one_row_per_key(open_rows, keys, [*values, START], _H, _HX)
    s = _one_row_per_key(snapshot.select(*keys, *values), keys, values, _S, _SX)
    joined = h.join(s, list(keys), "full")
    check = (F.when(null_key(keys), F.raise_error(F.lit("NULL key in the history or the snapshot")))
             .when(~F.col(_S).eqNullSafe(F.col(_SX)),
                   F.raise_error(F.concat(F.lit("snapshot holds different rows for key "), _key_text(keys))))
             .when(~F.col(_H).eqNullSafe(F.col(_HX)),
                   F.raise_error(F.concat(F.lit("history holds different open versions for key "), _key_text(keys))))
             .otherwise(F.lit(True)))
    types = {f.name: f.dataType for f in snapshot.schema.fields}
    same = (F.col(_H).isNotNull() & F.col(_S).isNotNull()
            & same_tracked(F.col(_H), F.col(_S), tracked, types, blank_equals_null))
    return joined.where(check).select(*keys, _H, _S, same.alias("same"))


def merge_history(history: DataFrame, snapshot: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                  business_date: str, *, blank_equals_null: bool = True,
                  closed_rows_distinct: bool = False) -> DataFrame:
    """The next full history after folding the snapshot of ``business_date``.

    ``history`` may carry legacy text bounds; they are normalized first.  The
    result has the history's column order with timestamp bounds.  Identical
    repeated rows count once, on both sides; pass ``closed_rows_distinct=True``
    when the closed part is known to be free of repeats (it is after any merge
    written by this module), which skips a shuffle of the closed rows.
    """
    validate_business_date(business_date)
    values = check_shapes(history, snapshot, keys, tracked)
    history = normalize_bounds(history)
    out_cols = [c for c in history.columns if c not in BOUNDS] + list(BOUNDS)

    closed = history.where(F.col(END).isNotNull()).select(*out_cols)
    if not closed_rows_distinct:
        closed = closed.dropDuplicates()

    pair = keyed_pair(history, snapshot, keys, tracked, blank_equals_null)
    closes = F.lit(business_date)
    h, s = F.col(_H), F.col(_S)
    closing = F.when(h.isNotNull() & ~F.col("same"), F.struct(
        *[F.col(k).alias(k) for k in keys], *[h[v].alias(v) for v in values],
        h[START].alias(START), closing_instant(closes).alias(END)))
    opening = F.when(s.isNotNull(), F.struct(
        *[F.col(k).alias(k) for k in keys], *[s[v].alias(v) for v in values],
        F.when(F.col("same"), h[START]).otherwise(opening_instant(closes)).alias(START),
        F.lit(None).cast("timestamp_ntz").alias(END)))
    # Closing a version that starts after D would give an interval that ends before it starts
    # (D is earlier than a date already folded); fail instead of publishing it.
    inverted = h.isNotNull() & ~F.col("same") & (h[START] > closing_instant(closes))
    pair = pair.where(F.when(inverted, F.raise_error(F.concat(
        F.lit(f"business date {business_date} would close a version that starts later, key "), _key_text(keys))))
        .otherwise(F.lit(True)))
    live = (pair.select(F.explode(F.array_compact(F.array(closing, opening))).alias("_v"))
            .select("_v.*").select(*out_cols))
    return closed.unionByName(live)


def closing_versions(history: DataFrame, snapshot: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                     business_date: str, **kw) -> DataFrame:
    """The closed part of the next history: old closed versions plus the versions that end on D."""
    return merge_history(history, snapshot, keys, tracked, business_date, **kw).where(F.col(END).isNotNull())


def opening_versions(history: DataFrame, snapshot: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                     business_date: str, **kw) -> DataFrame:
    """The open part of the next history: one current version per snapshot key."""
    return merge_history(history, snapshot, keys, tracked, business_date, **kw).where(F.col(END).isNull())


def change_flags(history: DataFrame, snapshot: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                 blank_equals_null: bool = True) -> DataFrame:
    """Per key: present among open versions, present in the snapshot, and changed (never NULL)."""
    pair = keyed_pair(history, snapshot, keys, tracked, blank_equals_null)
    return pair.select(*keys,
                       F.col(_H).isNotNull().alias("in_history"),
                       F.col(_S).isNotNull().alias("in_snapshot"),
                       (~F.col("same")).alias("changed"))


def daily_changelog(history: DataFrame, snapshot: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                    business_date: str, blank_equals_null: bool = True) -> DataFrame:
    """What one fold changes: a 'closed' event per version it ends, an 'opened' event per version it starts."""
    validate_business_date(business_date)
    pair = keyed_pair(history, snapshot, keys, tracked, blank_equals_null)
    d = F.lit(business_date)
    h, s = F.col(_H), F.col(_S)

    def event(name: str, at: Column, side: Column) -> Column:
        return F.struct(F.lit(name).alias("event"), at.alias("at"),
                        *[side[t].alias(t) for t in tracked])

    closed = F.when(h.isNotNull() & ~F.col("same"), event("closed", closing_instant(d), h))
    opened = F.when(s.isNotNull() & ~F.col("same"), event("opened", opening_instant(d), s))
    return (pair.select(*keys, F.explode(F.array_compact(F.array(closed, opened))).alias("_e"))
            .select(*keys, "_e.*"))


def current_versions(history: DataFrame) -> DataFrame:
    """Versions whose validity has not ended (``expired_at`` NULL), repeats kept as stored."""
    return normalize_bounds(history.where(F.col(END).isNull()))


def as_of(history: DataFrame, instant: str, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Versions that contain ``instant`` (start <= T <= end, open end unbounded), one row per (key, start).

    Identical repeats count once; if a damaged history holds two different
    versions with the same key and start, the smallest of their values is shown.
    """
    h = normalize_bounds(history)
    t = F.lit(instant).cast("timestamp_ntz")
    hit = (F.col(START) <= t) & (F.col(END).isNull() | (t <= F.col(END)))
    values = F.min(F.struct(*[F.col(c) for c in columns])).alias("_v")
    return (h.where(hit).groupBy(*keys, START).agg(values)
            .select(*keys, START, *[F.col("_v")[c].alias(c) for c in columns]))
