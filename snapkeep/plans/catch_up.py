"""Bring a stored copy level with its source by reading and moving only what differs.

Source and copy are compared by checksums over ranges of keys, then again over smaller ranges inside those that differ.  Only
rows of the last differing ranges are read whole and compared one by one.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.functions.dates import validate_business_date
from snapkeep.operators.alignment import align_to_target
from snapkeep.operators.fold import row_fingerprint
from snapkeep.plans.loads import load_table
from snapkeep.session import ensure_checkpoint_dir
from snapkeep.sources.jdbc import balanced_boundaries
from snapkeep.sources.warehouse import dated_days, snapshot_day

#: Ranges compared at first, into how many each differing one is cut, and how many there are at most at any time.
RANGES, CUTS, MOST_RANGES = 64, 16, 256
#: Ranges to read rows from, at most; if more differ, those with the fewest keys between them are read together.
READ_RANGES = 64


@dataclass(frozen=True)
class KeyRange:
    """Keys from ``low`` up to before ``high``; None: no bound, and below all others also NULL keys."""

    low: int | None
    high: int | None

    def holds(self, key: str) -> Column:
        low = F.lit(True) if self.low is None else F.col(key) >= self.low
        inside = low if self.high is None else low & (F.col(key) < self.high)
        return inside | F.col(key).isNull() if self.low is None else inside

    def cut(self, cuts: list[int]) -> list[KeyRange]:
        bounds = [self.low, *(c for c in cuts if (self.low is None or c > self.low) and (self.high is None or c < self.high)), self.high]
        return [KeyRange(a, b) for a, b in zip(bounds, bounds[1:])]


def _within(key: str, ranges: list[KeyRange]) -> Column:
    """Whether a key is in one of the ranges: a filter that the source's or the files' reader can apply."""
    return functools.reduce(operator.or_, (r.holds(key) for r in ranges), F.lit(False))


def _joined(ranges: list[KeyRange], most: int = READ_RANGES) -> list[KeyRange]:
    """At most ``most`` ranges, in order, that hold all keys of ``ranges``; neighbours become one."""
    gaps = sorted(b.low - a.high for a, b in zip(ranges, ranges[1:]))
    closed = gaps[-most] if len(gaps) >= most else 0
    found: list[KeyRange] = []
    for r in ranges:
        near = found and r.low - found[-1].high <= closed
        found[-1:] = [KeyRange(found[-1].low, r.high)] if near else [*found[-1:], r]
    return found


def _checksums(df: DataFrame, key: str, ranges: list[KeyRange]) -> dict[int, tuple]:
    """Rows and checksum of each range, by its number: one small result row per range."""
    def number(first: int, last: int) -> Column:
        if first == last:
            return F.lit(first)
        middle = (first + last + 1) // 2
        return F.when(F.col(key) >= ranges[middle].low, number(middle, last)).otherwise(number(first, middle - 1))

    found = (df.where(_within(key, _joined(ranges))).select(number(0, len(ranges) - 1).alias("range"), row_fingerprint(df.columns).alias("print"))
             .groupBy("range").agg(F.count("*"), F.sum(F.col("print").cast("decimal(38,0)"))))
    return {row[0]: tuple(row[1:]) for row in found.collect()}


def differing_ranges(source: DataFrame, copy: DataFrame, key: str, ranges: int = RANGES, cuts: int = CUTS) -> list[KeyRange]:
    """Key ranges in which source and copy differ, as small as they were compared; repeated rows count as a difference."""
    differing, pieces = [KeyRange(None, None)], ranges
    for _ in range(2):
        bounds = balanced_boundaries(copy.where(_within(key, _joined(differing))), key, max(2, pieces))
        smaller = [part for one in differing for part in one.cut(bounds)]
        sides = _checksums(source, key, smaller), _checksums(copy, key, smaller)
        differing = [r for i, r in enumerate(smaller) if sides[0].get(i) != sides[1].get(i)]
        pieces = min(len(differing) * cuts, MOST_RANGES)
        if not differing:
            break
    return _joined(differing)


def row_changes(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """One row per key that differs: ``change`` (insert, update, delete), then the source's values (NULL for a deletion).

    NULL equals only NULL.  Repeated rows of the copy count once; a key with several different ones counts as changed.
    """
    values = [c for c in copy.columns if c != key]
    row = F.struct(*values)
    old = copy.groupBy(key).agg(F.min(row).alias("_old"), F.max(row).alias("_other"))
    both = source.select(key, row.alias("_new")).join(old, key, "full")
    change = (F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete")
              .when(~F.col("_old").eqNullSafe(F.col("_other")) | ~F.col("_new").eqNullSafe(F.col("_old")), "update"))
    return both.withColumn("change", change).where("change is not null").select(key, "change", *[F.col("_new")[v].alias(v) for v in values])


def catch_up(spark: SparkSession, source: DataFrame, dated_table: str, key: str, date: str) -> tuple[DataFrame, list[KeyRange]]:
    """Write the copy of ``date`` from the latest earlier copy and the rows of ``source`` that differ from it.

    Returns these rows, as ``row_changes`` describes them, and the key ranges they were found in.  Other dates stay as they are.
    """
    dated = spark.table(dated_table)
    earlier = [d for d in dated_days(dated) if d < validate_business_date(date)]
    if not earlier:
        raise ValueError(f"{dated_table} has no copy before {date} to start from")
    copy = snapshot_day(dated, earlier[-1])
    now = align_to_target(source, copy.schema)
    ranges = differing_ranges(now, copy, key)
    ensure_checkpoint_dir(copy)
    apart = _within(key, ranges)
    changes = row_changes(now.where(apart), copy.where(apart), key).checkpoint()
    # Where nothing differs there are no repeated rows either, and the copy's rows pass through without a shuffle.
    kept = copy.where(apart).join(changes.select(key), key, "left_anti").select(copy.columns).distinct()
    load_table(spark, copy.where(~apart).union(kept).union(changes.where("change <> 'delete'").select(copy.columns)), dated_table, date)
    return changes, ranges
