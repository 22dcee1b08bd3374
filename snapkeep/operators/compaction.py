"""Merge needless versions of a history: neighbours of a key whose tracked values are equal.

Tools that open a version whenever any column changes, or reopen all of them in a reload, leave chains of versions
that say the same.  Compacting such a history keeps the tracked values at every instant that an old version covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from snapkeep.functions.compare import blank_text
from snapkeep.operators.history import BOUNDS, END, START, normalize_bounds

#: A version that follows another without a gap starts this long after the other's end.
STEP = "INTERVAL '0.1' SECOND"


def compact_history(history: DataFrame, keys: Sequence[str], tracked: Sequence[str], latest_by: Sequence[str] = (),
                    blank_equals_null: bool = True) -> DataFrame:
    """One row per chain of versions of a key that have equal tracked values and touch or overlap.

    The row starts with the earliest and ends with the latest version of its chain (NULL: no end).  Its other values are
    those of the greatest version by start, end, ``latest_by`` and then the remaining columns.  Repeated rows count once.
    Versions that end before they start, or have no start, stay as they are.

    A sweep in the order of starts finds the chains, so no pairs of versions are built; the aggregate that follows uses
    the window's partitioning.
    """
    rows = normalize_bounds(history).distinct()
    ordered = F.col(START).isNotNull() & (F.col(END).isNull() | (F.col(END) >= F.col(START)))
    same = []
    for i, name in enumerate(tracked):
        text = blank_equals_null and isinstance(history.schema[name].dataType, StringType)
        same.append((blank_text(F.col(name)) if text else F.col(name)).alias(f"_same{i}"))
    group = [*keys, *[f"_same{i}" for i in range(len(tracked))]]
    by_start = Window.partitionBy(*group).orderBy(START)
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    endless = F.coalesce(F.max(F.col(END).isNull()).over(before), F.lit(False))
    apart = ~endless & (F.col(START) > F.max(END).over(before) + F.expr(STEP))
    chained = (rows.where(ordered).select("*", *same)
               .withColumn("_first", F.coalesce(apart, F.lit(False)).cast("long"))
               .withColumn("_chain", F.sum("_first").over(by_start.rowsBetween(Window.unboundedPreceding, 0))))
    rest = [c for c in history.columns if c not in BOUNDS and c not in latest_by and c not in keys]
    version = F.struct(F.col(START), F.col(END).isNull().alias("_open"), F.col(END), *latest_by, *rest)
    merged = chained.groupBy(*group, "_chain").agg(
        F.max(version).alias("_v"), F.min(START).alias(START),
        F.when(~F.max(F.col(END).isNull()), F.max(END)).alias(END))
    merged = merged.select([F.col(c) if c in BOUNDS or c in keys else F.col("_v")[c].alias(c) for c in history.columns])
    return merged.unionByName(rows.where(~ordered | F.col(START).isNull()))
