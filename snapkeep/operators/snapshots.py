"""Operators over dated snapshot tables: per-day key reduction and consecutive-day pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapkeep.operators.fold import row_fingerprint
from snapkeep.sources.warehouse import calendar

ROW = "row"
CONFLICT = "conflict"


def key_days(dated: DataFrame, keys: Sequence[str], columns: Sequence[str], partition_column: str = "date") -> DataFrame:
    """One row per (key, date): ``row`` and ``conflict``.

    ``row`` is a struct of ``columns`` and ``print``, a 64-bit fingerprint of the whole row, so that wide columns stay out
    of the shuffle.  ``conflict`` is true when the key has different rows that day; ``row`` is then the smallest of them.
    Repeated rows collapse in the map-side aggregate.
    """
    values = [c for c in dated.columns if c not in keys and c != partition_column]
    rows = dated.select(*keys, partition_column, *columns, row_fingerprint(values).alias("print"))
    return (rows.groupBy(*keys, partition_column)
            .agg(F.min(F.struct(*columns, "print")).alias(ROW), (F.min("print") != F.max("print")).alias(CONFLICT)))


def consecutive_pairs(per_day: DataFrame, keys: Sequence[str], days: Sequence[str],
                      partition_column: str = "date") -> DataFrame:
    """Each key on each pair of consecutive dates (p, d): its row and conflict flag on both sides.

    Output columns: keys, ``prev_date``, ``date``, ``prev_row``, ``prev_conflict``,
    ``row``, ``conflict``; a side is NULL where the key is absent that day.  Pairs
    where the key is absent on both days do not appear.

    One window over each key's days (at most one row per business date): a row
    on day i pairs with the key's previous row when that row is on day i - 1,
    and a row not followed by day i + 1 emits the pair in which the key is gone.
    No self-join, so ``per_day`` is computed and shuffled once.
    """
    days = sorted(days)
    n = len(days)
    day_at = F.array(*[F.lit(d) for d in days])
    w = Window.partitionBy(*keys).orderBy("_i")
    i = F.col("_i")
    numbered = per_day.join(F.broadcast(calendar(per_day.sparkSession, days, 0, partition_column, "_i")), partition_column)
    lined = numbered.select(*keys, "_i", ROW, CONFLICT).select(
        "*", F.lag(i).over(w).alias("_pi"), F.lag(ROW).over(w).alias("_prow"),
        F.lag(CONFLICT).over(w).alias("_pc"), F.lead(i).over(w).alias("_ni"))
    typed_null_row = F.lit(None).cast(per_day.schema[ROW].dataType)
    adjacent = F.col("_pi") == i - 1
    with_prev = F.when(i > 0, F.struct(
        F.element_at(day_at, i).alias("prev_date"), F.element_at(day_at, i + 1).alias(partition_column),
        F.when(adjacent, F.col("_prow")).otherwise(typed_null_row).alias("prev_row"),
        F.when(adjacent, F.col("_pc")).alias("prev_conflict"),
        F.col(ROW).alias(ROW), F.col(CONFLICT).alias(CONFLICT)))
    gone_next = F.when((i < n - 1) & (F.col("_ni").isNull() | (F.col("_ni") != i + 1)), F.struct(
        F.element_at(day_at, i + 1).alias("prev_date"), F.element_at(day_at, i + 2).alias(partition_column),
        F.col(ROW).alias("prev_row"), F.col(CONFLICT).alias("prev_conflict"),
        typed_null_row.alias(ROW), F.lit(None).cast("boolean").alias(CONFLICT)))
    return (lined.select(*keys, F.explode(F.array_compact(F.array(with_prev, gone_next))).alias("_p"))
            .select(*keys, "_p.*"))
