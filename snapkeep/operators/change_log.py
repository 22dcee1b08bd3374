"""Bring a copy of a table forward with the change log of its source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Changes that leave a row, and the one that leaves none.
ROW_AFTER = ("insert", "update_after")
ROW_GONE = "delete"


def apply_changes(copy: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``copy`` with the last logged change of every key applied: one row per key, in the copy's schema.

    ``changes`` has ``log_id``, ``change``, ``changed_at`` and the columns of the source row; repeated log rows do no harm.
    A key without changes keeps its row; if the copy holds it with different values, the job fails when it is computed.
    """
    values = [c for c in copy.columns if c != key]
    when = F.struct("changed_at", "log_id")
    logged = changes.where(F.col("change").isin(*ROW_AFTER, ROW_GONE))
    typed = [F.col(c).cast(copy.schema[c].dataType).alias(c) for c in values]
    last = (logged.groupBy(F.col(key).cast(copy.schema[key].dataType).alias(key))
            .agg(F.max_by(F.struct("change", *typed), when).alias("_log")))
    row = F.struct(*values)
    old = copy.groupBy(key).agg(F.min(row).alias("_row"), F.max(row).alias("_other"))
    both = old.join(last, key, "full")
    differs = F.col("_log").isNull() & ~F.col("_row").eqNullSafe(F.col("_other"))
    known = F.when(differs, F.raise_error(F.concat(
        F.lit(f"the copy holds different rows for {key}="), F.col(key).cast("string")))).otherwise(F.lit(True))
    left = both.where(known).where(F.col("_log").isNull() | (F.col("_log.change") != ROW_GONE))
    return left.select([F.col(key) if c == key else
                        F.when(F.col("_log").isNotNull(), F.col("_log")[c]).otherwise(F.col("_row")[c]).alias(c)
                        for c in copy.columns])
