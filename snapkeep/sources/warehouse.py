"""Reading warehouse tables: whole tables, one business date, and dated tables by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.functions.dates import validate_business_date

PARTITION_COLUMN = "date"


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Every row of a catalog table, all partitions.

    Going through the catalog (not the file path) keeps a ``date`` partition as
    the string the table declares; path discovery would infer an integer.
    """
    return spark.table(name)


def snapshot_day(dated: DataFrame, date: str, partition_column: str = PARTITION_COLUMN) -> DataFrame:
    """One business date of a dated table as a plain snapshot, without the partition column.

    The equality filter on the partition column is pruned to that partition's
    files for partitioned tables and pushed into the scan for plain files.
    """
    validate_business_date(date)
    if partition_column not in dated.columns:
        raise ValueError(f"table has no partition column {partition_column!r}")
    return dated.where(F.col(partition_column) == F.lit(date)).drop(partition_column)


def dated_days(dated: DataFrame, partition_column: str = PARTITION_COLUMN) -> list[str]:
    """The distinct business dates of a dated table, ascending (one small row per date)."""
    rows = dated.select(partition_column).distinct().orderBy(partition_column).collect()
    return [r[0] for r in rows if r[0] is not None]


def calendar(spark: SparkSession, days: Sequence[str], first: int = 0, partition_column: str = PARTITION_COLUMN,
             number: str = "day") -> DataFrame:
    """The business dates with their running number: a small table to join, one row per date."""
    return (spark.range(1).select(F.posexplode(F.array(*[F.lit(d) for d in days])).alias(number, partition_column))
            .select(partition_column, (F.col(number) + first).alias(number)))
