"""Copy a source table into the warehouse: full refresh or one dated snapshot partition.

| target   | date given | result                                                 |
| -------- | ---------- | ------------------------------------------------------ |
| absent   | no         | created unpartitioned, with the source's schema        |
| absent   | yes        | created partitioned by ``date``                        |
| present  | no         | all rows replaced, the table's schema kept             |
| present  | yes        | partition ``date`` replaced (an empty source empties it), other dates kept |

An existing target fixes the schema: the extract is aligned to it by name and
cast to its types before anything is written.  The aligned extract is first
staged as a table next to the target, so a source read that fails midway (a
dropped database connection, say) never touches the target; only then is the
target overwritten, reading from the staged copy.  A dated partition is written
to a folder of its own and put in place in one step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.functions.dates import validate_business_date
from snapkeep.operators.alignment import align_to_target
from snapkeep.plans import publish as P
from snapkeep.session import quote
from snapkeep.sources.jdbc import (DEFAULT_MAX_PARTITIONS, DEFAULT_SPAN, FrameSource, JdbcSource, RangeSplit,
                                   read_source)
from snapkeep.sources.warehouse import PARTITION_COLUMN

DEFAULT_FORMAT = "parquet"


def extract_name(target: str) -> str:
    return f"{target}__extract"


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _drop(spark: SparkSession, table: str) -> None:
    if spark.catalog.tableExists(table):
        spark.sql(f"DROP TABLE {quote(table)}")


def prepare_extract(spark: SparkSession, extract: DataFrame, target: str, date: str | None,
                    partition_column: str = PARTITION_COLUMN) -> DataFrame:
    """Check the load against the target and align the extract to it (no data is written)."""
    if date is not None:
        validate_business_date(date)
        if partition_column.lower() in map(str.lower, extract.columns):
            raise ValueError(f"source already has a column named {partition_column!r}; "
                             f"a dated load would overwrite it")
    if not spark.catalog.tableExists(target):
        return extract
    parts = partition_columns(spark, target)
    if date is not None and parts != [partition_column]:
        raise ValueError(f"{target} is not partitioned by {partition_column!r}; cannot load a dated copy")
    if date is None and parts:
        raise ValueError(f"{target} is partitioned by {parts}; a full refresh needs an unpartitioned table")
    return align_to_target(extract, spark.table(target).schema, exclude=parts)


def stage_extract(spark: SparkSession, extract: DataFrame, target: str, date: str | None = None,
                  partition_column: str = PARTITION_COLUMN) -> str:
    """Align the extract and write it to the staging table beside ``target``; the target is untouched."""
    aligned = prepare_extract(spark, extract, target, date, partition_column)
    staged = extract_name(target)
    _drop(spark, staged)
    try:
        aligned.write.format("parquet").saveAsTable(staged)
    except Exception:
        _drop(spark, staged)
        raise
    return staged


def write_staged(spark: SparkSession, staged: str, target: str, date: str | None = None,
                 partition_column: str = PARTITION_COLUMN, fmt: str = DEFAULT_FORMAT) -> None:
    """Create the target from the staged extract, or overwrite it (or one of its partitions)."""
    rows = spark.table(staged)
    if not spark.catalog.tableExists(target):
        if date is None:
            P.create_only(spark, rows, target, fmt)
        else:
            P.create_only(spark, rows.withColumn(partition_column, F.lit(date)), target, fmt,
                          partition_by=[partition_column])
    elif date is None:
        P.publish(spark, rows, target, "full refresh")  # the old rows stay until the new ones are complete
    else:
        P.replace_partitions(spark, rows.withColumn(partition_column, F.lit(validate_business_date(date))), target, partition_column, [date])
    _drop(spark, staged)


def load_table(spark: SparkSession, extract: DataFrame, target: str, date: str | None = None,
               partition_column: str = PARTITION_COLUMN, fmt: str = DEFAULT_FORMAT) -> None:
    """Land an extract in ``target``: full refresh when ``date`` is None, else that date's partition."""
    staged = stage_extract(spark, extract, target, date, partition_column)
    write_staged(spark, staged, target, date, partition_column, fmt)


def add_source_columns(spark: SparkSession, table: str, source: DataFrame, columns: Sequence[str]) -> list[str]:
    """Add ``columns`` of the source that a stored copy or history lacks; return those added.

    Rows already there show NULL, and no file is rewritten.  Later loads and merges carry the new columns; as nobody tracks
    them, they open no version.
    """
    known = {c.lower() for c in spark.table(table).columns}
    new = [source.schema[c] for c in columns if c.lower() not in known]
    if new:
        spark.sql(f"ALTER TABLE {quote(table)} ADD COLUMNS ({', '.join(f'{quote(f.name)} {f.dataType.simpleString()}' for f in new)})")
    return [f.name for f in new]


@dataclass
class SyncResult:
    target: str
    date: str | None
    split: RangeSplit | None


def sync_table(spark: SparkSession, source: FrameSource | JdbcSource, target: str, date: str | None = None,
               split_column: str | None = None, span: int | None = None,
               max_partitions: int = DEFAULT_MAX_PARTITIONS, partition_column: str = PARTITION_COLUMN,
               fmt: str = DEFAULT_FORMAT, boundaries: list[int] | None = None) -> SyncResult:
    """Copy a source table into ``target`` in one call: read (whole or split), stage, then write.

    Nothing is incremental: the whole source is read every time.  ``boundaries``
    replaces the key-span split with ranges cut at those keys.
    """
    span = span or DEFAULT_SPAN
    extract, split = read_source(spark, source, split_column, span, max_partitions, boundaries)
    load_table(spark, extract, target, date, partition_column, fmt)
    return SyncResult(target, date, split)


def business_date_text(execution_date: str, offset_hours: int = 8) -> str:
    """Business date of one execution date, by the same rule as ``business_date_from_execution``."""
    import datetime as dt
    import re

    head = execution_date[:19]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", head):
        raise ValueError(f"execution date {execution_date!r} does not start with yyyy-MM-ddTHH:mm:ss")
    local = dt.datetime.strptime(head, "%Y-%m-%dT%H:%M:%S") + dt.timedelta(hours=offset_hours)
    return local.strftime("%Y%m%d")


def sync_table_daily(spark: SparkSession, source: FrameSource | JdbcSource, target: str, *,
                     dated: bool, execution_date: str | None = None, date: str | None = None,
                     split_column: str | None = None, span: int | None = None, **kw) -> SyncResult:
    """The scheduled copy: the business date comes from the execution date when one is given."""
    if execution_date:
        date = business_date_text(execution_date)
    if dated and not date:
        raise ValueError("a dated copy needs an execution date or a date")
    return sync_table(spark, source, target, date if dated else None, split_column, span, **kw)
