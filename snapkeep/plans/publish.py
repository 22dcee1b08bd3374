"""Safe replacement of catalog tables.

A history refresh reads the table it replaces, and an overwrite that fails
midway would already have deleted the old rows.  So new contents are written
to a staging table next to the target (in the target's format), marked
complete, and then swapped in by renames: target -> backup, staging -> target,
drop backup.  A run stopped after staging can be restarted: a complete staging
table built from the current target generation is swapped in without
recomputing it.  A crash between the two renames is repaired on the next run.
The swap assumes one writer per table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.session import quote

GENERATION = "snapkeep.generation"
STAGED_FOR = "snapkeep.staged_for"
STAGED_FROM = "snapkeep.staged_from_generation"
COMPLETE = "snapkeep.complete"


def staging_name(target: str) -> str:
    return f"{target}__staging"


def backup_name(target: str) -> str:
    return f"{target}__backup"


def table_format(spark: SparkSession, name: str) -> str:
    """The data source (provider) of a catalog table, e.g. 'orc' or 'parquet'."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").collect():
        if row[0] == "Provider":
            return row[1].strip().lower()
    raise RuntimeError(f"cannot tell the format of {name}")


def properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {quote(name)}").collect()}


def set_properties(spark: SparkSession, name: str, props: dict[str, str], kind: str = "TABLE") -> None:
    body = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
    spark.sql(f"ALTER {kind} {quote(name)} SET TBLPROPERTIES ({body})")


def merge_tag(snapshot: DataFrame, keys: Sequence[str], tracked: Sequence[str], date: str, *options: object) -> str:
    """Names everything that decides the result of a merge, so a stage is reused only for the very same one.

    The rows of the snapshot enter as their count and an order-free checksum; a reloaded copy gives another tag.
    """
    rows = snapshot.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*snapshot.columns).cast("decimal(38,0)"))).first()
    return ":".join(map(str, (date, *rows, ",".join(keys), ",".join(tracked), *options)))


def generation(spark: SparkSession, name: str) -> int:
    return int(properties(spark, name).get(GENERATION, "0"))


def repair(spark: SparkSession, target: str) -> None:
    """Finish or roll back a swap that a crash interrupted between its renames."""
    cat = spark.catalog
    backup, staging = backup_name(target), staging_name(target)
    if cat.tableExists(target):
        if cat.tableExists(backup):
            spark.sql(f"DROP TABLE {quote(backup)}")
        return
    if cat.tableExists(backup):
        if cat.tableExists(staging) and properties(spark, staging).get(COMPLETE) == "true":
            spark.sql(f"ALTER TABLE {quote(staging)} RENAME TO {quote(target)}")
            spark.sql(f"DROP TABLE {quote(backup)}")
        else:
            spark.sql(f"ALTER TABLE {quote(backup)} RENAME TO {quote(target)}")


def stage(spark: SparkSession, df: DataFrame, target: str, tag: str, fmt: str | None = None,
          extra: dict[str, str] | None = None) -> str:
    """Write ``df`` to the target's staging table and mark it complete for ``tag``.

    If the write fails the staging table is dropped and the target is untouched.
    """
    repair(spark, target)
    staging = staging_name(target)
    if spark.catalog.tableExists(staging):
        spark.sql(f"DROP TABLE {quote(staging)}")
    exists = spark.catalog.tableExists(target)
    fmt = fmt or (table_format(spark, target) if exists else "parquet")
    base = generation(spark, target) if exists else 0
    try:
        df.write.format(fmt).mode("errorifexists").saveAsTable(staging)
    except Exception:
        if spark.catalog.tableExists(staging):
            spark.sql(f"DROP TABLE {quote(staging)}")
        raise
    set_properties(spark, staging, {STAGED_FOR: tag, STAGED_FROM: str(base), COMPLETE: "true",
                                    **(extra or {})})
    return staging


def staged_for(spark: SparkSession, target: str, tag: str) -> bool:
    """True when a complete staging table for ``tag`` was built from the current target."""
    repair(spark, target)
    staging = staging_name(target)
    if not spark.catalog.tableExists(staging):
        return False
    p = properties(spark, staging)
    base = generation(spark, target) if spark.catalog.tableExists(target) else 0
    return p.get(COMPLETE) == "true" and p.get(STAGED_FOR) == tag and p.get(STAGED_FROM) == str(base)


def swap(spark: SparkSession, target: str) -> None:
    """Put the complete staging table in place of the target."""
    staging, backup = staging_name(target), backup_name(target)
    p = properties(spark, staging)
    if p.get(COMPLETE) != "true":
        raise RuntimeError(f"{staging} is not complete")
    gen = int(p.get(STAGED_FROM, "0")) + 1
    if spark.catalog.tableExists(target):
        spark.sql(f"ALTER TABLE {quote(target)} RENAME TO {quote(backup)}")
    spark.sql(f"ALTER TABLE {quote(staging)} RENAME TO {quote(target)}")
    spark.sql(f"ALTER TABLE {quote(target)} UNSET TBLPROPERTIES IF EXISTS ('{COMPLETE}', '{STAGED_FROM}')")
    set_properties(spark, target, {GENERATION: str(gen)})
    if spark.catalog.tableExists(backup):
        spark.sql(f"DROP TABLE {quote(backup)}")


def publish(spark: SparkSession, df: DataFrame, target: str, tag: str, fmt: str | None = None,
            extra: dict[str, str] | None = None) -> None:
    """Stage ``df`` and swap it in; the target keeps its format unless ``fmt`` says otherwise."""
    stage(spark, df, target, tag, fmt, extra)
    swap(spark, target)


def create_only(spark: SparkSession, df: DataFrame, target: str, fmt: str,
                partition_by: list[str] | None = None, extra: dict[str, str] | None = None,
                buckets: int = 0, bucket_by: Sequence[str] = ()) -> None:
    """Create a new table from ``df``; fail if it exists, and create nothing if the write fails.

    The table is written in place rather than staged and renamed: renaming a
    partitioned table does not move its partition locations in every catalog.
    """
    if spark.catalog.tableExists(target):
        raise RuntimeError(f"table {target} already exists")
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if buckets:
        writer = writer.bucketBy(buckets, *bucket_by)
    try:
        writer.saveAsTable(target)
    except Exception as e:
        # Another job may have created the table since the check; that one is not ours to drop.
        theirs = isinstance(e, PySparkException) and "ALREADY_EXISTS" in (e.getCondition() or "")
        if not theirs and spark.catalog.tableExists(target):
            spark.sql(f"DROP TABLE {quote(target)}")
        raise
    set_properties(spark, target, {GENERATION: "1", **(extra or {})})


def table_location(spark: SparkSession, name: str) -> str:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").collect():
        if row[0] == "Location":
            return row[1].rstrip("/")
    raise RuntimeError(f"cannot tell where {name} is stored")


def replace_partitions(spark: SparkSession, rows: DataFrame, table: str, column: str, values: Sequence[str]) -> None:
    """Replace the partitions ``values`` of ``table`` by those that ``rows`` holds, each in one step.

    All new files are complete before the first partition is pointed at them, so readers see every partition either as it
    was or as it will be, and a stopped run can be started again.  A value without rows leaves an empty partition.  The old
    files stay where they are, for queries that still read them.
    """
    known = {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {quote(table)}").collect()}
    # Folders below one that starts with an underscore are no partitions to anyone who reads the table's files directly.
    folder, fmt = f"{table_location(spark, table)}/_replaced/{uuid.uuid4().hex[:12]}", table_format(spark, table)
    order = [c for c in spark.table(table).columns if c != column]
    for value in values if len(values) == 1 else ():
        rows.where(F.col(column) == value).select(*order).write.format(fmt).save(f"{folder}/{column}={value}")
    if len(values) > 1:
        rows.where(F.col(column).isin(*values)).select(*order, column).write.format(fmt).partitionBy(column).save(folder)
        for value in set(values) - {r[0] for r in spark.read.format(fmt).load(folder).select(F.col(column).cast("string")).distinct().collect()}:
            rows.where("false").select(*order).write.format(fmt).save(f"{folder}/{column}={value}")
    for value in values:
        place = f"PARTITION ({quote(column)} = '{value}')"
        spark.sql(f"ALTER TABLE {quote(table)} {place} SET LOCATION '{folder}/{column}={value}'" if value in known else
                  f"ALTER TABLE {quote(table)} ADD {place} LOCATION '{folder}/{column}={value}'")
    spark.catalog.refreshTable(table)
