"""Erase personal data of members that the source has deleted, from every copy and history of the warehouse.

Rows stay, with all their other values, so counts and histories remain valid.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.plans import publish as P
from snapkeep.plans.loads import partition_columns
from snapkeep.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

#: What a member table holds about a person.
PERSONAL = ("nick", "mobile", "ext_json")


def deleted_keys(table: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Keys that ``table`` holds and the source doesn't; a NULL key names nobody."""
    return table.where(F.col(key).isNotNull()).select(key).distinct().join(source.select(key), key, "left_anti")


def without_personal_data(table: DataFrame, deleted: DataFrame, key: str, personal: Sequence[str] = PERSONAL) -> DataFrame:
    """Every row of ``table``, with NULL in the ``personal`` columns of ``deleted`` keys."""
    marked = table.join(deleted.select(key, F.lit(True).alias("_gone")), key, "left")
    return marked.select([F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in personal else F.col(c) for c in table.columns])


def erase_deleted(spark: SparkSession, table: str, source: DataFrame, key: str = "id", personal: Sequence[str] = PERSONAL) -> list[str]:
    """Erase the personal data of members that ``source`` lacks from the stored ``table``; return the partitions rewritten.

    A partitioned table changes one whole partition after the other, and only those that still hold something to erase; any
    other table changes as a whole.  A run stopped midway leaves complete tables, and the next run does the rest.
    """
    rows = spark.table(table)
    ensure_checkpoint_dir(rows)
    deleted = deleted_keys(rows, source, key).checkpoint()
    left = rows.where(F.coalesce(*(F.col(c).cast("string") for c in personal)).isNotNull()).join(deleted, key, "left_semi")
    parts = partition_columns(spark, table)
    if len(parts) > 1:
        raise ValueError(f"{table} is partitioned by {parts}; only one partition column is supported")
    if not parts:
        if left.isEmpty():
            return []
        kept = {k: v for k, v in P.properties(spark, table).items() if k.startswith("snapkeep.")}
        P.publish(spark, without_personal_data(rows, deleted, key, personal), table, "erasure", extra=kept)
        return [table]
    held = sorted(r[0] for r in left.select(parts[0]).distinct().collect())
    if held:
        some = rows.where(F.col(parts[0]).isin(held))
        P.replace_partitions(spark, without_personal_data(some, deleted, key, personal), table, parts[0], held)
    log.info("%s: personal data erased from %d partitions", table, len(held))
    return held
