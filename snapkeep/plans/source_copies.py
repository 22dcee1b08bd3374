"""Source reads and warehouse copies of the project's source tables.

``trade_order_src`` and ``member_src`` stand for tables in the source
databases; ``ods_trade_order`` (dated) and ``ods_member`` (full refresh) are
their warehouse copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.operators.alignment import align_to_target
from snapkeep.plans.loads import sync_table
from snapkeep.session import work_database
from snapkeep.sources.files import read_table
from snapkeep.sources.jdbc import (DEFAULT_MAX_PARTITIONS, FrameSource, JdbcSource, balanced_boundaries, boundary_index,
                                   plan_split, read_source, split_bounds_column)
from snapkeep.sources.warehouse import snapshot_day

ORDER_SOURCE = "trade_order_src"
MEMBER_SOURCE = "member_src"
ORDER_COPY = "ods_trade_order"
MEMBER_COPY = "ods_member"
ORDER_SPLIT = ("id", 4_000_000)
SHOP_SPLIT = ("shop_id", 1_000)
DAILY_EXECUTION_DATE = "2024-03-14T16:05:00+00:00"
RELOAD_DATE = "20240314"
FIRST_LOAD_DATE = "20240315"
SNAPSHOT_READ_DATE = "20240305"
QUANTILE_RANGES = 64
BALANCED_RANGES = 16


def order_source(spark: SparkSession, tables: str) -> FrameSource:
    return FrameSource(read_table(spark, tables, ORDER_SOURCE))


def source_full_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The whole source order table as one unsplit read."""
    return read_source(spark, order_source(spark, tables))[0]


def source_range_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The source order table read in key ranges of ``id``; the same rows as a plain read."""
    column, span = ORDER_SPLIT
    return read_source(spark, order_source(spark, tables), column, span, DEFAULT_MAX_PARTITIONS)[0]


def source_range_scan_nullable(spark: SparkSession, tables: str) -> DataFrame:
    """Split read on the nullable ``shop_id``; NULL and outlying keys are still read."""
    column, span = SHOP_SPLIT
    return read_source(spark, order_source(spark, tables), column, span, DEFAULT_MAX_PARTITIONS)[0]


def split_key_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Bounds and range count a split read would use, for ``id`` and for ``shop_id``."""
    src = read_table(spark, tables, ORDER_SOURCE)
    rows = [src.agg(F.lit(col.lower()).alias("column_name"),
                    split_bounds_column(F.col(col), span, DEFAULT_MAX_PARTITIONS).alias("b"))
            for col, span in (ORDER_SPLIT, SHOP_SPLIT)]
    out = rows[0].unionByName(rows[1])
    return out.select("column_name", "b.lower_bound", "b.upper_bound", "b.num_partitions")


def split_range_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per key range of a split read on ``id`` (range = floor((id - lower) / span)), to judge the span."""
    column, span = ORDER_SPLIT
    src = read_table(spark, tables, ORDER_SOURCE)
    split = plan_split(column, *FrameSource(src).bounds(column), span, DEFAULT_MAX_PARTITIONS)
    if split.lower is None:
        idx = F.lit(0)
    else:
        idx = F.floor((F.col(column) - F.lit(split.lower)) / F.lit(span))
        idx = F.least(F.greatest(idx, F.lit(0)), F.lit(split.num_partitions - 1))
    return (src.where(F.col(column).isNotNull())
            .groupBy(idx.cast("bigint").alias("range_index"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.min(column).alias("min_id"),
                 F.max(column).alias("max_id")))


def split_boundaries_by_quantile(spark: SparkSession, tables: str, ranges: int = QUANTILE_RANGES) -> DataFrame:
    """Key boundaries that cut the source order table into ``ranges`` ranges of about equal rows.

    Approximate percentiles (relative rank error 1/10,000) from one aggregate
    pass; gaps and outlying keys do not skew the ranges the way a key span does.
    """
    column = ORDER_SPLIT[0]
    src = read_table(spark, tables, ORDER_SOURCE)
    probs = [k / ranges for k in range(1, ranges)]
    qs = src.agg(F.percentile_approx(column, probs, 10_000).alias("q"))
    return qs.select(F.posexplode("q").alias("pos", "boundary_id")).select(
        (F.col("pos") + 1).cast("int").alias("k"), F.col("boundary_id").cast("bigint"))


def source_target_count_check(spark: SparkSession, tables: str) -> DataFrame:
    """Source order table against its latest dated copy: row and key counts, keys on one side only."""
    src = read_table(spark, tables, ORDER_SOURCE)
    dated = read_table(spark, tables, ORDER_COPY)
    latest = dated.agg(F.max("date")).collect()[0][0]
    s = src.groupBy("id").agg(F.count(F.lit(1)).alias("sn"))
    t = snapshot_day(dated, latest).groupBy("id").agg(F.count(F.lit(1)).alias("tn"))
    both = s.join(t, "id", "full")
    return both.agg(
        F.lit(latest).alias("latest_date"),
        F.coalesce(F.sum("sn"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("tn"), F.lit(0)).cast("bigint").alias("target_rows"),
        F.count("sn").alias("source_ids"),
        F.count("tn").alias("target_ids"),
        F.count(F.when(F.col("sn").isNotNull() & F.col("tn").isNull(), 1)).alias("only_in_source"),
        F.count(F.when(F.col("tn").isNotNull() & F.col("sn").isNull(), 1)).alias("only_in_target"))


def align_members(spark: SparkSession, tables: str) -> DataFrame:
    """The source member table shaped to the warehouse copy's schema (names, order, types)."""
    return align_to_target(read_table(spark, tables, MEMBER_SOURCE), read_table(spark, tables, MEMBER_COPY).schema)


def snapshot_day_read(spark: SparkSession, tables: str, date: str = SNAPSHOT_READ_DATE) -> DataFrame:
    """One business date of the dated order copies, without the partition column."""
    return snapshot_day(read_table(spark, tables, ORDER_COPY), date)


def order_snapshot_first_load(spark: SparkSession, tables: str, date: str = FIRST_LOAD_DATE) -> DataFrame:
    """First dated copy of the source order table into a new table partitioned by date."""
    target = f"{work_database(spark, 'ods')}.{ORDER_COPY}"
    sync_table(spark, order_source(spark, tables), target, date=date)
    return spark.table(target)


def load_balanced(spark: SparkSession, source: FrameSource | JdbcSource, target: str, column: str, date: str,
                  ranges: int = BALANCED_RANGES) -> DataFrame:
    """Load a dated copy in ranges of about equal row counts; return what each range loaded.

    The latest earlier copy in ``target`` tells where to cut, which spares the source a scan.  Outlying and new keys are
    loaded too: the first and last range have no outer bound.  Columns: range_index (ascending with the key), first_id,
    last_id, row_count.
    """
    copies = spark.table(target).where(F.col("date") < date)
    latest = copies.agg(F.max("date")).first()[0]
    cuts = balanced_boundaries(copies.where(F.col("date") == latest), column, ranges)
    sync_table(spark, source, target, date, column, boundaries=cuts)
    loaded = spark.table(target).where(F.col("date") == date)
    return (loaded.groupBy(boundary_index(F.col(column), cuts).cast("int").alias("range_index"))
            .agg(F.min(column).alias("first_id"), F.max(column).alias("last_id"), F.count(F.lit(1)).alias("row_count")))


def member_full_first_load(spark: SparkSession, tables: str) -> DataFrame:
    """First undated copy of the source member table into a new table."""
    target = f"{work_database(spark, 'ods')}.{MEMBER_COPY}"
    sync_table(spark, FrameSource(read_table(spark, tables, MEMBER_SOURCE)), target)
    return spark.table(target)


def compare_reads(range_read: DataFrame, snapshot: DataFrame, key: str, cuts: list[int]) -> DataFrame:
    """Per key range: rows of a split read against a consistent snapshot of the same table.

    A split read opens one connection per range, each at its own moment, so a
    table written during the read can come back with keys missing, repeated or
    changed relative to any single moment.  ``cuts`` are the keys between the
    ranges.  Columns: range_index, range_rows, snapshot_rows, missing (keys only
    in the snapshot), extra (keys only in the split read), changed (keys whose
    rows differ), consistent.
    """
    def per_key(df: DataFrame, name: str) -> DataFrame:
        row = F.struct(*[F.col(c) for c in df.columns])
        return df.groupBy(key).agg(F.count(F.lit(1)).alias(f"{name}_n"), F.min(row).alias(name),
                                   F.max(row).alias(f"{name}_max"))

    j = per_key(range_read, "r").join(per_key(snapshot, "s"), key, "full")
    differs = (~F.col("r").eqNullSafe(F.col("s"))) | (~F.col("r").eqNullSafe(F.col("r_max"))) | (F.col("r_n") != F.col("s_n"))
    out = j.groupBy(boundary_index(F.col(key), cuts).cast("bigint").alias("range_index")).agg(
        F.coalesce(F.sum("r_n"), F.lit(0)).cast("bigint").alias("range_rows"),
        F.coalesce(F.sum("s_n"), F.lit(0)).cast("bigint").alias("snapshot_rows"),
        F.count(F.when(F.col("r").isNull(), 1)).alias("missing"),
        F.count(F.when(F.col("s").isNull(), 1)).alias("extra"),
        F.count(F.when(F.col("r").isNotNull() & F.col("s").isNotNull() & differs, 1)).alias("changed"))
    return out.withColumn("consistent", (F.col("missing") + F.col("extra") + F.col("changed")) == 0)


# --- reference SQL --------------------------------------------------------------------------

SOURCE_FULL_SCAN_SQL = "SELECT * FROM trade_order_src"
SPLIT_KEY_BOUNDS_SQL = (
    "SELECT 'id' AS column_name, min(id) AS lower_bound, max(id) + 1 AS upper_bound, "
    "CAST(CASE WHEN min(id) IS NULL THEN 1 ELSE greatest(1, least(10000, floor((max(id) + 1 - min(id)) / 4000000))) "
    "END AS INTEGER) AS num_partitions FROM trade_order_src "
    "UNION ALL "
    "SELECT 'shop_id', min(shop_id), max(shop_id) + 1, "
    "CAST(CASE WHEN min(shop_id) IS NULL THEN 1 ELSE greatest(1, least(10000, floor((max(shop_id) + 1 - min(shop_id)) / 1000))) "
    "END AS INTEGER) FROM trade_order_src"
)
SPLIT_RANGE_ROW_COUNTS_SQL = (
    "WITH b AS (SELECT min(id) AS lo, greatest(1, least(10000, floor((max(id) + 1 - min(id)) / 4000000))) AS n "
    "FROM trade_order_src) "
    "SELECT CAST(least(greatest(floor((id - lo) / 4000000), 0), n - 1) AS BIGINT) AS range_index, "
    "count(*) AS row_count, min(id) AS min_id, max(id) AS max_id "
    "FROM trade_order_src, b WHERE id IS NOT NULL GROUP BY 1"
)
SOURCE_TARGET_COUNT_CHECK_SQL = (
    "WITH latest AS (SELECT max(date) AS d FROM ods_trade_order), "
    "t AS (SELECT * FROM ods_trade_order WHERE date = (SELECT d FROM latest)), "
    "si AS (SELECT DISTINCT id FROM trade_order_src), ti AS (SELECT DISTINCT id FROM t) "
    "SELECT (SELECT d FROM latest) AS latest_date, (SELECT count(*) FROM trade_order_src) AS source_rows, "
    "(SELECT count(*) FROM t) AS target_rows, (SELECT count(*) FROM si) AS source_ids, "
    "(SELECT count(*) FROM ti) AS target_ids, "
    "(SELECT count(*) FROM si WHERE id NOT IN (SELECT id FROM ti)) AS only_in_source, "
    "(SELECT count(*) FROM ti WHERE id NOT IN (SELECT id FROM si)) AS only_in_target"
)
ALIGN_MEMBERS_SQL = (
    "SELECT id, created_at, nick, mobile, CAST(status AS INTEGER) AS status, level, city, invited_by, "
    "ext_json, updated_at FROM member_src"
)
SNAPSHOT_DAY_READ_SQL = "SELECT * EXCLUDE (date) FROM ods_trade_order WHERE date = '20240305'"
ORDER_SNAPSHOT_FIRST_LOAD_SQL = "SELECT *, '20240315' AS date FROM trade_order_src"
MEMBER_FULL_FIRST_LOAD_SQL = "SELECT * FROM member_src"
_ORDER_COPY_WITH_DAY = (
    "SELECT * FROM ods_trade_order WHERE date <> '{day}' UNION ALL "
    "SELECT id, order_no, member_id, CAST(shop_id AS BIGINT) AS shop_id, status, pay_status, amount, coupon_code, "
    "remark, created_at, updated_at, '{day}' AS date FROM trade_order_src"
)
ORDER_SNAPSHOT_DAILY_LOAD_SQL = _ORDER_COPY_WITH_DAY.format(day="20240315")
ORDER_SNAPSHOT_DAY_RELOAD_SQL = _ORDER_COPY_WITH_DAY.format(day="20240314")
WAREHOUSE_TABLE_SCAN_SQL = "SELECT * FROM ods_trade_order"
MEMBER_FULL_REFRESH_SQL = ALIGN_MEMBERS_SQL
