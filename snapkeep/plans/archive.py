"""Archive dated copies as rows with date ranges, from which every date can be restored exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapkeep.operators.fold import row_fingerprint
from snapkeep.plans import publish as P
from snapkeep.session import work_database
from snapkeep.sources.files import read_table
from snapkeep.sources.warehouse import PARTITION_COLUMN, calendar, dated_days

_ORDER = "id, order_no, member_id, shop_id, status, pay_status, amount, coupon_code, remark, created_at, updated_at"
ORDER_COPIES_ARCHIVE_SQL = f"""
WITH days AS (SELECT date, row_number() OVER (ORDER BY date) AS i FROM (SELECT DISTINCT date FROM ods_trade_order)),
counted AS (SELECT {_ORDER}, date, count(*) AS copies FROM ods_trade_order GROUP BY {_ORDER}, date),
placed AS (SELECT counted.*, i - row_number() OVER (PARTITION BY {_ORDER}, copies ORDER BY date) AS run FROM counted JOIN days USING (date))
SELECT {_ORDER}, copies, min(date) AS first_date, max(date) AS last_date FROM placed GROUP BY {_ORDER}, copies, run"""


def date_ranges(dated: DataFrame, key: str, days: list[str]) -> DataFrame:
    """One row per different row of the copies and run of successive ``days`` on which it occurs equally often.

    Adds ``copies``, ``first_date`` and ``last_date``.  All copies of a row have its ``key``, so one shuffle by key brings
    them together for every step.
    """
    values = [c for c in dated.columns if c != PARTITION_COLUMN]
    numbered = dated.join(F.broadcast(calendar(dated.sparkSession, days)), PARTITION_COLUMN).drop(PARTITION_COLUMN)
    counted = numbered.repartition(key).groupBy(*values, "day").agg(F.count("*").alias("copies"))
    run = F.col("day") - F.row_number().over(Window.partitionBy(*values, "copies").orderBy("day"))
    name = lambda day: F.element_at(F.array(*[F.lit(d) for d in days]), day + 1)
    return (counted.withColumn("_run", run).groupBy(*values, "copies", "_run").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
            .select(*values, "copies", name(F.col("_first")).alias("first_date"), name(F.col("_last")).alias("last_date")))


def restored(archive: DataFrame, date: str) -> DataFrame:
    """The copy of one archived date, repeated rows included."""
    rows = archive.where((F.col("first_date") <= date) & (F.col("last_date") >= date))
    return rows.withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("_n", "copies", "first_date", "last_date")


def write_archive(spark: SparkSession, dated: DataFrame, key: str, target: str) -> None:
    """Create the archive ``target`` of all dates, once it is certain that every date can be restored from it."""
    days, values = dated_days(dated), [c for c in dated.columns if c != PARTITION_COLUMN]
    staging = P.stage(spark, date_ranges(dated, key, days), target, "archive", "parquet")
    mark = row_fingerprint(values).cast("decimal(38,0)")
    held = {r[0]: tuple(r[1:]) for r in dated.groupBy(PARTITION_COLUMN).agg(F.count("*"), F.sum(mark)).collect()}
    # A range adds its rows on its first day and takes them back after its last one.
    at = F.array(*[F.lit(d) for d in days])
    steps = F.array(F.struct(F.array_position(at, F.col("first_date")).alias("day"), F.col("copies").alias("n")),
                    F.struct((F.array_position(at, F.col("last_date")) + 1).alias("day"), (-F.col("copies")).alias("n")))
    changes = (spark.table(staging).select(mark.alias("mark"), F.explode(steps).alias("step"))
               .groupBy("step.day").agg(F.sum("step.n").alias("n"), F.sum(F.col("mark") * F.col("step.n").cast("decimal(10,0)")).alias("mark")))
    order = Window.orderBy("day")  # one row per date
    sums = changes.select("day", F.sum("n").over(order).alias("n"), F.sum("mark").over(order).alias("mark"))
    back = {days[r[0] - 1]: tuple(r[1:]) for r in sums.where(F.col("day") <= len(days)).collect()}
    last = (0, None)
    for day in days:
        last = back.get(day, last)
        if last != held[day]:
            spark.sql(f"DROP TABLE {staging}")
            raise RuntimeError(f"{target} would not restore {day}")
    P.swap(spark, target)


def order_copies_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all dated order copies in a new table."""
    target = f"{work_database(spark, 'archive')}.order_copies"
    write_archive(spark, read_table(spark, tables, "ods_trade_order"), "id", target)
    return spark.table(target)
