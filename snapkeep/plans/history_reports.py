"""Reports over the stored order history and the member histories.

* integrity: repeated rows, missing starts, inverted intervals, several open
  versions and overlapping versions per order;
* durations of statuses, the orders with most versions;
* reconciliation of a folded history against a day's snapshot;
* member and shop-membership histories and the preview of a member refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapkeep.functions.compare import same_tracked
from snapkeep.operators.alignment import align_to_target
from snapkeep.operators.fold import fold_days, row_fingerprint
from snapkeep.operators.history import END, START, normalize_bounds
from snapkeep.plans.history_tables import create_history_table, rebuild_history_table, refresh_history_with
from snapkeep.session import work_database
from snapkeep.sources.files import read_table
from snapkeep.sources.warehouse import dated_days, snapshot_day

HISTORY = "dwd_trade_order_zip"
ORDERS = "ods_trade_order"
ORDER_KEYS = ("id",)
ORDER_TRACKED = ("status", "pay_status")
TOP_ORDERS = 100
RECONCILE_DAYS = ("20240301", "20240302", "20240303", "20240304", "20240305")
RECONCILE_INSTANT = "2024-03-06 12:00:00"
MEMBER_KEYS = ("id",)
MEMBER_TRACKED = ("level", "status")
MEMBER_REFRESH_DATE = "20240315"
SHOP_MEMBER_KEYS = ("shop_id", "member_id")
SHOP_MEMBER_TRACKED = ("tier", "points")


def _narrow(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` and a fingerprint of the whole row, so that repeated rows are found without shuffling wide ones."""
    return rows.select(*columns, row_fingerprint(rows.columns).alias("print"))


def integrity_report(history: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (key, problem) found in a history, with the rows or pairs involved.

    One pass counts repeated rows; one window and one aggregate per key do the rest.  Overlaps come from a sweep over
    the starts and ends of a key's versions: a version overlaps those that started before it and have not ended yet, so
    no pairs are built.
    """
    copies = F.col("copies")
    open_end, backwards = F.col(END).isNull(), F.coalesce(F.col(END) < F.col(START), F.lit(False))
    sound = F.col(START).isNotNull() & ~backwards
    rows = _narrow(normalize_bounds(history), [*keys, START, END]).groupBy(*keys, START, END, "print").agg(F.count(F.lit(1)).alias("copies"))
    none = F.lit(0).cast("bigint")
    found = {"repeated_row": copies - 1, "null_start": F.when(F.col(START).isNull(), copies).otherwise(none),
             "inverted": F.when(backwards, copies).otherwise(none), "multiple_open": open_end.cast("bigint")}
    starts = F.struct(F.col(START).alias("t"), F.lit(0).alias("ends"), sound.cast("int").alias("starts"),
                      *[n.alias(name) for name, n in found.items()])
    ends = F.struct(F.col(END).alias("t"), F.lit(1).alias("ends"), F.lit(0).alias("starts"), *[none.alias(n) for n in found])
    events = rows.select(*keys, F.explode(F.array_compact(F.array(starts, F.when(sound & ~open_end, ends)))).alias("e"))
    earlier = Window.partitionBy(*keys).orderBy("t", "ends").rowsBetween(Window.unboundedPreceding, -1)
    running = F.coalesce(F.sum(F.col("starts") - F.col("ends")).over(earlier), none)
    per_key = (events.select(*keys, "e.*").withColumn("overlap", running * F.col("starts"))
               .groupBy(*keys).agg(*[F.sum(n).alias(n) for n in (*found, "overlap")]))
    problems = F.array(*[F.struct(F.lit(n).alias("problem"), F.col(n).alias("n")) for n in (*found, "overlap")])
    return (per_key.select(*keys, F.explode(problems).alias("p")).select(*keys, "p.problem", "p.n")
            .where(F.col("n") > F.when(F.col("problem") == "multiple_open", 1).otherwise(0)))


def history_integrity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Damage in the stored order history, per order and kind of problem."""
    return integrity_report(read_table(spark, tables, HISTORY), list(ORDER_KEYS))


def order_status_durations(spark: SparkSession, tables: str) -> DataFrame:
    """Versions, mean and longest seconds per status, over distinct well-formed closed versions."""
    h = _narrow(normalize_bounds(read_table(spark, tables, HISTORY)), ["id", "status", START, END]).distinct()
    closed = h.where(F.col(END).isNotNull() & F.col(START).isNotNull() & (F.col(END) >= F.col(START)))
    # Whole microseconds summed exactly, divided once: the mean does not depend on summation order.
    micros = F.timestamp_diff("MICROSECOND", F.col(START), F.col(END))
    return (closed.groupBy("status")
            .agg(F.count(F.lit(1)).alias("versions"),
                 (F.sum(micros.cast("decimal(38,0)")).cast("double") / F.count(F.lit(1)) / F.lit(1e6)).alias("avg_seconds"),
                 (F.max(micros).cast("double") / F.lit(1e6)).alias("max_seconds")))


def most_changed_orders(spark: SparkSession, tables: str, top: int = TOP_ORDERS) -> DataFrame:
    """The ``top`` orders with most distinct versions, ties by smaller id; rank 1 is the most.

    The limit is the report itself (a top-k); Spark plans it as a per-partition
    top-k merged at the end, never a full sort.
    """
    versions = (_narrow(read_table(spark, tables, HISTORY), ["id"]).distinct().groupBy("id")
                .agg(F.count(F.lit(1)).alias("versions")))
    top_rows = versions.orderBy(F.col("versions").desc(), F.col("id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("versions").desc(), F.col("id").asc()))
    return top_rows.select(rank.cast("int").alias("rank"), "id", "versions")


def history_snapshot_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Orders where the history folded to 20240305, read at noon on 20240306, disagrees with that day's copy."""
    dated = read_table(spark, tables, ORDERS)
    folded = fold_days(read_table(spark, tables, HISTORY), dated, ORDER_KEYS, ORDER_TRACKED, RECONCILE_DAYS).history
    t = F.lit(RECONCILE_INSTANT).cast("timestamp_ntz")
    at_t = folded.where((F.col(START).isNull() | (F.col(START) <= t)) & (F.col(END).isNull() | (t <= F.col(END))))
    pair = F.struct(*[F.col(c) for c in ORDER_TRACKED])
    h = at_t.groupBy("id").agg(F.min(pair).alias("h"), F.count(F.lit(1)).alias("hn"))
    s = (snapshot_day(dated, RECONCILE_DAYS[-1]).groupBy("id").agg(F.min(pair).alias("s")))
    types = {f.name: f.dataType for f in dated.schema.fields}
    j = h.join(s, "id", "full")
    differs = (F.col("h").isNull() | F.col("s").isNull() | (F.col("hn") > 1)
               | ~same_tracked(F.col("h"), F.col("s"), ORDER_TRACKED, types))
    return j.where(differs).select(
        "id", F.col("h").isNotNull().alias("in_history"), F.col("s").isNotNull().alias("in_snapshot"),
        F.col("h.status").alias("history_status"), F.col("h.pay_status").alias("history_pay_status"),
        F.col("s.status").alias("snapshot_status"), F.col("s.pay_status").alias("snapshot_pay_status"))


def refresh_diff(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Keys added, removed or changed between two full copies, with the sorted names of changed columns.

    ``new`` is aligned to ``old``'s shared columns and types first; values
    compare exactly, NULL equal to NULL.
    """
    shared = [c for c in old.columns if c in {n.lower(): n for n in new.columns} and c not in keys]
    new_aligned = align_to_target(new, old.select(*keys, *shared).schema)
    o = old.select(*keys, F.struct(*shared).alias("o"))
    n = new_aligned.select(*keys, F.struct(*shared).alias("n"))
    j = o.join(n, keys, "full")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c))
                                        for c in sorted(shared)]))
    change = (F.when(F.col("o").isNull(), "added").when(F.col("n").isNull(), "removed")
              .when(F.size(changed) > 0, "changed"))
    return j.select(*keys, change.alias("change"),
                    F.when(change == "changed", changed).otherwise(F.array().cast("array<string>"))
                    .alias("changed_columns")).where(F.col("change").isNotNull())


def member_refresh_diff(spark: SparkSession, tables: str) -> DataFrame:
    """What a full refresh of the member copy will change, per member."""
    return refresh_diff(read_table(spark, tables, "ods_member"), read_table(spark, tables, "member_src"),
                        list(MEMBER_KEYS))


def member_level_history(spark: SparkSession, tables: str) -> DataFrame:
    """Type-2 history of member level and status: bootstrap from the older copy, fold in the source."""
    target = f"{work_database(spark, 'member_history')}.member_history"
    old = read_table(spark, tables, "ods_member")
    create_history_table(spark, old, target, MEMBER_KEYS)
    snapshot = align_to_target(read_table(spark, tables, "member_src"), old.schema)
    refresh_history_with(spark, target, snapshot, MEMBER_KEYS, MEMBER_TRACKED, MEMBER_REFRESH_DATE)
    return spark.table(target)


def shop_member_history_build(spark: SparkSession, tables: str) -> DataFrame:
    """Type-2 history of shop memberships (composite key) rebuilt from the dated copies."""
    dated = read_table(spark, tables, "ods_shop_member")
    target = f"{work_database(spark, 'shop_member_history')}.shop_member_history"
    rebuild_history_table(spark, dated, target, SHOP_MEMBER_KEYS, SHOP_MEMBER_TRACKED, dated_days(dated))
    return spark.table(target)


# --- reference SQL --------------------------------------------------------------------------

_BOUND = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?"
_HIST = (
    "hist AS (SELECT * REPLACE ("
    f"CASE WHEN regexp_full_match(start_at, '{_BOUND}') THEN TRY_CAST(start_at AS TIMESTAMP) END AS start_at, "
    f"CASE WHEN regexp_full_match(expired_at, '{_BOUND}') THEN TRY_CAST(expired_at AS TIMESTAMP) END AS expired_at"
    ") FROM dwd_trade_order_zip)"
)
MOST_CHANGED_ORDERS_SQL = (
    "WITH v AS (SELECT id, count(*) AS versions FROM (SELECT DISTINCT * FROM dwd_trade_order_zip) GROUP BY id) "
    "SELECT CAST(row_number() OVER (ORDER BY versions DESC, id) AS INTEGER) AS rank, id, versions "
    "FROM v ORDER BY versions DESC, id LIMIT 100"
)
ORDER_STATUS_DURATIONS_SQL = (
    "WITH " + _HIST + ", c AS (SELECT DISTINCT * FROM hist WHERE expired_at IS NOT NULL AND start_at IS NOT NULL "
    "AND expired_at >= start_at) "
    "SELECT status, count(*) AS versions, "
    "CAST(sum(epoch_us(expired_at) - epoch_us(start_at)) AS DOUBLE) / count(*) / 1e6 AS avg_seconds, "
    "CAST(max(epoch_us(expired_at) - epoch_us(start_at)) AS DOUBLE) / 1e6 AS max_seconds FROM c GROUP BY status"
)
HISTORY_INTEGRITY_REPORT_SQL = (
    "WITH " + _HIST + ", r AS (SELECT *, count(*) AS c FROM hist GROUP BY ALL), "
    "d AS (SELECT * EXCLUDE (c), row_number() OVER () AS rid FROM r), "
    "v AS (SELECT * FROM d WHERE start_at IS NOT NULL AND (expired_at IS NULL OR expired_at >= start_at)) "
    "SELECT id, 'repeated_row' AS problem, CAST(sum(c - 1) AS BIGINT) AS n FROM r WHERE c > 1 GROUP BY id "
    "UNION ALL SELECT id, 'null_start', count(*) FROM hist WHERE start_at IS NULL GROUP BY id "
    "UNION ALL SELECT id, 'inverted', count(*) FROM hist WHERE expired_at < start_at GROUP BY id "
    "UNION ALL SELECT id, 'multiple_open', count(*) FROM d WHERE expired_at IS NULL GROUP BY id HAVING count(*) >= 2 "
    "UNION ALL SELECT a.id, 'overlap', count(*) FROM v a JOIN v b ON a.id = b.id AND a.rid < b.rid "
    "AND a.start_at <= coalesce(b.expired_at, TIMESTAMP '9999-12-31') "
    "AND b.start_at <= coalesce(a.expired_at, TIMESTAMP '9999-12-31') GROUP BY a.id"
)
MEMBER_REFRESH_DIFF_SQL = (
    "WITH o AS (SELECT * FROM ods_member), n AS (SELECT * REPLACE (CAST(status AS INTEGER) AS status) FROM member_src), "
    "j AS (SELECT coalesce(o.id, n.id) AS id, o.id IS NULL AS added, n.id IS NULL AS removed, list_filter(["
    + ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in
                ("city", "created_at", "ext_json", "invited_by", "level", "mobile", "nick", "status", "updated_at"))
    + "], lambda x: x IS NOT NULL) AS cols FROM o FULL OUTER JOIN n ON o.id = n.id) "
    "SELECT id, CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS change, "
    "CASE WHEN added OR removed THEN CAST([] AS VARCHAR[]) ELSE cols END AS changed_columns FROM j "
    "WHERE added OR removed OR len(cols) > 0"
)
_MEMBER_COLS = "id, created_at, nick, mobile, status, level, city, invited_by, ext_json, updated_at"
_MEMBER_SAME = "coalesce(h.level, '') = coalesce(s.level, '') AND h.status IS NOT DISTINCT FROM s.status"
MEMBER_LEVEL_HISTORY_SQL = (
    "WITH h AS (SELECT *, created_at AS start_at FROM ods_member), "
    "s AS (SELECT " + _MEMBER_COLS.replace("status", "CAST(status AS INTEGER) AS status") + " FROM member_src) "
    "SELECT h.* REPLACE (h.start_at AS start_at), TIMESTAMP '2024-03-15 23:59:59.9' AS expired_at "
    "FROM h LEFT JOIN s ON h.id = s.id WHERE s.id IS NULL OR NOT (" + _MEMBER_SAME + ") "
    "UNION ALL "
    "SELECT s.*, CASE WHEN h.id IS NOT NULL AND " + _MEMBER_SAME + " THEN h.start_at "
    "ELSE TIMESTAMP '2024-03-16 00:00:00' END, CAST(NULL AS TIMESTAMP) FROM s LEFT JOIN h ON s.id = h.id"
)
