"""Reports over the dated order copies (``ods_trade_order``) and shop memberships (``ods_shop_member``).

They audit the copies before they feed the history (key quality, quarantine),
describe day-to-day change (diffs, status transitions, tier moves, vanished
orders, rows read after midnight) and size the data for planning (hot shops,
approximate distinct counts and quantiles).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapkeep.functions.compare import blank_text, same_tracked, same_value
from snapkeep.functions.dates import opening_instant
from snapkeep.operators.fold import row_fingerprint
from snapkeep.operators.snapshots import CONFLICT, ROW, consecutive_pairs, key_days
from snapkeep.plans import publish as P
from snapkeep.session import ensure_checkpoint_dir, work_database
from snapkeep.sources.files import read_table
from snapkeep.sources.warehouse import calendar, dated_days

ORDERS = "ods_trade_order"
SHOP_MEMBERS = "ods_shop_member"
ORDER_KEYS = ("id",)
ORDER_TRACKED = ("status", "pay_status")
SHOP_MEMBER_KEYS = ("shop_id", "member_id")
HOT_SHOP_SHARE = 0.05


def _per_key_day(dated: DataFrame) -> DataFrame:
    """Per (date, id): distinct rows, all rows, the largest repeat count, and NULL created_at.

    Rows are told apart by 64-bit fingerprints, so only fixed-width values cross the shuffles.
    """
    values = [c for c in dated.columns if c not in ("date", "id")]
    copies = (dated.groupBy("date", "id", row_fingerprint(values).alias("print"))
              .agg(F.count(F.lit(1)).alias("copies"), F.max(F.col("created_at").isNull()).alias("no_time")))
    return (copies.groupBy("date", "id")
            .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("copies").alias("rows"),
                 F.max("copies").alias("max_copies"), F.max("no_time").alias("null_created_at")))


def snapshot_key_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per business date: rows, distinct rows, distinct ids, repeated rows, conflicting ids, NULL ids."""
    k = _per_key_day(read_table(spark, tables, ORDERS))
    return (k.groupBy("date").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.sum("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.count("id").alias("distinct_ids"),
        F.count(F.when(F.col("id").isNotNull() & (F.col("distinct_rows") > 1), 1)).alias("conflicting_ids"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("null_ids"))
        .select("date", "row_count", "distinct_rows", "distinct_ids",
                (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
                "conflicting_ids", "null_ids"))


def validate_snapshots(dated: DataFrame, quarantine: str | None = None, clean: str | None = None) -> DataFrame:
    """Key problems per (date, id, reason), optionally splitting the rows into quarantine and clean tables.

    Reasons: 'repeated_row' (a row occurs more than once identically),
    'conflicting_key' (two or more different rows), 'null_created_at'.
    Conflicting and NULL-created rows go to ``quarantine`` as they are; every
    other (date, id) goes to ``clean`` once.  Only the few keys with a problem
    are kept in between, and only repeated rows are compared again, so the sound
    rows cross one shuffle, which gathers each date into few files.
    """
    problems = _per_key_day(dated).where((F.col("max_copies") > 1) | (F.col("distinct_rows") > 1) | F.col("null_created_at"))
    if quarantine or clean:
        spark = dated.sparkSession
        ensure_checkpoint_dir(dated)
        problems = problems.checkpoint()
        bad = (F.col("distinct_rows") > 1) | F.col("null_created_at")

        def rows(keys: DataFrame, how: str) -> DataFrame:
            same = dated["date"].eqNullSafe(keys["date"]) & dated["id"].eqNullSafe(keys["id"])
            return dated.join(keys, same, how)

        if quarantine:
            P.create_only(spark, rows(problems.where(bad), "left_semi").hint("rebalance", "date"), quarantine, "parquet",
                          partition_by=["date"])
        if clean:
            once = rows(problems, "left_anti").union(rows(problems.where(~bad), "left_semi").distinct())
            P.create_only(spark, once.hint("rebalance", "date"), clean, "parquet", partition_by=["date"])
    reasons = F.array_compact(F.array(
        F.when(F.col("max_copies") > 1, F.lit("repeated_row")),
        F.when(F.col("distinct_rows") > 1, F.lit("conflicting_key")),
        F.when(F.col("null_created_at"), F.lit("null_created_at"))))
    return problems.select("date", "id", F.explode(reasons).alias("reason"), F.col("rows").cast("bigint").alias("n_rows"))


def order_snapshot_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Key problems of the dated order copies; offending rows quarantined, the rest written clean."""
    db = work_database(spark, "validation")
    return validate_snapshots(read_table(spark, tables, ORDERS), f"{db}.ods_trade_order_quarantine",
                              f"{db}.ods_trade_order_clean")


def _order_pairs(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    dated = read_table(spark, tables, ORDERS)
    return consecutive_pairs(key_days(dated, ORDER_KEYS, columns), ORDER_KEYS, dated_days(dated))


def snapshot_daily_diff(spark: SparkSession, tables: str) -> DataFrame:
    """How each order changed between consecutive business dates, counted per date pair."""
    pairs = _order_pairs(spark, tables, *ORDER_TRACKED)
    dated_schema = read_table(spark, tables, ORDERS).schema
    types = {f.name: f.dataType for f in dated_schema.fields}
    p, c = F.col("prev_row"), F.col(ROW)
    conflicting = F.coalesce(F.col("prev_conflict"), F.lit(False)) | F.coalesce(F.col(CONFLICT), F.lit(False))
    kind = (F.when(conflicting, "conflicting")
            .when(p.isNull(), "inserted")
            .when(c.isNull(), "deleted")
            .when(~same_tracked(p, c, ORDER_TRACKED, types), "tracked_changed")
            .when(~p.eqNullSafe(c), "untracked_changed")
            .otherwise("unchanged"))
    counts = [F.count(F.when(F.col("kind") == k, 1)).alias(k)
              for k in ("inserted", "deleted", "tracked_changed", "untracked_changed", "unchanged", "conflicting")]
    return (pairs.select("prev_date", "date", kind.alias("kind"))
            .groupBy("prev_date", "date").agg(*counts))


def order_status_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Status moves of orders from one business date to the next, counted over all date pairs."""
    pairs = _order_pairs(spark, tables, "status")
    both = (F.col("prev_row").isNotNull() & F.col(ROW).isNotNull()
            & ~F.col("prev_conflict") & ~F.col(CONFLICT))
    moved = both & ~F.col("prev_row.status").eqNullSafe(F.col("row.status"))
    return (pairs.where(moved)
            .groupBy(F.col("prev_row.status").alias("from_status"), F.col("row.status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("n")))


def shop_member_tier_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Membership tier moves per business date, from-tier and to-tier shown with NULL as ''."""
    dated = read_table(spark, tables, SHOP_MEMBERS)
    pairs = consecutive_pairs(key_days(dated, SHOP_MEMBER_KEYS, ["tier"]), SHOP_MEMBER_KEYS, dated_days(dated))
    tier_type = dated.schema["tier"].dataType
    both = (F.col("prev_row").isNotNull() & F.col(ROW).isNotNull()
            & ~F.col("prev_conflict") & ~F.col(CONFLICT))
    moved = both & ~same_value(F.col("prev_row.tier"), F.col("row.tier"), tier_type)
    return (pairs.where(moved)
            .groupBy("date", blank_text(F.col("prev_row.tier")).alias("from_tier"),
                     blank_text(F.col("row.tier")).alias("to_tier"))
            .agg(F.count(F.lit(1)).alias("n")))


def vanished_and_returned_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Orders missing from a daily copy after first appearing, and the date they came back, if any.

    For each order, its first gap is where a present date is not followed by
    the next business date; the gap ends at the next date it is present.
    """
    dated = read_table(spark, tables, ORDERS)
    days = dated_days(dated)
    day_at = F.array(*[F.lit(d) for d in days])
    present = dated.select("id", "date").join(F.broadcast(calendar(spark, days, number="i")), "date").select("id", "i").distinct()
    w = Window.partitionBy("id").orderBy("i")
    nxt = F.lead("i").over(w)
    gaps = (present.select("id", "i", nxt.alias("next_i"), F.min("i").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("first_i"))
        .where((F.col("i") < len(days) - 1) & (F.col("next_i").isNull() | (F.col("next_i") > F.col("i") + 1))))
    first_gap = gaps.groupBy("id").agg(F.min(F.struct("i", "next_i", "first_i")).alias("g"))
    return first_gap.select(
        "id",
        F.element_at(day_at, F.col("g.first_i") + 1).alias("first_date"),
        F.element_at(day_at, F.col("g.i") + 2).alias("missing_date"),
        F.get(day_at, F.col("g.next_i")).alias("returned_date"))


def late_snapshot_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of a business date's copy created after that date ended (the copy is read after midnight)."""
    dated = read_table(spark, tables, ORDERS)
    return (dated.where(F.col("created_at") >= opening_instant(F.col("date")))
            .groupBy("date", "id").agg(F.max("created_at").alias("created_at")))


def daily_status_counts_by_shop(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct orders per (business date, shop, status); NULL shop is its own group."""
    dated = read_table(spark, tables, ORDERS)
    return (dated.select("date", "shop_id", "status", "id").distinct()
            .groupBy("date", "shop_id", "status").agg(F.count("id").alias("orders")))


def hot_shop_detection(spark: SparkSession, tables: str, threshold: float = HOT_SHOP_SHARE) -> DataFrame:
    """Shops holding at least ``threshold`` of all dated order rows, with their share.

    Shares are exact: per-shop counts are combined map-side, so only one
    partial count per shop and task crosses the shuffle.  The total is a plain
    row count (answered from file metadata for Parquet) used as a literal.
    """
    dated = read_table(spark, tables, ORDERS)
    total = dated.count()
    counts = dated.groupBy("shop_id").agg(F.count(F.lit(1)).alias("n"))
    return (counts.where(F.col("shop_id").isNotNull() & (F.col("n") >= F.lit(threshold * total)))
            .select("shop_id", (F.col("n") / F.lit(max(total, 1))).cast("double").alias("approx_share")))


def snapshot_distinct_orders_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct orders per business date (HyperLogLog++, about 1% relative error)."""
    dated = read_table(spark, tables, ORDERS)
    return dated.groupBy("date").agg(F.approx_count_distinct("id", 0.01).cast("double").alias("approx_ids"))


def order_amount_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amounts per business date, one amount per order."""
    dated = read_table(spark, tables, ORDERS)
    per_order = dated.groupBy("date", "id").agg(F.min("amount").cast("double").alias("amount"))
    q = per_order.groupBy("date").agg(F.percentile_approx("amount", [0.5, 0.9, 0.99], 10_000).alias("q"))
    return q.select("date", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def order_amount_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Amounts corrected after an order was placed: per business date, orders whose amount changed
    since the previous date (one distinct row on both days), with the net and absolute change."""
    pairs = _order_pairs(spark, tables, "amount")
    both = (F.col("prev_row").isNotNull() & F.col(ROW).isNotNull()
            & ~F.col("prev_conflict") & ~F.col(CONFLICT))
    delta = F.col("row.amount") - F.col("prev_row.amount")
    return (pairs.where(both & ~F.col("prev_row.amount").eqNullSafe(F.col("row.amount")))
            .groupBy("prev_date", "date")
            .agg(F.count(F.lit(1)).alias("corrected_orders"),
                 F.sum(delta).cast("decimal(22,2)").alias("net_change"),
                 F.sum(F.abs(delta)).cast("decimal(22,2)").alias("absolute_change")))


def shop_member_points_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Per business date and shop: memberships whose points changed since the previous date, and the
    total change (a first setting from NULL counts from 0)."""
    dated = read_table(spark, tables, SHOP_MEMBERS)
    pairs = consecutive_pairs(key_days(dated, SHOP_MEMBER_KEYS, ["points"]), SHOP_MEMBER_KEYS, dated_days(dated))
    both = (F.col("prev_row").isNotNull() & F.col(ROW).isNotNull()
            & ~F.col("prev_conflict") & ~F.col(CONFLICT))
    changed = both & ~F.col("prev_row.points").eqNullSafe(F.col("row.points"))
    delta = F.coalesce(F.col("row.points"), F.lit(0)).cast("bigint") - F.coalesce(
        F.col("prev_row.points"), F.lit(0)).cast("bigint")
    return (pairs.where(changed).groupBy("date", "shop_id")
            .agg(F.count(F.lit(1)).alias("members_changed"), F.sum(delta).alias("points_change")))


# --- reference SQL --------------------------------------------------------------------------

SNAPSHOT_KEY_QUALITY_SQL = (
    "WITH r AS (SELECT *, count(*) AS c FROM ods_trade_order GROUP BY ALL), "
    "k AS (SELECT date, id, count(*) AS nd, sum(c) AS nr FROM r GROUP BY date, id) "
    "SELECT date, CAST(sum(nr) AS BIGINT) AS row_count, CAST(sum(nd) AS BIGINT) AS distinct_rows, "
    "count(id) AS distinct_ids, CAST(sum(nr) - sum(nd) AS BIGINT) AS repeated_rows, "
    "count(*) FILTER (WHERE id IS NOT NULL AND nd > 1) AS conflicting_ids, "
    "CAST(coalesce(sum(nr) FILTER (WHERE id IS NULL), 0) AS BIGINT) AS null_ids FROM k GROUP BY date"
)
ORDER_SNAPSHOT_VALIDATION_SQL = (
    "WITH r AS (SELECT *, count(*) AS c FROM ods_trade_order GROUP BY ALL), "
    "k AS (SELECT date, id, count(*) AS nd, sum(c) AS nr, max(c) AS mc, bool_or(created_at IS NULL) AS nc "
    "FROM r GROUP BY date, id) "
    "SELECT date, id, 'repeated_row' AS reason, CAST(nr AS BIGINT) AS n_rows FROM k WHERE mc > 1 "
    "UNION ALL SELECT date, id, 'conflicting_key', CAST(nr AS BIGINT) FROM k WHERE nd > 1 "
    "UNION ALL SELECT date, id, 'null_created_at', CAST(nr AS BIGINT) FROM k WHERE nc"
)
_ORDER_VALUES = ("order_no", "member_id", "shop_id", "status", "pay_status", "amount", "coupon_code", "remark",
                 "created_at", "updated_at")
_ORDER_PAIRS = (
    "WITH days AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev FROM (SELECT DISTINCT date FROM ods_trade_order)), "
    "k AS (SELECT date, id, count(*) > 1 AS conflict, "
    + ", ".join(f"min({c}) AS {c}" for c in _ORDER_VALUES) +
    " FROM (SELECT DISTINCT * FROM ods_trade_order) GROUP BY date, id), "
    "p AS (SELECT k.*, d.date AS next_date FROM k JOIN days d ON d.prev = k.date), "
    "c AS (SELECT k.*, d.prev AS prev_date FROM k JOIN days d ON d.date = k.date WHERE d.prev IS NOT NULL), "
    "j AS (SELECT coalesce(c.prev_date, p.date) AS prev_date, coalesce(p.next_date, c.date) AS date, "
    "p.id AS pid, c.id AS cid, p.conflict AS pc, c.conflict AS cc, "
    "p.status AS p_status, c.status AS c_status, p.pay_status AS p_pay, c.pay_status AS c_pay, "
    "p.amount AS p_amount, c.amount AS c_amount, "
    "(" + " OR ".join(f"p.{v} IS DISTINCT FROM c.{v}" for v in _ORDER_VALUES) + ") AS differs "
    "FROM p FULL OUTER JOIN c ON p.id = c.id AND p.next_date = c.date) "
)
SNAPSHOT_DAILY_DIFF_SQL = (
    _ORDER_PAIRS +
    ", kinds AS (SELECT prev_date, date, CASE WHEN coalesce(pc, false) OR coalesce(cc, false) THEN 'conflicting' "
    "WHEN pid IS NULL THEN 'inserted' WHEN cid IS NULL THEN 'deleted' "
    "WHEN coalesce(p_status, '') <> coalesce(c_status, '') OR coalesce(p_pay, '') <> coalesce(c_pay, '') "
    "THEN 'tracked_changed' WHEN differs THEN 'untracked_changed' ELSE 'unchanged' END AS kind FROM j) "
    "SELECT prev_date, date, "
    + ", ".join(f"count(*) FILTER (WHERE kind = '{k}') AS {k}" for k in
                ("inserted", "deleted", "tracked_changed", "untracked_changed", "unchanged", "conflicting")) +
    " FROM kinds GROUP BY prev_date, date"
)
ORDER_STATUS_TRANSITIONS_SQL = (
    _ORDER_PAIRS +
    "SELECT p_status AS from_status, c_status AS to_status, count(*) AS n FROM j "
    "WHERE pid IS NOT NULL AND cid IS NOT NULL AND NOT pc AND NOT cc AND p_status IS DISTINCT FROM c_status "
    "GROUP BY ALL"
)
SHOP_MEMBER_TIER_CHANGES_SQL = (
    "WITH days AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev FROM (SELECT DISTINCT date FROM ods_shop_member)), "
    "k AS (SELECT date, shop_id, member_id, count(*) > 1 AS conflict, min(tier) AS tier "
    "FROM (SELECT DISTINCT * FROM ods_shop_member) GROUP BY date, shop_id, member_id), "
    "p AS (SELECT k.*, d.date AS next_date FROM k JOIN days d ON d.prev = k.date), "
    "c AS (SELECT k.* FROM k JOIN days d ON d.date = k.date WHERE d.prev IS NOT NULL) "
    "SELECT c.date, coalesce(p.tier, '') AS from_tier, coalesce(c.tier, '') AS to_tier, count(*) AS n "
    "FROM p JOIN c ON p.shop_id = c.shop_id AND p.member_id = c.member_id AND p.next_date = c.date "
    "WHERE NOT p.conflict AND NOT c.conflict AND coalesce(p.tier, '') <> coalesce(c.tier, '') GROUP BY ALL"
)
VANISHED_AND_RETURNED_ORDERS_SQL = (
    "WITH days AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS i FROM (SELECT DISTINCT date FROM ods_trade_order)), "
    "pres AS (SELECT DISTINCT o.id, d.i FROM ods_trade_order o JOIN days d USING (date)), "
    "firsts AS (SELECT id, min(i) AS fi FROM pres GROUP BY id), "
    "missing AS (SELECT f.id, f.fi, min(d.i) AS mi FROM firsts f JOIN days d ON d.i > f.fi "
    "WHERE NOT EXISTS (SELECT 1 FROM pres p WHERE p.id = f.id AND p.i = d.i) GROUP BY f.id, f.fi), "
    "ret AS (SELECT m.id, min(p.i) AS ri FROM missing m JOIN pres p ON p.id = m.id AND p.i > m.mi GROUP BY m.id) "
    "SELECT m.id, d1.date AS first_date, d2.date AS missing_date, d3.date AS returned_date FROM missing m "
    "JOIN days d1 ON d1.i = m.fi JOIN days d2 ON d2.i = m.mi LEFT JOIN ret r ON r.id = m.id "
    "LEFT JOIN days d3 ON d3.i = r.ri"
)
LATE_SNAPSHOT_ROWS_SQL = (
    "SELECT date, id, max(created_at) AS created_at FROM ods_trade_order "
    "WHERE created_at >= CAST(try_strptime(date, '%Y%m%d') AS DATE) + INTERVAL 1 DAY GROUP BY date, id"
)
DAILY_STATUS_COUNTS_BY_SHOP_SQL = (
    "SELECT date, shop_id, status, count(DISTINCT id) AS orders FROM ods_trade_order GROUP BY ALL"
)
HOT_SHOP_DETECTION_SQL = (
    "SELECT shop_id, count(*) / (SELECT count(*) FROM ods_trade_order) AS approx_share FROM ods_trade_order "
    "WHERE shop_id IS NOT NULL GROUP BY shop_id "
    "HAVING count(*) >= 0.05 * (SELECT count(*) FROM ods_trade_order)"
)
ORDER_AMOUNT_CORRECTIONS_SQL = (
    _ORDER_PAIRS +
    "SELECT prev_date, date, count(*) AS corrected_orders, "
    "CAST(sum(c_amount - p_amount) AS DECIMAL(22,2)) AS net_change, "
    "CAST(sum(abs(c_amount - p_amount)) AS DECIMAL(22,2)) AS absolute_change FROM j "
    "WHERE pid IS NOT NULL AND cid IS NOT NULL AND NOT pc AND NOT cc AND p_amount IS DISTINCT FROM c_amount "
    "GROUP BY prev_date, date"
)
SHOP_MEMBER_POINTS_CHANGES_SQL = (
    "WITH days AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev FROM (SELECT DISTINCT date FROM ods_shop_member)), "
    "k AS (SELECT date, shop_id, member_id, count(*) > 1 AS conflict, min(points) AS points "
    "FROM (SELECT DISTINCT * FROM ods_shop_member) GROUP BY date, shop_id, member_id), "
    "p AS (SELECT k.*, d.date AS next_date FROM k JOIN days d ON d.prev = k.date), "
    "c AS (SELECT k.* FROM k JOIN days d ON d.date = k.date WHERE d.prev IS NOT NULL) "
    "SELECT c.date, c.shop_id, count(*) AS members_changed, "
    "CAST(sum(CAST(coalesce(c.points, 0) AS BIGINT) - coalesce(p.points, 0)) AS BIGINT) AS points_change "
    "FROM p JOIN c ON p.shop_id = c.shop_id AND p.member_id = c.member_id AND p.next_date = c.date "
    "WHERE NOT p.conflict AND NOT c.conflict AND p.points IS DISTINCT FROM c.points GROUP BY c.date, c.shop_id"
)
