"""Histories on a time axis: counts per day over years, two histories joined, and versions from a change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapkeep.functions.compare import same_tracked
from snapkeep.functions.dates import business_day
from snapkeep.operators.change_log import ROW_AFTER, ROW_GONE
from snapkeep.operators.compaction import STEP
from snapkeep.operators.fold import row_fingerprint
from snapkeep.operators.history import END, START, normalize_bounds


def distinct_versions(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of every different version, with timestamp bounds.

    Rows count as repeats if they are equal in all columns; those not asked for take part as a fingerprint, so that wide
    values stay out of the shuffle.
    """
    rows = normalize_bounds(history)
    return rows.select(*columns, row_fingerprint(history.columns).alias("_row")).distinct().drop("_row")


def counts_by_day(history: DataFrame, group: str, amount: str, until: str) -> DataFrame:
    """Versions valid at noon of each day up to ``until``, and their summed ``amount``, per value of ``group``.

    A version adds one on its first day and takes it back after its last one; running sums over these changes give every day,
    so the work grows with the versions and the days, not with their product.
    """
    rows = distinct_versions(history, [group, amount, START, END])
    day, noon = (lambda c: F.to_date(c)), (lambda c: c.cast("timestamp_ntz") + F.expr("INTERVAL 12 HOURS"))
    first = F.when(F.col(START) <= noon(day(F.col(START))), day(F.col(START))).otherwise(F.date_add(day(F.col(START)), 1))
    after = F.when(F.col(END) >= noon(day(F.col(END))), F.date_add(day(F.col(END)), 1)).otherwise(day(F.col(END)))
    limit = F.date_add(business_day(F.lit(until)), 1)
    spans = (rows.where(F.col(START).isNotNull()).select(group, amount, first.alias("first"), F.least(F.coalesce(after, limit), limit).alias("after"))
             .where("first < after"))
    steps = (spans.select(group, F.explode(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("n"), F.col(amount).alias("sum")),
                                                   F.struct(F.col("after").alias("day"), F.lit(-1).alias("n"), (-F.col(amount)).alias("sum")))).alias("step"))
             .groupBy(group, "step.day").agg(F.sum("step.n").alias("n"), F.sum("step.sum").alias("sum")))
    order = Window.partitionBy(group).orderBy("day")
    levels = steps.select(group, "day", F.lead("day").over(order).alias("next"), F.sum("n").over(order).alias("orders"), F.sum("sum").over(order).alias("amount"))
    return (levels.where("orders > 0").select(F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), group, "orders", "amount")
            .select(F.date_format("day", "yyyyMMdd").alias("date"), group, "orders", F.col("amount").cast("decimal(22,2)").alias("amount")))


def value_timeline(history: DataFrame, key: str, value: str) -> DataFrame:
    """Per ``key``, the instants at which the text ``value`` of its valid version changes: ``changes`` of ``at`` and ``value``.

    Of several versions valid at once, the one with the latest start counts, then the latest end, then the greatest value.
    '' stands for NULL and for gaps.  A key has few versions, so a row stays small.
    """
    rows = normalize_bounds(history).select(key, START, (F.col(END) + F.expr(STEP)).alias("after"), F.col(value).alias("value"))
    version = F.struct(F.col(START).alias("start"), F.col("after").isNull().alias("endless"), "after", "value")
    known = rows.where(F.col(START).isNotNull() & (F.col("after").isNull() | (F.col("after") > F.col(START)))).groupBy(key).agg(F.collect_set(version).alias("versions"))
    instants = F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.transform("versions", lambda v: F.array(v["start"], v["after"]))))))

    def at(t: Column) -> Column:
        valid = F.filter("versions", lambda v: (v["start"] <= t) & (v["endless"] | (t < v["after"])))
        return F.struct(t.alias("at"), F.coalesce(F.array_max(valid)["value"], F.lit("")).alias("value"))

    points = known.select(key, F.transform(instants, at).alias("points"))
    differs = lambda p, i: (i == 0) | (p["value"] != F.get("points", i - 1)["value"])
    return points.select(key, F.filter("points", differs).alias("changes"))


def split_by_timeline(versions: DataFrame, timeline: DataFrame, on: str, name: str) -> DataFrame:
    """Cut ``versions`` where the value of their ``timeline`` changes; ``name`` is that value in each period.

    Both sides meet once on the key ``on``, and a version only meets the changes of its own key.
    """
    after = F.col(END) + F.expr(STEP)
    rows = versions.where(F.col(START).isNotNull() & (F.col(END).isNull() | (after > F.col(START)))).join(timeline, on, "left")
    inside = F.filter("changes", lambda c: (c["at"] > F.col(START)) & (F.col(END).isNull() | (c["at"] < after)))
    before = F.filter("changes", lambda c: c["at"] <= F.col(START))
    opening = F.struct(F.col(START).alias("at"), F.coalesce(F.try_element_at(before, F.lit(-1))["value"], F.lit("")).alias("value"))
    # The value at the start may be that of the first change inside if only a gap lies between; equal neighbours are one period.
    periods = rows.withColumn("_all", F.concat(F.array(opening), F.coalesce(inside, F.array().cast("array<struct<at:timestamp_ntz,value:string>>"))))
    periods = periods.withColumn("_cut", F.filter("_all", lambda p, i: (i == 0) | (p["value"] != F.get("_all", i - 1)["value"])))
    each = periods.select(*versions.columns, "_cut", F.posexplode("_cut").alias("_i", "_p"))
    following = F.get("_cut", F.col("_i") + 1)["at"] - F.expr(STEP)
    return each.select(*[c for c in versions.columns if c not in (START, END)], F.col("_p.value").alias(name), F.col("_p.at").alias(START),
                       F.coalesce(following, F.col(END)).alias(END))


def history_from_changes(changes: DataFrame, source: DataFrame, key: str, tracked: Sequence[str], columns: Sequence[str],
                         created: str = "created_at") -> DataFrame:
    """Every state of a key that the source's change log shows, as versions from one instant up to the next.

    ``changes`` has ``log_id``, ``change``, ``changed_at`` and the source's columns.  A row that existed before the log began
    has its first known state since ``created``, and so have rows of ``source`` that the log doesn't name.  A version is a run
    of states with equal ``tracked`` values and has the other values of its last state; a deletion ends it.  Repeated log rows
    do no harm.

    Log and source cross one shuffle together; all windows use its partitioning.
    """
    values = [c for c in columns if c != key]
    row = F.struct(*values)
    logged = changes.select(key, F.col("changed_at").alias("at"), F.col("log_id").alias("seq"), "change", row.alias("row"))
    unlogged = source.select(key, F.col(created).cast("timestamp_ntz").alias("at"), F.lit(None).cast("long").alias("seq"), F.lit("source").alias("change"), row.alias("row"))
    mine = Window.partitionBy(key)
    first = mine.orderBy(F.col("seq").isNull(), "at", "seq")
    events = logged.union(unlogged).withColumn("_n", F.row_number().over(first)).where((F.col("change") != "source") | (F.col("_n") == 1))
    existed = (F.col("_n") == 1) & ~F.col("change").isin("source", "insert", "update_after") & (F.col("row")[created] < F.col("at"))
    event = lambda at, kind, seq: F.struct(at.alias("at"), seq.alias("seq"), kind.alias("change"), F.col("row"))
    both = F.array_compact(F.array(F.when(existed, event(F.col("row")[created].cast("timestamp_ntz"), F.lit("source"), F.lit(None).cast("long"))),
                                   F.when(F.col("change").isin(*ROW_AFTER, ROW_GONE, "source"), event(F.col("at"), F.col("change"), F.col("seq")))))
    order = mine.orderBy("at", F.col("seq").asc_nulls_first())
    states = events.select(key, F.explode(both).alias("_e")).select(key, "_e.*")
    states = states.withColumn("_next", F.lead("at").over(order)).where(F.col("_next").isNull() | (F.col("_next") != F.col("at")))
    types = {f.name: f.dataType for f in source.schema.fields}
    now = F.struct(*[F.col("row")[t].alias(t) for t in tracked])
    goes_on = lambda there, other: F.coalesce((there != ROW_GONE) & (F.col("change") != ROW_GONE) & same_tracked(now, other, tracked, types), F.lit(False))
    marked = states.select(key, "at", "change", "row", F.lead("at").over(order).alias(END),
                           goes_on(F.lag("change").over(order), F.lag(now).over(order)).alias("_same"),
                           goes_on(F.lead("change").over(order), F.lead(now).over(order)).alias("_more"))
    runs = marked.withColumn(START, F.max(F.when(~F.col("_same"), F.col("at"))).over(mine.orderBy("at")))
    return (runs.where(~F.col("_more") & (F.col("change") != ROW_GONE))
            .select(*[F.col(key) if c == key else F.col("row")[c].alias(c) for c in columns], START, END))
