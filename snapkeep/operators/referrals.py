"""How many rows each row of a table has below it, over references of any length, circles included.

Every row points to at most one other.  The work is done by doubling: after k rounds each row knows what lies fewer than
2**k steps below it and where 2**k steps upwards lead.  A table with a longest chain of n steps takes log2(n) rounds, each a
join and an aggregate over the table; the pairs of rows that reach each other are never listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapkeep.session import ensure_checkpoint_dir


def _two_steps(steps: DataFrame) -> DataFrame:
    """``id``, ``up`` to where ``up`` leads from ``up``; rows whose way ends before are left out."""
    return steps.join(steps.select(F.col("id").alias("up"), F.col("up").alias("then")), "up").select("id", F.col("then").alias("up"))


def _on_circles(links: DataFrame) -> DataFrame:
    """The ``id`` of every row that leads back to itself.

    Ways of double length end in fewer and fewer rows.  Once their number stays the same, only circles are left.
    """
    steps, before = links, -1
    while True:
        ends = steps.select(F.col("up").alias("id")).distinct()
        found = ends.count()
        if found in (0, before):
            return ends
        steps, before = _two_steps(steps).checkpoint(), found


def _below(nodes: DataFrame) -> DataFrame:
    """``id``, ``size`` (rows that lead here, itself included) and ``depth`` (the longest way) where no row leads back to itself."""
    state, step = nodes.select("id", "up", F.lit(1).cast("long").alias("size"), F.lit(0).alias("depth")).checkpoint(), 1
    while state.where("up is not null").limit(1).count():
        gained = state.where("up is not null").groupBy(F.col("up").alias("id")).agg(F.sum("size").alias("more"), (F.max("depth") + step).alias("far"))
        further = state.select(F.col("id").alias("up"), F.col("up").alias("then")).where("then is not null")
        # Rows whose way has ended stay out of the join, where they would all meet in one task.
        moved = (state.where("up is not null").join(further, "up", "left").select("id", F.col("then").alias("up"), "size", "depth")
                 .unionByName(state.where("up is null")))
        state = moved.join(gained, "id", "left").select("id", "up", (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"),
                                                        F.greatest("depth", "far").alias("depth")).checkpoint()
        step *= 2
    return state.select("id", "size", "depth")


def _positions(circles: DataFrame) -> DataFrame:
    """``id``, ``first`` (the smallest id of the circle) and ``place``: the steps from here to ``first``."""
    state = circles.select("id", "up", F.col("id").alias("first")).checkpoint()
    changed = True
    while changed:
        ahead = state.select(F.col("id").alias("up"), F.col("up").alias("then"), F.col("first").alias("other"))
        seen = state.join(ahead, "up").select("id", F.col("then").alias("up"), F.least("first", "other").alias("first"),
                                              (F.col("other") < F.col("first")).alias("changed")).checkpoint()
        changed = seen.where("changed").limit(1).count() > 0
        state = seen.drop("changed")
    opened = circles.join(state.select("id", "first"), "id")
    ways = opened.select("id", "first", F.when(F.col("id") != F.col("first"), F.col("up")).alias("up"),
                         (F.col("id") != F.col("first")).cast("long").alias("place")).checkpoint()
    while ways.where("up is not null").limit(1).count():
        ahead = ways.select(F.col("id").alias("up"), F.col("up").alias("then"), F.col("place").alias("more"))
        ways = ways.join(ahead, "up", "left").select("id", "first", F.col("then").alias("up"),
                                                     (F.col("place") + F.coalesce("more", F.lit(0))).alias("place")).checkpoint()
    return ways.select("id", "first", "place")


def _around(circles: DataFrame, below: DataFrame) -> DataFrame:
    """``size`` and ``depth`` of the rows on circles, from what hangs on each of them.

    A row reaches another either before the way passes the circle's first row or after it, and each case needs the
    largest of the values on one side only.
    """
    rows = _positions(circles).join(below, "id").withColumn("far", F.col("depth") + F.col("place"))
    whole = rows.groupBy("first").agg(F.sum("size").alias("all"), F.count(F.lit(1)).alias("length"))
    behind = Window.partitionBy("first").orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = Window.partitionBy("first").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    sides = rows.select("id", "first", "place", F.max("far").over(behind).alias("behind"), F.max("far").over(ahead).alias("ahead"))
    return sides.join(whole, "first").select("id", F.col("all").alias("size"), (
        F.greatest("behind", F.col("ahead") + F.col("length")) - F.col("place")).cast("int").alias("depth"))


def reach(rows: DataFrame, key: str, parent: str) -> DataFrame:
    """For every ``key``: how many other rows name it as ``parent``, how many lead to it, and over how many steps at most.

    Columns: ``key``, ``direct``, ``total``, ``generations``.  ``key`` must be unique.  Ways end at a null parent and at one
    that isn't a key.  On a circle every other row counts once, at the step where it first arrives.
    """
    ensure_checkpoint_dir(rows)
    named = rows.select(F.col(key).alias("id"), F.col(parent).alias("up"))
    known = named.select(F.col("id").alias("up"), F.lit(True).alias("known"))
    links = named.where("up is not null and up <> id").join(known, "up", "left_semi").select("id", "up").checkpoint()
    direct = links.groupBy(F.col("up").alias("id")).agg(F.count(F.lit(1)).alias("direct"))
    circles = links.join(_on_circles(links), "id", "left_semi").checkpoint()
    trees = links.join(circles, "id", "left_anti")
    found = _below(named.select("id").join(trees, "id", "left"))
    if circles.limit(1).count():
        found = found.join(circles, "id", "left_anti").unionByName(_around(circles, found))
    return found.join(direct, "id", "left").select(F.col("id").alias(key), F.coalesce("direct", F.lit(0)).cast("long").alias("direct"),
                                                   (F.col("size") - 1).alias("total"), F.col("depth").alias("generations"))
