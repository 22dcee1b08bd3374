"""Staged replacement of tables: restart after staging, repair after a crash between renames."""

import pytest

from snapkeep.plans import publish as P
from snapkeep.session import quote, work_database


@pytest.fixture()
def target(spark):
    t = f"{work_database(spark, 'publish-test')}.t"
    P.create_only(spark, spark.createDataFrame([(1,)], "x int"), t, "orc")
    return t


def values(spark, t):
    return sorted(r[0] for r in spark.table(t).collect())


def test_publish_replaces_rows_and_keeps_format(spark, target):
    P.publish(spark, spark.createDataFrame([(2,), (3,)], "x int"), target, "v2")
    assert values(spark, target) == [2, 3]
    assert P.table_format(spark, target) == "orc"
    assert P.generation(spark, target) == 2
    assert not spark.catalog.tableExists(P.staging_name(target))


def test_publish_may_read_its_own_target(spark, target):
    P.publish(spark, spark.table(target).selectExpr("x + 10 AS x"), target, "plus10")
    assert values(spark, target) == [11]


def test_stopped_after_staging_then_swapped(spark, target):
    P.stage(spark, spark.createDataFrame([(5,)], "x int"), target, "v5")
    assert values(spark, target) == [1]               # still the old rows while stopped
    assert P.staged_for(spark, target, "v5")
    assert not P.staged_for(spark, target, "other")
    P.swap(spark, target)
    assert values(spark, target) == [5]


def test_staging_from_an_older_generation_is_not_reused(spark, target):
    P.stage(spark, spark.createDataFrame([(5,)], "x int"), target, "v5")
    P.publish(spark, spark.createDataFrame([(6,)], "x int"), target, "v6")
    P.stage(spark, spark.createDataFrame([(7,)], "x int"), target, "v7")
    assert P.staged_for(spark, target, "v7") and not P.staged_for(spark, target, "v5")


def test_crash_between_renames_is_repaired(spark, target):
    P.stage(spark, spark.createDataFrame([(8,)], "x int"), target, "v8")
    # A crash right after the first rename: the target is gone, backup and staging remain.
    spark.sql(f"ALTER TABLE {quote(target)} RENAME TO {quote(P.backup_name(target))}")
    P.repair(spark, target)
    assert values(spark, target) == [8]
    assert not spark.catalog.tableExists(P.backup_name(target))


def test_crash_before_staging_completed_restores_backup(spark, target):
    spark.sql(f"ALTER TABLE {quote(target)} RENAME TO {quote(P.backup_name(target))}")
    P.repair(spark, target)
    assert values(spark, target) == [1]


def test_failed_staging_write_leaves_target(spark, target):
    bad = spark.createDataFrame([(1,)], "x int").selectExpr("raise_error('boom') AS x")
    with pytest.raises(Exception):
        P.publish(spark, bad, target, "bad")
    assert values(spark, target) == [1]
    assert not spark.catalog.tableExists(P.staging_name(target))


def test_create_only_refuses_existing_and_creates_nothing_on_failure(spark, target):
    with pytest.raises(RuntimeError):
        P.create_only(spark, spark.createDataFrame([(1,)], "x int"), target, "orc")
    fresh = target + "_new"
    with pytest.raises(Exception):
        P.create_only(spark, spark.createDataFrame([(1,)], "x int").selectExpr("raise_error('boom') AS x"),
                      fresh, "orc")
    assert not spark.catalog.tableExists(fresh)
