"""Warehouse loads and schema drift, on small tables made up for the tests."""

import decimal

import pytest
from pyspark.sql import functions as F

from snapkeep.operators.alignment import MissingColumnError, align_to_target
from snapkeep.plans.loads import load_table, stage_extract
from snapkeep.session import work_database

TARGET = "id bigint, name string, amount decimal(12,2)"
D1, D2 = "20240101", "20240102"


def dec(x):
    return decimal.Decimal(x).quantize(decimal.Decimal("0.01"))


@pytest.fixture()
def db(spark):
    return work_database(spark, "loads-test")


def rows_of(spark, table, date=None):
    df = spark.table(table)
    if date:
        df = df.where(F.col("date") == date)
    return sorted(tuple(r) for r in df.collect())


def seeded(spark, db, dated):
    t = f"{db}.t"
    first = spark.createDataFrame([(1, "a", dec(1)), (2, "b", dec(2))], TARGET)
    if dated:
        load_table(spark, first, t, D1)
        load_table(spark, first, t, D2)
    else:
        load_table(spark, first, t)
    return t


def test_first_loads_create_tables(spark, db):
    df = spark.createDataFrame([(1, "a", dec(1))], TARGET)
    load_table(spark, df, f"{db}.plain")
    load_table(spark, df, f"{db}.dated", D1)
    assert [c.name for c in spark.catalog.listColumns(f"{db}.dated") if c.isPartition] == ["date"]
    assert spark.table(f"{db}.dated").schema["date"].dataType.simpleString() == "string"
    assert rows_of(spark, f"{db}.plain") == [(1, "a", dec(1))]


def test_reordered_extra_and_narrower_columns_are_aligned(spark, db):
    t = seeded(spark, db, dated=False)
    nxt = spark.createDataFrame([(dec(5), 7, "z", "note")], "amount decimal(12,2), id int, name string, note string")
    load_table(spark, nxt, t)
    assert spark.table(t).columns == ["id", "name", "amount"]
    assert spark.table(t).schema["id"].dataType.simpleString() == "bigint"
    assert rows_of(spark, t) == [(7, "z", dec(5))]


def test_missing_column_fails_and_keeps_rows(spark, db):
    t = seeded(spark, db, dated=False)
    with pytest.raises(MissingColumnError):
        load_table(spark, spark.createDataFrame([(9, "q")], "id bigint, name string"), t)
    assert rows_of(spark, t) == [(1, "a", dec(1)), (2, "b", dec(2))]


def test_day_reload_replaces_only_that_day(spark, db):
    t = seeded(spark, db, dated=True)
    load_table(spark, spark.createDataFrame([(3, "c", dec(3))], TARGET), t, D2)
    assert rows_of(spark, t, D1) == [(1, "a", dec(1), D1), (2, "b", dec(2), D1)]
    assert rows_of(spark, t, D2) == [(3, "c", dec(3), D2)]


def test_empty_source_empties_the_day(spark, db):
    t = seeded(spark, db, dated=True)
    load_table(spark, spark.createDataFrame([], TARGET), t, D2)
    assert rows_of(spark, t, D2) == [] and len(rows_of(spark, t, D1)) == 2


def test_new_day_adds_a_partition(spark, db):
    t = seeded(spark, db, dated=True)
    load_table(spark, spark.createDataFrame([(4, "d", dec(4))], TARGET), t, "20240103")
    assert sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {t}").collect()) == [
        "date=20240101", "date=20240102", "date=20240103"]


def test_source_with_its_own_date_column_fails(spark, db):
    src = spark.createDataFrame([(1, "a", dec(1), "x")], TARGET + ", date string")
    with pytest.raises(ValueError):
        load_table(spark, src, f"{db}.fresh", D1)
    assert not spark.catalog.tableExists(f"{db}.fresh")


def test_dated_load_into_plain_table_and_plain_into_dated_fail(spark, db):
    plain = seeded(spark, db, dated=False)
    with pytest.raises(ValueError):
        load_table(spark, spark.createDataFrame([], TARGET), plain, D1)
    dated_db = work_database(spark, "loads-test")
    dated = seeded(spark, dated_db, dated=True)
    with pytest.raises(ValueError):
        load_table(spark, spark.createDataFrame([], TARGET), dated)


def test_staged_extract_leaves_target_untouched(spark, db):
    t = seeded(spark, db, dated=True)
    stage_extract(spark, spark.createDataFrame([(9, "z", dec(9))], TARGET), t, D2)
    assert len(rows_of(spark, t, D2)) == 2


def test_alignment_matches_names_ignoring_case(spark):
    src = spark.createDataFrame([(1, "a", 3)], "ID int, Name string, extra int")
    out = align_to_target(src, spark.createDataFrame([], "id bigint, name string").schema)
    assert out.columns == ["id", "name"] and out.schema["id"].dataType.simpleString() == "bigint"


def test_scheduled_sync_loads_shards_of_one_table_together(spark, db):
    from snapkeep.plans.sync_jobs import sync_requested
    from snapkeep.sources.jdbc import FrameSource

    # Made-up run log: two shards of one table and a table without a source, all for 20240102.
    runs = spark.createDataFrame([
        (1, "d0", "t", ["db=s0", "tb=orders", "inc=1", "date=20240102"], None, 1, "success"),
        (2, "d1", "t", ["db=s1", "tb=orders", "inc=1", "date=20240102"], None, 1, "success"),
        (3, "d2", "t", ["db=s2", "tb=other", "date=20240102"], None, 1, "success"),
    ], "run_id bigint, dag_id string, task_id string, argv array<string>, execution_date string, "
       "try_number int, state string").withColumn("queued_at", F.current_timestamp().cast("timestamp_ntz"))
    shard0 = spark.createDataFrame([(1, "a", dec(1))], TARGET)
    shard1 = spark.createDataFrame([(2, "b", dec(2)), (3, "c", dec(3))], TARGET)
    report = sync_requested(spark, runs, {("s0", "orders"): FrameSource(shard0), ("s1", "orders"): FrameSource(shard1)},
                            db, "20240102")
    status = {(r["db"], r["status"], r["rows_loaded"]) for r in report.collect()}
    assert status == {("s0", "loaded", 1), ("s1", "loaded", 2), ("s2", "no source registered", None)}
    assert rows_of(spark, f"{db}.ods_orders", D2) == [(1, "a", dec(1), D2), (2, "b", dec(2), D2), (3, "c", dec(3), D2)]


def test_sync_with_quantile_boundaries_from_an_older_copy(spark, db):
    from snapkeep.plans.loads import sync_table
    from snapkeep.sources.jdbc import FrameSource, balanced_boundaries

    older = spark.createDataFrame([(i, "x", dec(i)) for i in range(100)], TARGET)
    source = spark.createDataFrame([(i, "y", dec(i)) for i in range(105)], TARGET)
    cuts = balanced_boundaries(older, "id", 4)
    res = sync_table(spark, FrameSource(source), f"{db}.bal", date=D1, split_column="id", boundaries=cuts)
    assert res.split.num_partitions == 4
    assert spark.table(f"{db}.bal").count() == 105


def test_extract_failing_midway_leaves_the_target(spark, db):
    t = seeded(spark, db, dated=True)
    # A made-up source read that breaks partway, as a dropped connection would.
    broken = spark.createDataFrame([(i, "x", dec(i)) for i in range(10)], TARGET).withColumn(
        "name", F.when(F.col("id") == 7, F.raise_error(F.lit("connection reset"))).otherwise(F.col("name")))
    with pytest.raises(Exception):
        load_table(spark, broken, t, D2)
    assert rows_of(spark, t, D2) == [(1, "a", dec(1), D2), (2, "b", dec(2), D2)]
    assert not spark.catalog.tableExists(t + "__extract")
