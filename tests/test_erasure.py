"""Replacing partitions in one step, and erasing the personal data of deleted members; the people are made up."""

import pytest
from pyspark.sql import functions as F

from snapkeep.plans import publish as P
from snapkeep.plans.erasure import erase_deleted
from snapkeep.session import work_database

COLUMNS = "id long, nick string, mobile string, ext_json string, level string, date string"
ROWS = [(1, "Ann", "100", "{}", "L1", "20240301"), (2, "Bo", None, None, "L2", "20240301"), (2, "Bo", None, None, "L2", "20240301"),
        (1, "Ann", "100", "{}", "L1", "20240302"), (3, "Cy", "300", None, None, "20240302"), (None, "Di", "400", None, None, "20240302"),
        (1, "Ann", "100", "{}", "L1", "20240303")]


@pytest.fixture
def table(spark):
    name = f"{work_database(spark, 'erasure-test')}.members"
    spark.createDataFrame(ROWS, COLUMNS).write.partitionBy("date").saveAsTable(name)
    return name


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_partitions_are_replaced_added_and_emptied(spark, table):
    new = spark.createDataFrame([(9, "Eve", None, None, "L0", "20240302"), (8, "Flo", None, None, "L0", "20240304")], COLUMNS)
    planned = spark.table(table)
    planned.count()
    P.replace_partitions(spark, new, table, "date", ["20240301", "20240302", "20240304"])
    assert rows(spark.table(table)) == rows(new.union(spark.createDataFrame(ROWS[-1:], COLUMNS)))
    P.replace_partitions(spark, spark.table(table).where("date = '20240304'").withColumn("level", F.lit("L9")), table, "date", ["20240304"])
    assert spark.table(table).where("level = 'L9'").count() == 1
    plain = spark.read.schema(COLUMNS).parquet(P.table_location(spark, table))
    assert plain.count() == len(ROWS)  # the folders of the old partitions are untouched


def test_only_deleted_members_lose_their_data(spark, table):
    source = spark.createDataFrame([(1,), (1,), (4,)], "id long")
    assert erase_deleted(spark, table, source) == ["20240301", "20240302"]
    want = [(i, *((None, None, None) if i in (2, 3) else rest[:3]), *rest[3:]) for i, *rest in ROWS]
    assert rows(spark.table(table)) == sorted(want, key=str)
    assert erase_deleted(spark, table, source) == []


def test_a_stop_between_partitions_leaves_complete_ones(spark, table, monkeypatch):
    source, sql, calls = spark.createDataFrame([(1,)], "id long"), type(spark).sql, []

    def stops(self, text, *args, **kwargs):
        if text.startswith("ALTER TABLE") and len(calls := [*calls_made, text]) > 1:
            raise RuntimeError("stopped")
        calls_made.extend([text] if text.startswith("ALTER TABLE") else [])
        return sql(self, text, *args, **kwargs)

    calls_made = calls
    monkeypatch.setattr(type(spark), "sql", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        erase_deleted(spark, table, source)
    monkeypatch.undo()
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() == len(ROWS)
    assert erase_deleted(spark, table, source) == ["20240302"]
    assert spark.table(table).where("id in (2, 3) and nick is not null").count() == 0


def test_a_table_without_partitions_keeps_its_properties(spark, table):
    name = f"{table}_history"
    spark.table(table).drop("date").write.format("orc").saveAsTable(name)
    P.set_properties(spark, name, {"snapkeep.last_business_date": "20240303"})
    assert erase_deleted(spark, name, spark.createDataFrame([(1,)], "id long")) == [name]
    assert spark.table(name).count() == len(ROWS) and spark.table(name).where("id in (2, 3) and nick is not null").count() == 0
    assert P.properties(spark, name)["snapkeep.last_business_date"] == "20240303" and P.table_format(spark, name) == "orc"
