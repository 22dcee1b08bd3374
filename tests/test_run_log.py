import pytest
from pyspark.sql import functions as F

from snapkeep.functions.dates import business_date_from_execution, closing_instant, opening_instant
from snapkeep.plans import run_log as rl
from snapkeep.plans.loads import business_date_text
from tests.oracle import assert_same_rows

CASES = [
    (rl.business_date, rl.BUSINESS_DATE_SQL),
    (rl.sync_run_parameters, rl.SYNC_RUN_PARAMETERS_SQL),
    (rl.sync_run_latest_state, rl.SYNC_RUN_LATEST_STATE_SQL),
    (rl.sync_run_gaps, rl.SYNC_RUN_GAPS_SQL),
    (rl.validity_bounds, rl.VALIDITY_BOUNDS_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, tables, query, sql):
    folder = request.getfixturevalue(tables)
    assert assert_same_rows(query(spark, folder), sql, folder) > 0


def test_business_date_examples(spark):
    rows = [("2023-12-31T15:59:59",), ("2023-12-31T16:00:00.5+08:00",), ("2024-02-28T16:00:00Z",),
            ("2024-03-13 15:35:43",), ("2024-02-30T00:00:00",), (None,), ("",)]
    df = spark.createDataFrame(rows, "e string").select(business_date_from_execution(F.col("e")).alias("d"))
    assert [r.d for r in df.collect()] == ["20231231", "20240101", "20240229", None, None, None, None]
    assert business_date_text("2023-12-31T16:00:00.5+08:00") == "20240101"


def test_validity_instants(spark):
    df = spark.createDataFrame([("20231231",), ("20240229",), ("2024023",), ("20240230",)], "d string")
    got = df.select(closing_instant(F.col("d")).cast("string").alias("c"),
                    opening_instant(F.col("d")).cast("string").alias("o")).collect()
    assert [(r.c, r.o) for r in got] == [("2023-12-31 23:59:59.9", "2024-01-01 00:00:00"),
                                         ("2024-02-29 23:59:59.9", "2024-03-01 00:00:00"),
                                         (None, None), (None, None)]


def test_argv_last_item_wins_and_splits_at_first_equals(spark):
    # Made-up argument lists for the test.
    df = spark.createDataFrame([(["db=a", "tb=t", "db=b", "note=x=y", "inc="],)], "argv array<string>")
    r = df.select(rl.argv_value(F.col("argv"), "db").alias("db"), rl.argv_value(F.col("argv"), "note").alias("n"),
                  rl.argv_value(F.col("argv"), "inc").alias("inc"), rl.argv_value(F.col("argv"), "x").alias("x")
                  ).collect()[0]
    assert (r.db, r.n, r.inc, r.x) == ("b", "x=y", "", None)
