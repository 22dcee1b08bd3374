"""The nightly run over two tables, one with a rejected date; all rows are made up for the test."""

import datetime as dt

import pytest

from snapkeep.plans import nightly
from snapkeep.plans import publish as P
from snapkeep.session import work_database
from snapkeep.sources.jdbc import FrameSource
from snapkeep.sources.warehouse import dated_days

ROW = "id long, status string, note string, created_at timestamp_ntz"
BORN = dt.datetime(2024, 1, 1)


def made_up_tables(spark):
    db = work_database(spark, "night")
    days = {"20240301": [(1, "a"), (2, "a")], "20240302": [(1, "b"), (2, "a"), (2, "a"), (3, "a")]}
    copies = [(i, s, "n", BORN, day) for day, rows in days.items() for i, s in rows]
    old = [(1, "a", "n", BORN, BORN, None), (1, "a", "n", BORN, BORN, None), (9, "z", "n", BORN, BORN, None),
           (8, "z", "n", BORN, BORN, dt.datetime(2024, 3, 1, 23, 59, 59, 900000))]
    tables = []
    for name, extra in (("good", []), ("bad", [(3, "c", "n", BORN, "20240302")])):
        spark.createDataFrame(copies + extra, f"{ROW}, date string").write.partitionBy("date").saveAsTable(f"{db}.{name}_copies")
        spark.createDataFrame(old, f"{ROW}, start_at timestamp_ntz, expired_at timestamp_ntz").write.format("orc").saveAsTable(f"{db}.{name}")
        source = FrameSource(spark.createDataFrame([(2, "b", "n", BORN, 1), (3, "a", "new", BORN, 1)], f"{ROW}, more int"))
        tables.append(nightly.NightlyTable(source, f"{db}.{name}_copies", f"{db}.{name}", ["id"], ["status"]))
    return tables


GOOD = [("good", "20240301", "merged", 1, 1, 2), ("good", "20240302", "merged", 1, 2, 3), ("good", "20240303", "merged", 2, 1, 2)]
BAD = [("bad", "20240301", "merged", 1, 1, 2), ("bad", "20240302", "rejected", None, None, None), ("bad", "20240303", "held", None, None, None)]


def outcomes(spark, tables):
    return sorted(map(tuple, nightly.nightly_run(spark, tables, "20240303").collect()))


@pytest.mark.parametrize("stop", [None, "before_outcomes", "before_swap"])
def test_outcomes_survive_a_stop_and_a_second_run(spark, monkeypatch, stop):
    tables = made_up_tables(spark)
    if stop:
        swap, left = P.swap, [0 if stop == "before_outcomes" else 1]

        def stopping(*args):
            if not left[0]:
                raise InterruptedError
            left[0] -= 1
            swap(*args)

        with monkeypatch.context() as patched:
            patched.setattr(P, "swap", stopping)
            with pytest.raises(InterruptedError):
                nightly.nightly_run(spark, tables, "20240303")
    assert outcomes(spark, tables) == BAD + GOOD
    versions = [sorted(map(tuple, spark.table(t.history).collect()), key=str) for t in tables]
    assert outcomes(spark, tables) == BAD + GOOD
    assert [sorted(map(tuple, spark.table(t.history).collect()), key=str) for t in tables] == versions


def test_a_history_with_two_open_versions_is_held(spark):
    table = made_up_tables(spark)[0]
    spark.createDataFrame([(9, "y", "n", BORN, BORN, None)], spark.table(table.history).schema).write.insertInto(table.history)
    assert {tuple(r)[2:] for r in nightly.nightly_run(spark, [table], "20240303").collect()} == {("held", None, None, None)}


def test_only_versions_of_the_merged_dates_are_compared(spark):
    # The first two rows are one old version of the merged date; the others began or ended on other dates, or at no known time.
    end = dt.datetime(2024, 3, 1, 23, 59, 59, 900000)
    old = [(8, "z", BORN, end), (8, "z", BORN, end), (7, "z", BORN, dt.datetime(2024, 2, 1)), (6, "z", None, None)]
    schema = "id long, status string, start_at timestamp_ntz, expired_at timestamp_ntz"
    before = spark.createDataFrame(old, schema)
    new = [(8, "z", BORN, end), (7, "z", BORN, dt.datetime(2024, 2, 1)), (6, "z", None, end), (6, "y", dt.datetime(2024, 3, 2), None)]
    after = spark.createDataFrame(new, schema)
    assert nightly._versions_by_date(before, after, ["20240301"]) == {"20240301": (1, 1)}


def test_copies_already_merged_are_not_listed_again(spark, monkeypatch):
    table, listed = made_up_tables(spark)[0], []
    P.set_properties(spark, table.history, {nightly.LAST_DATE: "20240301"})

    def listing(dated):
        listed.extend(f.split("date=")[1][:8] for f in dated.inputFiles())
        return dated_days(dated)

    monkeypatch.setattr(nightly, "dated_days", listing)
    assert {r.date for r in nightly.merge_waiting_dates(spark, table).collect()} == set(listed) == {"20240302"}
