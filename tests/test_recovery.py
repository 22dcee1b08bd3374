"""Repairing a copy, resuming a stopped fold, replaying a late date, and the member history taken over."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapkeep.operators.change_log import apply_changes
from snapkeep.operators.compaction import compact_history
from snapkeep.operators.history import merge_history
from snapkeep.plans import member_history as mh
from snapkeep.plans import publish as P
from snapkeep.plans import recovery
from snapkeep.plans.history_tables import LAST_DATE, refresh_history_table
from snapkeep.plans.loads import add_source_columns, load_table
from snapkeep.plans.recovery import  changed_around, repair_snapshot_day, replay_day, resume_history, roll_back
from snapkeep.plans.source_copies import load_balanced
from snapkeep.session import work_database
from snapkeep.sources.files import read_table
from snapkeep.sources.jdbc import FrameSource
from snapkeep.sources.warehouse import dated_days
from tests.oracle import assert_same_rows

COPY = "id bigint, status string, note string, date string"
HISTORY = "id bigint, status string, note string, start_at timestamp_ntz, expired_at timestamp_ntz"
LOG = "log_id bigint, change string, changed_at timestamp_ntz, id int, status string, note string, channel string"


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def tables(spark, copies, history=()):
    db = work_database(spark, "recovery")
    spark.createDataFrame(copies, COPY).write.partitionBy("date").saveAsTable(f"{db}.copies")
    spark.createDataFrame(list(history), HISTORY).write.format("orc").saveAsTable(f"{db}.history")
    return f"{db}.copies", f"{db}.history"


@pytest.mark.parametrize("query,sql", [(mh.history_version_compaction, mh.HISTORY_VERSION_COMPACTION_SQL),
                                       (mh.order_amount_by_member_level, mh.ORDER_AMOUNT_BY_MEMBER_LEVEL_SQL)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same_rows(query(spark, tables), sql, tables) > 0


def test_compaction_chains_and_is_stable(spark):
    t = dt.datetime
    rows = [(1, "a", "x", t(2024, 1, 1), t(2024, 1, 1, 23, 59, 59, 900000)), (1, "a", "y", t(2024, 1, 2), t(2024, 1, 5)),
            (1, "a", "z", t(2024, 1, 3), None), (1, "b", "gap", t(2023, 1, 1), t(2023, 1, 2)),
            (1, "b", "gap", t(2023, 2, 1), t(2023, 2, 2)), (2, None, None, t(2024, 1, 2), t(2024, 1, 1)),
            (2, "", "n", t(2024, 1, 1), t(2024, 1, 2)), (2, None, "m", t(2024, 1, 2), t(2024, 1, 3))]
    got = compact_history(spark.createDataFrame(rows + rows, HISTORY), ["id"], ["status"])
    assert {tuple(r) for r in got.collect()} == {
        (1, "a", "z", t(2024, 1, 1), None), (1, "b", "gap", t(2023, 1, 1), t(2023, 1, 2)),
        (1, "b", "gap", t(2023, 2, 1), t(2023, 2, 2)), (2, None, None, t(2024, 1, 2), t(2024, 1, 1)),
        (2, None, "m", t(2024, 1, 1), t(2024, 1, 3))}
    assert same_rows(compact_history(got, ["id"], ["status"]), got)


def test_takeover_equals_merging_day_by_day(spark, sf0001):
    db = work_database(spark, "takeover")
    dated, history = read_table(spark, sf0001, "ods_member_day"), read_table(spark, sf0001, "dwd_member_zip")
    dated.write.partitionBy("date").saveAsTable(f"{db}.copies")
    history.write.saveAsTable(f"{db}.theirs")
    assert mh.take_over_history(spark, f"{db}.theirs", f"{db}.copies", f"{db}.ours") is None
    want = compact_history(history, mh.MEMBER_KEYS, mh.MEMBER_TRACKED, ["updated_at"])
    for (day,) in sorted(dated.select("date").distinct().collect()):
        want = merge_history(want, dated.where(F.col("date") == day).drop("date"), ["id"], mh.MEMBER_TRACKED, day).checkpoint()
    ours = spark.table(f"{db}.ours")
    assert ours.columns == dated.columns[:-1] + ["start_at", "expired_at"]
    assert same_rows(ours, want.select(ours.columns))


def test_changes_apply_in_order_and_conflicts_fail(spark):
    t = dt.datetime(2024, 3, 2)
    copy = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, "a", None), (3, "a", "x"), (3, "b", "x"), (4, "k", "")],
                                 "id bigint, status string, note string")
    log = [(9, "update_after", t, 1, "c", None, "web"), (8, "update_before", t, 1, "a", "x", "web"), (7, "delete", t, 2, "a", None, None),
           (6, "insert", t, 5, "new", "", None), (5, "update_after", t, 1, "b", "x", None), (4, "update_after", t, 3, "z", "x", None)]
    changes = spark.createDataFrame(log + log, LOG)
    assert {tuple(r) for r in apply_changes(copy, changes, "id").collect()} == {
        (1, "c", None), (3, "z", "x"), (4, "k", ""), (5, "new", "")}
    with pytest.raises(Exception, match="different rows for id=3"):
        apply_changes(copy, changes.where("id != 3"), "id").collect()


def test_only_copies_that_matter_are_listed(spark, monkeypatch):
    copy, history = tables(spark, [(1, "a", "x", f"2024030{i}") for i in (1, 2, 3, 5)])
    P.replace_partitions(spark, spark.table(copy).where("false"), copy, "date", ["20240304"])  # a copy without rows is none
    P.set_properties(spark, history, {LAST_DATE: "20240303"})
    listed = []

    def listing(dated):
        listed.append({f.split("date=")[1][:8] for f in dated.inputFiles()})
        return dated_days(dated)

    monkeypatch.setattr(recovery, "dated_days", listing)
    assert resume_history(spark, history, copy, ["id"], ["status"]) == ["20240305"]
    repair_snapshot_day(spark, copy, spark.createDataFrame([], LOG), "id", "20240305")
    assert spark.table(copy).where("date = '20240305'").count() == 1
    assert {day for days in listed for day in days} == {"20240303", "20240304", "20240305"}
    with pytest.raises(ValueError, match="no copy before"):
        repair_snapshot_day(spark, copy, spark.createDataFrame([], LOG), "id", "20240301")


def test_changed_keys_are_found_in_one_shuffle(spark):
    days = ["20240301", "20240302", "20240303"]
    states = {1: "aaa", 2: "aab", 3: "a-a", 4: "-aa", 5: "aba", 6: "bbb"}
    copies = [(i, s, f"{i}{d}", d) for i, text in states.items() for s, d in zip(text, days) if s != "-"]
    found = changed_around(spark.createDataFrame(copies * 2, COPY), ["id"], ["status"], days)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(r.id for r in found.collect()) == [2, 3, 4, 5]


def test_a_new_source_column_opens_no_version(spark):
    copy, history = tables(spark, [(1, "a", "x", "20240301")], [(1, "a", "x", dt.datetime(2024, 1, 1), None), (2, "a", "x", dt.datetime(2024, 1, 1), None)])
    source = spark.createDataFrame([("web", 1, "a", "x"), ("app", 3, "b", None)], "channel string, id long, status string, note string")
    for table in (copy, history):
        assert add_source_columns(spark, table, source, ["channel", "note"]) == ["channel"]
        assert add_source_columns(spark, table, source, ["channel"]) == []
    load_table(spark, source, copy, "20240302")
    refresh_history_table(spark, history, copy, ["id"], ["status"], "20240302")
    assert {(r["date"], r["id"], r["channel"]) for r in spark.table(copy).collect()} == {("20240301", 1, None), ("20240302", 1, "web"), ("20240302", 3, "app")}
    found = {(r["id"], r["channel"], r["start_at"], r["expired_at"] is None) for r in spark.table(history).collect()}
    assert found == {(1, "web", dt.datetime(2024, 1, 1), True), (2, None, dt.datetime(2024, 1, 1), False), (3, "app", dt.datetime(2024, 3, 3), True)}


def test_late_day_with_a_conflict_changes_nothing(spark):
    copy, history = tables(spark, [(1, "a", "x", "20240301"), (1, "a", "x", "20240302"), (1, "b", "x", "20240302"),
                                   (1, "a", "x", "20240303")], [(1, "a", "x", dt.datetime(2024, 1, 1), None)])
    P.set_properties(spark, history, {LAST_DATE: "20240303"})
    with pytest.raises(ValueError, match="different values"):
        replay_day(spark, history, copy, ["id"], ["status"], "20240302")
    assert spark.table(history).count() == 1


def test_balanced_load_reports_every_row(spark):
    copy, _ = tables(spark, [(i, "a", "x", "20240301") for i in range(1, 320)])
    ids = [*range(1, 321), 9 * 10**12]
    source = FrameSource(spark.createDataFrame([(i, "a", "x") for i in ids], "id bigint, status string, note string"))
    report = load_balanced(spark, source, copy, "id", "20240302").orderBy("range_index").collect()
    assert sum(r.row_count for r in report) == len(ids) and max(r.row_count for r in report) <= 2 * 21
    assert (report[0].first_id, report[-1].last_id) == (1, 9 * 10**12)
    assert all(a.last_id < b.first_id for a, b in zip(report, report[1:]))
