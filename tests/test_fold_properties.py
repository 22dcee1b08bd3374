"""Properties of the history fold over random snapshot sequences (made-up rows)."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapkeep.operators.fold import fold_days
from snapkeep.operators.history import END, START, bootstrap_history, merge_history

DAYS = ["20240301", "20240302", "20240303", "20240304"]
SNAP = "id bigint, status string, note string, created_at timestamp_ntz"
DATED = SNAP + ", date string"
T0 = dt.datetime(2024, 2, 1)

day_rows = st.dictionaries(st.integers(1, 6), st.tuples(st.sampled_from([None, "", "a", "b"]),
                                                         st.sampled_from(["x", "y"])), max_size=6)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(day_rows, min_size=len(DAYS), max_size=len(DAYS)))
def test_windowed_fold_equals_day_by_day_fold(spark, days):
    rows = [(k, s, n, T0, d) for d, snap in zip(DAYS, days) for k, (s, n) in snap.items()]
    dated = spark.createDataFrame(rows, DATED)
    history = bootstrap_history(dated.where(dated.date == DAYS[0]).drop("date"), ["id"])
    folded = fold_days(history, dated, ["id"], ["status"], DAYS[1:]).history
    step = history
    for d in DAYS[1:]:
        step = merge_history(step, dated.where(dated.date == d).drop("date"), ["id"], ["status"], d)
    a = sorted(map(tuple, folded.collect()), key=str)
    b = sorted(map(tuple, step.collect()), key=str)
    assert a == b
    # Open versions are exactly the last snapshot.
    last = {k: (s, n) for k, (s, n) in days[-1].items()}
    assert {r[0]: (r[1], r[2]) for r in a if r[-1] is None} == last
    # A key's intervals never overlap.
    for k in {r[0] for r in a}:
        spans = sorted((r[-2], r[-1] or dt.datetime.max) for r in a if r[0] == k)
        assert all(e1 < s2 for (_, e1), (s2, _) in zip(spans, spans[1:]))
    # Folding the last day again changes nothing.
    again = merge_history(step, dated.where(dated.date == DAYS[-1]).drop("date"), ["id"], ["status"], DAYS[-1])
    assert sorted(map(tuple, again.collect()), key=str) == b
    assert START in folded.columns and END in folded.columns


def test_whole_rows_cross_one_shuffle(spark):
    # Every row stands twice, for more keys than an aggregate keeps in its first table.
    rows = [(k, "a" if k % 2 else d, f"{k}{d}", T0, d) for k in range(400) for d in DAYS] * 2
    dated = spark.createDataFrame(rows, DATED)
    history = bootstrap_history(dated.where(dated.date == DAYS[0]).drop("date"), ["id"]).localCheckpoint()
    folded = fold_days(history, dated, ["id"], ["status"], DAYS[1:], closed_rows_distinct=True).history
    plan = folded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
    found = [(r.id, r.note) for r in folded.collect()]
    assert sorted(found) == sorted((k, f"{k}{d}") for k in range(400) for d in (DAYS[-1:] if k % 2 else DAYS))


def test_conflict_search_passes_each_row_once(spark):
    dated = spark.createDataFrame([(1, "a", "x", T0, d) for d in DAYS], DATED)
    history = bootstrap_history(dated.where(dated.date == DAYS[0]).drop("date"), ["id"])
    folded = fold_days(history, dated, ["id"], ["status"], DAYS[1:], closed_rows_distinct=True).history
    plan = folded._jdf.queryExecution().executedPlan().toString()
    assert "filter(" in plan and "filter(filter(" not in plan, plan


def test_equal_rows_count_once_and_different_open_versions_fail(spark):
    # 0.0 and -0.0 are equal, though their bytes differ; the last row has nothing but its key.
    rows = [(1, "a", 0.0, DAYS[1]), (1, "a", -0.0, DAYS[1]), (1, "a", 0.0, DAYS[2]), (2, None, None, DAYS[2])]
    dated = spark.createDataFrame(rows, "id bigint, status string, amount double, date string")
    versions = "id bigint, status string, amount double, start_at timestamp_ntz, expired_at timestamp_ntz"
    history = spark.createDataFrame([(1, "a", 0.0, T0, None), (1, "a", -0.0, T0, None)], versions)
    folded = fold_days(history, dated, ["id"], ["status"], DAYS[1:3]).history
    assert sorted(map(tuple, folded.collect())) == [(1, "a", 0.0, T0, None), (2, None, None, dt.datetime(2024, 3, 4), None)]
    damaged = history.unionByName(spark.createDataFrame([(1, "b", 0.0, T0, None)], versions))
    with pytest.raises(Exception, match="history holds different open versions for one key"):
        fold_days(damaged, dated, ["id"], ["status"], DAYS[1:3]).history.collect()
