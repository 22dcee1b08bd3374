"""Golden cases of the history fold, built from small rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from snapkeep.operators.history import bootstrap_history, merge_history

SNAP = "id bigint, status string, tier string, note string, created_at timestamp_ntz"
HIST = SNAP + ", start_at timestamp_ntz, expired_at timestamp_ntz"
T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 1, 31, 23, 59, 59, 900000)
END = dt.datetime(2024, 2, 29, 23, 59, 59, 900000)
NEXT = dt.datetime(2024, 3, 1)
D = "20240229"
KEYS, TRACKED = ["id"], ["status", "tier"]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def merge(spark, hist, snap, date=D, keys=KEYS, tracked=TRACKED, hist_schema=HIST, snap_schema=SNAP):
    h = spark.createDataFrame(hist, hist_schema)
    s = spark.createDataFrame(snap, snap_schema)
    return merge_history(h, s, keys, tracked, date)


GOLDEN_HISTORY = [
    (1, "new", "a", "x", T0, T0, None),
    (2, "new", "a", "x", T0, T0, None),
    (3, "new", "a", "x", T0, T0, None),
    (4, "new", "a", "x", T0, T0, None),
    (6, "new", "a", "x", T0, T0, T1),
    (7, "new", None, "x", T0, T0, None),
]
GOLDEN_SNAPSHOT = [
    (1, "new", "a", "x", T0),
    (2, "new", "a", "y", T0),
    (3, "paid", "a", "y", T0),
    (5, "new", "a", "x", T0),
    (6, "new", "a", "x", T0),
    (7, "new", "", "x", T0),
]
GOLDEN_RESULT = [
    (1, "new", "a", "x", T0, T0, None),      # unchanged
    (2, "new", "a", "y", T0, T0, None),      # untracked change overwrites in place
    (3, "new", "a", "x", T0, T0, END),       # tracked change closes ...
    (3, "paid", "a", "y", T0, NEXT, None),   # ... and opens
    (4, "new", "a", "x", T0, T0, END),       # vanished key closes
    (5, "new", "a", "x", T0, NEXT, None),    # new key opens the next day
    (6, "new", "a", "x", T0, T0, T1),        # closed row kept
    (6, "new", "a", "x", T0, NEXT, None),    # returning key opens again
    (7, "new", "", "x", T0, T0, None),       # NULL and '' are the same text
]


def test_golden_cases(spark):
    assert rows(merge(spark, GOLDEN_HISTORY, GOLDEN_SNAPSHOT)) == rows(spark.createDataFrame(GOLDEN_RESULT, HIST))


def test_empty_snapshot_closes_every_open_version(spark):
    out = rows(merge(spark, GOLDEN_HISTORY, []))
    assert all(r[-1] is not None for r in out) and len(out) == len(GOLDEN_HISTORY)


def test_merging_the_same_snapshot_twice_changes_nothing(spark):
    once = merge(spark, GOLDEN_HISTORY, GOLDEN_SNAPSHOT)
    twice = merge_history(once, spark.createDataFrame(GOLDEN_SNAPSHOT, SNAP), KEYS, TRACKED, D)
    assert rows(once) == rows(twice)


def test_composite_key_and_nullable_integer_tracked(spark):
    snap_schema = "shop bigint, member bigint, tier string, points int, created_at timestamp_ntz"
    hist_schema = snap_schema + ", start_at timestamp_ntz, expired_at timestamp_ntz"
    hist = [(1, 1, "a", None, T0, T0, None), (1, 2, "a", None, T0, T0, None), (2, 1, "a", 5, T0, T0, None)]
    snap = [(1, 1, "a", None, T0), (1, 2, "a", 0, T0), (2, 1, "a", 5, T0)]
    out = rows(merge(spark, hist, snap, keys=["shop", "member"], tracked=["tier", "points"],
                     hist_schema=hist_schema, snap_schema=snap_schema))
    assert out == rows(spark.createDataFrame([
        (1, 1, "a", None, T0, T0, None),
        (1, 2, "a", None, T0, T0, END),      # NULL -> 0 is a change for an integer
        (1, 2, "a", 0, T0, NEXT, None),
        (2, 1, "a", 5, T0, T0, None)], hist_schema))


def test_values_with_separator_text_are_compared_per_column(spark):
    out = rows(merge(spark, [(1, "a_*_b", "c", "x", T0, T0, None)], [(1, "a", "b_*_c", "x", T0)]))
    assert {(r[1], r[2], r[-2], r[-1]) for r in out} == {("a_*_b", "c", T0, END), ("a", "b_*_c", NEXT, None)}


def test_blank_version_that_vanishes_is_closed(spark):
    out = rows(merge(spark, [(1, None, None, "x", T0, T0, None)], []))
    assert out == [(1, None, None, "x", T0, T0, END)]


def test_blank_new_key_opens_next_day(spark):
    out = rows(merge(spark, [], [(1, None, "", "x", T0)]))
    assert out == [(1, None, "", "x", T0, NEXT, None)]


def test_identical_repeats_count_once(spark):
    out = rows(merge(spark, [(1, "new", "a", "x", T0, T0, None)] * 2, [(1, "new", "a", "y", T0)] * 3))
    assert out == [(1, "new", "a", "y", T0, T0, None)]


@pytest.mark.parametrize("hist,snap", [
    ([], [(1, "new", "a", "x", T0), (1, "paid", "a", "x", T0)]),                    # conflicting snapshot rows
    ([], [(None, "new", "a", "x", T0)]),                                            # NULL key
    ([(1, "new", "a", "x", T0, T0, None), (1, "paid", "a", "x", T0, T0, None)], []),  # two open versions
    ([(1, "new", "a", "x", T0, NEXT, None)], [(1, "paid", "a", "x", T0)]),         # D earlier than the start
])
def test_invalid_input_fails(spark, hist, snap):
    with pytest.raises(PySparkException):
        merge(spark, hist, snap).collect()


def test_reordered_snapshot_columns_give_the_same_result(spark):
    s = spark.createDataFrame(GOLDEN_SNAPSHOT, SNAP).select("note", "created_at", "tier", "id", "status")
    out = merge_history(spark.createDataFrame(GOLDEN_HISTORY, HIST), s, KEYS, TRACKED, D)
    assert rows(out) == rows(spark.createDataFrame(GOLDEN_RESULT, HIST))


def test_extra_snapshot_column_is_an_error(spark):
    s = spark.createDataFrame(GOLDEN_SNAPSHOT, SNAP).withColumn("extra", F.lit(1))
    with pytest.raises(ValueError):
        merge_history(spark.createDataFrame(GOLDEN_HISTORY, HIST), s, KEYS, TRACKED, D)


def test_bootstrap_starts_at_creation(spark):
    s = spark.createDataFrame([(1, "new", "a", "x", T0), (1, "new", "a", "x", T0), (2, "new", None, "y", T1)], SNAP)
    assert rows(bootstrap_history(s, KEYS)) == [(1, "new", "a", "x", T0, T0, None), (2, "new", None, "y", T1, T1, None)]


def test_bad_business_date_is_rejected(spark):
    with pytest.raises(ValueError):
        merge(spark, GOLDEN_HISTORY, GOLDEN_SNAPSHOT, date="2024-02-29")


def test_merge_plans_one_join_and_no_python(spark, capsys):
    merge(spark, GOLDEN_HISTORY, GOLDEN_SNAPSHOT).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") + plan.count("BroadcastHashJoin") + plan.count("ShuffledHashJoin") == 1
    assert "EvalPython" not in plan
