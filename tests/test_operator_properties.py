"""Window-based operators against brute force on random small inputs (rows made up for the tests)."""

import datetime as dt
import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapkeep.operators.snapshots import consecutive_pairs, key_days
from snapkeep.plans.history_reports import integrity_report

DAYS = ["20240301", "20240302", "20240303", "20240304"]
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

presence = st.lists(st.tuples(st.integers(1, 4), st.sampled_from(DAYS), st.sampled_from(["a", "b", None])),
                    max_size=20)


@SETTINGS
@given(presence)
def test_consecutive_pairs_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, date string, v string")
    got = {(r["id"], r["prev_date"], r["date"],
            None if r["prev_row"] is None else r["prev_row"]["v"], r["prev_conflict"],
            None if r["row"] is None else r["row"]["v"], r["conflict"])
           for r in consecutive_pairs(key_days(df, ["id"], ["v"]), ["id"], DAYS).collect()}
    by_day = {}
    for k, d, v in rows:
        by_day.setdefault((k, d), set()).add(v)

    def side(k, d):
        vals = by_day.get((k, d))
        if not vals:
            return None, None
        ordered = sorted(vals, key=lambda x: (x is not None, x or ""))   # Spark orders NULL first
        return ordered[0], len(vals) > 1

    want = set()
    for k in {r[0] for r in rows}:
        for p, d in zip(DAYS, DAYS[1:]):
            if (k, p) in by_day or (k, d) in by_day:
                pv, pc = side(k, p)
                cv, cc = side(k, d)
                want.add((k, p, d, pv, pc, cv, cc))
    assert got == want


T = dt.datetime(2024, 1, 1)
intervals = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 6), st.one_of(st.none(), st.integers(0, 6))),
                     max_size=8)


@SETTINGS
@given(intervals)
def test_overlap_sweep_matches_pairwise_count(spark, raw):
    rows = {(k, T + dt.timedelta(hours=s), None if e is None else T + dt.timedelta(hours=s + e), i)
            for i, (k, s, e) in enumerate(raw)}
    order = sorted(rows, key=lambda r: (r[0], r[1], r[2] or dt.datetime.max, r[3]))
    df = spark.createDataFrame(order, "id bigint, start_at timestamp_ntz, expired_at timestamp_ntz, n int")
    got = {r["id"]: r["n"] for r in integrity_report(df, ["id"]).where("problem = 'overlap'").collect()}
    want = {}
    for a, b in itertools.combinations(order, 2):
        if a[0] == b[0]:
            a_end, b_end = a[2] or dt.datetime.max, b[2] or dt.datetime.max
            if a[1] <= b_end and b[1] <= a_end:
                want[a[0]] = want.get(a[0], 0) + 1
    assert got == want


def test_fingerprint_tells_null_positions_apart(spark):
    from snapkeep.operators.fold import row_fingerprint

    df = spark.createDataFrame([(None, "x"), ("x", None), ("x", "x"), (None, None)], "a string, b string")
    assert df.select(row_fingerprint(["a", "b"])).distinct().count() == 4
