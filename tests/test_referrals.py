"""How far references reach, against SQL and against following every chain, on made-up members."""

import random

import pytest

from snapkeep.operators.referrals import reach
from snapkeep.plans.member_history import MEMBER_INVITATION_REACH_SQL, member_invitation_reach
from tests.oracle import assert_same_rows


def followed(up):
    found = {i: [0, 0, 0] for i in up}
    for i in up:
        at, steps, met = up[i], 1, {i}
        while at in up and at not in met:
            found[at] = [found[at][0] + (steps == 1), found[at][1] + 1, max(found[at][2], steps)]
            met.add(at)
            at, steps = up[at], steps + 1
    return found


def shapes():
    r = random.Random(1)
    yield {}
    yield {1: None, 2: 99, 3: 3}
    yield {i: i - 1 for i in range(1, 70)}  # one long chain; 0 isn't a member
    yield {i: (i + 1) % 13 for i in range(13)} | {20: 4, 21: 20, 22: 21, 23: 0, 30: 31, 31: 30, 32: 31}
    yield {i: r.choice([None, 1, r.randrange(200), r.randrange(200)]) for i in range(200)}


@pytest.mark.parametrize("up", list(shapes()), ids=["empty", "single", "chain", "circles", "random"])
def test_reach_equals_following_every_chain(spark, up):
    rows = spark.createDataFrame([*up.items()], "id long, invited_by long")
    assert {r["id"]: [r["direct"], r["total"], r["generations"]] for r in reach(rows, "id", "invited_by").collect()} == followed(up)


def test_member_invitations_equal_sql(spark, sf001):
    assert assert_same_rows(member_invitation_reach(spark, sf001), MEMBER_INVITATION_REACH_SQL, sf001) > 0
