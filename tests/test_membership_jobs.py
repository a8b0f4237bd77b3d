import datetime as dt
import random

import pytest

from vaultflow.operators import membership as ms
from vaultflow.plans import membership_jobs as mj
from tests.sql_compare import assert_same, duck

NAMES = ["membership_spells", "current_group_membership", "group_member_counts_daily",
         "rejoin_counts", "user_group_counts", "group_retention_cohorts",
         "group_adds_leaves_monthly", "top_inviters", "time_to_first_join",
         "first_message_after_join", "group_member_participation",
         "membership_survival", "group_audience_profile"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    assert_same(getattr(mj, name)(spark, folder), duck(folder), getattr(mj, name.upper() + "_SQL"),
                ordered=(name == "top_inviters"))


def brute_force_spells(rows):
    """Replays each pair's events one by one with an explicit member flag."""
    events = {}
    for g, u, uf, ev, ts in set(rows):
        if ev in ("add", "create"):
            events.setdefault((g, u), []).append((ts, 0, uf))
        elif ev == "leave":
            events.setdefault((g, u), []).append((ts, 1, uf))
    out = []
    for (g, u), evs in events.items():
        evs.sort(key=lambda e: (e[0], e[1]))
        member, spells = False, []
        for ts, kind, uf in evs:
            if kind == 0 and not member:
                inviters = [x[2] for x in evs if x[0] == ts and x[1] == 0 and x[2] is not None]
                spells.append([ts, None, min(inviters) if inviters else None])
                member = True
            elif kind == 1 and member:
                spells[-1][1] = ts
                member = False
        for i, (s, e, inv) in enumerate(spells, 1):
            out.append((g, u, s, e, i, inv))
    return sorted(out, key=repr)


def test_spells_match_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for _ in range(400):
        rows.append((rng.randint(1, 3), rng.randint(1, 6), rng.choice([None, 7, 8, 9]),
                     rng.choice(["add", "create", "leave", "leave", "ADD", " add", "kick"]),
                     base + dt.timedelta(hours=rng.randint(0, 40))))
    rows += rows[:30]  # exact repeats
    df = spark.createDataFrame(rows, "group_id bigint, user_id bigint, user_id_from bigint, "
                                     "event string, datetime timestamp_ntz")
    got = sorted((tuple(r) for r in ms.membership_spells(df).select(
        "group_id", "user_id", "start_dt", "end_dt", "spell_no", "inviter").collect()), key=repr)
    assert got == brute_force_spells(rows)
