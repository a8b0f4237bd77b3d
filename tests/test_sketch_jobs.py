"""Estimates are checked against exact answers computed by DuckDB over the same tables."""
import math
from collections import Counter

import pytest

from vaultflow.plans import sketch_jobs as sj
from tests.sql_compare import duck

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_members_within_bound(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    exact = dict(duck(folder).sql("SELECT group_id, count(DISTINCT user_id) FROM group_log GROUP BY 1").fetchall())
    got = {r.group_id: r.users_est for r in sj.approx_distinct_members_per_group(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for g, n in exact.items():
        assert abs(got[g] - n) <= max(2, 0.05 * n), (g, got[g], n)


@pytest.mark.parametrize("scale", SCALES)
def test_daily_active_users_within_bound(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    exact = dict(duck(folder).sql("""
        SELECT day, count(DISTINCT u) FROM (
          SELECT CAST(datetime AS DATE) AS day, user_id AS u FROM group_log
          UNION ALL SELECT CAST(message_ts AS DATE), message_from FROM dialogs) GROUP BY day""").fetchall())
    got = {r.day: r.dau_est for r in sj.approx_daily_active_users(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(got[d] - n) <= max(2, 0.05 * n), (d, got[d], n)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_bounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    con = duck(folder)
    n = con.sql("SELECT count(*) FROM group_log").fetchall()[0][0]
    exact = dict(con.sql("SELECT group_id, count(*) FROM group_log GROUP BY 1").fetchall())
    got = {r.group_id: r.rows_est for r in sj.approx_heavy_hitter_groups(spark, folder).collect()}
    for g, c in exact.items():
        if c >= 0.01 * n:
            assert g in got
        if c < 0.009 * n:
            assert g not in got
    for g, est in got.items():
        assert abs(est - exact[g]) <= 0.001 * n


@pytest.mark.parametrize("scale", SCALES)
def test_length_quantiles_rank_bound(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    lengths = sorted(r[0] for r in duck(folder).sql(
        "SELECT length(message) FROM (SELECT DISTINCT message_id, message FROM dialogs) "
        "WHERE message IS NOT NULL").fetchall())
    n = len(lengths)
    row = sj.approx_message_length_quantiles(spark, folder).first()
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert v in lengths
        lo = sum(1 for x in lengths if x < v)
        hi = sum(1 for x in lengths if x <= v)
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (q, v, lo, hi, target)


def test_sample_laws(spark, data_root):
    folder = f"{data_root}/sf0.01"
    a = sj.sample_group_log_by_group(spark, folder)
    b = sj.sample_group_log_by_group(spark, folder)
    rows_a = Counter(tuple(r) for r in a.collect())
    assert rows_a == Counter(tuple(r) for r in b.collect())
    full = Counter(tuple(r) for r in duck(folder).sql("SELECT * FROM group_log").fetchall())
    assert all(full[k] >= c for k, c in rows_a.items())
    per_group_n = Counter(k[0] for k in full.elements())
    per_group_kept = Counter(k[0] for k in rows_a.elements())
    p = 0.01
    for g, n in per_group_n.items():
        assert abs(per_group_kept[g] - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 2
