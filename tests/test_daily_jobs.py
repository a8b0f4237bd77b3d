"""Daily loads and trends against SQL, and loads day by day against one run over all days."""
import datetime as dt

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from tests.sql_compare import assert_same, duck
from vaultflow.plans import daily_jobs as dj
from vaultflow.plans import ingest_jobs as ij
from vaultflow.sources import tables as src


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["orphan_trend_by_delivery_date", "group_conversion_trend", "load_vault_daily",
                                  "continue_vault_after_refresh"])
def test_job_matches_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    assert_same(getattr(dj, name)(spark, folder), duck(folder), getattr(dj, name.upper() + "_SQL"))


def stored(spark, warehouse):
    return [sorted(map(str, spark.read.parquet(f"{warehouse}/{t}").collect()))
            for t in ("l_user_group_activity", "s_auth_history")]


def test_daily_loads_equal_one_run_and_repeat_safely(spark, scratch):
    # made-up deliveries: user 2 is registered two days after the first event, user 9 never
    day = [dt.date(2024, 5, d) for d in range(1, 5)]
    rows = [(f"dt={day[0]}/a", 1, "10,1,,add,2024-05-01 01:00:00"), (f"dt={day[0]}/a", 2, "10,2,1,add,2024-05-01 02:00:00"),
            (f"dt={day[0]}/a", 3, "10,9,1,add,2024-05-01 02:00:00"), (f"dt={day[1]}/a", 1, "10,1,,leave,2024-05-02 02:00:00"),
            (f"dt={day[3]}/a", 1, "10,2,,leave,2024-05-03 02:00:00"), (f"dt={day[3]}/a", 2, "broken")]
    lines = spark.createDataFrame(rows, src.GROUP_LOG_LINES_SCHEMA)
    users = spark.createDataFrame([(1, dt.datetime(2024, 1, 1)), (2, dt.datetime(2024, 5, 3, 12))],
                                  "id bigint, registration_dt timestamp_ntz")
    groups = spark.createDataFrame([(10, None)], "id bigint, registration_dt timestamp_ntz")
    dj.load_deliveries(lines, users, groups, f"{scratch}/once")
    for d in day:
        dj.load_deliveries(lines, users, groups, f"{scratch}/daily", d, d)
    want = stored(spark, f"{scratch}/once")
    assert stored(spark, f"{scratch}/daily") == want and [len(t) for t in want] == [2, 4]
    held = spark.read.parquet(f"{scratch}/daily/group_log_held").filter("held_at = '2024-05-04'").collect()
    assert [r.user_id for r in held] == [9]
    dj.load_deliveries(lines, users, groups, f"{scratch}/daily", day[1], day[1])
    assert stored(spark, f"{scratch}/daily") == want
    with pytest.raises(ValueError):
        dj.load_deliveries(lines, users, groups, f"{scratch}/once", day[1], day[3])


def test_daily_loads_go_on_when_no_event_is_held(spark, scratch):
    # made-up deliveries of a user who is known from the start
    rows = [(f"dt=2024-05-0{d}/a", 1, f"10,1,,add,2024-05-0{d} 01:00:00") for d in (1, 2)]
    lines = spark.createDataFrame(rows, src.GROUP_LOG_LINES_SCHEMA)
    known = [spark.createDataFrame([(i, None)], "id bigint, registration_dt timestamp_ntz") for i in (1, 10)]
    for day in (dt.date(2024, 5, 1), dt.date(2024, 5, 2)):
        dj.load_deliveries(lines, *known, scratch, day, day)
    assert [len(t) for t in stored(spark, scratch)] == [1, 2]


def test_daily_loads_go_on_after_a_refresh(spark, scratch):
    # made-up deliveries: user 2 is unknown to the refresh and registered when daily loads go on
    rows = [("dt=2024-05-01/a", n, f"10,{n},,add,2024-05-01 01:00:00") for n in (1, 2)]
    lines = spark.createDataFrame(rows + [("dt=2024-05-03/a", 1, "10,1,,leave,2024-05-03 01:00:00")],
                                  src.GROUP_LOG_LINES_SCHEMA)
    schema = "id bigint, registration_dt timestamp_ntz"
    groups = spark.createDataFrame([(10, None)], schema)
    ij.refresh_vault_tables(lines.filter("file_name < 'dt=2024-05-02'"), spark.createDataFrame([(1, None)], schema),
                            groups, scratch, "2024-05-02 00:00:00")
    dj.load_deliveries(lines, spark.createDataFrame([(1, None), (2, None)], schema), groups, scratch, dt.date(2024, 5, 3))
    history = spark.read.parquet(f"{scratch}/s_auth_history").groupBy("load_date").count()
    assert sorted(map(tuple, history.collect())) == [(dt.date(2024, 5, 2), 1), (dt.date(2024, 5, 3), 2)]
    assert spark.read.parquet(f"{scratch}/l_user_group_activity").count() == 2


def made_up_history(spark):
    """Events, users and groups made up for the test, with NULLs and rows that come twice."""
    at = dt.datetime(2024, 5, 1, 1)
    events = [(10, 1, None, "add", at), (10, 1, None, "add", at), (10, 1, 2, None, None), (10, 2, 1, "add", at),
              (None, 1, None, "add", at), (10, None, None, "add", at), (20, 2, None, "leave", at)]
    schema = "id bigint, registration_dt timestamp_ntz"
    users = [(1, None), (2, dt.datetime(2025, 1, 1)), (2, dt.datetime(2024, 1, 1)), (None, None)]
    return (spark.createDataFrame(events, src.GROUP_LOG_SCHEMA), spark.createDataFrame(users, schema),
            spark.createDataFrame([(10, None), (None, None)], schema))


def test_a_history_keeps_repeats_and_holds_back_events_without_an_id(spark, scratch):
    for _ in range(2):
        dj.load_history(*made_up_history(spark), scratch, dt.date(2024, 5, 2))
        link, history = (spark.read.parquet(f"{scratch}/{t}") for t in ("l_user_group_activity", "s_auth_history"))
        assert link.count() == 2 and link.join(history, "hk_l_user_group_activity").count() == history.count() == 4
        assert {r.load_date for r in link.collect()} == {dt.date(2024, 5, 2)}
        held = spark.read.parquet(f"{scratch}/group_log_held").collect()
        assert sorted((r.group_id or 0, r.user_id or 0) for r in held) == [(0, 1), (10, 0), (20, 2)]


def test_rows_of_one_load_are_written_without_a_shuffle_or_a_second_copy(spark, scratch, monkeypatch):
    plans, write = {}, DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *rest: (
        plans.update({path: self._df._jdf.queryExecution().executedPlan().toString()}), write(self, path, *rest)))
    dj.load_history(*made_up_history(spark), scratch, dt.date(2024, 5, 2))
    assert "Exchange" not in plans[f"{scratch}/s_auth_history"]
    assert [path for path, plan in plans.items() if "hk_l_user_group_activity" in plan] == [
        f"{scratch}/l_user_group_activity", f"{scratch}/s_auth_history"]
