"""Tasks that sort or aggregate hold a bounded number of rows, however well these compress."""
import re

import pytest

from vaultflow import session
from vaultflow.operators import models, vault
from vaultflow.plans import activity_jobs, daily_jobs, model_jobs, upkeep_jobs, vault_jobs
from vaultflow.sources import tables as src


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 5)


def made_up_tables(spark, folder):
    """A hundred rows of each kind, made up for the test."""
    rows = {
        src.CHAT_USERS: "id, 'n', timestamp_ntz'2024-01-01 00:00:00', 'x', 30",
        src.CHAT_GROUPS: "id, id, 'g', timestamp_ntz'2024-01-01 00:00:00', true",
        src.GROUP_LOG: "id % 9, id, null, 'add', timestamp_ntz'2024-02-01 00:00:00'",
        src.GROUP_LOG_LINES: "'dt=2024-02-02/a.csv', id, concat(id % 9, ',', id, ',,add,2024-02-01 00:00:00')",
        src.DIALOGS: "id, timestamp_ntz'2024-02-01 00:00:00', id, null, 'so so', id % 9",
    }
    for name, values in rows.items():
        plain = spark.range(100).selectExpr(*[f"cast({v} as {f.dataType.simpleString()}) as {f.name}" for v, f in
                                             zip(re.split(r", (?![^(]*\))", values), src.SCHEMAS[name])])
        plain.write.parquet(f"{folder}/{name}.parquet")
    return folder


def dealt(df, keys: str, tasks: int) -> bool:
    plan = re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())
    return f"hashpartitioning({keys}, {tasks}), REPARTITION_BY_NUM" in plan


def test_delivered_ids_are_dealt_out_by_their_number(spark, scratch, small_tasks):
    trend = daily_jobs.orphan_trend_by_delivery_date(spark, made_up_tables(spark, scratch))
    assert dealt(trend, "kind, id", 60)


def test_words_are_counted_without_a_row_for_each_word_of_each_message(spark, scratch):
    counts = activity_jobs.message_word_counts(spark, made_up_tables(spark, scratch))
    plan = re.sub(r"#\d+L?", "", counts._jdf.queryExecution().executedPlan().toString())
    assert "keys=[word]" in plan and "keys=[message_id, word]" not in plan
    assert [tuple(r) for r in counts.collect()] == [("so", 200, 100)]


def test_recommended_items_are_ranked_in_tasks_by_their_number(spark, small_tasks):
    pairs = spark.range(100).selectExpr("id % 20 AS u", "id % 7 AS g")
    found = models.recommend_items(pairs, "u", "g", 2, segments=2)
    assert dealt(found, "u", 56)


def test_rows_of_two_loads_are_dealt_out_by_their_number(spark, small_tasks):
    before, after = spark.range(100), spark.range(1, 101)
    changes = upkeep_jobs.changed_counts(before, after, ("id",), rows=200)
    assert dealt(changes, "id", 40)
    assert sorted(map(tuple, changes.collect())) == [(0, 1, 0), (100, 0, 1)]


def test_pairs_of_the_log_are_dealt_out_by_their_number(spark, small_tasks):
    log = spark.range(100).selectExpr("id AS user_id", "id % 9 AS group_id")
    assert dealt(vault.distinct_pairs(log), "user_id, group_id", 20)


def test_activity_slots_are_dealt_out_by_their_number(spark, scratch, small_tasks):
    assert dealt(activity_jobs.user_sessions(spark, made_up_tables(spark, scratch)), "user_id", 40)


def test_satellite_rows_are_dealt_out_once_for_their_intervals(spark, scratch, small_tasks):
    history = vault_jobs.satellite_end_dating(spark, made_up_tables(spark, scratch))
    assert dealt(history, "hk_l_user_group_activity, valid_from", 20)


def test_spells_are_found_once_for_fitting_and_scoring(spark, data_root):
    scores = model_jobs.predict_member_leave(spark, f"{data_root}/sf0.001")
    assert "group_log.parquet" not in scores._jdf.queryExecution().executedPlan().toString()
