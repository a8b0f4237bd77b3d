"""Golden test on a small hand-built vault: load counts, orphans and the report order."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaultflow.functions.keys import hash_key
from vaultflow.plans import quality_jobs, vault_jobs

LOG = """101,1,,create,2024-01-01 10:00:00
101,2,1,add,2024-01-02 10:00:00
101,2,,leave,2024-01-03 10:00:00
101,2,1,add,2024-01-04 10:00:00
101,4,,add,2024-01-04 11:00:00
101,5,,add,2024-01-05 10:00:00
101,5,,leave,2024-01-06 10:00:00
102,1,,create,2024-01-01 11:00:00
102,2,,add,2024-01-02 11:00:00
102,3,,leave,2024-01-03 11:00:00
103,4,,add,2024-01-02 12:00:00
104,1,,create,2024-01-01 12:00:00
105,3,,add,2024-01-02 13:00:00
105,3,,add,2024-01-02 13:00:00
105,6,98,add,2024-01-03 13:00:00
110,1,,add,2024-01-02 14:00:00
111,1,,add,2024-01-02 15:00:00
112,2,,add,2024-01-02 16:00:00
101,99,,add,2024-01-02 17:00:00
999,1,,add,2024-01-02 18:00:00"""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("fixture_a"))
    users = [(i, f"user{i}", dt.datetime(2020, 1, 1), None, None) for i in range(1, 8)]
    spark.createDataFrame(users, "id bigint, chat_name string, registration_dt timestamp_ntz, "
                                 "country string, age int").write.parquet(f"{root}/chat_users.parquet")
    groups = [(100 + i, 1, f"g{i}", dt.datetime(2020, 1, i), False) for i in range(1, 11)]
    groups += [(111, 1, "tie", dt.datetime(2020, 1, 10), False), (112, 1, "no date", None, None)]
    spark.createDataFrame(groups, "id bigint, admin_id bigint, group_name string, "
                                  "registration_dt timestamp_ntz, is_private boolean") \
        .write.parquet(f"{root}/chat_groups.parquet")
    log = []
    for line in LOG.splitlines():
        g, u, f, e, t = line.split(",")
        log.append((int(g), int(u), int(f) if f else None, e, dt.datetime.fromisoformat(t)))
    spark.createDataFrame(log, "group_id bigint, user_id bigint, user_id_from bigint, event string, "
                               "datetime timestamp_ntz").write.parquet(f"{root}/group_log.parquet")
    msgs = [(1, 1), (2, 1), (3, 2), (4, 3), (5, 7), (6, 99), (6, 99)]
    spark.createDataFrame([(m, dt.datetime(2024, 2, 1), u, None, "hi", None) for m, u in msgs],
                          "message_id bigint, message_ts timestamp_ntz, message_from bigint, "
                          "message_to bigint, message string, message_group bigint") \
        .write.parquet(f"{root}/dialogs.parquet")
    return root


def test_vault_counts(spark, folder):
    v = vault_jobs.build_vault(spark, folder)
    assert (v.link.count(), v.satellite.count(), v.user_message.count()) == (14, 18, 5)


def test_orphans(spark, folder):
    got = {(r.column_name, r.value, r.row_count)
           for r in quality_jobs.audit_group_log_foreign_keys(spark, folder).collect()}
    assert got == {("group_id", 999, 1), ("user_id", 99, 1), ("user_id_from", 98, 1)}


def test_report_rows_and_order(spark, folder):
    keys = spark.range(100, 113).select(F.col("id").alias("g"), hash_key("id").alias("k")).collect()
    by_key = {r.k: r.g for r in keys}
    rows = [(by_key[r.hk_group_id], r.cnt_added_users, r.cnt_users_in_group_with_messages,
             r.group_conversion) for r in vault_jobs.group_conversion_report(spark, folder).collect()]
    assert rows == [(102, 1, 3, 3.0), (110, 1, 1, 1.0), (101, 3, 2, 2 / 3), (105, 2, 1, 0.5)]
