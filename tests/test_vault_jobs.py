import pytest
from pyspark.sql import functions as F

from vaultflow.functions.keys import hash_key
from vaultflow.operators import conversion
from vaultflow.plans import vault_jobs as vj
from vaultflow.sources import tables as src
from tests.sql_compare import assert_same, duck

CASES = [
    (vj.load_hub_users, vj.LOAD_HUB_USERS_SQL, False),
    (vj.load_hub_groups, vj.LOAD_HUB_GROUPS_SQL, False),
    (vj.load_hub_users_incremental, vj.LOAD_HUB_USERS_INCREMENTAL_SQL, False),
    (vj.load_link_user_group_activity, vj.LOAD_LINK_USER_GROUP_ACTIVITY_SQL, False),
    (vj.load_link_user_group_activity_incremental, vj.LOAD_LINK_USER_GROUP_ACTIVITY_INCREMENTAL_SQL, False),
    (vj.load_satellite_auth_history, vj.LOAD_SATELLITE_AUTH_HISTORY_SQL, False),
    (vj.load_link_user_message, vj.LOAD_LINK_USER_MESSAGE_SQL, False),
    (vj.satellite_end_dating, vj.SATELLITE_END_DATING_SQL, False),
    (vj.oldest_groups, vj.OLDEST_GROUPS_SQL, True),
    (vj.group_conversion_report, vj.GROUP_CONVERSION_REPORT_SQL, True),
    (vj.group_conversion_all_groups, vj.GROUP_CONVERSION_ALL_GROUPS_SQL, False),
    (vj.group_conversion_by_registration_month, vj.GROUP_CONVERSION_BY_REGISTRATION_MONTH_SQL, False),
    (vj.export_group_conversion_csv, vj.EXPORT_GROUP_CONVERSION_CSV_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, scale, job, sql, ordered):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), duck(folder), sql, ordered=ordered)


def test_report_from_vault_tables_matches_sql(spark, data_root):
    v = vj.build_vault(spark, f"{data_root}/odd")
    report = conversion.group_conversion_report(v.h_groups, v.link, v.satellite, v.user_message)
    assert_same(report, duck(f"{data_root}/odd"), vj.GROUP_CONVERSION_REPORT_SQL, ordered=True)


def test_hash_key_known_values(spark):
    row = spark.range(1).select(
        hash_key(F.lit(1)).alias("a"), hash_key(F.lit(10)).alias("b"),
        hash_key(F.lit(1), F.lit(23)).alias("c"), hash_key(F.lit(12), F.lit(3)).alias("d"),
        hash_key(F.lit(None).cast("bigint")).alias("e")).first()
    assert (row.a, row.b, row.c, row.d) == (886263699231969848, 954081726591288357,
                                            790358690760488817, 1010485987985783651)
    assert row.e is not None and row.e >= 0


def test_incremental_link_rerun_appends_nothing(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    first = vj.load_link_user_group_activity_incremental(spark, folder, warehouse=scratch)
    assert first.count() > 0
    table = spark.read.parquet(f"{scratch}/l_user_group_activity")
    full = vj.load_link_user_group_activity(spark, folder, warehouse=f"{scratch}/full")
    assert table.select("hk_l_user_group_activity").distinct().count() == table.count() == full.count()
    from vaultflow.operators import vault
    h_u = vault.load_hub_users(src.chat_users(spark, folder))
    h_g = vault.load_hub_groups(src.chat_groups(spark, folder))
    again = vault.load_link_user_group_activity(src.group_log(spark, folder), h_u, h_g, existing=table)
    assert again.count() == 0


def test_hash_key_agrees_with_duckdb_form(spark):
    import random

    import duckdb

    from vaultflow.functions.keys import hash_key_sql
    rng = random.Random(5)
    values = [rng.randint(-2**63, 2**63 - 1) for _ in range(300)] + [0, -1, 2**63 - 1, -2**63, None]
    pairs = [(a, b) for a, b in zip(values, reversed(values))]
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    got = [(r.a, r.b, r.k1, r.k2) for r in df.select(
        "a", "b", hash_key("a").alias("k1"), hash_key("a", "b").alias("k2")).collect()]
    con = duckdb.connect()
    con.execute("CREATE TABLE t (a BIGINT, b BIGINT)")
    con.executemany("INSERT INTO t VALUES (?, ?)", pairs)
    want = con.sql(f"SELECT a, b, {hash_key_sql('a')}, {hash_key_sql('a', 'b')} FROM t").fetchall()
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert all(0 <= k < 2**60 for _, _, k1, k2 in got for k in (k1, k2))


def test_intervals_of_rows_with_equal_or_missing_times(spark, scratch):
    # made-up events of a known and an unknown user
    rows = [(10, 1, None, "add", 1), (10, 1, None, "add", 1), (10, 1, 2, None, 1), (10, 1, None, "leave", 3), (10, 1, None, "x", None),
            (10, None, None, "add", 2), (None, 1, None, "add", 2), (10, 9, None, "add", 2)]
    spark.createDataFrame(rows, "group_id bigint, user_id bigint, user_id_from bigint, event string, day int").selectExpr(
        "group_id", "user_id", "user_id_from", "event", "make_timestamp_ntz(2024, 5, day, 0, 0, 0) AS datetime").write.parquet(
        f"{scratch}/group_log.parquet")
    for name, ids in (("chat_users", [1, 1, None]), ("chat_groups", [10, None])):
        spark.createDataFrame([(i,) for i in ids], "id bigint").write.parquet(f"{scratch}/{name}.parquet")
    spark.createDataFrame([], src.DIALOGS_SCHEMA).write.parquet(f"{scratch}/dialogs.parquet")
    got = [(r.user_id_from, r.event, r.valid_from.day, r.valid_to and r.valid_to.day)
           for r in vj.satellite_end_dating(spark, scratch).collect()]
    assert sorted(got, key=str) == [(2, None, 1, 3), (None, "add", 1, 3), (None, "leave", 3, None)]
