"""Wide keys against SQL; erasure on a small vault, run twice."""
import pytest
from pyspark.sql import functions as F

from tests.sql_compare import assert_same, duck
from vaultflow.operators import vault
from vaultflow.plans import daily_jobs as dj
from vaultflow.plans import upkeep_jobs as uj
from vaultflow.plans import vault_jobs as vj
from vaultflow.sources import delivery
from vaultflow.sources import tables as src


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_wide_keys_match_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same(uj.widen_vault_keys(spark, folder), duck(folder), uj.WIDEN_VAULT_KEYS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["withdraw_delivery", "vault_changes_between_loads"])
def test_changed_loads_match_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    assert_same(getattr(uj, name)(spark, folder), duck(folder), getattr(uj, name.upper() + "_SQL"))


def test_a_withdrawn_delivery_leaves_what_the_other_files_give(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    lines, users, groups = (read(spark, folder) for read in (src.group_log_lines, src.chat_users, src.chat_groups))
    date = lines.select(F.max(delivery.delivery_date("file_name"))).first()[0]
    rest = lines.filter(F.coalesce(delivery.delivery_date("file_name") != F.lit(date), F.lit(True)))
    uj.refresh_vault_tables(lines, users, groups, f"{scratch}/all")
    uj.refresh_vault_tables(rest, users, groups, f"{scratch}/rest")
    assert sum(r.rows_removed for r in uj.withdraw_deliveries(lines, f"{scratch}/all", str(date)).collect()) > 0
    for table in ("group_log", "group_log_rej", "l_user_group_activity", "s_auth_history", "group_log_held"):
        got, want = (spark.read.parquet(f"{scratch}/{at}/{table}") for at in ("all", "rest"))
        assert sorted(got.select(want.columns).collect(), key=str) == sorted(want.collect(), key=str)
    assert {r.rows_removed for r in uj.withdraw_deliveries(lines, f"{scratch}/all", str(date)).collect()} == {0}


def test_wide_keys_keep_every_satellite_row(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    uj.widen_vault_keys(spark, folder, f"{scratch}/wide")
    narrow = vj.load_satellite_auth_history(spark, folder, f"{scratch}/narrow")
    wide = spark.read.parquet(f"{scratch}/wide/s_auth_history")
    assert wide.count() == narrow.count() and dict(wide.dtypes)["hk_l_user_group_activity"] == "string"


KEYS = {"h_users": "hk_user_id", "h_groups": "hk_group_id", "l_user_group_activity": "hk_l_user_group_activity",
        "l_user_message": "hk_l_user_message"}


def small_vault(spark, folder, **more):
    """A vault with made-up keys; ``more`` has rows to add to its tables."""
    rows = {"h_users": ["u1", "u2"], "h_groups": ["g1"], "l_user_group_activity": ["l1 u1 g1", "l2 u2 g1"],
            "l_user_message": ["m1 u1"], "s_auth_history": ["l1", "l1", "l2"]}
    columns = {"h_users": ["hk_user_id"], "h_groups": ["hk_group_id"], "s_auth_history": ["hk_l_user_group_activity"],
               "l_user_group_activity": ["hk_l_user_group_activity", "hk_user_id", "hk_group_id"],
               "l_user_message": ["hk_l_user_message", "hk_user_id"]}
    for name in rows:
        spark.createDataFrame([r.split() for r in rows[name] + more.get(name, [])], columns[name]).write.parquet(f"{folder}/{name}")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in rows}


@pytest.mark.parametrize("table,row,message", [
    ("h_users", "u1", "h_users holds a hk_user_id twice"),
    ("l_user_group_activity", "l1 u1 g1", "l_user_group_activity holds a hk_l_user_group_activity twice"),
    ("l_user_message", "m1 u1", "l_user_message holds a hk_l_user_message twice"),
    ("s_auth_history", "l9", "s_auth_history holds a hk_l_user_group_activity that l_user_group_activity lacks"),
    ("l_user_group_activity", "l3 u9 g1", "l_user_group_activity holds a hk_user_id that h_users lacks"),
    ("l_user_group_activity", "l3 u1 u1", "l_user_group_activity holds a hk_group_id that h_groups lacks"),
    ("l_user_message", "m2 u9", "l_user_message holds a hk_user_id that h_users lacks")])
def test_broken_keys_are_rejected(spark, scratch, table, row, message):
    with pytest.raises(ValueError, match=message):
        uj._reject_broken_keys(small_vault(spark, scratch, **{table: [row]}), KEYS)


def test_key_checks_read_the_link_twice_and_the_satellite_once(spark, scratch, monkeypatch):
    tables, read = small_vault(spark, scratch), []
    frame = type(tables["h_users"])
    is_empty = frame.isEmpty
    monkeypatch.setattr(frame, "isEmpty", lambda self: (
        read.extend({path.split("/")[-2] for path in self.inputFiles()}), is_empty(self))[1])
    uj._reject_broken_keys(tables, KEYS)
    assert (read.count("l_user_group_activity"), read.count("s_auth_history")) == (2, 1)


def test_erased_users_leave_no_trace_and_a_rerun_changes_nothing(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    vj.load_hub_users(spark, folder, scratch)
    history = vj.load_satellite_auth_history(spark, folder, scratch)
    vj.load_link_user_message(spark, folder, scratch)
    inviters = [r[0] for r in history.filter("user_id_from IS NOT NULL").select("user_id_from").distinct()
                .orderBy("user_id_from").limit(5).collect()]
    requests = spark.createDataFrame([(i,) for i in inviters + inviters[:1] + [None]], "user_id bigint")
    before = history.count()
    first = {r.table_name: r for r in uj.erase_users(spark, scratch, requests).collect()}
    assert first["s_auth_history"].rows_before == before and first["s_auth_history"].rows_changed > 0
    keys = [r[0] for r in requests.select(uj.hash_key("user_id")).collect()]
    for table in ("h_users", "l_user_group_activity", "l_user_message"):
        assert spark.read.parquet(f"{scratch}/{table}").filter(F.col("hk_user_id").isin(keys)).isEmpty()
    left = spark.read.parquet(f"{scratch}/s_auth_history")
    assert left.filter(F.col("user_id_from").isin(inviters)).isEmpty()
    assert left.count() == before - first["s_auth_history"].rows_removed
    again = uj.erase_users(spark, scratch, requests).collect()
    assert all(r.rows_removed == r.rows_changed == 0 for r in again) and len(again) == 4


def test_daily_loads_go_on_after_an_erasure(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    lines, users, groups = (read(spark, folder) for read in (src.group_log_lines, src.chat_users, src.chat_groups))
    delivered = delivery.delivery_date("file_name")
    days = sorted(r[0] for r in lines.select(delivered).distinct().collect() if r[0])[-20:]  # each costs a file
    lines, middle = lines.filter(delivered >= days[0]), len(days) // 2
    vj.load_hub_users(spark, folder, scratch)
    vj.load_link_user_message(spark, folder, scratch)
    dj.load_deliveries(lines, users, groups, scratch, last=days[middle - 1])
    history = spark.read.parquet(f"{scratch}/s_auth_history")
    gone = delivery.parse_lines(lines).filter("reason IS NULL").select("user_id").distinct().orderBy("user_id").limit(5)
    uj.erase_users(spark, scratch, gone)
    assert spark.read.parquet(f"{scratch}/s_auth_history").columns == history.columns
    held = spark.read.parquet(f"{scratch}/group_log_held")
    assert held.join(gone, (held.user_id == gone.user_id) | (held.user_id_from == gone.user_id)).isEmpty()
    left = users.join(gone, users.id == gone.user_id, "left_anti")
    dj.load_deliveries(lines, left, groups, scratch, first=days[middle])
    dj.load_deliveries(lines, left, groups, f"{scratch}/once")
    for table in ("l_user_group_activity", "s_auth_history"):
        keys = [spark.read.parquet(f"{at}/{table}").select("hk_l_user_group_activity", "load_date")
                for at in (scratch, f"{scratch}/once")]
        assert sorted(keys[0].collect()) == sorted(keys[1].collect()) != []


def test_events_are_split_by_their_ids_without_a_shuffle(spark, scratch):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.range(20_000).selectExpr("id * 2 AS user_id").write.parquet(f"{scratch}/users")
    spark.range(20_000).selectExpr("id * 3 AS group_id").write.parquet(f"{scratch}/groups")
    spark.range(50).selectExpr("nullif(id, 6) AS user_id", "nullif(id, 12) AS group_id").write.parquet(f"{scratch}/log")
    log, users, groups = (spark.read.parquet(f"{scratch}/{name}") for name in ("log", "users", "groups"))
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
        known, held = vault.split_events(log, users, groups)
        for got, want in ((known, vault.resolve_known(log, users, groups)), (held, vault.unresolved_events(log, users, groups))):
            assert sorted(got.collect(), key=str) == sorted(want.select(log.columns).collect(), key=str) != []
            assert "Exchange hashpartitioning" not in got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_an_erasure_writes_rows_of_one_load_where_they_are(spark, data_root, scratch, monkeypatch):
    folder = f"{data_root}/odd"
    vj.load_hub_users(spark, folder, scratch)
    vj.load_satellite_auth_history(spark, folder, scratch)
    vj.load_link_user_message(spark, folder, scratch)
    clustered, write = [], uj.sinks.write_new_table
    monkeypatch.setattr(uj.sinks, "write_new_table", lambda df, path, by=None, *rest: (
        clustered.append(path) if by else None, write(df, path, by, *rest)))
    uj.erase_users(spark, scratch, src.chat_users(spark, folder).selectExpr("id AS user_id").limit(3))
    assert [path for path in clustered if "group_log_held" not in path] == []
