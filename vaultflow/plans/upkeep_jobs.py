"""Upkeep of a stored vault: wider hash keys, erasure of users, withdrawal of faulty deliveries,
and the difference between two loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultflow.functions.keys import hash_key, hash_key_sql, wide_key, wide_key_sql
from vaultflow.operators import vault
from vaultflow.plans.ingest_jobs import (_PARSED_CTE, REDELIVERED_DAY, STAGING_PARTITION, overwrite_staging_day, parse_once,
                                         refresh_vault_tables)
from vaultflow.plans.vault_jobs import _VAULT_CTES, DEFAULT_LOAD_DT, HELD_AT, HELD_TABLE, LOAD_DATE, known_ids
from vaultflow.session import WorkTables, spread_by, work_dir
from vaultflow.sources import delivery, sinks
from vaultflow.sources import tables as src
from vaultflow.sources.tables import GROUP_LOG_COLUMNS

OLD_KEY = "old_key"
HISTORY_COLUMNS = ("hk_l_user_group_activity", "user_id_from", "event", "event_dt")
WITHDRAWN_DATE = "2024-06-15"


def _keys_of(table: DataFrame, parents: dict[str, str]) -> DataFrame:
    """The distinct keys by which ``table`` refers to ``parents`` (table -> key), read in one scan."""
    return table.select(F.explode(F.array(*[
        F.struct(F.lit(parent).alias("parent"), F.col(key).alias("key")) for parent, key in parents.items()])).alias("k")) \
        .select("k.*").distinct()


def _reject_broken_keys(tables: dict[str, DataFrame], keys: dict[str, str]) -> None:
    """Raise ValueError if a new key is repeated or refers to no row of its parent table."""
    for name, key in keys.items():
        rows = tables[name].select(key, F.lit(1).alias("own"))
        if name == "l_user_group_activity":
            # the satellite is about as large, so its keys are counted along with those of their links
            rows = rows.unionByName(tables["s_auth_history"].select(key, F.lit(0).alias("own")))
        broken = rows.groupBy(key).agg(F.sum("own").alias("rows")).filter("rows <> 1")
        if not broken.isEmpty():
            raise ValueError(f"{name} holds a {key} twice" if broken.first().rows else
                             f"s_auth_history holds a {key} that {name} lacks")
    hubs = {name: keys[name] for name in ("h_users", "h_groups")}
    known = reduce(DataFrame.unionByName, [
        tables[name].select(F.lit(name).alias("parent"), F.col(key).alias("key")) for name, key in hubs.items()])
    for child, parents in (("l_user_group_activity", hubs), ("l_user_message", {"h_users": keys["h_users"]})):
        lost = vault.new_keys_only(_keys_of(tables[child], parents), known, ["parent", "key"])
        if not lost.isEmpty():
            parent = lost.first().parent
            raise ValueError(f"{child} holds a {keys[parent]} that {parent} lacks")


def widen_vault_keys(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                     load_dt=DEFAULT_LOAD_DT) -> DataFrame:
    """Store the vault with 128-bit keys and return ``(table_name, old_key, new_key)``.

    60-bit keys start to collide at about a billion rows.  Keys are recomputed from the
    business ids, so no table is joined to translate them.  Hubs and links keep the key they
    had before in ``old_key``, with which other stored tables can be translated.
    """
    warehouse = warehouse or work_dir(spark, "warehouse")
    users, groups = known_ids(spark, tables_dir)
    log = src.group_log(spark, tables_dir)
    user, group, message = wide_key("user_id"), wide_key("group_id"), wide_key("message_id")
    hub_users = vault.load_hub_users(src.chat_users(spark, tables_dir), load_dt)
    hub_groups = vault.load_hub_groups(src.chat_groups(spark, tables_dir), load_dt)
    pairs = vault.resolve_hub_keys(vault.distinct_pairs(log), users, groups)
    events = vault.resolve_known(log, users, groups)
    messages = (src.dialogs(spark, tables_dir).select("message_id", F.col("message_from").alias("user_id")).distinct()
                .join(users, "user_id", "left_semi"))
    wide = {
        "h_users": hub_users.withColumns({OLD_KEY: F.col("hk_user_id"), "hk_user_id": user}),
        "h_groups": hub_groups.withColumns({OLD_KEY: F.col("hk_group_id"), "hk_group_id": group}),
        "l_user_group_activity": vault.stamp_load(pairs.select(
            wide_key(user, group).alias("hk_l_user_group_activity"), user.alias("hk_user_id"),
            group.alias("hk_group_id"), vault.link_key().alias(OLD_KEY)), load_dt),
        "s_auth_history": vault.stamp_load(events.select(
            wide_key(user, group).alias("hk_l_user_group_activity"), "user_id_from", "event",
            F.col("datetime").alias("event_dt")), load_dt),
        "l_user_message": vault.stamp_load(messages.select(
            wide_key(user, message).alias("hk_l_user_message"), user.alias("hk_user_id"),
            message.alias("hk_message_id"), hash_key(hash_key("user_id"), hash_key("message_id")).alias(OLD_KEY)), load_dt),
    }
    stored = {name: sinks.full_refresh(table, f"{warehouse}/{name}") for name, table in wide.items()}
    keys = {"h_users": "hk_user_id", "h_groups": "hk_group_id",
            "l_user_group_activity": "hk_l_user_group_activity", "l_user_message": "hk_l_user_message"}
    _reject_broken_keys(stored, keys)
    return reduce(DataFrame.unionByName, [
        stored[name].select(F.lit(name).alias("table_name"), OLD_KEY, F.col(key).alias("new_key"))
        for name, key in keys.items()])


def _stored_by(table: DataFrame) -> list[str]:
    """The storage partitions of a vault table: daily loads keep link and satellite by load date."""
    return [c for c in table.columns if c == LOAD_DATE]


def _stage_kept(spark: SparkSession, path: str, kept: DataFrame) -> str:
    """Stage what is kept of a vault table; rows of a single load date are written where they are."""
    days = sinks.partition_values(spark, path, LOAD_DATE)
    if len(days) == 1:
        return sinks.stage_table(kept.drop(LOAD_DATE), path, partition=f"{LOAD_DATE}={days[0]}")
    return sinks.stage_table(kept, path, _stored_by(kept))


def _stage_held(spark: SparkSession, path: str, kept: DataFrame) -> str:
    """Stage what is kept of the held-back events, with the days that become empty."""
    staged = sinks.stage_table(kept, path, [HELD_AT])
    empty = set(sinks.partition_values(spark, path, HELD_AT)) - set(sinks.partition_values(spark, staged, HELD_AT))
    for day in empty:
        sinks.create_table(spark, f"{staged}/{HELD_AT}={day}", kept.drop(HELD_AT).schema)
    return staged


def _stage_held_without(spark: SparkSession, path: str, gone: DataFrame) -> str:
    """Stage the held-back events without the users of ``gone``."""
    held = spark.read.parquet(path)
    erased = gone.select(F.col("user_id").alias("user_id_from"), F.lit(True).alias("_erased"))
    kept = held.join(gone, "user_id", "left_anti").join(erased, "user_id_from", "left").withColumn(
        "user_id_from", F.when(F.col("_erased").isNull(), F.col("user_id_from"))).select(held.columns)
    return _stage_held(spark, path, kept)


def erase_users(spark: SparkSession, warehouse: str, requests: DataFrame) -> DataFrame:
    """Remove the users in ``requests`` (``user_id``) from a stored vault and report per table.

    Their hub and link rows go, and so do satellite rows of those links.  Where such a user
    only invited somebody, the row stays without its inviter.  Events that daily loads hold back
    are treated like the satellite.  All new tables are complete
    before any is replaced, the satellite first, so a run that was stopped can be repeated.
    The replaced versions lie in ``_replaced/`` and still hold the users: the owner of the
    warehouse must delete them to complete an erasure.
    """
    # stored, so that their size is known and the tables need no shuffle to be compared with few of them
    work = WorkTables(spark, "erase-users")
    gone = work.save(requests.select("user_id").filter(F.col("user_id").isNotNull()).distinct())
    gone_keys = gone.select(hash_key("user_id").alias("hk_user_id"))
    names = ("s_auth_history", "l_user_group_activity", "l_user_message", "h_users")
    old = {name: sinks.open_table(spark, f"{warehouse}/{name}") for name in names}
    kept = {name: old[name].join(gone_keys, "hk_user_id", "left_anti").select(old[name].columns) for name in names[1:]}
    gone_links = work.save(old["l_user_group_activity"].join(gone_keys, "hk_user_id", "left_semi")
                           .select("hk_l_user_group_activity"))
    history = vault.new_keys_only(old["s_auth_history"], gone_links, "hk_l_user_group_activity")
    # rows without an inviter need no lookup, and would all share one key in it
    invited = history.filter("user_id_from IS NOT NULL").join(
        gone.select(F.col("user_id").alias("user_id_from"), F.lit(True).alias("_erased")), "user_id_from", "left")
    kept["s_auth_history"] = invited.withColumn(
        "user_id_from", F.when(F.col("_erased").isNull(), F.col("user_id_from"))).select(history.columns).unionByName(
        history.filter("user_id_from IS NULL")).select(old["s_auth_history"].columns)

    changed = invited.filter("_erased").count()
    staged = {name: _stage_kept(spark, f"{warehouse}/{name}", kept[name]) for name in names}
    held_path = f"{warehouse}/{HELD_TABLE}"
    held = _stage_held_without(spark, held_path, gone) if sinks.table_exists(spark, held_path) else None
    report = []
    for name in names:
        before, after = old[name].count(), spark.read.schema(old[name].schema).parquet(staged[name]).count()
        report.append((name, before, before - after, changed if name == "s_auth_history" else 0))
    sinks.swap_in_all(spark, ({held_path: held} if held else {}) | {f"{warehouse}/{name}": staged[name] for name in names})
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_removed bigint, rows_changed bigint")


# ---------------------------------------------------------------- faulty deliveries

def _with_copies(table: DataFrame, copies: DataFrame, columns: tuple[str, ...], within: tuple[str, ...] = ()) -> DataFrame:
    """``table`` with at most ``copies.keep`` rows of each row that ``copies`` names; other rows stay.

    Of equal rows the earliest loads stay.  Rows are equal if ``columns`` are, NULL included.
    """
    copies = copies.select(*(F.col(c).alias(f"_{c}") for c in columns), "keep")
    named = table.join(copies, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns], "left")
    age = [c for c in ("load_dt", "ready") if c in table.columns]
    order = Window.partitionBy(*columns, *within).orderBy(*(age or [F.lit(0)]))
    surplus = named.filter("keep IS NOT NULL").withColumn("_no", F.row_number().over(order)).filter("_no <= keep")
    return named.filter("keep IS NULL").select(table.columns).unionByName(surplus.select(table.columns))


def withdraw_deliveries(lines: DataFrame, warehouse: str, date: str) -> DataFrame:
    """Take the files delivered on ``date`` out of a stored vault; reports rows per table.

    ``lines`` holds all delivered lines, the faulty ones included.  They tell how often the
    remaining files have each withdrawn event, and so many copies stay.  A link row goes once
    no event of its pair is left.  All other rows are written as they were.  Withdrawing a
    date again removes nothing.
    """
    spark = lines.sparkSession
    work = WorkTables(spark, "withdraw-deliveries")
    withdrawn = F.coalesce(delivery.delivery_date("file_name") == F.lit(date).cast("date"), F.lit(False))
    accepted = parse_once(lines, work).filter("reason IS NULL").withColumn("faulty", withdrawn)
    copies = work.save(accepted.groupBy(*GROUP_LOG_COLUMNS).agg(
        F.count_if(~F.col("faulty")).alias("keep"), F.max("faulty").alias("faulty")).filter("faulty").drop("faulty"))
    keys = vault.link_key(hash_key("user_id"), hash_key("group_id"))
    events = work.save(copies.select(keys.alias("hk_l_user_group_activity"), "user_id_from", "event",
                                     F.col("datetime").alias("event_dt"), "keep"))
    names = ("group_log", "group_log_rej", "l_user_group_activity", "s_auth_history")
    paths = {name: f"{warehouse}/{name}" for name in (*names, HELD_TABLE)}
    old = {name: sinks.open_table(spark, paths[name]) for name in names}
    history = work.save(_with_copies(old["s_auth_history"], events, HISTORY_COLUMNS))
    unlinked = vault.new_keys_only(events.select("hk_l_user_group_activity").distinct(), history, "hk_l_user_group_activity")
    kept = {
        "group_log": _with_copies(old["group_log"], copies, GROUP_LOG_COLUMNS),
        "group_log_rej": old["group_log_rej"].filter(~withdrawn),
        "l_user_group_activity": vault.new_keys_only(old["l_user_group_activity"], unlinked, "hk_l_user_group_activity")
        .select(old["l_user_group_activity"].columns),
        "s_auth_history": history,
    }
    layout = {"group_log": [STAGING_PARTITION], "group_log_rej": []}
    staged = {paths[name]: sinks.stage_table(table, paths[name], layout.get(name, _stored_by(table)))
              for name, table in kept.items()}
    report = [(name, old[name].count(), spark.read.schema(old[name].schema).parquet(staged[paths[name]]).count()) for name in names]
    if sinks.table_exists(spark, paths[HELD_TABLE]):
        held = _with_copies(spark.read.parquet(paths[HELD_TABLE]), copies, GROUP_LOG_COLUMNS, (HELD_AT,))
        staged[paths[HELD_TABLE]] = _stage_held(spark, paths[HELD_TABLE], held)
    sinks.swap_in_all(spark, staged)
    return spark.createDataFrame([(name, before, before - after, after) for name, before, after in report],
                                 "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


def withdraw_delivery(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                      date: str = WITHDRAWN_DATE) -> DataFrame:
    """Load all delivered files, then take those of ``date`` out again; reports rows per table."""
    warehouse = warehouse or work_dir(spark, "warehouse")
    lines = src.group_log_lines(spark, tables_dir)
    refresh_vault_tables(lines, src.chat_users(spark, tables_dir), src.chat_groups(spark, tables_dir), warehouse)
    return withdraw_deliveries(lines, warehouse, date)


# ---------------------------------------------------------------- what a load changed

def changed_counts(before: DataFrame, after: DataFrame, columns: tuple[str, ...], rows: int) -> DataFrame:
    """Distinct rows that two tables hold in different numbers, with both counts.

    Both are counted in one aggregate, which treats NULL as a value.  ``rows`` is about how many
    rows they have together, and sets the number of tasks.
    """
    sides = before.select(*columns, F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select(*columns, F.lit(0).alias("_b"), F.lit(1).alias("_a")))
    return (spread_by(sides, rows, *columns).groupBy(*columns).agg(F.sum("_b").alias("count_before"), F.sum("_a").alias("count_after"))
            .filter("count_before <> count_after"))


def vault_changes_between_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership-history rows that come, go or change in number when a redelivered day is loaded."""
    users, groups = known_ids(spark, tables_dir)
    logs = src.group_log(spark, tables_dir), overwrite_staging_day(spark, tables_dir)
    loads = [vault.load_satellite_auth_history(log, users, groups) for log in logs]
    return changed_counts(*loads, HISTORY_COLUMNS, rows=sum(log.count() for log in logs))


# ---------------------------------------------------------------- user profiles

PROFILE = ("chat_name", "country", "age")


def load_profile_changes(delivered: DataFrame, path: str, load_dt: str) -> None:
    """Add a row to the profile history at ``path`` for each delivered user whose profile is new.

    ``delivered`` has ``id``, ``chat_name``, ``country`` and ``age``.  Users who are missing from it get no
    row.  Each load has a partition of its own, so earlier rows are never touched, and
    repeating the latest load gives the same table.
    """
    spark = delivered.sparkSession
    date = load_dt[:10]
    rows = vault.stamp_load(delivered.filter("id IS NOT NULL").select(hash_key("id").alias("hk_user_id"), *PROFILE).distinct(),
                            load_dt)
    if sinks.table_exists(spark, path):
        latest = (spark.read.parquet(path).filter(F.col(LOAD_DATE) < F.lit(date).cast("date"))
                  .groupBy("hk_user_id").agg(F.max_by(F.struct(*PROFILE), "load_dt").alias("known")))
        same = F.col("known").isNotNull() & F.struct(*PROFILE).eqNullSafe(F.col("known"))
        rows = rows.join(latest, "hk_user_id", "left").filter(~same)
    rows = WorkTables(spark, "profile-changes").save(rows.select("hk_user_id", *PROFILE, "load_dt", "load_src"))
    rows.write.mode("overwrite").parquet(f"{path}/{LOAD_DATE}={date}")


# ---------------------------------------------------------------- the same results in SQL

_h, _w = hash_key_sql, wide_key_sql

WIDEN_VAULT_KEYS_SQL = f"""
WITH {_VAULT_CTES}
SELECT 'h_users' AS table_name, {_h('user_id')} AS old_key, {_w('user_id')} AS new_key FROM hu
UNION ALL SELECT 'h_groups', {_h('group_id')}, {_w('group_id')} FROM hg
UNION ALL SELECT 'l_user_group_activity', {_h(_h('user_id'), _h('group_id'))}, {_w(_w('user_id'), _w('group_id'))}
          FROM (SELECT DISTINCT user_id, group_id FROM resolved)
UNION ALL SELECT 'l_user_message', {_h(_h('message_from'), _h('message_id'))}, {_w(_w('message_from'), _w('message_id'))}
          FROM (SELECT DISTINCT message_from, message_id FROM dialogs WHERE message_from IN (SELECT user_id FROM hu))
"""

WITHDRAW_DELIVERY_SQL = f"""
WITH {_PARSED_CTE},
dated AS (SELECT *, delivery_date IS DISTINCT FROM DATE '{WITHDRAWN_DATE}' AS stays,
                 u_val IN (SELECT id FROM chat_users) AND g_val IN (SELECT id FROM chat_groups) AS known FROM parsed),
counts AS (
SELECT 'group_log' AS table_name, count(*) AS b, count(*) FILTER (WHERE stays) AS a FROM dated WHERE reason IS NULL
UNION ALL SELECT 'group_log_rej', count(*), count(*) FILTER (WHERE stays) FROM dated WHERE reason IS NOT NULL
UNION ALL SELECT 'l_user_group_activity', count(DISTINCT (u_val, g_val)), count(DISTINCT (u_val, g_val)) FILTER (WHERE stays)
          FROM dated WHERE reason IS NULL AND known
UNION ALL SELECT 's_auth_history', count(*), count(*) FILTER (WHERE stays) FROM dated WHERE reason IS NULL AND known)
SELECT table_name, b AS rows_before, b - a AS rows_removed, a AS rows_after FROM counts
"""

VAULT_CHANGES_BETWEEN_LOADS_SQL = f"""
WITH {_PARSED_CTE},
later AS (SELECT group_id, user_id, user_id_from, event, datetime FROM group_log
          WHERE CAST(datetime AS DATE) IS DISTINCT FROM DATE '{REDELIVERED_DAY}'
          UNION ALL SELECT group_id, user_id, user_id_from, event, datetime FROM accepted
                    WHERE CAST(datetime AS DATE) = DATE '{REDELIVERED_DAY}'),
both_loads AS (SELECT *, 1 AS b, 0 AS a FROM group_log UNION ALL SELECT *, 0, 1 FROM later)
SELECT {_h(_h('user_id'), _h('group_id'))} AS hk_l_user_group_activity, user_id_from, event, datetime AS event_dt,
       CAST(sum(b) AS BIGINT) AS count_before, CAST(sum(a) AS BIGINT) AS count_after
FROM both_loads WHERE user_id IN (SELECT id FROM chat_users) AND group_id IN (SELECT id FROM chat_groups)
GROUP BY ALL HAVING sum(b) <> sum(a)
"""
