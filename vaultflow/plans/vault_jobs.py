"""Vault load and report jobs over a folder of source tables.

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a DataFrame.
Jobs that the warehouse runs as loads write their table (into ``warehouse``, by default a
fresh folder under the session's shared checkpoint folder) and return it read back.
``load_dt`` is the run's parameter; the default is a fixed timestamp so reruns of a job
give identical tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultflow.functions.keys import hash_key_sql
from vaultflow.operators import conversion as conv
from vaultflow.operators import vault
from vaultflow.session import WorkTables, spread_by, work_dir
from vaultflow.sources import sinks
from vaultflow.sources import tables as src

DEFAULT_LOAD_DT = "2024-08-01 00:00:00"
INCREMENTAL_CUTOFF = "2024-01-01 00:00:00"
SECOND_LOAD_DT = "2024-08-02 00:00:00"
LOAD_DATE = "load_date"
HELD_AT = "held_at"
HELD_TABLE = "group_log_held"


@dataclass(frozen=True)
class Vault:
    """Lazy vault tables derived from the source tables of one folder."""

    h_users: DataFrame
    h_groups: DataFrame
    link: DataFrame
    satellite: DataFrame
    user_message: DataFrame


def known_ids(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Business ids of registered users and groups, shaped like the hubs' key columns.

    Resolution only needs membership of an id, which a semi join decides without
    deduplicating its build side, so the raw id columns serve (no extra aggregate).
    """
    users = src.chat_users(spark, tables_dir).select(F.col("id").alias("user_id"))
    groups = src.chat_groups(spark, tables_dir).select(F.col("id").alias("group_id"))
    return users, groups


def build_vault(spark: SparkSession, tables_dir: str, load_dt=DEFAULT_LOAD_DT,
                group_log: DataFrame | None = None) -> Vault:
    """Hubs, links and satellite as lazy DataFrames (nothing is written)."""
    events = group_log if group_log is not None else src.group_log(spark, tables_dir)
    h_users = vault.load_hub_users(src.chat_users(spark, tables_dir), load_dt)
    h_groups = vault.load_hub_groups(src.chat_groups(spark, tables_dir), load_dt)
    users, groups = known_ids(spark, tables_dir)
    return Vault(
        h_users=h_users,
        h_groups=h_groups,
        link=vault.load_link_user_group_activity(events, users, groups, load_dt),
        satellite=vault.load_satellite_auth_history(events, users, groups, load_dt),
        user_message=vault.load_link_user_message(src.dialogs(spark, tables_dir), users, load_dt),
    )


def _warehouse(spark: SparkSession, warehouse: str | None) -> str:
    return warehouse or work_dir(spark, "warehouse")


def load_partition(load_dt) -> str:
    """Storage partition of a load in link and satellite."""
    return f"{LOAD_DATE}={str(load_dt)[:10]}"


def store_full_load(link: DataFrame, satellite: DataFrame, held: DataFrame, warehouse: str, load_dt) -> None:
    """Replace link and satellite by those of a full load, and the events that wait for an id.

    All are stored under their load date, so daily loads can go on from there.
    """
    waiting = held.withColumn("ready", F.lit(load_dt).cast("date"))
    paths = [f"{warehouse}/{name}" for name in (HELD_TABLE, "l_user_group_activity", "s_auth_history")]
    partitions = [f"{HELD_AT}={str(load_dt)[:10]}", load_partition(load_dt), load_partition(load_dt)]
    sinks.swap_in_all(link.sparkSession, {
        path: sinks.stage_table(table, path, partition=partition)
        for table, path, partition in zip((waiting, link, satellite), paths, partitions)})


# ---------------------------------------------------------------- hub and link loads

def load_hub_users(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                   load_dt=DEFAULT_LOAD_DT) -> DataFrame:
    """Rebuild the user hub ``h_users`` and return it."""
    hub = vault.load_hub_users(src.chat_users(spark, tables_dir), load_dt)
    return sinks.full_refresh(hub, f"{_warehouse(spark, warehouse)}/h_users")


def load_hub_groups(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                    load_dt=DEFAULT_LOAD_DT) -> DataFrame:
    """Rebuild the group hub ``h_groups`` and return it."""
    hub = vault.load_hub_groups(src.chat_groups(spark, tables_dir), load_dt)
    return sinks.full_refresh(hub, f"{_warehouse(spark, warehouse)}/h_groups")


def load_hub_users_incremental(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                               cutoff: str = INCREMENTAL_CUTOFF, first_load_dt=DEFAULT_LOAD_DT,
                               load_dt=SECOND_LOAD_DT) -> DataFrame:
    """Append to ``h_users`` the users it lacks; a missing table first gets those registered
    before ``cutoff``.

    Returns the rows the second load appended.  Existing rows are never rewritten, and a
    repeated append with the same batch adds nothing.
    """
    users = src.chat_users(spark, tables_dir)
    path = f"{_warehouse(spark, warehouse)}/h_users"
    if not sinks.table_exists(spark, path):
        early = users.filter(F.col("registration_dt") < F.lit(cutoff).cast("timestamp_ntz"))
        sinks.full_refresh(vault.load_hub_users(early, first_load_dt), path)
    existing = spark.read.parquet(path)
    new_rows = vault.load_hub_users_incremental(users, existing, load_dt)
    staged = f"{path}_batch"
    new_rows.write.mode("overwrite").parquet(staged)   # computed in full before appending
    appended = spark.read.parquet(staged)
    sinks.append_rows(appended, path, vault.H_USERS_COLUMNS)
    return appended


def load_link_user_group_activity(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                                  load_dt=DEFAULT_LOAD_DT) -> DataFrame:
    """Rebuild ``l_user_group_activity`` (full refresh) and return it."""
    v = build_vault(spark, tables_dir, load_dt)
    return sinks.full_refresh(v.link, f"{_warehouse(spark, warehouse)}/l_user_group_activity",
                              partition=load_partition(load_dt))


def load_link_user_group_activity_incremental(spark: SparkSession, tables_dir: str,
                                              warehouse: str | None = None,
                                              cutoff: str = INCREMENTAL_CUTOFF,
                                              first_load_dt=DEFAULT_LOAD_DT,
                                              load_dt=SECOND_LOAD_DT) -> DataFrame:
    """Append to the link the pairs it lacks; a missing table first gets those of events
    before ``cutoff``.

    Returns the appended rows.  The anti join runs against the stored table, and the batch
    is computed in full before the append, so it never sees its own output.
    """
    users, groups = known_ids(spark, tables_dir)
    events = src.group_log(spark, tables_dir)
    path = f"{_warehouse(spark, warehouse)}/l_user_group_activity"
    if not sinks.table_exists(spark, path):
        early = events.filter(F.col("datetime") < F.lit(cutoff).cast("timestamp_ntz"))
        sinks.full_refresh(vault.load_link_user_group_activity(early, users, groups, first_load_dt), path,
                           partition=load_partition(first_load_dt))
    existing = spark.read.parquet(path)
    batch = WorkTables(spark, "link-batch").save(
        vault.load_link_user_group_activity(events, users, groups, load_dt, existing=existing))
    by_load = LOAD_DATE in existing.columns
    sinks.append_rows(batch, f"{path}/{load_partition(load_dt)}" if by_load else path, vault.LINK_COLUMNS)
    return batch


def load_satellite_auth_history(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                                load_dt=DEFAULT_LOAD_DT) -> DataFrame:
    """Rebuild the link, then ``s_auth_history`` (full refresh), and return the satellite."""
    wh = _warehouse(spark, warehouse)
    known, held = vault.split_events(src.group_log(spark, tables_dir), *known_ids(spark, tables_dir))
    satellite = vault.satellite_rows(known, load_dt)
    store_full_load(vault.link_rows(vault.distinct_pairs(known), load_dt), satellite, held, wh, load_dt)
    return spark.read.schema(satellite.schema).parquet(f"{wh}/s_auth_history").select(satellite.columns)


def load_link_user_message(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                           load_dt=DEFAULT_LOAD_DT) -> DataFrame:
    """Rebuild ``l_user_message`` and return it."""
    v = build_vault(spark, tables_dir, load_dt)
    return sinks.full_refresh(v.user_message, f"{_warehouse(spark, warehouse)}/l_user_message")


def satellite_end_dating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct satellite row with the time in which it was the latest of its link key.

    ``valid_to`` is the next later event time of the key, excluded, and NULL for the latest.
    Rows of a key at the same instant share one interval.
    """
    key = "hk_l_user_group_activity"
    log = src.group_log(spark, tables_dir)
    rows = build_vault(spark, tables_dir).satellite.filter("event_dt IS NOT NULL").select(
        key, "user_id_from", "event", F.col("event_dt").alias("valid_from"))
    # dealt out once, for dropping repeats and for the join
    rows = spread_by(rows, log.count(), key, "valid_from").distinct()
    # times of unknown pairs meet no row, so they need no lookup; of equal times only the last has a later one next
    in_order = Window.partitionBy(key).orderBy("valid_from")
    later = (vault.satellite_rows(log.filter("user_id IS NOT NULL AND group_id IS NOT NULL"))
             .select(key, F.col("event_dt").alias("valid_from"))
             .withColumn("valid_to", F.lead("valid_from").over(in_order)).filter("valid_to > valid_from"))
    return rows.join(later, [key, "valid_from"], "left").select(key, "user_id_from", "event", "valid_from", "valid_to")


# ---------------------------------------------------------------- reports

def oldest_groups(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` earliest-registered groups with their rank."""
    return conv.oldest_groups(build_vault(spark, tables_dir).h_groups, k)


def _conversion_counts(spark: SparkSession, tables_dir: str, group_ids: list[int] | None = None) -> DataFrame:
    events = src.group_log(spark, tables_dir)
    if group_ids is not None:
        events = events.filter(F.col("group_id").isin(group_ids))
    users, groups = known_ids(spark, tables_dir)
    return conv.conversion_counts(conv.membership_flags(events, users, groups, src.dialogs(spark, tables_dir)))


def group_conversion_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Conversion of the ``k`` oldest groups, highest first (the flagship report).

    The cohort is at most ``k`` ids, so it is fetched first and pushed into the log scan
    as an ``IN`` filter (Parquet row groups outside it are skipped).
    """
    cohort = oldest_groups(spark, tables_dir, k).select("group_id").collect()
    counts = _conversion_counts(spark, tables_dir, [r.group_id for r in cohort])
    return conv.order_by_conversion(conv.group_conversion_all_groups(counts).select(*conv.REPORT_COLUMNS))


def group_conversion_all_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion of every group with both counts above zero."""
    return conv.group_conversion_all_groups(_conversion_counts(spark, tables_dir))


def group_conversion_by_registration_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion pooled by the groups' registration month."""
    h_groups = vault.load_hub_groups(src.chat_groups(spark, tables_dir))
    return conv.group_conversion_by_registration_month(h_groups, _conversion_counts(spark, tables_dir))


def export_group_conversion_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                k: int = 10) -> DataFrame:
    """Write the report as one CSV folder with a header, in report order, and read it back.

    The report has at most ``k`` rows, so it is written as one ordered file; doubles are
    written with the shortest text that reads back to the same value.
    """
    report = group_conversion_report(spark, tables_dir, k)
    path = out_dir or f"{work_dir(spark, 'export')}/group_conversion"
    in_order = report.repartition(1).sortWithinPartitions(F.desc("group_conversion"), "hk_group_id")
    in_order.write.mode("overwrite").option("header", True).csv(path)
    schema = ("hk_group_id BIGINT, cnt_added_users BIGINT, cnt_users_in_group_with_messages BIGINT, "
              "group_conversion DOUBLE")
    return spark.read.option("header", True).schema(schema).csv(path)


# ---------------------------------------------------------------- the same results in SQL
# Independent statements of what the jobs above return, in DuckDB SQL over the source
# tables registered as views under their own names.  The tests compare each job with them.

_h = hash_key_sql


_VAULT_CTES = f"""
hu AS (SELECT DISTINCT id AS user_id FROM chat_users WHERE id IS NOT NULL),
hg AS (SELECT id AS group_id, min(registration_dt) AS registration_dt
       FROM chat_groups WHERE id IS NOT NULL GROUP BY id),
resolved AS (SELECT * FROM group_log
             WHERE user_id IN (SELECT user_id FROM hu) AND group_id IN (SELECT group_id FROM hg)),
link AS (SELECT {_h(_h('user_id'), _h('group_id'))} AS hk_l_user_group_activity,
                {_h('user_id')} AS hk_user_id, {_h('group_id')} AS hk_group_id
         FROM (SELECT DISTINCT user_id, group_id FROM resolved)),
sat AS (SELECT {_h(_h('user_id'), _h('group_id'))} AS hk_l_user_group_activity, user_id_from,
               event, datetime AS event_dt FROM resolved),
um AS (SELECT DISTINCT {_h('message_from')} AS hk_user_id, message_id FROM dialogs
       WHERE message_from IN (SELECT user_id FROM hu)),
added AS (SELECT l.hk_group_id, count(DISTINCT l.hk_user_id) AS cnt_added_users
          FROM sat s JOIN link l USING (hk_l_user_group_activity)
          WHERE s.event = 'add' GROUP BY l.hk_group_id),
messaging AS (SELECT l.hk_group_id, count(DISTINCT l.hk_user_id) AS cnt_users_in_group_with_messages
              FROM link l WHERE l.hk_user_id IN (SELECT hk_user_id FROM um) GROUP BY l.hk_group_id)
"""

LOAD_HUB_USERS_SQL = f"""
WITH {_VAULT_CTES}
SELECT {_h('user_id')} AS hk_user_id, user_id, TIMESTAMP '{DEFAULT_LOAD_DT}' AS load_dt,
       's3' AS load_src FROM hu
"""

LOAD_HUB_GROUPS_SQL = f"""
WITH {_VAULT_CTES}
SELECT {_h('group_id')} AS hk_group_id, group_id, registration_dt,
       TIMESTAMP '{DEFAULT_LOAD_DT}' AS load_dt, 's3' AS load_src FROM hg
"""

LOAD_HUB_USERS_INCREMENTAL_SQL = f"""
WITH {_VAULT_CTES}
SELECT {_h('user_id')} AS hk_user_id, user_id, TIMESTAMP '{SECOND_LOAD_DT}' AS load_dt,
       's3' AS load_src FROM hu
WHERE user_id NOT IN (SELECT id FROM chat_users
                      WHERE registration_dt < TIMESTAMP '{INCREMENTAL_CUTOFF}' AND id IS NOT NULL)
"""

LOAD_LINK_USER_GROUP_ACTIVITY_SQL = f"""
WITH {_VAULT_CTES}
SELECT hk_l_user_group_activity, hk_user_id, hk_group_id, TIMESTAMP '{DEFAULT_LOAD_DT}' AS load_dt,
       's3' AS load_src FROM link
"""

LOAD_LINK_USER_GROUP_ACTIVITY_INCREMENTAL_SQL = f"""
WITH {_VAULT_CTES},
early AS (SELECT DISTINCT {_h(_h('user_id'), _h('group_id'))} AS k FROM resolved
          WHERE datetime < TIMESTAMP '{INCREMENTAL_CUTOFF}')
SELECT hk_l_user_group_activity, hk_user_id, hk_group_id, TIMESTAMP '{SECOND_LOAD_DT}' AS load_dt,
       's3' AS load_src FROM link
WHERE hk_l_user_group_activity NOT IN (SELECT k FROM early)
"""

LOAD_SATELLITE_AUTH_HISTORY_SQL = f"""
WITH {_VAULT_CTES}
SELECT hk_l_user_group_activity, user_id_from, event, event_dt,
       TIMESTAMP '{DEFAULT_LOAD_DT}' AS load_dt, 's3' AS load_src FROM sat
"""

SATELLITE_END_DATING_SQL = f"""
WITH {_VAULT_CTES},
times AS (SELECT hk_l_user_group_activity, event_dt,
                 lead(event_dt) OVER (PARTITION BY hk_l_user_group_activity ORDER BY event_dt) AS valid_to
          FROM (SELECT DISTINCT hk_l_user_group_activity, event_dt FROM sat))
SELECT DISTINCT hk_l_user_group_activity, user_id_from, event, event_dt AS valid_from, valid_to
FROM sat JOIN times USING (hk_l_user_group_activity, event_dt)
"""

LOAD_LINK_USER_MESSAGE_SQL = f"""
WITH {_VAULT_CTES}
SELECT {_h('hk_user_id', _h('message_id'))} AS hk_l_user_message, hk_user_id,
       {_h('message_id')} AS hk_message_id, TIMESTAMP '{DEFAULT_LOAD_DT}' AS load_dt,
       's3' AS load_src FROM um
"""

OLDEST_GROUPS_SQL = f"""
WITH {_VAULT_CTES}
SELECT group_id, {_h('group_id')} AS hk_group_id, registration_dt,
       CAST(row_number() OVER (ORDER BY registration_dt ASC NULLS LAST, group_id) AS INTEGER) AS rank
FROM hg ORDER BY registration_dt ASC NULLS LAST, group_id LIMIT 10
"""

GROUP_CONVERSION_REPORT_SQL = f"""
WITH {_VAULT_CTES},
cohort AS (SELECT {_h('group_id')} AS hk_group_id FROM hg
           ORDER BY registration_dt ASC NULLS LAST, group_id LIMIT 10)
SELECT c.hk_group_id, a.cnt_added_users, m.cnt_users_in_group_with_messages,
       CAST(m.cnt_users_in_group_with_messages AS DOUBLE) / a.cnt_added_users AS group_conversion
FROM cohort c JOIN added a USING (hk_group_id) JOIN messaging m USING (hk_group_id)
ORDER BY group_conversion DESC, hk_group_id
"""

GROUP_CONVERSION_ALL_GROUPS_SQL = f"""
WITH {_VAULT_CTES}
SELECT g.group_id, {_h('g.group_id')} AS hk_group_id, a.cnt_added_users,
       m.cnt_users_in_group_with_messages,
       CAST(m.cnt_users_in_group_with_messages AS DOUBLE) / a.cnt_added_users AS group_conversion
FROM hg g JOIN added a ON a.hk_group_id = {_h('g.group_id')}
          JOIN messaging m ON m.hk_group_id = {_h('g.group_id')}
"""

GROUP_CONVERSION_BY_REGISTRATION_MONTH_SQL = f"""
WITH {_VAULT_CTES},
per_group AS (
  SELECT date_trunc('month', g.registration_dt)::DATE AS registration_month,
         coalesce(a.cnt_added_users, 0) AS added, coalesce(m.cnt_users_in_group_with_messages, 0) AS msg
  FROM hg g LEFT JOIN added a ON a.hk_group_id = {_h('g.group_id')}
            LEFT JOIN messaging m ON m.hk_group_id = {_h('g.group_id')}
  WHERE g.registration_dt IS NOT NULL)
SELECT registration_month, count(*) AS groups, CAST(sum(added) AS BIGINT) AS added_users,
       CAST(sum(msg) AS BIGINT) AS messaging_users,
       CAST(sum(msg) AS DOUBLE) / sum(added) AS conversion
FROM per_group GROUP BY registration_month HAVING sum(added) > 0
"""

EXPORT_GROUP_CONVERSION_CSV_SQL = GROUP_CONVERSION_REPORT_SQL
