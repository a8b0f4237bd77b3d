"""Data-quality jobs over the source tables and the vault built from them.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame; an empty result means
the checked rule holds.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.functions.keys import hash_key_sql as _h
from vaultflow.functions.scalars import whole_seconds_between
from vaultflow.operators import quality
from vaultflow.plans.vault_jobs import build_vault
from vaultflow.sources import tables as src
from vaultflow.sources.delivery import EVENT_MAX_CHARS
from vaultflow.sources.tables import GROUP_LOG_COLUMNS

REQUIRED_GROUP_LOG = ("group_id", "user_id", "event", "datetime")


def check_group_log_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows breaking the required-value or event-length rule, with the reason."""
    return quality.check_columns(src.group_log(spark, tables_dir), REQUIRED_GROUP_LOG,
                                 {"event": EVENT_MAX_CHARS})


def audit_group_log_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged ids without a parent row, with the number of rows carrying each."""
    users = src.chat_users(spark, tables_dir)
    groups = src.chat_groups(spark, tables_dir)
    return quality.audit_foreign_keys(src.group_log(spark, tables_dir), [
        ("group_id", groups, "id"), ("user_id", users, "id"), ("user_id_from", users, "id")])


def audit_satellite_inviters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inviter ids in the satellite (business ids) that are not known users."""
    v = build_vault(spark, tables_dir)
    orphans = quality.orphan_values(v.satellite, "user_id_from", src.chat_users(spark, tables_dir), "id")
    return orphans.select(F.col("value").alias("user_id_from"), "row_count")


def audit_hub_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hub hash keys that are NULL or shared by several business ids (should be empty)."""
    v = build_vault(spark, tables_dir)

    def shared(hub: DataFrame, name: str, key: str, business: str) -> DataFrame:
        per_key = hub.groupBy(F.col(key).alias("hash_key")).agg(
            F.count_distinct(business).alias("business_ids"))
        return per_key.filter(F.col("hash_key").isNull() | (F.col("business_ids") > 1)) \
            .select(F.lit(name).alias("hub"), "hash_key", "business_ids")

    return shared(v.h_users, "h_users", "hk_user_id", "user_id").unionByName(
        shared(v.h_groups, "h_groups", "hk_group_id", "group_id"))


def audit_link_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link keys that are NULL, repeated, or mapped to several (user, group) pairs."""
    link = build_vault(spark, tables_dir).link
    per_key = link.groupBy("hk_l_user_group_activity").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(F.struct("hk_user_id", "hk_group_id")).alias("pairs"))
    bad = per_key.filter(F.col("hk_l_user_group_activity").isNull() | (F.col("row_count") > 1)
                         | (F.col("pairs") > 1))
    return bad.select("hk_l_user_group_activity", "row_count")


def audit_dialog_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message author, addressee and group ids pointing to no known user or group."""
    users = src.chat_users(spark, tables_dir)
    groups = src.chat_groups(spark, tables_dir)
    msgs = src.dialogs(spark, tables_dir).select("message_id", "message_from", "message_to",
                                                  "message_group")
    return quality.audit_foreign_keys(msgs, [
        ("message_from", users, "id"), ("message_to", users, "id"), ("message_group", groups, "id")],
        count_col="messages", distinct_of="message_id")


def audit_group_admins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups whose administrator is not a known user."""
    groups = src.chat_groups(spark, tables_dir).select(F.col("id").alias("group_id"), "admin_id")
    users = src.chat_users(spark, tables_dir).select(F.col("id").alias("admin_id"))
    return groups.join(users, on="admin_id", how="left_anti").select("group_id", "admin_id")


def group_log_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged events delivered more than once as identical rows."""
    return quality.duplicate_rows(src.group_log(spark, tables_dir))


def group_log_event_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct event text, how often it occurs and whether it is a known kind."""
    return quality.event_values(src.group_log(spark, tables_dir))


def events_before_group_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged events that happened before their group was registered."""
    groups = (src.chat_groups(spark, tables_dir)
              .filter(F.col("registration_dt").isNotNull())
              .select(F.col("id").alias("group_id"), "registration_dt"))
    joined = src.group_log(spark, tables_dir).join(groups, on="group_id", how="inner")
    early = joined.filter(F.col("datetime") < F.col("registration_dt"))
    return early.select(*GROUP_LOG_COLUMNS, "registration_dt",
                        whole_seconds_between("datetime", "registration_dt").alias("gap_seconds"))


def vault_integrity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: staged, resolved and dropped rows, link rows, duplicates and message links.

    The log is first reduced to one row per (user, group) pair with its row count, so the
    membership checks join pairs, not events.
    """
    events = src.group_log(spark, tables_dir)
    users = src.chat_users(spark, tables_dir).select(F.col("id").alias("user_id")).distinct() \
        .withColumn("user_known", F.lit(True))
    groups = src.chat_groups(spark, tables_dir).select(F.col("id").alias("group_id")).distinct() \
        .withColumn("group_known", F.lit(True))
    pairs = events.groupBy("user_id", "group_id").agg(F.count("*").alias("n"))
    flagged = pairs.join(users, "user_id", "left").join(groups, "group_id", "left")
    u_ok = F.coalesce(F.col("user_known"), F.lit(False))
    g_ok = F.coalesce(F.col("group_known"), F.lit(False))
    distinct_rows = events.select(*GROUP_LOG_COLUMNS).distinct().groupBy().count()
    message_links = build_vault(spark, tables_dir).user_message.groupBy().count()
    summary = flagged.agg(
        F.sum("n").alias("staged_rows"),
        F.sum(F.when(u_ok & g_ok, F.col("n")).otherwise(0)).alias("resolved_rows"),
        F.sum(F.when(~g_ok, F.col("n")).otherwise(0)).alias("unknown_group_rows"),
        F.sum(F.when(~u_ok, F.col("n")).otherwise(0)).alias("unknown_user_rows"),
        F.count(F.when(u_ok & g_ok, 1)).alias("link_rows"))
    return summary.select(
        F.coalesce(F.col("staged_rows"), F.lit(0)).cast("bigint").alias("staged_rows"),
        F.coalesce(F.col("resolved_rows"), F.lit(0)).cast("bigint").alias("resolved_rows"),
        F.coalesce(F.col("unknown_group_rows"), F.lit(0)).cast("bigint").alias("unknown_group_rows"),
        F.coalesce(F.col("unknown_user_rows"), F.lit(0)).cast("bigint").alias("unknown_user_rows"),
        F.col("link_rows").cast("bigint").alias("link_rows"),
        F.coalesce(F.col("resolved_rows"), F.lit(0)).cast("bigint").alias("satellite_rows"),
        (F.coalesce(F.col("staged_rows"), F.lit(0)) - distinct_rows.select("count").scalar())
        .cast("bigint").alias("duplicate_rows"),
        message_links.select("count").scalar().cast("bigint").alias("message_links"))


# ---------------------------------------------------------------- the same results in SQL

CHECK_GROUP_LOG_COLUMNS_SQL = """
SELECT group_id, user_id, user_id_from, event, datetime,
       CASE WHEN group_id IS NULL OR user_id IS NULL OR event IS NULL OR datetime IS NULL
            THEN 'null_required' ELSE 'too_long' END AS reason
FROM group_log
WHERE group_id IS NULL OR user_id IS NULL OR event IS NULL OR datetime IS NULL OR length(event) > 32
"""

AUDIT_GROUP_LOG_FOREIGN_KEYS_SQL = """
SELECT 'group_id' AS column_name, group_id AS value, count(*) AS row_count FROM group_log
WHERE group_id IS NOT NULL AND group_id NOT IN (SELECT id FROM chat_groups WHERE id IS NOT NULL)
GROUP BY group_id
UNION ALL
SELECT 'user_id', user_id, count(*) FROM group_log
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM chat_users WHERE id IS NOT NULL)
GROUP BY user_id
UNION ALL
SELECT 'user_id_from', user_id_from, count(*) FROM group_log
WHERE user_id_from IS NOT NULL AND user_id_from NOT IN (SELECT id FROM chat_users WHERE id IS NOT NULL)
GROUP BY user_id_from
"""

AUDIT_SATELLITE_INVITERS_SQL = """
SELECT user_id_from, count(*) AS row_count FROM group_log
WHERE user_id IN (SELECT id FROM chat_users) AND group_id IN (SELECT id FROM chat_groups)
  AND user_id_from IS NOT NULL AND user_id_from NOT IN (SELECT id FROM chat_users WHERE id IS NOT NULL)
GROUP BY user_id_from
"""

AUDIT_HUB_KEYS_SQL = f"""
SELECT 'h_users' AS hub, {_h('id')} AS hash_key, count(DISTINCT id) AS business_ids
FROM chat_users WHERE id IS NOT NULL GROUP BY 2 HAVING count(DISTINCT id) > 1
UNION ALL
SELECT 'h_groups', {_h('id')}, count(DISTINCT id)
FROM chat_groups WHERE id IS NOT NULL GROUP BY 2 HAVING count(DISTINCT id) > 1
"""

AUDIT_LINK_KEYS_SQL = f"""
WITH link AS (SELECT DISTINCT user_id, group_id FROM group_log
              WHERE user_id IN (SELECT id FROM chat_users) AND group_id IN (SELECT id FROM chat_groups)),
keyed AS (SELECT {_h(_h('user_id'), _h('group_id'))} AS k, {_h('user_id')} AS u, {_h('group_id')} AS g
          FROM link)
SELECT k AS hk_l_user_group_activity, count(*) AS row_count FROM keyed GROUP BY k
HAVING k IS NULL OR count(*) > 1 OR count(DISTINCT (u, g)) > 1
"""

AUDIT_DIALOG_FOREIGN_KEYS_SQL = """
SELECT 'message_from' AS column_name, message_from AS value, count(DISTINCT message_id) AS messages
FROM dialogs WHERE message_from IS NOT NULL
  AND message_from NOT IN (SELECT id FROM chat_users WHERE id IS NOT NULL) GROUP BY message_from
UNION ALL
SELECT 'message_to', message_to, count(DISTINCT message_id) FROM dialogs WHERE message_to IS NOT NULL
  AND message_to NOT IN (SELECT id FROM chat_users WHERE id IS NOT NULL) GROUP BY message_to
UNION ALL
SELECT 'message_group', message_group, count(DISTINCT message_id) FROM dialogs
WHERE message_group IS NOT NULL
  AND message_group NOT IN (SELECT id FROM chat_groups WHERE id IS NOT NULL) GROUP BY message_group
"""

AUDIT_GROUP_ADMINS_SQL = """
SELECT g.id AS group_id, g.admin_id FROM chat_groups g
WHERE NOT EXISTS (SELECT 1 FROM chat_users u WHERE u.id = g.admin_id)
"""

GROUP_LOG_DUPLICATE_ROWS_SQL = """
SELECT group_id, user_id, user_id_from, event, datetime, count(*) AS copies FROM group_log
GROUP BY ALL HAVING count(*) > 1
"""

GROUP_LOG_EVENT_VALUES_SQL = """
SELECT event, count(*) AS row_count, coalesce(event IN ('create', 'add', 'leave'), false) AS known
FROM group_log GROUP BY event
"""

EVENTS_BEFORE_GROUP_REGISTRATION_SQL = """
SELECT l.group_id, l.user_id, l.user_id_from, l.event, l.datetime, g.registration_dt,
       CAST(floor(epoch_us(g.registration_dt - l.datetime) / 1000000.0) AS BIGINT) AS gap_seconds
FROM group_log l JOIN chat_groups g ON l.group_id = g.id
WHERE g.registration_dt IS NOT NULL AND l.datetime < g.registration_dt
"""

VAULT_INTEGRITY_SUMMARY_SQL = """
WITH flags AS (
  SELECT l.*, l.user_id IN (SELECT id FROM chat_users WHERE id IS NOT NULL) AS u_ok,
         l.group_id IN (SELECT id FROM chat_groups WHERE id IS NOT NULL) AS g_ok
  FROM group_log l)
SELECT count(*) AS staged_rows,
       count(*) FILTER (WHERE coalesce(u_ok, false) AND coalesce(g_ok, false)) AS resolved_rows,
       count(*) FILTER (WHERE NOT coalesce(g_ok, false)) AS unknown_group_rows,
       count(*) FILTER (WHERE NOT coalesce(u_ok, false)) AS unknown_user_rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, group_id FROM flags
                              WHERE coalesce(u_ok, false) AND coalesce(g_ok, false))) AS link_rows,
       count(*) FILTER (WHERE coalesce(u_ok, false) AND coalesce(g_ok, false)) AS satellite_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM group_log)) AS duplicate_rows,
       (SELECT count(DISTINCT message_id) FROM dialogs
        WHERE message_from IN (SELECT id FROM chat_users)) AS message_links
FROM flags
"""
