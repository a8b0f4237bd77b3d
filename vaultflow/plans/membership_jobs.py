"""Membership jobs: spells, current members and the counts derived from them.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultflow.functions.scalars import whole_seconds_between
from vaultflow.functions.text import normalize_text
from vaultflow.operators import membership as ms
from vaultflow.operators.quality import is_enter
from vaultflow.sources import tables as src

SURVIVAL_AS_OF = "2024-07-01 00:00:00"


def _spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.membership_spells(src.group_log(spark, tables_dir))


def membership_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership intervals per user and group."""
    return _spells(spark, tables_dir).select(*ms.SPELL_COLUMNS)


def current_group_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members after the last event, since when, and who invited them."""
    return ms.current_membership(_spells(spark, tables_dir))


def group_member_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily joins, departures and member count per group, on days with changes."""
    return ms.daily_member_counts(_spells(spark, tables_dir))


def rejoin_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, how many members came back after leaving."""
    return ms.rejoin_counts(_spells(spark, tables_dir))


def user_group_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, groups ever joined, groups now, and spells."""
    return ms.user_group_counts(_spells(spark, tables_dir))


def group_retention_cohorts(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Share of first joins in each month still members ``days`` later."""
    log = src.group_log(spark, tables_dir)
    horizon = log.select(F.max("datetime")).scalar()
    return ms.retention_cohorts(ms.membership_spells(log), horizon, days)


def group_adds_leaves_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly add and leave events per group (exact repeats once), and users added."""
    rows = src.group_log(spark, tables_dir).filter(F.col("event").isin("add", "leave")).distinct()
    month = F.trunc(F.col("datetime").cast("date"), "month").alias("month")
    return rows.groupBy("group_id", month).agg(
        F.count(F.when(F.col("event") == "add", 1)).alias("add_events"),
        F.count(F.when(F.col("event") == "leave", 1)).alias("leave_events"),
        F.count_distinct(F.when(F.col("event") == "add", F.col("user_id"))).alias("added_users"))


def top_inviters(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` users who invited the most distinct (group, user) pairs."""
    adds = src.group_log(spark, tables_dir).filter(
        (F.col("event") == "add") & F.col("user_id_from").isNotNull())
    per = adds.groupBy(F.col("user_id_from").alias("inviter_id")).agg(
        F.count_distinct("group_id", "user_id").alias("invited_pairs"),
        F.count_distinct("group_id").alias("groups"))
    order = [F.desc("invited_pairs"), F.asc("inviter_id")]
    top = per.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def time_to_first_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from each user's registration to their first group entry."""
    first = (src.group_log(spark, tables_dir).filter(is_enter())
             .groupBy("user_id").agg(F.min("datetime").alias("first_join_dt")))
    users = src.chat_users(spark, tables_dir).select(F.col("id").alias("user_id"), "registration_dt")
    joined = users.join(first, on="user_id", how="inner")
    return joined.select("user_id", "registration_dt", "first_join_dt",
                         whole_seconds_between("registration_dt", "first_join_dt").alias("seconds"))


def first_message_after_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (group, user): first join, first post in that group at or after it, and the wait.

    Redelivered messages are identical rows and cannot change a minimum, so messages are
    not deduplicated; each message matches exactly one pair, so the join cannot fan out.
    """
    joins = (src.group_log(spark, tables_dir).filter(is_enter())
             .groupBy("group_id", "user_id").agg(F.min("datetime").alias("join_dt")))
    posts = (src.dialogs(spark, tables_dir).filter(F.col("message_group").isNotNull())
             .select(F.col("message_group").alias("group_id"), F.col("message_from").alias("user_id"),
                     "message_ts"))
    after = joins.join(posts, on=["group_id", "user_id"], how="inner") \
        .filter(F.col("message_ts") >= F.col("join_dt"))
    first = after.groupBy("group_id", "user_id", "join_dt").agg(
        F.min("message_ts").alias("first_message_ts"))
    return first.withColumn("latency_seconds", whole_seconds_between("join_dt", "first_message_ts"))


def group_member_participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each registered group's members who posted while they were members."""
    posts = src.unique_messages(src.dialogs(spark, tables_dir).filter(F.col("message_group").isNotNull()),
                                "message_group", "message_from", "message_ts")
    counts = ms.member_participation(src.group_log(spark, tables_dir), posts.select(
        F.col("message_group").alias("group_id"), F.col("message_from").alias("user_id"),
        F.col("message_ts").alias("datetime")))
    groups = src.chat_groups(spark, tables_dir).select(F.col("id").alias("group_id")).distinct()
    return groups.join(counts, "group_id", "left").fillna(0).select(
        "group_id", "members_ever", "posting_members",
        F.try_divide(F.col("posting_members").cast("double"), F.col("members_ever")).alias("participation"),
        "member_posts", "outsider_posts")


def membership_survival(spark: SparkSession, tables_dir: str, as_of: str = SURVIVAL_AS_OF) -> DataFrame:
    """Per group, the share of memberships that last longer than each length at which one ended.

    This is the Kaplan-Meier estimate: memberships still running at ``as_of`` count as at risk up
    to their present length.  Spells are reduced to one row per group and length first, so a
    window holds no more rows than the log has days.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    ended = F.coalesce(F.col("end_dt") <= now, F.lit(False))
    seconds = whole_seconds_between("start_dt", F.when(ended, F.col("end_dt")).otherwise(now))
    lengths = (_spells(spark, tables_dir).filter(F.col("start_dt") < now)
               .groupBy("group_id", F.floor(seconds / 86400).cast("int").alias("days"))
               .agg(F.count("*").alias("n"), F.count_if(ended).alias("ended")))
    by_length = Window.partitionBy("group_id").orderBy("days")
    return (lengths.withColumn("at_risk", F.sum("n").over(by_length.rowsBetween(0, Window.unboundedFollowing)))
            .filter("ended > 0").withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(by_length))
            .select("group_id", "days", "at_risk", "ended", "survival"))


def group_audience_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of each group by country and by age decade, compared with all registered users."""
    users = src.chat_users(spark, tables_dir).select(F.col("id").alias("user_id"), F.array(
        F.struct(F.lit("country").alias("trait"), normalize_text("country").alias("value")),
        F.struct(F.lit("age").alias("trait"), (F.floor(F.col("age") / 10) * 10).cast("string").alias("value"))).alias("traits"))
    everyone = users.select(F.inline("traits")).groupBy("trait", "value").agg(F.count("*").alias("users"))
    total = users.select(F.count("*")).scalar()
    groups = src.chat_groups(spark, tables_dir).select(F.col("id").alias("group_id"))
    members = (current_group_membership(spark, tables_dir).join(groups, "group_id", "left_semi").join(users, "user_id")
               .select("group_id", F.inline("traits")).groupBy("group_id", "trait", "value").agg(F.count("*").alias("members")))
    share = F.col("members") / F.sum("members").over(Window.partitionBy("group_id", "trait"))
    same = [members.trait == everyone.trait, members.value.eqNullSafe(everyone.value)]
    return members.withColumn("share", share).join(everyone, same).select(
        "group_id", members.trait, members.value, "members", "share",
        (F.col("share") / (F.col("users") / total)).alias("affinity"))


# ---------------------------------------------------------------- the same results in SQL

_SPELLS_CTE = """
ev AS (SELECT group_id, user_id, datetime, CASE WHEN event = 'leave' THEN 1 ELSE 0 END AS kind,
              min(user_id_from) AS inviter
       FROM group_log WHERE event IN ('add', 'create', 'leave') GROUP BY ALL),
lagged AS (SELECT *, lag(kind) OVER (PARTITION BY group_id, user_id ORDER BY datetime, kind) AS prev
           FROM ev),
trans AS (SELECT * FROM lagged
          WHERE (kind = 0 AND (prev IS NULL OR prev = 1)) OR (kind = 1 AND prev = 0)),
ended AS (SELECT *, lead(datetime) OVER (PARTITION BY group_id, user_id ORDER BY datetime, kind) AS end_dt
          FROM trans),
spells AS (SELECT group_id, user_id, datetime AS start_dt, end_dt, inviter,
                  CAST(row_number() OVER (PARTITION BY group_id, user_id ORDER BY datetime) AS INTEGER)
                    AS spell_no
           FROM ended WHERE kind = 0)
"""

MEMBERSHIP_SPELLS_SQL = f"""
WITH {_SPELLS_CTE}
SELECT group_id, user_id, start_dt, end_dt, spell_no FROM spells
"""

CURRENT_GROUP_MEMBERSHIP_SQL = f"""
WITH {_SPELLS_CTE}
SELECT group_id, user_id, start_dt AS joined_at, inviter AS invited_by FROM spells WHERE end_dt IS NULL
"""

GROUP_MEMBER_COUNTS_DAILY_SQL = f"""
WITH {_SPELLS_CTE},
d AS (SELECT group_id, CAST(start_dt AS DATE) AS day, 1 AS j, 0 AS l FROM spells
      UNION ALL
      SELECT group_id, CAST(end_dt AS DATE), 0, 1 FROM spells WHERE end_dt IS NOT NULL),
per_day AS (SELECT group_id, day, CAST(sum(j) AS BIGINT) AS joins, CAST(sum(l) AS BIGINT) AS leaves
            FROM d GROUP BY group_id, day)
SELECT group_id, day, joins, leaves,
       CAST(sum(joins - leaves) OVER (PARTITION BY group_id ORDER BY day) AS BIGINT) AS members_end
FROM per_day
"""

REJOIN_COUNTS_SQL = f"""
WITH {_SPELLS_CTE},
p AS (SELECT group_id, user_id, count(*) AS n FROM spells GROUP BY ALL)
SELECT group_id, count(*) AS members_ever, count(*) FILTER (WHERE n >= 2) AS rejoined_users,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS rejoin_share
FROM p GROUP BY group_id
"""

USER_GROUP_COUNTS_SQL = f"""
WITH {_SPELLS_CTE}
SELECT user_id, count(DISTINCT group_id) AS groups_ever,
       count(DISTINCT group_id) FILTER (WHERE end_dt IS NULL) AS groups_now, count(*) AS spells
FROM spells GROUP BY user_id
"""

GROUP_RETENTION_COHORTS_SQL = f"""
WITH {_SPELLS_CTE},
firsts AS (SELECT group_id, user_id, min(start_dt) AS first_join FROM spells GROUP BY ALL),
per_pair AS (
  SELECT f.group_id, f.user_id, f.first_join,
         bool_or(s.start_dt <= f.first_join + INTERVAL 30 DAY
                 AND (s.end_dt IS NULL OR s.end_dt > f.first_join + INTERVAL 30 DAY)) AS member,
         f.first_join + INTERVAL 30 DAY <= (SELECT max(datetime) FROM group_log) AS eligible
  FROM firsts f JOIN spells s USING (group_id, user_id) GROUP BY ALL)
SELECT CAST(date_trunc('month', first_join) AS DATE) AS month, count(*) AS joins,
       count(*) FILTER (WHERE eligible AND member) AS retained_30d,
       CASE WHEN count(*) FILTER (WHERE eligible) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE eligible AND member) AS DOUBLE)
                 / count(*) FILTER (WHERE eligible) END AS retention
FROM per_pair GROUP BY 1
"""

GROUP_ADDS_LEAVES_MONTHLY_SQL = """
WITH r AS (SELECT DISTINCT * FROM group_log WHERE event IN ('add', 'leave'))
SELECT group_id, CAST(date_trunc('month', datetime) AS DATE) AS month,
       count(*) FILTER (WHERE event = 'add') AS add_events,
       count(*) FILTER (WHERE event = 'leave') AS leave_events,
       count(DISTINCT user_id) FILTER (WHERE event = 'add') AS added_users
FROM r GROUP BY 1, 2
"""

TOP_INVITERS_SQL = """
WITH per AS (SELECT user_id_from AS inviter_id, count(DISTINCT (group_id, user_id)) AS invited_pairs,
                    count(DISTINCT group_id) AS groups
             FROM group_log WHERE event = 'add' AND user_id_from IS NOT NULL GROUP BY 1)
SELECT inviter_id, invited_pairs, groups,
       CAST(row_number() OVER (ORDER BY invited_pairs DESC, inviter_id) AS INTEGER) AS rank
FROM per ORDER BY invited_pairs DESC, inviter_id LIMIT 100
"""

TIME_TO_FIRST_JOIN_SQL = """
WITH f AS (SELECT user_id, min(datetime) AS first_join_dt FROM group_log
           WHERE event IN ('add', 'create') GROUP BY user_id)
SELECT u.id AS user_id, u.registration_dt, f.first_join_dt,
       CAST(floor(epoch_us(f.first_join_dt - u.registration_dt) / 1000000.0) AS BIGINT) AS seconds
FROM chat_users u JOIN f ON f.user_id = u.id
"""

FIRST_MESSAGE_AFTER_JOIN_SQL = """
WITH j AS (SELECT group_id, user_id, min(datetime) AS join_dt FROM group_log
           WHERE event IN ('add', 'create') GROUP BY ALL),
m AS (SELECT j.group_id, j.user_id, j.join_dt, min(d.message_ts) AS first_message_ts
      FROM j JOIN dialogs d ON d.message_group = j.group_id AND d.message_from = j.user_id
      WHERE d.message_ts >= j.join_dt GROUP BY ALL)
SELECT group_id, user_id, join_dt, first_message_ts,
       CAST(floor(epoch_us(first_message_ts - join_dt) / 1000000.0) AS BIGINT) AS latency_seconds
FROM m
"""

GROUP_MEMBER_PARTICIPATION_SQL = f"""
WITH {_SPELLS_CTE},
posts AS (SELECT message_id, any_value(message_group) AS group_id, any_value(message_from) AS user_id,
                 any_value(message_ts) AS ts
          FROM dialogs WHERE message_group IS NOT NULL GROUP BY message_id),
judged AS (SELECT *, EXISTS (SELECT 1 FROM spells s WHERE s.group_id = p.group_id AND s.user_id = p.user_id
                             AND s.start_dt <= p.ts AND (s.end_dt IS NULL OR s.end_dt > p.ts)) AS by_member
           FROM posts p),
m AS (SELECT group_id, count(DISTINCT user_id) AS n FROM spells GROUP BY group_id),
j AS (SELECT group_id, count(DISTINCT user_id) FILTER (WHERE by_member) AS authors,
             count(*) FILTER (WHERE by_member) AS inside, count(*) FILTER (WHERE NOT by_member) AS outside
      FROM judged GROUP BY group_id)
SELECT g.id AS group_id, coalesce(m.n, 0) AS members_ever, coalesce(j.authors, 0) AS posting_members,
       CASE WHEN m.n > 0 THEN coalesce(j.authors, 0)::DOUBLE / m.n END AS participation,
       coalesce(j.inside, 0) AS member_posts, coalesce(j.outside, 0) AS outsider_posts
FROM (SELECT DISTINCT id FROM chat_groups) g LEFT JOIN m ON m.group_id = g.id LEFT JOIN j ON j.group_id = g.id
"""

MEMBERSHIP_SURVIVAL_SQL = f"""
WITH {_SPELLS_CTE},
s AS (SELECT group_id, end_dt IS NOT NULL AND end_dt <= TIMESTAMP '{SURVIVAL_AS_OF}' AS done,
             CAST(floor(epoch(least(coalesce(end_dt, TIMESTAMP '{SURVIVAL_AS_OF}'), TIMESTAMP '{SURVIVAL_AS_OF}') - start_dt) / 86400) AS INTEGER) AS days
      FROM spells WHERE start_dt < TIMESTAMP '{SURVIVAL_AS_OF}'),
l AS (SELECT group_id, days, count(*) AS n, count(*) FILTER (WHERE done) AS ended FROM s GROUP BY ALL),
r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY group_id ORDER BY days DESC) AS BIGINT) AS at_risk FROM l)
SELECT group_id, days, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY group_id ORDER BY days) AS survival
FROM r WHERE ended > 0
"""

GROUP_AUDIENCE_PROFILE_SQL = f"""
WITH {_SPELLS_CTE},
traits AS (SELECT id, 'country' AS trait, lower(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS value FROM chat_users
           UNION ALL SELECT id, 'age', CAST(CAST(floor(age / 10) * 10 AS BIGINT) AS VARCHAR) FROM chat_users),
everyone AS (SELECT trait, value, count(*) / (SELECT count(*) FROM chat_users) AS base FROM traits GROUP BY trait, value),
m AS (SELECT group_id, trait, value, count(*) AS members FROM spells JOIN traits ON id = user_id
      WHERE end_dt IS NULL AND group_id IN (SELECT id FROM chat_groups) GROUP BY ALL)
SELECT group_id, m.trait, m.value, members, members / sum(members) OVER (PARTITION BY group_id, m.trait) AS share,
       share / base AS affinity
FROM m JOIN everyone e ON e.trait = m.trait AND e.value IS NOT DISTINCT FROM m.value
"""
