"""Activity reports over events and messages.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.  Messages may be
delivered twice as identical rows; counts of messages are always distinct message ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultflow.functions import text as tx
from vaultflow.operators import membership as ms
from vaultflow.operators.quality import is_enter, is_leave
from vaultflow.plans.membership_jobs import _SPELLS_CTE
from vaultflow.session import WorkTables, spread_by
from vaultflow.sources import tables as src

INACTIVITY_AS_OF = "2024-07-01 00:00:00"
INACTIVITY_DAYS = 90
SESSION_GAP_MINUTES = 30
KEYWORDS = 10


def daily_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day and exact event text: rows, distinct users and distinct groups."""
    log = src.group_log(spark, tables_dir)
    return log.groupBy(F.col("datetime").cast("date").alias("day"), "event").agg(
        F.count("*").alias("rows"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("group_id").alias("groups"))


def group_message_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group: posts, authors, first and last post, mean text length.

    Texts are measured where they are read; only their lengths are shuffled.
    """
    measured = src.dialogs(spark, tables_dir).filter(F.col("message_group").isNotNull()).withColumn(
        "chars", tx.char_length("message"))
    posts = src.unique_messages(measured, "message_group", "message_from", "message_ts", "chars")
    return posts.groupBy("message_group").agg(
        F.count("*").alias("messages"), F.count_distinct("message_from").alias("authors"),
        F.min("message_ts").alias("first_ts"), F.max("message_ts").alias("last_ts"),
        F.avg("chars").alias("avg_chars"))


def dialog_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Private message volume per unordered user pair, both directions."""
    private = src.unique_messages(
        src.dialogs(spark, tables_dir).filter(
            F.col("message_to").isNotNull() & F.col("message_group").isNull()
            & (F.col("message_from") != F.col("message_to"))),
        "message_from", "message_to", "message_ts")
    a = F.least("message_from", "message_to")
    b = F.greatest("message_from", "message_to")
    return private.groupBy(a.alias("user_a"), b.alias("user_b")).agg(
        F.count("*").alias("messages"),
        F.count(F.when(F.col("message_from") == F.least("message_from", "message_to"), 1)).alias("a_to_b"),
        F.min("message_ts").alias("first_ts"), F.max("message_ts").alias("last_ts"))


def messages_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly messages and active authors per author country (trimmed, lower-cased)."""
    msgs = src.unique_messages(src.dialogs(spark, tables_dir), "message_from", "message_ts")
    users = src.chat_users(spark, tables_dir).select(
        F.col("id").alias("message_from"), tx.normalize_text("country").alias("country"))
    joined = msgs.join(users, on="message_from", how="inner")
    return joined.groupBy("country", F.trunc(F.col("message_ts").cast("date"), "month").alias("month")) \
        .agg(F.count("*").alias("messages"), F.count_distinct("message_from").alias("authors"))


def inactive_groups(spark: SparkSession, tables_dir: str, as_of: str = INACTIVITY_AS_OF,
                    days: int = INACTIVITY_DAYS) -> DataFrame:
    """Groups with no event and no post in the ``days`` before ``as_of``."""
    ref = F.lit(as_of).cast("timestamp_ntz")
    ev = (src.group_log(spark, tables_dir).filter(F.col("datetime") <= ref)
          .groupBy("group_id").agg(F.max("datetime").alias("t")))
    po = (src.dialogs(spark, tables_dir).filter(F.col("message_group").isNotNull()
                                                & (F.col("message_ts") <= ref))
          .groupBy(F.col("message_group").alias("group_id")).agg(F.max("message_ts").alias("t")))
    last = ev.unionByName(po).groupBy("group_id").agg(F.max("t").alias("last_activity"))
    groups = src.chat_groups(spark, tables_dir).select(F.col("id").alias("group_id")).distinct()
    out = groups.join(last, on="group_id", how="left")
    cutoff = ref - F.make_dt_interval(F.lit(days))
    return out.filter(F.col("last_activity").isNull() | (F.col("last_activity") < cutoff))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per registered user across membership events and messages."""
    log = src.group_log(spark, tables_dir)
    events = log.groupBy("user_id").agg(
        F.min("datetime").alias("first_event_dt"), F.max("datetime").alias("last_event_dt"),
        F.count_distinct(F.when(is_enter(), F.col("group_id"))).alias("groups_entered"))
    leaves = (log.filter(is_leave()).distinct().groupBy("user_id").agg(F.count("*").alias("leaves")))
    sent = (src.dialogs(spark, tables_dir).groupBy(F.col("message_from").alias("user_id"))
            .agg(F.count_distinct("message_id").alias("messages_sent")))
    invites = (log.filter((F.col("event") == "add") & F.col("user_id_from").isNotNull())
               .groupBy(F.col("user_id_from").alias("inviter"))
               .agg(F.count_distinct("group_id", "user_id").alias("invites"))
               .withColumnRenamed("inviter", "user_id"))
    users = src.chat_users(spark, tables_dir).select(F.col("id").alias("user_id")).distinct()
    out = (users.join(events, "user_id", "left").join(leaves, "user_id", "left")
           .join(sent, "user_id", "left").join(invites, "user_id", "left"))
    return out.select("user_id", "first_event_dt", "last_event_dt",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("groups_entered", "leaves", "messages_sent", "invites")])


def group_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per group: events, users, current members, posts, last activity."""
    log = src.group_log(spark, tables_dir)
    events = log.groupBy("group_id").agg(
        F.count("*").alias("event_rows"), F.count_distinct("user_id").alias("users"),
        F.max("datetime").alias("last_event"))
    members = (ms.membership_spells(log).filter(F.col("end_dt").isNull())
               .groupBy("group_id").agg(F.count("*").alias("members_now")))
    posts = (src.dialogs(spark, tables_dir).filter(F.col("message_group").isNotNull())
             .groupBy(F.col("message_group").alias("group_id"))
             .agg(F.count_distinct("message_id").alias("posts"), F.max("message_ts").alias("last_post")))
    groups = src.chat_groups(spark, tables_dir).select(F.col("id").alias("group_id")).distinct()
    out = (groups.join(events, "group_id", "left").join(members, "group_id", "left")
           .join(posts, "group_id", "left"))
    return out.select(
        "group_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("event_rows", "users", "members_now", "posts")],
        F.greatest("last_event", "last_post").alias("last_activity"))


def duplicate_message_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised texts posted in two or more distinct messages (typically spam)."""
    msgs = src.unique_messages(src.dialogs(spark, tables_dir).filter(F.col("message").isNotNull()),
                               "message", "message_from", "message_ts")
    norm = msgs.withColumn("text_norm", tx.normalize_text("message")).filter(F.col("text_norm") != "")
    return (norm.groupBy("text_norm").agg(
        F.count("*").alias("messages"), F.count_distinct("message_from").alias("authors"),
        F.min("message_ts").alias("first_ts"))
        .filter(F.col("messages") >= 2))


def message_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and distinct messages of every lower-cased word in message texts.

    Each message hands over all its words and, apart from them, its distinct ones.  Both are
    counted in one aggregate, so a task only keeps a row for each word, not for each word of
    each message.
    """
    msgs = src.unique_messages(src.dialogs(spark, tables_dir).filter(F.col("message").isNotNull()),
                               "message")
    words = msgs.select(tx.words("message").alias("words"))
    both = words.select(F.explode(F.array(F.struct(F.lit(False).alias("once"), "words"),
                                          F.struct(F.lit(True).alias("once"), F.array_distinct("words").alias("words")))).alias("w"))
    return both.select("w.once", F.explode("w.words").alias("word")).groupBy("word").agg(
        F.count_if(~F.col("once")).alias("occurrences"), F.count_if("once").alias("messages"))


def _actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(user_id, ts, event, message)``: log rows and messages, repeats once."""
    log = src.group_log(spark, tables_dir)
    log = spread_by(log, log.count(), *log.columns).distinct().select(
        "user_id", F.col("datetime").alias("ts"), F.lit(1).alias("event"), F.lit(0).alias("message"))
    sent = src.unique_messages(src.dialogs(spark, tables_dir), "message_from", "message_ts").select(
        F.col("message_from").alias("user_id"), F.col("message_ts").alias("ts"), F.lit(0).alias("event"), F.lit(1).alias("message"))
    return log.unionByName(sent)


def user_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each user's activity in sessions, which end when more than ``gap_minutes`` pass without any.

    Actions within one calendar slot as long as the gap always share a session.  They are
    counted per slot first, so even a user with very many actions has few rows to put in order.
    """
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    slots = (_actions(spark, tables_dir).groupBy("user_id", F.window("ts", f"{gap_minutes} minutes").alias("slot"))
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.sum("event").alias("events"),
                  F.sum("message").alias("messages")))
    actions = src.group_log(spark, tables_dir).count() + src.dialogs(spark, tables_dir).count()
    slots = spread_by(slots, actions, "user_id")
    in_order = Window.partitionBy("user_id").orderBy("first")
    starts = F.coalesce(F.col("first") > F.lag("last").over(in_order) + gap, F.lit(True)).cast("int")
    return (slots.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_order))
            .groupBy("user_id", "session").agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                                               F.sum("events").alias("events"), F.sum("messages").alias("messages"))
            .drop("session"))


def monthly_user_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users per month, split into new, kept and returned ones, and those lost since the month before."""
    log = src.group_log(spark, tables_dir).select("user_id", F.col("datetime").alias("ts"))
    sent = src.dialogs(spark, tables_dir).select(F.col("message_from").alias("user_id"), F.col("message_ts").alias("ts"))
    months = log.unionByName(sent).select("user_id", F.trunc(F.col("ts").cast("date"), "month").alias("month")).distinct()
    in_order = Window.partitionBy("user_id").orderBy("month")
    before, after = F.lag("month").over(in_order), F.lead("month").over(in_order)
    following = F.add_months("month", 1)
    kind = F.when(before.isNull(), "new").when(F.add_months(before, 1) == F.col("month"), "kept").otherwise("returned")
    lost = F.when(after.isNull() | (after > following), "lost").otherwise("stayed")
    flows = months.select(kind.alias("kind"), lost.alias("then"), "month").select(F.inline(F.array(
        F.struct("month", "kind"), F.struct(following.alias("month"), F.col("then").alias("kind")))))
    count = lambda *kinds: F.count_if(F.col("kind").isin(*kinds))
    return flows.groupBy("month").agg(
        count("new", "kept", "returned").alias("active_users"), count("new").alias("new_users"),
        count("kept").alias("kept_users"), count("returned").alias("returned_users"), count("lost").alias("lost_users"))


def group_keywords(spark: SparkSession, tables_dir: str, k: int = KEYWORDS) -> DataFrame:
    """The ``k`` words of each group's posts that set it apart most from other groups.

    A word scores by the posts that contain it and by how few groups use it.  Counts are stored
    before they meet, so a word that all groups use can be split over tasks.
    """
    posts = src.unique_messages(src.dialogs(spark, tables_dir).filter("message_group IS NOT NULL AND message IS NOT NULL"),
                                "message_group", "message")
    tables = WorkTables(spark, "group-keywords")
    used = tables.save(posts.select("message_group", F.explode(F.array_distinct(tx.words("message"))).alias("word"))
                       .groupBy("message_group", "word").agg(F.count("*").alias("posts")))
    spread = tables.save(used.groupBy("word").agg(F.count("*").alias("groups")))
    total = used.select(F.count_distinct("message_group")).scalar()
    score = F.round(F.col("posts") * F.log(total / F.col("groups")), 6)
    best = Window.partitionBy("message_group").orderBy(F.desc("score"), "word")
    return (used.join(spread, "word").withColumn("score", score).filter("score > 0")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("message_group", "rank", "word", "posts", "groups", "score"))


# ---------------------------------------------------------------- the same results in SQL

_UNIQUE_MESSAGES = "(SELECT DISTINCT * FROM dialogs)"

DAILY_EVENT_COUNTS_SQL = """
SELECT CAST(datetime AS DATE) AS day, event, count(*) AS rows, count(DISTINCT user_id) AS users,
       count(DISTINCT group_id) AS groups
FROM group_log GROUP BY 1, 2
"""

GROUP_MESSAGE_ACTIVITY_SQL = f"""
SELECT message_group, count(*) AS messages, count(DISTINCT message_from) AS authors,
       min(message_ts) AS first_ts, max(message_ts) AS last_ts, avg(length(message)) AS avg_chars
FROM {_UNIQUE_MESSAGES} WHERE message_group IS NOT NULL GROUP BY message_group
"""

DIALOG_PAIR_COUNTS_SQL = f"""
SELECT least(message_from, message_to) AS user_a, greatest(message_from, message_to) AS user_b,
       count(*) AS messages, count(*) FILTER (WHERE message_from < message_to) AS a_to_b,
       min(message_ts) AS first_ts, max(message_ts) AS last_ts
FROM {_UNIQUE_MESSAGES}
WHERE message_to IS NOT NULL AND message_group IS NULL AND message_from <> message_to
GROUP BY 1, 2
"""

MESSAGES_BY_COUNTRY_MONTH_SQL = f"""
SELECT lower(regexp_replace(u.country, '^\\s+|\\s+$', '', 'g')) AS country,
       CAST(date_trunc('month', m.message_ts) AS DATE) AS month,
       count(*) AS messages, count(DISTINCT m.message_from) AS authors
FROM {_UNIQUE_MESSAGES} m JOIN chat_users u ON u.id = m.message_from GROUP BY 1, 2
"""

INACTIVE_GROUPS_SQL = f"""
WITH t AS (SELECT group_id, datetime AS ts FROM group_log
           UNION ALL SELECT message_group, message_ts FROM dialogs WHERE message_group IS NOT NULL),
last AS (SELECT group_id, max(ts) AS last_activity FROM t
         WHERE ts <= TIMESTAMP '{INACTIVITY_AS_OF}' GROUP BY group_id)
SELECT g.id AS group_id, l.last_activity FROM (SELECT DISTINCT id FROM chat_groups) g
LEFT JOIN last l ON l.group_id = g.id
WHERE l.last_activity IS NULL
   OR l.last_activity < TIMESTAMP '{INACTIVITY_AS_OF}' - INTERVAL {INACTIVITY_DAYS} DAY
"""

USER_ACTIVITY_SUMMARY_SQL = """
SELECT u.id AS user_id,
  (SELECT min(datetime) FROM group_log l WHERE l.user_id = u.id) AS first_event_dt,
  (SELECT max(datetime) FROM group_log l WHERE l.user_id = u.id) AS last_event_dt,
  (SELECT count(DISTINCT group_id) FROM group_log l
   WHERE l.user_id = u.id AND l.event IN ('add', 'create')) AS groups_entered,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM group_log l
                         WHERE l.user_id = u.id AND l.event = 'leave')) AS leaves,
  (SELECT count(DISTINCT message_id) FROM dialogs d WHERE d.message_from = u.id) AS messages_sent,
  (SELECT count(DISTINCT (group_id, user_id)) FROM group_log l
   WHERE l.user_id_from = u.id AND l.event = 'add') AS invites
FROM (SELECT DISTINCT id FROM chat_users) u
"""

DUPLICATE_MESSAGE_TEXTS_SQL = f"""
WITH n AS (SELECT message_id, message_from, message_ts,
                  lower(regexp_replace(message, '^\\s+|\\s+$', '', 'g')) AS text_norm
           FROM {_UNIQUE_MESSAGES} WHERE message IS NOT NULL)
SELECT text_norm, count(*) AS messages, count(DISTINCT message_from) AS authors,
       min(message_ts) AS first_ts
FROM n WHERE text_norm <> '' GROUP BY text_norm HAVING count(*) >= 2
"""

GROUP_ACTIVITY_SUMMARY_SQL = f"""
WITH {_SPELLS_CTE},
e AS (SELECT group_id, count(*) AS event_rows, count(DISTINCT user_id) AS users,
             max(datetime) AS last_event FROM group_log GROUP BY group_id),
mem AS (SELECT group_id, count(*) AS members_now FROM spells WHERE end_dt IS NULL GROUP BY group_id),
p AS (SELECT message_group AS group_id, count(DISTINCT message_id) AS posts,
             max(message_ts) AS last_post FROM dialogs WHERE message_group IS NOT NULL GROUP BY 1)
SELECT g.id AS group_id, coalesce(e.event_rows, 0) AS event_rows, coalesce(e.users, 0) AS users,
       coalesce(mem.members_now, 0) AS members_now, coalesce(p.posts, 0) AS posts,
       CASE WHEN e.last_event IS NULL THEN p.last_post WHEN p.last_post IS NULL THEN e.last_event
            ELSE greatest(e.last_event, p.last_post) END AS last_activity
FROM (SELECT DISTINCT id FROM chat_groups) g LEFT JOIN e ON e.group_id = g.id
LEFT JOIN mem ON mem.group_id = g.id LEFT JOIN p ON p.group_id = g.id
"""

MESSAGE_WORD_COUNTS_SQL = f"""
WITH w AS (SELECT message_id, unnest(regexp_extract_all(lower(message), '[\\p{{L}}\\p{{N}}]+')) AS word
           FROM {_UNIQUE_MESSAGES} WHERE message IS NOT NULL)
SELECT word, count(*) AS occurrences, count(DISTINCT message_id) AS messages FROM w GROUP BY word
"""

_ACTIONS_SQL = f"""
SELECT user_id, datetime AS ts, 1 AS e, 0 AS m FROM (SELECT DISTINCT * FROM group_log)
UNION ALL SELECT message_from, message_ts, 0, 1 FROM {_UNIQUE_MESSAGES}"""

USER_SESSIONS_SQL = f"""
WITH a AS ({_ACTIONS_SQL}),
marked AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL {SESSION_GAP_MINUTES} MINUTE THEN 0 ELSE 1 END AS s
           FROM a WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS no FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, CAST(sum(e) AS BIGINT) AS events,
       CAST(sum(m) AS BIGINT) AS messages
FROM numbered GROUP BY user_id, no
"""

MONTHLY_USER_FLOWS_SQL = f"""
WITH a AS (SELECT DISTINCT user_id AS u, CAST(date_trunc('month', ts) AS DATE) AS m FROM ({_ACTIONS_SQL})),
months AS (SELECT DISTINCT m FROM a UNION SELECT CAST(m + INTERVAL 1 MONTH AS DATE) FROM a),
firsts AS (SELECT u, min(m) AS f FROM a GROUP BY u),
flags AS (SELECT a.u, a.m, f = a.m AS is_new, p.u IS NOT NULL AS was_active
          FROM a JOIN firsts USING (u) LEFT JOIN a p ON p.u = a.u AND p.m = CAST(a.m - INTERVAL 1 MONTH AS DATE)),
lost AS (SELECT CAST(a.m + INTERVAL 1 MONTH AS DATE) AS m, count(*) AS n FROM a
         LEFT JOIN a l ON l.u = a.u AND l.m = CAST(a.m + INTERVAL 1 MONTH AS DATE) WHERE l.u IS NULL GROUP BY 1)
SELECT months.m AS month, count(u) AS active_users, count(u) FILTER (WHERE is_new) AS new_users,
       count(u) FILTER (WHERE was_active) AS kept_users,
       count(u) FILTER (WHERE NOT is_new AND NOT was_active) AS returned_users, coalesce(any_value(n), 0) AS lost_users
FROM months LEFT JOIN flags ON flags.m = months.m LEFT JOIN lost ON lost.m = months.m GROUP BY months.m
"""

GROUP_KEYWORDS_SQL = f"""
WITH p AS (SELECT message_id, message_group AS g, unnest(list_distinct(regexp_extract_all(lower(message), '[\\p{{L}}\\p{{N}}]+'))) AS word
           FROM {_UNIQUE_MESSAGES} WHERE message IS NOT NULL AND message_group IS NOT NULL),
used AS (SELECT g, word, count(*) AS posts FROM p GROUP BY ALL),
scored AS (SELECT *, count(*) OVER (PARTITION BY word) AS groups, (SELECT count(DISTINCT g) FROM used) AS n FROM used),
ranked AS (SELECT *, round(posts * ln(n / groups), 6) AS score FROM scored)
SELECT g AS message_group, CAST(row_number() OVER (PARTITION BY g ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, posts, groups, score
FROM ranked WHERE score > 0 QUALIFY rank <= {KEYWORDS}
"""
