"""Membership spells from the add/leave log.

Membership follows rows whose event is exactly ``'add'`` or ``'create'`` (enter) or
``'leave'``; other texts are ignored and exact repeats count once.  Per (group, user) the
events are ordered by time, a leave after an enter at the same instant.  An enter while a
member and a leave while not a member change nothing.

Because an enter always leaves the user a member and a leave always leaves them out, the
state before an event is simply the kind of the previous event.  A spell therefore
starts at an enter whose predecessor is a leave (or nothing) and ends at the next leave
whose predecessor is an enter.  That is two window passes partitioned by the pair, with
no per-row Python and no state carried across pairs.  The events are first collapsed to
one row per (pair, instant, kind), which removes repeats and keeps, for enters, the
smallest non-NULL inviter of that instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultflow.operators.quality import ENTER_EVENTS, LEAVE_EVENT

ENTER = 0
LEAVE = 1
PAIR = ("group_id", "user_id")
SPELL_COLUMNS = ("group_id", "user_id", "start_dt", "end_dt", "spell_no")


def membership_events(group_log: DataFrame) -> DataFrame:
    """One row per (group, user, instant, kind) with the instant's smallest inviter."""
    relevant = group_log.filter(F.col("event").isin(*ENTER_EVENTS, LEAVE_EVENT))
    kind = F.when(F.col("event") == F.lit(LEAVE_EVENT), F.lit(LEAVE)).otherwise(F.lit(ENTER))
    return (relevant.select(*PAIR, "datetime", kind.alias("kind"), "user_id_from")
            .groupBy(*PAIR, "datetime", "kind")
            .agg(F.min("user_id_from").alias("inviter")))


def membership_transitions(group_log: DataFrame) -> DataFrame:
    """The events that change membership: alternating starts (enter) and ends (leave)."""
    w = Window.partitionBy(*PAIR).orderBy("datetime", "kind")
    ev = membership_events(group_log).withColumn("prev_kind", F.lag("kind").over(w))
    starts = (F.col("kind") == ENTER) & (F.col("prev_kind").isNull() | (F.col("prev_kind") == LEAVE))
    ends = (F.col("kind") == LEAVE) & (F.col("prev_kind") == ENTER)
    return ev.filter(starts | ends).drop("prev_kind")


def membership_spells(group_log: DataFrame) -> DataFrame:
    """One row per spell: start, end (NULL while a member), number and the inviter.

    ``inviter`` is the smallest non-NULL ``user_id_from`` among the enters at the start.
    """
    w = Window.partitionBy(*PAIR).orderBy("datetime", "kind")
    t = membership_transitions(group_log).withColumn("end_dt", F.lead("datetime").over(w))
    starts = t.filter(F.col("kind") == ENTER)
    ws = Window.partitionBy(*PAIR).orderBy("datetime")
    return starts.select(*PAIR, F.col("datetime").alias("start_dt"), "end_dt",
                         F.row_number().over(ws).cast("int").alias("spell_no"), "inviter")


def current_membership(spells: DataFrame) -> DataFrame:
    """Members after the last event: when the open spell began and who invited them."""
    return spells.filter(F.col("end_dt").isNull()).select(
        *PAIR, F.col("start_dt").alias("joined_at"), F.col("inviter").alias("invited_by"))


def daily_member_counts(spells: DataFrame) -> DataFrame:
    """Per group and day with a start or end: joins, leaves and members after the day.

    The running member count is a window over one group's days, which is bounded by the
    number of calendar days, not by the group's size.
    """
    starts = spells.select("group_id", F.col("start_dt").cast("date").alias("day"),
                           F.lit(1).alias("j"), F.lit(0).alias("l"))
    ends = spells.filter(F.col("end_dt").isNotNull()).select(
        "group_id", F.col("end_dt").cast("date").alias("day"), F.lit(0).alias("j"), F.lit(1).alias("l"))
    per_day = starts.unionByName(ends).groupBy("group_id", "day").agg(
        F.sum("j").cast("bigint").alias("joins"), F.sum("l").cast("bigint").alias("leaves"))
    running = Window.partitionBy("group_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("members_end",
                              F.sum(F.col("joins") - F.col("leaves")).over(running).cast("bigint"))


def rejoin_counts(spells: DataFrame) -> DataFrame:
    """Per group: users with any spell, users with two or more, and the share."""
    per_pair = spells.groupBy(*PAIR).agg(F.count("*").alias("spells"))
    out = per_pair.groupBy("group_id").agg(
        F.count("*").alias("members_ever"),
        F.count(F.when(F.col("spells") >= 2, 1)).alias("rejoined_users"))
    return out.withColumn("rejoin_share", F.col("rejoined_users") / F.col("members_ever"))


def user_group_counts(spells: DataFrame) -> DataFrame:
    """Per user: groups ever entered, groups belonged to now, and spells in total."""
    return spells.groupBy("user_id").agg(
        F.count_distinct("group_id").alias("groups_ever"),
        F.count_distinct(F.when(F.col("end_dt").isNull(), F.col("group_id"))).alias("groups_now"),
        F.count("*").alias("spells"))


def retention_cohorts(spells: DataFrame, horizon_end, days: int = 30) -> DataFrame:
    """Per month of first join: joins, pairs still members ``days`` later, and the share.

    Only pairs whose check instant is not after ``horizon_end`` (a Column, typically the
    latest logged time) are eligible for the share.
    """
    w = Window.partitionBy(*PAIR)
    first = spells.withColumn("first_join", F.min("start_dt").over(w))
    check = F.col("first_join") + F.make_dt_interval(F.lit(days))
    covering = (F.col("start_dt") <= check) & (F.col("end_dt").isNull() | (F.col("end_dt") > check))
    per_pair = first.groupBy(*PAIR, "first_join").agg(F.max(covering.cast("int")).alias("member"))
    eligible = (F.col("first_join") + F.make_dt_interval(F.lit(days))) <= horizon_end
    out = per_pair.groupBy(F.trunc(F.col("first_join").cast("date"), "month").alias("month")).agg(
        F.count("*").alias("joins"),
        F.count(F.when(eligible & (F.col("member") == 1), 1)).alias("retained_30d"),
        F.count(F.when(eligible, 1)).alias("eligible"))
    return out.select("month", "joins", "retained_30d",
                      F.try_divide(F.col("retained_30d").cast("double"),
                                   F.col("eligible").cast("double")).alias("retention"))


def member_participation(group_log: DataFrame, posts: DataFrame) -> DataFrame:
    """Per group: users ever members, members who posted, and posts by members and outsiders.

    ``posts`` is ``(group_id, user_id, datetime)``.  Posts and membership changes are read in
    one order of time, so the latest change before a post tells whether its author was a
    member; no post is matched with several spells.
    """
    changes = membership_transitions(group_log).select(*PAIR, "datetime", "kind", F.lit(0).alias("is_post"))
    timeline = changes.unionByName(posts.select(
        *PAIR, "datetime", F.lit(None).cast("int").alias("kind"), F.lit(1).alias("is_post")))
    so_far = Window.partitionBy(*PAIR).orderBy("datetime", "is_post", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    is_post = F.col("is_post") == 1
    by_member = is_post & F.coalesce(F.col("state") == ENTER, F.lit(False))
    per_pair = timeline.withColumn("state", F.last("kind", ignorenulls=True).over(so_far)).groupBy(*PAIR).agg(
        F.max((~is_post).cast("int")).alias("member"), F.count_if(by_member).alias("as_member"),
        F.count_if(is_post & ~by_member).alias("as_outsider"))
    return per_pair.groupBy("group_id").agg(
        F.sum("member").alias("members_ever"), F.count_if(F.col("as_member") > 0).alias("posting_members"),
        F.sum("as_member").alias("member_posts"), F.sum("as_outsider").alias("outsider_posts"))
