"""Group conversion: of the users ever added to a group, how many wrote any message.

The numerator counts users linked to the group by *any* event who authored *any*
message, anywhere; the denominator counts distinct users with at least one satellite row
whose event is exactly ``'add'`` (leaving later does not remove them).  So the ratio can
exceed 1.  Groups missing either count vanish from the result.

There are two ways to the same counts.  :func:`group_conversion_report` reads stored vault
tables: the cohort (at most ``k`` rows) restricts the link first, and message authors are
reduced to distinct users before the semi join, so no message fans out over memberships.
:func:`membership_flags` starts from the event log and reads it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultflow.functions.keys import hash_key
from vaultflow.functions.scalars import conversion_ratio
from vaultflow.operators.vault import filter_event, link_history, resolve_known

REPORT_COLUMNS = ("hk_group_id", "cnt_added_users", "cnt_users_in_group_with_messages",
                  "group_conversion")


def oldest_groups(h_groups: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` earliest-registered groups: NULL times last, ties by ``group_id``.

    A top-k: each task keeps its ``k`` best rows, so only ``k`` rows per task reach the
    final merge and the rank window sees at most ``k`` rows.
    """
    order = [F.asc_nulls_last("registration_dt"), F.asc("group_id")]
    top = h_groups.select("group_id", "hk_group_id", "registration_dt").orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")) \
        .select("group_id", "hk_group_id", "registration_dt", "rank")


def restrict_to_cohort(df: DataFrame, cohort: DataFrame, key: str = "hk_group_id",
                       bounded: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the cohort.

    ``bounded=True`` states that the cohort has a fixed small size (a top-k), which makes
    broadcasting it safe; otherwise adaptive execution picks the join by measured size.
    """
    keys = cohort.select(key).distinct()
    return df.join(F.broadcast(keys) if bounded else keys, on=key, how="left_semi")


def added_users_per_group(satellite: DataFrame, link: DataFrame) -> DataFrame:
    """Distinct users with at least one exact ``'add'`` satellite row, per group.

    The satellite meets the (possibly cohort-restricted) link first, so only relevant rows
    reach the aggregate, whose map side already collapses repeats of a (group, user).
    """
    added = filter_event(satellite, "add").select("hk_l_user_group_activity")
    pairs = link_history(added, link)
    return pairs.groupBy("hk_group_id").agg(F.count_distinct("hk_user_id").alias("cnt_added_users"))


def members_with_messages(link: DataFrame, user_message: DataFrame) -> DataFrame:
    """Link rows whose user authored any message (each pair once, no message fan-out)."""
    authors = user_message.select("hk_user_id").distinct()
    return link.select("hk_user_id", "hk_group_id").join(authors, on="hk_user_id", how="left_semi")


def messaging_users_per_group(members: DataFrame) -> DataFrame:
    return members.groupBy("hk_group_id").agg(
        F.count_distinct("hk_user_id").alias("cnt_users_in_group_with_messages"))


def combine_metrics(cohort: DataFrame, *metrics: DataFrame, key: str = "hk_group_id") -> DataFrame:
    """Align per-group metrics on the cohort; groups missing any metric are dropped."""
    out = cohort
    for m in metrics:
        out = out.join(m, on=key, how="inner")
    return out


def group_conversion(link: DataFrame, satellite: DataFrame, user_message: DataFrame,
                     cohort: DataFrame | None = None, bounded_cohort: bool = False) -> DataFrame:
    """Both counts and their ratio for the cohort groups that have both (unordered).

    Without ``cohort`` the link is taken as already restricted to the groups of interest.
    Both counts come from the restricted link, so joining them keeps exactly the cohort
    groups that have both.
    """
    cohort_link = link if cohort is None else restrict_to_cohort(link, cohort, bounded=bounded_cohort)
    added = added_users_per_group(satellite, cohort_link)
    messaging = messaging_users_per_group(members_with_messages(cohort_link, user_message))
    out = combine_metrics(added, messaging)
    return out.withColumn("group_conversion",
                          conversion_ratio("cnt_users_in_group_with_messages", "cnt_added_users"))


def order_by_conversion(df: DataFrame) -> DataFrame:
    """Highest ratio first, ties by group key."""
    return df.orderBy(F.desc("group_conversion"), F.asc("hk_group_id"))


def group_conversion_report(h_groups: DataFrame, link: DataFrame, satellite: DataFrame,
                            user_message: DataFrame, k: int = 10) -> DataFrame:
    """The flagship report: conversion of the ``k`` oldest groups, best first."""
    cohort = oldest_groups(h_groups, k).select("hk_group_id")
    report = group_conversion(link, satellite, user_message, cohort, bounded_cohort=True)
    return order_by_conversion(report.select(*REPORT_COLUMNS))


def membership_flags(events: DataFrame, h_users: DataFrame, h_groups: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per known user and group that share any event, straight from the event log.

    ``added`` tells whether one of the events is exactly ``'add'``, and ``writes`` whether the
    user wrote any message.  The log is read once and reduced to pairs before any join.
    """
    pairs = events.groupBy("group_id", "user_id").agg(
        F.coalesce(F.bool_or(F.col("event") == "add"), F.lit(False)).alias("added"))
    authors = messages.select(F.col("message_from").alias("user_id")).distinct().withColumn("wrote", F.lit(True))
    return (resolve_known(pairs, h_users, h_groups).join(authors, "user_id", "left")
            .select("group_id", "user_id", "added", F.col("wrote").isNotNull().alias("writes")))


def conversion_counts(flags: DataFrame) -> DataFrame:
    """Added and writing users per group."""
    return flags.groupBy("group_id").agg(
        F.count_if("added").alias("cnt_added_users"),
        F.count_if("writes").alias("cnt_users_in_group_with_messages"))


def group_conversion_all_groups(counts: DataFrame) -> DataFrame:
    """Conversion of every group that has both counts above zero."""
    both = counts.filter((F.col("cnt_added_users") > 0) & (F.col("cnt_users_in_group_with_messages") > 0))
    return both.select(
        "group_id", hash_key("group_id").alias("hk_group_id"), "cnt_added_users", "cnt_users_in_group_with_messages",
        conversion_ratio("cnt_users_in_group_with_messages", "cnt_added_users").alias("group_conversion"))


def group_conversion_by_registration_month(h_groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Conversion pooled over the groups registered in each month; groups without events count as empty."""
    monthly = (h_groups.filter(F.col("registration_dt").isNotNull()).join(counts, "group_id", "left")
               .groupBy(F.trunc(F.col("registration_dt").cast("date"), "month").alias("registration_month")).agg(
        F.count("*").alias("groups"),
        F.coalesce(F.sum("cnt_added_users"), F.lit(0)).alias("added_users"),
        F.coalesce(F.sum("cnt_users_in_group_with_messages"), F.lit(0)).alias("messaging_users")))
    return monthly.filter(F.col("added_users") > 0).withColumn(
        "conversion", conversion_ratio("messaging_users", "added_users"))
