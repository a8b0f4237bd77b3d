"""Model jobs over groups, memberships and messages.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.functions.text import words
from vaultflow.operators import membership as ms
from vaultflow.operators import models
from vaultflow.operators.quality import is_enter
from vaultflow.session import WorkTables
from vaultflow.sources import tables as src

CLUSTERS = 8
LEAVE_TRAIN_BEFORE = "2024-05-01 00:00:00"
LEAVE_WINDOW_DAYS = 30
RECOMMENDATIONS = 10
TOPICS = 8


def group_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four activity features per group (zeros where a group has no rows)."""
    log = src.group_log(spark, tables_dir)
    ev = log.groupBy("group_id").agg(
        F.count("*").alias("rows"), F.count_distinct("user_id").alias("users"),
        F.count(F.when(F.col("event") == "leave", 1)).alias("leaves"))
    posts = (src.dialogs(spark, tables_dir).filter(F.col("message_group").isNotNull())
             .groupBy(F.col("message_group").alias("group_id"))
             .agg(F.count_distinct("message_id").alias("posts")))
    groups = src.chat_groups(spark, tables_dir).select(F.col("id").alias("group_id")).distinct()
    g = groups.join(ev, "group_id", "left").join(posts, "group_id", "left").fillna(0)
    return g.select(
        "group_id",
        F.log1p(F.col("rows").cast("double")).alias("x1"),
        F.log1p(F.col("users").cast("double")).alias("x2"),
        F.coalesce(F.try_divide(F.col("leaves").cast("double"), F.col("rows").cast("double")),
                   F.lit(0.0)).alias("x3"),
        F.log1p(F.col("posts").cast("double")).alias("x4"))


def cluster_groups(spark: SparkSession, tables_dir: str, k: int = CLUSTERS) -> DataFrame:
    """Segment groups into ``k`` activity profiles (a k-means fixed point)."""
    feats = group_features(spark, tables_dir)
    return models.kmeans_fixed_point(feats, ["x1", "x2", "x3", "x4"], k).select(
        "group_id", "x1", "x2", "x3", "x4", "cluster")


def spell_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells with their leave-model features: invited, known and log group size."""
    log = src.group_log(spark, tables_dir)
    spells = ms.membership_spells(log)
    sizes = (log.filter(is_enter()).groupBy("group_id")
             .agg(F.log1p(F.count_distinct("user_id").cast("double")).alias("log_size")))
    users = src.chat_users(spark, tables_dir).select(F.col("id").alias("user_id")).distinct() \
        .withColumn("known", F.lit(1.0))
    return (spells.join(sizes, "group_id", "left").join(users, "user_id", "left")
            .select("group_id", "user_id", "start_dt", "end_dt",
                    F.col("inviter").isNotNull().cast("double").alias("invited"),
                    F.coalesce("known", F.lit(0.0)).alias("known"),
                    F.coalesce("log_size", F.lit(0.0)).alias("log_size")))


def predict_member_leave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each open membership ends within 30 days, from past spells.

    The spells are stored, as the model is fitted on some and then scores others.
    """
    spells = WorkTables(spark, "member-leave").save(spell_features(spark, tables_dir))
    cutoff = F.lit(LEAVE_TRAIN_BEFORE).cast("timestamp_ntz")
    window_end = F.col("start_dt") + F.make_dt_interval(F.lit(LEAVE_WINDOW_DAYS))
    train = spells.filter(F.col("start_dt") < cutoff).withColumn(
        "left_30d", (F.col("end_dt").isNotNull() & (F.col("end_dt") <= window_end)).cast("double"))
    open_spells = spells.filter(F.col("end_dt").isNull())
    scored = models.logistic_fit_score(train, open_spells, ["invited", "known", "log_size"],
                                       "left_30d", out="p_leave")
    return scored.select("group_id", "user_id", "start_dt", "p_leave")


def recommend_groups(spark: SparkSession, tables_dir: str, k: int = RECOMMENDATIONS) -> DataFrame:
    """For each user, up to ``k`` known groups they have not entered, best first."""
    groups = src.chat_groups(spark, tables_dir).select(F.col("id").alias("group_id"))
    pairs = (src.group_log(spark, tables_dir).filter(is_enter())
             .select("user_id", "group_id").join(groups, "group_id", "left_semi"))
    return models.recommend_items(pairs, "user_id", "group_id", k)


def message_topics(spark: SparkSession, tables_dir: str, k: int = TOPICS) -> DataFrame:
    """Main topic of every message text with at least one word, and the topic's terms."""
    msgs = src.unique_messages(src.dialogs(spark, tables_dir).filter(F.col("message").isNotNull()),
                               "message")
    docs = msgs.select("message_id", words("message").alias("tokens")).filter(F.size("tokens") > 0)
    return models.text_topics(docs, "message_id", "tokens", k)
