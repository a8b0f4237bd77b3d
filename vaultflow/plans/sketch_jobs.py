"""Approximate and sampling jobs over the staging log and messages.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.  Estimates stay
within a few percent of the exact values while memory per key stays fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.functions import text as tx
from vaultflow.operators import sketches as sk
from vaultflow.sources import tables as src

HEAVY_HITTER_PHI = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240801


def approx_distinct_members_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per group, from one HLL sketch per group."""
    return sk.distinct_estimate(src.group_log(spark, tables_dir), ["group_id"], "user_id",
                                alias="users_est")


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated daily active users across membership events and messages.

    Each source is sketched per day on its own; the day's sketches are then unioned, which
    is how stored daily sketches from separate loads are combined.
    """
    ev = sk.distinct_sketches(src.group_log(spark, tables_dir)
                              .select(F.col("datetime").cast("date").alias("day"), "user_id"),
                              ["day"], "user_id")
    msg = sk.distinct_sketches(src.dialogs(spark, tables_dir)
                               .select(F.col("message_ts").cast("date").alias("day"),
                                       F.col("message_from").alias("user_id")),
                               ["day"], "user_id")
    return sk.union_estimate(ev.unionByName(msg), ["day"], alias="dau_est")


def approx_heavy_hitter_groups(spark: SparkSession, tables_dir: str,
                               phi: float = HEAVY_HITTER_PHI) -> DataFrame:
    """Groups holding at least ``phi`` of all staged events."""
    return sk.heavy_hitters(src.group_log(spark, tables_dir).select("group_id"), "group_id", phi)


def approx_message_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of message length in characters."""
    measured = src.dialogs(spark, tables_dir).filter(F.col("message").isNotNull()).withColumn(
        "n", tx.char_length("message"))
    lengths = src.unique_messages(measured, "n")    # only lengths are shuffled
    return sk.quantiles(lengths, "n", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def sample_group_log_by_group(spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION,
                              seed: int = SAMPLE_SEED) -> DataFrame:
    """A Bernoulli sample of staged events: every row, in every group, kept with ``fraction``."""
    return sk.bernoulli_sample(src.group_log(spark, tables_dir), fraction, seed)


# ---------------------------------------------------------------- the same results in SQL
# Only the heavy-hitter job returns exact values; the other jobs are estimates or samples
# and are checked against exact answers with their error bounds instead.

APPROX_HEAVY_HITTER_GROUPS_SQL = f"""
SELECT group_id, count(*) AS rows_est FROM group_log GROUP BY group_id
HAVING count(*) >= {HEAVY_HITTER_PHI} * (SELECT count(*) FROM group_log)
"""
