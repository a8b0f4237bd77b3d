"""Streaming loads and counts.

Every job is a Structured Streaming query: a file source, Spark's state store for
deduplication and running aggregates, and a ``foreachBatch`` writer into an idempotent
per-batch sink (:mod:`vaultflow.streaming.sinks`).  The ``start_*`` functions take a
streaming DataFrame and return the running query; the ``stream_*`` jobs run one over a
folder of tables to completion (``availableNow``) and return the resulting table.

State is kept without a watermark wherever late or repeated rows may arrive at any time
(deduplication keys, hourly counts), so no row is dropped as late;
with the RocksDB state store provider this state lives on executor disks and in the
checkpoint, not in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultflow.functions.keys import hash_key
from vaultflow.functions.scalars import hour_start
from vaultflow.operators import vault
from vaultflow.operators.quality import ENTER_EVENTS, LEAVE_EVENT
from vaultflow.session import work_dir
from vaultflow.sources import delivery
from vaultflow.sources import tables as src
from vaultflow.sources.tables import GROUP_LOG_COLUMNS
from vaultflow.streaming import sinks
from vaultflow.streaming.sources import table_stream

LINK_KEY = "hk_l_user_group_activity"
MESSAGE_KEY = "hk_l_user_message"


def _start(df: DataFrame, mode: str, handler, checkpoint: str, available_now: bool = True,
           name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- staging

def start_stage_lines(lines: DataFrame, staging: str, rejects: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Parse arriving lines; append accepted rows to staging and the rest to rejects."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = delivery.parse_lines(batch).persist()
        sinks.write_batch(delivery.accepted_rows(parsed), staging, batch_id)
        sinks.write_batch(delivery.rejected_lines(parsed), rejects, batch_id)
        parsed.unpersist()
    return _start(lines, "append", handle, checkpoint, available_now)


# ---------------------------------------------------------------- counts

def start_hourly_event_counts(events: DataFrame, sink: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Running row counts per event-time hour and exact event text; late rows update."""
    counts = events.groupBy(hour_start("datetime").alias("window_start"), "event") \
        .agg(F.count("*").alias("rows"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch.withColumn(sinks.OP_COL, F.lit(sinks.UPSERT)), sink, batch_id)
    return _start(counts, "update", handle, checkpoint, available_now)


def start_author_post_counts(messages: DataFrame, sink: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Running distinct posts per group and author; redelivered messages count once.

    The state holds one small row per group and author, however large a group is.
    """
    posts = messages.filter(F.col("message_group").isNotNull()) \
        .select("message_id", "message_group", "message_from").dropDuplicates(["message_id"])
    counts = posts.groupBy("message_group", "message_from").agg(F.count("*").alias("messages"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch.withColumn(sinks.OP_COL, F.lit(sinks.UPSERT)), sink, batch_id)
    return _start(counts, "update", handle, checkpoint, available_now)


# ---------------------------------------------------------------- deduplication

def start_dedup(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each distinct row on once, however late a repeat arrives (NULL equals NULL)."""
    distinct = events.dropDuplicates(list(GROUP_LOG_COLUMNS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, sink, batch_id)
    return _start(distinct, "append", handle, checkpoint, available_now)


# ---------------------------------------------------------------- membership

def start_current_membership(events: DataFrame, sink: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Upsert and delete memberships in a changelog as events arrive, in any order.

    A user is a member if some enter is later than the latest leave (a leave at the same
    instant comes after the enter), since the earliest such enter.  The state holds the latest
    leave and the distinct enters of each group and user, because a leave that arrives late
    can fall between any two of them.
    """
    leaves = F.col("event") == LEAVE_EVENT
    state = events.filter(F.col("event").isin(*ENTER_EVENTS, LEAVE_EVENT)).groupBy("group_id", "user_id").agg(
        F.max(F.when(leaves, F.col("datetime"))).alias("left_at"),
        F.collect_set(F.when(~leaves, F.struct("datetime", "user_id_from"))).alias("enters"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        stays = batch.withColumn("enters", F.filter(
            "enters", lambda e: F.col("left_at").isNull() | (e["datetime"] > F.col("left_at"))))
        first = F.array_min("enters")["datetime"]
        same_time = F.filter("enters", lambda e: e["datetime"] == first)
        sinks.write_batch(stays.select(
            "group_id", "user_id", first.alias("joined_at"),
            F.array_min(F.transform(same_time, lambda e: e["user_id_from"])).alias("invited_by"),
            F.when(F.size("enters") > 0, sinks.UPSERT).otherwise(sinks.DELETE).alias(sinks.OP_COL)), sink, batch_id)
    return _start(state, "update", handle, checkpoint, available_now)


def read_current_membership(spark: SparkSession, sink: str) -> DataFrame:
    """``(group_id, user_id, joined_at, invited_by)`` of all current members."""
    return sinks.read_latest(spark, sink, ["group_id", "user_id"], ["group_id", "user_id", "joined_at", "invited_by"])


# ---------------------------------------------------------------- vault links

def start_link_upsert(events: DataFrame, h_users: DataFrame, h_groups: DataFrame, sink: str,
                      checkpoint: str, load_src: str = vault.LOAD_SRC,
                      existing: DataFrame | None = None, available_now: bool = True) -> StreamingQuery:
    """Insert each new resolved (user, group) pair into the link exactly once.

    The state store remembers every key already emitted; ``existing`` (a link loaded by
    other means) is excluded per batch by an anti join.  ``load_dt`` is the batch time.
    """
    pairs = vault.resolve_known(events.select("user_id", "group_id"), h_users, h_groups)
    keyed = pairs.select(hash_key("user_id").alias("hk_user_id"), hash_key("group_id").alias("hk_group_id"))
    keyed = keyed.withColumn(LINK_KEY, hash_key("hk_user_id", "hk_group_id")).dropDuplicates([LINK_KEY])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch if existing is None else vault.new_keys_only(batch, existing, LINK_KEY)
        sinks.write_batch(vault.stamp_load(rows, F.localtimestamp(), load_src)
                          .select(*vault.LINK_COLUMNS), sink, batch_id)
    return _start(keyed, "append", handle, checkpoint, available_now)


def start_user_message_link(messages: DataFrame, h_users: DataFrame, sink: str, checkpoint: str,
                            load_src: str = vault.LOAD_SRC, available_now: bool = True) -> StreamingQuery:
    """Insert each message of a known author into the user-message link exactly once."""
    unique = messages.select("message_id", "message_from").dropDuplicates(["message_id"])
    known = unique.join(h_users.select(F.col("user_id").alias("message_from")), "message_from", "left_semi")
    keyed = known.select(hash_key("message_from").alias("hk_user_id"),
                         hash_key("message_id").alias("hk_message_id"))
    keyed = keyed.withColumn(MESSAGE_KEY, hash_key("hk_user_id", "hk_message_id"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(vault.stamp_load(batch, F.localtimestamp(), load_src)
                          .select(*vault.USER_MESSAGE_COLUMNS), sink, batch_id)
    return _start(keyed, "append", handle, checkpoint, available_now)


# ---------------------------------------------------------------- runs over a folder of tables

# ``folder`` keeps a job's output and checkpoint: a later run with the same folder goes on where
# the last one ended.  Without it every run starts anew.

def _paths(spark: SparkSession, job: str, folder: str | None) -> tuple[str, str]:
    base = folder or work_dir(spark, job)
    return f"{base}/sink", f"{base}/checkpoint"


def stream_stage_group_log(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Stage delivered lines as a stream; returns the staging rows appended."""
    base = folder or work_dir(spark, "stream_stage_group_log")
    q = start_stage_lines(table_stream(spark, tables_dir, src.GROUP_LOG_LINES),
                          f"{base}/group_log", f"{base}/group_log_rej", f"{base}/checkpoint")
    q.awaitTermination()
    return sinks.read_appended(spark, f"{base}/group_log", GROUP_LOG_COLUMNS)


def stream_hourly_event_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Hourly event counts maintained by a stream over the staging log."""
    sink, ck = _paths(spark, "stream_hourly_event_counts", folder)
    start_hourly_event_counts(table_stream(spark, tables_dir, src.GROUP_LOG), sink, ck).awaitTermination()
    return sinks.read_latest(spark, sink, ["window_start", "event"], ["window_start", "event", "rows"])


def stream_dedup_group_log(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Each distinct staged row once, from a stream that may repeat rows."""
    sink, ck = _paths(spark, "stream_dedup_group_log", folder)
    start_dedup(table_stream(spark, tables_dir, src.GROUP_LOG), sink, ck).awaitTermination()
    return sinks.read_appended(spark, sink, GROUP_LOG_COLUMNS)


def stream_current_membership(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Current group membership maintained from a stream of out-of-order events."""
    sink, ck = _paths(spark, "stream_current_membership", folder)
    start_current_membership(table_stream(spark, tables_dir, src.GROUP_LOG), sink, ck).awaitTermination()
    return read_current_membership(spark, sink)


def stream_group_post_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Running post and author counts per group from a message stream."""
    sink, ck = _paths(spark, "stream_group_post_counts", folder)
    start_author_post_counts(table_stream(spark, tables_dir, src.DIALOGS), sink, ck).awaitTermination()
    per_author = sinks.read_latest(spark, sink, ["message_group", "message_from"],
                                   ["message_group", "message_from", "messages"])
    return per_author.groupBy("message_group").agg(
        F.sum("messages").alias("messages"), F.count("message_from").alias("authors"))


def stream_link_upsert(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The user-group link kept current by a stream over the staging log."""
    sink, ck = _paths(spark, "stream_link_upsert", folder)
    h_users = vault.load_hub_users(src.chat_users(spark, tables_dir))
    h_groups = vault.load_hub_groups(src.chat_groups(spark, tables_dir))
    start_link_upsert(table_stream(spark, tables_dir, src.GROUP_LOG), h_users, h_groups, sink, ck) \
        .awaitTermination()
    return sinks.read_appended(spark, sink, vault.LINK_COLUMNS)


def stream_user_message_link(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The user-message link kept current by a stream over arriving messages."""
    sink, ck = _paths(spark, "stream_user_message_link", folder)
    h_users = vault.load_hub_users(src.chat_users(spark, tables_dir))
    start_user_message_link(table_stream(spark, tables_dir, src.DIALOGS), h_users, sink, ck) \
        .awaitTermination()
    return sinks.read_appended(spark, sink, vault.USER_MESSAGE_COLUMNS)


# ---------------------------------------------------------------- the same results in SQL
# Final results after every row has arrived.  The two link streams stamp the batch time as
# load_dt, so their rows are compared without it in the tests.

STREAM_HOURLY_EVENT_COUNTS_SQL = """
SELECT date_trunc('hour', datetime) AS window_start, event, count(*) AS rows FROM group_log GROUP BY 1, 2
"""

STREAM_DEDUP_GROUP_LOG_SQL = "SELECT DISTINCT group_id, user_id, user_id_from, event, datetime FROM group_log"

STREAM_GROUP_POST_COUNTS_SQL = """
SELECT message_group, count(DISTINCT message_id) AS messages, count(DISTINCT message_from) AS authors
FROM dialogs WHERE message_group IS NOT NULL GROUP BY message_group
"""
