"""Readers for the source tables of a folder of Parquet files.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers return lazy
DataFrames; Catalyst prunes columns and pushes filters into the Parquet scan, so a job
reads only what it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHAT_USERS = "chat_users"
CHAT_GROUPS = "chat_groups"
GROUP_LOG = "group_log"
GROUP_LOG_LINES = "group_log_lines"
DIALOGS = "dialogs"

SOURCE_TABLES = (CHAT_USERS, CHAT_GROUPS, GROUP_LOG, GROUP_LOG_LINES, DIALOGS)

# Declared staging layout: five typed columns in file order.
GROUP_LOG_SCHEMA = T.StructType([
    T.StructField("group_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_id_from", T.LongType()),
    T.StructField("event", T.StringType()),
    T.StructField("datetime", T.TimestampNTZType()),
])
GROUP_LOG_COLUMNS = tuple(f.name for f in GROUP_LOG_SCHEMA.fields)

CHAT_USERS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("chat_name", T.StringType()),
    T.StructField("registration_dt", T.TimestampNTZType()),
    T.StructField("country", T.StringType()),
    T.StructField("age", T.IntegerType()),
])
CHAT_GROUPS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("admin_id", T.LongType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("registration_dt", T.TimestampNTZType()),
    T.StructField("is_private", T.BooleanType()),
])
GROUP_LOG_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
DIALOGS_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("message_ts", T.TimestampNTZType()),
    T.StructField("message_from", T.LongType()),
    T.StructField("message_to", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("message_group", T.LongType()),
])

# Declared layouts: reading with them skips schema inference and pins the types.
SCHEMAS = {
    CHAT_USERS: CHAT_USERS_SCHEMA,
    CHAT_GROUPS: CHAT_GROUPS_SCHEMA,
    GROUP_LOG: GROUP_LOG_SCHEMA,
    GROUP_LOG_LINES: GROUP_LOG_LINES_SCHEMA,
    DIALOGS: DIALOGS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``, read with its declared schema if it has one."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def chat_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CHAT_USERS)


def chat_groups(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CHAT_GROUPS)


def group_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, GROUP_LOG).select(*GROUP_LOG_COLUMNS)


def group_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, GROUP_LOG_LINES)


def dialogs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DIALOGS)


def unique_messages(dialog_rows: DataFrame, *columns: str) -> DataFrame:
    """One row per ``message_id``: redeliveries are identical rows, so any copy will do.

    Only the requested columns travel through the shuffle.
    """
    cols = list(dict.fromkeys(("message_id",) + columns))
    return dialog_rows.select(*cols).dropDuplicates(["message_id"])
