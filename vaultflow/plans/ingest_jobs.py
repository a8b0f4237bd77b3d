"""Ingestion jobs: delivered CSV lines to the staging table, rejects and delivery reports,
and the one-run vault refresh.

Each job takes ``(spark, tables_dir)``; writing jobs use ``warehouse`` (default: a fresh
folder under the session's shared checkpoint folder) and return their table read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultflow.operators import vault
from vaultflow.plans.vault_jobs import DEFAULT_LOAD_DT, store_full_load
from vaultflow.session import WorkTables, work_dir
from vaultflow.sources import delivery
from vaultflow.sources import sinks, versions
from vaultflow.sources import tables as src
from vaultflow.sources.tables import GROUP_LOG_COLUMNS, GROUP_LOG_SCHEMA

STAGING_PARTITION = "event_date"
REDELIVERED_DAY = "2024-06-15"
FIRST_VERSION_BEFORE = "2024-06-01"
VAULT_TABLES = ("group_log", "group_log_rej", "l_user_group_activity", "s_auth_history")


def _warehouse(spark: SparkSession, warehouse: str | None) -> str:
    return warehouse or work_dir(spark, "warehouse")


def parse_once(lines: DataFrame, tables: WorkTables) -> DataFrame:
    """The parsed lines, stored; the raw text is kept only on rejected lines."""
    return tables.save(delivery.parse_lines(lines).select(
        "file_name", "line_no", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason", *GROUP_LOG_COLUMNS))


def replace_staging(parsed: DataFrame, staging_path: str, rejects_path: str) -> tuple[DataFrame, DataFrame]:
    """Replace the staging table and the reject table by stored parsed lines.

    Both tables are complete before either is replaced, and if one can't be, both stay as they
    were.  Staging is partitioned by the event's calendar date.  Returns both tables read back.
    """
    spark = parsed.sparkSession
    accepted = delivery.accepted_rows(parsed).withColumn(STAGING_PARTITION, F.col("datetime").cast("date"))
    rejected = delivery.rejected_lines(parsed)
    new_staging = sinks.stage_table(accepted, staging_path, partition_by=[STAGING_PARTITION])
    new_rejects = sinks.stage_table(rejected, rejects_path)
    sinks.swap_in_all(spark, {staging_path: new_staging, rejects_path: new_rejects})
    return (spark.read.schema(accepted.schema).parquet(staging_path),
            spark.read.schema(rejected.schema).parquet(rejects_path))


def refresh_staging(lines: DataFrame, staging_path: str, rejects_path: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``lines`` once, then replace the staging table and the reject table.

    A failure while parsing leaves both tables as they were.
    """
    tables = WorkTables(lines.sparkSession, "parsed-lines")
    parsed = parse_once(lines, tables)
    out = replace_staging(parsed, staging_path, rejects_path)
    tables.drop(parsed)
    return out


def stage_group_log(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stage every accepted delivered line (repeats kept) and quarantine the rest.

    Returns the staging table ``group_log`` read back, its five columns.
    """
    wh = _warehouse(spark, warehouse)
    staged, _ = refresh_staging(src.group_log_lines(spark, tables_dir), f"{wh}/group_log",
                                f"{wh}/group_log_rej")
    return staged.select(*GROUP_LOG_COLUMNS)


def quarantine_group_log_rejects(spark: SparkSession, tables_dir: str,
                                 warehouse: str | None = None) -> DataFrame:
    """Same run as :func:`stage_group_log`; returns the reject table ``group_log_rej``."""
    wh = _warehouse(spark, warehouse)
    _, rejects = refresh_staging(src.group_log_lines(spark, tables_dir), f"{wh}/group_log",
                                 f"{wh}/group_log_rej")
    return rejects.select(*delivery.REJECT_COLUMNS)


def profile_group_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and bytes per delivered file, as logged before loading."""
    return delivery.profile_files(src.group_log_lines(spark, tables_dir))


def redelivered_group_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts delivered more than once, within or across files."""
    return delivery.redelivered_lines(src.group_log_lines(spark, tables_dir))


def late_group_log_lines(spark: SparkSession, tables_dir: str, max_lag_days: int = 1) -> DataFrame:
    """Accepted lines whose file was delivered more than a day after the event."""
    parsed = delivery.parse_lines(src.group_log_lines(spark, tables_dir))
    return delivery.late_lines(parsed, max_lag_days)


def daily_delivery_summary(spark: SparkSession, tables_dir: str, max_lag_days: int = 1) -> DataFrame:
    """Files, lines, accepted, rejected and late lines per delivery date."""
    parsed = delivery.parse_lines(src.group_log_lines(spark, tables_dir))
    return delivery.daily_delivery_summary(parsed, max_lag_days)


def overwrite_staging_day(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                          day: str = REDELIVERED_DAY) -> DataFrame:
    """Replace one day of a date-partitioned staging table with the redelivered lines.

    The table starts as ``group_log`` partitioned by event date; only the partition of
    ``day`` is rewritten, from the accepted delivered lines dated that day.
    """
    path = f"{_warehouse(spark, warehouse)}/group_log"
    sinks.write_date_partitioned(src.group_log(spark, tables_dir), path, part_col=STAGING_PARTITION)
    parsed = delivery.parse_lines(src.group_log_lines(spark, tables_dir))
    redelivered = delivery.accepted_rows(parsed).withColumn(
        STAGING_PARTITION, F.col("datetime").cast("date"))
    day_value = dt.date.fromisoformat(day)
    table = sinks.overwrite_partition(redelivered, path, STAGING_PARTITION, day_value)
    return table.select(*GROUP_LOG_COLUMNS)


def refresh_vault_tables(lines: DataFrame, users: DataFrame, groups: DataFrame, warehouse: str,
                         load_dt=DEFAULT_LOAD_DT) -> DataFrame:
    """Rebuild staging, rejects, link and satellite in ``warehouse`` from delivered ``lines``.

    ``lines`` is ``(file_name, line_no, line)`` from the line table or from raw files
    (:func:`vaultflow.sources.delivery.read_delivered_lines`); ``users`` and ``groups``
    are the registries with an ``id`` column.  Returns each table's row count.
    """
    spark = lines.sparkSession
    tables = WorkTables(spark, "parsed-lines")
    parsed = parse_once(lines, tables)
    paths = rebuild_from_parsed(parsed, users, groups, warehouse, load_dt)
    tables.drop(parsed)
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(p).groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("row_count"))
        for name, p in paths.items()])


def rebuild_from_parsed(parsed: DataFrame, users: DataFrame, groups: DataFrame, warehouse: str,
                        load_dt=DEFAULT_LOAD_DT) -> dict[str, str]:
    """Replace staging and rejects, then the link and the satellite; returns the tables' paths.

    Missing tables are created first.  Every step replaces its table from a fully computed
    result, so rerunning after a stop at any point ends with the same tables.
    """
    paths = {name: f"{warehouse}/{name}" for name in VAULT_TABLES}
    create_vault_tables(parsed.sparkSession, paths)
    staged, _ = replace_staging(parsed, paths["group_log"], paths["group_log_rej"])
    known_users = users.select(F.col("id").alias("user_id"))
    known_groups = groups.select(F.col("id").alias("group_id"))
    events = staged.select(*GROUP_LOG_COLUMNS)
    store_full_load(vault.load_link_user_group_activity(events, known_users, known_groups, load_dt),
                    vault.load_satellite_auth_history(events, known_users, known_groups, load_dt),
                    vault.unresolved_events(events, known_users, known_groups), warehouse, load_dt)
    return paths


def publish_vault(lines: DataFrame, users: DataFrame, groups: DataFrame, root: str,
                  load_dt=DEFAULT_LOAD_DT) -> int:
    """Publish the four tables of a refresh as one version in ``root``; returns its number.

    Unlike :func:`refresh_vault_tables`, nothing is renamed, so readers of a version always see
    tables that belong together, also on object storage (:mod:`vaultflow.sources.versions`).
    """
    spark = lines.sparkSession
    tables = WorkTables(spark, "parsed-lines")
    parsed = parse_once(lines, tables)
    events = delivery.accepted_rows(parsed)
    known = users.select(F.col("id").alias("user_id")), groups.select(F.col("id").alias("group_id"))
    number = versions.publish(spark, root, {
        "group_log": events.withColumn(STAGING_PARTITION, F.col("datetime").cast("date")),
        "group_log_rej": delivery.rejected_lines(parsed),
        "l_user_group_activity": vault.load_link_user_group_activity(events, *known, load_dt),
        "s_auth_history": vault.load_satellite_auth_history(events, *known, load_dt),
    }, partition_by={"group_log": [STAGING_PARTITION]})
    tables.drop(parsed)
    return number


def publish_vault_versions(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                           first_before: str = FIRST_VERSION_BEFORE) -> DataFrame:
    """Publish the vault of the files delivered before a date, then that of all files.

    Returns the rows that readers of each version find in each table.
    """
    root = _warehouse(spark, warehouse)
    lines, users, groups = (read(spark, tables_dir) for read in (src.group_log_lines, src.chat_users, src.chat_groups))
    publish_vault(lines.filter(delivery.delivery_date("file_name") < F.lit(first_before).cast("date")), users, groups, root)
    publish_vault(lines, users, groups, root)
    current = versions.open_version(spark, root).number
    return reduce(DataFrame.unionByName, [
        versions.open_version(spark, root, number).table(name).groupBy().count().select(
            F.lit(number).alias("version"), F.lit(name).alias("table_name"), F.col("count").alias("row_count"),
            F.lit(number == current).alias("is_current"))
        for number in versions.versions(spark, root) for name in VAULT_TABLES])


def refresh_vault(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                  load_dt=DEFAULT_LOAD_DT) -> DataFrame:
    """One-run vault refresh from the delivered line table of ``tables_dir``."""
    return refresh_vault_tables(src.group_log_lines(spark, tables_dir), src.chat_users(spark, tables_dir),
                                src.chat_groups(spark, tables_dir), _warehouse(spark, warehouse), load_dt)


def create_vault_tables(spark: SparkSession, paths: dict[str, str]) -> list[str]:
    """Create each missing table of the refresh with its declared schema; idempotent."""
    ts, s, b = T.TimestampNTZType(), T.StringType(), T.LongType()
    schemas = {
        "group_log": T.StructType(GROUP_LOG_SCHEMA.fields + [T.StructField(STAGING_PARTITION, T.DateType())]),
        "group_log_rej": T.StructType([T.StructField("file_name", s), T.StructField("line_no", b),
                                       T.StructField("raw_line", s), T.StructField("reason", s)]),
        "l_user_group_activity": T.StructType([T.StructField(c, b) for c in vault.LINK_COLUMNS[:3]]
                                              + [T.StructField("load_dt", ts), T.StructField("load_src", s)]),
        "s_auth_history": T.StructType([T.StructField("hk_l_user_group_activity", b),
                                        T.StructField("user_id_from", b), T.StructField("event", s),
                                        T.StructField("event_dt", ts), T.StructField("load_dt", ts),
                                        T.StructField("load_src", s)]),
    }
    return [name for name, path in paths.items() if sinks.create_table(spark, path, schemas[name])]


# ---------------------------------------------------------------- the same results in SQL
# DuckDB statements of the same results over the source tables, used by the tests.

_PARSED_CTE = r"""
split AS (SELECT file_name, line_no, line, string_split(line, ',') AS f FROM group_log_lines),
fields AS (SELECT file_name, line_no, line, len(f) AS n, f[1] AS g, f[2] AS u, f[3] AS uf,
                  f[4] AS ev, f[5] AS ts FROM split),
typed AS (SELECT *,
  CASE WHEN regexp_full_match(g, '-?[0-9]+') THEN TRY_CAST(g AS BIGINT) END AS g_val,
  CASE WHEN regexp_full_match(u, '-?[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS u_val,
  CASE WHEN regexp_full_match(uf, '-?[0-9]+') THEN TRY_CAST(uf AS BIGINT) END AS uf_val,
  CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
       THEN TRY_CAST(ts AS TIMESTAMP) END AS ts_val
  FROM fields),
parsed AS (SELECT *,
  CASE WHEN n <> 5 OR (g <> '' AND g_val IS NULL) OR (u <> '' AND u_val IS NULL)
            OR (uf <> '' AND uf_val IS NULL) OR (ts <> '' AND ts_val IS NULL) THEN 'malformed'
       WHEN g = '' OR u = '' OR ev = '' OR ts = '' THEN 'null_required'
       WHEN length(ev) > 32 THEN 'too_long' END AS reason,
  TRY_CAST(regexp_extract(file_name, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS delivery_date
  FROM typed),
accepted AS (SELECT g_val AS group_id, u_val AS user_id, uf_val AS user_id_from, ev AS event,
                    ts_val AS datetime, file_name, line_no, delivery_date,
                    CAST(delivery_date - CAST(ts_val AS DATE) AS INTEGER) AS lag_days
             FROM parsed WHERE reason IS NULL)
"""

STAGE_GROUP_LOG_SQL = f"""
WITH {_PARSED_CTE}
SELECT group_id, user_id, user_id_from, event, datetime FROM accepted
"""

QUARANTINE_GROUP_LOG_REJECTS_SQL = f"""
WITH {_PARSED_CTE}
SELECT file_name, line_no, line AS raw_line, reason FROM parsed WHERE reason IS NOT NULL
"""

PROFILE_GROUP_LOG_FILES_SQL = """
SELECT file_name, count(*) AS line_count, CAST(sum(strlen(line) + 1) AS BIGINT) AS byte_size
FROM group_log_lines GROUP BY file_name
"""

REDELIVERED_GROUP_LOG_LINES_SQL = """
SELECT line, count(*) AS copies, count(DISTINCT file_name) AS files, min(file_name) AS first_file
FROM group_log_lines GROUP BY line HAVING count(*) > 1
"""

LATE_GROUP_LOG_LINES_SQL = f"""
WITH {_PARSED_CTE}
SELECT file_name, line_no, datetime AS event_dt, delivery_date, lag_days
FROM accepted WHERE lag_days > 1
"""

DAILY_DELIVERY_SUMMARY_SQL = f"""
WITH {_PARSED_CTE},
lagged AS (SELECT p.*, CAST(delivery_date - CAST(ts_val AS DATE) AS INTEGER) AS lag_days FROM parsed p)
SELECT delivery_date, count(DISTINCT file_name) AS files, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) - count(*) FILTER (WHERE reason IS NULL) AS rejected,
       count(*) FILTER (WHERE reason IS NULL AND lag_days > 1) AS late,
       CAST(count(*) - count(*) FILTER (WHERE reason IS NULL) AS DOUBLE) / count(*) AS reject_share
FROM lagged GROUP BY delivery_date
"""

OVERWRITE_STAGING_DAY_SQL = f"""
WITH {_PARSED_CTE}
SELECT group_id, user_id, user_id_from, event, datetime FROM group_log
WHERE CAST(datetime AS DATE) IS DISTINCT FROM DATE '{REDELIVERED_DAY}'
UNION ALL
SELECT group_id, user_id, user_id_from, event, datetime FROM accepted
WHERE CAST(datetime AS DATE) = DATE '{REDELIVERED_DAY}'
"""

REFRESH_VAULT_SQL = f"""
WITH {_PARSED_CTE},
resolved AS (SELECT * FROM accepted
             WHERE user_id IN (SELECT id FROM chat_users) AND group_id IN (SELECT id FROM chat_groups))
SELECT 'group_log' AS table_name, (SELECT count(*) FROM accepted) AS row_count
UNION ALL SELECT 'group_log_rej', (SELECT count(*) FROM parsed WHERE reason IS NOT NULL)
UNION ALL SELECT 'l_user_group_activity',
                 (SELECT count(*) FROM (SELECT DISTINCT user_id, group_id FROM resolved))
UNION ALL SELECT 's_auth_history', (SELECT count(*) FROM resolved)
"""

PUBLISH_VAULT_VERSIONS_SQL = f"""
WITH {_PARSED_CTE},
dated AS (SELECT 2 AS version, * FROM parsed
          UNION ALL SELECT 1, * FROM parsed WHERE delivery_date < DATE '{FIRST_VERSION_BEFORE}'),
resolved AS (SELECT version, u_val, g_val FROM dated WHERE reason IS NULL
             AND u_val IN (SELECT id FROM chat_users) AND g_val IN (SELECT id FROM chat_groups)),
counts AS (SELECT version, 'group_log' AS table_name, count(*) AS n FROM dated WHERE reason IS NULL GROUP BY ALL
           UNION ALL SELECT version, 'group_log_rej', count(*) FROM dated WHERE reason IS NOT NULL GROUP BY ALL
           UNION ALL SELECT version, 'l_user_group_activity', count(DISTINCT (u_val, g_val)) FROM resolved GROUP BY ALL
           UNION ALL SELECT version, 's_auth_history', count(*) FROM resolved GROUP BY ALL)
SELECT CAST(v AS INTEGER) AS version, t AS table_name, coalesce(n, 0) AS row_count, v = 2 AS is_current
FROM (SELECT unnest([1, 2]) AS v) CROSS JOIN (SELECT unnest(['group_log', 'group_log_rej', 'l_user_group_activity', 's_auth_history']) AS t)
LEFT JOIN counts ON version = v AND table_name = t
"""
