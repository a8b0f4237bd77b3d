"""Table layout jobs: how staging and vault tables are stored so later scans prune.

* staging by event date (one storage partition per calendar date),
* staging grouped into day, month and year partitions by age (calendar tiers),
* staging files sorted by (group, user) inside each date partition, so Parquet min/max
  statistics let a scan skip row groups,
* link and satellite in the same number of hash buckets on their shared key, so the join
  between them needs no shuffle.

Each job writes into ``warehouse`` (default: a fresh folder under the session's shared
checkpoint folder) and returns the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.functions.calendar import calendar_bucket, calendar_tier
from vaultflow.functions.keys import hash_key_sql as _h
from vaultflow.plans.vault_jobs import DEFAULT_LOAD_DT, build_vault
from vaultflow.session import work_dir
from vaultflow.sources import sinks
from vaultflow.sources import tables as src
from vaultflow.sources.tables import GROUP_LOG_COLUMNS

TIER_AS_OF = "2024-08-01"
TIER_MONTHS = 3
TIER_YEARS = 2
BUCKETS = 16
LINK_KEY = "hk_l_user_group_activity"


def _warehouse(spark: SparkSession, warehouse: str | None) -> str:
    return warehouse or work_dir(spark, "warehouse")


def write_staging_by_event_date(spark: SparkSession, tables_dir: str,
                                warehouse: str | None = None) -> DataFrame:
    """Store staging with one partition per event date, replacing the whole table."""
    path = f"{_warehouse(spark, warehouse)}/group_log_by_date"
    table = sinks.write_date_partitioned(src.group_log(spark, tables_dir), path, part_col="event_date")
    return table.select(*GROUP_LOG_COLUMNS, "event_date")


def calendar_bucket_of_event_dates(spark: SparkSession, tables_dir: str, as_of: str = TIER_AS_OF,
                                   months: int = TIER_MONTHS, years: int = TIER_YEARS) -> DataFrame:
    """Each distinct event date with its storage bucket and tier."""
    dates = src.group_log(spark, tables_dir).select(
        F.col("datetime").cast("date").alias("event_date")).distinct()
    return dates.select("event_date",
                        calendar_bucket("event_date", as_of, months, years).alias("bucket"),
                        calendar_tier("event_date", as_of, months, years).alias("tier"))


def write_staging_calendar_tiered(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                                  as_of: str = TIER_AS_OF) -> DataFrame:
    """Store staging in day, month and year partitions by age, at a new location."""
    path = f"{_warehouse(spark, warehouse)}/group_log_tiered"
    table = sinks.write_calendar_tiered(src.group_log(spark, tables_dir), path, as_of,
                                        months=TIER_MONTHS, years=TIER_YEARS)
    return table.select(*GROUP_LOG_COLUMNS, "bucket")


def write_sorted_staging(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store staging by event date with every file sorted by (group_id, user_id)."""
    path = f"{_warehouse(spark, warehouse)}/group_log_sorted"
    dated = src.group_log(spark, tables_dir).withColumn("event_date", F.col("datetime").cast("date"))
    table = sinks.write_sorted(dated, path, "event_date", ["group_id", "user_id"])
    return table.select(*GROUP_LOG_COLUMNS, "event_date")


def write_link_satellite_bucketed(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                                  buckets: int = BUCKETS) -> DataFrame:
    """Store link and satellite in ``buckets`` hash buckets on the link key; join them back.

    Both tables use Spark's bucketing function on ``hk_l_user_group_activity``, so the
    read-back join is planned without an exchange on either side.  The catalog has one entry
    for each table, which the next run replaces; files of earlier runs stay where they are.
    """
    wh = _warehouse(spark, warehouse)
    v = build_vault(spark, tables_dir)
    link_table, sat_table = "l_user_group_activity_bucketed", "s_auth_history_bucketed"
    sinks.write_hash_bucketed(v.link, link_table, f"{wh}/{link_table}", LINK_KEY, buckets)
    sinks.write_hash_bucketed(v.satellite, sat_table, f"{wh}/{sat_table}", LINK_KEY, buckets)
    return joined_bucketed(spark, link_table, sat_table)


def joined_bucketed(spark: SparkSession, link_table: str, sat_table: str) -> DataFrame:
    """Satellite rows with the link's user and group keys, from the bucketed tables.

    The sort-merge hint keeps the co-bucketed plan even when one side is small enough to
    broadcast, so neither table is redistributed whatever its size.
    """
    link = spark.table(link_table).select(LINK_KEY, "hk_user_id", "hk_group_id")
    sat = spark.table(sat_table)
    return sat.join(link.hint("merge"), on=LINK_KEY, how="inner").select(
        LINK_KEY, "hk_user_id", "hk_group_id", "user_id_from", "event", "event_dt", "load_dt", "load_src")


# ---------------------------------------------------------------- the same results in SQL

_BUCKET_SQL = f"""CASE
  WHEN year(DATE '{TIER_AS_OF}') - year(d) >= {TIER_YEARS} THEN CAST(date_trunc('year', d) AS DATE)
  WHEN (12 * year(DATE '{TIER_AS_OF}') + month(DATE '{TIER_AS_OF}')) - (12 * year(d) + month(d)) >= {TIER_MONTHS}
       THEN CAST(date_trunc('month', d) AS DATE)
  ELSE d END"""

_TIER_SQL = f"""CASE
  WHEN year(DATE '{TIER_AS_OF}') - year(d) >= {TIER_YEARS} THEN 'year'
  WHEN (12 * year(DATE '{TIER_AS_OF}') + month(DATE '{TIER_AS_OF}')) - (12 * year(d) + month(d)) >= {TIER_MONTHS}
       THEN 'month'
  ELSE 'day' END"""

WRITE_STAGING_BY_EVENT_DATE_SQL = """
SELECT group_id, user_id, user_id_from, event, datetime, CAST(datetime AS DATE) AS event_date FROM group_log
"""

CALENDAR_BUCKET_OF_EVENT_DATES_SQL = f"""
SELECT d AS event_date, {_BUCKET_SQL} AS bucket, {_TIER_SQL} AS tier
FROM (SELECT DISTINCT CAST(datetime AS DATE) AS d FROM group_log)
"""

WRITE_STAGING_CALENDAR_TIERED_SQL = f"""
SELECT group_id, user_id, user_id_from, event, datetime, {_BUCKET_SQL} AS bucket
FROM (SELECT *, CAST(datetime AS DATE) AS d FROM group_log)
"""

WRITE_SORTED_STAGING_SQL = WRITE_STAGING_BY_EVENT_DATE_SQL

WRITE_LINK_SATELLITE_BUCKETED_SQL = f"""
WITH resolved AS (SELECT * FROM group_log
                  WHERE user_id IN (SELECT id FROM chat_users) AND group_id IN (SELECT id FROM chat_groups))
SELECT {_h(_h('user_id'), _h('group_id'))} AS hk_l_user_group_activity, {_h('user_id')} AS hk_user_id,
       {_h('group_id')} AS hk_group_id, user_id_from, event, datetime AS event_dt,
       TIMESTAMP '{DEFAULT_LOAD_DT}' AS load_dt, 's3' AS load_src
FROM resolved
"""
