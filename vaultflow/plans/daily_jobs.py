"""Jobs along the delivery dates of the log: daily vault loads and trends between loads.

A delivery date is the ``dt=`` date in a delivered file's name; each is one load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from vaultflow.functions.keys import hash_key, hash_key_sql
from vaultflow.functions.scalars import conversion_ratio
from vaultflow.operators import conversion as conv
from vaultflow.operators import vault
from vaultflow.plans.ingest_jobs import _PARSED_CTE
from vaultflow.plans.vault_jobs import HELD_AT, HELD_TABLE, LOAD_DATE, known_ids
from vaultflow.session import WorkTables, spread_by, work_dir
from vaultflow.sources import delivery, sinks
from vaultflow.sources import tables as src
from vaultflow.sources.tables import GROUP_LOG_COLUMNS

REFRESH_DATE = "2024-06-01"
ALWAYS = "0001-01-01"      # stands for an unknown registration time


def orphan_trend_by_delivery_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids per delivery date, and per file, that the registries lack or only get later.

    An id is early if it was registered on a later calendar date than it was delivered.  Ids
    are dealt out to tasks once, reduced there to one row per file, and then meet the registries.
    """
    delivered = src.group_log_lines(spark, tables_dir).withColumn("delivery_date", delivery.delivery_date("file_name"))
    lines = delivery.parse_lines(delivered)
    ids = F.array(*[F.struct(F.lit(kind).alias("kind"), F.when(F.col("reason").isNull(), F.col(c)).alias("id"))
                    for kind, c in (("user", "user_id"), ("user", "user_id_from"), ("group", "group_id"))])
    sent = (lines.select("delivery_date", "file_name", F.explode(ids).alias("sent"))
            .select("delivery_date", "file_name", "sent.*").filter("id IS NOT NULL"))
    rows = 3 * delivered.count()
    sent = spread_by(sent, rows, "kind", "id").distinct()
    known = src.chat_users(spark, tables_dir).select(F.lit("user").alias("kind"), "id", "registration_dt") \
        .unionByName(src.chat_groups(spark, tables_dir).select(F.lit("group").alias("kind"), "id", "registration_dt"))
    # dealt out like the ids, so that these stay where they are
    registry = spread_by(known, rows, "kind", "id").groupBy("kind", "id").agg(
        F.min("registration_dt").cast("date").alias("registered"), F.lit(True).alias("known"))
    status = (F.when(F.col("known").isNull(), "unknown")
              .when(F.col("registered") > F.col("delivery_date"), "early"))
    judged = sent.join(registry, ["kind", "id"], "left").withColumn("status", status)
    per_date = judged.withColumn("file_name", F.lit(None).cast("string")).distinct()
    # files without any accepted id have a row as well
    files = delivered.select("delivery_date", "file_name").distinct()
    empty = files.unionByName(files.withColumn("file_name", F.lit(None).cast("string")))
    return judged.unionByName(per_date).unionByName(empty, allowMissingColumns=True).groupBy("delivery_date", "file_name").agg(*[
        F.count_if((F.col("status") == found) & (F.col("kind") == kind)).alias(f"{found}_{kind}s")
        for found in ("unknown", "early") for kind in ("user", "group")])


def group_conversion_trend(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The conversion report of the ``k`` oldest groups as of every delivery date.

    A user starts to count for a group on one date and never stops, so one pass over the log
    finds those dates, and running totals over the calendar give every report.
    """
    lines = src.group_log_lines(spark, tables_dir).withColumn(LOAD_DATE, delivery.delivery_date("file_name"))
    loads = lines.select(LOAD_DATE).filter(F.col(LOAD_DATE).isNotNull()).distinct()
    hub = vault.load_hub_groups(src.chat_groups(spark, tables_dir))
    cohort = [r.group_id for r in conv.oldest_groups(hub, k).select("group_id").collect()]
    users, _ = known_ids(spark, tables_dir)
    linked = (delivery.parse_lines(lines).filter(F.col("reason").isNull() & F.col(LOAD_DATE).isNotNull()
                                                 & F.col("group_id").isin(cohort))
              .groupBy("group_id", "user_id")
              .agg(F.min(LOAD_DATE).alias("linked"), F.min(F.when(F.col("event") == "add", F.col(LOAD_DATE))).alias("added"))
              .join(users, "user_id", "left_semi"))
    # a load holds the messages of the days before it
    wrote = src.dialogs(spark, tables_dir).groupBy(F.col("message_from").alias("user_id")).agg(
        F.date_add(F.min("message_ts").cast("date"), 1).alias("wrote"))
    both = F.when(F.col("wrote").isNotNull(), F.greatest("linked", "wrote"))
    starts = linked.join(wrote, "user_id", "left").select("group_id", F.explode(F.array(
        F.struct(F.col("added").alias(LOAD_DATE), F.lit(1).alias("adds"), F.lit(0).alias("writers")),
        F.struct(both.alias(LOAD_DATE), F.lit(0).alias("adds"), F.lit(1).alias("writers")))).alias("s")) \
        .select("group_id", "s.*").filter(F.col(LOAD_DATE).isNotNull())
    reports = loads.select(F.explode(F.array(*map(F.lit, cohort)).cast("array<bigint>")).alias("group_id"), LOAD_DATE,
                           F.lit(0).alias("adds"), F.lit(0).alias("writers"))
    until = Window.partitionBy("group_id").orderBy(LOAD_DATE)
    totals = starts.unionByName(reports).groupBy("group_id", LOAD_DATE).agg(
        F.sum("adds").alias("adds"), F.sum("writers").alias("writers")).select(
        LOAD_DATE, hash_key("group_id").alias("hk_group_id"), F.sum("adds").over(until).alias("cnt_added_users"),
        F.sum("writers").over(until).alias("cnt_users_in_group_with_messages"))
    return (totals.join(loads, LOAD_DATE, "left_semi")
            .filter((F.col("cnt_added_users") > 0) & (F.col("cnt_users_in_group_with_messages") > 0))
            .withColumn("group_conversion", conversion_ratio("cnt_users_in_group_with_messages", "cnt_added_users")))


# ---------------------------------------------------------------- daily loads

def _days_stored(spark: SparkSession, path: str, column: str, before: dt.date) -> list[dt.date]:
    """Partitions of a table before a date, those without rows included."""
    return [day for day in map(dt.date.fromisoformat, sinks.partition_values(spark, path, column)) if day < before]


def load_deliveries(lines: DataFrame, users: DataFrame, groups: DataFrame, warehouse: str,
                    first: dt.date | None = None, last: dt.date | None = None) -> None:
    """Run the vault loads of all delivery dates from ``first`` to ``last``, in one pass.

    An event enters with the first load on which its user and group are both registered.
    Until then it waits in ``group_log_held``, whose partition ``held_at=<last>`` is the state
    after the run.  ``s_auth_history`` and ``l_user_group_activity`` have one partition per
    load date, and only those of this run are written.  So loading day by day or a year at
    once gives the same tables, and repeating a run changes nothing.  A run can't start
    within the dates of an earlier run, as no state was kept there: that raises ValueError.
    """
    ready = delivery.delivery_date("file_name")
    in_run = F.col("ready").isNotNull()
    if first is not None:
        in_run &= F.col("ready") >= F.lit(first)
    if last is not None:
        in_run &= F.col("ready") <= F.lit(last)
    files = lines.select("file_name").distinct().withColumn("ready", ready).filter(in_run)
    loads = sorted(r.ready for r in files.select("ready").distinct().collect())   # at most one per calendar day
    if loads:
        dated = lines.withColumn("ready", ready).filter(in_run)
        events = delivery.parse_lines(dated).filter(F.col("reason").isNull()).select(*GROUP_LOG_COLUMNS, "ready")
        _load_events(events, loads, users, groups, warehouse)


def load_history(events: DataFrame, users: DataFrame, groups: DataFrame, warehouse: str, load_date: dt.date) -> None:
    """Start a warehouse with all staged ``events`` as the load of ``load_date``.

    :func:`load_deliveries` goes on from there with later dates, by the same rules.
    """
    if _days_stored(events.sparkSession, f"{warehouse}/s_auth_history", LOAD_DATE, load_date):
        raise ValueError(f"{warehouse} holds loads from before {load_date}")
    _load_events(events.select(*GROUP_LOG_COLUMNS, F.lit(load_date).alias("ready")), [load_date], users, groups, warehouse)


def _load_events(events: DataFrame, loads: list[dt.date], users: DataFrame, groups: DataFrame, warehouse: str) -> None:
    """Run the loads of the dates ``loads`` over ``events``, each ready on one of them."""
    spark = events.sparkSession
    link_path, sat_path, held_path = (f"{warehouse}/{name}" for name in
                                      ("l_user_group_activity", "s_auth_history", HELD_TABLE))
    states = _days_stored(spark, held_path, HELD_AT, loads[0])
    loaded = _days_stored(spark, sat_path, LOAD_DATE, loads[0])
    if loaded and max(loaded) > max(states, default=dt.date.min):
        raise ValueError(f"{loads[0]} lies within an earlier run; start where that run started")
    if states:
        held = spark.read.schema(events.schema).parquet(f"{held_path}/{HELD_AT}={max(states)}")
        events = events.unionByName(held)
    tables = WorkTables(spark, "load-deliveries")
    # stored, as a join can only split an id with very many events if the other side comes from a scan
    registered = [tables.save(table.groupBy(F.col("id").alias(key)).agg(
        F.coalesce(F.min("registration_dt").cast("date"), F.lit(ALWAYS).cast("date")).alias(f"{key}_since")))
        for table, key in ((users, "user_id"), (groups, "group_id"))]
    known = events.join(registered[0], "user_id", "left").join(registered[1], "group_id", "left")
    ready = F.when(F.col("user_id_since").isNotNull() & F.col("group_id_since").isNotNull(),
                   F.greatest("ready", "user_id_since", "group_id_since"))
    enters = F.array_min(F.filter(F.array(*map(F.lit, loads)), lambda day: day >= F.col("enters_from")))
    counted = Observation()
    judged = tables.save(known.withColumn("enters_from", ready).withColumn(LOAD_DATE, enters)
                         .select(*GROUP_LOG_COLUMNS, "ready", LOAD_DATE).observe(counted, F.count(F.lit(1)).alias("rows")))
    entered = judged.filter(F.col(LOAD_DATE).isNotNull())
    # keys are computed once a pair, and the pairs are found in tasks of bounded size
    pairs = spread_by(entered.select("user_id", "group_id", LOAD_DATE), counted.get["rows"], "user_id", "group_id")
    link = _with_keys(pairs.groupBy("user_id", "group_id").agg(F.min(LOAD_DATE).alias(LOAD_DATE)))
    if sinks.table_exists(spark, link_path):
        earlier = spark.read.parquet(link_path).filter(F.col(LOAD_DATE) < F.lit(loads[0]))
        link = vault.new_keys_only(link, earlier, "hk_l_user_group_activity")
    satellite = _with_keys(entered.withColumnRenamed("datetime", "event_dt"))
    for rows, columns, path in ((link, vault.LINK_COLUMNS, link_path), (satellite, vault.SATELLITE_COLUMNS, sat_path)):
        _write_loads(vault.stamp_load(rows, F.col(LOAD_DATE)).select(*columns, LOAD_DATE), path, loads)
    (judged.filter(F.col(LOAD_DATE).isNull()).drop(LOAD_DATE)
     .write.mode("overwrite").parquet(f"{held_path}/{HELD_AT}={loads[-1]}"))
    for table in (judged, *registered):
        tables.drop(table)


def _with_keys(rows: DataFrame) -> DataFrame:
    """Adds the hash keys of user, group and link."""
    return rows.withColumns({"hk_user_id": hash_key("user_id"), "hk_group_id": hash_key("group_id")}).withColumn(
        "hk_l_user_group_activity", vault.link_key())


def _write_loads(rows: DataFrame, path: str, loads: list[dt.date]) -> None:
    """Replace the partitions of ``loads`` that ``rows`` has, once all rows are written.

    So ``rows`` may be computed from the partitions of earlier loads.
    """
    if len(loads) == 1:
        # as a constant, the date costs no shuffle and no sort
        rows = rows.withColumn(LOAD_DATE, F.lit(loads[0]))
    else:
        rows = rows.hint("rebalance", LOAD_DATE)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LOAD_DATE).parquet(path)


def _history_with_link_loads(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored satellite with the load time of each row's link."""
    link = spark.read.parquet(f"{warehouse}/l_user_group_activity").select(
        "hk_l_user_group_activity", F.col("load_dt").alias("link_load_dt"))
    return spark.read.parquet(f"{warehouse}/s_auth_history").join(link, "hk_l_user_group_activity").select(
        "hk_l_user_group_activity", "user_id_from", "event", "event_dt", "load_dt", "link_load_dt")


def load_vault_daily(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load all delivery dates; returns the satellite with the load time of each row's link."""
    warehouse = warehouse or work_dir(spark, "warehouse")
    load_deliveries(src.group_log_lines(spark, tables_dir), src.chat_users(spark, tables_dir),
                    src.chat_groups(spark, tables_dir), warehouse)
    return _history_with_link_loads(spark, warehouse)


def continue_vault_after_refresh(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                                 refresh_date: str = REFRESH_DATE) -> DataFrame:
    """Start with a full load of the staged log, then load the files delivered after it by date.

    Returns the satellite with the load time of each row's link.
    """
    warehouse = warehouse or work_dir(spark, "warehouse")
    users, groups = src.chat_users(spark, tables_dir), src.chat_groups(spark, tables_dir)
    day = dt.date.fromisoformat(refresh_date)
    load_history(src.group_log(spark, tables_dir), users, groups, warehouse, day)
    load_deliveries(src.group_log_lines(spark, tables_dir), users, groups, warehouse, day + dt.timedelta(days=1))
    return _history_with_link_loads(spark, warehouse)


# ---------------------------------------------------------------- the same results in SQL

_h = hash_key_sql

ORPHAN_TREND_BY_DELIVERY_DATE_SQL = f"""
WITH {_PARSED_CTE},
ids AS (SELECT delivery_date, file_name, 'u' AS kind, user_id AS id FROM accepted
        UNION SELECT delivery_date, file_name, 'u', user_id_from FROM accepted WHERE user_id_from IS NOT NULL
        UNION SELECT delivery_date, file_name, 'g', group_id FROM accepted),
reg AS (SELECT 'u' AS kind, id, min(registration_dt) AS since FROM chat_users GROUP BY id
        UNION ALL SELECT 'g', id, min(registration_dt) FROM chat_groups GROUP BY id),
judged AS (SELECT i.*, CASE WHEN r.id IS NULL THEN 'unknown'
                            WHEN CAST(r.since AS DATE) > i.delivery_date THEN 'early' END AS status
           FROM ids i LEFT JOIN reg r ON r.kind = i.kind AND r.id = i.id),
places AS (SELECT DISTINCT delivery_date, file_name, file_name AS shown FROM parsed
           UNION ALL SELECT DISTINCT delivery_date, file_name, NULL FROM parsed)
SELECT p.delivery_date, p.shown AS file_name,
       count(DISTINCT j.id) FILTER (WHERE status = 'unknown' AND kind = 'u') AS unknown_users,
       count(DISTINCT j.id) FILTER (WHERE status = 'unknown' AND kind = 'g') AS unknown_groups,
       count(DISTINCT j.id) FILTER (WHERE status = 'early' AND kind = 'u') AS early_users,
       count(DISTINCT j.id) FILTER (WHERE status = 'early' AND kind = 'g') AS early_groups
FROM places p LEFT JOIN judged j ON j.file_name = p.file_name GROUP BY 1, 2
"""

GROUP_CONVERSION_TREND_SQL = f"""
WITH {_PARSED_CTE},
loads AS (SELECT DISTINCT delivery_date AS d FROM parsed WHERE delivery_date IS NOT NULL),
cohort AS (SELECT id, min(registration_dt) AS since FROM chat_groups GROUP BY id
           ORDER BY since ASC NULLS LAST, id LIMIT 10),
state AS (SELECT l.d, a.* FROM loads l JOIN accepted a ON a.delivery_date <= l.d
          WHERE a.user_id IN (SELECT id FROM chat_users) AND a.group_id IN (SELECT id FROM cohort)),
adds AS (SELECT d, group_id, count(DISTINCT user_id) AS n FROM state WHERE event = 'add' GROUP BY ALL),
writers AS (SELECT s.d, group_id, count(DISTINCT user_id) AS n FROM state s
            JOIN (SELECT message_from, min(message_ts) AS ts FROM dialogs GROUP BY 1) m
              ON m.message_from = s.user_id AND m.ts < s.d GROUP BY ALL)
SELECT a.d AS load_date, {_h('group_id')} AS hk_group_id, a.n AS cnt_added_users,
       w.n AS cnt_users_in_group_with_messages, w.n::DOUBLE / a.n AS group_conversion
FROM adds a JOIN writers w USING (d, group_id)
"""

_REGISTERED = """
users AS (SELECT id, coalesce(CAST(min(registration_dt) AS DATE), DATE '0001-01-01') AS since
          FROM chat_users GROUP BY id),
groups AS (SELECT id, coalesce(CAST(min(registration_dt) AS DATE), DATE '0001-01-01') AS since
           FROM chat_groups GROUP BY id)"""

_ENTERED = f"""
entered AS (SELECT a.*, (SELECT min(d) FROM loads WHERE d >= greatest(a.ready, u.since, g.since)) AS load
            FROM events a JOIN users u ON u.id = a.user_id JOIN groups g ON g.id = a.group_id)
SELECT {_h(_h('user_id'), _h('group_id'))} AS hk_l_user_group_activity, user_id_from, event,
       datetime AS event_dt, CAST(load AS TIMESTAMP) AS load_dt,
       CAST(min(load) OVER (PARTITION BY user_id, group_id) AS TIMESTAMP) AS link_load_dt
FROM entered WHERE load IS NOT NULL
"""

LOAD_VAULT_DAILY_SQL = f"""
WITH {_PARSED_CTE}, {_REGISTERED},
loads AS (SELECT DISTINCT delivery_date AS d FROM parsed WHERE delivery_date IS NOT NULL),
events AS (SELECT *, delivery_date AS ready FROM accepted), {_ENTERED}"""

CONTINUE_VAULT_AFTER_REFRESH_SQL = f"""
WITH {_PARSED_CTE}, {_REGISTERED},
loads AS (SELECT DATE '{REFRESH_DATE}' AS d
          UNION SELECT delivery_date FROM parsed WHERE delivery_date > DATE '{REFRESH_DATE}'),
events AS (SELECT group_id, user_id, user_id_from, event, datetime, DATE '{REFRESH_DATE}' AS ready FROM group_log
           UNION ALL SELECT group_id, user_id, user_id_from, event, datetime, delivery_date
                     FROM accepted WHERE delivery_date > DATE '{REFRESH_DATE}'), {_ENTERED}"""
