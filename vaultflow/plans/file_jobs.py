"""Loads that start from raw delivered files at any Hadoop URI."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.plans.ingest_jobs import parse_once, rebuild_from_parsed
from vaultflow.plans.vault_jobs import DEFAULT_LOAD_DT
from vaultflow.session import WorkTables
from vaultflow.sources import delivery, quoted_csv, sinks
from vaultflow.sources import tables as src

SOURCE_FILES = {src.CHAT_USERS: "users.csv", src.CHAT_GROUPS: "groups.csv", src.DIALOGS: "dialogs.csv"}


def _name_below(spark: SparkSession, folder: str) -> Column:
    """The part of ``file_name`` below ``folder``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    at = F.instr("file_name", root)
    return F.when(at > 0, F.substring("file_name", at + len(root), F.length("file_name"))).otherwise(F.col("file_name"))


def load_vault_from_files(spark: SparkSession, uri: str, users: DataFrame, groups: DataFrame, warehouse: str,
                          load_dt=DEFAULT_LOAD_DT) -> DataFrame:
    """Rebuild staging, rejects, link and satellite from the log files in the folder ``uri``.

    Returns what became of each file's lines: rejected, unresolved (unknown user or group) or
    loaded, and the distinct user-group pairs among the loaded ones.
    """
    lines = delivery.read_delivered_lines(spark, uri).withColumn("file_name", _name_below(spark, uri))
    tables = WorkTables(spark, "load-from-files")
    parsed = parse_once(lines, tables)
    rebuild_from_parsed(parsed, users, groups, warehouse, load_dt)
    accepted = F.col("reason").isNull()
    ids = parsed.select("file_name", accepted.alias("ok"), F.when(accepted, F.col("user_id")).alias("user_id"),
                        F.when(accepted, F.col("group_id")).alias("group_id"))
    per_pair = ids.groupBy("file_name", "ok", "user_id", "group_id").agg(F.count("*").alias("n"))
    for table, key in ((users, "user_id"), (groups, "group_id")):
        known = table.select(F.col("id").alias(key), F.lit(True).alias(f"{key}_known")).distinct()
        per_pair = per_pair.join(known, key, "left")
    loaded = F.col("user_id_known") & F.col("group_id_known")
    return per_pair.withColumn("loaded", F.coalesce(loaded, F.lit(False))).groupBy("file_name").agg(
        F.sum("n").alias("lines"), F.sum(F.when(F.col("ok"), 0).otherwise(F.col("n"))).alias("rejected"),
        F.sum(F.when(F.col("ok") & ~F.col("loaded"), F.col("n")).otherwise(0)).alias("unresolved"),
        F.sum(F.when(F.col("loaded"), F.col("n")).otherwise(0)).alias("loaded"),
        F.count_if("loaded").alias("pairs"))


def stage_source_files(spark: SparkSession, folder: str, warehouse: str) -> dict[str, DataFrame]:
    """Replace the staging tables of users, groups and messages from their CSV files.

    Each table ``<name>`` has its rejected records in ``<name>_rej``.  All are complete before
    any is replaced.  Returns the three staging tables by name.
    """
    work = WorkTables(spark, "source-files")
    staged = {}
    for name, file in SOURCE_FILES.items():
        records = quoted_csv.read_records(spark, f"{folder}/{file}").filter("record_no > 1")
        parsed = work.save(quoted_csv.parse_records(records, src.SCHEMAS[name]))
        good = parsed.filter(F.col("reason").isNull()).select(src.SCHEMAS[name].names)
        bad = parsed.filter(F.col("reason").isNotNull()).select("file_name", "record_no", "record", "reason")
        staged[f"{warehouse}/{name}"] = sinks.stage_table(good, f"{warehouse}/{name}")
        staged[f"{warehouse}/{name}_rej"] = sinks.stage_table(bad, f"{warehouse}/{name}_rej")
        work.drop(parsed)
    sinks.swap_in_all(spark, staged)
    return {name: spark.read.schema(src.SCHEMAS[name]).parquet(f"{warehouse}/{name}") for name in SOURCE_FILES}
