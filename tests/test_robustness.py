"""Odd deliveries, split files, folder tables, reruns and clock changes."""

import datetime as dt
import random

import pytest

from vaultflow.functions.scalars import whole_seconds_between
from vaultflow.functions.text import words
from vaultflow.operators.near_duplicates import near_duplicate_clusters
from vaultflow.operators.sketches import bernoulli_sample
from vaultflow.operators.vault import load_dt_column
from vaultflow.plans import ingest_jobs, vault_jobs
from vaultflow.sources import delivery
from vaultflow.sources.tables import GROUP_LOG_LINES_SCHEMA, chat_groups, chat_users
from vaultflow.streaming import jobs as streaming_jobs


def test_second_incremental_load_appends_nothing(spark, data_root, scratch):
    for load in (vault_jobs.load_hub_users_incremental, vault_jobs.load_link_user_group_activity_incremental):
        folder = f"{data_root}/sf0.001"
        assert load(spark, folder, scratch).count() > 0
        assert load(spark, folder, scratch).count() == 0


def test_delivery_of_headers_only(spark, data_root, scratch):
    header = "group_id,user_id,user_id_from,event,datetime"
    spark.createDataFrame([("dt=2024-05-01/a.csv", 1, header)], GROUP_LOG_LINES_SCHEMA) \
        .write.parquet(f"{scratch}/in/group_log_lines.parquet")
    assert ingest_jobs.stage_group_log(spark, f"{scratch}/in", f"{scratch}/dwh").count() == 0
    assert ingest_jobs.quarantine_group_log_rejects(spark, f"{scratch}/in", f"{scratch}/dwh").count() == 1
    lines = spark.read.parquet(f"{scratch}/in/group_log_lines.parquet")
    users, groups = (read(spark, f"{data_root}/odd") for read in (chat_users, chat_groups))
    for _ in range(2):
        report = ingest_jobs.refresh_vault_tables(lines, users, groups, f"{scratch}/dwh")
        assert {r.table_name: r.row_count for r in report.collect()} == {
            "group_log": 0, "group_log_rej": 1, "l_user_group_activity": 0, "s_auth_history": 0}


def test_new_vault_tables_can_be_read(spark, scratch):
    paths = {name: f"{scratch}/{name}" for name in ("group_log", "group_log_rej", "l_user_group_activity", "s_auth_history")}
    assert ingest_jobs.create_vault_tables(spark, paths) == list(paths)
    assert ingest_jobs.create_vault_tables(spark, paths) == []
    assert all(spark.read.parquet(path).count() == 0 for path in paths.values())


def test_raw_files_read_in_splits(spark, tmp_path):
    lines = [f"{i},{i + 1},,add,2024-05-01 10:00:00".encode() for i in range(5000)]
    lines[7] = b"1,2,,\xff\xfe,2024-05-01 10:00:00"  # made up: not UTF-8
    lines[9] = b""
    for name, ending in (("a.csv", b"\n"), ("b.csv", b"")):
        (tmp_path / name).write_bytes(b"\n".join(lines) + ending)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = delivery.read_delivered_lines(spark, str(tmp_path)).collect()
        rejected = delivery.quarantine_rejects(spark, str(tmp_path)).collect()
        assert delivery.stage_csv(spark, str(tmp_path)).count() == 2 * 4998
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for name in ("a.csv", "b.csv"):
        numbered = {r.line_no: r.line for r in rows if r.file_name.endswith(name)}
        assert sorted(numbered) == list(range(1, 5001))
        assert all(numbered[n] == lines[n - 1].decode() for n in numbered if n != 8)
    assert sorted(r.line_no for r in rejected) == [8, 8, 10, 10]


def test_stream_reads_a_table_of_several_files(spark, data_root, scratch):
    whole = f"{data_root}/sf0.001"
    for table in ("group_log", "chat_users", "chat_groups"):
        spark.read.parquet(f"{whole}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    got = streaming_jobs.stream_dedup_group_log(spark, scratch)
    assert got.count() == spark.read.parquet(f"{whole}/group_log.parquet").distinct().count()


def test_values_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 01:00:00.5' a, TIMESTAMP_NTZ '2024-03-10 04:00:00' b").select(
            whole_seconds_between("a", "b").alias("up"), whole_seconds_between("b", "a").alias("down"),
            load_dt_column(dt.datetime(2024, 3, 10, 2, 30)).alias("loaded")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.up, row.down, row.loaded) == (10799, -10800, dt.datetime(2024, 3, 10, 2, 30))


def test_letters_are_lowered_one_by_one(spark):
    row = spark.createDataFrame([("İstanbul ΟΔΟΣ",)], "t string").select(words("t").alias("w")).first()
    assert row.w == ["istanbul", "οδοσ"]


def test_sample_does_not_depend_on_splits(spark, scratch):
    spark.range(20_000).repartition(1).write.option("parquet.block.size", 20_000).parquet(scratch + "/t")
    samples = []
    for size in ("10000", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sorted(r.id for r in bernoulli_sample(spark.read.parquet(scratch + "/t"), 0.1, 3).collect()))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] and 1700 < len(samples[0]) < 2300


@pytest.mark.parametrize("pairs", [10, 400])
def test_near_copies_meet_in_a_shared_template(spark, pairs):
    rng = random.Random(pairs)
    template = [f"t{i}" for i in range(60)]
    rows = []
    for k in range(pairs):
        own = [f"x{rng.randrange(10 ** 9)}" for _ in range(12)]
        rows += [(2 * k, " ".join(template + own)), (2 * k + 1, " ".join(template + own[:-1] + ["end"]))]
    found = near_duplicate_clusters(spark.createDataFrame(rows, "id long, t string"), "id", "t").collect()
    cluster = {r.id: r.cluster_id for r in found}
    together = sum(cluster.get(2 * k, -1) == cluster.get(2 * k + 1, -2) for k in range(pairs))
    assert together >= 0.95 * pairs
