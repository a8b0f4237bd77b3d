"""Streaming jobs: final results equal the batch answers, including across restarts."""
import pytest
from pyspark.sql import functions as F

from vaultflow.plans import ingest_jobs, membership_jobs, vault_jobs
from vaultflow.sources.tables import GROUP_LOG_SCHEMA
from vaultflow.streaming import jobs as sj
from vaultflow.streaming import sinks
from vaultflow.streaming.sources import delivered_file_stream, folder_stream
from tests.sql_compare import assert_same, duck

CASES = [
    (sj.stream_stage_group_log, ingest_jobs.STAGE_GROUP_LOG_SQL),
    (sj.stream_hourly_event_counts, sj.STREAM_HOURLY_EVENT_COUNTS_SQL),
    (sj.stream_dedup_group_log, sj.STREAM_DEDUP_GROUP_LOG_SQL),
    (sj.stream_current_membership, membership_jobs.CURRENT_GROUP_MEMBERSHIP_SQL),
    (sj.stream_group_post_counts, sj.STREAM_GROUP_POST_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, data_root, job, sql):
    folder = f"{data_root}/odd"
    assert_same(job(spark, folder), duck(folder), sql)


def test_link_streams_match_batch_loads(spark, data_root):
    folder = f"{data_root}/odd"
    keys = ["hk_l_user_group_activity", "hk_user_id", "hk_group_id", "load_src"]
    link = sj.stream_link_upsert(spark, folder)
    assert link.count() == link.select("hk_l_user_group_activity").distinct().count()
    batch = vault_jobs.build_vault(spark, folder).link
    assert link.select(keys).exceptAll(batch.select(keys)).count() == 0
    assert batch.select(keys).exceptAll(link.select(keys)).count() == 0
    mkeys = ["hk_l_user_message", "hk_user_id", "hk_message_id", "load_src"]
    msg = sj.stream_user_message_link(spark, folder)
    expected = vault_jobs.build_vault(spark, folder).user_message
    assert msg.select(mkeys).exceptAll(expected.select(mkeys)).count() == 0
    assert expected.select(mkeys).exceptAll(msg.select(mkeys)).count() == 0


def _split_input(spark, data_root, scratch, name, parts):
    """Writes the table as several files (shuffled rows), as if delivered in pieces."""
    df = spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
    landing = f"{scratch}/landing_all"
    df.orderBy(F.rand(11)).repartition(parts).write.parquet(landing)
    import glob
    return df.schema, sorted(glob.glob(f"{landing}/part-*.parquet"))


def _restart_run(spark, scratch, schema, files, start, sink_name):
    import os
    import shutil
    live = f"{scratch}/live"
    ck = f"{scratch}/ck_{sink_name}"
    sink = f"{scratch}/{sink_name}"
    half = len(files) // 2
    os.makedirs(live, exist_ok=True)
    for f in files[:half]:
        shutil.copy(f, f"{live}/{os.path.basename(f)}")
    start(folder_stream(spark, live, schema, max_files=1), sink, ck).awaitTermination()
    first_batches = len(sinks.batch_ids(spark, sink))
    for f in files[half:]:
        shutil.copy(f, f"{live}/{os.path.basename(f)}")
    start(folder_stream(spark, live, schema, max_files=1), sink, ck).awaitTermination()
    # a third run with nothing new must not add anything
    start(folder_stream(spark, live, schema, max_files=1), sink, ck).awaitTermination()
    assert first_batches == half and len(sinks.batch_ids(spark, sink)) == len(files)
    return sink


def test_membership_stream_survives_restart(spark, data_root, scratch):
    schema, files = _split_input(spark, data_root, scratch, "group_log", 6)
    sink = _restart_run(spark, scratch, schema, files, sj.start_current_membership, "members")
    assert_same(sj.read_current_membership(spark, sink), duck(f"{data_root}/sf0.01"),
                membership_jobs.CURRENT_GROUP_MEMBERSHIP_SQL)


def test_membership_changes_reach_the_sink_as_upserts_and_deletes(spark, scratch):
    # made-up events: user 1 joins and leaves; then a leave that arrives late falls between user 2's two entries
    at = "2024-05-0{} 10:00:00".format
    batches = [[(7, 1, None, "add", at(1)), (7, 2, None, "add", at(1)), (7, 2, 9, "add", at(5))],
               [(7, 1, None, "leave", at(2)), (7, 2, None, "leave", at(3))]]
    for rows in batches:
        (spark.createDataFrame(rows, "group_id long, user_id long, user_id_from long, event string, datetime string")
         .withColumn("datetime", F.col("datetime").cast("timestamp_ntz")).select(*(F.col(f.name).cast(f.dataType) for f in GROUP_LOG_SCHEMA))
         .coalesce(1).write.mode("append").parquet(f"{scratch}/group_log.parquet"))
        out = sj.stream_current_membership(spark, scratch, folder=f"{scratch}/run")
    assert [(r.user_id, r.joined_at.day, r.invited_by) for r in out.collect()] == [(2, 5, 9)]
    log = spark.read.parquet(f"{scratch}/run/sink")
    assert sorted((r._batch, r.user_id, r._op) for r in log.collect()) == [
        (0, 1, "upsert"), (0, 2, "upsert"), (1, 1, "delete"), (1, 2, "upsert")]


def test_dedup_and_counts_survive_restart(spark, data_root, scratch):
    schema, files = _split_input(spark, data_root, scratch, "group_log", 5)
    sink = _restart_run(spark, scratch, schema, files, sj.start_dedup, "dedup")
    assert_same(sinks.read_appended(spark, sink, ["group_id", "user_id", "user_id_from", "event", "datetime"]),
                duck(f"{data_root}/sf0.01"), sj.STREAM_DEDUP_GROUP_LOG_SQL)


def test_delivered_files_stream_keeps_line_numbers(spark, scratch):
    import os
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    # made-up delivery files for the test
    with open(f"{landing}/dt=2024-05-02_a.csv", "w") as f:
        f.write("group_id,user_id,user_id_from,event,datetime\n10,1,,add,2024-05-01 10:00:00\n10,x,,add,2024-05-01 10:00:00\n")
    with open(f"{landing}/dt=2024-05-03_b.csv", "w") as f:
        f.write("11,2,1,add,2024-05-02 10:00:00.5\n")
    q = (delivered_file_stream(spark, landing).writeStream.format("memory").queryName("landed")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    rows = sorted((r.file_name.rsplit("/", 1)[1], r.line_no, r.line) for r in spark.table("landed").collect())
    assert [(f, n) for f, n, _ in rows] == [("dt=2024-05-02_a.csv", 1), ("dt=2024-05-02_a.csv", 2),
                                            ("dt=2024-05-02_a.csv", 3), ("dt=2024-05-03_b.csv", 1)]


def test_landing_files_stream_into_staging_and_rejects(spark, scratch):
    import os
    from vaultflow.sources import delivery
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    # made-up delivery files, with a header and broken lines on purpose
    files = {
        "dt=2024-05-02/a.csv": "group_id,user_id,user_id_from,event,datetime\n"
                               "10,1,,add,2024-05-01 10:00:00\n10,x,,add,2024-05-01 10:00:00\n",
        "dt=2024-05-03/b.csv": "11,2,1,add,2024-05-02 10:00:00.5\n11,2,1,add,2024-05-02 10:00:00.5\n",
        "dt=2024-05-04/c.csv": "12,3,,leave,2024-05-03 09:00:00\n12,,,add,2024-05-03 09:00:00\n",
    }
    names = sorted(files)
    for name in names[:2]:
        os.makedirs(os.path.dirname(f"{landing}/{name}"), exist_ok=True)
        with open(f"{landing}/{name}", "w") as f:
            f.write(files[name])
    staging, rejects, ck = f"{scratch}/staging", f"{scratch}/rejects", f"{scratch}/ck"
    from vaultflow.streaming.sources import delivered_file_stream
    sj.start_stage_lines(delivered_file_stream(spark, f"{landing}/*/*.csv", max_files=1),
                         staging, rejects, ck).awaitTermination()
    os.makedirs(os.path.dirname(f"{landing}/{names[2]}"), exist_ok=True)
    with open(f"{landing}/{names[2]}", "w") as f:
        f.write(files[names[2]])
    sj.start_stage_lines(delivered_file_stream(spark, f"{landing}/*/*.csv", max_files=1),
                         staging, rejects, ck).awaitTermination()
    batch = delivery.parse_lines(delivery.read_delivered_lines(spark, f"{landing}/*/*.csv"))
    got = sorted(map(repr, sinks.read_appended(spark, staging, delivery.GROUP_LOG_COLUMNS).collect()))
    assert got == sorted(map(repr, delivery.accepted_rows(batch).collect()))
    got_rej = sorted((r.line_no, r.reason) for r in spark.read.parquet(rejects).collect())
    assert got_rej == [(1, "malformed"), (2, "null_required"), (3, "malformed")]
    assert len(sinks.batch_ids(spark, staging)) == 3


def test_a_bad_byte_in_a_streamed_file_costs_one_line(spark, scratch):
    import os
    os.makedirs(f"{scratch}/landing")
    # a made-up delivery file; the second line has a byte that is not UTF-8
    with open(f"{scratch}/landing/dt=2024-05-02_a.csv", "wb") as f:
        f.write("10,1,,añadir,2024-05-01 10:00:00\n".encode() + b"10,2,,a\xffd,2024-05-01 10:00:00\n"
                + b"10,3,,add,2024-05-01 10:00:00\n")
    sj.start_stage_lines(delivered_file_stream(spark, f"{scratch}/landing"), f"{scratch}/staging", f"{scratch}/rejects",
                         f"{scratch}/ck").awaitTermination()
    assert sorted((r.user_id, r.event) for r in spark.read.parquet(f"{scratch}/staging").collect()) == [
        (1, "añadir"), (3, "add")]
    assert [(r.line_no, r.reason) for r in spark.read.parquet(f"{scratch}/rejects").select("line_no", "reason").collect()] == [
        (2, "malformed")]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_streams_go_on_where_they_ended(spark, data_root, scratch, job, sql):
    """The table is a folder of part files; half of them arrive after the first run."""
    name = {"stream_stage_group_log": "group_log_lines", "stream_group_post_counts": "dialogs"}.get(
        job.__name__, "group_log")
    table = spark.read.parquet(f"{data_root}/odd/{name}.parquet").withColumn("_late", F.rand(3) < 0.5).cache()
    for late in (False, True):
        table.filter(F.col("_late") == late).drop("_late").repartition(3).write.mode("append").parquet(
            f"{scratch}/tables/{name}.parquet")
        out = job(spark, f"{scratch}/tables", folder=f"{scratch}/run")
    table.unpersist()
    assert_same(out, duck(f"{data_root}/odd"), sql)


def test_stream_without_rows_gives_an_empty_table(spark, scratch):
    spark.createDataFrame([], GROUP_LOG_SCHEMA).write.parquet(f"{scratch}/group_log.parquet")
    assert sj.stream_current_membership(spark, scratch).count() == 0
    assert sj.stream_dedup_group_log(spark, scratch).count() == 0
