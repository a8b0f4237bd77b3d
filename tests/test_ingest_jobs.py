import pytest

from vaultflow.plans import ingest_jobs as ij
from tests.sql_compare import assert_same, duck

CASES = [
    (ij.stage_group_log, ij.STAGE_GROUP_LOG_SQL),
    (ij.quarantine_group_log_rejects, ij.QUARANTINE_GROUP_LOG_REJECTS_SQL),
    (ij.profile_group_log_files, ij.PROFILE_GROUP_LOG_FILES_SQL),
    (ij.redelivered_group_log_lines, ij.REDELIVERED_GROUP_LOG_LINES_SQL),
    (ij.late_group_log_lines, ij.LATE_GROUP_LOG_LINES_SQL),
    (ij.daily_delivery_summary, ij.DAILY_DELIVERY_SUMMARY_SQL),
    (ij.overwrite_staging_day, ij.OVERWRITE_STAGING_DAY_SQL),
    (ij.refresh_vault, ij.REFRESH_VAULT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_raw_files_parse_like_fixture(spark, scratch):
    """Made-up delivery file with one bad line per rule (dirty on purpose for the test)."""
    from pyspark.sql import functions as F
    from vaultflow.sources import delivery
    text = ("group_id,user_id,user_id_from,event,datetime\n"
            "10,1,,add,2024-01-01 10:00:00\n"
            "10,2,1,add,2024-01-01 10:00:00.123456\n"
            "10,3,,kick,2024-01-02 00:00:00\n"
            "x,1,,add,2024-01-01 10:00:00\n"
            "10,,,add,2024-01-01 10:00:00\n"
            "10,1,abc,add,2024-01-01 10:00:00\n"
            "10,1,,add,2024-02-30 00:00:00\n"
            "10,1,,add\n"
            "10,1,,add,2024-01-01 10:00:00,extra\n"
            "10,1,,aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa,2024-01-01 10:00:00\n")
    path = f"{scratch}/dt=2024-01-03/part.csv"
    import os
    os.makedirs(os.path.dirname(path))
    with open(path, "w") as f:
        f.write(text)
    lines = delivery.read_delivered_lines(spark, f"{scratch}/dt=*/*.csv")
    parsed = delivery.parse_lines(lines)
    reasons = {r.line_no: r.reason for r in parsed.collect()}
    assert reasons == {1: "malformed", 2: None, 3: None, 4: None, 5: "malformed", 6: "null_required",
                       7: "malformed", 8: "malformed", 9: "malformed", 10: "malformed", 11: "too_long"}
    prof = delivery.profile_raw_files(spark, f"{scratch}/dt=*/*.csv").first()
    assert (prof.line_count, prof.byte_size) == (11, 371)
    assert parsed.filter(F.col("line_no") == 3).first().datetime.microsecond == 123456


def test_refresh_twice_gives_identical_tables(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    first = sorted(tuple(r) for r in ij.refresh_vault(spark, folder, warehouse=scratch).collect())
    tables = {n: sorted((tuple(r) for r in spark.read.parquet(f"{scratch}/{n}").collect()), key=repr)
              for n in ("group_log", "group_log_rej", "l_user_group_activity", "s_auth_history")}
    second = sorted(tuple(r) for r in ij.refresh_vault(spark, folder, warehouse=scratch).collect())
    assert first == second
    lines = spark.read.parquet(f"{folder}/group_log_lines.parquet").count()
    counts = dict(first)
    assert counts["group_log"] + counts["group_log_rej"] == lines
    for n, rows in tables.items():
        assert sorted((tuple(r) for r in spark.read.parquet(f"{scratch}/{n}").collect()), key=repr) == rows
