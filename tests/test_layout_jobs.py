import glob
import os

import pyarrow.parquet as pq
import pytest

from vaultflow.plans import layout_jobs as lj
from tests.sql_compare import assert_same, duck

NAMES = ["write_staging_by_event_date", "calendar_bucket_of_event_dates",
         "write_staging_calendar_tiered", "write_sorted_staging", "write_link_satellite_bucketed"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    assert_same(getattr(lj, name)(spark, folder), duck(folder), getattr(lj, name.upper() + "_SQL"))


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_one_partition_per_date_and_sorted_files(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    out = lj.write_sorted_staging(spark, folder, warehouse=scratch)
    dates = {r.event_date for r in out.select("event_date").distinct().collect()}
    dirs = [d for d in os.listdir(f"{scratch}/group_log_sorted") if d.startswith("event_date=")]
    assert len(dirs) == len(dates)
    for f in glob.glob(f"{scratch}/group_log_sorted/event_date=*/*.parquet"):
        t = pq.read_table(f, columns=["group_id", "user_id"]).to_pylist()
        keys = [(r["group_id"], r["user_id"]) for r in t]
        assert keys == sorted(keys)


def test_calendar_tier_fixture(spark):
    import datetime as dt
    from vaultflow.functions.calendar import calendar_bucket, calendar_tier
    rows = [(dt.date(2024, 3, 5),), (dt.date(2023, 12, 2),), (dt.date(2023, 11, 30),),
            (dt.date(2023, 1, 20),), (dt.date(2022, 12, 31),)]
    df = spark.createDataFrame(rows, "d date")
    got = [(r.b, r.t) for r in df.select(calendar_bucket("d", "2024-02-15").alias("b"),
                                         calendar_tier("d", "2024-02-15").alias("t")).collect()]
    assert got == [(dt.date(2024, 3, 5), "day"), (dt.date(2023, 12, 2), "day"),
                   (dt.date(2023, 11, 1), "month"), (dt.date(2023, 1, 1), "month"),
                   (dt.date(2022, 1, 1), "year")]


def test_bucketed_join_has_no_exchange(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    df = lj.write_link_satellite_bucketed(spark, folder, warehouse=scratch)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan, plan
    assert df.count() > 0


def test_overwrite_partition_replaces_an_emptied_day(spark, scratch):
    import datetime as dt
    from pyspark.sql import functions as F
    from vaultflow.sources import sinks
    rows = [(1, dt.date(2024, 6, 14)), (2, dt.date(2024, 6, 15)), (3, dt.date(2024, 6, 15))]
    df = spark.createDataFrame(rows, "v bigint, d date")
    path = f"{scratch}/t"
    df.write.partitionBy("d").parquet(path)
    out = sinks.overwrite_partition(df.filter(F.col("v") < 0), path, "d", dt.date(2024, 6, 15))
    assert sorted(r.v for r in out.collect()) == [1]
    out = sinks.overwrite_partition(spark.createDataFrame([(9, dt.date(2024, 6, 14))], "v bigint, d date"),
                                    path, "d", dt.date(2024, 6, 14))
    assert sorted(r.v for r in out.collect()) == [9]
