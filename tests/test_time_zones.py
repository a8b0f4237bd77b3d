"""Zone-free timestamps must give the same answers whatever the session time zone is."""
import pytest

from vaultflow.plans import activity_jobs, layout_jobs, membership_jobs, quality_jobs
from vaultflow.streaming import jobs as streaming_jobs

JOBS = [activity_jobs.daily_event_counts, activity_jobs.inactive_groups,
        membership_jobs.group_retention_cohorts, membership_jobs.time_to_first_join,
        quality_jobs.events_before_group_registration, layout_jobs.calendar_bucket_of_event_dates,
        streaming_jobs.stream_hourly_event_counts, membership_jobs.group_member_counts_daily]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_every_session_zone(spark, data_root, job):
    folder = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(map(repr, job(spark, folder).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
