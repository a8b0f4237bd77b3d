"""Physical-plan guards: built-in expressions only, no pair explosion, filters at the scan."""
import pytest

from vaultflow.plans import (activity_jobs, ingest_jobs, membership_jobs, quality_jobs, sketch_jobs,
                             vault_jobs)

LAZY_JOBS = [
    vault_jobs.group_conversion_report, vault_jobs.group_conversion_all_groups,
    vault_jobs.group_conversion_by_registration_month, vault_jobs.oldest_groups,
    ingest_jobs.profile_group_log_files, ingest_jobs.redelivered_group_log_lines,
    ingest_jobs.late_group_log_lines, ingest_jobs.daily_delivery_summary,
    quality_jobs.audit_group_log_foreign_keys, quality_jobs.audit_dialog_foreign_keys,
    quality_jobs.vault_integrity_summary, quality_jobs.events_before_group_registration,
    membership_jobs.membership_spells, membership_jobs.current_group_membership,
    membership_jobs.group_member_counts_daily, membership_jobs.group_retention_cohorts,
    membership_jobs.top_inviters, membership_jobs.first_message_after_join,
    activity_jobs.user_activity_summary, activity_jobs.group_activity_summary,
    activity_jobs.dialog_pair_counts, activity_jobs.message_word_counts,
    activity_jobs.duplicate_message_texts, activity_jobs.messages_by_country_month,
    sketch_jobs.approx_distinct_members_per_group, sketch_jobs.approx_daily_active_users,
    sketch_jobs.approx_heavy_hitter_groups, sketch_jobs.approx_message_length_quantiles,
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_plan_has_no_python_and_no_pair_explosion(spark, data_root, job):
    plan = plan_of(job(spark, f"{data_root}/sf0.001"))
    assert not [w for w in FORBIDDEN if w in plan], plan


def test_report_cohort_reaches_the_log_scan(spark, data_root):
    plan = plan_of(vault_jobs.group_conversion_report(spark, f"{data_root}/sf0.001"))
    scans = [line for line in plan.splitlines() if "group_log.parquet" in line]
    assert len(scans) == 1 and "In(group_id," in scans[0], scans


def test_scans_read_only_needed_columns(spark, data_root):
    plan = plan_of(quality_jobs.audit_group_log_foreign_keys(spark, f"{data_root}/sf0.001"))
    for line in plan.splitlines():
        if "chat_users.parquet" in line:
            assert "ReadSchema: struct<id:bigint>" in line, line
