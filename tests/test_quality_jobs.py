import pytest

from vaultflow.plans import quality_jobs as qj
from tests.sql_compare import assert_same, duck

NAMES = ["check_group_log_columns", "audit_group_log_foreign_keys", "audit_satellite_inviters",
         "audit_hub_keys", "audit_link_keys", "audit_dialog_foreign_keys", "audit_group_admins",
         "group_log_duplicate_rows", "group_log_event_values", "events_before_group_registration",
         "vault_integrity_summary"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    job = getattr(qj, name)
    assert_same(job(spark, folder), duck(folder), getattr(qj, name.upper() + "_SQL"))


def test_check_columns_flags_injected_rows(spark):
    from vaultflow.operators import quality
    rows = [(1, 2, None, "add", None), (1, None, None, "add", None), (1, 2, None, "x" * 33, None),
            (1, 2, None, "ё" * 32, None)]
    df = spark.createDataFrame(rows, "group_id bigint, user_id bigint, user_id_from bigint, "
                                     "event string, datetime timestamp_ntz")
    df = df.fillna({"group_id": 0}).withColumn("datetime", df.datetime)
    out = quality.check_columns(df, ("group_id", "user_id", "event"), {"event": 32}).collect()
    assert sorted(r.reason for r in out) == ["null_required", "too_long"]
