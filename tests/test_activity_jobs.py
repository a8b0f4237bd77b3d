import pytest

from vaultflow.plans import activity_jobs as aj
from tests.sql_compare import assert_same, duck

NAMES = ["daily_event_counts", "group_message_activity", "dialog_pair_counts",
         "messages_by_country_month", "inactive_groups", "user_activity_summary",
         "group_activity_summary", "duplicate_message_texts", "message_word_counts",
         "user_sessions", "monthly_user_flows", "group_keywords"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    assert_same(getattr(aj, name)(spark, folder), duck(folder), getattr(aj, name.upper() + "_SQL"))


def test_words_split_on_punctuation_and_emoji(spark):
    from vaultflow.functions.text import words, normalize_text
    row = spark.createDataFrame([("  Привет,мир! ABC🔥x2 \n",)], "t string").select(
        words("t").alias("w"), normalize_text("t").alias("n")).first()
    assert row.w == ["привет", "мир", "abc", "x2"]
    assert row.n == "привет,мир! abc🔥x2"
