"""Loads from raw files that span several splits, with texts that are hard to quote."""
import datetime as dt
import os
import random

import pytest

from vaultflow.plans import file_jobs as fj
from vaultflow.sources import quoted_csv
from vaultflow.sources import tables as src


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def field(value) -> str:
    if value is None:
        return ""
    if isinstance(value, str):
        return '"' + value.replace('"', '""') + '"'
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(value).lower()


def write_csv(path, names, rows):
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(",".join(names) + "\n" + "".join(",".join(map(field, r)) + "\n" for r in rows))


def test_source_files_keep_every_text(spark, scratch, small_splits):
    # made-up messages of quotes, commas, all line breaks, spaces, backslashes and rare characters
    rng = random.Random(5)
    pieces = ['"', '""', ",", "\n", "\r\n", "\r", " ", "\\", "\\n", '\\"', "é", " ", "\u0085", "\x00", "😀", "#", "null", "a"]
    texts = [None, "", " ", '"', "\n", "\n\n", ",", "x" * 9000 + "\n" * 5] + [
        "".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(800)]
    when = dt.datetime(2024, 3, 31, 2, 30, 0, 120)
    messages = [(i, when, 1, None if i % 2 else 2, t, None) for i, t in enumerate(texts)]
    users = [(1, 'Ann "A", jr.\n', when, None, 30), (2, "", None, "", None)]
    groups = [(10, 1, " g ", when, True), (11, 2, "h", None, False)]
    for name, rows in ((src.DIALOGS, messages), (src.CHAT_USERS, users), (src.CHAT_GROUPS, groups)):
        write_csv(f"{scratch}/{fj.SOURCE_FILES[name]}", src.SCHEMAS[name].names, rows)
    with open(f"{scratch}/users.csv", "ab") as out:      # three records that can't be loaded
        out.write(b'x,"n",,,\n3,"too few"\n4,"\xff",,,\n')
    staged = fj.stage_source_files(spark, scratch, f"{scratch}/wh")
    assert quoted_csv.read_records(spark, f"{scratch}/dialogs.csv").count() == len(texts) + 1
    got = {r.message_id: tuple(r) for r in staged[src.DIALOGS].collect()}
    assert len(got) == len(messages) and [m for m in messages if got[m[0]] != m] == []
    assert sorted(map(tuple, staged[src.CHAT_USERS].collect())) == users
    assert sorted(map(tuple, staged[src.CHAT_GROUPS].collect())) == groups
    assert spark.read.parquet(f"{scratch}/wh/chat_users_rej").count() == 3


def test_every_line_of_the_log_files_is_accounted_for(spark, scratch, small_splits):
    # made-up log: known users 1 to 5, unknown user 9, broken lines and bytes that are not UTF-8
    good = [f"10,{1 + i % 5},,add,2024-05-01 00:00:{i % 60:02d}" for i in range(700)]
    files = {"dt=2024-05-02/a.csv": "\n".join(good + ["10,9,,add,2024-05-01 00:00:00", "", "1,2"]).encode() + b"\n",
             "b.csv": b"10,1,,\xff,2024-05-01 00:00:00\n11,1,,add,2024-05-01 00:00:00"}
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/raw/{name}"), exist_ok=True)
        with open(f"{scratch}/raw/{name}", "wb") as out:
            out.write(content)
    users, groups = (spark.createDataFrame([(i,) for i in ids], "id bigint") for ids in (range(1, 6), [10]))
    out = fj.load_vault_from_files(spark, f"{scratch}/raw", users, groups, f"{scratch}/wh").collect()
    assert sorted(map(tuple, out)) == [("b.csv", 2, 1, 1, 0, 0), ("dt=2024-05-02/a.csv", 703, 2, 1, 700, 5)]
    assert spark.read.parquet(f"{scratch}/wh/s_auth_history").count() == 700
    rejects = spark.read.parquet(f"{scratch}/wh/group_log_rej").select("file_name", "line_no").collect()
    assert sorted(map(tuple, rejects)) == [("b.csv", 1), ("dt=2024-05-02/a.csv", 702), ("dt=2024-05-02/a.csv", 703)]
