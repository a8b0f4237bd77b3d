"""The line parser against a plain-Python statement of the same rules, on generated lines.

The lines are made up for the test: a mix of valid rows and rows broken on purpose.
"""
import datetime as dt
import random
import re

from vaultflow.sources import delivery

INT = re.compile(r"-?[0-9]+")
TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")


def is_bigint(text):
    return bool(INT.fullmatch(text)) and -2**63 <= int(text) <= 2**63 - 1


def is_time(text):
    if not TS.fullmatch(text):
        return False
    try:
        dt.datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def expected_reason(line):
    f = line.split(",")
    if len(f) != 5:
        return "malformed"
    g, u, uf, ev, ts = f
    if any(x != "" and not is_bigint(x) for x in (g, u, uf)) or (ts != "" and not is_time(ts)):
        return "malformed"
    if "" in (g, u, ev, ts):
        return "null_required"
    if len(ev) > 32:
        return "too_long"
    return None


def random_line(rng):
    ints = ["1", "-7", "0009", "9223372036854775807", "9223372036854775808", "-9223372036854775808",
            "x", "1.5", "1e2", " 1", "", "null", "+3", "١٢"]
    times = ["2024-01-01 10:00:00", "2024-02-29 23:59:59.5", "2023-02-29 00:00:00",
             "2024-13-01 00:00:00", "2024-01-01 24:00:00", "2024-01-01T10:00:00", "2024-01-01",
             "2024-01-01 10:00:00.1234567", "", "2024-06-15 08:30:00.000001", "1999-12-31 23:59:60"]
    events = ["add", "leave", "create", "ADD", " add", "", "удалён", "e" * 32, "ё" * 33, "kick🔥"]
    def pick(good, options):
        return good if rng.random() < 0.7 else rng.choice(options)

    fields = [pick("42", ints), pick("4100000001", ints), pick("", ints), pick("add", events),
              pick("2024-05-01 10:00:00", times)]
    if rng.random() < 0.1:
        fields = fields[:rng.randint(0, 4)]
    if rng.random() < 0.05:
        fields.append("extra")
    return ",".join(fields)


def test_parser_matches_rules_on_generated_lines(spark):
    rng = random.Random(20240601)
    lines = [random_line(rng) for _ in range(3000)]
    df = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    parsed = {r.line_no: r for r in delivery.parse_lines(df).collect()}
    for i, line in enumerate(lines, 1):
        assert parsed[i].reason == expected_reason(line), (line, parsed[i].reason)
    accepted = delivery.accepted_rows(delivery.parse_lines(df)).count()
    rejected = delivery.rejected_lines(delivery.parse_lines(df)).count()
    assert accepted + rejected == len(lines)
    assert accepted > 100 and rejected > 100
