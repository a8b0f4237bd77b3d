"""Certain finds against Python's own regular expressions, on texts made up for the test."""

import hashlib
import random
import re

from vaultflow.llm.pii import KINDS, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# invented; none of these belongs to a person
PIECES = ["a", "b.c", "_", "\x01", "%", "@", "@@", ".", "-", " ", "  ", "\n", "+", "+1", "(", ")", "7", "25", "255", "256", "007", "é",
          "🙂", "x@y.z", "1.2.3.4", "10.0.0.1.9.8.7.6", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-0199",
          "call (555) 010-0199", 'token = "0a1b2c3d4e5f60718293"', "joe [at] example.org", "00000000000000000"]


def certain(kind, hit):
    digits = [int(c) for c in hit if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in hit.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def brute(text):
    spans = [[(k, m.start(), m.end()) for m in re.finditer(PLAIN[k], text or "") if certain(k, m[0])] for k in KINDS]
    joined = ",".join(f"{k}:{a}:{b}" for found in spans for k, a, b in found)
    return (*map(len, spans), hashlib.sha256(joined.encode()).hexdigest()), joined


def test_certain_finds_match_plain_patterns(spark):
    rng = random.Random(2)
    texts = [None, "", "9" * 30_000, "a" * 30_000, "1 " * 20_000, "a.b" * 5000 + "@c" + ".d" * 5000, "+" * 5000]
    texts += ["".join(rng.choice(PIECES) for _ in range(rng.randint(1, 25))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    for r in personal_data(docs).collect():
        want, joined = brute(texts[r.doc_id])
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) == want, texts[r.doc_id]
        assert r.spans.startswith(joined)
        added = [tuple(map(int, s.split(":")[1:])) for s in r.spans.split(",") if s.startswith("other:")]
        base = [tuple(map(int, s.split(":")[1:])) for s in joined.split(",") if s]
        assert all(b <= c or d <= a for a, b in added for c, d in base)


def test_nothing_to_learn_and_odd_rows(spark):
    schema = "doc_id long, text string"
    assert personal_data(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "x@y.zz"), (1, "x@y.zz"), (1, "x@y.zz"), (2, None)]
    out = personal_data(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.n_email, r.spans) for r in out) == [(0, "")] + 3 * [(1, "email:0:6")]


def test_learns_further_kinds_from_context(spark):
    """Keys and phone numbers are found without their context; numbers that are neither are not."""
    rng = random.Random(5)
    # invented for the test; no key is in use and no number belongs to a person
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    phone = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(0, 9999):04}"
    plain = lambda: f"{rng.randint(10, 99)} {rng.randint(100, 999)} {rng.randint(100, 999)}"
    texts, wanted = [], []
    for number in range(1500):
        make, mark = [(key, 'token = "%s" is'), (phone, "tel: %s or"), (plain, "about %s people")][number % 3]
        bare = number % 2
        texts.append(("we saw %s there" if bare else mark) % make())
        wanted.append(number % 3 < 2)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: "other:" in r.spans for r in personal_data(docs).collect()}
    right = [found[i] for i, w in enumerate(wanted) if w]
    assert sum(right) > 0.95 * len(right)
    assert not any(found[i] for i, w in enumerate(wanted) if not w)


def test_long_keys_and_numbers_are_covered_whole(spark):
    """Spans have no longest length; all values are invented for the test."""
    long = ["k7" * 250, "q" * 50 + "12345", "4 " * 60 + "4", "j" * 70 + " [at] " + "d" * 70 + ".example"]
    texts = [f'{mark}{value}" x' for mark, value in zip(['token = "', 'token = "', 'tel: "', 'mail: "'], long)]
    texts += ['token = "' + "y" * 40, "a-b_" * 20_000, "1 " * 50_000 + "x", "(1" * 50_000, "7.x" * 40_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in personal_data(docs).collect()}
    for i, value in enumerate(long):
        start = texts[i].index(value)
        assert spans[i] == f"other:{start}:{start + len(value)}"
    assert spans[len(long)] == ""
