"""Exact and near duplicates against brute force on small rows made up for the test."""

import hashlib
import random

import pytest
import xxhash

from vaultflow.llm.exact_dedup import exact_duplicates
from vaultflow.llm.simhash import near_duplicates

TEXTS = [None, "", " \n", " ", "a b", "ab", "a  b", "A b", "é é", "éé", "one two three four five six seven",
         "one two three four five six seven", "one two three four five six eight", "Σ İ ı"]


def _frame(spark, rows):
    return spark.createDataFrame([(d, t, 0, "x") for d, t in rows],
                                 "doc_id long, text string, run int, digest string").repartition(7)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["w%d" % i for i in range(60)]
    texts = TEXTS * 2
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(1, 120))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(rng.choice([" ", "\t"]).join(base))
    return [(100 - i if i < 5 else 1000 + i, t) for i, t in enumerate(texts)]


def test_exact_duplicates_match_brute_force(spark, rows):
    groups = {}
    for d, t in rows:
        groups.setdefault("".join(c for c in t or "" if c not in " \t\n\x0b\x0c\r"), []).append((-len(t or ""), d))
    want = {}
    for text, members in groups.items():
        keep = min(members)[1]
        for _, d in members:
            want[d] = (keep, len(members), keep == d, hashlib.sha256(text.encode()).hexdigest())
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256)
           for r in exact_duplicates(_frame(spark, rows)).collect()}
    assert got == want


def _simhash(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark, rows):
    prints = {d: _simhash(t) for d, t in rows}
    component = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= 2 and component[a] != component[b]:
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(_frame(spark, rows)).collect()}
    assert got == {d: (f"{prints[d]:016x}", component[d]) for d in prints}


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates])
def test_empty_table_null_and_repeated_ids(spark, operator):
    schema = "doc_id long, text string"
    assert operator(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "alone in the dark")]
    out = operator(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 4
    name = "keep_id" if operator is exact_duplicates else "component_id"
    assert sorted((r[name] for r in out), key=str) == [5, 5, 5, None]
