"""MinHash near duplicates against all pairs on texts made up for the test."""

import random

import numpy as np
import pytest

from vaultflow.llm import minhash

SCHEMA = "doc_id long, text string, row int, digest string"


def _set(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    return {tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()


def _expected(rows):
    """Links of all pairs; rows are numbered, as ids may repeat or be missing."""
    sets = [_set(r[1]) for r in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                group[top(i)] = top(j)
    members = {}
    for i, row in enumerate(rows):
        members.setdefault(top(i), []).append(row[0])
    out = []
    for i, row in enumerate(rows):
        ids = [d for d in members[top(i)] if d is not None]
        component = min(ids) if ids else None
        out.append((row[0], len(sets[i]), component, row[0] == component))
    return sorted(out, key=str)


def _rows(seed=2):
    rng = random.Random(seed)
    word = lambda n: "w%d" % rng.randrange(n)
    texts = [None, "", " \n", "A b", "a  B", "a", "c", "a b c", "A\tB\nC", "é é é é"] * 2
    for _ in range(12):  # near copies: some pairs just reach the limit, some just miss it
        base = [word(500) for _ in range(rng.randint(20, 150))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = word(50)
            texts.append(" ".join(copy))
    template = [word(500) for _ in range(80)]
    for _ in range(60):  # one template in all: many pairs in a bucket that are not similar enough
        copy = list(template)
        for at in (10, 30, 50, 70):
            copy[at] = word(4)
        texts.append(" ".join(copy))
    ids = [rng.randrange(10_000) for _ in texts]
    ids[3:6] = [None, 77, 77]
    return [(d, t, 1, "x") for d, t in zip(ids, texts)]


@pytest.mark.parametrize("block", [512, 7])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    rows = _rows()
    got = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, got.collect()), key=str) == _expected(rows)


def test_similar_sets_are_not_missed():
    """Pairs at exactly the limit meet in a bucket and pass every batch."""
    rng = np.random.default_rng(4)
    for _ in range(1000):
        members = rng.integers(0, 2**64, 200, dtype=np.uint64)
        a, b = minhash.signature(members[:185]), minhash.signature(members[15:])
        bands = (a.reshape(minhash.BANDS, -1) == b.reshape(minhash.BANDS, -1)).all(1)
        first = np.zeros(1, np.int64)
        assert bands.any() and len(minhash.agreeing(a[None], b[None], first, first, 85)[0]) == 1


def test_pairs_far_from_the_limit_leave_early():
    rng = np.random.default_rng(5)
    members = rng.integers(0, 2**64, 300, dtype=np.uint64)
    one, other = (minhash.signature(m)[None] for m in (members[:200], members[100:]))
    first = np.zeros(1, np.int64)
    assert len(minhash.agreeing(one, other, first, first, 85)[0]) == 0


def test_long_texts_and_no_rows(spark):
    words = [f"w{i % 5003}x{i % 4001}" for i in range(200_000)]
    docs = spark.createDataFrame([(5, " ".join(words)), (4, " ".join(words[5_000:])), (3, " ".join(words[:100_000]))],
                                 "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(docs).collect()}
    assert got == {5: 4, 4: 4, 3: 3}
    assert minhash.near_duplicates(docs.limit(0)).collect() == []
