"""Periodic runs against a brute-force search on word sequences made up for the test."""

import hashlib
import random
from fractions import Fraction

import numpy as np

from vaultflow.llm.periodic import collapse_runs, periodic_runs, summarize_runs


def _brute(words):
    """Every maximal stretch by each lag; only the smallest period of a stretch counts."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - start + q >= max(24, 3 * q):
                found.setdefault((start, end + q), q)
            start = end + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def _texts(seed=5):
    rng = random.Random(seed)
    texts = [[], ["a"], ["a"] * 23, ["a"] * 24, ["a", "b"] * 12 + ["a"], list("abcdefgh") * 3, list("abcdefghi") * 3]
    for _ in range(150):
        words = [rng.choice("abcdefghijklmnop"[:rng.choice([2, 3, 16])]) for _ in range(rng.randint(0, 200))]
        for _ in range(rng.randint(0, 3)):
            unit = [rng.choice("abxyz") for _ in range(rng.choice([1, 2, 5, 8, 9, 15, 16, 17, 31, 40]))]
            times = rng.randint(2, 6)
            at = rng.randint(0, len(words))
            words[at:at] = (unit * times)[:len(unit) * times - rng.randint(0, len(unit) - 1)]
        texts.append(words)
    return texts


def _kept(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_of_random_sequences():
    for words in _texts():
        got = periodic_runs(np.array([ord(w) for w in words], np.int64), np.zeros(len(words), np.int64))
        assert [tuple(r) for r in got.tolist()] == _brute(words), words


def test_documents_match_brute_force(spark):
    texts = _texts(6)
    rows = [(i if i % 9 else None, "\t\n".join(t) + " ", 1) for i, t in enumerate(texts)] + [(500, None, 1), (7, " é é", 1)]
    got = summarize_runs(collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)))
    want = []
    for doc_id, text, _ in rows:
        words = (text or "").split()
        runs = _brute(words)
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])) if runs else (None,) * 3
        want.append((doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                     hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(),
                     hashlib.sha256(_kept(words, runs).encode()).hexdigest()))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_very_long_texts_and_no_rows(spark):
    phrase = [f"w{i}" for i in range(70_000)]
    plain = [f"v{i % 997}x{i % 1009}" for i in range(300_000)]
    docs = spark.createDataFrame([(1, " ".join(phrase * 4 + ["end"])), (2, " ".join(plain))], "doc_id long, text string")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert [tuple(r) for r in got[1].runs] == [(0, 280_000, 70_000)]
    assert bytes(got[1].collapsed).decode() == " ".join(phrase + ["end"])
    assert got[2].runs == [] and len(bytes(got[2].collapsed).split()) == 300_000
    assert summarize_runs(collapse_runs(docs.limit(0))).collect() == []
