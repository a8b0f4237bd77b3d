"""Repeated strings and passages against brute force on small rows made up for the test."""

import hashlib
import random

import pytest

from vaultflow.llm.substring_dedup import remove_repeated_passages
from vaultflow.llm.suffix_dedup import remove_repeated_strings


def _cover(starts, size, n):
    gone = [False] * n
    for s in starts:
        gone[s:s + size] = [True] * size
    return gone


def brute_strings(rows, size=200):
    seen = {}
    for d, t in rows:
        b = (t or "").encode()
        for i in range(len(b) - size + 1):
            seen.setdefault(b[i:i + size], []).append((d, i))
    out = {}
    for d, t in rows:
        b = (t or "").encode()
        gone = _cover([i for i in range(len(b) - size + 1) if len(seen[b[i:i + size]]) > 1], size, len(b))
        kept = bytes(x for x, g in zip(b, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[d] = (len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def brute_passages(rows, size=20):
    seen, out = set(), {}
    for d, t in sorted(rows):
        w = (t or "").encode().split()
        again = []
        for i in range(len(w) - size + 1):
            key = tuple(w[i:i + size])
            if key in seen:
                again.append(i)
            seen.add(key)
        gone = _cover(again, size, len(w))
        kept = b" ".join(x for x, g in zip(w, gone) if not g)
        out[d] = (len(w), sum(gone), hashlib.sha256(kept).hexdigest())
    return out


@pytest.fixture(scope="module")
def rows():
    """Shared passages between own surroundings, edited copies, periodic and odd texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 8))) for _ in range(300)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passages = [text(n) for n in (19, 20, 21, 45, 80, 200)]
    texts = [None, "", " ", "\n\t ", "a" * 199, "a" * 200, "a" * 450, "ab " * 150, "x y " * 30, "word " * 20]
    for _ in range(60):
        parts = [text(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(passages), text(rng.randint(0, 30))]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    for base in list(texts[12:24]):
        words = base.split(" ")
        words[rng.randrange(len(words))] = "edited"
        texts += [base, " ".join(words)]
    texts.append(texts[20] * 3)
    rng.shuffle(texts)
    return list(enumerate(texts))


def _frame(spark, rows):
    """Rows with other columns whose names the operators also use inside."""
    return spark.createDataFrame([(d, t, "x", 1) for d, t in rows],
                                 "doc_id long, text string, body string, first int").repartition(5)


def test_repeated_strings_match_brute_force(spark, rows):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in remove_repeated_strings(_frame(spark, rows)).collect()}
    assert got == brute_strings(rows)


def test_repeated_passages_match_brute_force(spark, rows):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256)
           for r in remove_repeated_passages(_frame(spark, rows)).collect()}
    assert got == brute_passages(rows)


@pytest.mark.parametrize("operator", [remove_repeated_strings, remove_repeated_passages])
def test_empty_table_null_and_repeated_ids(spark, operator):
    schema = "doc_id long, text string"
    assert operator(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(f"w{i}" for i in range(80))
    out = operator(spark.createDataFrame([(None, text), (1, text), (2, None), (2, "a b")], schema)).collect()
    assert sorted((r.doc_id is None, r.n_removed) for r in out) == [(False, 0), (False, 0), (False, 0), (True, 0)]
