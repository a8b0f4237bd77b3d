"""Url rules, benchmark search and the quality classifier on rows made up for the test."""

import os
import random

import numpy as np
import pytest

from vaultflow.llm.boosting import fit
from vaultflow.llm.decontamination import ItemMatcher, best_distance, contaminated_documents, normalised
from vaultflow.llm.quality import FEATURES, score_documents, statistics, train
from vaultflow.llm.url_rules import DEFAULT_RULES, judge_urls

URLS = [None, "", "no scheme", "://", "http://", "http://COM/", "http://com", "https://Example.COM/en/x?y#z",
        "https://www.example.com/en/", "https://www.example.com/en", "https://a.www.example.com/en/1#/fr/",
        "http://notexample.com/en/", "http://x.net/es/1", "http://net/fr/?a", "http://x.net?/es/", "http://x.org/es/",
        "http://a.b/://net/es/", "x\n://b.net/fr/\n2", "http://example.com./en/", "http://..com/", "http://İ.com/"]


def judged(url):
    rest = (url or "").split("://", 1)
    if len(rest) < 2:
        return "", "", None, "allow"
    ends = [i for i, c in enumerate(rest[1]) if c in "/?#"] + [len(rest[1])]
    host = "".join(c.lower() if c.isascii() else c for c in rest[1][:ends[0]])
    path = rest[1][ends[0]:].split("?")[0].split("#")[0]
    fits = [(len(h + p), v == "block", h + p, v) for h, p, v in DEFAULT_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits)[2:]) if fits else (host, path, None, "allow")


def test_url_rules_match_brute_force(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {i: judged(u) for i, u in enumerate(URLS * 2)}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def distance(item, text):
    """Smallest edit distance to any substring, by the plain table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_bit_parallel_distance_and_search():
    rng = random.Random(1)
    for _ in range(300):
        item = "".join(rng.choice("abc") for _ in range(rng.randint(1, 70)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 90)))
        assert best_distance(item, text, 1000) == distance(item, text)
        found = ItemMatcher([(7, item)], chars_per_edit=10).matches(text)
        want = distance(item, text)
        assert found == ({7: want} if want <= len(item) // 10 else {})


def test_contaminated_documents_with_odd_rows(spark):
    item = "the quick brown fox jumps over the lazy dog and runs away from the angry farmer"
    edited = item.replace("quick", "quikc").replace("angry", "angr")
    rows = [(1, f"Before. {item.upper()} after"), (2, edited), (3, item[:60]), (4, None), (5, ""), (None, item), (1, "x")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(10, item), (11, None), (12, " "), (13, "zebra crossing")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in contaminated_documents(docs, items).collect()}
    assert got == {(1, 10, 0), (2, 10, 3), (None, 10, 0)}
    assert contaminated_documents(docs, items.limit(0)).count() == 0
    assert contaminated_documents(docs.limit(0), items).count() == 0
    assert normalised(" A\n b ") == "a b"


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = fit(x[:3000], y[:3000])
    assert ((model.scores(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.97


def test_statistics_of_odd_texts():
    for text in (b"", b" ", b"\n\n", b"a", "é".encode(), b"\x00" * 1000, b"x" * 500_000):
        values = statistics(text)
        assert len(values) == len(FEATURES) and np.isfinite(values).all()


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_documents(docs, train(docs, labels)).filter("held_out").join(labels, "doc_id").toPandas()
    good, bad = scored[scored.quality == 1], scored[scored.quality == 0]
    assert len(bad) > 100
    assert (good.predicted == 1).mean() > 0.98 and (bad.predicted == 0).mean() > 0.9
    assert scored.score.between(0, 1).all()


@pytest.mark.parametrize("labelled", [[], [(1, 1)], [(1, None), (None, 0), (2, 0), (3, 1)]])
def test_quality_with_few_labels_and_odd_rows(spark, labelled):
    docs = spark.createDataFrame([(1, None, 0.5), (1, "", 0.5), (None, "some text", 0.5), (3, "ok " * 9, 0.5)],
                                 "doc_id long, text string, score double")
    model = train(docs, spark.createDataFrame(labelled, "doc_id long, quality int"))
    out = score_documents(docs, model).collect()
    assert len(out) == 4 and all(0 <= r.score <= 1 for r in out)
