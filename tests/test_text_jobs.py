"""Near-duplicate clusters are checked against an all-pairs brute force in plain Python."""
import random
import re

import numpy as np
import pytest

from vaultflow.operators.near_duplicates import near_duplicate_clusters, sets_with_shared_members
from vaultflow.plans import text_jobs as tj
from tests.sql_compare import duck

WORD = re.compile(r"[^\W_]+")


def shingles(text):
    w = [x.lower() for x in WORD.findall(text)]
    if len(w) < 5:
        return None
    return frozenset(" ".join(w[i:i + 3]) for i in range(len(w) - 2))


def brute_force(texts):
    items = [(i, s) for i, s in texts if s is not None]
    parent = {i: i for i, _ in items}
    best = {i: 0.0 for i, _ in items}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in range(len(items)):
        ia, sa = items[a]
        for b in range(a + 1, len(items)):
            ib, sb = items[b]
            small, big = sorted((len(sa), len(sb)))
            if small < 0.6 * big:
                continue
            j = len(sa & sb) / len(sa | sb)
            best[ia] = max(best[ia], j)
            best[ib] = max(best[ib], j)
            if j >= 0.8:
                parent[find(ia)] = find(ib)
    clusters = {}
    for i, _ in items:
        clusters.setdefault(find(i), set()).add(i)
    return {frozenset(c) for c in clusters.values() if len(c) > 1}, best


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_near_duplicates_within_allowed_error(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    texts = [(i, shingles(t)) for i, t in duck(folder).sql(
        "SELECT DISTINCT message_id, message FROM dialogs WHERE message IS NOT NULL").fetchall()]
    true_clusters, best = brute_force(texts)
    got = {}
    for r in tj.near_duplicate_messages(spark, folder).collect():
        got.setdefault(r.cluster_id, set()).add(r.message_id)
    by_msg = {m: c for c, ms in got.items() for m in ms}
    assert all(best.get(m, 0.0) >= 0.6 for m in by_msg)
    in_true = sum(len(c) for c in true_clusters)
    bad = 0
    for c in true_clusters:
        labels = [by_msg.get(m) for m in c]
        main = max(set(labels), key=labels.count)
        bad += sum(1 for x in labels if x is None or x != main)
    assert bad <= 0.05 * max(in_true, 1), (bad, in_true)
    assert in_true > 0


def test_templated_texts_with_few_slot_words(spark):
    """Pairs and triples that share a template and most of their slot words with many others."""
    rng = random.Random(4)
    texts = []
    for number in range(1600):  # made-up messages: 12 of 60 words come from a list of 30
        first = [f"v{rng.randrange(30)}" if 24 <= k < 36 else f"t{k}" for k in range(60)]
        texts.append(first)
        for _ in range(1 + number % 2):
            copy = list(first)
            at = rng.randrange(24, 34)
            copy[at:at + 3] = [f"v{rng.randrange(30)}" for _ in range(3)]
            texts.append(copy)
    rng.shuffle(texts)
    sets = [shingles(" ".join(t)) for t in texts]
    place = {s: k for k, s in enumerate(sorted(set().union(*sets)))}
    has = np.zeros((len(sets), len(place)), np.float32)
    for i, s in enumerate(sets):
        has[i, [place[x] for x in s]] = 1
    common, size = has @ has.T, has.sum(1)
    near = common >= 0.8 * (size[:, None] + size - common) - 1e-3
    label = np.arange(len(sets))
    while (lower := np.where(near, label, len(sets)).min(1)).tolist() != label.tolist():
        label = lower
    counts = np.bincount(label)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "id long, text string")
    got = {r.id: r.cluster_id for r in near_duplicate_clusters(docs, "id", "text").collect()}
    assert got == {i: c for i, c in enumerate(label.tolist()) if counts[c] > 1}


def test_texts_with_too_few_shared_shingles_are_left_out(spark):
    sets = spark.createDataFrame([(1, [1, 2, 3, 4, 5]), (2, [2, 3, 4, 5, 6]), (3, [1, 7, 8, 9, 10]), (4, [11, 12])],
                                 "id long, hashes array<long>")
    found = {r.id: [(s.texts, s.item) for s in r.shared] for r in sets_with_shared_members(sets, "id", 0.8).collect()}
    assert found == {1: [(2, 1), (2, 2), (2, 3), (2, 4), (2, 5)], 2: [(2, 2), (2, 3), (2, 4), (2, 5)]}
