"""The manifest against a plain recomputation of the whole tree on rows made up for the test."""

import hashlib
import random

import pytest

from vaultflow.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, pos int, block int, copy string"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _reduce(nodes, at):
    """The node that is left, and the siblings of node ``at`` on the way to it."""
    proof = []
    while len(nodes) > 1:
        first = at // 3 * 3
        proof += nodes[first:at] + nodes[at + 1:first + 3]
        nodes, at = [_h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], at // 3
    return nodes[0], proof


def _expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: [_leaf(r[:5]) for r in sorted(by_source[s], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r[:5])))]
             for s in order}
    tops = [_reduce(trees[s], 0)[0] for s in order]
    out = []
    for row in rows:
        leaves = trees[row[1]]
        at = leaves.index(_leaf(row[:5]))
        subroot, proof = _reduce(leaves, at)
        root, upper = _reduce(tops, order.index(row[1]))
        changed = leaves[:at] + [_leaf(row[:4] + (row[8],))] + leaves[at + 1:]
        place = order.index(row[1])
        folded = _reduce(tops[:place] + [_reduce(changed, 0)[0]] + tops[place + 1:], 0)[0]
        out.append((row[0], leaves[at], subroot, root, _h(*proof, *upper), folded, folded == root))
    return sorted(out, key=str)


def _rows(sizes, seed=1):
    rng = random.Random(seed)
    rows, doc_id = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            doc_id += rng.randint(1, 9)
            text = rng.choice([None, "", "é\n" * 3, "a\nb", "long " * 20, f"text {doc_id}"])
            copy = text if text is None or rng.random() < 0.5 else text.replace("\n", "")
            rows.append((doc_id, source, rng.choice([None, "en"]), rng.choice([None, 7]), text, "x", 1, 2, copy))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("sizes", [{"web": 1}, {"web": 4, None: 2, "": 1}, {"b": 27, "a": 28, "é": 9, "z": 3, None: 60}])
@pytest.mark.parametrize("height", [2, 8])
def test_manifest_matches_a_full_recomputation(spark, sizes, height):
    rows = _rows(sizes)
    got = merkle.manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), {"text": "copy"}, height)
    assert sorted(map(tuple, got.collect()), key=str) == _expected(rows)


def test_unchanged_copies_verify_and_any_change_is_found(spark):
    rows = _rows({"web": 30, "books": 5})
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r.verified for r in merkle.manifest(docs).collect()} == {True}
    wrong = merkle.manifest(docs, {"lang": "source"}).collect()
    assert {r.verified for r in wrong} == {False}


def test_repeated_and_missing_ids_and_very_long_texts(spark):
    rows = [(d, "web", None, None, t, "", 0, 0, t) for d, t in
            [(None, "a"), (None, "b"), (3, "c"), (3, "c"), (3, "x" * 3_000_000), (4, None)]]
    got = merkle.manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), {"text": "copy"}).collect()
    assert len(got) == 6 and all(r.verified for r in got)
    assert {r.root for r in got} == {_expected(rows)[0][3]}


def test_empty_table_has_no_root(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).collect() == []
