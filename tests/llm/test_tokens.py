"""Tokens against the tiktoken library, and totals against plain sums."""

import hashlib
import random

import pytest

from vaultflow.llm.bpe import TreeCodec, encode_documents, encoding_digests, read_ranks
from vaultflow.llm.token_counts import TokenTotals, count_documents, deleted, inserted, revised

PIECES = ["'", "s", "'ll", "l", " ", "  ", "\n", "\t", " ", "\x1c", "é", "word", " 12", "3", "!", "?!", "漢字", "🙂",
          "I'", "re ", "á", " ", "x" * 40, "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.mark.parametrize("leaf", [2, 3, 7, 50])
def test_tree_equals_whole_text_encoding(ranks, leaf):
    rng = random.Random(leaf)
    codec = TreeCodec(ranks, leaf_chars=leaf)
    for _ in range(400):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 60)))
        ids = codec.encode(text)
        assert ids == codec.encoding.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_documents_with_odd_rows(spark, ranks):
    rows = [(1, None, "x"), (1, "", "x"), (None, "It's  12 o'clock\n", "x"), (4, "long text " * 30_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    got = sorted((r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in encoding_digests(docs, ranks).collect())
    encode = TreeCodec(ranks).encoding.encode_ordinary
    sha = lambda data: hashlib.sha256(data).hexdigest()
    want = sorted((len(ids := encode(t or "")), sha(",".join(map(str, ids)).encode()), sha((t or "").encode()))
                  for _, t, _ in rows)
    assert got == want
    assert encode_documents(docs.limit(0), ranks).count() == 0


def test_totals_follow_inserts_deletes_and_revisions(spark, ranks, scratch):
    schema = "doc_id long, text string, source string, lang string"
    frame = lambda rows: count_documents(spark.createDataFrame(rows, schema), ranks, "v1")
    old = [(1, "one two", "a", "en"), (2, "three", "a", "en"), (3, None, None, None), (4, "drei", "b", "de")]
    new = [(2, "three more words", "a", "fr")]
    totals = TokenTotals(spark, scratch)
    assert totals.totals().count() == 0
    assert totals.commit("first", inserted(frame(old)))
    assert not totals.commit("first", inserted(frame(old)))
    assert totals.commit("second", revised(frame(old[1:2]), frame(new)))
    assert totals.commit("third", deleted(frame(old[3:])))
    got = {(r.source, r.lang): (r.n_docs, r.n_tokens, r.n_bytes) for r in totals.totals().collect()}
    assert got == {("a", "en"): (1, 2, 7), ("a", "fr"): (1, len(TreeCodec(ranks).encode(new[0][1])), 16),
                   (None, None): (1, 0, 0)}
