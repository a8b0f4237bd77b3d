"""The corpus pipeline over the test tables."""

import os

import corpus_pipeline
from vaultflow.llm.decontamination import ItemMatcher


def test_stages_keep_clean_documents_and_take_effect(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        left = docs.count()
        assert 0.75 * kept < left <= kept
        kept = left
        assert docs.columns == (columns if number < 4 else ["doc_id", "n_tokens", "token_ids", "text"])
    rows = docs.collect()
    assert len({"".join((r.text or "").split()) for r in rows}) == len(rows)
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    matcher = ItemMatcher(items)
    assert not any(matcher.matches(r.text) for r in rows)


def test_rows_with_repeated_and_missing_ids(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    item = next(r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if r.text)
    words = lambda start: " ".join(f"w{start + k}" for k in range(40))
    # made-up rows: a copy under the id of a unique text, a row delivered twice, rows without an id
    rows = [(0, words(0)), (1, words(0)), (1, words(100)), (2, words(200)), (2, words(200)), (None, words(300)),
            (None, words(300)), (None, words(0)), (3, words(400)), (3, item), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    clean = [(0, words(0)), (1, words(100)), (2, words(200)), (3, words(400)), (None, words(300))]
    found = lambda stage: sorted(map(tuple, stage(spark, docs, folder).collect()), key=str)
    assert found(corpus_pipeline.drop_exact_duplicates) == sorted(clean + [(3, item)], key=str)
    assert found(corpus_pipeline.drop_near_duplicates) == sorted(clean + [(3, item)], key=str)
    assert found(corpus_pipeline.drop_benchmark_leaks) == sorted(
        (r for r in rows if r[1] != item), key=str)
