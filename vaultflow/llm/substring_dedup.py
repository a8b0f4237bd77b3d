"""Remove long word sequences that already occurred earlier in a corpus.

The corpus is seen as a De Bruijn graph whose edges are the windows of 20 words.  Edges
that follow each other without a branch are compacted: windows around one anchor travel as
a single path, and a path that all texts continue alike is settled by one row.  Spark joins
compare the paths; only those that branch are split into single edges.  The coordinates of
each edge in its documents then tell the first occurrence from the repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from vaultflow.llm.repeats import covered, repeated_places
from vaultflow.llm.texts import keyed_texts, packed, unpack
from vaultflow.session import WorkTables

WORDS = 20
GRAM = 6


def _words(body: bytes) -> np.ndarray:
    words = body.split()  # at ASCII white space only, as bytes
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _slices(body: bytes, ends: list[tuple[int, int]]) -> list[bytes]:
    words = body.split()
    return [b" ".join(words[a:b]) for a, b in ends]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             words: int = WORDS) -> DataFrame:
    """Cut every word that lies in a window of ``words`` words whose sequence starts earlier.

    Earlier means in a document with a smaller id, or before it in the same document, so
    the first occurrence stays.  Words are separated by space, tab, LF, VT, FF and CR and
    compared as they are.  Windows are judged on the input texts.

    Returns ``(doc_id, n_words, n_removed, kept_sha256, kept)``: ``kept`` has the remaining
    words joined by one space, in UTF-8.  A missing text has no words.  Rows without an id
    are kept whole and match nothing.  Rows that share an id are each cut at the places
    found in any of them.  Other columns of ``docs`` are not used.
    """
    if words < 2 * GRAM:
        raise ValueError(f"words must be at least {2 * GRAM}")
    texts = keyed_texts(docs, id_col, text_col)
    tables = WorkTables(docs.sparkSession, "repeated-passages")
    places = repeated_places(texts, _words, _slices, words, GRAM, (1,), True, tables)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, packed_body, found in zip(*(c.to_pylist() for c in batch.columns)):
                all_words = unpack(packed_body).split()
                gone = covered(found, len(all_words), words)
                kept = b" ".join([w for w, g in zip(all_words, gone.tolist()) if not g] if found else all_words)
                out.append((doc_id, len(all_words), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(names, row)) for row in out], schema=pa.schema(list(zip(names, kinds))))

    names = ("doc_id", "n_words", "n_removed", "kept_sha256", "kept")
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
    return (packed(texts).join(places, "doc_id", "left").select("doc_id", "body", "places")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept binary"))


def repeated_passages_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated 20-word passages leaves of each document of ``documents``."""
    return remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("kept")
