"""Remove long byte strings that a corpus holds more than once.

Distributed prefix doubling over (position, rank) pairs: the rank of a stretch is made
from the ranks of two shorter ones at a growing offset; Spark groups equal ranks, and
positions that have become unique leave.  At 200 bytes the remaining positions are exactly
the repeated ones.  The first ranks are taken at anchor positions only, about one in 85
bytes, which every 200-byte string is sure to hold (see :mod:`.repeats`).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vaultflow.llm.repeats import covered, repeated_places
from vaultflow.llm.texts import keyed_texts, packed, unpack
from vaultflow.llm.windows import BYTE_NAMES
from vaultflow.session import WorkTables

LENGTH = 200
GRAM = 32
BLOCKS = (10, 1)


def _bytes(body: bytes) -> np.ndarray:
    return BYTE_NAMES[np.frombuffer(body, np.uint8)]


def _slices(body: bytes, ends: list[tuple[int, int]]) -> list[bytes]:
    return [body[a:b] for a, b in ends]


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            length: int = LENGTH) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string which also starts elsewhere.

    "Elsewhere" is any other place of any document, the same one included, and strings may
    overlap; matches never cross documents.  All occurrences go, the first one too.
    Strings are judged on the input texts.

    Returns ``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)``: lengths in bytes,
    the number of maximal removed runs, and the remaining bytes with their SHA-256.  A
    missing text counts as empty.  Rows without an id are kept whole and match nothing.
    Rows that share an id are each cut at the places found in any of them.  Other columns
    of ``docs`` are not used.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    texts = keyed_texts(docs, id_col, text_col)
    tables = WorkTables(docs.sparkSession, "repeated-strings")
    places = repeated_places(texts, _bytes, _slices, length, GRAM, BLOCKS, False, tables)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, packed_body, found in zip(*(c.to_pylist() for c in batch.columns)):
                body = np.frombuffer(unpack(packed_body), np.uint8)
                gone = covered(found, len(body), length)
                kept = body[~gone].tobytes()
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                out.append((doc_id, len(body), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(names, row)) for row in out], schema=pa.schema(list(zip(names, kinds))))

    names = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
    return (packed(texts).join(places, "doc_id", "left").select("doc_id", "body", "places")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                             "kept_sha256 string, kept binary"))


def repeated_strings_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated 200-byte strings leaves of each document of ``documents``."""
    return remove_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("kept")
