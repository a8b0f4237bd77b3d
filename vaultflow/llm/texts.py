"""Document texts as the operators read and ship them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, body)``: ids and texts as UTF-8 bytes, a missing text as an empty one."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))


def packed(texts: DataFrame) -> DataFrame:
    """``texts`` with compressed bodies, for shuffles that carry whole texts."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            bodies = pa.array([squeeze(x.as_py()) for x in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), bodies], names=["doc_id", "body"])
    return texts.mapInArrow(pack, "doc_id long, body binary")


def unpack(body: bytes) -> bytes:
    """The text of a body that :func:`packed` made."""
    return zstandard.ZstdDecompressor().decompress(body)
