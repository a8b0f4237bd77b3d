"""Byte-level BPE encoding and decoding as a monoid tree reduction.

A text is halved until its pieces are short.  Leaves are encoded on their own, and two
neighbours are joined by encoding a small window around their border again.  The window
grows on either side until it reaches a white-space character that follows a visible one.
The split pattern always starts a match there, whatever surrounds it, so tokens outside the
window are the same as in the whole text.  Decoding concatenates the leaves' bytes up the
same tree.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vaultflow.llm.texts import keyed_texts

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# the pattern that belongs to the rank files
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 16_384
FIRST_WINDOW = 64
ROWS_AT_ONCE = 100


@functools.lru_cache(maxsize=4)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``; by default the multilingual one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def _starts_match(text: str, at: int) -> bool:
    return text[at] in " \n" and not text[at - 1].isspace()


def _border_left(text: str, low: int, middle: int) -> int:
    """The last sure match start in ``text[low:middle]``, or ``low``."""
    reach = FIRST_WINDOW
    while True:
        edge = max(low, middle - reach)
        for at in range(middle - 1, edge, -1):
            if _starts_match(text, at):
                return at
        if edge == low:
            return low
        reach *= 4


def _border_right(text: str, middle: int, high: int) -> int:
    """The first sure match start in ``text[middle:high]`` after its first character, or ``high``."""
    return next((at for at in range(middle + 1, high) if _starts_match(text, at)), high)


class TreeCodec:
    """Encodes and decodes texts by the ranks of a tiktoken file."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS):
        self.encoding = _encoding(ranks)
        self.leaf_chars = max(2, leaf_chars)

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, low: int, high: int) -> list[int]:
        leaf = self.encoding.encode_ordinary
        if high - low <= self.leaf_chars:
            return leaf(text[low:high])
        middle = (low + high) // 2
        left, right = self._encode(text, low, middle), self._encode(text, middle, high)
        begin, end = _border_left(text, low, middle), _border_right(text, middle, high)
        redo_left, redo_right = len(leaf(text[begin:middle])), len(leaf(text[middle:end]))
        return left[:len(left) - redo_left] + leaf(text[begin:end]) + right[redo_right:]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_chars:
            return self.encoding.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _encoded(docs: DataFrame, ranks: bytes, id_col: str, text_col: str, leaf_chars: int, schema: str,
             row: Callable[[list[int], bytes], tuple]) -> DataFrame:
    """``doc_id`` and the values of ``row(token_ids, decoded)``, one batch of texts at a time."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary, under a megabyte
    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TreeCodec(shared.value, leaf_chars)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                tokens = (codec.encode(b.as_py().decode("utf-8", "replace")) for b in part.column(1))
                values = zip(*(row(ids, codec.decode(ids)) for ids in tokens))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(v, f.type) for v, f in zip(values, list(kinds)[1:]))], schema=kinds)

    return keyed_texts(docs, id_col, text_col).mapInArrow(encode, schema)


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                     leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """``(doc_id, token_ids, decoded)``: the tokens of each text, and its bytes decoded again.

    Ids equal those of the tiktoken library without special tokens.  A missing or empty
    text has no tokens.  Each row is treated on its own, so missing and repeated ids pass
    through.  Other columns of ``docs`` are not used.
    """
    return _encoded(docs, ranks, id_col, text_col, leaf_chars,
                    "doc_id long, token_ids array<int>, decoded binary", lambda ids, decoded: (ids, decoded))


def encoding_digests(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of :func:`encode_documents`.

    ``ids_sha256`` is taken over the decimal ids joined by commas.
    """
    def digests(ids: list[int], decoded: bytes) -> tuple:
        joined = ",".join(map(str, ids)).encode()
        return len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256(decoded).hexdigest()

    return _encoded(docs, ranks, id_col, text_col, LEAF_CHARS,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def encoding_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every text of ``documents``, encoded and decoded again."""
    return encoding_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_ranks())
