"""Find documents that contain a benchmark item, up to a few edits.

An item with an error budget of ``k`` edits is split into ``k + 1`` pieces.  If a document
holds the item within the budget, at least one piece is there unchanged (pigeonhole).  One
automaton finds all exact piece hits in a single pass over a text, and Myers' bit-parallel
algorithm then measures the edit distance around each hit.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.llm.texts import keyed_texts

CHARS_PER_EDIT = 20
BLOCK_CHARS = 4_000_000


def normalised(text: str) -> str:
    """Lower case, with single spaces between words."""
    return " ".join(text.lower().split())


def best_distance(pattern: str, text: str, most: int) -> int | None:
    """Smallest edit distance of ``pattern`` to any substring of ``text``, if at most ``most``."""
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    where: defaultdict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        where[char] |= 1 << i
    plus, minus, score, best = full, 0, size, size
    for char in text:
        equal = where.get(char, 0)
        vertical = equal | minus
        diagonal = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(diagonal | plus), plus & diagonal
        if up & top:
            score += 1
        elif down & top:
            score -= 1
        best = min(best, score)
        up, down = (up << 1) & full, (down << 1) & full
        plus, minus = (down | ~(vertical | up)) & full, up & vertical
    return best if best <= most else None


class ItemMatcher:
    """Searches texts for a fixed set of ``(item_id, text)``."""

    def __init__(self, items: list[tuple[int, str]], chars_per_edit: int = CHARS_PER_EDIT):
        self.items = [(item_id, normalised(text or "")) for item_id, text in items]
        self.budget = [len(text) // chars_per_edit for _, text in self.items]
        pieces: defaultdict[str, list[tuple[int, int]]] = defaultdict(list)
        for k, (_, text) in enumerate(self.items):
            parts = self.budget[k] + 1
            edges = [len(text) * i // parts for i in range(parts + 1)]
            for begin, end in zip(edges, edges[1:]):
                if begin < end:
                    pieces[text[begin:end]].append((k, begin))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        if pieces:
            self.pieces.make_automaton()

    def matches(self, text: str) -> dict[int, int]:
        """``{item_id: edits}`` of all items that ``text`` holds within their budgets."""
        if not len(self.pieces):
            return {}
        text = normalised(text)
        found: dict[int, int] = {}
        tried = set()
        for end, (length, places) in self.pieces.iter(text):
            for k, offset in places:
                item_id, item = self.items[k]
                begin, budget = end + 1 - length - offset, self.budget[k]
                if found.get(item_id) == 0 or (k, begin) in tried:
                    continue
                tried.add((k, begin))
                if begin >= 0 and text.startswith(item, begin):
                    found[item_id] = 0
                    continue
                around = text[max(0, begin - budget):begin + len(item) + budget]
                edits = best_distance(item, around, budget)
                if edits is not None:
                    found[item_id] = min(edits, found.get(item_id, edits))
        return found


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text", item_id_col: str = "item_id",
                           item_text_col: str = "text", chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """``(doc_id, item_id, edits)``, one row for each item that a document contains.

    An item may differ by one edit for each full ``chars_per_edit`` of its characters.
    Case and the kind of white space do not matter.  Missing and empty texts match
    nothing.  Items that share an id are one item with several wordings; documents are
    judged row by row.  Other columns are not used.

    The benchmark is read in blocks of at most about ``BLOCK_CHARS`` characters, each of
    which is compared with all documents, so a task holds one block whatever the size.
    """
    items = benchmark.select(F.col(item_id_col).cast("long").alias("item_id"),
                             F.col(item_text_col).alias("item")).filter("length(trim(item)) > 0")
    total = items.agg(F.coalesce(F.sum(F.length("item")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(total / BLOCK_CHARS))
    texts = keyed_texts(docs, id_col, text_col)

    def against(block: list[tuple[int, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = ItemMatcher(shared.value, chars_per_edit)
            for batch in batches:
                rows = [(doc_id.as_py(), *match) for doc_id, body in zip(*batch.columns)
                        for match in matcher.matches(body.as_py().decode("utf-8", "replace")).items()]
                columns = list(zip(*rows)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 names=["doc_id", "item_id", "edits"])

        return texts.mapInArrow(search, "doc_id long, item_id long, edits long")

    found = None
    for k in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k)
        matched = against([tuple(row) for row in part.collect()])
        found = matched if found is None else found.unionByName(matched)
    return found


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items of ``benchmark`` that ``documents`` contain."""
    return contaminated_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                  spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
