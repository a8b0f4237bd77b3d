"""Find windows of a fixed length that occur more than once in a whole corpus.

A window is ``window`` consecutive units (bytes or words) of one document.  Naming every
window and shuffling the names would move many times the corpus, so windows are settled
in bulk, at growing lengths:

1. Consecutive windows that share an anchor form a run (see :mod:`.windows`).  All windows
   of a run hold the same short stretch, its core.  A core that occurs once in the corpus
   proves all its windows unique, and they leave.
2. Runs that are equal as a whole are repeated as a whole.  One of them goes on, because
   other runs with the same core may share some of its windows.
3. Those runs are split into shorter blocks with longer cores, and so on down to single
   windows.

Cores only grow, so each step works on what the one before could not settle.  Counts are
aggregated before they are shuffled, a document names equal runs once, and joins have
shuffled tables on both sides, which adaptive execution can split where one passage holds
a large part of all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.llm.texts import packed, unpack
from vaultflow.llm.windows import anchored_runs, pair_names, stretch_names, window_names
from vaultflow.session import WorkTables

PLACES = "core long, whole long, doc_id long, first int, last int, anchor int, times int"
_NAMES = ("core", "whole", "doc_id", "first", "last", "anchor", "times")
_TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32())
BATCH_ROWS = 50_000
BATCH_UNITS = 500_000

Units = Callable[[bytes], np.ndarray]
Slice = Callable[[bytes, list[tuple[int, int]]], list[bytes]]


def _rows(found: list[tuple]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*found)]
    return pa.RecordBatch.from_arrays(
        [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c, t) for c, t in zip(columns, _TYPES)],
        names=list(_NAMES))


def _batched(per_document: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0
    for columns in per_document:
        held.append(columns)
        rows += len(columns[0])
        if rows >= BATCH_ROWS:
            yield _rows(held)
            held, rows = [], 0
    if rows:
        yield _rows(held)


def _counted(doc_id: np.ndarray, core, whole, first, last, anchor) -> tuple:
    """Rows of whole documents.  ``times`` is how often a document has the stretch, at its
    first place, and 0 at the others, which are repeats whatever the rest of the corpus
    holds."""
    own = pair_names(whole, doc_id.astype(np.uint64))
    _, at, inverse, count = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    times = np.where(at[inverse] == np.arange(len(whole)), count[inverse], 0)
    return core, whole, doc_id, first, last, anchor, times


def _scan(texts: DataFrame, units: Units, window: int, gram: int) -> DataFrame:
    def documents(batches):
        for batch in batches:
            for doc_id, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                runs = list(anchored_runs(units(body.as_py()), window, gram))
                if runs:
                    found = [np.concatenate(c) for c in zip(*runs)]
                    yield _counted(np.full(len(found[0]), doc_id), *found)
    return texts.mapInArrow(lambda batches: _batched(documents(batches)), PLACES)


def _settle(rows: DataFrame, keep_first: bool, tables: WorkTables) -> tuple[DataFrame, DataFrame]:
    """``(removed, open_places)`` of one length.

    ``removed`` holds places whose windows all occur elsewhere (with ``keep_first``: occur
    earlier).  ``open_places`` holds one place for each whole stretch whose core also
    occurs in a different one.
    """
    found = rows.filter("times > 0")
    cores = tables.save(found.groupBy("core").agg(F.sum("times").alias("n")).filter("n > 1").select("core"))
    matched = tables.save(found.join(cores, "core", "left_semi"))
    wholes = tables.save(matched.groupBy("core", "whole")
                         .agg(F.sum("times").alias("n"), F.min("doc_id").alias("origin")))
    branching = tables.save(wholes.groupBy("core").agg(F.count("*").alias("branches")).filter("branches > 1"))
    wholes = tables.save(wholes.join(branching, "core", "left")
                         .select("whole", "n", "origin", F.col("branches").isNotNull().alias("open")))
    repeated = F.col("doc_id") > F.col("origin") if keep_first else F.col("n") > 1
    judged = tables.save(
        matched.select("whole", "doc_id", "first", "last", "anchor").join(wholes, "whole")
        .select("doc_id", "first", "last", "anchor", repeated.alias("gone"),
                (F.col("open") & (F.col("doc_id") == F.col("origin"))).alias("open"))
        .filter("gone or open"))
    tables.drop(matched)
    again = tables.save(rows.filter("times = 0").select("doc_id", "first", "last"))
    removed = judged.filter("gone").select("doc_id", "first", "last").unionByName(again)
    return removed, judged.filter("open").select("doc_id", "first", "last", "anchor")


def _by_document(places: DataFrame) -> DataFrame:
    """One row per document; a document has no more places than units."""
    return places.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("places"))


def _cut_out(texts: DataFrame, places: DataFrame, window: int, cut: Slice) -> DataFrame:
    """``(doc_id, parts)``: the text around each place, so that later steps need no texts."""
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("anchor", pa.int32()),
                               ("body", pa.binary())]))

    def parts(batches):
        for batch in batches:
            out = []
            for body, row in zip(batch.column(1), batch.column(2).to_pylist()):
                ends = [(p["first"], p["last"] + window) for p in row]
                out.append([p | {"body": b} for p, b in zip(row, cut(unpack(body.as_py()), ends))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kind)], names=["doc_id", "parts"])
    return (packed(texts).join(_by_document(places), "doc_id").select("doc_id", "body", "places")
            .mapInArrow(parts, "doc_id long, parts array<struct<first int, last int, anchor int, body binary>>"))


def _blocks(parts: DataFrame, units: Units, window: int, gram: int, size: int) -> DataFrame:
    """Split places into blocks of up to ``size`` windows, aligned to the anchor.

    ``parts`` may carry ``places``, the blocks of the step before that are still open; then
    only their windows are split.
    """
    def spans(batches):
        """``(doc_id, body, first of the body, first, last, anchor)`` of each stretch to split."""
        for batch in batches:
            asked = batch.column(2).to_pylist() if batch.num_columns > 2 else [None] * batch.num_rows
            for doc_id, row, places in zip(batch.column(0).to_pylist(), batch.column(1), asked):
                for part in row.as_py():
                    own = (doc_id, part["body"], part["first"])
                    if places is None:
                        yield *own, part["first"], part["last"], part["anchor"]
                    for p in places or ():
                        if p["anchor"] == part["anchor"] and part["first"] <= p["first"] <= part["last"]:
                            yield *own, p["first"], p["last"], p["anchor"]
            yield None  # a document ends with its batch

    def split(group: list[tuple]) -> tuple:
        """Rows of many stretches at once; their texts are named as one sequence."""
        doc_id, origin, low, high, anchor = (np.array([g[k] for g in group], np.int64) for k in (0, 2, 3, 4, 5))
        bodies = [units(g[1]) for g in group]
        offset = np.cumsum([0, *map(len, bodies)])[:-1] - origin
        names_in = np.concatenate(bodies)
        names = window_names(names_in, window, gram)
        count = high - low + 1
        of = np.repeat(np.arange(len(group)), count)
        start = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) + low[of]
        block = (anchor[of] - start) // size
        begin = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(block, prepend=0) != 0))
        end = np.append(begin[1:], len(of)) - 1
        of, first, last = of[begin], start[begin], start[end]
        if size == 1:
            core = whole = names[first + offset[of]]
        else:
            cores = stretch_names(names_in, window - size + 1)
            core = cores[anchor[of] - block[begin] * size + offset[of]]
            place = ((anchor[of] - first) * window + last - first).astype(np.uint64)
            whole = pair_names(pair_names(names[first + offset[of]], names[last + offset[of]]), place)
        order = np.lexsort((first, doc_id[of]))
        of = of[order]
        return _counted(doc_id[of], *(c[order] for c in (core, whole, first, last)), anchor[of])

    def documents(batches):
        group, held = [], 0
        for span in spans(batches):
            if span is not None and (held < BATCH_UNITS or span[0] == group[-1][0]):
                group.append(span)
                held += len(span[1])
            elif group:
                yield split(group)
                group, held = ([span], len(span[1])) if span else ([], 0)
    return parts.mapInArrow(lambda batches: _batched(documents(batches)), PLACES)


def repeated_places(texts: DataFrame, units: Units, cut: Slice, window: int, gram: int,
                    blocks: tuple[int, ...], keep_first: bool, tables: WorkTables) -> DataFrame:
    """``(doc_id, places array<struct<first, last>>)``: starts of all repeated windows.

    ``texts`` has ``(doc_id, body)``; ``units`` names the units of a text and ``cut``
    returns stretches of it.  ``blocks`` are the block sizes after the first step; the last
    must be 1.  With ``keep_first`` a window counts as repeated only if an equal one starts
    earlier, in a document with a smaller id or before it in the same document.
    """
    texts = texts.filter("doc_id is not null")
    scanned = tables.save(_scan(texts, units, window, gram))
    removed, places = _settle(scanned, keep_first, tables)
    tables.drop(scanned)
    parts = tables.save(_cut_out(texts, places, window, cut))
    rows = parts
    for size in blocks:
        blocked = tables.save(_blocks(rows, units, window, gram, size))
        more, places = _settle(blocked, keep_first, tables)
        tables.drop(blocked)
        removed = removed.unionByName(more)
        rows = parts.join(_by_document(places), "doc_id").select("doc_id", "parts", "places")
    return removed.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("places"))


def covered(places: list[dict], units: int, window: int) -> np.ndarray:
    """Which of ``units`` units lie in a window that starts in one of ``places``."""
    if not places:
        return np.zeros(units, bool)
    first = np.fromiter((p["first"] for p in places), np.int64, len(places))
    last = np.fromiter((p["last"] for p in places), np.int64, len(places))
    edge = np.bincount(np.minimum(first, units), minlength=units + 1).astype(np.int64)
    edge -= np.bincount(np.minimum(last + window, units), minlength=units + 1)
    return np.cumsum(edge[:units]) > 0
