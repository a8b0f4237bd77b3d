"""Find stretches of a text that repeat themselves, such as looping output or pasted rows.

A run is a stretch of words with a period: words one period apart are equal.  A run holds at
least three periods, so each of its words occurs at least three times in it.

1. Segments start as whole texts.  Words that occur too rarely within their segment cannot be
   part of a run and split it.  The pieces have fewer repeats, so this goes on until nothing
   changes.  Most texts are gone by then.
2. The segments left are scanned lag by lag.  The lag to try at a word is the distance to the
   next place with the same words ahead: inside a run that distance is exactly the period, as
   long as the words compared are at least one period.  Their number doubles from step to
   step, so even a text of a million words takes few steps.

Words are known by dense numbers, not hashes, so runs are exact.  The documents of a batch are
searched together as segments of one sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultflow.llm.texts import keyed_texts

MIN_LENGTH = 24
MIN_PERIODS = 3
_FIRST_GRAM = 8  # no more than a third of MIN_LENGTH
_BATCH_WORDS = 500_000

RUNS = "array<struct<start: long, length: long, period: long>>"
_KIND = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _numbered(*keys: np.ndarray) -> np.ndarray:
    """A dense number for each distinct row of ``keys``, whose values are below 2**31."""
    key = keys[0]
    for k in keys[1:]:
        key = key.astype(np.int64) << 32 | k
    return np.unique(key, return_inverse=True)[1]


def frequent_segments(words: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(places, segment)`` of the words that occur often enough in their segment, recursively."""
    at = np.arange(len(words))
    while len(at):
        own = _numbered(segment, words[at])
        keep = (np.bincount(own)[own] >= MIN_PERIODS) & (np.bincount(segment)[segment] >= MIN_LENGTH)
        if keep.all():
            break
        at, segment = at[keep], segment[keep]
        breaks = (np.diff(at, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0)
        segment = np.cumsum(breaks) - 1
    return at, segment


def periodic_runs(words: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """All runs in a sequence of word numbers, as rows ``(start, length, period)``.

    ``segment`` numbers the texts of the sequence from 0, in order; no run crosses them.
    """
    at, segment = frequent_segments(words, segment)
    found = [np.zeros((0, 3), np.int64)]
    if len(at) == 0:
        return found[0]
    sizes = np.bincount(segment)
    left = np.cumsum(sizes)[segment] - np.arange(len(at))  # words up to the end of the segment
    names, length = _numbered(segment, words[at]), 1
    where = np.arange(len(at))  # places whose gram ends within the segment
    gram = _FIRST_GRAM
    while len(where):
        while length < gram:
            fits = left[where] >= 2 * length
            where = where[fits]
            pairs = _numbered(names[where], names[where + length])
            names = np.zeros(len(at), np.int64)
            names[where] = pairs
            length *= 2
        order = where[np.argsort(names[where], kind="stable")]
        lag = np.zeros(len(at) + 1, np.int64)
        again = names[order[1:]] == names[order[:-1]]
        lag[order[:-1][again]] = np.diff(order)[again]
        if not again.any():
            break
        low = 0 if gram == _FIRST_GRAM else gram // 2
        lag[(lag <= low) | (lag > gram)] = 0
        edge = np.flatnonzero(np.diff(lag, prepend=0))
        start, stop = edge[:-1], edge[1:]
        start, stop = start[lag[start] > 0], stop[lag[start] > 0]
        period = lag[start]
        size = stop - start - 1 + period + gram
        runs = size >= np.maximum(MIN_LENGTH, MIN_PERIODS * period)
        found.append(np.stack([at[start], size, period], axis=1)[runs])
        where = where[sizes[segment[where]] > MIN_PERIODS * gram]  # room for longer periods
        gram *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _searched(texts: list[tuple[int | None, list[bytes]]]) -> pa.RecordBatch:
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(words) for _, words in texts])
    begins = np.cumsum(sizes) - sizes
    sequence = np.fromiter((numbers.setdefault(w, len(numbers)) for _, words in texts for w in words), np.int64, sizes.sum())
    filled = sizes > 0
    runs = periodic_runs(sequence, np.repeat(np.arange(filled.sum()), sizes[filled]))
    owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
    by_text: dict[int, list[tuple[int, int, int]]] = {}
    for text, (start, length, period) in zip(owner.tolist(), runs.tolist()):
        by_text.setdefault(text, []).append((start - int(begins[text]), length, period))
    rows, collapsed = [], []
    for i, (_, words) in enumerate(texts):
        own = by_text.get(i, [])
        if own:
            edge = np.zeros(len(words) + 1, np.int64)
            for start, length, period in own:
                edge[start + period] += 1
                edge[start + length] -= 1
            words = [w for w, gone in zip(words, np.cumsum(edge).tolist()) if not gone]
        rows.append([{"start": s, "length": n, "period": p} for s, n, p in own])
        collapsed.append(b" ".join(words))
    return pa.RecordBatch.from_arrays([pa.array([d for d, _ in texts], pa.int64()), pa.array(rows, _KIND),
                                       pa.array(collapsed, pa.binary())], names=["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Periodic runs of every row of ``docs``, and its text with one period left of each.

    Words are separated by space, tab, LF, VT, FF and CR and compared as they are.  A run has
    at least 24 words and three periods, and no neighbouring word continues it.  Runs may overlap;
    a word goes if it lies behind the first period of any run.

    Returns ``(doc_id, runs, collapsed)``: ``runs`` is ordered by start and period, and
    ``collapsed`` has the remaining words joined by one space, in UTF-8.  A missing or empty
    text has no runs.  Rows are judged one by one, so missing and repeated ids pass through.
    Other columns of ``docs`` are not used.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc_id, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = body.as_py().split()  # at ASCII white space only, as bytes
                held.append((doc_id, words))
                size += len(words) + 1
                if size >= _BATCH_WORDS:
                    yield _searched(held)
                    held, size = [], 0
        if held:
            yield _searched(held)
    return keyed_texts(docs, id_col, text_col).mapInArrow(search, f"doc_id long, runs {RUNS}, collapsed binary")


def _most_repeated(runs: Column) -> Column:
    """The run with most periods; of equal ones, the first."""
    return F.reduce(F.slice(runs, 2, F.greatest(F.size(runs) - 1, F.lit(0))), F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """Per document of :func:`collapse_runs`: how many runs it has, the one with the most
    periods, and digests of all runs and of the text that is left."""
    best = _most_repeated(F.col("runs"))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]),
                                                                 F.lit("\n"))), "")
    return collapsed.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
