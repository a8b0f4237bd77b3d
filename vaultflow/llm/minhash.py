"""Near duplicates by MinHash, with candidates verified in steps.

Texts are compared as sets of word shingles; equal sets count once.  Sets that agree in all
values of a band of their MinHash signature meet in a bucket.  A pair of them is compared one
batch of signature values at a time.  After each batch, Bayes' rule says how likely the pair
still is to be similar enough; below the chosen miss probability it leaves.  The few pairs
that last are checked on the full sets.

A bucket can be very large, so its pairs are not simply joined:

1. The first set of a bucket leads it.  Each set is compared with the first of its leaders, then
   with those that are still in other groups.  That joins large groups of near copies, in about
   as many pairs as there are sets.
2. Buckets whose sets are all joined are done.  In the others, the sets are cut into blocks, and
   blocks are compared in memory unless both lie within one group.  Only links between groups
   leave the task, so no similar pair stays apart and no bucket lists its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.llm.texts import unpack
from vaultflow.llm.windows import pair_names, stretch_names
from vaultflow.operators.graph import min_label_components, rank_within
from vaultflow.session import WorkTables

SHINGLE = 3
PERCENT = 85
BANDS = 36
ROWS = 6
BATCH = 36
MISS = 1e-6
BLOCK = 512

_FACTORS = np.random.default_rng(20240301).integers(1, 2**62, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_AT_ONCE = 4096


def shingle_set(text: bytes, shingle: int = SHINGLE) -> np.ndarray:
    """64-bit names of a text's distinct shingles, sorted.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer words than a
    shingle is one shingle; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    names = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < shingle:  # the length keeps it apart from full shingles
        return pair_names(stretch_names(names, len(words)), np.array([len(words)], np.uint64))
    return np.unique(stretch_names(names, shingle))


def signature(members: np.ndarray) -> np.ndarray:
    """16 bits of the smallest value of a set under each hash function."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for at in range(0, len(members), _AT_ONCE):
        np.minimum(low, (members[at:at + _AT_ONCE, None] * _FACTORS).min(0), out=low)
    return (low >> np.uint64(32)).astype(np.uint16)


@lru_cache
def fewest_agreeing(percent: int, miss: float = MISS) -> np.ndarray:
    """How many values must agree after each batch for a pair to go on.

    With every similarity equally likely before, the chance of at least ``percent`` after
    ``k`` of ``n`` values agree is a tail of the Beta(k + 1, n - k + 1) distribution.
    """
    x = (np.arange(20_000) + 0.5) / 20_000
    least = []
    for n in range(BATCH, len(_FACTORS) + 1, BATCH):
        k = np.arange(n + 1)[:, None]
        log = k * np.log(x) + (n - k) * np.log1p(-x)
        density = np.exp(log - log.max(1, keepdims=True))
        tail = density[:, x >= percent / 100].sum(1) / density.sum(1)
        least.append(int(np.argmax(tail >= miss)))
    return np.array(least)


def agreeing(sig_a: np.ndarray, sig_b: np.ndarray, a: np.ndarray, b: np.ndarray,
             percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(pairs, agree)``: which of the pairs of rows ``a`` and ``b`` may be similar enough,
    and how many signature values agree."""
    alive, agree = np.arange(len(a)), np.zeros(len(a), np.int64)
    for step, least in enumerate(fewest_agreeing(percent)):
        part = slice(step * BATCH, (step + 1) * BATCH)
        agree = agree + (sig_a[a[alive], part] == sig_b[b[alive], part]).sum(1)
        keep = agree >= least
        alive, agree = alive[keep], agree[keep]
    return alive, agree


def _similar_size(n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * np.minimum(n_a, n_b) >= percent * np.maximum(n_a, n_b)


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, len(_FACTORS))


def _marked(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """Per row: its set's size, digest, bands and signature, and the compressed text."""
    names = ["row", "doc_id", "n", "digest", "bands", "sig", "body"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary(), pa.binary()]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            out = []
            for row, doc_id, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                body = body.as_py()
                members = shingle_set(body, shingle)
                if len(members) == 0:
                    out.append((row, doc_id, 0, None, None, None, None))
                    continue
                low = signature(members)
                bands = [xxhash.xxh3_64_intdigest(v.tobytes(), i) for i, v in enumerate(low.reshape(BANDS, ROWS))]
                out.append((row, doc_id, len(members), xxhash.xxh3_128_digest(members.tobytes()),
                            np.array(bands, np.uint64).view(np.int64), low.tobytes(), squeeze(body)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))
    return rows.mapInArrow(mark, "row long, doc_id long, n long, digest binary, bands array<long>, sig binary, body binary")


def _with_ends(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """``(a, b)`` with ``columns`` of both sets."""
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("row").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in columns)), end)
    return pairs.select("a", "b", *(f"{c}_{end}" for end in ("a", "b") for c in columns))


def _similar_pairs(pairs: DataFrame, sets: DataFrame, shingle: int, percent: int, tables: WorkTables) -> DataFrame:
    """Those ``(a, b)`` whose sets are similar enough, by signature and then in full."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b, n_a, sig_a, n_b, sig_b = batch.columns
                rows = np.flatnonzero(_similar_size(n_a.to_numpy(), n_b.to_numpy(), percent))
                alive, _ = agreeing(_signatures(sig_a), _signatures(sig_b), rows, rows, percent)
                yield pa.RecordBatch.from_arrays([c.take(pa.array(rows[alive])) for c in (a, b)], names=["a", "b"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for body_a, body_b in zip(batch.column(2), batch.column(3)):
                one, other = (shingle_set(unpack(x.as_py()), shingle) for x in (body_a, body_b))
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    likely = tables.save(_with_ends(pairs, sets, "n", "sig").mapInArrow(compare, "a long, b long"))
    return tables.save(_with_ends(likely, sets, "body").mapInArrow(check, "a long, b long"))


def _shared(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Size of the intersection of the sets ``a[i]`` and ``b[i]``; ``a`` is in order."""
    sizes = np.array([len(s) for s in sets])
    begins = np.cumsum(sizes) - sizes
    members = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.zeros(members.max() + 1, bool)
    out = np.zeros(len(a), np.int64)
    firsts = np.flatnonzero(np.diff(a, prepend=-1))
    for at, to in zip(firsts.tolist(), [*firsts[1:].tolist(), len(a)]):
        mine = members[begins[a[at]]:begins[a[at]] + sizes[a[at]]]
        own[mine] = True
        for i in range(at, to):
            out[i] = np.count_nonzero(own[members[begins[b[i]]:begins[b[i]] + sizes[b[i]]]])
        own[mine] = False
    return out


def _smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links, and the smallest one that it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    low, before = np.arange(len(nodes)), None
    while before is None or (low != before).any():
        before = low.copy()
        np.minimum.at(low, a, before[b])
        np.minimum.at(low, b, before[a])
    return nodes, nodes[low]


def _links_between_groups(members: DataFrame, sets: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all groups with a pair of similar sets in a common bucket.

    ``members`` has ``(band, bucket, row, group)``.  A pair is judged in the first of its buckets.
    """
    placed = rank_within(members, "bucket", ["group", "row"]).withColumn("block", F.floor((F.col("pos") - 1) / BLOCK))
    blocks = placed.groupBy("bucket", "block").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    other = blocks.select("bucket", F.col("block").alias("right"), F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    meet = (blocks.withColumnRenamed("block", "left").join(other, "bucket").filter("left <= right")
            .filter("not (low = high and other_low = other_high and low = other_low)").select("bucket", "left", "right"))
    ends = meet.select("*", F.explode(F.array_distinct(F.array("left", "right"))).alias("block"))
    dealt = (placed.join(ends, ["bucket", "block"]).join(sets, "row")
             .select("bucket", "left", "right", "band", "block", "group", "n", "sig", "body"))

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        left, right = key[1].as_py(), key[2].as_py()
        block, group, n = (rows.column(c).to_numpy() for c in ("block", "group", "n"))
        sig, body = _signatures(rows.column("sig")), rows.column("body")
        one, other = np.flatnonzero(block == left), np.flatnonzero(block == right)
        a, b = np.repeat(one, len(other)), np.tile(other, len(one))
        apart = (group[a] != group[b]) & _similar_size(n[a], n[b], percent) & ((left != right) | (a < b))
        a, b = a[apart], b[apart]
        alive, _ = agreeing(sig, sig, a, b, percent)
        a, b = a[alive], b[alive]
        for k in range(rows.column("band")[0].as_py()):
            part = slice(k * ROWS, (k + 1) * ROWS)
            new = (sig[a, part] != sig[b, part]).any(1)
            a, b = a[new], b[new]
        if len(a):
            used, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
            full = [shingle_set(unpack(body[i].as_py()), shingle) for i in used.tolist()]
            both = _shared(full, ends[:len(a)], ends[len(a):])
            similar = 100 * both >= percent * (n[a] + n[b] - both)
            a, b = a[similar], b[similar]
        nodes, low = _smallest_linked(group[a], group[b])
        return pa.table({"a": low, "b": nodes})
    # dealt anew: joins leave all blocks of a bucket in one task
    return (dealt.repartition("bucket", "left", "right").groupBy("bucket", "left", "right")
            .applyInArrow(compare, "a long, b long").filter("a < b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Texts are linked when the intersection of their shingle sets has at least ``percent``
    per cent of the size of their union.  ``component_id`` is the smallest id reachable over
    links, and a row is ``kept`` if that is its own.  Texts without words, missing ones
    included, have no shingles and are linked with nothing.  Rows without an id take part but
    never name a component, which is null if it has no id at all; such rows are kept only in
    that case.  Rows that repeat an id are judged one by one.  Other columns are not used.
    """
    tables = WorkTables(docs.sparkSession, "minhash")
    marked = tables.save(_marked(docs, id_col, text_col, shingle))
    classes = tables.save(marked.filter("n > 0").groupBy("digest").agg(F.min("row").alias("row"), F.min("doc_id").alias("first_id")))
    sets = marked.join(classes.select("row"), "row", "left_semi")
    buckets = sets.select("row", F.posexplode("bands").alias("band", "bucket"))
    shared = tables.save(buckets.groupBy("bucket").agg(F.min("row").alias("a"), F.count("*").alias("size")).filter("size > 1"))
    members = tables.save(buckets.join(shared, "bucket").select("band", "bucket", "row", "a"))
    sets = tables.save(sets.join(members.select("row").distinct(), "row", "left_semi").select("row", "n", "sig", "body"))
    leaders = tables.save(members.filter("a < row").select("a", F.col("row").alias("b")).distinct())
    nearest = leaders.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = _similar_pairs(nearest, sets, shingle, percent, tables)
    groups = min_label_components(links, "a", "b")

    def grouped(rows: DataFrame, row: str, group: str) -> DataFrame:
        return (rows.join(groups.withColumnRenamed("node", row), row, "left")
                .withColumn(group, F.coalesce("component", row)).drop("component"))

    apart = grouped(grouped(leaders, "a", "group_a"), "b", "group_b").filter("group_a <> group_b")
    links = links.unionByName(_similar_pairs(apart.select("a", "b"), sets, shingle, percent, tables))
    groups = min_label_components(links, "a", "b")
    members = tables.save(grouped(members, "row", "group"))
    mixed = tables.save(members.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                        .filter("low < high").select("bucket"))
    members = members.join(mixed, "bucket", "left_semi").select("band", "bucket", "row", "group")
    links = links.unionByName(tables.save(_links_between_groups(members, sets, shingle, percent)))
    groups = min_label_components(links, "a", "b")
    named = (classes.join(groups, F.col("row") == F.col("node"), "left")
             .select("digest", "first_id", F.coalesce("component", "row").alias("group")))
    ids = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = tables.save(named.join(ids, "group").select("digest", "component_id"))
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return marked.select("doc_id", "n", "digest").join(named, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def similar_documents_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of similar ``documents`` that each document belongs to."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
