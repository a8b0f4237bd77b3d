"""Near duplicates by SimHash with multi-index hashing.

A fingerprint is cut into segments.  For each segment the Hamming ball of radius one is
enumerated, with the other segments unchanged, and the results are keys of a table.  Two
fingerprints within two bits of each other always meet under a key: both reach the
fingerprint half-way between them.  No more than 65 different fingerprints can share a
key, so no bucket grows with the corpus and no pairs of a group are listed; members link to
the smallest one of their key after their full distance is checked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.llm.texts import keyed_texts
from vaultflow.operators.graph import min_label_components
from vaultflow.session import WorkTables

BITS = 64
SEGMENTS = 4
SHINGLE = 3
MAX_DISTANCE = 2
SEED = 42
_SHINGLES_AT_ONCE = 100_000


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The SimHash of a UTF-8 text as an unsigned number; zero if it has no words.

    A-Z are lower-cased, words end at ASCII white space, and every shingle counts as often
    as it occurs.  A text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.append(0, ends[:-1] + 1)
    size = min(shingle, len(words))
    begins, ends = begins[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(begins), _SHINGLES_AT_ONCE):
        part = zip(begins[at:at + _SHINGLES_AT_ONCE], ends[at:at + _SHINGLES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in part], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.int64)
    return sum(1 << int(i) for i in np.flatnonzero(2 * ones > len(begins)))


def _ball_keys(fp: Column) -> Column:
    """The fingerprint and those that differ from it in one bit of one segment."""
    width = BITS // SEGMENTS
    flips = [1 << (segment * width + bit) for segment in range(SEGMENTS) for bit in range(width)]
    signed = [f - (1 << BITS) if f >> (BITS - 1) else f for f in flips]
    return F.array(fp, *(fp.bitwiseXOR(F.lit(f).cast("long")) for f in signed))


def near_links(fps: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(src, dst)`` that connect all fingerprints ``fp`` within ``max_distance`` bits.

    ``fps`` has distinct fingerprints; ``max_distance`` is 1 or 2.  Not every close pair is
    listed, but each is connected through the links.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    table = fps.select("fp", F.explode(_ball_keys(F.col("fp"))).alias("key"))
    # at distance 1 only the key's own fingerprint may lead, as two neighbours of it differ in 2 bits
    leader = F.min("fp") if max_distance == 2 else F.min(F.when(F.col("fp") == F.col("key"), F.col("fp")))
    found = table.groupBy("key").agg(leader.alias("src"), F.collect_list("fp").alias("members"))
    return (found.filter((F.size("members") > 1) & F.col("src").isNotNull())
            .select("src", F.explode("members").alias("dst"))
            .filter(F.col("src") != F.col("dst"))
            .filter(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked, and
    ``component_id`` is the smallest id reachable over links.  A missing text counts as
    empty; texts without words have fingerprint zero and are linked like others.  Rows
    without an id take part but never name a component, which is null if it has no id at
    all.  Other columns of ``docs`` are not used.
    """
    tables = WorkTables(docs.sparkSession, "near-duplicates")

    @F.pandas_udf("long")
    def simhash(bodies: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(b, shingle) for b in bodies), np.uint64, len(bodies))
        return pd.Series(prints.view(np.int64))

    marked = tables.save(keyed_texts(docs, id_col, text_col).select("doc_id", simhash("body").alias("fp")))
    classes = tables.save(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    links = tables.save(near_links(classes.select("fp"), max_distance))
    groups = classes.join(min_label_components(links), F.col("fp") == F.col("node"), "left") \
        .select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    names = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = tables.save(groups.join(names, "component").select("fp", "component_id"))
    return marked.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicates_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
