"""Near-duplicate texts by MinHash locality-sensitive hashing.

Texts are compared as sets of consecutive 3-word shingles (Jaccard similarity).  The
pipeline, all in built-in expressions:

1. Texts with identical shingle sets are collapsed onto one representative (the
   smallest id) and linked to it as a star, so a spam text repeated thousands of times
   yields thousands of edges, never millions of pairs.
2. A representative with too few shingles that other texts have too is similar to none and is
   left out.  Each other one gets a MinHash signature of ``bands * rows`` values; signatures
   are cut into bands and texts sharing a band value land in the same bucket.
3. Inside a bucket, texts are chained (each is paired with the next one), which keeps
   candidate edges linear in the bucket size.  One chain follows the rarest shingle that a
   text shares with any other, so near copies meet even where all texts have a template in
   common; another has a pseudo-random order that differs from band to band.
   Positions come from a distributed rank, so a bucket holding very many texts is spread
   over several tasks, and the chain is a join on (bucket, position).
4. The chains quickly connect large groups of near copies, but not every pair.  An exact
   prefix-filter join then finds all similar pairs whose texts are still in different groups,
   so no pair is lost, and a large group does not list its own pairs.
5. Every candidate edge is verified with the exact Jaccard of the two shingle sets, and
   clusters are the connected components of the verified edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.functions.text import words
from vaultflow.operators.graph import min_label_components, rank_within
from vaultflow.session import cut_lineage

SHINGLE_WORDS = 3
BANDS = 10
ROWS_PER_BAND = 5
SET_SEPARATOR = "\u0001"
SKETCH_WORDS = 4
POSTINGS_PER_BLOCK = 2000
ROUNDING = 1e-9


def shingle_hashes(texts: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """``(id, hashes)``: 64-bit hashes of the distinct 3-word shingles of each text."""
    # one array exploded to one row: a filter on it can't make Spark look for the words a second time
    w = texts.select(id_col, F.explode(F.array(words(text_col))).alias("w")).filter(F.size("w") >= min_words)
    shingles = F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size("w") - SHINGLE_WORDS),
        lambda i: F.concat_ws(" ", *[F.get(F.col("w"), i + k) for k in range(SHINGLE_WORDS)])))
    return w.select(id_col, F.sort_array(F.transform(shingles, lambda s: F.xxhash64(s))).alias("hashes"))


def minhash_signature(hashes: str, n: int) -> F.Column:
    """``n`` minimum hashes of the set under ``n`` seeded hash functions."""
    return F.transform(F.sequence(F.lit(1), F.lit(n)),
                       lambda k: F.array_min(F.transform(F.col(hashes), lambda h: F.xxhash64(h, k))))


def jaccard(a: str, b: str) -> F.Column:
    inter = F.size(F.array_intersect(F.col(a), F.col(b)))
    return inter / (F.size(F.array_union(F.col(a), F.col(b))))


def _parity_sketch(hashes: str) -> list[F.Column]:
    """A few words of bits in which each member of the set flips one bit.

    The sketches of two sets differ in at most as many bits as the sets have members that
    are not in both.
    """
    return [F.expr(f"aggregate({hashes}, 0L, (bits, h) -> CASE WHEN (shiftright(h, 6) & {SKETCH_WORDS - 1}) = {k} "
                   f"THEN bits ^ shiftleft(1L, CAST(h & 63 AS INT)) ELSE bits END)").alias(f"bits_{k}")
            for k in range(SKETCH_WORDS)]


def sets_with_shared_members(sets: DataFrame, id_col: str, threshold: float) -> DataFrame:
    """The ``(id, hashes)`` rows that can reach ``threshold`` with another set, with ``shared``.

    ``shared`` holds those members that other sets have too, as ``(texts, item)`` from rare to
    common.  Similar sets have at least ``threshold`` of the members of each in common, so a set
    with fewer shared members is similar to none.
    """
    items = sets.select(id_col, F.explode("hashes").alias("item"))
    common = items.groupBy("item").agg(F.count("*").alias("texts")).filter("texts > 1")
    ordered = items.join(common, "item").groupBy(id_col).agg(
        F.sort_array(F.collect_list(F.struct("texts", "item"))).alias("shared"))
    return sets.join(ordered, id_col).filter(F.size("shared") >= F.size("hashes") * threshold - ROUNDING)


def links_between_groups(sets: DataFrame, threshold: float) -> DataFrame:
    """Candidates ``(src, dst)`` with every pair of sets in different groups that reaches ``threshold``.

    ``sets`` has ``id``, ``group``, ``hashes`` and ``shared``: those members that other sets
    have too, as ``(texts, item)`` from rare to common.  Similar sets share one of their
    rarest members.  The place of that member and the sketches bound how much two sets can
    have in common, which removes most other pairs inside the join.  The sets of a common
    member are split into blocks, and each pair of blocks is compared on its own.
    """
    prefix = F.col("size") - F.ceil(F.col("size") * threshold - ROUNDING) + 1
    bits = [f"bits_{k}" for k in range(SKETCH_WORDS)]
    # members of no other set are the rarest, so they take the first places
    postings = (sets.select("id", "group", F.size("hashes").alias("size"), "shared", *_parity_sketch("hashes"))
                .withColumn("alone", F.col("size") - F.size("shared"))
                .select("id", "group", "size", "alone", *bits, F.posexplode(F.slice(
                    "shared", F.lit(1), F.greatest(F.lit(0), prefix - F.col("alone")).cast("int"))))
                .select("id", "group", "size", *bits, (F.col("alone") + F.col("pos")).alias("before"), "col.item"))
    postings = cut_lineage(postings)
    mixed = (postings.groupBy("item").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
             .filter("low <> high").select("item", F.ceil(F.col("n") / POSTINGS_PER_BLOCK).alias("blocks")))
    dealt = cut_lineage(postings.join(mixed, "item")
                        .withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
                        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    kept = ["id", "group", "size", "before", *bits]
    a = dealt.select("item", F.col("own").alias("block_a"), F.col("other").alias("block_b"),
                     *(F.col(c).alias(f"{c}_a") for c in kept))
    b = dealt.select("item", F.col("other").alias("block_a"), F.col("own").alias("block_b"),
                     *(F.col(c).alias(f"{c}_b") for c in kept))
    sizes = F.col("size_a") + F.col("size_b")
    most_shared = F.least(F.col("size_a") - F.col("before_a"), F.col("size_b") - F.col("before_b"))
    least_apart = sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in bits), F.lit(0))
    same = [a[c] == b[c] for c in ("item", "block_a", "block_b")]
    return (a.join(b, [*same, F.col("id_a") < F.col("id_b"), F.col("group_a") != F.col("group_b"),
                       most_shared * (1 + threshold) >= sizes * threshold - ROUNDING,
                       least_apart * (1 + threshold) <= sizes * (1 - threshold) + ROUNDING])
            .select(F.col("id_a").alias("src"), F.col("id_b").alias("dst")).distinct())


def near_duplicate_clusters(texts: DataFrame, id_col: str, text_col: str, threshold: float = 0.8,
                            min_words: int = 5, bands: int = BANDS,
                            rows_per_band: int = ROWS_PER_BAND) -> DataFrame:
    """``(id, cluster_id)`` for texts in a near-duplicate cluster of two or more."""
    set_key = F.sha2(F.concat_ws(SET_SEPARATOR, F.col("hashes").cast("array<string>")), 256)
    keyed = cut_lineage(shingle_hashes(texts, id_col, text_col, min_words).withColumn("set_key", set_key))
    reps = keyed.groupBy("set_key").agg(F.min(id_col).alias("rep"))
    grouped = cut_lineage(keyed.join(reps, "set_key").select(
        id_col, "rep", F.when(F.col(id_col) == F.col("rep"), F.col("hashes")).alias("hashes")))
    star = grouped.filter(F.col(id_col) != F.col("rep")).select(F.col(id_col).alias("src"), F.col("rep").alias("dst"))
    rep_sets = grouped.filter(F.col(id_col) == F.col("rep")).select(id_col, "hashes")
    rep_sets = cut_lineage(sets_with_shared_members(rep_sets, id_col, threshold))
    n = bands * rows_per_band
    rarest = F.xxhash64(F.col("shared")[0]["texts"], F.col("shared")[0]["item"])
    sig = rep_sets.select(id_col, rarest.alias("rarest"), minhash_signature("hashes", n).alias("sig"))
    banded = cut_lineage(sig.select(id_col, "rarest", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice(F.col("sig"), b * rows_per_band + 1, rows_per_band)))).alias("band", "bucket")))
    orders = F.array(F.struct(F.lit(0).alias("o"), F.xxhash64(F.col(id_col), F.col("band")).alias("shuffle_key")),
                     F.struct(F.lit(1).alias("o"), F.col("rarest").alias("shuffle_key")))
    bucketed = (banded.select(id_col, "band", "bucket", F.inline(orders))
                .select(id_col, F.xxhash64("o", "band", "bucket").alias("bk"), "shuffle_key"))
    placed = rank_within(bucketed, "bk", ["shuffle_key", id_col])
    nxt = placed.select("bk", (F.col("pos") - 1).alias("pos"), F.col(id_col).alias("next"))
    chained = placed.join(nxt, ["bk", "pos"])
    cand = chained.select(F.least(id_col, "next").alias("src"), F.greatest(id_col, "next").alias("dst")) \
        .distinct()
    a = rep_sets.select(F.col(id_col).alias("src"), F.col("hashes").alias("ha"))
    b = rep_sets.select(F.col(id_col).alias("dst"), F.col("hashes").alias("hb"))

    def verified(pairs: DataFrame) -> DataFrame:
        return cut_lineage(pairs.join(a, "src").join(b, "dst").filter(jaccard("ha", "hb") >= threshold)
                           .select("src", "dst"))

    chains = verified(cand)
    groups = min_label_components(chains).withColumnRenamed("node", id_col)
    sets = rep_sets.join(groups, id_col, "left").select(
        F.col(id_col).alias("id"), F.coalesce("component", id_col).alias("group"), "hashes", "shared")
    rest = verified(links_between_groups(sets, threshold))
    comps = min_label_components(chains.unionByName(rest).unionByName(star), "src", "dst")
    return comps.select(F.col("node").alias(id_col), F.col("component").alias("cluster_id"))
