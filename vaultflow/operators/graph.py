"""Iterative graph jobs expressed as DataFrame joins and aggregates.

All loops keep their state in DataFrames and cut lineage every round with a reliable
checkpoint (in the shared ``spark.checkpoint.dir``), so a lost executor recomputes one
round, not the whole history.  The driver only sees per-round counts to decide when to
stop.

* :func:`min_label_components` -- connected components of an undirected graph by alternating
  star operations.
* :func:`bipartite_components` -- the same for users and groups.
* :func:`pagerank` -- damped PageRank with dangling mass spread uniformly.
* :func:`chain_roots` -- follow parent pointers to a root by pointer doubling, with cycles
  resolved to their smallest node.
* :func:`core_levels` -- k-core level of every node.
* :func:`similar_sets` -- exact Jaccard set-similarity join with prefix filtering.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultflow.session import cut_lineage, spread_by

ROUNDING = 1e-9


def bipartite_components(edges: DataFrame, left: str = "user_id", right: str = "group_id") -> DataFrame:
    """Component of every node of a bipartite graph, named by its smallest ``right`` id.

    Returns ``(kind, node_id, component_id)`` with kind ``left`` or ``right`` column name.
    Every left node ties its right neighbours to the smallest of them, so the components
    are found among the right nodes alone.
    """
    e = cut_lineage(edges.select(left, right).distinct())
    lowest = cut_lineage(e.groupBy(left).agg(F.min(right).alias("low")))
    ties = e.join(lowest, left).select(F.col("low").alias("src"), F.col(right).alias("dst"))
    labels = min_label_components(ties)
    left_labels = lowest.join(labels, F.col("low") == F.col("node")).select(left, "component")
    return (left_labels.select(F.lit(left).alias("kind"), F.col(left).alias("node_id"),
                               F.col("component").alias("component_id"))
            .unionByName(labels.select(F.lit(right).alias("kind"), F.col("node").alias("node_id"),
                                       F.col("component").alias("component_id"))))


def min_label_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for an undirected graph: the smallest node id reachable.

    Alternates two star operations until nothing changes: every node first hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.  Both keep
    components intact and halve distances, so the number of rounds grows with the
    logarithm of the longest path.  No more edges appear than there were.
    """
    both = edges.select(F.least(src, dst).alias("low"), F.greatest(src, dst).alias("high")).distinct()
    loops = both.filter("low = high").select(F.col("low").alias("node"))
    links = cut_lineage(both.filter("low < high"))
    nodes = links.select(F.col("low").alias("node")).unionByName(links.select(F.col("high").alias("node")))
    nodes = cut_lineage(nodes.unionByName(loops).distinct())
    state = None
    while True:
        ends = links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
        least = ends.groupBy("low").agg(F.least("low", F.min("high")).alias("m"))
        large = cut_lineage(links.join(least, "low").filter("m < high")
                            .select(F.col("m").alias("low"), "high").distinct())
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(least, "high")
        links = cut_lineage(small.filter("low > m").select(F.col("m").alias("low"), F.col("low").alias("high"))
                            .unionByName(least.select(F.col("m").alias("low"), "high")).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (nodes.join(links, F.col("node") == F.col("high"), "left")
            .select("node", F.coalesce("low", "node").alias("component")))


def core_levels(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, links, core_level)`` of an undirected graph, without loops and repeated edges.

    A node's core level is the largest k for which it belongs to a set of nodes that each have k
    neighbours in the set.  Every node starts with its number of neighbours and then takes the
    largest k for which k neighbours have at least k, until nothing changes.  Neighbours are
    counted by their level first, so a node with very many of them has few rows in the window.
    """
    both = edges.filter(F.col(src) != F.col(dst)).select(F.col(src).alias("node"), F.col(dst).alias("other"))
    links = cut_lineage(both.unionByName(both.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct())
    levels = degrees = cut_lineage(links.groupBy("node").agg(F.count("*").alias("level")))
    falling = Window.partitionBy("node").orderBy(F.desc("theirs"))
    while True:
        own = links.join(levels, "node").join(levels.select(F.col("node").alias("other"), F.col("level").alias("theirs")), "other")
        tally = own.groupBy("node", F.least("level", "theirs").alias("theirs")).agg(F.count("*").alias("n"))
        new = cut_lineage(tally.withColumn("reach", F.least("theirs", F.sum("n").over(falling)))
                          .groupBy("node").agg(F.max("reach").alias("level")))
        done = new.select(F.sum("level")).first()[0] == levels.select(F.sum("level")).first()[0]    # levels never rise
        levels = new
        if done:
            break
    return degrees.withColumnRenamed("level", "links").join(levels, "node").select(
        "node", "links", F.col("level").cast("int").alias("core_level"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             rounds_per_check: int = 10, max_rounds: int = 1000) -> DataFrame:
    """PageRank of weighted directed ``edges(src, dst, weight)``; ranks sum to 1.

    Solves ``r = (1-d)/N + d * (P^T r + M/N)`` (``M`` = rank held by nodes with no
    out-edge).  The uniform terms are one scalar per round, so ``r`` is proportional to
    the solution of ``x = d * P^T x + 1``: each round is then a join and a sum with no
    global value, and one normalisation at the end gives ``r``.  Convergence is checked
    every ``rounds_per_check`` rounds on the relative L1 change.
    """
    w = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out_w = w.groupBy("src").agg(F.sum("w").alias("out"))
    p = cut_lineage(w.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")))
    nodes = cut_lineage(p.select(F.col("src").alias("node"))
                        .unionByName(p.select(F.col("dst").alias("node"))).distinct())
    x = cut_lineage(nodes.withColumn("x", F.lit(1.0)))
    done = 0
    while done < max_rounds:
        prev = x
        for _ in range(rounds_per_check):
            contrib = (p.join(x.withColumnRenamed("node", "src"), "src")
                       .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("x") * F.col("p")).alias("c")))
            x = nodes.join(contrib, "node", "left").select(
                "node", (F.lit(1.0) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("x"))
        x = cut_lineage(x)
        done += rounds_per_check
        delta = (x.join(prev.withColumnRenamed("x", "old"), "node")
                 .agg((F.sum(F.abs(F.col("x") - F.col("old"))) / F.sum("x")).alias("d")).first().d)
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"ranks have not settled after {max_rounds} rounds")
    total = x.select(F.sum("x")).scalar()
    return x.select(F.col("node"), (F.col("x") / total).alias("rank"))


def _double(ptr: DataFrame, keys: list[str]) -> DataFrame:
    """One pointer-doubling round over ``(keys..., node, ptr, depth, low)``."""
    nxt = ptr.select(*keys, F.col("node").alias("ptr"), F.col("ptr").alias("n_ptr"),
                     F.col("depth").alias("n_depth"), F.col("low").alias("n_low"))
    j = ptr.join(nxt, [*keys, "ptr"], "left")
    hop = F.col("n_ptr").isNotNull()
    return j.select(*keys, "node",
                    F.when(hop, F.col("n_ptr")).otherwise(F.col("ptr")).alias("ptr"),
                    F.when(hop, F.col("depth") + F.col("n_depth")).otherwise(F.col("depth")).alias("depth"),
                    F.when(hop, F.least("low", "n_low")).otherwise(F.col("low")).alias("low"))


def _settle(table: DataFrame, has_parent: DataFrame, keys: list[str], bound: int,
            stop_on_cycles: bool) -> DataFrame:
    """Double pointers until none targets a node with a parent (every chain has reached its
    root), at most ``bound`` rounds.

    With ``stop_on_cycles`` the loop also ends once the targets of the unsettled nodes stop
    shrinking: that target set can only shrink, and when a round maps it onto itself every
    target lies on a cycle, so nothing more is learned by doubling the whole table.
    """
    table = cut_lineage(table)
    previous = None
    for _ in range(bound):
        table = cut_lineage(_double(table, keys))
        targets = table.join(has_parent, [*keys, "ptr"], "left_semi").select(*keys, "ptr").distinct().count()
        if targets == 0 or (stop_on_cycles and targets == previous):
            break
        previous = targets
    return table


def chain_roots(parents: DataFrame, keys: list[str], node: str, parent: str) -> DataFrame:
    """Root and depth of every node of a parent-pointer forest that may contain cycles.

    ``parents`` holds one row per node with a parent, within the scope ``keys`` (for
    example a group).  Following parents from a node ends at a node without a parent (the
    root), or enters a cycle, whose smallest node is then the root.  Depth counts the links
    followed until the root is first reached.

    Pointer doubling: after round ``k`` each node points ``2^k`` links ahead (or at its
    root), so chains settle in ``log2`` of their length.  Nodes that never settle lead into
    a cycle; once their targets stop changing those targets are exactly the cycle nodes.
    Doubling over the cycle nodes alone gives each cycle's smallest node; its link is cut,
    and a last doubling over the nodes of cyclic chains gives their roots and depths.
    """
    base = cut_lineage(parents.select(*keys, F.col(node).alias("node"), F.col(parent).alias("ptr")))
    biggest = base.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    bound = max(1, int(math.ceil(math.log2(biggest + 1))))

    def start(edges: DataFrame) -> DataFrame:
        return edges.select(*keys, "node", "ptr", F.lit(1).alias("depth"), F.col("ptr").alias("low"))

    def parent_set(edges: DataFrame) -> DataFrame:
        return edges.select(*keys, F.col("node").alias("ptr"))

    first = _settle(start(base), parent_set(base), keys, bound, stop_on_cycles=True)
    has_parent = parent_set(base)
    looping = first.join(has_parent, [*keys, "ptr"], "left_semi")
    settled = first.join(has_parent, [*keys, "ptr"], "left_anti") \
        .select(*keys, "node", F.col("ptr").alias("root"), "depth")
    # the targets of looping chains are the cycle nodes; doubling over them alone covers
    # each whole cycle, so every cycle node learns its cycle's smallest node
    cycle_nodes = looping.select(*keys, F.col("ptr").alias("node")).distinct()
    cycle_edges = base.join(cycle_nodes, [*keys, "node"], "left_semi")
    biggest_cycle = cycle_edges.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    lows = start(cycle_edges)
    for _ in range(max(1, int(math.ceil(math.log2(biggest_cycle + 1))))):
        lows = cut_lineage(_double(lows, keys))
    cycle_min = lows.select(*keys, F.col("node").alias("ptr"), F.col("low").alias("cycle_min"))
    cyc = looping.join(cycle_min, [*keys, "ptr"]).select(*keys, "node", "cycle_min")
    sub = base.join(cyc, [*keys, "node"])
    cut = sub.filter(F.col("node") != F.col("cycle_min")).select(*keys, "node", "ptr")
    heads = sub.filter(F.col("node") == F.col("cycle_min")) \
        .select(*keys, "node", F.col("node").alias("root"), F.lit(0).alias("depth"))
    second = _settle(start(cut), parent_set(cut), keys, bound + 1, stop_on_cycles=False) \
        .select(*keys, "node", F.col("ptr").alias("root"), "depth")
    return settled.unionByName(second).unionByName(heads)


def rank_within(df: DataFrame, key: str, order: list[str], rank_col: str = "pos") -> DataFrame:
    """1-based position of each row within its ``key`` group, by ``order`` (a total order).

    A plain window would put a whole group in one task.  Here rows are range-partitioned
    by ``(key, *order)``, so a very large group spans several partitions; rows are
    numbered within each (partition, group) piece, and each piece's offset is the running
    total of the earlier pieces of its group.  Only the first group of a partition can have earlier
    pieces, so there are at most as many offsets as partitions, and each task gets them all.  Rows without
    a key have no position and are left out.
    """
    ranged = df.filter(F.col(key).isNotNull()).repartitionByRange(key, *order).withColumn("_pid", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    local = spread_by(ranged, ranged.count(), "_pid", key).withColumn("_rn", F.row_number().over(Window.partitionBy("_pid", key).orderBy(*order)))
    pieces = ranged.groupBy(key, "_pid").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_off", F.sum("_n").over(before)).filter("_off > 0").select(key, "_pid", "_off")
    return local.join(F.broadcast(offsets), [key, "_pid"], "left").withColumn(
        rank_col, (F.coalesce("_off", F.lit(0)) + F.col("_rn")).cast("long")).drop("_pid", "_rn", "_off")


def similar_sets(members: DataFrame, set_col: str, item_col: str, threshold: float,
                 min_size: int = 1) -> DataFrame:
    """All pairs of sets with Jaccard >= ``threshold``: ``(set_a, set_b, shared, jaccard)``.

    Exact prefix filtering: items are ordered globally from rarest to most common, and two
    sets with Jaccard >= t must share an item among the first ``|s| - ceil(t*|s|) + 1``
    items of each.  Candidates are pairs of sets sharing such a prefix item and passing
    the size filter ``t*|a| <= |b| <= |a|/t``; their overlap is then counted exactly.
    Common items sit at the end of every order, so the most widely shared items never
    generate candidate pairs.  A pair's shared prefix items are counted as well: they and the items after the
    prefix that ends first are the most that the pair can share, which removes nearly all pairs of
    large sets before their members are compared.  Positions inside a set come from :func:`rank_within`, so a
    set with very many items is spread over several tasks.
    """
    m = members.select(F.col(set_col).alias("s"), F.col(item_col).alias("i")).distinct()
    # stored, so that joins can split a set or an item with very many rows
    m = cut_lineage(m)
    sizes = cut_lineage(m.groupBy("s").agg(F.count("*").alias("size")).filter(F.col("size") >= min_size))
    m = cut_lineage(m.join(sizes, "s"))
    freq = cut_lineage(m.groupBy("i").agg(F.count("*").alias("freq")))
    ranked = rank_within(m.join(freq, "i"), "s", ["freq", "i"])
    prefix_len = F.col("size") - F.ceil(F.col("size") * F.lit(threshold)) + 1
    prefix = cut_lineage(ranked.filter(F.col("pos") <= prefix_len).select("s", "i", "size", "freq"))
    ends = cut_lineage(prefix.groupBy("s").agg(F.max(F.struct("freq", "i")).alias("end"), F.first(F.col("size") - prefix_len).alias("rest")))
    a = prefix.select(F.col("s").alias("set_a"), "i", F.col("size").alias("size_a"))
    b = prefix.select(F.col("s").alias("set_b"), "i", F.col("size").alias("size_b"))
    cand = (a.join(b, "i").filter(F.col("set_a") < F.col("set_b"))
            .filter((F.col("size_b") >= F.col("size_a") * threshold)
                    & (F.col("size_a") >= F.col("size_b") * threshold))
            .groupBy("set_a", "set_b", "size_a", "size_b").agg(F.count("*").alias("first")))
    for side in ("a", "b"):
        cand = cand.join(ends.select(*(F.col(c).alias(f"{n}_{side}") for c, n in (("s", "set"), ("end", "end"), ("rest", "rest")))),
                         f"set_{side}")
    most = F.col("first") + F.when(F.col("end_a") <= F.col("end_b"), F.col("rest_a")).otherwise(F.col("rest_b"))
    cand = cut_lineage(cand.filter(most * (1 + threshold) >= (F.col("size_a") + F.col("size_b")) * threshold - ROUNDING)
                       .select("set_a", "set_b", "size_a", "size_b"))
    ma = m.select(F.col("s").alias("set_a"), "i")
    mb = m.select(F.col("s").alias("set_b"), "i")
    shared = (cand.join(ma, "set_a").join(mb, ["set_b", "i"])
              .groupBy("set_a", "set_b", "size_a", "size_b").agg(F.count("*").alias("shared")))
    jac = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return shared.select("set_a", "set_b", "shared", jac.alias("jaccard")) \
        .filter(F.col("jaccard") >= threshold)
