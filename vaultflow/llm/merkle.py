"""A Merkle manifest of a corpus, against which single documents can be checked.

Every document is a leaf.  Per source, each three neighbours in order of their ids become one
node, level by level, until one is left; the sources' nodes are joined to one root in the same
way.  Whoever knows the root can tell from a document and its siblings whether it is unchanged.

A parent keeps a copy of its hash state before each of its children.  To fold a replaced child
in, the state before that child is resumed with the replacement and the siblings to its right;
what lies to the left is never hashed again.

Leaves are numbered by a range partitioning and dealt to tasks in blocks of a fixed size, so a
source may hold any share of the corpus.  A task reduces its block to one node, which leaves a
table thousands of times smaller for the levels above.  Those are sent back down as the path
of each block, and the leaves of a block are folded together.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultflow.operators.graph import rank_within
from vaultflow.session import WorkTables

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 3
BLOCK_LEVELS = 8

PATH = "array<struct<slot: int, children: array<string>>>"
_PATH = pa.list_(pa.struct([("slot", pa.int32()), ("children", pa.list_(pa.string()))]))


class Parent:
    """A node that keeps its hash state before each child."""

    def __init__(self, children: list[str]):
        self.children = children
        self.states = []
        state = sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def with_child(self, slot: int, digest: str) -> str:
        """The node's digest if the child at ``slot`` were ``digest``."""
        state = self.states[slot].copy()
        state.update("".join([digest, *self.children[slot + 1:]]).encode())
        return state.hexdigest()

    def siblings(self, slot: int) -> list[str]:
        return self.children[:slot] + self.children[slot + 1:]


def _levels(digests: list[str], block: int, height: int) -> list[list[Parent]]:
    """Parents above one block of nodes, level by level.

    The first block of a tree stops at a single node, as it may be the whole tree.  Later
    blocks always have the full ``height``, however few nodes the last one has.
    """
    levels = []
    while len(digests) > 1 or (block > 0 and len(levels) < height):
        parents = [Parent(digests[i:i + FAN_OUT]) for i in range(0, len(digests), FAN_OUT)]
        levels.append(parents)
        digests = [p.digest for p in parents]
    return levels


def _in_blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("pos") / FAN_OUT ** height))


def _block_roots(nodes: DataFrame, height: int) -> DataFrame:
    """``(tree, pos, digest)``: the node above each block of ``nodes``."""
    def reduce(key: tuple, rows: pa.Table) -> pa.Table:
        tree, block = (k.as_py() for k in key)
        digests = rows.sort_by("pos").column("digest").to_pylist()
        levels = _levels(digests, block, height)
        return pa.table({"tree": [tree], "pos": pa.array([block], pa.int64()),
                         "digest": [levels[-1][0].digest if levels else digests[0]]})
    return (_in_blocks(nodes, height).select("tree", "block", "pos", "digest").groupBy("tree", "block")
            .applyInArrow(reduce, "tree string, pos long, digest string"))


def _reduced(nodes: DataFrame, height: int, tables: WorkTables) -> list[DataFrame]:
    """``nodes`` and the ever smaller tables above them; in the last one each tree has one row."""
    tiers = [nodes]
    while len(tiers) == 1 or (tiers[-1].agg(F.max("pos")).first()[0] or 0) > 0:
        tiers.append(tables.save(_block_roots(tiers[-1], height)))
    return tiers


def _paths(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """``(tree, pos, path)`` of ``nodes``: every parent up to the root, with the slot that leads
    to the node.  ``above`` has the paths of the blocks that ``nodes`` form."""
    def extend(key: tuple, rows: pa.Table, upper: pa.Table) -> pa.Table:
        tree, block = (k.as_py() for k in key)
        rows = rows.sort_by("pos")
        levels = _levels(rows.column("digest").to_pylist(), block, height)
        rest = upper.column("path").to_pylist()[0]
        paths = []
        for i in range(rows.num_rows):
            own = []
            for level in levels:
                own.append({"slot": i % FAN_OUT, "children": level[i // FAN_OUT].children})
                i //= FAN_OUT
            paths.append(own + rest)
        return pa.table({"tree": [tree] * len(paths), "pos": rows.column("pos"), "path": pa.array(paths, _PATH)})
    return (_in_blocks(nodes, height).select("tree", "block", "pos", "digest").groupBy("tree", "block")
            .cogroup(above.withColumnRenamed("pos", "block").groupBy("tree", "block"))
            .applyInArrow(extend, f"tree string, pos long, path {PATH}"))


def _leaf(columns: list[Column]) -> Column:
    """Digest of a row: each value with its length before it, so that no two rows read alike."""
    texts = [c.cast("string") for c in columns]
    fields = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def manifest(docs: DataFrame, received: Mapping[str, str] | None = None,
             height: int = BLOCK_LEVELS) -> DataFrame:
    """One row per row of ``docs`` with its place in the manifest, and whether its copy fits.

    ``docs`` has the columns ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``.
    ``received`` says where a copy of a document's values is found: ``{"text": "mirror_text"}``
    checks the texts in column ``mirror_text``; columns that are not named are taken as they are.
    ``height`` is the number of levels that one task folds.  It does not affect the result.

    Returns ``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)``:
    ``subroot`` is the node of the document's source, ``proof_sha256`` the digest of the
    siblings from the leaf up to the root, ``folded_root`` the root that follows from the copy
    and these siblings, and ``verified`` tells whether it is the manifest's.

    Any value may be missing, which differs from an empty one; documents without a source form a
    source of their own.  Rows that share an id are ordered by their leaves, rows without an id
    come first.  An empty table has no root and gives no rows.  Other columns are not used.
    """
    tables = WorkTables(docs.sparkSession, "manifest")
    copies = dict(received or {})
    rows = tables.save(docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        _leaf([F.col(c) for c in LEAF_COLUMNS]).alias("digest"),
        _leaf([F.col(copies.get(c, c)) for c in LEAF_COLUMNS]).alias("copy"),
        F.monotonically_increasing_id().alias("row")))
    leaves = tables.save(rank_within(rows, "tree", ["doc_id", "digest", "row"]).withColumn("pos", F.col("pos") - 1))
    tiers = _reduced(leaves, height, tables)
    subroots = tiers.pop()
    named = tables.save(rank_within(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"),
                                    "tree", ["source"]).withColumn("pos", F.col("pos") - 1))
    forest = _reduced(named, height, tables)
    root = forest.pop()
    top = root.first()
    above = root.select("tree", "pos", F.array().cast(PATH).alias("path"))
    for nodes in reversed(forest):
        above = _paths(nodes, above, height)
    above = tables.save(above.join(named, ["tree", "pos"]).select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("pos"), "path"))
    for nodes in reversed(tiers[1:]):
        above = _paths(nodes, above, height)
    above = tables.save(above.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree"))
    root_digest = top.digest if top else None

    def fold(key: tuple, rows: pa.Table, upper: pa.Table) -> pa.Table:
        rows = rows.sort_by("pos")
        levels = _levels(rows.column("digest").to_pylist(), key[1].as_py(), height)
        upper = upper.to_pylist()[0]
        shared = [(Parent(step["children"]), step["slot"]) for step in upper["path"]]
        proofs, roots = [], []
        for i, digest in enumerate(rows.column("copy").to_pylist()):
            steps = []
            for level in levels:
                steps.append((level[i // FAN_OUT], i % FAN_OUT))
                i //= FAN_OUT
            proof = []
            for parent, slot in steps + shared:
                proof += parent.siblings(slot)
                digest = parent.with_child(slot, digest)
            proofs.append(sha256("".join(proof).encode()).hexdigest())
            roots.append(digest)
        n = len(roots)
        return pa.table({"doc_id": rows.column("doc_id"), "leaf": rows.column("digest"), "subroot": [upper["subroot"]] * n,
                         "root": [root_digest] * n, "proof_sha256": proofs, "folded_root": roots,
                         "verified": [r == root_digest for r in roots]})

    return (_in_blocks(leaves, height).select("tree", "block", "pos", "doc_id", "digest", "copy").groupBy("tree", "block")
            .cogroup(above.withColumnRenamed("pos", "block").groupBy("tree", "block"))
            .applyInArrow(fold, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
                                "folded_root string, verified boolean"))
