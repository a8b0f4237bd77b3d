"""Graph jobs over memberships, invitations and private messages.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; the iterative ones run a
few Spark jobs per round (see :mod:`vaultflow.operators.graph`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.operators import graph
from vaultflow.operators.quality import is_enter
from vaultflow.sources import tables as src

SIMILAR_GROUPS_THRESHOLD = 0.5
SIMILAR_GROUPS_MIN_MEMBERS = 5


def user_group_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected communities of users and groups linked by enter events.

    Every node is labelled with the smallest group id of its component.
    """
    edges = src.group_log(spark, tables_dir).filter(is_enter()).select("user_id", "group_id")
    comp = graph.bipartite_components(edges, "user_id", "group_id")
    kind = F.when(F.col("kind") == "user_id", F.lit("user")).otherwise(F.lit("group"))
    return comp.select(kind.alias("node_type"), "node_id", "component_id")


def user_message_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of users in the private-message graph (weights = messages a -> b)."""
    msgs = src.unique_messages(
        src.dialogs(spark, tables_dir).filter(
            F.col("message_to").isNotNull() & (F.col("message_from") != F.col("message_to"))),
        "message_from", "message_to")
    edges = msgs.select(F.col("message_from").alias("src"), F.col("message_to").alias("dst"),
                        F.lit(1.0).alias("weight"))
    return graph.pagerank(edges, tol=1e-10).select(F.col("node").alias("user_id"),
                                                   F.col("rank").alias("pagerank"))


def invite_chain_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every member with an inviter in a group, the member who started the chain.

    A pair's inviter is the inviter of its earliest ``'add'`` with one (ties: the smallest
    inviter).  Chains are followed inside the group; a cycle resolves to its smallest user.
    """
    adds = src.group_log(spark, tables_dir).filter(
        (F.col("event") == "add") & F.col("user_id_from").isNotNull())
    first = adds.groupBy("group_id", "user_id").agg(
        F.min(F.struct("datetime", "user_id_from")).alias("f"))
    parents = first.select("group_id", "user_id", F.col("f.user_id_from").alias("inviter_id"))
    roots = graph.chain_roots(parents, ["group_id"], "user_id", "inviter_id")
    out = parents.join(roots.withColumnRenamed("node", "user_id"), ["group_id", "user_id"])
    return out.select("group_id", "user_id", "inviter_id", F.col("root").alias("root_id"),
                      F.col("depth").cast("int").alias("depth"))


def invite_core_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each user sits in the circle of members who invite each other, in any group."""
    invites = src.group_log(spark, tables_dir).filter("event = 'add' AND user_id_from IS NOT NULL")
    return graph.core_levels(invites, "user_id_from", "user_id").withColumnRenamed("node", "user_id")


def similar_groups(spark: SparkSession, tables_dir: str,
                   threshold: float = SIMILAR_GROUPS_THRESHOLD,
                   min_members: int = SIMILAR_GROUPS_MIN_MEMBERS) -> DataFrame:
    """Pairs of groups (with enough members) whose member sets overlap strongly."""
    members = src.group_log(spark, tables_dir).filter(is_enter()).select("group_id", "user_id")
    pairs = graph.similar_sets(members, "group_id", "user_id", threshold, min_members)
    return pairs.select(F.col("set_a").alias("group_a"), F.col("set_b").alias("group_b"),
                        "shared", F.col("jaccard").cast("double").alias("jaccard"))


# ---------------------------------------------------------------- the same results in SQL

SIMILAR_GROUPS_SQL = f"""
WITH m AS (SELECT DISTINCT group_id, user_id FROM group_log WHERE event IN ('add', 'create')),
s AS (SELECT group_id, count(*) AS n FROM m GROUP BY group_id HAVING count(*) >= {SIMILAR_GROUPS_MIN_MEMBERS}),
ms AS (SELECT m.* FROM m JOIN s USING (group_id)),
o AS (SELECT a.group_id AS group_a, b.group_id AS group_b, count(*) AS shared
      FROM ms a JOIN ms b ON a.user_id = b.user_id AND a.group_id < b.group_id GROUP BY 1, 2)
SELECT o.group_a, o.group_b, o.shared,
       CAST(o.shared AS DOUBLE) / (sa.n + sb.n - o.shared) AS jaccard
FROM o JOIN s sa ON sa.group_id = o.group_a JOIN s sb ON sb.group_id = o.group_b
WHERE CAST(o.shared AS DOUBLE) / (sa.n + sb.n - o.shared) >= {SIMILAR_GROUPS_THRESHOLD}
"""
