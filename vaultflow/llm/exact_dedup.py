"""Exact duplicates by a tree merge of digest runs.

Every input partition holds a run of text digests.  Runs are merged in rounds, eight at a
time, and each merge keeps one row per digest: its best document and the number of texts.
A text that fills a third of the corpus is thus down to one row per run before any task
sees it as a whole.  The key is the full SHA-256 of the normalised text, so equal keys are
verified equal texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.session import WorkTables

FAN_IN_BITS = 3
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _merged(runs: DataFrame, *by: str) -> DataFrame:
    return runs.groupBy(*by).agg(F.max("best").alias("best"), F.sum("n").alias("n"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the document that stays of its equal texts.

    Texts are equal when they are identical without ASCII white space; a missing text
    counts as empty, and empty texts equal each other.  Of equal texts the one with the
    most code points stays, then the one with the smallest id; rows without an id come
    last.  Rows that repeat an id that stays all stay.

    Returns ``(doc_id, keep_id, group_size, kept, text_sha256)``.  Other columns of
    ``docs`` are not used.
    """
    tables = WorkTables(docs.sparkSession, "exact-duplicates")
    text = F.coalesce(F.col(text_col), F.lit(""))
    partitions = docs.rdd.getNumPartitions()
    digests = tables.save(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.length(text).alias("chars"),
        F.unhex(F.sha2(F.translate(text, WHITE_SPACE, "").cast("binary"), 256)).alias("digest"),
        F.spark_partition_id().alias("run")))
    runs = _merged(digests.select("digest", "run", F.lit(1).cast("long").alias("n"),
                                  F.struct("chars", (-F.col("doc_id")).alias("order")).alias("best")),
                   "digest", "run")
    while partitions > 1:
        partitions = (partitions >> FAN_IN_BITS) + 1 if partitions > 1 << FAN_IN_BITS else 1
        runs = _merged(runs.withColumn("run", F.shiftright("run", FAN_IN_BITS)), "digest", "run")
    groups = tables.save(_merged(runs, "digest").select("digest", (-F.col("best.order")).alias("keep_id"),
                                                        F.col("n").alias("group_size")))
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which of equal ``documents`` stays, for every document."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
