"""Clean a corpus and turn it into tokens, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and judges all documents that the one before it
kept.  All but the last return the columns of ``documents``.  Rows are judged one by one, also
where ids are missing or repeated: stages that drop rows number them first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.llm.bpe import encode_documents, read_ranks
from vaultflow.llm.decontamination import contaminated_documents
from vaultflow.llm.exact_dedup import exact_duplicates
from vaultflow.llm.quality import quality_score, train
from vaultflow.llm.simhash import near_duplicates
from vaultflow.session import WorkTables


ROW = "_row"


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs``, stored with a number of its own for each row."""
    return WorkTables(spark, "numbered-documents").save(docs.withColumn(ROW, F.monotonically_increasing_id()))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select(ROW).distinct(), ROW, "left_anti").drop(ROW)


def _all_but_first(docs: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """Rows of each ``group`` but the first by ``order``, then by id (missing ones last) and number."""
    places = docs.select(ROW, F.struct(*order, F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW).alias("place"))
    several = groups.groupBy("group").count().filter("count > 1").select("group")
    members = groups.join(several, "group").join(places, ROW)
    firsts = members.groupBy("group").agg(F.min("place").alias("first"))
    return members.join(firsts, "group").filter(F.col(ROW) != F.col(f"first.{ROW}"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(quality_score(F.col("text"), model) >= 0.5)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts: the longest, then the one with the smallest id."""
    rows = _numbered(spark, docs)
    groups = exact_duplicates(rows, ROW).filter("group_size > 1").select(
        F.col("doc_id").alias(ROW), F.col("text_sha256").alias("group"))
    return _without(rows, _all_but_first(rows, groups, (-F.length(F.coalesce("text", F.lit("")))).alias("length")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id of each group of near duplicates."""
    rows = _numbered(spark, docs)
    groups = near_duplicates(rows, ROW).select(F.col("doc_id").alias(ROW), F.col("component_id").alias("group"))
    return _without(rows, _all_but_first(rows, groups))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item."""
    rows = _numbered(spark, docs)
    found = contaminated_documents(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), ROW)
    return _without(rows, found.withColumnRenamed("doc_id", ROW))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, token_ids, text)``, where ``text`` is decoded from the tokens."""
    return encode_documents(docs, read_ranks()).select(
        "doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again by the next."""
    tables = WorkTables(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = tables.save(stage(spark, docs, sf_dir))
    return docs
