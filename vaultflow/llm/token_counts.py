"""Token totals kept up to date from signed changes.

Totals by source, language and tokenizer version are sums, so an insert, a delete or a
revised count is just a signed row.  Every batch of changes is aggregated and stored once
under its own name; committing it again changes nothing.  Totals add up the stored batches
and never read a document twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.llm.bpe import RANKS_FILE, TreeCodec, read_ranks
from vaultflow.session import work_dir

KEYS = ("source", "lang", "tokenizer")
SUMS = ("n_docs", "n_tokens", "n_bytes")


def count_documents(docs: DataFrame, ranks: bytes, tokenizer: str, id_col: str = "doc_id",
                    text_col: str = "text", source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """``(doc_id, source, lang, tokenizer, n_tokens, n_bytes)`` for every row of ``docs``.

    A missing text counts as empty.  Missing sources and languages form groups of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary, under a megabyte

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TreeCodec(shared.value)
        for batch in batches:
            tokens = [len(codec.encode(b.as_py().decode("utf-8", "replace"))) for b in batch.column(3)]
            sizes = [len(b.as_py()) for b in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(tokens, pa.int64()), pa.array(sizes, pa.int64())],
                names=["doc_id", "source", "lang", "n_tokens", "n_bytes"])

    return (docs.select(F.col(id_col).cast("long"), F.col(source_col).cast("string"), F.col(lang_col).cast("string"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
            .mapInArrow(count, "doc_id long, source string, lang string, n_tokens long, n_bytes long")
            .select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), "n_tokens", "n_bytes"))


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add the documents of ``counts``."""
    return counts.select(*KEYS, F.lit(1).cast("long").alias("n_docs"), "n_tokens", "n_bytes")


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take away the documents of ``counts``."""
    return inserted(counts).select(*KEYS, *((-F.col(c)).alias(c) for c in SUMS))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace the counts of some documents by new ones."""
    return deleted(before).unionByName(inserted(after))


class TokenTotals:
    """Additive totals in a folder, one Parquet table per committed batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of signed changes; False if a batch of that name is already there.

        The batch is written aside and renamed into place, so a run that stops half-way
        leaves the totals as they were and can be repeated.
        """
        if not batch or "/" in batch or batch[0] in "._":
            raise ValueError(f"not a batch name: {batch!r}")
        final = self._path(f"{self.folder}/batches/{batch}")
        if self._files.exists(final):
            return False
        aside = work_dir(self.spark, "token-totals")
        changes.groupBy(*KEYS).agg(*(F.sum(c).cast("long").alias(c) for c in SUMS)).write.parquet(aside)
        self._files.mkdirs(final.getParent())
        if self._files.exists(final) or not self._files.rename(self._path(aside), final):
            self._files.delete(self._path(aside), True)
            return False
        return True

    def totals(self) -> DataFrame:
        """``(source, lang, tokenizer, n_docs, n_tokens, n_bytes)``; groups with no documents left are omitted."""
        schema = ", ".join([*(f"{k} string" for k in KEYS), *(f"{c} long" for c in SUMS)])
        batches = self._path(f"{self.folder}/batches")
        found = [s.getPath().toString() for s in self._files.listStatus(batches)] if self._files.exists(batches) else []
        stored = self.spark.read.schema(schema).parquet(*found) if found else self.spark.createDataFrame([], schema)
        return (stored.groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in SUMS))
                .filter(" or ".join(f"{c} <> 0" for c in SUMS)))


def token_totals_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token totals of all ``documents`` by source, language and tokenizer version."""
    counts = count_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_ranks(), RANKS_FILE)
    totals = TokenTotals(spark, work_dir(spark, "token-report"))
    totals.commit("documents", inserted(counts))
    return totals.totals()
