"""Session helpers: recommended settings and the shared work folder.

Jobs that write tables or cut lineage put their files under the cluster's shared
``spark.checkpoint.dir``.  That folder is read from the session; a job never falls back
to a machine-local temporary folder.
"""

from __future__ import annotations

import math
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 250_000

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def with_recommended_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    """A session builder with the settings the jobs are tuned for (adaptive execution with
    skew splitting and coalescing, static partition overwrite, removal of checkpoints that
    nothing refers to any more, no web UI)."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names.

    Where none is set, a folder in the session's warehouse is used, which all executors
    share as well.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when the session names none."""
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/vaultflow/{job}/{uuid.uuid4().hex}"


def spread_by(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to as many tasks as ``rows`` need, at least one a core.

    Adaptive execution merges shuffled partitions up to a size in compressed bytes.  Ids and times
    compress so well that such a partition may hold many millions of rows, which then have to be
    sorted or aggregated in the memory of one task.  The number given here is kept.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))
    return df.repartition(tasks, *keys)


class WorkTables:
    """Intermediate Parquet tables of one run, in a fresh folder under the shared
    checkpoint folder.

    A saved table cuts the lineage: executors that are lost later cost a reread, not a
    recomputation.  :meth:`drop` deletes a table that this run wrote and no longer needs.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = work_dir(spark, job)
        self._saved: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return it read back."""
        path = f"{self.folder}/{len(self._saved)}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._saved.append((out, path))
        return out

    def drop(self, table: DataFrame) -> None:
        """Delete a table returned by :meth:`save`; nothing may read it afterwards."""
        saved = next(path for frame, path in self._saved if frame is table)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(saved)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss).

    The frame is persisted while the checkpoint is written: the eager checkpoint runs one
    job to compute the rows and another to write them, and without the cache the second
    job would compute the whole plan again.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out
