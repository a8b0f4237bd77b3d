"""Idempotent micro-batch sinks for ``foreachBatch``.

Every micro-batch writes its rows into its own storage partition ``_batch=<id>``.  A batch replayed after a failure rewrites exactly its own
partition, so a restart neither loses nor doubles rows; together with the source and
state checkpoints this gives exactly-once tables without a transactional table format.

* An *append* table is the union of all batch partitions.
* A *changelog* table holds upserts and deletes per key; readers keep the latest row per
  key (highest batch) and drop keys whose latest change is a delete.  Old batches can be
  compacted away by rewriting the latest view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "_batch"
OP_COL = "_op"
UPSERT = "upsert"
DELETE = "delete"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace partition ``_batch=batch_id`` of the table at ``path`` with ``df``.

    A batch without rows leaves a file with its columns, so the table can be read from the start.
    """
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")


def read_appended(spark: SparkSession, path: str, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """All rows of an append table."""
    return spark.read.parquet(path).select(*columns)


def read_latest(spark: SparkSession, path: str, keys: list[str],
                columns: list[str] | tuple[str, ...]) -> DataFrame:
    """The current rows of a changelog table: latest change per key, deletes removed."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != BATCH_COL]
    # the newest change per key wins; max_by aggregates partially on the map side
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_last"))
    latest = latest.select(*keys, "_last.*")
    if OP_COL in log.columns:
        latest = latest.filter(F.col(OP_COL) == UPSERT)
    return latest.select(*columns)


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Batch ids present in a sink (for checks)."""
    return sorted(r[0] for r in spark.read.parquet(path).select(BATCH_COL).distinct().collect())
