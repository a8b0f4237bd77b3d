"""Table sinks and layouts for Parquet tables addressed by path.

* :func:`full_refresh` writes the new table completely beside the old one and then swaps
  the two, so a failure leaves the old contents in place.  A swap that was stopped half-way is
  finished by the next run, or by :func:`open_table`.  Where renaming is not atomic, as on
  object storage, publish versions instead (:mod:`vaultflow.sources.versions`).
* :func:`append_rows` inserts rows in the table's column order.
* :func:`write_date_partitioned`, :func:`write_calendar_tiered`, :func:`write_sorted` and
  :func:`write_hash_bucketed` give the storage layouts the warehouse declares: date
  partitions, calendar tiers, sorted files and hash buckets shared by link and satellite.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultflow.functions.calendar import calendar_bucket

def _staging_path(path: str) -> str:
    base = path.rstrip("/")
    parent, _, name = base.rpartition("/")
    return f"{parent}/_staging/{name}-{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this module created earlier in the same run (a staged copy)."""
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def finish_swap(spark: SparkSession, path: str) -> bool:
    """Finish a swap of the table at ``path`` that was stopped between its two renames.

    Only then is there no table, while the old and the new one lie aside under the same name.
    """
    fs, target = _hadoop_path(spark, path.rstrip("/"))
    if fs.exists(target):
        return False
    parent, name = target.getParent().toString(), target.getName()
    for old in fs.globStatus(_hadoop_path(spark, f"{parent}/_replaced/{name}-*")[1]) or []:
        new = _hadoop_path(spark, f"{parent}/_staging/{old.getPath().getName()}")[1]
        if fs.exists(new):
            return bool(fs.rename(new, target))
    return False


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored at ``path``, after finishing a swap that was stopped."""
    finish_swap(spark, path)
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """The table stored at ``path``, after finishing a swap that was stopped."""
    finish_swap(spark, path)
    return spark.read.parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the storage partitions of a table, those without rows included."""
    fs, hpath = _hadoop_path(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [name.partition("=")[2] for name in names if name.startswith(f"{column}=")]


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty Parquet table at ``path`` unless one exists; True when created.

    One file without rows holds all columns, so the table can be read at once.  Storage
    partitions may be added beside it.
    """
    if table_exists(spark, path):
        return False
    spark.createDataFrame([], schema).coalesce(1).write.mode("errorifexists").parquet(path)
    return True


def write_new_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                    sort_within: list[str] | None = None) -> None:
    """Write ``df`` to the unused folder ``path``, clustered by its storage partitions."""
    if partition_by:
        # cluster rows by storage partition so each task writes few files; the rebalance
        # hint lets adaptive execution split a partition value that holds many rows
        df = df.hint("rebalance", *partition_by)
    if partition_by or sort_within:
        df = df.sortWithinPartitions(*((partition_by or []) + (sort_within or [])))
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if partition_by and not partition_values(df.sparkSession, path, partition_by[0]):
        # a partitioned write of no rows leaves no file to read the columns from
        df.sparkSession.createDataFrame([], df.schema).coalesce(1).write.mode("append").parquet(path)


def stage_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None, partition: str = "") -> str:
    """Write ``df`` completely, in its final layout, beside the table at ``path``.

    ``partition`` (``column=value``) puts all rows in that one storage partition, which takes no
    clustering.  Returns the folder, which :func:`swap_in` moves into place.
    """
    staged = _staging_path(path)
    write_new_table(df, f"{staged}/{partition}".rstrip("/"), partition_by, sort_within)
    return staged


def _aside(staged: str) -> str:
    return staged.replace("/_staging/", "/_replaced/")


def swap_in(spark: SparkSession, staged: str, path: str) -> None:
    """Put a staged table in the place of the one at ``path``, by two renames.

    The old table moves to ``_replaced/`` beside it and is left there; removing old
    versions is up to the owner of the folder.  If the new one can't be moved in, the old one
    moves back.
    """
    finish_swap(spark, path)
    fs, target = _hadoop_path(spark, path.rstrip("/"))
    source = _hadoop_path(spark, staged)[1]
    old = _hadoop_path(spark, _aside(staged))[1]
    had_table = fs.exists(target)
    fs.mkdirs(target.getParent())
    if had_table:
        fs.mkdirs(old.getParent())
        if not fs.rename(target, old):
            raise OSError(f"{path} can't be moved aside")
    moved = False
    try:
        moved = fs.rename(source, target)
    finally:
        if had_table and not moved:
            fs.rename(old, target)
    if not moved:
        raise OSError(f"{staged} can't be moved to {path}")


def swap_in_all(spark: SparkSession, staged: dict[str, str]) -> None:
    """Swap in the staged table of each path; if one fails, all tables are as before."""
    done = []
    try:
        for path, new in staged.items():
            swap_in(spark, new, path)
            done.append((path, new))
    except Exception:
        for path, new in reversed(done):
            fs, target = _hadoop_path(spark, path.rstrip("/"))
            old = _hadoop_path(spark, _aside(new))[1]
            fs.rename(target, _hadoop_path(spark, new)[1])
            if fs.exists(old):
                fs.rename(old, target)
        raise


def full_refresh(df: DataFrame, path: str, partition_by: list[str] | None = None,
                 sort_within: list[str] | None = None, partition: str = "") -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the table read back.

    The rows are written once, in full, before the old table is touched.  The result is read
    with the schema of ``df``, so a table without rows can be read too.
    """
    swap_in(df.sparkSession, stage_table(df, path, partition_by, sort_within, partition), path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def append_rows(df: DataFrame, path: str, columns: list[str] | tuple[str, ...]) -> None:
    """Append ``df`` to the table at ``path`` with columns in the table's order."""
    df.select(*columns).write.mode("append").parquet(path)


def write_date_partitioned(df: DataFrame, path: str, ts_col: str = "datetime",
                           part_col: str = "event_date", sort_within: list[str] | None = None) -> DataFrame:
    """One storage partition per calendar date of ``ts_col``; replaces the whole table.

    Rows are clustered by the partition column first, so each task writes few files.
    """
    dated = df.withColumn(part_col, F.col(ts_col).cast("date"))
    return full_refresh(dated, path, partition_by=[part_col], sort_within=sort_within or [])


def write_calendar_tiered(df: DataFrame, path: str, as_of, ts_col: str = "datetime",
                          part_col: str = "bucket", months: int = 3, years: int = 2) -> DataFrame:
    """One partition per calendar bucket (day, month or year by age); replaces the table."""
    tiered = df.withColumn(part_col, calendar_bucket(F.col(ts_col).cast("date"), as_of, months, years))
    return full_refresh(tiered, path, partition_by=[part_col], sort_within=[])


def write_sorted(df: DataFrame, path: str, partition_col: str, cols: list[str]) -> DataFrame:
    """Partition by ``partition_col`` and sort every file by ``cols``; replaces the table."""
    return full_refresh(df, path, partition_by=[partition_col], sort_within=cols)


def write_hash_bucketed(df: DataFrame, table: str, path: str, key: str, n: int,
                        sort_by: list[str] | None = None) -> None:
    """Store ``df`` as catalog table ``table`` at ``path`` in ``n`` hash buckets on ``key``.

    Two tables bucketed the same way on the join key join without an exchange.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    writer = df.repartition(n, key).write.mode("overwrite").option("path", path).bucketBy(n, key)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    writer.format("parquet").saveAsTable(table)


def overwrite_partition(df: DataFrame, path: str, part_col: str, value) -> DataFrame:
    """Replace only the partition ``part_col = value`` of a partitioned table.

    Uses dynamic partition overwrite, which rewrites exactly the partitions present in
    ``df``; ``df`` is filtered to the one value so no other partition is touched.  When
    no row has that value, the partition's directory is overwritten with an empty part.
    """
    spark = df.sparkSession
    rows = df.filter(F.col(part_col) == F.lit(value))
    staged = _staging_path(path)
    rows.write.mode("errorifexists").parquet(staged)
    fresh = spark.read.parquet(staged)
    if fresh.limit(1).count() == 0:
        # nothing arrived for the day: overwrite its directory with an empty part so the
        # old rows of that day do not survive
        fresh.drop(part_col).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{part_col}={value}")
    else:
        (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(part_col).parquet(path))
    remove_own_folder(spark, staged)
    return spark.read.parquet(path)
