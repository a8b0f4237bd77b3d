"""Sink semantics: replace only after computing, no stale partitions, idempotent creation."""
import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultflow.sources import sinks


def test_failed_refresh_leaves_old_table(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(1,), (2,)], "v bigint").write.parquet(path)
    # rows whose computation fails part-way (an assertion on the sixth row)
    failing = spark.range(10).select(F.col("id").alias("v"), F.assert_true(F.col("id") < 5).alias("z"))
    with pytest.raises(Exception):
        sinks.full_refresh(failing, path)
    assert sorted(r.v for r in spark.read.parquet(path).collect()) == [1, 2]


def test_partitioned_refresh_leaves_no_stale_partition(spark, scratch):
    path = f"{scratch}/p"
    old = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2))], "v bigint, d date")
    sinks.full_refresh(old, path, partition_by=["d"])
    new = spark.createDataFrame([(3, dt.date(2024, 1, 3))], "v bigint, d date")
    out = sinks.full_refresh(new, path, partition_by=["d"])
    assert [(r.v, r.d) for r in out.collect()] == [(3, dt.date(2024, 1, 3))]


def test_create_table_is_idempotent(spark, scratch):
    schema = T.StructType([T.StructField("v", T.LongType())])
    assert sinks.create_table(spark, f"{scratch}/c", schema) is True
    assert sinks.create_table(spark, f"{scratch}/c", schema) is False
    assert spark.read.schema(schema).parquet(f"{scratch}/c").count() == 0
