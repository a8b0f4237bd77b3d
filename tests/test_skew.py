"""Joins split a key that holds a large part of all rows over several tasks."""
import pytest
from pyspark.sql import functions as F

from vaultflow.plans import vault_jobs as vj
from vaultflow.operators import vault

LOW_LIMITS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
              "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def low_limits(spark):
    before = {name: spark.conf.get(name, None) for name in LOW_LIMITS}
    for name, value in LOW_LIMITS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_the_registry_lookup_of_the_link_load_splits_a_hot_group(spark, data_root, scratch, low_limits):
    # made-up log: one group holds nearly all pairs
    log = spark.range(200_000, numPartitions=16).select(
        F.when(F.col("id") % 50 == 0, F.col("id")).otherwise(7).alias("group_id"), F.col("id").alias("user_id"))
    for name, rows in (("users", spark.range(200_000)), ("groups", spark.range(200_000))):
        rows.write.parquet(f"{scratch}/{name}")
    users, groups = (spark.read.parquet(f"{scratch}/{name}").withColumnRenamed("id", key)
                     for name, key in (("users", "user_id"), ("groups", "group_id")))
    link = vault.load_link_user_group_activity(log, users, groups, vj.DEFAULT_LOAD_DT)
    link.write.format("noop").mode("overwrite").save()
    assert len(link.collect()) == 200_000
    assert "skew=true" in link._jdf.queryExecution().executedPlan().toString()
