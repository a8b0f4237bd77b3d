"""Published versions and interrupted swaps: readers never see half of a change."""
import os

import pytest

from tests.sql_compare import assert_same, duck
from vaultflow.plans import ingest_jobs as ij
from vaultflow.sources import sinks, versions


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_published_vault_matches_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same(ij.publish_vault_versions(spark, folder), duck(folder), ij.PUBLISH_VAULT_VERSIONS_SQL)


def test_a_stopped_publication_changes_nothing(spark, scratch):
    one, two = (spark.range(n) for n in (1, 2))
    assert versions.publish(spark, scratch, {"a": one, "b": one}) == 1
    before = {f"{at}/{name}": os.stat(f"{at}/{name}").st_mtime_ns for at, _, names in os.walk(f"{scratch}/data") for name in names}
    failing = two.selectExpr("assert_true(id < 1) AS id")
    with pytest.raises(Exception):
        versions.publish(spark, scratch, {"a": two, "b": failing})
    current = versions.open_version(spark, scratch)
    assert current.number == 1 and current.table("a").count() == current.table("b").count() == 1
    assert versions.publish(spark, scratch, {"a": two, "b": two}) == 2
    assert versions.open_version(spark, scratch).table("b").count() == 2
    assert current.table("a").count() == versions.open_version(spark, scratch, 1).table("b").count() == 1
    after = {f"{at}/{name}": os.stat(f"{at}/{name}").st_mtime_ns for at, _, names in os.walk(f"{scratch}/data") for name in names}
    assert before.items() <= after.items()
    with pytest.raises(LookupError):
        versions.open_version(spark, scratch, 3)


def test_a_swap_stopped_between_its_renames_is_finished(spark, scratch):
    path = f"{scratch}/t"
    sinks.full_refresh(spark.range(1), path)
    for read, rows in ((sinks.open_table, 2), (lambda s, p: sinks.full_refresh(s.range(4), p), 4)):
        staged = sinks.stage_table(spark.range(2), path)
        os.makedirs(f"{scratch}/_replaced", exist_ok=True)
        os.rename(path, staged.replace("/_staging/", "/_replaced/"))    # the job stops here
        assert read(spark, path).count() == rows
    assert sinks.table_exists(spark, path) and not sinks.table_exists(spark, f"{scratch}/other")


def test_tables_are_swapped_together_or_not_at_all(spark, scratch):
    paths = [f"{scratch}/{name}" for name in "ab"]
    for path in paths:
        sinks.full_refresh(spark.range(1), path)
    staged = {path: sinks.stage_table(spark.range(2), path) for path in paths}
    staged[paths[1]] += "-missing"
    with pytest.raises(Exception):
        sinks.swap_in_all(spark, staged)
    assert [spark.read.parquet(path).count() for path in paths] == [1, 1]
