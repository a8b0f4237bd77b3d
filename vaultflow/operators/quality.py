"""Integrity audits: column rules, primary keys and foreign keys.

Spark file tables do not enforce declared constraints, so the warehouse checks them as
jobs.  Every audit pre-aggregates before it shuffles or joins: a value held by a third of
all rows is collapsed map-side to one row per task before it meets the parent table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultflow.sources.tables import GROUP_LOG_COLUMNS

KNOWN_EVENTS = ("create", "add", "leave")
ENTER_EVENTS = ("add", "create")
LEAVE_EVENT = "leave"


def check_columns(df: DataFrame, required: tuple[str, ...], max_chars: dict[str, int]) -> DataFrame:
    """Rows breaking a column rule, with the first reason: ``null_required``, ``too_long``.

    Length is counted in Unicode characters.  Valid rows do not appear; repeats do.
    """
    null_required = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    too_long = reduce(lambda a, b: a | b, [F.length(c) > n for c, n in max_chars.items()])
    reason = (F.when(null_required, F.lit("null_required"))
              .when(too_long, F.lit("too_long")))
    return df.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def audit_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Keys that are NULL or appear on more than one row, with their row count."""
    counts = df.groupBy(key).agg(F.count("*").alias("row_count"))
    return counts.filter(F.col(key).isNull() | (F.col("row_count") > 1))


def orphan_values(child: DataFrame, column: str, parent: DataFrame, parent_key: str,
                  count_col: str = "row_count", distinct_of: str | None = None) -> DataFrame:
    """Non-NULL values of ``child.column`` absent from ``parent.parent_key``.

    Counts rows carrying each value (or distinct ``distinct_of`` values).  The child is
    aggregated per value first, so only one row per value meets the parent.
    """
    present = child.filter(F.col(column).isNotNull())
    agg = (F.count_distinct(distinct_of) if distinct_of else F.count("*")).alias(count_col)
    per_value = present.groupBy(F.col(column).alias("value")).agg(agg)
    parents = parent.select(F.col(parent_key).alias("value"))
    return per_value.join(parents, on="value", how="left_anti")


def audit_foreign_keys(child: DataFrame, refs: list[tuple[str, DataFrame, str]],
                       count_col: str = "row_count", distinct_of: str | None = None) -> DataFrame:
    """Orphans for each ``(column, parent, parent_key)``: ``column_name, value, count``."""
    parts = [orphan_values(child, col, parent, key, count_col, distinct_of)
             .select(F.lit(col).alias("column_name"), "value", count_col)
             for col, parent, key in refs]
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows(df: DataFrame, columns: tuple[str, ...] = GROUP_LOG_COLUMNS) -> DataFrame:
    """Distinct rows occurring more than once (NULL equal to NULL), with ``copies``."""
    return (df.groupBy(*columns).agg(F.count("*").alias("copies"))
            .filter(F.col("copies") > 1))


def event_values(df: DataFrame) -> DataFrame:
    """Every distinct event text, its row count and whether it is one of the known kinds."""
    return df.groupBy("event").agg(F.count("*").alias("row_count")) \
        .withColumn("known", F.coalesce(F.col("event").isin(*KNOWN_EVENTS), F.lit(False)))


def is_enter(event: Column | str = "event") -> Column:
    c = F.col(event) if isinstance(event, str) else event
    return c.isin(*ENTER_EVENTS)


def is_leave(event: Column | str = "event") -> Column:
    c = F.col(event) if isinstance(event, str) else event
    return c == F.lit(LEAVE_EVENT)
