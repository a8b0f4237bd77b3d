"""Bounded-memory estimates: distinct counts, quantiles, heavy hitters and samples.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``): each task
builds one fixed-size sketch per key, sketches merge losslessly across tasks and can be
stored and unioned later (daily sketches roll up to any period).  With ``lg_k = 14`` the
relative standard error is about 0.8%, and small sets are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 14
QUANTILE_ACCURACY = 10_000


def distinct_estimate(df: DataFrame, keys: list[str | Column], value: str,
                      lg_k: int = DEFAULT_LG_K, alias: str = "estimate") -> DataFrame:
    """Estimated number of distinct ``value`` per key; repeated rows never change it."""
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("bigint").alias(alias))


def distinct_sketches(df: DataFrame, keys: list[str | Column], value: str,
                      lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One serialized HLL sketch per key, for storing and unioning later."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(value, lg_k).alias("sketch"))


def union_estimate(sketches: DataFrame, keys: list[str], alias: str = "estimate",
                   lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Union stored sketches per key and estimate the distinct count of the union."""
    return sketches.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("bigint").alias(alias))


def heavy_hitters(df: DataFrame, key: str, phi: float, alias: str = "rows_est") -> DataFrame:
    """Keys holding at least ``phi`` of all rows, with their row counts.

    The per-key count is a two-phase aggregate (each task sends one partial row per key it
    saw), and the total is a scalar subquery, so no global window or collect is needed.
    The counts are exact, which satisfies any additive error bound.
    """
    total = df.select(F.count("*")).scalar()
    counts = df.groupBy(key).agg(F.count("*").alias(alias))
    return counts.filter(F.col(alias) >= F.lit(phi) * total)


def quantiles(values: DataFrame, column: str, probs: list[float], names: list[str],
              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles (values that occur in the data), one column per probability.

    Rank error is at most ``1 / accuracy`` of the row count; the sketch is merged across
    tasks, so memory does not grow with the data.
    """
    q = F.percentile_approx(column, probs, accuracy).alias("q")
    return values.agg(q).select(*[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (per copy of a repeat).

    ``df`` reads Parquet files directly.  A row is drawn by its file and its place there, so
    a seed gives the same sample however the files are split among tasks.
    """
    draw = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed)), F.lit(1 << 30))
    return df.filter(draw < int(fraction * (1 << 30)))
