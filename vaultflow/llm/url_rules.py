"""Allow and block rules for urls.

A url is expanded into expressions: every suffix of its host with every prefix of its path
that could equal a rule.  Expressions and rules are joined on the first 32 bits of their
SHA-256, full digests confirm the hits, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.session import WorkTables

# (host, path, verdict)
DEFAULT_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _keyed(expression: Column) -> Column:
    digest = F.sha2(expression.cast("binary"), 256)
    return F.struct(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long").alias("short"), digest.alias("digest"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` has ``(host, path, verdict)``.  A rule fits its host and all subdomains where
    the url's path starts with the rule's.  The rule with the longest text wins, and
    ``block`` wins between equal ones.  ``rule`` is null, and the verdict is ``default``,
    where none fits.  A url that is missing or has no ``://`` has an empty host and path,
    which no rule fits; rules without a host are ignored.  Rows with the same id are judged
    one by one.  Other columns are not used.
    """
    tables = WorkTables(pages.sparkSession, "url-rules")
    rules = rules.filter("host <> ''").select(
        F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"), "verdict",
        F.length(F.coalesce("path", F.lit(""))).alias("path_length"), F.size(F.split("host", r"\.")).alias("labels"))
    # the different lengths that rules have: a host has up to 127 labels, a path a few thousand characters
    shapes = rules.agg(F.collect_set("labels").alias("labels"), F.collect_set("path_length").alias("lengths")).first()
    known = tables.save(rules.withColumn("key", _keyed(F.col("rule"))).select("key.*", "rule", "verdict"))

    urls = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"))
    distinct = tables.save(urls.filter("host <> ''").select("host", "path").distinct())
    labels = F.split("host", r"\.")
    numbers = lambda values: F.array(*map(F.lit, values)).cast("array<int>")
    suffixes = F.transform(F.filter(numbers(shapes.labels), lambda n: n <= F.size(labels)),
                           lambda n: F.array_join(F.slice(labels, -n, n), "."))
    prefixes = F.transform(F.filter(numbers(shapes.lengths), lambda n: n <= F.length("path")),
                           lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = F.array_distinct(F.flatten(
        F.transform(suffixes, lambda host: F.transform(prefixes, lambda path: F.concat(host, path)))))
    found = (distinct.select("host", "path", F.explode(expressions).alias("expression"))
             .withColumn("key", _keyed(F.col("expression"))).select("host", "path", "key.*")
             .join(known.withColumnRenamed("digest", "rule_digest"), "short")
             .filter("digest = rule_digest"))
    rank = F.struct(F.length("rule").alias("length"), (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")
    decided = tables.save(found.groupBy("host", "path").agg(F.max(rank).alias("best"))
                          .select("host", "path", "best.rule", "best.verdict"))
    return urls.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict of the default rules on every url of ``pages``."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), rules)
