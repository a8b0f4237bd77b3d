"""Message text jobs: near-duplicate clusters and topics.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.operators.near_duplicates import near_duplicate_clusters
from vaultflow.sources import tables as src

NEAR_DUPLICATE_THRESHOLD = 0.8
NEAR_DUPLICATE_MIN_WORDS = 5


def near_duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose texts are nearly the same (spam, copy-paste), grouped into clusters."""
    texts = src.unique_messages(src.dialogs(spark, tables_dir).filter(F.col("message").isNotNull()),
                                "message")
    return near_duplicate_clusters(texts, "message_id", "message", NEAR_DUPLICATE_THRESHOLD,
                                   NEAR_DUPLICATE_MIN_WORDS)
