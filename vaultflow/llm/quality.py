"""A quality classifier: gradient-boosted trees over statistics of whole texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultflow.llm.boosting import Trees, fit
from vaultflow.llm.texts import keyed_texts

MAX_TRAINING_ROWS = 20_000
FOLDS, HELD_OUT_FOLD = 3, 1

_ASCII = np.arange(256)
# byte classes whose shares of a text are features
BYTE_CLASSES = {
    "lower": (_ASCII >= 97) & (_ASCII <= 122),
    "upper": (_ASCII >= 65) & (_ASCII <= 90),
    "digit": (_ASCII >= 48) & (_ASCII <= 57),
    "space": (_ASCII == 32) | (_ASCII == 9),
    "line_end": (_ASCII == 10) | (_ASCII == 13),
    "sentence": np.isin(_ASCII, list(b".,;:?'")),
    "exclamation": _ASCII == 33,
    "markup": np.isin(_ASCII, list(b"<>{}[]()=/\\\"_")),
    "symbol": np.isin(_ASCII, list(b"#$%&*+-@^`|~")),
    "control": (_ASCII < 32) & ~np.isin(_ASCII, [9, 10, 13]),
    "wide": _ASCII >= 128,
}
_CLASSES = np.stack(list(BYTE_CLASSES.values())).astype(float)
FEATURES = (*BYTE_CLASSES, "log_bytes", "byte_entropy", "log_words", "word_bytes", "word_bytes_spread",
            "distinct_words", "top_word", "capitalised_words", "words_ending_in_symbol",
            "distinct_lines", "words_per_line", "distinct_word_pairs")


def statistics(text: bytes) -> list[float]:
    """The values of :data:`FEATURES` for a UTF-8 text; zero where a text has no words."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = max(1, len(text))
    share = counts[counts > 0] / size
    words, lines = text.split(), text.splitlines()
    if not words:
        rest = [0.0] * 10
    else:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        seen = Counter(words)
        rest = [
            float(np.log1p(len(words))), float(lengths.mean()), float(lengths.std()),
            len(seen) / len(words), max(seen.values()) / len(words),
            sum(w[:1].isupper() for w in words) / len(words),
            sum(w[-1] in b"#$%&*!|~" for w in words) / len(words),
            len(set(lines)) / len(lines), float(np.log1p(len(words) / len(lines))),
            len(set(zip(words, words[1:]))) / max(1, len(words) - 1),
        ]
    return [*(_CLASSES @ counts / size), float(np.log1p(len(text))), float(-(share * np.log2(share)).sum()), *rest]


def held_out(id_col: Column) -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of its id."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> Trees:
    """Fit on up to ``max_rows`` labelled documents that are not held out.

    Which ones is settled by a hash of the id, so the choice does not depend on order.  Only
    their statistics, a few dozen numbers each, reach the driver.  Rows without an id or a
    label are skipped.
    """
    chosen = (labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("double").alias("y"))
              .filter("doc_id is not null and y is not null").filter(~held_out(F.col("doc_id")))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "y").limit(max_rows))
    texts = keyed_texts(docs, id_col, text_col)
    rows = (texts.join(F.broadcast(chosen), "doc_id")  # bounded by max_rows
            .select("y", _statistics("body").alias("x")).toPandas())
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(FEATURES))
    return fit(x, rows["y"].to_numpy(float))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _statistics(bodies: pd.Series) -> pd.Series:
    return bodies.map(statistics)


def quality_score(text: Column, model: Trees) -> Column:
    """Probability that a text is of good quality, from its statistics alone."""
    @F.pandas_udf("double")
    def score(bodies: pd.Series) -> pd.Series:
        x = np.array([statistics(b) for b in bodies], float).reshape(len(bodies), len(FEATURES))
        return pd.Series(model.scores(x))

    return score(F.coalesce(text, F.lit("")).cast("binary"))


def score_documents(docs: DataFrame, model: Trees, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = 0.5) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``.

    Missing texts score like empty ones.  Rows are judged one by one, so missing and
    repeated ids pass through.  Other columns of ``docs`` are not used.
    """
    scored = docs.select(F.col(id_col).cast("long").alias("doc_id"), held_out(F.col(id_col)).alias("held_out"),
                         quality_score(F.col(text_col), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every text of ``documents``, learnt from ``labels``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_documents(docs, train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
