"""CSV files whose quoted texts may hold commas, quotes and line breaks, read in splits.

A line break belongs to a text if an odd number of quotes precedes it.  Spark reads the file
in splits, and each in blocks of physical lines; one small row per block tells how many quotes and records come
before it, so the lines of each record can be numbered and joined without reading a file in
one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MALFORMED = "malformed"
BLOCK_BITS = 16   # a block has at most 2 ** 16 lines


def read_records(spark: SparkSession, uri: str) -> DataFrame:
    """``(file_name, record_no, record)``: the text of each record, numbered from 1 (the header)."""
    block = ["file_name", "block"]
    quotes = F.length("line") - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    at = F.monotonically_increasing_id()
    lines = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(uri).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        at.alias("at"), F.col("value").alias("line")).withColumns({
            "quotes": quotes, "block": F.struct("split", F.shiftright("at", BLOCK_BITS).alias("part"))}).drop("split")
    above = Window.partitionBy(*block).orderBy("at")
    lines = lines.withColumn("open", (F.sum("quotes").over(above) - F.col("quotes")) % 2)

    # a line starts a record unless a text is open; whether one is open at the start of a block
    # depends on the blocks before it, so both cases are counted
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy(*block).agg(F.sum("quotes").alias("q"), F.count_if(F.col("open") == 0).alias("closed"),
                                        F.count_if(F.col("open") == 1).alias("opened"))
              .withColumn("enters_open", F.coalesce(F.sum("q").over(before), F.lit(0)) % 2)
              .withColumn("starts", F.when(F.col("enters_open") == 0, F.col("closed")).otherwise(F.col("opened")))
              .select(*block, "enters_open", F.coalesce(F.sum("starts").over(before), F.lit(0)).alias("records_before")))
    starts = (F.col("open") == F.col("enters_open")).cast("int")
    numbered = lines.join(blocks, block).withColumn("record_no", F.col("records_before") + F.sum(starts).over(above))
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "line")))
    return numbered.groupBy("file_name", "record_no").agg(F.array_join(parts["line"], "\n").alias("record"))


def parse_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed columns of each record, and ``reason`` (NULL if the record can be loaded).

    An empty field is NULL, a quoted empty text is an empty text.  A record is malformed if
    it has another number of fields, a value of another type, or bytes that are not UTF-8.
    """
    texts = ", ".join(f"`{f.name}` string" for f in schema) + ", _broken string"
    options = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"', "multiLine": "true",
               "lineSep": "\n", "maxCharsPerColumn": "-1",
               "nullValue": f"null-{uuid.uuid4().hex}", "emptyValue": "", "columnNameOfCorruptRecord": "_broken"}
    fields = records.withColumn("_f", F.from_csv("record", texts, options))
    typed = {f.name: F.col("_f")[f.name].try_cast(f.dataType) for f in schema}
    broken = (~F.is_valid_utf8("record") | (F.col("record") == "") | F.col("_f._broken").isNotNull())
    for name, value in typed.items():
        broken |= F.col("_f")[name].isNotNull() & value.isNull()
    return fields.select("file_name", "record_no", "record", *[v.alias(n) for n, v in typed.items()],
                         F.when(broken, F.lit(MALFORMED)).alias("reason"))
