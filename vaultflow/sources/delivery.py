"""Delivered group_log CSV lines: parsing, rejects and delivery facts.

Each delivered line is ``group_id,user_id,user_id_from,event,datetime``: split at every
comma, nothing quoted, trimmed or case-folded.  A line is accepted when it has exactly
five fields, the ids are decimal integers in BIGINT range (the inviter may be empty),
the event is non-empty with at most 32 characters and the time reads
``YYYY-MM-DD HH:MM:SS[.f{1,6}]`` and names a real calendar time.  Otherwise the first
failing reason of ``malformed``, ``null_required`` and ``too_long`` is recorded.

Parsing is a single map-only projection with built-in expressions (no Python per row),
so it scales with the number of input splits and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultflow.sources.tables import GROUP_LOG_COLUMNS

EVENT_MAX_CHARS = 32
FIELDS = 5
REASON_MALFORMED = "malformed"
REASON_NULL_REQUIRED = "null_required"
REASON_TOO_LONG = "too_long"

# ``\z`` anchors at the very end of the text; ``$`` would also match before a trailing \r.
INTEGER_PATTERN = r"^-?[0-9]+\z"
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
DELIVERY_DATE_PATTERN = r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})"

REJECT_COLUMNS = ("file_name", "line_no", "raw_line", "reason")


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def _bigint_or_null(text: Column) -> Column:
    """The BIGINT value of a strict decimal integer, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def _timestamp_or_null(text: Column) -> Column:
    """The zone-free time of a strict ``YYYY-MM-DD HH:MM:SS[.f]`` text naming a real time."""
    return F.when(text.rlike(DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds the five typed columns and ``reason`` (NULL for an accepted line)."""
    fields = F.split(F.col(line_col), ",", -1)
    g, u, uf, ev, ts = (_field(fields, i) for i in range(FIELDS))
    g_val, u_val, uf_val = _bigint_or_null(g), _bigint_or_null(u), _bigint_or_null(uf)
    ts_val = _timestamp_or_null(ts)
    malformed = (~F.is_valid_utf8(F.col(line_col)) | (F.size(fields) != FIELDS)
                 | ((g != "") & g_val.isNull())
                 | ((u != "") & u_val.isNull())
                 | ((uf != "") & uf_val.isNull())
                 | ((ts != "") & ts_val.isNull()))
    null_required = (g == "") | (u == "") | (ev == "") | (ts == "")
    too_long = F.length(ev) > EVENT_MAX_CHARS
    reason = (F.when(malformed, F.lit(REASON_MALFORMED))
              .when(null_required, F.lit(REASON_NULL_REQUIRED))
              .when(too_long, F.lit(REASON_TOO_LONG)))
    return lines.withColumns({
        "group_id": g_val, "user_id": u_val, "user_id_from": uf_val,
        "event": ev, "datetime": ts_val, "reason": reason})


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """The staging rows of accepted lines (repeats kept)."""
    return parsed.filter(F.col("reason").isNull()).select(*GROUP_LOG_COLUMNS)


def rejected_lines(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """The reject rows: file, position, the line unchanged and the first reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.col(line_col).alias("raw_line"), "reason")


def delivery_date(file_name: Column | str = "file_name") -> Column:
    """The ``YYYY-MM-DD`` after ``dt=`` in a delivered object key, as a DATE."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    text = F.regexp_extract(c, DELIVERY_DATE_PATTERN, 1)
    return F.when(text != "", text.try_cast("date"))


def split_file_lines(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """``(file_name, line_no, line)`` from whole files: split at LF, the empty piece after
    a final LF is not a line.

    Bytes that are not UTF-8 stay in their line, where :func:`parse_lines` rejects them.
    """
    text = F.decode(F.col(content_col), "ISO-8859-1")  # one character a byte, so any file can be split
    parts = files.select(F.col(path_col).alias("file_name"), F.split(text, "\n", -1).alias("parts"),
                         text.endswith("\n").alias("ends_lf"))
    numbered = parts.select("file_name", "ends_lf", F.size("parts").alias("n"),
                            F.posexplode("parts").alias("pos", "line"))
    kept = numbered.filter(~(F.col("ends_lf") & (F.col("pos") == F.col("n") - 1)))
    return kept.select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"),
                       F.encode("line", "ISO-8859-1").cast("string").alias("line"))


def read_delivered_lines(spark: SparkSession, uri: str) -> DataFrame:
    """Raw delivered files (any Hadoop URI or glob) as ``(file_name, line_no, line)``.

    Large files are read in splits.  A line's number is its place in its split plus the
    lines of the splits before it, which one small row per split tells.  Bytes that are not
    UTF-8 stay in their line, where :func:`parse_lines` rejects them.
    """
    split = ["file_name", "block"]
    lines = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(uri).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy(*split).agg(F.count("*").alias("n"), F.min("at").alias("begin"))
              .select(*split, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("begin") + 1).alias("shift")))
    return lines.join(splits, split).select("file_name", (F.col("at") + F.col("shift")).alias("line_no"), "line")


def stage_csv(spark: SparkSession, uri: str) -> DataFrame:
    """Typed staging rows of every accepted line of the delivered files at ``uri``."""
    return accepted_rows(parse_lines(read_delivered_lines(spark, uri)))


def quarantine_rejects(spark: SparkSession, uri: str) -> DataFrame:
    """Reject rows (file, line number, raw line, first reason) of the files at ``uri``."""
    return rejected_lines(parse_lines(read_delivered_lines(spark, uri)))


def profile_files(lines: DataFrame) -> DataFrame:
    """Per file: physical lines (header, broken and repeated lines included) and bytes.

    A file's size is the UTF-8 length of its lines plus one LF per line.
    """
    return lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("byte_size"))


def profile_raw_files(spark: SparkSession, uri: str) -> DataFrame:
    """The same profile straight from raw files: physical lines and size on storage.

    Empty files have no line and therefore no row.
    """
    lines = read_delivered_lines(spark, uri)
    sizes = spark.read.format("binaryFile").load(uri).select(
        F.col("path").alias("file_name"), F.col("length").alias("byte_size"))
    return lines.groupBy("file_name").agg(F.count("*").alias("line_count")) \
        .join(sizes, "file_name").select("file_name", "line_count", "byte_size")


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """Line texts found at more than one (file, position), with copies and files.

    The aggregate is partial on the map side, so a text repeated in every file (a
    header) costs one row per task before the shuffle.
    """
    return (lines.groupBy("line").agg(
        F.count("*").alias("copies"),
        F.count_distinct("file_name").alias("files"),
        F.min("file_name").alias("first_file"))
        .filter(F.col("copies") > 1))


def with_lag(parsed: DataFrame) -> DataFrame:
    """Adds ``delivery_date`` and ``lag_days`` (delivery date minus the event's date)."""
    dd = delivery_date("file_name")
    return parsed.withColumns({
        "delivery_date": dd,
        "lag_days": F.datediff(dd, F.col("datetime").cast("date")).cast("int")})


def late_lines(parsed: DataFrame, max_lag_days: int = 1) -> DataFrame:
    """Accepted lines delivered more than ``max_lag_days`` after their event's date."""
    lagged = with_lag(parsed.filter(F.col("reason").isNull()))
    return lagged.filter(F.col("lag_days") > max_lag_days).select(
        "file_name", "line_no", F.col("datetime").alias("event_dt"), "delivery_date", "lag_days")


def daily_delivery_summary(parsed: DataFrame, max_lag_days: int = 1) -> DataFrame:
    """Per delivery date: files, lines, accepted, rejected, late and the reject share."""
    lagged = with_lag(parsed)
    ok = F.col("reason").isNull()
    out = lagged.groupBy("delivery_date").agg(
        F.count_distinct("file_name").alias("files"),
        F.count("*").alias("lines"),
        F.count(F.when(ok, 1)).alias("accepted"),
        F.count(F.when(ok & (F.col("lag_days") > max_lag_days), 1)).alias("late"))
    return out.select(
        "delivery_date", "files", "lines", "accepted",
        (F.col("lines") - F.col("accepted")).alias("rejected"), "late",
        F.try_divide((F.col("lines") - F.col("accepted")).cast("double"),
                     F.col("lines").cast("double")).alias("reject_share"))
